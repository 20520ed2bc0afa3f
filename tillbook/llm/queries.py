"""Queries that run each corpus operator on a full table in a data directory and summarise the output for comparison."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    sha1,
    sha2,
    struct,
    transform,
    when,
)

from tillbook.llm.bit_sliced import build_index, quantise, top_k_search
from tillbook.llm.corpus import read_table, text_or_empty
from tillbook.llm.line_frequency import remove_frequent_lines
from tillbook.llm.mixing import mix_sources
from tillbook.llm.packing import pack_documents
from tillbook.llm.pii import PATTERN_KINDS, find_personal_data, train_detector
from tillbook.llm.pii_examples import build_examples_df
from tillbook.llm.quality import classify_quality, select_trusted_documents
from tillbook.llm.settings import (
    FILE_TOKENIZER,
    MAX_EPOCHS,
    MIX_VOLUME,
    NUM_NEIGHBOURS,
    PACKING_TOKENIZER,
    QUERY_STRIDE,
    SEQUENCE_LENGTH,
    NUM_SHARDS,
    SOURCE_WEIGHTS,
)
from tillbook.llm.sharding import assign_shards, shard_for_key
from tillbook.llm.simhash import find_near_duplicate_groups
from tillbook.llm.text_statistics import with_text_statistics
from tillbook.llm.token_files import read_token_files, write_token_files
from tillbook.llm.tokenizing import Encoding, ids_crc32
from tillbook.llm.warc import read_archives, resolve_revisits, write_archives
from tillbook.workspace import new_output_folder

# Bytes per record in a shard, excluding the text.
_RECORD_OVERHEAD = 16


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip pages through WARC files and return each page's payload size, SHA-1 and revisit target."""
    output_dir = new_output_folder(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), output_dir)
    payload = struct(
        length("payload").cast("long").alias("bytes"), sha1("payload").alias("digest")
    )
    metadata_cols = ["page_id", "record_id", "record_type", "refers_to"]
    records = read_archives(spark, output_dir).select(
        *metadata_cols, payload.alias("payload")
    )
    resolved_payload = when(
        col("record_type") == "revisit", col("original.payload")
    ).otherwise(col("payload"))
    return resolve_revisits(records).select(
        "page_id",
        resolved_payload.bytes.alias("payload_bytes"),
        resolved_payload.digest.alias("payload_digest"),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus in Hilbert curve order and return each document piece's position and token id checksum."""
    encoding = Encoding.load(spark, *PACKING_TOKENIZER)
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"), encoding, SEQUENCE_LENGTH
    )
    checksum = ids_crc32(col("ids"), encoding.id_bytes).alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip documents through token files and return each one's offset, token count and token id checksum."""
    encoding = Encoding.load(spark, *FILE_TOKENIZER)
    output_dir = new_output_folder(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), output_dir, encoding)
    checksum = ids_crc32(col("ids"), encoding.id_bytes).alias("ids_crc32")
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and the shard it would be assigned with ``NUM_SHARDS + 1`` shards."""
    content = text_or_empty().cast("binary")
    size = length(content).cast("long") + _RECORD_OVERHEAD
    checksum = crc32(content)
    docs = read_table(spark, data_dir, "documents")
    records = docs.select("doc_id", size.alias("size"), checksum.alias("text_crc32"))
    shard_after_resize = shard_for_key(col("doc_id"), NUM_SHARDS + 1).alias(
        "grown_shard"
    )
    sharded_df = assign_shards(
        records, "doc_id", NUM_SHARDS, tie_break=["size", "text_crc32"]
    )
    return sharded_df.select(
        *records.columns, lit("key").alias("law"), "shard", "slot", shard_after_resize
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash, the minimum id in its group, and whether deduplication keeps it."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
        "kept",
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, how much per-source boilerplate was removed, and whether it is kept."""
    cleaned_df = remove_frequent_lines(
        with_text_statistics(read_table(spark, data_dir, "documents"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    keep = ~col("base_failed") & ~col("depleted")
    return cleaned_df.select(
        "doc_id",
        *count_cols,
        "base_failed",
        keep.alias("kept"),
        "removed_lines",
        "removed_words",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per regex, a digest of the matches, and all spans as ``kind:start:end``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pii_df = find_personal_data(docs, train_detector(build_examples_df(spark)))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return pii_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours of every fiftieth embedding by integer inner product, excluding self-matches."""
    vectors = quantise(read_table(spark, data_dir, "embeddings"))
    return top_k_search(
        build_index(vectors),
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0),
        NUM_NEIGHBOURS,
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and shards in the mixture, along with its source's target."""
    mixture = mix_sources(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS, MIX_VOLUME, MAX_EPOCHS
    )
    return mixture.ledger().withColumn("shards", concat_ws(",", "shards"))


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of the trusted documents, and whether it passes the filter."""
    docs = read_table(spark, data_dir, "documents")
    return classify_quality(
        docs, select_trusted_documents(docs, read_table(spark, data_dir, "labels"))
    ).drop("row")
