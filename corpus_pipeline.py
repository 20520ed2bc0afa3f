"""Turn raw documents into packed training sequences: filter, deduplicate, redact, mix and pack.

    python corpus_pipeline.py DATA OUT [--master 'local[*]']

``DATA`` contains ``documents.parquet`` and ``labels.parquet``. Each stage consumes the full output of the previous
stage and is checkpointed to Parquet, so losing an executor recomputes at most part of one stage. Every stage
except the last preserves its input columns. See each stage's operator for how it handles nulls, empty and long
texts, duplicate rows and an empty corpus.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.llm.corpus import read_table
from tillbook.llm.mixing import mix_sources
from tillbook.llm.packing import pack_documents
from tillbook.llm.pii import redact_personal_data, train_detector
from tillbook.llm.pii_examples import build_examples_df
from tillbook.llm.quality import drop_low_quality, select_trusted_documents
from tillbook.llm.settings import (
    MAX_EPOCHS,
    MIX_VOLUME,
    PACKING_TOKENIZER,
    SEQUENCE_LENGTH,
    SOURCE_WEIGHTS,
)
from tillbook.llm.simhash import drop_near_duplicates
from tillbook.llm.tokenizing import Encoding, ids_crc32
from tillbook.session import get_session
from tillbook.sources.folders import Folder, Location
from tillbook.sources.tables import save
from tillbook.workspace import new_output_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with unusually high perplexity for their language, using a model trained on trusted documents.

    Null text is scored as empty, duplicate rows get the same result, and nothing is dropped if there are no labels.
    """
    return drop_low_quality(
        docs, select_trusted_documents(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each group of exact or near duplicates.

    Identical rows count as duplicates, as do all texts with no words.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with entity type placeholders, keeping every row and updating ``n_chars`` for changed texts."""
    return redact_personal_data(
        docs, train_detector(build_examples_df(spark)), length_col="n_chars"
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources by weight and shuffle, returning one row per draw. Documents with no words are dropped."""
    return mix_sources(docs, SOURCE_WEIGHTS, MIX_VOLUME, MAX_EPOCHS).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into segments with token IDs and a checksum for ``assemble_sequences``."""
    encoding = Encoding.load(spark, *PACKING_TOKENIZER)
    segments_df = pack_documents(docs, encoding, SEQUENCE_LENGTH)
    return segments_df.withColumn("ids_crc32", ids_crc32(col("ids"), encoding.id_bytes))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: Location | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage is saved under its name in ``out_dir``, which defaults to a new folder in the cluster's shared storage.
    """
    output_folder = (
        Folder(spark, out_dir) if out_dir else new_output_folder(spark, "corpus")
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), output_folder / name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="the folder that gets one Parquet folder per stage")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit supplies it"
    )
    args = parser.parse_args()
    run(get_session(args.master), args.data, args.out)


if __name__ == "__main__":
    main()
