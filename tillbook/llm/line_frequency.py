"""Remove boilerplate lines that repeat across a host's documents, such as menus, footers and notices.

Lines are compared after normalising case, whitespace and numbers, and only their hashes are stored and shuffled.
Only built-in Spark functions are used. Counts are partially aggregated before each shuffle and no step groups by
host alone, so the job tolerates any amount of skew towards one host or one line.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from tillbook.llm.corpus import let, row_key, text_or_empty, unused_name
from tillbook.operators.joins import Lookup, lookup_join
from tillbook.workspace import pin, store

_LINE_KEY = ["host", "line"]


@dataclass(frozen=True)
class LineThresholds:
    """Thresholds for detecting boilerplate lines and flagging documents with too little text left.

    A line is removed if it appears in more than ``max_documents`` of a host's documents. To cover small hosts, it is
    also removed if it appears in more than ``max_share`` of them and in at least ``min_documents``. A document is
    flagged ``depleted`` if its removed lines held more than ``max_loss`` of its words or leave fewer than
    ``min_words``.
    """

    max_documents: int = 20
    max_share: float = 0.05
    min_documents: int = 4
    max_loss: float = 0.5
    min_words: int = 25


def remove_frequent_lines(
    docs: DataFrame,
    host: str | Column = "source",
    limits: LineThresholds = LineThresholds(),
) -> DataFrame:
    """Add ``clean_text``, ``removed_lines``, ``removed_words`` and ``depleted`` to every row.

    ``host`` may be an expression, such as ``try_parse_url(url, 'HOST')``; null hosts are grouped together. A line
    counts once per document, and documents with the same text count once, so duplicate rows and exact copies do not
    turn a text into boilerplate. Blank lines are always kept. If no lines are removed, including for null and empty
    texts, ``clean_text`` equals ``text`` and ``depleted`` is false. Texts are never truncated. Existing columns with
    the four output names are overwritten, all others are preserved, and empty input returns no rows.
    """
    host = xxhash64(host)
    lines_df = store(_hash_lines(docs, host), "lines")
    flagged_df = lookup_join(
        lines_df, Lookup.measured(_find_frequent_lines(lines_df, limits), _LINE_KEY)
    )

    key = unused_name(docs, "row")
    stats = unused_name(docs, "loss")
    removals = pin(_aggregate_removed_lines(flagged_df, limits).toDF(key, stats))
    removed_indices = col(stats).numbers

    def rebuild(all_lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), size(all_lines) - 1), removed_indices
        )
        return concat_ws("\n", transform(retained_indices, lambda i: all_lines[i]))

    outputs = {
        "clean_text": when(removed_indices.isNull(), col("text")).otherwise(
            let(split("text", "\n"), rebuild)
        ),
        "removed_lines": zeroifnull(array_size(removed_indices)).cast("long"),
        "removed_words": zeroifnull(col(stats).words),
        "depleted": col(stats).depleted.eqNullSafe(True),
    }
    return (
        docs.withColumn(key, row_key(host))
        .join(removals.for_join(), key, "left")
        .withColumns(outputs)
        .drop(key, stats)
    )


def _hash_lines(docs: DataFrame, host: Column) -> DataFrame:
    """Return one row per non-blank line, with its document key, host, line number, hash and word count."""
    single_spaced = regexp_replace(
        text_or_empty(), r"[ \t\x0B-\r]{2,}|[\t\x0B-\r]", " "
    )
    normalised = regexp_replace(lower(single_spaced), "[0-9]+", "0")
    keyed_df = docs.select(
        row_key(host).alias("row"), host.alias("host"), normalised.alias("text")
    )
    lines_df = keyed_df.select(
        "row", "host", posexplode(split("text", "\n")).alias("number", "line")
    )
    line = trim("line")
    num_spaces = octet_length(line) - octet_length(replace(line, lit(" ")))
    return lines_df.filter(line != "").select(
        "row",
        "host",
        "number",
        xxhash64(line).alias("line"),
        (num_spaces + 1).cast("long").alias("words"),
    )


def _find_frequent_lines(lines_df: DataFrame, limits: LineThresholds) -> DataFrame:
    distinct_texts = count_distinct("row.digest")
    doc_count = col("documents")
    counts_df = lines_df.groupBy(*_LINE_KEY).agg(distinct_texts.alias("documents"))
    host_counts = Lookup.measured(
        lines_df.groupBy("host").agg(distinct_texts.alias("host_documents")), ["host"]
    )
    exceeds_max = doc_count > limits.max_documents
    meets_min = doc_count >= limits.min_documents
    exceeds_share = doc_count > limits.max_share * col("host_documents")
    frequent_df = lookup_join(
        counts_df.filter(exceeds_max | meets_min), host_counts
    ).filter(exceeds_max | exceeds_share)
    return frequent_df.select(*_LINE_KEY, lit(True).alias("frequent"))


def _aggregate_removed_lines(
    flagged_df: DataFrame, limits: LineThresholds
) -> DataFrame:
    """Return the removed line numbers, removed word count and ``depleted`` flag for each affected document."""
    # Duplicate rows have identical lines, so divide by the number of copies to correct the inflated sums.
    per_document_df = flagged_df.groupBy("row").agg(
        collect_set(when(col("frequent"), col("number"))).alias("numbers"),
        count("frequent").alias("lines"),
        F.sum(when(col("frequent"), col("words"))).alias("lost"),
        F.sum("words").alias("words"),
    )
    num_copies = col("lines") / size("numbers")
    removed_words = (col("lost") / num_copies).cast("long")
    total_words = (col("words") / num_copies).cast("long")
    is_depleted = (removed_words > limits.max_loss * total_words) | (
        total_words - removed_words < limits.min_words
    )
    removal_stats = struct(
        "numbers", removed_words.alias("words"), is_depleted.alias("depleted")
    )
    return per_document_df.filter(col("lines") > 0).select("row", removal_stats)
