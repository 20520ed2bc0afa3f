"""Per-document text statistics for quality filtering, computed with built-in Spark functions and no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bitwise_not,
    ceil,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    log2,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillbook.llm.corpus import let, text_or_empty, unused_name, words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
WINDOW_WORDS = 3

_SYMBOLS = r"[#*$%&|<>]"
_WORD_CHARACTER = r"[^\x20\x09-\x0D]"


def with_text_statistics(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
) -> DataFrame:
    """Add or replace the following statistics columns. All counts are zero for null or empty text.

    * ``n_words`` and ``word_chars``: number of words and their total length in code points.
    * ``n_symbols``: number of ``#*$%&|<>`` characters.
    * ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: number of words covered by a trigram that occurs more than once.
    * ``base_failed``: whether the text has too few words or too high a share of repeated words.

    Runs in O(n log n) time for a text of n words.
    """
    text = text_or_empty()
    counts_col = unused_name(docs, "counted")

    def compute_word_counts(tokens: Column) -> Column:
        return struct(
            size(tokens).cast("long").alias("words"),
            length(concat_ws("", tokens)).cast("long").alias("characters"),
            _count_repeated_words(tokens).cast("long").alias("repeated"),
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_CHARACTER))
    n_words = col(counts_col).words
    n_repeated = col(counts_col).repeated
    statistics = {
        "n_words": n_words,
        "word_chars": col(counts_col).characters,
        "n_symbols": regexp_count(text, lit(_SYMBOLS)).cast("long"),
        "n_dup_lines": let(
            lines, lambda arr: size(arr) - size(array_distinct(arr))
        ).cast("long"),
        "n_repeat_words": n_repeated,
        "base_failed": (n_words < min_words)
        | (100 * n_repeated > max_repeat_percent * n_words),
    }
    return (
        docs.withColumn(counts_col, let(words(text), compute_word_counts))
        .withColumns(statistics)
        .drop(counts_col)
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting n-gram hashes narrows down the candidates, which are then sorted as text to rule out hash collisions.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [
            tokens[start + offset if offset else start]
            for offset in range(WINDOW_WORDS)
        ]

    def find_candidate_starts(start_mask: Column, hash_mask: Column) -> Column:
        """Pack each n-gram's hash and start (low bits) into a long, because longs sort much faster than structs."""
        starts = sequence(lit(0).cast("long"), size(tokens) - WINDOW_WORDS)
        packed = transform(
            starts,
            lambda start: xxhash64(*get_ngram(start))
            .bitwiseAND(hash_mask)
            .bitwiseOR(start),
        )
        hash_matches = _find_duplicate_items(
            packed, lambda a, b: a.bitwiseXOR(b).bitwiseAND(hash_mask) == 0
        )
        return transform(hash_matches, lambda x: x.bitwiseAND(start_mask))

    def build_ngram_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    next_power_of_two = F.pow(2, ceil(log2(size(tokens)))).cast("long")
    starts = let(
        next_power_of_two - 1,
        lambda low: let(
            bitwise_not(low), lambda high: find_candidate_starts(low, high)
        ),
    )
    duplicates = _find_duplicate_items(
        transform(starts, build_ngram_struct), lambda a, b: a.text == b.text
    )
    positions = flatten(
        transform(
            duplicates,
            lambda ngram: sequence(ngram.start, ngram.start + WINDOW_WORDS - 1),
        )
    )
    return when(size(tokens) > WINDOW_WORDS, size(array_distinct(positions))).otherwise(
        0
    )


def _find_duplicate_items(
    items: Column, is_match: Callable[[Column, Column], Column]
) -> Column:
    """Sort the items and return those that match an adjacent item."""

    def keep_duplicates(arr: Column) -> Column:
        return F.filter(
            arr,
            lambda item, i: is_match(item, get(arr, i - 1))
            | is_match(item, get(arr, i + 1)),
        )

    return let(sort_array(items), keep_duplicates)
