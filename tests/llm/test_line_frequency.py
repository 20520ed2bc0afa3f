import random
from collections import Counter

from pyspark.sql.functions import lit, try_parse_url

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    corpus,
    generate_text,
    uses_python_udf,
    split_words,
)
from tests.support import assert_matches_sql, values
from tillbook.llm import queries, sql
from tillbook.llm.line_frequency import LineThresholds, remove_frequent_lines
from tillbook.llm.text_statistics import with_text_statistics

RESULT_COLUMNS = ("doc_id", "clean_text", "removed_lines", "removed_words", "depleted")


def reference_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 2 * num_repeated_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def test_statistics_match_reference(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "ab", "#", "<é>", " ", " ", " ", "\n", "\r", " "]
    random_rows = [(n, "".join(rng.choices(fragments, k=n))) for n in range(300)]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *random_rows,
        (0, "a a a"),
        (0, "a a a a"),
        (0, "same " * 40_000),
    ]
    stats_rows = with_text_statistics(corpus(spark, rows, clashing=True)).collect()
    assert len(stats_rows) == len(rows)
    for row in stats_rows:
        assert row[4:] == (*CONFLICTING_COLUMNS, *reference_statistics(row.text))


def test_removes_frequent_lines_per_host(spark, either_join):
    rows = [
        (1, "Page 1 of 9\nfirst own line here\n\nPage 2 of 9", "en", "a"),
        (2, " page\t22  OF 30\r\nsecond own line is longer", "en", "a"),
        (2, " page\t22  OF 30\r\nsecond own line is longer", "en", "a"),
        (3, "PAGE 3 of 9", "en", "a"),
        (4, "Page 4 of 9\nanother host", "en", "b"),
        (5, "twice only\ntwice only\ntwice only", "en", "b"),
        (6, "twice only\nso it stays", "en", "b"),
        *((n, "an exact copy counts once", "en", "b") for n in (7, 8, 9)),
        *(
            (None, f"no host\n{unique_line}", "en", None)
            for unique_line in ("x", "y y", "z z z")
        ),
    ]
    thresholds = LineThresholds(max_documents=2, min_words=2)
    assert values(
        remove_frequent_lines(corpus(spark, rows), limits=thresholds), *RESULT_COLUMNS
    ) == [
        (1, "first own line here\n", 2, 8, True),
        *[(2, "second own line is longer", 1, 4, False)] * 2,
        (3, "", 1, 4, True),
        *((doc_id, text, 0, 0, False) for doc_id, text, _, _ in rows[4:10]),
        (None, "x", 1, 2, True),
        (None, "y y", 1, 2, False),
        (None, "z z z", 1, 2, False),
    ]


def test_frequency_threshold_is_lower_for_small_hosts(spark):
    def make_page(doc_id: int, host: str) -> tuple:
        return (
            doc_id,
            generate_text(doc_id, 60) + "\nall rights reserved" * (doc_id % 100 < 4),
            "en",
            f"https://{host}.example/{doc_id}",
        )

    docs = corpus(
        spark,
        [make_page(n, "large") for n in range(100)]
        + [make_page(n, "small") for n in range(100, 110)],
    )
    cleaned_df = remove_frequent_lines(docs, try_parse_url("source", lit("HOST")))
    assert values(cleaned_df.filter("removed_lines > 0"), "doc_id", "depleted") == [
        (n, False) for n in range(100, 104)
    ]


def test_edge_case_documents_pass_through_unchanged(spark):
    cleaned_df = remove_frequent_lines(
        corpus(spark, EDGE_CASE_DOCUMENTS, clashing=True)
    )
    assert Counter(values(cleaned_df)) == Counter(
        (*row, *CONFLICTING_COLUMNS, row[1], 0, 0, False) for row in EDGE_CASE_DOCUMENTS
    )
    assert remove_frequent_lines(with_text_statistics(corpus(spark, []))).count() == 0


def test_query_matches_reference_sql_without_python_udfs(spark, sample):
    result_df = queries.line_quality(spark, sample)
    assert_matches_sql(result_df, sql.LINE_QUALITY, sample)
    assert not uses_python_udf(result_df)
