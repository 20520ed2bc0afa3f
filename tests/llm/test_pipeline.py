from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    LABELS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    corpus,
    reference_token_ids,
    generate_text,
    read_rows,
    split_words,
)
from tests.support import frame
from tillbook.llm.pii import find_pattern_spans
from tillbook.llm.settings import PACKING_TOKENIZER


def read_stage_outputs(spark, data_dir, out_dir) -> list[list]:
    corpus_pipeline.run(spark, str(data_dir), out_dir)
    return [
        spark.read.parquet(str(out_dir / name)).collect()
        for name, _ in corpus_pipeline.STAGES
    ]


def assert_all_packed(mixed_rows, segments) -> None:
    packed_counts = Counter()
    expected_counts = Counter()
    for segment in segments:
        packed_counts[segment.doc_id] += segment.length
    for row in mixed_rows:
        expected_counts[row.doc_id] += len(
            reference_token_ids(row.text, *PACKING_TOKENIZER)
        )
    assert packed_counts == expected_counts


def test_each_stage_transforms_previous_stage_output(spark, sample, tmp_path):
    docs_by_id = {row["doc_id"]: row for row in read_rows(sample, "documents")}
    quality_by_id = {
        row["doc_id"]: row["quality"] for row in read_rows(sample, "labels")
    }
    filtered, deduplicated, redacted, mixed, segments = read_stage_outputs(
        spark, sample, tmp_path
    )

    retained_counts = Counter(quality_by_id.get(row.doc_id) for row in filtered)
    label_counts = Counter(quality_by_id.values())
    assert (
        retained_counts[1] > 0.99 * label_counts[1]
        and retained_counts[0] < 0.1 * label_counts[0]
    )
    assert all(row.asDict() == docs_by_id[row.doc_id] for row in filtered)

    assert set(deduplicated) < set(filtered) and len(
        {row.text for row in deduplicated}
    ) == len(deduplicated) > 0.85 * len(filtered)

    assert sorted(row.doc_id for row in redacted) == sorted(
        row.doc_id for row in deduplicated
    )
    assert any(find_pattern_spans(row.text) for row in deduplicated) and not any(
        find_pattern_spans(row.text) for row in redacted
    )
    assert all(row.n_chars == len(row.text) for row in redacted)
    assert len(set(redacted) & set(deduplicated)) > 0.85 * len(deduplicated)

    word_counts = [
        sum(len(split_words(row.text)) for row in rows) for rows in (mixed, redacted)
    ]
    assert set(mixed) <= set(redacted) and word_counts[0] == pytest.approx(
        1.5 * word_counts[1], rel=0.01
    )
    assert_all_packed(mixed, segments)


@pytest.mark.parametrize("rows", [[], EDGE_CASE_DOCUMENTS], ids=["empty", "odd"])
def test_all_stages_handle_edge_case_and_empty_corpora(spark, rows, tmp_path):
    trusted_rows = [
        (n, generate_text(n, 200), "en", "web") for n in range(200, 230) if rows
    ]
    corpus(spark, rows + trusted_rows, clashing=True).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    frame(spark, [(row[0], 1) for row in trusted_rows], LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    *stage_outputs, segments = read_stage_outputs(spark, tmp_path, tmp_path / "out")
    for stage_rows in stage_outputs:
        assert bool(stage_rows) == bool(rows) and set(stage_rows) <= {
            (*row, *CONFLICTING_COLUMNS) for row in rows + trusted_rows
        }
    assert len(set(stage_outputs[1])) == len(stage_outputs[1])
    assert_all_packed(stage_outputs[-1], segments)
