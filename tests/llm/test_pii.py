import hashlib
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    corpus,
    generate_text,
    read_rows,
)
from tests.support import frame, values
from tillbook.llm import queries
from tillbook.llm.crf import Span, likelihood_gradient, viterbi
from tillbook.llm.pii import (
    find_personal_data,
    find_pattern_spans,
    redact_personal_data,
    train_detector,
)
from tillbook.llm.pii_examples import SPANS_TYPE, generate_examples
from tillbook.llm.word_shapes import tokenize

# All names, addresses, numbers and credentials in this file are synthetic test data.
FRAGMENTS = [
    *"a@.._-+ (9",
    "0",
    "12",
    "255.",
    "256.",
    "b.c",
    "4111 1111 1111 1111",
    "+1 555",
    "é",
]
LABELLED_SCHEMA = f"text string, spans {SPANS_TYPE}"


def reference_spans(text: str) -> list[tuple]:
    def extract_digits(match: str) -> list[int]:
        return [int(char) for char in match if char.isdigit()]

    def is_luhn_valid(match: str) -> bool:
        doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
        return (
            sum(
                doubled[digit] if i % 2 else digit
                for i, digit in enumerate(extract_digits(match)[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 13 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(match),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    candidates = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span())
        for kind, match, is_valid in candidates
        if is_valid(match[0])
    ]


def path_score(emissions, path, transitions) -> float:
    return sum(
        token_scores[label] + transitions[prev_label, label]
        for token_scores, prev_label, label in zip(emissions, (0, *path), path)
    )


class TestPatterns:
    @settings(max_examples=500, deadline=None)
    @given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
    def test_spans_match_reference_regexes(self, text):
        assert find_pattern_spans(text) == reference_spans(text)

    def test_finds_adjacent_matches(self):
        text = "a@b.c_d@e.f 0001.2.3.04 1.2.3.256.1.1.1"
        assert (
            find_pattern_spans(text)
            == reference_spans(text)
            == [("email", 0, 5), ("email", 5, 11), ("ip", 12, 23)]
        )

    def test_long_runs_take_linear_time(self):
        assert (
            find_pattern_spans(
                "a" * 500_000 + " @ " + "7" * 500_000 + " 1.1.1." + "9" * 9000
            )
            == []
        )


class TestModel:
    def test_viterbi_matches_brute_force(self):
        rng = np.random.default_rng(0)
        emissions = rng.normal(size=(13, 3))
        transitions = rng.normal(size=(3, 3))
        starts = [0, 1, 6, 8]
        expected = []
        for sequence in np.split(emissions, starts[1:]):
            paths = product(range(3), repeat=len(sequence))
            expected += max(
                paths,
                key=lambda path: path_score(sequence, path, transitions)
                + transitions[path[-1], 0],
            )
        assert viterbi(emissions, np.array(starts), transitions).tolist() == expected

    def test_likelihood_gradient_matches_finite_difference(self):
        rng = np.random.default_rng(1)
        true_labels = (2, 0, 1, 1)
        params = rng.normal(size=(4, 3)), rng.normal(size=(3, 3))

        def log_likelihood(emissions, transitions) -> float:
            path_scores = [
                path_score(emissions, path, transitions)
                for path in product(range(3), repeat=4)
            ]
            return path_score(
                emissions, true_labels, transitions
            ) - np.logaddexp.reduce(path_scores)

        gradients = likelihood_gradient(
            params[0][:, None], np.array(true_labels)[:, None], params[1]
        )
        perturbations = [1e-6 * rng.normal(size=param.shape) for param in params]
        delta = log_likelihood(*map(np.add, params, perturbations)) - log_likelihood(
            *params
        )
        assert delta == pytest.approx(
            sum(map(np.vdot, gradients, perturbations)), rel=1e-4
        )

    def test_pruned_decoding_matches_full_viterbi(self, detector):
        tokens = tokenize(
            [
                " ".join(text for text, _ in generate_examples(40, seed))
                for seed in range(10, 30)
            ]
        )
        positions = np.flatnonzero(~tokens.breaks)
        emissions = detector.emissions(tokens, detector._words(tokens), positions)
        expected_labels = viterbi(
            emissions,
            np.flatnonzero(np.diff(positions, prepend=0) > 1),
            detector.transitions,
        )
        assert (
            expected_labels.any()
            and (detector.decode(tokens)[positions] == expected_labels).all()
        )

    def test_precision_and_recall_on_held_out_examples(self, detector):
        texts, labelled_spans = zip(*generate_examples(1500, seed=1))
        span_lists = labelled_spans, detector.find(texts)
        expected, predicted = (
            {(i, span) for i, text_spans in enumerate(spans) for span in text_spans}
            for spans in span_lists
        )
        assert len(expected & predicted) > 0.95 * len(expected) and len(
            expected & predicted
        ) > 0.95 * len(predicted)

    def test_learns_new_entity_type_despite_invalid_training_rows(self, spark):
        prefixes = {
            n: f"room {n} {generate_text(n, n % 3)} badge " for n in range(100, 300)
        }
        rows = [
            (
                f"{prefix}Q{n} {generate_text(n, n % 4)}",
                [("badge", len(prefix), len(prefix) + 4)],
            )
            for n, prefix in prefixes.items()
        ]
        rows += [
            (None, [("badge", 0, 1)]),
            ("", None),
            ("plain", [None, ("badge", 3, 99), (None, 0, 1)]),
        ]
        model = train_detector(frame(spark, rows, LABELLED_SCHEMA))
        assert model.find(["my badge Q777", "room 777"]) == [[Span("badge", 9, 13)], []]
        assert train_detector(frame(spark, [], LABELLED_SCHEMA)).find(
            ["my badge Q777", ""]
        ) == [[], []]


class TestDocuments:
    def test_spans_use_code_point_offsets_and_overlaps_are_redacted_once(
        self, spark, detector
    ):
        text = "😀 é ask Dr. Maria Quolt at jo@mail.example.org or\nuse password=9f8e7d6c5b4a3f2e on +1.20.255.123"
        (row,) = find_personal_data(corpus(spark, [(1, text)]), detector).collect()
        assert [(span.kind, text[span.start : span.end]) for span in row.spans] == [
            ("email", "jo@mail.example.org"),
            ("ip", "1.20.255.123"),
            ("phone", "+1.20.255.123"),
            ("person", "Maria Quolt"),
            ("secret", "9f8e7d6c5b4a3f2e"),
        ]
        assert (
            row.redacted_text
            == "😀 é ask Dr. [PERSON] at [EMAIL] or\nuse password=[SECRET] on [PHONE]"
        )

    def test_preserves_edge_case_documents_and_scans_long_texts_in_full(
        self, spark, detector
    ):
        long_text = EDGE_CASE_DOCUMENTS[9][1]
        docs = corpus(
            spark,
            [*EDGE_CASE_DOCUMENTS, (9, f"{long_text} call 415-555-0132", "en", "web")],
            clashing=True,
        )
        expected = [
            *EDGE_CASE_DOCUMENTS,
            (9, f"{long_text} call [TELEPHONE]", "en", "web"),
        ]
        assert Counter(values(redact_personal_data(docs, detector))) == Counter(
            (*row, *CONFLICTING_COLUMNS) for row in expected
        )
        assert find_personal_data(docs, detector).filter("size(spans) > 0").count() == 1
        assert redact_personal_data(corpus(spark, []), detector).count() == 0

    def test_query_reports_all_pattern_matches_with_few_false_positives(
        self, spark, sample
    ):
        texts = {row["doc_id"]: row["text"] for row in read_rows(sample, "documents")}
        rows = queries.personal_data(spark, sample).collect()
        assert len(rows) == len(texts)
        for row in rows:
            spans = reference_spans(texts[row.doc_id])
            serialized_spans = ",".join("%s:%d:%d" % span for span in spans)
            kinds = [span[0] for span in spans]
            assert row[1:5] == tuple(map(kinds.count, ["email", "ip", "card", "phone"]))
            assert row.base_sha256 == hashlib.sha256(
                serialized_spans.encode()
            ).hexdigest() and row.spans.startswith(serialized_spans)
            assert "secret" in row.spans or ' token = "' not in texts[row.doc_id]
        assert (
            sum(
                bool(row.spans)
                for row in rows
                if not re.search("[0-9@]", texts[row.doc_id])
            )
            <= 2
        )
