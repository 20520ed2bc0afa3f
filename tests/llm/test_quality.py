import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    LABELS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    corpus,
    generate_text,
    read_rows,
)
from tests.support import frame, values
from tillbook.llm import ngrams, queries
from tillbook.llm.corpus import read_table
from tillbook.llm.kneser_ney import UNSEEN_WORDS, perplexities, train_language_model
from tillbook.llm.quality import (
    MAX_STUTTER_SHARE,
    TOLERANCE,
    classify_quality,
    drop_low_quality,
    select_trusted_documents,
)


class ReferenceKneserNey:
    """Reference implementation of modified Kneser-Ney smoothing for texts of lowercase words."""

    def __init__(self, texts: list[str]):
        trigram_counts = Counter(
            trigram for text in texts for trigram in self.trigrams(text)
        )
        bigram_counts = Counter(trigram[1:] for trigram in trigram_counts)
        self.followers = defaultdict(dict)
        self.discounts = []
        for counts in (
            Counter(bigram[1:] for bigram in bigram_counts),
            bigram_counts,
            trigram_counts,
        ):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n = Counter(counts.values())
            can_estimate = all(n[k] for k in (1, 2, 3, 4))
            estimates = (
                [
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    for k in (1, 2, 3)
                ]
                if can_estimate
                else [0]
            )
            self.discounts.append(
                [0, *estimates] if min(estimates) > 0 else [0, 0.5, 1, 1.5]
            )

    def trigrams(self, text: str) -> list[tuple]:
        words = text.split()
        return list(zip(["|", "|", *words], ["|", *words], [*words, "|"]))

    def probability(self, word: str, context: tuple) -> float:
        lower_order_prob = (
            self.probability(word, context[1:])
            if context
            else 1 / (len(self.followers[()]) + UNSEEN_WORDS)
        )
        return self.interpolated(
            word, context, self.discounts[len(context)], lower_order_prob
        )

    def interpolated(
        self, word: str, context: tuple, discounts: list[float], lower_order_prob: float
    ) -> float:
        counts = self.followers.get(context)
        if not counts:
            return lower_order_prob
        word_count = counts.get(word, 0)
        discounted_mass = sum(discounts[min(count, 3)] for count in counts.values())
        return (
            word_count
            - discounts[min(word_count, 3)]
            + discounted_mass * lower_order_prob
        ) / sum(counts.values())

    def perplexity(self, text: str) -> float:
        probabilities = [self.probability(w, (u, v)) for u, v, w in self.trigrams(text)]
        return math.exp(-sum(map(math.log, probabilities)) / len(probabilities))


def test_tokens_split_on_character_class_and_text_boundaries():
    tokens, offsets = ngrams.split_tokens(
        pa.array(["Né, 3x!!\n\nOK", "", "on  it", " "])
    )
    assert [token.as_py().decode() for token in tokens] == [
        "Né",
        ",",
        "3x",
        "!!",
        "\n\n",
        "OK",
        "on",
        "it",
    ]
    assert offsets.tolist() == [0, 6, 6, 8, 8]


@pytest.mark.parametrize(
    ("per_shard", "per_task", "per_pass"), [(10**6, 10**7, 10**7), (250, 60, 1500)]
)
def test_sharded_perplexities_match_reference_model(
    spark, per_shard, per_task, per_pass
):
    # Skew the data: one word makes up a third of these texts, so its contexts span many shards.
    train_texts = [
        generate_text(n, 100).replace(" a", " hot a").replace(" e", " hot e")
        for n in range(40)
    ]
    reference = ReferenceKneserNey(train_texts)
    texts = [
        *train_texts[:5],
        *(generate_text(n, 80, 900) for n in range(100, 125)),
        "",
        "hot hot hot hot",
        "never seen",
    ]
    model = train_language_model(
        corpus(spark, enumerate(train_texts)), per_shard, per_pass
    )
    scored_df = perplexities(
        model,
        corpus(spark, enumerate(texts)).select("doc_id", "text"),
        per_task,
        per_pass,
    )
    assert values(scored_df, "doc_id", "n_tokens", "perplexity") == [
        (n, len(text.split()) + 1, pytest.approx(reference.perplexity(text), rel=1e-9))
        for n, text in enumerate(texts)
    ]
    unigram_probs = [
        reference.probability(word, ()) for word in reference.followers[()]
    ]
    assert sum(unigram_probs) + UNSEEN_WORDS * reference.probability(
        "never", ()
    ) == pytest.approx(1)
    assert model.distinct(1) == len(unigram_probs) and reference.discounts[2] != [
        0,
        0.5,
        1,
        1.5,
    ]


def test_rare_words_have_lower_perplexity_than_unseen_words(spark):
    train_texts = ["the often the often the often the once the"]
    model = train_language_model(corpus(spark, enumerate(train_texts)))
    docs = corpus(spark, enumerate(["the often", "the once", "the never"])).select(
        "doc_id", "text"
    )
    frequent_ppl, rare_ppl, unseen_ppl = (
        row[1] for row in values(perplexities(model, docs), "doc_id", "perplexity")
    )
    assert model.tokens == 10 and frequent_ppl < rare_ppl < unseen_ppl / 10


def test_large_vocabulary_has_no_context_collisions(spark):
    words = [f"w{n}" for n in range(120_000)]
    train_texts = [
        " ".join(words[start : start + 100]) for start in range(0, len(words), 100)
    ] * 2
    texts = [train_texts[-1], " ".join(reversed(train_texts[-1].split()))]
    model = train_language_model(corpus(spark, enumerate(train_texts)))
    scored_df = perplexities(
        model, corpus(spark, enumerate(texts)).select("doc_id", "text")
    )
    forward_ppl, reversed_ppl = (
        row[1] for row in values(scored_df, "doc_id", "perplexity")
    )
    assert forward_ppl < reversed_ppl / 1000 and model.distinct(1) == len(words) + 1
    assert [forward_ppl, reversed_ppl] == pytest.approx(
        list(map(ReferenceKneserNey(train_texts).perplexity, texts)), rel=1e-9
    )


def test_repeated_tokens_are_scored_normally_and_flagged_only_when_unexpected(spark):
    train_texts = [f"{generate_text(n, 30)} 0 0 0 0 0 0 0 0" for n in range(20)]
    texts = ["0 0 0 0 0 0 0 0", "a a a a a a a a"]
    model = train_language_model(corpus(spark, enumerate(train_texts)))
    likely_repeats, unlikely_repeats = sorted(
        perplexities(
            model, corpus(spark, enumerate(texts)).select("doc_id", "text")
        ).collect()
    )
    assert [likely_repeats.perplexity, unlikely_repeats.perplexity] == pytest.approx(
        list(map(ReferenceKneserNey(train_texts).perplexity, texts))
    )
    assert likely_repeats.perplexity < 3 and (
        likely_repeats.n_stutters,
        unlikely_repeats.n_stutters,
    ) == (0, 7)


def test_held_out_perplexity_matches_leave_one_out_reference(spark):
    train_texts = [
        *(generate_text(n, 60, 40) for n in range(20)),
        generate_text(0, 60, 40),
        "",
    ]
    reference = ReferenceKneserNey(train_texts)
    expected = []
    for text in train_texts:
        leave_one_out = ReferenceKneserNey(
            [other for other in train_texts if other != text]
        )
        leave_one_out.discounts = reference.discounts
        leave_one_out.followers[()] = (
            dict.fromkeys(reference.followers[()], 0) | leave_one_out.followers[()]
        )
        expected.append(pytest.approx(leave_one_out.perplexity(text), rel=1e-9))
    model = train_language_model(corpus(spark, enumerate(train_texts)))
    scored_df = perplexities(
        model,
        corpus(spark, enumerate([*train_texts, "never seen"])).select("doc_id", "text"),
    )
    assert values(scored_df, "doc_id", "held_out") == list(enumerate([*expected, None]))


def test_rejects_spam_even_when_near_duplicates_dominate_a_language(spark):
    # The spam is synthetic test data.
    spam_rows = [(n, "BUY!! NOW!! " * 30 + str(n), "en") for n in range(100, 300)]
    clean_rows = [(n, generate_text(n, 200), "en") for n in range(45)]
    classified_df = classify_quality(
        corpus(spark, clean_rows + spam_rows), corpus(spark, clean_rows[:40])
    )
    assert values(classified_df.filter("kept"), "doc_id") == [(n,) for n in range(45)]


def test_trusts_documents_only_when_all_labels_are_good(spark, either_join):
    labels = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, None),
        (3, 1, 1),
        (4, 0, 0),
        (5, None, 0),
        (6, 1, 0),
        (6, 0, 0),
        (None, 1),
    ]
    docs = corpus(spark, [(n, "text") for n in [*range(8), None]])
    assert values(
        select_trusted_documents(docs, frame(spark, labels, LABELS_SCHEMA)), "doc_id"
    ) == [(1,), (2,)]


def test_predicts_held_out_labels(spark, sample):
    docs, labels_df = (
        read_table(spark, sample, name) for name in ("documents", "labels")
    )
    classified_df = classify_quality(
        docs, select_trusted_documents(docs, labels_df.filter("doc_id % 3 > 0"))
    )
    confusion_matrix = Counter(
        values(
            classified_df.join(labels_df.filter("doc_id % 3 = 0"), "doc_id"),
            "quality",
            "kept",
        )
    )
    assert (
        confusion_matrix[1, True] > 50 * confusion_matrix[1, False]
        and confusion_matrix[0, False] > 9 * confusion_matrix[0, True]
    )


def test_query_derives_language_thresholds_from_held_out_trusted_texts(spark, sample):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample, "documents")}
    trusted_ids = {
        row["doc_id"]
        for row in read_rows(sample, "labels")
        if row["quality"] and not row["toxic"]
    }
    rows = queries.document_perplexity(spark, sample).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    trusted_df = read_table(spark, sample, "documents").filter(
        f"doc_id IN {tuple(trusted_ids)}"
    )
    scored_rows = perplexities(train_language_model(trusted_df), trusted_df).collect()
    for lang, threshold in {(row.lang, row.threshold) for row in rows}:
        held_out_by_text = {
            texts[row.doc_id]: row.held_out for row in scored_rows if row.lang == lang
        }
        assert threshold == pytest.approx(
            TOLERANCE
            * sorted(held_out_by_text.values())[(len(held_out_by_text) - 1) // 2],
            rel=0.004,
        )
    for row in rows:
        assert row.kept == (
            row.perplexity <= row.threshold
            and row.n_stutters <= MAX_STUTTER_SHARE * row.n_tokens
        )


def test_filters_edge_case_documents_and_preserves_columns(spark):
    # The spam is synthetic test data and shares its ID with a clean document.
    spam_row = (2, "BUY!! NOW!! " * 30, "en", "web")
    clean_rows = [(n, generate_text(n, 90), "en", "web") for n in range(100, 110)]
    trusted_df = corpus(
        spark, [(n, generate_text(n, 200)) for n in range(200, 240)] + [(None, None)]
    )
    docs = corpus(
        spark, [*EDGE_CASE_DOCUMENTS, *clean_rows, spam_row, spam_row], clashing=True
    )
    retained_counts = Counter(values(drop_low_quality(docs, trusted_df)))
    gibberish_rows = [EDGE_CASE_DOCUMENTS[10], EDGE_CASE_DOCUMENTS[12]]
    assert retained_counts == Counter(
        (*row, *CONFLICTING_COLUMNS)
        for row in EDGE_CASE_DOCUMENTS + clean_rows
        if row not in gibberish_rows
    )


def test_keeps_all_documents_when_trusted_corpus_is_empty(spark):
    classified_df = classify_quality(
        corpus(spark, EDGE_CASE_DOCUMENTS), corpus(spark, [])
    )
    assert values(classified_df, "threshold", "kept") == [(None, True)] * len(
        EDGE_CASE_DOCUMENTS
    )
