"""Filter out documents with high perplexity under a language model trained on trusted text.

Perplexity varies by language, so each language's threshold is a quantile of its trusted documents' held-out
perplexities, multiplied by a tolerance. Untrusted documents cannot inflate it. The defaults reject only documents
far above the typical trusted perplexity, so very little of a clean corpus is dropped.

Repeating a common word yields a low perplexity, so such repetitions (``n_stutters``) are also reported and checked.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, exp, expr, lit, ln, max_by, struct, when

from tillbook.llm.corpus import row_key, exclude_rows
from tillbook.llm.kneser_ney import perplexities, train_language_model
from tillbook.operators.joins import Lookup, lookup_join
from tillbook.workspace import pin, store

QUANTILE = 0.5
TOLERANCE = 20.0
MAX_STUTTER_SHARE = 0.2

# Quantiles are computed from a histogram of all log-perplexities, which overestimates them by less than 0.4%.
_BINS_PER_NAT = 256


def select_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` of documents labelled ``quality`` 1 and never labelled 0 or ``toxic``."""
    doc_labels = labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("toxic").alias("toxic")
    )
    trusted_ids = pin(
        doc_labels.filter((col("quality") == 1) & ~col("toxic").eqNullSafe(1)).select(
            "doc_id"
        )
    )
    trusted_docs = docs.select("doc_id", "text").join(
        trusted_ids.for_join(), "doc_id", "left_semi"
    )
    return trusted_docs if trusted_ids.small else store(trusted_docs, "trusted")


def classify_quality(
    docs: DataFrame,
    trusted_docs: DataFrame,
    quantile: float = QUANTILE,
    tolerance: float = TOLERANCE,
    max_repetition_ratio: float = MAX_STUTTER_SHARE,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_tokens``, ``perplexity``, ``n_stutters``, ``threshold`` and ``kept`` per row.

    A row is kept if its perplexity is within its language's threshold and its fraction of repeated tokens is at most
    ``max_repetition_ratio``.

    The model is trained on all of ``trusted_docs``. To avoid leakage, a document with a trusted id and text
    contributes its leave-one-out perplexity to the quantile. A language with no such documents falls back to the
    quantile of all its documents. Texts are deduplicated for the quantile, but every document is still classified.
    If ``trusted_docs`` is empty, there is no threshold and all rows are kept.

    The threshold is inclusive. A null language forms its own group, a null text is scored as an empty string, and
    long texts are not truncated. Duplicate rows produce duplicate results, other columns are ignored, and an empty
    corpus returns no rows.
    """
    if not 0 < quantile <= 1:
        raise ValueError("the quantile has to be above 0 and at most 1")
    model = train_language_model(trusted_docs)
    texts = docs.select(
        _document_key().alias("row"), struct("lang").alias("language"), "text"
    )
    scores = perplexities(model, texts)
    trusted_ids = trusted_docs.select(col("doc_id").alias("known_id")).distinct()
    flagged_df = scores.join(trusted_ids, col("row.doc_id") == col("known_id"), "left")
    flagged_df = flagged_df.withColumn(
        "trusted", col("known_id").isNotNull() & col("held_out").isNotNull()
    )
    thresholds = _quantiles(flagged_df, quantile).select(
        "language", (col("quantile") * tolerance).alias("threshold")
    )
    thresholds = thresholds.filter(lit(model.texts > 0))
    has_low_repetition = col("n_stutters") <= col("n_tokens") * max_repetition_ratio
    keep = (
        col("threshold").isNull()
        | (col("perplexity") <= col("threshold")) & has_low_repetition
    )
    return lookup_join(scores, Lookup.measured(thresholds, ["language"])).select(
        "row.doc_id",
        "language.lang",
        "n_tokens",
        "perplexity",
        "n_stutters",
        "threshold",
        keep.alias("kept"),
        "row",
    )


def drop_low_quality(
    docs: DataFrame,
    trusted_docs: DataFrame,
    quantile: float = QUANTILE,
    tolerance: float = TOLERANCE,
    max_repetition_ratio: float = MAX_STUTTER_SHARE,
) -> DataFrame:
    """Drop the rows rejected by ``classify_quality``, leaving all columns unchanged."""
    classified_df = classify_quality(
        docs, trusted_docs, quantile, tolerance, max_repetition_ratio
    )
    return exclude_rows(docs, _document_key(), classified_df.filter(~col("kept")))


def _document_key() -> Column:
    return row_key(col("lang"))


def _quantiles(scores: DataFrame, quantile: float) -> DataFrame:
    """Compute the perplexity quantile per language, using trusted documents where available.

    Each task's partial aggregate is a histogram of a few thousand bins, regardless of the number of documents.
    """
    perplexity = when(col("trusted"), col("held_out")).otherwise(col("perplexity"))
    bin_index = ceil(ln(perplexity) * _BINS_PER_NAT + 1e-6)
    bins = scores.select("language", "trusted", "row.digest", bin_index.alias("bin"))
    quantile_bin = expr(
        f"percentile_disc({float(quantile)}D) WITHIN GROUP (ORDER BY bin)"
    )
    stats = (
        bins.distinct()
        .groupBy("language", "trusted")
        .agg(exp(quantile_bin / _BINS_PER_NAT).alias("quantile"))
    )
    return stats.groupBy("language").agg(
        max_by("quantile", "trusted").alias("quantile")
    )
