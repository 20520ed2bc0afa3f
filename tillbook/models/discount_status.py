"""Estimate the probability that an order with unknown discount status was discounted.

Many orders have no status, which makes any discount analysis uncertain. The model assigns each a probability
without changing its label. It is a two-stage logistic regression. The context features (category, channel,
month, etc.) have low cardinality, so MLlib fits them on counts aggregated by context. The number of customers
grows with the data, so per-customer offsets stay in a DataFrame. Sales are scored by joining to both.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct, FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    avg,
    coalesce,
    col,
    count,
    exp,
    explode,
    isnotnull,
    lit,
    unwrap_udt,
    weekday,
    when,
    zeroifnull,
)

from tillbook.functions.money import ratio
from tillbook.operators.joins import Lookup, lookup_join
from tillbook.operators.metrics import group_metrics, table_totals
from tillbook.schema import NO, UNKNOWN, YES
from tillbook.workspace import pin

CONTEXT_FEATURES = ("category", "location", "payment_method", "month", "weekday")

# Feature hashing keeps the model size fixed regardless of cardinality and gives unseen values no weight.
HASHED_FEATURES = 2**14

# Prior precision (inverse variance) of the customer offsets; shrinks customers with few orders towards zero.
CUSTOMER_SHRINKAGE = 3.0


def _is_yes() -> Column:
    return (col("discount_applied") == YES).cast("double")


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _fit_context_log_odds(counts: DataFrame) -> DataFrame:
    """Fit on the labelled counts and return ``log_odds`` for every context, including unlabelled ones."""
    hasher = FeatureHasher(numFeatures=HASHED_FEATURES, outputCol="features")
    featurized = (
        hasher.setInputCols(CONTEXT_FEATURES)
        .setCategoricalCols(["month", "weekday"])
        .transform(counts)
    )
    model = LogisticRegression(weightCol="orders", regParam=0.01, tol=1e-4).fit(
        featurized.filter(isnotnull("label"))
    )

    # Send only the coefficients to executors: the model references its session, which is not always serializable.
    scaler = ElementwiseProduct(
        scalingVec=model.coefficients.toArray(), inputCol="features", outputCol="terms"
    )
    log_odds = aggregate(
        unwrap_udt("terms")["values"],
        lit(model.intercept),
        lambda acc, term: acc + term,
    )
    return group_metrics(
        scaler.transform(featurized),
        CONTEXT_FEATURES,
        {"log_odds": any_value(log_odds)},
    )


def score_discount_status(sales: DataFrame, holdout_start: date) -> DataFrame:
    """Train on sales with a known status before ``holdout_start`` and score the remaining sales.

    Adds ``role`` (``'unknown'`` or ``'holdout'``), ``p_yes``, and ``p_baseline``, which is the
    share of discounted orders for the sale's category in the training set.
    """
    status = col("discount_applied")
    is_train = status.isin(YES, NO) & (col("transaction_date") < holdout_start)
    dataset = sales.withColumns(
        {"weekday": weekday("transaction_date"), "label": when(is_train, _is_yes())}
    )

    label, orders = col("label"), col("orders")
    yes_share = ratio(F.sum(label * orders), F.sum(when(label.isNotNull(), orders)))
    counts = pin(
        group_metrics(dataset, [*CONTEXT_FEATURES, "label"], {"orders": count("*")}),
        yes_share=yes_share,
    )
    overall_share = counts.metrics["yes_share"]
    p_yes = prior = lit(0.5 if overall_share is None else overall_share)

    category_shares = group_metrics(
        counts.frame, ["category"], {"category_share": yes_share}
    )
    to_score = lookup_join(
        dataset.filter(~is_train), Lookup(category_shares, ["category"], counts.small)
    )
    if overall_share not in (None, 0, 1):
        contexts = Lookup.measured(
            _fit_context_log_odds(counts.frame), CONTEXT_FEATURES
        )
        # Take one penalized Newton step per customer, starting from the context-only prediction.
        p_context = _sigmoid(col("log_odds"))
        offset = F.sum(label - p_context) / (
            F.sum(p_context * (1 - p_context)) + CUSTOMER_SHRINKAGE
        )
        offsets = group_metrics(
            lookup_join(dataset.filter(is_train), contexts),
            ["customer_id"],
            {"offset": offset},
        )
        to_score = lookup_join(
            lookup_join(to_score, contexts), Lookup.measured(offsets, ["customer_id"])
        )
        p_yes = _sigmoid(col("log_odds") + zeroifnull("offset"))

    return to_score.select(
        *sales.columns,
        when(status == UNKNOWN, "unknown").otherwise("holdout").alias("role"),
        p_yes.alias("p_yes"),
        coalesce("category_share", prior).alias("p_baseline"),
    )


def holdout_error(scored: DataFrame) -> DataFrame:
    """Compute the mean squared error of the model and of the category baseline on the holdout set."""
    metrics = {
        "holdout_orders": count("*"),
        "model_error": avg((col("p_yes") - _is_yes()) ** 2),
        "baseline_error": avg((col("p_baseline") - _is_yes()) ** 2),
    }
    return table_totals(scored.filter("role = 'holdout'"), metrics)


def discount_recheck(sales: DataFrame, scored: DataFrame) -> DataFrame:
    """Compare mean order value with and without a discount, on two bases, to test sensitivity to unknown statuses.

    ``'stated'`` uses only known statuses. ``'apportioned'`` also includes each unknown order in both
    groups, weighted by its predicted probability.
    """
    known = sales.filter(col("discount_applied") != UNKNOWN)
    orders = known.select(
        "total_spent",
        _is_yes().alias("p_yes"),
        lit(["stated", "apportioned"]).alias("bases"),
    )
    unknown = scored.filter("role = 'unknown'").select(
        "total_spent", "p_yes", lit(["apportioned"]).alias("bases")
    )

    metrics = {}
    for status, weight in (("yes", col("p_yes")), ("no", 1 - col("p_yes"))):
        metrics[f"orders_{status}"] = F.sum(weight)
        metrics[f"mean_{status}"] = ratio(
            F.sum(weight * col("total_spent")), F.sum(weight)
        )
    metrics["lift_pct"] = (ratio(metrics["mean_yes"], metrics["mean_no"]) - 1) * 100
    return group_metrics(
        orders.unionByName(unknown).withColumn("basis", explode("bases")),
        ["basis"],
        metrics,
    )
