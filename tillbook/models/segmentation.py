"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    datediff,
    lit,
    ln,
    stddev_pop,
    struct,
    unix_date,
)

from tillbook.reports.measures import avg_order_value, summarize
from tillbook.session import run_concurrently
from tillbook.workspace import pin

# K-means has converged when no centroid moves by more than this many standard deviations.
TOLERANCE = 0.002
MAX_ITERATIONS = 10_000


class NotConvergedError(Exception):
    """Raised when no k-means run converges within the iteration limit."""


def customer_segments(
    sales: DataFrame, k: int = 4, starts: int = 4, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Assign each customer a ``segment`` from 0 to ``k - 1`` by running k-means on all customers.

    Order count and order value are log-transformed so that walk-in and trade accounts do not dominate
    the scale, and all features are standardised. Segments are numbered by descending purchase frequency.
    """
    features = {
        "frequency": ln("orders"),
        "value": ln("avg_order_value"),
        "recency": unix_date("last_date"),
    }
    customers = pin(
        summarize(sales, "customer_id").select(
            "customer_id", "orders", avg_order_value(), "last_date"
        ),
        latest=F.max("last_date"),
        **{name: _feature_stats(feature) for name, feature in features.items()},
    )
    feature_stats = [
        (feature, customers.metrics[name]) for name, feature in features.items()
    ]
    z_scores = [
        (feature - stats.mean) / stats.deviation
        for feature, stats in feature_stats
        if stats.varies
    ]
    if z_scores:
        features_df = customers.frame.withColumn(
            "features", array_to_vector(array(*z_scores))
        )
        segmented = _fit_best_kmeans(features_df, k, starts, max_iterations)
    else:
        segmented = customers.frame.withColumn("segment", lit(0))
    idle_days = datediff(lit(customers.metrics["latest"]), "last_date")
    return segmented.select(
        "customer_id",
        "orders",
        "avg_order_value",
        idle_days.alias("idle_days"),
        "segment",
    )


def _feature_stats(feature: Column) -> Column:
    varies = F.min(feature) < F.max(feature)
    return struct(
        avg(feature).alias("mean"),
        stddev_pop(feature).alias("deviation"),
        varies.alias("varies"),
    )


def _fit_best_kmeans(
    df: DataFrame, k: int, starts: int, max_iterations: int
) -> DataFrame:
    """Add ``segment`` from the best of several k-means runs, since one run can end in a poor local optimum."""
    estimators = (
        KMeans(k=k, seed=seed, initSteps=4, maxIter=max_iterations, tol=TOLERANCE)
        for seed in range(starts)
    )
    models = run_concurrently(
        df.sparkSession, *(partial(estimator.fit, df) for estimator in estimators)
    )
    converged = [model for model in models if model.summary.numIter < max_iterations]
    if not converged:
        raise NotConvergedError(
            f"the segments were still moving after {max_iterations} iterations"
        )
    best_model = min(converged, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = lit(
        [sorted(centroids, reverse=True).index(centroid) for centroid in centroids]
    )
    return best_model.transform(df).withColumn(
        "segment", segment_ids[col("prediction")]
    )
