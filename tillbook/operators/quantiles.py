"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from tillbook.operators.metrics import group_metrics
from tillbook.operators.running import running_totals


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute each named quantile q per group: the value at ascending rank ceil(q * n) of its n non-null values.

    Equal values are counted before the shuffle, and each group's cumulative counts are computed across many tasks.
    """
    counts = df.filter(isnotnull(value)).groupBy(*keys, value).count()
    ranked = running_totals(counts, keys, [value], {"rows": col("count")})
    conditions = {
        name: col("running_rows") >= col("total_rows") * q
        for name, q in quantiles.items()
    }
    return group_metrics(
        ranked,
        keys,
        {name: F.min(when(cond, col(value))) for name, cond in conditions.items()},
    )
