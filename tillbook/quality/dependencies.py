"""Validate the functional dependencies that recovery relies on, and discover others."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    count,
    count_if,
    explode,
    grouping,
    isnotnull,
    lit,
    split,
    when,
    zeroifnull,
)

from tillbook.cleaning.recovery import aggregate_donors
from tillbook.functions.money import percent, price_key
from tillbook.functions.text import join_matching_names
from tillbook.operators.checks import all_of, check_dependency
from tillbook.operators.metrics import group_metrics
from tillbook.schema import NUMBER_FIELDS
from tillbook.workspace import pin

CANDIDATE_FIELDS = ("category", "item", *NUMBER_FIELDS)


def find_lookup_conflicts(records: DataFrame) -> DataFrame:
    """List items with multiple prices, and prices that map to multiple items within a category.

    Recovery silently resolves both using the first donor; ``disagreeing`` counts the donors that conflict with it.
    """
    donors = pin(
        aggregate_donors(records).withColumn(
            "price_per_unit", price_key(col("price_per_unit"))
        )
    ).frame
    with_category = donors.filter(isnotnull("category"))
    price_conflicts = check_dependency(
        donors, ["item"], "price_per_unit", "row_no", weight="donors"
    )
    item_conflicts = check_dependency(
        with_category, ["category", "price_per_unit"], "item", "row_no", weight="donors"
    )
    conflicts = price_conflicts.withColumn(
        "dependency", lit("item_fixes_price")
    ).unionByName(
        item_conflicts.withColumn("dependency", lit("category_price_fixes_item")),
        allowMissingColumns=True,
    )
    return conflicts.selectExpr(
        "dependency",
        "item",
        "category",
        "price_per_unit",
        "distinct_values",
        "row_count AS donors",
        "disagreeing",
        "row_no AS first_row_no",
    )


def discover_dependencies(
    records: DataFrame, fields: Sequence[str] = CANDIDATE_FIELDS, max_width: int = 2
) -> DataFrame:
    """Measure how well each set of up to ``max_width`` fields determines each other field.

    Each candidate uses the rows where all of its fields are non-null. ``agreeing_rows`` counts the rows with their
    determinant's most frequent dependent value. The records are scanned once, and candidates that involve
    the same fields, such as item -> price and price -> item, share one count of their combinations.
    """
    subsets = [
        subset
        for width in range(2, max_width + 2)
        for subset in combinations(fields, width)
    ]
    non_null_fields = join_matching_names({name: isnotnull(name) for name in fields})

    # Explode each combination into one row per dependent field, then null that field to leave the determinant.
    exploded = _count_combinations(records, fields, subsets).withColumn(
        "dependent", explode(split(non_null_fields, ","))
    )
    keys = exploded.withColumns(
        {name: when(col("dependent") != name, col(name)) for name in fields}
    )
    per_key = group_metrics(
        keys,
        [*fields, "dependent"],
        {"all": F.sum("records"), "agreeing": F.max("records"), "variants": count("*")},
    ).withColumn("determinant", non_null_fields)

    row_count = zeroifnull(F.sum("all"))
    agreeing_rows = zeroifnull(F.sum("agreeing"))
    metrics = {
        "row_count": row_count,
        "key_count": count("variants"),
        "conflicting_keys": count_if(col("variants") > 1),
        "agreeing_rows": agreeing_rows,
        "agreement_pct": percent(agreeing_rows, row_count),
    }
    candidates = per_key.unionByName(
        _candidate_dependencies(records.sparkSession, subsets), allowMissingColumns=True
    )
    return group_metrics(candidates, ["determinant", "dependent"], metrics)


def _count_combinations(
    records: DataFrame, fields: Sequence[str], subsets: Sequence[Sequence[str]]
) -> DataFrame:
    """Count records per combination of non-null values in each subset. Fields outside the subset are null."""
    distinct = group_metrics(records, fields, {"records": count("*")})
    complete = all_of(isnotnull(name) | (grouping(name) == 1) for name in fields)
    counts = distinct.groupingSets(subsets, *fields).agg(
        F.sum("records").alias("records"), complete.alias("stated")
    )
    return counts.filter("stated")


def _candidate_dependencies(
    spark: SparkSession, subsets: Sequence[Sequence[str]]
) -> DataFrame:
    """List all (determinant, dependent) pairs so that candidates with no rows are still reported."""
    subsets_df = spark.range(1, numPartitions=1).select(
        explode(lit([",".join(subset) for subset in subsets]))
    )
    subset_fields = split("col", ",")
    return subsets_df.withColumn("dependent", explode(subset_fields)).select(
        array_join(array_remove(subset_fields, col("dependent")), ",").alias(
            "determinant"
        ),
        "dependent",
    )
