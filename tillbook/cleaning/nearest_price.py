"""Impute missing prices from each item's nearest sale by date, for exports that span price changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    isnotnull,
    isnull,
    last,
    lit,
    min_by,
    struct,
    unix_date,
    when,
)

from tillbook.cleaning.recovery import RecoveryLookups, is_donor
from tillbook.operators.columns import all_not_null, solve_product
from tillbook.operators.joins import Lookup, lookup_join
from tillbook.operators.metrics import group_metrics
from tillbook.schema import NUMBER_FIELDS

# Epoch day used for null dates. It sorts before any real date.
_NULL_DATE_SENTINEL = -(2**31)


def recover_price_as_of(df: DataFrame, order_by: str = "row_no") -> DataFrame:
    """Recover values like ``recover_missing``, but take each missing price from the item's nearest donor by date.

    Ties go to the earlier date, then to the first donor on that date. If the record or all of the item's donors
    have no date, the item's first donor is used. ``price_source`` is ``stated``, ``nearest``, ``first``,
    ``derived`` or ``none``, and ``donor_<order_by>`` identifies the donor. Materialise the input first, since
    it is read several times.
    """
    dated_df = df.withColumn(
        "day", coalesce(unix_date("transaction_date"), lit(_NULL_DATE_SENTINEL))
    )
    price = col("price_per_unit")
    donor_match = col("loan")
    joined_df = lookup_join(
        dated_df,
        Lookup.measured(_find_nearest_donors(dated_df, order_by), ["item", "day"]),
        needed=price.isNull(),
    )
    priced_df = joined_df.withColumns(
        {
            "price_per_unit": coalesce(price, donor_match.donor.price),
            "price_source": when(price.isNull(), donor_match.source).otherwise(
                "stated"
            ),
            f"donor_{order_by}": when(price.isNull(), donor_match.donor.place),
        }
    )
    derived_df = solve_product(priced_df.drop("day", "loan"), *NUMBER_FIELDS)
    price_source = coalesce(
        "price_source", when(price.isNull(), "none").otherwise("derived")
    )
    filled_df = RecoveryLookups.learn(df, order_by).fill_items(derived_df)
    return filled_df.withColumns(
        {"price_source": price_source, "recoverable": all_not_null(NUMBER_FIELDS)}
    )


def _find_nearest_donors(dated_df: DataFrame, order_by: str) -> DataFrame:
    """Return the nearest donor for each item and day that has a missing price.

    Aggregating to one row per item and day first bounds each window partition by the date range, even for hot keys.
    """
    donor_position = when(is_donor(), col(order_by))
    first_donor_aggs = {
        "place": F.min(donor_position),
        "price": min_by("price_per_unit", donor_position),
    }
    missing_price_agg = {"wanted": bool_or(isnull("price_per_unit"))}
    daily_df = group_metrics(
        dated_df.filter(isnotnull("item")),
        ["item", "day"],
        {**first_donor_aggs, **missing_price_agg},
    )

    day = col("day")
    item_window = Window.partitionBy("item")
    donor = when(isnotnull("place"), struct("place", "price", "day"))
    last_dated_donor = last(when(day != _NULL_DATE_SENTINEL, donor), ignorenulls=True)
    prev_donor = last_dated_donor.over(item_window.orderBy(day))
    next_donor = last_dated_donor.over(item_window.orderBy(day.desc()))
    candidates_df = daily_df.withColumns(
        {
            "before": prev_donor,
            "after": next_donor,
            "first": F.min(donor).over(item_window),
        }
    ).filter("wanted")

    prev_donor = col("before")
    next_donor = col("after")
    closer_donor = when(
        prev_donor.isNull() | (next_donor.day - day < day - prev_donor.day), next_donor
    ).otherwise(prev_donor)
    nearest_donor = when(day != _NULL_DATE_SENTINEL, closer_donor)
    price_source = when(nearest_donor.isNull(), "first").otherwise("nearest")
    donor_match = struct(
        coalesce(nearest_donor, "first").alias("donor"), price_source.alias("source")
    )
    return candidates_df.filter(isnotnull("first")).select(
        "item", "day", donor_match.alias("loan")
    )
