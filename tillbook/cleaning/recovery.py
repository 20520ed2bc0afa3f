"""Impute missing items, prices, quantities and totals instead of dropping their rows.

Recovery relies on three functional dependencies: item determines price, category and price determine item,
and total equals price times quantity. Only nulls are filled; existing values are never overwritten.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, lit, when

from tillbook.operators.columns import all_not_null, solve_product
from tillbook.operators.joins import Lookup
from tillbook.operators.lookups import (
    AsOf,
    build_lookup,
    fill_by_composite_key,
    fill_by_key,
)
from tillbook.operators.metrics import group_metrics
from tillbook.schema import NUMBER_FIELDS, RECOVERABLE_FIELDS, UNKNOWN_ITEM
from tillbook.workspace import CheckpointedFrame, pin

# Input columns required for recovery.
RECOVERY_FIELDS = ("category", *RECOVERABLE_FIELDS)


def is_donor() -> Column:
    """Return whether a row is an imputation donor: it has an item and a price, even if other fields are null."""
    return all_not_null(["item", "price_per_unit"])


def aggregate_donors(df: DataFrame, order_by: str = "row_no") -> DataFrame:
    """Group donors by item, category and price, returning each group's minimum ``order_by`` and donor count."""
    donors_df = df.filter(is_donor())
    return group_metrics(
        donors_df,
        ["item", "category", "price_per_unit"],
        {order_by: F.min(order_by), "donors": F.count("*")},
    )


def build_item_price_lookup(
    donor_stats_df: DataFrame, order_by: str = "row_no"
) -> DataFrame:
    """Build a lookup from item to price, using the first donor for each item."""
    return build_lookup(
        donor_stats_df, ["item"], "price_per_unit", order_by, weight="donors"
    )


def build_price_item_lookup(
    donor_stats_df: DataFrame, order_by: str = "row_no"
) -> DataFrame:
    """Build a lookup from category and price to item, using the first donor for each key."""
    return build_lookup(
        donor_stats_df,
        ["category", "price_per_unit"],
        "item",
        order_by,
        weight="donors",
    )


@dataclass(frozen=True)
class RecoveryLookups:
    """Price and item lookups for recovery, with an optional as-of constraint on the entries a record can match."""

    prices: Lookup
    items: Lookup
    as_of: AsOf | None = None

    @classmethod
    def learn(cls, df: DataFrame, order_by: str = "row_no") -> RecoveryLookups:
        """Build both lookups in a single pass over the records."""
        return cls.from_offers(pin(aggregate_donors(df, order_by)), order_by)

    @classmethod
    def from_offers(
        cls,
        donor_stats: CheckpointedFrame,
        order_by: str = "row_no",
        as_of: AsOf | None = None,
    ) -> RecoveryLookups:
        """Build both lookups from the checkpointed output of ``aggregate_donors``."""
        # Neither lookup is larger than the donor aggregate, so skip the size checks when it is small.
        make_lookup = (
            partial(Lookup, small=True) if donor_stats.small else Lookup.measured
        )
        return cls(
            make_lookup(build_item_price_lookup(donor_stats.frame, order_by), ["item"]),
            make_lookup(
                build_price_item_lookup(donor_stats.frame, order_by),
                ["category", "price_per_unit"],
            ),
            as_of,
        )

    @classmethod
    def learn_from_sales(
        cls, sales_df: DataFrame, order_by: str = "transaction_id"
    ) -> RecoveryLookups:
        """Build both lookups from cleaned sales, excluding rows with the unknown-item placeholder."""
        return cls.learn(sales_df.filter(col("item") != UNKNOWN_ITEM), order_by)

    def fill_prices(self, df: DataFrame) -> DataFrame:
        """Fill null prices by looking up the item."""
        return fill_by_key(df, self.prices, "price_per_unit", self.as_of)

    def fill_items(self, df: DataFrame) -> DataFrame:
        """Fill null items by looking up the category and price."""
        return fill_by_composite_key(df, self.items, "item", self.as_of)

    def recover(self, df: DataFrame) -> DataFrame:
        """Look up the price by item, derive a single missing numeric field, then look up the item by price.

        This order lets a looked-up price feed the calculation, and a derived price identify the item.
        Adds ``price_source``, and a ``recoverable`` flag for rows that now have price, quantity and total.
        """
        tagged_df = _tag_price_source(
            df.withColumn("price_source", lit("none")), "stated"
        )
        if self.prices.small and self.items.small:
            filled_df = self._fill(tagged_df)
        else:
            # Joining a large lookup scans the input more than once and shuffles it. Filter to the rows that need
            # a lookup first, and checkpoint them so that downstream reads do not recompute the fill.
            imputed_df = pin(self._fill(pin(tagged_df.filter(~is_donor())).frame)).frame
            filled_df = solve_product(
                tagged_df.filter(is_donor()), *NUMBER_FIELDS
            ).unionByName(imputed_df)
        return filled_df.withColumn("recoverable", all_not_null(NUMBER_FIELDS))

    def _fill(self, df: DataFrame) -> DataFrame:
        priced_df = _tag_price_source(self.fill_prices(df), "lookup")
        return self.fill_items(
            _tag_price_source(solve_product(priced_df, *NUMBER_FIELDS), "derived")
        )


def _tag_price_source(df: DataFrame, source: str) -> DataFrame:
    """Set ``price_source`` on rows that have a price but no source yet."""
    is_untagged = isnotnull("price_per_unit") & (col("price_source") == "none")
    return df.withColumn(
        "price_source", when(is_untagged, source).otherwise(col("price_source"))
    )


def recover_missing(df: DataFrame, order_by: str = "row_no") -> DataFrame:
    """Impute nulls in standardised records. Lookups use only original values from ``df``, never imputed ones."""
    return RecoveryLookups.learn(df, order_by).recover(df)


def recover_until_stable(df: DataFrame, order_by: str = "row_no") -> DataFrame:
    """Repeat recovery until it converges, reusing recovered rows as donors.

    ``last_round`` is the last round that filled one of the row's fields, or 0 if none did.

    Pending rows have already been checked against every known key, and new keys come only from rows completed
    in the previous round. Each round therefore builds its lookups from those rows and processes only pending rows.
    At most four rounds are needed: a derived price can add an item key, that item can add a price key in another
    category, and items filled from that price add no further keys.
    """
    columns = [order_by, *RECOVERY_FIELDS]
    null_count = sum(isnull(name).cast("int") for name in RECOVERABLE_FIELDS)
    is_new_donor = is_donor() & ~col("_was_donor")
    has_lookup_key = isnotnull("item") | all_not_null(["category", "price_per_unit"])
    is_pending = ~is_donor() & has_lookup_key

    donors_df = pending_df = df.select(*columns, lit(0).alias("last_round"))
    finished_dfs = []
    for round_no in count(1):
        input_df = pending_df.withColumns(
            {"_gaps": null_count, "_was_donor": is_donor()}
        )
        filled_df = RecoveryLookups.learn(donors_df, order_by).recover(input_df)
        last_round = when(null_count < col("_gaps"), round_no).otherwise(
            col("last_round")
        )
        checkpoint = pin(
            filled_df.select(*columns, "_was_donor", last_round.alias("last_round")),
            new_donors=count_if(is_new_donor),
            waiting=count_if(is_pending),
        )
        if not (checkpoint.metrics["new_donors"] and checkpoint.metrics["waiting"]):
            return reduce(DataFrame.unionByName, finished_dfs, checkpoint.frame).drop(
                "_was_donor"
            )
        finished_dfs.append(checkpoint.frame.filter(~is_pending))
        donors_df = checkpoint.frame.filter(is_new_donor)
        pending_df = checkpoint.frame.filter(is_pending)
