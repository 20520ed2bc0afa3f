"""Backtest recovery accuracy by masking known values."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from tillbook.cleaning.recovery import RecoveryLookups
from tillbook.functions.money import price_key
from tillbook.operators.metrics import group_metrics, stack_rows
from tillbook.schema import UNKNOWN_ITEM


def recovery_backtest(sales: DataFrame, holdout_start: date) -> DataFrame:
    """Build the lookups from sales before ``holdout_start`` and evaluate them on the rest, per category.

    Each holdout sale is tested with its price masked, its item masked, and both masked. In the last case,
    the price is derived as total / quantity and only the item is scored. Identical test cases are
    evaluated once and weighted by their row count.
    """
    is_training = col("transaction_date") < holdout_start
    donors = sales.filter(is_training).withColumn(
        "seniority", struct("transaction_date", "transaction_id")
    )
    lookups = RecoveryLookups.learn_from_sales(donors, "seniority")

    true_item = col("true_item")
    true_price = col("true_price")
    masked = lit(None)
    holdout = sales.filter(~is_training & (col("item") != UNKNOWN_ITEM)).selectExpr(
        "category",
        "item AS true_item",
        "price_per_unit AS true_price",
        "total_spent / quantity AS derived_price",
    )
    scenarios = {
        "price": {"item": true_item, "price_per_unit": masked},
        "item": {"item": masked, "price_per_unit": true_price},
        "item_and_price": {"item": masked, "price_per_unit": col("derived_price")},
    }
    cases = group_metrics(holdout, holdout.columns, {"sales": count("*")}).select(
        "*", stack_rows("scenario", scenarios)
    )

    price_matches = price_key(col("price_per_unit")) == price_key(true_price)
    is_correct = when(col("scenario") == "price", price_matches).otherwise(
        col("item") == true_item
    )
    scored = lookups.fill_items(lookups.fill_prices(cases)).withColumn(
        "right", is_correct
    )
    correct, weight = col("right"), col("sales")
    outcomes = {"restored": correct, "wrong": ~correct, "unrecovered": correct.isNull()}
    outcome_counts = {
        name: F.sum(when(outcome, weight).otherwise(0))
        for name, outcome in outcomes.items()
    }
    return group_metrics(
        scored, ["scenario", "category"], {"tested": F.sum(weight), **outcome_counts}
    )
