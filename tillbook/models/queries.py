"""Queries that fit each model to the sales ledger in a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillbook.models import discount_status, fixed_effects, regression, segmentation
from tillbook.settings import HOLDOUT_START, OPEN_YEAR_START
from tillbook.sources.datasets import sales_ledger
from tillbook.sources.tables import save
from tillbook.workspace import new_output_folder

log = logging.getLogger(__name__)


def adjusted_discount_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the discount effect on order size, before and after controlling for customer and product."""
    return fixed_effects.adjusted_discount_effect(sales_ledger(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of four segments."""
    return segmentation.customer_segments(sales_ledger(spark, data_dir))


def discount_status_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the discount probability for each unknown-status or holdout order, and log the holdout error."""
    scored = discount_status.score_discount_status(
        sales_ledger(spark, data_dir), HOLDOUT_START
    )
    scores = save(
        scored.select(
            "transaction_id", "role", "p_yes", "p_baseline", "discount_applied"
        ),
        new_output_folder(spark, "discount-status") / "scores",
    )
    log.info(
        "discount status model: %s",
        discount_status.holdout_error(scores).first().asDict(),
    )
    return scores.select("transaction_id", "role", "p_yes")


def discount_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the holdout error of the discount status model with that of the category baseline."""
    scored = discount_status.score_discount_status(
        sales_ledger(spark, data_dir), HOLDOUT_START
    )
    return discount_status.holdout_error(scored)


def discount_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute discount lift from known statuses, and again with unknown orders weighted by predicted probability."""
    sales = sales_ledger(spark, data_dir)
    return discount_status.discount_recheck(
        sales, discount_status.score_discount_status(sales, HOLDOUT_START)
    )


def category_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast monthly revenue per category for the current year."""
    return regression.category_revenue_forecast(
        sales_ledger(spark, data_dir), OPEN_YEAR_START
    )


def price_demand_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how units per order vary with price in each category."""
    return regression.price_demand_fit(sales_ledger(spark, data_dir))
