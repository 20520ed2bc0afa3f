"""Year-over-year revenue bridge."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    date_add,
    get,
    lit,
    when,
    zeroifnull,
)

from tillbook.functions.literals import literal
from tillbook.functions.money import rounded_quotient, to_amount
from tillbook.operators.metrics import group_metrics, stack_rows
from tillbook.reports.measures import summarize
from tillbook.schema import PRODUCT_KEY
from tillbook.workspace import pin


def revenue_bridge(sales: DataFrame, before: date | None = None) -> DataFrame:
    """Decompose each category's yearly revenue change into four effects that sum to it exactly.

    Each year is compared with the previous year that had sales. For products sold in both years, ``volume_effect``
    is the change in units valued at the previous revenue per unit, and ``price_effect`` is the remainder. Products
    sold in only one of the years contribute to ``new_effect`` or ``lost_effect``. Years that are incomplete as of
    ``before`` (by default, the end of the data) are excluded.
    """
    cutoff_year = F.year(lit(before) if before else date_add(F.max("last_date"), 1))
    products = summarize(sales, *PRODUCT_KEY, "year").drop("orders", "first_date")
    checkpoint = pin(products, years=collect_set("year"), open_year=cutoff_year)
    complete_years = sorted(
        year
        for year in checkpoint.metrics["years"]
        if year < checkpoint.metrics["open_year"]
    )
    years = literal(complete_years, "array<int>")

    # Emit each product-year under both its own year and the next to avoid a self-join.
    next_year = get(years, array_position(years, col("year")).cast("int"))
    sides = stack_rows(
        "side", {"now": {"year": col("year")}, "then": {"year": next_year}}
    )
    stacked_df = checkpoint.frame.filter(col("year").isin(complete_years)).select(
        *PRODUCT_KEY, "cents", "units_sold", sides
    )
    pivot_exprs = {
        f"{measure}_{side}": F.sum(when(col("side") == side, col(measure)))
        for side in ("now", "then")
        for measure in ("cents", "units_sold")
    }
    pivoted_df = group_metrics(
        stacked_df.filter(col("year").isin(complete_years[1:])),
        [*PRODUCT_KEY, "year"],
        pivot_exprs,
    )

    current_cents = col("cents_now")
    previous_cents = col("cents_then")
    expected_cents = rounded_quotient(
        previous_cents * col("units_sold_now"), col("units_sold_then")
    )
    cents_exprs = {
        "previous_revenue": previous_cents,
        "revenue": current_cents,
        "volume_effect": expected_cents - previous_cents,
        "price_effect": current_cents - expected_cents,
        "new_effect": when(previous_cents.isNull(), current_cents),
        "lost_effect": when(current_cents.isNull(), -previous_cents),
    }
    amounts = {
        name: to_amount(zeroifnull(F.sum(cents))) for name, cents in cents_exprs.items()
    }
    previous_year = get(
        years, array_position(years, col("year")).cast("int") - 2
    ).alias("previous_year")
    return group_metrics(pivoted_df, ["category", "year"], amounts).select(
        "category", "year", previous_year, *amounts
    )
