"""Detect outliers that pass validation but distort reports, such as a barcode entered as the quantity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rint, struct, unix_date, when

from tillbook.functions.text import join_matching_names
from tillbook.operators.joins import Lookup, lookup_join
from tillbook.operators.metrics import group_metrics, stack_rows
from tillbook.operators.quantiles import exact_quantiles
from tillbook.workspace import pin


def find_implausible_sales(
    sales: DataFrame,
    quantity_factor: float = 20,
    total_factor: float = 100,
    date_factor: float = 3,
) -> DataFrame:
    """Return the valid sales flagged by any of three outlier checks, with the check names in ``reasons``.

    ``large_quantity`` and ``large_total`` flag values above their factor times the category median. ``stray_date``
    flags dates more than ``date_factor`` interquartile ranges outside the quartiles of all dates. Medians and
    quartiles are exact and robust to outliers. The sales are scanned twice.
    """
    category = col("category")
    quantity = col("quantity").cast("double")
    cents = rint(col("total_spent") * 100)
    day = unix_date("transaction_date").cast("double")
    measures = {
        "quantity": {"category": category, "value": quantity},
        "cents": {"category": category, "value": cents},
        "day": {"category": lit(""), "value": day},
    }
    values = sales.select(stack_rows("measure", measures))
    measure = col("measure")
    is_day = measure == "day"
    quantiles = pin(
        exact_quantiles(
            values,
            ["measure", "category"],
            "value",
            {"lower": 0.25, "median": 0.5, "upper": 0.75},
        ),
        days=F.max(when(is_day, struct("lower", "upper"))),
    )
    q1_day, q3_day = quantiles.metrics["days"] or (0, 0)
    margin_days = date_factor * (q3_day - q1_day)
    median_aggs = {
        f"usual_{name}": F.max(when(measure == name, col("median")))
        for name in ("quantity", "cents")
    }
    medians = Lookup(
        group_metrics(quantiles.frame.filter(~is_day), ["category"], median_aggs),
        ["category"],
        quantiles.small,
    )
    checks = {
        "large_quantity": quantity > quantity_factor * col("usual_quantity"),
        "large_total": cents > total_factor * col("usual_cents"),
        "stray_date": ~day.between(q1_day - margin_days, q3_day + margin_days),
    }
    flagged = lookup_join(sales, medians).select(
        *sales.columns, join_matching_names(checks).alias("reasons")
    )
    return flagged.filter(col("reasons") != "")
