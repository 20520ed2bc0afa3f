"""Least-squares regressions per category. Both have a closed-form solution, so one scan fits all categories."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    explode,
    lit,
    ln,
    sequence,
    sqrt,
    var_pop,
    when,
)

from tillbook.functions.dates import month_index, month_start, year_month
from tillbook.functions.money import ratio
from tillbook.operators.metrics import group_metrics
from tillbook.reports.measures import revenue, summarize
from tillbook.workspace import pin

# With fewer months, some calendar month appears only once, and seasonality cannot be separated from trend.
MIN_TRAINING_MONTHS = 24


def category_revenue_forecast(sales: DataFrame, start: date) -> DataFrame:
    """Forecast each category's revenue for twelve months, beginning with the month of ``start``.

    The model is a linear trend plus one intercept per calendar month, fitted to all earlier months
    since the start of the table. Months in which a category has no sales count as zero revenue.
    """
    history = sales.filter(col("transaction_date") < start.replace(day=1))
    monthly = summarize(
        history, "category", month_index(col("transaction_date")).alias("t")
    )
    actuals = pin(monthly.select("category", "t", revenue()), first_t=F.min("t"))

    first_t = lit(actuals.metrics["first_t"]).cast("int")
    forecast_t = month_index(lit(start))
    categories = (
        actuals.frame.select("category")
        .distinct()
        .filter(forecast_t - first_t >= MIN_TRAINING_MONTHS)
    )
    months = categories.withColumn("t", explode(sequence(first_t, forecast_t - 1)))
    series = months.join(actuals.frame, ["category", "t"], "left").fillna(
        {"revenue": 0.0}
    )

    # Mean-centring time and revenue within each calendar month leaves only the slope to fit.
    t, slope = col("t"), col("monthly_slope")
    category_window = Window.partitionBy("category")
    season_window = Window.partitionBy("category", t % 12)
    centred = series.repartition("category").withColumns(
        {
            "mean_t": avg(t).over(season_window),
            "mean_revenue": avg("revenue").over(season_window),
        }
    )
    x = t - col("mean_t")
    y = col("revenue") - col("mean_revenue")
    trend = centred.withColumn(
        "monthly_slope",
        F.sum(x * y).over(category_window) / F.sum(x * x).over(category_window),
    )
    fitted = trend.withColumn(
        "fit_rmse", sqrt(avg((y - slope * x) ** 2).over(category_window))
    )
    return fitted.filter(t + 12 >= forecast_t).select(
        "category",
        year_month(month_start(t + 12)).alias("year_month"),
        (col("mean_revenue") + slope * (x + 12)).alias("forecast_revenue"),
        slope,
        "fit_rmse",
    )


def price_demand_fit(sales: DataFrame) -> DataFrame:
    """Fit ``ln(quantity) = intercept + elasticity * ln(price)`` over all orders in each category.

    The fit is null for a category with one distinct price; ``r_squared`` is null for one with one distinct quantity.
    """
    points = sales.select(
        "category", ln("price_per_unit").alias("x"), ln("quantity").alias("y")
    )
    price_varies = F.min("x") < F.max("x")
    quantity_varies = F.min("y") < F.max("y")
    covariance = when(quantity_varies, covar_pop("x", "y")).otherwise(0.0)
    elasticity = when(price_varies, ratio(covariance, var_pop("x")))
    fit_metrics = {
        "orders": count("*"),
        "elasticity": elasticity,
        "intercept": avg("y") - elasticity * avg("x"),
        "r_squared": when(
            quantity_varies, ratio(elasticity * covariance, var_pop("y"))
        ),
    }
    return group_metrics(points, ["category"], fit_metrics)
