"""DuckDB SQL equivalents of the closed-form models."""

from tillbook.functions.sql import REVENUE

CATEGORY_REVENUE_FORECAST = f"""
    WITH sold AS (
        SELECT category, year * 12 + month - 1 AS t, {REVENUE} AS revenue
        FROM sales_ledger WHERE year < 2025 GROUP BY ALL
    ),
    grid AS (
        SELECT category, unnest(range((SELECT min(t) FROM sold), 2025 * 12)) AS t
        FROM (SELECT DISTINCT category FROM sold)
    ),
    centred AS (
        SELECT category, t, coalesce(revenue, 0) AS y, avg(t) OVER season AS mean_t,
               avg(coalesce(revenue, 0)) OVER season AS mean_y
        FROM grid LEFT JOIN sold USING (category, t) WINDOW season AS (PARTITION BY category, t % 12)
    ),
    sloped AS (
        SELECT *, sum((t - mean_t) * (y - mean_y)) OVER own / sum((t - mean_t) ** 2) OVER own AS slope
        FROM centred WINDOW own AS (PARTITION BY category) QUALIFY count(*) OVER own >= 24
    )
    SELECT category, printf('2025-%02d', t % 12 + 1) AS year_month,
           mean_y + slope * (t + 12 - mean_t) AS forecast_revenue, slope AS monthly_slope,
           sqrt(avg((y - mean_y - slope * (t - mean_t)) ** 2) OVER (PARTITION BY category)) AS fit_rmse
    FROM sloped QUALIFY t >= 2024 * 12
"""

PRICE_DEMAND_FIT = """
    SELECT category, count(*) AS orders,
           if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS elasticity,
           if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept,
           if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, regr_r2(y, x), NULL) AS r_squared
    FROM (SELECT category, ln(price_per_unit) AS x, ln(quantity) AS y FROM sales_ledger) GROUP BY category
"""
