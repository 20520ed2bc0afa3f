"""DuckDB SQL queries that define the expected output of each report."""

from itertools import combinations

from tillbook.functions.sql import (
    ORDER_VALUE,
    REVENUE,
    SUM_CENTS,
    UNITS,
    rounded_quotient,
    union_all,
)

_PRODUCT_SALES = f"""
    SELECT item, category, {REVENUE} AS revenue, {UNITS} AS units_sold, count(*) AS orders
    FROM sales_ledger GROUP BY ALL
"""
_CUSTOMER_SALES = f"""
    SELECT customer_id, {REVENUE} AS lifetime_spend, count(*) AS orders, {ORDER_VALUE} AS avg_order_value,
           min(transaction_date) AS first_purchase, max(transaction_date) AS last_purchase
    FROM sales_ledger GROUP BY ALL
"""
_COMPLETE_MONTHS = f"""
    SELECT year_month, year, month, {REVENUE} AS revenue FROM sales_ledger WHERE year_month < '2025-01' GROUP BY ALL
"""

TOP_PRODUCTS = f"{_PRODUCT_SALES} ORDER BY revenue DESC, item, category LIMIT 10"

BOTTOM_PRODUCTS = f"{_PRODUCT_SALES} ORDER BY revenue, item, category LIMIT 10"

TOP_CUSTOMERS = f"{_CUSTOMER_SALES} ORDER BY lifetime_spend DESC, customer_id LIMIT 5"

MONTHLY_TREND = f"""
    SELECT year_month, {REVENUE} AS revenue, count(*) AS orders, {UNITS} AS units_sold FROM sales_ledger GROUP BY ALL
"""

CATEGORY_SALES = f"""
    SELECT category, {REVENUE} AS revenue, count(*) AS orders, {ORDER_VALUE} AS avg_order_value,
           {rounded_quotient(f"100 * {SUM_CENTS}", f"SELECT {SUM_CENTS} FROM sales_ledger")} AS revenue_share_pct
    FROM sales_ledger GROUP BY category
"""

AVERAGE_ORDER_VALUE = f"""
    SELECT coalesce(location, 'All orders') AS segment, count(*) AS orders, {ORDER_VALUE} AS avg_order_value
    FROM sales_ledger GROUP BY ROLLUP (location)
"""

YEARLY_GROWTH = f"""
    SELECT year, cents / 100 AS revenue, orders,
           {rounded_quotient("100 * (cents - previous)", "previous")} AS growth_pct
    FROM (
        SELECT year, {SUM_CENTS} AS cents, count(*) AS orders, lag({SUM_CENTS}) OVER (ORDER BY year) AS previous
        FROM sales_ledger GROUP BY year
    )
    WHERE year < 2025
"""

DISCOUNT_IMPACT = f"""
    SELECT discount_applied, count(*) AS orders, {ORDER_VALUE} AS avg_order_value,
           {rounded_quotient("sum(quantity)", "count(*)")} AS avg_quantity
    FROM sales_ledger GROUP BY ALL
"""

PAYMENT_MIX = f"""
    SELECT payment_method, count(*) AS orders,
           {rounded_quotient("100 * count(*)", "SELECT count(*) FROM sales_ledger")} AS order_share_pct,
           {REVENUE} AS revenue
    FROM sales_ledger GROUP BY payment_method
"""

KPI_SUMMARY = f"""
    SELECT count(*) AS orders, {REVENUE} AS revenue, {ORDER_VALUE} AS avg_order_value,
           count(DISTINCT customer_id) AS customers, count(DISTINCT item) AS items,
           count(DISTINCT category) AS categories,
           min(transaction_date) AS first_date, max(transaction_date) AS last_date
    FROM sales_ledger
"""

COMPLETE_PERIODS = union_all(f"""
    SELECT '{grain}' AS grain, CAST(date_trunc('{grain}', transaction_date) AS DATE) AS period_start, cutoff,
           count(*) AS orders, {REVENUE} AS revenue
    FROM (SELECT *, CAST(date_trunc('{grain}', max(transaction_date) OVER () + 1) AS DATE) AS cutoff FROM sales_ledger)
    WHERE transaction_date < cutoff GROUP BY ALL
    """ for grain in ("month", "year"))

TREND_VS_AVERAGE = f"""
    SELECT year_month, make_date(year, month, 1) AS month_start, revenue, avg(revenue) OVER () AS mean_revenue,
           100 * (revenue - mean_revenue) / mean_revenue AS vs_mean_pct, month = 1 AS is_january
    FROM ({_COMPLETE_MONTHS})
"""

MONTH_SEASONALITY = f"""
    WITH months AS ({_COMPLETE_MONTHS}),
    means AS (
        SELECT month, count(*) AS years, avg(revenue) AS mean_revenue,
               (SELECT avg(revenue) FROM months other WHERE other.month <> own.month) AS other_mean_revenue
        FROM months own GROUP BY month
    )
    SELECT *, 100 * (mean_revenue / other_mean_revenue - 1) AS lift_pct FROM means
"""

PEAK_MONTHS = f"""
    SELECT year, year_month, revenue,
           CAST(rank() OVER (PARTITION BY year ORDER BY revenue DESC) AS INT) AS rank_in_year,
           CAST(rank() OVER (ORDER BY revenue DESC) AS INT) AS rank_overall
    FROM ({_COMPLETE_MONTHS}) QUALIFY rank_in_year <= 2
"""

YEAR_TO_DATE_GROWTH = f"""
    WITH years AS (
        SELECT category, year, {REVENUE} AS revenue, count(*) AS orders FROM sales_ledger
        WHERE strftime(transaction_date, '%m-%d') <= (SELECT strftime(max(transaction_date), '%m-%d') FROM sales_ledger)
        GROUP BY ALL
    )
    SELECT *, 100 * (revenue / lag(revenue) OVER (PARTITION BY category ORDER BY year) - 1) AS growth_pct FROM years
"""

REVENUE_BRIDGE = f"""
    WITH products AS (
        SELECT category, item, year, {SUM_CENTS} AS cents, sum(quantity) AS units
        FROM sales_ledger WHERE year < 2025 GROUP BY ALL
    ),
    steps AS (SELECT year, lag(year) OVER (ORDER BY year) AS previous_year FROM (SELECT DISTINCT year FROM products)),
    pairs AS (
        SELECT p.category, s.year, s.previous_year, a.cents AS was, b.cents AS now,
               (2 * a.cents * b.units + a.units) // (2 * a.units) AS expected
        FROM (SELECT DISTINCT category, item FROM products) p CROSS JOIN steps s
        LEFT JOIN products a ON (a.category, a.item, a.year) = (p.category, p.item, s.previous_year)
        LEFT JOIN products b ON (b.category, b.item, b.year) = (p.category, p.item, s.year)
        WHERE s.previous_year IS NOT NULL AND coalesce(a.cents, b.cents) IS NOT NULL
    )
    SELECT category, year, previous_year,
           coalesce(sum(was), 0) / 100 AS previous_revenue, coalesce(sum(now), 0) / 100 AS revenue,
           coalesce(sum(expected - was), 0) / 100 AS volume_effect,
           coalesce(sum(now - expected), 0) / 100 AS price_effect,
           sum(if(was IS NULL, now, 0)) / 100 AS new_effect, sum(if(now IS NULL, -was, 0)) / 100 AS lost_effect
    FROM pairs GROUP BY ALL
"""

SEGMENT_COMPARISON = f"""
    SELECT 'location' AS dimension, location AS segment, count(*) AS orders, {ORDER_VALUE} AS avg_order_value
    FROM sales_ledger GROUP BY location
    UNION ALL
    SELECT 'discount_applied', discount_applied, count(*), {ORDER_VALUE}
    FROM sales_ledger WHERE discount_applied <> 'Unknown' GROUP BY discount_applied
"""

SEGMENT_LIFT = union_all(f"""
    SELECT '{dim}' AS dimension, {dim} AS segment, count(*) AS orders, {REVENUE} / count(*) AS avg_order_value,
           100 * (avg_order_value / (SELECT {REVENUE} / count(*) FROM sales_ledger WHERE {dim} = '{baseline}') - 1)
               AS lift_pct,
           100 * {REVENUE} / (SELECT {REVENUE} FROM sales_ledger) AS revenue_share_pct
    FROM sales_ledger GROUP BY {dim}
    """ for dim, baseline in (("discount_applied", "No"), ("location", "Shop-Floor")))

DISCOUNT_LIFT_TEST = """
    WITH sides AS (
        SELECT category, if(discount_applied = 'Yes', total_spent, NULL) AS with_it,
               if(discount_applied = 'No', total_spent, NULL) AS without_it
        FROM sales_ledger WHERE discount_applied <> 'Unknown'
    )
    SELECT category, count(with_it) AS orders_yes, count(without_it) AS orders_no,
           avg(with_it) AS mean_yes, avg(without_it) AS mean_no, mean_yes - mean_no AS difference,
           sqrt(var_samp(with_it) / orders_yes + var_samp(without_it) / orders_no) AS standard_error,
           difference / nullif(standard_error, 0) AS t_statistic
    FROM sides GROUP BY category
"""

_CUBE = ("year_month", "category", "location")
SALES_CUBE = union_all(
    f"""
    SELECT '{",".join(grouping_set) or "total"}' AS grouped_by,
           {", ".join(dim if dim in grouping_set else f"'All' AS {dim}" for dim in _CUBE)},
           count(*) AS orders, {UNITS} AS units_sold, {REVENUE} AS revenue, {REVENUE} / count(*) AS avg_order_value,
           count(DISTINCT customer_id) AS customers
    FROM sales_ledger GROUP BY ALL HAVING count(*) > 0
    """
    for num_dims in range(len(_CUBE) + 1)
    for grouping_set in combinations(_CUBE, num_dims)
)

PRICE_PREMIUM = f"""
    SELECT *, 100 * (top_mean_price / catalogue_mean_price - 1) AS premium_pct
    FROM (
        SELECT count(*) AS products, (SELECT avg(revenue / units_sold) FROM ({TOP_PRODUCTS})) AS top_mean_price,
               avg(revenue / units_sold) AS catalogue_mean_price
        FROM ({_PRODUCT_SALES})
    )
"""

PRICE_RANK_IN_CATEGORY = f"""
    WITH products AS (
        SELECT item, category, {REVENUE} AS revenue,
               {rounded_quotient(SUM_CENTS, "sum(quantity) * 100", places=4)} AS unit_price
        FROM sales_ledger GROUP BY ALL
    )
    SELECT *, dense_rank() OVER (PARTITION BY category ORDER BY unit_price DESC) AS price_rank,
           count(*) OVER (PARTITION BY category) AS category_products
    FROM products ORDER BY revenue DESC, item, category LIMIT 3
"""

PRICE_CORRELATION = f"""
    WITH products AS (
        SELECT {SUM_CENTS} / (100 * sum(quantity)) AS price, {REVENUE} AS revenue, count(*) AS orders
        FROM sales_ledger GROUP BY item, category
    )
    SELECT count(*) AS products, nullif(corr(price, revenue), 'NaN') AS r_price_revenue,
           nullif(corr(price, orders), 'NaN') AS r_price_orders
    FROM products
"""

PRICE_CHANGES = """
    WITH prevailing AS (
        SELECT item, category, year_month, round(price_per_unit, 4) AS price, count(*) AS orders
        FROM sales_ledger WHERE item <> 'Unknown Item' GROUP BY 1, 2, 3, 4
        QUALIFY row_number() OVER (PARTITION BY item, category, year_month ORDER BY orders DESC, price) = 1
    )
    SELECT item, category, year_month,
           lag(price) OVER (PARTITION BY item, category ORDER BY year_month) AS previous_price,
           price, 100 * (price / nullif(previous_price, 0) - 1) AS change_pct, orders
    FROM prevailing QUALIFY price <> previous_price
"""

PRODUCT_TAIL = f"""
    SELECT count(*) FILTER (weak) AS tail_products, count(*) AS products,
           avg(orders) FILTER (weak) AS tail_mean_orders, avg(orders) AS mean_orders,
           round(sum(revenue) FILTER (weak), 2) AS tail_revenue, 100 * tail_revenue / sum(revenue) AS tail_share_pct
    FROM (SELECT *, row_number() OVER (ORDER BY revenue, item, category) <= 10 AS weak FROM ({_PRODUCT_SALES}))
"""

PRODUCT_REVIEW_LIST = f"""
    WITH products AS (
        SELECT item, category, {SUM_CENTS} AS cents, count(*) AS orders, max(transaction_date) AS last_sale
        FROM sales_ledger GROUP BY ALL
    ),
    accumulated AS (
        SELECT *, sum(cents) OVER (PARTITION BY category ORDER BY cents, item) AS running,
               sum(cents) OVER (PARTITION BY category) AS whole, max(last_sale) OVER () AS latest
        FROM products
    )
    SELECT item, category, cents / 100 AS revenue, orders, 100 * running / whole AS running_share_pct, last_sale,
           CAST(latest - last_sale AS INT) AS idle_days
    FROM accumulated WHERE running * 100 <= whole
"""

PRODUCT_MONTHLY_GROWTH = f"""
    SELECT *, lag(year_month) OVER history AS previous_month,
           100 * (revenue / lag(revenue) OVER history - 1) AS growth_pct
    FROM (SELECT item, category, year_month, {REVENUE} AS revenue, {UNITS} AS units_sold FROM sales_ledger GROUP BY ALL)
    WINDOW history AS (PARTITION BY item, category ORDER BY year_month)
"""

CATEGORY_MONTH_LEADERS = f"""
    SELECT year_month, category,
           CAST(row_number() OVER (PARTITION BY year_month, category ORDER BY revenue DESC, item) AS INT) AS place,
           item, revenue, orders, 100 * revenue / sum(revenue) OVER (PARTITION BY year_month, category) AS share_pct
    FROM (SELECT year_month, category, item, {REVENUE} AS revenue, count(*) AS orders FROM sales_ledger GROUP BY ALL)
    QUALIFY place <= 3
"""

CUSTOMER_RANKING = f"""
    SELECT customer_id, row_number() OVER by_spend AS place, lifetime_spend, orders, first_purchase, last_purchase,
           100 * lifetime_spend / sum(lifetime_spend) OVER () AS share_pct,
           100 * sum(lifetime_spend) OVER by_spend / sum(lifetime_spend) OVER () AS cumulative_share_pct
    FROM ({_CUSTOMER_SALES}) WINDOW by_spend AS (ORDER BY lifetime_spend DESC, customer_id)
"""

CUSTOMER_CONCENTRATION = f"""
    SELECT count(*) AS customers, count(*) FILTER (place <= 5) AS top_customers,
           round(sum(lifetime_spend) FILTER (place <= 5), 2) AS top_revenue, round(sum(lifetime_spend), 2) AS revenue,
           100 * top_revenue / revenue AS top_share_pct, 100 * top_customers / nullif(customers, 0) AS even_share_pct
    FROM ({CUSTOMER_RANKING})
"""

CUSTOMER_COHORTS = f"""
    WITH dated AS (
        SELECT *, min(transaction_date) OVER (PARTITION BY customer_id) AS joined, strftime(joined, '%Y-%m') AS cohort
        FROM sales_ledger
    ),
    sizes AS (SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY cohort)
    SELECT cohort, CAST(date_diff('month', joined, transaction_date) AS INT) AS months_since,
           count(DISTINCT customer_id) AS customers, cohort_size, 100 * customers / cohort_size AS retention_pct,
           {REVENUE} AS revenue
    FROM dated JOIN sizes USING (cohort) GROUP BY cohort, months_since, cohort_size
"""
