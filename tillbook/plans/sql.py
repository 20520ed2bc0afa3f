"""DuckDB SQL equivalents of the batch job outputs."""

from tillbook.cleaning.sql import WITH_CLEANING
from tillbook.functions.sql import (
    CALENDAR,
    ORDER_VALUE,
    PRODUCT_MATCHES,
    REVENUE,
    SUM_CENTS,
    UNITS,
    flag_label,
    null_if_missing,
    rounded_quotient,
    union_all,
)
from tillbook.reports import sql as reports
from tillbook.schema import EXPORT_FIELDS, TEXT_FIELDS

QUARANTINE_INVALID_SALES = f"{WITH_CLEANING} SELECT row_no, transaction_id, reasons FROM judged WHERE reasons <> ''"

_GATE_COUNTS = union_all(
    f"""
    SELECT '{rule}' AS rule, count(*) AS rows_checked, count(*) FILTER (contains(reasons, '{rule}')) AS violations
    FROM judged
    """
    for rule in (
        "unique_id",
        "positive_quantity",
        "positive_price",
        "product_identity",
        "date_present",
    )
)
STRICT_CLEANING_GATE = f"{WITH_CLEANING} SELECT *, sum(violations) OVER () = 0 AS published FROM ({_GATE_COUNTS})"

CSV_EXPORT_TYPED_SCAN = "SELECT * FROM sales_ledger"

TABLE_LOAD = "SELECT * FROM sales_ledger"

_LOOKUPS = {
    "all": "true",
    "date": "transaction_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'",
    "category": "category = 'Pet Care'",
    "item": "item = 'Slate Trowel GP-122'",
    "customer": "customer_id = 'K-TRADE03'",
}
TABLE_LAYOUT = union_all(f"""
    SELECT '{name}' AS lookup, count(*) AS orders, coalesce({REVENUE}, 0) AS revenue,
           min(transaction_date) AS first_date, max(transaction_date) AS last_date
    FROM sales_ledger WHERE {condition}
    """ for name, condition in _LOOKUPS.items())

# Report name -> (query, label column, primary amount column, sort order).
_STANDARD_REPORTS = {
    "top_products": (
        reports.TOP_PRODUCTS,
        "item",
        "revenue",
        "revenue DESC, item, category",
    ),
    "monthly_trend": (reports.MONTHLY_TREND, "year_month", "revenue", "year_month"),
    "category_sales": (
        reports.CATEGORY_SALES,
        "category",
        "revenue",
        "revenue DESC, category",
    ),
    "top_customers": (
        reports.TOP_CUSTOMERS,
        "customer_id",
        "lifetime_spend",
        "lifetime_spend DESC, customer_id",
    ),
    "average_order_value": (
        reports.AVERAGE_ORDER_VALUE,
        "segment",
        "avg_order_value",
        "label <> 'All orders', label",
    ),
    "bottom_products": (
        reports.BOTTOM_PRODUCTS,
        "item",
        "revenue",
        "revenue, item, category",
    ),
    "yearly_growth": (reports.YEARLY_GROWTH, "year", "revenue", "year"),
    "discount_impact": (
        reports.DISCOUNT_IMPACT,
        "discount_applied",
        "avg_order_value",
        "amount DESC, label",
    ),
    "payment_mix": (
        reports.PAYMENT_MIX,
        "payment_method",
        "revenue",
        "orders DESC, payment_method",
    ),
}
REPORT_PACK = union_all(f"""
    SELECT '{name}' AS report, CAST(row_number() OVER (ORDER BY {order_by}) AS INT) AS line_no, label, orders, amount
    FROM (SELECT *, CAST({label} AS VARCHAR) AS label, {amount} AS amount FROM ({query}))
    """ for name, (query, label, amount, order_by) in _STANDARD_REPORTS.items())

NAMED_SQL_REPORTS = f"""
    SELECT 'channel_by_year' AS report, year || ' ' || location AS label, count(*) AS orders, {REVENUE} AS revenue
    FROM sales_ledger GROUP BY year, location
    UNION ALL
    SELECT 'discounted_by_payment', payment_method, count(*), {REVENUE}
    FROM sales_ledger WHERE discount_applied = 'Yes' GROUP BY payment_method
"""

# Panel name -> (query, sort order).
_PANELS = {
    "top_products": (
        f"SELECT item, revenue, category FROM ({reports.TOP_PRODUCTS})",
        "amount DESC, label, category",
    ),
    "monthly_revenue": (
        f"SELECT year_month, {REVENUE} FROM sales_ledger WHERE year < 2025 GROUP BY 1",
        "label",
    ),
    "monthly_average": (
        f"""SELECT 'Average', {rounded_quotient(SUM_CENTS, "100 * count(DISTINCT year_month)")}
            FROM sales_ledger WHERE year < 2025""",
        "label",
    ),
    "category_revenue": (
        f"SELECT category, {REVENUE} FROM sales_ledger GROUP BY 1",
        "amount DESC, label",
    ),
    "channel_order_value": (
        f"SELECT location, {ORDER_VALUE} FROM sales_ledger GROUP BY 1",
        "label",
    ),
    "discount_order_value": (
        f"SELECT discount_applied, {ORDER_VALUE} FROM sales_ledger WHERE discount_applied <> 'Unknown' GROUP BY 1",
        "amount DESC, label",
    ),
    "headline": ("SELECT 'Orders', count(*) FROM sales_ledger", "label"),
}
DASHBOARD_DATA = union_all(f"""
    SELECT '{name}' AS panel, CAST(row_number() OVER (ORDER BY {order_by}) AS INT) AS place, label,
           CAST(amount AS DOUBLE) AS amount, panel = 'monthly_revenue' AND label LIKE '%-01' AS highlighted
    FROM ({query}) figures(label, amount)
    """ for name, (query, order_by) in _PANELS.items())

_REQUIRED_FIELDS = [name for name in EXPORT_FIELDS if name != "discount_applied"]
MESSAGE_IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in _REQUIRED_FIELDS)
MESSAGE_IS_CONSISTENT = f"{MESSAGE_IS_COMPLETE} AND least(price_per_unit, quantity, total_spent) > 0 AND {PRODUCT_MATCHES}"
_MESSAGE_IS_VALID = " AND ".join(
    [
        MESSAGE_IS_CONSISTENT,
        *(f"{null_if_missing(name)} IS NOT NULL" for name in TEXT_FIELDS),
    ]
)


def dedup_messages(
    messages: str, agg_func: str, valid_condition: str = _MESSAGE_IS_VALID
) -> str:
    """Build SQL that selects each sale's valid message with the ``min`` or ``max`` id, as a sales table row."""
    return f"""
    SELECT DISTINCT {", ".join(_REQUIRED_FIELDS)}, {flag_label("discount_applied")} AS discount_applied,
           {CALENDAR}, message_id
    FROM {messages}
    WHERE {valid_condition}
    QUALIFY message_id = {agg_func}(message_id) OVER (PARTITION BY transaction_id)
    """


APPEND_NEW_SALES = f"""
    SELECT * FROM sales_ledger
    UNION ALL
    SELECT * EXCLUDE (message_id) FROM ({dedup_messages("till_feed", "min")})
    WHERE transaction_id NOT IN (SELECT transaction_id FROM sales_ledger)
"""

UPSERT_CORRECTIONS = f"""
    WITH newest AS ({dedup_messages("till_feed", "max")})
    SELECT * FROM newest
    UNION ALL
    SELECT *, NULL FROM sales_ledger WHERE transaction_id NOT IN (SELECT transaction_id FROM newest)
"""

_CONTENT = ", ".join(EXPORT_FIELDS[1:])
SALE_HISTORY = f"""
    WITH states AS (
        SELECT DISTINCT * REPLACE ({flag_label("discount_applied")} AS discount_applied)
        FROM till_feed WHERE {_MESSAGE_IS_VALID}
        UNION ALL BY NAME
        SELECT * FROM sales_ledger
    ),
    changes AS (
        SELECT * FROM states
        QUALIFY ({_CONTENT}) IS DISTINCT FROM
                lag(({_CONTENT})) OVER (PARTITION BY transaction_id ORDER BY message_id NULLS FIRST)
    )
    SELECT transaction_id, row_number() OVER in_order AS version, {_CONTENT}, message_id, sent_at AS valid_from,
           lead(sent_at) OVER in_order AS valid_to
    FROM changes WINDOW in_order AS (PARTITION BY transaction_id ORDER BY message_id NULLS FIRST)
"""

REFRESH_MONTHLY_TREND = f"""
    SELECT year_month, category, {REVENUE} AS revenue, count(*) AS orders, {UNITS} AS units_sold
    FROM ({UPSERT_CORRECTIONS}) GROUP BY ALL
"""
