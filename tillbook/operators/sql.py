"""DuckDB SQL equivalents of the operator queries."""

from tillbook.cleaning.sql import ROUNDED_NUMERIC_FIELDS, DERIVED_NUMERIC_FIELDS
from tillbook.functions.sql import (
    CALENDAR,
    ORDER_VALUE,
    REVENUE,
    UNITS,
    day,
    flag_label,
    to_iso_date_string,
    number,
    titled,
    trimmed,
)
from tillbook.schema import NUMBER_FIELDS, TEXT_FIELDS, TITLE_CASE_FIELDS


def _select_raw_fields(transform, fields) -> str:
    return f"SELECT row_no, {', '.join(f'{transform(name)} AS {name}' for name in fields)} FROM raw_transactions"


TRIM_TEXT = _select_raw_fields(trimmed, TEXT_FIELDS)

TITLE_CASE = _select_raw_fields(titled, TITLE_CASE_FIELDS)

COERCE_NUMBERS = _select_raw_fields(number, NUMBER_FIELDS)

COERCE_DATES = f"""
    SELECT row_no, {day("iso")} AS transaction_date
    FROM (SELECT row_no, {to_iso_date_string("transaction_date")} AS iso FROM raw_transactions)
"""

FINALIZE_NUMBERS = (
    f"SELECT * REPLACE ({ROUNDED_NUMERIC_FIELDS}) FROM ({COERCE_NUMBERS})"
)

SOLVE_PRODUCT = f"SELECT message_id, {DERIVED_NUMERIC_FIELDS} FROM till_feed"

DROP_UNRECOVERABLE = f"SELECT * FROM ({SOLVE_PRODUCT}) WHERE price_per_unit + quantity + total_spent IS NOT NULL"

LABEL_FLAG = f"SELECT message_id, {flag_label('discount_applied')} AS discount_applied FROM till_feed"

FILL_CONSTANT = (
    "SELECT message_id, coalesce(item, 'Unknown Item') AS item FROM till_feed"
)

CALENDAR_COLUMNS = f"SELECT message_id, transaction_date, {CALENDAR} FROM till_feed"

EXCLUDE_LABELS = "SELECT * FROM sales_ledger WHERE item <> 'Unknown Item'"

BUILD_LOOKUP = f"""
    SELECT item, arg_min(category, transaction_id) AS category, min(transaction_id) AS transaction_id,
           count(*) AS donors
    FROM ({EXCLUDE_LABELS}) GROUP BY item
"""

FILL_BY_KEY = f"""
    SELECT message_id, m.item, coalesce(m.category, known.category) AS category
    FROM till_feed m LEFT JOIN ({BUILD_LOOKUP}) known ON m.item = known.item
"""

FILL_BY_COMPOSITE_KEY = f"""
    WITH known AS (
        SELECT category, round(price_per_unit, 4) AS price, arg_min(item, transaction_id) AS item
        FROM ({EXCLUDE_LABELS}) GROUP BY 1, 2
    )
    SELECT message_id, m.category, price_per_unit, coalesce(m.item, known.item) AS item
    FROM till_feed m LEFT JOIN known ON m.category = known.category AND round(m.price_per_unit, 4) = known.price
"""

_MEASURES = f"{REVENUE} AS revenue, {UNITS} AS units_sold, count(*) AS orders, {ORDER_VALUE} AS avg_order_value"

GROUP_METRICS = f"""
    SELECT location, payment_method, {_MEASURES},
           min(transaction_date) AS first_date, max(transaction_date) AS last_date
    FROM sales_ledger GROUP BY ALL
"""

TABLE_TOTALS = f"SELECT {_MEASURES} FROM sales_ledger"

TOTAL_AND_SEGMENTS = f"""
    SELECT coalesce(payment_method, 'All methods') AS segment, payment_method IS NULL AS is_total,
           count(*) AS orders, {ORDER_VALUE} AS avg_order_value
    FROM sales_ledger GROUP BY ROLLUP (payment_method)
"""

SHARE_OF_TOTAL = f"""
    SELECT item, category, {UNITS} AS units_sold, 100 * sum(quantity) / sum(sum(quantity)) OVER () AS unit_share_pct
    FROM sales_ledger GROUP BY item, category
"""

PERIOD_GROWTH = f"""
    SELECT *, lag(year_month) OVER history AS previous_period,
           100 * (revenue / lag(revenue) OVER history - 1) AS growth_pct
    FROM (SELECT location, year_month, {REVENUE} AS revenue FROM sales_ledger GROUP BY ALL)
    WINDOW history AS (PARTITION BY location ORDER BY year_month)
"""

SORT_ROWS = "SELECT * FROM sales_ledger ORDER BY transaction_date, transaction_id"

TOP_K = "SELECT * FROM sales_ledger ORDER BY total_spent DESC, transaction_id LIMIT 20"
