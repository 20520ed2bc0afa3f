"""DuckDB SQL equivalents of the cleaning queries."""

from tillbook.functions.sql import (
    CALENDAR,
    PRODUCT_MATCHES,
    day,
    finite_or_null,
    flag,
    flag_label,
    round_half_even,
    join_matching_names,
    number,
    null_if_missing,
    titled,
    trimmed,
)
from tillbook.schema import EXPORT_FIELDS, TEXT_FIELDS

NULL_NORMALIZED_FIELDS = ", ".join(
    f"{null_if_missing(name)} AS {name}" for name in EXPORT_FIELDS
)

STANDARDIZED_FIELDS = f"""
    {trimmed("transaction_id")} AS transaction_id,
    {trimmed("customer_id")} AS customer_id,
    {titled(trimmed("category"))} AS category,
    {trimmed("item")} AS item,
    {number("price_per_unit")} AS price_per_unit,
    {number("quantity")} AS quantity,
    {number("total_spent")} AS total_spent,
    {titled(trimmed("payment_method"))} AS payment_method,
    {titled(trimmed("location"))} AS location,
    {day("transaction_date")} AS transaction_date,
    {flag_label(flag("discount_applied"))} AS discount_applied
"""

DERIVED_NUMERIC_FIELDS = f"""
    coalesce(price_per_unit, {finite_or_null("total_spent / nullif(quantity, 0)")}) AS price_per_unit,
    coalesce(quantity, {finite_or_null("total_spent / nullif(price_per_unit, 0)")}) AS quantity,
    coalesce(total_spent, {finite_or_null("price_per_unit * quantity")}) AS total_spent
"""

ROUNDED_NUMERIC_FIELDS = f"""
    try_cast({round_half_even("quantity")} AS BIGINT) AS quantity,
    {finite_or_null(round_half_even("total_spent * 100"))} / 100 AS total_spent
"""

ROW_RULES = {
    "date_present": "transaction_date IS NOT NULL",
    "positive_price": "price_per_unit > 0",
    "positive_quantity": "quantity > 0",
    "positive_total": "total_spent > 0",
    "product_identity": PRODUCT_MATCHES,
    "required_text": " AND ".join(
        f"{null_if_missing(name)} IS NOT NULL" for name in TEXT_FIELDS
    ),
}
_SALE_RULES = {
    **ROW_RULES,
    "unique_id": "count(transaction_id) OVER (PARTITION BY transaction_id) = 1",
}


def build_cleaning_ctes(raw_relation: str) -> str:
    """Build the common table expressions for every stage of cleaning ``raw_relation``."""
    return f"""
    nulled AS (SELECT row_no, {NULL_NORMALIZED_FIELDS} FROM {raw_relation}),
    firsts AS (SELECT * FROM nulled QUALIFY row_no = min(row_no) OVER (PARTITION BY transaction_id)),
    all_standard AS (SELECT row_no, {STANDARDIZED_FIELDS} FROM nulled),
    standard AS (SELECT row_no, {STANDARDIZED_FIELDS} FROM firsts),
    donors AS (SELECT * FROM standard WHERE item IS NOT NULL AND price_per_unit IS NOT NULL),
    item_prices AS (
        SELECT item, arg_min(price_per_unit, row_no) AS price_per_unit, min(row_no) AS donor_row_no, count(*) AS donors
        FROM donors GROUP BY item
    ),
    price_items AS (
        SELECT category, round(price_per_unit, 4) AS price_per_unit, arg_min(item, row_no) AS item,
               min(row_no) AS donor_row_no, count(*) AS donors
        FROM donors WHERE category IS NOT NULL GROUP BY 1, 2
    ),
    priced AS (
        SELECT s.* REPLACE (coalesce(s.price_per_unit, p.price_per_unit) AS price_per_unit),
               CASE WHEN s.price_per_unit IS NOT NULL THEN 'stated'
                    WHEN p.price_per_unit IS NOT NULL THEN 'lookup'
                    WHEN s.total_spent IS NOT NULL AND s.quantity <> 0 THEN 'derived'
                    ELSE 'none' END AS price_source
        FROM standard s LEFT JOIN item_prices p ON s.item = p.item
    ),
    solved AS (SELECT * REPLACE ({DERIVED_NUMERIC_FIELDS}) FROM priced),
    recovered AS (
        SELECT s.* REPLACE (coalesce(s.item, i.item) AS item),
               s.price_per_unit + s.quantity + s.total_spent IS NOT NULL AS recoverable
        FROM solved s
        LEFT JOIN price_items i ON s.category = i.category AND round(s.price_per_unit, 4) = i.price_per_unit
    ),
    cleaned AS (
        SELECT * EXCLUDE (price_source, recoverable)
                 REPLACE (coalesce(item, 'Unknown Item') AS item, {ROUNDED_NUMERIC_FIELDS}),
               {CALENDAR}
        FROM recovered WHERE recoverable
    ),
    judged AS (
        SELECT *, {join_matching_names({name: f"({rule}) IS NOT TRUE" for name, rule in _SALE_RULES.items()})} AS reasons
        FROM cleaned
    ),
    valid AS (SELECT * EXCLUDE (reasons) FROM judged WHERE reasons = '')
    """


WITH_CLEANING = f"WITH {build_cleaning_ctes('raw_transactions')}"

DEDUP_ROWS = f"""{WITH_CLEANING}
    SELECT min(row_no) AS row_no, {", ".join(EXPORT_FIELDS)}, count(*) AS copies FROM nulled GROUP BY ALL
"""
DEDUP_BY_KEY = f"{WITH_CLEANING} SELECT * FROM firsts"
STANDARDIZE_FIELDS = f"{WITH_CLEANING} SELECT * FROM all_standard"
ITEM_PRICE_LOOKUP = f"{WITH_CLEANING} SELECT * FROM item_prices"
PRICE_ITEM_LOOKUP = f"{WITH_CLEANING} SELECT * FROM price_items"
RECOVER_MISSING = f"""{WITH_CLEANING}
    SELECT row_no, item, price_per_unit, quantity, total_spent, price_source, recoverable FROM recovered
"""
RECOVER_PRICE_AS_OF = f"""{WITH_CLEANING},
    lent AS (
        SELECT s.* REPLACE (coalesce(s.price_per_unit, d.price_per_unit) AS price_per_unit), d.row_no AS donor_row_no,
               CASE WHEN s.price_per_unit IS NOT NULL THEN 'stated'
                    WHEN s.transaction_date - d.transaction_date IS NOT NULL THEN 'nearest'
                    WHEN d.row_no IS NOT NULL THEN 'first' END AS source
        FROM standard s LEFT JOIN donors d ON d.item = if(s.price_per_unit IS NULL, s.item, NULL)
        QUALIFY row_number() OVER (
            PARTITION BY s.row_no
            ORDER BY abs(d.transaction_date - s.transaction_date), d.transaction_date - s.transaction_date, d.row_no
        ) = 1
    )
    SELECT s.row_no, coalesce(s.item, i.item) AS item, s.price_per_unit, quantity, total_spent,
           coalesce(source, if(s.price_per_unit IS NULL, 'none', 'derived')) AS price_source, s.donor_row_no,
           s.price_per_unit + quantity + total_spent IS NOT NULL AS recoverable
    FROM (SELECT * REPLACE ({DERIVED_NUMERIC_FIELDS}) FROM lent) s
    LEFT JOIN price_items i ON s.category = i.category AND round(s.price_per_unit, 4) = i.price_per_unit
"""
CLEAN_SALES = f"{WITH_CLEANING} SELECT * FROM cleaned"
