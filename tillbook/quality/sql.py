"""DuckDB SQL equivalents of the data quality queries."""

from itertools import combinations

from tillbook.cleaning.sql import ROW_RULES, WITH_CLEANING
from tillbook.functions.sql import (
    PRODUCT_MATCHES,
    SUM_CENTS,
    cents,
    split_csv_line,
    day,
    flag,
    normalize_header,
    join_matching_names,
    number,
    null_if_missing,
    trimmed,
    union_all,
)
from tillbook.schema import (
    EXPORT_FIELDS,
    NUMBER_FIELDS,
    RECOVERABLE_FIELDS,
    SALES_COLUMNS,
)

CLEANING_AUDIT = f"""{WITH_CLEANING}
    SELECT count(*) AS raw_rows, count(*) - count(recoverable) AS duplicates_removed,
           count(*) FILTER (NOT recoverable) AS rows_dropped, count(*) FILTER (recoverable) AS rows_kept,
           100 * rows_kept / nullif(raw_rows, 0) AS kept_pct
    FROM nulled LEFT JOIN recovered USING (row_no)
"""

_NULL_COUNTS = union_all(f"""
    SELECT '{name}' AS field,
           (SELECT count(*) - count({name}) FROM {"firsts" if name == "discount_applied" else "standard"})
               AS missing_before,
           (SELECT count(*) - count({name}) FROM cleaned) AS missing_after
    """ for name in EXPORT_FIELDS)
NULL_PROFILE = f"""{WITH_CLEANING}
    SELECT field,
           missing_before, 100 * missing_before / (SELECT nullif(count(*), 0) FROM firsts) AS before_pct,
           missing_after, 100 * missing_after / (SELECT nullif(count(*), 0) FROM cleaned) AS after_pct
    FROM ({_NULL_COUNTS}) WHERE missing_before > 0
"""

RECOVERY_SUMMARY = WITH_CLEANING + union_all(f"""
    SELECT '{name}' AS field, count(*) AS missing_before, count(r.{name}) AS recovered,
           count(*) - count(r.{name}) AS still_missing
    FROM standard s JOIN recovered r USING (row_no) WHERE r.recoverable AND s.{name} IS NULL
    """ for name in RECOVERABLE_FIELDS)

RECOVERY_REVENUE_IMPACT = f"""{WITH_CLEANING},
    marked AS (
        SELECT v.category, {cents("v.total_spent")} AS cents,
               s.item IS NULL OR s.price_per_unit + s.quantity + s.total_spent IS NULL AS rescued
        FROM valid v JOIN standard s USING (row_no)
    )
    SELECT category, count(*) AS orders, sum(cents) / 100 AS revenue, count(*) FILTER (rescued) AS rescued_orders,
           sum(if(rescued, cents, 0)) / 100 AS rescued_revenue, 100 * rescued_revenue / revenue AS rescued_share_pct
    FROM marked GROUP BY category
"""

RECOVERY_BACKTEST = """
    WITH known AS (SELECT *, round(price_per_unit, 4) AS price FROM sales_ledger WHERE item <> 'Unknown Item'),
    donors AS (SELECT * FROM known WHERE transaction_date < DATE '2024-01-01'),
    later AS (SELECT * FROM known WHERE transaction_date >= DATE '2024-01-01'),
    prices AS (SELECT item, first(price ORDER BY transaction_date, transaction_id) AS price FROM donors GROUP BY 1),
    items AS (
        SELECT category, price, first(item ORDER BY transaction_date, transaction_id) AS item FROM donors GROUP BY 1, 2
    ),
    trials AS (
        SELECT 'price' AS scenario, l.category, l.price = p.price AS hit
        FROM later l LEFT JOIN prices p ON l.item = p.item
        UNION ALL
        SELECT 'item', l.category, l.item = i.item
        FROM later l LEFT JOIN items i ON l.category = i.category AND l.price = i.price
        UNION ALL
        SELECT 'item_and_price', l.category, l.item = i.item
        FROM later l LEFT JOIN items i ON l.category = i.category AND round(l.total_spent / l.quantity, 4) = i.price
    )
    SELECT scenario, category, count(*) AS tested, count(*) FILTER (hit) AS restored,
           count(*) FILTER (NOT hit) AS wrong, count(*) FILTER (hit IS NULL) AS unrecovered
    FROM trials GROUP BY ALL
"""

NORMALIZE_COLUMNS = f"""
    WITH headers AS (
        SELECT file_name, {split_csv_line("ltrim(line_text, chr(65279))")} AS fields
        FROM export_lines WHERE NOT regexp_full_match(line_text, ' *')
        QUALIFY line_no = min(line_no) OVER (PARTITION BY file_name)
    )
    SELECT *, name IN {EXPORT_FIELDS} AND position = min(position) OVER namesakes AS binds,
           count(*) OVER namesakes > 1 AS collides
    FROM (
        SELECT *, {normalize_header("header")} AS name
        FROM (
            SELECT file_name, CAST(generate_subscripts(fields, 1) AS INT) AS position, unnest(fields) AS header
            FROM headers
        )
    )
    WINDOW namesakes AS (PARTITION BY file_name, name)
"""


def _quantile(expr: str, probability: float) -> str:
    return f"list_sort(list({expr}))[CAST(ceil({probability} * count(*)) AS BIGINT)]"


_IMPLAUSIBLE = {
    "large_quantity": "quantity > 20 * CAST(usual_quantity AS HUGEINT)",
    "large_total": f"{cents()} > 100 * usual_cents",
    "stray_date": "greatest(early - transaction_date, transaction_date - late) > 3 * (late - early)",
}
IMPLAUSIBLE_SALES = f"""{WITH_CLEANING},
    medians AS (
        SELECT category, {_quantile("quantity", 0.5)} AS usual_quantity, {_quantile(cents(), 0.5)} AS usual_cents
        FROM valid GROUP BY category
    ),
    quartiles AS (
        SELECT {_quantile("transaction_date", 0.25)} AS early, {_quantile("transaction_date", 0.75)} AS late FROM valid
    )
    SELECT row_no, transaction_id, category, item, quantity, total_spent, transaction_date,
           {join_matching_names(_IMPLAUSIBLE)} AS reasons
    FROM valid JOIN medians USING (category), quartiles WHERE reasons <> ''
"""

_MISSING_NAMES = join_matching_names(
    {name: f"{name} IS NULL" for name in EXPORT_FIELDS}
)
MISSING_PATTERNS = f"""{WITH_CLEANING},
    patterns AS (SELECT coalesce(nullif({_MISSING_NAMES}, ''), 'none') AS pattern FROM nulled)
    SELECT pattern, CAST(if(pattern = 'none', 0, len(string_split(pattern, ','))) AS INT) AS missing_fields,
           count(*) AS row_count, 100 * count(*) / sum(count(*)) OVER () AS share_pct
    FROM patterns GROUP BY pattern
"""

_FIELD_PARSERS = {
    **dict.fromkeys(NUMBER_FIELDS, number),
    "transaction_date": day,
    "discount_applied": flag,
}
UNREADABLE_VALUES = WITH_CLEANING + union_all(f"""
    SELECT '{name}' AS field, {name} AS raw_value, count(*) AS row_count, min(row_no) AS first_row_no
    FROM nulled WHERE {name} IS NOT NULL AND {parser(name)} IS NULL GROUP BY {name}
    """ for name, parser in _FIELD_PARSERS.items())

_ROW_NULL_COUNT = " + ".join(f"CAST({name} IS NULL AS INT)" for name in EXPORT_FIELDS)
DUPLICATE_CONFLICTS = f"""{WITH_CLEANING}
    SELECT n.row_no, n.transaction_id, k.row_no AS kept_row_no,
           {join_matching_names({name: f"n.{name} IS DISTINCT FROM k.{name}" for name in EXPORT_FIELDS})} AS differing,
           n.gaps < k.gaps AS more_complete
    FROM (SELECT *, {_ROW_NULL_COUNT} AS gaps FROM nulled) n
    JOIN (SELECT *, {_ROW_NULL_COUNT} AS gaps FROM firsts) k ON n.transaction_id IS NOT DISTINCT FROM k.transaction_id
    WHERE differing <> ''
"""

CHECK_UNIQUE = f"""{WITH_CLEANING},
    ids AS (SELECT row_no, transaction_id AS spelling, {trimmed("transaction_id")} AS id FROM nulled)
    SELECT id AS transaction_id, count(*) AS row_count, count(DISTINCT spelling) AS spellings,
           min(row_no) AS first_row_no, max(row_no) AS last_row_no
    FROM ids GROUP BY id HAVING count(*) > 1 OR id IS NULL
"""

CHECK_RULES = WITH_CLEANING + union_all(f"""
    SELECT '{name}' AS rule, count(*) AS rows_checked, count(*) FILTER (({rule}) IS NOT TRUE) AS violations
    FROM all_standard
    """ for name, rule in ROW_RULES.items())

CHECK_PRODUCT = f"""{WITH_CLEANING}
    SELECT row_no, price_per_unit, quantity, total_spent, price_per_unit * quantity - total_spent AS difference
    FROM all_standard WHERE NOT {PRODUCT_MATCHES}
"""

CHECK_DEPENDENCY = f"""{WITH_CLEANING},
    compared AS (
        SELECT row_no, item, category, round(price_per_unit, 4) AS price,
               first(price) OVER (PARTITION BY item ORDER BY row_no) AS first_price,
               first(item) OVER (PARTITION BY category, price ORDER BY row_no) AS first_item
        FROM donors
    )
    SELECT 'item_fixes_price' AS dependency, item, NULL AS category, NULL AS price_per_unit,
           count(DISTINCT price) AS distinct_values, count(*) AS donors,
           count(*) FILTER (price <> first_price) AS disagreeing, min(row_no) AS first_row_no
    FROM compared GROUP BY item HAVING count(DISTINCT price) > 1
    UNION ALL
    SELECT 'category_price_fixes_item', NULL, category, price,
           count(DISTINCT item), count(*), count(*) FILTER (item <> first_item), min(row_no)
    FROM compared WHERE category IS NOT NULL GROUP BY category, price HAVING count(DISTINCT item) > 1
"""

_CANDIDATE_FIELDS = ("category", "item", *NUMBER_FIELDS)
_WITH_CANDIDATES = f"{WITH_CLEANING}, candidates AS MATERIALIZED (SELECT {', '.join(_CANDIDATE_FIELDS)} FROM all_standard)"
DISCOVER_DEPENDENCIES = _WITH_CANDIDATES + union_all(
    f"""
    SELECT '{",".join(keys)}' AS determinant, '{dependent}' AS dependent,
           CAST(coalesce(sum(all_rows), 0) AS BIGINT) AS row_count, count(*) AS key_count,
           count(*) FILTER (variants > 1) AS conflicting_keys,
           CAST(coalesce(sum(top_rows), 0) AS BIGINT) AS agreeing_rows,
           100 * sum(top_rows) / sum(all_rows) AS agreement_pct
    FROM (
        SELECT sum(n) AS all_rows, max(n) AS top_rows, count(*) AS variants
        FROM (
            SELECT {", ".join(keys)}, {dependent}, count(*) AS n FROM candidates
            WHERE {" AND ".join(f"{name} IS NOT NULL" for name in (*keys, dependent))} GROUP BY ALL
        )
        GROUP BY {", ".join(keys)}
    )
    """
    for num_keys in (1, 2)
    for keys in combinations(_CANDIDATE_FIELDS, num_keys)
    for dependent in _CANDIDATE_FIELDS
    if dependent not in keys
)

_VIOLATIONS = {
    **{
        f"required:{name}": null_if_missing(f"CAST({name} AS VARCHAR)") + " IS NULL"
        for name in SALES_COLUMNS
    },
    **{f"positive:{name}": f"{name} <= 0" for name in NUMBER_FIELDS},
    "allowed:discount_applied": null_if_missing("discount_applied")
    + " NOT IN ('Yes', 'No', 'Unknown')",
    "unique:transaction_id": f"count({null_if_missing('transaction_id')}) OVER (PARTITION BY transaction_id) > 1",
}
CHECK_CONTRACT = f"""
    WITH judged AS (
        SELECT file_name, count(*) OVER (PARTITION BY file_name) AS file_rows, {join_matching_names(_VIOLATIONS)} AS broken
        FROM staged_sales
    )
    SELECT file_name, rule, count(*) AS violations, file_rows
    FROM (SELECT *, unnest(string_split(broken, ',')) AS rule FROM judged WHERE broken <> '')
    GROUP BY ALL
"""

RECONCILE_LOAD = f"""
    WITH source AS (SELECT file_name, count(*) AS n, coalesce({SUM_CENTS}, 0) AS cents FROM staged_sales GROUP BY 1),
    target AS (
        SELECT file_name, count(total_spent) AS n, coalesce({SUM_CENTS}, 0) AS cents
        FROM (SELECT DISTINCT file_name, transaction_id FROM staged_sales) LEFT JOIN sales_ledger USING (transaction_id)
        GROUP BY 1
    )
    SELECT file_name, s.n AS source_rows, t.n AS target_rows, s.cents / 100 AS source_revenue,
           t.cents / 100 AS target_revenue, s.n = t.n AND s.cents = t.cents AS reconciled
    FROM source s JOIN target t USING (file_name)
"""

_CHANGED_COLUMNS = join_matching_names(
    {name: f"s.{name} IS DISTINCT FROM l.{name}" for name in SALES_COLUMNS}
)
RECONCILE_ROWS = f"""
    SELECT s.file_name, s.transaction_id, if(l.transaction_id IS NULL, 'absent', 'changed') AS status,
           if(l.transaction_id IS NULL, NULL, {_CHANGED_COLUMNS}) AS differing,
           s.total_spent AS staged_total, l.total_spent AS ledger_total
    FROM staged_sales s LEFT JOIN sales_ledger l ON s.transaction_id = l.transaction_id
    WHERE differing IS DISTINCT FROM ''
"""
