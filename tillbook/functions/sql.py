"""DuckDB SQL fragments that reimplement export parsing and exact monetary arithmetic.

Each package has a ``sql`` module with a reference implementation of its queries, in plain SQL and not
designed to scale. The tests compare the two implementations. Nothing here shares logic with the Spark code.
"""

from collections.abc import Iterable

MISSING_TOKENS_SQL = (
    "('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#NA',"
    " '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"
)


def null_if_missing(text: str) -> str:
    return f"(CASE WHEN {text} NOT IN {MISSING_TOKENS_SQL} THEN {text} END)"


def trimmed(text: str) -> str:
    return (
        rf"regexp_replace({text}, '^[\t-\r\x{{85}}\pZ]+|[\t-\r\x{{85}}\pZ]+$', '', 'g')"
    )


def _transform_runs(text: str, char_class: str, transform_expr: str) -> str:
    runs = f"regexp_extract_all({text}, '[{char_class}]+|[^{char_class}]+|^$')"
    return f"list_aggregate(list_transform({runs}, lambda w: {transform_expr}), 'string_agg', '')"


def titled(text: str) -> str:
    title_cased = _transform_runs(
        text, r"\pL", r"if(regexp_matches(w, '\pL'), upper(w[1]) || lower(w[2:]), w)"
    )
    return _transform_runs(title_cased, r"\pL\pN_", "if(w = 'And', 'and', w)")


def split_csv_line(line: str) -> str:
    fields = f"""regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)"""
    return f"""list_transform({fields}, lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f))"""


def normalize_header(text: str) -> str:
    return f"replace(lower({trimmed(text)}), ' ', '_')"


def number(text: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"try_cast(trim({text}) AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({text}, '{pattern}') AND isfinite({value}) THEN {value} END)"


def finite_or_null(value: str) -> str:
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


def to_iso_date_string(text: str) -> str:
    """Return SQL that normalises a timestamp, day-first date or compact date string to ``yyyy-MM-dd``."""
    without_time = rf"regexp_replace({text}, '^(\d{{4}}-\d\d-\d\d) ([01]\d|2[0-3]):[0-5]\d:[0-5]\d$', '\1')"
    reordered = (
        rf"regexp_replace({without_time}, '^(\d\d)/(\d\d)/(\d{{4}})$', '\3-\2-\1')"
    )
    return rf"regexp_replace({reordered}, '^(\d{{4}})(\d\d)(\d\d)$', '\1-\2-\3')"


def day(text: str) -> str:
    well_formed = (
        rf"regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') AND {text} >= '0001'"
    )
    return f"(CASE WHEN {well_formed} THEN try_cast({text} AS DATE) END)"


def flag(text: str) -> str:
    is_true = f"{text} IN ('True', 'true', 'TRUE')"
    is_false = f"{text} IN ('False', 'false', 'FALSE')"
    return f"(CASE WHEN {is_true} THEN true WHEN {is_false} THEN false END)"


def flag_label(boolean: str) -> str:
    return (
        f"(CASE {boolean} WHEN true THEN 'Yes' WHEN false THEN 'No' ELSE 'Unknown' END)"
    )


def round_half_even(value: str) -> str:
    return f"if(abs(({value}) - trunc({value})) = 0.5, 2 * round(({value}) / 2), round({value}))"


def cents(amount: str = "total_spent") -> str:
    return f"CAST(round({amount} * 100) AS HUGEINT)"


def rounded_quotient(numerator: str, denominator: str, places: int = 2) -> str:
    """Return SQL for a quotient rounded half away from zero. Assumes a positive denominator."""
    magnitude = f"(abs({numerator}) * {2 * 10**places} + ({denominator})) // nullif(2 * ({denominator}), 0)"
    return f"(CAST(sign({numerator}) * ({magnitude}) AS DOUBLE) / {10**places})"


def join_matching_names(conditions: dict[str, str]) -> str:
    case_exprs = ", ".join(
        f"CASE WHEN {condition} THEN '{name}' END"
        for name, condition in conditions.items()
    )
    return f"concat_ws(',', {case_exprs})"


def union_all(selects: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(selects)


SUM_CENTS = f"sum({cents()})"
REVENUE = f"({SUM_CENTS} / 100)"
UNITS = "CAST(sum(quantity) AS BIGINT)"
ORDER_VALUE = rounded_quotient(SUM_CENTS, "count(*) * 100")
PRODUCT_MATCHES = "abs(price_per_unit * quantity - total_spent) < CAST(0.01 AS DOUBLE)"
CALENDAR = """
    CAST(year(transaction_date) AS INT) AS year,
    CAST(month(transaction_date) AS INT) AS month,
    strftime(transaction_date, '%Y-%m') AS year_month
"""
