"""Row-level cleaning steps. All are projections or filters, so they need no shuffle and work on streams."""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    isnotnull,
    isnull,
    lit,
    month,
    rint,
    try_divide,
    when,
    year,
)

from tillbook.functions.dates import year_month
from tillbook.functions.money import round_to_cents
from tillbook.functions.parsing import (
    ISO_DATE,
    MISSING_TOKENS,
    finite_or_null,
    null_if_missing,
    parse_date,
    parse_number,
)
from tillbook.functions.text import (
    BYTE_ORDER_MARK,
    SMALL_WORDS,
    WHITE_SPACE,
    strip,
    title,
)


def _transform_columns(
    df: DataFrame, cols: Iterable[str], transform: Callable[[Column], Column]
) -> DataFrame:
    return df.withColumns({name: transform(F.col(name)) for name in cols})


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename columns such as ``' Price Per Unit '`` to ``price_per_unit``; raise if two names collide."""
    names = [
        name.removeprefix(BYTE_ORDER_MARK).strip(WHITE_SPACE).lower().replace(" ", "_")
        for name in df.columns
    ]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ValueError(f"several columns would be named {duplicates}")
    return df.toDF(*names)


def null_missing(
    df: DataFrame, cols: Iterable[str], tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Replace missing-value tokens with null, leaving all other strings unchanged."""
    return _transform_columns(df, cols, lambda text: null_if_missing(text, tokens))


def trim_text(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Cast to string and trim leading and trailing Unicode whitespace."""
    return _transform_columns(df, cols, lambda value: strip(value.cast("string")))


def title_case(
    df: DataFrame, cols: Iterable[str], keep_lower: tuple[str, ...] = SMALL_WORDS
) -> DataFrame:
    """Convert strings to title case, so that ``'web shop'`` and ``'WEB SHOP'`` group together in reports."""
    return _transform_columns(df, cols, lambda text: title(text, keep_lower))


def coerce_dates(
    df: DataFrame, cols: Iterable[str], formats: Sequence[str] = (ISO_DATE,)
) -> DataFrame:
    """Parse strings as dates; values that match none of the formats become null."""
    return _transform_columns(df, cols, lambda text: parse_date(text, formats))


def coerce_numbers(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Parse strings as finite doubles; anything else becomes null."""
    return _transform_columns(df, cols, parse_number)


def label_flag(
    df: DataFrame, col: str, mapping: Mapping[Any, str], default: str
) -> DataFrame:
    """Replace each value with its label; null and unmapped values get ``default``."""
    flag, label = F.col(col), lit(default)
    for value, text in mapping.items():
        label = when(flag == value, text).otherwise(label)
    return df.withColumn(col, label)


def solve_product(df: DataFrame, a: str, b: str, product: str) -> DataFrame:
    """Where exactly one term of ``a * b = product`` is null, derive it from the other two.

    The term stays null on division by zero or overflow. All three columns are cast to double.
    """
    left, right, result = (F.col(name).cast("double") for name in (a, b, product))
    return df.withColumns(
        {
            a: coalesce(left, finite_or_null(try_divide(result, right))),
            b: coalesce(right, finite_or_null(try_divide(result, left))),
            product: coalesce(result, finite_or_null(left * right)),
        }
    )


def all_not_null(cols: Iterable[str]) -> Column:
    """Return a condition that is true where all of the columns are non-null."""
    condition = lit(True)
    for name in cols:
        condition &= isnotnull(name)
    return condition


def drop_unrecoverable(df: DataFrame, required_cols: Iterable[str]) -> DataFrame:
    """Drop rows that still have a null in any required column."""
    return df.filter(all_not_null(required_cols))


def fill_constant(df: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    """Fill nulls with the constant given for each column."""
    return df.withColumns(
        {name: coalesce(name, lit(value)) for name, value in values.items()}
    )


def finalize_numbers(
    df: DataFrame, integers: Iterable[str], money: Iterable[str]
) -> DataFrame:
    """Round ``integers`` to whole numbers and ``money`` to cents, half to even. Bigint overflow gives null."""
    rounded = _transform_columns(
        df, integers, lambda number: rint(number).try_cast("long")
    )
    return _transform_columns(rounded, money, round_to_cents)


def calendar_columns(df: DataFrame, date_col: str) -> DataFrame:
    """Add ``year``, ``month`` and ``year_month``, which are null for null dates."""
    day = F.col(date_col)
    return df.withColumns(
        {"year": year(day), "month": month(day), "year_month": year_month(day)}
    )


def exclude_labels(df: DataFrame, col: str, labels: Sequence[str]) -> DataFrame:
    """Drop rows with the given labels, such as totals or placeholders before a comparison. Null labels are kept."""
    return df.filter(isnull(col) | ~F.col(col).isin(*labels))
