"""Parse raw export strings into typed values. Unparseable values become null instead of raising an error."""

import re
import sys
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    isnull,
    substring,
    try_to_date,
    when,
)

from tillbook.functions.text import is_one_of

# Missing-value tokens written by spreadsheets and data tools. Matched exactly, without trimming.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Accepted boolean tokens. Spark's own cast would also accept "yes", "y" and "1".
TRUE_TOKENS = ("True", "true", "TRUE")
FALSE_TOKENS = ("False", "false", "FALSE")

ISO_DATE = "yyyy-MM-dd"

# Spark's casts are more lenient than these patterns: they accept "2d", "inf" and "2023-1-5 junk".
_NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Regex for each field of a numeric date format.
_DATE_PARTS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MM": "[0-9]{2}",
    "dd": "[0-9]{2}",
    "HH": "(?:[01][0-9]|2[0-3])",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
    "SSS": "[0-9]{3}",
    "SSSSSS": "[0-9]{6}",
}
_FORMAT_PART = re.compile(r"'([^']+)'|(([A-Za-z\[\]])\3*)|(.)", re.DOTALL)


def is_missing(text: Column) -> Column:
    """Check whether the text is null or a missing-value token. Never returns null."""
    return isnull(text) | is_one_of(text, MISSING_TOKENS)


def null_if_missing(text: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace missing-value tokens with null, leaving other text unchanged."""
    return when(~is_one_of(text, tokens), text)


def is_finite(number: Column) -> Column:
    """Return false for infinities and for NaN, which Spark sorts above every number."""
    return F.abs(number) <= sys.float_info.max


def finite_or_null(number: Column) -> Column:
    """Return the number, or null if it is infinite or NaN."""
    return when(is_finite(number), number)


def parse_number(text: Column) -> Column:
    """Parse ASCII digits with an optional sign, decimal point, exponent and surrounding spaces as a double."""
    # Most values skip the regex: none of the extra forms the cast accepts starts with 1-9 and ends in a digit.
    can_skip_regex = (
        (text >= "1") & (text < ":") & substring(text, -1, 1).between("0", "9")
    )
    return when(
        can_skip_regex | text.rlike(_NUMBER_PATTERN),
        finite_or_null(text.try_cast("double")),
    )


def parse_date(text: Column, formats: Sequence[str] = (ISO_DATE,)) -> Column:
    """Parse a valid calendar date using the first format that matches the whole text, discarding any time of day.

    A numeric format, such as ``dd/MM/yyyy HH:mm``, requires one ASCII digit per letter and exact separators,
    and no time zone applies. Any other Spark pattern, such as ``d MMM yyyy``, falls back to Spark's parser.
    """
    return coalesce(
        *(_parse_date_with_format(text, date_format) for date_format in formats)
    )


def _parse_date_with_format(text: Column, date_format: str) -> Column:
    if date_format == ISO_DATE:
        return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))
    regex, positions, width = "", {}, 0
    for quoted, field, _, separator in _FORMAT_PART.findall(date_format):
        regex += _DATE_PARTS.get(field, "") + re.escape(quoted + separator)
        positions[field] = width + 1
        width += len(quoted + field + separator)
    if not {"yyyy", "MM", "dd"} <= positions.keys() <= {"", *_DATE_PARTS}:
        return try_to_date(text, date_format)
    iso_date = concat_ws(
        "-",
        *(substring(text, positions[part], len(part)) for part in ("yyyy", "MM", "dd")),
    )
    return when(text.rlike(rf"\A{regex}\z"), iso_date.try_cast("date"))


def parse_flag(text: Column) -> Column:
    """Parse a flag as a boolean."""
    return when(text.isin(*TRUE_TOKENS), True).when(text.isin(*FALSE_TOKENS), False)
