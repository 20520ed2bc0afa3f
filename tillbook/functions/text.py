"""String helpers for trimming, case conversion and concatenation."""

from collections.abc import Mapping, Sequence
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat_ws,
    initcap,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substring,
    transform,
    translate,
    when,
)

# Every character with the Unicode White_Space property. Spark's trim removes only the space.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
BYTE_ORDER_MARK = "\ufeff"

# Words that stay lowercase in title case.
SMALL_WORDS = ("and",)

_WORD_CHARACTER = r"[\p{L}\p{N}_]"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace.

    Trimming by a character set is slow, so text with visible ASCII at both ends skips it.
    """
    is_trimmed = text.between("!", "~") & substring(text, -1, 1).between("!", "~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def title(text: Column, keep_lower: tuple[str, ...] = SMALL_WORDS) -> Column:
    """Capitalise each letter that follows a non-letter, then lowercase the ``keep_lower`` words.

    ``'AND ANDEAN shop-floor'`` becomes ``'and Andean Shop-Floor'``. Spark's ``initcap`` starts a word
    only after a space, so it is applied to each run of letters separately. Most values are already in
    title case and take a much cheaper fast path of a single regex match.
    """
    if not all(word.isalpha() and word.islower() for word in keep_lower):
        raise ValueError(
            f"keep_lower takes words of lower-case letters, not {keep_lower}"
        )
    runs = regexp_extract_all(text, lit(r"\p{L}++|\P{L}++"), 0)
    title_cased = array_join(
        transform(
            runs, lambda run: when(run.rlike(r"\p{L}"), initcap(run)).otherwise(run)
        ),
        "",
    )
    word_pattern = r"[A-ZÀ-ÖØ-Þ]\p{Ll}*+"
    for word in keep_lower:
        title_cased = regexp_replace(
            title_cased,
            f"(?<!{_WORD_CHARACTER}){word.title()}(?!{_WORD_CHARACTER})",
            word,
        )
        word_pattern = rf"(?!{word.title()}(?!\p{{Ll}})){word_pattern}|{word}"
    return when(
        text.rlike(rf"\A(?:(?:{word_pattern})(?:[ ,&'/-]++|\z))*+\z"), text
    ).otherwise(title_cased)


@lru_cache(maxsize=16)
def _literals(values: tuple[str, ...]) -> list[Column]:
    return [lit(value) for value in values]


def is_one_of(text: Column, values: Sequence[str]) -> Column:
    """Apply ``isin`` with cached literals, so a long list reused across columns is sent to the JVM only once."""
    return text.isin(_literals(tuple(values)))


def without_bom(text: Column) -> Column:
    """Remove a leading byte-order mark."""
    return regexp_replace(text, rf"\A{BYTE_ORDER_MARK}", "")


def header_name(text: Column) -> Column:
    """Normalise a header such as ``' Price Per Unit '`` to ``'price_per_unit'``."""
    return translate(lower(strip(without_bom(text))), " ", "_")


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, in the given order, or an empty string if none."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
