"""Exact monetary arithmetic.

A floating-point sum depends on how the rows are partitioned. Amounts are therefore summed as integer
cents and divided as integers, and are converted to doubles only for output.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, rint, try_divide, try_mod, when

from tillbook.functions.parsing import finite_or_null

# Price times quantity must differ from the stated total by less than this.
TOLERANCE = 0.01

# Prices are compared after rounding to this many decimal places.
PRICE_DECIMALS = 4

# Sums are exact up to this many currency units, near the limit of Spark's widest decimal. Larger sums raise an error.
MAX_SUM = 1e35

_INTEGER_DECIMAL_TYPE = "decimal(38,0)"
_MIDDLE, _TOP = 2**20, 2**60
_FULL_PRECISION_FORMAT = "0.0" + "#" * 339


def sum_cents(amount: Column) -> Column:
    """Aggregate amounts into an exact sum in cents, rounding each to the nearest cent first.

    A single long would overflow on a few thousand barcodes typed into a quantity field, and a decimal
    accumulator is three times slower. The low, middle and top bits are summed as three longs instead.
    """
    cents = rint(amount * 100)
    top = (cents / float(_TOP)).cast("long")
    remainder = (cents - top * float(_TOP)).cast("long")
    middle = call_function("div", remainder, lit(_MIDDLE))
    low = remainder % _MIDDLE
    return (
        F.sum(top).cast(_INTEGER_DECIMAL_TYPE) * _TOP
        + F.sum(middle).cast(_INTEGER_DECIMAL_TYPE) * _MIDDLE
        + F.sum(low)
    )


def to_amount(cents: Column) -> Column:
    """Convert integer cents to currency units."""
    return cents.cast("double") / 100


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is zero."""
    return ratio(part * 100, total)


def rounded_quotient(numerator: Column, denominator: Column, scale: int = 1) -> Column:
    """Round ``scale`` times the exact quotient of two integers to the nearest integer, half away from zero."""
    divisor = F.abs(denominator).cast(_INTEGER_DECIMAL_TYPE)
    shifted = F.abs(numerator).cast(_INTEGER_DECIMAL_TYPE) * (2 * scale) + divisor
    magnitude = try_divide(shifted - try_mod(shifted, divisor * 2), divisor * 2)
    return when((numerator < 0) == (denominator < 0), magnitude).otherwise(-magnitude)


def rounded_ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """Return the exact quotient of two integers, rounded once, half away from zero.

    Returns null if the denominator is zero. Dividing doubles first would round twice and misround some half cents.
    """
    return (
        rounded_quotient(numerator, denominator, 10**places).cast("double") / 10**places
    )


def round_to_cents(amount: Column) -> Column:
    """Round to two decimal places, half to even. Returns null if the amount in cents overflows a double."""
    return finite_or_null(rint(amount * 100)) / 100


def price_key(price: Column) -> Column:
    """Round a price for equality comparisons, so that a derived 0.3 / 3 matches a stated 0.1."""
    return F.round(price, PRICE_DECIMALS)


def product_matches(
    a: Column, b: Column, product: Column, tolerance: float = TOLERANCE
) -> Column:
    """Check whether ``a * b`` is strictly within the tolerance of ``product``. Returns null if any input is null."""
    return F.abs(a * b - product) < tolerance


def plain_number(number: Column) -> Column:
    """Format a double at full precision, avoiding the scientific notation of a cast (``1.23456785E7``)."""
    text = number.cast("string")
    return when(
        text.contains("E"),
        call_function("format_number", number, lit(_FULL_PRECISION_FORMAT)),
    ).otherwise(text)
