import math
import re
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.support import frame
from tillbook.functions import dates, money, parsing, text
from tillbook.session import setting

# Each example is a whole batch of values, because starting a Spark job costs more than running it.
batch_settings = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


def apply(spark, function, inputs, types=("string",)):
    """Apply a column function to each input and return the results in order. Multi-column inputs are tuples."""
    column_names = [f"a{i}" for i in range(len(types))]
    rows = [
        (row_id, *(value if len(types) > 1 else [value]))
        for row_id, value in enumerate(inputs)
    ]
    df = frame(
        spark,
        rows,
        ", ".join(
            ["n int", *(f"{name} {dtype}" for name, dtype in zip(column_names, types))]
        ),
    )
    return [
        row[1]
        for row in sorted(df.select("n", function(*map(col, column_names))).collect())
    ]


def assert_maps(spark, function, expected: dict, types=("string",)):
    assert dict(zip(expected, apply(spark, function, expected, types))) == expected


def test_missing_tokens_match_exactly(spark):
    missing = [None, "", "NA", "n/a", "-nan", "#N/A N/A", "1.#QNAN", "<NA>"]
    present = [" ", "na", " NA", "NONE", "0", "N/A\n"]
    assert_maps(
        spark,
        parsing.is_missing,
        {**dict.fromkeys(missing, True), **dict.fromkeys(present, False)},
    )


def test_parse_number_is_strict(spark):
    valid = {
        "3.0": 3,
        "+2": 2,
        " -1.5 ": -1.5,
        "1.25E1": 12.5,
        ".5": 0.5,
        "5.": 5,
        "1e-400": 0,
    }
    invalid = [
        "two",
        "4,50",
        "inf",
        "NaN",
        "2d",
        "5f",
        "0x1A",
        "1_0",
        "\uff13",
        "1e999",
        "3\n",
        "\t3",
        ".",
        "",
    ]
    assert_maps(spark, parsing.parse_number, {**valid, **dict.fromkeys(invalid)})


@batch_settings
@given(st.lists(st.text("0119..eE+- \tdfxp_", max_size=5), min_size=300))
def test_parse_number_matches_python_float_for_valid_formats(spark, strings):
    def expected(value):
        match = re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", value)
        return float(value) if match and math.isfinite(float(value)) else None

    strings = [*strings, "0x1p3", "1d1", "1 1", "1e+1"]
    assert apply(spark, parsing.parse_number, strings) == [
        expected(value) for value in strings
    ]


def test_parse_date_is_strict(spark):
    valid = {"2024-02-29": date(2024, 2, 29), "1500-01-01": date(1500, 1, 1)}
    invalid = [
        "2023-02-29",
        "2023-1-05",
        " 2023-01-05",
        "2023-01-05\n",
        "2023-01-05 17:45:00",
        "0000-01-01",
        None,
    ]
    assert_maps(spark, parsing.parse_date, {**valid, **dict.fromkeys(invalid)})


def test_parse_date_tries_formats_in_order(spark):
    expected = {
        "2023-03-14": date(2023, 3, 14),
        "04/03/2023": date(2023, 3, 4),
        "03/14/2023": date(2023, 3, 14),
    }
    assert_maps(
        spark,
        lambda value: parsing.parse_date(
            value, ["yyyy-MM-dd", "dd/MM/yyyy", "MM/dd/yyyy"]
        ),
        expected,
    )


def test_parse_flag_accepts_only_lower_upper_and_title_case(spark):
    expected = {
        "True": True,
        "TRUE": True,
        "false": False,
        "tRUE": None,
        "True ": None,
        "yes": None,
        "1": None,
    }
    assert_maps(spark, parsing.parse_flag, expected)


def test_title_case_examples(spark):
    expected = {
        "AND ANDEAN shop-floor": "and Andean Shop-Floor",
        "objets d'art": "Objets D'Art",
        "3d printing": "3D Printing",
        "épicerie  FINE": "Épicerie  Fine",
        "home de\u0301cor": "Home De\u0301Cor",
        "Sandals And Boots": "Sandals and Boots",
        "andé": "Andé",
        "Andean And": "Andean and",
        "Rock'And'Roll": "Rock'and'Roll",
        "Éclair d'Or": "Éclair D'Or",
        "type-Ⅳ": "Type-Ⅳ",
        "ⅳ-type": "ⅳ-Type",
        "": "",
        None: None,
    }
    assert_maps(spark, text.title, expected)


def test_numeric_date_formats_match_exactly_in_any_time_zone(spark):
    # Samoa skipped 2011-12-30, so that date does not exist in Pacific/Apia.
    valid = {
        "2011-12-30 23:59:59": date(2011, 12, 30),
        "20240229": date(2024, 2, 29),
        "5 Mar 2024": date(2024, 3, 5),
    }
    invalid = [
        "2023-01-05 24:00:00",
        "2023-01-05 7:45:00",
        "2023-01-05 17:45:00 ",
        "20230229",
        "202301051",
    ]
    formats = ["yyyy-MM-dd HH:mm:ss", "yyyyMMdd", "d MMM yyyy"]
    with setting(spark, "spark.sql.session.timeZone", "Pacific/Apia"):
        assert_maps(
            spark,
            lambda value: parsing.parse_date(value, formats),
            {**valid, **dict.fromkeys(invalid)},
        )


def test_title_case_accepts_custom_lowercase_words(spark):
    assert apply(
        spark, lambda value: text.title(value, ("of", "the")), ["Pack Of THE six"]
    ) == ["Pack of the Six"]
    with pytest.raises(ValueError):
        text.title(lit("x"), (".*",))


labels = st.lists(
    st.sampled_from([*"aAnNdDéÉß限3_ -'/,\t\u0301", "and", "And", "Web"])
).map("".join)


@batch_settings
@given(st.lists(labels, min_size=60))
def test_title_case_matches_python(spark, strings):
    def expected(value):
        capitalized = re.sub(
            r"[^\W\d_]+", lambda match: match.group().capitalize(), value
        )
        return "".join(
            "and" if word == "And" else word for word in re.split(r"(\W)", capitalized)
        )

    assert apply(spark, text.title, strings) == [expected(value) for value in strings]


@batch_settings
@given(
    st.lists(
        st.text("a~!é限 \t\n\r\u0085\u00a0\u2003\u3000\u200b", max_size=6), min_size=100
    )
)
def test_strip_matches_python(spark, strings):
    assert apply(spark, text.strip, strings) == [value.strip() for value in strings]


def test_normalizes_header_names(spark):
    assert_maps(
        spark,
        text.header_name,
        {"\ufeff Price Per Unit ": "price_per_unit", "A  B": "a__b", "ITEM\t": "item"},
    )


@batch_settings
@given(
    st.lists(
        st.tuples(st.integers(-(10**12), 10**12), st.integers(-400, 400)), min_size=100
    )
)
def test_rounded_ratio_rounds_exact_quotient_once(spark, pairs):
    def expected(numerator, denominator):
        if denominator == 0:
            return None
        quotient = Fraction(numerator, denominator)
        return (
            math.copysign(math.floor(abs(quotient) * 100 + Fraction(1, 2)), quotient)
            / 100
        )

    pairs = [*pairs, (201, 200), (-201, 200), (1, 0), (0, -3)]
    assert apply(spark, money.rounded_ratio, pairs, ("long", "long")) == [
        expected(*pair) for pair in pairs
    ]


def test_sum_cents_is_exact_beyond_long_range(spark):
    amounts = [0.1] * 1000 + [-0.07, 1.15, None] + [5e15] * 40 + [2.0**100, -(2.0**80)]
    total_df = frame(spark, [(amount,) for amount in amounts], "amount double").agg(
        money.sum_cents(col("amount"))
    )
    assert total_df.first()[0] == Decimal(
        10_000 - 7 + 115 + 40 * 5 * 10**17 + 100 * (2**100 - 2**80)
    )


def test_round_to_cents_rounds_half_to_even_and_returns_null_on_overflow(spark):
    expected = {
        0.125: 0.12,
        0.375: 0.38,
        -0.125: -0.12,
        2.0**1000: 2.0**1000,
        1e307: None,
    }
    assert_maps(spark, money.round_to_cents, expected, ("double",))


def test_plain_number_preserves_precision_without_scientific_notation(spark):
    numbers = [12345678.5, 1e-7, 1.2345678901234567e-5, -2.5e10, 0.1 + 0.2, 1e25]
    formatted = apply(spark, money.plain_number, numbers, ("double",))
    assert [float(value) for value in formatted] == numbers
    assert all(re.fullmatch(r"-?\d+\.\d+", value) for value in formatted)


def test_calendar_keys_ignore_session_time_zone(spark):
    days = [date(2023, 12, 31), date(2024, 1, 1), date(987, 6, 5)]
    with setting(spark, "spark.sql.session.timeZone", "Pacific/Kiritimati"):
        assert apply(spark, dates.year_month, days, ("date",)) == [
            "2023-12",
            "2024-01",
            "0987-06",
        ]
        month_starts = apply(
            spark,
            lambda day: dates.month_start(dates.month_index(day)),
            days,
            ("date",),
        )
    assert month_starts == [day.replace(day=1) for day in days]
