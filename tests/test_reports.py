import random
from collections import Counter
from datetime import date

import pytest

from tests.support import make_raw_df, record, make_sale, make_sales_df, values
from tillbook.quality.profile import frequent_keys
from tillbook.reports import periods, products, segments, standard


def in_order(df, *columns):
    return [tuple(row) for row in df.select(*columns).collect()]


def test_product_rankings_break_ties_by_code_point(spark):
    sales_df = make_sales_df(
        spark, [make_sale(n, item=item) for n, item in enumerate(["é", "a", "Z", "B"])]
    )
    assert in_order(standard.top_products(sales_df, k=3), "item") == [
        ("B",),
        ("Z",),
        ("a",),
    ]
    assert in_order(standard.bottom_products(sales_df, k=1), "item") == [("B",)]


def test_mean_rounds_half_cent_up(spark):
    sales_df = make_sales_df(spark, [make_sale(1, 1.00), make_sale(2, 1.01)])
    assert values(standard.category_sales(sales_df)) == [("Food", 2.01, 2, 1.01, 100)]


def test_total_row_sorts_before_channel_rows(spark):
    sales_df = make_sales_df(
        spark, [make_sale(1, 2, location="Web"), make_sale(2, 4, location="A Kiosk")]
    )
    report_df = standard.average_order_value(sales_df)
    assert in_order(report_df, "*") == [
        ("All orders", 2, 3),
        ("A Kiosk", 1, 4),
        ("Web", 1, 2),
    ]


@pytest.mark.parametrize(
    ("last_day", "years"),
    [("2023-12-31", [(2021, None), (2023, -25)]), ("2023-12-30", [(2021, None)])],
)
def test_yearly_growth_uses_complete_years_and_spans_gaps(spark, last_day, years):
    sales_df = make_sales_df(
        spark, [make_sale(1, 8, day="2021-06-01"), make_sale(2, 6, day=last_day)]
    )
    assert in_order(standard.yearly_growth(sales_df), "year", "growth_pct") == years


def test_tied_months_share_rank(spark):
    amounts = {"2023-01": 9, "2023-02": 5, "2023-03": 5, "2023-04": 1, "2024-01": 7}
    sales_df = make_sales_df(
        spark,
        [
            make_sale(month, amount, day=f"{month}-10")
            for month, amount in amounts.items()
        ],
    )
    peaks_df = periods.peak_months(sales_df, before=date(2025, 1, 1))
    assert in_order(peaks_df, "year_month", "rank_in_year", "rank_overall") == [
        ("2023-01", 1, 1),
        ("2023-02", 2, 3),
        ("2023-03", 2, 3),
        ("2024-01", 1, 2),
    ]


def test_correlation_is_null_for_constant_price(spark):
    sales_df = make_sales_df(
        spark, [make_sale(n, 0.1, quantity=n, item=f"I{n}") for n in range(1, 9)]
    )
    assert values(products.price_correlation(sales_df)) == [(8, None, None)]


def test_review_list_one_percent_threshold_is_inclusive(spark):
    rows = [
        make_sale(1, 0.3, item="a", day="2024-01-01"),
        make_sale(2, 0.7, item="b"),
        make_sale(3, 0.71, item="c"),
        make_sale(4, 98.29),
    ]
    review_df = products.product_review_list(make_sales_df(spark, rows))
    assert values(review_df, "item", "running_share_pct", "idle_days") == [
        ("a", 0.3, 64),
        ("b", 1, 0),
    ]


def test_t_statistic_is_null_for_zero_variance_or_single_order(spark):
    rows = [
        make_sale(n, 0.1 if n % 2 else 0.7, discount_applied="Yes" if n % 2 else "No")
        for n in range(40)
    ]
    rows += [make_sale(50, category="Lone", discount_applied="Yes")]
    result = segments.discount_lift_test(make_sales_df(spark, rows))
    assert values(result, "category", "standard_error", "t_statistic") == [
        ("Food", 0, None),
        ("Lone", None, None),
    ]


def test_cube_distinguishes_category_named_all_from_subtotals(spark):
    sales_df = make_sales_df(
        spark,
        [make_sale(1, category="All"), make_sale(2), make_sale(3, customer_id="C2")],
    )
    cube_df = segments.sales_cube(sales_df, ["category"])
    assert values(cube_df, "grouped_by", "category", "orders", "customers") == [
        ("category", "All", 1, 1),
        ("category", "Food", 2, 2),
        ("total", "All", 3, 2),
    ]


class TestEstimates:
    """Test approximate results on inputs large enough to force every sketch into estimation mode."""

    @pytest.fixture(scope="class")
    @classmethod
    def rows(cls):
        rng = random.Random(4)
        return [
            make_sale(
                n,
                round(rng.paretovariate(1.2), 2),
                day=rng.choice(["2023-11-01", "2023-12-01", "2024-01-01"]),
                customer_id="WALK-IN" if n % 3 == 0 else f"C{rng.randrange(30_000)}",
                category="Rare" if n == 1 else rng.choice(["Food", "Food", "Toys"]),
            )
            for n in range(120_000)
        ]

    def test_finds_frequent_keys_in_high_cardinality_column(self, spark):
        ids = (
            [f"T{n}" for n in range(90_000)]
            + ["PENDING", " PENDING"] * 4500
            + ["N/A", None] * 500
        )
        ids += [
            f"K{frequency}"
            for frequency in (30, 49, 70, 100, 101, 650)
            for _ in range(frequency)
        ]
        exact_counts = Counter(key.strip() for key in ids if key not in ("N/A", None))
        raw_df = make_raw_df(
            spark, [record(n, transaction_id=key) for n, key in enumerate(ids)]
        )
        frequent_rows = frequent_keys(raw_df, ["transaction_id"]).collect()
        assert {row.key_value for row in frequent_rows} - {"K70"} == {
            "PENDING",
            "K100",
            "K101",
            "K650",
        }
        for row in frequent_rows:
            assert row.field_rows == exact_counts.total() == 100_000
            assert row.approx_rows == pytest.approx(exact_counts[row.key_value], abs=25)
