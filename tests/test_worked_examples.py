"""Test reports and diagnostics against hand-computed results on small datasets with ties, gaps and half cents."""

from datetime import date

import pytest

from tests.support import (
    STAGED_SCHEMA,
    frame,
    make_raw_df,
    record,
    make_sale,
    make_sales_df,
    values,
    write_parquet,
)
from tillbook.cleaning.nearest_price import recover_price_as_of
from tillbook.cleaning.standardize import dedup_and_standardize
from tillbook.cli import discover_queries
from tillbook.quality.backtest import recovery_backtest
from tillbook.quality.plausibility import find_implausible_sales
from tillbook.quality.profile import profile_export_headers
from tillbook.reports.bridge import revenue_bridge
from tillbook.reports.products import (
    category_month_leaders,
    price_premium,
    product_tail,
)
from tillbook.schema import LINE_SCHEMA, RAW_SCHEMA, SALES_SCHEMA

day = date.fromisoformat

_LABELS = (
    "customer_id",
    "category",
    "item",
    "payment_method",
    "location",
    "discount_applied",
)
LEDGER = [
    make_sale(sale_id, price, quantity, sale_date, **dict(zip(_LABELS, labels)))
    for sale_id, price, quantity, sale_date, *labels in [
        (1, 1.00, 1, "2023-01-10", "C1", "Food", "A", "Cash", "Shop-Floor", "No"),
        (2, 1.01, 1, "2023-03-05", "C1", "Food", "A", "Cash", "Shop-Floor", "No"),
        (3, 2.00, 3, "2023-01-20", "C2", "Food", "B", "Card", "Web", "Yes"),
        (4, 3.00, 2, "2024-01-15", "C3", "Food", "B", "Card", "Web", "Yes"),
        (5, 4.00, 1, "2024-01-31", "C4", "Toys", "A", "Cash", "Web", "Unknown"),
        (
            6,
            0.99,
            1,
            "2024-01-05",
            "C5",
            "Toys",
            "Unknown Item",
            "Voucher",
            "Web",
            "Unknown",
        ),
        (7, 0.99, 1, "2025-01-15", "c1", "Food", "B", "Card", "Web", "Yes"),
        (8, 1.01, 1, "2024-01-10", "C2", "Food", "A", "Voucher", "Web", "Unknown"),
    ]
]
RAW = [
    record(1),
    record(2, transaction_id="T1"),
    record(3, "A", "5", "3", None, transaction_id="T1"),
    record(4, "A", "NaN", "2", "", category=" FOOD"),
    record(5, None, "two", "1", "5"),
    record(6, "A", "6", "1", "6.01"),
    record(7, "B", "5", "1", "7"),
    record(8, "C", None, None, "9", transaction_id=None),
    record(9, "C", "3", "3", "9", transaction_id="N/A"),
    record(10, None, "8", "1", "8", category="Toys", discount_applied="yes"),
    record(11, "A", "two", "1", "5", transaction_date="2023-02-30"),
]
STAGED = [
    LEDGER[0],
    *[LEDGER[1] | {"quantity": 2, "total_spent": None}] * 2,
    LEDGER[2] | {"transaction_id": None},
    LEDGER[0] | {"transaction_id": "1 "},
]

# LEDGER has 8 orders totalling 21.00. Revenue in its complete months is 7.00, 1.01 and 12.00, averaging 6.67.
EXPECTED_ORDERED_ROWS = {
    "top_customers": [
        ("C2", 7.01, 2, 3.51, day("2023-01-20"), day("2024-01-10")),
        ("C3", 6.00, 1, 6.00, day("2024-01-15"), day("2024-01-15")),
        ("C4", 4.00, 1, 4.00, day("2024-01-31"), day("2024-01-31")),
        ("C1", 2.01, 2, 1.01, day("2023-01-10"), day("2023-03-05")),
        ("C5", 0.99, 1, 0.99, day("2024-01-05"), day("2024-01-05")),
    ],
    "discount_impact": [
        ("Yes", 3, 4.33, 2.0),
        ("Unknown", 3, 2.00, 1.0),
        ("No", 2, 1.01, 1.0),
    ],
    "payment_mix": [
        ("Card", 3, 37.5, 12.99),
        ("Cash", 3, 37.5, 6.01),
        ("Voucher", 2, 25.0, 2.00),
    ],
}


def approx_rows(rows: list[tuple]) -> list[tuple]:
    return [
        tuple(
            pytest.approx(cell, rel=1e-9) if isinstance(cell, float) else cell
            for cell in row
        )
        for row in rows
    ]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    write_parquet(data_dir / "sales_ledger.parquet", LEDGER, SALES_SCHEMA)
    write_parquet(data_dir / "raw_transactions.parquet", RAW, RAW_SCHEMA)
    write_parquet(
        data_dir / "staged_sales.parquet",
        [{"file_name": "f.csv", **row} for row in STAGED],
        STAGED_SCHEMA,
    )
    return lambda name: discover_queries()[name](spark, str(data_dir))


@pytest.mark.parametrize("name", EXPECTED_ORDERED_ROWS)
def test_report_returns_expected_rows_in_order(run, name):
    assert list(map(tuple, run(name).collect())) == EXPECTED_ORDERED_ROWS[name]


def test_discovers_functional_dependencies(run):
    actual = {row[:2]: row[2:] for row in values(run("discover_dependencies"))}
    expected = {
        ("item", "price_per_unit"): (6, 3, 1, 5, 500 / 6),
        ("category", "item"): (9, 1, 1, 6, 600 / 9),
        ("category,price_per_unit", "item"): (6, 3, 1, 5, 500 / 6),
        ("price_per_unit,quantity", "total_spent"): (6, 5, 0, 6, 100.0),
    }
    assert len(actual) == 50 and [actual[pair] for pair in expected] == approx_rows(
        list(expected.values())
    )


def test_only_first_colliding_column_binds(spark):
    lines_df = frame(
        spark,
        [("a.csv", 1, " "), ("a.csv", 2, "Item,ITEM,Note"), ("a.csv", 3, ",B,")],
        LINE_SCHEMA,
    )
    assert values(
        profile_export_headers(lines_df), "position", "name", "binds", "collides"
    ) == [
        (1, "item", True, True),
        (2, "item", False, True),
        (3, "note", False, False),
    ]


def test_price_premium_and_product_tail(spark):
    sales_df = make_sales_df(spark, LEDGER)
    catalogue_mean = (3.02 / 3 + 2.165 + 4 + 0.99) / 4
    expected_premium = (4, 3.0825, catalogue_mean, 308.25 / catalogue_mean - 100)
    assert values(price_premium(sales_df, k=2)) == approx_rows([expected_premium])
    assert values(product_tail(sales_df, k=3)) == approx_rows(
        [(3, 4, 5 / 3, 2.0, 8.01, 801 / 21)]
    )


def test_leaders_break_ties_by_name_and_use_category_total_for_share(spark):
    rows = [
        make_sale(n, price, item=item)
        for n, (item, price) in enumerate(zip("zaaBC", [4, 1, 1, 2, 2]))
    ]
    assert values(
        category_month_leaders(make_sales_df(spark, rows)),
        "place",
        "item",
        "revenue",
        "share_pct",
    ) == [
        (1, "z", 4, 40),
        (2, "B", 2, 20),
        (3, "C", 2, 20),
    ]


def test_backtest_counts_restored_wrong_and_unrecovered_values(spark):
    donors = [
        make_sale("b", 5, day="2023-01-01"),
        make_sale("a", 6, day="2023-01-01"),
        make_sale("0", 6, day="2023-06-01", item="B"),
    ]
    holdout = [
        make_sale(1, 6),
        make_sale(2, 6, item="B"),
        make_sale(3, 5, 2, total_spent=12.0),
        make_sale(4, 7, item="C"),
    ]
    holdout += [
        make_sale(5, 5, item="B", total_spent=5.01),
        make_sale(6, 6, item="Unknown Item"),
    ]
    assert values(
        recovery_backtest(make_sales_df(spark, donors + holdout), date(2024, 1, 1))
    ) == [
        ("item", "Food", 5, 2, 2, 1),
        ("item_and_price", "Food", 5, 2, 1, 2),
        ("price", "Food", 5, 2, 2, 1),
    ]


@pytest.mark.parametrize("before", [date(2025, 1, 1), None])
def test_revenue_bridge_skips_year_without_sales_and_rounds_half_up(spark, before):
    earlier_sales = [
        make_sale(1, 0.505, 2, "2021-05-01"),
        make_sale(2, 7, 1, "2021-05-01", item="Lost", category="Toys"),
    ]
    later_sales = [
        make_sale(3, 2, 1, "2023-05-01"),
        make_sale(4, 3, 1, "2023-05-01", item="New"),
        make_sale(5, 9, 1, "2025-05-01"),
    ]
    assert values(
        revenue_bridge(make_sales_df(spark, earlier_sales + later_sales), before)
    ) == [
        ("Food", 2023, 2021, 1.01, 5.00, -0.50, 1.49, 3.00, 0),
        ("Toys", 2023, 2021, 7.00, 0, 0, 0, 0, -7.00),
    ]


def test_price_recovery_uses_nearest_date_and_falls_back_to_first_donor(
    spark, either_join
):
    def dated_record(
        sale_date: str | None,
        row_no: int,
        item: str | None,
        price: str | None,
        total: str | None = None,
    ) -> dict:
        return record(row_no, item, price, "1", total, transaction_date=sale_date)

    donors = [
        dated_record(None, 1, "A", "1"),
        dated_record("2024-01-11", 2, "A", "2"),
        dated_record("2024-01-01", 3, "A", "3"),
    ]
    donors += [
        dated_record("2024-01-01", 4, "A", "4"),
        dated_record("soon", 5, "B", "5"),
    ]
    unpriced = [
        dated_record("2024-01-06", 6, "A", None),
        dated_record("2024-01-07", 7, "A", None),
        dated_record("2010-01-01", 8, "A", None),
    ]
    unpriced += [
        dated_record(None, 9, "A", None),
        dated_record("2024-01-01", 10, "B", None),
        dated_record(None, 11, None, None, "4"),
    ]
    recovered_df = recover_price_as_of(
        dedup_and_standardize(
            make_raw_df(spark, [*donors, *unpriced, dated_record(None, 12, "C", None)])
        )
    )
    assert values(
        recovered_df, "row_no", "item", "total_spent", "price_source", "donor_row_no"
    )[4:] == [
        (5, "B", 5, "stated", None),
        (6, "A", 3, "nearest", 3),
        (7, "A", 2, "nearest", 2),
        (8, "A", 3, "nearest", 3),
        (9, "A", 1, "first", 1),
        (10, "B", 5, "first", 5),
        (11, "A", 4, "derived", None),
        (12, "C", None, "none", None),
    ]


def test_implausible_sales_thresholds_are_exclusive(spark, either_join):
    # Food has a median quantity of 2 and total of 2.00. The date quartiles are ten days apart, on 1 and 11 March.
    baseline = [make_sale(n, 1, 1 + n % 2, f"2024-03-{n % 2}1") for n in range(8)]
    at_limits = [
        make_sale("early", 5, 40, "2024-01-31"),
        make_sale("late", 900, 99, "2024-04-10", category="Yachts"),
    ]
    outliers = [
        make_sale("many", 0.01, 41, "2024-01-30"),
        make_sale("dear", 200.01, 2, "2024-04-11", total_spent=200.01),
    ]
    assert values(
        find_implausible_sales(make_sales_df(spark, baseline + at_limits + outliers)),
        "transaction_id",
        "reasons",
    ) == [
        ("dear", "large_total,stray_date"),
        ("many", "large_quantity,stray_date"),
    ]
