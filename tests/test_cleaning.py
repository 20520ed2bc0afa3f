import random
from datetime import date

import pytest

from tests.support import make_raw_df, record, values
from tillbook.cleaning.recovery import recover_missing, recover_until_stable
from tillbook.cleaning.sales import clean_sales
from tillbook.cleaning.standardize import dedup_and_standardize
from tillbook.quality.profile import spelling_variants
from tillbook.schema import RECOVERABLE_FIELDS

DONORS = [
    record(1, "A", "5", "2", "10"),
    record(2, "A", "6", "1", "6"),
    record(3, "Derived", None, "2", "14"),
    record(4, "Dropped", "8", None, None),
    record(5, "Dime", "0.1", "1", "0.1"),
    record(6, transaction_id="TWIN"),
]

# Each case pairs a record ordered after DONORS with its expected cleaned values, or None if it is dropped.
CASES = {
    "lookup then arithmetic": (
        record(10, "A", None, "3", None),
        {"price_per_unit": 5, "total_spent": 15},
    ),
    "arithmetic then lookup": (
        record(11, None, None, "4", "20"),
        {"price_per_unit": 5, "item": "A"},
    ),
    "unreadable quantity": (record(12, "A", "5", "two", "10"), {"quantity": 2}),
    "missing token": (
        record(13, "N/A", "5.00", "1", "5", category=" FOOD "),
        {"item": "A"},
    ),
    "padded item finds its price": (
        record(14, "\u3000A\t", "", "1", None),
        {"item": "A", "total_spent": 5},
    ),
    "unrecoverable": (record(15, "A", "5", None, None), None),
    "lookup is per category": (
        record(16, None, "5", "1", "5", category="Drinks"),
        {"item": "Unknown Item"},
    ),
    "recovered rows do not donate": (
        record(17, None, "7", "1", "7"),
        {"item": "Unknown Item"},
    ),
    "dropped rows do donate": (record(18, None, "8", "1", "8"), {"item": "Dropped"}),
    "lookup beats arithmetic": (
        record(19, "A", None, "2", "12"),
        {"price_per_unit": 5, "reasons": "product_identity"},
    ),
    "derived price matches a stated one": (
        record(20, None, None, "3", "0.3"),
        {"item": "Dime"},
    ),
    "zero divisor": (record(21, "New", None, "0", "10"), None),
    "half quantity": (record(22, "A", "5", "2.5", "10"), {"quantity": 2}),
    "fractional quantity": (
        record(23, "A", "5", "2.5", "12.5"),
        {"reasons": "product_identity"},
    ),
    "refund": (
        record(24, "A", "5", "-1", "-5"),
        {"reasons": "positive_quantity,positive_total"},
    ),
    "repeated id": (record(25, transaction_id="T1"), None),
    "padded repeated id": (
        record(26, transaction_id="TWIN "),
        {"transaction_id": "TWIN", "reasons": "unique_id"},
    ),
    "casing": (
        record(27, location="shop-floor\t", category="AND ANDROID"),
        {"location": "Shop-Floor", "category": "and Android"},
    ),
    "calendar": (
        record(28),
        {
            "transaction_date": date(2024, 3, 5),
            "year": 2024,
            "month": 3,
            "year_month": "2024-03",
        },
    ),
    "impossible date": (
        record(29, transaction_date="2024-02-30"),
        {"year_month": None, "reasons": "date_present"},
    ),
    "odd flag": (record(30, discount_applied="yes"), {"discount_applied": "Unknown"}),
    "blank customer": (
        record(31, customer_id=" "),
        {"customer_id": "", "reasons": "required_text"},
    ),
    "padded token": (record(32, " NA"), {"item": "NA", "reasons": "required_text"}),
    "first null id": (
        record(33, transaction_id="NULL"),
        {"reasons": "required_text,unique_id"},
    ),
    "second null id": (record(34, transaction_id=None), None),
    "quantity beyond a bigint": (
        record(35, "A", "5", "1e25", "5e25"),
        {"quantity": None, "reasons": "positive_quantity,product_identity"},
    ),
}


def test_clean_sales_accepts_title_case_column_names(spark):
    raw_df = make_raw_df(spark, [record(1)])
    renamed_df = raw_df.toDF(
        *(name.replace("_", " ").title() for name in raw_df.columns)
    )
    assert values(clean_sales(renamed_df), "transaction_id", "total_spent") == [
        ("T1", 10)
    ]


def test_recover_missing_tracks_price_source(spark, either_join):
    rows = [record(1), record(2, "A", None, None, None)]
    rows += [record(3, "B", None, "2", "9"), record(4, "B", None, None, "9")]
    assert values(
        recover_missing(dedup_and_standardize(make_raw_df(spark, rows))),
        "row_no",
        "price_source",
        "recoverable",
    ) == [
        (1, "stated", True),
        (2, "lookup", False),
        (3, "derived", True),
        (4, "none", False),
    ]


def test_reports_spelling_variants_remaining_after_standardization(spark):
    spellings = [
        "home décor",
        "HOME DÉCOR ",
        "Home  Décor",
        "home de\u0301cor",
        "Home Decor",
        "Home Care",
        " ",
        None,
    ]
    standardized_df = dedup_and_standardize(
        make_raw_df(
            spark, [record(n, category=text) for n, text in enumerate(spellings)]
        )
    )
    assert values(spelling_variants(standardized_df)) == [
        ("category", variant, 1, "Home Décor", 2)
        for variant in ("Home  Décor", "Home Decor", "Home De\u0301Cor")
    ]


def recover_by_brute_force(records):
    """Repeatedly extend the price and item lookups from all rows, then impute missing values in every row."""
    rows = [
        [
            r["row_no"],
            r["item"],
            *(r[name] and float(r[name]) for name in RECOVERABLE_FIELDS[1:]),
            0,
            r["category"],
        ]
        for r in records
    ]
    price_lookup, item_lookup = {}, {}
    for round_number in range(1, len(rows) + 2):
        for _, item, price, *_, category in rows:
            if item is not None and price is not None:
                price_lookup.setdefault(item, price)
                item_lookup.setdefault((category, round(price, 4)), item)
        for row in rows:
            _, item, price, quantity, total, _, category = row
            price = price_lookup.get(item) if price is None else price
            if [price, quantity, total].count(None) == 1:
                if total is None:
                    total = price * quantity
                elif price:
                    quantity = total / price
                elif quantity:
                    price = total / quantity
            if item is None and price is not None and category is not None:
                item = item_lookup.get((category, round(price, 4)))
            if [item, price, quantity, total] != row[1:5]:
                row[1:6] = [item, price, quantity, total, round_number]
    return [tuple(row[:-1]) for row in rows]


def test_iterative_recovery_matches_brute_force(spark):
    rng = random.Random(3)

    def sample_nullable(non_null_probability, value):
        return str(value) if rng.random() < non_null_probability else None

    chained_records = [
        record(1, "Link", None, "2", "154", category="P"),
        record(2, "Link", None, "3", None, category="Q"),
        record(3, None, "77", None, "77", category="Q"),
    ]
    random_records = [
        record(
            n,
            sample_nullable(0.7, f"I{rng.randrange(90)}"),
            sample_nullable(0.1, rng.randrange(40)),
            sample_nullable(0.5, rng.randrange(4)),
            sample_nullable(0.5, rng.randrange(40)),
            category=sample_nullable(0.9, rng.choice("ABCDEF")),
        )
        for n in range(4, 500)
    ]
    expected = recover_by_brute_force(chained_records + random_records)
    assert [row[-1] for row in expected[:3]] == [1, 2, 3]
    recovered_df = recover_until_stable(
        dedup_and_standardize(make_raw_df(spark, chained_records + random_records))
    )
    assert values(recovered_df, "row_no", *RECOVERABLE_FIELDS, "last_round") == expected
