"""Generate small, deliberately corrupted synthetic datasets with far more edge cases than real data.

Values have low cardinality, so ties, duplicate keys and conflicting imputation donors are common.
"""

import csv
import io
import random
from datetime import date, timedelta
from pathlib import Path

from tests.support import STAGED_SCHEMA, make_message, record, make_sale, write_parquet
from tillbook.schema import (
    EXPORT_FIELDS,
    LINE_SCHEMA,
    MESSAGE_SCHEMA,
    RAW_SCHEMA,
    SALES_COLUMNS,
    SALES_SCHEMA,
)

SCHEMAS = {
    "export_lines": LINE_SCHEMA,
    "raw_transactions": RAW_SCHEMA,
    "sales_ledger": SALES_SCHEMA,
    "staged_sales": STAGED_SCHEMA,
    "till_feed": MESSAGE_SCHEMA,
}
ITEMS = [
    "a",
    "A",
    "é",
    "e\u0301",
    'x,"y"\\',
    "two\nlines",
    " padded ",
    "\U0001f600",
    "\uff21",
]
ITEMS += ["Unknown Item", *"BCDEFGH"]
CATEGORIES = ["Food", "food", "Bath and Body", "All", "3d o'clock"]
DIRTY_VALUES = [
    None,
    "",
    " ",
    "N/A",
    " NA",
    "nan",
    "two",
    "1e999",
    "0",
    "-0",
    "-3",
    "2.5",
    " 7 ",
    "7\n",
    "2023-02-30",
    "True ",
]


def _random_date(rng: random.Random) -> str:
    return str(date(2021, 11, 1) + timedelta(days=60 * rng.randrange(21)))


def _generate_raw_records(rng: random.Random) -> list[dict]:
    rows = []
    for n in range(500):
        price = rng.choice([0.1, 2.5, 7, 19.99])
        quantity = rng.randint(1, 4)
        row = record(
            3 * n,
            rng.choice(ITEMS),
            *map(str, (price, quantity, round(price * quantity, 2))),
            transaction_id=(
                "HOT"
                if n % 3 == 0
                else f"T{rng.randrange(900)}{rng.choice(['', '', '', ' '])}"
            ),
            category=rng.choice([str.upper, str.lower, "\u00a0{}\t".format])(
                rng.choice(CATEGORIES)
            ),
            transaction_date=_random_date(rng),
            discount_applied=rng.choice(["True", "false", None]),
        )
        row |= {
            name: rng.choice(DIRTY_VALUES)
            for name in EXPORT_FIELDS
            if rng.random() < 0.1
        }
        rows += [row, {**row, "row_no": 3 * n + 1}] if n % 9 == 0 else [row]
    rng.shuffle(rows)
    return rows


def _csv_line(fields, quoting: int) -> str:
    line = io.StringIO()
    csv.writer(line, quoting=quoting, lineterminator="").writerow(fields)
    return line.getvalue().replace("\n", " ")


def _generate_export_lines(rng: random.Random) -> list[dict]:
    records = _generate_raw_records(rng)
    files = {"blank.csv": [" "], "_header only.csv": ["Item"]}
    for index, name in enumerate(["10.csv", "9.csv", "a=b%c+d:e.csv", "Z.csv"]):
        fields = rng.sample([*EXPORT_FIELDS, "note"], 11 if index == 3 else 12)
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        header = _csv_line(
            [f" {field.replace('_', ' ').upper()}" for field in fields],
            csv.QUOTE_MINIMAL,
        )
        files[name] = ["", "\ufeff" + header][index % 2 :]
        for row in records[index::4]:
            full_row = [row.get(field) for field in fields]
            variants = [
                _csv_line(cells, quoting)
                for cells in (full_row, full_row[:5], [*full_row, None])
            ]
            files[name] += rng.choices([*variants, "  ", header], [40, 1, 1, 1, 1])
    return [
        {"file_name": name, "line_no": 1 + 700 * index, "line_text": text}
        for name, lines in files.items()
        for index, text in enumerate(lines)
    ]


def _generate_sale(rng: random.Random, transaction_id) -> dict:
    return make_sale(
        transaction_id,
        rng.choice([0.01, 0.1, 2.5, 10 / 3, 10 / 3, 900, 123456.78]),
        rng.choice([1, 1, 3, 300]),
        _random_date(rng),
        customer_id=rng.choice(
            ["WALK-IN", f"C{rng.randrange(30)}", f"c{rng.randrange(30)}"]
        ),
        item=rng.choice(ITEMS),
        category=rng.choice(CATEGORIES),
        location=rng.choice(["Shop-Floor", "Web Shop", "web shop ", "A Kiosk"]),
        payment_method=rng.choice(["Cash", "Card, Debit"]),
        discount_applied=rng.choice(["Yes", "No", "Unknown"]),
    )


def _generate_staged_sales(rng: random.Random, ledger: list[dict]) -> list[dict]:
    rows = [{"file_name": "loaded.csv", **row} for row in ledger[:20]]
    for n in range(90):
        row = {
            "file_name": f"f{n % 7}.csv",
            **(rng.choice(ledger[20:60]) if n % 2 else _generate_sale(rng, f"S{n}")),
        }
        row |= rng.choice(
            [{}, {rng.choice(SALES_COLUMNS): None}, {"item": "N/A"}, {"quantity": 0}]
        )
        row |= rng.choice(
            [
                {},
                {},
                {"transaction_id": None},
                {"transaction_id": "NA"},
                {"discount_applied": "yes"},
            ]
        )
        rows += [row] * (40 if n == 1 else 1)
    return rows


def _generate_messages(rng: random.Random) -> list[dict]:
    rows = []
    for n in range(120):
        transaction_id = rng.choice(["0", rng.randrange(40), f"N{rng.randrange(25)}"])
        row = make_message(
            n,
            transaction_id,
            2.5,
            rng.randint(-1, 6),
            _random_date(rng),
            rng.choice(["2024-12-31", "2025-01-01"]),
        )
        null_override = {rng.choice(EXPORT_FIELDS): None}
        row |= rng.choice(
            [{}, {}, {"discount_applied": True}, null_override, {"item": "N/A"}]
        )
        rows += [row] * rng.choice([1, 1, 3])
    rng.shuffle(rows)
    return rows


def write_edge_case_data(data_dir: Path, seed: int = 0) -> None:
    rng = random.Random(seed)
    ledger = [_generate_sale(rng, transaction_id) for transaction_id in range(300)]
    datasets = {
        "raw_transactions": _generate_raw_records(rng),
        "sales_ledger": ledger,
        "staged_sales": _generate_staged_sales(rng, ledger),
        "till_feed": _generate_messages(rng),
        "export_lines": _generate_export_lines(rng),
    }
    for name, rows in datasets.items():
        write_parquet(data_dir / f"{name}.parquet", rows, SCHEMAS[name])


def write_empty_data(data_dir: Path) -> None:
    for name, schema in SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", [], schema)
