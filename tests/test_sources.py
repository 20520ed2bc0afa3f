import csv
import random
from datetime import date

import pytest
from pyspark.sql.functions import col, raise_error, when

from tests.support import (
    get_file_mtimes,
    get_executed_plan,
    make_sale,
    make_sales_df,
    get_scan_metric,
    values,
)
from tillbook.schema import SALES_COLUMNS, SALES_SCHEMA
from tillbook.session import setting
from tillbook.sources.exports import open_exports, scan_exports, get_quarantined_records
from tillbook.sources.folders import Folder
from tillbook.sources.sales_table import read_sales_between, get_sales_table
from tillbook.sources.tables import IncompleteWriteError, save
from tillbook.workspace import staging

# Synthetic item names that exercise CSV edge cases.
EDGE_CASE_TEXTS = [
    "a,b",
    '12" pipe',
    '"',
    "A\\B",
    '\\"',
    " padded\t",
    "two\nlines",
    "cr\r\nlf",
    "#1",
    "限定",
    "x" * 9000,
]


def read_exports(spark, folder, fields=("item", "quantity"), multiline=False):
    with open_exports(Folder(spark, folder), multiline, fields) as export:
        records_df = (
            export.numbered_records()
            .orderBy("row_no")
            .select("file_name", "record_no", *fields)
        )
        return list(map(tuple, records_df.collect())), values(
            get_quarantined_records(export.rows), "file_name", "line_no", "fields"
        )


class TestExports:
    def test_maps_columns_using_each_file_header(self, spark, tmp_path):
        files = {
            "a b+c%20.csv": '\ufeff"Item", QUANTITY ,Note\r\n"x,""y""",1,n\r\n\r\n  \r\nA\\B\r\nN/A,"NULL", \r\n',
            "b.csv": "\n \nquantity,item\n2, p \n3,q,\nquantity,item\n\t\n4,r",
            "c.csv": "item\nonly\n",
            "d.csv": "item,quantity\n",
        }
        for name, content in files.items():
            (tmp_path / name).write_bytes(content.encode())
        records, quarantined = read_exports(spark, tmp_path)
        assert records == [
            ("a b+c%20.csv", 1, 'x,"y"', "1"),
            ("a b+c%20.csv", 2, "A\\B", None),
            ("a b+c%20.csv", 3, None, None),
            ("b.csv", 1, " p ", "2"),
            ("b.csv", 2, "item", "quantity"),
            ("b.csv", 3, None, "\t"),
            ("b.csv", 4, "r", "4"),
            ("c.csv", 1, "only", None),
        ]
        assert quarantined == [("b.csv", 5, ["3", "q", ""])]

    def test_preserves_record_order_across_input_splits(
        self, spark, tmp_path, either_join
    ):
        rng = random.Random(2)
        item_names = [
            text for text in EDGE_CASE_TEXTS if "\n" not in text and len(text) < 20
        ]
        rows = [
            [rng.choice(item_names), str(n), *["surplus"] * (n % 50 == 7)]
            for n in range(3000)
        ]
        rows[1500][0] = 'long, "quoted" ' * 2000
        with open(tmp_path / "big.csv", "w", encoding="utf-8", newline="") as file:
            file.write("\n" * 6000)
            csv.writer(file).writerows([["Item", "Quantity"], *rows])
        with setting(spark, "spark.sql.files.maxPartitionBytes", 4096):
            assert (
                scan_exports(spark.read, Folder(spark, tmp_path))
                .select("block")
                .distinct()
                .count()
                > 8
            )
            records, quarantined = read_exports(spark, tmp_path)
        assert records == [
            ("big.csv", n, *row)
            for n, row in enumerate((row for row in rows if len(row) == 2), 1)
        ]
        assert quarantined == [
            ("big.csv", 6002 + n, row) for n, row in enumerate(rows) if len(row) == 3
        ]

    def test_reads_part_files_with_headers_as_one_export(self, spark, tmp_path):
        folder = tmp_path / "file_name=june%3A1.csv"
        folder.mkdir()
        (folder / "part-0.csv").write_text("item,quantity\na,1\n")
        (folder / "part-1.csv").write_text("item,quantity\nb,2\nc,3,surplus\n")
        records, quarantined = read_exports(spark, tmp_path)
        assert records == [("june:1.csv", 1, "a", "1"), ("june:1.csv", 2, "b", "2")]
        assert quarantined == [("june:1.csv", 4, ["c", "3", "surplus"])]

    @pytest.mark.parametrize("multiline", [False, True])
    def test_handles_any_number_of_columns(self, spark, tmp_path, multiline):
        (tmp_path / "narrow.csv").write_text(
            "item,quantity\n" + "x," * 69 + "x\na,1,\nb,2\n"
        )
        (tmp_path / "wide.csv").write_text(
            "note," * 98 + "item,quantity\n" + "," * 98 + "c,3\n"
        )
        records, quarantined = read_exports(spark, tmp_path, multiline=multiline)
        assert records == [("narrow.csv", 1, "b", "2"), ("wide.csv", 1, "c", "3")]
        assert quarantined == [
            ("narrow.csv", 2, ["x"] * 70),
            ("narrow.csv", 3, ["a", "1", ""]),
        ]

    @pytest.mark.parametrize("multiline", [False, True])
    def test_parses_quoted_header_after_byte_order_mark(
        self, spark, tmp_path, multiline
    ):
        (tmp_path / "a.csv").write_bytes(
            '\n\ufeff"Note, free",Item,Quantity\nn,A,2\n'.encode()
        )
        assert read_exports(spark, tmp_path, multiline=multiline) == (
            [("a.csv", 1, "A", "2")],
            [],
        )

    def test_header_mapping_and_row_numbering_avoid_shuffle(
        self, spark, tmp_path, either_join
    ):
        (tmp_path / "a.csv").write_text("item\na\n")
        with open_exports(Folder(spark, tmp_path)) as export:
            assert "ShuffleQueryStage" not in get_executed_plan(
                export.numbered_records()
            )

    def test_many_multiline_records_round_trip(self, spark, tmp_path):
        rows = [[text, str(n)] for n, text in enumerate(EDGE_CASE_TEXTS * 250)]
        with open(tmp_path / "a.csv", "w", encoding="utf-8", newline="") as file:
            csv.writer(file).writerows([["Item", "Quantity"], *rows])
        assert [
            list(row[2:]) for row in read_exports(spark, tmp_path, multiline=True)[0]
        ] == rows

    def test_parses_multiline_records_when_enabled(self, spark, tmp_path):
        content = '\ufeffQuantity, Item\n\n1,"two\n\nlines, ""quoted"""\n  \n,\n2\n3,x,surplus\n4, A\\B '
        (tmp_path / "a.csv").write_bytes(content.encode())
        records, quarantined = read_exports(spark, tmp_path, multiline=True)
        assert [row[1:] for row in records] == [
            (1, 'two\n\nlines, "quoted"', "1"),
            (2, None, None),
            (3, None, "2"),
            (4, " A\\B ", "4"),
        ]
        assert [row[2] for row in quarantined] == [["3", "x", "surplus"]]

    def test_empty_folder_returns_no_records(self, spark, tmp_path):
        assert read_exports(spark, tmp_path) == ([], [])


class TestPublishing:
    def test_overwrite_archives_previous_output(self, spark, tmp_path):
        save(spark.range(7, 8), tmp_path / "out")
        assert values(save(spark.range(2), tmp_path / "out")) == [(0,), (1,)]
        (archive,) = tmp_path.glob("_replaced/out-*")
        assert values(spark.read.parquet(str(archive))) == [(7,)]

    @pytest.mark.parametrize("destination", [".", "notes.txt"])
    def test_refuses_to_overwrite_unrelated_files(self, spark, tmp_path, destination):
        (tmp_path / "notes.txt").write_text("mine")
        with pytest.raises(FileExistsError, match="notes.txt"):
            save(spark.range(2), tmp_path / destination)
        assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]

    def test_failed_write_preserves_output_and_removes_staging_files(
        self, spark, tmp_path
    ):
        save(spark.range(2), tmp_path / "out")
        mtimes_before = get_file_mtimes(tmp_path)
        with pytest.raises(Exception, match="broken"):
            save(
                spark.range(9).select(
                    when(col("id") < 8, 1).otherwise(raise_error("broken"))
                ),
                tmp_path / "out",
            )
        assert get_file_mtimes(tmp_path) == mtimes_before

    def test_staging_files_are_removed_on_exit(self, spark):
        with staging(spark) as stage:
            staged_file = Folder(spark, stage(spark.range(3)).inputFiles()[0])
            assert staged_file.exists()
        assert not staged_file.exists()


class TestSalesTable:
    OLD = [
        make_sale(1, day="2024-01-31"),
        make_sale(2, day="2024-02-01"),
        make_sale(3, day="2024-03-31"),
    ]

    @pytest.fixture
    def table(self, spark, tmp_path):
        table = get_sales_table(spark, tmp_path / "sales")
        table.replace(make_sales_df(spark, self.OLD))
        return table

    def test_is_readable_as_plain_parquet_with_all_columns(self, spark, table):
        assert table.read().schema == SALES_SCHEMA
        parquet_df = spark.read.parquet(table.folder.path)
        assert values(parquet_df, *SALES_COLUMNS) == [
            tuple(row.values()) for row in self.OLD
        ]

    def test_month_filter_prunes_partitions(self, spark, table):
        filtered_df = spark.sql(
            "SELECT * FROM {sales} WHERE year_month = '2024-03'", sales=table.read()
        )
        assert (
            values(filtered_df, "transaction_id") == [("3",)]
            and get_scan_metric(filtered_df, "numFiles") == 1
        )

    def test_year_month_inconsistent_with_date_is_preserved_and_queryable(
        self, spark, table
    ):
        mismatched = [
            make_sale(4, day="2024-02-02", year_month="2024-03"),
            make_sale(5, year_month="März/" * 100),
        ]
        table.append(make_sales_df(spark, mismatched))
        assert values(table.read()) == [
            tuple(row.values()) for row in self.OLD + mismatched
        ]
        assert values(
            table.read().filter("year_month = '2024-03'"), "transaction_id"
        ) == [("3",), ("4",)]
        assert values(
            read_sales_between(table, date(2024, 2, 1), date(2024, 2, 9)),
            "transaction_id",
        ) == [("2",), ("4",)]

    def test_date_range_prunes_partitions(self, table):
        filtered_df = read_sales_between(table, date(2024, 2, 1), date(2024, 3, 30))
        assert values(filtered_df, "transaction_id") == [("2",)]
        assert not any("2024-01" in file for file in filtered_df.inputFiles())
        assert (
            read_sales_between(table, date(2030, 1, 1), date(2030, 1, 2)).count() == 0
        )

    def test_compaction_rewrites_only_partitions_reaching_min_files(
        self, spark, table, tmp_path
    ):
        for transaction_id in (4, 5):
            table.append(
                make_sales_df(spark, [make_sale(transaction_id, day="2024-02-02")])
            )
        rows = values(table.read())
        mtimes_before = get_file_mtimes(tmp_path / "sales")
        table.compact(min_files=3)
        mtimes_after = get_file_mtimes(tmp_path / "sales")
        assert values(table.read()) == rows
        assert (
            len(mtimes_before),
            len(mtimes_after),
            len(mtimes_before.items() & mtimes_after.items()),
        ) == (5, 3, 2)

    @pytest.mark.parametrize("moves_before_stop", range(6))
    def test_partition_replacement_is_atomic(
        self, spark, table, monkeypatch, moves_before_stop
    ):
        original_move = Folder.move_to
        remaining_moves = iter(range(moves_before_stop))

        def move_or_fail(source, target):
            if next(remaining_moves, None) is None:
                raise InterruptedError
            original_move(source, target)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Folder, "move_to", move_or_fail)
            table.replace_partitions(
                make_sales_df(spark, [make_sale(4, day="2024-02-02")]),
                ["2024-01", "2024-02"],
            )
        if moves_before_stop:
            with pytest.raises(IncompleteWriteError):
                table.read()
        table.finish_write()
        expected = ["3", "4"] if moves_before_stop else ["1", "2", "3"]
        assert values(table.read(), "transaction_id") == [(key,) for key in expected]
