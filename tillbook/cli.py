"""Clean, load and report on sales transactions. Every location may be any path that Spark can reach."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from importlib import import_module
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.parsing import ISO_DATE
from tillbook.operators.checks import DataQualityError
from tillbook.plans import clean, load, recurring, report
from tillbook.plans.history import SaleHistory
from tillbook.plans.incremental import MonthlyTrend, TillLoader
from tillbook.plans.run import STAGES, Run
from tillbook.schema import MESSAGE_SCHEMA, SALES_WITH_LINEAGE_SCHEMA
from tillbook.session import get_session
from tillbook.sources.csv_files import csv_export
from tillbook.sources.sales_table import get_sales_table
from tillbook.streaming.exports import ExportFolderStream
from tillbook.streaming.sales import CustomerTotalsStream, TopProductsStream
from tillbook.streaming.tills import (
    CleanAndLoadStream,
    DailyRevenueStream,
    QualityMonitorStream,
)

QUERY_PACKAGES = ("cleaning", "quality", "reports", "models", "plans", "operators")
STREAMS = {
    "exports": ExportFolderStream,
    "clean-and-load": CleanAndLoadStream,
    "daily-revenue": DailyRevenueStream,
    "quality-monitor": QualityMonitorStream,
    "top-products": TopProductsStream,
    "customer-totals": CustomerTotalsStream,
}

Args = argparse.Namespace
Query = Callable[[SparkSession, str], DataFrame]


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def discover_queries() -> dict[str, Query]:
    """Return the queries from all ``QUERY_PACKAGES``, keyed by name."""
    modules = (
        import_module(f"tillbook.{package}.queries") for package in QUERY_PACKAGES
    )
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }


def _print_saved(saved_reports: Mapping[str, report.SavedReport]) -> None:
    for name, saved_report in saved_reports.items():
        print(f"{name}\t{saved_report.row_count}\t{saved_report.path}")


def _export_options(args: Args) -> dict:
    return {
        "multiline": args.multiline,
        "date_formats": args.date_formats or (ISO_DATE,),
    }


def _clean(spark: SparkSession, args: Args) -> None:
    """Turn a folder of raw CSV exports into validated CSV, a quarantine and an audit."""
    clean.clean_export_files(
        spark, args.exports, args.out, args.strict, **_export_options(args)
    )


def _load(spark: SparkSession, args: Args) -> None:
    """Overwrite the sales table with the valid files from a folder of cleaned CSV."""
    load.load_sales_table(
        spark, args.cleaned, args.table, args.refused, strict=args.strict
    )


def _load_exports(spark: SparkSession, args: Args) -> None:
    """Clean a folder of raw CSV exports and overwrite the sales table with the result."""
    load.load_exports(
        spark, args.exports, args.table, strict=args.strict, **_export_options(args)
    )


def _load_new(spark: SparkSession, args: Args) -> None:
    """Incrementally clean and load the raw CSV exports that no earlier run has loaded."""
    recurring.load_new_exports(spark, args.exports, args.table, **_export_options(args))


def _report(spark: SparkSession, args: Args) -> None:
    """Save the nine standard reports, or the results of the given SQL files, as CSV."""
    sales_df = get_sales_table(spark, args.table).read()
    if args.sql:
        sql_by_name = {path.stem: path.read_text(encoding="utf-8") for path in args.sql}
        _print_saved(report.named_sql_reports(sales_df, sql_by_name, args.out))
    else:
        _print_saved(report.report_pack(sales_df, args.out, args.before))


def _dashboard(spark: SparkSession, args: Args) -> None:
    """Save the data for each dashboard panel as CSV."""
    _print_saved(
        report.dashboard_data(
            get_sales_table(spark, args.table).read(), args.out, args.before
        )
    )


def _run(spark: SparkSession, args: Args) -> None:
    """Run the clean, load and report pipeline, or resume an interrupted run."""
    run = Run(
        spark,
        args.exports,
        args.out,
        before=args.before,
        strict=args.strict,
        **_export_options(args),
    )
    run.run_id = args.run_id or run.run_id
    _print_saved(run.execute(args.through).get("report", {}))


def _build_till_loader(spark: SparkSession, args: Args) -> TillLoader:
    trend = MonthlyTrend(spark, args.trend) if args.trend else None
    if trend and not trend.table.folder.exists():
        trend.rebuild(get_sales_table(spark, args.table).read())
    return TillLoader(spark, args.table, args.quarantine, trend)


def _append(spark: SparkSession, args: Args) -> None:
    """Append new sales from till messages to the sales table."""
    _build_till_loader(spark, args).append_new_sales(
        spark.read.schema(MESSAGE_SCHEMA).parquet(args.messages)
    )


def _upsert(spark: SparkSession, args: Args) -> None:
    """Upsert new and corrected sales from till messages into the sales table."""
    _build_till_loader(spark, args).upsert_corrections(
        spark.read.schema(MESSAGE_SCHEMA).parquet(args.messages)
    )


def _compact(spark: SparkSession, args: Args) -> None:
    """Compact the small files left in the sales table by repeated appends and upserts."""
    get_sales_table(spark, args.table, SALES_WITH_LINEAGE_SCHEMA).compact()


def _history(spark: SparkSession, args: Args) -> None:
    """Update each sale's version history with corrections from till messages."""
    history = SaleHistory(spark, args.out)
    if not history.versions.folder.exists():
        history.start_from(get_sales_table(spark, args.table).read())
    history.apply(spark.read.schema(MESSAGE_SCHEMA).parquet(args.messages))


def _stream(spark: SparkSession, args: Args) -> None:
    """Run a streaming job that updates its output as files arrive in a folder."""
    ledger_args = [get_sales_table(spark, args.ledger)] if args.ledger else []
    job = STREAMS[args.job](
        spark,
        args.out,
        *ledger_args,
        **(_export_options(args) if args.job == "exports" else {}),
    )
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    job.start(
        job.watch(args.inbox, args.files_per_batch), args.partitions, **trigger
    ).awaitTermination()


def _query(spark: SparkSession, args: Args) -> None:
    """Run a built-in query on a data directory."""
    result_df = discover_queries()[args.name](spark, args.data)
    if args.out:
        csv_export(result_df, args.out)
    else:
        result_df.show(args.rows, truncate=False)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillbook", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, such as 'local[*]'; spark-submit sets its own"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    options = {
        "--before": {
            "type": date.fromisoformat,
            "help": "compare periods ended by this day, not by the data's end",
        },
        "--strict": {
            "action": "store_true",
            "help": "fail, and publish nothing, if any row is invalid",
        },
        "--multiline": {
            "action": "store_true",
            "help": "quoted fields may hold line breaks",
        },
        "--date-formats": {
            "nargs": "+",
            "help": f"such as 'dd/MM/yyyy HH:mm', tried in order; {ISO_DATE} by default",
        },
        "--refused": {
            "help": "where to list the refused files; TABLE_refused by default"
        },
        "--sql": {
            "type": Path,
            "nargs": "+",
            "help": "local files, each with one query on the table 'sales'",
        },
        "--run-id": {
            "help": "names the run; giving it again skips the stages that have finished"
        },
        "--through": {
            "choices": STAGES,
            "default": STAGES[-1],
            "help": "the last stage to run",
        },
        "--trend": {"help": "a stored summary per month and category to keep current"},
        "--ledger": {"help": "the sales table that clean-and-load learns from"},
        "--every": {
            "help": "keep running at this interval, such as '1 minute', instead of catching up once"
        },
        "--files-per-batch": {
            "type": int,
            "help": "the most files that one micro-batch takes",
        },
        "--partitions": {
            "type": int,
            "help": "shuffle and state partitions, if not the session's",
        },
        "--out": {
            "help": "save the whole result there as CSV instead of showing its first rows"
        },
        "--rows": {"type": int, "default": 20, "help": "how many rows to show"},
        "job": {"choices": STREAMS},
        "name": {
            "choices": discover_queries(),
            "metavar": "name",
            "help": "one of: %(choices)s",
        },
    }
    usages = {
        _clean: "exports out --strict --multiline --date-formats",
        _load: "cleaned table --refused --strict",
        _load_exports: "exports table --strict --multiline --date-formats",
        _load_new: "exports table --multiline --date-formats",
        _report: "table out --before --sql",
        _dashboard: "table out --before",
        _run: "exports out --before --strict --multiline --date-formats --run-id --through",
        _append: "messages table quarantine --trend",
        _upsert: "messages table quarantine --trend",
        _compact: "table",
        _history: "messages table out",
        _stream: "job inbox out --ledger --every --files-per-batch --partitions --multiline --date-formats",
        _query: "name data --out --rows",
    }
    for action, usage in usages.items():
        name = action.__name__.lstrip("_").replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for argument in usage.split():
            subparser.add_argument(argument, **options.get(argument, {}))
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status, which is 1 if a data quality check failed."""
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "stream" and (STREAMS[args.job] is CleanAndLoadStream) != bool(
        args.ledger
    ):
        parser.error("--ledger goes with clean-and-load, which needs it")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    try:
        args.action(get_session(args.master), args)
    except DataQualityError as error:
        print(f"tillbook: {error}", file=sys.stderr)
        return 1
    return 0
