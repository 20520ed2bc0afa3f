"""Incremental load: clean the export files that arrived since the last run and append their sales to the table.

Each file is cleaned using only its own data and that of earlier files, so the result does not depend on how files
are batched into runs. Earlier files are never reread. Instead, each run saves its state in ``run=<number>``:

* ``files``: the paths processed by the run
* ``records``: the id, item and numeric fields of each deduplicated record, sorted by id
* ``offers``: the first donor of each item and price, up to and including this run
* ``quarantine``, ``set_aside`` and ``faulty_files``: the same outputs as the cleaning job

Sales are appended first and the run folder is committed last, with a single rename. If a run is interrupted between
the two, the next run reprocesses the same files and appends only the sales missing from the table.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnull, lit, row_number, when

from tillbook.cleaning.recovery import RecoveryLookups, aggregate_donors
from tillbook.cleaning.sales import finish, select_retained_sales
from tillbook.cleaning.validation import sale_rules
from tillbook.functions.parsing import ISO_DATE, null_if_missing
from tillbook.operators.checks import ValidationResult, validate_rows
from tillbook.operators.columns import all_not_null, solve_product
from tillbook.operators.joins import KeyedBatch, Lookup, lookup_join
from tillbook.operators.lookups import AsOf
from tillbook.operators.metrics import sort_rows_unstable
from tillbook.plans.clean import first_rows
from tillbook.plans.load import require_reconciled
from tillbook.schema import (
    SALES_WITH_FILE_NAME_SCHEMA,
    NUMBER_FIELDS,
    RECOVERABLE_FIELDS,
    SALES_COLUMNS,
)
from tillbook.session import run_concurrently
from tillbook.sources.exports import (
    LINEAGE_COLUMNS,
    open_exports,
    get_well_formed_records,
    get_quarantined_records,
)
from tillbook.sources.folders import Folder, Location, drafting
from tillbook.sources.listing import data_files, named_files
from tillbook.sources.sales_table import get_sales_table
from tillbook.sources.tables import Table
from tillbook.workspace import Stage, pin, staging

# Record columns persisted across runs. ``id`` is trimmed, and both ids are empty strings if the export had no id.
_REMEMBERED = ("id", "untrimmed_id", "row_no", *RECOVERABLE_FIELDS)


def load_new_exports(
    spark: SparkSession,
    export_dir: Location,
    table_dir: Location,
    runs_dir: Location | None = None,
    multiline: bool = False,
    date_formats: Sequence[str] = (ISO_DATE,),
) -> DataFrame:
    """Load unprocessed files in name order and return the table, including each sale's ``file_name``.

    Run state is stored in ``runs_dir``, which defaults to ``<table_dir>_runs``. The load is append-only, and a run
    with no new files is a no-op. Files must be complete on arrival and must not be modified afterwards.
    """
    table = get_sales_table(spark, table_dir, SALES_WITH_FILE_NAME_SCHEMA)
    input_dir = Folder(spark, export_dir)
    if not input_dir.exists():
        raise FileNotFoundError(input_dir.path)
    table.folder.create()
    table.finish_write()
    runs_root = Folder(spark, runs_dir or f"{table.folder}_runs")
    prior_runs = [
        runs_root / name for name in runs_root.names() if name.startswith("run=")
    ]

    # The collected paths are no larger than a directory listing of all the files loaded so far.
    manifest_reader = spark.read.schema("path string, rows_so_far long")
    loaded = (
        dict(manifest_reader.parquet(*(f"{run}/files" for run in prior_runs)).collect())
        if prior_runs
        else {}
    )
    new_files = [file for file in data_files(input_dir) if file.path not in loaded]
    paths = [file.path for file in new_files if not file.hidden]
    if not paths:
        return table.read()

    row_offset = max(loaded.values(), default=0)
    current_run = runs_root / f"run={len(prior_runs) + 1:09d}"
    with staging(spark) as stage, drafting(current_run) as temp_dir:
        with open_exports(input_dir, multiline, na_tokens=(), only=paths) as export:
            renumbered = export.rows.withColumns(
                {name: col(name) + row_offset for name in ("row_no", "file_end")}
            )
            untrimmed_id = coalesce(null_if_missing(col("transaction_id")), lit(""))
            rows = stage(
                first_rows(
                    renumbered.withColumn("untrimmed_id", untrimmed_id), date_formats
                )
            )
        records = get_well_formed_records(rows).withColumn(
            "id", coalesce("transaction_id", lit(""))
        )
        new_records, prior_matches = _dedup_against_history(records, prior_runs)
        prior_donors = (
            [spark.read.parquet(f"{prior_runs[-1]}/offers")] if prior_runs else []
        )
        donors = pin(
            aggregate_donors(
                _union_frames(
                    [new_records, *prior_donors],
                    "row_no",
                    "item",
                    "category",
                    "price_per_unit",
                )
            )
        )
        validation = _validate_new_records(
            new_records,
            prior_matches,
            RecoveryLookups.from_offers(donors, as_of=AsOf("row_no", "file_end")),
            stage,
        )

        total_rows = row_offset + (export.blocks.agg(F.max("file_end")).first()[0] or 0)
        outputs = {
            "files": named_files(spark, paths).withColumn(
                "rows_so_far", lit(total_rows).cast("long")
            ),
            "records": sort_rows_unstable(
                new_records.select(*_REMEMBERED), ["id"], ["row_no"]
            ),
            "offers": donors.frame.drop("donors"),
            "quarantine": validation.failed,
            "set_aside": get_quarantined_records(rows),
            "faulty_files": export.faulty_files(new_files),
        }
        writes = (
            partial(df.write.parquet, (temp_dir / name).path)
            for name, df in outputs.items()
        )
        run_concurrently(spark, partial(_add, validation.passed, table), *writes)
        temp_dir.move_to(current_run)
    return table.read()


def _union_frames(frames: Sequence[DataFrame], *columns: str) -> DataFrame:
    return reduce(DataFrame.union, (df.select(*columns) for df in frames))


def _dedup_against_history(
    records: DataFrame, prior_runs: Sequence[Folder]
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the records with an unseen untrimmed id, and any prior records that match the batch on trimmed id."""
    if not prior_runs:
        return records, []
    reader = records.sparkSession.read.schema(records.select(*_REMEMBERED).schema)
    history = reader.parquet(*(f"{run}/records" for run in prior_runs))
    matches = pin(KeyedBatch(records.select("id").distinct(), "id").matches_in(history))
    return records.join(
        matches.for_join().select("untrimmed_id"), "untrimmed_id", "left_anti"
    ), [matches.frame]


def _validate_new_records(
    new_records: DataFrame,
    prior_matches: Sequence[DataFrame],
    lookups: RecoveryLookups,
    stage: Stage,
) -> ValidationResult:
    cleaned = select_retained_sales(
        finish(lookups.recover(new_records)), *LINEAGE_COLUMNS, "file_end", "id"
    )
    duplicate_ids = Lookup.measured(
        _find_duplicate_ids(
            _union_frames([new_records, *prior_matches], *_REMEMBERED), lookups.prices
        ),
        ["id"],
    )
    is_duplicate = (col("shared_from") <= col("file_end")).eqNullSafe(True)
    flagged = stage(
        lookup_join(cleaned, duplicate_ids).withColumn("id_shared", is_duplicate)
    )
    return validate_rows(flagged, sale_rules(), [*LINEAGE_COLUMNS, *SALES_COLUMNS])


def _find_duplicate_ids(records: DataFrame, prices: Lookup) -> DataFrame:
    """Return each id shared by multiple cleaned rows, with the ``row_no`` at which it first becomes a duplicate.

    A record dropped for a missing price counts as a cleaned row once a later file supplies that price.
    """
    donor_prices = prices.frame.selectExpr(
        "item", "price_per_unit AS lent_price", "row_no AS lent_from"
    )
    joined = lookup_join(
        records,
        Lookup(donor_prices, ["item"], prices.small),
        needed=isnull("price_per_unit"),
    )
    derived = solve_product(joined, *NUMBER_FIELDS)
    cleaned_from = when(all_not_null(NUMBER_FIELDS), col("row_no")).otherwise(
        greatest("row_no", "lent_from")
    )
    price = coalesce("price_per_unit", "lent_price")
    priced = derived.withColumns({"shared_from": cleaned_from, "price_per_unit": price})
    cleaned = solve_product(priced, *NUMBER_FIELDS).filter(all_not_null(NUMBER_FIELDS))
    occurrence = row_number().over(Window.partitionBy("id").orderBy("shared_from"))
    return (
        cleaned.select("id", "shared_from", occurrence.alias("place"))
        .filter("place = 2")
        .drop("place")
    )


def _add(sales: DataFrame, table: Table) -> None:
    """Append the sales missing from the table, comparing ids only. Ids overlap only after an interrupted run."""
    ids = KeyedBatch(sales.select("transaction_id"), "transaction_id")
    existing = pin(ids.matches_in(table.read().select("transaction_id")))
    if existing.rows < ids.rows:
        new_sales = (
            sales.join(existing.for_join(), "transaction_id", "left_anti")
            if existing.rows
            else sales
        )
        table.append(new_sales, verify=partial(require_reconciled, new_sales))
