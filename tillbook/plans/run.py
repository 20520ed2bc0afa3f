"""Run the clean, load and report stages as one pipeline that can resume after an interruption at any point."""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.parsing import ISO_DATE
from tillbook.plans.clean import clean_export_files, clean_records, read_cleaned
from tillbook.plans.load import table_load
from tillbook.plans.report import SavedReport, report_pack
from tillbook.sources.folders import Folder, Location
from tillbook.sources.sales_table import get_sales_table
from tillbook.sources.tables import Table

log = logging.getLogger(__name__)

STAGES = ("clean", "load", "report")


@dataclass
class Run:
    """A pipeline run from ``source`` (an export folder or a DataFrame of raw records) to ``out_dir``.

    The stages write the ``cleaned`` CSV, the ``sales`` table and the ``reports``, each reading the previous
    stage's stored output. A stage is marked finished only after its output is committed. To resume a run,
    create another with the same ``run_id``; a new id starts from scratch and overwrites the output. ``before``
    is passed to the reports, and ``strict``, ``multiline`` and ``date_formats`` to cleaning.
    """

    spark: SparkSession
    source: Location | DataFrame
    out_dir: Location
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    before: date | None = None
    strict: bool = False
    multiline: bool = False
    date_formats: Sequence[str] = (ISO_DATE,)

    @property
    def out(self) -> Folder:
        return Folder(self.spark, self.out_dir)

    @property
    def table(self) -> Table:
        """The sales table. The cleaned CSV is sorted by date, so writing monthly partitions needs no shuffle."""
        return replace(get_sales_table(self.spark, self.out / "sales"), pregrouped=True)

    def clean(self) -> DataFrame:
        """Write the cleaned CSV along with its quarantine and audit outputs."""
        if isinstance(self.source, DataFrame):
            return clean_records(
                self.source,
                self.out,
                strict=self.strict,
                date_formats=self.date_formats,
            )
        return clean_export_files(
            self.spark,
            self.source,
            self.out,
            self.strict,
            self.multiline,
            self.date_formats,
        )

    def load(self) -> DataFrame:
        """Overwrite the table with the cleaned CSV once the constraint and reconciliation checks pass."""
        return table_load(
            read_cleaned(self.spark, self.out), self.table, read_once=True
        )

    def report(self) -> dict[str, SavedReport]:
        """Build the nine standard reports from the stored table and save them."""
        return report_pack(self.table.read(), self.out / "reports", self.before)

    def finished_stages(self) -> tuple[str, ...]:
        """Return this run's finished stages, or an empty tuple if another run has since used the output folder."""
        entries = self._progress.names()
        latest = entries[-1].partition("-")[2] if entries else None
        return next(
            (
                STAGES[:count]
                for count, stage in enumerate(STAGES, 1)
                if latest == self._entry(stage)
            ),
            (),
        )

    def execute(self, through: str = STAGES[-1]) -> dict[str, Any]:
        """Run the unfinished stages up to and including ``through``, and return their results by stage name.

        An error aborts the run, so downstream stages do not execute.
        """
        finished = self.finished_stages()
        if not finished:
            # Record the start so that an earlier run cannot resume from output this run overwrites.
            self._note("start")
        results = {}
        for stage in STAGES[len(finished) : STAGES.index(through) + 1]:
            log.info("run %s: %s", self.run_id, stage)
            results[stage] = getattr(self, stage)()
            self._note(stage)
        return results

    @property
    def _progress(self) -> Folder:
        """The progress log for all runs: numbered empty folders, which unlike files cannot be partially written."""
        return self.out / "_progress"

    def _entry(self, event: str) -> str:
        return f"{event}-{quote(self.run_id, safe='')}"

    def _note(self, event: str) -> None:
        sequence_no = (
            max(
                (int(entry.partition("-")[0]) for entry in self._progress.names()),
                default=0,
            )
            + 1
        )
        (self._progress / f"{sequence_no:09d}-{self._entry(event)}").create()


def run_pipeline(
    spark: SparkSession,
    export_dir: Location,
    out_dir: Location,
    before: date | None = None,
    date_formats: Sequence[str] = (ISO_DATE,),
) -> dict[str, SavedReport]:
    """Process a folder of raw exports into the cleaned CSV, the sales table and the nine saved reports."""
    return Run(
        spark, export_dir, out_dir, before=before, date_formats=date_formats
    ).execute()["report"]
