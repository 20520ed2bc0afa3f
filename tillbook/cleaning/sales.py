"""The second half of cleaning: from standardised records to rows in the shape of the sales table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull

from tillbook.cleaning.recovery import recover_missing
from tillbook.cleaning.standardize import materialize_deduped_records
from tillbook.operators.columns import calendar_columns, fill_constant, finalize_numbers
from tillbook.schema import EXPORT_FIELDS, SALES_COLUMNS, UNKNOWN_ITEM


def was_missing(field: str) -> Column:
    """In a trace: whether the field had no usable value before recovery."""
    return col(f"lacked_{field}")


def finish(recovered: DataFrame) -> DataFrame:
    """Label items that stayed unknown, round quantity and total, and add the calendar columns."""
    return (
        recovered.transform(fill_constant, {"item": UNKNOWN_ITEM})
        .transform(finalize_numbers, ["quantity"], ["total_spent"])
        .transform(calendar_columns, "transaction_date")
    )


def trace_cleaning(records: DataFrame, order_by: str = "row_no") -> DataFrame:
    """Clean the result of ``first_records``, but keep every row and note what happened to it.

    Beside the cleaned columns, a trace has ``lacked_<field>`` for each field, ``price_source``,
    ``item_known`` and ``recoverable``. The cleaned rows and all audits are read off the same trace, so
    they cannot disagree; columns that a reader does not use cost nothing.
    """
    before = {
        f"lacked_{name}": isnull(name)
        for name in EXPORT_FIELDS
        if name != "discount_applied"
    }
    recovered = recover_missing(records.withColumns(before), order_by)
    return finish(recovered.withColumn("item_known", isnotnull("item")))


def select_retained_sales(trace: DataFrame, *carried: str) -> DataFrame:
    """The cleaned columns, after any ``carried`` ones, of the rows whose revenue is known."""
    return trace.filter("recoverable").select(*carried, *SALES_COLUMNS)


def clean_sales(raw: DataFrame, order_by: str = "row_no") -> DataFrame:
    """Turn a raw export into ``order_by`` and the 14 cleaned columns. The rows are not validated yet.

    ``order_by`` is a unique column that gives the order of the export: of a repeated id, and of
    donors that disagree, the first wins.
    """
    return select_retained_sales(
        trace_cleaning(materialize_deduped_records(raw, order_by), order_by), order_by
    )
