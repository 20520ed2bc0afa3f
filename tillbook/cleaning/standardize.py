"""First cleaning stage: deduplicate records, normalise text and cast column types."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillbook.functions.parsing import ISO_DATE, is_missing, parse_flag
from tillbook.operators.columns import (
    coerce_dates,
    coerce_numbers,
    label_flag,
    normalize_columns,
    null_missing,
    title_case,
    trim_text,
)
from tillbook.operators.dedup import dedup_by_key
from tillbook.schema import (
    EXPORT_FIELDS,
    NO,
    NUMBER_FIELDS,
    TEXT_FIELDS,
    TITLE_CASE_FIELDS,
    UNKNOWN,
    YES,
)
from tillbook.workspace import Stage, staging, store


def label_discount(df: DataFrame) -> DataFrame:
    """Map the boolean discount flag to a label. Null flags are labelled unknown rather than imputed."""
    return label_flag(df, "discount_applied", {True: YES, False: NO}, UNKNOWN)


def standardize_fields(
    raw_df: DataFrame, date_formats: Sequence[str] = (ISO_DATE,)
) -> DataFrame:
    """Normalise whitespace and case, parse numbers and dates, and label the discount. No rows are dropped."""
    return (
        raw_df.transform(null_missing, TEXT_FIELDS)
        .transform(trim_text, TEXT_FIELDS)
        .transform(title_case, TITLE_CASE_FIELDS)
        .transform(coerce_numbers, NUMBER_FIELDS)
        .transform(coerce_dates, ["transaction_date"], date_formats)
        .withColumn("discount_applied", parse_flag(col("discount_applied")))
        .transform(label_discount)
    )


def dedup_and_standardize(
    raw_df: DataFrame,
    order_by: str = "row_no",
    date_formats: Sequence[str] = (ISO_DATE,),
    within: Sequence[str] = (),
    stage: Stage | None = None,
) -> DataFrame:
    """Keep the first record for each transaction id and standardise it. Accepts raw export column names.

    Ids are compared before trimming. Ids that differ only by padding may belong to different sales, so both
    records are kept and validation flags them for review. ``lacked_discount_applied`` distinguishes missing
    flags from unparseable ones, since both get the same label. Columns in ``within`` are added to the
    deduplication key. For ``stage``, see ``dedup_by_key``.
    """
    normalized_df = null_missing(normalize_columns(raw_df), ["transaction_id"])
    deduped_df = dedup_by_key(
        normalized_df, ["transaction_id", *within], order_by, stage
    )
    flagged_df = deduped_df.withColumn(
        "lacked_discount_applied", is_missing(col("discount_applied"))
    )
    return standardize_fields(flagged_df, date_formats)


def materialize_deduped_records(
    raw_df: DataFrame, order_by: str = "row_no", fields: Sequence[str] = ()
) -> DataFrame:
    """Write the ``dedup_and_standardize`` output to shared storage, limited to ``order_by`` and ``fields`` if given.

    Recovery reads its input more than once, so materialising it avoids repeating the deduplication shuffle.
    """
    unused_fields = set(EXPORT_FIELDS) - {
        order_by,
        "transaction_id",
        "discount_applied",
        *(fields or EXPORT_FIELDS),
    }
    pruned_df = normalize_columns(raw_df).withColumns(
        dict.fromkeys(unused_fields, lit(None).cast("string"))
    )
    with staging(raw_df.sparkSession) as stage:
        deduped_df = dedup_and_standardize(pruned_df, order_by, stage=stage)
        return store(
            deduped_df.select(order_by, *fields) if fields else deduped_df, "records"
        )
