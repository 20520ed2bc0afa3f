"""Whether the sales table holds what the cleaned files say, and if not, where they part."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, equal_null, isnotnull, lit, struct, when

from tillbook.functions.money import sum_cents
from tillbook.functions.text import join_matching_names
from tillbook.operators.checks import reconcile_totals
from tillbook.operators.joins import KeyedBatch, Lookup, lookup_join
from tillbook.operators.metrics import group_metrics
from tillbook.schema import SALES_COLUMNS


def _staged_id_batch(staged: DataFrame) -> KeyedBatch:
    """Return the staged ids with their counts, used to prefilter the table's full history before any shuffle."""
    return KeyedBatch(staged.groupBy("transaction_id").count(), "transaction_id")


def reconcile_files(staged: DataFrame, sales: DataFrame) -> DataFrame:
    """Compare each file's row count and revenue with those of the table rows that match its ids.

    The files are pre-aggregated to one row per file and id, so a heavily duplicated id cannot skew the join.
    """
    cents = sum_cents(col("total_spent"))
    per_id = group_metrics(
        staged, ["file_name", "transaction_id"], {"_rows": count("*"), "_cents": cents}
    )
    candidates = _staged_id_batch(staged).candidates_in(sales)
    loaded = candidates.select(
        "transaction_id", "total_spent", lit(True).alias("_loaded")
    )
    totals = {
        "source_rows": F.sum("_rows"),
        "source_cents": F.sum("_cents"),
        "target_rows": count("_loaded"),
        "target_cents": cents,
    }
    per_file = group_metrics(
        per_id.join(loaded, "transaction_id", "left"), ["file_name"], totals
    )
    return reconcile_totals(per_file, by=["file_name"])


def reconcile_rows(staged: DataFrame, sales: DataFrame) -> DataFrame:
    """List the staged rows that are missing (``'absent'``) or different (``'changed'``) in the table."""
    compare_cols = [name for name in SALES_COLUMNS if name != "transaction_id"]
    ids = _staged_id_batch(staged)
    loaded = ids.candidates_in(sales).select(
        "transaction_id", struct(*compare_cols).alias("loaded")
    )
    is_matched = isnotnull("loaded")
    differing = join_matching_names(
        {name: ~equal_null(name, f"loaded.{name}") for name in compare_cols}
    )
    return (
        lookup_join(staged, Lookup(loaded, ["transaction_id"]), key_counts=ids.frame)
        .select(
            "file_name",
            "transaction_id",
            when(is_matched, "changed").otherwise("absent").alias("status"),
            when(is_matched, differing).alias("differing"),
            col("total_spent").alias("staged_total"),
            col("loaded.total_spent").alias("ledger_total"),
        )
        .filter("differing IS DISTINCT FROM ''")
    )
