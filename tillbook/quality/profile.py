"""Profile raw exports before cleaning so that data quality issues can be fixed at the source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    collate,
    count,
    count_distinct,
    desc,
    equal_null,
    first,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode,
    regexp_replace,
    struct,
    trim,
    when,
)

from tillbook.functions.money import percent
from tillbook.functions.parsing import (
    is_missing,
    null_if_missing,
    parse_date,
    parse_flag,
    parse_number,
)
from tillbook.functions.text import header_name, join_matching_names, strip, without_bom
from tillbook.operators.checks import check_unique
from tillbook.operators.columns import null_missing, trim_text
from tillbook.operators.joins import Lookup, lookup_join
from tillbook.operators.metrics import group_metrics, stack_rows
from tillbook.operators.sketches import frequent_values
from tillbook.schema import EXPORT_FIELDS, NUMBER_FIELDS, TITLE_CASE_FIELDS
from tillbook.sources.exports import split_fields
from tillbook.workspace import pin

KEY_FIELDS = ("transaction_id", "customer_id", "item")
LABEL_FIELDS = ("customer_id", "item", *TITLE_CASE_FIELDS)


def profile_export_headers(lines: DataFrame) -> DataFrame:
    """List each file's raw and normalised column names, and whether each maps to an export field (``binds``).

    Ingestion silently ignores unmapped columns, so use this to detect renamed ones. ``collides`` flags
    columns in the same file that share a normalised name; only the first of those is mapped.
    """
    non_blank = lines.filter(trim("line_text") != "")
    headers = group_metrics(
        non_blank, ["file_name"], {"line": min_by("line_text", "line_no")}
    )
    columns = posexplode(split_fields(without_bom(col("line")))).alias(
        "index", "header"
    )
    name = header_name(col("header"))
    name_window = Window.partitionBy("file_name", name)
    return headers.select("file_name", columns).select(
        "file_name",
        (col("index") + 1).alias("position"),
        "header",
        name.alias("name"),
        (
            name.isin(*EXPORT_FIELDS)
            & (col("index") == F.min("index").over(name_window))
        ).alias("binds"),
        (count("*").over(name_window) > 1).alias("collides"),
    )


def missing_patterns(raw: DataFrame, cols: Sequence[str] = EXPORT_FIELDS) -> DataFrame:
    """Count the records per combination of missing fields; ``'none'`` denotes a complete record."""
    missing_flags = [is_missing(col(name)).alias(name) for name in cols]
    patterns = group_metrics(
        raw.select(*missing_flags), cols, {"row_count": count("*")}
    )
    names = join_matching_names({name: col(name) for name in cols})
    # An unpartitioned window is safe: there is at most one row per subset of fields, regardless of export size.
    total_rows = F.sum("row_count").over(Window.partitionBy())
    return patterns.select(
        when(names == "", "none").otherwise(names).alias("pattern"),
        sum(col(name).cast("int") for name in cols).alias("missing_fields"),
        "row_count",
        percent(col("row_count"), total_rows).alias("share_pct"),
    )


def unreadable_values(raw: DataFrame) -> DataFrame:
    """List the non-missing values that fail to parse, which cleaning would silently set to null."""
    parsers = {
        **dict.fromkeys(NUMBER_FIELDS, parse_number),
        "transaction_date": parse_date,
        "discount_applied": parse_flag,
    }
    parse_failures = {
        name: {"raw_value": when(isnull(parse(col(name))), null_if_missing(col(name)))}
        for name, parse in parsers.items()
    }
    values = raw.select("row_no", stack_rows("field", parse_failures)).filter(
        isnotnull("raw_value")
    )
    return group_metrics(
        values,
        ["field", "raw_value"],
        {"row_count": count("*"), "first_row_no": F.min("row_no")},
    )


def find_invalid_ids(raw: DataFrame) -> DataFrame:
    """List the trimmed ids that are duplicated or missing. Each untrimmed variant survives deduplication."""
    raw_ids = raw.select(
        "row_no", null_if_missing(col("transaction_id")).alias("spelling")
    )
    metrics = {
        "spellings": count_distinct("spelling"),
        "first_row_no": F.min("row_no"),
        "last_row_no": F.max("row_no"),
    }
    return check_unique(
        raw_ids.withColumn("transaction_id", strip(col("spelling"))),
        ["transaction_id"],
        metrics,
    )


def duplicate_conflicts(raw: DataFrame) -> DataFrame:
    """List the duplicates that differ from the first record with their id, which deduplication keeps.

    Each duplicate is compared only with that first record, not with the other duplicates.
    """
    # Null join keys never match. The empty string already counts as missing, so it is a safe sentinel for null ids.
    keyed = raw.withColumn(
        "id_group", coalesce(null_if_missing(col("transaction_id")), lit(""))
    )
    groups = group_metrics(
        keyed, ["id_group"], {"kept_row_no": F.min("row_no"), "count": count("*")}
    )
    duplicate_ids = Lookup.measured(groups.filter("count > 1"), ["id_group"])
    matched = lookup_join(keyed, duplicate_ids, key_counts=duplicate_ids.frame).filter(
        isnotnull("kept_row_no")
    )
    group_rows = pin(null_missing(matched, EXPORT_FIELDS))

    retained = group_rows.frame.filter("row_no = kept_row_no").select(
        "id_group", struct(*EXPORT_FIELDS).alias("kept")
    )
    duplicates = group_rows.frame.filter("row_no > kept_row_no")
    pairs = lookup_join(
        duplicates,
        Lookup(retained, ["id_group"], group_rows.small),
        key_counts=duplicate_ids.frame,
    )
    differing = join_matching_names(
        {name: ~equal_null(name, f"kept.{name}") for name in EXPORT_FIELDS}
    )
    non_null_count, retained_non_null_count = (
        array_size(array_compact(array(*(prefix + name for name in EXPORT_FIELDS))))
        for prefix in ("", "kept.")
    )
    return pairs.select(
        "row_no",
        "transaction_id",
        "kept_row_no",
        differing.alias("differing"),
        (non_null_count > retained_non_null_count).alias("more_complete"),
    ).filter("differing != ''")


def spelling_variants(
    records: DataFrame, cols: Sequence[str] = LABEL_FIELDS
) -> DataFrame:
    """List the spelling variants left after standardising, each with its label's most frequent form (``usual``).

    Spellings are variants if they differ only in case, accents, Unicode form or internal whitespace. Each
    would form a separate report group. Only distinct values, with their counts, are compared.
    """
    labels = records.unpivot([], list(cols), "field", "spelling").filter(
        col("spelling") != ""
    )
    counts = group_metrics(labels, ["field", "spelling"], {"row_count": count("*")})
    match_key = collate(regexp_replace("spelling", r"(?U)\s+", " "), "UNICODE_CI_AI")
    window = Window.partitionBy("field", match_key).orderBy(
        desc("row_count"), "spelling"
    )
    most_frequent = {
        "usual": first("spelling").over(window),
        "usual_rows": first("row_count").over(window),
    }
    return counts.withColumns(most_frequent).filter("spelling != usual")


def frequent_keys(
    raw: DataFrame, cols: Sequence[str] = KEY_FIELDS, min_share: float = 0.001
) -> DataFrame:
    """Estimate the heavy hitters in each key field, such as walk-in accounts, best sellers and placeholder ids."""
    keys = trim_text(null_missing(raw, cols), cols).unpivot(
        [], list(cols), "field", "key_value"
    )
    return frequent_values(keys, ["field"], "key_value", min_share).withColumnRenamed(
        "group_rows", "field_rows"
    )
