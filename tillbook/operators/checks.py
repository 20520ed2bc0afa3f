"""Data quality checks. Each returns a DataFrame to store, or to pass to ``raise_on_findings`` to fail the job.

A rule is a named condition that a valid row satisfies. A null result counts as a violation.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    count,
    count_if,
    isnotnull,
    min_by,
    when,
    xxhash64,
    zeroifnull,
)

from tillbook.functions.money import TOLERANCE, product_matches, sum_cents, to_amount
from tillbook.operators.dedup import build_duplicate_filter
from tillbook.operators.metrics import Metrics, group_metrics, stack_rows, table_totals

Rules = Mapping[str, Column]

MAX_FINDINGS_SHOWN = 5


class DataQualityError(Exception):
    """Raised when data fails a required check."""


def raise_on_findings(findings: DataFrame, message: str) -> None:
    """Raise ``DataQualityError`` with the first few findings, if there are any."""
    examples = findings.take(MAX_FINDINGS_SHOWN)
    if examples:
        raise DataQualityError(f"{message}: {[row.asDict() for row in examples]}")


def _fails(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, treating null as false."""
    return reduce(and_, conditions).eqNullSafe(True)


@dataclass(frozen=True)
class ValidationResult:
    """The rows that ``passed`` validation, and the full rows that ``failed``, with a ``reasons`` column."""

    passed: DataFrame
    failed: DataFrame


def validate_rows(
    df: DataFrame, rules: Rules, columns: Sequence[str] | None = None
) -> ValidationResult:
    """Split rows into passed and failed, optionally selecting only ``columns``.

    The split uses a single predicate. ``reasons`` lists the violated rules alphabetically and is
    computed only for the few rows that fail.
    """
    output_cols = columns or df.columns
    is_valid = all_of(rules.values())
    failed_rules = array_compact(
        array(*(when(_fails(rules[name]), name) for name in sorted(rules)))
    )
    return ValidationResult(
        passed=df.filter(is_valid).select(*output_cols),
        failed=df.filter(~is_valid).select(
            *output_cols, array_join(failed_rules, ",").alias("reasons")
        ),
    )


def check_rules(
    df: DataFrame, rules: Rules, by: Sequence[str] = (), totals: Metrics | None = None
) -> DataFrame:
    """Count ``rows_checked`` and ``violations`` per ``rule`` and group, and any ``totals`` per group, in one pass."""
    totals = totals or {}
    aliases = {name: f"_rule_{index}" for index, name in enumerate(rules)}
    violation_counts = {
        aliases[name]: count_if(_fails(condition)) for name, condition in rules.items()
    }
    counts = group_metrics(
        df, by, {"rows_checked": count("*"), **violation_counts, **totals}
    )
    per_rule = stack_rows(
        "rule", {name: {"violations": col(alias)} for name, alias in aliases.items()}
    )
    unpivoted = counts.select(*by, "rows_checked", *totals, per_rule)
    return unpivoted.select(*by, "rule", "rows_checked", "violations", *totals)


def check_unique(
    df: DataFrame,
    keys: Sequence[str],
    extra_metrics: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return keys that are duplicated or contain a null, with their ``row_count`` and any ``extra_metrics``.

    A first pass over the key hashes filters out most valid keys, so no aggregation state is held for them.
    """
    key_hash = xxhash64(*keys)
    has_null = ~all_of(map(isnotnull, keys))
    candidates = (
        build_duplicate_filter(df, key_hash)
        .mark(df, key_hash, "_caught")
        .filter(col("_caught") | has_null)
    )
    groups = group_metrics(
        candidates, keys, {"row_count": count("*"), **(extra_metrics or {})}
    )
    return groups.filter((col("row_count") > 1) | has_null)


def check_product(
    df: DataFrame, a: str, b: str, product: str, tol: float = TOLERANCE
) -> DataFrame:
    """Return rows that have all three values but violate ``a * b = product``, with the signed ``difference``."""
    left = col(a)
    right = col(b)
    result = col(product)
    return df.filter(~product_matches(left, right, result, tol)).withColumn(
        "difference", left * right - result
    )


def check_dependency(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    order_by: str,
    weight: str | None = None,
) -> DataFrame:
    """Return keys that map to multiple values, violating the functional dependency ``keys -> value``.

    Reports ``distinct_values``, ``row_count``, the number of rows ``disagreeing`` with the key's first row, and
    that row's ``order_by``. ``weight`` names a row count column for pre-aggregated input.
    """
    value_counts = group_metrics(
        df,
        [*keys, value],
        {"_rows": F.sum(weight) if weight else count("*"), "_first": F.min(order_by)},
    )
    metrics = {
        "distinct_values": count("*"),
        "row_count": F.sum("_rows"),
        "disagreeing": F.sum("_rows") - min_by("_rows", "_first"),
        order_by: F.min("_first"),
    }
    return group_metrics(value_counts, keys, metrics).filter("distinct_values > 1")


def reconcile_totals(
    totals: DataFrame, by: Sequence[str] = (), tol: float = TOLERANCE
) -> DataFrame:
    """Sum ``source_rows``, ``target_rows``, ``source_cents`` and ``target_cents``, and compare source to target."""
    source_rows, target_rows, source_cents, target_cents = (
        zeroifnull(F.sum(name))
        for name in ("source_rows", "target_rows", "source_cents", "target_cents")
    )
    metrics = {
        "source_rows": source_rows,
        "target_rows": target_rows,
        "source_revenue": to_amount(source_cents),
        "target_revenue": to_amount(target_cents),
        "reconciled": (source_rows == target_rows)
        & (to_amount(F.abs(source_cents - target_cents)) < tol),
    }
    return group_metrics(totals, by, metrics)


def reconcile_load(
    source: DataFrame, target: DataFrame, measure: str, tol: float = TOLERANCE
) -> DataFrame:
    """Return one row reporting whether the row counts match and the ``measure`` totals agree within ``tol``."""
    totals = [
        table_totals(
            df, {f"{side}_rows": count("*"), f"{side}_cents": sum_cents(col(measure))}
        )
        for side, df in (("source", source), ("target", target))
    ]
    return reconcile_totals(
        totals[0].unionByName(totals[1], allowMissingColumns=True), tol=tol
    )
