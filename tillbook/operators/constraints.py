"""Table constraints. Parquet does not enforce them, so a job checks them before anything is published."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tillbook.functions.parsing import is_finite, is_missing
from tillbook.operators.checks import DataQualityError, Rules, check_rules
from tillbook.operators.dedup import flag_duplicate_keys
from tillbook.operators.metrics import Metrics


@dataclass(frozen=True)
class Contract:
    """A table's schema and constraints. Every column in the schema is required."""

    schema: StructType
    key: str
    positive: Sequence[str] = ()
    allowed: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @property
    def key_rule(self) -> str:
        """The name of the key uniqueness rule."""
        return f"unique:{self.key}"

    def require_schema(self, df: DataFrame) -> None:
        """Raise ``DataQualityError`` unless ``df`` has every declared column with its declared type."""
        actual_types = dict(df.dtypes)
        mismatches = [
            f"{column.name} is {actual_types.get(column.name, 'absent')}, not {column.dataType.simpleString()}"
            for column in self.schema
            if actual_types.get(column.name) != column.dataType.simpleString()
        ]
        if mismatches:
            raise DataQualityError(
                f"the columns do not fit the declared schema: {'; '.join(mismatches)}"
            )

    def row_rules(self) -> Rules:
        """Return the row-level rules. A missing value violates only its ``required`` rule."""
        missing = {column.name: _is_missing(column) for column in self.schema}
        return {
            **{f"required:{name}": ~condition for name, condition in missing.items()},
            **{
                f"positive:{name}": missing[name] | (col(name) > 0)
                for name in self.positive
            },
            **{
                f"allowed:{name}": missing[name] | col(name).isin(*values)
                for name, values in self.allowed.items()
            },
        }


def _is_missing(column: StructField) -> Column:
    value = col(column.name)
    if isinstance(column.dataType, StringType):
        return is_missing(value)
    if isinstance(column.dataType, DoubleType):
        return value.isNull() | ~is_finite(value)
    return value.isNull()


def check_contract(
    df: DataFrame,
    contract: Contract,
    by: Sequence[str] = (),
    rules: Rules | None = None,
) -> DataFrame:
    """Return each violated ``rule`` per group, with ``rows_checked`` and ``violations``.

    The key must be unique across all groups. Any additional ``rules`` are checked in the same pass.
    A schema mismatch raises ``DataQualityError`` immediately.
    """
    return count_contract_violations(df, contract, by, rules).filter("violations > 0")


def count_contract_violations(
    df: DataFrame,
    contract: Contract,
    by: Sequence[str] = (),
    rules: Rules | None = None,
    totals: Metrics | None = None,
) -> DataFrame:
    """Like ``check_contract``, but also include rules with no violations and any ``totals`` per group."""
    contract.require_schema(df)
    is_unique = _is_missing(contract.schema[contract.key]) | ~col("_repeated")
    all_rules = {**contract.row_rules(), contract.key_rule: is_unique, **(rules or {})}
    return check_rules(
        flag_duplicate_keys(df, contract.key, "_repeated"), all_rules, by, totals
    )
