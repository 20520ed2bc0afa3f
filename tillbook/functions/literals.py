"""Literal columns for values that are too large or too deeply nested for ``lit``."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def literal(value: list | dict, data_type: str) -> Column:
    """Build a ``data_type`` literal from a list or dict, sending it to the JVM in one call regardless of size."""
    return from_json(lit(json.dumps(value)), data_type)
