"""Literals for complex Spark types."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Build a literal of Spark type `data_type` from nested lists and dictionaries of strings and numbers.

    `lit` makes one JVM call per element. This passes a single JSON string, which Spark parses once during planning.
    """
    return from_json(lit(json.dumps(value)), data_type)
