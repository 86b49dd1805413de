"""Sort keys encoded as ascending expressions, so they work in both struct comparisons and window ordering."""

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull, unix_date


def ascending_nulls_last(*columns: str) -> list[Column]:
    """Return sort keys for ascending order by `columns`, with nulls last."""
    return [key for column in columns for key in (isnull(column), col(column))]


def descending_nulls_last(date_column: str) -> list[Column]:
    """Return sort keys for descending order by `date_column`, with nulls last."""
    return [isnull(date_column), -unix_date(date_column)]
