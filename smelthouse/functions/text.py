"""String expressions. Trimming removes spaces only; tabs and carriage returns are preserved."""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    substr,
    substring,
    translate,
    trim,
    when,
)


def normalize_case(text: Column | str, ignore_case: bool) -> Column:
    """Uppercase ASCII letters for comparison if `ignore_case` is set; otherwise return the text unchanged."""
    text = col(text) if isinstance(text, str) else text
    return (
        translate(text, string.ascii_lowercase, string.ascii_uppercase)
        if ignore_case
        else text
    )


def null_safe_key(text: Column) -> Column:
    """Build a null-safe join key: nulls match each other and distinct values remain distinct."""
    return coalesce(concat(lit("="), text), lit(""))


def is_blank(text: Column) -> Column:
    """Return true for null, empty or space-only strings."""
    return text.isNull() | (trim(text) == "")


def strip_prefix(text: Column, prefix: str, *, ignore_case: bool = False) -> Column:
    """Remove one leading `prefix`, if present."""
    has_prefix = normalize_case(text, ignore_case).startswith(
        normalize_case(lit(prefix), ignore_case)
    )
    return when(has_prefix, substr(text, lit(len(prefix) + 1))).otherwise(text)


def split_key(key: Column, prefix_length: int) -> tuple[Column, Column]:
    """Split a composite key into a fixed-length prefix and the suffix after the separator."""
    return substring(key, 1, prefix_length), substr(key, lit(prefix_length + 2))


def concat_true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions in input order, or an empty string if none are true."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
