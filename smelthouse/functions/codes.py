"""Code-to-label mappings and survivorship rules for labels from two source systems."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    trim,
    try_element_at,
    upper,
    when,
)

from smelthouse.functions.text import normalize_case, is_blank

UNKNOWN = "n/a"


def map_code_to_label(code: Column, labels: Mapping[str, str]) -> Column:
    """Map a code to its label, ignoring case and padding. Null and unmapped codes become `UNKNOWN`."""
    return fill_unknown(_lookup_label(upper(trim(code)), labels))


def expand_codes(
    text: Column, labels: Mapping[str, str], *, ignore_case: bool = False
) -> Column:
    """Replace codes with labels in a column that mixes codes and names. Names are only trimmed."""
    trimmed = trim(text)
    label = _lookup_label(normalize_case(trimmed, ignore_case), labels)
    return when(is_blank(text), UNKNOWN).otherwise(coalesce(label, trimmed))


def survivor(master: Column, fallback: Column) -> Column:
    """Return the master system's label if known, otherwise the fallback label, defaulting to `UNKNOWN`."""
    return when(master != UNKNOWN, master).otherwise(fill_unknown(fallback))


def fill_unknown(label: Column | str) -> Column:
    """Replace null labels with `UNKNOWN`."""
    return coalesce(label, lit(UNKNOWN))


def _lookup_label(code: Column, labels: Mapping[str, str]) -> Column:
    return try_element_at(
        create_map(*(lit(text) for pair in labels.items() for text in pair)), code
    )
