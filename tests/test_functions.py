"""Tests for column expressions, using table-driven cases and plain Python reference implementations."""

import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col

from smelthouse.functions.amounts import repair_amount, repair_price
from smelthouse.functions.codes import map_code_to_label, expand_codes, survivor
from smelthouse.functions.dates import completed_years, int_to_date, null_if_after
from smelthouse.functions.text import split_key, strip_prefix
from smelthouse.plans.silver import COUNTRIES, MARITAL_STATUSES

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression over columns of `types` gives each case's expected value."""

    def assert_cases(expression, types, cases):
        inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
        column_names = [f"c{i}" for i in range(len(types))]
        schema = ", ".join(
            f"{name} {type_name}" for name, type_name in zip(column_names, types)
        )
        df = spark.createDataFrame(pa.table(list(zip(*inputs)), column_names), schema)
        results = (
            df.select(expression(*map(col, column_names))).toArrow()[0].to_pylist()
        )
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_map_code_to_label_ignores_only_case_and_spaces(check):
    cases = {
        " s ": "Single",
        "M": "Married",
        "M\r": "n/a",
        "\tM": "n/a",
        "x": "n/a",
        "": "n/a",
        None: "n/a",
    }
    check(lambda code: map_code_to_label(code, MARITAL_STATUSES), ["string"], cases)


def test_expand_codes_preserves_unmapped_values(check):
    cases = {
        "DE": "Germany",
        " US ": "United States",
        "de": "de",
        " France ": "France",
        " ": "n/a",
        None: "n/a",
    }
    check(lambda text: expand_codes(text, COUNTRIES), ["string"], cases)


def test_expand_codes_ignore_case_applies_only_to_ascii(check):
    cases = {"de": "Germany", "uSa": "United States", "uſ": "uſ", "germany": "germany"}
    check(
        lambda text: expand_codes(text, COUNTRIES, ignore_case=True), ["string"], cases
    )


def test_survivor_falls_back_when_master_value_is_missing(check):
    cases = {
        ("Female", "Male"): "Female",
        ("n/a", "Male"): "Male",
        (None, "Male"): "Male",
        ("n/a", None): "n/a",
    }
    check(survivor, ["string", "string"], cases)


def test_strip_prefix_strips_once(check):
    cases = {
        "NAS1": "1",
        "NASNAS1": "NAS1",
        "NAS": "",
        "nas1": "nas1",
        " NAS1": " NAS1",
        None: None,
    }
    check(lambda text: strip_prefix(text, "NAS"), ["string"], cases)
    check(
        lambda text: strip_prefix(text, "NAS", ignore_case=True),
        ["string"],
        {"nAsk1": "k1"},
    )


def test_split_key_returns_empty_suffix_for_short_key(check):
    cases = {"AB-CD-EF-1": ["AB-CD", "EF-1"], "AB-C": ["AB-C", ""], None: [None, None]}
    check(lambda key: array(*split_key(key, 5)), ["string"], cases)


def test_int_to_date_matches_python_for_all_month_and_day_values(check):
    def parse_date(value):
        try:
            return (
                date(value // 10000, value // 100 % 100, value % 100)
                if len(str(value)) == 8
                else None
            )
        except ValueError:
            return None

    values = [
        year * 10000 + month_day
        for year in (1000, 1582, 1900, 2024, 9999)
        for month_day in range(10000)
    ]
    values += [0, -1, -2010122, -20240101, 9991231, 100000101, INT_MIN, INT_MAX]
    check(
        int_to_date,
        ["int"],
        {None: None} | {value: parse_date(value) for value in values},
    )


def test_null_if_after_keeps_cutoff_date(check):
    today = date(2026, 1, 1)
    check(
        lambda day: null_if_after(day, today),
        ["date"],
        {today: today, date(2026, 1, 2): None, None: None},
    )


def test_leap_day_birthday_falls_on_march_1_in_non_leap_years(check):
    birth_date = date(2004, 2, 29)
    expected_ages = {
        date(2005, 2, 28): 0,
        date(2005, 3, 1): 1,
        date(2008, 2, 29): 4,
        date(2004, 2, 28): -1,
    }
    check(
        completed_years,
        ["date", "date"],
        {(birth_date, day): age for day, age in expected_ages.items()},
    )


@pytest.mark.parametrize("repair, position", [(repair_amount, 0), (repair_price, 1)])
def test_amount_and_price_are_repaired_from_raw_values(check, repair, position):
    cases = {
        (10, 2, 5): (10, 5),
        (9, 2, 5): (10, 5),
        (None, 2, 5): (10, 5),
        (10, 2, None): (10, 5),
        (10, 2, -5): (10, 5),
        (-10, 2, -5): (10, -5),
        (-10, 2, None): (None, -5),
        (10, 2, 0): (0, 5),
        (10, 0, None): (10, None),
        (None, 2, None): (None, None),
        (1, INT_MIN, INT_MIN): (-(2**62), 0),
        (INT_MIN, -1, None): (None, 2**31),
    }
    check(
        repair,
        ["int"] * 3,
        {inputs: repaired[position] for inputs, repaired in cases.items()},
    )


def test_repair_price_rounds_once_half_away_from_zero(check):
    rng = random.Random(0)
    operands = [(1, 32), (-1, 32), (107374, 2147480001), (107374, 2147479999)]
    operands += [
        (rng.randint(INT_MIN, INT_MAX), rng.randint(1, 10 ** rng.randint(1, 9)))
        for _ in range(500)
    ]
    cases = {
        (amount, quantity, None): (Decimal(amount) / quantity).quantize(
            Decimal("0.0001"), ROUND_HALF_UP
        )
        for amount, quantity in operands
    }
    check(repair_price, ["int"] * 3, cases)
