"""Tests for person matching, using synthetic people with injected duplicate accounts and noisy keys and names."""

import random
import string
from collections import Counter
from datetime import date, timedelta
from itertools import combinations

import pytest

from smelthouse.matching import jobs
from smelthouse.matching.golden import PLACEHOLDER_BIRTH_DATE, PersonMatcher
from smelthouse.matching.rules import compute_agreement_evidence
from smelthouse.sources.schemas import CUSTOMERS, LOCATIONS, PERSONS, SOURCES
from tests.support import (
    assert_rows_equal,
    create_extract_df,
    run_duckdb_query,
    to_tuples,
)

TODAY = date(2026, 1, 1)


def create_matcher(spark, tables):
    def create_source_df(name):
        return create_extract_df(
            spark, name, *(dict(zip(SOURCES[name], row)) for row in tables[name])
        )

    return PersonMatcher(
        create_source_df(CUSTOMERS),
        create_source_df(PERSONS),
        create_source_df(LOCATIONS),
        TODAY,
    )


def generate_population(people: int, reopened: int):
    """Generate source rows and an account-to-person mapping. The name pool is small, so most people share a name."""
    rng = random.Random(5)
    names = [
        "".join(rng.choices(string.ascii_lowercase, k=6)).title() for _ in range(80)
    ]
    persons = [
        (
            rng.choice(names[:30]),
            rng.choice(names[30:]),
            (
                date(1950, 1, 1) + timedelta(days=rng.randrange(18_000))
                if i % 50
                else PLACEHOLDER_BIRTH_DATE
            ),
            rng.choice(["US", "US", "DE", "France"]),
        )
        for i in range(people)
    ]
    person_ids = [*range(people), *rng.sample(range(people), reopened)]
    tables = {CUSTOMERS: [], PERSONS: [], LOCATIONS: []}
    for account_id, person_id in enumerate(person_ids):
        first_name, last_name, birth_date, country = persons[person_id]
        if account_id != person_id:
            last_name = rng.choice(
                [
                    last_name.upper(),
                    f" {last_name}\t",
                    last_name[:-1],
                    last_name + "e",
                    last_name[:2] + "#" + last_name[3:],
                ]
            )
        customer_number = f"K{account_id:05d}"
        tables[CUSTOMERS].append(
            (
                account_id,
                rng.choice([customer_number, f" {customer_number.lower()}"]),
                first_name,
                last_name,
                "S",
                "F",
                TODAY,
            )
        )
        tables[PERSONS].append(
            (rng.choice(["", "NAS", "nasNAS"]) + customer_number, birth_date, "F")
        )
        tables[LOCATIONS].append(
            (f"K-{customer_number[1:]}", rng.choice([country, country.lower() + "\r"]))
        )
    return tables, dict(enumerate(person_ids))


def get_pairs_within_groups(group_by_account):
    accounts_by_group = {}
    for account, group in sorted(group_by_account.items()):
        accounts_by_group.setdefault(group, []).append(account)
    return {
        pair
        for accounts in accounts_by_group.values()
        for pair in combinations(accounts, 2)
    }


def test_matches_injected_duplicates_with_high_precision_and_recall(spark):
    tables, ground_truth = generate_population(people=3000, reopened=200)
    links = dict(to_tuples(create_matcher(spark, tables).links))
    predicted_pairs = get_pairs_within_groups(links)
    true_pairs = get_pairs_within_groups(ground_truth)
    assert links.keys() == ground_truth.keys()
    assert len(predicted_pairs & true_pairs) >= 0.97 * len(predicted_pairs)
    assert len(predicted_pairs & true_pairs) >= 0.95 * len(true_pairs)


def test_master_record_uses_latest_non_missing_value_per_field(spark):
    birth_date = date(1980, 5, 6)
    tables = {
        CUSTOMERS: [
            (5, "K1", "Ada", "Lark", "S", "F", date(2020, 1, 1)),
            (8, " k1", "Ada\t", "Quill", "M", None, date(2022, 1, 1)),
            (8, None, None, " ", "?", None, date(2023, 1, 1)),
            (9, "K1", "Bo", "Reed", None, None, date(2024, 1, 1)),
            (None, "K3", "No", "Id", None, None, None),
        ],
        PERSONS: [
            ("NASK1", birth_date, "male\r"),
            ("K1", date(2090, 1, 1), None),
            ("K2", PLACEHOLDER_BIRTH_DATE, "F"),
        ],
        LOCATIONS: [("K-1", " de"), (None, "US")],
    }
    assert_rows_equal(
        create_matcher(spark, tables).master_records(),
        [
            (5, "K1", "Ada", "Quill", "Married", "Female", birth_date, "Germany", 2, 3),
            (9, "K1", "Bo", "Reed", "n/a", "Male", birth_date, "Germany", 1, 1),
            (None, "K2", None, None, "n/a", "Female", None, "n/a", 0, 0),
        ],
    )


def test_agreement_counts_match_brute_force_pairwise_comparison(spark):
    rng, fields = random.Random(2), ("a", "b", "c")
    records = [
        tuple(rng.choice([None, "", "x", "y"]) for _ in fields) for _ in range(60)
    ]
    agreement_counts = Counter(
        tuple(
            field
            for field, left_value, right_value in zip(fields, left, right)
            if left_value is not None and left_value == right_value
        )
        for left, right in combinations(records, 2)
    )
    evidence = compute_agreement_evidence(
        spark.createDataFrame(records, "a string, b string, c string"), fields
    )
    assert {entry.fields: entry.pairs for entry in evidence} == {
        matching_fields: count
        for matching_fields, count in agreement_counts.items()
        if len(matching_fields) > 1
    }


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_every_account_and_record_is_in_exactly_one_master_record(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    masters_pdf = jobs.customer_golden_records(spark, data_dir).toPandas()
    expected = run_duckdb_query(
        data_dir, "SELECT count(DISTINCT cst_id), count(cst_id) FROM crm_cust_info"
    )
    assert [
        (masters_pdf.crm_accounts.sum(), masters_pdf.crm_records.sum())
    ] == to_tuples(expected)
    assert masters_pdf.master_customer_id.dropna().is_unique
