"""Build one golden record per person from CRM and ERP records with malformed keys and misspelled names.

1. Normalize customer numbers so that ERP rows can be joined to CRM accounts.
2. Among people with the same birth date, treat names that are one edit apart as equal.
3. Use `matching.rules` to learn which field agreements identify two accounts as the same person.
4. Cluster the linked accounts and take the latest non-null value of each attribute.
"""

from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    initcap,
    isnotnull,
    lit,
    lower,
    nullif,
    regexp_replace,
    struct,
    trim,
    upper,
    when,
)

from smelthouse.functions.amounts import total
from smelthouse.functions.codes import (
    UNKNOWN,
    map_code_to_label,
    expand_codes,
    fill_unknown,
)
from smelthouse.matching.rules import (
    Evidence,
    Fields,
    build_match_keys,
    compute_agreement_evidence,
)
from smelthouse.operators.components import (
    connected_components,
    build_edges_by_shared_key,
)
from smelthouse.operators.frames import union_all
from smelthouse.operators.joins import lookup
from smelthouse.operators.pairs import find_single_edit_pairs
from smelthouse.plans.silver import (
    COUNTRIES,
    CRM_GENDERS,
    ERP_GENDERS,
    MARITAL_STATUSES,
    PERSON_ID_PREFIX,
)
from smelthouse.storage.scratch import checkpoint

# Sentinel value that the ERP uses for an unknown birth date.
PLACEHOLDER_BIRTH_DATE = date(1900, 1, 1)

LEARNED_FIELDS: Fields = ("first_name", "last_name", "birth_date", "country")

# Customer numbers are reused for reopened accounts, so a match requires a name as well as the number.
FIXED_RULES: list[Fields] = [
    ("customer_number", "first_name"),
    ("customer_number", "last_name"),
]

_CRM_FIELDS = ("customer_number", "first_name", "last_name", "marital_status", "gender")
_ERP_FIELDS = ("birth_date", "erp_gender", "country")


class PersonMatcher:
    """Entity resolution across the three raw customer sources. Learned rules must meet the `precision` threshold."""

    def __init__(
        self,
        records: DataFrame,
        persons: DataFrame,
        locations: DataFrame,
        today: date,
        precision: float = 0.9,
    ):
        self.precision = precision
        self._erp = checkpoint(_aggregate_erp_by_number(persons, locations, today))
        self._accounts = checkpoint(
            lookup(_aggregate_crm_by_id(records), self._erp, ["customer_number"])
        )

    @cached_property
    def evidence(self) -> list[Evidence]:
        """Agreement statistics for each combination of fields."""
        return compute_agreement_evidence(self._comparable, LEARNED_FIELDS)

    @cached_property
    def links(self) -> DataFrame:
        """Mapping from each `customer_id` to its `master_customer_id`, the smallest id of the same person."""
        learned_rules = [
            stats.fields for stats in self.evidence if stats.precision >= self.precision
        ]
        match_keys = build_match_keys(self._comparable, [*FIXED_RULES, *learned_rules])
        components = connected_components(
            build_edges_by_shared_key(match_keys, ["rule", "values"], "customer_id")
        )
        matched = self._accounts.join(
            components.toDF("customer_id", "root"), "customer_id", "left"
        )
        return matched.select(
            "customer_id", coalesce("root", "customer_id").alias("master_customer_id")
        )

    def master_records(self) -> DataFrame:
        """Return one row per person. `master_customer_id` is null for people found only in the ERP."""
        crm_aggs = [
            F.max(f"latest.{name}")["value"].alias(name) for name in _CRM_FIELDS
        ]
        erp_aggs = [
            _latest_non_null(name, "last_record_date")["value"].alias(name)
            for name in _ERP_FIELDS
        ]
        count_aggs = [
            count("*").alias("crm_accounts"),
            total("crm_records").alias("crm_records"),
        ]
        by_master_id = self._accounts.join(self.links, "customer_id").groupBy(
            "master_customer_id"
        )
        erp_only = self._erp.join(
            self._accounts.select("customer_number").distinct(),
            "customer_number",
            "anti",
        )
        people = union_all(
            [by_master_id.agg(*crm_aggs, *erp_aggs, *count_aggs), erp_only]
        )
        labels = {
            "marital_status": fill_unknown("marital_status"),
            "gender": fill_unknown(coalesce("gender", "erp_gender")),
            "country": fill_unknown("country"),
        }
        return (
            people.withColumns(labels)
            .drop("erp_gender")
            .fillna(0, ["crm_accounts", "crm_records"])
        )

    @cached_property
    def _comparable(self) -> DataFrame:
        """Accounts with lowercased names and single-edit typos corrected to the spelling with the lowest id."""
        name_cols = ["first_name", "last_name"]
        accounts = self._accounts.withColumns(
            {name: lower(f"latest.{name}.value") for name in name_cols}
        )
        spellings = checkpoint(
            accounts.dropna(subset=[*name_cols, "birth_date"])
            .groupBy(*name_cols, "birth_date")
            .agg(
                F.min("customer_id").alias("spelling"),
                concat_ws(" ", *name_cols).alias("name"),
            )
        )
        pairs = find_single_edit_pairs(spellings, ["birth_date"], "name", "spelling")
        typos = spellings.join(
            pairs.groupBy("second").agg(F.min("first").alias("meant")),
            expr("spelling = second"),
        )
        canonical_names = spellings.select(
            col("spelling").alias("meant"), struct(*name_cols).alias("mended")
        )
        corrections = lookup(typos, canonical_names, ["meant"]).select(
            *name_cols, "birth_date", "mended"
        )
        accounts = lookup(accounts, corrections, [*name_cols, "birth_date"])
        accounts = accounts.withColumns(
            {name: coalesce(f"mended.{name}", name) for name in name_cols}
        )
        return checkpoint(
            accounts.select("customer_id", "customer_number", *LEARNED_FIELDS)
        )


def normalize_customer_number(column: Column | str) -> Column:
    """Uppercase a customer number and strip whitespace, dashes and ERP prefixes. Empty results become null."""
    stripped = regexp_replace(upper(column), r"(?U)[\s-]", "")
    return nullif(regexp_replace(stripped, f"^({PERSON_ID_PREFIX})+", ""), lit(""))


def _aggregate_crm_by_id(records: DataFrame) -> DataFrame:
    """Return one row per account, with each field's latest non-null value and its date in the `latest` struct."""
    cleaned = records.dropna(subset="cst_id").select(
        col("cst_id").alias("customer_id"),
        "cst_create_date",
        normalize_customer_number("cst_key").alias("customer_number"),
        _normalize_whitespace("cst_firstname").alias("first_name"),
        _normalize_whitespace("cst_lastname").alias("last_name"),
        _known(
            map_code_to_label(
                _normalize_whitespace("cst_marital_status"), MARITAL_STATUSES
            )
        ).alias("marital_status"),
        _known(map_code_to_label(_normalize_whitespace("cst_gndr"), CRM_GENDERS)).alias(
            "gender"
        ),
    )
    accounts = cleaned.groupBy("customer_id").agg(
        struct(
            *(
                _latest_non_null(name, "cst_create_date").alias(name)
                for name in _CRM_FIELDS
            )
        ).alias("latest"),
        F.max("cst_create_date").alias("last_record_date"),
        count("*").alias("crm_records"),
    )
    return accounts.withColumn("customer_number", col("latest.customer_number.value"))


def _aggregate_erp_by_number(
    persons: DataFrame, locations: DataFrame, today: date
) -> DataFrame:
    customer_number = normalize_customer_number("cid").alias("customer_number")
    bdate = col("bdate")
    birth_date = when((bdate > PLACEHOLDER_BIRTH_DATE) & (bdate <= today), bdate).alias(
        "birth_date"
    )
    gender = _known(map_code_to_label(_normalize_whitespace("gen"), ERP_GENDERS)).alias(
        "erp_gender"
    )
    country = initcap(
        _known(
            expand_codes(_normalize_whitespace("cntry"), COUNTRIES, ignore_case=True)
        )
    ).alias("country")
    rows = union_all(
        [
            persons.select(customer_number, birth_date, gender),
            locations.select(customer_number, country),
        ]
    )
    by_number = rows.dropna(subset="customer_number").groupBy("customer_number")
    return by_number.agg(*(F.min(name).alias(name) for name in _ERP_FIELDS))


def _latest_non_null(field: str, date_col: str) -> Column:
    return F.max(
        when(
            isnotnull(field),
            struct(col(date_col).alias("day"), col(field).alias("value")),
        )
    )


def _normalize_whitespace(column: str) -> Column:
    """Collapse consecutive whitespace to a single space and trim. Empty results become null."""
    return nullif(trim(regexp_replace(column, r"(?U)\s+", " ")), lit(""))


def _known(label: Column) -> Column:
    return nullif(label, lit(UNKNOWN))
