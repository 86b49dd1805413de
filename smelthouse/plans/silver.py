"""The silver layer: one cleaned table per source, named after that source.

Each table's columns are computed in one `select`, so every rule reads raw values and never the result of
another rule.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, replace, to_date, trim

from smelthouse.functions.amounts import PRICE_TYPE, repair_amount, repair_price
from smelthouse.functions.codes import map_code_to_label, expand_codes
from smelthouse.functions.dates import int_to_date, null_if_after
from smelthouse.functions.precedence import descending_nulls_last, ascending_nulls_last
from smelthouse.functions.text import normalize_case, split_key, strip_prefix
from smelthouse.operators.periods import with_validity_end
from smelthouse.operators.ranking import first_per_key
from smelthouse.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    LOCATIONS,
    PERSONS,
    PRODUCTS,
    SALES,
    SOURCES,
    Columns,
)

# Mappings from source system codes to warehouse labels.
MARITAL_STATUSES = {"S": "Single", "M": "Married"}
CRM_GENDERS = {"F": "Female", "M": "Male"}
ERP_GENDERS = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
PRODUCT_LINES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
COUNTRIES = {"DE": "Germany", "US": "United States", "USA": "United States"}

# Key formats: the optional prefix of ERP person ids, and the length of the category in a product key.
PERSON_ID_PREFIX = "NAS"
CATEGORY_LENGTH = 5

CUSTOMER_ATTRIBUTES = (
    "cst_key",
    "cst_firstname",
    "cst_lastname",
    "cst_marital_status",
    "cst_gndr",
)
SALES_DATES = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
ROW_WISE_SOURCES = (SALES, PERSONS, LOCATIONS, CATEGORIES)

SILVER_COLUMNS: Mapping[str, Columns] = {
    **SOURCES,
    CUSTOMERS: {**SOURCES[CUSTOMERS], "dwh_create_date": "timestamp"},
    PRODUCTS: {
        "prd_id": "bigint",
        "cat_id": "string",
        "prd_key": "string",
        "prd_nm": "string",
        "prd_cost": "int",
        "prd_line": "string",
        "prd_start_dt": "date",
        "prd_end_dt": "date",
    },
    SALES: {
        **SOURCES[SALES],
        **dict.fromkeys(SALES_DATES, "date"),
        "sls_sales": "bigint",
        "sls_price": PRICE_TYPE,
    },
}


@dataclass(frozen=True)
class Rules:
    """Configuration for cleaning and conforming the sources.

    `ignore_case` applies to ASCII letters in the person id prefix, country codes, the product history partition
    key and all string join keys. `unique_products` fails a gold load if a duplicate product number would fan out
    order lines.
    """

    drop_customer_zero: bool = False
    default_cost: int | None = 0
    positive_amounts_only: bool = True
    ignore_case: bool = False
    unique_products: bool = False
    product_lines: Mapping[str, str] = field(default_factory=PRODUCT_LINES.copy)
    countries: Mapping[str, str] = field(default_factory=COUNTRIES.copy)

    def accepts_customer_id(self) -> Column:
        """Return a predicate that matches records with a valid `cst_id`."""
        return col("cst_id") != 0 if self.drop_customer_zero else isnotnull("cst_id")


CURRENT_RULES = Rules()
CASE_INSENSITIVE_RULES = Rules(ignore_case=True)

# Legacy rules. The two misspelled labels intentionally match the tables loaded under these rules.
DRAFT_RULES = Rules(
    drop_customer_zero=True,
    default_cost=None,
    positive_amounts_only=False,
    product_lines={**PRODUCT_LINES, "S": "orher Sales"},
    countries={**COUNTRIES, "US": "United state", "USA": "United state"},
)


def clean(
    name: str, raw: DataFrame, run_time: datetime, rules: Rules = CURRENT_RULES
) -> DataFrame:
    """Build the silver table for the source `name`."""
    if name == CUSTOMERS:
        return clean_customers(raw, rules).withColumn("dwh_create_date", lit(run_time))
    if name == PRODUCTS:
        return clean_products(raw, rules)
    return raw.select(*row_wise_columns(name, run_time, rules))


def row_wise_columns(
    name: str, run_time: datetime, rules: Rules = CURRENT_RULES
) -> list[Column]:
    """Return the silver column expressions for a source whose rows are cleaned independently."""
    if name == SALES:
        return sales_columns(rules)
    if name == PERSONS:
        return person_columns(run_time, rules)
    if name == LOCATIONS:
        return location_columns(rules)
    if name == CATEGORIES:
        return _columns_with_overrides(CATEGORIES)
    raise KeyError(f"{name!r} is not a source that is cleaned row by row")


def label_of(column: str, rules: Rules = CURRENT_RULES) -> Column:
    """Map one of the five coded source columns to its labels."""
    if column == "cntry":
        return expand_codes(col(column), rules.countries, ignore_case=rules.ignore_case)
    labels = {
        "cst_marital_status": MARITAL_STATUSES,
        "cst_gndr": CRM_GENDERS,
        "prd_line": rules.product_lines,
        "gen": ERP_GENDERS,
    }
    return map_code_to_label(col(column), labels[column])


def clean_customers(records: DataFrame, rules: Rules = CURRENT_RULES) -> DataFrame:
    """Deduplicate and clean customers, keeping the latest record per id. Records without an id are dropped."""
    valid_records = records.where(rules.accepts_customer_id())
    return first_per_key(valid_records, ["cst_id"], customer_precedence()).select(
        *customer_columns()
    )


def customer_precedence() -> list[Column]:
    """Return ascending sort keys that rank a customer's latest record first, breaking ties on the raw values."""
    return [
        *descending_nulls_last("cst_create_date"),
        *ascending_nulls_last(*CUSTOMER_ATTRIBUTES),
    ]


def customer_columns() -> list[Column]:
    """Return the customer columns with names trimmed and codes mapped to labels."""
    return _columns_with_overrides(
        CUSTOMERS,
        cst_firstname=trim("cst_firstname"),
        cst_lastname=trim("cst_lastname"),
        cst_marital_status=label_of("cst_marital_status"),
        cst_gndr=label_of("cst_gndr"),
    )


def clean_products(versions: DataFrame, rules: Rules = CURRENT_RULES) -> DataFrame:
    """Clean each product version and set its end date to the day before the next version starts."""
    return with_version_end_dates(versions, rules).select(*product_columns(rules))


def with_version_end_dates(
    versions: DataFrame, rules: Rules = CURRENT_RULES, then_by: Sequence[str] = ()
) -> DataFrame:
    """Derive `prd_end_dt`, partitioning by raw product key. `then_by` breaks ties between identical versions."""
    partition_key = normalize_case("prd_key", rules.ignore_case)
    tie_breakers = ["prd_id", "prd_nm", "prd_cost", "prd_line", "prd_key", *then_by]
    return with_validity_end(
        versions, [partition_key], "prd_start_dt", tie_breakers, "prd_end_dt"
    )


def product_columns(rules: Rules = CURRENT_RULES) -> list[Column]:
    """Return the columns of an end-dated product version, with a split key, default cost and product line label."""
    return [
        col("prd_id"),
        *split_product_key(),
        col("prd_nm"),
        coalesce("prd_cost", lit(rules.default_cost)).alias("prd_cost"),
        label_of("prd_line", rules).alias("prd_line"),
        to_date("prd_start_dt").alias("prd_start_dt"),
        col("prd_end_dt"),
    ]


def split_product_key() -> tuple[Column, Column]:
    """Split the raw product key into an ERP-format category id and the product number used on order lines."""
    category, product_number = split_key(col("prd_key"), CATEGORY_LENGTH)
    return replace(category, lit("-"), lit("_")).alias("cat_id"), product_number.alias(
        "prd_key"
    )


def sales_columns(rules: Rules = CURRENT_RULES) -> list[Column]:
    """Return the order line columns with dates parsed, and amount and price repaired from each other."""
    measures = col("sls_sales"), col("sls_quantity"), col("sls_price")
    return _columns_with_overrides(
        SALES,
        **{name: int_to_date(col(name)) for name in SALES_DATES},
        sls_sales=repair_amount(*measures, positive_only=rules.positive_amounts_only),
        sls_price=repair_price(*measures),
    )


def person_columns(run_time: datetime, rules: Rules = CURRENT_RULES) -> list[Column]:
    """Return the ERP person columns with `cid` and gender normalized, and birth dates after the run date nulled."""
    return _columns_with_overrides(
        PERSONS,
        cid=erp_customer_number(PERSONS, rules),
        bdate=null_if_after(col("bdate"), run_time.astimezone(UTC).date()),
        gen=label_of("gen"),
    )


def location_columns(rules: Rules = CURRENT_RULES) -> list[Column]:
    """Return the ERP location columns with dashes removed from `cid` and country codes expanded to names."""
    return _columns_with_overrides(
        LOCATIONS,
        cid=erp_customer_number(LOCATIONS, rules),
        cntry=label_of("cntry", rules),
    )


def erp_customer_number(source: str, rules: Rules = CURRENT_RULES) -> Column:
    """Normalize the raw `cid` of ERP persons or locations to the CRM customer number format."""
    if source == PERSONS:
        return strip_prefix(col("cid"), PERSON_ID_PREFIX, ignore_case=rules.ignore_case)
    return replace("cid", lit("-"))


def _columns_with_overrides(source: str, **overrides: Column) -> list[Column]:
    return [
        overrides[name].alias(name) if name in overrides else col(name)
        for name in SOURCES[source]
    ]
