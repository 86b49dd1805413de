"""The gold layer: a star schema with customer and product dimensions and a sales fact table.

Surrogate keys are assigned in a deterministic order. They are reproducible for the same silver data, but can
change when silver changes; `merges` maintains a star schema with stable keys.

String join keys match exactly by default. With `ignore_case`, ASCII case is ignored but preserved in the output.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct

from smelthouse.functions.amounts import PRICE_TYPE
from smelthouse.functions.codes import survivor
from smelthouse.functions.text import normalize_case
from smelthouse.operators.frames import union_all
from smelthouse.operators.joins import Dimension, lookup, lookup_with_hot_key_broadcast
from smelthouse.operators.ordering import with_surrogate_key
from smelthouse.sources.schemas import Columns
from smelthouse.storage.scratch import checkpoint, is_materialized

DIM_CUSTOMERS = "dim_customers"
DIM_PRODUCTS = "dim_products"
FACT_SALES = "fact_sales"

GOLD_COLUMNS: Mapping[str, Columns] = {
    DIM_CUSTOMERS: {
        "customer_key": "bigint",
        "customer_id": "bigint",
        "customer_number": "string",
        "first_name": "string",
        "last_name": "string",
        "marital_status": "string",
        "gender": "string",
        "create_date": "timestamp",
        "birth_date": "date",
        "country": "string",
    },
    DIM_PRODUCTS: {
        "product_key": "bigint",
        "product_id": "bigint",
        "product_number": "string",
        "product_name": "string",
        "category_id": "string",
        "category": "string",
        "subcategory": "string",
        "maintenance": "string",
        "cost": "int",
        "product_line": "string",
        "start_date": "date",
    },
    FACT_SALES: {
        "order_number": "string",
        "product_key": "bigint",
        "customer_key": "bigint",
        "order_date": "date",
        "shipping_date": "date",
        "due_date": "date",
        "sales_amount": "bigint",
        "quantity": "int",
        "price": PRICE_TYPE,
    },
}

LOOKUP_FLAGS = ("lines_without_product", "lines_without_customer", "rows_added")

# Mappings from silver column names to analyst-facing names.
CUSTOMER_RENAMES = {
    "cst_id": "customer_id",
    "cst_key": "customer_number",
    "cst_firstname": "first_name",
    "cst_lastname": "last_name",
    "cst_marital_status": "marital_status",
    "cst_gndr": "gender",
    "dwh_create_date": "create_date",
}
PRODUCT_RENAMES = {
    "prd_id": "product_id",
    "cat_id": "category_id",
    "prd_key": "product_number",
    "prd_nm": "product_name",
    "prd_cost": "cost",
    "prd_line": "product_line",
    "prd_start_dt": "start_date",
}
CATEGORY_RENAMES = {
    "id": "category_id",
    "cat": "category",
    "subcat": "subcategory",
    "maintenance": "maintenance",
}
SALES_RENAMES = {
    "sls_ord_num": "order_number",
    "sls_prd_key": "product_number",
    "sls_cust_id": "customer_id",
    "sls_order_dt": "order_date",
    "sls_ship_dt": "shipping_date",
    "sls_due_dt": "due_date",
    "sls_sales": "sales_amount",
    "sls_quantity": "quantity",
    "sls_price": "price",
}

# Product keys are assigned by start date and product number. The remaining columns are tiebreakers.
PRODUCT_KEY_ORDER = (
    "start_date",
    "product_number",
    "product_id",
    "product_name",
    "category_id",
    "category",
    "subcategory",
    "maintenance",
    "cost",
    "product_line",
)


def build_dim_customers(
    customers: DataFrame,
    persons: DataFrame,
    locations: DataFrame,
    *,
    ignore_case: bool = False,
) -> DataFrame:
    """Build one row per silver customer, with ERP attributes and a surrogate key assigned in customer id order."""
    enriched_df = enrich_customers(
        customers, persons, locations, ignore_case=ignore_case
    )
    return with_customer_key(enriched_df).select(*GOLD_COLUMNS[DIM_CUSTOMERS])


def enrich_customers(
    customers: DataFrame,
    persons: DataFrame,
    locations: DataFrame,
    *,
    ignore_case: bool = False,
) -> DataFrame:
    """Join customers to ERP attributes, returning the customer dimension without its surrogate key.

    Both ERP tables are first deduplicated by customer number in a single shuffle, so duplicate ERP rows cannot
    fan out the join. The earliest non-null birth date and the minimum country value are kept. The CRM takes
    precedence for gender.
    """
    join_key = _match_key("cid", ignore_case)
    person = struct(isnull("bdate").alias("undated"), "bdate", "gen").alias("person")
    erp_df = (
        union_all(
            [persons.select(join_key, person), locations.select(join_key, "cntry")]
        )
        .groupBy("match_key")
        .agg(F.min("person").alias("person"), F.min("cntry").alias("country"))
        .select(
            "match_key",
            "person.gen",
            col("person.bdate").alias("birth_date"),
            "country",
        )
    )
    joined_df = _with_erp_columns(customers, erp_df, ignore_case)
    return joined_df.withColumn("gender", survivor(col("gender"), col("gen"))).drop(
        "gen"
    )


def lookup_customer_countries(
    customers: DataFrame, locations: DataFrame, *, ignore_case: bool = False
) -> DataFrame:
    """Return only the customer dimension's `customer_id` and `country`, without reading person data."""
    countries = locations.groupBy(_match_key("cid", ignore_case)).agg(
        F.min("cntry").alias("country")
    )
    return _with_erp_columns(customers, countries, ignore_case).select(
        "customer_id", "country"
    )


def with_customer_key(customers: DataFrame) -> DataFrame:
    """Add the customer dimension's surrogate key. Input rows must be unique by `customer_id`."""
    return with_surrogate_key(customers, ["customer_id"], "customer_key")


def build_dim_products(
    products: DataFrame, categories: DataFrame, *, ignore_case: bool = False
) -> DataFrame:
    """Join current product versions to categories and assign surrogate keys by start date and product number."""
    enriched_df = enrich_products(products, categories, ignore_case=ignore_case)
    return with_surrogate_key(enriched_df, PRODUCT_KEY_ORDER, "product_key")


def enrich_products(
    products: DataFrame,
    categories: DataFrame,
    extra_cols: Sequence[str] = (),
    *,
    ignore_case: bool = False,
) -> DataFrame:
    """Return the product dimension plus `extra_cols`, without its key. Duplicate categories fan out product rows."""
    join_key = _match_key("category_id", ignore_case)
    current_df = select_and_rename(
        current_versions(products), PRODUCT_RENAMES | dict(zip(extra_cols, extra_cols))
    ).select("*", join_key)
    category_lookup = (
        select_and_rename(categories, CATEGORY_RENAMES)
        .select("*", join_key)
        .drop("category_id")
    )
    enriched_df = lookup(current_df, category_lookup, ["match_key"])
    return enriched_df.select(
        *(name for name in GOLD_COLUMNS[DIM_PRODUCTS] if name != "product_key"),
        *extra_cols,
    )


def current_versions(products: DataFrame) -> DataFrame:
    """Return the silver product versions that have no end date."""
    return products.where(isnull("prd_end_dt"))


def build_fact_sales(
    sales: DataFrame,
    dim_products: DataFrame,
    dim_customers: DataFrame,
    *,
    ignore_case: bool = False,
) -> DataFrame:
    """Return every order line with its product and customer surrogate keys, which are null if unmatched.

    `LOOKUP_FLAGS` are appended after the fact columns so lookup metrics can be collected without a second pass.
    When a duplicate product number fans out an order line, the row with the smallest key counts as the original.
    """
    keys = FactKeys(
        _with_duplicate_flag(dim_products, ignore_case),
        dim_customers,
        ["rows_added"],
        ignore_case=ignore_case,
    )
    return _with_unmatched_flags(keys.fact_of(sales))


def with_lookup_flags(
    fact: DataFrame, dim_products: DataFrame, *, ignore_case: bool = False
) -> DataFrame:
    """Add the same `LOOKUP_FLAGS` as `build_fact_sales` to fact rows that already have surrogate keys."""
    duplicates = (
        _with_duplicate_flag(dim_products, ignore_case)
        .where("rows_added")
        .select("product_key", "rows_added")
    )
    return _with_unmatched_flags(lookup(fact, duplicates, ["product_key"]))


def _with_duplicate_flag(dim_products: DataFrame, ignore_case: bool) -> DataFrame:
    by_product_number = dim_products.groupBy(_match_key("product_number", ignore_case))
    min_keys = by_product_number.agg(F.min("product_key").alias("first_key")).select(
        "first_key"
    )
    products = dim_products.join(
        min_keys, col("product_key") == col("first_key"), "left"
    )
    return products.withColumn("rows_added", isnull("first_key"))


def _with_unmatched_flags(fact: DataFrame) -> DataFrame:
    unmatched_flags = {
        "lines_without_product": isnull("product_key"),
        "lines_without_customer": isnull("customer_key")
        & ~col("rows_added").eqNullSafe(True),
    }
    return fact.withColumns(unmatched_flags)


class FactKeys:
    """Surrogate key lookups for both dimensions, prepared once and reused across batches of order lines."""

    def __init__(
        self,
        dim_products: DataFrame,
        dim_customers: DataFrame,
        product_columns: Sequence[str] = (),
        *,
        ignore_case: bool = False,
    ):
        self._number = normalize_case("product_number", ignore_case)
        self._products, self._customers = Dimension.of_each(
            dim_products.select(
                self._number.alias("product_number"), "product_key", *product_columns
            ),
            dim_customers.select("customer_id", "customer_key"),
        )

    def fact_of(self, sales: DataFrame) -> DataFrame:
        """Build fact rows from silver order lines. Duplicate product numbers in the dimension fan out matching lines.

        Any `sales` columns outside the silver schema, and the `product_columns`, are appended after the fact columns.
        """
        order_lines = sales.withColumnsRenamed(SALES_RENAMES).withColumn(
            "product_number", self._number
        )
        dimensions = {"product_number": self._products, "customer_id": self._customers}
        joined_df = lookup_with_hot_key_broadcast(order_lines, dimensions).drop(
            *dimensions
        )
        return joined_df.select(
            *dict.fromkeys([*GOLD_COLUMNS[FACT_SALES], *joined_df.columns])
        )


def denormalize_fact(
    fact: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Join the attributes of `products` and `customers` to the fact table by surrogate key.

    Customers are joined first: that key is less skewed, so more rows are shuffled, which is cheaper while they are narrow.
    """
    dimensions = dict(
        zip(("customer_key", "product_key"), Dimension.of_each(customers, products))
    )
    columns = dict.fromkeys([*fact.columns, *products.columns, *customers.columns])
    return lookup_with_hot_key_broadcast(fact, dimensions).select(*columns)


def select_and_rename(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select only the columns in `column_mapping` and rename them to their mapped names."""
    return df.select(*column_mapping).toDF(*column_mapping.values())


def _with_erp_columns(
    customers: DataFrame, erp_df: DataFrame, ignore_case: bool
) -> DataFrame:
    crm_df = select_and_rename(customers, CUSTOMER_RENAMES).select(
        "*", _match_key("customer_number", ignore_case)
    )
    erp_lookup = Dimension.of(erp_df.dropna(subset="match_key"))
    # A non-broadcast lookup scans its input twice, so checkpoint to avoid deduplicating all customer records twice.
    input_df = (
        crm_df
        if erp_lookup.fits_broadcast or is_materialized(crm_df)
        else checkpoint(crm_df)
    )
    return lookup(input_df, erp_lookup, ["match_key"]).drop("match_key")


def _match_key(name: str, ignore_case: bool) -> Column:
    return normalize_case(name, ignore_case).alias("match_key")
