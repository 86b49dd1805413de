"""Read-only DataFrame access to all warehouse layers for analytics jobs."""

from collections.abc import Sequence
from datetime import UTC, date, datetime
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from smelthouse.functions.text import normalize_case
from smelthouse.merges.feeds import MergedTables
from smelthouse.operators.joins import Dimension, lookup_dimensions
from smelthouse.plans import gold
from smelthouse.plans.silver import CURRENT_RULES, Rules, clean
from smelthouse.plans.stored_rules import loaded_rules
from smelthouse.session import run_concurrently
from smelthouse.sources.extracts import read_extract
from smelthouse.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    LOCATIONS,
    PERSONS,
    PRODUCTS,
    SALES,
)
from smelthouse.storage.warehouse import TableReader, Warehouse

# Default run time and reporting period for the built-in jobs, fixed for reproducibility.
SNAPSHOT_TIME = datetime(2026, 1, 1, tzinfo=UTC)
SNAPSHOT_DAY = SNAPSHOT_TIME.date()
FIRST_DAY = date(2021, 1, 1)
LAST_DAY = date(2025, 12, 31)


class Model:
    """Silver and gold DataFrames derived from the raw tables that `bronze` reads by name.

    Tables are read and surrogate keys assigned lazily, so a report computes only what it uses.
    """

    def __init__(
        self,
        bronze: TableReader,
        run_time: datetime = SNAPSHOT_TIME,
        rules: Rules = CURRENT_RULES,
    ):
        self.bronze = bronze
        self.run_time = run_time
        self.rules = rules

    @staticmethod
    def of_extracts(
        spark: SparkSession, data_dir: str, rules: Rules = CURRENT_RULES
    ) -> "Model":
        """Create a model from a folder of Parquet extracts, as of `SNAPSHOT_TIME`."""
        return Model(partial(read_extract, spark, data_dir), rules=rules)

    @staticmethod
    def open(spark: SparkSession, folder: str) -> "Model":
        """Create a model from the warehouse in `folder` if it has been refreshed, otherwise from the extracts there."""
        warehouse = Warehouse(spark, folder)
        return (
            StoredModel(warehouse)
            if gold.FACT_SALES in warehouse.live("gold")
            else Model.of_extracts(spark, folder)
        )

    def silver(self, name: str) -> DataFrame:
        """Return the cleaned table for a source."""
        return clean(name, self.bronze(name), self.run_time, self.rules)

    @cached_property
    def lines(self) -> DataFrame:
        """The cleaned order lines with gold column names, including the product and customer business keys."""
        return gold.select_and_rename(self.silver(SALES), gold.SALES_RENAMES)

    @cached_property
    def customer_ids(self) -> DataFrame:
        """The distinct `customer_id` values, computed without ranking each customer's records."""
        valid_df = self.bronze(CUSTOMERS).where(self.rules.accepts_customer_id())
        return valid_df.select(col("cst_id").alias("customer_id")).distinct()

    @cached_property
    def customer_keys(self) -> DataFrame:
        """The `customer_key` and `customer_id` columns of the customer dimension."""
        return gold.with_customer_key(self.customer_ids)

    @cached_property
    def customer_countries(self) -> DataFrame:
        """The `customer_id` and `country` columns of the customer dimension."""
        tables = map(self.silver, (CUSTOMERS, LOCATIONS))
        return gold.lookup_customer_countries(
            *tables, ignore_case=self.rules.ignore_case
        )

    @cached_property
    def customers(self) -> DataFrame:
        """The customer dimension's attributes. The surrogate key may be absent."""
        tables = map(self.silver, (CUSTOMERS, PERSONS, LOCATIONS))
        return gold.enrich_customers(*tables, ignore_case=self.rules.ignore_case)

    @cached_property
    def products(self) -> DataFrame:
        """The product dimension's attributes. The surrogate key may be absent."""
        tables = map(self.silver, (PRODUCTS, CATEGORIES))
        return gold.enrich_products(*tables, ignore_case=self.rules.ignore_case)

    @cached_property
    def dim_customers(self) -> DataFrame:
        """The customer dimension."""
        tables = map(self.silver, (CUSTOMERS, PERSONS, LOCATIONS))
        return gold.build_dim_customers(*tables, ignore_case=self.rules.ignore_case)

    @cached_property
    def dim_products(self) -> DataFrame:
        """The product dimension."""
        tables = map(self.silver, (PRODUCTS, CATEGORIES))
        return gold.build_dim_products(*tables, ignore_case=self.rules.ignore_case)

    @cached_property
    def fact_sales(self) -> DataFrame:
        """The sales fact table."""
        return self.fact_keys.fact_of(self.silver(SALES))

    @cached_property
    def fact_keys(self) -> gold.FactKeys:
        """The surrogate key lookups for both dimensions, ready to join to order lines."""
        spark = self.customer_ids.sparkSession
        dimensions = run_concurrently(
            spark, lambda: self.dim_products, lambda: self.customer_keys
        )
        return gold.FactKeys(*dimensions, ignore_case=self.rules.ignore_case)

    def star(
        self,
        product: Sequence[str] = (),
        customer: Sequence[str] = (),
        period: tuple[date, date] | None = None,
    ) -> DataFrame:
        """Join the requested dimension columns to `lines`, optionally filtered to order dates within `period`.

        No surrogate keys are assigned. Requesting product columns causes the same fan-out as in the fact table.
        All requested columns are null for unmatched rows, including `product_number` and `customer_id` if requested.
        """
        joins: dict[str, tuple[Column, DataFrame, Sequence[str]]] = {}
        if product:
            joins["_product"] = (
                normalize_case("product_number", self.rules.ignore_case),
                self.products,
                product,
            )
        if customer:
            needs_only_country = set(customer) <= {"customer_id", "country"}
            customers = (
                self.customer_countries if needs_only_country else self.customers
            )
            joins["_customer"] = col("customer_id"), customers, customer
        projections = (
            df.select(key.alias(name), *columns)
            for name, (key, df, columns) in joins.items()
        )
        dimensions = Dimension.of_each(*projections)

        order_lines = (
            self.lines.where(col("order_date").between(*period))
            if period
            else self.lines
        )
        keyed_df = order_lines.withColumns(
            {name: key for name, (key, _, _) in joins.items()}
        ).drop(*product, *customer)
        return lookup_dimensions(keyed_df, dict(zip(joins, dimensions))).drop(*joins)


class StoredModel(Model):
    """A `Model` backed by a warehouse's published tables, using the rules they were loaded with.

    The three gold tables are pinned to one snapshot, so their keys stay consistent during concurrent publishes. If
    batches have been merged since the last refresh, the CRM tables and the star schema reflect those merges.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(
            warehouse.reader("bronze"), datetime.now(UTC), loaded_rules(warehouse)
        )
        gold_versions = warehouse.live("gold")
        merged_tables = MergedTables(warehouse)

        def read_refreshed(name: str) -> DataFrame:
            is_gold = name in gold.GOLD_COLUMNS
            return warehouse.table("gold" if is_gold else "silver", name).read(
                version=gold_versions.get(name)
            )

        self._read = (
            merged_tables.reader(read_refreshed)
            if merged_tables.is_current
            else read_refreshed
        )
        self.dim_customers = self.customers = self._read(gold.DIM_CUSTOMERS)
        self.dim_products = self.products = self._read(gold.DIM_PRODUCTS)
        self.customer_ids = self.customers.select("customer_id")
        self.customer_keys = self.customers.select("customer_key", "customer_id")
        self.customer_countries = self.customers.select("customer_id", "country")

    def silver(self, name: str) -> DataFrame:
        """Read the published silver table for a source."""
        return self._read(name)

    @cached_property
    def fact_sales(self) -> DataFrame:
        """The published sales fact table."""
        return self._read(gold.FACT_SALES)
