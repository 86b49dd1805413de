"""Entry point for merging a batch of all three feeds into the silver tables, star schema and summary table."""

from typing import TYPE_CHECKING

from pyspark.sql import DataFrame

from smelthouse.merges import LAYER, star
from smelthouse.merges.customers import CustomerTable
from smelthouse.merges.keys import CustomerKeys
from smelthouse.merges.products import ProductHistory
from smelthouse.merges.sales import ORDER_KEY, MonthlySales, OrderLines
from smelthouse.plans.gold import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES, GOLD_COLUMNS
from smelthouse.plans.silver import SILVER_COLUMNS
from smelthouse.plans.stored_rules import loaded_rules
from smelthouse.session import run_concurrently
from smelthouse.sources.schemas import (
    CATEGORIES,
    CUSTOMER_FEED,
    CUSTOMERS,
    LOCATIONS,
    PERSONS,
    PRODUCT_FEED,
    PRODUCTS,
    SALES,
    SALES_FEED,
)
from smelthouse.storage.warehouse import TableReader, Warehouse

if TYPE_CHECKING:
    from smelthouse.plans.model import Model


class MergedTables:
    """Tables that are incrementally updated from the feeds, using the warehouse's stored rules.

    They are initialized as a copy of a full refresh, sorted for merging. Reports and the gold SQL views then
    read from them until the next full refresh supersedes them.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._rules = loaded_rules(warehouse)
        self.customers = CustomerTable(warehouse, self._rules)
        self.customer_keys = CustomerKeys(warehouse)
        self.products = ProductHistory(warehouse, self._rules)
        self.lines = OrderLines(warehouse, self._rules)
        self.monthly_sales = MonthlySales(warehouse)
        self.dim_customers = star.CustomerDimension(warehouse, self._rules)
        self.dim_products = star.ProductDimension(warehouse, self._rules)
        self.fact = star.SalesFact(warehouse, self._rules)
        self._origin = warehouse.table(LAYER, "origin", {})
        self._stand_ins = {
            CUSTOMERS: self.customers.rows,
            PRODUCTS: self.products.rows,
            SALES: self.lines.rows,
            DIM_CUSTOMERS: self.dim_customers.rows,
            DIM_PRODUCTS: self.dim_products.rows,
            FACT_SALES: self.fact.rows,
        }

    @property
    def is_current(self) -> bool:
        """Whether the tables have been loaded and no new gold version has been published since."""
        return self._origin.label("gold_version") == self._gold_version()

    def load(self, model: "Model") -> None:
        """Initialize every table from the warehouse state in `model`."""
        spark = self._warehouse.spark

        def load_customer_dim() -> None:
            self.dim_customers.load(
                model.dim_customers, model.silver(PERSONS), model.silver(LOCATIONS)
            )
            self.customer_keys.load(self.dim_customers.rows.read())

        def load_products() -> None:
            self.products.load(model.bronze(PRODUCTS))
            self.dim_products.load(self.products.rows.read(), model.silver(CATEGORIES))

        def load_sales() -> None:
            self.lines.load(model.silver(SALES))
            self.monthly_sales.load(self.lines.rows.read())

        with self._warehouse.together(LAYER):
            self._origin.clear({"gold_version": self._gold_version()})
            run_concurrently(
                spark,
                load_customer_dim,
                load_products,
                load_sales,
                lambda: self.customers.load(model.silver(CUSTOMERS)),
            )
            self.fact.load(
                self.lines.rows.read(),
                self.dim_products.rows.read(),
                self.customer_keys.rows.read(),
            )
        self._expose()

    def merge(self, read_feed: TableReader, batch_id: str) -> None:
        """Merge a batch, using `read_feed` to read each feed by name."""
        spark = self._warehouse.spark

        def merge_customer_feed() -> DataFrame:
            records = read_feed(CUSTOMER_FEED).where(self._rules.accepts_customer_id())
            changed = self.customers.merge(records, batch_id)
            new_keys = self.customer_keys.merge(records, batch_id)
            self.dim_customers.merge(
                changed, self.customer_keys.rows.rows_of(changed.select("cst_id"))
            )
            return new_keys.select("customer_id")

        with self._warehouse.together(LAYER):
            customer_ids, product_numbers, changed_lines = run_concurrently(
                spark,
                merge_customer_feed,
                lambda: self.dim_products.merge(
                    self.products.merge(read_feed(PRODUCT_FEED), batch_id)
                ),
                lambda: self.lines.merge(
                    read_feed(SALES_FEED), batch_id, [self.monthly_sales]
                ),
            )
            order_keys = self.fact.orders_naming(product_numbers, customer_ids).union(
                changed_lines.select(ORDER_KEY)
            )
            lines = self.lines.of_orders(order_keys)
            dimensions = run_concurrently(
                spark,
                lambda: self.dim_products.rows.rows_of(
                    lines.select(self.dim_products.stored_number("sls_prd_key"))
                ),
                lambda: self.customer_keys.rows.rows_of(lines.select("sls_cust_id")),
            )
            self.fact.merge(lines, *dimensions)
        self._expose()

    def reader(self, fallback: TableReader) -> TableReader:
        """Return a snapshot reader for the silver CRM tables and star schema, using `fallback` for other tables."""
        versions = self._warehouse.live(LAYER)

        def read(name: str) -> DataFrame:
            if name not in self._stand_ins:
                return fallback(name)
            df = self._stand_ins[name].read(versions[self._stand_ins[name].table.name])
            return df.where(_visible_rows_filter(name)).select(
                *(SILVER_COLUMNS | GOLD_COLUMNS)[name]
            )

        return read

    def _gold_version(self) -> int:
        current_version = self._warehouse.table("gold", FACT_SALES).version()
        return current_version.number if current_version else 0

    def _expose(self) -> None:
        if self._warehouse.catalog_prefix is not None:
            queries = {
                name: self._stand_ins[name].as_sql(columns, _visible_rows_filter(name))
                for name, columns in GOLD_COLUMNS.items()
            }
            self._warehouse.define_views_together("gold", queries)


def _visible_rows_filter(name: str) -> str:
    return star.IS_IN_USE if name == DIM_PRODUCTS else "true"
