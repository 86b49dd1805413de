"""An incrementally merged star schema with stable surrogate keys.

A batch affects the fact table in two ways: it delivers orders, and it changes the surrogate keys of product numbers or
customer ids, so existing lines gain, lose or multiply their matches. Only the orders affected either way are rekeyed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, isnull, lit, struct

from smelthouse.functions.text import normalize_case, null_safe_key
from smelthouse.merges import LAYER
from smelthouse.merges.products import HistoryChanges
from smelthouse.merges.sales import ORDER_KEY
from smelthouse.operators.frames import union_all
from smelthouse.operators.joins import lookup
from smelthouse.operators.ordering import with_surrogate_key
from smelthouse.plans import gold
from smelthouse.plans.gold import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES, GOLD_COLUMNS
from smelthouse.plans.silver import SILVER_COLUMNS, Rules
from smelthouse.session import run_concurrently
from smelthouse.sources.schemas import CATEGORIES, LOCATIONS, PERSONS, SALES
from smelthouse.storage.scratch import checkpoint
from smelthouse.storage.sorted_table import UpsertTable, SortedTable
from smelthouse.storage.warehouse import Warehouse

# Removed products are soft-deleted: the surrogate key is retained with a null history, in case the product returns.
IS_IN_USE = "history IS NOT NULL"

_FACT_COLUMNS = {**GOLD_COLUMNS[FACT_SALES], ORDER_KEY: "string"}
_ORDER_INDEX_COLUMNS = {"name": "string", ORDER_KEY: "string"}


class CustomerDimension:
    """The customer dimension, plus the ERP rows used to enrich changed customers, keyed by customer number."""

    def __init__(self, warehouse: Warehouse, rules: Rules):
        self.rows = UpsertTable(
            warehouse, LAYER, DIM_CUSTOMERS, GOLD_COLUMNS[DIM_CUSTOMERS], "customer_id"
        )
        erp_columns = {**SILVER_COLUMNS[PERSONS], **SILVER_COLUMNS[LOCATIONS]}
        self._erp = SortedTable(warehouse, LAYER, "erp_customers", erp_columns, "cid")
        self._ignore_case = rules.ignore_case

    def load(
        self, dimension: DataFrame, persons: DataFrame, locations: DataFrame
    ) -> None:
        """Run the initial load from the dimension and the silver ERP tables it was built from."""
        self.rows.load(dimension)
        self._erp.load(
            union_all([persons, locations]).withColumn(
                "cid", normalize_case("cid", self._ignore_case)
            )
        )

    def merge(self, customers: DataFrame, keys: DataFrame) -> None:
        """Enrich and upsert the changed silver `customers`. `keys` maps each `customer_id` to its `customer_key`."""
        erp = checkpoint(
            self._erp.rows_of(
                customers.select(normalize_case("cst_key", self._ignore_case))
            )
        )
        persons = erp.dropna(subset="gen")
        locations = erp.dropna(subset="cntry")
        enriched = gold.enrich_customers(
            customers, persons, locations, ignore_case=self._ignore_case
        )
        self.rows.add(
            checkpoint(
                enriched.join(keys.select("customer_id", "customer_key"), "customer_id")
            )
        )


class ProductDimension:
    """The product dimension, stored by product number. A surrogate key always maps to the same category and number."""

    def __init__(self, warehouse: Warehouse, rules: Rules):
        columns = {
            **GOLD_COLUMNS[DIM_PRODUCTS],
            "history": "string",
            "number": "string",
        }
        self.rows = UpsertTable(warehouse, LAYER, DIM_PRODUCTS, columns, "number")
        self._categories = warehouse.table(
            LAYER, "categories", SILVER_COLUMNS[CATEGORIES]
        )
        self._ignore_case = rules.ignore_case

    def load(self, versions: DataFrame, categories: DataFrame) -> None:
        """Run the initial load from all `ProductHistory` rows, assigning the same keys as a full refresh."""
        self._categories.replace(categories)
        keyed = with_surrogate_key(
            self._described(versions),
            [*gold.PRODUCT_KEY_ORDER, "history"],
            "product_key",
        )
        self.rows.load(keyed, {"last_key": keyed.count()})

    def merge(self, changes: HistoryChanges) -> DataFrame:
        """Upsert the current versions of the changed histories. Return the product numbers whose keys have changed.

        Rows reuse the existing surrogate keys of their category and number, in order. Remaining rows get new keys.
        """
        affected = union_all([changes.before, changes.after])
        old = checkpoint(
            self.rows.rows_of(affected.select(self.stored_number("prd_key")))
        )
        unchanged = lookup(old.where(IS_IN_USE), affected, ["history"], "anti").drop(
            "product_key"
        )
        rows = _with_slot_key(
            unchanged.unionByName(self._described(changes.after)),
            [*gold.PRODUCT_KEY_ORDER, "history"],
        )
        keys = _with_slot_key(old, ["product_key"]).select(
            "slot", "product_key", expr(IS_IN_USE).alias("was_in_use")
        )
        key_columns = {
            name: col("slot")[name]
            for name in ("category_id", "product_number", "number")
        }
        matched = checkpoint(
            rows.join(keys, "slot", "full").withColumns(key_columns).drop("slot")
        )

        last_key = self.rows.table.label("last_key")
        unkeyed = matched.where(isnull("product_key")).drop("product_key")
        new = with_surrogate_key(
            unkeyed, [*gold.PRODUCT_KEY_ORDER, "history"], "product_key", last_key + 1
        )
        self.rows.add(
            matched.dropna(subset="product_key").unionByName(new),
            {"last_key": last_key + new.count()},
        )
        return matched.where(f"({IS_IN_USE}) != ifnull(was_in_use, false)").select(
            "product_number"
        )

    def stored_number(self, column: str) -> Column:
        """Normalize a product number column to the table's key format."""
        return null_safe_key(normalize_case(column, self._ignore_case))

    def _described(self, versions: DataFrame) -> DataFrame:
        categories = self._categories.read()
        enriched = gold.enrich_products(
            versions, categories, ["history"], ignore_case=self._ignore_case
        )
        return enriched.withColumn("number", self.stored_number("product_number"))


class SalesFact:
    """The sales fact table, stored by order, plus an index of orders by product and by unmatched customer."""

    def __init__(self, warehouse: Warehouse, rules: Rules):
        self.rows = UpsertTable(warehouse, LAYER, FACT_SALES, _FACT_COLUMNS, ORDER_KEY)
        self._mentions = SortedTable(
            warehouse, LAYER, "order_mentions", _ORDER_INDEX_COLUMNS, "name"
        )
        self._spark = warehouse.spark
        self._ignore_case = rules.ignore_case

    def load(
        self, lines: DataFrame, products: DataFrame, customer_keys: DataFrame
    ) -> None:
        """Run the initial load from all `OrderLines` rows."""
        fact, index_rows = self._keyed(lines, products, customer_keys)
        run_concurrently(
            self._spark,
            lambda: self.rows.load(fact),
            lambda: self._mentions.load(index_rows),
        )

    def merge(
        self, lines: DataFrame, products: DataFrame, customer_keys: DataFrame
    ) -> None:
        """Rekey and upsert complete orders, using the dimension rows they may reference."""
        fact, index_rows = self._keyed(lines, products, customer_keys)
        run_concurrently(
            self._spark,
            lambda: self.rows.add(fact),
            lambda: self._mentions.add(index_rows),
        )

    def orders_naming(
        self, product_numbers: DataFrame, customer_ids: DataFrame
    ) -> DataFrame:
        """Return the keys of all orders that reference these products or new customers. May include stale matches."""
        products = product_numbers.select(self._product_name(*product_numbers.columns))
        customers = customer_ids.select(_customer_index_key(*customer_ids.columns))
        return self._mentions.rows_of(products.union(customers)).select(ORDER_KEY)

    def _keyed(
        self, lines: DataFrame, products: DataFrame, customer_keys: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        keys = gold.FactKeys(
            products.where(IS_IN_USE), customer_keys, ignore_case=self._ignore_case
        )
        return keys.fact_of(
            lines.select(*SILVER_COLUMNS[SALES], ORDER_KEY)
        ), self._mentions_in(lines, customer_keys)

    def _mentions_in(self, lines: DataFrame, customer_keys: DataFrame) -> DataFrame:
        """Build the index rows for `lines`. Only their distinct customer ids are joined to a dimension."""
        known_ids = customer_keys.select(col("customer_id").alias("sls_cust_id"))
        unknown_ids = lookup(
            checkpoint(lines.select("sls_cust_id").distinct()),
            known_ids,
            ["sls_cust_id"],
            "anti",
        )
        unmatched = lookup(
            lines.select("sls_cust_id", ORDER_KEY), unknown_ids, ["sls_cust_id"], "semi"
        )
        products = lines.select(
            self._product_name("sls_prd_key").alias("name"), ORDER_KEY
        )
        return products.union(
            unmatched.select(_customer_index_key("sls_cust_id"), ORDER_KEY)
        ).dropna(subset="name")

    def _product_name(self, column: str) -> Column:
        return concat(lit("product "), normalize_case(column, self._ignore_case))


def _customer_index_key(column: str) -> Column:
    return concat(lit("customer "), col(column).cast("string"))


def _with_slot_key(df: DataFrame, order_by: list[str]) -> DataFrame:
    """Add the join key `slot`: category, product number and row number within them. Struct fields match null-safely."""
    row_number = F.row_number().over(
        Window.partitionBy("category_id", "product_number").orderBy(*order_by)
    )
    return df.withColumn(
        "slot",
        struct("category_id", "product_number", "number", row_number.alias("place")),
    )
