"""Assign stable surrogate keys and backfill them on order lines for late-arriving customers."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, when

from smelthouse.merges import LAYER
from smelthouse.merges.deliveries import null_received_at
from smelthouse.operators.joins import lookup
from smelthouse.operators.ordering import with_surrogate_key
from smelthouse.plans.silver import SILVER_COLUMNS, split_product_key
from smelthouse.sources.schemas import SALES, Columns
from smelthouse.storage.scratch import checkpoint
from smelthouse.storage.sorted_table import SortedTable
from smelthouse.storage.table import PART
from smelthouse.storage.warehouse import Warehouse

KEYED_LINE_COLUMNS: Columns = {**SILVER_COLUMNS[SALES], "customer_key": "bigint"}


class SurrogateKeyMap(ABC):
    """Append-only mapping from `natural_key` to surrogate `key` for every dimension member seen so far."""

    def __init__(self, warehouse: Warehouse, natural_key: Columns, key: str):
        self._identity, self._key = list(natural_key), key
        columns = {**natural_key, key: "bigint", "first_received_at": "timestamp_ntz"}
        self.rows = SortedTable(
            warehouse, LAYER, f"{key}s", columns, self._identity[-1]
        )

    def load(self, dimension: DataFrame) -> None:
        """Initialize the mapping from the dimension's existing keys."""
        last_key = dimension.agg(F.max(self._key)).first()[0] or 0
        self.rows.load(
            dimension.withColumn("first_received_at", null_received_at()),
            {"last_key": last_key},
        )

    def merge(self, feed_rows: DataFrame, batch_id: str) -> DataFrame:
        """Assign sequential keys to new members, ordered by arrival time then natural key, and return the new rows."""
        natural_key = self._identity
        last_key = self.rows.table.label("last_key")
        incoming = self._arrivals(feed_rows).toDF(*natural_key, "received_at").dropna()
        first_seen = checkpoint(
            incoming.groupBy(*natural_key).agg(
                F.min("received_at").alias("first_received_at")
            )
        )
        new_members = first_seen.join(
            self.rows.rows_of(first_seen.select(self.rows.key)), natural_key, "anti"
        )
        new_keys = with_surrogate_key(
            new_members, ["first_received_at", *natural_key], self._key, last_key + 1
        )
        self.rows.add(
            new_keys, {"batch": batch_id, "last_key": last_key + new_keys.count()}
        )
        return new_keys

    @abstractmethod
    def _arrivals(self, feed_rows: DataFrame) -> DataFrame:
        """Select the natural key columns of each feed row, followed by `received_at`."""


class CustomerKeys(SurrogateKeyMap):
    """Maps each customer id to a surrogate key."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, {"customer_id": "bigint"}, "customer_key")

    def _arrivals(self, feed_rows: DataFrame) -> DataFrame:
        return feed_rows.select("cst_id", "received_at")


class ProductKeys(SurrogateKeyMap):
    """Maps each (category, product number) to a surrogate key. New product versions reuse the existing key.

    A product that is duplicated in the dimension keeps all of its keys. Feed rows with a null id, which the
    product merge quarantines, are ignored.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(
            warehouse,
            {"category_id": "string", "product_number": "string"},
            "product_key",
        )

    def _arrivals(self, feed_rows: DataFrame) -> DataFrame:
        return feed_rows.dropna(subset="prd_id").select(
            *split_product_key(), "received_at"
        )


class KeyedLines:
    """Order lines with their customer surrogate key.

    Lines whose customer has not arrived yet are stored in a separate partition, so a backfill reads and
    rewrites only those lines, regardless of table size.
    """

    _PENDING = "pending"

    def __init__(self, warehouse: Warehouse):
        self.rows = warehouse.table(LAYER, "keyed_order_lines", KEYED_LINE_COLUMNS)

    def load(self, sales: DataFrame, customer_keys: DataFrame) -> None:
        """Initialize the table from the silver order lines and the current `customer_keys`."""
        self.rows.replace(self._keyed(sales, customer_keys, "loaded"))

    def repair(self, customer_keys: DataFrame) -> None:
        """Backfill missing keys that are now available in `customer_keys`."""
        pending = self.rows.read([self._PENDING]).drop("customer_key")
        partition = f"repaired-{self.rows.version().number}"
        self.rows.replace_parts(
            [self._PENDING], self._keyed(pending, customer_keys, partition)
        )

    def repaired(self) -> DataFrame:
        """Return the lines whose customer key was backfilled by `repair`."""
        return self.rows.read(
            [
                name
                for name in self.rows.version().folders
                if name.startswith("repaired-")
            ]
        )

    def _keyed(
        self, lines: DataFrame, customer_keys: DataFrame, partition: str
    ) -> DataFrame:
        key_lookup = customer_keys.select(
            col("customer_id").alias("sls_cust_id"), "customer_key"
        )
        is_pending = isnotnull("sls_cust_id") & isnull("customer_key")
        keyed_lines = lookup(lines, key_lookup, ["sls_cust_id"])
        return keyed_lines.withColumn(
            PART, when(is_pending, self._PENDING).otherwise(partition)
        )
