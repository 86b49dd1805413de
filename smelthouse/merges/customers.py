"""Upsert customer records, ensuring that a stale record never overwrites a newer one."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, isnull, lit, struct, when

from smelthouse.merges import LAYER
from smelthouse.merges.deliveries import null_received_at
from smelthouse.merges.parts import upsert_rows
from smelthouse.operators.joins import Dimension, lookup
from smelthouse.operators.ranking import first_per_key
from smelthouse.plans.silver import (
    CURRENT_RULES,
    SILVER_COLUMNS,
    Rules,
    customer_columns,
    customer_precedence,
)
from smelthouse.sources.schemas import CUSTOMERS, RECEIVED, Columns
from smelthouse.storage.scratch import checkpoint
from smelthouse.storage.sorted_table import UpsertTable
from smelthouse.storage.warehouse import Warehouse

COLUMNS: Columns = {**SILVER_COLUMNS[CUSTOMERS], **RECEIVED, "outcome": "string"}


class CustomerTable:
    """Stores the latest cleaned record for each customer.

    `outcome` is the customer's change status since `load`: 'kept', 'updated' or 'inserted'.
    """

    def __init__(self, warehouse: Warehouse, rules: Rules = CURRENT_RULES):
        self.rows = UpsertTable(warehouse, LAYER, "customers", COLUMNS, "cst_id")
        self._rules = rules

    def load(self, customers: DataFrame) -> None:
        """Initialize the table from the silver customers."""
        self.rows.load(_to_stored_schema(customers))

    def merge(self, records: DataFrame, batch_id: str) -> DataFrame:
        """Upsert a batch of raw feed records and return the inserted or updated customers."""
        incoming = checkpoint(
            _latest_record_per_id(records.where(self._rules.accepts_customer_id()))
        )
        updates = checkpoint(
            _filter_newer_records(
                self.rows.rows_of(incoming.select("cst_id")), incoming
            )
        )
        self.rows.add(updates, {"batch": batch_id})
        return updates


def merge_customers(customers: DataFrame, records: DataFrame) -> DataFrame:
    """Return the `CustomerTable` contents after loading `customers` and merging `records`, without writing a table."""
    existing = checkpoint(_to_stored_schema(customers))
    incoming = Dimension.of(_latest_record_per_id(records))
    updates = _filter_newer_records(
        lookup(existing, incoming.select("cst_id"), ["cst_id"], "semi"), incoming.rows
    )
    return upsert_rows(existing, Dimension.of(updates), ["cst_id"])


def _to_stored_schema(customers: DataFrame) -> DataFrame:
    return customers.withColumns(
        {"received_at": null_received_at(), "outcome": lit("kept")}
    ).select(*COLUMNS)


def _recency_key() -> Column:
    return struct("cst_create_date", "received_at")


def _latest_record_per_id(records: DataFrame) -> DataFrame:
    return first_per_key(
        records.dropna(subset="cst_id"),
        ["cst_id"],
        [_recency_key().desc(), *customer_precedence()],
    )


def _filter_newer_records(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return cleaned incoming records that are new, or newer than `existing` by create date, then `received_at`."""
    recency = _recency_key()
    existing_recency = existing.select("cst_id", recency.alias("held"), "outcome")
    updates = incoming.join(existing_recency, "cst_id", "left").where(
        isnull("held") | (recency > col("held"))
    )
    outcome = when(col("outcome").isin("kept", "updated"), "updated").otherwise(
        "inserted"
    )
    return updates.select(
        *customer_columns(), current_timestamp(), "received_at", outcome
    ).toDF(*COLUMNS)
