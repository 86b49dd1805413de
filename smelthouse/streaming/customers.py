"""Customer streams: the latest record per customer, and a join of order lines to late-arriving customers."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from smelthouse.operators.frames import union_all, union_labelled
from smelthouse.operators.joins import Dimension, lookup
from smelthouse.plans.silver import customer_columns, customer_precedence
from smelthouse.sources.schemas import CUSTOMERS, RECEIVED, SOURCES, Columns
from smelthouse.storage.scratch import checkpoint
from smelthouse.storage.sorted_table import UpsertTable, SortedTable
from smelthouse.storage.table import PART, Labels
from smelthouse.storage.warehouse import Warehouse
from smelthouse.streaming.sinks import (
    batch_name,
    compact_earlier_batches,
    start,
    start_stateful,
)

LATEST_COLUMNS: Columns = {**SOURCES[CUSTOMERS], "record_count": "bigint"}
ARRIVAL_COLUMNS: Columns = {
    "sls_cust_id": "bigint",
    "customer_received_at": "timestamp_ntz",
}
LINE_COLUMNS: Columns = {
    "sls_ord_num": "string",
    "sls_prd_key": "string",
    "sls_cust_id": "bigint",
    **RECEIVED,
}
WAIT_COLUMNS: Columns = {
    **LINE_COLUMNS,
    "customer_received_at": "timestamp_ntz",
    "status": "string",
}


class LatestCustomers:
    """Maintains each customer's latest cleaned record and record count, regardless of arrival order."""

    def __init__(self, warehouse: Warehouse):
        self.rows = UpsertTable(
            warehouse, "silver", "latest_customers", LATEST_COLUMNS, "cst_id"
        )
        self._warehouse = warehouse

    def start(self, records: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start consuming raw records. State holds one raw record per customer, as ties are broken on raw values."""
        latest_record = min_by(
            struct(*SOURCES[CUSTOMERS]), struct(*customer_precedence())
        )
        latest_df = (
            records.dropna(subset="cst_id")
            .groupBy("cst_id")
            .agg(latest_record.alias("best"), count("*").alias("record_count"))
            .select("best.*", "record_count")
            .select(*customer_columns(), "record_count")
        )
        self.rows.table.create()
        # Each batch upserts only the customers it changed, so retries are idempotent.
        writer = latest_df.writeStream.foreachBatch(
            lambda batch_df, _: self.rows.add(checkpoint(batch_df))
        )
        return start_stateful(writer, self._warehouse, "latest_customers", every)


class LateCustomerJoin:
    """Buffers order lines whose `customer_id` is not in `known`, waiting up to `max_wait` for the customer record.

    A line is 'ready' if the record arrived first, 'waited' if it arrived by the deadline, 'expired' if it did not,
    and 'waiting' until resolved. The watermark is the latest timestamp in the customer feed. Both feeds may arrive
    in any order and in any batches: a record older than the watermark causes that customer's lines to be
    re-evaluated, including expired ones.

    Spark's stream-stream join is unsuitable: a customer record matches all future lines, so its state could
    never be evicted, and all pending lines of one customer would be skewed onto one task. They are buffered in a
    table partition instead, and a single write commits both the resolved and the pending lines.
    """

    _WAITING = "waiting"

    def __init__(
        self,
        warehouse: Warehouse,
        known: DataFrame,
        max_wait: timedelta = timedelta(hours=48),
    ):
        self.rows = warehouse.table("silver", "lines_of_new_customers", WAIT_COLUMNS)
        self._arrivals = SortedTable(
            warehouse, "silver", "customer_arrivals", ARRIVAL_COLUMNS, "sls_cust_id"
        )
        self._warehouse = warehouse
        self._known = Dimension.of(
            known.select(col("customer_id").alias("sls_cust_id"))
        )
        self._deadline = col("received_at") + lit(max_wait)

    def start(
        self, sales_feed: DataFrame, customer_feed: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start consuming the sales and customer feeds."""
        arrivals = customer_feed.select("cst_id", "received_at").toDF(*ARRIVAL_COLUMNS)
        events = union_all([sales_feed.select(*LINE_COLUMNS), arrivals]).dropna(
            subset="sls_cust_id"
        )
        self.rows.create()
        self._arrivals.table.create()
        return start(
            events.writeStream.foreachBatch(self._advance),
            self._warehouse,
            "customer_wait",
            every,
        )

    def close(self) -> None:
        """Expire all pending lines. Call this once the feeds have ended and the stream has stopped."""
        current = self.rows.version()
        partitions = [self._WAITING]
        self._settle(
            partitions,
            self.rows.read(partitions),
            lit(True),
            f"closed-{current.number}",
            current.labels,
        )

    def _advance(self, events: DataFrame, batch_id: int) -> None:
        batch = batch_name(batch_id)
        if self.rows.label("batch") == batch:
            return
        prev_watermark = lit(self.rows.label("clock")).cast("timestamp_ntz")
        watermark = events.agg(
            greatest(F.max("customer_received_at"), prev_watermark).cast("string")
        ).first()[0]
        events = checkpoint(lookup(events, self._known, ["sls_cust_id"], "anti"))

        is_customer_event = isnotnull("customer_received_at")
        self._arrivals.add(_first_arrivals(events.where(is_customer_event)))
        partitions = [
            self._WAITING,
            *self._parts_overtaken_by(events.where(is_customer_event), prev_watermark),
        ]
        lines = union_all(
            [self.rows.read(partitions), events.where(~is_customer_event)]
        )
        is_expired = self._deadline < lit(watermark).cast("timestamp_ntz")
        self._settle(
            partitions, lines, is_expired, batch, {"batch": batch, "clock": watermark}
        )
        compact_earlier_batches(self.rows, batch_id)

    def _parts_overtaken_by(self, records: DataFrame, watermark: Column) -> list[str]:
        """Return the resolved partitions to re-evaluate because `records` give a line an earlier customer arrival.

        Records at or after `watermark` cannot affect a resolved line unless `close` expired it early, so an
        in-order feed otherwise avoids scanning resolved lines.
        """
        resolved = [
            partition
            for partition in self.rows.version().folders
            if partition != self._WAITING
        ]
        if records.where(col("customer_received_at") < watermark).isEmpty():
            resolved = [
                partition for partition in resolved if partition.startswith("closed-")
            ]
        if not resolved:
            return []
        lines = union_labelled(
            "part", {partition: self.rows.read([partition]) for partition in resolved}
        )
        joined_df = lookup(
            lines,
            _first_arrivals(records).toDF("sls_cust_id", "rival"),
            ["sls_cust_id"],
            "inner",
        )
        is_stale = coalesce(
            col("rival") < col("customer_received_at"), col("rival") <= self._deadline
        )
        return [
            partition
            for (partition,) in joined_df.where(is_stale)
            .select("part")
            .distinct()
            .collect()
        ]

    def _settle(
        self,
        replacing: Sequence[str],
        df: DataFrame,
        is_expired: Column,
        target: str,
        labels: Labels,
    ) -> None:
        """Assign statuses and overwrite partitions `replacing`. Resolved lines go to `target`; others keep waiting."""
        df = df.select(*LINE_COLUMNS)
        arrivals = _first_arrivals(self._arrivals.rows_of(df.select("sls_cust_id")))
        arrived_at = col("customer_received_at")
        status = (
            when(arrived_at <= col("received_at"), "ready")
            .when(arrived_at <= self._deadline, "waited")
            .when(is_expired, "expired")
            .otherwise(self._WAITING)
        )
        classified_df = lookup(df, arrivals, ["sls_cust_id"]).select(
            *LINE_COLUMNS,
            when(arrived_at <= self._deadline, arrived_at).alias(
                "customer_received_at"
            ),
            status.alias("status"),
            when(status == self._WAITING, self._WAITING).otherwise(target).alias(PART),
        )
        self.rows.replace_parts(replacing, classified_df, labels)


def _first_arrivals(records: DataFrame) -> DataFrame:
    return records.groupBy("sls_cust_id").agg(
        F.min("customer_received_at").alias("customer_received_at")
    )
