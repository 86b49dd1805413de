"""Streams that incrementally maintain aggregates of the sales feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, greatest, when, window
from pyspark.sql.streaming import StreamingQuery

from smelthouse.functions.amounts import repair_amount, repair_price, total
from smelthouse.functions.codes import fill_unknown
from smelthouse.functions.dates import int_to_date
from smelthouse.merges.deliveries import SIGN
from smelthouse.merges.parts import MonthlyTable
from smelthouse.merges.sales import replace_orders
from smelthouse.operators.joins import Dimension, lookup
from smelthouse.plans.silver import SALES_DATES, sales_columns
from smelthouse.plans.stored_rules import loaded_rules
from smelthouse.sources.schemas import RECEIVED, Columns
from smelthouse.storage.scratch import checkpoint
from smelthouse.storage.sorted_table import UpsertTable
from smelthouse.storage.warehouse import Warehouse
from smelthouse.streaming.sinks import batch_name, start, start_stateful, upsert_into

BOOKING_COLUMNS: Columns = {
    "sls_ord_num": "string",
    "sls_order_dt": "date",
    "sls_sales": "bigint",
    **RECEIVED,
    "country": "string",
}
DAILY_COLUMNS: Columns = {
    "order_date": "date",
    "country": "string",
    "line_count": "bigint",
    "sales_amount": "bigint",
    "late_lines": "bigint",
}
QUALITY_COLUMNS: Columns = {
    "window_start": "timestamp_ntz",
    "line_count": "bigint",
    "bad_date_lines": "bigint",
    "repaired_lines": "bigint",
    "repaired_share": "double",
}


class DailySales:
    """Maintains revenue per order date and country, counting only the latest delivery of each order.

    A correction may arrive years late and must retract exactly what was booked, even if the customer's country
    has since changed. Booked lines are therefore stored with their country in a table, not in streaming state.
    `customers` maps each `customer_id` to its `country`.
    """

    def __init__(
        self, warehouse: Warehouse, customers: DataFrame, late_after_days: int = 3
    ):
        self.rows = MonthlyTable(
            warehouse.table("gold", "daily_sales", DAILY_COLUMNS), "order_date"
        )
        self._booked = UpsertTable(
            warehouse, "silver", "booked_order_lines", BOOKING_COLUMNS, "sls_ord_num"
        )
        self._warehouse = warehouse
        self._countries = Dimension.of(
            customers.select(col("customer_id").alias("sls_cust_id"), "country")
        )
        self._late_after_days = late_after_days

    def start(self, feed: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start consuming the sales feed. A delivery may span multiple micro-batches."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            bookings = checkpoint(
                lookup(batch_df, self._countries, ["sls_cust_id"]).select(
                    *BOOKING_COLUMNS
                )
            )
            replace_orders(
                self._booked,
                bookings,
                batch_name(batch_id),
                [self],
                split_deliveries=True,
            )

        self.rows.table.create()
        self._booked.table.create()
        cleaned_df = feed.select(
            *sales_columns(loaded_rules(self._warehouse)), "received_at"
        )
        return start(
            cleaned_df.writeStream.foreachBatch(process_batch),
            self._warehouse,
            "daily_sales",
            every,
        )

    def apply(self, signed_lines: DataFrame, batch: str) -> None:
        """Update the daily totals, adding a batch's new lines and retracting the lines it replaces."""
        sign = col(SIGN)
        is_late = (
            datediff(col("received_at").cast("date"), "sls_order_dt")
            > self._late_after_days
        )
        days = signed_lines.groupBy(
            col("sls_order_dt").alias("order_date"),
            fill_unknown("country").alias("country"),
        )
        deltas = days.agg(
            F.sum(sign).alias("line_count"),
            total(sign * col("sls_sales")).alias("sales_amount"),
            total(when(is_late, sign)).alias("late_lines"),
        )
        self.rows.add(deltas, ["order_date", "country"], "line_count", batch)


class FeedQuality:
    """Counts incoming lines that have an invalid date or need repair, over sliding windows on `received_at`.

    Windows are emitted on every update, so incomplete ones are visible too. There is no watermark: at four windows
    a day the state stays small, and late-arriving lines are still counted.
    """

    _STATE_PARTITIONS = 4

    def __init__(
        self, warehouse: Warehouse, length: str = "24 hours", slide: str = "6 hours"
    ):
        table = warehouse.table("audit", "feed_quality", QUALITY_COLUMNS)
        self.rows = MonthlyTable(table, col("window_start").cast("date"))
        self._warehouse = warehouse
        self._window = window("received_at", length, slide)

    def start(self, feed: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start consuming the sales feed."""
        amount, _, price = measures = (
            col("sls_sales"),
            col("sls_quantity"),
            col("sls_price"),
        )
        has_valid_measures = repair_amount(*measures).eqNullSafe(amount) & repair_price(
            *measures
        ).eqNullSafe(price)
        has_bad_date = greatest(
            *(int_to_date(col(name)).isNull() for name in SALES_DATES)
        )
        flagged_df = feed.select(
            "received_at",
            has_bad_date.alias("bad_date"),
            (~has_valid_measures).alias("repaired"),
        )
        metrics_df = flagged_df.groupBy(self._window).agg(
            col("window.start").alias("window_start"),
            count("*").alias("line_count"),
            count_if("bad_date").alias("bad_date_lines"),
            count_if("repaired").alias("repaired_lines"),
            (count_if("repaired") / count("*")).alias("repaired_share"),
        )
        writer = upsert_into(
            self.rows, metrics_df.select(*QUALITY_COLUMNS), ["window_start"]
        )
        return start_stateful(
            writer, self._warehouse, "feed_quality", every, self._STATE_PARTITIONS
        )
