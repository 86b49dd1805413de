"""Merge new, late-arriving and corrected orders into the stored order lines and their summary table."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnull, lit, when

from smelthouse.functions.amounts import total
from smelthouse.functions.dates import month_start
from smelthouse.functions.text import null_safe_key
from smelthouse.merges import LAYER
from smelthouse.merges.deliveries import (
    SIGN,
    build_delivery_changelog,
    null_received_at,
)
from smelthouse.merges.parts import MonthlyTable
from smelthouse.plans.silver import CURRENT_RULES, SILVER_COLUMNS, Rules, sales_columns
from smelthouse.sources.schemas import EXTRACTS, RECEIVED, SALES, SALES_FEED, Columns
from smelthouse.storage.scratch import checkpoint
from smelthouse.storage.sorted_table import UpsertTable
from smelthouse.storage.warehouse import Warehouse

ORDER_KEY = "order_key"
LINE_COLUMNS: Columns = {**SILVER_COLUMNS[SALES], **RECEIVED, ORDER_KEY: "string"}
MONTHLY_COLUMNS: Columns = {
    "order_month": "date",
    "sls_prd_key": "string",
    "line_count": "bigint",
    "quantity": "bigint",
    "sales_amount": "bigint",
}


class SummaryTable(Protocol):
    """An aggregate table that is incrementally maintained from order line changes."""

    def apply(self, signed_lines: DataFrame, batch_id: str) -> None:
        """Add lines with `SIGN` 1 to the aggregates and subtract those with -1, once per batch."""


class OrderLines:
    """Cleaned lines from the latest delivery of each order, sorted by `ORDER_KEY`.

    The key is derived from the order number, so new orders sort after all existing files and corrections touch few
    files. Stored lines with a null order number are keyed by product and customer, so the fact table can look them up.
    """

    def __init__(self, warehouse: Warehouse, rules: Rules = CURRENT_RULES):
        self.rows = UpsertTable(
            warehouse, LAYER, "order_lines", LINE_COLUMNS, ORDER_KEY
        )
        self.quarantine = warehouse.table(
            "quarantine", SALES_FEED, EXTRACTS[SALES_FEED]
        )
        self._rules = rules

    def load(self, sales: DataFrame) -> None:
        """Initialize the table from the silver order lines."""
        self.rows.load(self._keyed(sales.withColumn("received_at", null_received_at())))

    def merge(
        self,
        feed_rows: DataFrame,
        batch_id: str,
        summaries: Sequence[SummaryTable] = (),
    ) -> DataFrame:
        """Merge a batch of raw feed rows, update `summaries`, and return the lines of the changed orders."""
        self.quarantine.append(feed_rows.where(isnull("sls_ord_num")), batch_id)
        incoming = feed_rows.dropna(subset="sls_ord_num").select(
            *sales_columns(self._rules), "received_at"
        )
        return replace_orders(self.rows, self._keyed(incoming), batch_id, summaries)

    def of_orders(self, order_keys: DataFrame) -> DataFrame:
        """Read and checkpoint the lines for the given order keys."""
        return checkpoint(self.rows.rows_of(order_keys))

    @staticmethod
    def _keyed(lines: DataFrame) -> DataFrame:
        fallback_key = concat_ws(" ", lit("!"), "sls_prd_key", "sls_cust_id")
        order_num = col("sls_ord_num")
        return lines.withColumn(
            ORDER_KEY,
            when(order_num.isNull(), fallback_key).otherwise(null_safe_key(order_num)),
        )


class MonthlySales:
    """Line count, quantity and revenue aggregated by month and product."""

    _KEYS = ("order_month", "sls_prd_key")

    def __init__(self, warehouse: Warehouse):
        self.rows = MonthlyTable(
            warehouse.table(LAYER, "monthly_sales", MONTHLY_COLUMNS), "order_month"
        )

    def load(self, sales: DataFrame) -> None:
        """Initialize the aggregates from the silver order lines."""
        self.rows.load(self._sums(sales.withColumn(SIGN, lit(1))))

    def apply(self, signed_lines: DataFrame, batch_id: str) -> None:
        """Incrementally update the aggregates from the changed lines, dropping groups with no remaining lines."""
        self.rows.add(self._sums(signed_lines), self._KEYS, "line_count", batch_id)

    @staticmethod
    def _sums(signed_lines: DataFrame) -> DataFrame:
        sign = col(SIGN).cast("bigint")
        return signed_lines.groupBy(
            month_start("sls_order_dt").alias("order_month"), "sls_prd_key"
        ).agg(
            F.sum(sign).alias("line_count"),
            total(sign * col("sls_quantity")).alias("quantity"),
            total(sign * col("sls_sales")).alias("sales_amount"),
        )


def replace_orders(
    target: UpsertTable,
    incoming: DataFrame,
    batch_id: str,
    summaries: Sequence[SummaryTable] = (),
    *,
    split_deliveries: bool = False,
) -> DataFrame:
    """Replace each order's stored lines with its latest delivery, and return the lines of the changed orders.

    Summaries are updated first. If the job fails before the lines are written, a retry computes the same
    changelog, and any summary that has already applied it skips the batch based on its id.
    """
    if target.table.label("batch") == batch_id:
        return incoming.limit(0)
    changelog = build_delivery_changelog(
        target, incoming, split_deliveries=split_deliveries
    )
    for summary in summaries:
        summary.apply(changelog.where(col(SIGN) != 0), batch_id)
    lines = changelog.where(col(SIGN) >= 0).drop(SIGN)
    target.add(lines, {"batch": batch_id})
    return lines
