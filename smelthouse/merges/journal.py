"""Append-only journal of the revenue changes caused by each day's deliveries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lead,
    lit,
    row_number,
    struct,
    to_date,
    when,
)

from smelthouse.functions.amounts import total
from smelthouse.functions.dates import month_start
from smelthouse.merges import LAYER
from smelthouse.operators.frames import union_all
from smelthouse.operators.joins import lookup
from smelthouse.plans.silver import SILVER_COLUMNS, sales_columns
from smelthouse.plans.stored_rules import loaded_rules
from smelthouse.sources.schemas import SALES, Columns
from smelthouse.storage.scratch import checkpoint
from smelthouse.storage.sorted_table import UpsertTable
from smelthouse.storage.warehouse import Warehouse

ENTRY_COLUMNS: Columns = {
    "received_date": "date",
    "entry": "string",
    **SILVER_COLUMNS[SALES],
}
_OPENING_BALANCE_COLUMNS: Columns = {"order_month": "date", "amount": "bigint"}


class RevenueJournal:
    """Records a row in `entries` for each order line booked as 'new', 'rebooked' or 'reversed' on a given day.

    Only an order's latest delivery per day is used. It reverses the order's lines as of the previous day.
    Its own lines are booked as 'rebooked' if the order already had lines, and as 'new' otherwise.
    """

    def __init__(self, warehouse: Warehouse):
        self.entries = warehouse.table(LAYER, "revenue_journal", ENTRY_COLUMNS)
        self._known = UpsertTable(
            warehouse,
            LAYER,
            "journal_order_lines",
            SILVER_COLUMNS[SALES],
            "sls_ord_num",
        )
        self._opening = warehouse.table(
            LAYER, "journal_opening_amounts", _OPENING_BALANCE_COLUMNS
        )
        self._warehouse = warehouse

    def load(self, sales: DataFrame) -> None:
        """Initialize an empty journal with the silver order lines as its opening state."""
        with self._warehouse.together(LAYER):
            self._known.load(sales)
            self._opening.replace(
                self._known.read()
                .groupBy(_order_month())
                .agg(total("sls_sales").alias("amount"))
            )
            self.entries.clear()

    def book(self, feed_rows: DataFrame) -> None:
        """Book any number of complete days from the raw feed, skipping days on or before the last booked date."""
        received_date = col("received_date")
        booked_until = lit(self._known.table.label("booked_until")).cast("date")
        columns = *sales_columns(loaded_rules(self._warehouse)), "received_at"
        cleaned = feed_rows.select(
            *columns, to_date("received_at").alias("received_date")
        )
        incoming = cleaned.dropna(subset="sls_ord_num").where(
            booked_until.isNull() | (received_date > booked_until)
        )
        max_date = incoming.agg(F.max(received_date).cast("string")).first()[0]
        if max_date is None:
            return

        # An order has at most one state per day, so the number of days bounds the size of each window partition.
        combined = checkpoint(
            union_all([self._known.rows_of(incoming.select("sls_ord_num")), incoming])
        )
        window = Window.partitionBy("sls_ord_num").orderBy(received_date)
        states = combined.groupBy("sls_ord_num", received_date).agg(
            F.max("received_at").alias("received_at")
        )
        delivery_key = struct("sls_ord_num", "received_at").alias("delivery")
        kind = when(row_number().over(window) == 1, "new").otherwise("rebooked")
        states = states.select(
            delivery_key,
            kind.alias("entry"),
            lead(received_date).over(window).alias("reversed_on"),
        )
        lines = checkpoint(
            lookup(combined.select("*", delivery_key), states, ["delivery"], "inner")
        )

        reversals = lines.withColumns(
            {"received_date": col("reversed_on"), "entry": lit("reversed")}
        )
        with self._warehouse.together(LAYER):
            self.entries.append(
                lines.union(reversals)
                .dropna(subset="received_date")
                .select(*ENTRY_COLUMNS),
                max_date,
            )
            self._known.add(
                lines.where(isnull("reversed_on")), {"booked_until": max_date}
            )

    def restatements(self) -> DataFrame:
        """Return opening revenue, entry totals and closing revenue for each day and order month with entries."""
        kinds = ("new", "reversed", "rebooked")
        amounts = (
            total(when(col("entry") == kind, col("sls_sales"))).alias(f"{kind}_amount")
            for kind in kinds
        )
        daily = (
            self.entries.read().groupBy("received_date", _order_month()).agg(*amounts)
        )
        daily = daily.withColumn(
            "amount",
            col("new_amount") - col("reversed_amount") + col("rebooked_amount"),
        )
        closing_balance = F.sum("amount").over(
            Window.partitionBy("order_month").orderBy("received_date")
        )
        balances = union_all([daily, self._opening.read()]).select(
            "received_date",
            "order_month",
            (closing_balance - col("amount")).alias("opening_amount"),
            *(f"{kind}_amount" for kind in kinds),
            closing_balance.alias("closing_amount"),
        )
        return balances.dropna(subset="received_date")


def _order_month() -> Column:
    return month_start("sls_order_dt").alias("order_month")
