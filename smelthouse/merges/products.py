"""Merge new, backdated and corrected product versions into the stored history."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, isnull, struct

from smelthouse.functions.precedence import ascending_nulls_last
from smelthouse.functions.text import normalize_case, null_safe_key
from smelthouse.merges import LAYER
from smelthouse.merges.deliveries import (
    SIGN,
    build_delivery_changelog,
    null_received_at,
)
from smelthouse.merges.parts import upsert_rows
from smelthouse.operators.joins import Dimension, lookup
from smelthouse.operators.ranking import first_per_key
from smelthouse.plans.silver import (
    CURRENT_RULES,
    SILVER_COLUMNS,
    Rules,
    product_columns,
    with_version_end_dates,
)
from smelthouse.session import run_concurrently
from smelthouse.sources.schemas import (
    EXTRACTS,
    PRODUCT_FEED,
    PRODUCTS,
    RECEIVED,
    SOURCES,
    Columns,
)
from smelthouse.storage.scratch import checkpoint
from smelthouse.storage.sorted_table import UpsertTable
from smelthouse.storage.warehouse import Warehouse

COLUMNS: Columns = {
    **SILVER_COLUMNS[PRODUCTS],
    "history": "string",
    "raw": f"struct<{','.join(f'{name}:{type_name}' for name, type_name in SOURCES[PRODUCTS].items())}>",
}
_HISTORY_INDEX_COLUMNS: Columns = {"prd_id": "bigint", "history": "string", **RECEIVED}


@dataclass(frozen=True)
class HistoryChanges:
    """All versions in the product histories affected by a batch, `before` and `after` the merge."""

    before: DataFrame
    after: DataFrame


class ProductHistory:
    """Cleaned product versions with their validity periods (SCD Type 2), keyed by `history`.

    Each version keeps its source row in `raw`, because ordering it against later arrivals depends on details
    lost in cleaning: the full key, the time of day and null costs. Corrections identify a version by id only,
    so an index table maps each id to its history.
    """

    def __init__(self, warehouse: Warehouse, rules: Rules = CURRENT_RULES):
        self.rows = UpsertTable(warehouse, LAYER, "product_history", COLUMNS, "history")
        self.quarantine = warehouse.table(
            "quarantine", PRODUCT_FEED, EXTRACTS[PRODUCT_FEED]
        )
        self._places = UpsertTable(
            warehouse, LAYER, "product_version_places", _HISTORY_INDEX_COLUMNS, "prd_id"
        )
        self._warehouse, self._rules = warehouse, rules

    def load(self, versions: DataFrame) -> None:
        """Initialize the history and its index from the raw product versions."""
        history = self._ended(versions)
        index = self._placed(
            versions.dropna(subset="prd_id").withColumn(
                "received_at", null_received_at()
            )
        )
        with self._warehouse.together(LAYER):
            run_concurrently(
                self._warehouse.spark,
                lambda: self.rows.load(history),
                lambda: self._places.load(index),
            )

    def merge(self, versions: DataFrame, batch_id: str) -> HistoryChanges:
        """Merge a batch of raw feed rows, recomputing validity periods only for the affected histories."""
        self.quarantine.append(versions.where(isnull("prd_id")), batch_id)
        incoming = checkpoint(_latest_record_per_id(versions))
        index_changelog = build_delivery_changelog(self._places, self._placed(incoming))
        index_inserts = index_changelog.where(col(SIGN) > 0)
        updates = Dimension.of(
            lookup(incoming, index_inserts, ["prd_id"], "semi").drop("received_at")
        )

        before = checkpoint(self.rows.rows_of(index_changelog.select("history")))
        after = checkpoint(
            self._ended(upsert_rows(before.select("raw.*"), updates, ["prd_id"]))
        )
        with self._warehouse.together(LAYER):
            run_concurrently(
                self._warehouse.spark,
                lambda: self.rows.put(
                    after, before.select("history"), {"batch": batch_id}
                ),
                lambda: self._places.add(index_inserts, {"batch": batch_id}),
            )
        return HistoryChanges(before, after)

    def _history(self) -> Column:
        return null_safe_key(normalize_case("prd_key", self._rules.ignore_case)).alias(
            "history"
        )

    def _placed(self, versions: DataFrame) -> DataFrame:
        return versions.select("prd_id", self._history(), "received_at")

    def _ended(self, versions: DataFrame) -> DataFrame:
        raw = struct(*SOURCES[PRODUCTS]).alias("raw")
        return with_version_end_dates(versions, self._rules).select(
            *product_columns(self._rules), self._history(), raw
        )


def apply_version_corrections(versions: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Return the raw versions that a `ProductHistory` would hold after loading `versions` and merging `feed_rows`."""
    return upsert_rows(
        versions,
        Dimension.of(_latest_record_per_id(feed_rows).drop("received_at")),
        ["prd_id"],
    )


def _latest_record_per_id(feed_rows: DataFrame) -> DataFrame:
    tie_breakers = ascending_nulls_last(
        "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt"
    )
    return first_per_key(
        feed_rows.dropna(subset="prd_id"),
        ["prd_id"],
        [desc("received_at"), *tie_breakers],
    )
