"""Append-only order line streams: file ingestion, fact loading and deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from smelthouse.plans.gold import FACT_SALES, GOLD_COLUMNS, FactKeys
from smelthouse.plans.silver import SILVER_COLUMNS, sales_columns
from smelthouse.plans.stored_rules import loaded_rules
from smelthouse.sources.delimited import (
    STANDARD,
    Dialect,
    read_lines,
    split_fields,
    typed_columns,
)
from smelthouse.sources.schemas import RECEIVED, SALES, SOURCES
from smelthouse.storage.table import Table
from smelthouse.storage.warehouse import Warehouse
from smelthouse.streaming.inputs import file_stream
from smelthouse.streaming.sinks import (
    AppendOnlyTable,
    append_into,
    start,
    start_stateful,
)

BRONZE_LINES = AppendOnlyTable(
    "bronze", "streamed_order_lines", {"file_name": "string", **SOURCES[SALES]}
)
SILVER_LINES = AppendOnlyTable(
    "silver", "streamed_order_lines", {"file_name": "string", **SILVER_COLUMNS[SALES]}
)


def load_sales_files(
    warehouse: Warehouse,
    folder: str,
    every: str | None = None,
    dialect: Dialect = STANDARD,
) -> StreamingQuery:
    """Ingest each file in `folder` into `BRONZE_LINES` exactly once. Files must be fully written when they appear."""
    fields = split_fields(
        read_lines(file_stream(warehouse.spark), folder, dialect), dialect
    )
    parsed_df = fields.select("file_name", *typed_columns(SOURCES[SALES], dialect))
    return BRONZE_LINES.append(warehouse, parsed_df, every)


def clean_loaded_sales(
    warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Stream new rows from `BRONZE_LINES`, clean them, and append them to `SILVER_LINES`."""
    cleaned_df = BRONZE_LINES.follow(warehouse).select(
        "file_name", *sales_columns(loaded_rules(warehouse))
    )
    return SILVER_LINES.append(warehouse, cleaned_df, every)


def fact_table(warehouse: Warehouse) -> Table:
    """Return the target table of `append_facts`."""
    return warehouse.table(
        "gold", "streamed_fact_sales", {**GOLD_COLUMNS[FACT_SALES], **RECEIVED}
    )


def append_facts(
    warehouse: Warehouse, feed: DataFrame, keys: FactKeys, every: str | None = None
) -> StreamingQuery:
    """Clean each order line in the feed, look up its dimension `keys`, and append it to `fact_table`."""
    cleaned_df = feed.select(*sales_columns(loaded_rules(warehouse)), "received_at")
    return start(
        append_into(fact_table(warehouse), cleaned_df, keys.fact_of),
        warehouse,
        "fact_sales",
        every,
    )


def distinct_lines_table(warehouse: Warehouse) -> Table:
    """Return the target table of `append_deduplicated_lines`."""
    return warehouse.table("bronze", "distinct_order_lines", SOURCES[SALES])


def append_deduplicated_lines(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append the first occurrence of each distinct order line to `distinct_lines_table`.

    `dropDuplicates` would send all duplicates of a line to one task, whereas partial aggregation combines them
    before the shuffle. A line updated by a batch is new if no earlier batch contained it.

    Duplicates can arrive arbitrarily late, so the state holds every distinct line and has no watermark. A large
    feed needs Spark's RocksDB state store, which `build_session` configures.
    """
    grouped = feed.withColumn("batch_time", current_timestamp()).groupBy(
        *SOURCES[SALES]
    )
    new_df = (
        grouped.agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .where("is_new")
        .drop("is_new")
    )
    return start_stateful(
        append_into(distinct_lines_table(warehouse), new_df),
        warehouse,
        "sales_dedupe",
        every,
    )
