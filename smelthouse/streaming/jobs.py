"""Jobs that replay a directory of extracts through the streams in waves, restarting the stream for each wave."""

from pyspark.sql import DataFrame, SparkSession

from smelthouse.plans.model import Model
from smelthouse.sources.extracts import read_extract
from smelthouse.sources.feeds import batches_by_arrival, batches_by_hash
from smelthouse.sources.schemas import (
    CUSTOMER_FEED,
    CUSTOMERS,
    EXPORT_LINES,
    SALES,
    SALES_FEED,
)
from smelthouse.storage.warehouse import Warehouse
from smelthouse.streaming import sales
from smelthouse.streaming.customers import LateCustomerJoin, LatestCustomers
from smelthouse.streaming.replay import land_exported_files, replay
from smelthouse.streaming.summaries import DailySales, FeedQuality

WAVES = 3


def stream_sales_files(
    spark: SparkSession, data_dir: str, waves: int = WAVES
) -> DataFrame:
    """Ingest and clean exported order line files as they arrive, processing each file exactly once."""
    warehouse = Warehouse.scratch(spark)
    for landing_dir in land_exported_files(
        read_extract(spark, data_dir, EXPORT_LINES), SALES, waves
    ):
        sales.load_sales_files(warehouse, landing_dir).awaitTermination()
        sales.clean_loaded_sales(warehouse).awaitTermination()
    return sales.SILVER_LINES.read(warehouse)


def stream_fact_sales(
    spark: SparkSession, data_dir: str, waves: int = WAVES
) -> DataFrame:
    """Transform incoming order lines into fact rows, using dimension keys built once before the stream starts."""
    fact_keys = Model.of_extracts(spark, data_dir).fact_keys
    warehouse = Warehouse.scratch(spark)
    feeds = _split_feeds_by_arrival(spark, data_dir, waves, SALES_FEED)
    replay(spark, feeds, lambda feed: sales.append_facts(warehouse, feed, fact_keys))
    return sales.fact_table(warehouse).read()


def stream_sales_dedupe(
    spark: SparkSession, data_dir: str, waves: int = WAVES
) -> DataFrame:
    """Deduplicate the feed's order lines, regardless of how often or how late they are redelivered."""
    warehouse = Warehouse.scratch(spark)
    feeds = _split_feeds_by_arrival(spark, data_dir, waves, SALES_FEED)
    replay(spark, feeds, lambda feed: sales.append_deduplicated_lines(warehouse, feed))
    return sales.distinct_lines_table(warehouse).read()


def stream_latest_customers(
    spark: SparkSession, data_dir: str, waves: int = WAVES
) -> DataFrame:
    """Maintain the latest cleaned record for each customer as records arrive out of order."""
    customers = LatestCustomers(Warehouse.scratch(spark))
    replay(
        spark,
        {CUSTOMERS: batches_by_hash(read_extract(spark, data_dir, CUSTOMERS), waves)},
        customers.start,
    )
    return customers.rows.read()


def stream_daily_sales(
    spark: SparkSession, data_dir: str, waves: int = WAVES
) -> DataFrame:
    """Maintain daily revenue per country, counting late orders on their order date and retracting superseded ones."""
    daily_sales = DailySales(
        Warehouse.scratch(spark), Model.of_extracts(spark, data_dir).customer_countries
    )
    replay(
        spark,
        _split_feeds_by_arrival(spark, data_dir, waves, SALES_FEED),
        daily_sales.start,
    )
    return daily_sales.rows.read()


def stream_feed_quality(
    spark: SparkSession, data_dir: str, waves: int = WAVES
) -> DataFrame:
    """Monitor the share of incoming order lines that need repair, over sliding windows."""
    quality = FeedQuality(Warehouse.scratch(spark))
    replay(
        spark,
        _split_feeds_by_arrival(spark, data_dir, waves, SALES_FEED),
        quality.start,
    )
    return quality.rows.read()


def stream_customer_wait(
    spark: SparkSession, data_dir: str, waves: int = WAVES
) -> DataFrame:
    """Join order lines of unknown customers to late-arriving customer records, waiting up to two days."""
    customer_join = LateCustomerJoin(
        Warehouse.scratch(spark), Model.of_extracts(spark, data_dir).customer_ids
    )
    replay(
        spark,
        _split_feeds_by_arrival(spark, data_dir, waves, SALES_FEED, CUSTOMER_FEED),
        customer_join.start,
    )
    customer_join.close()
    return customer_join.rows.read()


def _split_feeds_by_arrival(
    spark: SparkSession, data_dir: str, waves: int, *feeds: str
) -> dict[str, list[DataFrame]]:
    return {
        name: batches_by_arrival(read_extract(spark, data_dir, name), waves)
        for name in feeds
    }
