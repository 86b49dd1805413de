"""Test that streams produce exactly-once results when a batch is replayed, regardless of arrival order."""

import os
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from smelthouse.plans.model import Model
from smelthouse.sources.schemas import CUSTOMER_FEED, EXPORT_LINES, SALES, SALES_FEED
from smelthouse.streaming import sales
from smelthouse.streaming.customers import LateCustomerJoin
from smelthouse.streaming.inputs import read_feed
from smelthouse.streaming.replay import land_exported_files
from smelthouse.streaming.sinks import batch_name, compact_earlier_batches
from tests.support import (
    assert_matches_named_query,
    assert_rows_equal,
    create_extract_df,
)


@pytest.fixture
def model(spark, odd_dir):
    return Model.of_extracts(spark, odd_dir)


def with_crash_and_restart(warehouse, start_query, query_glob="*"):
    """Wrap `start_query` to simulate a crash between writing and committing the last batch, then restart the query."""

    def run_and_restart(*feeds):
        start_query(*feeds).awaitTermination()
        checkpoint_dir = Path(warehouse.location.removeprefix("file:"), "progress")
        last_commit = max(checkpoint_dir.glob(f"{query_glob}/commits/[0-9]*"))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink()
        return start_query(*feeds)

    return run_and_restart


def test_files_are_loaded_and_cleaned_exactly_once(warehouse, model, odd_dir):
    for landing_dir in land_exported_files(model.bronze(EXPORT_LINES), SALES, 2):
        with_crash_and_restart(
            warehouse,
            partial(sales.load_sales_files, warehouse, landing_dir),
            "bronze_*",
        )().awaitTermination()
        with_crash_and_restart(
            warehouse, partial(sales.clean_loaded_sales, warehouse), "silver_*"
        )().awaitTermination()
    assert_matches_named_query(
        sales.BRONZE_LINES.read(warehouse).drop("file_name"), odd_dir, "bronze_sales"
    )
    assert_matches_named_query(
        sales.SILVER_LINES.read(warehouse), odd_dir, "stream_sales_files"
    )


def test_order_line_is_buffered_until_customer_arrives_or_timeout_expires(
    spark, warehouse, tmp_path
):
    customer_join = LateCustomerJoin(
        warehouse, known=spark.range(1, 2).toDF("customer_id")
    )

    def append_to_feed(feed, key_column, *arrivals):
        records = (
            {
                key_column: key,
                "received_at": datetime(2026, 1, 1) + timedelta(hours=hour),
            }
            for key, hour in arrivals
        )
        create_extract_df(spark, feed, *records).write.mode("append").parquet(
            str(tmp_path / feed)
        )

    def run_and_get_statuses(start_query):
        feeds = (
            read_feed(spark, str(tmp_path / feed), feed)
            for feed in (SALES_FEED, CUSTOMER_FEED)
        )
        start_query(*feeds).awaitTermination()
        return customer_join.rows.read().select("sls_cust_id", "status")

    append_to_feed(
        SALES_FEED,
        "sls_cust_id",
        (1, 10),
        (2, 10),
        (3, 10),
        (4, 10),
        (5, 10),
        (6, 11),
        (None, 10),
    )
    append_to_feed(CUSTOMER_FEED, "cst_id", (2, 10), (2, 10))
    assert_rows_equal(
        run_and_get_statuses(customer_join.start),
        [(2, "ready"), *((key, "waiting") for key in (3, 4, 5, 6))],
    )

    append_to_feed(CUSTOMER_FEED, "cst_id", (3, 58), (4, 59))
    resolved_rows = [(2, "ready"), (3, "waited"), (4, "expired"), (5, "expired")]
    assert_rows_equal(
        run_and_get_statuses(with_crash_and_restart(warehouse, customer_join.start)),
        [*resolved_rows, (6, "waiting")],
    )

    customer_join.close()
    assert_rows_equal(
        customer_join.rows.read().select("sls_cust_id", "status"),
        [*resolved_rows, (6, "expired")],
    )

    append_to_feed(CUSTOMER_FEED, "cst_id", (3, 9), (5, 20), (6, 59))
    assert_rows_equal(
        run_and_get_statuses(customer_join.start),
        [(2, "ready"), (3, "ready"), (4, "expired"), (5, "waited"), (6, "waited")],
    )


def test_stream_processes_backlog_in_batches_and_ingests_file_with_old_mtime(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()

    def land_file(file_name, *order_numbers, mtime=None):
        records = (
            {"sls_ord_num": order_number, "received_at": datetime(2026, 1, 1)}
            for order_number in order_numbers
        )
        pq.write_table(
            create_extract_df(spark, SALES_FEED, *records).toArrow(),
            tmp_path / file_name,
        )
        if mtime:
            os.utime(tmp_path / file_name, (mtime.timestamp(), mtime.timestamp()))
        (tmp_path / file_name).rename(landing_dir / file_name)

    land_file("1.parquet", "A", "B")
    land_file("2.parquet", "B", "C")
    query = sales.append_deduplicated_lines(
        warehouse,
        read_feed(spark, str(landing_dir), SALES_FEED, batch_bytes=1),
        "1 second",
    )
    try:
        query.processAllAvailable()
        land_file("3.parquet", "A", "D", mtime=datetime(2001, 1, 1))
        # The first call can return early if a directory listing began before the file landed.
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    table = sales.distinct_lines_table(warehouse)
    assert_rows_equal(
        table.read().select("sls_ord_num"), [("A",), ("B",), ("C",), ("D",)]
    )
    assert len(table.version().folders) == 3


def test_tiered_compaction_keeps_last_batch_replayable(spark, warehouse):
    table = warehouse.table("silver", "numbers", {"id": "bigint"})
    for batch_id in [*range(7), 6]:
        table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1), batch_name(batch_id)
        )
        compact_earlier_batches(table, batch_id, every=2)
    assert sorted(table.version().folders) == [
        batch_name(batch_id) for batch_id in (0, 4, 6)
    ]
    assert_rows_equal(table.read(), spark.range(7))
