"""Merges are independent of batch boundaries, idempotent and fault tolerant, with low write amplification."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, format_string, lit
from smelthouse.merges.customers import CustomerTable
from smelthouse.merges.journal import RevenueJournal
from smelthouse.merges.keys import KeyedLines
from smelthouse.merges.products import ProductHistory
from smelthouse.merges.sales import MonthlySales, OrderLines
from smelthouse.plans.gold import GOLD_COLUMNS
from smelthouse.plans.model import Model
from smelthouse.plans.silver import sales_columns
from smelthouse.session import settings
from smelthouse.sources.schemas import (
    CUSTOMER_FEED,
    CUSTOMERS,
    EXTRACTS,
    PRODUCT_FEED,
    PRODUCTS,
    SALES,
    SALES_FEED,
)
from smelthouse.storage.sorted_table import SortedTable
from smelthouse.storage.warehouse import Warehouse
from tests.support import assert_rows_equal, create_extract_df

NUM_BATCHES = 3


@pytest.fixture(scope="module")
def model(spark, odd_dir):
    return Model.of_extracts(spark, odd_dir)


def line(order_number, order_date, amount, **overrides):
    return {
        "sls_ord_num": order_number,
        "sls_prd_key": "P",
        "sls_order_dt": order_date,
        "sls_sales": amount,
        **overrides,
    }


@pytest.fixture
def three_months(spark):
    lines = (
        line("A", 20250105, 1),
        line("A", 20250105, 2),
        line("B", 20250205, 4),
        line("C", 20250305, 8),
    )
    return create_extract_df(spark, SALES, *lines).select(*sales_columns())


def test_merge_replaces_order_and_ignores_stale_correction(
    spark, warehouse, three_months
):
    order_lines = OrderLines(warehouse)
    order_lines.load(three_months)
    order_lines.merge(
        create_extract_df(
            spark, SALES_FEED, line("A", 20250309, 16, received_at=datetime(2026, 1, 2))
        ),
        "newer",
    )
    order_lines.merge(
        create_extract_df(
            spark, SALES_FEED, line("A", 20250209, 32, received_at=datetime(2026, 1, 1))
        ),
        "stale",
    )
    assert_rows_equal(
        order_lines.rows.read().select("sls_ord_num", "sls_sales"),
        [("A", 16), ("B", 4), ("C", 8)],
    )


@pytest.mark.parametrize(
    "kind, source, feed",
    [
        (OrderLines, SALES, SALES_FEED),
        (CustomerTable, CUSTOMERS, CUSTOMER_FEED),
        (ProductHistory, PRODUCTS, PRODUCT_FEED),
    ],
)
def test_merge_io_stays_bounded_as_table_grows(
    spark, tmp_path, monkeypatch, kind, source, feed
):
    def generate_extract_df(extract_name, start, end):
        values_by_type = {
            "string": format_string("AA-AA-%08d", "id"),
            "timestamp_ntz": lit("2026-01-01"),
            "date": lit(None),
        }
        columns = (
            values_by_type.get(type_name, col("id")).cast(type_name).alias(c)
            for c, type_name in EXTRACTS[extract_name].items()
        )
        return spark.range(start, end).select(*columns)

    def count_parquet_rows(files):
        return sum(
            pq.read_metadata(str(path).removeprefix("file:")).num_rows for path in files
        )

    def find_files_spy(*args):
        matched_files = find_files(*args)
        scanned_files.extend(path for paths in matched_files.values() for path in paths)
        return matched_files

    find_files = SortedTable._files_holding
    io_counts = []
    monkeypatch.setattr(SortedTable, "_files_holding", find_files_spy)
    for size in (10_000, 100_000):
        warehouse_dir, scanned_files = Path(tmp_path, str(size)), []
        table, raw_df = kind(Warehouse(spark, str(warehouse_dir))), generate_extract_df(
            source, 0, size
        )
        with settings(spark, {"spark.sql.files.maxRecordsPerFile": "1000"}):
            table.load(
                raw_df if source == PRODUCTS else Model(lambda _: raw_df).silver(source)
            )
        files_before = set(warehouse_dir.rglob("*.parquet"))
        table.merge(
            generate_extract_df(feed, size - 500, size + 500), "half old and half new"
        )
        assert table.rows.read().count() == size + 500
        io_counts.append(
            (
                count_parquet_rows(scanned_files),
                count_parquet_rows(
                    set(warehouse_dir.rglob("*.parquet")) - files_before
                ),
            )
        )
    assert all(
        500 <= rows_read <= 4000 and 1000 <= rows_written <= 2500
        for rows_read, rows_written in io_counts
    )


def test_journal_does_not_rewrite_booked_days(spark, warehouse, three_months):
    def create_feed_record(order_number, order_date, amount, day, hour=0):
        return line(
            order_number, order_date, amount, received_at=datetime(2026, 1, day, hour)
        )

    journal = RevenueJournal(warehouse)
    journal.load(three_months)
    first_batch_df = create_extract_df(
        spark,
        SALES_FEED,
        create_feed_record("A", 20250105, 99, 1),
        create_feed_record("A", 20250209, 16, 1, 9),
        create_feed_record("N", 0, 7, 1),
    )
    journal.book(first_batch_df)
    files_before = journal.entries.read().inputFiles()
    journal.book(
        first_batch_df.union(
            create_extract_df(
                spark,
                SALES_FEED,
                create_feed_record("N", 0, None, 2),
                create_feed_record(None, 0, 1, 2),
            )
        )
    )
    journal.book(first_batch_df)
    assert set(files_before) < set(journal.entries.read().inputFiles())
    day_one = date(2026, 1, 1)
    day_two = date(2026, 1, 2)
    assert_rows_equal(
        journal.restatements(),
        [
            (day_one, date(2025, 1, 1), 3, 0, 3, 0, 0),
            (day_one, date(2025, 2, 1), 4, 0, 0, 16, 20),
            (day_one, None, 0, 7, 0, 0, 7),
            (day_two, None, 7, 0, 7, 0, 0),
        ],
    )


def test_retry_after_partial_failure_does_not_double_count_aggregates(
    spark, warehouse, three_months
):
    class FailingAggregate:
        def apply(self, signed_lines, batch):
            raise ConnectionError

    order_lines = OrderLines(warehouse)
    monthly_sales = MonthlySales(warehouse)
    order_lines.load(three_months)
    monthly_sales.load(three_months)
    correction_df = create_extract_df(
        spark, SALES_FEED, line("A", 20250309, 16, received_at=datetime(2026, 1, 2))
    )
    with pytest.raises(ConnectionError):
        order_lines.merge(correction_df, "only", [monthly_sales, FailingAggregate()])
    assert order_lines.rows.read().count() == 4
    order_lines.merge(correction_df, "only", [monthly_sales])
    assert order_lines.rows.read().count() == 3
    assert_rows_equal(
        monthly_sales.rows.read(),
        [(date(2025, 2, 1), "P", 1, 0, 4), (date(2025, 3, 1), "P", 2, 0, 24)],
    )


def test_repair_backfills_only_missing_keys_and_is_idempotent(spark, warehouse):
    def create_keys_df(*pairs):
        return spark.sql(
            f"SELECT * FROM VALUES {', '.join(pairs)} AS keys(customer_id, customer_key)"
        )

    sales_df = create_extract_df(
        spark,
        SALES,
        *({"sls_cust_id": customer_id} for customer_id in (1, 2, 2, 3, None)),
    )
    keyed_lines = KeyedLines(warehouse)
    keyed_lines.load(sales_df.select(*sales_columns()), create_keys_df("(1L, 10L)"))
    for _ in range(2):
        keyed_lines.repair(create_keys_df("(1L, 99L)", "(2L, 20L)"))
        stored_df = keyed_lines.rows.read().select("sls_cust_id", "customer_key")
        assert_rows_equal(
            stored_df, [(1, 10), (2, 20), (2, 20), (3, None), (None, None)]
        )
        assert_rows_equal(keyed_lines.repaired().select("sls_cust_id"), [(2,), (2,)])
