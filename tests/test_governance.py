"""Tests for gated releases, erasure, lineage and consolidation, with hand-computed expected results."""

from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from smelthouse.plans.branches import consolidate_offices
from smelthouse.plans.gold import DIM_CUSTOMERS, FACT_SALES, FactKeys
from smelthouse.plans.lineage import publish_lineage
from smelthouse.session import settings
from smelthouse.sources.schemas import CUSTOMERS, PERSONS, PRODUCTS, SALES, SOURCES
from tests.source_files import write_source_files
from tests.support import assert_rows_equal, create_extract_df, to_tuples

RUN_TIME = datetime(2026, 1, 1, tzinfo=UTC)


@pytest.fixture(scope="module")
def files(tmp_path_factory) -> str:
    return write_source_files(tmp_path_factory.mktemp("sources"))


def test_lineage_traces_fact_rows_to_source_lines(warehouse, files):
    def format_source_refs(*line_numbers):
        return tuple(
            line_number and f"export.csv:{line_number}" for line_number in line_numbers
        )

    assert_rows_equal(
        publish_lineage(warehouse, files, RUN_TIME).read(),
        [
            (*format_source_refs(2, 3, 2, 3, 2, 2), "O1", 1, 10),
            (*format_source_refs(3, 4, 2, None, None, None), "O2", None, 21),
            (*format_source_refs(3, 5, None, None, None, None), "O2", None, 21),
            (*format_source_refs(4, None, None, 4, None, None), "O3", 2, 8),
        ],
    )


def test_main_office_records_take_precedence_over_branch_records(
    spark, warehouse, files
):
    # Synthetic rows for the main office.
    main_office_rows = {
        CUSTOMERS: [{"cst_id": 7, "cst_key": "K7", "cst_firstname": "Main"}],
        PRODUCTS: [{"prd_id": 50, "prd_key": "ZZ-ZZ-P2"}],
        PERSONS: [{"cid": "K7", "gen": "M"}],
        SALES: [{"sls_ord_num": "O1", "sls_prd_key": "P1", "sls_cust_id": 9}],
    }
    for _ in range(2):
        fact_df = consolidate_offices(
            warehouse,
            lambda name: create_extract_df(
                spark, name, *main_office_rows.get(name, [])
            ),
            files,
            RUN_TIME,
        ).read()
        assert_rows_equal(
            fact_df.select("origin", "order_number", "product_key", "customer_key"),
            [
                ("main", "O1", 2, 2),
                ("branch", "O1", 2, 1),
                ("branch", "O2", 1, None),
                ("branch", "O3", None, 2),
            ],
        )
    assert_rows_equal(
        warehouse.table("gold", FACT_SALES).read(), fact_df.drop("origin")
    )
    assert ("Main", "Male", "Germany") in to_tuples(
        warehouse.table("gold", DIM_CUSTOMERS).read()["first_name", "gender", "country"]
    )
    assert [
        warehouse.table("quarantine", f"branch_{name}").read().count()
        for name in SOURCES
    ] == [2, 2, 0, 1, 0, 0]
