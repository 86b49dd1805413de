"""Helpers for building small test tables and comparing Spark results against DuckDB."""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from threading import Event

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import raise_error, spark_partition_id

from smelthouse.expected import resolve_dependencies, load_expected_sql
from smelthouse.sources.schemas import EXTRACTS, to_ddl

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_FILES_PER_TABLE = 2


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every extract as Parquet. Extracts missing from `tables` are written as empty tables."""
    for name, columns in EXTRACTS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[type_name]) for column, type_name in columns.items()
        )
        records = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        (output_dir / f"{name}.parquet").mkdir(parents=True)
        for i in range(_FILES_PER_TABLE):
            part = pa.Table.from_pylist(records[i::_FILES_PER_TABLE], schema)
            pq.write_table(part, output_dir / f"{name}.parquet" / f"part-{i}.parquet")
    return str(output_dir)


def create_extract_df(
    spark: SparkSession, name: str, *records: Mapping[str, object]
) -> DataFrame:
    """Create a DataFrame with the named extract's schema. Columns omitted from a record are null."""
    columns = EXTRACTS[name]
    assert all(record.keys() <= columns.keys() for record in records)
    arrays = {
        column: pa.array(
            [r.get(column) for r in records], _ARROW_TYPES[columns[column]]
        )
        for column in columns
    }
    return spark.createDataFrame(pa.table(arrays), to_ddl(columns))


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB over the extracts in `data_dir`. The SQL may depend on the library's named queries."""
    with duckdb.connect() as connection:
        for name in EXTRACTS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(
            sql if sql.startswith("WITH") else resolve_dependencies(sql)
        ).to_arrow_table()


def to_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, converting timezone-aware timestamps to naive UTC."""

    def normalize_timestamp(value):
        is_tz_aware = isinstance(value, datetime) and value.tzinfo
        return value.astimezone(UTC).replace(tzinfo=None) if is_tz_aware else value

    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(
            *(
                [normalize_timestamp(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def assert_rows_equal(
    actual_df: DataFrame, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates. Only floats are compared with a tolerance."""
    if isinstance(expected, pa.Table):
        assert actual_df.columns == expected.column_names
    actual_rows = to_tuples(actual_df)
    expected_rows = (
        to_tuples(expected)
        if isinstance(expected, DataFrame | pa.Table)
        else list(expected)
    )
    if "double" not in dict(actual_df.dtypes).values():
        assert Counter(actual_rows) == Counter(expected_rows)
        return

    def separate_floats(rows):
        exact = [
            tuple(None if isinstance(value, float) else value for value in row)
            for row in rows
        ]
        floats = [[value for value in row if isinstance(value, float)] for row in rows]
        return sorted(zip(map(repr, exact), floats))

    assert separate_floats(actual_rows) == [
        (exact, pytest.approx(floats, rel=1e-12))
        for exact, floats in separate_floats(expected_rows)
    ]


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Return a DataFrame that raises an error inside a Spark task when evaluated."""
    first_field = df.schema[0]
    return df.withColumn(
        first_field.name, raise_error("made to fail").cast(first_field.dataType)
    )


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by dropping each new shuffle's output once, shortly after it completes.

    Spark must then recompute the output, possibly after other tasks have already read the original.
    """
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    stop_event = Event()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    def drop_shuffle_outputs(existing_ids: set[int]) -> set[int]:
        dropped_ids = set()
        while not stop_event.wait(0.02):
            for shuffle_id in get_shuffle_ids() - existing_ids - dropped_ids:
                status = tracker.shuffleStatuses().get(shuffle_id)
                if (
                    status.isDefined()
                    and status.get().findMissingPartitions().isEmpty()
                ):
                    status.get().removeOutputsOnExecutor(spark_env.executorId())
                    tracker.incrementEpoch()
                    dropped_ids.add(shuffle_id)
        return dropped_ids

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_outputs, get_shuffle_ids())
        try:
            yield
        finally:
            stop_event.set()
    assert future.result()


def assert_matches_named_query(
    actual_df: DataFrame, data_dir: str, query_name: str
) -> None:
    """Assert that `actual_df` matches the library's named SQL query run over the extracts in `data_dir`."""
    assert_rows_equal(
        actual_df, run_duckdb_query(data_dir, load_expected_sql(query_name))
    )


def plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_stats(df: DataFrame) -> list[tuple[set[str], int]]:
    """Return the columns and row count of each shuffle. `df` must already be collected or checkpointed."""

    def walk_plan(node) -> Iterator[tuple[set[str], int]]:
        name, children = node.nodeName(), node.children()
        if name == "Exchange":
            yield set(node.schema().fieldNames()), node.metrics().apply(
                "shuffleRecordsWritten"
            ).value()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            yield from walk_plan(
                node.executedPlan() if name == "AdaptiveSparkPlan" else node.plan()
            )
        for i in range(children.size()):
            yield from walk_plan(children.apply(i))

    return list(walk_plan(df._jdf.queryExecution().executedPlan()))


def get_largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()
