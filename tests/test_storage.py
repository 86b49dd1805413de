"""Test that table writes are atomic and intermediate data goes to the shared checkpoint directory."""

import random
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, concat, lit

from smelthouse.storage.files import HadoopFileSystem
from smelthouse.storage.log import MetadataLog
from smelthouse.storage.scratch import checkpoint, scratch_folder
from smelthouse.storage.sorted_table import UpsertTable
from smelthouse.storage.table import PART, SchemaMismatchError, TableNotFoundError
from smelthouse.storage.warehouse import Warehouse
from tests.support import assert_rows_equal, inject_task_failure

COLUMNS = {"id": "bigint"}


@pytest.fixture
def table(warehouse):
    return warehouse.table("silver", "numbers", COLUMNS).replace(
        warehouse.spark.range(3)
    )


def add_partition_column(df):
    return df.withColumn(PART, concat(lit("rest: "), col("id") % 3))


def test_replace_overwrites_all_rows_and_preserves_reader_snapshot(spark, table):
    snapshot_df = table.read()
    table.replace(snapshot_df.select((col("id") + 10).alias("id")))
    assert_rows_equal(table.read(), spark.range(10, 13))
    assert_rows_equal(snapshot_df, spark.range(3))


def test_failed_write_preserves_existing_data(spark, table):
    with pytest.raises(PySparkException, match="made to fail"):
        table.replace(spark.range(100).union(inject_task_failure(spark.range(1))))
    assert_rows_equal(table.read(), spark.range(3))


@pytest.mark.parametrize(
    "columns", [["int(id) AS id"], ["id AS other"], ["id", "id AS extra"]]
)
def test_schema_mismatch_is_rejected_before_writing(spark, warehouse, table, columns):
    for handle in (table, warehouse.table("silver", "numbers")):
        with pytest.raises(SchemaMismatchError):
            handle.replace(spark.range(1).selectExpr(*columns))
    assert table.unused_folders() == []


def test_staged_version_is_isolated_and_publish_fails_on_write_conflict(spark, table):
    staged = table.stage(spark.range(5))
    assert (
        staged.rows_written,
        table.read().count(),
        table.read(version=staged).count(),
    ) == (5, 3, 5)
    table.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        table.publish(staged)


def test_replace_parts_preserves_files_in_other_partitions(spark, table):
    table.replace(add_partition_column(spark.range(9)))
    unchanged_files = set(table.read(["rest: 2"]).inputFiles())
    table.replace_parts(
        ["rest: 0", "rest: 1"], add_partition_column(spark.range(30, 31))
    )
    assert_rows_equal(table.read(), [(2,), (5,), (8,), (30,)])
    assert unchanged_files and unchanged_files < set(table.read().inputFiles())


def test_replace_parts_rejects_rows_outside_target_partitions(spark, table):
    table.replace(add_partition_column(spark.range(9)))
    with pytest.raises(ValueError, match="rest: 1"):
        table.replace_parts(["rest: 0"], add_partition_column(spark.range(2)))
    assert table.read().count() == 9


def test_append_is_idempotent_per_batch(spark, table):
    for batch_id in ("first", "second", "first"):
        table.append(spark.range(7, 8), batch_id)
    assert_rows_equal(table.read(), [(0,), (1,), (2,), (7,), (7,)])


def test_unused_folders_are_listed_but_not_deleted(spark, table):
    old_folder = table.version().folders["whole"]
    table.replace(add_partition_column(spark.range(2)))
    assert [Path(folder).name for folder in table.unused_folders()] == [old_folder]


def test_read_raises_until_table_is_created(warehouse):
    table = warehouse.table("silver", "new", COLUMNS)
    with pytest.raises(TableNotFoundError):
        table.read()
    table.create()
    assert (table.read().dtypes, table.read().count()) == ([("id", "bigint")], 0)


def test_sql_reads_empty_and_partitioned_tables_registered_in_catalog(spark, tmp_path):
    warehouse = Warehouse(
        spark, str(tmp_path / "it's a folder"), catalog_prefix="exposed_"
    )
    table = warehouse.table("silver", "numbers", COLUMNS)
    table.create()
    warehouse.expose("silver", "numbers")
    assert_rows_equal(spark.sql("SELECT * FROM exposed_silver.numbers"), [])
    table.replace(add_partition_column(spark.range(5)))
    warehouse.expose("silver", "numbers")
    assert_rows_equal(spark.sql("SELECT * FROM exposed_silver.numbers"), spark.range(5))


def test_metadata_log_finds_latest_version_with_few_existence_checks(
    spark, tmp_path, monkeypatch
):
    for version in range(1, 3001):
        (tmp_path / f"{version:010d}.json").write_text(f'{{"number": {version}}}')
    checked_paths = []
    original_exists = HadoopFileSystem.exists
    monkeypatch.setattr(
        HadoopFileSystem,
        "exists",
        lambda fs, path: checked_paths.append(path) or original_exists(fs, path),
    )
    monkeypatch.delattr(HadoopFileSystem, "matching")
    assert (
        MetadataLog(spark, str(tmp_path)).read() == {"number": 3000}
        and len(checked_paths) < 25
    )


def test_concurrent_log_updates_conflict_only_on_same_key(spark, tmp_path, monkeypatch):
    def create_log_with_concurrent_update(changes):
        def create_text(*args):
            monkeypatch.undo()
            MetadataLog(spark, str(tmp_path)).update(changes)
            HadoopFileSystem.create_text(*args)

        monkeypatch.setattr(HadoopFileSystem, "create_text", create_text)
        return MetadataLog(spark, str(tmp_path))

    create_log_with_concurrent_update({"theirs": 1}).update({"mine": 1})
    with pytest.raises(FileExistsError, match="mine"):
        create_log_with_concurrent_update({"mine": 2}).update({"mine": 3})
    assert MetadataLog(spark, str(tmp_path)).read() == {"theirs": 1, "mine": 2}


def test_upsert_table_matches_dict_semantics_and_compacts_sorted_runs(
    spark, warehouse, as_if_large
):
    def to_df(values_by_key):
        return spark.createDataFrame(to_rows(values_by_key), "key bigint, value bigint")

    def to_rows(values_by_key):
        return [
            (key, value) for key, values in values_by_key.items() for value in values
        ]

    rng, expected = random.Random(2), {key: [0] for key in range(200)} | {
        None: [0],
        7: [0] * 100,
    }
    table = UpsertTable(
        warehouse, "silver", "values", {"key": "bigint", "value": "bigint"}, "key"
    )
    table.load(to_df(expected))
    for step in range(1, 7):
        changes = {
            key: [step] * rng.randrange(3)
            for key in rng.sample(range(8, 60), 24 // step**2 + 1)
        }
        table.put(to_df(changes), to_df(dict.fromkeys(changes, [0])).select("key"))
        expected |= changes
        run_sizes = [
            table.table.label(run) for run in sorted(table.table.version().folders)
        ]
        assert all(older >= 4 * newer for older, newer in pairwise(run_sizes))
    assert_rows_equal(table.read(), to_rows(expected))
    assert_rows_equal(spark.sql(table.as_sql(["key", "value"])), to_rows(expected))
    assert_rows_equal(
        table.rows_of(spark.range(7, 40)),
        to_rows({key: expected[key] for key in range(7, 40)}),
    )
    table.compact()
    assert_rows_equal(table.table.read().select("key", "value"), to_rows(expected))


def test_scratch_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    checkpoints_before = set(Path(checkpoint_dir).glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(3))
    assert (
        set(Path(checkpoint_dir).glob("*/rdd-*")) - checkpoints_before
        and checkpointed_df.count() == 3
    )
    assert Path(scratch_folder(spark, "test")).parent == Path(checkpoint_dir)


def test_scratch_folder_raises_on_cluster_without_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=sc, conf={}), "test")
