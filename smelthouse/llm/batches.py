"""Run NumPy code on the executors over size-limited Arrow batches."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smelthouse.storage.files import HadoopFileSystem
from smelthouse.storage.scratch import scratch_folder

BatchColumns = Sequence[pa.Array | np.ndarray | list]

# NumPy needs tens of bytes per byte of text, so this keeps a task's working set close to the CPU cache size.
SLICE_BYTES = 2**20

# Each task has several off-heap batches in flight, so limit their size unless the session already sets a limit.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**22

_PACKAGE_DIR = Path(__file__).parents[1]
_contexts_with_package: WeakSet = WeakSet()


def with_text_columns(
    docs: DataFrame,
    func: Callable[..., BatchColumns],
    schema: str,
    texts: Sequence[str] = ("text",),
) -> DataFrame:
    """Add the columns in `schema` by applying `func` to slices of the `texts` columns, without a shuffle.

    Only the text columns are sent to Python, and `func` receives nulls as empty strings. Output columns replace
    existing columns of the same name.
    """
    _prepare_session(docs.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            text_arrays = batch.flatten()
            for row_slice in slice_by_bytes(*text_arrays):
                columns = func(
                    *(column[row_slice].fill_null("") for column in text_arrays)
                )
                yield _to_record_batch(columns, arrow_schema).to_struct_array()

    # Spark would re-evaluate a deterministic UDF for every filter on its result.
    udf = arrow_udf(process_batches, spark_schema).asNondeterministic()
    result_col = temp_column_name()
    output_cols = {name: col(result_col)[name] for name in spark_schema.names}
    inputs = struct(*(col(name).cast("string") for name in texts))
    return (
        docs.withColumn(result_col, udf(inputs))
        .withColumns(output_cols)
        .drop(result_col)
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[BatchColumns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's batches. It may yield any number of batches, as columns in `schema` order."""
    _prepare_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        spark_schema,
    )


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[BatchColumns]], schema: str
) -> DataFrame:
    """Like `map_partitions`, but apply `func` to one batch at a time."""
    return map_partitions(
        df,
        lambda batches: (columns for batch in batches for columns in func(batch)),
        schema,
    )


def slice_by_bytes(*texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Group rows into slices of about `limit` bytes across the given columns. A row is never split."""
    sizes = sum(
        pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
        for column in texts
    )
    return slice_by_sizes(sizes, limit)


def slice_by_sizes(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Group rows into slices whose `sizes` sum to about `limit`."""
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // limit, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def _to_record_batch(columns: BatchColumns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _prepare_session(spark: SparkSession) -> None:
    _distribute_package(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))


def _distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors, once per application, so that it need not be installed there.

    A package imported from an archive was submitted with `--py-files`, so the executors already have it.
    """
    sc = spark.sparkContext
    if sc in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
    path = f"{scratch_folder(spark, _PACKAGE_DIR.name)}.zip"
    fs = HadoopFileSystem(spark, path)
    fs.create(path, buffer.getvalue())
    sc.addPyFile(fs.absolute(path))
    _contexts_with_package.add(sc)
