"""Helpers for creating and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smelthouse.sources.schemas import Columns, to_ddl


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Like `union_all`, but prepend a column `label_col` with the name of each row's source DataFrame."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def with_column_no_pushdown(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Like `withColumn`, but block predicate pushdown for an expensive expression that will be filtered on.

    Spark pushes a filter below a projection by inlining the expressions of the columns it references.
    It cannot push one below the generator used here, so each expression is evaluated once per row.
    """
    return df.withColumn(output_col, explode(array(expr)))


def create_small_dataframe(
    spark: SparkSession, records: Sequence[Mapping[str, object]], columns: Columns
) -> DataFrame:
    """Create a DataFrame from a few driver-side records, such as a run report. Uses Arrow to avoid Python tasks."""
    schema = StructType.fromDDL(to_ddl(columns))
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )
