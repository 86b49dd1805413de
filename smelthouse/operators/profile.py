"""Column profiling with exact statistics, using a single scan of each table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnotnull,
    length,
    lit,
    struct,
    trim,
    when,
)

from smelthouse.functions.amounts import total
from smelthouse.operators.frames import create_small_dataframe, union_all


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of statistics per table and column, including for empty tables.

    All statistics are derived from value counts. These are partially aggregated before the
    shuffle, so a very common value costs no more than a rare one.
    """
    columns = [
        {"table_name": table, "column_name": name, "is_text": type_name == "string"}
        for table, df in tables.items()
        for name, type_name in df.dtypes
    ]
    unpivoted, column_offset = [], 0
    for df in tables.values():
        dtypes = enumerate(df.dtypes, column_offset)
        unpivoted.append(
            df.select(
                inline(
                    array(*(_encode_value(index, *dtype) for index, dtype in dtypes))
                )
            )
        )
        column_offset += len(df.columns)
    statistics = _aggregate_statistics(
        union_all(unpivoted).groupBy("column_no", "text", "integer").count()
    )

    column_metadata = create_small_dataframe(
        statistics.sparkSession,
        [{"column_no": index, **column} for index, column in enumerate(columns)],
        {
            "column_no": "int",
            "table_name": "string",
            "column_name": "string",
            "is_text": "boolean",
        },
    )
    string_metrics = ["blank_count", "padded_count", "max_length"]
    return (
        column_metadata.join(statistics, "column_no", "left")
        .fillna(0)
        .withColumns({name: when(col("is_text"), col(name)) for name in string_metrics})
        .drop("column_no", "is_text")
    )


def _encode_value(column_index: int, name: str, type_name: str) -> Column:
    """Encode a value as a struct common to all columns. Integers, the majority of values, skip the cast to string."""
    text, integer = (
        (lit(None), col(name))
        if type_name in ("int", "bigint")
        else (col(name), lit(None))
    )
    return struct(
        lit(column_index).alias("column_no"),
        text.cast("string").alias("text"),
        integer.cast("bigint").alias("integer"),
    )


def _aggregate_statistics(value_counts: DataFrame) -> DataFrame:
    def count_where(condition: Column) -> Column:
        return when(condition, col("count"))

    is_not_null = isnotnull("text") | isnotnull("integer")
    trimmed = trim("text")
    return value_counts.groupBy("column_no").agg(
        F.sum("count").alias("row_count"),
        total(count_where(~is_not_null)).alias("null_count"),
        count_if(is_not_null).alias("distinct_count"),
        F.max(count_where(is_not_null)).alias("top_count"),
        total(count_where(trimmed == "")).alias("blank_count"),
        total(count_where((trimmed != "") & (trimmed != col("text")))).alias(
            "padded_count"
        ),
        F.max(length("text")).alias("max_length"),
    )
