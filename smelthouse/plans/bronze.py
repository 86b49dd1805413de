"""The bronze layer stores each source as received, typed but not cleaned.

Sources are loaded by `read_delimited` with their declared schemas. The load is permissive and keeps malformed
lines; this module reports them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, col, get, size, struct, when

from smelthouse.functions.constants import typed_literal
from smelthouse.functions.fields import PARSED_TYPES, parse_field
from smelthouse.operators.frames import union_labelled, with_column_no_pushdown
from smelthouse.sources.delimited import (
    FIELDS,
    STANDARD,
    Dialect,
    SourceFiles,
    is_filled,
    path_of,
    read_lines,
    split_fields,
)
from smelthouse.sources.schemas import SOURCES, Columns

WARNING_COLUMNS: Columns = {
    "source_name": "string",
    "file_name": "string",
    "line_no": "bigint",
    "field_count": "int",
    "expected_fields": "int",
    "bad_columns": "string",
    "line_text": "string",
}


def export_warnings(lines: DataFrame, dialect: Dialect = STANDARD) -> DataFrame:
    """Return export lines with the wrong field count or a field that cannot be parsed as its declared type."""
    return _build_warnings(
        lines.where(col("line_no") > 1) if dialect.header else lines, dialect
    )


def file_warnings(
    spark: SparkSession, files: SourceFiles, dialect: Dialect = STANDARD
) -> DataFrame:
    """Return malformed source file lines. Line numbers are omitted because large files are split across tasks."""
    lines_by_source = {
        name: read_lines(spark.read, path_of(files, name), dialect) for name in SOURCES
    }
    return _build_warnings(union_labelled("source_name", lines_by_source), dialect)


def _build_warnings(lines: DataFrame, dialect: Dialect) -> DataFrame:
    fields_df = split_fields(lines.where(col("source_name").isin(*SOURCES)), dialect)
    schema = _source_schemas_literal()[col("source_name")]

    def has_parse_error(column: Column, index: Column) -> Column:
        text = get(FIELDS, index)
        parse_failures = (
            when(column["type"] == name, parse_field(text, name).isNull())
            for name in PARSED_TYPES
        )
        return is_filled(text, dialect) & coalesce(*parse_failures)

    validation_result = struct(
        size(FIELDS).alias("field_count"),
        size(schema).alias("expected_fields"),
        array_join(F.filter(schema, has_parse_error)["name"], ",").alias("bad_columns"),
    )
    validated_df = with_column_no_pushdown(
        fields_df, "verdict", validation_result
    ).select("*", "verdict.*")
    malformed_df = validated_df.where(
        "field_count != expected_fields OR bad_columns != ''"
    )
    return malformed_df.select(
        *(name for name in WARNING_COLUMNS if name in malformed_df.columns)
    )


def _source_schemas_literal() -> Column:
    """Return the source schemas as one map literal, so a single scan and expression can validate all six sources."""
    schemas = {
        source: [
            {"name": name, "type": type_name} for name, type_name in columns.items()
        ]
        for source, columns in SOURCES.items()
    }
    return typed_literal(
        schemas, "map<string, array<struct<name: string, type: string>>>"
    )
