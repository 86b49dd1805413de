"""Read Parquet extracts from a directory containing `<name>.parquet` for each source and feed."""

from pyspark.sql import DataFrame, SparkSession

from smelthouse.sources.schemas import EXTRACTS, to_ddl


def read_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an extract with its declared schema to avoid a schema inference job."""
    return spark.read.schema(to_ddl(EXTRACTS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )
