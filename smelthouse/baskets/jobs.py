"""Market basket analysis jobs. `data_dir` is a directory of extracts or a refreshed warehouse."""

from pyspark.sql import DataFrame, SparkSession

from smelthouse.baskets.itemsets import find_frequent_itemsets, find_frequent_pairs
from smelthouse.plans.model import Model


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that are frequently ordered together, with their lift."""
    return find_frequent_pairs(Model.open(spark, data_dir).lines)


def frequent_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products as bundle candidates."""
    return find_frequent_itemsets(Model.open(spark, data_dir).lines)
