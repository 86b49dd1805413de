"""Customer matching jobs. `data_dir` is a directory of extracts or a refreshed warehouse."""

from pyspark.sql import DataFrame, SparkSession

from smelthouse.matching.duplicates import (
    cluster_by_customer_number,
    find_near_duplicates,
)
from smelthouse.matching.golden import PersonMatcher
from smelthouse.plans.model import Model
from smelthouse.sources.schemas import CUSTOMERS, LOCATIONS, PERSONS


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer ids that are linked, directly or transitively, by shared customer numbers."""
    return cluster_by_customer_number(Model.open(spark, data_dir).bronze(CUSTOMERS))


def duplicate_customer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate customers: same birth date and country, and an identical or near-identical name."""
    return find_near_duplicates(Model.open(spark, data_dir).customers)


def customer_golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one golden record per person by merging their matched CRM and ERP records."""
    return _build_matcher(Model.open(spark, data_dir)).master_records()


def customer_master_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each customer id to its master id, so that sales can be attributed to people instead of accounts."""
    return _build_matcher(Model.open(spark, data_dir)).links


def _build_matcher(model: Model) -> PersonMatcher:
    return PersonMatcher(
        *map(model.bronze, (CUSTOMERS, PERSONS, LOCATIONS)), today=model.run_time.date()
    )
