"""Tests that building the customer dimension does not recompute its customer input."""

from pyspark.sql.functions import udf

from smelthouse.plans.gold import build_dim_customers
from smelthouse.plans.model import Model
from smelthouse.sources.schemas import CUSTOMERS, LOCATIONS, PERSONS


def test_customers_are_cleaned_once_regardless_of_erp_table_size(
    spark, small_dir, as_if_large
):
    evaluation_count = spark.sparkContext.accumulator(0)
    model = Model.of_extracts(spark, small_dir)
    counting_udf = udf(lambda key: evaluation_count.add(1) or key, "string")
    customers_df = model.silver(CUSTOMERS).withColumn(
        "cst_key", counting_udf("cst_key")
    )
    dim_customers_df = build_dim_customers(
        customers_df, model.silver(PERSONS), model.silver(LOCATIONS)
    )
    assert dim_customers_df.count() == evaluation_count.value
