"""Machine learning jobs. `data_dir` is a directory of source extracts or a refreshed warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from smelthouse.learning.forecast import forecast_demand
from smelthouse.learning.product_lines import predict_product_lines
from smelthouse.learning.recommendations import recommend_products
from smelthouse.learning.repeat_purchase import predict_repeat_purchases
from smelthouse.learning.segments import with_segments
from smelthouse.plans.model import LAST_DAY, SNAPSHOT_DAY, Model
from smelthouse.reports.customers import rfm_measures

# Models are trained on orders before this date, which leaves a six-month holdout period for evaluation.
CUTOFF = date(2025, 7, 1)

_SOURCE_COLUMN_NAMES = {"customer_id": "sls_cust_id", "product_number": "sls_prd_key"}


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DAY
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    model = Model.open(spark, data_dir)
    return with_segments(rfm_measures(model.lines, model.customer_ids, as_of))


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return each customer's probability of ordering in the six months from `cutoff`, with the actual outcome."""
    return predict_repeat_purchases(
        Model.open(spark, data_dir).lines, cutoff
    ).withColumnsRenamed(_SOURCE_COLUMN_NAMES)


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    year: int = LAST_DAY.year,
    history_years: int = 4,
) -> DataFrame:
    """Forecast monthly units per category for `year` from the preceding years, alongside actual sales."""
    period = date(year - history_years, 1, 1), date(year, 12, 31)
    return forecast_demand(
        Model.open(spark, data_dir).star(["category"], period=period),
        year,
        history_years,
    )


def product_line_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the product line for unlabelled products and for a 20% holdout of the labelled ones."""
    return predict_product_lines(Model.open(spark, data_dir).dim_products)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend ten products per customer, excluding those they purchased before `cutoff`."""
    return recommend_products(
        Model.open(spark, data_dir).lines, cutoff
    ).withColumnsRenamed(_SOURCE_COLUMN_NAMES)
