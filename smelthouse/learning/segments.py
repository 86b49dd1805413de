"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, greatest, lit, log1p, stddev_pop

from smelthouse.storage.scratch import checkpoint

RFM_COLUMNS = ("recency_days", "frequency", "monetary")


def with_segments(
    customers: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Add a `segment` column with values from 0 to `num_segments` - 1.

    The RFM measures are long-tailed and in different units, so they are log-transformed, with negative
    spending clipped to zero, and then standardised.
    """
    customers = checkpoint(customers)
    log_features = [log1p(greatest(name, lit(0))) for name in RFM_COLUMNS]
    means, stddevs = customers.agg(
        array(*map(avg, log_features)), array(*map(stddev_pop, log_features))
    ).first()
    if not any(stddevs):
        return customers.withColumn("segment", lit(0))

    scaled_features = {
        f"scaled_{name}": (value - mean) / (stddev or 1.0)
        for name, value, mean, stddev in zip(RFM_COLUMNS, log_features, means, stddevs)
    }
    assembled = VectorAssembler(
        inputCols=list(scaled_features), outputCol="features"
    ).transform(customers.withColumns(scaled_features))
    model = KMeans(
        k=num_segments, predictionCol="segment", maxIter=100, tol=0.01, seed=seed
    ).fit(assembled)
    return model.transform(assembled).select(*customers.columns, "segment")
