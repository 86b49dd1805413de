"""Predict the probability that a customer orders again within the next six months."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    lit,
    log1p,
    when,
)

from smelthouse.storage.scratch import checkpoint


def predict_repeat_purchases(
    lines: DataFrame, cutoff: date, horizon_months: int = 6
) -> DataFrame:
    """Return the predicted `probability` and actual `bought_again` label of each customer who ordered before `cutoff`.

    To avoid leakage, training uses no order lines on or after `cutoff`. The model is fitted on a snapshot from
    one year earlier, where the labels are known and the seasonality is the same.
    """
    if not 0 < horizon_months <= 12:
        raise ValueError(
            "the horizon must be 1 to 12 months, or training would look past the cutoff"
        )
    order_dates = checkpoint(
        lines.select("customer_id", "order_date").dropna().distinct()
    )
    training = checkpoint(
        _build_feature_snapshot(
            order_dates, add_months(lit(cutoff), -12), horizon_months
        )
    )
    customers = _build_feature_snapshot(order_dates, lit(cutoff), horizon_months)

    num_examples, num_positives = training.agg(
        count("*"), count_if("bought_again")
    ).first()
    if 0 < num_positives < num_examples:
        probability = _fit_logistic_regression(training)
    else:
        probability = lit((num_positives + 1) / (num_examples + 2))
    return customers.select(
        "customer_id", probability.alias("probability"), "bought_again"
    )


def _fit_logistic_regression(training: DataFrame) -> Column:
    """Fit a logistic regression on `features` and return the predicted probability as a column expression."""
    examples = training.select(
        array_to_vector("features"), col("bought_again").cast("int")
    )
    model = LogisticRegression(regParam=0.001, maxIter=50, tol=1e-4).fit(
        examples.toDF("features", "label")
    )
    terms = (
        col("features")[index] * float(weight)
        for index, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def _build_feature_snapshot(
    order_dates: DataFrame, cutoff: Column, horizon_months: int
) -> DataFrame:
    """Build each customer's `features` from order dates before `cutoff`, and their label from the horizon after it."""
    order_date = col("order_date")
    age_days = when(order_date < cutoff, datediff(cutoff, order_date))
    history = order_dates.groupBy("customer_id").agg(
        F.min(age_days).alias("recency"),
        F.max(age_days).alias("tenure"),
        count(age_days).alias("orders"),
        count_if(age_days <= 182).alias("last_half_year"),
        count_if(age_days <= 365).alias("last_year"),
        bool_or(
            (order_date >= cutoff) & (order_date < add_months(cutoff, horizon_months))
        ).alias("bought_again"),
    )
    inactivity_ratio = col("recency") / col("tenure")
    missed_orders = inactivity_ratio * (col("orders") - 1)
    log_features = map(
        log1p,
        ("recency", "tenure", "orders", "last_half_year", "last_year", missed_orders),
    )
    features = array(*log_features, inactivity_ratio, col("recency") / 365)
    return history.where("orders > 0").select(
        "customer_id", features.alias("features"), "bought_again"
    )
