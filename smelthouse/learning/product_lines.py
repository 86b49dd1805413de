"""Impute missing product lines with multinomial logistic regression.

The model is a table with one row of weights per term. Training and scoring use joins, so every token and category
is used as a feature, with no minimum frequency or limit on vocabulary size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat_ws,
    exp,
    explode,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    size,
    struct,
)

from smelthouse.functions.codes import UNKNOWN
from smelthouse.operators.frames import union_all
from smelthouse.operators.joins import Dimension, lookup
from smelthouse.plans.silver import PRODUCT_LINES

_PRODUCT_LINE_LABELS = list(PRODUCT_LINES.values())
_NUM_ITERATIONS = 8

# Added to each term's Hessian diagonal to damp the updates of rare terms and prevent overfitting.
_REGULARIZATION = 30


def predict_product_lines(dim_products: DataFrame, holdout_every: int = 5) -> DataFrame:
    """Return a `predicted_line` for each unlabelled product, using names and categories as features.

    Every `holdout_every`-th key is held out of training and also predicted, so that accuracy can be evaluated.
    """
    name_tokens = regexp_extract_all(
        lower(coalesce("product_name", lit(""))), lit(r"(?U)\w+"), 0
    )
    # The term shared by all products acts as the intercept and learns the class priors.
    extra_terms = array(
        concat_ws(" ", lit("in category"), "category_id"), lit("any product")
    )
    products = dim_products.select(
        "product_key",
        "product_line",
        array_union(name_tokens, extra_terms).alias("terms"),
    )
    needs_prediction = (col("product_line") == UNKNOWN) | (
        col("product_key") % holdout_every == 0
    )

    training = products.where(
        ~needs_prediction & col("product_line").isin(_PRODUCT_LINE_LABELS)
    )
    weights = Dimension.of(
        _compute_newton_steps(
            training.withColumns(dict.fromkeys(_PRODUCT_LINE_LABELS, lit(0)))
        )
    )
    for _ in range(_NUM_ITERATIONS - 1):
        weights_and_steps = union_all(
            [weights.rows, _compute_newton_steps(_score_products(training, weights))]
        )
        weights = Dimension.of(
            weights_and_steps.groupBy("term").agg(
                *(_exact_sum(col(label)).alias(label) for label in _PRODUCT_LINE_LABELS)
            )
        )

    top_class = greatest(
        *(
            struct(col(label).alias("score"), lit(label).alias("line"))
            for label in _PRODUCT_LINE_LABELS
        )
    )
    scored = _score_products(products.where(needs_prediction), weights)
    return scored.select(
        "product_key", "product_line", top_class["line"].alias("predicted_line")
    )


def _score_products(products: DataFrame, weights: Dimension) -> DataFrame:
    """Add one logit column per product line, computed as the sum of each product's term weights."""
    term_weights = lookup(
        products.withColumn("term", explode("terms")), weights, ["term"]
    )
    return term_weights.groupBy(*products.columns).agg(
        *(_exact_sum(col(label)).alias(label) for label in _PRODUCT_LINE_LABELS)
    )


def _compute_newton_steps(scored: DataFrame) -> DataFrame:
    """Compute a Newton step per term, scaled down by term count because a product's terms are all updated at once."""
    exp_logits = {
        label: exp(col(label) - greatest(*_PRODUCT_LINE_LABELS))
        for label in _PRODUCT_LINE_LABELS
    }
    probabilities = scored.withColumns(
        {
            label: exp_logits[label] / sum(exp_logits.values())
            for label in _PRODUCT_LINE_LABELS
        }
    )

    def compute_step(label: str) -> Column:
        residual = (col("product_line") == label).cast("int") - col(label)
        hessian = col(label) * (1 - col(label)) * size("terms")
        return (_exact_sum(residual) / (_exact_sum(hessian) + _REGULARIZATION)).alias(
            label
        )

    return (
        probabilities.withColumn("term", explode("terms"))
        .groupBy("term")
        .agg(*map(compute_step, _PRODUCT_LINE_LABELS))
    )


def _exact_sum(value: Column) -> Column:
    """Sum as decimals, which is order-independent, so products with the same terms always get the same prediction."""
    return F.sum(value.cast("decimal(18,9)")).cast("double")
