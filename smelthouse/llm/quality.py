"""A document quality filter trained on pairwise preferences.

The Bradley-Terry model assigns each document a strength. The probability that one document is preferred to another
is the sigmoid of their strength difference. Strength is linear in the text features, so training reduces to logistic
regression on feature differences. This determines strengths only up to an additive constant, so the filter
threshold is a quantile of the strengths over the whole corpus.
"""

from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from smelthouse.llm.arrays import Lists, find_sorted_indices, mix64, sigmoid
from smelthouse.llm.batches import BatchColumns, with_text_columns
from smelthouse.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from smelthouse.llm.training import bounded_sample, minimise

PASS_SCORE = 0.7

# Each statistic is modelled with a linear spline whose knots are at these quantiles of the training data.
_KNOT_QUANTILES = (0, 0.01, 0.03, 0.1, 0.3, 0.5, 0.7, 0.9, 0.97, 0.99, 1)
_L2_PENALTY = 1e-4

# Strengths are bounded and rounded to this many decimals, so their histogram stays small for any corpus.
_DECIMALS = 3


@dataclass(frozen=True)
class Ranker:
    """A Bradley-Terry ranking model. `boundary` is the strength that best separates training winners from losers."""

    knots: np.ndarray
    weights: np.ndarray
    boundary: float

    def strengths(self, texts: pa.Array) -> np.ndarray:
        """Return the strength of each text. Texts without words get the lower bound implied by the weights."""
        statistics = compute_text_statistics(texts)
        has_words = statistics[:, STATISTIC_NAMES.index("length")] > 0
        raw_strengths = (
            _build_spline_features(statistics, self.knots) * self.weights
        ).sum(axis=1)
        return np.where(
            has_words, raw_strengths, np.minimum(self.weights, 0).sum()
        ).round(_DECIMALS)

    def rank(self, docs: DataFrame) -> DataFrame:
        """Add a `strength` column to `docs`."""
        return with_text_columns(
            docs, lambda texts: [self.strengths(texts)], "strength double"
        )


@dataclass(frozen=True)
class QualityFilter:
    """Rejects documents with strength below `cut`. `rejected_share` is the rejection rate on the calibration corpus."""

    ranker: Ranker
    cut: float
    rejected_share: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `strength`, `score` and `predicted` columns, computed from the text alone without a shuffle.

        `score` ranges from 0 to 1, increases with strength and equals `PASS_SCORE` at `cut`. `predicted` is 1 at or
        above that threshold and 0 otherwise. Null is treated as an empty text, which ranks last. Identical texts get
        identical results. Other columns are preserved unless their names collide with the output columns.
        """

        def score_batch(texts: pa.Array) -> BatchColumns:
            strengths = self.ranker.strengths(texts)
            scores = sigmoid(strengths - self.cut + log(PASS_SCORE / (1 - PASS_SCORE)))
            return strengths, scores, (scores >= PASS_SCORE).astype(np.int32)

        return with_text_columns(
            docs, score_batch, "strength double, score double, predicted int"
        )


def preferences_from_labels(
    labels: DataFrame, pairs_per_doc: int = 4, max_examples: int = 20_000
) -> DataFrame:
    """Build (`winner`, `loser`) pairs from `doc_id` and binary `quality` labels, for corpora without preference data.

    Each document is paired with `pairs_per_doc` documents of the opposite label. At most `max_examples` documents
    are sampled per label. Rows whose label is null or anything other than 0 or 1 are ignored.
    """

    def sample_doc_ids(quality: int) -> np.ndarray:
        ids_df = (
            labels.where(col("quality") == quality)
            .select(col("doc_id").cast("long"))
            .dropna()
        )
        return np.unique(
            bounded_sample(ids_df, max_examples, "doc_id")
            .toArrow()["doc_id"]
            .to_numpy()
        )

    def sample_pairs(
        ids: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        ids = np.repeat(ids, pairs_per_doc if len(candidates) else 0)
        return (
            ids,
            candidates[mix64(np.arange(len(ids))) % np.uint64(max(len(candidates), 1))],
        )

    positives = sample_doc_ids(1)
    negatives = sample_doc_ids(0)
    winners, losers = map(
        np.concatenate,
        zip(
            sample_pairs(positives, negatives), sample_pairs(negatives, positives)[::-1]
        ),
    )
    return labels.sparkSession.createDataFrame(
        pa.table({"winner": winners, "loser": losers})
    )


def fit_ranker(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = 200_000
) -> Ranker:
    """Fit a ranker on `preferences`, where each row ranks the `winner` document above the `loser`.

    At most `max_pairs` pairs are sampled, and only their documents' statistics are collected to the driver. Duplicate
    pairs count once per occurrence. Pairs with a null or unknown id are ignored. If none remain, all strengths are 0.
    """
    sample = preferences.select(
        col("winner").cast("long"), col("loser").cast("long")
    ).dropna()
    sample = bounded_sample(sample, max_pairs, "winner", "loser").toArrow()
    pair_doc_ids = np.stack([column.to_numpy() for column in sample.columns])
    ids, statistics = _collect_statistics(docs, np.unique(pair_doc_ids))
    pair_indices = find_sorted_indices(ids, pair_doc_ids)
    winners, losers = pair_indices[:, (pair_indices >= 0).all(axis=0)]
    if not len(winners):
        knots = np.zeros((len(_KNOT_QUANTILES), len(STATISTIC_NAMES)))
        return Ranker(knots, np.zeros(knots[1:].size), 0.0)

    knots = np.quantile(statistics, _KNOT_QUANTILES, axis=0)
    features = _build_spline_features(statistics, knots)

    def pairwise_loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        strengths = features @ weights
        margins = strengths[winners] - strengths[losers]
        residuals = sigmoid(-margins) / len(margins)
        strength_grad = np.bincount(losers, residuals, len(ids)) - np.bincount(
            winners, residuals, len(ids)
        )
        return (
            np.logaddexp(0, -margins).mean() + _L2_PENALTY * weights @ weights / 2,
            strength_grad @ features + _L2_PENALTY * weights,
        )

    weights = minimise(pairwise_loss, np.zeros(features.shape[1]))
    strengths = features @ weights
    return Ranker(
        knots,
        weights,
        _find_decision_boundary(
            strengths[np.unique(winners)], strengths[np.unique(losers)]
        ),
    )


def fit_quantile_filter(
    docs: DataFrame, ranker: Ranker, reject_share: float | None = None
) -> QualityFilter:
    """Fit a filter that rejects the lowest-ranked `reject_share` of `docs`, using an exact quantile.

    Documents with equal strength are kept or rejected together, so ties can lower the rejection rate. `reject_share`
    defaults to the fraction of the corpus below the ranker's decision boundary.
    """
    histogram = (
        ranker.rank(docs.select("text"))
        .groupBy("strength")
        .count()
        .toArrow()
        .sort_by("strength")
    )
    if not len(histogram):
        return QualityFilter(ranker, ranker.boundary, 0.0)
    strengths, counts = (column.to_numpy() for column in histogram.columns)
    cumulative_share = np.concatenate([[0], np.cumsum(counts)]) / counts.sum()
    if reject_share is None:
        reject_share = cumulative_share[np.searchsorted(strengths, ranker.boundary)]
    elif not 0 <= reject_share <= 1:
        raise ValueError("reject_share must lie between 0 and 1")
    cutoff_idx = np.searchsorted(cumulative_share, reject_share, side="right") - 1
    edges = np.concatenate([strengths[:1] - 1, strengths, strengths[-1:] + 1])
    return QualityFilter(
        ranker,
        float(edges[cutoff_idx : cutoff_idx + 2].mean()),
        float(cumulative_share[cutoff_idx]),
    )


def _collect_statistics(
    docs: DataFrame, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the `ids` present in `docs` and their text statistics, deduplicated and sorted by id."""

    def compute_batch_statistics(texts: pa.Array) -> BatchColumns:
        return [
            Lists(
                compute_text_statistics(texts).ravel(),
                np.arange(len(texts) + 1) * len(STATISTIC_NAMES),
            ).to_lists()
        ]

    ids_df = docs.sparkSession.createDataFrame(pa.table({"doc_id": ids}))
    matched_df = docs.select("doc_id", "text").join(broadcast(ids_df), "doc_id", "semi")
    stats_df = with_text_columns(
        matched_df, compute_batch_statistics, "statistics array<double>"
    )
    table = (
        stats_df.groupBy("doc_id")
        .agg(F.max("statistics").alias("statistics"))
        .toArrow()
        .sort_by("doc_id")
    )
    statistics = Lists.from_arrow(table["statistics"].combine_chunks()).values
    return table["doc_id"].to_numpy(), statistics.reshape(-1, len(STATISTIC_NAMES))


def _build_spline_features(statistics: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Expand each statistic into piecewise linear features, one per knot interval.

    Narrow intervals are downweighted, so the L2 penalty favours smooth curves over jumps between nearby values.
    """
    widths = np.diff(knots, axis=0)
    scale = np.sqrt(widths * widths.sum(axis=0))
    basis = np.clip(statistics[:, None, :] - knots[:-1], 0, widths) / np.where(
        scale > 0, scale, 1
    )
    return basis.reshape(len(statistics), widths.size)


def _find_decision_boundary(winners: np.ndarray, losers: np.ndarray) -> float:
    """Return the midpoint threshold that misclassifies the fewest winners and losers, breaking ties by widest margin."""
    strengths = np.unique(np.concatenate([winners, losers]))
    edges = np.concatenate([strengths[:1] - 1, strengths, strengths[-1:] + 1])
    midpoints = (edges[:-1] + edges[1:]) / 2
    costs = np.searchsorted(np.sort(winners), midpoints) - np.searchsorted(
        np.sort(losers), midpoints
    )
    return float(midpoints[np.lexsort((-np.diff(edges), costs))[0]])
