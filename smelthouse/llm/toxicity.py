"""Toxicity severity scoring with cumulative-link ordinal regression (proportional odds; McCullagh, 1980).

Each text has one latent score, which is linear in sparse word features. The probability that its grade exceeds k is
the sigmoid of that score minus threshold k. All grades share the same weights and the thresholds are ordered, so
the probabilities are always monotonic in k.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count_if, lit, log, sqrt

from smelthouse.llm.arrays import Lists, sigmoid
from smelthouse.llm.batches import (
    BatchColumns,
    map_batches,
    slice_by_bytes,
    with_text_columns,
)
from smelthouse.llm.training import bounded_sample, minimise
from smelthouse.llm.words import LETTER_OR_DIGIT, HashIndex, Texts
from smelthouse.storage.scratch import scratch_table

# Word prefixes of these lengths approximate stems, which lets inflected forms share a weight.
_STEM_BYTES = (4, 5, 6)
_TERMS_PER_WORD = 1 + len(_STEM_BYTES)

# Shorter texts are treated as if padded to this length with non-toxic words, so one word never has a high density.
_TYPICAL_WORD_COUNT = 100

# Evidence is roughly a z-score, which reaches 5 by chance among a million terms. A single text is never sufficient.
_BEYOND_CHANCE, _FEWEST_TEXTS = 5, 2

# In a large sample even language- or topic-specific words are significant, so a term must also be this many times
# more frequent in toxic texts.
_MIN_FREQUENCY_RATIO = 4

_REGULARIZATION = 0.01
_TERM_COUNT_BATCH_BYTES = 2**22


@dataclass(frozen=True)
class SeverityModel:
    """A fitted ordinal model: hashed `terms`, their `weights`, and ascending `thresholds` between adjacent grades."""

    terms: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, texts: pa.Array) -> np.ndarray:
        """Return P(grade > k) for each text and each threshold k."""
        latent = _Features.of(texts, self._index).times(self.weights)
        return sigmoid(latent[:, None] - self.thresholds)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add document-level toxicity predictions to `docs`, without a shuffle.

        `severity` is the expected grade and `grade` is the median. `score` is P(grade > 0), and `toxic` is true when
        it is at least 0.5. Null and empty texts score the same as texts with no known terms. Identical texts get
        identical results. Other columns pass through unless their names collide with the new ones.
        """

        def predict(texts: pa.Array) -> BatchColumns:
            probabilities = self.exceedance(texts)
            grades = (probabilities >= 0.5).sum(axis=1)
            return probabilities.sum(axis=1), grades, probabilities[:, 0], grades > 0

        return with_text_columns(
            docs, predict, "severity double, grade int, score double, toxic boolean"
        )

    @cached_property
    def _index(self) -> HashIndex:
        return HashIndex(self.terms)


def fit_severity(
    docs: DataFrame,
    grades: DataFrame,
    *,
    split_flags_into: int | None = None,
    max_examples: int = 50_000,
) -> SeverityModel:
    """Fit a severity model to `grades`, which maps `doc_id` to `grade`: 0 is non-toxic, and higher is more severe.

    At most `max_examples` labelled documents are used. Their terms are counted on the executors, and those strongly
    associated with grades above 0 become the features. Rows with a null id, or a null or negative grade, are
    ignored, and an id with several grades takes the highest. Without toxic examples, nothing is predicted toxic.

    For binary 0/1 labels, `split_flags_into` sets the number of toxic grades to derive. The flagged texts are
    ranked by their term weights from an initial binary fit, then split into equal-sized quantile buckets.
    """
    labels = (
        grades.where("doc_id IS NOT NULL AND grade >= 0")
        .groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
    )
    sample = bounded_sample(
        labels.select("doc_id", col("grade").cast("long")), max_examples, "doc_id"
    )
    examples = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    examples = examples.groupBy("doc_id", "grade").agg(
        coalesce(F.max("text"), lit("")).alias("text")
    )
    examples = scratch_table(examples, "graded")

    terms, evidence = _select_toxic_terms(examples)
    features, targets = _collect_features(examples, terms)
    weights, thresholds = _fit_ordinal(features, targets, evidence)
    if split_flags_into and targets.any():
        is_flagged = targets > 0
        scores = features.times(np.maximum(weights, 0))[is_flagged]
        targets = np.zeros_like(targets)
        targets[is_flagged] = 1 + np.searchsorted(
            np.sort(scores), scores
        ) * split_flags_into // len(scores)
        weights, thresholds = _fit_ordinal(features, targets, evidence)
    return SeverityModel(terms, weights, thresholds)


@dataclass(frozen=True)
class _Features:
    """A sparse feature matrix with one row per text, stored as term indices and their values.

    Each value is the fourth root of the term's density, so a term's presence matters more than its frequency.
    """

    terms: Lists
    values: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, index: HashIndex) -> "_Features":
        hashes = _hash_terms(texts)
        term_indices = index.positions(hashes.values)
        terms, counts = (
            Lists(term_indices, hashes.bounds).where(term_indices >= 0).counted()
        )
        relative_lengths = np.maximum(
            hashes.sizes / _TERMS_PER_WORD / _TYPICAL_WORD_COUNT, 1
        )
        return cls(terms, (counts / relative_lengths[terms.owners]) ** 0.25)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.terms.owners, self.values * weights[self.terms.values], len(self.terms)
        ).astype(float)

    def transposed_times(self, row_weights: np.ndarray, term_count: int) -> np.ndarray:
        return np.bincount(
            self.terms.values, self.values * row_weights[self.terms.owners], term_count
        )


def _hash_terms(texts: pa.Array) -> Lists:
    """Return the term hashes of each text: one for every word and one for each of its stems."""
    words = Texts.of(texts).lower().words(LETTER_OR_DIGIT)
    starts = words.starts.values
    stems = (
        words.texts.hash_spans(starts, np.minimum(words.lengths, size)) + size
        for size in _STEM_BYTES
    )
    return Lists(
        np.column_stack([words.hashes.values, *stems]).ravel(),
        words.starts.bounds * _TERMS_PER_WORD,
    )


def _select_toxic_terms(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms associated with toxic texts and an evidence score for each.

    The score is the log of the toxic to non-toxic document frequency ratio, times the square root of the number of
    toxic texts that contain the term.
    """

    def count_doc_frequencies(batch: pa.RecordBatch) -> Iterator[BatchColumns]:
        for rows in slice_by_bytes(batch["text"], limit=_TERM_COUNT_BATCH_BYTES):
            doc_terms = _hash_terms(batch["text"][rows]).distinct()
            terms, doc_counts = np.unique(doc_terms.values, return_counts=True)
            toxic_doc_terms = doc_terms.values[
                batch["grade"][rows].to_numpy()[doc_terms.owners] > 0
            ]
            toxic_counts = np.bincount(
                np.searchsorted(terms, np.sort(toxic_doc_terms)), minlength=len(terms)
            )
            yield terms.view(np.int64), toxic_counts, doc_counts - toxic_counts

    num_toxic, num_harmless = examples.agg(
        count_if(col("grade") > 0), count_if(col("grade") == 0)
    ).first()
    counts = map_batches(
        examples, count_doc_frequencies, "term long, toxic long, harmless long"
    ).groupBy("term")
    counts = counts.agg(
        F.sum("toxic").alias("toxic"), F.sum("harmless").alias("harmless")
    )
    ratio = col("toxic") / (num_toxic + 1) * (num_harmless + 1) / (col("harmless") + 1)
    candidates = counts.where(
        (col("toxic") >= _FEWEST_TEXTS) & (ratio >= _MIN_FREQUENCY_RATIO)
    )
    scored = candidates.withColumn("evidence", log(ratio) * sqrt("toxic"))
    table = (
        scored.where(col("evidence") >= _BEYOND_CHANCE)
        .select("term", "evidence")
        .toArrow()
        .sort_by("term")
    )
    return table["term"].to_numpy().view(np.uint64), table["evidence"].to_numpy()


def _collect_features(
    examples: DataFrame, terms: np.ndarray
) -> tuple[_Features, np.ndarray]:
    index = HashIndex(terms)

    def extract_features(texts: pa.Array) -> BatchColumns:
        features = _Features.of(texts, index)
        return (
            features.terms.to_lists(),
            Lists(features.values, features.terms.bounds).to_lists(),
        )

    features_df = with_text_columns(
        examples, extract_features, "terms array<int>, values array<double>"
    )
    table = features_df.drop("text").toArrow().sort_by("doc_id")
    term_indices, term_values = (
        Lists.from_arrow(table[name].combine_chunks()) for name in ("terms", "values")
    )
    return _Features(term_indices, term_values.values), table["grade"].to_numpy()


def _fit_ordinal(
    features: _Features, grades: np.ndarray, evidence: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and thresholds that maximise the penalised likelihood.

    The gaps between thresholds are fitted in log space, which keeps the thresholds ordered. Terms with stronger
    evidence are penalised less.
    """
    if not grades.any():
        return np.zeros(len(evidence)), np.array([np.log(len(grades) + 2.0)])
    scales = evidence / evidence.max(initial=1e-9)

    def unpack(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        raw_weights, first_threshold, log_gaps = np.split(
            parameters, [len(scales), len(scales) + 1]
        )
        return raw_weights * scales, np.concatenate(
            [first_threshold, np.exp(np.clip(log_gaps, -30, 30))]
        )

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, increments = unpack(parameters)
        edges = np.concatenate([[-np.inf], np.cumsum(increments), [np.inf]])
        latent = features.times(weights)
        low = edges[grades] - latent
        high = edges[grades + 1] - latent
        gap = np.concatenate([[np.inf], increments[1:], [np.inf]])[grades]
        gap_term = -np.expm1(-gap)
        loss = (np.logaddexp(0, low) + np.logaddexp(0, -high) - np.log(gap_term)).sum()

        grad_low = sigmoid(low) + (1 - gap_term) / gap_term
        grad_high = -sigmoid(-high) - (1 - gap_term) / gap_term
        grad_edges = np.bincount(grades, grad_low, len(edges)) + np.bincount(
            grades + 1, grad_high, len(edges)
        )
        grad_increments = np.cumsum(grad_edges[-2:0:-1])[::-1] * np.concatenate(
            [[1], increments[1:]]
        )
        grad_weights = (
            features.transposed_times(-(grad_low + grad_high), len(scales)) * scales
        )
        gradient = np.concatenate([grad_weights, grad_increments])
        return (
            loss + _REGULARIZATION * parameters @ parameters / 2,
            gradient + _REGULARIZATION * parameters,
        )

    weights, increments = unpack(
        minimise(objective, np.zeros(len(scales) + grades.max()))
    )
    return weights, np.cumsum(increments)
