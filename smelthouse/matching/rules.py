"""Unsupervised learning of match rules: which field agreements identify two records as the same person.

If fields agreed independently, the number of pairs agreeing on exactly a given set of fields would follow from
the per-field agreement rates. When the observed count is far higher, the excess is attributed to duplicates.
For example, a full name is sufficient among a few hundred customers, but needs a birth date among millions.

Pairs are counted without being materialized: a group of n equal records contributes n * (n - 1) / 2 pairs.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, posexplode, xxhash64

Fields = tuple[str, ...]


@dataclass(frozen=True)
class Evidence:
    """The number of record pairs that agree on exactly `fields`, and the number expected by chance."""

    fields: Fields
    pairs: int
    chance_pairs: float

    @property
    def precision(self) -> float:
        """Estimated fraction of pairs that are true matches, allowing up to one extra chance pair for noise."""
        return (
            max(
                0.0,
                1 - (self.chance_pairs + min(1, 10 * self.chance_pairs)) / self.pairs,
            )
            if self.pairs
            else 0.0
        )


def compute_agreement_evidence(records: DataFrame, fields: Fields) -> list[Evidence]:
    """Compute agreement statistics for every combination of two or more `fields`. Nulls never match."""
    subsets = [
        subset
        for size in range(len(fields) + 1)
        for subset in combinations(fields, size)
    ]
    groups = (
        build_match_keys(records, subsets).groupBy("rule", xxhash64("values")).count()
    )
    group_size = col("count").cast("decimal(19,0)")
    ordered_pair_counts = dict(
        groups.groupBy("rule").agg(F.sum(group_size * (group_size - 1))).collect()
    )
    pair_counts = {
        subset: int(ordered_pair_counts.get(index, 0)) // 2
        for index, subset in enumerate(subsets)
    }
    total_pairs = pair_counts[()]
    match_rates = {
        field: pair_counts[(field,)] / max(total_pairs, 1) for field in fields
    }

    def build_evidence(subset: Fields) -> Evidence:
        supersets = [other for other in subsets if set(subset) <= set(other)]
        exact_count = sum(
            (-1) ** (len(other) - len(subset)) * pair_counts[other]
            for other in supersets
        )
        probability = math.prod(
            match_rates[field] if field in subset else 1 - match_rates[field]
            for field in fields
        )
        return Evidence(subset, exact_count, total_pairs * probability)

    return [build_evidence(subset) for subset in subsets if len(subset) > 1]


def build_match_keys(records: DataFrame, rules: Sequence[Fields]) -> DataFrame:
    """Explode each record into a row per rule with no null fields, adding the `rule` index and field `values`."""

    def build_key(fields: Fields) -> Column:
        return array(*(col(field).cast("string") for field in fields)).cast(
            "array<string>"
        )

    exploded = records.select(
        "*", posexplode(array(*map(build_key, rules))).alias("rule", "values")
    )
    return exploded.where(F.size(array_compact("values")) == F.size("values"))
