"""Differentially private statistics over a table that has one row per protected person.

Two datasets are neighbouring if they differ by adding or removing one row. Noise is added in Spark,
so exact aggregates never leave the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.functions.draws import random_laplace
from loanrisk.functions.numbers import Range, flag, total
from loanrisk.functions.reshape import explode_records
from loanrisk.operators.features import Scaler
from loanrisk.schema import LABEL
from loanrisk.session import collect_bounded

MAX_RELEASED_CELLS = 100_000

_BINS = 16


@dataclass(frozen=True)
class PrivacyBudget:
    """An (epsilon, delta) guarantee. Releases over the same people compose additively."""

    epsilon: float
    delta: float = 0.0

    def __post_init__(self):
        if not (self.epsilon > 0 and 0 <= self.delta < 1):
            raise ValueError(
                "epsilon must be positive, and delta at least 0 and below 1"
            )

    def per_row_of_two(self) -> PrivacyBudget:
        """Return the per-row budget that gives this guarantee for any two rows (group privacy)."""
        half_epsilon = self.epsilon / 2
        return PrivacyBudget(half_epsilon, self.delta / (1 + math.exp(half_epsilon)))


def release_frequent_values(
    df: DataFrame, histograms: Mapping[str, tuple[Column, PrivacyBudget]], seed: int
) -> dict[str, list[str]]:
    """Return, as strings, the values of each named expression that are frequent enough to release.

    Each count gets Laplace noise and must exceed a threshold that a value unique to one person
    exceeds with probability ``delta`` (Korolova et al., 2009). The domain need not be known.
    """
    cells = explode_records(
        {
            "histogram": name,
            "cell": value.cast("string"),
            "epsilon": budget.epsilon,
            "threshold": 1 + math.log(1 / (2 * budget.delta)) / budget.epsilon,
        }
        for name, (value, budget) in histograms.items()
    )
    cells_df = df.select(cells).dropna()
    counts_df = cells_df.groupBy(cells_df.columns).count()
    noise = random_laplace(seed, "histogram", "histogram", "cell") / F.col("epsilon")
    released_df = counts_df.filter(F.col("count") + noise > F.col("threshold")).select(
        "histogram", "cell"
    )
    rows = collect_bounded(released_df, MAX_RELEASED_CELLS, "common values")
    return {
        name: sorted(row.cell for row in rows if row.histogram == name)
        for name in histograms
    }


@dataclass(frozen=True)
class MagnitudeBins:
    """Signed log-scale bins, suitable for a column whose scale is unknown."""

    per_doubling: int

    def of(self, value: Column) -> Column:
        return (
            F.signum(value) * F.ceil(F.log2(1 + F.abs(value)) * self.per_doubling)
        ).cast("int")

    def span(self, bins: Sequence[str]) -> Range:
        """Return the value range covered by the given bins."""
        if not bins:
            return Range(None, None)
        min_bin = min(map(int, bins))
        max_bin = max(map(int, bins))
        return Range(
            self._edge(min_bin - (min_bin > 0)), self._edge(max_bin + (max_bin < 0))
        )

    def _edge(self, bin_index: int) -> float:
        exponent = min(abs(bin_index) / self.per_doubling, 1023)
        return math.copysign(2**exponent - 1, bin_index)


def noisy_sums(
    df: DataFrame,
    terms: Mapping[str, Column],
    sensitivity: float,
    epsilon: float,
    seed: int,
) -> dict[str, float]:
    """Compute sums with Laplace noise. Each row's terms must have L1 norm <= ``sensitivity``."""
    exact_df = df.agg(
        *(total(term).cast("double").alias(name) for name, term in terms.items())
    )
    noise = random_laplace(seed, "sum", "name") * (sensitivity / epsilon)
    noisy_df = exact_df.unpivot([], None, "name", "sum").select(
        "name", F.col("sum") + noise
    )
    return dict(noisy_df.collect())


def fit_private_scaler(
    df: DataFrame, ranges: Mapping[str, Range], epsilon: float, seed: int
) -> Scaler:
    """Fit noisy means and standard deviations, clipping to public or already released ranges."""
    midpoints = {name: (r.low + r.high) / 2 for name, r in ranges.items()}
    half_widths = {name: (r.high - r.low) / 2 or 1.0 for name, r in ranges.items()}
    terms = {"rows": F.lit(1)}
    for name in ranges:
        scaled = F.least(
            F.greatest((F.col(name) - midpoints[name]) / half_widths[name], F.lit(-1)),
            F.lit(1),
        )
        terms |= {name: scaled, f"{name} squared": scaled * scaled}
    sums = noisy_sums(df, terms, len(terms), epsilon, seed)

    count = max(sums["rows"], 1.0)
    means, divisors = {}, {}
    for name in ranges:
        mean = min(max(sums[name] / count, -1.0), 1.0)
        variance = min(sums[f"{name} squared"] / count - mean**2, 1.0)
        means[name] = midpoints[name] + half_widths[name] * mean
        # Noise can make a small variance negative; fall back to half the range as the scale.
        divisors[name] = half_widths[name] * (
            math.sqrt(variance) if variance > 0 else 1.0
        )
    return Scaler(means, divisors)


def rank_features_with_noise(
    df: DataFrame, ranges: Mapping[str, Range], epsilon: float, seed: int
) -> list[str]:
    """Rank features by noisy score, most predictive first. Ranges must have nonzero width.

    A feature's score is the number of rows that belong to the majority class of their bin. Each
    score has sensitivity 1.
    """
    if not ranges:
        return []

    def bucketize(name: str) -> Column:
        scaled = ranges[name].rescale(name, _BINS)
        return F.floor(F.least(F.greatest(scaled, F.lit(0)), F.lit(_BINS)))

    binned_df = df.select(
        LABEL,
        explode_records({"name": name, "bin": bucketize(name)} for name in ranges),
    )
    majority_count = F.greatest(
        *(F.count_if(F.col(LABEL) == label) for label in (0, 1))
    )
    bin_counts_df = binned_df.groupBy("name", "bin").agg(majority_count.alias("rows"))
    terms = {
        f"merit of {name}": F.when(F.col("name") == name, F.col("rows"))
        for name in ranges
    }
    scores = noisy_sums(bin_counts_df, terms, len(ranges), epsilon, seed)
    return sorted(ranges, key=lambda name: -scores[f"merit of {name}"])


def noisy_accuracy(
    predictions_df: DataFrame, epsilon: float, seed: int
) -> tuple[float, float]:
    """Return the noisy accuracy of binary predictions and the majority-class baseline.

    Both are derived from the four confusion matrix counts. Each row contributes to only one count,
    so the budget is spent only once.
    """
    indicators = {
        f"{label} as {prediction}": flag(
            (F.col(LABEL) == label) & (F.col("prediction") == prediction)
        )
        for label, prediction in product((0, 1), repeat=2)
    }
    counts = {
        cell: max(n, 0.0)
        for cell, n in noisy_sums(predictions_df, indicators, 1, epsilon, seed).items()
    }
    row_count = sum(counts.values())
    if row_count == 0:
        return 0.5, 0.5
    positives = counts["1 as 0"] + counts["1 as 1"]
    return (counts["0 as 0"] + counts["1 as 1"]) / row_count, max(
        positives, row_count - positives
    ) / row_count
