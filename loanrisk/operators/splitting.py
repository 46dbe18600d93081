"""A stratified random train/test split with exact sizes and class proportions.

Every row gets a seeded hash, and in each class the rows with the lowest hashes go to the test set.
Ranking the rows would send a whole class through one task. Instead, successively finer histograms
of the hashes locate each class's cutoff (its last test row), and rows are compared with that.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Hashable, Mapping
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.functions.draws import DEFAULT_SEED, random_long
from loanrisk.schema import LABEL, ROW_ID, SPLIT, TEST, TEST_FRACTION, TRAIN
from loanrisk.session import collect_bounded

MAX_CLASSES = 256
# Histograms are refined until each class has at most this many candidates for its cutoff row.
MAX_CANDIDATES = 100_000

_SAMPLE_HASH_BITS = 60
_BITS_PER_HISTOGRAM = 12


def allocate_train_counts(
    class_sizes: Mapping[Hashable, int], test_share: float = TEST_FRACTION
) -> dict[Hashable, int]:
    """Return the training row count per class, holding out ``ceil(test_share * n)`` of n rows.

    Counts are allocated proportionally by the largest remainder method; ties go to the lower label.
    """
    if not 0 < test_share < 1:
        raise ValueError(f"the test share must lie between 0 and 1, not {test_share}")
    total_count = sum(class_sizes.values())
    train_count = total_count - math.ceil(Fraction(str(test_share)) * total_count)
    quotas = {
        label: size * train_count // total_count for label, size in class_sizes.items()
    }
    by_remainder = sorted(
        quotas,
        key=lambda label: (-(class_sizes[label] * train_count % total_count), label),
    )
    for label in by_remainder[: train_count - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def split_by_class(
    df: DataFrame,
    id_col: str = ROW_ID,
    label_col: str = LABEL,
    test_share: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
    max_candidates: int = MAX_CANDIDATES,
) -> DataFrame:
    """Add a stratified ``split`` column, deterministic for a seed regardless of partitioning.

    ``id_col`` must be unique. It and ``label_col`` are scanned several times, so ``df`` should be
    materialized. A class with a single row cannot be in both splits and raises ``ValueError``.
    """
    row_hash = F.shiftrightunsigned(
        random_long(seed, "split", id_col), 64 - _SAMPLE_HASH_BITS
    )
    hashed_df = df.select(label_col, row_hash, id_col).toDF("label", "draw", "identity")
    is_test = F.lit(False)
    for label, (cutoff_hash, cutoff_id) in _find_test_cutoffs(
        hashed_df, test_share, max_candidates
    ).items():
        within_cutoff = (row_hash < cutoff_hash) | (
            (row_hash == cutoff_hash) & (F.col(id_col) <= cutoff_id)
        )
        is_test |= (F.col(label_col) == label) & within_cutoff
    return df.withColumn(SPLIT, F.when(is_test, TEST).otherwise(TRAIN))


def stratified_sample(
    df: DataFrame, class_sizes: Mapping[Hashable, int], max_rows: int, seed: int
) -> DataFrame:
    """Return a stratified random sample of up to ``max_rows`` rows, with at least one per class.

    Rows with high hashes are filtered out during the scan, with a margin of ten standard
    deviations, so only about ``max_rows`` rows are shuffled and ranked.
    """
    total_count = sum(class_sizes.values())
    remaining_count = max_rows - len(class_sizes)
    if remaining_count < 0:
        raise ValueError(f"{max_rows} rows cannot hold {len(class_sizes)} classes")
    row_hash = F.shiftrightunsigned(
        random_long(seed, "training rows", ROW_ID), 64 - _SAMPLE_HASH_BITS
    )
    is_candidate = is_sampled = F.lit(False)
    for label, size in class_sizes.items():
        quota = 1 + size * remaining_count // total_count
        fraction = min((quota + 10 * math.sqrt(quota) + 100) / size, 1)
        is_candidate |= (F.col(LABEL) == label) & (
            row_hash < int(fraction * 2**_SAMPLE_HASH_BITS)
        )
        is_sampled |= (F.col(LABEL) == label) & (F.col("rank") <= quota)
    rank = F.row_number().over(Window.partitionBy(LABEL).orderBy(row_hash, ROW_ID))
    return (
        df.filter(is_candidate).withColumn("rank", rank).filter(is_sampled).drop("rank")
    )


def _find_test_cutoffs(
    hashed_df: DataFrame, test_share: float, max_candidates: int
) -> dict:
    """Return the (hash, ID) of the last test row for each class that has test rows."""
    shift = _SAMPLE_HASH_BITS - _BITS_PER_HISTOGRAM
    histograms = _build_class_histograms(hashed_df, shift)
    class_sizes = {
        label: sum(histogram.values()) for label, histogram in histograms.items()
    }
    if None in class_sizes:
        raise ValueError("cannot split by class: some rows have no label")
    for label, size in class_sizes.items():
        if size == 1:
            raise ValueError(
                f"cannot split by class: class {label} has a single member"
            )
    train_counts = allocate_train_counts(class_sizes, test_share)
    ranks = {
        label: size - train_counts[label]
        for label, size in class_sizes.items()
        if size > train_counts[label]
    }
    if not ranks:
        return {}

    while True:
        bucket_filters, candidate_count = [], 0
        for label in ranks:
            bucket, ranks[label] = _find_rank_bucket(histograms[label], ranks[label])
            bucket_filters.append(
                (F.col("label") == label) & (F.shiftright("draw", shift) == bucket)
            )
            candidate_count = max(candidate_count, histograms[label][bucket])
        hashed_df = hashed_df.filter(reduce(or_, bucket_filters))
        if candidate_count <= max_candidates or shift == 0:
            break
        shift -= _BITS_PER_HISTOGRAM
        histograms = _build_class_histograms(hashed_df, shift)

    sorted_df = hashed_df.orderBy("draw", "identity")
    candidates = collect_bounded(
        sorted_df, max_candidates * len(ranks), "rows with one identity"
    )
    return {
        label: [(row.draw, row.identity) for row in candidates if row.label == label][
            rank - 1
        ]
        for label, rank in ranks.items()
    }


def _build_class_histograms(
    hashed_df: DataFrame, shift: int
) -> dict[Hashable, dict[int, int]]:
    counts_df = hashed_df.groupBy("label", F.shiftright("draw", shift)).count()
    max_buckets = MAX_CLASSES << _BITS_PER_HISTOGRAM
    histograms: dict = defaultdict(dict)
    for label, bucket, size in collect_bounded(
        counts_df, max_buckets, "buckets: too many classes"
    ):
        histograms[label][bucket] = size
    return histograms


def _find_rank_bucket(histogram: Mapping[int, int], rank: int) -> tuple[int, int]:
    """Return the bucket containing the given 1-based rank, and the rank within that bucket."""
    for bucket in sorted(histogram):
        if rank <= histogram[bucket]:
            return bucket, rank
        rank -= histogram[bucket]
    raise RuntimeError("the rows changed while they were being split")
