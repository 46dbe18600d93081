"""A grid of private forests over sizes and privacy budgets, fitted and scored in one pass each.

The grid is intended for experiments. All forests consume privacy budget on the same rows, and the
empty leaf counts are exact, so the grid is as confidential as the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.functions.reshape import explode_records
from loanrisk.models.private_forest import (
    DEPTH,
    EPSILON,
    TREE_COUNT,
    PrivateForest,
    collect_by_node,
    count_classes_by_node,
    generate_random_trees,
    noisy_label,
    majority_vote_columns,
)
from loanrisk.models.trees import Trees, sum_leaf_values
from loanrisk.operators.features import TrainingSummary
from loanrisk.schema import FEATURES


@dataclass(frozen=True)
class SharedTreeFits:
    """Fitted forests of one size that share trees and row assignments, differing only in noise."""

    trees: Trees
    labels_per_epsilon: Sequence[np.ndarray]
    empty_leaves: int


@dataclass(frozen=True)
class PrivateForestGrid:
    """A grid of forests, each identical to a standalone ``PrivateForest`` with the same seed."""

    sizes: Sequence[SharedTreeFits]
    epsilons: Sequence[float]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        feature_names: Sequence[str],
        seed: int,
        tree_counts: Sequence[int] = (TREE_COUNT,),
        depths: Sequence[int] = (DEPTH,),
        epsilons: Sequence[float] = (EPSILON,),
        summary: TrainingSummary | None = None,
    ) -> PrivateForestGrid:
        ranges, classes = PrivateForest().domain(rows, feature_names, summary)
        forests = [
            generate_random_trees(ranges, n, depth, seed)
            for n in tree_counts
            for depth in depths
        ]
        is_empty, *labels = collect_by_node(
            count_classes_by_node(forests, rows, seed, classes),
            F.greatest("negative_rows", "positive_rows") == 0,
            *(noisy_label(epsilon, seed, "leaf") for epsilon in epsilons),
        )
        fits, start = [], 0
        for trees in forests:
            node_slice = slice(start, start + trees.node_count)
            empty_leaves = int(np.sum(is_empty[node_slice] & trees.is_leaf))
            fits.append(
                SharedTreeFits(
                    trees,
                    [node_labels[node_slice] for node_labels in labels],
                    empty_leaves,
                )
            )
            start = node_slice.stop
        return cls(fits, [float(epsilon) for epsilon in epsilons])

    def transform(self, rows: DataFrame) -> DataFrame:
        """Return one row per input row and forest, with ``votes``, ``score`` and ``prediction``.

        The forest is described by ``tree_count``, ``depth``, ``empty_leaves`` and ``epsilon``.
        """
        per_size = explode_records(
            {
                "tree_count": fits.trees.tree_count,
                "depth": fits.trees.depth,
                "empty_leaves": F.lit(fits.empty_leaves).cast("long"),
                "all_votes": sum_leaf_values(
                    fits.trees, fits.labels_per_epsilon, FEATURES
                ),
            }
            for fits in self.sizes
        )
        epsilons = F.lit(list(self.epsilons)).alias("epsilon")
        per_epsilon = F.inline(
            F.arrays_zip(epsilons, F.col("all_votes").alias("votes"))
        )
        votes_df = rows.select("*", per_size).select("*", per_epsilon).drop("all_votes")
        return votes_df.withColumns(majority_vote_columns("votes", F.col("tree_count")))
