"""A differentially private random forest (based on Fletcher and Islam, 2017).

Splits are sampled independently of the labels, so only the leaves are fitted to the data. Each
training row is assigned to exactly one tree, so every tree can use the full privacy budget. Leaf
labels are selected by permute-and-flip (McKenna and Sheldon, 2020).

The model provides *row-level* ``epsilon``-differential privacy, but only if the feature ranges and
classes are public and the seed is secret. The noise key appears in the query plan, so Spark event
logs from training are as confidential as the data.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.functions.draws import (
    DEFAULT_SEED,
    derive_seed,
    random_choice,
    random_uniform,
    secret_seed,
)
from loanrisk.functions.numbers import flag
from loanrisk.models.trees import (
    MAX_NODES,
    Trees,
    check_node_count,
    count_classes_by_leaf,
    sum_leaf_values,
)
from loanrisk.operators.features import TrainingSummary
from loanrisk.schema import FEATURES, LABEL, ROW_ID

# Default hyperparameters for the private forest.
EPSILON = 0.05
TREE_COUNT = 100
DEPTH = 5

BINARY_CLASSES = (0, 1)

FeatureRanges = Mapping[str, tuple[float, float]]


class PrivacyLeakWarning(UserWarning):
    """Warning that part of the fitted model is not covered by the privacy guarantee."""


def warn_privacy_leak(description: str) -> None:
    message = f"{description} taken from the data are not private; pass public ones"
    warnings.warn(message, PrivacyLeakWarning, stacklevel=3)


@dataclass(frozen=True)
class PrivateForest:
    """Estimator for a differentially private random forest.

    ``ranges`` holds each feature's public (low, high) bounds and ``classes`` the public negative
    and positive labels; rows with any other label are ignored. Missing ranges or classes are
    inferred from the training data, with a warning. ``split_features`` optionally restricts which
    features are used for splits.
    """

    tree_count: int = TREE_COUNT
    depth: int = DEPTH
    epsilon: float = EPSILON
    ranges: FeatureRanges | None = None
    classes: tuple[object, object] | None = None
    split_features: Sequence[str] | None = None
    seed: int = field(default_factory=secret_seed, repr=False)

    def __post_init__(self):
        _check_size(self.tree_count, self.depth)
        _check_budget(self.epsilon)

    def fit(
        self,
        rows: DataFrame,
        feature_names: Sequence[str],
        summary: TrainingSummary | None = None,
    ) -> PrivateForestModel:
        """Fit on the ``features`` and label columns, counting rows per leaf in a single pass."""
        ranges, classes = self.domain(rows, feature_names, summary)
        feature_indices = [
            list(feature_names).index(name) for name in self.split_features or ()
        ]
        trees = generate_random_trees(
            ranges, self.tree_count, self.depth, self.seed, feature_indices
        )
        counts = count_classes_by_node([trees], rows, self.seed, classes)
        (labels,) = collect_by_node(
            counts, noisy_label(self.epsilon, self.seed, "leaf")
        )
        return PrivateForestModel(trees, labels, tuple(feature_names))

    def domain(
        self,
        rows: DataFrame,
        feature_names: Sequence[str],
        summary: TrainingSummary | None = None,
    ) -> tuple[np.ndarray, tuple]:
        """Return the (low, high) bounds of each feature, in order, and the two class labels.

        Values not supplied as public are read from ``summary`` if given, or computed from ``rows``.
        """
        ranges = dict(self.ranges or {})
        classes = self.classes
        missing = [name for name in feature_names if name not in ranges]
        to_infer = ["feature ranges"] * bool(missing) + ["classes"] * (classes is None)
        if to_infer:
            warn_privacy_leak(" and ".join(to_infer))
            if summary:
                bounds = map(summary.ranges.get, missing)
                labels = sorted(summary.class_sizes)
            else:
                values = [
                    F.get(FEATURES, list(feature_names).index(name)) for name in missing
                ]
                min_max_exprs = (
                    F.array(F.min(value), F.max(value)) for value in (*values, LABEL)
                )
                *bounds, labels = rows.agg(*min_max_exprs).first()
            if not labels or None in labels:
                raise ValueError("there are no rows to learn from")
            ranges.update(zip(missing, bounds))
            classes = classes or (
                BINARY_CLASSES if set(labels) <= {0, 1} else tuple(labels)
            )
        return (
            np.array([ranges[name] for name in feature_names], dtype=np.float64),
            classes,
        )


def _check_size(tree_count: int, depth: int) -> None:
    if tree_count < 1 or depth < 1:
        raise ValueError("tree count and depth must be positive")
    check_node_count(tree_count * (2 ** (depth + 1) - 1))


def _check_budget(epsilon: float) -> None:
    if not 0 < epsilon < math.inf:
        raise ValueError(f"epsilon must be positive and finite, not {epsilon}")


def generate_random_trees(
    ranges: np.ndarray,
    tree_count: int,
    depth: int,
    seed: int,
    feature_indices: Sequence[int] = (),
) -> Trees:
    """Generate complete binary trees in which node k has children 2k+1 and 2k+2.

    Each split uses a random feature, restricted to ``feature_indices`` if given. Its threshold is
    sampled uniformly from the feature's range, as narrowed by ancestor splits.
    """
    _check_size(tree_count, depth)
    rng = np.random.default_rng(derive_seed(seed, "splits", tree_count, depth))
    split_count = 2**depth - 1
    nodes_per_tree = 2 ** (depth + 1) - 1
    candidates = np.array(feature_indices or range(len(ranges)))
    feature = candidates[
        rng.integers(len(candidates), size=(tree_count, nodes_per_tree))
    ]
    threshold = np.zeros((tree_count, nodes_per_tree))
    for node in range(split_count):
        low, high = ranges[feature[:, node]].T
        child = node
        while child:
            parent = (child - 1) // 2
            same_feature = feature[:, parent] == feature[:, node]
            if child == 2 * parent + 1:
                high = np.where(
                    same_feature, np.minimum(high, threshold[:, parent]), high
                )
            else:
                low = np.where(same_feature, np.maximum(low, threshold[:, parent]), low)
            child = parent
        fraction = rng.random(tree_count)
        threshold[:, node] = np.clip(low * (1 - fraction) + high * fraction, low, high)

    node_no = np.tile(np.arange(nodes_per_tree), tree_count)
    left = np.where(node_no < split_count, 2 * node_no + 1, -1)
    tree_no = np.repeat(np.arange(tree_count), nodes_per_tree)
    return Trees.from_nodes(tree_no, feature.ravel(), threshold.ravel(), left, left + 1)


def count_classes_by_node(
    forests: Sequence[Trees],
    rows: DataFrame,
    seed: int,
    classes: tuple = BINARY_CLASSES,
) -> DataFrame:
    """Return class counts per ``node``, assigning each row to one random tree in each forest.

    Nodes are numbered as in ``Trees.side_by_side``, while ``leaf`` is a stable key that does not
    depend on the other forests. Empty leaves are retained, since omitting their noisy labels would
    reveal which leaves contain data.
    """
    trees = Trees.side_by_side(forests)
    tree_offsets = np.cumsum([0, *(forest.tree_count for forest in forests)]).tolist()
    assigned_trees = [
        random_choice(seed, "tree", ROW_ID, forest.tree_count) + offset
        for forest, offset in zip(forests, tree_offsets)
    ]
    valid_df = rows.filter(F.col(LABEL).isin(*classes))
    is_positive = F.col(LABEL) == classes[1]
    counts = count_classes_by_leaf(
        trees, valid_df, F.col(FEATURES), is_positive, F.array(*assigned_trees)
    )
    nodes = _all_nodes(rows.sparkSession, forests)
    return nodes.join(counts.drop("tree_id", "node_no"), "node", "left").fillna(0)


def _all_nodes(spark: SparkSession, forests: Sequence[Trees]) -> DataFrame:
    node_offsets = np.cumsum([0, *(forest.node_count for forest in forests)]).tolist()
    node_dfs = (
        spark.range(0, forest.node_count, numPartitions=1).select(
            (F.col("id") + offset).alias("node"),
            F.concat_ws(":", F.lit(forest.tree_count), F.lit(forest.depth), "id").alias(
                "leaf"
            ),
        )
        for forest, offset in zip(forests, node_offsets)
    )
    return reduce(DataFrame.union, node_dfs)


def noisy_label(epsilon: float, seed: int, *key_cols: str) -> Column:
    """Select a leaf label from ``negative_rows`` and ``positive_rows`` using permute-and-flip.

    With two classes, this picks the minority class with probability exp(-epsilon * |margin|) / 2,
    where the margin is the difference between the class counts.
    """
    _check_budget(epsilon)
    if seed == DEFAULT_SEED:
        message = "draws from the default seed are not private; pass a secret seed"
        warnings.warn(message, PrivacyLeakWarning, stacklevel=2)
    margin = F.col("positive_rows") - F.col("negative_rows")
    draw = random_uniform(seed, f"leaf noise at {float(epsilon)}", *key_cols)
    return flag((margin > 0) != (draw < F.exp(-epsilon * F.abs(margin)) / 2))


def collect_by_node(counts: DataFrame, *exprs: Column) -> list[np.ndarray]:
    """Collect each expression over ``count_classes_by_node`` output as an array indexed by node."""
    aliased = (expr.alias(f"value_{i}") for i, expr in enumerate(exprs))
    table = counts.select("node", *aliased).toArrow().sort_by("node")
    return [column.to_numpy() for column in table.columns[1:]]


def majority_vote_columns(
    votes_col: str, tree_count: Column | int
) -> dict[str, Column]:
    """Build ``votes``, ``score`` and ``prediction``. Predicting 1 requires a strict majority."""
    return {
        "votes": F.col(votes_col).cast("int"),
        "score": F.col(votes_col) / tree_count,
        "prediction": flag(2 * F.col(votes_col) > tree_count),
    }


@dataclass(frozen=True)
class PrivateForestModel:
    """A fitted forest of splits and noisy leaf labels. Counts and the seed are not stored."""

    trees: Trees
    labels: np.ndarray
    feature_names: tuple[str, ...]

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``votes`` (trees predicting 1), ``score`` (their fraction) and ``prediction``."""
        votes_df = rows.withColumn(
            "votes", sum_leaf_values(self.trees, [self.labels], FEATURES)[0]
        )
        return votes_df.withColumns(
            majority_vote_columns("votes", self.trees.tree_count)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one Parquet row per node: a ``feature`` and ``threshold``, or a ``leaf_label``."""
        trees, is_leaf = self.trees, self.trees.is_leaf
        tree_no, node_no = trees.locate(np.arange(trees.node_count))
        nodes = {
            "tree_no": tree_no.astype(np.int32),
            "node_no": node_no,
            "feature": pa.array(self.feature_names).take(
                pa.array(trees.feature, mask=is_leaf)
            ),
            "threshold": pa.array(trees.threshold, mask=is_leaf),
            "leaf_label": pa.array(self.labels.astype(np.int32), mask=~is_leaf),
        }
        spark.createDataFrame(pa.table(nodes)).coalesce(1).write.parquet(path)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, feature_names: Sequence[str]
    ) -> PrivateForestModel:
        nodes = spark.read.parquet(path).limit(MAX_NODES + 1).toArrow()
        nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
        feature_indices = pc.index_in(nodes["feature"], pa.array(feature_names))
        if feature_indices.null_count != nodes["feature"].null_count:
            raise ValueError(f"the forest in {path} was fitted on other features")
        is_leaf = feature_indices.is_null().to_numpy()
        left = np.where(is_leaf, -1, 2 * nodes["node_no"].to_numpy() + 1)
        trees = Trees.from_nodes(
            nodes["tree_no"].to_numpy().astype(np.int64),
            feature_indices.fill_null(0).to_numpy(),
            nodes["threshold"].fill_null(0.0).to_numpy(),
            left,
            left + 1,
        )
        return cls(
            trees, nodes["leaf_label"].fill_null(0).to_numpy(), tuple(feature_names)
        )
