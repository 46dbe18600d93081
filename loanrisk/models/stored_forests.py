"""Forests stored in a table with one row per tree: ``tree_id``, ``model_name`` and ``nodes``.

``nodes`` is an array whose first element is the root. An internal node routes a row to
``left_node`` if its ``feature`` value is at most ``threshold``, and to ``right_node`` otherwise. If
``category`` is set, the value is 1 when the feature matches that string exactly and 0 otherwise. A
leaf has only a ``leaf_value``. Features are unscaled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.functions.numbers import flag
from loanrisk.functions.reshape import quoted_column
from loanrisk.models.trees import (
    MAX_NODES,
    Trees,
    check_node_count,
    mean_feature_contributions,
    count_classes_by_leaf,
    sum_leaf_values,
)
from loanrisk.operators.features import OneHotEncoder

# A split's input: the feature name and, for categorical features, the category to match.
TreeInput = tuple[str, str | None]
_SPLIT_INPUT_COLUMNS = ["feature", "category"]


def tree_nodes(forest_trees: DataFrame) -> DataFrame:
    """Explode trees into one row per node, with the array index as ``node_no``."""
    exploded = F.posexplode("nodes").alias("node_no", "node")
    return forest_trees.select("tree_id", "model_name", exploded).select(
        "tree_id", "model_name", "node_no", "node.*"
    )


def tree_leaves(forest_trees: DataFrame) -> DataFrame:
    leaves = tree_nodes(forest_trees).filter(F.isnull("feature"))
    return leaves.select("tree_id", "node_no", "leaf_value")


def as_stored_trees(nodes: DataFrame, encoder: OneHotEncoder) -> DataFrame:
    """Aggregate fitted nodes into one row per tree, mapping one-hot splits to categorical splits.

    ``nodes`` has the columns of ``tree_nodes`` except ``category``. Each tree's size is bounded by
    its training hyperparameters.
    """
    feature = F.col("feature")
    category = F.lit(None).cast("string")
    for name in encoder.levels:
        names = [
            indicator.name
            for indicator in encoder.indicators
            if indicator.category == name
        ]
        is_indicator = F.col("feature").isin(names)
        level = F.substr("feature", F.lit(len(name) + 2))
        feature = F.when(is_indicator, name).otherwise(feature)
        category = F.when(is_indicator, level).otherwise(category)
    node = F.struct(
        feature.alias("feature"),
        category.alias("category"),
        "threshold",
        *(F.col(side).cast("int").alias(side) for side in ("left_node", "right_node")),
        "leaf_value",
    )
    sorted_nodes = F.sort_array(F.collect_list(F.struct("node_no", node.alias("node"))))
    return nodes.groupBy("tree_id", "model_name").agg(
        sorted_nodes["node"].alias("nodes")
    )


def with_leaf_values(
    forest_trees: DataFrame, leaves: DataFrame, value_col: str
) -> DataFrame:
    """Replace the trees' leaf values with the ``value_col`` column of ``leaves``."""
    entries = F.collect_list(F.struct("node_no", F.col(value_col).cast("double")))
    leaf_maps = leaves.groupBy("tree_id").agg(
        F.map_from_entries(entries).alias("values")
    )
    nodes = F.transform(
        "nodes",
        lambda node, i: node.withField("leaf_value", F.try_element_at("values", i)),
    )
    return (
        forest_trees.join(leaf_maps, "tree_id")
        .withColumn("nodes", nodes)
        .drop("values")
    )


@dataclass(frozen=True)
class StoredForest:
    """A forest's trees and leaf values, loaded for traversal."""

    trees: Trees
    leaf_values: np.ndarray

    @classmethod
    def from_nodes(cls, nodes: pa.Table) -> StoredForest:
        trees = Trees.from_nodes(
            nodes["tree_id"].to_numpy(),
            nodes["input"].to_numpy(),
            nodes["threshold"].fill_null(0.0).to_numpy(),
            nodes["left_node"].fill_null(-1).to_numpy(),
            nodes["right_node"].fill_null(-1).to_numpy(),
        )
        return cls(trees, nodes["leaf_value"].fill_null(0.0).to_numpy())


@dataclass(frozen=True)
class StoredForests:
    """Stored models keyed by name, plus all their trees combined (None if the table is empty)."""

    inputs: Sequence[TreeInput]
    models: Mapping[str, StoredForest]
    all_trees: Trees | None

    @classmethod
    def load(cls, forest_trees: DataFrame) -> StoredForests:
        """Collect the trees to the driver. Raise if they are too large to send to every task."""
        nodes = tree_nodes(forest_trees).limit(MAX_NODES + 1).toArrow()
        check_node_count(len(nodes))
        if not len(nodes):
            return cls([], {}, None)
        nodes = nodes.sort_by([("tree_id", "ascending"), ("node_no", "ascending")])
        codes = [
            pc.rank(nodes[name], tiebreaker="dense").to_numpy()
            for name in _SPLIT_INPUT_COLUMNS
        ]
        _, first_idx, input_idx = np.unique(
            codes[0] * (len(nodes) + 1) + codes[1], True, True
        )
        # Leaves have a null feature and rank last, so dropping them does not shift other indices.
        unique_inputs = nodes.select(_SPLIT_INPUT_COLUMNS).take(first_idx).to_pylist()
        inputs = [
            tuple(pair.values())
            for pair in unique_inputs
            if pair["feature"] is not None
        ]
        nodes = nodes.append_column(
            "input", [np.where(input_idx < len(inputs), input_idx, 0)]
        )
        models = {
            name: StoredForest.from_nodes(
                nodes.filter(pc.equal(nodes["model_name"], name))
            )
            for name in sorted(nodes["model_name"].unique().to_pylist())
        }
        return cls(inputs, models, StoredForest.from_nodes(nodes).trees)

    @property
    def tree_count(self) -> int:
        return self.all_trees.tree_count if self.all_trees else 0

    def flags(self, model_name: str) -> Column:
        """Return whether the model's score exceeds 0.5. Always false if the model has no trees."""
        model = self.models.get(model_name)
        return (
            self._leaf_sum(model) / model.trees.tree_count > 0.5
            if model
            else F.lit(False)
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Return one row per input row and ``model_name``, with ``score`` and ``prediction``.

        ``leaf_sum`` is the sum of the reached leaf values, which is the vote count for 0/1 leaves.
        """
        sums = [
            F.struct(F.lit(name), F.lit(model.trees.tree_count), self._leaf_sum(model))
            for name, model in self.models.items()
        ]
        sums_array = F.array(*sums).cast(
            "array<struct<model_name string, trees int, leaf_sum double>>"
        )
        score = F.col("leaf_sum") / F.col("trees")
        scored = df.select("*", F.inline(sums_array))
        return scored.withColumns(
            {"score": score, "prediction": flag(score > 0.5)}
        ).drop("trees")

    def count_leaves(
        self,
        leaves: DataFrame,
        df: DataFrame,
        label: Column,
        tree_indices: Column | None = None,
    ) -> DataFrame:
        """Add ``negative_rows`` and ``positive_rows`` counts to all leaves, including empty ones.

        Each row traverses every tree, or only those in ``tree_indices`` (ranks by ``tree_id``).
        """
        if self.all_trees is None:
            zero = F.lit(0).cast("long")
            return leaves.withColumns({"negative_rows": zero, "positive_rows": zero})
        counts = count_classes_by_leaf(
            self.all_trees, df, self._vector(), label, tree_indices
        )
        joined = leaves.join(counts.drop("node"), ["tree_id", "node_no"], "left")
        return joined.fillna(0, ["negative_rows", "positive_rows"])

    def explain(
        self, df: DataFrame, background: DataFrame, features: Sequence[str]
    ) -> DataFrame:
        """Return one row per input row and model, with feature attributions in ``reasons``.

        The struct holds ``model_name``, ``score``, ``base_score`` and each feature's contribution
        to ``score - base_score``. Expected values of internal nodes are estimated from
        ``background``.
        """
        fields = ["score", "base_score", *features]
        feature_masks = [
            [feature == name for name in features] for feature, _ in self.inputs
        ]
        input_to_feature = np.array(feature_masks, np.float64).reshape(
            -1, len(features)
        )
        reasons = []
        for name, expected_values in self._worths(background).items():
            trees = self.models[name].trees
            means = mean_feature_contributions(
                trees, expected_values, input_to_feature, self._vector()
            )
            base_score = F.lit(float(expected_values[trees.roots].mean()))
            contributions = (means[i + 1] for i in range(len(features)))
            reasons.append(F.struct(F.lit(name), means[0], base_score, *contributions))
        schema = f"array<struct<model_name string, {', '.join(f'{name} double' for name in fields)}>>"
        return df.withColumn("reasons", F.explode(F.array(*reasons).cast(schema)))

    def _worths(self, df: DataFrame) -> dict[str, np.ndarray]:
        if self.all_trees is None:
            return {}
        counts = count_classes_by_leaf(
            self.all_trees, df, self._vector(), F.lit(0)
        ).toArrow()
        leaf_counts = np.zeros(self.all_trees.node_count)
        leaf_counts[counts["node"].to_numpy()] = counts["negative_rows"].to_numpy()
        tree_ids, _ = self.all_trees.locate(np.arange(len(leaf_counts)))
        return {
            name: m.trees.worths(
                m.leaf_values, leaf_counts[np.isin(tree_ids, m.trees.tree_ids)]
            )
            for name, m in self.models.items()
        }

    def _leaf_sum(self, model: StoredForest) -> Column:
        return sum_leaf_values(model.trees, [model.leaf_values], self._vector())[0]

    def _vector(self) -> Column:
        """Build the trees' input vector. Assumes there are no missing feature values."""
        values = [
            (
                quoted_column(feature)
                if category is None
                else flag(quoted_column(feature) == category)
            )
            for feature, category in self.inputs
        ]
        return F.array(*values).cast("array<double>")
