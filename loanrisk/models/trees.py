"""Vectorised decision tree traversal.

A forest is small enough to ship in the task closure, so scoring needs no join or shuffle. Thousands
of nodes are too many for one generated CASE expression, so each Arrow batch is evaluated in NumPy
instead: split by split for shallow trees, and level by level for deep trees.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.session import register_module_by_value

register_module_by_value(__name__)

# Maximum number of nodes to serialise to tasks (about 240 MB).
MAX_NODES = 6_000_000

# Up to this depth, testing all rows at every split is faster than looking up each row's own split.
_SHALLOW_DEPTH = 5
# For deeper trees, the number of levels to traverse before filtering out rows that reached a leaf.
_LEVELS_PER_PASS = 6


def check_node_count(node_count: int) -> None:
    if node_count > MAX_NODES:
        raise ValueError(
            f"a forest of more than {MAX_NODES:,} nodes is too large to send to tasks"
        )


@dataclass(frozen=True)
class Trees:
    """Decision trees stored as flat arrays, with nodes indexed globally across all trees.

    The first three arrays have an entry per tree and the others one per node. A row goes to
    ``children[node, 0]`` if its value of ``feature[node]`` is at most ``threshold[node]``, else to
    ``children[node, 1]``. Both child indices of a leaf point to the leaf itself.
    """

    tree_ids: np.ndarray
    roots: np.ndarray
    depths: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray

    @classmethod
    def from_nodes(
        cls,
        tree_id: np.ndarray,
        feature: np.ndarray,
        threshold: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> Trees:
        """Build from per-node arrays in which each tree is contiguous and starts with its root.

        ``left`` and ``right`` are offsets from the tree's root. ``left`` is negative for a leaf.
        """
        check_node_count(len(tree_id))
        is_root = np.r_[True, tree_id[1:] != tree_id[:-1]]
        is_internal = left >= 0
        roots = np.flatnonzero(is_root)
        tree_idx = np.cumsum(is_root) - 1
        child_idx = np.c_[left, right] + roots[tree_idx, None]
        children = np.where(
            is_internal[:, None], child_idx, np.arange(len(tree_id))[:, None]
        )
        if np.bincount(np.r_[roots, children[is_internal].ravel()]).max() > 1:
            raise ValueError(
                "the nodes do not form trees: one of them can be reached twice"
            )

        depths = np.zeros(len(roots), dtype=int)
        level = roots
        while len(parents := level[is_internal[level]]):
            depths[np.unique(tree_idx[parents])] += 1
            level = children[parents].ravel()
        return cls(
            tree_id[roots], roots, depths, feature.astype(np.intp), threshold, children
        )

    @classmethod
    def side_by_side(cls, forests: Sequence[Trees]) -> Trees:
        """Concatenate forests so they can be scored in one pass. Trees are renumbered from 0."""
        offsets = np.cumsum([0, *(forest.node_count for forest in forests)])
        check_node_count(offsets[-1])
        roots = np.concatenate(
            [f.roots + offset for f, offset in zip(forests, offsets)]
        )
        return cls(
            np.arange(len(roots)),
            roots,
            np.concatenate([forest.depths for forest in forests]),
            np.concatenate([forest.feature for forest in forests]),
            np.concatenate([forest.threshold for forest in forests]),
            np.concatenate(
                [f.children + offset for f, offset in zip(forests, offsets)]
            ),
        )

    @property
    def node_count(self) -> int:
        return len(self.feature)

    @property
    def tree_count(self) -> int:
        return len(self.roots)

    @property
    def depth(self) -> int:
        return int(self.depths.max())

    @property
    def is_leaf(self) -> np.ndarray:
        return self.children[:, 0] == np.arange(self.node_count)

    def locate(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's tree id and its index within that tree."""
        tree_idx = np.searchsorted(self.roots, nodes, side="right") - 1
        return self.tree_ids[tree_idx], (nodes - self.roots[tree_idx]).astype(np.int32)

    def descend(
        self, values: np.ndarray, tree_indices: np.ndarray | None = None
    ) -> Iterator[np.ndarray]:
        """Yield the leaf index of every row, once per tree or per column of ``tree_indices``."""
        columns = np.ascontiguousarray(values.T, dtype=np.float64)
        for tree_idx in (
            range(self.tree_count) if tree_indices is None else tree_indices.T
        ):
            root = self.roots[tree_idx]
            depth = self.depths[tree_idx].max()
            if tree_indices is None and depth <= _SHALLOW_DEPTH:
                leaves: list[int] = []
                leaf_positions = self._by_splits(columns, root, leaves)
                yield np.broadcast_to(np.take(leaves, leaf_positions), len(values))
            else:
                yield self._by_levels(columns, root, depth)

    def _by_splits(
        self, columns: np.ndarray, node: int, leaves: list[int]
    ) -> np.ndarray | int:
        """Append a subtree's visited leaves to ``leaves`` and return each row's index into it."""
        left, right = self.children[node].tolist()
        if left == node:
            leaves.append(node)
            return len(leaves) - 1
        goes_right = columns[self.feature[node]] > self.threshold[node]
        right_count = np.count_nonzero(goes_right)
        if right_count in (0, len(goes_right)):
            return self._by_splits(columns, right if right_count else left, leaves)
        left_pos, right_pos = (
            self._by_splits(columns, child, leaves) for child in (left, right)
        )
        return left_pos + goes_right.view(np.uint8) * (right_pos - left_pos)

    def _by_levels(
        self, columns: np.ndarray, roots: np.ndarray | int, depth: int
    ) -> np.ndarray:
        """Return the leaf that each row reaches from its root in at most ``depth`` steps."""
        flat_values = columns.ravel()
        row_count = columns.shape[1]
        active_rows = np.arange(row_count)
        node = roots
        leaves = np.full(row_count, roots)
        for level in range(1, depth + 1):
            feature_values = flat_values.take(
                self.feature.take(node) * row_count + active_rows
            )
            node = self.children.take(
                2 * node + (feature_values > self.threshold.take(node))
            )
            if level % _LEVELS_PER_PASS == 0:
                leaves[active_rows] = node
                non_leaf_idx = np.flatnonzero(self.children.take(2 * node) != node)
                active_rows = active_rows.take(non_leaf_idx)
                node = node.take(non_leaf_idx)
        leaves[active_rows] = node
        return leaves

    def worths(self, leaf_values: np.ndarray, leaf_counts: np.ndarray) -> np.ndarray:
        """Return each node's expected value: the mean of its leaf values, weighted by row count.

        Leaves keep their values. Internal nodes with no rows inherit their parent's (0 for a root).
        """
        levels = []
        level = self.roots
        is_internal = ~self.is_leaf
        while len(nodes := level[is_internal[level]]):
            levels.append(nodes)
            level = self.children[nodes].ravel()
        counts = leaf_counts.astype(np.float64)
        sums = leaf_counts * leaf_values
        for nodes in reversed(levels):
            counts[nodes], sums[nodes] = (
                x[self.children[nodes]].sum(axis=1) for x in (counts, sums)
            )
        node_values = np.where(is_internal, sums / np.maximum(counts, 1), leaf_values)
        for nodes in levels:
            children = self.children[nodes]
            has_value = ~is_internal[children] | (counts[children] > 0)
            node_values[children] = np.where(
                has_value, node_values[children], node_values[nodes, None]
            )
        return node_values


def _to_matrix(arrays: pa.Array) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix with one row per array."""
    values = arrays.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(arrays), len(values) // max(len(arrays), 1))


def sum_leaf_values(
    trees: Trees, leaf_values: Sequence[np.ndarray], features: Column | str
) -> Column:
    """Sum each set of per-node values over the leaves a row reaches, returning an array column."""
    values_by_node = np.column_stack(leaf_values).astype(np.float64)

    @F.arrow_udf("array<double>")
    def sum_leaves(vectors: pa.Array) -> pa.Array:
        sums = np.zeros((len(vectors), values_by_node.shape[1]))
        for leaves in trees.descend(_to_matrix(vectors)):
            sums += values_by_node.take(leaves, axis=0)
        offsets = np.arange(len(sums) + 1, dtype=np.int32) * values_by_node.shape[1]
        return pa.ListArray.from_arrays(offsets, sums.ravel())

    return sum_leaves(features)


def mean_feature_contributions(
    trees: Trees, node_values: np.ndarray, feature_groups: np.ndarray, features: Column
) -> Column:
    """Return an array of a row's mean leaf value followed by each feature group's contribution.

    Each split attributes the change in node value to the split feature's group, and contributions
    are averaged over trees. ``feature_groups`` is a one-hot matrix of shape (features, groups).
    """

    @F.arrow_udf("array<double>")
    def compute_contributions(vectors: pa.Array) -> pa.Array:
        values = _to_matrix(vectors)
        flat_values = values.ravel()
        row_offsets = np.arange(len(values)) * values.shape[1]
        contribs = np.zeros(len(flat_values))
        leaf_sums = np.zeros(len(values))
        for node, depth in zip(trees.roots, trees.depths):
            for _ in range(depth):
                flat_idx = row_offsets + trees.feature.take(node)
                goes_right = flat_values.take(flat_idx) > trees.threshold.take(node)
                parent = node
                node = trees.children.take(2 * node + goes_right)
                contribs[flat_idx] += node_values.take(node) - node_values.take(parent)
            leaf_sums += node_values.take(node)
        means = (
            np.c_[leaf_sums, contribs.reshape(values.shape) @ feature_groups]
            / trees.tree_count
        )
        offsets = np.arange(len(means) + 1, dtype=np.int32) * means.shape[1]
        return pa.ListArray.from_arrays(offsets, means.ravel())

    return compute_contributions(features)


def count_classes_by_leaf(
    trees: Trees,
    df: DataFrame,
    features: Column,
    label: Column,
    tree_indices: Column | None = None,
) -> DataFrame:
    """Count ``negative_rows`` and ``positive_rows`` for each leaf reached by at least one row.

    A row traverses every tree, or only those listed in its ``tree_indices`` array. Counts are
    pre-aggregated, so each task emits at most one row per leaf regardless of its input size.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * trees.node_count, dtype=np.int64)
        for batch in batches:
            vectors, labels, *tree_index_cols = batch.columns
            for leaves in trees.descend(
                _to_matrix(vectors), *map(_to_matrix, tree_index_cols)
            ):
                np.add.at(counts, 2 * leaves + labels.to_numpy(), 1)
        negatives, positives = counts[0::2], counts[1::2]
        leaf_idx = np.flatnonzero(negatives + positives)
        yield pa.record_batch(
            [
                leaf_idx,
                *trees.locate(leaf_idx),
                negatives[leaf_idx],
                positives[leaf_idx],
            ],
            names=["node", "tree_id", "node_no", "negative_rows", "positive_rows"],
        )

    input_cols = [features.alias("features"), label.cast("int").alias("label")]
    if tree_indices is not None:
        input_cols.append(tree_indices.alias("chosen"))
    partial_counts = df.select(*input_cols).mapInArrow(
        count_partition,
        "node long, tree_id long, node_no int, negative_rows long, positive_rows long",
    )
    sum_aggs = (F.sum(name).alias(name) for name in ("negative_rows", "positive_rows"))
    return partial_counts.groupBy("node", "tree_id", "node_no").agg(*sum_aggs)
