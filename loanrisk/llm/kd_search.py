"""Exact top-k maximum inner product search, using one KD-tree per vector shard.

Each tree splits its vectors at the median of their widest dimension and stores a tight bounding box
per node. The box gives an upper bound on the scores inside it, so nodes are visited best-first and
only for queries whose kth best score they could still beat (Friedman, Bentley and Finkel, 1977).

Each query first searches a single home shard. Its kth best score there is passed to all the other
shards as the initial pruning threshold.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.llm.corpus import deduplicate_by_id
from loanrisk.sources.workspace import materialize

VEC_ID = "vec_id"
VECTOR = "vector"
# Each task holds one shard of vectors and one block of queries in memory.
SHARD_ROWS = 65_536
BLOCK_ROWS = 16_384
LEAF_ROWS = 128

_HIT_SCHEMA = "query_id long, vec_id long, score long"
_QUERIES_PER_TRAVERSAL = 256
_INT64_LIMITS = np.iinfo(np.int64)


def quantize_embeddings(
    embeddings: DataFrame, scale: int = 256, column: str = "embedding"
) -> DataFrame:
    """Return ``(vec_id, vector)`` with each component quantized to floor(scale * x).

    Integer components keep scores exact. Vectors that are null or contain a null or non-finite
    component are dropped.
    """
    values = F.col(column).cast("array<double>")
    is_valid = F.forall(
        values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)
    )
    vector = F.transform(values, lambda x: F.floor(x * scale))
    return embeddings.filter(is_valid).select(VEC_ID, vector.alias(VECTOR))


def top_k_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    skip_own_id: bool = True,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
    leaf_rows: int = LEAF_ROWS,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for up to ``k`` top-scoring vectors per query.

    Both inputs need ``vec_id`` and an integer ``vector``. Ranks start at 1, and ties go to the
    smaller ``vec_id``. Shards and blocks are hash-partitioned by id, so duplicate vectors cannot
    cause skew.

    Rows with a null id, vector or component are dropped, and the rest are deduplicated by id.
    Shorter vectors are zero-padded, so an empty vector scores 0. Scores are clamped to the BIGINT
    range. Other columns are ignored. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = _get_valid_vectors(queries, "queries")
    vectors = _get_valid_vectors(vectors, "vectors")
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    num_shards = max(math.ceil(vectors.count() / shard_rows), parallelism)
    num_blocks = max(math.ceil(queries.count() / block_rows), 1)
    queries = queries.withColumn("home", _hash_bucket("home", num_shards))
    queries = queries.withColumn("block", _hash_bucket("block", num_blocks))
    vectors = vectors.withColumn("shard", _hash_bucket("shard", num_shards))

    def search_group(query_group: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(query_group, shard, k, skip_own_id, leaf_rows)

    def cogroup_and_search(
        query_df: DataFrame, vector_df: DataFrame, *keys: str
    ) -> DataFrame:
        return (
            query_df.groupBy(*keys)
            .cogroup(vector_df.groupBy(*keys))
            .applyInArrow(search_group, _HIT_SCHEMA)
        )

    default_threshold = {
        "floor": F.lit(_INT64_LIMITS.min),
        "floor_id": F.lit(_INT64_LIMITS.max),
    }
    home_queries = queries.withColumns({"shard": F.col("home"), **default_threshold})
    home_hits = materialize(
        cogroup_and_search(home_queries, vectors, "shard"), "home-hits"
    )

    kth_hits = (
        _rank_hits(home_hits)
        .filter(F.col("rank") == k)
        .select("query_id", "score", VEC_ID)
    )
    fanout_queries = (
        queries.join(kth_hits.toDF(VEC_ID, "floor", "floor_id"), VEC_ID, "left")
        .withColumns(
            {
                name: F.coalesce(name, default)
                for name, default in default_threshold.items()
            }
        )
        .withColumn("shard", _explode_buckets(num_shards))
        .filter(F.col("shard") != F.col("home"))
    )
    fanout_hits = cogroup_and_search(
        fanout_queries,
        vectors.withColumn("block", _explode_buckets(num_blocks)),
        "shard",
        "block",
    )
    top_hits = _rank_hits(home_hits.union(fanout_hits)).filter(F.col("rank") <= k)
    return top_hits.select("query_id", "rank", VEC_ID, "score")


def _get_valid_vectors(df: DataFrame, label: str) -> DataFrame:
    df = df.select(F.col(VEC_ID).cast("long"), F.col(VECTOR).cast("array<long>"))
    return deduplicate_by_id(
        materialize(df.filter(F.forall(VECTOR, F.isnotnull)), label), VEC_ID
    )


def _hash_bucket(salt: str, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(salt), VEC_ID), F.lit(num_buckets)).cast("int")


def _explode_buckets(num_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))


def _rank_hits(hits: DataFrame) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), VEC_ID)
    return hits.withColumn("rank", F.row_number().over(window))


def _search_shard(
    queries: pa.Table, shard: pa.Table, k: int, skip_own_id: bool, leaf_rows: int
) -> pa.Table:
    hits = [np.empty((3, 0), np.int64)]
    if len(queries) and len(shard):
        query_matrix, points = _to_exact_matrices(queries[VECTOR], shard[VECTOR])
        tree = KdTree(points, shard[VEC_ID].to_numpy(), leaf_rows)
        ids, thresholds, threshold_ids = (
            queries[c].to_numpy() for c in (VEC_ID, "floor", "floor_id")
        )
        # Nearby queries tend to visit the same nodes, so batch them into a single traversal.
        for batch in KdTree(
            query_matrix, np.arange(len(query_matrix)), _QUERIES_PER_TRAVERSAL
        ).leaves():
            top_k = TopKHits(
                k,
                thresholds[batch],
                threshold_ids[batch],
                ids[batch] if skip_own_id else None,
            )
            tree.search(query_matrix[batch], top_k)
            row, column = np.nonzero(top_k.found)
            hits.append(
                [ids[batch][row], top_k.ids[row, column], top_k.scores[row, column]]
            )
    return pa.table(list(np.concatenate(hits, axis=1)), ["query_id", VEC_ID, "score"])


def _to_exact_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert list columns to zero-padded matrices: float64 if sums stay exact, else Python ints."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(1, *(int(sizes.max()) for sizes in lengths))
    matrices = [np.zeros((len(sizes), width), np.int64) for sizes in lengths]
    for matrix, column, sizes in zip(matrices, columns, lengths):
        matrix[np.arange(width) < sizes[:, None]] = pc.list_flatten(column).to_numpy()
    max_abs = max(max(int(matrix.max()), -int(matrix.min())) for matrix in matrices)
    dtype = np.float64 if 4 * width * max_abs**2 < 2**53 else object
    return [matrix.astype(dtype) for matrix in matrices]


def _as_long(values: np.ndarray) -> np.ndarray:
    if values.dtype == object:
        values = np.minimum(np.maximum(values, _INT64_LIMITS.min), _INT64_LIMITS.max)
    return values.astype(np.int64)


class TopKHits:
    """Running top-k hits for a batch of queries. Slots not yet ``found`` hold the threshold."""

    def __init__(
        self,
        k: int,
        thresholds: np.ndarray,
        threshold_ids: np.ndarray,
        own_ids: np.ndarray | None = None,
    ):
        self.scores = np.repeat(thresholds[:, None], k, axis=1)
        self.ids = np.repeat(threshold_ids[:, None], k, axis=1)
        self.found = np.zeros(self.ids.shape, bool)
        self._own_ids = own_ids

    def beaten_by(
        self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray | int
    ) -> np.ndarray:
        kth_scores = self.scores[query_idx, -1]
        kth_ids = self.ids[query_idx, -1]
        return (scores > kth_scores) | ((scores == kth_scores) & (ids <= kth_ids))

    def offer(self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge a query-by-vector score matrix into the top-k hits of the given queries."""
        is_candidate = self.beaten_by(query_idx[:, None], scores, ids)
        if self._own_ids is not None:
            is_candidate &= self._own_ids[query_idx, None] != ids
        row, column = np.nonzero(is_candidate)
        updated_idx = query_idx[is_candidate.any(axis=1)]
        k = self.ids.shape[1]
        hit_query_idx = np.concatenate([query_idx[row], np.repeat(updated_idx, k)])
        scores = np.concatenate([scores[row, column], self.scores[updated_idx].ravel()])
        ids = np.concatenate([ids[column], self.ids[updated_idx].ravel()])
        found = np.concatenate(
            [np.ones(len(row), bool), self.found[updated_idx].ravel()]
        )
        order = np.lexsort((ids, ~scores, hit_query_idx))
        top_idx = order[
            np.searchsorted(hit_query_idx[order], updated_idx)[:, None] + np.arange(k)
        ]
        self.scores[updated_idx], self.ids[updated_idx] = scores[top_idx], ids[top_idx]
        self.found[updated_idx] = found[top_idx]


class KdTree:
    """KD-tree node with a tight bounding box, split in two if it exceeds ``leaf_rows`` points."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, leaf_rows: int):
        self.low = points.min(axis=0)
        self.high = points.max(axis=0)
        self._longest_square = (points * points).sum(axis=1).max()
        self._first_id = int(ids.min())
        self.halves: list[KdTree] = []
        if len(ids) <= leaf_rows:
            self._points, self._ids = points, ids
        else:
            median = len(ids) // 2
            order = np.argpartition(points[:, np.argmax(self.high - self.low)], median)
            self.halves = [
                KdTree(points[idx], ids[idx], leaf_rows)
                for idx in np.split(order, [median])
            ]

    def leaves(self) -> list[np.ndarray]:
        """Return one array of ids per leaf."""
        return [ids for child in self.halves for ids in child.leaves()] or [self._ids]

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's score against any point in this node.

        Takes the smaller of two bounds: the score of the best bounding box corner, and a bound from
        the distance to the box, using 2 q.x = |q|^2 + |x|^2 - |q - x|^2. The latter is tighter when
        the points have similar norms.
        """
        corner_bound = (
            np.maximum(queries, 0) @ self.high + np.minimum(queries, 0) @ self.low
        )
        nearest = np.minimum(np.maximum(queries, self.low), self.high)
        distance_bound = (
            ((2 * queries - nearest) * nearest).sum(axis=1) + self._longest_square
        ) // 2
        return _as_long(np.minimum(corner_bound, distance_bound))

    def search(self, queries: np.ndarray, top_k: TopKHits) -> int:
        """Update ``top_k`` with a best-first search and return the number of scores computed."""
        heap, num_scored = [], 0

        def push(node: KdTree, query_idx: np.ndarray) -> None:
            bounds = node.bounds(queries[query_idx])
            heapq.heappush(
                heap, (-int(bounds.max()), node._first_id, node, query_idx, bounds)
            )

        push(self, np.arange(len(queries)))
        while heap:
            _, min_id, node, query_idx, bounds = heapq.heappop(heap)
            query_idx = query_idx[top_k.beaten_by(query_idx, bounds, min_id)]
            if len(query_idx) and node.halves:
                for child in node.halves:
                    push(child, query_idx)
            elif len(query_idx):
                top_k.offer(
                    query_idx, _as_long(queries[query_idx] @ node._points.T), node._ids
                )
                num_scored += len(query_idx) * len(node._ids)
        return num_scored
