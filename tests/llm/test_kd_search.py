"""The k-d tree search must return exactly the same results as a brute-force search."""

import math

import numpy as np
import pytest

from loanrisk.llm import jobs, jobs_sql
from loanrisk.llm.kd_search import (
    TopKHits,
    KdTree,
    quantize_embeddings,
    top_k_inner_products,
)
from tests.helpers import assert_same_rows
from tests.llm.texts import run_corpus_sql, with_conflicting_columns

INT64_INFO = np.iinfo(np.int64)


def brute_force_knn(queries: dict, vectors: dict, k: int) -> list[tuple]:
    def score(query, vector):
        return min(
            max(sum(a * b for a, b in zip(query, vector)), INT64_INFO.min),
            INT64_INFO.max,
        )

    hits = []
    for query_id, query in sorted(queries.items()):
        scored = sorted(
            (-score(query, v), i) for i, v in vectors.items() if i != query_id
        )
        hits += [
            (query_id, rank, i, -negated)
            for rank, (negated, i) in enumerate(scored[:k], 1)
        ]
    return hits


def make_vectors_df(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, vector array<long>")


@pytest.mark.parametrize(
    "dimensions, spread", [(3, 4), (24, 200)], ids=["many ties", "wide"]
)
def test_search_over_many_shards_and_blocks_is_exact(spark, dimensions, spread):
    points = np.random.default_rng(1).integers(-spread, spread, (900, dimensions))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist(), -100))
    queries = {i: v for i, v in vectors.items() if i % 20 == 0}
    actual = top_k_inner_products(
        make_vectors_df(spark, queries.items()),
        make_vectors_df(spark, vectors.items()),
        k=5,
        shard_rows=90,
        block_rows=20,
        leaf_rows=4,
    )
    assert sorted(actual.collect()) == brute_force_knn(queries, vectors, 5)


def test_bounding_boxes_and_propagated_lower_bound_prune_most_candidates():
    rng = np.random.default_rng(2)
    points, queries = (
        rng.integers(-999, 999, (n, 3)).astype(float) for n in (20_000, 10)
    )
    tree = KdTree(points, np.arange(len(points)), 16)
    sentinel_ids = np.full(10, INT64_INFO.max)
    top_k = TopKHits(5, np.full(10, INT64_INFO.min), sentinel_ids)
    assert tree.search(queries, top_k) < 0.02 * len(points) * len(queries)
    assert (top_k.scores == -np.sort(-(queries @ points.T))[:, :5]).all()
    assert (
        tree.search(queries, TopKHits(5, tree.bounds(queries) + 1, sentinel_ids)) == 0
    )


def test_handles_edge_case_vectors(spark):
    valid_vectors = {0: [1, 2], 1: [1, 2], 2: [], 3: [-5], 4: [0, 0, 7]}
    valid_vectors |= {5: [2**40, 1], 6: [-(2**40), 2**30]}
    rows = [
        *valid_vectors.items(),
        (1, [1, 2]),
        (7, None),
        (8, [1, None]),
        (None, [9, 9]),
    ]
    vectors = with_conflicting_columns(make_vectors_df(spark, rows))
    actual = top_k_inner_products(vectors, vectors, k=10)
    assert sorted(actual.collect()) == brute_force_knn(valid_vectors, valid_vectors, 10)


def test_empty_vectors_or_queries_return_no_rows(spark):
    single_row_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    for queries, vectors in [(single_row_df, empty_df), (empty_df, single_row_df)]:
        assert top_k_inner_products(queries, vectors, k=5).collect() == []


def test_quantization_rounds_down_and_drops_null_or_non_finite_embeddings(spark):
    rows = [[0.5, -0.001], None, [1.0, None], [math.nan], [-math.inf], []]
    embeddings = spark.createDataFrame(
        enumerate(rows), "vec_id long, embedding array<float>"
    )
    assert sorted(quantize_embeddings(embeddings).collect()) == [
        (0, [128, -1]),
        (5, []),
    ]


def test_job_matches_reference_sql(spark, small_dir):
    expected = run_corpus_sql(small_dir, jobs_sql.NEAREST_EMBEDDINGS)
    assert_same_rows(jobs.nearest_embeddings(spark, small_dir), expected)
