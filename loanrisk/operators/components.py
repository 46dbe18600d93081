"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each pass partitions the edges across tasks, and each task contracts its local components to the
vertex with the lowest random priority. A vertex seen by several tasks connects their local roots,
and only those edges are carried into the next pass. The graph shrinks by a constant factor
regardless of its topology, so even a single long chain needs only O(log n) passes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.functions.draws import random_long
from loanrisk.operators.skew import skew_lookup_join, with_salt
from loanrisk.session import register_module_by_value
from loanrisk.sources.workspace import materialize

register_module_by_value(__name__)

MAX_TASK_EDGES = 1_000_000


def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Return ``(vertex, component)`` for each vertex of the ``(a, b)`` edges, ignoring self-loops.

    A component is identified by one of its vertices. Each task gets about one core's share of the
    edges, capped at roughly ``max_task_edges``. Edges are partitioned by ``b``, so star graphs
    contract fastest when their centre is in that column.
    """
    edges = materialize(edges.filter(F.col("a") != F.col("b")), "edges")
    edge_count = edges.count()
    edges_per_core = math.ceil(
        edge_count / edges.sparkSession.sparkContext.defaultParallelism
    )
    mappings = []
    while edge_count:
        num_partitions = math.ceil(edge_count / min(edges_per_core, max_task_edges))
        candidates = materialize(
            _propose_roots(edges, num_partitions, pass_no=len(mappings)), "offers"
        )
        mappings.append(candidates.filter("is_best").select("vertex", "target"))
        edges = (
            candidates.filter("root != target").select("root", "target").toDF("a", "b")
        )
        edge_count = edges.count()

    labels = (mappings.pop() if mappings else edges).toDF("vertex", "component")
    for mapping in reversed(mappings):
        joined = skew_lookup_join(
            mapping, labels.withColumnRenamed("vertex", "target"), "target", "vertex"
        )
        labels = joined.select(
            "vertex", F.coalesce("component", "target").alias("component")
        )
    return materialize(labels, "components") if mappings else labels


def _propose_roots(edges: DataFrame, num_partitions: int, pass_no: int) -> DataFrame:
    """Return each local ``root`` of a ``vertex``, with the lowest-priority one as ``target``."""

    def priority(vertex_col: str):
        return random_long(pass_no, "contraction", vertex_col)

    partition_id = F.pmod(F.hash(priority("b"), "salt"), F.lit(num_partitions))
    partitioned = with_salt(edges, "b", identity="a").repartitionById(
        num_partitions, partition_id
    )
    ranked = partitioned.select(
        "a", "b", priority("a").alias("draw_a"), priority("b").alias("draw_b")
    )
    roots = ranked.mapInArrow(_find_local_roots, edges.toDF("vertex", "root").schema)
    priority_window = Window.partitionBy("vertex").orderBy(priority("root"), "root")
    candidates = roots.withColumns(
        {
            "target": F.first("root").over(priority_window),
            "is_best": F.row_number().over(priority_window) == 1,
        }
    )
    # Repartition to avoid many small files: the graph shrinks but the shuffle partition count does not.
    return candidates.repartitionById(
        num_partitions, F.pmod(F.hash("vertex"), F.lit(num_partitions))
    )


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find each vertex's lowest-priority root in a partition by union-find with pointer jumping."""
    batches = [batch for batch in batches if len(batch)]
    if not batches:
        return

    def concat_columns(*names: str) -> pa.Array:
        return pa.concat_arrays([batch[name] for name in names for batch in batches])

    endpoints = concat_columns("a", "b").dictionary_encode()
    priorities = np.empty(len(endpoints.dictionary), np.int64)
    priorities[endpoints.indices] = concat_columns("draw_a", "draw_b")
    order = np.argsort(priorities)
    a, b = np.argsort(order)[endpoints.indices].reshape(2, -1)

    parent = np.arange(len(order))
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[a] != parent[b]
        a = parent[a[roots_differ]]
        b = parent[b[roots_differ]]
    vertices = endpoints.dictionary.take(order)
    yield pa.record_batch({"vertex": vertices, "root": vertices.take(parent)})
