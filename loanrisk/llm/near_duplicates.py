"""Near-duplicate document detection using MinHash with tensored banding and exact verification.

1. Documents with identical shingle sets are collapsed to one representative, the smallest id.
2. Two documents are candidates if they share a table key, that is, a pair of half-keys.
3. Candidates are bucketed by the first document they collide with and compared in blocks of
   bounded size. A bucket that spans several blocks is partitioned twice, in different ways, so
   that its blocks overlap.
4. Candidates that still differ in both block and group are exactly the unresolved ones. They are
   assigned to new blocks, and where two blocks share a table key, members of smaller groups are
   sent to probe the larger. A key has such members only if both its half-keys do, so most keys are
   never generated.

Every candidate pair is therefore either compared or already known to be in the same group, without
enumerating document pairs or capping the number of candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.corpus import (
    DOC_ID,
    TEXT,
    broadcast_if_small,
    compact_partitions,
    estimate_file_count,
    select_id_and_text,
    deduplicate_by_id,
)
from loanrisk.llm.shingles import (
    TensoredBanding,
    find_verified_edges,
    set_digest,
    shingle_sets,
    table_keys,
)
from loanrisk.llm.words import to_binary, lengths_to_offsets, iter_sub_batches
from loanrisk.operators.components import connected_components
from loanrisk.operators.skew import skew_lookup_join
from loanrisk.sources.workspace import materialize

SHINGLE_WORDS = 5
MIN_PERCENT = 80
# Target block size per task: about this many short documents, or fewer long ones.
BLOCK_DOCS = 1_000

_SHINGLES_PER_DOC = 1_000
_EDGE_SCHEMA = "a long, b long"
_GROUP_PRIORITY_TYPE = "struct<size: long, label: long>"
_TABLE_KEY_SCHEMA = f"key long, block long, weakest {_GROUP_PRIORITY_TYPE}, strongest {_GROUP_PRIORITY_TYPE}"


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    banding: TensoredBanding = TensoredBanding(),
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for every document.

    Two documents share an edge if their word shingle sets have a Jaccard similarity of at least
    ``min_percent``. ``component_id`` is the smallest id in the connected component, and that
    document is marked ``kept``. There are no false positives. An edge is missed with probability
    ``banding.miss_chance``: by default one in a million at 80% similarity, and far lower above it.

    Null texts and texts without words match nothing. Identical texts share a group. Long texts are
    not truncated. Rows with a null id are dropped and the rest are deduplicated by id. Other
    columns are ignored. Empty input returns no rows.
    """
    texts = select_id_and_text(deduplicate_by_id(docs))
    return _compute_groups(texts, shingle_words, min_percent, banding, block_docs)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    banding: TensoredBanding = TensoredBanding(),
) -> DataFrame:
    """Keep each group's first document, unchanged. See ``group_near_duplicates`` for edge cases."""
    docs = deduplicate_by_id(docs)
    groups = _compute_groups(
        select_id_and_text(docs), shingle_words, min_percent, banding, BLOCK_DOCS
    )
    duplicate_ids = broadcast_if_small(
        groups.filter("NOT kept").select(DOC_ID), "copies"
    )
    return docs.join(duplicate_ids, DOC_ID, "left_anti")


@dataclass(frozen=True)
class _PartitionSizing:
    """Target number of documents per comparison task and of files per intermediate table."""

    block_docs: int
    files: int

    def stored(self, df: DataFrame, purpose: str) -> DataFrame:
        return materialize(compact_partitions(df, self.files), purpose)

    def in_blocks(self, df: DataFrame) -> DataFrame:
        """Split each bucket (``crowd``) into ``parts`` by total ``weight``, and add ``block``."""
        df = self.stored(df, "crowds")
        num_parts = F.ceil(F.sum("weight") / self.block_docs).alias("parts")
        with_parts = skew_lookup_join(
            df, df.groupBy("crowd").agg(num_parts), "crowd", DOC_ID, "inner"
        )
        salt = F.pmod(F.xxhash64("crowd", DOC_ID), F.col("parts"))
        return with_parts.withColumn("block", F.xxhash64("crowd", salt))


def _compute_groups(
    texts: DataFrame,
    shingle_words: int,
    min_percent: int,
    banding: TensoredBanding,
    block_docs: int,
) -> DataFrame:
    signatures = materialize(
        _compute_signatures(texts, shingle_words, banding), "signatures"
    )
    representatives = (
        signatures.dropna(subset="digest")
        .groupBy("digest")
        .agg(F.min(DOC_ID).alias("first"))
    )
    signatures = skew_lookup_join(signatures, representatives, "digest", DOC_ID).drop(
        "digest"
    )
    sizing = _PartitionSizing(block_docs, estimate_file_count(texts))
    signatures = sizing.stored(signatures, "signatures")

    shared_half_keys = sizing.stored(
        _find_shared_half_keys(signatures.filter(F.col(DOC_ID) == F.col("first"))),
        "halves",
    )
    assignments = materialize(
        _assign_blocks(shared_half_keys, signatures, sizing), "placements"
    )
    primary_blocks = assignments.filter("way = 0").select(DOC_ID, "weight", "block")
    candidate_texts = texts.join(
        broadcast_if_small(primary_blocks.select(DOC_ID), "candidates"),
        DOC_ID,
        "left_semi",
    )
    shingles = materialize(
        _compute_shingle_sets(candidate_texts, shingle_words, banding), "shingle-sets"
    )

    def compare_within_blocks(roles: DataFrame) -> DataFrame:
        blocks = shingles.join(broadcast_if_small(roles, "roles"), DOC_ID).groupBy(
            "block"
        )
        edges = blocks.applyInArrow(
            lambda block: find_verified_edges(block, min_percent), _EDGE_SCHEMA
        )
        return compact_partitions(edges, sizing.files)

    initial_roles = _with_comparison_roles(
        assignments.withColumn("label", F.col(DOC_ID)), hosts=True, seeks=True
    )
    components = connected_components(compare_within_blocks(initial_roles))
    unresolved = _find_unresolved_docs(
        shared_half_keys,
        sizing.stored(_with_group_priority(primary_blocks, components), "labels"),
        sizing,
    )
    extra_edges = materialize(
        compare_within_blocks(_plan_cross_block_comparisons(unresolved, sizing)),
        "further-links",
    )
    if not extra_edges.isEmpty():
        components = connected_components(components.toDF("a", "b").union(extra_edges))

    min_ids = components.groupBy("component").agg(F.min("vertex").alias("smallest"))
    vertex_labels = skew_lookup_join(components, min_ids, "component", "vertex").select(
        "vertex", "smallest"
    )
    members = signatures.select(
        DOC_ID, "n_shingles", F.coalesce("first", DOC_ID).alias("first")
    )
    component_id = F.coalesce("smallest", "first")
    return skew_lookup_join(
        members, vertex_labels.toDF("first", "smallest"), "first", DOC_ID
    ).select(
        DOC_ID,
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col(DOC_ID)).alias("kept"),
    )


def _compute_signatures(
    texts: DataFrame, shingle_words: int, banding: TensoredBanding
) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_sub_batches(batches):
            sets = shingle_sets(batch[TEXT], shingle_words)
            offsets = np.arange(len(sets) + 1, dtype=np.int32) * banding.collections
            yield pa.record_batch(
                {
                    DOC_ID: batch[DOC_ID],
                    "n_shingles": list(map(len, sets)),
                    "digest": pa.array(map(set_digest, sets), pa.string()),
                    "halves": pa.ListArray.from_arrays(
                        offsets, banding.half_keys(sets).ravel()
                    ),
                }
            )

    return texts.mapInArrow(
        hash_batches, "doc_id long, n_shingles long, digest string, halves array<long>"
    )


def _compute_shingle_sets(
    texts: DataFrame, shingle_words: int, banding: TensoredBanding
) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_sub_batches(batches):
            sets = shingle_sets(batch[TEXT], shingle_words)
            offsets = np.arange(len(sets) + 1) * banding.collections
            yield pa.record_batch(
                {
                    DOC_ID: batch[DOC_ID],
                    "halves": to_binary(banding.half_keys(sets).ravel(), offsets),
                    "shingles": to_binary(
                        np.concatenate(sets), lengths_to_offsets(list(map(len, sets)))
                    ),
                }
            )

    return texts.mapInArrow(
        shingle_batches, "doc_id long, halves binary, shingles binary"
    )


def _find_shared_half_keys(signatures: DataFrame) -> DataFrame:
    """Return documents with at least two shared half-keys, with each key's min and max doc id."""
    half_keys = signatures.select(DOC_ID, F.explode("halves").alias("half"))
    id_bounds = half_keys.groupBy("half").agg(
        F.min(DOC_ID).alias("low"), F.max(DOC_ID).alias("high")
    )
    return (
        skew_lookup_join(
            half_keys, id_bounds.filter("low < high"), "half", DOC_ID, "inner"
        )
        .groupBy(DOC_ID)
        .agg(F.collect_list(F.struct("half", "low", "high")).alias("shared"))
        .filter(F.size("shared") > 1)
    )


def _assign_blocks(
    shared_half_keys: DataFrame, signatures: DataFrame, sizing: _PartitionSizing
) -> DataFrame:
    """Assign each candidate a ``block`` (``way`` 0), plus a second (``way`` 1) in large buckets."""

    def get_anchor_candidates(ids_col: str) -> Column:
        repeated_ids = F.filter(
            ids_col, lambda doc_id, index: F.array_position(ids_col, doc_id) <= index
        )
        return F.array_append(repeated_ids, F.col(DOC_ID))

    anchors = F.array(
        F.array_min(get_anchor_candidates("shared.low")),
        F.array_max(get_anchor_candidates("shared.high")),
    )
    weights = signatures.selectExpr(
        DOC_ID, f"1 + n_shingles div {_SHINGLES_PER_DOC} AS weight"
    )
    bucketed = (
        shared_half_keys.select(DOC_ID, F.posexplode(anchors).alias("way", "anchor"))
        .withColumn("crowd", F.xxhash64("way", "anchor"))
        .join(weights, DOC_ID)
    )
    return sizing.in_blocks(bucketed).filter("way = 0 OR parts > 1")


def _with_group_priority(primary_blocks: DataFrame, components: DataFrame) -> DataFrame:
    """Add each candidate's group as ``label``, and a ``strength`` that orders groups by size."""
    with_sizes = skew_lookup_join(
        components, components.groupBy("component").count(), "component", "vertex"
    )
    label = F.coalesce("component", DOC_ID).alias("label")
    priority = F.struct(F.coalesce("count", F.lit(1)).alias("size"), label).alias(
        "strength"
    )
    joined = primary_blocks.join(
        with_sizes.withColumnRenamed("vertex", DOC_ID), DOC_ID, "left"
    )
    return joined.select(*primary_blocks.columns, label, priority)


def _find_unresolved_docs(
    shared_half_keys: DataFrame, primary_blocks: DataFrame, sizing: _PartitionSizing
) -> DataFrame:
    """Find and re-block documents with two or more half-keys that span both blocks and groups."""
    half_keys = shared_half_keys.join(primary_blocks, DOC_ID).select(
        DOC_ID, "block", "label", F.inline("shared")
    )
    is_unresolved = F.least(*(F.min(name) < F.max(name) for name in ("block", "label")))
    unresolved_keys = (
        half_keys.groupBy("half")
        .agg(is_unresolved.alias("spans"))
        .filter("spans")
        .select("half")
    )
    docs = (
        skew_lookup_join(half_keys, unresolved_keys, "half", DOC_ID, "left_semi")
        .groupBy(DOC_ID)
        .agg(
            F.sort_array(F.collect_list("half")).alias("halves"),
            F.min("low").alias("crowd"),
        )
        .filter(F.size("halves") > 1)
    )
    return materialize(sizing.in_blocks(docs.join(primary_blocks, DOC_ID)), "unsettled")


def _plan_cross_block_comparisons(
    unresolved: DataFrame, sizing: _PartitionSizing
) -> DataFrame:
    """Return comparison roles for the unresolved blocks, their replicas and the probe documents.

    Routing is computed per block, not per document, and the largest group is never sent as probes.
    A block with many probes is replicated enough times to bound the number of probes per replica.
    """
    keys = sizing.stored(
        unresolved.groupBy("block").applyInArrow(table_keys, _TABLE_KEY_SCHEMA),
        "table-keys",
    )
    max_priorities = keys.groupBy("key").agg(F.max("strongest").alias("leader"))
    source_blocks = skew_lookup_join(
        keys, max_priorities, "key", "block", "inner"
    ).filter("weakest < leader")
    target_blocks = keys.select(
        "key", F.col("block").alias("crowd"), F.col("strongest").alias("host")
    )
    routes = (
        source_blocks.join(target_blocks, "key")
        .filter("block != crowd AND weakest < host")
        .groupBy("block", "crowd")
        .agg(F.max("host").alias("host"))
    )
    members = unresolved.select(DOC_ID, "weight", "block", "label", "strength")
    lower_priority = members.join(routes, "block").filter("strength < host")
    probes = sizing.in_blocks(lower_priority.select(DOC_ID, "weight", "label", "crowd"))
    replicas = (
        members.join(
            probes.select("crowd", "parts").distinct(), F.expr("block = crowd")
        )
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("block", F.xxhash64("crowd", "part"))
    )
    return (
        _with_comparison_roles(members, hosts=True, seeks=True)
        .union(_with_comparison_roles(replicas, hosts=True, seeks=False))
        .union(_with_comparison_roles(probes, hosts=False, seeks=True))
    )


def _with_comparison_roles(df: DataFrame, hosts: bool, seeks: bool) -> DataFrame:
    roles = {"hosts": F.lit(hosts), "seeks": F.lit(seeks)}
    return df.select(DOC_ID, "block", "label").withColumns(roles)
