"""Shingle sets, MinHash half-keys, LSH table keys, and candidate verification within a block."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loanrisk.llm.words import (
    LOWERCASE_TABLE,
    Words,
    from_binary,
    mix64,
    lengths_to_offsets,
    sequence_hashes,
    expand_ranges,
)

_SHINGLE_BATCH_SIZE = 1_024


@dataclass(frozen=True)
class TensoredBanding:
    """LSH banding that keys each table on a pair of MinHash collections (Andoni and Indyk, 2006).

    The defaults produce 496 tables of 8 hashes from 128 hashes. Independent bands of 8 would need
    600 hashes to reach the same false negative rate.
    """

    collections: int = 32
    hashes_each: int = 4

    def miss_chance(self, similarity: float) -> float:
        """Return the false negative rate: the probability that at most one collection matches."""
        match_prob = similarity**self.hashes_each
        return (1 - match_prob) ** (self.collections - 1) * (
            1 + (self.collections - 1) * match_prob
        )

    def half_keys(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one 64-bit key per set and collection, salted with the collection index."""
        num_hashes = self.collections * self.hashes_each
        multipliers = (
            mix64(np.arange(num_hashes, dtype=np.uint64)).astype(np.uint32)[:, None] | 1
        )
        signatures = np.full(
            (len(sets), num_hashes), np.iinfo(np.uint32).max, np.uint32
        )
        for signature, shingles in zip(signatures, sets):
            # Shingle hashes are already well mixed, so an odd multiplier acts as a random permutation.
            hashes32 = shingles.astype(np.uint32) | 1
            for start in range(0, len(hashes32), _SHINGLE_BATCH_SIZE):
                permuted = multipliers * hashes32[start : start + _SHINGLE_BATCH_SIZE]
                np.minimum(signature, permuted.min(axis=1), out=signature)
        keys = np.arange(self.collections, dtype=np.uint64) << 32
        for hash_idx in range(self.hashes_each):
            keys = mix64(keys ^ signatures[:, hash_idx :: self.hashes_each])
        return keys.view(np.int64)


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles.

    Texts are lowercased (A-Z only) and split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words yields a single shingle, and a text with no words yields none.
    """
    words = Words.of(texts, LOWERCASE_TABLE)
    lengths = np.minimum(words.counts(), shingle_words)
    counts = words.counts() - lengths + (lengths > 0)
    starts = expand_ranges(words.word_offsets[:-1], counts)
    hashes = sequence_hashes(words.hashes(), starts, np.repeat(lengths, counts))
    sets = []
    for start, stop in pairwise(lengths_to_offsets(counts).tolist()):
        sorted_hashes = np.sort(hashes[start:stop])
        is_first = np.ones(len(sorted_hashes), bool)
        is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
        sets.append(sorted_hashes[is_first])
    return sets


def set_digest(shingles: np.ndarray) -> str | None:
    """Return a 128-bit digest of a shingle set, or None for an empty set so it never matches."""
    return hashlib.sha256(shingles).hexdigest()[:32] if len(shingles) else None


def table_keys(block: pa.Table) -> pa.Table:
    """Return a block's distinct LSH keys, built from each pair of a document's sorted ``halves``.

    ``weakest`` and ``strongest`` are the minimum and maximum document ``strength`` for each ``key``.
    """
    block = block.take(np.lexsort(block["strength"].flatten()[::-1]))
    half_keys = pc.list_flatten(block["halves"]).to_numpy().view(np.uint64)
    doc_indices = pc.list_parent_indices(block["halves"].combine_chunks()).to_numpy()
    positions = np.arange(len(half_keys))
    pair_counts = np.searchsorted(doc_indices, doc_indices, "right") - positions - 1
    keys = mix64(
        np.repeat(mix64(half_keys), pair_counts)
        + half_keys[expand_ranges(positions + 1, pair_counts)]
    ).view(np.int64)
    pairs = pa.table({"key": keys, "owner": np.repeat(doc_indices, pair_counts)})
    bounds = pairs.group_by("key", use_threads=False).aggregate(
        [("owner", "min"), ("owner", "max")]
    )
    return pa.table(
        {
            "key": bounds["key"],
            "block": block["block"].take(bounds["owner_min"]),
            "weakest": block["strength"].take(bounds["owner_min"]),
            "strongest": block["strength"].take(bounds["owner_max"]),
        }
    )


def find_verified_edges(block: pa.Table, min_jaccard_percent: int) -> pa.Table:
    """Return edges ``(a, b)`` from each merged label to the minimum label in its component.

    Each query row (``seeks``) is verified by exact Jaccard similarity against the indexed rows
    (``hosts``) it shares an LSH bucket with. Pairs already in the same component are skipped, so a
    dense cluster costs about one comparison per document. Pairs are also pruned using an upper bound
    on their overlap: the number of the query's shingles found in any other indexed row. This avoids
    comparing most outliers against an entire cluster.
    """
    block = block.sort_by([("hosts", "descending"), ("doc_id", "ascending")])
    hashes, offsets = from_binary(block["shingles"], "u8")
    encoded = pa.array(hashes).dictionary_encode()
    shingles = encoded.indices.to_numpy()
    sizes = np.diff(offsets)
    half_keys = from_binary(block["halves"], "i8")[0].reshape(len(block), -1)
    num_indexed = np.count_nonzero(block["hosts"])
    initial_labels = block["label"].to_numpy()
    labels = initial_labels.copy()
    in_query = np.zeros(len(encoded.dictionary), bool)
    doc_freq = np.bincount(shingles[: offsets[num_indexed]], minlength=len(in_query))

    def meets_threshold(
        overlap: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= min_jaccard_percent * (
            sizes[candidates] + sizes[row] - overlap
        )

    for row in np.flatnonzero(block["seeks"]).tolist():
        query_shingles = shingles[offsets[row] : offsets[row + 1]]
        batch_size = 2
        max_overlap = np.count_nonzero(doc_freq[query_shingles] > (row < num_indexed))
        candidates = np.flatnonzero(labels[: min(row, num_indexed)] != labels[row])
        candidates = candidates[
            meets_threshold(np.minimum(sizes[candidates], max_overlap), row, candidates)
        ]
        match_counts = (half_keys[candidates] == half_keys[row]).sum(axis=1)
        pending = candidates[
            np.argsort(-match_counts)[: np.count_nonzero(match_counts >= 2)]
        ]
        in_query[query_shingles] = True
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = batch_size * 8
            is_shared = in_query.take(
                shingles.take(expand_ranges(offsets[batch], sizes[batch]))
            )
            overlap = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[batch])[:-1], dtype=np.int64
            )
            matches = batch[meets_threshold(overlap, row, batch)]
            if len(matches):
                labels_to_merge = labels[np.append(matches, row)]
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
                pending = pending[labels[pending] != labels[row]]
        in_query[query_shingles] = False

    _, first_rows = np.unique(initial_labels, return_index=True)
    changed_rows = first_rows[initial_labels[first_rows] != labels[first_rows]]
    return pa.table({"a": initial_labels[changed_rows], "b": labels[changed_rows]})
