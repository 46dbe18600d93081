"""Benchmark decontamination: detect exact and approximate matches of benchmark text in documents.

By the q-gram lemma (Jokinen and Ukkonen, 1991), a text within k edits of a passage of m characters
shares at least m + 1 - (k + 1) q of its q-grams. These lie on at most k + 1 adjacent diagonals,
where a diagonal is the position in the text minus the position in the passage. Shared q-grams are
therefore counted in overlapping bands of diagonals (Rasmussen, Stoye and Myers, 2006), and only
bands that reach the threshold are aligned. The filter has no false negatives within k edits.
"""

from __future__ import annotations

import math
import sys
import unicodedata
import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.corpus import (
    DOC_ID,
    TEXT,
    join_results,
    broadcast_if_small,
    select_id_and_text,
    deduplicate_by_id,
    sanitized_text,
)
from loanrisk.llm.words import (
    SPACE,
    lengths_to_offsets,
    split_by_weight,
    iter_sub_batches,
    expand_ranges,
)
from loanrisk.sources.workspace import materialize

ITEM_ID = "item_id"
# Benchmark characters indexed and broadcast per block. Each block requires a scan of the corpus.
BLOCK_CHARS = 2_000_000

_MATCH_SCHEMA = (
    "doc_id long, item_id long, passage int, start long, end long, edits int"
)
_SUB_BATCH_BYTES = 1 << 18
_HITS_AT_ONCE = 1_000_000
_ALIGNMENT_BATCH_SIZE = 2_048
# Padding between documents. Outside the Unicode range, so it never matches a real character.
_PAD_CODE_POINT = sys.maxunicode + 1
# The 32-bit golden-ratio constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class MatchRule:
    """Settings for matching benchmark text. Case and whitespace are always normalized.

    Each item is split into passages: equal-sized chunks of at most ``passage_chars`` and, numbered
    after them, sliding windows of ``window_chars`` at most ``window_stride`` apart. A passage may
    differ by ``edit_percent`` edits per 100 characters. If a whole item is within that limit, so is
    one of its chunks. Any verbatim excerpt of ``window_chars + window_stride - 1`` characters
    contains a full window and is therefore always detected. ``max_q`` only affects performance.

    Items shorter than ``min_chars`` must match exactly and on word boundaries, because fuzzy
    matching would give false positives. If they also have fewer than ``min_words`` words, even an
    exact match is uninformative and they are skipped. Each CJK character counts as one word.
    """

    edit_percent: int = 10
    passage_chars: int = 256
    min_chars: int = 30
    max_q: int = 8
    window_chars: int = 48
    window_stride: int = 12
    min_words: int = 3

    def __post_init__(self):
        if not 0 <= self.edit_percent < 50:
            raise ValueError("edit_percent must be from 0 to 49")
        if min(self.passage_chars, self.min_chars, self.min_words, self.max_q) < 1:
            raise ValueError(
                "passage_chars, min_chars, min_words and max_q must be positive"
            )
        if not 1 <= self.window_stride <= self.window_chars:
            raise ValueError("window_stride must be from 1 to window_chars")


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return ``(doc_id, item_id, passage, start, end, edits)`` per document and matched passage.

    ``start`` and ``end`` are zero-based character offsets of the match with the fewest edits; ties
    go to the earliest match. Documents are scanned whole, in their existing partitions. A window is
    omitted if the document also matches every chunk that the window overlaps.

    Null and empty texts in either input never match. Items are deduplicated, and items with a null
    id are still searched for. Documents are deduplicated by id, and those with a null id are
    dropped. Other columns are ignored. The result is empty if either input is empty. A warning
    reports how many items the rule skipped as too short.
    """
    return _find_matches(deduplicate_by_id(docs), benchmark, rule, block_chars)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``matches`` array, sorted by position, to each document.

    Nulls and duplicates are handled as in ``find_benchmark_matches``. Existing columns with the
    output names are overwritten.
    """
    docs = deduplicate_by_id(docs)
    match = F.struct("start", "end", ITEM_ID, "passage", "edits")
    matches = _find_matches(docs, benchmark, rule, BLOCK_CHARS)
    doc_matches = matches.groupBy(DOC_ID).agg(
        F.sort_array(F.collect_list(match)).alias("matches")
    )
    joined = join_results(
        docs, broadcast_if_small(doc_matches, "matches", F.size("matches"))
    )
    return joined.withColumns(
        {
            "contaminated": F.isnotnull("matches"),
            "matches": F.coalesce("matches", F.array()),
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop documents that contain benchmark text and return the rest unchanged.

    Nulls and duplicates are handled as in ``find_benchmark_matches``.
    """
    docs = deduplicate_by_id(docs)
    contaminated_ids = (
        _find_matches(docs, benchmark, rule, BLOCK_CHARS).select(DOC_ID).distinct()
    )
    return docs.join(
        broadcast_if_small(contaminated_ids, "contaminated"), DOC_ID, "left_anti"
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule, block_chars: int
) -> DataFrame:
    items = benchmark.select(
        F.col(ITEM_ID).cast("long").alias(ITEM_ID), sanitized_text()
    ).distinct()
    num_blocks = math.ceil(
        (items.agg(F.sum(F.length(TEXT) + 1)).first()[0] or 1) / block_chars
    )
    block_matches, num_skipped = [], 0
    for block in range(num_blocks):
        rows = items.filter(
            F.pmod(F.xxhash64(ITEM_ID, TEXT), F.lit(num_blocks)) == block
        ).collect()
        passage_index = _PassageIndex(
            [row[0] for row in rows], [row[1] for row in rows], rule
        )
        num_skipped += passage_index.skipped_items
        # Use cloudpickle: a plain broadcast pickles classes by reference, which fails on executors
        # that do not have this package installed.
        index_bc = docs.sparkSession.sparkContext.broadcast(
            cloudpickle.dumps(passage_index)
        )

        def scan(
            batches: Iterator[pa.RecordBatch], index_bc=index_bc
        ) -> Iterator[pa.RecordBatch]:
            yield from map(
                cloudpickle.loads(index_bc.value).find_in,
                iter_sub_batches(batches, _SUB_BATCH_BYTES),
            )

        block_matches.append(
            materialize(
                select_id_and_text(docs).mapInArrow(scan, _MATCH_SCHEMA), "matches"
            )
        )
        index_bc.unpersist()
    if num_skipped:
        limits = f"under {rule.min_chars} characters and under {rule.min_words} words"
        warnings.warn(
            f"skipped {num_skipped} benchmark item(s) of {limits}", stacklevel=3
        )
    return reduce(DataFrame.union, block_matches)


def _is_wide_letter(char: str) -> bool:
    return char.isalpha() and unicodedata.east_asian_width(char) == "W"


def _word_count(text: str) -> int:
    spaced = "".join(f" {char} " if _is_wide_letter(char) else char for char in text)
    return len(spaced.split())


def _splits_word(codes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether the character at each position is in the same word as the previous one."""
    unique_codes, inverse = np.unique(
        codes[np.stack([positions - 1, positions])], return_inverse=True
    )
    chars = (
        " " if code == _PAD_CODE_POINT else chr(code) for code in unique_codes.tolist()
    )
    is_word_char = [
        unicodedata.category(char)[0] in "LMN" and not _is_wide_letter(char)
        for char in chars
    ]
    return np.array(is_word_char, bool)[inverse].reshape(2, len(positions)).all(axis=0)


def _gram_hashes(codes: np.ndarray, q: int) -> np.ndarray:
    num_grams = max(len(codes) - q + 1, 0)
    hashes = np.zeros(num_grams, np.uint32)
    for offset in range(q):
        hashes += codes[offset : offset + num_grams]
        hashes *= _HASH_MULTIPLIER
    return hashes


class _GramIndex:
    """Hash-based inverted index from q-grams to their positions in a set of passages.

    Hash collisions can only increase hit counts, so they never cause false negatives.
    """

    def __init__(self, hashes: np.ndarray, passages: np.ndarray, positions: np.ndarray):
        bits = min((16 * len(hashes)).bit_length(), 24)
        self._shift = 32 - bits
        order = np.argsort(hashes, kind="stable")
        self.passages = passages[order]
        self.places = positions[order].astype(np.int32)
        self.most_grams = int(positions.max()) + 1
        bucket_sizes = np.bincount(hashes >> self._shift, minlength=1 << bits)
        self._used = bucket_sizes > 0
        self._offsets = lengths_to_offsets(bucket_sizes).astype(np.int32)

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the positions that hit a non-empty bucket, with each bucket's offset and size."""
        buckets = hashes >> self._shift
        positions = np.flatnonzero(self._used.take(buckets))
        buckets = buckets.take(positions)
        offsets = self._offsets.take(buckets)
        return positions, offsets, self._offsets.take(buckets + 1) - offsets


class _PassageIndex:
    """Searchable passages of one block of benchmark items, with q-gram indexes for each q used."""

    def __init__(self, item_ids: list[int | None], texts: list[str], rule: MatchRule):
        self._folding = _build_normalization_table()
        texts = [" ".join(text.split()) for text in texts]
        items = [self._folded(text)[0] for text in texts]
        item_lengths = np.array([len(item) for item in items], np.int64)
        is_short = item_lengths < rule.min_chars
        chunk_counts = -(-item_lengths // rule.passage_chars)
        chunk_counts[is_short] = [
            _word_count(texts[i]) >= rule.min_words for i in np.flatnonzero(is_short)
        ]
        self.skipped_items = int(np.count_nonzero(item_lengths[chunk_counts == 0]))
        max_starts = item_lengths - rule.window_chars
        window_counts = np.where(
            ~is_short & (max_starts > 0), -(-max_starts // rule.window_stride) + 1, 0
        )
        item_idx = np.repeat(np.arange(len(items)), chunk_counts + window_counts)
        self._numbers = expand_ranges(0, chunk_counts + window_counts)
        item_length = item_lengths[item_idx]
        num_chunks = chunk_counts[item_idx]
        self._is_window = self._numbers >= num_chunks
        start, end = (
            item_length * (self._numbers + step) // num_chunks for step in (0, 1)
        )
        window_start = np.minimum(
            (self._numbers - num_chunks) * rule.window_stride, max_starts[item_idx]
        )
        start = np.where(self._is_window, window_start, start)
        end = np.where(self._is_window, window_start + rule.window_chars, end)
        # Indices of the chunks that contain each passage's first and last character.
        self._first_parts, self._last_parts = (
            np.arange(len(item_idx))
            - self._numbers
            + (stop * num_chunks - 1) // item_length
            for stop in (start + 1, end)
        )

        self._item_ids = pa.array(item_ids, pa.int64()).take(item_idx)
        self._codes = np.concatenate([np.empty(0, np.uint32), *items])
        self._starts = lengths_to_offsets(item_lengths)[item_idx] + start
        self._lengths = end - start
        self._is_short = is_short[item_idx]
        self._budgets = np.where(
            self._is_short, 0, self._lengths * rule.edit_percent // 100
        )
        self._gap = int(self._budgets.max(initial=1)) + 1
        # Use a smaller q for short passages to keep the hit threshold above 1/16 of their length.
        q_values = np.minimum(
            (self._lengths - self._lengths // 16) // (self._budgets + 1), rule.max_q
        )
        self._bounds = self._lengths + 1 - (self._budgets + 1) * q_values
        # Index windows separately from chunks, whose larger edit budgets need wider bands. Short
        # items are also separate: in a wide band, a mid-word match could mask a whole-word match.
        self._indexes = [
            self._index(np.flatnonzero(type_mask & (q_values == q)), q)
            for type_mask in (
                ~(self._is_window | self._is_short),
                self._is_window,
                self._is_short,
            )
            for q in set(q_values[type_mask].tolist())
        ]

    def _index(self, passages: np.ndarray, q: int) -> tuple[_GramIndex, int, int]:
        """Build a q-gram index of the passages. Return it with q and its strip width in diagonals."""
        gram_counts = self._lengths[passages] - q + 1
        hashes = _gram_hashes(self._codes, q)[
            expand_ranges(self._starts[passages], gram_counts)
        ]
        # A band spans two adjacent strips, so any budget + 1 consecutive diagonals fit in one band.
        strip_width = int(self._budgets[passages].max(initial=1))
        return (
            _GramIndex(
                hashes, np.repeat(passages, gram_counts), expand_ranges(0, gram_counts)
            ),
            q,
            strip_width,
        )

    def _folded(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return case- and whitespace-normalized code points and a mask dropping repeated spaces."""
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        codes = codes + self._folding.take(codes, mode="clip")
        keep_mask = np.ones(len(codes), bool)
        keep_mask[1:] = (codes[1:] != SPACE) | (codes[:-1] != SPACE)
        return codes, keep_mask

    def find_in(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Search a batch of documents, concatenated with padding longer than any edit budget."""
        texts = batch[TEXT].to_pylist()
        pad_length = self._gap
        doc_lengths = np.array([len(text) for text in texts], np.int64)
        pad_starts = lengths_to_offsets(doc_lengths + pad_length)
        codes, keep_mask = self._folded(("\0" * pad_length).join(["", *texts, ""]))
        codes[expand_ranges(pad_starts, np.full(len(pad_starts), pad_length))] = (
            _PAD_CODE_POINT
        )
        codes = codes[keep_mask]

        matches = [np.empty((4, 0), np.int64)]
        hashes = {q: _gram_hashes(codes, q) for q in {q for _, q, _ in self._indexes}}
        for index, q, strip_width in self._indexes:
            passages, diagonals = self._bands(hashes[q], index, strip_width)
            for offset in range(0, len(passages), _ALIGNMENT_BATCH_SIZE):
                band_slice = slice(offset, offset + _ALIGNMENT_BATCH_SIZE)
                alignments = self._align(
                    codes, passages[band_slice], diagonals[band_slice], strip_width
                )
                is_match = alignments[0] <= self._budgets[passages[band_slice]]
                short_idx = np.flatnonzero(
                    is_match & self._is_short[passages[band_slice]]
                )
                for boundary in alignments[1:, short_idx]:
                    is_match[short_idx] &= ~_splits_word(codes, boundary)
                matches.append(
                    np.vstack([passages[band_slice], alignments])[:, is_match]
                )
        passages, edits, starts, ends = np.concatenate(matches, axis=1)

        raw_positions = np.flatnonzero(keep_mask)
        midpoints = raw_positions.take((starts + ends) // 2, mode="clip")
        doc_idx = np.searchsorted(
            pad_starts[1:-1] + pad_length // 2, midpoints, "right"
        )
        starts = np.maximum(
            raw_positions.take(starts, mode="clip") - pad_starts[doc_idx] - pad_length,
            0,
        )
        ends = np.minimum(
            raw_positions.take(ends - 1, mode="clip")
            + 1
            - pad_starts[doc_idx]
            - pad_length,
            doc_lengths[doc_idx],
        )
        order = np.lexsort((ends, starts, edits))
        best_idx = order[
            np.unique(
                (doc_idx * len(self._starts) + passages)[order], return_index=True
            )[1]
        ]
        best_idx = best_idx[
            ~self._within_found_parts(doc_idx[best_idx], passages[best_idx])
        ]
        return pa.record_batch(
            {
                DOC_ID: batch[DOC_ID].take(doc_idx[best_idx]),
                ITEM_ID: self._item_ids.take(passages[best_idx]),
                "passage": self._numbers[passages[best_idx]].astype(np.int32),
                "start": starts[best_idx],
                "end": ends[best_idx],
                "edits": edits[best_idx].astype(np.int32),
            }
        )

    def _within_found_parts(
        self, doc_idx: np.ndarray, passages: np.ndarray
    ) -> np.ndarray:
        """Return a mask of redundant window matches, whose overlapping chunks all matched too.

        The matches must be sorted by document, then passage.
        """
        base_key = doc_idx * len(self._starts)
        first_key = base_key + self._first_parts[passages]
        last_key = base_key + self._last_parts[passages]
        left, right = np.searchsorted(base_key + passages, [first_key, last_key + 1])
        return self._is_window[passages] & (right - left == last_key + 1 - first_key)

    def _bands(
        self, hashes: np.ndarray, index: _GramIndex, strip_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the passage and first diagonal of each band that meets the q-gram threshold."""
        max_span = index.most_grams + 2 * strip_width
        num_strips = (len(hashes) + max_span) // strip_width + 2
        candidates = [np.empty(0, np.int64)]
        positions, offsets, counts = index.look_up(hashes)
        for start, stop in split_by_weight(counts, _HITS_AT_ONCE):
            # Overlap the ranges by the longest possible match so each match fits entirely in one.
            stop = np.searchsorted(positions, positions[stop - 1] + max_span)
            entries = expand_ranges(offsets[start:stop], counts[start:stop])
            diagonals = np.repeat(positions[start:stop] + max_span, counts[start:stop])
            diagonals -= index.places.take(entries)
            strip_keys = (
                index.passages.take(entries) * num_strips + diagonals // strip_width
            )
            strip_keys, hit_counts = np.unique(strip_keys, return_counts=True)
            thresholds = self._bounds.take(strip_keys // num_strips)
            # Include the band that ends in this strip, even if its first strip has no hits.
            candidates.append(strip_keys[hit_counts >= thresholds] - 1)
            hit_counts[:-1] += hit_counts[1:] * (np.diff(strip_keys) == 1)
            candidates.append(strip_keys[hit_counts >= thresholds])
        passages, band = np.divmod(np.unique(np.concatenate(candidates)), num_strips)
        return passages, band * strip_width - max_span

    def _align(
        self,
        codes: np.ndarray,
        passages: np.ndarray,
        diagonals: np.ndarray,
        strip_width: int,
    ) -> np.ndarray:
        """Return the edit distance, start and end of each full passage's best banded alignment.

        Each DP cell encodes ``edits * width + starting column``, so a single minimum tracks both.
        """
        width = 2 * strip_width
        lengths = self._lengths[passages]
        rows = np.arange(lengths.max())
        columns = np.arange(width)
        text = codes.take(
            diagonals[:, None] + np.arange(len(rows) + width), mode="clip"
        )
        patterns = self._codes.take(self._starts[passages, None] + rows, mode="clip")
        insertion_costs = columns * width
        last_rows = set((lengths - 1).tolist())
        costs = np.tile(columns, (len(passages), 1))
        final_costs = np.empty_like(costs)
        for row in rows.tolist():
            next_costs = costs + width * (
                text[:, row : row + width] != patterns[:, row, None]
            )
            np.minimum(next_costs[:, :-1], costs[:, 1:] + width, out=next_costs[:, :-1])
            costs = (
                np.minimum.accumulate(next_costs - insertion_costs, axis=1)
                + insertion_costs
            )
            if row in last_rows:
                np.copyto(final_costs, costs, where=(lengths == row + 1)[:, None])
        edits, start_col = np.divmod(final_costs.min(axis=1), width)
        return np.stack(
            [
                edits,
                diagonals + start_col,
                diagonals + final_costs.argmin(axis=1) + lengths,
            ]
        )


def _build_normalization_table() -> np.ndarray:
    """Build a table of code point deltas that lowercase letters and map whitespace to a space.

    Only the first two Unicode planes are needed, as they contain all cased letters and whitespace.
    """
    characters = map(chr, range(0x20000))
    normalized = [
        SPACE if char.isspace() else ord(char.lower()[0]) for char in characters
    ]
    return np.array(normalized, np.uint32) - np.arange(len(normalized), dtype=np.uint32)
