"""Vectorized word tokenization and hashing for batches of texts within a Spark task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Tasks process texts in sub-batches of roughly this size to bound intermediate array sizes.
SUB_BATCH_BYTES = 1 << 19

SPACE = ord(" ")
# Byte translation tables that map every word delimiter to a space.
PRESERVE_CASE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWERCASE_TABLE = PRESERVE_CASE_TABLE.lower()

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = values + _GOLDEN_RATIO_64
    values ^= values >> 30
    values *= _MIX_A
    values ^= values >> 27
    values *= _MIX_B
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_by_weight(weights: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Split into index ranges whose weight, excluding the last element, is below ``limit``."""
    buckets = lengths_to_offsets(weights)[:-1] // limit
    return list(
        pairwise([*np.flatnonzero(np.diff(buckets, prepend=-1)).tolist(), len(weights)])
    )


def release_memory() -> None:
    """Release unused memory to the OS. Workers outlive tasks and would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_text_sub_batches(
    texts: pa.Array, target_bytes: int = SUB_BATCH_BYTES
) -> Iterator[pa.Array]:
    """Yield sub-batches of texts in order, without splitting any individual text."""
    for start, stop in split_by_weight(
        pc.binary_length(texts).to_numpy() + 1, target_bytes
    ):
        yield texts[start:stop]
    if texts.nbytes > SUB_BATCH_BYTES:
        release_memory()


def iter_sub_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SUB_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield sub-batches of rows in order, sized by the byte length of the ``text`` column."""
    for batch in batches:
        offset = 0
        for texts in iter_text_sub_batches(batch["text"], target_bytes):
            yield batch.slice(offset, len(texts))
            offset += len(texts)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each slice of ``values`` as binary, which Spark transfers much faster than arrays."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column without nulls into a flat array of values and row offsets."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. ``data`` holds the normalized texts, each followed by a space."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    word_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation: bytes = PRESERVE_CASE_TABLE) -> Words:
        empty = pa.scalar("", texts.type)
        space = pa.scalar(" ", texts.type)
        raw, text_offsets = from_binary(
            pc.binary_join_element_wise(texts, empty, space), "u1"
        )
        # The padding lets the last word be read eight bytes at a time.
        data = np.frombuffer(raw.tobytes().translate(translation) + b" " * 8, np.uint8)
        boundaries = np.flatnonzero(np.diff(data != SPACE, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.word_offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word."""
        return np.repeat(np.arange(len(self.word_offsets) - 1), self.counts())

    def leading_bytes(
        self, starts: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Read up to eight bytes at each start offset as a little-endian uint64."""
        windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        hashes = mix64(self.leading_bytes(self.starts, lengths)) + lengths.view(
            np.uint64
        )
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            extra_blocks = (lengths[long_words] - 1) // 8
            word_idx = np.repeat(long_words, extra_blocks)
            block_idx = expand_ranges(1, extra_blocks)
            blocks = self.leading_bytes(
                self.starts[word_idx] + 8 * block_idx, lengths[word_idx] - 8 * block_idx
            )
            block_hashes = mix64(mix64(blocks) + block_idx.view(np.uint64))
            hashes[long_words] += np.add.reduceat(
                block_hashes, lengths_to_offsets(extra_blocks)[:-1]
            )
        return hashes


def sequence_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Combine word hashes into a 64-bit hash for each short word sequence (n-gram)."""
    result = np.zeros(len(starts), np.uint64)
    for offset in range(lengths.max(initial=0)):
        combined = mix64(result ^ word_hashes.take(starts + offset, mode="clip"))
        np.copyto(result, combined, where=lengths > offset)
    return result
