"""Pack documents into training sequences with best-two-fit (Friesen and Langston, 1991).

Each sequence is filled greedily with the longest pieces that fit. Its shortest piece is then
swapped for the best-fitting pair of unpacked pieces, if that reduces the unused capacity.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loanrisk.llm.tokens import (
    GROUP_BYTES,
    SEQUENCE_TOKENS,
    Vocabulary,
    sort_longest_first,
    group_token_pieces,
)
from loanrisk.llm.words import to_binary, from_binary

_PACKED_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, sequence_id long, offset long, ids binary"
_ROWS_PER_BATCH = 256


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Bin-pack all documents into sequences of at most ``capacity`` tokens.

    Returns ``(doc_id, piece, start, length, sequence_id, offset, ids)`` for each piece, with
    ``ids`` encoded as little-endian uint32 bytes. Only documents longer than a sequence are split.
    Pieces in a sequence are contiguous from offset 0; sequence ids are unique but not consecutive.
    Token ids are shuffled once, into groups of about ``group_bytes`` of text that are packed
    independently.

    A null or empty text yields one piece containing only the end token. Identical texts are packed
    separately, and ties in piece length are broken by ``doc_id``. Rows with a null id are dropped
    and the rest are deduplicated by id. Other columns are ignored. Empty input returns no rows.
    """
    id_type = vocabulary.id_type

    def pack_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = sort_longest_first(batches)
        lengths = pieces["length"].to_pylist()
        sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
        first_id = pieces["group"][0].as_py() << 32
        for sequence_id, piece_indices in enumerate(
            best_two_fit(lengths, capacity), first_id
        ):
            offset = 0
            for index in piece_indices:
                sequence_ids[index], offsets[index] = sequence_id, offset
                offset += lengths[index]
        packed = pieces.append_column("sequence_id", [sequence_ids])
        for batch in packed.append_column("offset", [offsets]).to_batches(
            _ROWS_PER_BATCH
        ):
            token_ids, token_offsets = from_binary(batch["ids"], id_type)
            uint32_ids = to_binary(token_ids.astype("<u4"), token_offsets)
            yield batch.drop_columns(["group", "ids"]).append_column("ids", uint32_ids)

    return group_token_pieces(docs, vocabulary, capacity, group_bytes).applyInArrow(
        pack_group, _PACKED_PIECE_SCHEMA
    )


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield the piece indices of each sequence. Lengths must be between 1 and ``capacity``."""
    pool = _PiecePool(lengths)
    while pool.lengths:
        piece_indices, remaining = [], capacity
        while length := pool.longest_within(remaining):
            piece_indices.append(pool.take(length))
            remaining -= length
        shortest = lengths[piece_indices[-1]]
        if remaining and (
            pair := pool.best_pair(room=remaining + shortest, beat=shortest)
        ):
            pool.put_back(piece_indices.pop(), shortest)
            piece_indices += [pool.take(length) for length in pair]
        yield piece_indices


class _PiecePool:
    """Unpacked pieces, indexed by length."""

    def __init__(self, lengths: Sequence[int]):
        self._pieces: dict[int, list[int]] = defaultdict(list)
        for index in reversed(range(len(lengths))):
            self._pieces[lengths[index]].append(index)
        self.lengths = sorted(self._pieces)

    def take(self, length: int) -> int:
        index = self._pieces[length].pop()
        if not self._pieces[length]:
            del self.lengths[bisect_left(self.lengths, length)]
        return index

    def put_back(self, index: int, length: int) -> None:
        if not self._pieces[length]:
            insort(self.lengths, length)
        self._pieces[length].append(index)

    def longest_within(self, room: int) -> int:
        """Return the largest available length that fits in ``room``, or 0 if there is none."""
        num_fitting = bisect_right(self.lengths, room)
        return self.lengths[num_fitting - 1] if num_fitting else 0

    def best_pair(self, room: int, beat: int) -> tuple[int, int] | None:
        """Return the two piece lengths that best fill ``room``, if their sum exceeds ``beat``.

        Ties go to the most balanced pair, which saves short pieces for small gaps.
        """
        best = None
        for shorter in reversed(self.lengths[: bisect_right(self.lengths, room // 2)]):
            longer = self.longest_within(room - shorter)
            if longer + shorter > beat and (
                longer > shorter or len(self._pieces[shorter]) > 1
            ):
                best, beat = (longer, shorter), longer + shorter
                if beat == room:
                    break
        return best
