"""Read and write token ids as packed binary matrices that a trainer can memory-map.

Pieces are packed by best-fit-decreasing, using a segment tree to find the fullest sequence that
fits each piece (Ding et al., "Fewer Truncations Improve Language Modeling", 2024). Each packing
group becomes one shard of four NumPy files, named ``shard-<number>.<array>.npy``:

``input_ids``
    A matrix with one sequence per row, right-padded with the EOS id.
``cu_seqlens``
    The cumulative segment lengths of each row, starting with 0, concatenated across rows.
``position_resets``
    A bitmask over the matrix, packed row-wise by ``numpy.packbits``. A set bit marks the start of a
    segment, where position ids reset to 0.
``segments``
    The ``doc_id`` and ``piece`` of every segment, in row-major order.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from loanrisk.llm.corpus import DOC_ID
from loanrisk.llm.tokens import (
    GROUP_BYTES,
    SEQUENCE_TOKENS,
    Vocabulary,
    repartition_groups_evenly,
    sort_longest_first,
    group_token_pieces,
)
from loanrisk.llm.words import from_binary, lengths_to_offsets
from loanrisk.sources import files
from loanrisk.sources.stored import StoredOutput

TOKEN_FILES_DIR = "token_files"
ARRAY_NAMES = ("input_ids", "cu_seqlens", "position_resets", "segments")

_MANIFEST_SCHEMA = "shard int, sequences long, segments long, tokens long"
_SEQUENCE_SCHEMA = (
    "shard int, row int, input_ids array<int>, cu_seqlens array<int>, position_resets array<int>,"
    " doc_ids array<long>, pieces array<int>"
)
_SEGMENT_DTYPE = np.dtype([(DOC_ID, "<i8"), ("piece", "<i4")])
_ROWS_PER_BATCH = 512


def write_token_files(
    docs: DataFrame,
    vocabulary: Vocabulary,
    output: str,
    capacity: int = SEQUENCE_TOKENS,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Write all documents as packed shards under ``output``, and return one row per shard.

    Documents longer than ``capacity`` are split into pieces without losing tokens. Tasks write the
    files directly, so ``output`` must be on a shared filesystem supported by PyArrow. Task retries
    are idempotent, and existing shards are replaced only after all new shards are complete.

    A null or empty text yields one segment containing only the EOS id. Duplicate texts are packed
    separately, and ties in piece length are broken by ``doc_id``. Rows with a null id are dropped
    and the rest are deduplicated by id. Other columns are ignored. Empty input produces no shards.
    """
    spark = docs.sparkSession
    pad_id = vocabulary.end_id
    id_type = vocabulary.id_type
    with StoredOutput(spark, output, TOKEN_FILES_DIR).publish(
        capacity=capacity
    ) as folder:
        files.make_folder(spark, folder)
        uri = files.qualify_path(spark, folder)

        def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pieces = sort_longest_first(batches)
            shard = pieces["group"][0].as_py()
            arrays = _build_packed_arrays(pieces, capacity, pad_id, id_type)
            _save_shard(uri, shard, arrays)
            yield pa.record_batch(
                {
                    "shard": pa.array([shard], pa.int32()),
                    "sequences": [len(arrays["input_ids"])],
                    "segments": [len(pieces)],
                    "tokens": [pieces["length"].to_numpy().sum()],
                }
            )

        groups = group_token_pieces(docs, vocabulary, capacity, group_bytes)
        groups.applyInArrow(write_shard, _MANIFEST_SCHEMA).write.parquet(
            files.join(folder, "manifest")
        )
    return _read_manifest(spark, folder)


def read_token_files(spark: SparkSession, output: str) -> DataFrame:
    """Read the shards under ``output`` into a DataFrame with one row per sequence.

    Each row contains ``shard``, ``row``, the padded ``input_ids``, ``cu_seqlens``,
    ``position_resets`` as column indices, and the ``doc_ids`` and ``pieces`` of its segments.
    """
    folder = StoredOutput(spark, output, TOKEN_FILES_DIR).folder()
    uri = files.qualify_path(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["shard"].to_pylist():
                yield from _build_sequence_table(
                    shard, load_shard(uri, shard)
                ).to_batches(_ROWS_PER_BATCH)

    shards = _read_manifest(spark, folder).select("shard")
    return repartition_groups_evenly(shards, "shard", shards.count()).mapInArrow(
        read_shards, _SEQUENCE_SCHEMA
    )


def load_shard(folder_uri: str, shard: int) -> dict[str, np.ndarray]:
    """Load the four arrays of a shard. Does not require a Spark session."""
    filesystem, paths = _shard_paths(folder_uri, shard)
    arrays = {}
    for name, path in paths.items():
        with filesystem.open_input_file(path) as stream:
            arrays[name] = np.load(io.BytesIO(stream.read()))
    return arrays


def position_ids(position_resets: np.ndarray, capacity: int) -> np.ndarray:
    """Return each token's position within its segment. Padding continues the row's last segment."""
    columns = np.arange(capacity)
    starts = np.unpackbits(position_resets, axis=1, count=capacity) * columns
    return columns - np.maximum.accumulate(starts, axis=1)


def best_fit(lengths: Sequence[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Apply best-fit bin packing in input order and return the row and offset of each piece."""
    tree = _CapacitySegmentTree(capacity)
    rows, offsets = np.zeros((2, len(lengths)), np.int64)
    num_rows = 0
    for index, length in enumerate(lengths):
        if remaining := tree.tightest(length):
            row = tree.take(remaining)
        else:
            row = num_rows
            remaining = capacity
            num_rows = num_rows + 1
        rows[index], offsets[index] = row, capacity - remaining
        if remaining > length:
            tree.add(remaining - length, row)
    return rows, offsets


class _CapacitySegmentTree:
    """Segment tree that indexes partially filled rows by remaining capacity.

    Leaf r stores r if some row has exactly that much capacity left, and each internal node stores
    the maximum of its children. Lookups are O(log(capacity)) regardless of the number of rows.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._rows: list[list[int]] = [[] for _ in range(capacity)]

    def tightest(self, length: int) -> int:
        """Return the smallest remaining capacity that fits ``length``, or 0 if there is none."""
        if self._tree[1] < length:
            return 0
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        return node - self._leaves

    def add(self, remaining: int, row: int) -> None:
        if not self._rows[remaining]:
            self._set(remaining, remaining)
        self._rows[remaining].append(row)

    def take(self, remaining: int) -> int:
        if len(self._rows[remaining]) == 1:
            self._set(remaining, 0)
        return self._rows[remaining].pop()

    def _set(self, remaining: int, value: int) -> None:
        node = self._leaves + remaining
        self._tree[node] = value
        while node := node // 2:
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])


def _build_packed_arrays(
    pieces: pa.Table, capacity: int, pad_id: int, id_type: str
) -> dict[str, np.ndarray]:
    ids, bounds = from_binary(pieces["ids"], id_type)
    lengths = np.diff(bounds)
    rows, offsets = best_fit(lengths.tolist(), capacity)
    matrix = np.full((rows.max() + 1, capacity), pad_id, id_type)
    for row, offset, start, length in zip(rows, offsets, bounds, lengths):
        matrix[row, offset : offset + length] = ids[start : start + length]
    resets = np.zeros(matrix.shape, bool)
    resets[rows, offsets] = True

    order = np.lexsort((offsets, rows))
    segments = np.empty(len(order), _SEGMENT_DTYPE)
    for name in _SEGMENT_DTYPE.names:
        segments[name] = pieces[name].to_numpy()[order]
    row_starts = np.flatnonzero(offsets[order] == 0)
    return {
        "input_ids": matrix,
        "cu_seqlens": np.insert((offsets + lengths)[order], row_starts, 0).astype(
            "<i4"
        ),
        "position_resets": np.packbits(resets, axis=1),
        "segments": segments,
    }


def _build_sequence_table(shard: int, arrays: dict[str, np.ndarray]) -> pa.Table:
    def to_list_array(
        values: np.ndarray, lengths: np.ndarray, dtype: type = np.int32
    ) -> pa.Array:
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths).astype(np.int32), values.astype(dtype)
        )

    num_rows, capacity = arrays["input_ids"].shape
    reset_rows, reset_columns = np.nonzero(
        np.unpackbits(arrays["position_resets"], axis=1)
    )
    segment_counts = np.bincount(reset_rows, minlength=num_rows)
    return pa.table(
        {
            "shard": np.full(num_rows, shard, np.int32),
            "row": np.arange(num_rows, dtype=np.int32),
            "input_ids": to_list_array(
                arrays["input_ids"].ravel(), np.full(num_rows, capacity)
            ),
            "cu_seqlens": to_list_array(arrays["cu_seqlens"], segment_counts + 1),
            "position_resets": to_list_array(reset_columns, segment_counts),
            "doc_ids": to_list_array(
                arrays["segments"][DOC_ID], segment_counts, np.int64
            ),
            "pieces": to_list_array(arrays["segments"]["piece"], segment_counts),
        }
    )


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(files.join(folder, "manifest"))


def _shard_paths(folder_uri: str, shard: int) -> tuple[FileSystem, dict[str, str]]:
    # PyArrow expects the s3:// scheme rather than Hadoop's s3a://.
    filesystem, folder = FileSystem.from_uri(folder_uri.replace("s3a://", "s3://", 1))
    return filesystem, {
        name: f"{folder}/shard-{shard:07d}.{name}.npy" for name in ARRAY_NAMES
    }


def _save_shard(folder_uri: str, shard: int, arrays: dict[str, np.ndarray]) -> None:
    """Write each array to a temporary file and rename it, so task attempts never interleave writes."""
    filesystem, paths = _shard_paths(folder_uri, shard)
    for name, path in paths.items():
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        with filesystem.open_output_stream(temp_path) as stream:
            np.save(stream, arrays[name])
        filesystem.move(temp_path, path)
