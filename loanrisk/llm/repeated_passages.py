"""Passage-level deduplication of a corpus using content-defined chunking.

A rolling gear hash (Xia et al., 2014) is computed over each text. A chunk ends after every word
whose hash is the minimum in some window of neighbouring words, so boundaries depend only on local
context: an insertion moves only the boundaries next to it. A chunk is a duplicate if its digest
occurs in a document with a smaller id, or at least one passage length earlier in the same document,
so that a passage never counts as a duplicate of one it overlaps. Long runs of duplicate chunks are
removed.

Splitting at local minima rather than at a fixed bit pattern bounds the chunk length without making
any boundary depend on where the text starts. Every long passage therefore contains a run of whole
chunks that covers all but a few words at each end. Those words are resolved exactly by also hashing
the passage-length windows at the ends of each run, in both its own and its source documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate, batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from loanrisk.functions.reshape import explode_records
from loanrisk.llm.corpus import (
    DOC_ID,
    TEXT,
    join_results,
    broadcast_if_small,
    compact_partitions,
    estimate_file_count,
    select_id_and_text,
    deduplicate_by_id,
    sanitized_text,
    split_join_candidates,
    temp_column_name,
)
from loanrisk.llm.words import (
    SPACE,
    Words,
    mix64,
    lengths_to_offsets,
    sequence_hashes,
    iter_sub_batches,
    expand_ranges,
)
from loanrisk.sources.workspace import materialize

PASSAGE_WORDS = 50
MAX_CHUNK_WORDS = 8

# The 16-bit gear hash depends on the last 16 bytes, which span at most this many preceding words.
_GEAR_WORDS = 7
# Shorter chunks are hashed together with the preceding words to avoid chance matches.
_MIN_DIGEST_WORDS = 5
_PIECE_SCHEMA = (
    "doc_id long, first int, words int, digest long, source_id long, source_first int"
)
_SUB_BATCH_BYTES = 2 << 20
_FREQUENT_DIGEST_THRESHOLD = 4
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_REMOVAL_RESULT_TYPE = pa.struct(
    {TEXT: pa.string(), "removed_words": pa.int64(), "removed_spans": _SPANS_TYPE}
)

# Start word index, word count and digest of each piece (chunk or window) in a batch of texts.
_Pieces = tuple[np.ndarray, np.ndarray, np.ndarray]


def remove_repeated_passages(
    docs: DataFrame,
    passage_words: int = PASSAGE_WORDS,
    max_chunk_words: int = MAX_CHUNK_WORDS,
) -> DataFrame:
    """Remove repeated passages from ``text``, and add ``removed_words`` and ``removed_spans``.

    For a passage of at least ``passage_words``, the first occurrence in the document with the
    smallest id is kept and all others are removed. Shorter passages are kept, unless together they
    form a run of that length. Matching is case-sensitive and ignores whitespace between words.
    Spans are zero-based character offsets into the original text. If a passage ends with the same
    word repeated, a few of those repetitions may remain.

    Null, empty and short texts are unchanged. A long duplicate of an earlier text becomes empty.
    Rows with a null id are dropped and the rest are deduplicated by id. Existing columns with the
    output names are overwritten. Empty input returns no rows.
    """
    deduplicated, removal_col = _deduplicate_passages(
        docs, passage_words, max_chunk_words
    )
    output_columns = {
        name: F.col(removal_col)[name] for name in ("removed_words", "removed_spans")
    }
    return deduplicated.withColumns(output_columns).drop(removal_col)


def drop_repeated_passages(
    docs: DataFrame,
    passage_words: int = PASSAGE_WORDS,
    max_chunk_words: int = MAX_CHUNK_WORDS,
) -> DataFrame:
    """Like ``remove_repeated_passages``, but adds no columns and drops the documents it empties."""
    deduplicated, removal_col = _deduplicate_passages(
        docs, passage_words, max_chunk_words
    )
    return deduplicated.where(
        (F.col(removal_col)["removed_words"] == 0) | F.col(TEXT).rlike(r"\S")
    ).drop(removal_col)


def _deduplicate_passages(
    docs: DataFrame, passage_words: int, max_chunk_words: int
) -> tuple[DataFrame, str]:
    """Remove repeated spans, and return the result and the name of its removal details column.

    Texts not involved in any duplicate are filtered out before both joins to avoid shuffling them.
    """
    min_run_words = min_shared_run_words(passage_words, max_chunk_words)
    margin = _GEAR_WORDS + max_chunk_words
    docs = deduplicate_by_id(docs)
    texts = select_id_and_text(docs)
    num_files = estimate_file_count(docs)
    chunks = _find_repeated_pieces(
        texts,
        lambda words, batch: split_into_chunks(words, max_chunk_words),
        passage_words,
    )
    runs = _runs(chunks).where(F.expr("stop - first") >= min_run_words)
    runs = materialize(compact_partitions(runs, num_files), "repeated-runs")

    regions = materialize(
        compact_partitions(
            _find_boundary_regions(runs, passage_words, margin), num_files
        ),
        "zones",
    )
    candidate_texts, _ = split_join_candidates(texts, regions)
    windows = _find_repeated_pieces(
        candidate_texts.join(regions, DOC_ID),
        lambda words, batch: _hash_windows(
            words, batch["zones"], passage_words, margin
        ),
        passage_words,
    )
    long_runs = runs.where(F.expr("stop - first") >= passage_words).select(
        DOC_ID, "first", "stop"
    )
    spans = long_runs.union(windows.select(long_runs.columns))
    removal_col = temp_column_name()
    bounds = F.flatten(F.sort_array(F.collect_set(F.array("first", "stop"))))
    spans_by_doc = compact_partitions(
        _merge_spans(spans).groupBy(DOC_ID).agg(bounds.alias(removal_col)), num_files
    )
    spans_by_doc = broadcast_if_small(
        spans_by_doc, "stretches", F.size(removal_col) / 2
    )
    candidate_docs, unchanged_docs = split_join_candidates(docs, spans_by_doc)
    empty_result = F.struct(F.lit(None), F.lit(0), F.array()).cast(
        from_arrow_type(_REMOVAL_RESULT_TYPE)
    )
    return (
        _remove_marked_spans(
            join_results(candidate_docs, spans_by_doc), removal_col
        ).unionByName(unchanged_docs.withColumn(removal_col, empty_result)),
        removal_col,
    )


def _remove_marked_spans(docs: DataFrame, removal_col: str) -> DataFrame:
    """Remove the spans listed in ``removal_col``, and overwrite it with the removal details."""

    @F.arrow_udf(from_arrow_type(_REMOVAL_RESULT_TYPE))
    def remove_spans(texts: pa.Array, bounds: pa.Array) -> pa.Array:
        results = (
            _remove_spans_from_text(text.as_py(), word_bounds.as_py())
            for text, word_bounds in zip(texts, bounds)
        )
        return pa.array(results, _REMOVAL_RESULT_TYPE, size=len(texts))

    # Send only the texts that change to Python. Marking the UDF nondeterministic stops a
    # downstream filter from evaluating it again.
    result = remove_spans.asNondeterministic()(
        F.when(F.isnotnull(removal_col), sanitized_text()), removal_col
    )
    new_text = F.coalesce(F.col(removal_col)[TEXT], F.col(TEXT))
    return docs.withColumn(removal_col, result).withColumn(TEXT, new_text)


def min_shared_run_words(passage_words: int, max_chunk_words: int) -> int:
    """Return the minimum number of words in matching whole chunks when texts share a passage."""
    min_run_words = passage_words - _GEAR_WORDS - 2 * max_chunk_words + 1
    if not 1 <= max_chunk_words <= min_run_words:
        raise ValueError("a passage must be at least three chunks and six words long")
    return min_run_words


def split_into_chunks(words: Words, max_chunk_words: int) -> _Pieces:
    """Return the start word index, word count and 64-bit digest of every chunk in the texts."""
    text_indices = words.owners()
    is_chunk_end = np.diff(text_indices, append=-1) != 0
    if len(text_indices) >= max_chunk_words:
        min_offsets = sliding_window_view(gear_hashes(words), max_chunk_words).argmin(
            axis=1
        )
        valid_windows = np.flatnonzero(
            text_indices[: len(min_offsets)] == text_indices[max_chunk_words - 1 :]
        )
        is_chunk_end[valid_windows + min_offsets[valid_windows]] = True
    stops = np.flatnonzero(is_chunk_end) + 1
    lengths = np.diff(stops, prepend=0)
    text_starts = words.word_offsets[text_indices[stops - 1]]
    digest_starts = np.maximum(
        stops - np.maximum(lengths, _MIN_DIGEST_WORDS), text_starts
    )
    return (
        stops - lengths,
        lengths,
        sequence_hashes(words.hashes(), digest_starts, stops - digest_starts),
    )


def gear_hashes(words: Words) -> np.ndarray:
    """Compute ``h = (h << 1) + gear[byte]`` at each word's end, with single spaces between words.

    The recurrence equals the sum of the last 16 table entries, each shifted by its lag. It is
    vectorised over all bytes by doubling the number of summed entries at each step.
    """
    gear = mix64(np.arange(256, dtype=np.uint64)).astype(np.uint16)
    keep_mask = words.data != SPACE
    keep_mask[words.ends] = True
    hashes = gear.take(words.data[keep_mask])
    for lag in (1, 2, 4, 8):
        hashes[lag:] += hashes[:-lag] << lag
    return hashes[lengths_to_offsets(words.ends - words.starts + 1)[1:] - 2]


def _hash_windows(
    words: Words, regions: pa.Array, passage_words: int, margin: int
) -> _Pieces:
    """Hash the passage-length windows starting 0 to ``margin`` words after each region start."""
    region_starts = regions.flatten().to_numpy()
    text_indices = np.repeat(
        np.arange(len(regions)), regions.value_lengths().to_numpy() * (margin + 1)
    )
    local_starts = expand_ranges(region_starts, np.full(len(region_starts), margin + 1))
    in_bounds = (local_starts >= 0) & (
        local_starts + passage_words <= words.counts()[text_indices]
    )
    starts = np.unique((words.word_offsets[text_indices] + local_starts)[in_bounds])
    lengths = np.full(len(starts), passage_words)
    return starts, lengths, sequence_hashes(words.hashes(), starts, lengths)


def _find_repeated_pieces(
    texts: DataFrame,
    extract_pieces: Callable[[Words, pa.RecordBatch], _Pieces],
    passage_words: int,
) -> DataFrame:
    """Return ``(doc_id, first, stop, source_id, shift)`` for each duplicate piece.

    The source occurrence starts at word ``first + shift`` of ``source_id``. It is either in an
    earlier document or at least ``passage_words`` earlier in the same one.

    A piece that is frequent within its sub-batch has its source resolved locally and is shuffled
    without its digest. This limits skew: however frequent a passage is, only a few documents per
    sub-batch are shuffled by its digest.
    """

    def hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_sub_batches(batches, _SUB_BATCH_BYTES):
            words = Words.of(batch[TEXT])
            starts, lengths, digests = extract_pieces(words, batch)
            text_indices = words.owners()[starts]
            doc_ids = batch[DOC_ID].to_numpy()[text_indices]
            local_starts = (starts - words.word_offsets[text_indices]).astype(np.int32)
            order = np.argsort(doc_ids, kind="stable")
            source_indices = order[
                pc.index_in(digests, pa.array(digests[order])).to_numpy()
            ]
            is_frequent = (
                np.bincount(source_indices)[source_indices] > _FREQUENT_DIGEST_THRESHOLD
            )
            needs_global_lookup = ~is_frequent | (doc_ids[source_indices] == doc_ids)
            yield pa.record_batch(
                {
                    DOC_ID: doc_ids,
                    "first": local_starts,
                    "words": lengths.astype(np.int32),
                    "digest": np.where(
                        needs_global_lookup, digests.view(np.int64), doc_ids
                    ),
                    "source_id": pa.array(
                        doc_ids[source_indices], mask=needs_global_lookup
                    ),
                    "source_first": pa.array(
                        local_starts[source_indices], mask=needs_global_lookup
                    ),
                }
            )

    digest_window = Window.partitionBy("digest").orderBy(DOC_ID, "first")
    digest_window = digest_window.rowsBetween(Window.unboundedPreceding, 0)
    source_id = F.coalesce("source_id", F.first(DOC_ID).over(digest_window))
    source_first = F.coalesce("source_first", F.first("first").over(digest_window))
    pieces = texts.mapInArrow(hash_pieces, _PIECE_SCHEMA).select(
        DOC_ID,
        "first",
        (F.col("first") + F.col("words")).alias("stop"),
        source_id.alias("source_id"),
        (source_first - F.col("first")).alias("shift"),
    )
    return pieces.where(
        (F.col("source_id") < F.col(DOC_ID)) | (F.col("shift") <= -passage_words)
    )


def _runs(chunks: DataFrame) -> DataFrame:
    """Group adjacent chunks into runs, with one row per run and source giving that source's span.

    Gaps and islands: chunks are in one run if the same number of non-duplicate words precede them.
    """
    cumulative_window = (
        Window.partitionBy(DOC_ID)
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    run_window = Window.partitionBy(DOC_ID, "run")
    return (
        chunks.withColumn(
            "run", F.col("stop") - F.sum(F.expr("stop - first")).over(cumulative_window)
        )
        .groupBy(DOC_ID, "run", "source_id", "shift")
        .agg(F.min("first").alias("part_first"), F.max("stop").alias("part_stop"))
        .withColumns(
            {
                "first": F.min("part_first").over(run_window),
                "stop": F.max("part_stop").over(run_window),
            }
        )
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans, so that each removed range is a single row."""
    doc_window = Window.partitionBy(DOC_ID).orderBy("first")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_start = F.when(
        F.coalesce(prev_max_stop, F.lit(-1)) < F.col("first"), F.col("first")
    )
    return (
        spans.withColumn("opening", merged_start)
        .select(DOC_ID, F.max("opening").over(doc_window).alias("first"), "stop")
        .groupBy(DOC_ID, "first")
        .agg(F.max("stop").alias("stop"))
    )


def _find_boundary_regions(
    runs: DataFrame, passage_words: int, margin: int
) -> DataFrame:
    """Collect start offsets for windows crossing each run's ends, in its document and sources."""
    head = F.col("first") - margin
    tail = F.col("stop") - passage_words
    shift = F.col("shift")
    regions = [
        (DOC_ID, head),
        (DOC_ID, tail),
        (
            "source_id",
            F.when(F.col("part_first") < F.col("first") + passage_words, head + shift),
        ),
        ("source_id", F.when(F.col("part_stop") > tail, tail + shift)),
    ]
    exploded = runs.select(
        explode_records(
            {DOC_ID: F.col(id_col), "zone": start} for id_col, start in regions
        )
    )
    return (
        exploded.dropna()
        .distinct()
        .groupBy(DOC_ID)
        .agg(F.collect_list("zone").alias("zones"))
    )


def _remove_spans_from_text(
    text: str | None, word_bounds: list[int] | None
) -> tuple[str | None, int, list]:
    """Remove the given word ranges and their trailing whitespace.

    Returns the remaining text, the number of words removed and the removed character spans.
    """
    if text is None:
        return None, 0, []
    raw = text.encode()
    words = Words.of(pa.array([text]))
    is_removed = np.zeros(len(words.starts), bool)
    for first, stop in batched(word_bounds, 2):
        is_removed[first:stop] = True
    transitions = np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
    split_offsets = [0, *np.append(words.starts, len(raw))[transitions], len(raw)]
    parts = [raw[start:stop].decode() for start, stop in pairwise(split_offsets)]
    spans = batched(accumulate(map(len, parts[:-1])), 2)
    return "".join(parts[::2]), int(is_removed.sum()), list(spans)
