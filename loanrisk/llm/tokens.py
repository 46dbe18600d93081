"""Tokenize documents into pieces and partition them into groups that a single task can pack."""

from __future__ import annotations

import math
import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanrisk.llm.corpus import DOC_ID, TEXT, select_id_and_text, deduplicate_by_id
from loanrisk.llm.words import (
    to_binary,
    from_binary,
    lengths_to_offsets,
    release_memory,
    iter_sub_batches,
    expand_ranges,
    iter_text_sub_batches,
)

DEFAULT_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2_048
# Target bytes of text per packing group. Larger groups need less padding but more memory.
GROUP_BYTES = 32 << 20
# Maximum number of shuffle partitions. A task with several groups processes them sequentially.
MAX_TASKS = 32_768

_ROW_OVERHEAD_BYTES = 128
_SUB_BATCH_BYTES = 8 << 20
_TOKENIZER_CALL_BYTES = 16 << 10
_MAX_CACHE_BYTES = 64 << 20
# ASCII and Latin-1 letters, and punctuation that cannot start a contraction or special token.
_PLAIN_LETTERS = ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_PUNCTUATION = punctuation.translate(str.maketrans("", "", "'<[_"))
_PLAIN_WORD_PATTERN = f"^[{_PLAIN_LETTERS}]+$"
# Used to check that per-word encoding matches full-text encoding for a tokenizer.
_PROBE_TEXT = f" It's  a\tTest,\r\n\nof 12 3 . É\v\fNew York. ' s {_PLAIN_LETTERS}{_PLAIN_PUNCTUATION} "


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer serialized as ``tokenizers`` JSON, and the EOS id appended to each document.

    ``id_type`` is the smallest little-endian unsigned dtype that can represent every id.
    """

    definition: str
    end_id: int
    id_type: str

    @classmethod
    def load(cls, path: str | None = None, end_id: int = 0) -> Vocabulary:
        """Load a tokenizer file, defaulting to the word tokenizer in ``$TOKENIZER_DIR``.

        The file does not need to be accessible from executors.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        max_id = max(end_id, *tokenizer.get_vocab().values())
        return cls(tokenizer.to_str(), end_id, "<u2" if max_id < 2**16 else "<u4")


class _Encoder:
    """Text encoder that caches ids per word when it is safe to do so, since most words repeat.

    Per-word encoding yields the same ids if the tokenizer ignores case and whitespace, splits on
    punctuation, and has no added token that spans words or can occur inside a plain word.
    """

    def __init__(self, definition: str, id_type: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._id_type = id_type
        self._known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()
        self._spelling = {
            ord(letter): self._as_model_sees(letter) for letter in _PLAIN_LETTERS
        }
        probe = pa.array([_PROBE_TEXT])
        encodings_match = np.array_equal(
            self._encode_words(probe)[0], self._encode_whole(probe)[0]
        )
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self.by_word = encodings_match and all(
            map(_is_within_single_word, added_tokens)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        return self._encode_words(texts) if self.by_word else self._encode_whole(texts)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.empty(0, self._id_type)], []
        for sub_batch in iter_text_sub_batches(texts, _TOKENIZER_CALL_BYTES):
            encoded = self._tokenizer.encode_batch_fast(
                sub_batch.to_pylist(), add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encoded]
            ids.append(np.fromiter(chain.from_iterable(id_lists), self._id_type))
            lengths += map(len, id_lists)
        return np.concatenate(ids), lengths_to_offsets(lengths)

    def _encode_plain(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode plain words directly with the model, at a third of the full tokenizer's cost."""
        tokenize = self._tokenizer.model.tokenize
        ids = array("L")
        offsets = array("q", [0])
        for word in words.to_numpy(zero_copy_only=False):
            ids.fromlist(
                [token.id for token in tokenize(word.translate(self._spelling))]
            )
            offsets.append(len(ids))
        return np.array(ids, self._id_type), np.array(offsets)

    def _as_model_sees(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = letter if normalizer is None else normalizer.normalize_str(letter)
        if pre_tokenizer is None:
            return text
        return "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        # Lowercase plain words and split off their trailing punctuation; look up other words as is.
        stripped = pc.ascii_rtrim(words.dictionary, _PLAIN_PUNCTUATION)
        is_plain = pc.match_substring_regex(stripped, _PLAIN_WORD_PATTERN)
        bases = pc.if_else(is_plain, pc.utf8_lower(stripped), words.dictionary)
        suffixes = pc.if_else(
            is_plain, pc.utf8_ltrim(words.dictionary, _PLAIN_LETTERS), ""
        )
        part_ids = self._look_up(pa.concat_arrays([bases, suffixes]))
        ids_by_word = pc.binary_join_element_wise(
            part_ids[: len(bases)], part_ids[len(bases) :], b""
        )
        ids, word_offsets = from_binary(ids_by_word.take(words.indices), self._id_type)
        return ids, word_offsets[word_lists.offsets.to_numpy()]

    def _look_up(self, words: pa.Array) -> pa.Array:
        distinct = words.unique()
        cache_hits = self._known.filter(pc.is_in(self._known["word"], distinct))
        cache_misses = distinct.filter(
            pc.invert(pc.is_in(distinct, cache_hits["word"]))
        )
        is_plain = pc.match_substring_regex(cache_misses, _PLAIN_WORD_PATTERN)
        plain_words = cache_misses.filter(is_plain)
        other_words = cache_misses.filter(pc.invert(is_plain))
        new_entries = pa.concat_tables(
            [
                pa.table(
                    {
                        "word": plain_words,
                        "ids": to_binary(*self._encode_plain(plain_words)),
                    }
                ),
                pa.table(
                    {
                        "word": other_words,
                        "ids": to_binary(*self._encode_whole(other_words)),
                    }
                ),
            ]
        )
        if self._known.nbytes < _MAX_CACHE_BYTES:
            self._known = pa.concat_tables([self._known, new_entries]).combine_chunks()
        lookup = pa.concat_tables([cache_hits, new_entries])
        return lookup["ids"].combine_chunks().take(pc.index_in(words, lookup["word"]))


def _is_within_single_word(token: str) -> bool:
    """Return whether a token can only occur within one word passed to the tokenizer unmodified."""
    return token.split() == [token] and bool(
        token.strip(_PLAIN_LETTERS + _PLAIN_PUNCTUATION)
    )


def tokenize_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Tokenize each document, append the EOS id and split into pieces of at most ``capacity`` ids.

    Returns ``(doc_id, piece, start, length, ids)``. ``start`` is the piece's token offset within
    the document. ``ids`` holds the raw bytes of an array with the vocabulary's ``id_type``.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    end_id = vocabulary.end_id
    id_type = vocabulary.id_type
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": vocabulary.definition}
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = _Encoder(
                broadcast_state.value["definition"], id_type
            )
        for sub_batch in iter_sub_batches(batches, _SUB_BATCH_BYTES):
            ids, offsets = broadcast_state.value["encoder"].encode(sub_batch[TEXT])
            ids = np.insert(ids, offsets[1:], end_id)
            sizes = np.diff(offsets) + 1
            piece_counts = -(-sizes // capacity)
            doc_idx = np.repeat(np.arange(len(sizes)), piece_counts)
            piece_idx = expand_ranges(0, piece_counts)
            lengths = np.minimum(sizes[doc_idx] - piece_idx * capacity, capacity)
            yield pa.record_batch(
                {
                    DOC_ID: sub_batch[DOC_ID].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": lengths,
                    "ids": to_binary(ids, lengths_to_offsets(lengths)),
                }
            )
            release_memory()

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_id_and_text(docs).mapInArrow(tokenize_partition, schema)


def group_token_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, group_bytes: int
) -> GroupedData:
    """Tokenize documents into pieces and group them by a new ``group`` column.

    Pieces are assigned by hash, so groups have similar sizes and length distributions regardless
    of input order or document length.
    """
    docs = deduplicate_by_id(docs)
    row_bytes = (
        F.coalesce(F.octet_length(TEXT), F.lit(0)).cast("long") + _ROW_OVERHEAD_BYTES
    )
    num_groups = math.ceil((docs.agg(F.sum(row_bytes)).first()[0] or 1) / group_bytes)
    group_id = F.pmod(F.xxhash64(DOC_ID, "piece"), F.lit(num_groups)).cast("int")
    pieces = tokenize_into_pieces(docs, vocabulary, capacity).withColumn(
        "group", group_id
    )
    return repartition_groups_evenly(pieces, "group", num_groups).groupBy("group")


def repartition_groups_evenly(
    df: DataFrame, group_col: str, num_groups: int
) -> DataFrame:
    """Assign zero-based group ids to partitions round-robin, avoiding hash partitioning skew."""
    return df.repartitionById(min(max(num_groups, 1), MAX_TASKS), group_col)


def sort_longest_first(batches: Iterator[pa.RecordBatch]) -> pa.Table:
    """Sort a group's pieces by descending length, with deterministic tie-breaks for task retries."""
    sort_keys = [
        ("length", "descending"),
        (DOC_ID, "ascending"),
        ("piece", "ascending"),
    ]
    return pa.Table.from_batches(batches).sort_by(sort_keys)
