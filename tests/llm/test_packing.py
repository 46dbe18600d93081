"""Test both packers against naive reference implementations and check that token ids round-trip."""

import math
import os
import struct
import zlib
from collections import defaultdict
from itertools import accumulate, combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loanrisk.llm import jobs
from loanrisk.llm.packing import best_two_fit, pack_documents
from loanrisk.llm.token_files import (
    TOKEN_FILES_DIR,
    best_fit,
    position_ids,
    read_token_files,
    write_token_files,
)
from loanrisk.llm.tokens import Vocabulary, _Encoder
from loanrisk.sources.stored import StoredOutput
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_rows,
    generate_text,
    unpack_token_ids,
)

LENGTHS_STRATEGY = st.lists(st.integers(1, 40), max_size=40).map(
    lambda xs: sorted(xs, reverse=True)
)
# Synthetic fast-path edge cases: contractions, special tokens, combining accents, case, whitespace.
TEXT_FRAGMENTS = [
    *"aZÉßÿİΣJ1.,!'<>|_- \t\n\x1c\x85\u00a0\u0301\u030c\0😀",
    *("'s", "'LL", "The", "<|endoftext|>", "<|ENDOFTEXT|>"),
]


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return _Encoder(vocabulary.definition, vocabulary.id_type)


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=6
    )
)
def test_per_word_encoding_matches_tokenizer(encoder, ids_of, texts):
    assert encoder.by_word
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    assert [[*ids[a:b], 0] for a, b in pairwise(offsets)] == list(map(ids_of, texts))


@pytest.mark.parametrize("token", ["Loan", "ban", "C++", "due <date>"])
def test_added_tokens_are_found_inside_and_across_words(vocabulary, token):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    text = "Loans of a bank, C++ due <date>"
    tokenizer.add_special_tokens([token])
    ids, _ = _Encoder(tokenizer.to_str(), vocabulary.id_type).encode(pa.array([text]))
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_whitespace_preserving_tokenizer_encodes_whole_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "Two  Words.\n"
    (piece,) = pack_documents(
        make_documents_df(spark, [text]), Vocabulary.load(path, 70_000)
    ).collect()
    assert unpack_token_ids(piece.ids) == [
        *Tokenizer.from_file(path).encode(text).ids,
        70_000,
    ]


def test_one_for_two_swap_uses_fewer_sequences_than_best_fit():
    lengths = [5, 4, 4, 3, 2, 2]
    sequences = [
        [lengths[idx] for idx in indices] for indices in best_two_fit(lengths, 10)
    ]
    assert sequences == [[5, 3, 2], [4, 4, 2]]
    assert best_fit(lengths, 10)[0].max() + 1 == 3


@settings(deadline=None, database=None)
@given(LENGTHS_STRATEGY)
def test_sequence_fill_matches_greedy_with_best_swap(lengths):
    remaining = list(lengths)
    sequences = list(best_two_fit(lengths, 40))
    assert sorted(sum(sequences, [])) == list(range(len(lengths)))
    for indices in sequences:
        greedy, skipped = [], []
        for length in remaining:
            (greedy if sum(greedy) + length <= 40 else skipped).append(length)
        swap_fills = (sum(greedy[:-1]) + a + b for a, b in combinations(skipped, 2))
        best_fill = max(fill for fill in (sum(greedy), *swap_fills) if fill <= 40)
        assert sum(lengths[idx] for idx in indices) == best_fill
        for idx in indices:
            remaining.remove(lengths[idx])


@settings(deadline=None, database=None)
@given(LENGTHS_STRATEGY, st.sampled_from([40, 63, 64]))
def test_segment_tree_finds_best_fit_row(lengths, capacity):
    fills = []
    for length, row, offset in zip(lengths, *best_fit(lengths, capacity)):
        candidates = [fill for fill in fills if fill + length <= capacity]
        if not candidates:
            fills.append(0)
        assert fills[row] == offset == max(candidates, default=0)
        fills[row] += length


def test_packing_round_trips_edge_case_documents(odd_docs, no_docs, vocabulary, ids_of):
    pieces = pack_documents(
        odd_docs, vocabulary, capacity=100, group_bytes=300_000
    ).collect()
    ids_by_doc = defaultdict(list)
    sequences = defaultdict(list)
    for piece in sorted(pieces):
        assert piece.start == 100 * piece.piece == len(ids_by_doc[piece.doc_id])
        ids_by_doc[piece.doc_id] += unpack_token_ids(piece.ids)
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    assert ids_by_doc == {
        doc_id: ids_of(text) for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    for segments in sequences.values():
        offsets, lengths = zip(*sorted(segments))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= 100
    assert pack_documents(no_docs, vocabulary).collect() == []


def test_token_files_round_trip_edge_case_documents(
    spark, odd_docs, no_docs, vocabulary, ids_of, tmp_path
):
    output_dir = str(tmp_path / "with space")
    manifest = write_token_files(
        odd_docs, vocabulary, output_dir, capacity=100, group_bytes=300_000
    )
    assert manifest.count() > 1
    segments = []
    for row in read_token_files(spark, output_dir).collect():
        assert row.position_resets == row.cu_seqlens[:-1] and len(row.input_ids) == 100
        assert not any(row.input_ids[row.cu_seqlens[-1] :])
        segment_tokens = (
            row.input_ids[start:stop] for start, stop in pairwise(row.cu_seqlens)
        )
        segments += zip(row.doc_ids, row.pieces, segment_tokens, strict=True)
    ids_by_doc = defaultdict(list)
    for doc_id, _, ids in sorted(segments):
        ids_by_doc[doc_id] += ids
    assert ids_by_doc == {
        doc_id: ids_of(text) for doc_id, text in EDGE_CASE_TEXTS.items()
    }

    assert write_token_files(no_docs, vocabulary, output_dir).collect() == []
    assert read_token_files(spark, output_dir).collect() == []


def test_packing_is_independent_of_task_count_and_shuffles_once(
    spark, vocabulary, monkeypatch, tmp_path
):
    docs = make_documents_df(
        spark, (generate_text(seed, 5 + seed) for seed in range(60))
    )
    options = {"capacity": 100, "group_bytes": 3_000}

    def run_both_packers():
        assert write_token_files(docs, vocabulary, str(tmp_path), **options).count() > 4
        results = pack_documents(docs, vocabulary, **options), read_token_files(
            spark, str(tmp_path)
        )
        return [sorted(df.collect()) for df in results]

    one_task_per_group_results = run_both_packers()
    monkeypatch.setattr("loanrisk.llm.tokens.MAX_TASKS", 2)
    assert run_both_packers() == one_task_per_group_results

    packed = pack_documents(docs, vocabulary, **options)
    assert packed._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert packed.selectExpr("spark_partition_id()").distinct().count() == 2


def test_token_files_can_be_memory_mapped_without_spark(
    spark, vocabulary, ids_of, tmp_path
):
    write_token_files(
        make_documents_df(spark, ["a", "b c d", "e f g h i"]),
        vocabulary,
        str(tmp_path),
        7,
    )
    output_dir = StoredOutput(spark, str(tmp_path), TOKEN_FILES_DIR).folder()

    def load_mmap(name):
        return np.load(f"{output_dir}/shard-0000000.{name}.npy", mmap_mode="r")

    assert load_mmap("input_ids").dtype == np.uint16
    rows = [ids_of("e f g h i") + [0], ids_of("b c d") + ids_of("a") + [0]]
    assert load_mmap("input_ids").tolist() == rows
    assert load_mmap("cu_seqlens").tolist() == [0, 6, 0, 4, 6]
    positions = [[0, 1, 2, 3, 4, 5, 6], [0, 1, 2, 3, 0, 1, 2]]
    assert position_ids(load_mmap("position_resets"), 7).tolist() == positions


def test_both_jobs_pack_within_one_sequence_of_lower_bound(spark, medium_dir, ids_of):
    expected = []
    for doc in read_rows(medium_dir, "documents"):
        ids = ids_of(doc["text"])
        for piece, start in enumerate(range(0, len(ids), 2_048)):
            piece_tokens = ids[start : start + 2_048]
            checksum = zlib.crc32(struct.pack(f"<{len(piece_tokens)}I", *piece_tokens))
            expected.append((doc["doc_id"], piece, start, len(piece_tokens), checksum))
    lower_bound = math.ceil(sum(piece[3] for piece in expected) / 2_048)

    pieces = jobs.packed_sequences(spark, medium_dir).collect()
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    assert (
        lower_bound <= len({piece.sequence_id for piece in pieces}) <= lower_bound + 1
    )
    assert (
        lower_bound <= jobs.token_matrices(spark, medium_dir).count() <= lower_bound + 1
    )
