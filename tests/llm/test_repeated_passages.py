"""Long repeated passages must be removed at any offset, leaving all other text unchanged."""

import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from loanrisk.llm import jobs
from loanrisk.llm.repeated_passages import (
    split_into_chunks,
    drop_repeated_passages,
    gear_hashes,
    remove_repeated_passages,
)
from loanrisk.llm.words import Words, mix64
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    read_rows,
    generate_text,
    split_on_whitespace,
)


def remove_spans(text: str, spans) -> str:
    for start, end in reversed(spans):
        text = text[:start] + text[end:]
    return text


def test_gear_hash_matches_bytewise_recurrence():
    gear = mix64(np.arange(256, dtype=np.uint64)).tolist()
    words = split_on_whitespace(generate_text(1, 200))
    hashes = list(
        accumulate(" ".join(words).encode(), lambda h, b: 2 * h + gear[b], initial=0)
    )
    ends = accumulate(len(word.encode()) + 1 for word in words)
    actual = gear_hashes(Words.of(pa.array(["  " + "\n\t".join(words)])))
    assert actual.tolist() == [hashes[end - 1] % 2**16 for end in ends]


def test_insertion_changes_only_adjacent_chunks():
    def get_digests(words):
        _, lengths, digests = split_into_chunks(
            Words.of(pa.array([" ".join(words)])), 8
        )
        assert lengths.sum() == len(words) and set(lengths.tolist()) == set(range(1, 9))
        return set(digests.tolist())

    words = split_on_whitespace(generate_text(2, 3_000))
    assert (
        len(get_digests(words) - get_digests([*words[:100], "inserted", *words[100:]]))
        <= 5
    )


@pytest.mark.parametrize("broadcast_rows", [0, 10**6], ids=["shuffled", "broadcast"])
def test_removes_exact_spans_only_for_repeats_of_at_least_fifty_words(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("loanrisk.llm.corpus.BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(3)
    passages = [generate_words(rng, size) for size in (50, 51, 64, 200) * 40]
    passages += [rng.choices("abcdefghijklmnopqrstuvwxyz", k=50) for _ in range(150)]
    passages += [generate_words(rng, 49) for _ in range(50)]

    def add_random_padding(text):
        prefix, suffix = (
            [f"{rng.getrandbits(40):x}"] * rng.randrange(20) for _ in range(2)
        )
        return " ".join([*prefix, text, *suffix])

    texts = [
        add_random_padding(sep.join(p)) for sep in (" ", "\n ", " ") for p in passages
    ]
    for row in remove_repeated_passages(
        make_documents_df(spark, texts).repartition(3)
    ).collect():
        passage = passages[row.doc_id % len(passages)]
        original = texts[row.doc_id]
        assert row.text == remove_spans(original, row.removed_spans)
        if row.doc_id < len(passages) or len(passage) < 50:
            assert (row.removed_words, row.removed_spans) == (0, [])
        else:
            ((start, end),) = row.removed_spans
            assert split_on_whitespace(
                original[start:end]
            ) == passage and row.removed_words == len(passage)


def test_keeps_only_first_occurrence_within_a_document(spark):
    rng, expected = random.Random(4), {}
    for size in (49, 50, 51, 64, 200) * 10:
        passage = generate_words(rng, size)
        a, b, c, d = (
            [f"{rng.getrandbits(40):x}"] * rng.randint(1, 20) for _ in range(4)
        )
        words = [*a, *passage, *b, *passage, *c, *passage, *d]
        expected[" ".join(words)] = words if size < 50 else [*a, *passage, *b, *c, *d]
    # Synthetic cases: adjacent copies, and one-word runs with and without room for a second copy.
    passage = generate_words(rng, 50)
    expected[" ".join(passage * 9)] = passage
    expected["again " * 500] = ["again"] * 50
    expected["once " * 99] = ["once"] * 99
    rows = sorted(
        remove_repeated_passages(make_documents_df(spark, expected)).collect()
    )
    assert [split_on_whitespace(row.text) for row in rows] == list(expected.values())


def test_documents_without_repeats_skip_shuffle_joins(spark, monkeypatch):
    unique_texts = [generate_text(seed, 60) for seed in range(100, 400)]
    docs = make_documents_df(spark, [*unique_texts, *[generate_text(6, 60)] * 20])
    join_row_counts = []
    original_join = type(docs).join

    def spy_join(df, other, on, *how):
        if "text" in df.columns and "doc_id" in other.columns:
            join_row_counts.append(df.count())
        return original_join(df, other, on, *how)

    monkeypatch.setattr("loanrisk.llm.corpus.BROADCAST_ROWS", 10)
    monkeypatch.setattr(type(docs), "join", spy_join)
    rows = sorted(remove_repeated_passages(docs).collect())
    assert [row.text for row in rows] == [
        *unique_texts,
        generate_text(6, 60),
        *[""] * 19,
    ]
    assert len(join_row_counts) == 2 and max(join_row_counts) < 50


def test_handles_edge_case_rows(odd_docs, no_docs):
    rows = remove_repeated_passages(odd_docs).collect()
    assert sorted((row.doc_id, row.text) for row in rows) == sorted(
        (EDGE_CASE_TEXTS | {7: ""}).items()
    )
    assert {row.doc_id: row.removed_words for row in rows if row.removed_spans} == {
        7: 70
    }
    deduped_docs = drop_repeated_passages(odd_docs)
    assert deduped_docs.dtypes == odd_docs.dtypes
    assert {row.doc_id for row in deduped_docs.collect()} == EDGE_CASE_TEXTS.keys() - {
        7
    }
    assert remove_repeated_passages(no_docs).collect() == []


def test_job_closely_matches_brute_force_over_fifty_word_windows(spark, large_dir):
    originals = {
        row["doc_id"]: row["text"] for row in read_rows(large_dir, "documents")
    }
    rows = sorted(jobs.texts_without_repeats(spark, large_dir).collect())
    assert len(rows) == len(originals)
    seen = set()
    expected_removals = 0
    extra_removals = 0
    for row in rows:
        text, words = originals[row.doc_id], split_on_whitespace(originals[row.doc_id])
        windows = [hash(tuple(words[pos : pos + 50])) for pos in range(len(words) - 49)]
        expected, removed = np.zeros((2, len(words)), bool)
        first_positions = {}
        for pos, window in enumerate(windows):
            if window in seen or first_positions.setdefault(window, pos) <= pos - 50:
                expected[pos : pos + 50] = True
        for start, end in row.removed_spans:
            removed[
                len(split_on_whitespace(text[:start])) : len(
                    split_on_whitespace(text[:end])
                )
            ] = True
        for pos in np.flatnonzero(expected & ~removed):
            assert words[max(pos - 15, 0) : pos + 15].count(words[pos]) > 5
        expected_removals += expected.sum()
        extra_removals += removed[~expected].sum()
        seen.update(windows)
    assert extra_removals < 0.02 * expected_removals
