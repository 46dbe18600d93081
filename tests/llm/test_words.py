"""Tests for the helpers shared by all corpus operators."""

import string

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanrisk import cli
from loanrisk.llm import jobs
from loanrisk.llm.corpus import (
    bounded_sample,
    broadcast_if_small,
    select_id_and_text,
    deduplicate_by_id,
    sanitized_text,
)
from loanrisk.llm.words import LOWERCASE_TABLE, Words, iter_text_sub_batches
from loanrisk.sources.stored import read_stored
from tests.llm.texts import EDGE_CASE_TEXTS, split_on_whitespace

TEXTS_STRATEGY = st.lists(st.text("aAbé\0 \t\n\x1c\u00a0", max_size=60), max_size=8)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    lowercase_table = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    expected = [split_on_whitespace(text.translate(lowercase_table)) for text in texts]
    words = Words.of(pa.array(["skipped", *texts])[1:], LOWERCASE_TABLE)
    assert words.counts().tolist() == list(map(len, expected))
    flat_words = sum(expected, [])
    hashes = words.hashes().tolist()
    assert len(set(flat_words)) == len(set(hashes)) == len(set(zip(flat_words, hashes)))


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY, st.integers(1, 100))
def test_sub_batches_contain_every_text_once_in_order(texts, target_bytes):
    batches = [
        batch.to_pylist()
        for batch in iter_text_sub_batches(pa.array(texts, pa.string()), target_bytes)
    ]
    assert sum(batches, []) == texts
    assert all(len("".join(batch[:-1]).encode()) < target_bytes for batch in batches)


def test_deduplicate_by_id_drops_duplicates_and_null_ids(odd_docs):
    deduplicated_df = deduplicate_by_id(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert sorted(deduplicated_df.select("doc_id", "text").collect()) == sorted(
        EDGE_CASE_TEXTS.items()
    )


def test_sanitized_text_replaces_invalid_utf8(spark):
    # The 0xff byte is deliberately invalid UTF-8.
    invalid_df = spark.range(1).selectExpr("cast(x'61ff62' AS string) AS text")
    assert invalid_df.select(sanitized_text()).first().text == "a\ufffdb"


@pytest.mark.parametrize("own_bound", [None, 1_000_000])
def test_arrow_batch_size_is_bounded_for_long_texts(spark, own_bound):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch(
                {"texts": [len(batch)], "size": [batch["text"].nbytes]}
            )

    session = spark.newSession()
    if own_bound:
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", own_bound)
    docs_df = session.range(0, 3_000, 1, 1).selectExpr(
        "id AS doc_id", "repeat('word ', 2000) AS text"
    )
    batches = (
        select_id_and_text(docs_df)
        .mapInArrow(measure_batches, "texts long, size long")
        .collect()
    )
    assert sum(batch.texts for batch in batches) == 3_000
    assert max(batch.size for batch in batches) < (own_bound or 4_000_000) + 20_000


def test_bounded_sample_respects_limit_regardless_of_partitioning(spark):
    def sample_ids(num_partitions, max_rows):
        df = spark.range(0, 5_000, numPartitions=num_partitions)
        return {
            row.id for row in bounded_sample(df, "id", max_rows, 1, "test").collect()
        }

    assert len(sample_ids(1, 300)) == 300 and sample_ids(1, 300) == sample_ids(7, 300)
    assert len(sample_ids(3, 6_000)) == 5_000


def test_broadcasts_only_within_row_limit(spark, session_settings, monkeypatch, capsys):
    session_settings("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr("loanrisk.llm.corpus.BROADCAST_ROWS", 10)
    for row_count in (10, 11):
        spark.range(50).join(
            broadcast_if_small(spark.range(row_count), "test"), "id"
        ).explain()
        assert ("Broadcast" in capsys.readouterr().out) == (row_count == 10)


def test_cli_exposes_all_ten_corpus_jobs(spark, small_dir, tmp_path):
    assert len(cli.discover_jobs([jobs])) == 10
    cli.main(
        ["interleaved_shards", small_dir, "--save-to", str(tmp_path)], modules=[jobs]
    )
    assert not read_stored(spark, str(tmp_path), "interleaved_shards_result").isEmpty()
