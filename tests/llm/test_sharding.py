"""Shards must be balanced, have contiguous slots and preserve the overall source distribution."""

import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from loanrisk.llm import jobs
from loanrisk.llm.sharding import assign_shards, write_shards
from tests.llm.texts import EDGE_CASE_TEXTS, read_rows


def assert_balanced_and_contiguous(rows, num_shards):
    slots = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    assert sum(map(len, slots)) == len(rows)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1


@pytest.fixture(scope="module")
def mixed(spark):
    """Return a skewed DataFrame where one source has over half of the rows and another is null."""
    source = "CASE WHEN id < 3000 THEN 'hot' WHEN id < 4900 THEN string(id % 3) END"
    return spark.range(5_003).selectExpr("id AS doc_id", f"{source} AS source")


def test_shards_and_slot_ranges_preserve_source_distribution(mixed):
    rows = assign_shards(mixed, 7).sort("shard", "slot").collect()
    assert_balanced_and_contiguous(rows, 7)
    shares = {
        source: n / len(rows)
        for source, n in Counter(row.source for row in rows).items()
    }
    shards = [[row for row in rows if row.shard == shard] for shard in range(7)]
    for batch in [
        *shards,
        *(rows[start : start + 64] for start in range(0, 4_900, 50)),
    ]:
        counts = Counter(row.source for row in batch)
        assert all(
            abs(counts[name] - len(batch) * share) < 2.5
            for name, share in shares.items()
        )


def test_shuffle_order_depends_only_on_seed(mixed, session_settings):
    def get_order(df, seed):
        sharded = assign_shards(df, 4, seed=seed)
        return [row.doc_id for row in sharded.sort("shard", "slot").collect()]

    baseline = get_order(mixed, 1)
    hot_ids = [doc_id for doc_id in baseline if doc_id < 3_000]
    assert hot_ids != sorted(hot_ids)
    session_settings("spark.sql.shuffle.partitions", 3)
    assert baseline == get_order(mixed.repartition(5), 1) != get_order(mixed, 2)


def test_written_shards_are_sorted_by_slot(mixed, tmp_path, session_settings):
    session_settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    output_dir = Path(write_shards(assign_shards(mixed, 2), str(tmp_path)))
    for shard, size in enumerate([2_502, 2_501]):
        parts = sorted((output_dir / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for part in parts for slot in pq.read_table(part)["slot"].to_pylist()
        ]
        assert len(parts) > 1 and slots == list(range(size))


def test_handles_edge_case_rows(odd_docs, no_docs):
    rows = assign_shards(odd_docs, 16).collect()
    assert sorted((row.doc_id, row.text) for row in rows) == sorted(
        EDGE_CASE_TEXTS.items()
    )
    assert {row["rank"] for row in rows} == {"the caller's"}
    assert_balanced_and_contiguous(rows, 16)
    assert assign_shards(no_docs, 8).collect() == []


def test_job_returns_metadata_for_every_document(spark, small_dir):
    rows = jobs.interleaved_shards(spark, small_dir).collect()
    assert_balanced_and_contiguous(rows, 8)
    contents = {
        doc["doc_id"]: doc["text"].encode() for doc in read_rows(small_dir, "documents")
    }
    expected = [
        (i, len(raw) + 1, zlib.crc32(raw), "rows")
        for i, raw in sorted(contents.items())
    ]
    assert sorted(row[:4] for row in rows) == expected
