"""Test stored outputs, upsert tables and the shared working directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from loanrisk.operators.upsert import MAX_DELTA_PARTS, KeyedTable
from loanrisk.sources import files
from loanrisk.sources.stored import (
    BucketedTable,
    StoredOutput,
    StoredTable,
    read_stored,
    store,
)
from loanrisk.sources.workspace import (
    materialize,
    resolve_output_folder,
    cleanup_scratch,
    get_shared_folder,
)
from tests.helpers import collect_sorted_tuples


def list_parts_on_disk(table_dir: Path) -> set[str]:
    return {path.name for path in table_dir.glob("data-*")}


def test_rerun_overwrites_table_only_on_success(spark, tmp_path):
    store(spark.range(5), str(tmp_path), "t")
    store(spark.range(2).toDF("other"), str(tmp_path), "t")
    failing_df = spark.range(1).selectExpr("int(raise_error('made-up failure')) AS x")
    with pytest.raises(Exception, match="made-up failure"):
        store(failing_df, str(tmp_path), "t")
    assert read_stored(spark, str(tmp_path), "t").toPandas().other.sum() == 1


def test_interrupted_write_is_not_committed(spark, tmp_path):
    output = StoredOutput(spark, str(tmp_path), "t")
    with pytest.raises(KeyboardInterrupt), output.publish() as output_dir:
        spark.range(3).write.parquet(output_dir)
        raise KeyboardInterrupt
    assert output.latest() is None
    with pytest.raises(FileNotFoundError):
        output.folder()


def test_writer_deletes_only_its_own_stale_parts_after_grace_period(
    spark, tmp_path, monkeypatch
):
    store(spark.range(1), str(tmp_path), "t")
    previous_run_parts = list_parts_on_disk(tmp_path / "t")
    (tmp_path / "t" / "notes.txt").write_text("not the library's")
    table = StoredTable(spark, str(tmp_path), "t")
    table.write(spark.range(7))
    snapshot_df = table.read()
    for size in range(3):
        table.write(spark.range(size))
    assert snapshot_df.count() == 7

    monkeypatch.setattr("loanrisk.sources.stored.READER_GRACE_SECONDS", 0)
    table.write(spark.range(9))
    assert list_parts_on_disk(tmp_path / "t") == {
        *previous_run_parts,
        *table.current().parts,
    }
    assert (tmp_path / "t" / "notes.txt").exists()


def test_upsert_keeps_latest_rows_across_replays_and_compaction(spark, tmp_path):
    def make_updates_df(version):
        rows = [(key, version) for key in (None, version % 4, version % 4)]
        return spark.createDataFrame(rows, "key int, version int")

    table = KeyedTable(
        BucketedTable(spark, str(tmp_path), "t", "key", 2), "key", F.col("version")
    )
    latest_versions = {}
    for version in [5, 1, 7, 2, 7, 11, 3, 0, 9, 4, 1, 6, 10]:
        table.merge(make_updates_df(version))
        for key in (None, version % 4):
            latest_versions[key] = max(latest_versions.get(key, 0), version)
        assert collect_sorted_tuples(table.read()) == sorted(
            latest_versions.items(), key=repr
        )
        assert (
            max(map(len, table.stored.parts_by_bucket().values()))
            <= MAX_DELTA_PARTS + 1
        )


def test_append_uses_tiered_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("loanrisk.sources.stored.PARTS_PER_MERGE", 3)
    table = StoredTable(spark, str(tmp_path), "t")
    part_counts = []
    for i in range(10):
        table.append(spark.range(i, i + 1, numPartitions=1))
        part_counts.append(len(table.current().parts))
    assert part_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert collect_sorted_tuples(table.read()) == [(i,) for i in range(10)]


def test_default_output_dir_is_logged(spark, caplog):
    assert resolve_output_folder(spark, None) in caplog.text


def test_intermediate_tables_are_written_to_shared_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        shared_dir in path for path in materialize(spark.range(3), "test").inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_cleanup_scratch_preserves_stored_outputs_and_other_sessions(spark):
    session = spark.newSession()
    other_session_df, session_df = (
        materialize(s.range(3), "test") for s in (spark, session)
    )
    stored_df = store(session_df, resolve_output_folder(session, None), "t")
    scratch_files = session_df.inputFiles()
    cleanup_scratch(session)
    assert not any(files.exists(spark, path) for path in scratch_files)
    assert (
        other_session_df.count()
        == stored_df.count()
        == materialize(session.range(3), "test").count()
        == 3
    )
