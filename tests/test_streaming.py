"""Test that streaming jobs are up to date after each batch and recover from mid-batch failures."""

import math
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from loanrisk.book.loan_book import LoanBook
from loanrisk.models.stored_forests import StoredForests
from loanrisk.operators.dedup import drop_exact_duplicates
from loanrisk.plans.linking_sql import ONE_TO_ONE_LINK
from loanrisk.plans.preparation_sql import WIDE_TABLE
from loanrisk.sources.deliveries import stage_csv_deliveries, stage_deliveries
from loanrisk.sources.stored import StoredOutput, StoredTable, read_stored
from loanrisk.sources.tables import read_csv_lines, read_forest_trees, read_requests
from loanrisk.streaming import sql
from loanrisk.streaming.account_labels import AccountLabelStream
from loanrisk.streaming.csv_payments import PAYMENTS_WITH_MEMO, CsvIngest
from loanrisk.streaming.link import LinkStream, stream_link
from loanrisk.streaming.payment_moments import PaymentMomentStream
from loanrisk.streaming.request_scores import DailyFlagRateStream, RequestScoreStream
from loanrisk.streaming.wide_table import WideTableStream
from tests.books import SCHEMAS, make_edge_case_tables, make_empty_tables, write_tables
from tests.helpers import assert_matches_sql, collect_sorted_tuples

UPDATE_SCHEMA = (
    "account_key long, changed_at timestamp_ntz, update_id long,"
    " is_closed boolean, delay_days double"
)


def nothing(spark, data_dir):
    return ()


def book(spark, data_dir):
    return (LoanBook.from_tables(spark, data_dir),)


def forests(spark, data_dir):
    return (StoredForests.load(read_forest_trees(spark, data_dir)),)


def write_sequential_loans(directory, num_loans: int) -> str:
    """Write a loan book in which loan n belongs to person n and is n days past due."""
    columns = ("row_ord", "account_key", "person_key", "delay_days")
    loans = [dict.fromkeys(columns, loan_id) for loan_id in range(num_loans)]
    return write_tables(
        directory, make_empty_tables() | {"relations": loans, "accounts": loans}
    )


def run_until_killed(job, stream_df, monkeypatch, after_commit: bool) -> None:
    """Inject a failure once the job has written data, just before or after its next commit."""
    if isinstance(job, RequestScoreStream):
        return kill_file_sink(job, stream_df, after_commit)
    original_commit = StoredOutput.commit

    def failing_commit(*args, **kwargs):
        if after_commit:
            original_commit(*args, **kwargs)
        raise OSError("made-up failure")

    with monkeypatch.context() as patch:
        patch.setattr(StoredOutput, "commit", failing_commit)
        with pytest.raises(StreamingQueryException, match="made-up failure"):
            job.start(stream_df).awaitTermination()


def kill_file_sink(job, stream_df, after_commit: bool) -> None:
    """Simulate a Spark file sink failure, either in a task or before the checkpoint commit."""
    if after_commit:
        job.start(stream_df).awaitTermination()
        commits_dir = Path(job.output, "checkpoints", type(job).__name__, "commits")
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink()
    else:
        failing_df = stream_df.filter(
            "if(isnull(request_id), true, raise_error('made-up failure'))"
        )
        with pytest.raises(StreamingQueryException, match="made-up failure"):
            job.start(failing_df).awaitTermination()


@pytest.mark.parametrize(
    "job_class, standing, table, statement",
    [
        (LinkStream, nothing, "relations", ONE_TO_ONE_LINK),
        (WideTableStream, book, "payments", WIDE_TABLE),
        (AccountLabelStream, book, "account_updates", sql.ACCOUNT_LABELS),
        (PaymentMomentStream, book, "payments", sql.PAYMENT_MOMENTS),
        (DailyFlagRateStream, forests, "score_requests", sql.DAILY_FLAG_RATE),
        (RequestScoreStream, forests, "score_requests", sql.REQUEST_SCORES),
    ],
    ids=["link", "wide table", "labels", "moments", "days", "scores"],
)
def test_output_matches_batch_sql_after_each_micro_batch(
    spark, tmp_path_factory, monkeypatch, job_class, standing, table, statement
):
    tables_dir, input_dir, output_dir = map(
        tmp_path_factory.mktemp, ("tables", "inbox", "output")
    )
    tables = make_edge_case_tables(seed=4)
    data_dir = write_tables(tables_dir, tables)
    rows = tables[table]
    schema = spark.read.parquet(f"{data_dir}/{table}.parquet").schema
    stream_df = spark.readStream.schema(schema).parquet(str(input_dir))

    def make_job():
        return job_class(spark, str(output_dir), *standing(spark, data_dir))

    end_offsets = [len(rows) // 3, len(rows) // 3, len(rows) - 2, len(rows)]
    for batch_id, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
        batch = pa.Table.from_pylist(rows[start:end], pa.schema(SCHEMAS[table]))
        pq.write_table(batch, input_dir / f"{batch_id}.parquet")
        if batch_id != 1:
            run_until_killed(
                make_job(), stream_df, monkeypatch, after_commit=batch_id == 2
            )
        make_job().start(stream_df).awaitTermination()
        write_tables(tables_dir, {table: rows[:end]})
        assert_matches_sql(make_job().read(), data_dir, statement)


def test_late_relation_reassigns_account_and_promotes_next_candidate(spark, tmp_path):
    job = LinkStream(spark, str(tmp_path))

    def apply_and_collect(batch_id, *rows):
        batch_df = spark.createDataFrame(
            rows, "account_key int, person_key int, row_ord int"
        )
        job.apply(batch_df, batch_id)
        return collect_sorted_tuples(job.read())

    assert apply_and_collect(0, (1, 10, 5), (2, 10, 6)) == [(1, 10, 5)]
    assert apply_and_collect(1, (1, 20, 4)) == [(1, 20, 4), (2, 10, 6)]
    assert apply_and_collect(2, (2, None, 3), (None, 20, 2)) == []
    assert apply_and_collect(3, (None, 30, 1)) == [(1, 20, 4)]


def test_non_finite_delays_become_null_and_do_not_affect_range(spark, tmp_path):
    data_dir = write_sequential_loans(tmp_path, 5)
    job = AccountLabelStream(spark, str(tmp_path / "output"), *book(spark, data_dir))
    delays = {1: math.nan, 2: math.inf, 3: -math.inf}
    updates = [
        (n, datetime(2025, 1, 1), n, False, delay) for n, delay in delays.items()
    ]
    job.apply(spark.createDataFrame(updates, UPDATE_SCHEMA), 0)
    assert collect_sorted_tuples(job.read()) == [
        (0, 0.0, 0.0, 0),
        *((n, None, None, 0) for n in delays),
        (4, 4.0, 210.0, 1),
    ]


def test_labels_from_raw_feed_match_batch_sql(spark, medium_dir, tmp_path):
    schema = spark.read.parquet(f"{medium_dir}/account_updates.parquet").schema
    raw_df = spark.readStream.schema(schema).parquet(
        medium_dir, pathGlobFilter="account_updates.*"
    )
    job = AccountLabelStream(spark, str(tmp_path), *book(spark, medium_dir))
    job.start(raw_df).awaitTermination()
    assert_matches_sql(job.read(), medium_dir, sql.ACCOUNT_LABELS)


@pytest.mark.parametrize(
    "job_class, standing, row, columns",
    [
        (
            LinkStream,
            nothing,
            (7, 7, -1),
            "account_key long, person_key long, row_ord long",
        ),
        (
            AccountLabelStream,
            book,
            (7, datetime(2025, 1, 1), 1, False, 8.0),
            UPDATE_SCHEMA,
        ),
        (WideTableStream, book, (1, 7, 1.0, 1.0, 1.0), list(SCHEMAS["payments"])),
    ],
    ids=["link", "labels", "wide table"],
)
def test_single_account_batch_reads_and_writes_one_bucket(
    spark, tmp_path, monkeypatch, job_class, standing, row, columns
):
    data_dir = write_sequential_loans(tmp_path, 200)
    job = job_class(spark, str(tmp_path / "output"), *standing(spark, data_dir))
    if job_class is LinkStream:
        job.apply(spark.read.parquet(f"{data_dir}/relations.parquet"), 0)
    old_paths = set(tmp_path.rglob("bucket=*"))
    read_paths = []
    read_parts = StoredTable.read_parts
    assert len({path.name for path in old_paths}) == 8

    def read_parts_spy(table, parts):
        read_paths.extend(map(Path, parts))
        return read_parts(table, parts)

    monkeypatch.setattr(StoredTable, "read_parts", read_parts_spy)
    job.apply(spark.createDataFrame([row], columns), 1)
    new_paths = set(tmp_path.rglob("bucket=*")) - old_paths
    assert (
        read_paths
        and new_paths
        and len({path.name for path in (*read_paths, *new_paths)}) == 1
    )


def test_replay_spreads_duplicate_requests_across_batches(spark, small_dir):
    batch_dirs = stage_deliveries(read_requests(spark, small_dir), "request_id")
    first_ids, *later_ids = (
        set(pq.read_table(d)["request_id"].to_pylist()) for d in batch_dirs
    )
    assert first_ids & set.union(*later_ids)


def test_replay_writes_result_to_given_output_dir(spark, awkward_dir, tmp_path):
    stream_link(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        read_stored(spark, str(tmp_path), "link"), awkward_dir, ONE_TO_ONE_LINK
    )


def test_csv_records_are_ingested_or_quarantined_exactly_once(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "inbox"
    # Synthetic deliveries, each with one deliberately malformed amount.
    deliveries = {
        "b": "account_key,capital_amount,payinterest,payexpenses,memo\n"
        'L,1,2,3,"x, y"\nL,EUR,2,3,\n',
        "a": "payexpenses,payinterest,capital_amount,account_key\n3,na,1,K\n3,NA,1,K\n3,NA,1,K\n",
    }

    def make_job():
        return CsvIngest(
            spark, str(tmp_path / "output"), str(input_dir), PAYMENTS_WITH_MEMO
        )

    for batch_id, (folder, csv_text) in enumerate(deliveries.items()):
        (input_dir / folder).mkdir(parents=True)
        (input_dir / folder / "payment_typed.csv").write_text(csv_text)
        stream_df = make_job().arriving_lines()
        run_until_killed(make_job(), stream_df, monkeypatch, after_commit=batch_id == 0)
        make_job().start(stream_df).awaitTermination()

    assert collect_sorted_tuples(make_job().read()) == [
        ("a", 2, "K", 1.0, None, 3.0, None),
        ("a", 3, "K", 1.0, None, 3.0, None),
        ("b", 1, "L", 1.0, 2.0, 3.0, "x, y"),
    ]
    rejected_df = make_job().quarantine.read().select("folder", "record_no", "reason")
    assert collect_sorted_tuples(rejected_df) == [
        ("a", 1, "bad_number"),
        ("b", 2, "bad_number"),
    ]


def test_hot_key_is_deduplicated_before_shuffle(spark, tmp_path):
    requests_df = spark.range(90_000).selectExpr("if(id % 3 = 0, -1, id) AS request_id")
    requests_df.coalesce(2).write.parquet(str(tmp_path / "inbox"))
    stream_df = spark.readStream.schema(requests_df.schema).parquet(
        str(tmp_path / "inbox")
    )
    writer = drop_exact_duplicates(stream_df, "request_id").writeStream.trigger(
        availableNow=True
    )
    query = writer.start(
        str(tmp_path / "once"), checkpointLocation=str(tmp_path / "checkpoint")
    )
    query.awaitTermination()
    assert spark.read.parquet(str(tmp_path / "once")).count() == 60_001
    assert (
        query.recentProgress[0]
        .stateOperators[0]
        .customMetrics["numDroppedDuplicateRows"]
        < 20
    )


def test_archived_folders_are_replayed_in_multiple_deliveries(spark, small_dir):
    assert len(stage_csv_deliveries(read_csv_lines(spark, small_dir), count=3)) == 3


def test_running_query_processes_new_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    job = LinkStream(spark, str(tmp_path / "output"))
    input_dir.mkdir()
    reader = spark.readStream.schema("account_key long, person_key long, row_ord long")
    query = job.start(reader.parquet(str(input_dir)), every="200 milliseconds")
    try:
        for person_key, row_ord in [(10, 2), (20, 1)]:
            relation = {
                "account_key": [1],
                "person_key": [person_key],
                "row_ord": [row_ord],
            }
            pq.write_table(pa.table(relation), tmp_path / "arriving")
            (tmp_path / "arriving").rename(input_dir / f"{person_key}.parquet")
            query.processAllAvailable()
            assert collect_sorted_tuples(job.read()) == [(1, person_key, row_ord)]
    finally:
        query.stop()
