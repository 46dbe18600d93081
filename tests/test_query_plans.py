"""Check that physical plans prune unneeded data and avoid operators that do not scale."""

import re

import pytest
from pyspark.sql import functions as F

from loanrisk.book.loan_book import LoanBook
from loanrisk.book.wide_rows import build_wide_rows
from loanrisk.operators.upsert import KeyedTable
from loanrisk.plans import (
    estimates,
    linking,
    preparation,
    profiling,
    requests,
    stored_models,
)
from loanrisk.schema import DEPOSITS, PERSONS
from loanrisk.sources.csv_exports import load_exports
from loanrisk.sources.csv_files import open_csv_files
from loanrisk.sources.stored import BucketedTable


@pytest.fixture
def plan_of(capsys, session_settings):
    """Disable automatic broadcast joins and return a function that captures a physical plan."""
    session_settings("spark.sql.autoBroadcastJoinThreshold", -1)
    session_settings("spark.sql.maxMetadataStringLength", 1_000)

    def explain(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan: str, table: str) -> list[list[str]]:
    """Return the columns read by each scan of the table in the plan."""
    schemas = re.findall(rf"/{table}\.parquet.*ReadSchema: struct<(.*)>", plan)
    return [re.findall(r"(\w+):", schema) for schema in schemas]


@pytest.mark.parametrize(
    "job",
    [
        linking.one_to_one_link,
        linking.payment_holder_lookup,
        linking.link_loss_audit,
        linking.link_coverage,
        linking.borrower_groups,
        preparation.delinquency_labels,
        profiling.category_levels,
        profiling.feature_moments,
        requests.standardized_requests,
        stored_models.stored_model_roc,
        stored_models.leaf_class_counts,
        estimates.approx_feature_quantiles,
    ],
    ids=lambda job: job.__name__,
)
def test_no_cross_join_forced_broadcast_single_partition_or_row_udf(
    spark, small_dir, plan_of, job
):
    forbidden = "Cartesian|NestedLoop|BroadcastExchange|SinglePartition|BatchEvalPython"
    assert not re.findall(forbidden, plan_of(job(spark, small_dir)))


def test_wide_join_scans_required_payment_columns_once(spark, medium_dir, plan_of):
    wide_df = build_wide_rows(LoanBook.from_tables(spark, medium_dir))
    plan = plan_of(wide_df.select("row_id", "payinterest"))
    assert get_scanned_columns(plan, "payments") == [
        ["row_ord", "account_key", "payinterest"]
    ]


def test_counting_wide_rows_scans_only_payment_join_key(spark, small_dir, plan_of):
    plan = plan_of(profiling.category_levels(spark, small_dir))
    assert get_scanned_columns(plan, "payments") == [["account_key"]]


def test_applying_stratified_split_does_not_shuffle(spark, small_dir, plan_of):
    assert "Exchange" not in plan_of(preparation.stratified_split(spark, small_dir))


def test_stored_forests_share_one_python_eval_node(spark, small_dir, plan_of):
    assert (
        plan_of(stored_models.stored_model_accuracy(spark, small_dir)).count(
            "EvalPython"
        )
        == 1
    )


def test_csv_reader_skips_unrequested_files_and_does_not_shuffle_lines(
    spark, tmp_path, plan_of
):
    for name in (DEPOSITS.file_name, PERSONS.file_name, f"{PERSONS.file_name}.bak"):
        (tmp_path / name).write_text("person_key\n1\n")
    with open_csv_files(spark, str(tmp_path), [PERSONS.file_name]) as csv_files:
        assert [block.file_name for block in csv_files.blocks.collect()] == [
            PERSONS.file_name
        ]
        assert (
            re.findall(r"\w+Join", plan_of(csv_files.numbered_lines()))
            == ["BroadcastHashJoin"] * 2
        )


def test_parsed_record_scans_use_partition_pruning(spark, tmp_path, plan_of):
    (tmp_path / PERSONS.file_name).write_text(
        "person_key,gender,marital_status\n1,F,single\n"
    )
    records = load_exports(spark, str(tmp_path), [PERSONS, DEPOSITS])
    filter_pattern = rf"PartitionFilters: \[.*{PERSONS.file_name}.*NOT is_rejected"
    assert re.search(filter_pattern, plan_of(records.accepted(PERSONS)))
    assert re.search(
        r"PartitionFilters: \[[^]]*is_rejected", plan_of(records.rejected())
    )


def test_small_upsert_does_not_shuffle_large_table(
    spark, tmp_path, plan_of, session_settings
):
    session_settings("spark.sql.autoBroadcastJoinThreshold", "20k")
    table = KeyedTable(
        BucketedTable(spark, str(tmp_path), "t", "id", 4), "id", F.col("version")
    )
    table.replace(spark.range(200_000).withColumn("version", F.lit(0)))
    table.merge(spark.range(5).withColumn("version", F.lit(1)))
    for df in (table.read(), table.rows_for(spark.range(3))):
        assert set(re.findall(r"\w+Join", plan_of(df))) == {"BroadcastHashJoin"}
    assert sorted(table.rows_for(spark.range(4, 6)).collect()) == [(4, 1), (5, 0)]
