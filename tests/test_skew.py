"""Test that salting hot keys balances partitions without changing results."""

import pytest
from pyspark.sql import functions as F

from loanrisk.book.loan_book import LoanBook
from loanrisk.book.wide_rows import build_wide_rows
from loanrisk.operators.skew import JoinSide, estimate_hot_keys, collect_large_keys
from loanrisk.plans import linking, linking_sql, preparation, preparation_sql, profiling
from loanrisk.streaming import link, wide_table
from tests.books import make_edge_case_tables, make_empty_tables, write_tables
from tests.helpers import assert_matches_sql, collect_sorted_tuples


def max_partition_fraction(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def make_repeated_rows(count, **values):
    return [{"row_ord": 10_000 + n, **values} for n in range(count)]


@pytest.fixture
def like_a_cluster(session_settings):
    """Simulate cluster-scale shuffles by disabling auto-broadcast and partition coalescing."""
    session_settings("spark.sql.autoBroadcastJoinThreshold", -1)
    session_settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session_settings("spark.sql.shuffle.partitions", 16)


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory) -> str:
    """Write data with four loans, each skewing a different table, and null or unlinked hot keys."""
    tables = make_edge_case_tables(seed=3)
    skewed_rows = {
        "relations": [{"account_key": 900 + n, "person_key": 800 + n} for n in range(4)]
        + [{"account_key": None, "person_key": n} for n in range(4_000)]
        + [{"account_key": 1_000 + n, "person_key": 800} for n in range(4_000)],
        "accounts": [{"account_key": key} for key in [900, 901, 902, *[903] * 5_000]],
        "payments": [
            {"account_key": key}
            for key in [*[900, None, 77_777] * 5_000, 901, 901, 903]
        ],
        "deposits": [{"person_key": key} for key in [*[801, None] * 5_000, 800, 800]],
        "persons": [{"person_key": 802, "gender": "F"}] * 5_000,
    }
    for name, rows in skewed_rows.items():
        tables[name] += [row | {"row_ord": 10_000 + n} for n, row in enumerate(rows)]
    return write_tables(tmp_path_factory.mktemp("skewed"), tables)


def test_detects_hot_keys_per_table_regardless_of_key_type(spark):
    numeric_df = spark.range(90_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS k"
    )
    string_df = spark.range(60_000).selectExpr(
        "if(id < 30000, 'busy', string(id)) AS k"
    )
    numeric_hot_keys, string_hot_keys = estimate_hot_keys(
        (numeric_df, "k"), (string_df, "k")
    )
    assert numeric_hot_keys == pytest.approx({7: 30_000, None: 30_000}, rel=0.3)
    assert string_hot_keys == pytest.approx({"busy": 30_000}, rel=0.3)


def test_many_hot_keys_in_one_table_do_not_mask_those_in_another(spark, like_a_cluster):
    left_df = spark.range(6_000_000).selectExpr("id AS l", "id % 1500 AS k")
    right_df = spark.range(4_500).selectExpr(
        "id AS r", "if(id < 3000, 0, id - 3000) AS k"
    )
    left_hot_keys, right_hot_keys = estimate_hot_keys((left_df, "k"), (right_df, "k"))
    assert (len(left_hot_keys), list(right_hot_keys)) == (1_500, [0])
    left_side = JoinSide(left_df, ("l",), left_hot_keys)
    right_side = JoinSide(right_df, ("r",), right_hot_keys)
    joined = left_side.join(right_side, "k", "left")
    sizes = dict(joined.rows.groupBy(F.spark_partition_id()).count().collect()).values()
    assert sum(sizes) == 18_000_000 and max(sizes) < 0.2 * sum(sizes)


def test_collect_large_keys_omits_only_negligible_keys(spark, monkeypatch):
    monkeypatch.setattr("loanrisk.operators.skew.NEGLIGIBLE_PARTS", 10)
    key_sizes_df = spark.range(50).selectExpr("id", "if(id < 3, 1000, 20) AS size")
    assert sorted(row.id for row in collect_large_keys(key_sizes_df, "size", 10)) == [
        0,
        1,
        2,
    ]


def test_stream_balances_join_fanout_without_hot_input_keys(
    spark, tmp_path, like_a_cluster
):
    counts = {"relations": 1, "accounts": 1, "payments": 500, "deposits": 500}
    tables = {
        name: make_repeated_rows(count, account_key=1, person_key=2)
        for name, count in counts.items()
    }
    wide_df = wide_table.stream_wide_table(
        spark, write_tables(tmp_path, make_empty_tables() | tables)
    )
    sizes = dict(wide_df.groupBy("_metadata.file_path").count().collect()).values()
    assert sum(sizes) == wide_df.select("row_id").distinct().count() == 250_000
    assert max(sizes) < 0.1 * sum(sizes)


@pytest.mark.parametrize("null_matches", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_inaccurate_hot_key_estimates_do_not_change_join_results(
    spark, how, null_matches
):
    left_df = spark.createDataFrame(
        enumerate([1, 1, 1, 2, 2, 3, 4, 6, None, None]), "l int, k int"
    )
    right_df = spark.createDataFrame(
        enumerate([1, 1, 2, 3, 3, 3, 5, 6, None]), "r int, k int"
    )
    left_side = JoinSide(
        left_df, ("l",), {1: 9_000, 2: 50_000, 4: 50_000, None: 50_000}
    )
    right_side = JoinSide(
        right_df, ("r",), {1: 9_000, 3: 50_000, 5: 50_000, None: 9_000}
    )
    joined = left_side.join(right_side, "k", how, null_matches)
    join_condition = (
        left_df.k.eqNullSafe(right_df.k) if null_matches else left_df.k == right_df.k
    )
    assert collect_sorted_tuples(joined.rows) == collect_sorted_tuples(
        left_df.join(right_df, join_condition, how).drop(right_df.k)
    )


@pytest.mark.parametrize(
    "job, statement",
    [
        (preparation.wide_table, preparation_sql.WIDE_TABLE),
        (preparation.clean_tables, preparation_sql.CLEAN_TABLES),
        (linking.payment_holder_lookup, linking_sql.PAYMENT_HOLDER_LOOKUP),
        (linking.link_loss_audit, linking_sql.LINK_LOSS_AUDIT),
        (linking.borrower_groups, linking_sql.BORROWER_GROUPS),
        (link.stream_link, linking_sql.ONE_TO_ONE_LINK),
        (wide_table.stream_wide_table, preparation_sql.WIDE_TABLE),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_reference_sql_on_skewed_data(
    spark, skewed_dir, like_a_cluster, job, statement
):
    assert_matches_sql(job(spark, skewed_dir), skewed_dir, statement)


@pytest.mark.parametrize(
    "rows_per_table",
    [
        {"payments": 100_000},
        {"deposits": 100_000},
        {"persons": 100_000},
        {"accounts": 100_000},
        {"payments": 3_000, "deposits": 3_000},
        {"payments": 500, "deposits": 500, "accounts": 4, "persons": 4},
    ],
    ids=lambda counts: " and ".join(counts),
)
def test_single_loan_is_distributed_across_partitions(
    spark, tmp_path, like_a_cluster, rows_per_table
):
    counts = {
        "relations": 1,
        "accounts": 1,
        "payments": 1,
        "deposits": 1,
        **rows_per_table,
    }
    tables = {
        name: make_repeated_rows(count, account_key=1, person_key=2)
        for name, count in counts.items()
    }
    book = LoanBook.from_tables(
        spark, write_tables(tmp_path, make_empty_tables() | tables)
    )
    assert max_partition_fraction(build_wide_rows(book)) < 0.2


def test_join_of_small_skewed_inputs_is_not_coalesced_to_one_partition(spark):
    single_key_df = spark.createDataFrame(enumerate([1] * 2_000), "n int, k int")
    left_df = single_key_df.toDF("l", "k")
    right_df = single_key_df.toDF("r", "k")
    hot_keys = {1: 2_000}
    joined = JoinSide(left_df, ("l",), hot_keys).join(
        JoinSide(right_df, ("r",), hot_keys), "k", "left"
    )
    assert max_partition_fraction(joined.rows) < 0.3
    assert joined.rows.count() == 2_000**2


def test_reports_handle_join_fanout_too_large_to_materialize(spark, tmp_path):
    tables = make_empty_tables() | {
        "relations": make_repeated_rows(1, account_key=1, person_key=2)
    }
    for name in ("accounts", "payments", "deposits"):
        tables[name] = make_repeated_rows(20_000, account_key=1, person_key=2)
    for i, payment in enumerate(tables["payments"]):
        payment["payinterest"] = 1e9 + 2 * (i % 2)
    data_dir = write_tables(tmp_path, tables)

    row_count = 20_000**3
    (class_row,) = profiling.class_counts(spark, data_dir).collect()
    assert class_row == (0, row_count, 1.0, row_count * 7 // 10, row_count * 3 // 10)
    moments = (
        profiling.feature_moments(spark, data_dir)
        .filter("feature = 'payinterest'")
        .first()
    )
    assert moments[1:] == (
        row_count,
        pytest.approx(1e9 + 1),
        pytest.approx(1.0),
        pytest.approx(1.0),
    )
