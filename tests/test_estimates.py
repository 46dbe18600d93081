"""Tests that sketch-based estimates stay within their error bounds."""

import pytest

from loanrisk.plans import estimates
from loanrisk.plans.preparation_sql import WIDE_TABLE
from loanrisk.schema import NUMERIC_FEATURES, PAYMENTS
from tests.books import make_empty_tables, write_tables
from tests.helpers import run_sql

parametrize_datasets = pytest.mark.parametrize(
    "tables", ["medium_dir", "awkward_dir", "empty_dir"]
)


@parametrize_datasets
def test_quantiles_are_observed_values_within_rank_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    wide_pdf = run_sql(data_dir, WIDE_TABLE).to_pandas()
    quantiles = sorted(estimates.approx_feature_quantiles(spark, data_dir).collect())
    expected = [
        (name, p) for name in sorted(NUMERIC_FEATURES) for p in estimates.PERCENTILES
    ]
    assert [row[:2] for row in quantiles] == (expected if len(wide_pdf) else [])
    for feature, percentile, value in quantiles:
        assert (wide_pdf[feature] == value).any()
        assert (wide_pdf[feature] < value).sum() <= (percentile / 100 + 0.001) * len(
            wide_pdf
        ) + 1
        assert (wide_pdf[feature] <= value).sum() >= (percentile / 100 - 0.001) * len(
            wide_pdf
        ) - 1


@parametrize_datasets
def test_distinct_key_counts_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    counts = estimates.approx_key_counts(spark, data_dir).collect()
    assert len({row[:2] for row in counts}) == 6
    for source, key, row_count, null_count, distinct_count in counts:
        keys = run_sql(data_dir, f"SELECT {key} FROM {source}")[key]
        assert (row_count, null_count) == (len(keys), keys.null_count)
        assert distinct_count == pytest.approx(len(keys.drop_null().unique()), rel=0.05)


@parametrize_datasets
def test_reports_hot_keys_with_at_least_one_percent_of_rows(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    hot_keys = estimates.approx_hot_keys(spark, data_dir).collect()
    for source, key in [
        ("payments", "account_key"),
        ("relations", "account_key"),
        ("relations", "person_key"),
        ("deposits", "person_key"),
    ]:
        keys = (
            run_sql(data_dir, f"SELECT {key} FROM {source}")[key]
            .drop_null()
            .to_pandas()
        )
        reported = {
            row.key_value: row.estimated_rows
            for row in hot_keys
            if row[:2] == (source, key)
        }
        exact_counts = keys.value_counts()
        assert (
            set(exact_counts.index[exact_counts >= 0.01 * len(keys)]) <= reported.keys()
        )
        for value, estimate in reported.items():
            assert (
                exact_counts[value]
                >= 0.005 * len(keys)
                >= abs(estimate - exact_counts[value])
            )


def test_merged_sketches_keep_error_bounds_and_ignore_duplicates(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(estimates, "_TASKS_PER_MERGE", 2)
    key_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS account_key"
    payments_df = spark.range(400_000).selectExpr(
        "id AS row_ord", key_expr, *(f"0D AS {name}" for name in PAYMENTS.numbers)
    )

    def estimate_distinct_accounts(name, df):
        folder = tmp_path / name
        df.write.parquet(str(folder / "payments.parquet"))
        data_dir = write_tables(
            folder, {t: [] for t in make_empty_tables() if t != "payments"}
        )
        (hot_key,) = estimates.approx_hot_keys(spark, data_dir).collect()
        assert hot_key.key_value == -1
        assert hot_key.estimated_rows == pytest.approx(df.count() / 100, rel=0.1)
        counts_df = estimates.approx_key_counts(spark, data_dir)
        return counts_df.where("source = 'payments'").first().distinct_keys

    baseline = estimate_distinct_accounts("once", payments_df.coalesce(1))
    assert baseline == pytest.approx(394_402, rel=0.05)
    assert (
        estimate_distinct_accounts(
            "twice", payments_df.union(payments_df).repartition(7)
        )
        == baseline
    )
