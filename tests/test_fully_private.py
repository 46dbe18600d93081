"""Tests for differentially private training and statistics under a per-person privacy budget."""

import math
import warnings

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanrisk.book.loan_book import LoanBook
from loanrisk.functions.draws import random_laplace
from loanrisk.functions.numbers import Range
from loanrisk.models.private_forest import PrivacyLeakWarning
from loanrisk.operators.features import Featurizer
from loanrisk.operators.private_statistics import (
    PrivacyBudget,
    MagnitudeBins,
    release_frequent_values,
    noisy_accuracy,
    fit_private_scaler,
    noisy_sums,
)
from loanrisk.plans.fully_private import (
    PrivateRelease,
    build_person_first_link,
    fully_private_training,
    sample_one_row_per_person,
)
from loanrisk.plans.preparation_sql import WIDE_TABLE
from loanrisk.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES, RELATIONS
from loanrisk.sources.stored import StoredOutput
from tests.helpers import run_sql, collect_sorted_tuples, is_within_five_sigma


def test_laplace_noise_has_expected_tail_probabilities(spark):
    noise = (
        spark.range(100_000)
        .select(random_laplace(1, "test", "id").alias("x"))
        .toPandas()
        .x
    )
    for threshold in (0, 1, 3):
        for tail in (noise > threshold, noise < -threshold):
            assert is_within_five_sigma(
                tail.sum(), [math.exp(-threshold) / 2] * 100_000
            )


def test_sum_noise_scales_with_sensitivity_over_epsilon(spark):
    terms = {f"sum_{i}": F.lit(1) for i in range(80)}
    errors = [
        value - 10
        for seed in range(5)
        for value in noisy_sums(spark.range(10), terms, 80, 4.0, seed).values()
    ]
    assert np.abs(errors).mean() == pytest.approx(80 / 4.0, rel=0.25)


def test_value_unique_to_one_person_is_released_with_probability_delta(spark):
    df = spark.range(60_000).selectExpr("if(id < 10000, 'common', string(id)) AS x")
    released = release_frequent_values(
        df, {"x": (F.col("x"), PrivacyBudget(1.0, 0.01))}, seed=1
    )["x"]
    assert "common" in released
    assert is_within_five_sigma(len(released) - 1, [0.01] * 50_000)


@pytest.mark.parametrize("per_doubling", [1, 8])
def test_magnitude_bin_contains_its_value(spark, per_doubling):
    bins = MagnitudeBins(per_doubling)
    df = spark.createDataFrame(zip([-1e9, -30.0, -0.5, 0.0, 0.5, 1379.0]), "x double")
    for value, bin_index in df.select("x", bins.of(F.col("x"))).collect():
        bin_range = bins.span([str(bin_index)])
        assert bin_range.low <= value <= bin_range.high
        assert bin_range.high - bin_range.low <= (abs(value) + 1) * (
            2 ** (1 / per_doubling) - 1
        )


def test_private_scaler_approximates_clipped_mean_and_stddev(spark):
    df = spark.range(100_000).selectExpr("if(id = 0, 1e12, 10 + 4 * (id % 2)) AS x")
    scaler = fit_private_scaler(df, {"x": Range(0.0, 20.0)}, epsilon=1.0, seed=1)
    assert (scaler.means["x"], scaler.divisors["x"]) == pytest.approx((12, 2), abs=0.02)


def test_noisy_accuracy_approximates_exact_metrics(spark):
    columns = ("int(id % 10 < 3) AS target_variable", "int(id % 10 < 4) AS prediction")
    metrics = noisy_accuracy(
        spark.range(100_000).selectExpr(*columns), epsilon=1.0, seed=1
    )
    assert metrics == pytest.approx((0.9, 0.7), abs=0.001)
    assert metrics != (0.9, 0.7)


def test_samples_one_wide_table_row_per_person(spark, awkward_dir):
    columns = ["account_key", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES]
    book = LoanBook.from_tables(spark, awkward_dir)
    sampled_rows = sample_one_row_per_person(book, seed=1).select(columns).collect()
    wide_rows = set(
        zip(*run_sql(awkward_dir, WIDE_TABLE).select(columns).to_pydict().values())
    )
    assert set(map(tuple, sampled_rows)) <= wide_rows
    assert sorted(row.account_key for row in sampled_rows) == sorted(
        {row[0] for row in wide_rows}
    )


def test_private_release_is_accurate_and_excludes_outliers_and_rare_levels(spark):
    signal_expr = "if(id < 10, 1e9, if(id % 2 = 0, 20, 900) + id % 11)"
    persons_df = spark.range(40_000).selectExpr(
        "string(id) AS row_id",
        *(
            f"double({signal_expr}) AS {name}"
            for name in ("delay_days", *NUMERIC_FEATURES)
        ),
        *(
            f"if(id < 10, 'rare', if(id % 3 = 0, 'a', 'b')) AS {name}"
            for name in CATEGORICAL_FEATURES
        ),
    )
    release = PrivateRelease.fit(persons_df, PrivacyBudget(3.0, 1e-7), seed=1)
    assert all(value_range.high < 1_100 for value_range in release.ranges.values())
    assert release.featurizer.encoder.levels == dict.fromkeys(
        CATEGORICAL_FEATURES, ["a", "b"]
    )
    assert release.accuracy > 0.95 > 0.55 > release.majority_share


def test_removing_a_person_with_many_relations_changes_at_most_two_rows(
    spark, medium_dir
):
    book = LoanBook.from_tables(spark, medium_dir)
    relations_df = book[RELATIONS].dropna()

    def sample_rows(subset_df):
        return set(
            sample_one_row_per_person(
                book.with_link(build_person_first_link(subset_df)), seed=1
            ).collect()
        )

    baseline_rows = sample_rows(relations_df)
    for person_key, _ in (
        relations_df.groupBy("person_key").count().sort(F.desc("count")).take(2)
    ):
        assert (
            len(
                baseline_rows
                ^ sample_rows(relations_df.where(F.col("person_key") != person_key))
            )
            <= 2
        )


def test_removing_a_person_only_relinks_their_account_to_the_next_candidate(spark):
    rows = [(1, 10, 1), (1, 11, 2), (2, 10, 3), (2, 11, 4), (3, 10, 5), (4, 11, 6)]
    relations_df = spark.createDataFrame(
        rows, "person_key int, account_key int, row_ord int"
    )
    assert collect_sorted_tuples(build_person_first_link(relations_df)) == [
        (1, 10, 1),
        (4, 11, 6),
    ]
    assert collect_sorted_tuples(
        build_person_first_link(relations_df.where("person_key != 1"))
    ) == [(2, 10, 3), (4, 11, 6)]


def test_group_privacy_over_two_rows_equals_per_person_budget():
    row_budget = PrivacyBudget(2.0, 1e-6).per_row_of_two()
    assert (
        2 * row_budget.epsilon,
        row_budget.delta * (1 + math.exp(row_budget.epsilon)),
    ) == pytest.approx((2.0, 1e-6))


def test_unseeded_runs_differ_and_emit_no_leak_warning(spark, medium_dir):
    with warnings.catch_warnings():
        warnings.simplefilter("error", PrivacyLeakWarning)
        first_run, second_run = (
            collect_sorted_tuples(fully_private_training(spark, medium_dir))
            for _ in range(2)
        )
    assert first_run != second_run


def test_model_beats_majority_baseline_and_splits_only_on_non_degenerate_ranges(
    spark, large_dir, tmp_path
):
    ledger = fully_private_training(spark, large_dir, str(tmp_path), seed=1).toPandas()
    assert ledger.accuracy.max() > ledger.majority_share.max() + 0.02
    folder = StoredOutput(spark, str(tmp_path), "private_release").folder()
    split_features = set(
        spark.read.parquet(f"{folder}/private").toPandas().feature.dropna()
    )
    assert split_features <= set(ledger.subject[ledger.min_value < ledger.max_value])


def test_warns_when_too_few_people_to_estimate_delay_range(spark, awkward_dir):
    with pytest.warns(UserWarning, match="too few people"):
        fully_private_training(spark, awkward_dir, seed=1)


@pytest.mark.filterwarnings("ignore:too few people")
@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
def test_ledger_sums_to_privacy_budget_without_leak_warnings(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    with warnings.catch_warnings():
        warnings.simplefilter("error", PrivacyLeakWarning)
        ledger = fully_private_training(
            spark, data_dir, str(tmp_path), 2.0, 1e-6, 1
        ).toPandas()
    assert (ledger.epsilon.sum(), ledger.delta.sum()) == pytest.approx((2.0, 1e-6))
    preparation_steps = {
        "delay_range",
        "levels",
        "feature_range",
        "scaling",
        "feature_choice",
    }
    assert set(ledger.step) == {*preparation_steps, "leaves", "accuracy"}
    assert ledger.accuracy.dropna().between(0, 1).tolist() == [True]
    featurizer = Featurizer.load(
        spark, StoredOutput(spark, str(tmp_path), "private_release").folder()
    )
    assert all(divisor > 0 for divisor in featurizer.scaler.divisors.values())
