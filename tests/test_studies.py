"""Test the experiments against the training jobs they reproduce."""

from unittest.mock import Mock

import numpy as np
import pytest
from loanrisk.operators.features import OneHotEncoder
from loanrisk.plans import studies
from tests.helpers import reference_roc_auc


def assert_metrics_match_predictions(metrics, predictions):
    test = predictions[predictions.split == "test"]
    assert metrics.test_rows == len(test)
    assert metrics.accuracy == pytest.approx(test.right.mean())
    assert metrics.roc_area == pytest.approx(
        reference_roc_auc(test.score, test.target_variable)
    )


def test_holdouts_have_equal_size_and_varying_accuracy(spark, learnable_dir):
    results = studies.repeated_holdout(spark, learnable_dir).sort("round_no").toPandas()
    assert list(results.round_no) == [1, 2, 3, 4, 5]
    assert results.test_rows.nunique() == results.majority_share.nunique() == 1
    assert results.plain_accuracy.nunique() > 1
    assert (results.plain_accuracy > results.majority_share).all()
    assert (results.private_accuracy >= results.majority_share - 0.03).all()
    assert (
        results.accuracy_gap == results.plain_accuracy - results.private_accuracy
    ).all()


def test_capped_holdouts_run_in_parallel_and_share_encoder_regardless_of_input_size(
    spark, awkward_dir, monkeypatch
):
    parallel_spy = Mock(wraps=studies.in_parallel)
    fit_spy = Mock(wraps=OneHotEncoder.fit)
    monkeypatch.setattr(studies, "_ROWS_IN_FLIGHT", 20)
    monkeypatch.setattr(studies, "in_parallel", parallel_spy)
    monkeypatch.setattr(OneHotEncoder, "fit", fit_spy)
    results_df = studies.repeated_holdout(
        spark, awkward_dir, holdouts=2, max_training_rows=10
    )
    assert [row.test_rows > 10 for row in results_df.collect()] == [True, True]
    assert parallel_spy.call_args.kwargs == {"at_once": 2} and fit_spy.call_count == 1


@pytest.mark.parametrize(
    "study, rows",
    [
        (studies.epsilon_sweep, 6),
        (studies.private_forest_grid, 9),
        (studies.repeated_holdout, 5),
        (studies.account_split_comparison, 4),
        (studies.membership_leak_audit, 2),
    ],
)
def test_studies_return_complete_results_on_edge_case_data(
    spark, awkward_dir, study, rows
):
    assert study(spark, awkward_dir).dropna().count() == rows
