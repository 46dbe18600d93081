"""Test stopping and resuming the staged model comparison."""

import pytest

from loanrisk.plans.comparison import model_comparison
from loanrisk.plans.linking_sql import ONE_TO_ONE_LINK
from loanrisk.plans.preparation import model_inputs
from loanrisk.plans.preparation_sql import WIDE_TABLE
from loanrisk.plans.staged import RunStoppedError, StagedComparison, resume_stopped_run
from tests.helpers import assert_matches_sql, assert_same_rows, run_sql


def get_runs_by_stage(summary_df) -> dict:
    return {row.stage: row.finished_in_run for row in summary_df.collect()}


def test_resume_stopped_run_finishes_last_three_stages_in_second_run(
    spark, awkward_dir
):
    link_count = len(run_sql(awkward_dir, ONE_TO_ONE_LINK))
    wide_count = len(run_sql(awkward_dir, WIDE_TABLE))
    assert set(resume_stopped_run(spark, awkward_dir).collect()) == {
        ("link", link_count, 1),
        ("wide", wide_count, 1),
        ("inputs", wide_count, 2),
        ("models", 110, 2),
        ("report", 2, 2),
    }


def test_resumed_run_matches_uninterrupted_run(spark, small_dir, tmp_path):
    output_dir = str(tmp_path)
    with pytest.raises(RunStoppedError):
        StagedComparison(
            spark, small_dir, output_dir, 7, lambda stage, step: step == "train"
        ).run()
    (partial_dir,) = (tmp_path / "inputs").glob("data-*")
    assert [path.name for path in partial_dir.iterdir()] == ["train"]

    resumed = StagedComparison(spark, small_dir, output_dir, 7)
    assert get_runs_by_stage(resumed.run()) == {
        "link": 1,
        "wide": 1,
        "inputs": 2,
        "models": 2,
        "report": 2,
    }
    assert_matches_sql(resumed.saved_items("link"), small_dir, ONE_TO_ONE_LINK)
    assert_matches_sql(resumed.saved_items("wide"), small_dir, WIDE_TABLE)
    expected_df = model_inputs(spark, small_dir, seed=7).drop("indicators")
    assert_same_rows(
        resumed.saved_items("inputs").select(expected_df.columns), expected_df
    )
    assert_same_rows(
        resumed.saved_items("report"), model_comparison(spark, small_dir, seed=7)
    )

    assert set(
        get_runs_by_stage(
            StagedComparison(spark, small_dir, output_dir, 7).run()
        ).values()
    ) == {1, 2}
    assert set(
        get_runs_by_stage(
            StagedComparison(spark, small_dir, output_dir, 8).run()
        ).values()
    ) == {4}
