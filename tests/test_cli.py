import pyarrow.parquet as pq
import pytest

from loanrisk import cli
from loanrisk.plans.linking import one_to_one_link
from loanrisk.sources.stored import read_stored
from tests.books import make_edge_case_tables, write_tables
from tests.helpers import assert_same_rows, collect_sorted_tuples


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert {
        "model_comparison",
        "compare_csv_folder",
        "stream_link",
    } <= cli.discover_jobs().keys()
    assert all(name in help_text for name in cli.discover_jobs())


def test_job_that_writes_requires_output_option(awkward_dir, capsys):
    with pytest.raises(SystemExit):
        cli.main(["wide_table", awkward_dir])
    assert "required: --output" in capsys.readouterr().err


def test_save_to_writes_the_returned_dataframe(spark, awkward_dir, tmp_path):
    cli.main(["one_to_one_link", awkward_dir, "--save-to", str(tmp_path)])
    stored_df = read_stored(spark, str(tmp_path), "one_to_one_link_result")
    assert_same_rows(stored_df, one_to_one_link(spark, awkward_dir))


def test_random_split_is_reproducible_only_with_a_seed(spark, small_dir, tmp_path):
    def run_split(*options):
        cli.main(["account_split", small_dir, "--save-to", str(tmp_path), *options])
        return collect_sorted_tuples(
            read_stored(spark, str(tmp_path), "account_split_result")
        )

    assert run_split("--seed", "1") == run_split("--seed", "1")
    assert run_split() != run_split()


def test_missing_column_fails_the_job_with_a_clear_message(spark, tmp_path, capsys):
    write_tables(tmp_path, make_edge_case_tables(seed=1))
    payments_path = tmp_path / "payments.parquet"
    pq.write_table(
        pq.read_table(payments_path).drop_columns("payinterest"), payments_path
    )
    with pytest.raises(SystemExit) as exc_info:
        cli.main(
            ["model_comparison", str(tmp_path), "--output", str(tmp_path / "results")]
        )
    assert exc_info.value.code == 1
    message = capsys.readouterr().err
    assert "table 'payments'" in message and "lacks payinterest" in message
