"""Test the forest training jobs on held-out rows and by traversing their saved trees."""

import math
import warnings

import numpy as np
import pytest

from loanrisk.book.loan_book import LoanBook
from loanrisk.book.model_inputs import ModelInputs, materialize_wide_rows
from loanrisk.models.private_forest import PrivateForest
from loanrisk.models.stored_forests import tree_leaves, tree_nodes
from loanrisk.plans.comparison import model_comparison
from loanrisk.plans.csv_ingest import csv_model_comparison
from loanrisk.plans.csv_ingest_sql import CSV_WIDE_TABLE
from loanrisk.plans.preparation import account_split
from loanrisk.plans.preparation_sql import WIDE_TABLE
from loanrisk.plans.profiling_sql import CATEGORY_LEVELS
from loanrisk.plans.stored_models import private_leaf_refit
from loanrisk.plans.stored_models_sql import LEAF_CLASS_COUNTS
from loanrisk.schema import CATEGORICAL_FEATURES
from loanrisk.sources.stored import read_stored
from loanrisk.sources.tables import read_forest_trees
from tests.helpers import assert_same_rows, run_sql, is_within_five_sigma


def get_feature_value(row: dict, feature: str) -> float:
    indicators = {f"{column}_{row.get(column)}" for column in CATEGORICAL_FEATURES}
    return row[feature] if feature in row else float(feature in indicators)


def predict_from_saved_nodes(nodes, rows) -> list[float]:
    """Return each row's mean leaf value by traversing every tree node by node."""
    nodes_by_key = {(node.tree_no, node.node_no): node for node in nodes}

    def get_leaf_value(tree_no, row):
        node = nodes_by_key[tree_no, 0]
        while node.feature is not None:
            goes_left = get_feature_value(row, node.feature) <= node.threshold
            node = nodes_by_key[
                tree_no, node.left_node if goes_left else node.right_node
            ]
        return node.leaf_value

    return [
        np.mean([get_leaf_value(tree_no, row) for tree_no in range(10)]) for row in rows
    ]


def held_out(predictions_df):
    predictions_pdf = predictions_df.toPandas()
    test_pdf = predictions_pdf[predictions_pdf.split == "test"]
    assert len(test_pdf) == math.ceil(len(predictions_pdf) * 3 / 10)
    accuracy = (test_pdf.prediction == test_pdf.target_variable).mean()
    return (
        test_pdf,
        accuracy,
        test_pdf.target_variable.value_counts(normalize=True).max(),
    )


@pytest.fixture(scope="module")
def noisy_rows(spark):
    return spark.range(1_500).selectExpr(
        "string(id) AS row_id",
        "array(double(id % 40), double(id % 7)) AS features",
        "int(id % 40 + 25 * sin(id) > 25) AS target_variable",
    )


def test_scaler_summary_matches_scanned_class_counts_and_domain(spark, awkward_dir):
    inputs = ModelInputs.split_rows(
        materialize_wide_rows(LoanBook.from_tables(spark, awkward_dir)), 1
    )
    train_df = inputs.vectors("train")
    names = inputs.featurizer.names
    assert inputs.summary.class_sizes == dict(
        train_df.groupBy("target_variable").count().collect()
    )
    actual, expected = (
        PrivateForest().domain(train_df, names, s) for s in (inputs.summary, None)
    )
    assert actual[0].tolist() == expected[0].tolist() and actual[1] == expected[1]


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_csv_model_comparison_uses_all_wide_table_rows(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    plain, private = csv_model_comparison(spark, data_dir).sort("model").collect()
    assert plain[1:4] == private[1:4]
    assert plain.train_rows + plain.test_rows == len(run_sql(data_dir, CSV_WIDE_TABLE))
    assert plain.correct_rows > plain.test_rows - plain.test_positives


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "unlinked_dir"])
def test_refit_counts_each_row_once_and_updates_only_leaf_labels(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    refit_df = private_leaf_refit(spark, data_dir, str(tmp_path))
    leaves_pdf = refit_df.toPandas()
    labels = run_sql(data_dir, WIDE_TABLE).to_pandas().delay_days > 180
    assert leaves_pdf.negative_rows.sum() == (~labels).sum()
    assert leaves_pdf.positive_rows.sum() == labels.sum()
    full_counts_pdf = run_sql(data_dir, LEAF_CLASS_COUNTS).to_pandas()
    reachable_pdf = leaves_pdf.merge(full_counts_pdf, on=["tree_id", "node_no"])
    assert (reachable_pdf.negative_rows_x <= reachable_pdf.negative_rows_y).all()
    assert (reachable_pdf.positive_rows_x <= reachable_pdf.positive_rows_y).all()

    margin = leaves_pdf.positive_rows - leaves_pdf.negative_rows
    is_minority = (leaves_pdf.leaf_label != (margin > 0))[margin != 0]
    assert is_within_five_sigma(
        is_minority.sum(), np.exp(-0.05 * margin[margin != 0].abs()) / 2
    )
    assert is_within_five_sigma(
        leaves_pdf.leaf_label[margin == 0].sum(), [0.5] * (margin == 0).sum()
    )

    stored_df = read_stored(spark, str(tmp_path), "relabelled_trees")
    original_df = read_forest_trees(spark, data_dir).where("model_name = 'private'")
    assert stored_df.dtypes == original_df.dtypes
    new_labels_df = refit_df.select("tree_id", "node_no", "leaf_label")
    assert sorted(tree_leaves(stored_df).collect()) == sorted(new_labels_df.collect())
    assert_same_rows(
        *(tree_nodes(df).drop("leaf_value") for df in (stored_df, original_df))
    )
