"""Test the private forest's differential privacy invariants and predictive accuracy."""

import math
import warnings

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanrisk.functions.draws import DEFAULT_SEED
from loanrisk.models.private_forest import (
    PrivacyLeakWarning,
    PrivateForest,
    PrivateForestModel,
    count_classes_by_node,
    generate_random_trees,
    noisy_label,
)
from tests.helpers import collect_sorted_tuples, is_within_five_sigma

FEATURE_NAMES = ("x", "y")
PUBLIC_PARAMS = {"ranges": {"x": (0.0, 1.0), "y": (-1.0, 1.0)}, "classes": (0, 1)}


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(20_000).selectExpr(
        "string(id) AS row_id",
        "array(id / 20000, sin(id)) AS features",
        "int(id >= 12000) AS target_variable",
    )


@pytest.mark.parametrize(
    "negatives, positives, chance_of_one",
    [
        (30, 10, math.exp(-1) / 2),
        (10, 30, 1 - math.exp(-1) / 2),
        (7, 7, 0.5),
        (0, 0, 0.5),
    ],
)
def test_noisy_label_selects_minority_class_with_expected_probability(
    spark, negatives, positives, chance_of_one
):
    counts = {"negative_rows": F.lit(negatives), "positive_rows": F.lit(positives)}
    label = noisy_label(0.05, 1, "id")
    (positive_label_count,) = (
        spark.range(100_000).withColumns(counts).agg(F.sum(label)).first()
    )
    assert is_within_five_sigma(positive_label_count, [chance_of_one] * 100_000)


def test_thresholds_are_uniform_within_ancestor_bounds():
    ranges = np.array([[0.0, 1.0], [-5.0, 20.0], [3.0, 3.0]])
    trees = generate_random_trees(ranges, tree_count=200, depth=5, seed=1)
    normalized_thresholds = []

    def visit(node, bounds):
        if trees.is_leaf[node]:
            return
        feature = trees.feature[node]
        threshold = trees.threshold[node]
        low, high = bounds[feature]
        assert low <= threshold <= high
        if low < high:
            normalized_thresholds.append((threshold - low) / (high - low))
        visit(trees.children[node, 0], {**bounds, feature: (low, threshold)})
        visit(trees.children[node, 1], {**bounds, feature: (threshold, high)})

    for root in trees.roots:
        visit(root, dict(enumerate(ranges)))
    assert (trees.depth, trees.is_leaf.sum()) == (5, 200 * 32)
    for count in np.histogram(normalized_thresholds, bins=10, range=(0, 1))[0]:
        assert is_within_five_sigma(count, [0.1] * len(normalized_thresholds))
    for count in np.bincount(trees.feature[~trees.is_leaf]):
        assert is_within_five_sigma(count, [1 / 3] * 200 * 31)


def test_each_row_is_counted_in_exactly_one_tree_per_forest(rows):
    ranges = np.array([[0.0, 1.0], [-1.0, 1.0]])
    small = generate_random_trees(ranges, 4, 2, seed=1)
    large = generate_random_trees(ranges, 10, 3, seed=1)
    counts = count_classes_by_node([small, large], rows, seed=1).sort("node").toPandas()
    for trees, forest_counts in (
        (small, counts[: small.node_count]),
        (large, counts[small.node_count :]),
    ):
        assert (
            forest_counts.negative_rows.sum(),
            forest_counts.positive_rows.sum(),
        ) == (12_000, 8_000)
        rows_per_node = (
            forest_counts.negative_rows + forest_counts.positive_rows
        ).to_numpy()
        assert not rows_per_node[~trees.is_leaf].any()
        for tree_row_count in rows_per_node.reshape(trees.tree_count, -1).sum(axis=1):
            assert is_within_five_sigma(tree_row_count, [1 / trees.tree_count] * 20_000)


def test_public_ranges_give_data_independent_splits_without_warning(rows):
    forest = PrivateForest(seed=1, **PUBLIC_PARAMS)
    with warnings.catch_warnings():
        warnings.simplefilter("error", PrivacyLeakWarning)
        full_model = forest.fit(rows, FEATURE_NAMES)
        empty_model = forest.fit(rows.limit(0), FEATURE_NAMES)
    np.testing.assert_array_equal(
        full_model.trees.threshold, empty_model.trees.threshold
    )
    np.testing.assert_array_equal(full_model.trees.feature, empty_model.trees.feature)
    assert is_within_five_sigma(
        empty_model.labels[empty_model.trees.is_leaf].sum(), [0.5] * 3_200
    )


@pytest.mark.parametrize(
    "left_out, named", [("ranges", "feature ranges"), ("classes", "classes")]
)
def test_inferring_params_from_data_warns_of_privacy_leak(rows, left_out, named):
    with pytest.warns(PrivacyLeakWarning, match=f"^{named} taken from the data"):
        PrivateForest(seed=1, **{**PUBLIC_PARAMS, left_out: None}).fit(
            rows, FEATURE_NAMES
        )


def test_default_seed_warns_of_privacy_leak(rows):
    with pytest.warns(PrivacyLeakWarning, match="default seed"):
        PrivateForest(seed=DEFAULT_SEED, **PUBLIC_PARAMS).fit(rows, FEATURE_NAMES)


def test_learns_separable_classes_with_large_privacy_budget(rows):
    predictions_df = (
        PrivateForest(epsilon=5, seed=1, **PUBLIC_PARAMS)
        .fit(rows, FEATURE_NAMES)
        .transform(rows)
    )
    assert predictions_df.where("prediction = target_variable").count() > 0.95 * 20_000
    assert predictions_df.where("prediction != int(votes > 50)").isEmpty()


def test_fixed_seed_is_deterministic_and_omitted_seed_is_random_and_hidden(rows):
    seeded_forest = PrivateForest(seed=1, **PUBLIC_PARAMS)
    model = seeded_forest.fit(rows, FEATURE_NAMES)
    refit_model = seeded_forest.fit(rows.repartition(3), FEATURE_NAMES)
    np.testing.assert_array_equal(model.labels, refit_model.labels)
    forest = PrivateForest()
    assert forest.seed != PrivateForest().seed
    assert str(forest.seed) not in repr(forest)


def test_saved_model_stores_only_splits_and_labels_and_round_trips(
    spark, rows, tmp_path
):
    model = PrivateForest(seed=1, **PUBLIC_PARAMS).fit(rows, FEATURE_NAMES)
    model_dir = str(tmp_path / "model")
    model.save(spark, model_dir)
    saved_df = spark.read.parquet(model_dir)
    assert saved_df.columns == [
        "tree_no",
        "node_no",
        "feature",
        "threshold",
        "leaf_label",
    ]
    loaded_model = PrivateForestModel.load(spark, model_dir, FEATURE_NAMES)
    assert collect_sorted_tuples(loaded_model.transform(rows)) == collect_sorted_tuples(
        model.transform(rows)
    )
    with pytest.raises(ValueError, match="other features"):
        PrivateForestModel.load(spark, model_dir, ["x", "z"])


@pytest.mark.parametrize(
    "settings", [{"epsilon": 0}, {"depth": 0}, {"tree_count": 0}, {"depth": 25}]
)
def test_rejects_invalid_hyperparameters(settings):
    with pytest.raises(ValueError):
        PrivateForest(**settings)
