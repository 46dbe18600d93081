import random

import pytest

from loanrisk.operators.metrics import confusion_matrix, evaluate


def make_scored_df(spark, rows):
    schema = "model string, target_variable int, score double, prediction int"
    return spark.createDataFrame([(*row, int(row[2] > 0.5)) for row in rows], schema)


def test_accuracy_is_fraction_of_correct_predictions(spark):
    scored_df = make_scored_df(
        spark, zip("mmmmm", [0, 1, 1, 0, 0], [0.0, 1.0, 0.5, 0.1, 0.2])
    )
    result = confusion_matrix(scored_df, ["model"]).first()
    assert result[1:5] == (1, 1, 0, 3)
    assert (result.accuracy, result.majority_share) == (0.8, 0.6)


def test_roc_auc_matches_pairwise_comparison(spark):
    rng = random.Random(0)
    scores = [
        0.0,
        1.0,
        0.5,
        1e-15,
        2e-15,
        0.3,
        0.3000001,
        *(rng.random() ** 4 for _ in range(60)),
    ]
    rows = [
        (model, rng.randrange(2), rng.choice(scores))
        for model in "ab"
        for _ in range(400)
    ]
    for result in evaluate(make_scored_df(spark, rows), ["model"]).collect():
        positives = [
            score for model, label, score in rows if model == result.model and label
        ]
        negatives = [
            score for model, label, score in rows if model == result.model and not label
        ]
        u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
        assert result.roc_area == pytest.approx(
            u_statistic / len(positives) / len(negatives), rel=1e-12
        )


def test_roc_auc_is_null_for_single_class(spark):
    result = evaluate(
        make_scored_df(spark, [("m", 0, 0.2), ("m", 0, 0.7)]), ["model"]
    ).first()
    assert (result.accuracy, result.roc_area) == (0.5, None)
