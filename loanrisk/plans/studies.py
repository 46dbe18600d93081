"""Experiments on the privacy-utility trade-off, membership inference and train/test leakage."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.book.loan_book import LoanBook
from loanrisk.book.model_inputs import ModelInputs, read_wide_rows, split_accounts
from loanrisk.book.wide_rows import build_wide_rows
from loanrisk.functions.draws import DEFAULT_SEED, derive_seed
from loanrisk.models.plain_forest import MAX_TRAINING_ROWS
from loanrisk.models.private_forest import EPSILON
from loanrisk.models.private_grid import PrivateForestGrid
from loanrisk.operators.features import OneHotEncoder
from loanrisk.operators.metrics import (
    confusion_matrix,
    evaluate,
    roc_area,
    count_predictions,
)
from loanrisk.operators.skew import skew_lookup_join
from loanrisk.operators.splitting import stratified_sample, split_by_class
from loanrisk.schema import (
    ACCOUNT_KEY,
    CATEGORICAL_FEATURES,
    LABEL,
    PERSON_KEY,
    PLAIN,
    PRIVATE,
    ROW_ID,
    SPLIT,
    TEST,
    TRAIN,
)
from loanrisk.session import in_parallel
from loanrisk.sources.workspace import materialize

EPSILONS = (0.001, 0.01, 0.05, 0.1, 1.0, 5.0)
TREE_COUNTS = (10, 30, 100)
DEPTHS = (3, 5, 8)
NUM_HOLDOUTS = 5

# Each fit caches its training rows. Fits run concurrently only if the total is within this limit.
_ROWS_IN_FLIGHT = 10_000_000
# Each fit also holds its trees in driver memory during training.
_MAX_CONCURRENT_FITS = 5


def _run_fits(
    wide: DataFrame, max_training_rows: int | None, *fits: Callable[[], DataFrame]
) -> DataFrame:
    """Run independent fits on the same rows with bounded concurrency and union the results."""
    row_count = wide.count()
    cached_rows_per_fit = min(row_count, max_training_rows or row_count)
    concurrency = min(
        max(_ROWS_IN_FLIGHT // max(cached_rows_per_fit, 1), 1), _MAX_CONCURRENT_FITS
    )
    return reduce(
        DataFrame.unionByName,
        in_parallel(wide.sparkSession, *fits, at_once=concurrency),
    )


def _pivot_metric(pivot_col: str, value: str, metric_col: str) -> Column:
    """Build an aggregate taking ``metric_col`` from the group's row where ``pivot_col == value``.

    Assumes one matching row per group.
    """
    return F.max(F.when(F.col(pivot_col) == value, F.col(metric_col)))


def _count_rows_per_split(df: DataFrame, *keys: str) -> DataFrame:
    split_counts = df.groupBy(*keys).agg(
        F.count("*").alias("wide_rows"),
        *(
            F.count_if(F.col(SPLIT) == split).alias(f"{split}_rows")
            for split in (TRAIN, TEST)
        ),
    )
    return split_counts.withColumn(
        "on_both_sides", F.least("train_rows", "test_rows") > 0
    )


def split_exposure(
    spark: SparkSession,
    data_dir: str,
    epsilon: float = EPSILON,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Report each borrower's train/test overlap and privacy loss under a row-level split.

    A loan may appear in both splits. With a per-row privacy budget of ``epsilon``, a borrower's
    guarantee weakens to ``epsilon`` times their number of training rows.
    """
    wide = build_wide_rows(LoanBook.from_tables(spark, data_dir))
    labels = materialize(wide.select(ROW_ID, ACCOUNT_KEY, PERSON_KEY, LABEL), "labels")
    split_counts = _count_rows_per_split(
        split_by_class(labels, seed=seed), ACCOUNT_KEY, PERSON_KEY
    )
    return split_counts.withColumn("person_epsilon", epsilon * F.col("train_rows"))


def _score_grid(
    spark: SparkSession, data_dir: str, seed: int, **settings: Sequence
) -> DataFrame:
    """Fit a grid of private forests on the training set of one split and score its test set."""
    inputs = ModelInputs.split_rows(read_wide_rows(spark, data_dir), seed)
    train_df = inputs.vectors(TRAIN)
    feature_names = inputs.featurizer.names
    grid = PrivateForestGrid.fit(
        train_df, feature_names, seed, summary=inputs.summary, **settings
    )
    return grid.transform(inputs.vectors(TEST))


def epsilon_sweep(
    spark: SparkSession,
    data_dir: str,
    epsilons: tuple[float, ...] = EPSILONS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Evaluate the private forest at several privacy budgets, varying only the leaf noise."""
    scored = _score_grid(spark, data_dir, seed, epsilons=epsilons)
    return evaluate(scored, ["epsilon"]).select(
        "epsilon",
        F.col("all_rows").alias("test_rows"),
        "majority_share",
        "accuracy",
        "roc_area",
    )


def private_forest_grid(
    spark: SparkSession,
    data_dir: str,
    tree_counts: tuple[int, ...] = TREE_COUNTS,
    depths: tuple[int, ...] = DEPTHS,
    epsilon: float = EPSILON,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Evaluate the private forest over a grid of tree counts and depths.

    More leaves mean fewer rows per leaf, so the noise has a larger effect.
    """
    settings = {"tree_counts": tree_counts, "depths": depths, "epsilons": [epsilon]}
    scored = _score_grid(spark, data_dir, seed, **settings)
    return evaluate(scored, ["tree_count", "depth", "empty_leaves"]).select(
        "tree_count",
        "depth",
        F.col("all_rows").alias("test_rows"),
        "empty_leaves",
        "accuracy",
        "roc_area",
    )


def repeated_holdout(
    spark: SparkSession,
    data_dir: str,
    holdouts: int = NUM_HOLDOUTS,
    seed: int = DEFAULT_SEED,
    max_training_rows: int | None = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Repeat the model comparison on several independent splits.

    This separates the accuracy lost to differential privacy from random variation.
    """
    wide = read_wide_rows(spark, data_dir)
    encoder = OneHotEncoder.fit(wide, CATEGORICAL_FEATURES)

    def run_holdout(round_no: int) -> DataFrame:
        round_seed = derive_seed(seed, "holdout", round_no)
        inputs = ModelInputs.split_rows(wide, round_seed, encoder=encoder)
        scored = inputs.fit_forests(round_seed, max_training_rows).transform(
            inputs.vectors(TEST)
        )
        result = confusion_matrix(scored, ["model"]).withColumn(
            "round_no", F.lit(round_no)
        )
        return materialize(result, "holdout")

    fits = (partial(run_holdout, round_no) for round_no in range(1, holdouts + 1))
    results = _run_fits(wide, max_training_rows, *fits)
    plain_accuracy = _pivot_metric("model", PLAIN, "accuracy")
    private_accuracy = _pivot_metric("model", PRIVATE, "accuracy")
    return results.groupBy("round_no").agg(
        F.max("all_rows").alias("test_rows"),
        F.max("majority_share").alias("majority_share"),
        plain_accuracy.alias("plain_accuracy"),
        private_accuracy.alias("private_accuracy"),
        (plain_accuracy - private_accuracy).alias("accuracy_gap"),
    )


def account_split_comparison(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    max_training_rows: int | None = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Measure how much a row-level split inflates accuracy compared with an account-level split."""
    wide = read_wide_rows(spark, data_dir)
    row_split = ModelInputs.split_rows(wide, seed)

    def build_account_split() -> ModelInputs:
        accounts = split_accounts(
            wide.groupBy(ACCOUNT_KEY).agg(F.max(LABEL).alias(LABEL)), seed
        )
        split_df = skew_lookup_join(
            wide, accounts.drop(LABEL), ACCOUNT_KEY, ROW_ID, "inner"
        )
        return ModelInputs.from_split(
            materialize(split_df, "split-rows"), row_split.featurizer.encoder
        )

    def evaluate_split(split_unit: str, inputs: ModelInputs) -> DataFrame:
        overlap_count = (
            _count_rows_per_split(inputs.rows, ACCOUNT_KEY)
            .filter("on_both_sides")
            .count()
        )
        scored = inputs.fit_forests(seed, max_training_rows).transform(
            inputs.vectors(TEST)
        )
        return evaluate(scored, ["model"]).select(
            F.lit(split_unit).alias("split_unit"),
            "model",
            F.col("all_rows").alias("test_rows"),
            F.lit(overlap_count).cast("long").alias("shared_accounts"),
            "majority_share",
            "accuracy",
            "roc_area",
        )

    fits = (
        lambda: evaluate_split("row", row_split),
        lambda: evaluate_split("account", build_account_split()),
    )
    return _run_fits(wide, max_training_rows, *fits)


def membership_leak_audit(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    max_training_rows: int | None = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Run a membership inference attack on each forest using its confidence in the true label.

    ``attack_area`` is the attack's ROC AUC: the probability that a training row gets higher
    confidence than a test row, where 0.5 means no leakage. If ``max_training_rows`` limits the
    plain forest to a sample, its AUC compares only the sampled rows with the test rows, since it
    was not trained on the rest. Row counts and accuracies always cover both splits in full.
    """
    inputs = ModelInputs.split_rows(read_wide_rows(spark, data_dir), seed)
    forests = inputs.fit_forests(seed, max_training_rows)
    class_sizes = inputs.summary.class_sizes
    scored = forests.transform(inputs.vectors())
    attack_counts = counts = materialize(
        count_predictions(scored, ["model", SPLIT]), "tally"
    )
    if max_training_rows and sum(class_sizes.values()) > max_training_rows:
        train_sample = stratified_sample(
            inputs.vectors(TRAIN), class_sizes, max_training_rows, seed
        )
        scored_members = forests.plain.transform(train_sample).withColumn(
            "model", F.lit(PLAIN)
        )
        other_counts = counts.filter(
            (F.col("model") != PLAIN) | (F.col(SPLIT) != TRAIN)
        )
        attack_counts = other_counts.unionByName(
            materialize(count_predictions(scored_members, ["model", SPLIT]), "members")
        )

    # Round off floating-point error so a score of 0.9 on label 0 ties with 0.1 on label 1.
    score = F.col("score")
    confidence = F.round(F.when(F.col(LABEL) == 1, score).otherwise(1 - score), 12)
    attack_auc = roc_area(attack_counts, ["model"], confidence, F.col(SPLIT) == TRAIN)
    split_metrics = (
        confusion_matrix(counts, ["model", SPLIT], F.col("row_count"))
        .groupBy("model")
        .agg(
            *(
                _pivot_metric(SPLIT, split, "all_rows").alias(f"{split}_rows")
                for split in (TRAIN, TEST)
            ),
            *(
                _pivot_metric(SPLIT, split, "accuracy").alias(f"{split}_accuracy")
                for split in (TRAIN, TEST)
            ),
        )
    )
    return split_metrics.join(
        attack_auc.withColumnRenamed("roc_area", "attack_area"), "model"
    )
