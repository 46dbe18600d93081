"""Score the current wide rows with previously trained forests and evaluate the predictions.

Forests are read from the input table ``forest_trees``, unless ``models`` points to the output
folder of ``training.refresh_stored_forests``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.book.loan_book import LoanBook
from loanrisk.book.wide_rows import build_wide_rows
from loanrisk.functions.draws import DEFAULT_SEED, random_choice
from loanrisk.functions.numbers import flag, rounded_ratio
from loanrisk.models.private_forest import EPSILON, noisy_label
from loanrisk.models.stored_forests import StoredForests, tree_leaves, with_leaf_values
from loanrisk.operators.metrics import (
    confusion_matrix,
    confusion_by_cutoff,
    count_predictions,
)
from loanrisk.schema import (
    ACCOUNT_KEY,
    CATEGORICAL_FEATURES,
    LABEL,
    PLAIN,
    PRIVATE,
    ROW_ID,
)
from loanrisk.session import in_parallel
from loanrisk.sources.stored import store
from loanrisk.sources.tables import read_forest_trees
from loanrisk.sources.workspace import materialize, resolve_output_folder


def _read_model_trees(
    spark: SparkSession, data_dir: str, models: str | None, name: str
) -> DataFrame:
    return read_forest_trees(spark, data_dir, models).filter(
        F.col("model_name") == name
    )


def _load_inputs_and_forests(
    data_dir: str, forest_trees: DataFrame
) -> tuple[DataFrame, StoredForests]:
    spark = forest_trees.sparkSession
    wide, forests = in_parallel(
        spark,
        lambda: build_wide_rows(LoanBook.from_tables(spark, data_dir)),
        lambda: StoredForests.load(forest_trees),
    )
    return wide, forests


def _score_wide_rows(data_dir: str, forest_trees: DataFrame) -> DataFrame:
    wide, forests = _load_inputs_and_forests(data_dir, forest_trees)
    return forests.transform(wide)


def stored_forest_scores(
    spark: SparkSession, data_dir: str, models: str | None = None
) -> DataFrame:
    """Predict each wide row's probability of severe delinquency with the stored plain forest."""
    scored = _score_wide_rows(
        data_dir, _read_model_trees(spark, data_dir, models, PLAIN)
    )
    return scored.select(
        ROW_ID, ACCOUNT_KEY, F.col("score").alias("probability"), "prediction"
    )


def stored_private_votes(
    spark: SparkSession, data_dir: str, models: str | None = None
) -> DataFrame:
    """Return each wide row's vote count and majority prediction from the stored private forest."""
    scored = _score_wide_rows(
        data_dir, _read_model_trees(spark, data_dir, models, PRIVATE)
    )
    votes = F.col("leaf_sum").cast("int")
    return scored.select(ROW_ID, ACCOUNT_KEY, votes.alias("votes"), "prediction")


def stored_model_accuracy(
    spark: SparkSession, data_dir: str, models: str | None = None
) -> DataFrame:
    """Compute each stored forest's confusion matrix, accuracy and majority-class baseline."""
    scored = _score_wide_rows(data_dir, read_forest_trees(spark, data_dir, models))
    return confusion_matrix(scored, ["model_name"]).select(
        "model_name",
        "true_positives",
        "false_negatives",
        "false_positives",
        "true_negatives",
        rounded_ratio("correct_rows", "all_rows").alias("accuracy"),
        rounded_ratio("majority_rows", "all_rows").alias("majority_share"),
    )


def stored_accuracy_by_group(
    spark: SparkSession, data_dir: str, models: str | None = None
) -> DataFrame:
    """Compute each stored forest's accuracy by gender and by marital status.

    Shows which groups lose accuracy under differential privacy.
    """
    scored = _score_wide_rows(data_dir, read_forest_trees(spark, data_dir, models))
    outcome_cols = ["model_name", LABEL, "prediction"]
    counts = scored.groupBy(*outcome_cols, *CATEGORICAL_FEATURES).count()
    level_counts = counts.unpivot(
        [*outcome_cols, "count"], list(CATEGORICAL_FEATURES), "column_name", "level"
    )
    group_cols = ["model_name", "column_name", "level"]
    return confusion_matrix(level_counts, group_cols, F.col("count")).select(
        *group_cols,
        F.col("all_rows").alias("wide_rows"),
        "positive_rows",
        "flagged_rows",
        "correct_rows",
        "accuracy",
    )


def stored_account_verdicts(
    spark: SparkSession, data_dir: str, models: str | None = None
) -> DataFrame:
    """Return each stored forest's majority vote over each loan's rows, and whether they agree."""
    wide, forests = _load_inputs_and_forests(
        data_dir, read_forest_trees(spark, data_dir, models)
    )
    predictions = wide.withColumns(
        {name: forests.flags(name) for name in (PLAIN, PRIVATE)}
    )
    loans = predictions.groupBy(ACCOUNT_KEY).agg(
        F.count("*").alias("wide_rows"),
        F.max(LABEL).alias(LABEL),
        *(F.count_if(name).alias(f"{name}_flagged") for name in (PLAIN, PRIVATE)),
    )

    def majority_vote(name: str) -> Column:
        return flag(2 * F.col(f"{name}_flagged") > F.col("wide_rows"))

    return loans.withColumns(
        {
            "plain_verdict": majority_vote(PLAIN),
            "private_verdict": majority_vote(PRIVATE),
            "models_agree": majority_vote(PLAIN) == majority_vote(PRIVATE),
        }
    )


def stored_model_roc(
    spark: SparkSession, data_dir: str, models: str | None = None
) -> DataFrame:
    """Compute each stored forest's recall, false positive rate and accuracy at cutoffs 0-100%."""
    trees = read_forest_trees(spark, data_dir, models)
    counts = count_predictions(_score_wide_rows(data_dir, trees), ["model_name"])
    # Add a zero-count row per tree so every model gets its cutoffs even when the input is empty.
    models = trees.select("model_name", F.lit(0).alias("row_count"))
    counts = counts.unionByName(models, allowMissingColumns=True)
    cutoff_metrics = confusion_by_cutoff(counts, ["model_name"])
    negative_rows = F.col("all_rows") - F.col("positive_rows")
    return cutoff_metrics.select(
        "model_name",
        "cutoff_percent",
        "true_positives",
        "false_positives",
        F.try_divide("true_positives", "positive_rows").alias("recall"),
        F.try_divide("false_positives", negative_rows).alias("false_positive_rate"),
        "accuracy",
    )


def leaf_class_counts(
    spark: SparkSession, data_dir: str, models: str | None = None
) -> DataFrame:
    """Count wide rows per class in every stored leaf to identify empty or stale leaves."""
    trees = read_forest_trees(spark, data_dir, models)
    wide, forests = _load_inputs_and_forests(data_dir, trees)
    return forests.count_leaves(tree_leaves(trees), wide, F.col(LABEL))


def private_leaf_refit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    epsilon: float = EPSILON,
    seed: int = DEFAULT_SEED,
    models: str | None = None,
) -> DataFrame:
    """Relabel the stored private forest's leaves from the current rows, and store the new forest.

    The stored forest contains no counts. The returned DataFrame includes them so the noise can be
    audited, which makes it as confidential as the source data.
    """
    trees = _read_model_trees(spark, data_dir, models, PRIVATE)
    wide, forests = _load_inputs_and_forests(data_dir, trees)
    assigned_tree = F.array(random_choice(seed, "tree", ROW_ID, forests.tree_count))
    counts = forests.count_leaves(tree_leaves(trees), wide, F.col(LABEL), assigned_tree)
    label = noisy_label(epsilon, seed, "tree_id", "node_no")
    leaves = materialize(
        counts.drop("leaf_value").withColumn("leaf_label", label), "leaves"
    )
    relabelled_trees = with_leaf_values(trees, leaves, "leaf_label")
    store(relabelled_trees, resolve_output_folder(spark, output), "relabelled_trees")
    return leaves
