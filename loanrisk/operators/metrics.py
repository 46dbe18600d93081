"""Classification metrics, computed from aggregated counts so that rows are scored only once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.functions.numbers import total
from loanrisk.schema import LABEL
from loanrisk.sources.workspace import materialize

# Scores are ranked within equal-width log-odds bands, which also spreads out the scores clustered
# near 0 and 1. The margin keeps the log-odds finite, giving about 14,000 bands.
_BANDS_PER_LOG_ODDS = 256
_ODDS_MARGIN = 1e-12


def count_predictions(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return ``row_count`` per group, label, ``score`` and ``prediction``."""
    return scored.groupBy(*group_cols, LABEL, "score", "prediction").agg(
        F.count("*").alias("row_count")
    )


def _count_where(condition: Column, weight: Column | int) -> Column:
    return total(F.when(condition, weight))


def confusion_matrix(
    scored: DataFrame, group_cols: Sequence[str], weight: Column | int = 1
) -> DataFrame:
    """Compute confusion counts, ``accuracy`` and the majority-class baseline ``majority_share``."""
    actual_positive = F.col(LABEL) == 1
    predicted_positive = F.col("prediction") == 1
    counts = scored.groupBy(*group_cols).agg(
        _count_where(actual_positive & predicted_positive, weight).alias(
            "true_positives"
        ),
        _count_where(actual_positive & ~predicted_positive, weight).alias(
            "false_negatives"
        ),
        _count_where(~actual_positive & predicted_positive, weight).alias(
            "false_positives"
        ),
        _count_where(~actual_positive & ~predicted_positive, weight).alias(
            "true_negatives"
        ),
    )
    majority_count = F.greatest(
        "positive_rows", F.col("all_rows") - F.col("positive_rows")
    )
    totals = counts.selectExpr(
        "*",
        "true_positives + false_negatives + false_positives + true_negatives AS all_rows",
        "true_positives + false_negatives AS positive_rows",
        "true_positives + false_positives AS flagged_rows",
        "true_positives + true_negatives AS correct_rows",
    )
    return totals.withColumns(
        {
            "majority_rows": majority_count,
            "accuracy": F.try_divide("correct_rows", "all_rows"),
            "majority_share": F.try_divide(majority_count, "all_rows"),
        }
    )


def roc_area(
    counts: DataFrame, group_cols: Sequence[str], score: Column, is_positive: Column
) -> DataFrame:
    """Compute the exact ROC AUC from prediction counts, with tied pairs counting as half.

    Scores must be between 0 and 1. Pairs are compared first within score bands and then across
    bands, so no task has to rank all the scores of a group.
    """
    weight = F.col("row_count").cast("double")
    per_score = counts.groupBy(*group_cols, score.alias("place")).agg(
        _count_where(is_positive, weight).alias("positives"),
        _count_where(~is_positive, weight).alias("negatives"),
    )
    score_col = F.col("place")
    log_odds = F.ln((score_col + _ODDS_MARGIN) / (1 - score_col + _ODDS_MARGIN))
    banded = per_score.withColumns(
        {
            "wins": F.col("positives") * F.col("negatives") / 2,
            "band": F.floor(log_odds * _BANDS_PER_LOG_ODDS),
        }
    )
    per_band = _accumulate_concordant_pairs(
        banded, [*group_cols, "band"]
    ).withColumnRenamed("band", "place")
    auc = F.try_divide("wins", F.col("positives") * F.col("negatives"))
    return _accumulate_concordant_pairs(per_band, group_cols).select(
        *group_cols, auc.alias("roc_area")
    )


def _accumulate_concordant_pairs(
    counts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Sum counts per group, adding each (positive, lower-ranked negative) pair to ``wins``."""
    negatives_below = F.sum("negatives").over(
        Window.partitionBy(*group_cols).orderBy("place")
    ) - F.col("negatives")
    pair_counts = counts.withColumn(
        "wins", F.col("wins") + F.col("positives") * negatives_below
    )
    sum_aggs = (F.sum(name).alias(name) for name in ("wins", "positives", "negatives"))
    return pair_counts.groupBy(*group_cols).agg(*sum_aggs)


def evaluate(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the ``confusion_matrix`` columns and ``roc_area`` for each group."""
    counts = materialize(count_predictions(scored, group_cols), "tally")
    auc_by_group = roc_area(counts, group_cols, F.col("score"), F.col(LABEL) == 1)
    return confusion_matrix(counts, group_cols, F.col("row_count")).join(
        auc_by_group, list(group_cols)
    )


def confusion_by_cutoff(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``confusion_matrix`` per ``cutoff_percent``, predicting positive above the cutoff."""
    cutoffs = F.sequence(F.lit(0), F.lit(100))
    num_exceeded = F.size(
        F.filter(cutoffs, lambda percent: F.col("score") > percent / 100)
    )
    bucketed = counts.groupBy(*group_cols, LABEL, num_exceeded.alias("exceeded")).agg(
        F.sum("row_count").alias("row_count")
    )
    predictions = bucketed.withColumn("cutoff_percent", F.explode(cutoffs)).withColumn(
        "prediction", (F.col("cutoff_percent") < F.col("exceeded")).cast("int")
    )
    return confusion_matrix(
        predictions, [*group_cols, "cutoff_percent"], F.col("row_count")
    )
