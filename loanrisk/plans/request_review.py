"""Backtesting and feature attribution for the stored forests' predictions on scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.book.loan_book import LoanBook, delinquency_label, scaled_delay
from loanrisk.book.requests import distinct_requests
from loanrisk.book.wide_rows import build_wide_rows
from loanrisk.models.stored_forests import StoredForests
from loanrisk.operators.asof import with_next_event
from loanrisk.schema import (
    ACCOUNT_KEY,
    ACCOUNTS,
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    RELATIONS,
)
from loanrisk.sources.tables import (
    REQUEST_ID,
    read_account_updates,
    read_forest_trees,
    read_requests,
)
from loanrisk.sources.workspace import materialize

_PREDICTION_COLUMNS = ("model_name", "prediction")
# Sentinel outcome for a closed loan. Any other outcome is the loan's label.
_CLOSED = -1
# The (label, prediction) pair for each confusion matrix cell.
_CONFUSION_CELLS = {
    "true_positives": (1, 1),
    "false_negatives": (1, 0),
    "false_positives": (0, 1),
    "true_negatives": (0, 0),
}


def request_backtest(
    spark: SparkSession, data_dir: str, models: str | None = None
) -> DataFrame:
    """Compare request predictions with observed outcomes, per stored forest and month.

    The ground truth is the loan's first update after the request, labeled using the export's delay
    range. Requests with no later update are pending, and those whose next update closes the loan
    are counted separately. Both are excluded from accuracy.
    """
    forests = StoredForests.load(read_forest_trees(spark, data_dir, models))
    scored_df = forests.transform(distinct_requests(read_requests(spark, data_dir)))
    request_time = F.col("requested_at").alias("at")
    predictions = materialize(
        scored_df.groupBy(ACCOUNT_KEY, request_time, *_PREDICTION_COLUMNS).count(),
        "answers",
    )

    delay_range = LoanBook.from_tables(
        spark, data_dir, (RELATIONS, ACCOUNTS)
    ).delay_range
    label = delinquency_label(scaled_delay(delay_range))
    latest_outcome = F.max_by(
        F.when(F.col("is_closed"), _CLOSED).otherwise(label), "update_id"
    )
    updates = read_account_updates(spark, data_dir).withColumnRenamed(
        "changed_at", "at"
    )
    outcomes = updates.groupBy(ACCOUNT_KEY, "at").agg(latest_outcome.alias("outcome"))
    backtest_df = with_next_event(predictions, outcomes, ACCOUNT_KEY, "at", "outcome")

    outcome = F.col("outcome")
    prediction = F.col("prediction")
    conditions = {
        "pending_requests": outcome.isNull(),
        "closed_requests": outcome == _CLOSED,
    }
    conditions |= {
        name: (outcome == y) & (prediction == y_pred)
        for name, (y, y_pred) in _CONFUSION_CELLS.items()
    }

    def count_requests(condition):
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    month = F.trunc(F.col("at").cast("date"), "month").alias("request_month")
    return backtest_df.groupBy("model_name", month).agg(
        *(
            count_requests(condition).alias(name)
            for name, condition in conditions.items()
        ),
        F.try_divide(*map(count_requests, (outcome == prediction, outcome >= 0))).alias(
            "accuracy"
        ),
    )


def request_score_reasons(
    spark: SparkSession, data_dir: str, models: str | None = None
) -> DataFrame:
    """Decompose each request's score from each stored forest into per-feature contributions.

    A node's expected value is the mean leaf value of the wide rows that pass through it. At each
    split on the decision path, the change in expected value is attributed to the split feature.
    ``base_score`` and the feature contributions sum to ``score``.
    """
    forests = StoredForests.load(read_forest_trees(spark, data_dir, models))
    requests = distinct_requests(read_requests(spark, data_dir))
    wide_df = build_wide_rows(LoanBook.from_tables(spark, data_dir))
    explanations = forests.explain(
        requests, wide_df, (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)
    )
    return explanations.select(REQUEST_ID, "reasons.*")
