"""Transform scoring requests with the featurizer fitted on the wide rows, and monitor drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from loanrisk.book.loan_book import LoanBook
from loanrisk.book.requests import distinct_requests
from loanrisk.book.summaries import (
    summarize_loans,
    fit_wide_featurizer,
    compute_wide_moments,
)
from loanrisk.functions.numbers import double_literal
from loanrisk.functions.reshape import unpivot_structs
from loanrisk.operators.features import Featurizer, Scaler
from loanrisk.operators.moments import with_stddev
from loanrisk.schema import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from loanrisk.sources.stored import StoredOutput, store
from loanrisk.sources.tables import REQUEST_ID, read_requests
from loanrisk.sources.workspace import resolve_output_folder


def standardized_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each request's numeric features using statistics from the wide rows."""
    requests = distinct_requests(read_requests(spark, data_dir))
    scaler = Scaler.from_moments(
        compute_wide_moments(LoanBook.from_tables(spark, data_dir))
    )
    return scaler.transform(requests).select(REQUEST_ID, *NUMERIC_FEATURES)


def request_feature_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the featurizer, then use it to write one feature vector per request.

    Returns the stored vectors exploded to one row per request and feature.
    """
    requests = distinct_requests(read_requests(spark, data_dir))
    output = resolve_output_folder(spark, output)
    with StoredOutput(spark, output, "featurizer").publish() as folder:
        fit_wide_featurizer(LoanBook.from_tables(spark, data_dir)).save(spark, folder)
    featurizer = Featurizer.load(spark, folder)

    vectors = featurizer.transform(requests).select(
        REQUEST_ID, featurizer.vector().alias(FEATURES)
    )
    exploded = store(vectors, output, "request_vectors").select(
        REQUEST_ID, F.posexplode(FEATURES).alias("feature_no", "feature_value")
    )
    feature_name = F.get(F.lit(featurizer.names), "feature_no")
    return exploded.select(
        REQUEST_ID, "feature_no", feature_name.alias("feature"), "feature_value"
    )


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure request feature drift against the means and ranges fitted on the wide rows."""
    requests = distinct_requests(read_requests(spark, data_dir))
    fitted_stats = with_stddev(
        compute_wide_moments(LoanBook.from_tables(spark, data_dir))
    ).collect()
    drift_metrics = requests.agg(
        *(_compute_drift_metrics(stats).alias(stats.feature) for stats in fitted_stats)
    )
    return unpivot_structs(drift_metrics, NUMERIC_FEATURES, "feature")


def _compute_drift_metrics(stats: Row) -> Column:
    value = F.col(stats.feature)
    fitted_mean = double_literal(stats.mean_value)
    return F.struct(
        fitted_mean.alias("fitted_mean"),
        F.avg(value).alias("request_mean"),
        ((F.avg(value) - fitted_mean) / double_literal(stats.divisor)).alias(
            "mean_shift"
        ),
        F.count_if(value < double_literal(stats.min_value)).alias("below_range"),
        F.count_if(value > double_literal(stats.max_value)).alias("above_range"),
    )


def request_unseen_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests for each categorical level that does not appear in the wide rows.

    An unseen level is one-hot encoded as all zeros, so models silently treat it as the first level.
    """
    requests = distinct_requests(read_requests(spark, data_dir))
    segments = summarize_loans(
        LoanBook.from_tables(spark, data_dir), by=CATEGORICAL_FEATURES
    )
    request_levels, known_levels = (
        df.unpivot([], list(CATEGORICAL_FEATURES), "column_name", "level")
        for df in (requests, segments)
    )
    counts = request_levels.groupBy("column_name", "level").agg(
        F.count("*").alias("request_count")
    )
    return counts.join(known_levels.distinct(), ["column_name", "level"], "left_anti")
