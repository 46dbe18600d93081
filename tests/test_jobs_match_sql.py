"""Compare each job that has a SQL equivalent with its reference query on four loan books."""

import pytest

from loanrisk.plans import (
    csv_ingest,
    csv_ingest_sql,
    linking,
    linking_sql,
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
    request_review,
    request_review_sql,
    requests,
    requests_sql,
    stored_models,
    stored_models_sql,
    updates,
    updates_sql,
)
from loanrisk.streaming import (
    account_labels,
    csv_payments,
    link,
    payment_moments,
    request_scores,
    sql,
    wide_table,
)
from tests.helpers import assert_matches_sql

CSV_JOBS = {
    csv_ingest.csv_scan: csv_ingest_sql.CSV_SCAN,
    csv_ingest.csv_rejects: csv_ingest_sql.CSV_REJECTS,
    csv_ingest.csv_column_types: csv_ingest_sql.CSV_COLUMN_TYPES,
    csv_ingest.csv_load_and_link: csv_ingest_sql.CSV_LOAD_AND_LINK,
    csv_ingest.csv_wide_table: csv_ingest_sql.CSV_WIDE_TABLE,
}
LINK_JOBS = {
    linking.first_row_per_person: linking_sql.FIRST_ROW_PER_PERSON,
    linking.one_to_one_link: linking_sql.ONE_TO_ONE_LINK,
    linking.payment_holder_lookup: linking_sql.PAYMENT_HOLDER_LOOKUP,
    linking.link_loss_audit: linking_sql.LINK_LOSS_AUDIT,
    linking.link_coverage: linking_sql.LINK_COVERAGE,
    linking.repeated_key_report: linking_sql.REPEATED_KEY_REPORT,
    linking.borrower_groups: linking_sql.BORROWER_GROUPS,
    preparation.delinquency_labels: preparation_sql.DELINQUENCY_LABELS,
    preparation.clean_tables: preparation_sql.CLEAN_TABLES,
    profiling.linked_column_ranges: profiling_sql.LINKED_COLUMN_RANGES,
    profiling.label_rule_comparison: profiling_sql.LABEL_RULE_COMPARISON,
    updates.account_upsert: updates_sql.ACCOUNT_UPSERT,
    updates.label_changes: updates_sql.LABEL_CHANGES,
}
WIDE_ROW_JOBS = {
    preparation.wide_table: preparation_sql.WIDE_TABLE,
    preparation.one_hot_rows: preparation_sql.ONE_HOT_ROWS,
    profiling.category_levels: profiling_sql.CATEGORY_LEVELS,
    profiling.class_counts: profiling_sql.CLASS_COUNTS,
    profiling.feature_moments: profiling_sql.FEATURE_MOMENTS,
    profiling.feature_class_profile: profiling_sql.FEATURE_CLASS_PROFILE,
    profiling.fanout_by_account: profiling_sql.FANOUT_BY_ACCOUNT,
    profiling.imputation_audit: profiling_sql.IMPUTATION_AUDIT,
    profiling.delinquency_by_segment: profiling_sql.DELINQUENCY_BY_SEGMENT,
    requests.standardized_requests: requests_sql.STANDARDIZED_REQUESTS,
    requests.request_feature_vectors: requests_sql.REQUEST_FEATURE_VECTORS,
    requests.request_drift: requests_sql.REQUEST_DRIFT,
    requests.request_unseen_levels: requests_sql.REQUEST_UNSEEN_LEVELS,
    request_review.request_backtest: request_review_sql.REQUEST_BACKTEST,
    request_review.request_score_reasons: request_review_sql.REQUEST_SCORE_REASONS,
    stored_models.stored_forest_scores: stored_models_sql.STORED_FOREST_SCORES,
    stored_models.stored_private_votes: stored_models_sql.STORED_PRIVATE_VOTES,
    stored_models.stored_model_accuracy: stored_models_sql.STORED_MODEL_ACCURACY,
    stored_models.stored_accuracy_by_group: stored_models_sql.STORED_ACCURACY_BY_GROUP,
    stored_models.stored_account_verdicts: stored_models_sql.STORED_ACCOUNT_VERDICTS,
    stored_models.stored_model_roc: stored_models_sql.STORED_MODEL_ROC,
    stored_models.leaf_class_counts: stored_models_sql.LEAF_CLASS_COUNTS,
}
STREAM_JOBS = {
    csv_payments.stream_csv_payments: sql.CSV_PAYMENTS,
    link.stream_link: linking_sql.ONE_TO_ONE_LINK,
    wide_table.stream_wide_table: preparation_sql.WIDE_TABLE,
    account_labels.stream_account_labels: sql.ACCOUNT_LABELS,
    request_scores.stream_request_scores: sql.REQUEST_SCORES,
    request_scores.stream_daily_flag_rate: sql.DAILY_FLAG_RATE,
    payment_moments.stream_payment_moments: sql.PAYMENT_MOMENTS,
}
SQL_BY_JOB = CSV_JOBS | LINK_JOBS | WIDE_ROW_JOBS | STREAM_JOBS


def job_name(job) -> str:
    return job.__name__


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("job", SQL_BY_JOB, ids=job_name)
def test_job_matches_reference_sql(spark, request, job, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, data_dir), data_dir, SQL_BY_JOB[job])


@pytest.mark.parametrize("job", WIDE_ROW_JOBS, ids=job_name)
def test_job_handles_empty_wide_table(spark, unlinked_dir, job):
    assert_matches_sql(job(spark, unlinked_dir), unlinked_dir, SQL_BY_JOB[job])
