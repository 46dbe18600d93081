"""Test the reports against hand-calculated results for a small synthetic loan book.

The wide table has seven rows:

* loan 1, label 0, F and married: two payments (10, 30) times two deposits (5, 15)
* loan 2, label 1, null categories, overdue fees of 100: one payment with a null amount
* loan 3, label 0, no person row: two account rows, with delays of 350 and null
"""

import math
from datetime import date, datetime

import pytest
from pytest import approx

from loanrisk.plans import (
    linking,
    profiling,
    request_review,
    requests,
    stored_models,
    updates,
)
from loanrisk.schema import NUMERIC_FEATURES
from tests.books import make_empty_tables, write_tables


def make_rows(columns: str, *rows) -> list[dict]:
    return [
        dict(zip(columns.split(), row), row_ord=row_ord)
        for row_ord, row in enumerate(rows, 1)
    ]


def split(feature, threshold, left_node, category=None) -> dict:
    children = {"left_node": left_node, "right_node": left_node + 1}
    return {
        "feature": feature,
        "category": category,
        "threshold": threshold,
        **children,
    }


def leaves(*values) -> list[dict]:
    return [{"leaf_value": value} for value in values]


def january_date(day: int) -> datetime:
    return datetime(2025, 1, day)


# The plain tree scores loan 1's rows 0.2, 0.2, 0.6 and 0.6, loan 2's 0.9, and loan 3's 0.2 twice.
PLAIN_TREE = [
    split("overdue_expenses", 50, 1),
    split("capital_amount", 20, 3),
    *leaves(0.9, 0.2, 0.6),
]
# The private tree predicts 0 for loan 1 and 1 for the others. No wide row reaches nodes 4 to 6.
PRIVATE_TREE = [
    *(split("gender", 0.5, 1, "F"), *leaves(1)),
    *(split("total_balance", 5, 3), *leaves(0)),
    *(split("payinterest", 0, 5), *leaves(0, 1)),
]
TABLES = {
    "relations": make_rows(
        "person_key account_key", (10, 1), (20, 2), (30, 3), (10, 4), (40, 1), (50, 5)
    ),
    "accounts": make_rows(
        "account_key delay_days overdue_expenses",
        *((1, 0, 0), (2, 700, 100), (3, 350, math.nan), (3, None, None)),
        *((4, 9_000, math.nan), (4, 9_000, None), (9, 1, 1), (None, 1, 1)),
    ),
    "deposits": make_rows("person_key accounting_balance", (10, 5), (10, 15), (40, 99)),
    "payments": make_rows(
        "account_key capital_amount", (1, 10), (1, 30), (2, None), (9, 1)
    ),
    "persons": make_rows(
        "person_key gender marital_status",
        (10, "F", "married"),
        (20,),
        (40, "M"),
        (40, "m"),
    ),
    "account_updates": make_rows(
        "update_id account_key changed_at is_closed delay_days",
        *((1, 2, january_date(10), False, 0), (2, 2, january_date(11), False, 1)),
        *((3, 2, january_date(11), False, 650), (4, 2, january_date(12), False, 100)),
        *((5, 1, january_date(25), True, 0), (6, 5, january_date(5), False, 0)),
    ),
    "score_requests": make_rows(
        "request_id requested_at account_key overdue_expenses gender"
        " capital_amount total_balance payinterest",
        *[(1, january_date(10), 2, 200, "X")] * 2,
        (2, january_date(20), 1, -20, "F", 30, 9, 1),
        (3, datetime(2025, 2, 1)),
    ),
    "forest_trees": make_rows(
        "tree_id model_name nodes",
        (1, "plain", PLAIN_TREE),
        (2, "private", PRIVATE_TREE),
    ),
}
# Overdue fees are 100 in one wide row and 0 in the other six.
FEE_MEAN = 100 / 7
FEE_DEVIATION = 100 * math.sqrt(6) / 7


@pytest.fixture(scope="module")
def rows_of(spark, tmp_path_factory):
    """Return a function that collects a job's rows, optionally filtered, sorted by leading columns."""
    data_dir = write_tables(
        tmp_path_factory.mktemp("by-hand"), make_empty_tables() | TABLES
    )

    def run_job(job, condition="true"):
        result_df = job(spark, data_dir).filter(condition)
        return [tuple(row) for row in result_df.sort(result_df.columns[:3]).collect()]

    return run_job


def test_link_coverage(rows_of):
    rows = rows_of(linking.link_coverage)
    assert len(rows) == 16
    assert [row for row in rows if row[2:] != (0, 0)] == [
        ("accounts", "linked", 4, 3),
        ("accounts", "lost_in_link", 2, 1),
        ("accounts", "no_relation", 1, 1),
        ("accounts", "null_key", 1, 0),
        ("deposits", "linked", 2, 1),
        ("deposits", "lost_in_link", 1, 1),
        ("payments", "linked", 3, 2),
        ("payments", "no_relation", 1, 1),
        ("persons", "linked", 2, 2),
        ("persons", "lost_in_link", 2, 1),
    ]


def test_repeated_key_report(rows_of):
    assert rows_of(linking.repeated_key_report) == [
        ("accounts", 3, 2, 2, 3),
        ("accounts", 4, 2, 1, 5),
        ("persons", 40, 2, 2, 3),
    ]


def test_linked_column_ranges(rows_of):
    stats_by_column = {
        name: stats for name, *stats in rows_of(profiling.linked_column_ranges)
    }
    assert len(stats_by_column) == 12
    assert stats_by_column["delay_days"] == [3, 1, 0, 700]
    assert stats_by_column["overdue_expenses"] == [2, 2, 0, 100]
    assert stats_by_column["accounting_balance"] == [2, 0, 5, 15]
    assert stats_by_column["capital_amount"] == [2, 1, 10, 30]
    assert stats_by_column["payinterest"] == [0, 3, None, None]


def test_fanout_by_account(rows_of):
    assert rows_of(profiling.fanout_by_account) == [
        (1, 10, 1, 2, 2, 1, 4, 4 / 7),
        (2, 20, 1, 1, 0, 1, 1, 1 / 7),
        (3, 30, 2, 0, 0, 0, 2, 2 / 7),
    ]


def test_imputation_audit(rows_of):
    counts_by_column = {
        name: counts for name, *counts in rows_of(profiling.imputation_audit)
    }
    assert len(counts_by_column) == 14
    assert counts_by_column["delay_days"] == [0, 1, 6]
    assert counts_by_column["overdue_expenses"] == [0, 2, 5]
    assert counts_by_column["accounting_balance"] == [3, 0, 4]
    assert counts_by_column["available_balance"] == [3, 4, 0]
    assert counts_by_column["capital_amount"] == counts_by_column["gender"] == [2, 1, 4]


def test_delinquency_by_segment(rows_of):
    assert rows_of(profiling.delinquency_by_segment) == [
        ("F", "married", 4, 0, 0.0, 1, 0, 0.0),
        ("M", "single", 3, 1, 1 / 3, 2, 1, 0.5),
    ]


def test_label_rule_comparison(rows_of):
    assert rows_of(profiling.label_rule_comparison) == [
        (0, 0, 2, 1, 0, 0),
        (0, 1, 1, 0, 350, 350),
        (1, 1, 1, 0, 700, 700),
    ]


def test_feature_class_profile(rows_of):
    assert rows_of(
        profiling.feature_class_profile, "feature RLIKE 'capital|overdue'"
    ) == [
        ("capital_amount", 0, 6, approx(40 / 3), approx(math.sqrt(1_400) / 3), 0, 30),
        ("capital_amount", 1, 1, 0, 0, 0, 0),
        ("overdue_expenses", 0, 6, 0, 0, 0, 0),
        ("overdue_expenses", 1, 1, 100, 0, 100, 100),
    ]


def test_request_drift(rows_of):
    assert rows_of(requests.request_drift, "feature RLIKE 'overdue|total_balance'") == [
        (
            "overdue_expenses",
            approx(FEE_MEAN),
            60,
            approx((60 - FEE_MEAN) / FEE_DEVIATION),
            1,
            1,
        ),
        ("total_balance", 0, 3, 3, 0, 1),
    ]


def test_request_feature_vectors(rows_of):
    rows = rows_of(requests.request_feature_vectors)
    feature_names = [*NUMERIC_FEATURES, "gender_M", "marital_status_single"]
    assert [row[1:3] for row in rows] == list(enumerate(feature_names)) * 3
    fees, is_male, is_single = (
        [row[3] for row in rows[index::13]] for index in (3, 11, 12)
    )
    assert fees == approx([(fee - FEE_MEAN) / FEE_DEVIATION for fee in (200, -20, 0)])
    assert (is_male, is_single) == ([0, 0, 1], [1, 1, 1])


def test_request_unseen_levels(rows_of):
    assert rows_of(requests.request_unseen_levels) == [("gender", "X", 1)]


def test_label_changes(rows_of):
    assert rows_of(updates.label_changes) == [
        (1, 0, None, "closed"),
        (2, 1, 0, "delay_changed"),
        (3, 0, 1, "range_moved"),
        (5, None, 0, "opened"),
    ]


def test_stored_accuracy_by_group(rows_of):
    assert rows_of(
        stored_models.stored_accuracy_by_group, "level IN ('F', 'single')"
    ) == [
        ("plain", "gender", "F", 4, 0, 2, 2, 0.5),
        ("plain", "marital_status", "single", 3, 1, 1, 3, 1.0),
        ("private", "gender", "F", 4, 0, 0, 4, 1.0),
        ("private", "marital_status", "single", 3, 1, 3, 1, 1 / 3),
    ]


def test_stored_account_verdicts(rows_of):
    assert rows_of(stored_models.stored_account_verdicts) == [
        (1, 4, 0, 2, 0, 0, 0, True),
        (2, 1, 1, 1, 1, 1, 1, True),
        (3, 2, 0, 0, 2, 0, 1, False),
    ]


def test_stored_model_roc(rows_of):
    rows = rows_of(stored_models.stored_model_roc)
    assert [rows[index] for index in (19, 20, 60, 90, 101, 201)] == [
        ("plain", 19, 1, 6, 1.0, 1.0, 1 / 7),
        ("plain", 20, 1, 2, 1.0, 2 / 6, 5 / 7),
        ("plain", 60, 1, 0, 1.0, 0.0, 1.0),
        ("plain", 90, 0, 0, 0.0, 0.0, 6 / 7),
        ("private", 0, 1, 2, 1.0, 2 / 6, 5 / 7),
        ("private", 100, 0, 0, 0.0, 0.0, 6 / 7),
    ]


def test_leaf_class_counts(rows_of):
    assert rows_of(stored_models.leaf_class_counts) == [
        *((1, 2, 0.9, 0, 1), (1, 3, 0.2, 4, 0), (1, 4, 0.6, 2, 0)),
        *((2, 1, 1.0, 2, 1), (2, 3, 0.0, 4, 0), (2, 5, 0.0, 0, 0), (2, 6, 1.0, 0, 0)),
    ]


def test_request_backtest(rows_of):
    months = [
        (date(2025, 1, 1), 0, 1, 1, 0, 0, 0, 1.0),
        (date(2025, 2, 1), 1, 0, 0, 0, 0, 0, None),
    ]
    expected = [(model, *month) for model in ("plain", "private") for month in months]
    assert rows_of(request_review.request_backtest) == expected


def test_request_score_reasons(rows_of):
    columns = ("score", "base_score", *NUMERIC_FEATURES, "gender", "marital_status")
    plain, private = (
        {name: value for name, value in zip(columns, row[2:]) if value}
        for row in rows_of(request_review.request_score_reasons, "request_id = 2")
    )
    contributions = {"overdue_expenses": 2 / 6 - 2.9 / 7, "capital_amount": 0.6 - 2 / 6}
    assert plain == approx({"score": 0.6, "base_score": 2.9 / 7, **contributions})
    assert private == approx(
        {"score": 1, "base_score": 3 / 7, "gender": -3 / 7, "payinterest": 1}
    )
