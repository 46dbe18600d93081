"""Assertion helpers and single-node reference implementations for checking job results."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tests.books import SCHEMAS


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a query in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(str(path)).create_view(name)
        return connection.sql(query).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            float(f"{value:.6g}") for value in row if isinstance(value, float)
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and small float differences."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if actual_row != expected_row:
            assert actual_row == tuple(map(_approx_if_float, expected_row))


def _approx_if_float(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-8, abs=1e-8) if isinstance(value, float) else value
    )


def assert_matches_sql(actual: DataFrame, data_dir: str, query: str) -> None:
    assert_same_rows(actual, run_sql(data_dir, query))


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, df.collect()), key=repr)


def reference_roc_auc(scores: Sequence[float], labels: Sequence[bool]) -> float:
    """Compute ROC AUC from average ranks (Mann-Whitney U), counting ties as one half."""
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    is_positive = np.asarray(labels, bool)
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (ranks[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def is_within_five_sigma(observed: float, probs: Sequence[float]) -> bool:
    """Check that a success count is within five sigma of the mean for independent Bernoulli trials."""
    probs = np.asarray(probs)
    return abs(observed - probs.sum()) <= 5 * np.sqrt((probs * (1 - probs)).sum())
