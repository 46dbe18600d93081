"""Salted joins for skewed data, where a few hot keys account for much of a table.

Each hot key is salted over a grid of ``lines`` by ``columns`` cells: a left row is hashed to one
line and replicated across all columns, and a right row is hashed to one column and replicated
across all lines. Every matching pair then occurs in exactly one cell. Estimates affect only the
grid size: all rows are joined, and the result equals that of an unsalted join.

Adaptive query execution (AQE) is not a substitute. It does not split the null-supplying side of an
outer join, and it measures skew by input size rather than by join output size.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Mapping
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from loanrisk.session import in_parallel, get_shuffle_partitions

# Fraction of rows sampled to estimate per-key row counts.
SAMPLE_FRACTION = 0.01
# A key with fewer rows in a table cannot overload a task through input size alone.
HOT_KEY_MIN_ROWS = 1_000
# Neither can a key with under 1 / NEGLIGIBLE_PARTS of the work. This caps the number of hot keys.
NEGLIGIBLE_PARTS = 100_000
# A key gets one cell per this many joined rows, up to a few cells per shuffle partition.
TARGET_ROWS_PER_CELL = 2_000
CELLS_PER_PARTITION = 8

KeyRowCounts = Mapping[Hashable, int]
_SaltGrids = Mapping[Hashable, tuple[int, int]]


def collect_large_keys(keys_df: DataFrame, size_col: str, min_size: float) -> list[Row]:
    """Collect keys of at least ``min_size``; if too many, drop those with a negligible share."""
    large_keys_df = keys_df.filter(F.col(size_col) >= min_size)
    top_rows = large_keys_df.orderBy(F.desc(size_col)).take(NEGLIGIBLE_PARTS + 1)
    if len(top_rows) <= NEGLIGIBLE_PARTS:
        return top_rows
    (total_size,) = large_keys_df.agg(F.sum(F.col(size_col).cast("double"))).first()
    return [row for row in top_rows if row[size_col] * NEGLIGIBLE_PARTS >= total_size]


def estimate_hot_keys(*keyed_tables: tuple[DataFrame, str]) -> list[KeyRowCounts]:
    """Return the hot keys and their estimated row counts for each (DataFrame, key column) pair."""

    def estimate(df: DataFrame, key: str) -> KeyRowCounts:
        sample_df = df.select(F.col(key).alias("key")).sample(SAMPLE_FRACTION, seed=0)
        key_counts = collect_large_keys(
            sample_df.groupBy("key").count(),
            "count",
            HOT_KEY_MIN_ROWS * SAMPLE_FRACTION,
        )
        return {value: round(count / SAMPLE_FRACTION) for value, count in key_counts}

    return in_parallel(
        keyed_tables[0][0].sparkSession,
        *(partial(estimate, *table) for table in keyed_tables),
    )


@dataclass(frozen=True)
class JoinSide:
    """One join input: a DataFrame, the columns that identify a row within a key, and hot key counts.

    The counts in ``heavy`` may be inaccurate, but on the right side its keys must exist in the data.
    """

    rows: DataFrame
    identity: tuple[str, ...] = ()
    heavy: KeyRowCounts = field(default_factory=dict)

    def join(
        self, right: JoinSide, key: str, how: str, null_matches: bool = False
    ) -> JoinSide:
        """Perform an ``inner``, ``left``, ``left_semi`` or ``left_anti`` join on a single key."""
        includes_right = how in ("inner", "left")
        right_hot_keys = {
            value: count
            for value, count in right.heavy.items()
            if includes_right and (null_matches or value is not None)
        }
        key_counts = {
            value: (self.heavy.get(value, 1), right_hot_keys.get(value, 1))
            for value in {**self.heavy, **right_hot_keys}
        }
        grids = _plan_salt_grids(self.rows, key_counts)
        right_key = F.col("other_key")
        key_condition = (
            right_key.eqNullSafe(F.col(key))
            if null_matches
            else right_key == F.col(key)
        )
        renamed_right = JoinSide(
            right.rows.withColumnRenamed(key, "other_key"), right.identity
        )
        if grids:
            is_many_to_many = any(min(key_counts[value]) > 1 for value in grids)
            joined_df = _salted_grid_join(
                self, renamed_right, key, key_condition, how, grids, is_many_to_many
            )
        else:
            joined_df = self.rows.join(renamed_right.rows, key_condition, how)
        return JoinSide(
            joined_df.drop("other_key"),
            self.identity + (right.identity if includes_right else ()),
            {
                value: left_count * right_count
                for value, (left_count, right_count) in key_counts.items()
            },
        )


def skew_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, identity: str, how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table that has one row per key."""
    (hot_keys,) = estimate_hot_keys((df, key))
    return JoinSide(df, (identity,), hot_keys).join(JoinSide(lookup_df), key, how).rows


def with_salt(df: DataFrame, key: str, identity: str) -> DataFrame:
    """Add a ``salt`` column that splits hot keys evenly and is 0 for all other keys."""
    (hot_keys,) = estimate_hot_keys((df, key))
    grids = _plan_salt_grids(
        df, {value: (count, 1) for value, count in hot_keys.items()}
    )
    if not grids:
        return df.withColumn("salt", F.lit(0))
    salted_df = _with_grid_shape(df, key, grids).withColumn(
        "salt", _hash_salt("lines", (identity,))
    )
    return salted_df.drop("lines", "columns")


def _plan_salt_grids(
    df: DataFrame, key_counts: Mapping[Hashable, tuple[int, int]]
) -> _SaltGrids:
    max_cells = get_shuffle_partitions(df.sparkSession) * CELLS_PER_PARTITION
    return {
        value: _compute_grid_shape(left_count, right_count, max_cells)
        for value, (left_count, right_count) in key_counts.items()
        if left_count * right_count > TARGET_ROWS_PER_CELL
    }


def _compute_grid_shape(
    left_count: int, right_count: int, max_cells: int
) -> tuple[int, int]:
    """Return (lines, columns) proportional to each side's row count, to minimise replication."""
    num_cells = min(
        math.ceil(left_count * right_count / TARGET_ROWS_PER_CELL), max_cells
    )
    num_lines = min(
        max(round(math.sqrt(num_cells * left_count / right_count)), 1), num_cells
    )
    return num_lines, num_cells // num_lines


def _salted_grid_join(
    left: JoinSide,
    right: JoinSide,
    key: str,
    key_condition: Column,
    how: str,
    grids: _SaltGrids,
    is_many_to_many: bool,
) -> DataFrame:
    split_left, split_right = (
        max(salt_counts) > 1 for salt_counts in zip(*grids.values())
    )
    left_df = _with_grid_shape(left.rows, key, grids)
    right_df = _with_grid_shape(right.rows, "other_key", grids)
    join_condition = key_condition
    partition_cols = [key]
    if split_left:
        left_df = left_df.withColumn("line", _hash_salt("lines", left.identity))
        right_df = right_df.withColumn("other_line", _explode_salts("lines"))
        join_condition &= F.col("line") == F.col("other_line")
        partition_cols.append("line")
    if split_right:
        left_df = left_df.withColumn("column", _explode_salts("columns"))
        right_salt = _hash_salt("columns", right.identity)
        # A broadcast join would keep all replicas of a left row in the task that created them.
        right_df = right_df.withColumn("other_column", right_salt).hint("merge")
        join_condition &= F.col("column") == F.col("other_column")
        partition_cols.append("column")
    if is_many_to_many:
        # Small inputs fan out to large outputs here, so stop AQE from coalescing the partitions.
        left_df = left_df.repartition(
            get_shuffle_partitions(left_df.sparkSession), *partition_cols
        )
    joined_df = left_df.join(right_df.drop("lines", "columns"), join_condition, how)
    if split_right and how == "left":
        # These keys exist on the right, so a replica in an empty cell is not a real unmatched row.
        joined_df = joined_df.filter(
            F.isnotnull("other_column") | (F.col("columns") == 1)
        )
    return joined_df.drop(
        "lines", "line", "other_line", "columns", "column", "other_column"
    )


def _with_grid_shape(df: DataFrame, key: str, grids: _SaltGrids) -> DataFrame:
    """Add each key's grid dimensions as ``lines`` and ``columns``; both are 1 for unsalted keys."""
    non_null_grids = {value: grid for value, grid in grids.items() if value is not None}
    non_null_shape = dict.fromkeys(("lines", "columns"), F.lit(1))
    if non_null_grids:
        arrays = map(list, (non_null_grids, *zip(*non_null_grids.values())))
        grids_df = df.sparkSession.createDataFrame(
            pa.table(list(arrays), ["grid_key", *non_null_shape])
        )
        df = df.join(F.broadcast(grids_df), F.col(key) == F.col("grid_key"), "left")
        non_null_shape = {
            name: F.coalesce(name, F.lit(1)).cast("int") for name in non_null_shape
        }
    shape_cols = {
        name: F.when(F.isnull(key), null_salt_count).otherwise(non_null_shape[name])
        for name, null_salt_count in zip(non_null_shape, grids.get(None, (1, 1)))
    }
    return df.withColumns(shape_cols).drop("grid_key")


def _hash_salt(salt_count_col: str, identity: tuple[str, ...]) -> Column:
    return F.pmod(F.hash(*identity), F.col(salt_count_col))


def _explode_salts(salt_count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(salt_count_col) - 1))
