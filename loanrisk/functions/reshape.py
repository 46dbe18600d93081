"""Helpers for unpivoting columns into rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator expression that emits one row per record of columns or literals.

    Unlike ``DataFrame.unpivot``, it can produce several value columns at once.
    """
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return F.inline(F.array(*structs))


def unpivot_structs(
    df: DataFrame, struct_cols: Sequence[str], name_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot each struct column into a row with its name, the ``keep`` columns and its fields."""
    unpivoted_df = df.select(
        *keep, explode_records({name_col: c, "fields": F.col(c)} for c in struct_cols)
    )
    return unpivoted_df.select(name_col, *keep, "fields.*")


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame from literals in the JVM to avoid starting a Python worker."""
    return spark.range(0, 1, numPartitions=1).select(explode_records(records))


def quoted_column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
