"""Forward as-of join that matches each row to the next event with the same key.

Rows and events are unioned into one timeline and sorted within (key, hour) partitions. Only the
first event of each hour is propagated across hours, so a hot key is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_next_event(
    df: DataFrame, events: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Add ``value_col`` from the key's earliest event strictly after each row, or null if none.

    ``events`` must have one row per key and time, with no null values. Null keys never match.
    """
    events = events.filter(F.isnotnull(key)).select(key, time_col, value_col)
    hour = F.unix_date(F.col(time_col).cast("date")) * 24 + F.hour(time_col)
    timeline = df.unionByName(events, allowMissingColumns=True).withColumns(
        {"hour": hour, "is_event": F.isnotnull(value_col)}
    )

    def next_value(window):
        later_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.last(value_col, ignorenulls=True).over(later_rows)

    first_in_hour = F.min_by(
        value_col, F.when(F.col("is_event"), F.col(time_col))
    ).alias(value_col)
    next_after_hour = next_value(Window.partitionBy(key).orderBy(F.desc("hour"))).alias(
        "far"
    )
    hourly = (
        timeline.groupBy(key, "hour")
        .agg(first_in_hour)
        .select(key, "hour", next_after_hour)
    )
    next_in_hour = next_value(
        Window.partitionBy(key, "hour").orderBy(F.desc(time_col), "is_event")
    )
    return (
        timeline.withColumn("near", next_in_hour)
        .filter(~F.col("is_event"))
        .join(hourly, [key, "hour"], "left")
        .select(*df.columns, F.coalesce("near", "far").alias(value_col))
    )
