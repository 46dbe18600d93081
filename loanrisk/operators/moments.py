"""Column count, mean, variance and range as mergeable partial aggregates.

A moments table has one row per ``feature`` and group, with ``row_count``, ``mean_value``,
``variance`` (population variance), ``min_value`` and ``max_value``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanrisk.functions.numbers import Range, double_literal, finite
from loanrisk.functions.reshape import create_literal_df, unpivot_structs

_STATISTICS = {
    "mean_value": F.avg,
    "variance": F.var_pop,
    "min_value": F.min,
    "max_value": F.max,
}


def column_ranges(df: DataFrame, *columns: str) -> list[Range]:
    """Return the min and max of each column, ignoring null and non-finite values."""
    bounds = df.agg(
        *(F.array(F.min(x), F.max(x)) for x in map(finite, columns))
    ).first()
    return [Range(low, high) for low, high in bounds]


def moments_agg(column: Column | str) -> Column:
    """Return an aggregate expression for a struct of the mean, variance, min and max."""
    return F.struct(
        *(aggregate(column).alias(name) for name, aggregate in _STATISTICS.items())
    )


def constant_moments(value: float | None) -> Column:
    """Return the ``moments_agg`` struct as a literal for all-zero (0) or empty (None) input."""
    return F.struct(*(double_literal(value).alias(name) for name in _STATISTICS))


def unpivot_moments(
    partials: DataFrame, features: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot one ``moments_agg`` struct per feature into a moments table, keeping ``row_count``."""
    return unpivot_structs(
        partials, features, "feature", keep=[*group_cols, "row_count"]
    )


def column_moments(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the moments of the given columns in one pass. The columns must not contain nulls."""
    structs = (moments_agg(name).alias(name) for name in features)
    return unpivot_moments(df.agg(F.count("*").alias("row_count"), *structs), features)


def empty_moments(spark: SparkSession, features: Sequence[str]) -> DataFrame:
    """Return zero-count moments. Pooling them with others ensures every feature is reported."""
    feature_names = create_literal_df(spark, ({"feature": name} for name in features))
    return feature_names.withColumns(
        {
            "row_count": F.lit(0).cast("long"),
            **dict.fromkeys(_STATISTICS, double_literal(None)),
        }
    )


def pool_moments(
    partials: DataFrame, group_cols: Sequence[str] = (), sums: Sequence[str] = ()
) -> DataFrame:
    """Merge partial moments per feature and group, also summing the columns in ``sums``.

    Uses the law of total variance, which avoids the catastrophic cancellation of summing squares.
    Partials with equal row counts are merged first, using Spark's unweighted aggregates. Since n
    rows allow at most sqrt(2n) distinct counts, few rows remain for the weighted step.
    """
    keys = ["feature", *group_cols]
    min_max_aggs = [
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    ]
    sum_aggs = [F.sum(name).alias(name) for name in ("row_count", *sums)]
    by_size = partials.groupBy(*keys, F.col("row_count").alias("part_size")).agg(
        F.avg("mean_value").alias("mean_value"),
        (F.avg("variance") + F.var_pop("mean_value")).alias("variance"),
        *min_max_aggs,
        *sum_aggs,
    )

    weight = F.col("row_count")
    mean = F.col("mean_value")
    window = Window.partitionBy(*keys)
    overall_mean = F.try_divide(
        F.sum(weight * mean).over(window), F.sum(weight).over(window)
    )
    mean_sq_deviation = F.col("variance") + F.pow(mean - F.col("overall"), 2)
    return (
        by_size.withColumn("overall", overall_mean)
        .groupBy(*keys)
        .agg(
            F.max("overall").alias("mean_value"),
            F.try_divide(F.sum(weight * mean_sq_deviation), F.sum(weight)).alias(
                "variance"
            ),
            *min_max_aggs,
            *sum_aggs,
        )
    )


def with_stddev(moments: DataFrame) -> DataFrame:
    """Add ``std_value`` and the scaler's ``divisor``: exactly 0 and 1 for a constant feature."""
    is_constant = F.col("min_value") == F.col("max_value")
    stddev = F.when(is_constant, 0.0).otherwise(F.sqrt("variance"))
    return moments.withColumns(
        {
            "mean_value": F.when(is_constant, F.col("min_value")).otherwise(
                F.col("mean_value")
            ),
            "std_value": stddev,
            "divisor": F.when(stddev == 0, 1.0).otherwise(stddev),
        }
    )
