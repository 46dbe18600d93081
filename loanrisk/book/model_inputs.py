"""Build training and test sets from wide rows, and fit the non-private and private forests."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from loanrisk.book.loan_book import LoanBook
from loanrisk.book.wide_rows import build_wide_rows
from loanrisk.models.forest_pair import ForestPair
from loanrisk.models.plain_forest import PlainForest, PlainForestModel
from loanrisk.operators.features import (
    Featurizer,
    OneHotEncoder,
    Scaler,
    TrainingSummary,
)
from loanrisk.operators.moments import unpivot_moments, moments_agg
from loanrisk.operators.splitting import split_by_class
from loanrisk.schema import (
    ACCOUNT_KEY,
    CATEGORICAL_FEATURES,
    DELAY,
    FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    SPLIT,
    TEST,
    TEST_FRACTION,
    TRAIN,
)
from loanrisk.session import in_parallel
from loanrisk.sources import files
from loanrisk.sources.workspace import materialize


def materialize_wide_rows(book: LoanBook) -> DataFrame:
    """Materialize the wide rows to avoid recomputing them on every pass during fitting."""
    return materialize(build_wide_rows(book).drop(DELAY), "wide-rows")


def read_wide_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed tables in ``data_dir`` and materialize their wide rows."""
    return materialize_wide_rows(LoanBook.from_tables(spark, data_dir))


def split_accounts(
    accounts_df: DataFrame, seed: int, test_share: float = TEST_FRACTION
) -> DataFrame:
    """Add a stratified ``split`` column to a DataFrame with one labelled row per account."""
    materialized_df = materialize(accounts_df, "accounts")
    return split_by_class(materialized_df, ACCOUNT_KEY, LABEL, test_share, seed)


def with_feature_vectors(
    transformed_df: DataFrame, featurizer: Featurizer
) -> DataFrame:
    """Add the ``features`` array to standardised rows.

    Single precision halves its size. It also rounds off the low-order bits of the fitted
    statistics, which vary with summation order and could yield different forests for the same seed.
    """
    return transformed_df.withColumn(FEATURES, featurizer.vector("float"))


@dataclass(frozen=True)
class ModelInputs:
    """Preprocessed rows with identifiers, ``split``, label, scaled numerics and categoricals."""

    rows: DataFrame
    featurizer: Featurizer
    summary: TrainingSummary | None = None

    @classmethod
    def split_rows(
        cls,
        wide_df: DataFrame,
        seed: int,
        test_share: float = TEST_FRACTION,
        encoder: OneHotEncoder | None = None,
    ) -> ModelInputs:
        """Split materialized wide rows, stratified by label. A loan can appear in both splits.

        Category levels are fitted on all rows, so splits of the same data can share an ``encoder``.
        """
        split_df, encoder = in_parallel(
            wide_df.sparkSession,
            lambda: split_by_class(wide_df, test_share=test_share, seed=seed),
            lambda: encoder or OneHotEncoder.fit(wide_df, CATEGORICAL_FEATURES),
        )
        return cls.from_split(split_df, encoder)

    @classmethod
    def from_split(cls, split_df: DataFrame, encoder: OneHotEncoder) -> ModelInputs:
        """Scale wide rows that have a ``split`` column, using training set statistics only."""
        train_df = split_df.filter(F.col(SPLIT) == TRAIN)
        stats_df = train_df.agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col(LABEL) == 1).alias("positives"),
            *(moments_agg(name).alias(name) for name in NUMERIC_FEATURES),
        )
        # Collect levels separately: collect_set would disable codegen for the aggregation above.
        levels_df = train_df.agg(
            *(F.collect_set(name).alias(name) for name in encoder.levels)
        )
        stats, train_levels = in_parallel(
            split_df.sparkSession, stats_df.toArrow, levels_df.first
        )
        moments_df = unpivot_moments(
            split_df.sparkSession.createDataFrame(stats), NUMERIC_FEATURES
        )
        featurizer = Featurizer(
            NUMERIC_FEATURES, encoder, Scaler.from_moments(moments_df)
        )
        summary = _build_training_summary(
            stats.to_pylist()[0], train_levels, featurizer
        )
        return cls(featurizer.transform(split_df.drop(DELAY)), featurizer, summary)

    def vectors(self, split: str | None = None) -> DataFrame:
        """Return rows with their ``features`` array, optionally filtered to one split."""
        df = self.rows if split is None else self.rows.filter(F.col(SPLIT) == split)
        return with_feature_vectors(df, self.featurizer)

    def fit_plain_forest(
        self, seed: int, max_training_rows: int | None
    ) -> PlainForestModel:
        forest = PlainForest(max_training_rows=max_training_rows, seed=seed)
        return forest.fit(self.vectors(TRAIN), self.summary)

    def fit_forests(self, seed: int, max_training_rows: int | None) -> ForestPair:
        train_df = self.vectors(TRAIN)
        return ForestPair.fit(
            train_df, self.featurizer, seed, max_training_rows, self.summary
        )

    def save(
        self, path: str, on_written: Callable[[str], None] = lambda split: None
    ) -> None:
        """Write both splits with one column per feature, along with the fitted featurizer."""
        encoded_df = self.featurizer.encoder.with_indicators(self.rows)
        for split in (TRAIN, TEST):
            encoded_df.filter(F.col(SPLIT) == split).write.parquet(
                files.join(path, split)
            )
            on_written(split)
        self.featurizer.save(self.rows.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ModelInputs:
        df = spark.read.parquet(files.join(path, TRAIN), files.join(path, TEST))
        return cls(df, Featurizer.load(spark, path))


def _build_training_summary(
    stats: dict, levels: Row, featurizer: Featurizer
) -> TrainingSummary:
    """Compute class counts and feature ranges. The ranges match the float32 vectors exactly."""
    class_counts = {0: stats["row_count"] - stats["positives"], 1: stats["positives"]}
    if not stats["row_count"]:
        return TrainingSummary({}, {})
    scaler, ranges = featurizer.scaler, {}
    for name in featurizer.numbers:
        bounds = np.array([stats[name]["min_value"], stats[name]["max_value"]])
        scaled_bounds = (bounds - scaler.means[name]) / scaler.divisors[name]
        ranges[name] = tuple(scaled_bounds.astype(np.float32).tolist())
    for category, level, name, _ in featurizer.encoder.indicators:
        observed_levels = levels[category]
        ranges[name] = (
            float(observed_levels == [level]),
            float(level in observed_levels),
        )
    return TrainingSummary(
        {label: count for label, count in class_counts.items() if count}, ranges
    )
