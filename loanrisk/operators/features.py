"""Missing value imputation, one-hot encoding, standardisation and feature vector assembly.

Fitted state is small and immutable, and applying it is a projection that needs no shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.functions.numbers import double_literal, finite_or_zero, flag
from loanrisk.functions.reshape import quoted_column
from loanrisk.operators.moments import column_moments, with_stddev
from loanrisk.session import collect_bounded
from loanrisk.sources import files

# Cardinality limit for one-hot encoding, since each level becomes a column.
MAX_LEVELS = 10_000
# Up to this many indicators, one comparison each is faster than building one-hot arrays by index.
_FEW_INDICATORS = 24


def fill_missing_values(
    rows: DataFrame, numbers: Sequence[str], defaults: Mapping[str, str]
) -> DataFrame:
    """Fill null or non-finite numeric values with 0, and null categories with their defaults."""
    category_exprs = {
        name: F.coalesce(name, F.lit(default)) for name, default in defaults.items()
    }
    return rows.withColumns(
        {**{name: finite_or_zero(name) for name in numbers}, **category_exprs}
    )


class Indicator(NamedTuple):
    """A binary feature indicating whether ``category`` equals ``level``.

    ``column`` equals ``name`` unless it differs from an earlier name only in case. Spark resolves
    names case-insensitively, so the later one gets a numeric suffix: ``gender_M``, ``gender_m__2``.
    """

    category: str
    level: str
    name: str
    column: str


@dataclass(frozen=True)
class OneHotEncoder:
    """One-hot encoder that sorts each category's levels by code point and drops the first."""

    levels: Mapping[str, Sequence[str]]

    @classmethod
    def fit(cls, rows: DataFrame, categories: Sequence[str]) -> OneHotEncoder:
        unpivoted = rows.unpivot([], list(categories), "category", "level").dropna()
        levels = collect_bounded(
            unpivoted.distinct(), MAX_LEVELS, f"levels in {', '.join(categories)}"
        )
        return cls(
            {
                c: sorted(row.level for row in levels if row.category == c)
                for c in categories
            }
        )

    @cached_property
    def indicators(self) -> list[Indicator]:
        encoded_levels = [
            (c, level) for c, levels in self.levels.items() for level in levels[1:]
        ]
        names = [f"{category}_{level}" for category, level in encoded_levels]
        reserved = {_fold_case(name) for name in names}
        used = set()
        indicators = []
        for (category, level), name in zip(encoded_levels, names):
            column = name
            if _fold_case(name) in used:
                candidates = (f"{name}__{suffix}" for suffix in count(2))
                column = next(c for c in candidates if _fold_case(c) not in reserved)
            reserved.add(_fold_case(column))
            used.add(_fold_case(column))
            indicators.append(Indicator(category, level, name, column))
        return indicators

    def transform(self, rows: DataFrame) -> DataFrame:
        """Replace the categorical columns with their indicator columns."""
        return self.with_indicators(rows).drop(*self.levels)

    def with_indicators(self, rows: DataFrame) -> DataFrame:
        """Add one column per indicator. Unseen values are encoded as all zeros.

        Each column's metadata records its exact level and is preserved when the rows are written.
        """
        indicator_cols = (
            flag(F.col(category) == level).alias(column, metadata={"level": level})
            for category, level, _, column in self.indicators
        )
        return rows.select("*", *indicator_cols)

    def arrays(self, element_type: str) -> list[Column]:
        """Return a one-hot array column per category, built from the index of the row's level.

        The expression size is independent of the number of levels.
        """
        zero = F.lit(0).cast(element_type)
        one = F.lit(1).cast(element_type)
        arrays = []
        for category in (
            name for name, levels in self.levels.items() if len(levels) > 1
        ):
            encoded_levels = list(self.levels[category][1:])
            position = F.array_position(F.lit(encoded_levels), F.col(category)).cast(
                "int"
            )
            one_hot = F.array_insert(
                F.array_repeat(zero, len(encoded_levels) - 1), position, one
            )
            arrays.append(
                F.when(position > 0, one_hot).otherwise(
                    F.array_repeat(zero, len(encoded_levels))
                )
            )
        return arrays

    def digits(self, *categories: str) -> Column:
        """Concatenate the given categories' indicators in transformed rows into a bit string."""
        indicator_cols = [i.column for i in self.indicators if i.category in categories]
        return F.concat_ws("", *(quoted_column(name) for name in indicator_cols))


def _fold_case(name: str) -> str:
    # Upper-casing first also normalises variants such as the dotless and the dotted i.
    return name.upper().casefold().replace("\N{COMBINING DOT ABOVE}", "")


@dataclass(frozen=True)
class Scaler:
    """Standard scaler with a mean and divisor per column. Both are None if fitted on no rows."""

    means: Mapping[str, float | None]
    divisors: Mapping[str, float | None]

    @classmethod
    def fit(cls, rows: DataFrame, numbers: Sequence[str]) -> Scaler:
        """Fit using the population standard deviation as the divisor, or 1 for constant columns."""
        return cls.from_moments(column_moments(rows, numbers))

    @classmethod
    def from_moments(cls, moments: DataFrame) -> Scaler:
        feature_stats = with_stddev(moments).collect()
        return cls(
            {row.feature: row.mean_value for row in feature_stats},
            {row.feature: row.divisor for row in feature_stats},
        )

    def transform(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            {
                name: (F.col(name) - double_literal(mean))
                / double_literal(self.divisors[name])
                for name, mean in self.means.items()
            }
        )


class TrainingSummary(NamedTuple):
    """Class counts and each feature's (min, max), precomputed to save the models a scan."""

    class_sizes: Mapping[int, int]
    ranges: Mapping[str, tuple[float, float]]


@dataclass(frozen=True)
class Featurizer:
    """Converts imputed rows into model inputs: numeric features followed by indicators."""

    FILE_NAME = "features.json"

    numbers: Sequence[str]
    encoder: OneHotEncoder
    scaler: Scaler | None = None

    @property
    def names(self) -> list[str]:
        return [
            *self.numbers,
            *(indicator.name for indicator in self.encoder.indicators),
        ]

    def transform(self, rows: DataFrame) -> DataFrame:
        """Scale the numeric features if a scaler is set. All other columns pass through."""
        return self.scaler.transform(rows) if self.scaler else rows

    def vector(self, element_type: str = "double") -> Column:
        """Assemble the features of transformed rows into one array, in the order of ``names``."""
        numbers = [quoted_column(name).cast(element_type) for name in self.numbers]
        if len(self.encoder.indicators) > _FEW_INDICATORS:
            return F.concat(F.array(*numbers), *self.encoder.arrays(element_type))
        indicator_cols = (
            F.col(i.category).eqNullSafe(i.level) for i in self.encoder.indicators
        )
        return F.array(
            *numbers, *(is_level.cast(element_type) for is_level in indicator_cols)
        )

    def save(self, spark: SparkSession, directory: str) -> None:
        state = {
            "names": self.names,
            "numbers": self.numbers,
            "levels": self.encoder.levels,
            "indicator_columns": {i.name: i.column for i in self.encoder.indicators},
            "scaling": self.scaler and asdict(self.scaler),
        }
        files.write_text(
            spark, files.join(directory, self.FILE_NAME), json.dumps(state, indent=2)
        )

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> Featurizer:
        state = json.loads(files.read_text(spark, files.join(directory, cls.FILE_NAME)))
        scaler = state["scaling"] and Scaler(**state["scaling"])
        return cls(tuple(state["numbers"]), OneHotEncoder(state["levels"]), scaler)
