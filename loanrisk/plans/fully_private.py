"""Differentially private training with one per-person budget covering all released outputs.

The standard comparison adds noise only to the leaves and protects only a single joined row. Here
each person contributes one row, and the delay range, category levels, feature ranges, scaling,
feature selection, leaves and reported accuracy each consume a share of the same budget.

The privacy unit is a person, including all their relations, deposits and attributes. With the
standard link, one guarantor of many loans can change hundreds of pairs. Here each person is a
candidate only for their first loan, so removing a person removes their row and adds at most the
next candidate's. All noise is calibrated to this two-row sensitivity. Ranges and levels shared by
fewer than roughly a hundred people are suppressed, so the job needs about twenty thousand people
to produce useful results.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.book.loan_book import LoanBook, delinquency_label, scaled_delay
from loanrisk.book.model_inputs import with_feature_vectors
from loanrisk.functions.draws import random_long, random_uniform, secret_seed
from loanrisk.functions.numbers import Range, double_literal
from loanrisk.functions.reshape import create_literal_df
from loanrisk.models.private_forest import (
    BINARY_CLASSES,
    PrivateForest,
    PrivateForestModel,
)
from loanrisk.operators.dedup import keep_first
from loanrisk.operators.features import Featurizer, OneHotEncoder, fill_missing_values
from loanrisk.operators.linking import two_pass_link
from loanrisk.operators.private_statistics import (
    PrivacyBudget,
    MagnitudeBins,
    release_frequent_values,
    noisy_accuracy,
    rank_features_with_noise,
    fit_private_scaler,
)
from loanrisk.schema import (
    ACCOUNT_KEY,
    ACCOUNTS,
    CATEGORICAL_FEATURES,
    CATEGORY_DEFAULTS,
    DELAY,
    DEPOSITS,
    LABEL,
    NUMERIC_FEATURES,
    PAYMENTS,
    PERSON_KEY,
    PERSONS,
    PRIVATE,
    RELATIONS,
    ROW_ID,
    ROW_ORD,
    TEST_FRACTION,
)
from loanrisk.sources import files
from loanrisk.sources.stored import StoredOutput
from loanrisk.sources.workspace import materialize, resolve_output_folder

# Total privacy budget per person.
TOTAL_EPSILON = 3.0
TOTAL_DELTA = 1e-7

# Fraction of epsilon allocated to each step. Delta is split evenly across the histograms.
EPSILON_SHARES = {
    "delay_range": 0.20,
    "levels": 0.05,
    "feature_range": 0.35,
    "scaling": 0.05,
    "feature_choice": 0.10,
    "leaves": 0.20,
    "accuracy": 0.05,
}

# Random splits over all features would rarely isolate the minority class, and each extra tree
# leaves fewer rows per tree, so use a few trees and split only on the most informative features.
TREE_COUNT = 15
SPLIT_FEATURES = 2

# Input columns for each histogram step.
_HISTOGRAM_COLUMNS = {
    "delay_range": (DELAY,),
    "levels": CATEGORICAL_FEATURES,
    "feature_range": NUMERIC_FEATURES,
}

# The label depends on the delay range, so the delay bins are narrow (about 9% wide).
_DELAY_BINS = MagnitudeBins(per_doubling=8)
_FEATURE_BINS = MagnitudeBins(per_doubling=1)
# Used when none of a feature's magnitude bins contains enough people to be released.
_FALLBACK_RANGE = Range(0.0, 1.0)


def build_person_first_link(relations: DataFrame) -> DataFrame:
    """Drop relations with null keys, then keep the first per person and, of those, per account."""
    valid_relations = relations.dropna(subset=[PERSON_KEY, ACCOUNT_KEY])
    return two_pass_link(valid_relations, first=PERSON_KEY, second=ACCOUNT_KEY)


def sample_one_row_per_person(book: LoanBook, seed: int) -> DataFrame:
    """Uniformly sample one wide row per linked person, leaving the delay in days.

    Sampling one row per key from each table is equivalent to sampling one row from their join.
    """
    joined_df = book.link
    for export in (PERSONS, DEPOSITS, ACCOUNTS, PAYMENTS):
        random_order = random_long(seed, f"one of {export.name}", ROW_ORD)
        sampled_df = keep_first(book[export], export.key, random_order).select(
            *export.needed
        )
        joined_df = joined_df.join(
            sampled_df, export.key, "inner" if export == ACCOUNTS else "left"
        )
    with_id_df = joined_df.withColumn(ROW_ID, F.col(PERSON_KEY).cast("string"))
    return fill_missing_values(with_id_df, NUMERIC_FEATURES, CATEGORY_DEFAULTS)


def allocate_privacy_budget(
    total_budget: PrivacyBudget,
) -> dict[tuple[str, str], PrivacyBudget]:
    """Return a budget for each (step, subject). The allocations sum to ``total_budget``."""
    if total_budget.delta == 0:
        raise ValueError(
            "finding ranges and levels that are not public needs a delta above 0"
        )
    histogram_count = sum(map(len, _HISTOGRAM_COLUMNS.values()))
    budgets = {}
    for step, share in EPSILON_SHARES.items():
        subjects = _HISTOGRAM_COLUMNS.get(step, ("all",))
        delta = (
            total_budget.delta / histogram_count if step in _HISTOGRAM_COLUMNS else 0.0
        )
        for subject in subjects:
            budgets[step, subject] = PrivacyBudget(
                total_budget.epsilon * share / len(subjects), delta
            )
    return budgets


@dataclass(frozen=True)
class PrivateRelease:
    """All outputs released by the job and the privacy budget spent on each."""

    budgets: dict[tuple[str, str], PrivacyBudget]
    ranges: dict[str, Range]
    featurizer: Featurizer
    model: PrivateForestModel
    accuracy: float
    majority_share: float

    @classmethod
    def fit(
        cls, persons: DataFrame, total_budget: PrivacyBudget, seed: int
    ) -> PrivateRelease:
        person_budgets = allocate_privacy_budget(total_budget)
        row_budgets = {
            release: budget.per_row_of_two()
            for release, budget in person_budgets.items()
        }
        # Assign each person to a split independently. Exact split sizes would make the assignment
        # depend on other people's data.
        is_test = random_uniform(seed, "side", ROW_ID) < TEST_FRACTION
        train_df = persons.filter(~is_test)
        test_df = persons.filter(is_test)

        ranges, encoder = _fit_ranges_and_encoder(train_df, row_budgets, seed)
        feature_ranges = {name: ranges[name] for name in NUMERIC_FEATURES}
        scaler = fit_private_scaler(
            train_df, feature_ranges, row_budgets["scaling", "all"].epsilon, seed
        )
        featurizer = Featurizer(NUMERIC_FEATURES, encoder, scaler)

        label = delinquency_label(scaled_delay(ranges[DELAY]))
        train_df = train_df.withColumn(LABEL, label)
        test_df = test_df.withColumn(LABEL, label)

        def vectorize(df: DataFrame) -> DataFrame:
            return with_feature_vectors(featurizer.transform(df), featurizer)

        scaled_ranges = dict.fromkeys(featurizer.names, (0.0, 1.0))
        for name, bounds in feature_ranges.items():
            mean = scaler.means[name]
            divisor = scaler.divisors[name]
            scaled_ranges[name] = (
                (bounds.low - mean) / divisor,
                (bounds.high - mean) / divisor,
            )
        nonconstant_ranges = {
            name: r for name, r in feature_ranges.items() if r.low < r.high
        }
        selection_epsilon = row_budgets["feature_choice", "all"].epsilon
        ranked_features = rank_features_with_noise(
            train_df, nonconstant_ranges, selection_epsilon, seed
        )
        model = PrivateForest(
            tree_count=TREE_COUNT,
            epsilon=row_budgets["leaves", "all"].epsilon,
            ranges=scaled_ranges,
            classes=BINARY_CLASSES,
            split_features=ranked_features[:SPLIT_FEATURES],
            seed=seed,
        ).fit(vectorize(train_df), featurizer.names)

        metrics = noisy_accuracy(
            model.transform(vectorize(test_df)),
            row_budgets["accuracy", "all"].epsilon,
            seed,
        )
        return cls(person_budgets, ranges, featurizer, model, *metrics)

    def ledger(self, spark: SparkSession) -> DataFrame:
        """Return one row per release with its privacy cost and any scalar results."""
        records = []
        for (step, subject), budget in self.budgets.items():
            bounds = self.ranges.get(subject, Range(None, None))
            levels = self.featurizer.encoder.levels.get(subject)
            records.append(
                {
                    "step": step,
                    "subject": subject,
                    "epsilon": budget.epsilon,
                    "delta": budget.delta,
                    "min_value": double_literal(bounds.low),
                    "max_value": double_literal(bounds.high),
                    "level_count": F.lit(None if levels is None else len(levels)).cast(
                        "int"
                    ),
                    "accuracy": double_literal(
                        self.accuracy if step == "accuracy" else None
                    ),
                    "majority_share": double_literal(
                        self.majority_share if step == "accuracy" else None
                    ),
                }
            )
        return create_literal_df(spark, records)


def _fit_ranges_and_encoder(
    train_df: DataFrame, budgets: dict[tuple[str, str], PrivacyBudget], seed: int
) -> tuple[dict[str, Range], OneHotEncoder]:
    histograms = {DELAY: (_DELAY_BINS.of(F.col(DELAY)), budgets["delay_range", DELAY])}
    for name in CATEGORICAL_FEATURES:
        histograms[name] = (F.col(name), budgets["levels", name])
    for name in NUMERIC_FEATURES:
        histograms[name] = (
            _FEATURE_BINS.of(F.col(name)),
            budgets["feature_range", name],
        )
    frequent_values = release_frequent_values(train_df, histograms, seed)

    ranges = {DELAY: _DELAY_BINS.span(frequent_values[DELAY])}
    if ranges[DELAY].low == ranges[DELAY].high:
        message = "too few people to find the delay range within this budget; every label is 0"
        warnings.warn(message, stacklevel=2)
    for name in NUMERIC_FEATURES:
        ranges[name] = (
            _FEATURE_BINS.span(frequent_values[name])
            if frequent_values[name]
            else _FALLBACK_RANGE
        )
    return ranges, OneHotEncoder(
        {name: frequent_values[name] for name in CATEGORICAL_FEATURES}
    )


def fully_private_training(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    epsilon: float = TOTAL_EPSILON,
    delta: float = TOTAL_DELTA,
    seed: int | None = None,
) -> DataFrame:
    """Fit and save a forest and its preprocessing under one (epsilon, delta) budget per person.

    Returns the privacy ledger, whose ``epsilon`` and ``delta`` columns sum to that budget. By
    default, noise is generated from a fresh secret seed. Passing a ``seed`` that others may know
    voids the privacy guarantee.
    """
    seed = secret_seed() if seed is None else seed
    book = LoanBook.from_tables(spark, data_dir)
    book = book.with_link(build_person_first_link(book[RELATIONS]))
    persons = materialize(sample_one_row_per_person(book, seed), "persons")
    release = PrivateRelease.fit(persons, PrivacyBudget(epsilon, delta), seed)
    with StoredOutput(
        spark, resolve_output_folder(spark, output), "private_release"
    ).publish() as folder:
        release.featurizer.save(spark, folder)
        release.model.save(spark, files.join(folder, PRIVATE))
        release.ledger(spark).write.parquet(files.join(folder, "ledger"))
    return spark.read.parquet(files.join(folder, "ledger"))
