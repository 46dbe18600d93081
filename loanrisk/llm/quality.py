"""A text quality classifier trained by positive-unlabelled (PU) learning.

Trusted texts are the positives, and unlabelled text is a mixture of positives and negatives. Given
the class prior (the fraction of good text), the negative risk can be estimated as the loss on the
unlabelled data minus the prior-weighted loss on the positives. That estimate is clamped at zero to
prevent overfitting (Kiryo, Niu, du Plessis and Sugiyama, 2017). The prior comes from the best-bin
estimator of Garg et al. (2021).

The model is linear in surface-level text statistics, so it does not depend on language or topic.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.functions.draws import DEFAULT_SEED, long_seed
from loanrisk.llm.corpus import (
    DOC_ID,
    TEXT,
    bounded_sample,
    select_id_and_text,
    deduplicate_by_id,
    sanitized_text,
)
from loanrisk.llm.words import Words, from_binary, mix64, iter_text_sub_batches

# ASCII character classes whose ratios in a text are used as features.
_CHARACTER_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "sentence_marks": b".,;:?'\"()-",
    "exclamations": b"!",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "line_breaks": b"\n",
}
FEATURES = (
    *_CHARACTER_CLASSES,
    "words_without_letters",
    "words_said_twice",
    "repeated_word_pairs",
    "overlong_words",
)

_OVERLONG_BYTES = 30
_STEPS = 600
_LEARNING_RATE = 0.05
# Failure probability of the best-bin estimator's confidence bound.
_BIN_DELTA = 0.1


@dataclass(frozen=True)
class QualityModel:
    """Linear model with a weight for each of ``FEATURES``, an intercept and the class prior."""

    weights: np.ndarray
    constant: float
    prior: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        features, has_words = text_features(texts)
        return has_words * _sigmoid(
            (features * self.weights).sum(axis=1) + self.constant
        )


def fit_quality_model(
    docs: DataFrame,
    trusted_ids: DataFrame,
    max_training_rows: int = 20_000,
    prior: float | None = None,
    l2_penalty: float = 1e-4,
    seed: int = DEFAULT_SEED,
) -> QualityModel:
    """Fit a classifier that separates the documents in ``trusted_ids`` from low-quality ``docs``.

    Training uses the full texts of two seeded samples of at most ``max_training_rows`` each: one
    from the trusted documents and one from all documents. Only their features are collected to the
    driver. ``prior`` is the fraction of good text in ``docs``. If omitted, it is estimated in one
    pass over all documents.

    Texts without words, null ids and unmatched trusted ids are excluded, and rows are deduplicated
    by id. With too little training data, every text that has words scores 0.5.
    """
    docs = select_id_and_text(deduplicate_by_id(docs))
    trusted_ids = trusted_ids.select(F.col(DOC_ID).cast("long")).dropna().distinct()
    trusted, unlabelled = (
        bounded_sample(ids, DOC_ID, max_training_rows, seed, role).withColumn(
            "role", F.lit(role)
        )
        for role, ids in (("trusted", trusted_ids), ("unlabelled", docs.select(DOC_ID)))
    )

    @F.arrow_udf("binary")
    def extract_features(texts: pa.Array) -> pa.Array:
        features, has_words = text_features(texts)
        return pa.array(
            [row.tobytes() for row in features], pa.binary(), mask=~has_words
        )

    sample = docs.join(F.broadcast(trusted.union(unlabelled)), DOC_ID)
    rows = sample.select(
        DOC_ID, "role", extract_features(TEXT).alias("features")
    ).toArrow()
    rows = rows.drop_null().sort_by(DOC_ID)
    features = from_binary(rows["features"], "f8")[0].reshape(-1, len(FEATURES))
    is_trusted = pc.equal(rows["role"], "trusted").to_numpy(zero_copy_only=False)
    if min(is_trusted.sum(), (~is_trusted).sum()) < 2:
        return QualityModel(
            np.zeros(len(FEATURES)), 0.0, 0.5 if prior is None else prior
        )

    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 0.01

    def to_design_matrix(features: np.ndarray) -> np.ndarray:
        return np.column_stack([(features - mean) / scale, np.ones(len(features))])

    positive = to_design_matrix(features[is_trusted])
    mixture = to_design_matrix(features[~is_trusted])
    if prior is None:
        rng = np.random.default_rng(long_seed(seed, "prior"))
        prior = estimate_prior(
            positive,
            mixture,
            rng,
            partial(_count_documents_per_bin, docs, to_design_matrix),
        )
    weights = minimise_non_negative_risk(positive, mixture, prior, l2_penalty)
    coefficients = weights[:-1] / scale
    return QualityModel(coefficients, float(weights[-1] - coefficients @ mean), prior)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1, where higher means the text is more likely to be good.

    Each row is scored independently on its full text, without a shuffle, so ids may be null or
    duplicated and identical texts get the same score. Null texts and texts without words score 0.
    An existing ``score`` column is overwritten. Empty input returns no rows.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return docs.withColumn("score", score(sanitized_text()))


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's ``FEATURES`` (byte or word ratios) and a mask of texts that have words."""
    feature_batches = [np.empty((0, len(FEATURES)))]
    has_words = [np.empty(0, bool)]
    for batch in iter_text_sub_batches(texts):
        words = Words.of(batch)
        feature_batches.append(
            np.column_stack([_character_ratios(batch), _word_ratios(words)])
        )
        has_words.append(words.counts() > 0)
    return np.concatenate(feature_batches), np.concatenate(has_words)


def _character_ratios(texts: pa.Array) -> np.ndarray:
    num_classes = len(_CHARACTER_CLASSES) + 1
    byte_to_class = np.zeros(256, np.int64)
    for class_id, characters in enumerate(_CHARACTER_CLASSES.values(), 1):
        byte_to_class[list(characters)] = class_id
    data, offsets = from_binary(texts, "u1")
    sizes = np.diff(offsets)
    flat_indices = np.repeat(
        np.arange(len(texts)) * num_classes, sizes
    ) + byte_to_class.take(data)
    counts = np.bincount(flat_indices, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )
    return counts[:, 1:] / np.maximum(sizes, 1)[:, None]


def _word_ratios(words: Words) -> np.ndarray:
    text_indices = words.owners()
    word_counts = words.counts()
    is_letter = ((words.data | 32) - np.uint8(ord("a")) < 26) | (words.data > 127)
    salted_hashes = mix64(words.hashes() + mix64(text_indices.view(np.uint64)))
    bigram_hashes = mix64(salted_hashes[:-1]) + salted_hashes[1:]
    order = np.argsort(bigram_hashes)
    matches = (
        text_indices[~np.logical_or.reduceat(is_letter, words.starts)],
        text_indices[1:][salted_hashes[1:] == salted_hashes[:-1]],
        text_indices[order[1:][np.diff(bigram_hashes[order]) == 0]],
        text_indices[words.ends - words.starts > _OVERLONG_BYTES],
    )
    match_counts = np.column_stack(
        [np.bincount(indices, minlength=len(word_counts)) for indices in matches]
    )
    return match_counts / np.maximum(word_counts, 1)[:, None]


def estimate_prior(
    positive: np.ndarray,
    mixture: np.ndarray,
    rng: np.random.Generator,
    count_per_bin: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> float:
    """Estimate the class prior: the fraction of positives in the unlabelled ``mixture``.

    Half of the rows train a positive-versus-unlabelled classifier. In the held-out half, the
    top-scoring rows are nearly all positive, so the prior is the fraction of the mixture above a
    threshold divided by the fraction of positives above it. The threshold with the lowest upper
    confidence bound is used.

    If ``mixture`` is only a sample, ``count_per_bin(weights, thresholds)`` returns how many rows of
    the full dataset meet exactly zero thresholds, one, two and so on. The mixture's fraction is
    then computed from those counts.
    """
    (train_positive, positive), (train_mixture, mixture) = (
        np.array_split(rng.permutation(rows), 2) for rows in (positive, mixture)
    )

    def gradient(weights: np.ndarray) -> np.ndarray:
        positive_term = (
            _sigmoid(-train_positive @ weights) @ train_positive / len(train_positive)
        )
        return (
            _sigmoid(train_mixture @ weights) @ train_mixture / len(train_mixture)
            - positive_term
            + weights / 100
        )

    weights = _minimise_with_adam(gradient, positive.shape[1])
    thresholds = np.sort(_weighted_sums(positive, weights))
    if count_per_bin is None:
        counts = np.bincount(
            _assign_bins(mixture, weights, thresholds), minlength=len(thresholds) + 1
        )
    else:
        counts = count_per_bin(weights, thresholds)
    positive_fraction = 1 - np.searchsorted(thresholds, thresholds) / len(thresholds)
    mixture_fraction = 1 - np.cumsum(counts)[:-1] / counts.sum()
    margin = sum(
        np.sqrt(np.log(4 / _BIN_DELTA) / (2 * n))
        for n in (len(thresholds), counts.sum())
    )
    best = np.argmin((mixture_fraction + margin) / positive_fraction)
    return float(np.clip(mixture_fraction[best] / positive_fraction[best], 0.01, 0.99))


def _weighted_sums(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute each row's weighted sum. Unlike matmul, results are identical at any batch size."""
    return sum(column * weight for column, weight in zip(inputs.T, weights))


def _assign_bins(
    inputs: np.ndarray, weights: np.ndarray, cuts: np.ndarray
) -> np.ndarray:
    """Return each row's bin: the number of sorted thresholds in ``cuts`` that its score meets."""
    return np.searchsorted(cuts, _weighted_sums(inputs, weights), "right")


def _count_documents_per_bin(
    docs: DataFrame,
    inputs_of: Callable[[np.ndarray], np.ndarray],
    weights: np.ndarray,
    cuts: np.ndarray,
) -> np.ndarray:
    """Count the documents in each score bin, excluding those without words."""

    @F.arrow_udf("long")
    def assign_bin(texts: pa.Array) -> pa.Array:
        features, has_words = text_features(texts)
        return pa.array(
            _assign_bins(inputs_of(features), weights, cuts), mask=~has_words
        )

    counts = dict(
        docs.select(assign_bin(TEXT).alias("bin")).groupBy("bin").count().collect()
    )
    return np.array([counts.get(bin_index, 0) for bin_index in range(len(cuts) + 1)])


def minimise_non_negative_risk(
    positive: np.ndarray, mixture: np.ndarray, prior: float, l2_penalty: float
) -> np.ndarray:
    """Fit weights minimising ``positive risk + max(0, negative risk)`` under the sigmoid loss."""

    def gradient(weights: np.ndarray) -> np.ndarray:
        positive_scores = _sigmoid(positive @ weights)
        mixture_scores = _sigmoid(mixture @ weights)
        positive_grad = (
            prior * (positive_scores * (1 - positive_scores)) @ positive / len(positive)
        )
        grad = l2_penalty * weights - positive_grad
        if mixture_scores.mean() >= prior * positive_scores.mean():
            grad += (mixture_scores * (1 - mixture_scores)) @ mixture / len(
                mixture
            ) - positive_grad
        return grad

    return _minimise_with_adam(gradient, positive.shape[1])


def _minimise_with_adam(
    gradient: Callable[[np.ndarray], np.ndarray], num_weights: int
) -> np.ndarray:
    """Run Adam (Kingma and Ba, 2015) from zero weights, with linear learning rate decay to zero."""
    weights, first_moment, second_moment = np.zeros((3, num_weights))
    for step in range(1, _STEPS + 1):
        grad = gradient(weights)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        weights = weights - _LEARNING_RATE * (1 - step / _STEPS) * update
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
