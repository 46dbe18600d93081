"""Toxicity scoring with a linear classifier chain (Read, Pfahringer, Holmes and Frank, 2011).

Categories are predicted sequentially. Each model's features include the presence of predictive
words and stems, and the probabilities predicted by earlier models. Training uses out-of-fold
probabilities, so later models learn how reliable those predictions are on unseen data.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.functions.draws import DEFAULT_SEED, random_choice
from loanrisk.llm.corpus import (
    DOC_ID,
    TEXT,
    limit_arrow_batch_bytes,
    bounded_sample,
    select_id_and_text,
    deduplicate_by_id,
    sanitized_text,
    with_struct_fields,
)
from loanrisk.llm.words import (
    SPACE,
    Words,
    mix64,
    lengths_to_offsets,
    iter_sub_batches,
    iter_text_sub_batches,
)
from loanrisk.sources.workspace import materialize

TOXIC = "toxic"
# Assumes that keeping a toxic document costs three times as much as dropping a clean one.
DEFAULT_THRESHOLD = 0.25
MAX_TRAINING_ROWS = 30_000

# Common English keywords for each abuse category. They only categorize texts that are already
# labelled toxic, and never determine whether a text is toxic.
CATEGORY_SEED_WORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "hopeless",
        "pathetic",
        "repulsive",
        "useless",
        "vile",
        "worthless",
    ),
    "dehumanising": (
        "filth",
        "garbage",
        "parasite",
        "scum",
        "subhuman",
        "trash",
        "vermin",
    ),
}

_STEM_BYTES = range(4, 9)
_LETTERS_AND_DIGITS = bytes(
    b if b > 127 or chr(b).isalnum() else SPACE for b in range(256)
)
_OTHER_PUNCTUATION = r"[^\x00-\x7f\pL\pM\pN]"
# Minimum toxic document frequency and toxic-to-clean rate ratio for a term to be predictive.
_MIN_TOXIC_TEXTS = 2
_MIN_RATE_RATIO = 4.0
# The length feature is capped at this word count so that padding cannot hide abuse.
_LONG_TEXT_WORDS = 1_000
_FILTER_BITS = 20


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted classifier chain with one weight vector per category.

    Each vector covers the terms, intercept, log length and earlier categories. The last category is
    overall toxicity and determines the final prediction.
    """

    categories: tuple[str, ...]
    terms: np.ndarray
    weights: tuple[np.ndarray, ...]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return predicted probabilities with one row per text and one column per category."""
        design = _DesignMatrix.of(
            *_match_known_terms(texts, self.terms), len(self.terms)
        )
        for weights in self.weights:
            design = design.with_column(_sigmoid(design.times(weights)))
        return design.dense[:, -len(self.weights) :]


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return a seeded sample of up to ``max_rows`` label rows without nulls, joined to their texts."""
    sampled_labels = bounded_sample(
        labels.dropna(), DOC_ID, max_rows, seed, "toxicity sample"
    )
    sample = select_id_and_text(deduplicate_by_id(docs)).join(
        F.broadcast(sampled_labels), DOC_ID
    )
    return materialize(sample, "toxicity-sample")


def derive_category_labels(
    docs: DataFrame,
    labels: DataFrame,
    seed_words: Mapping[str, Sequence[str]] = CATEGORY_SEED_WORDS,
) -> DataFrame:
    """Derive category labels from binary ``toxic`` labels.

    A toxic document is assigned every category with a matching seed word; clean documents get none.
    Returns ``doc_id``, one 0/1 column per category and ``toxic``.
    """
    labelled = (
        labels.groupBy(DOC_ID)
        .agg(F.max(F.col(TOXIC).cast("int")).alias(TOXIC))
        .dropna()
    )
    patterns = [
        rf"\b(?:{'|'.join(map(re.escape, words))})\b" for words in seed_words.values()
    ]

    @F.arrow_udf("array<boolean>")
    def match_seed_words(texts: pa.Array) -> pa.Array:
        matches = [
            pc.match_substring_regex(texts, pattern, ignore_case=True)
            for pattern in patterns
        ]
        return _matrix_to_list_array(np.column_stack(matches))

    seed_matches = select_id_and_text(docs).select(
        DOC_ID, match_seed_words(TEXT).alias("seen")
    )
    category_cols = (
        (F.col(TOXIC) * F.col("seen")[index].cast("int")).alias(name)
        for index, name in enumerate(seed_words)
    )
    return materialize(
        labelled.join(seed_matches, DOC_ID).select(DOC_ID, *category_cols, TOXIC),
        "categories",
    )


def fit_toxicity_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_terms: int = 4_096,
    num_folds: int = 3,
    l2_penalty: float = 0.01,
    seed: int = DEFAULT_SEED,
) -> ToxicityChain:
    """Fit a logistic regression per 0/1 column of ``labels``, in order, with overall toxicity last.

    Training uses the full texts of a seeded sample of at most ``max_training_rows`` labelled
    documents. Spark counts their terms and selects the ``max_terms`` most predictive; only the
    resulting features, not the texts, are collected to the driver.

    Label rows with nulls are ignored, and conflicting labels resolve to toxic. Duplicate texts are
    assigned to the same fold. A chain trained without toxic examples flags nothing.
    """
    label_cols = [f"label_{index}" for index in range(len(categories))]
    int_labels = labels.select(
        DOC_ID, *(F.col(c).cast("int") for c in categories)
    ).toDF(DOC_ID, *label_cols)
    merged_labels = (
        int_labels.dropna()
        .groupBy(DOC_ID)
        .agg(F.array(*map(F.max, label_cols)).alias("labels"))
    )
    sample = sample_labelled_docs(docs, merged_labels, max_training_rows, seed)
    terms, scales = _select_predictive_terms(sample, max_terms)

    @F.arrow_udf("terms array<int>, words long")
    def extract_features(texts: pa.Array) -> pa.Array:
        rows, columns, word_counts = _match_known_terms(texts, terms)
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts))).astype(
            np.int32
        )
        term_lists = pa.ListArray.from_arrays(offsets, columns.astype(np.int32))
        return pa.StructArray.from_arrays(
            [term_lists, pa.array(word_counts)], ["terms", "words"]
        )

    fold = random_choice(seed, "toxicity fold", TEXT, num_folds).alias("fold")
    features = sample.select(
        DOC_ID, "labels", fold, extract_features(TEXT).alias("has")
    )
    train_table = (
        features.select(DOC_ID, "labels", "fold", "has.*").toArrow().sort_by(DOC_ID)
    )
    term_indices = train_table["terms"].combine_chunks()
    design = _DesignMatrix.of(
        term_indices.value_parent_indices().to_numpy(),
        term_indices.flatten().to_numpy(),
        train_table["words"].to_numpy(),
        len(terms),
    )
    targets = (
        pc.list_flatten(train_table["labels"]).to_numpy().reshape(-1, len(categories))
    )
    weights = _fit_chain(
        design, targets, train_table["fold"].to_numpy(), l2_penalty / scales**2
    )
    return ToxicityChain(tuple(categories), terms, weights)


def score_toxicity(
    docs: DataFrame, chain: ToxicityChain, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add ``category_scores``, the last category's score as ``toxicity``, and ``toxic``.

    ``toxic`` is true when ``toxicity >= threshold``. Each row is scored independently on its full
    text without a shuffle, so ids may be null or duplicated and identical texts get the same score.
    Null texts are treated as empty. Existing columns with the output names are overwritten. Empty
    input produces no rows.
    """
    limit_arrow_batch_bytes(docs.sparkSession)
    scores = _predict_probabilities(chain)
    result = F.struct(
        F.map_from_arrays(F.lit(list(chain.categories)), scores).alias(
            "category_scores"
        ),
        F.element_at(scores, -1).alias("toxicity"),
    )
    scored = with_struct_fields(docs, result, ["category_scores", "toxicity"])
    return scored.withColumn(TOXIC, F.col("toxicity") >= threshold)


def drop_toxic(
    docs: DataFrame, chain: ToxicityChain, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Filter out rows that ``score_toxicity`` would flag as toxic, leaving the rest unchanged."""
    limit_arrow_batch_bytes(docs.sparkSession)
    return docs.filter(F.element_at(_predict_probabilities(chain), -1) < threshold)


def _predict_probabilities(chain: ToxicityChain) -> Column:
    @F.arrow_udf("array<double>")
    def predict(texts: pa.Array) -> pa.Array:
        return _matrix_to_list_array(chain.probabilities(texts))

    return predict(sanitized_text())


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _extract_terms(texts: pa.Array) -> tuple[Words, list[np.ndarray]]:
    """Return the lowercased words and the hashes of each full word and its prefix stems.

    Stems let the model generalize across forms of a word. Words shorter than a stem length fall
    back to the full-word hash.
    """
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _OTHER_PUNCTUATION, " "
    )
    words = Words.of(normalized, _LETTERS_AND_DIGITS)
    word_hashes = words.hashes()
    lengths = words.ends - words.starts
    prefixes = words.leading_bytes(words.starts, 8)
    stem_hashes = (
        np.where(lengths >= n, mix64(prefixes << (64 - 8 * n)), word_hashes)
        for n in _STEM_BYTES
    )
    return words, [word_hashes, *stem_hashes]


def _match_known_terms(
    texts: pa.Array, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return text and term indices of matches against the sorted ``terms``, and per-text word counts."""
    prefilter = np.zeros(1 << _FILTER_BITS, bool)
    prefilter[terms >> (64 - _FILTER_BITS)] = True
    flat_indices = [np.empty(0, np.int64)]
    word_counts = [np.empty(0, np.int64)]
    row_offset = 0
    for sub_batch in iter_text_sub_batches(texts):
        words, hash_arrays = _extract_terms(sub_batch)
        text_indices = words.owners() + row_offset
        for hashes in hash_arrays:
            candidates = np.flatnonzero(
                prefilter.take((hashes >> (64 - _FILTER_BITS)).view(np.int64))
            )
            columns = np.searchsorted(terms, hashes[candidates])
            is_match = terms.take(columns, mode="clip") == hashes[candidates]
            flat_indices.append(
                text_indices[candidates[is_match]] * len(terms) + columns[is_match]
            )
        word_counts.append(words.counts())
        row_offset += len(sub_batch)
    return *np.divmod(
        np.unique(np.concatenate(flat_indices)), max(len(terms), 1)
    ), np.concatenate(word_counts)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's total and toxic document frequency per sub-batch."""
    for sub_batch in iter_sub_batches(batches):
        words, hash_arrays = _extract_terms(sub_batch[TEXT])
        encoded = pa.array(
            np.concatenate(hash_arrays).view(np.int64)
        ).dictionary_encode()
        flat_indices = encoded.indices.to_numpy().astype(np.int64) * len(sub_batch)
        flat_indices = np.sort(flat_indices + np.tile(words.owners(), len(hash_arrays)))
        term_idx, text_idx = np.divmod(
            flat_indices[np.diff(flat_indices, prepend=-1) > 0], len(sub_batch)
        )
        is_toxic = sub_batch["is_toxic"].to_numpy(zero_copy_only=False)[text_idx]
        yield pa.record_batch(
            {
                "term": encoded.dictionary,
                "texts": np.bincount(term_idx),
                "toxic_texts": np.bincount(
                    term_idx[is_toxic], minlength=len(encoded.dictionary)
                ),
            }
        )


def _select_predictive_terms(
    sample: DataFrame, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the terms most predictive of toxicity, and a scale for each.

    The scale grows with the evidence for a term, up to 1. Terms with a small scale are regularized
    more strongly; otherwise rare words from a few toxic texts would add up in a long clean text.
    """
    texts = sample.select(TEXT, (F.array_max("labels") > 0).alias("is_toxic"))
    num_toxic, num_clean = texts.agg(
        F.count_if("is_toxic"), F.count_if(~F.col("is_toxic"))
    ).first()
    counts = (
        texts.mapInArrow(_count_terms, "term long, texts long, toxic_texts long")
        .groupBy("term")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic_texts").alias("toxic_texts"))
    )
    toxic_freq = F.col("toxic_texts")
    clean_freq = F.col("texts") - F.col("toxic_texts")
    rate_ratio = (toxic_freq / max(num_toxic, 1)) / ((clean_freq + 1) / (num_clean + 1))
    top_terms = (
        counts.filter(
            (toxic_freq >= _MIN_TOXIC_TEXTS) & (rate_ratio >= _MIN_RATE_RATIO)
        )
        .select("term", (toxic_freq * F.ln(rate_ratio)).alias("evidence"))
        .orderBy(F.desc("evidence"), "term")
        .limit(max_terms)
        .toArrow()
    )
    terms = top_terms["term"].to_numpy().view(np.uint64)
    evidence = top_terms["evidence"].to_numpy()
    order = np.argsort(terms)
    return terms[order], np.sqrt(evidence[order] / evidence.max(initial=1))


@dataclass(frozen=True)
class _DesignMatrix:
    """Feature matrix for one model: sparse binary term columns in COO format, then dense columns."""

    rows: np.ndarray
    columns: np.ndarray
    term_count: int
    dense: np.ndarray

    @classmethod
    def of(
        cls,
        rows: np.ndarray,
        columns: np.ndarray,
        word_counts: np.ndarray,
        term_count: int,
    ) -> _DesignMatrix:
        log_length = np.log1p(np.minimum(word_counts, _LONG_TEXT_WORDS))
        return cls(
            rows,
            columns,
            term_count,
            np.column_stack([np.ones(len(word_counts)), log_length]),
        )

    def with_column(self, values: np.ndarray) -> _DesignMatrix:
        dense = np.column_stack([self.dense, values])
        return _DesignMatrix(self.rows, self.columns, self.term_count, dense)

    def times(self, weights: np.ndarray) -> np.ndarray:
        sparse = np.bincount(self.rows, weights[self.columns], len(self.dense))
        return sparse + (self.dense * weights[self.term_count :]).sum(axis=1)

    def column_sums(self, row_weights: np.ndarray, power: int = 1) -> np.ndarray:
        sparse = np.bincount(self.columns, row_weights[self.rows], self.term_count)
        return np.concatenate([sparse, row_weights @ self.dense**power])


def _fit_chain(
    design: _DesignMatrix,
    targets: np.ndarray,
    folds: np.ndarray,
    term_penalties: np.ndarray,
) -> tuple[np.ndarray, ...]:
    chain = []
    for target in targets.T:
        chain.append(
            _fit_logistic(design, target, np.ones(len(target), bool), term_penalties)
        )
        if len(chain) < targets.shape[1]:
            out_of_fold = np.empty(len(target))
            for fold in np.unique(folds):
                holdout_mask = folds == fold
                weights = _fit_logistic(design, target, ~holdout_mask, term_penalties)
                out_of_fold[holdout_mask] = _sigmoid(design.times(weights))[
                    holdout_mask
                ]
            design = design.with_column(out_of_fold)
    return tuple(chain)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _fit_logistic(
    design: _DesignMatrix,
    target: np.ndarray,
    train_mask: np.ndarray,
    term_penalties: np.ndarray,
) -> np.ndarray:
    """Fit ridge logistic regression on the ``train_mask`` rows by Newton's method with backtracking.

    The intercept is shrunk towards the log-odds of the base rate, which is low with no examples.
    """
    penalties = np.concatenate([term_penalties, np.ones(design.dense.shape[1])])
    prior = np.zeros(len(penalties))
    prior[design.term_count] = np.log(
        (target[train_mask].sum() + 0.01) / ((1 - target[train_mask]).sum() + 1)
    )

    def compute_loss(weights: np.ndarray) -> float:
        margins = design.times(weights)[train_mask] * (1 - 2 * target[train_mask])
        return np.logaddexp(0, margins).sum() + penalties @ (weights - prior) ** 2 / 2

    weights, loss = prior, compute_loss(prior)
    for _ in range(50):
        probs = _sigmoid(design.times(weights))
        curvature = train_mask * probs * (1 - probs)
        step = _conjugate_gradient(
            lambda v, c=curvature: design.column_sums(c * design.times(v))
            + penalties * v,
            design.column_sums(train_mask * (probs - target))
            + penalties * (weights - prior),
            diagonal=design.column_sums(curvature, power=2) + penalties,
        )
        while (new_loss := compute_loss(weights - step)) > loss:
            step /= 2
        weights, improvement, loss = weights - step, loss - new_loss, new_loss
        if improvement <= 1e-4 * loss:
            break
    return weights


def _conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Approximately solve ``matvec(x) = rhs`` for a positive definite matrix.

    The matrix's ``diagonal`` is used as a Jacobi preconditioner.
    """
    solution, residual = np.zeros(len(rhs)), rhs
    direction = residual / diagonal
    sq_norm = initial_sq_norm = residual @ direction
    for _ in range(50):
        if sq_norm <= 1e-2 * initial_sq_norm:
            break
        product = matvec(direction)
        step_size = sq_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        prev_sq_norm = sq_norm
        sq_norm = residual @ (residual / diagonal)
        direction = residual / diagonal + sq_norm / prev_sq_norm * direction
    return solution
