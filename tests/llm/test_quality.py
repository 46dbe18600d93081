"""Test the positive-unlabeled (PU) quality classifier. The low-quality texts are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loanrisk.llm import jobs
from loanrisk.llm.quality import (
    FEATURES,
    estimate_prior,
    fit_quality_model,
    minimise_non_negative_risk,
    score_quality,
    text_features,
)
from tests.llm.texts import make_documents_df, generate_words, read_rows

LOW_QUALITY_TRANSFORMS = (
    lambda words: "!! ".join(words).upper(),
    lambda words: " | ".join(words),
    lambda words: " ".join(words[:2] * 30),
    lambda words: " ".join(str(len(word) ** 7) for word in words),
)


def make_blobs(rng, count, positive_rate, separation):
    is_positive = rng.random(count) < positive_rate
    points = rng.normal(size=(count, 2)) + separation * is_positive[:, None]
    return np.c_[points, np.ones(count)], is_positive


@pytest.fixture(scope="module")
def corpus(spark):
    """Return a corpus in which every fourth document is low quality."""
    rng = random.Random(1)
    transforms = [
        rng.choice(LOW_QUALITY_TRANSFORMS) if n % 4 == 0 else " ".join
        for n in range(3_000)
    ]
    return make_documents_df(
        spark,
        (
            transform(generate_words(rng, rng.randint(20, 90)))
            for transform in transforms
        ),
    )


@pytest.fixture(scope="module")
def model(corpus):
    train_docs = corpus.filter("doc_id < 2400")
    return fit_quality_model(
        train_docs, train_docs.filter("doc_id % 4 = 1"), max_training_rows=2_000
    )


def test_classifies_held_out_documents_accurately(corpus, model):
    assert model.prior == pytest.approx(0.75, abs=0.04)
    scored = score_quality(corpus.filter("doc_id >= 2400"), model).collect()
    assert (
        np.mean([(row.score >= 0.3) == (row.doc_id % 4 != 0) for row in scored]) >= 0.99
    )


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_prior_is_computed_on_all_documents_regardless_of_sample(spark, seed):
    words = generate_words(random.Random(2), 30)
    docs = make_documents_df(
        spark,
        [" ".join(words)] * 703
        + [LOW_QUALITY_TRANSFORMS[0](words)] * 297
        + [" ", None] * 20,
    )
    model = fit_quality_model(
        docs, docs.filter("doc_id < 100"), max_training_rows=60, seed=seed
    )
    assert model.prior == pytest.approx(0.703)


@pytest.mark.parametrize("good_share", [0.2, 0.5, 0.9])
def test_recovers_class_prior_and_near_optimal_decision_boundary(good_share):
    rng = np.random.default_rng(1)
    (positive, _), (unlabeled, is_positive) = make_blobs(rng, 6_000, 1, 3), make_blobs(
        rng, 6_000, good_share, 3
    )
    prior = estimate_prior(positive, unlabeled, rng)
    assert prior == pytest.approx(good_share, abs=0.04)
    weights = minimise_non_negative_risk(positive, unlabeled, prior, 1e-4)
    assert np.mean((unlabeled @ weights > 0) == is_positive) > 0.96


def test_overparameterized_model_does_not_predict_all_unlabeled_rows_negative():
    positive, unlabeled = np.random.default_rng(2).normal(size=(2, 30, 200))
    weights = minimise_non_negative_risk(positive, unlabeled, 0.5, 1e-4)
    assert (positive @ weights > 0).all() and (unlabeled @ weights > 0).mean() > 0.25


def test_features_match_hand_computed_values():
    features, has_words = text_features(pa.array(["", "A a a a | 1!\n", " "]))
    assert has_words.tolist() == [False, True, False]
    assert dict(zip(FEATURES, features[1])) == {
        **dict.fromkeys(
            ["capitals", "digits", "exclamations", "symbols", "line_breaks"], 1 / 13
        ),
        **dict.fromkeys(["sentence_marks", "overlong_words"], 0),
        "words_without_letters": 2 / 6,
        "words_said_twice": 2 / 6,
        "repeated_word_pairs": 1 / 6,
    }
    assert not text_features(pa.array([""]))[0].any()


def test_handles_edge_case_rows(odd_docs, no_docs, model):
    scored = score_quality(odd_docs, model).select("doc_id", "score").collect()
    by_id = dict(scored)
    assert len(scored) == odd_docs.count() and all(
        0 <= score <= 1 for _, score in scored
    )
    assert by_id[1] == by_id[2] == by_id[3] == 0 and by_id[6] == by_id[7] > 0.3
    assert score_quality(no_docs, model).collect() == []

    assert np.isfinite(fit_quality_model(odd_docs, odd_docs).weights).all()
    for docs, positive_docs in [(odd_docs, no_docs), (no_docs, odd_docs)]:
        untrained_scores = score_quality(
            odd_docs, fit_quality_model(docs, positive_docs)
        )
        assert {row.score for row in untrained_scores.select("score").collect()} == {
            0.0,
            0.5,
        }


def test_job_is_accurate_on_held_out_labels_without_leakage(
    spark, medium_dir, tmp_path
):
    scored = {
        row.doc_id: row for row in jobs.document_quality(spark, medium_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % i) % 5 == 0) for i, row in scored.items()
    )
    labels = read_rows(medium_dir, "labels")
    held_out = [label for label in labels if scored[label["doc_id"]].held_out]
    assert (
        np.mean([scored[x["doc_id"]].predicted == x["quality"] for x in held_out])
        >= 0.97
    )

    for label in held_out:
        label["quality"] = 1 - label["quality"]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    assert sorted(jobs.document_quality(spark, str(tmp_path)).collect()) == sorted(
        scored.values()
    )
