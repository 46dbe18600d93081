"""Evaluate the classifier chain on held-out documents. All toxic text here is synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanrisk.llm import jobs
from loanrisk.llm.toxicity import (
    CATEGORY_SEED_WORDS,
    DEFAULT_THRESHOLD,
    _DesignMatrix,
    _fit_chain,
    drop_toxic,
    fit_toxicity_chain,
    score_toxicity,
    derive_category_labels,
)
from tests.llm.texts import make_documents_df, generate_words, read_rows

CATEGORIES = ["rude", "menacing", "toxic"]
STEMS = {"rude": "Xyxxq", "menacing": "wuhwuh"}


@pytest.fixture(scope="module")
def corpus(spark):
    """Return documents and labels. Toxic words have one stem per category and a random suffix."""
    rng = random.Random(1)
    texts, labels = [], []
    for doc_id in range(1_200):
        words = generate_words(rng, rng.choice([5, 40, 400]))
        category_flags = [int(rng.random() < 0.12) for _ in STEMS]
        for stem, in_category in zip(STEMS.values(), category_flags):
            if in_category:
                words.insert(
                    rng.randrange(len(words) + 1),
                    f"“{stem}{generate_words(rng, 1)[0]}!”",
                )
        texts.append(" ".join(words))
        labels.append((doc_id, *category_flags, max(category_flags)))
    return make_documents_df(spark, texts), spark.createDataFrame(
        labels, ["doc_id", *CATEGORIES]
    )


@pytest.fixture(scope="module")
def chain(corpus):
    docs, labels = corpus
    return fit_toxicity_chain(
        docs, labels.where("doc_id < 900"), CATEGORIES, max_training_rows=800
    )


def test_predicts_every_category_on_held_out_documents(corpus, chain):
    docs, labels = corpus
    truth = {row.doc_id: row for row in labels.collect()}
    scored = score_toxicity(docs.where("doc_id >= 900"), chain).collect()
    for name in CATEGORIES:
        correct = [
            (row.category_scores[name] >= 0.5) == truth[row.doc_id][name]
            for row in scored
        ]
        assert np.mean(correct) >= 0.99
    assert all(
        row.toxic == (row.category_scores["toxic"] >= DEFAULT_THRESHOLD)
        for row in scored
    )


def test_each_model_uses_preceding_categories_as_features(chain):
    first, second, overall = chain.weights
    assert len(first) + 2 == len(second) + 1 == len(overall)
    assert (overall[-2:] > 0).all()


def test_downstream_model_gives_low_weight_to_overfit_upstream_model():
    rows = np.arange(600)
    one_term_per_row = _DesignMatrix.of(rows, rows, np.ones(600), 600)
    noise = np.random.default_rng(1).integers(0, 2, 600)
    first, second = _fit_chain(
        one_term_per_row, np.c_[noise, noise], rows % 3, np.full(600, 0.01)
    )
    assert ((one_term_per_row.times(first) > 0) == noise).all()
    assert abs(second[-1]) < 0.5


def test_detects_toxic_word_at_end_of_very_long_text(spark, chain):
    text = "plain words " * 100_000
    clean, abusive = score_toxicity(
        make_documents_df(spark, [text, text + "XYXXQed"]), chain
    ).collect()
    assert abusive.toxic and not clean.toxic


def test_seed_words_assign_categories_only_to_toxic_documents(spark):
    docs = make_documents_df(
        spark, ["You IDIOT, you scum.", "Take out the trash.", "idiotic", None, "x"]
    )
    rows = [(0, 1), (0, 0), (1, 0), (2, 1), (3, 1), (4, None), (None, 1), (9, 1)]
    actual = derive_category_labels(
        docs, spark.createDataFrame(rows, "doc_id long, toxic int")
    )
    assert actual.columns == ["doc_id", "insult", "contempt", "dehumanising", "toxic"]
    expected = [(0, 1, 0, 1, 1), (1, 0, 0, 0, 0), (2, 0, 0, 0, 1), (3, 0, 0, 0, 1)]
    assert sorted(actual.collect()) == expected


def test_scores_every_edge_case_row(odd_docs, no_docs, chain):
    scored = (
        score_toxicity(odd_docs, chain).select("doc_id", "toxicity", "toxic").collect()
    )
    assert len(scored) == odd_docs.count()
    assert all(0 <= row.toxicity <= 1 for row in scored)
    by_id = {row.doc_id: row for row in scored}
    assert (
        by_id[1][1:] == by_id[2][1:]
        and not by_id[1].toxic
        and by_id[6][1:] == by_id[7][1:]
    )
    clean_docs = drop_toxic(odd_docs, chain)
    assert clean_docs.dtypes == odd_docs.dtypes and clean_docs.count() == sum(
        not row.toxic for row in scored
    )
    assert score_toxicity(no_docs, chain).collect() == []


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (6, 0), (6, 0), (8, 0), (7, None), (None, 1)]]
)
def test_drops_nothing_without_toxic_training_examples(spark, odd_docs, labels):
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    chain = fit_toxicity_chain(odd_docs, labels, ["toxic", "toxic"])
    assert drop_toxic(odd_docs, chain).count() == odd_docs.count()


def test_held_out_recall_and_false_positive_rate_on_supplied_documents(
    spark, large_dir
):
    docs = jobs.read_texts(spark, large_dir)
    labels = spark.read.parquet(f"{large_dir}/labels.parquet")
    is_held_out = F.col("doc_id") % 4 == 0
    train_labels = derive_category_labels(docs, labels.where(~is_held_out))
    chain = fit_toxicity_chain(docs, train_labels, [*CATEGORY_SEED_WORDS, "toxic"])
    truth = labels.where(is_held_out).select("doc_id", F.col("toxic").alias("truth"))
    scored = (
        score_toxicity(docs.join(truth, "doc_id"), chain)
        .select("truth", "toxic")
        .toPandas()
    )
    assert scored.toxic[scored.truth == 1].mean() >= 0.9
    assert scored.toxic[scored.truth == 0].mean() <= 0.01


def test_job_scores_every_document(spark, small_dir):
    scored = jobs.document_toxicity(spark, small_dir).collect()
    assert len(scored) == len(read_rows(small_dir, "documents"))
    assert 0 < sum(row.toxic for row in scored) < len(scored) / 4
