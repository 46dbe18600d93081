"""Tests for URL rules, lexical features and the boosted tree model. All URLs are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanrisk.llm import jobs
from loanrisk.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    apply_rules,
    fit_url_model,
    classify_urls,
    lexical_features,
)
from tests.llm.texts import generate_words, read_rows, with_conflicting_columns


def make_urls_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def make_labelled_urls_df(spark, seed, count):
    """Generate labelled URLs. Blocked ones differ by host digits, query parameters or suffix."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        name, page = generate_words(rng, 2)
        blocked_urls = [
            f"http://{rng.getrandbits(64):x}.example.com/{page}",
            f"https://{name}.example.org/{page}?a=1&b=2&c={rng.getrandbits(30)}",
            f"https://{name}.example.zzz/{page}.html",
            f"https://{name}.example.com/{page}.exec",
        ]
        allowed_url = f"https://{name}.example.{rng.choice(['com', 'org'])}/{page}.html"
        rows.append(
            (rng.choice(blocked_urls), BLOCK)
            if rng.random() < 0.4
            else (allowed_url, ALLOW)
        )
    return spark.createDataFrame(rows, "url string, verdict string")


@pytest.fixture(scope="module")
def model(spark):
    return fit_url_model(
        make_labelled_urls_df(spark, 1, 1_500), max_training_rows=1_000, trees=4
    )


def test_classifies_held_out_urls_correctly_unless_a_rule_overrides(spark, model):
    held_out_df = make_labelled_urls_df(spark, 2, 500).withColumn(
        "truth", F.col("verdict")
    )
    rows = classify_urls(held_out_df, model, [Rule(ALLOW, "zzz", "/b")]).collect()
    assert (
        np.mean([(row.block_score >= 0.5) == (row.truth == BLOCK) for row in rows])
        >= 0.99
    )
    assert {(row.truth, row.verdict) for row in rows if row.rule} == {(BLOCK, ALLOW)}
    assert all(
        (row.verdict == BLOCK) == (row.block_score >= 0.5)
        for row in rows
        if not row.rule
    )


def test_suffix_statistics_require_ten_urls_regardless_of_dataset_size(spark):
    labelled_df = spark.range(1_050_000).selectExpr(
        "concat('x://', if(id < 10, 'ten', if(id < 19, 'nine', 'big')), '.test/', id) AS url",
        f"if(id < 19, '{BLOCK}', '{ALLOW}') AS verdict",
    )
    _, domains_df, _ = fit_url_model(
        labelled_df, max_training_rows=100, trees=1, depth=1
    ).suffixes
    rates = {row.suffix: row.rate for row in domains_df.collect()}
    assert rates == pytest.approx({"ten.test": 1 / 3, "big.test": 0}, abs=1e-4)


def test_suffix_tables_too_large_to_broadcast_give_the_same_verdicts(
    spark, model, monkeypatch, session_settings
):
    skewed_df = spark.range(5_000).selectExpr(
        "if(id > 0, concat('x://a.example.zzz/', id), null)"
    )
    pages_df = make_labelled_urls_df(spark, 2, 200).select("url").union(skewed_df)
    pages_df = pages_df.withColumns(
        dict.fromkeys(["suffix", "row", "line", "a.b"], F.lit("own"))
    )
    expected = Counter(classify_urls(pages_df, model).collect())
    monkeypatch.setattr("loanrisk.llm.url_filter.BROADCAST_ROWS", 0)
    session_settings("spark.sql.autoBroadcastJoinThreshold", -1)
    assert Counter(classify_urls(pages_df, model).collect()) == expected


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://A.Example.ORG/es/x?y": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            BLOCK,
        ),
        "x://example.org/en/15#/es/": (
            "example.org",
            "/en/15",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "http://com/fr/a://b/de/": ("com", "/fr/a://b/de/", "com/fr/", ALLOW),
        "://É.com/de/\n": ("É.com", "/de/\n", "com/de/", BLOCK),
        "http://example.org": ("example.org", "", None, None),
        "http://example.org?/es/": ("example.org", "", None, None),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, None),
        "example.org/es/": ("", "", None, None),
        None: ("", "", None, None),
    }
    rows = apply_rules(make_urls_df(spark, expected), jobs.URL_RULES).collect()
    assert {row.url: row[1:] for row in rows} == expected


def test_lexical_features_match_hand_computed_values(spark):
    url = "http://a-1.example.com/x//22.php?k=1&l=#a&b"

    def entropy(text):
        return -sum(
            n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()
        )

    features_df = (
        make_urls_df(spark, [url, None])
        .withColumns(lexical_features(F.col("url")))
        .drop("url")
    )
    url_features, null_url_features = features_df.collect()
    assert not any(null_url_features)
    assert url_features.asDict() == pytest.approx(
        {
            "length": 43,
            "host_length": 15,
            "path_length": 10,
            "host_depth": 3,
            "path_depth": 2,
            "digit_ratio": 4 / 43,
            "host_digit_ratio": 1 / 15,
            "host_hyphen_ratio": 1 / 15,
            "entropy": entropy(url),
            "host_entropy": entropy("a-1.example.com"),
            "parameters": 2,
            "parameter_length": 6,
        }
    )


def test_handles_edge_case_urls_and_conflicting_columns(spark, model):
    urls = [
        None,
        "",
        "://",
        "😀",
        "http://a.org/" + "ab/" * 50_000,
        "http://a.org/",
        "http://a.org/",
    ]
    pages_df = with_conflicting_columns(make_urls_df(spark, urls))
    classified_df = classify_urls(pages_df, model, jobs.URL_RULES)
    rows = classified_df.collect()
    assert (
        classified_df.columns == pages_df.columns and [row.url for row in rows] == urls
    )
    assert rows[0][1:] == rows[1][1:] and rows[-1] == rows[-2]
    assert all(
        row.verdict in (ALLOW, BLOCK) and row.features == "the caller's" for row in rows
    )
    assert classify_urls(pages_df.limit(0), model).collect() == []


@pytest.mark.parametrize(
    "examples, verdict",
    [([], ALLOW), ([("a", BLOCK), ("a", ALLOW), (None, ALLOW), ("b", None)], BLOCK)],
)
def test_model_trained_on_at_most_one_class_predicts_a_constant(
    spark, examples, verdict
):
    model = fit_url_model(spark.createDataFrame(examples, "url string, verdict string"))
    assert (
        classify_urls(make_urls_df(spark, ["http://example.net/"]), model)
        .first()
        .verdict
        == verdict
    )


def test_job_classifies_every_page_and_model_learns_the_rules(spark, medium_dir):
    rows = jobs.url_verdicts(spark, medium_dir).collect()
    pages = read_rows(medium_dir, "pages")
    assert sorted(row.page_id for row in rows) == sorted(
        page["page_id"] for page in pages
    )
    assert {row.verdict for row in rows if row.rule is None} == {ALLOW, BLOCK}
    assert (
        np.mean(
            [(r.block_score >= 0.5) == (r.verdict == BLOCK) for r in rows if r.rule]
        )
        > 0.8
    )
