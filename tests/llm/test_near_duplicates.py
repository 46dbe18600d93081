"""Near-duplicate groups must match a brute-force pairwise comparison of all documents."""

import random
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from loanrisk.llm import jobs, jobs_sql
from loanrisk.llm.near_duplicates import group_near_duplicates
from loanrisk.llm.shingles import TensoredBanding, shingle_sets
from tests.helpers import assert_same_rows, is_within_five_sigma
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    run_corpus_sql,
    split_on_whitespace,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_near_duplicates(texts: dict, shingle_size: int) -> list[tuple]:
    def get_shingles(text):
        words = split_on_whitespace((text or "").translate(ASCII_LOWERCASE_TABLE))
        count = max(len(words) - shingle_size + 1, bool(words))
        return {tuple(words[start : start + shingle_size]) for start in range(count)}

    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    groups = {doc_id: doc_id for doc_id in shingles}
    for (a, set_a), (b, set_b) in combinations(shingles.items(), 2):
        if (
            groups[a] != groups[b]
            and set_a
            and 100 * len(set_a & set_b) >= 80 * len(set_a | set_b)
        ):
            low, high = sorted((groups[a], groups[b]))
            groups = {
                doc_id: low if group == high else group
                for doc_id, group in groups.items()
            }
    return sorted((i, len(shingles[i]), groups[i], groups[i] == i) for i in shingles)


def mutate_words(rng: random.Random, words: list[str], count: int) -> list[str]:
    words = list(words)
    for pos in rng.sample(range(len(words)), count):
        words[pos] = generate_words(rng, 1)[0]
    return words


def test_groups_dense_cluster_outliers_and_transitive_chain_across_blocks(spark):
    rng = random.Random(1)
    base = generate_words(rng, 60)
    long_text = generate_words(rng, 400)
    texts = [mutate_words(rng, base, rng.randrange(6)) for _ in range(250)]
    texts += [mutate_words(rng, rng.choice(texts), 3) for _ in range(100)]
    texts += [
        long_text[start : start + 46]
        for start in [*range(0, 150, 5), *range(151, 300, 5)]
    ]
    texts += [generate_words(rng, 30) for _ in range(50)]
    rng.shuffle(texts)
    texts = list(map(" ".join, texts))
    actual = group_near_duplicates(
        make_documents_df(spark, texts), shingle_words=2, block_docs=12
    )
    assert sorted(actual.collect()) == brute_force_near_duplicates(
        dict(enumerate(texts)), 2
    )


def test_handles_edge_case_rows(odd_docs, no_docs):
    assert sorted(
        group_near_duplicates(odd_docs).collect()
    ) == brute_force_near_duplicates(EDGE_CASE_TEXTS, 5)
    assert group_near_duplicates(no_docs).collect() == []


@pytest.mark.parametrize("shared, own", [(8, 1), (400, 50)])
def test_half_key_collision_rate_matches_theory(shared, own):
    banding, num_pairs = TensoredBanding(), 1_500
    texts = [
        " ".join(f"{pair}w{n}" for n in range(start, start + shared + own))
        for pair in range(num_pairs)
        for start in (0, own)
    ]
    keys = banding.half_keys(shingle_sets(pa.array(texts), 1))
    collisions = (keys[::2] == keys[1::2]).sum(axis=1)
    prob = 0.8**banding.hashes_each
    assert is_within_five_sigma(
        collisions.sum(), [prob] * num_pairs * banding.collections
    )
    assert np.var(collisions) == pytest.approx(
        banding.collections * prob * (1 - prob), rel=0.15
    )
    assert collisions.min() >= 2 and banding.miss_chance(0.8) < 1.2e-6


def test_job_matches_reference_sql(spark, medium_dir):
    expected = run_corpus_sql(medium_dir, jobs_sql.NEAR_DUPLICATE_GROUPS)
    assert_same_rows(jobs.near_duplicate_groups(spark, medium_dir), expected)
