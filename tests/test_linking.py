"""Test deduplication, both link rules and borrower groups against sequential implementations."""

import random
from unittest.mock import Mock

import pytest

from loanrisk.book.sql import WIDE_CTES
from loanrisk.operators.components import connected_components
from loanrisk.operators.dedup import keep_first, keep_last
from loanrisk.operators.linking import classify_link_outcomes, two_pass_link
from loanrisk.operators.matching import iter_accepted_pairs, first_come_link
from loanrisk.plans.linking import greedy_link, link_rule_comparison
from loanrisk.plans.linking_sql import ONE_TO_ONE_LINK
from tests.helpers import run_sql, collect_sorted_tuples


def make_relations_df(spark, pairs, key_type="long"):
    """Build a DataFrame of (account, person) pairs in random order; row_ord is the input order."""
    rows = [
        (account, person, row_ord) for row_ord, (account, person) in enumerate(pairs)
    ]
    random.Random(0).shuffle(rows)
    schema = f"account_key {key_type}, person_key {key_type}, row_ord long"
    return spark.createDataFrame(rows, schema)


def reference_greedy_link(rows):
    accepted = []
    for account, person, row_ord in sorted(rows, key=lambda row: row[2]):
        is_unmatched = all(account != a and person != p for a, p, _ in accepted)
        if is_unmatched and None not in (account, person):
            accepted.append((account, person, row_ord))
    return sorted(accepted, key=repr)


def test_dedup_keeps_whole_rows_and_groups_null_keys(spark):
    df = spark.createDataFrame(
        [(5, 1, "late"), (2, 1, None), (9, None, "b"), (3, None, "a")],
        "row_ord long, k int, v string",
    )
    deduped_df = keep_first(df, "k")
    assert (
        collect_sorted_tuples(deduped_df)
        == collect_sorted_tuples(keep_first(deduped_df, "k"))
        == [(2, 1, None), (3, None, "a")]
    )
    assert collect_sorted_tuples(keep_last(df, "k", "row_ord")) == [
        (5, 1, "late"),
        (9, None, "b"),
    ]


def test_first_come_link_keeps_pair_dropped_by_two_pass_link(spark):
    relations_df = make_relations_df(
        spark, [("a1", "p1"), ("a2", "p1"), ("a2", "p3")], "string"
    )
    assert collect_sorted_tuples(two_pass_link(relations_df)) == [("a1", "p1", 0)]
    assert collect_sorted_tuples(first_come_link(relations_df)) == [
        ("a1", "p1", 0),
        ("a2", "p3", 2),
    ]


def test_null_key_row_displaces_later_complete_rows(spark):
    relations_df = make_relations_df(
        spark, [(1, None), (1, 10), (None, 20), (2, 20), (None, 30), (3, 30)]
    )
    assert collect_sorted_tuples(two_pass_link(relations_df)) == [(3, 30, 5)]
    assert collect_sorted_tuples(
        classify_link_outcomes(relations_df).select("row_ord", "fate", "winner_row_ord")
    ) == [
        (0, "null_key", None),
        (1, "account_taken", 0),
        (2, "null_key", None),
        (3, "person_taken", 2),
        (4, "account_taken", 2),
        (5, "kept", None),
    ]


def make_chained_pairs(length, start_key=0):
    """Return pairs that each share a key with the previous one, forcing sequential matching."""
    return [(start_key + (n + 1) // 2, start_key + n // 2) for n in range(length)]


@pytest.mark.parametrize(
    "pairs",
    [
        make_chained_pairs(250),
        [
            pair
            for start_key in range(0, 1_000, 100)
            for pair in make_chained_pairs(40, start_key)
        ]
        + make_chained_pairs(130, 5_000),
        [
            divmod(pair_index, 150)
            for pair_index in random.Random(0).choices(range(150**2), k=900)
        ],
        [],
    ],
    ids=["one long chain", "many chains", "dense", "empty"],
)
def test_first_come_link_is_exact_when_pairs_exceed_task_limit(spark, pairs):
    relations_df = make_relations_df(spark, pairs)
    accepted_df = first_come_link(relations_df, max_task_pairs=100)
    assert collect_sorted_tuples(accepted_df) == reference_greedy_link(
        relations_df.collect()
    )


def test_multiple_oversized_chains_need_no_extra_passes(spark, monkeypatch):
    components_spy = Mock(wraps=connected_components)
    monkeypatch.setattr(
        "loanrisk.operators.matching.connected_components", components_spy
    )

    def count_passes(chain_count):
        pairs = [
            pair
            for i in range(chain_count)
            for pair in make_chained_pairs(250, 1_000 * i)
        ]
        return len(
            list(
                iter_accepted_pairs(make_relations_df(spark, pairs), max_task_pairs=100)
            )
        )

    assert count_passes(6) == count_passes(1) == 4
    assert components_spy.call_count == 2


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
def test_greedy_link_matches_sequential_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = run_sql(
        data_dir, "SELECT account_key, person_key, row_ord FROM relations"
    ).to_pylist()
    two_pass_ords = set(run_sql(data_dir, ONE_TO_ONE_LINK)["row_ord"].to_pylist())
    accepted = reference_greedy_link([tuple(row.values()) for row in rows])
    expected = [(*row, row[2] in two_pass_ords) for row in accepted]
    assert collect_sorted_tuples(greedy_link(spark, data_dir)) == sorted(
        expected, key=repr
    )


@pytest.mark.parametrize("max_task_edges", [100, 300, 100_000])
def test_connected_components_of_path_star_and_cycle_graphs(spark, max_task_edges):
    path = range(0, 1_000)
    star = range(2_000, 7_000)
    cycle = range(-40, -1)
    edges = [
        *zip(path, path[1:]),
        *((leaf, 4_321) for leaf in star),
        *zip(cycle, [*cycle[1:], cycle[0]]),
        (9_000, 9_000),
        (9_001, None),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), max_task_edges
    )
    vertices_by_component = {}
    for vertex, component in components_df.collect():
        vertices_by_component.setdefault(component, []).append(vertex)
    assert sorted(map(sorted, vertices_by_component.values())) == [
        list(cycle),
        list(path),
        list(star),
    ]
    assert all(
        component in vertices for component, vertices in vertices_by_component.items()
    )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
def test_link_rule_comparison_matches_wide_table_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    accepted_ords = [row.row_ord for row in greedy_link(spark, data_dir).collect()]
    accepted_cte = f"relations AS (FROM main.relations WHERE list_contains({accepted_ords}, row_ord)),"
    expected = []
    for rule, relations_cte in (("first_come", accepted_cte), ("two_pass", "")):
        wide_pdf = run_sql(
            data_dir, f"WITH {relations_cte} {WIDE_CTES} FROM wide"
        ).to_pandas()
        positives_pdf = wide_pdf[wide_pdf.target_variable == 1]
        loan_counts = (
            wide_pdf.account_key.nunique(),
            positives_pdf.account_key.nunique(),
        )
        expected.append((rule, len(wide_pdf), len(positives_pdf), *loan_counts))
    assert collect_sorted_tuples(link_rule_comparison(spark, data_dir)) == expected
