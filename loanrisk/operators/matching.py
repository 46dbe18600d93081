"""Greedy bipartite matching: process pairs in order, accepting each whose keys are both unmatched.

The rule is sequential, but a pair that is the earliest for both of its keys is always accepted, so
all such pairs can be matched at once. This usually resolves most of a table in one or two passes.
It converges slowly on long chains of conflicts, however, so the remaining pairs are split once into
connected components. These groups are independent and are matched in parallel, each in row order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.operators.components import connected_components
from loanrisk.operators.dedup import keep_first
from loanrisk.operators.skew import JoinSide, estimate_hot_keys, skew_lookup_join
from loanrisk.schema import ACCOUNT_KEY, PERSON_KEY, ROW_ORD
from loanrisk.session import register_module_by_value
from loanrisk.sources.workspace import materialize

register_module_by_value(__name__)

# Approximate limit on the pairs processed per group in one pass.
MAX_TASK_PAIRS = 1_000_000
# Stop matching mutually earliest pairs once at most this fraction of the table is unresolved,
REMAINING_SHARE = 0.2
# or once a pass leaves more than this fraction of its input unresolved.
STALLED_SHARE = 0.75

_MARKS = 500


def first_come_link(
    relations: DataFrame, max_task_pairs: int = MAX_TASK_PAIRS
) -> DataFrame:
    """Return the accepted ``(account_key, person_key, row_ord)``, ignoring rows with a null key."""
    return reduce(DataFrame.unionByName, iter_accepted_pairs(relations, max_task_pairs))


def iter_accepted_pairs(
    relations: DataFrame, max_task_pairs: int
) -> Iterator[DataFrame]:
    """Yield the pairs accepted in each pass. There is always at least one pass."""
    non_null = relations.dropna(subset=[ACCOUNT_KEY, PERSON_KEY])
    pairs = non_null.select(ACCOUNT_KEY, PERSON_KEY, ROW_ORD)
    total_count = remaining_count = pairs.count()
    while True:
        yield (accepted := materialize(_get_mutually_earliest_pairs(pairs), "accepted"))
        pairs = materialize(_get_unmatched_pairs(pairs, accepted), "open-pairs")
        previous_count = remaining_count
        remaining_count = pairs.count()
        if (
            not REMAINING_SHARE * total_count
            < remaining_count
            <= STALLED_SHARE * previous_count
        ):
            break

    if remaining_count:
        pairs = materialize(_with_groups(pairs), "grouped-pairs")
    while remaining_count:
        earliest, is_last_pass = _take_earliest_per_group(pairs, max_task_pairs)
        yield (accepted := materialize(_match_groups_greedily(earliest), "accepted"))
        if is_last_pass:
            break
        pairs = materialize(_get_unmatched_pairs(pairs, accepted), "open-pairs")
        remaining_count = pairs.count()


def _get_mutually_earliest_pairs(pairs: DataFrame) -> DataFrame:
    first_by_person = pairs.groupBy(PERSON_KEY).agg(F.min(ROW_ORD).alias(ROW_ORD))
    mutually_earliest = keep_first(pairs, ACCOUNT_KEY).join(
        first_by_person, ROW_ORD, "left_semi"
    )
    return mutually_earliest.select(*pairs.columns)


def _get_unmatched_pairs(pairs: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return the earliest occurrence of each pair that shares no key with an accepted pair."""
    keys = (ACCOUNT_KEY, PERSON_KEY)
    for key, hot_keys in zip(keys, estimate_hot_keys(*((pairs, key) for key in keys))):
        matched_keys = JoinSide(accepted.select(key))
        pairs = (
            JoinSide(pairs, (ROW_ORD,), hot_keys)
            .join(matched_keys, key, "left_anti")
            .rows
        )
    other_cols = (name for name in pairs.columns if name not in (*keys, ROW_ORD))
    return pairs.groupBy(*keys, *other_cols).agg(F.min(ROW_ORD).alias(ROW_ORD))


def _with_groups(pairs: DataFrame) -> DataFrame:
    min_accounts = pairs.groupBy(PERSON_KEY).agg(F.min(ACCOUNT_KEY).alias("anchor"))
    edges = skew_lookup_join(pairs, min_accounts, PERSON_KEY, ROW_ORD).select(
        ACCOUNT_KEY, "anchor"
    )
    components = connected_components(edges.toDF("a", "b")).toDF(ACCOUNT_KEY, "group")
    grouped_pairs = skew_lookup_join(pairs, components, ACCOUNT_KEY, ROW_ORD)
    return grouped_pairs.withColumn("group", F.coalesce("group", ACCOUNT_KEY))


def _take_earliest_per_group(
    pairs: DataFrame, max_pairs: int
) -> tuple[DataFrame, bool]:
    """Return roughly the first ``max_pairs`` pairs per group, and whether that covers all pairs.

    Later pairs never affect earlier ones, so matches within such a prefix are final. The cutoff is
    estimated from a sample, so that no task has to sort a whole group.
    """
    sample_size = min(_MARKS, max_pairs)
    row_number = F.row_number().over(Window.partitionBy("group").orderBy(ROW_ORD))
    sampled = pairs.sample(sample_size / max_pairs, seed=0).withColumn(
        "mark", row_number
    )
    cutoffs = sampled.filter(F.col("mark") == sample_size).select(
        "group", F.col(ROW_ORD).alias("end")
    )
    cutoffs = materialize(cutoffs, "run-ends")
    if cutoffs.isEmpty():
        return pairs, True
    joined = skew_lookup_join(pairs, cutoffs, "group", ROW_ORD)
    return joined.filter(F.isnull("end") | (F.col(ROW_ORD) <= F.col("end"))), False


def _match_groups_greedily(grouped_pairs: DataFrame) -> DataFrame:
    schema = grouped_pairs.select(ACCOUNT_KEY, PERSON_KEY, ROW_ORD).schema
    return grouped_pairs.groupBy("group").applyInArrow(_accept_unmatched_pairs, schema)


def _accept_unmatched_pairs(group: pa.Table) -> pa.Table:
    group = group.select([ACCOUNT_KEY, PERSON_KEY, ROW_ORD]).sort_by(ROW_ORD)
    matched_accounts = set()
    matched_persons = set()
    is_accepted = []
    for account, person in zip(
        group[ACCOUNT_KEY].to_pylist(), group[PERSON_KEY].to_pylist()
    ):
        is_unmatched = account not in matched_accounts and person not in matched_persons
        is_accepted.append(is_unmatched)
        if is_unmatched:
            matched_accounts.add(account)
            matched_persons.add(person)
    return group.filter(is_accepted)
