"""Jobs that link persons to loans and audit which rows the link keeps or drops."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.book.loan_book import LoanBook
from loanrisk.book.summaries import delinquency_counts
from loanrisk.functions.numbers import total
from loanrisk.functions.reshape import create_literal_df, explode_records
from loanrisk.operators.components import connected_components
from loanrisk.operators.dedup import keep_first
from loanrisk.operators.linking import classify_link_outcomes, two_pass_link
from loanrisk.operators.matching import first_come_link
from loanrisk.operators.skew import skew_lookup_join
from loanrisk.schema import (
    ACCOUNT_KEY,
    ACCOUNTS,
    JOINED_EXPORTS,
    PAYMENTS,
    PERSON_KEY,
    PERSONS,
    RELATIONS,
    ROW_ORD,
    ExportSpec,
)
from loanrisk.sources.tables import read_export, read_table
from loanrisk.sources.workspace import materialize

_LINK_OUTCOMES = ("null_key", "linked", "lost_in_link", "no_relation")


def first_row_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the persons table, keeping each person's earliest row with all its columns."""
    return keep_first(
        read_table(spark, data_dir, PERSONS.name, (ROW_ORD, PERSON_KEY)), PERSON_KEY
    )


def one_to_one_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate relations to one person per account and one account per person."""
    return two_pass_link(read_export(spark, data_dir, RELATIONS))


def payment_holder_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every payment with the person linked to its account, or null if there is none."""
    book = LoanBook.from_tables(spark, data_dir, (RELATIONS, PAYMENTS))
    return book.linked(PAYMENTS, "left").select(
        ROW_ORD, ACCOUNT_KEY, PERSON_KEY, *PAYMENTS.numbers
    )


def link_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each relation is in the link and, if not, which row took precedence."""
    return classify_link_outcomes(read_export(spark, data_dir, RELATIONS))


def link_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each export's rows and distinct keys by link outcome.

    The ``fate`` column is ``null_key``, ``linked``, ``lost_in_link`` (the key is in the relations
    but not in the link) or ``no_relation``.
    """
    book = LoanBook.from_tables(spark, data_dir)
    return _compute_link_coverage(book, ACCOUNT_KEY).unionByName(
        _compute_link_coverage(book, PERSON_KEY)
    )


def _compute_link_coverage(book: LoanBook, key: str) -> DataFrame:
    """Compute coverage for one join key, aggregating a union of the tables' keys to avoid joins."""
    sources = {
        export.name: book[export] for export in JOINED_EXPORTS if export.key == key
    }
    tables = {"link": book.link, RELATIONS.name: book[RELATIONS], **sources}
    key_dfs = (
        table.select(key, F.lit(name).alias("table")) for name, table in tables.items()
    )
    counts_by_key = (
        reduce(DataFrame.unionByName, key_dfs)
        .groupBy(key)
        .agg(*(F.count_if(F.col("table") == name).alias(name) for name in tables))
    )
    outcome = (
        F.when(F.isnull(key), "null_key")
        .when(F.col("link") > 0, "linked")
        .when(F.col(RELATIONS.name) > 0, "lost_in_link")
        .otherwise("no_relation")
    )
    counts = counts_by_key.select(
        explode_records(
            {"source": s, "fate": outcome, "rows": F.col(s)} for s in sources
        )
    )
    zero_counts = create_literal_df(
        book.spark,
        (
            {"source": s, "fate": name, "rows": 0}
            for s in sources
            for name in _LINK_OUTCOMES
        ),
    )
    has_key = (F.col("rows") > 0) & (F.col("fate") != "null_key")
    return (
        counts.unionByName(zero_counts)
        .groupBy("source", "fate")
        .agg(total("rows").alias("row_count"), F.count_if(has_key).alias("key_count"))
    )


def repeated_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate account and person keys, which silently multiply wide rows.

    ``variants`` is 1 when the duplicates match on all model columns, and higher when they conflict.
    """
    book = LoanBook.from_tables(spark, data_dir, (ACCOUNTS, PERSONS))
    return _summarize_duplicate_keys(book, ACCOUNTS).unionByName(
        _summarize_duplicate_keys(book, PERSONS)
    )


def _summarize_duplicate_keys(book: LoanBook, export: ExportSpec) -> DataFrame:
    variants = (
        book[export]
        .filter(F.isnotnull(export.key))
        .groupBy(*export.needed)
        .agg(F.count("*").alias("copies"), F.min(ROW_ORD).alias(ROW_ORD))
    )
    return (
        variants.groupBy(
            F.lit(export.name).alias("source"), F.col(export.key).alias("entity_key")
        )
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("variants"),
            F.min(ROW_ORD).alias("first_row_ord"),
        )
        .filter(F.col("row_count") > 1)
    )


def borrower_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group loans into connected components based on shared holders and guarantors.

    Each group is identified by its smallest account key.
    """
    relations = read_export(spark, data_dir, RELATIONS).filter(F.isnotnull(ACCOUNT_KEY))
    valid_relations = relations.filter(F.isnotnull(PERSON_KEY))
    # Connect each person's loans to their smallest account key (the anchor) to avoid pairwise edges.
    anchors = valid_relations.groupBy(PERSON_KEY).agg(
        F.min(ACCOUNT_KEY).alias("anchor")
    )
    edges = skew_lookup_join(
        valid_relations, anchors, PERSON_KEY, ROW_ORD, "inner"
    ).select(ACCOUNT_KEY, "anchor")
    components = connected_components(edges.toDF("a", "b")).toDF(
        ACCOUNT_KEY, "component"
    )

    # Count each person once, under their anchor account.
    accounts = (
        relations.select(ACCOUNT_KEY, F.lit(0).alias("persons"))
        .union(anchors.select("anchor", F.lit(1)))
        .groupBy(ACCOUNT_KEY)
        .agg(F.sum("persons").alias("persons"))
    )
    members = accounts.join(components, ACCOUNT_KEY, "left")
    component_id = F.coalesce("component", ACCOUNT_KEY)
    members = materialize(members.withColumn("component", component_id), "members")
    groups = members.groupBy("component").agg(
        F.min(ACCOUNT_KEY).alias("group_key"),
        F.count("*").alias("group_accounts"),
        F.sum("persons").alias("group_persons"),
    )
    return skew_lookup_join(members, groups, "component", ACCOUNT_KEY, "inner").drop(
        "component", "persons"
    )


def greedy_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link greedily in row order, including non-conflicting pairs that the two-pass link drops."""
    relations = read_export(spark, data_dir, RELATIONS)
    two_pass_df = two_pass_link(relations).select(
        ROW_ORD, F.lit(True).alias("in_two_pass_link")
    )
    flagged_df = (
        first_come_link(relations).join(two_pass_df, ROW_ORD, "left").fillna(False)
    )
    return flagged_df.select(ACCOUNT_KEY, PERSON_KEY, ROW_ORD, "in_two_pass_link")


def link_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the number of loans and wide rows available for training under the two link rules."""
    book = LoanBook.from_tables(spark, data_dir)
    first_come_book = book.with_link(
        materialize(first_come_link(book[RELATIONS]), "link")
    )
    return _summarize_link_rule(book, "two_pass").unionByName(
        _summarize_link_rule(first_come_book, "first_come")
    )


def _summarize_link_rule(book: LoanBook, rule: str) -> DataFrame:
    return delinquency_counts(book).select(F.lit(rule).alias("link_rule"), "*")
