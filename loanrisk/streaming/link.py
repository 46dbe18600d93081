"""Incrementally maintain the one-to-one account-person link from out-of-order relations."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from loanrisk.operators.dedup import keep_first
from loanrisk.operators.upsert import KeyedTable
from loanrisk.schema import ACCOUNT_KEY, PERSON_KEY, RELATIONS, ROW_ORD
from loanrisk.sources.tables import read_export
from loanrisk.streaming.job import StreamJob, replay, run_fresh_replay

_RELATION_COLUMNS = (ACCOUNT_KEY, PERSON_KEY, ROW_ORD)


class LinkStream(StreamJob):
    """Maintains the first relation per account, a copy bucketed by person, and the link table.

    A late-arriving relation can reassign an account, in which case its previous owner is linked to
    their next account. The second linking pass is therefore rerun for every person who gains or
    loses an account. Only the buckets of those persons and of the batch's accounts are read.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        ordering = F.col("batch_id")
        self._accounts = KeyedTable(
            self.bucketed("firsts", ACCOUNT_KEY), ACCOUNT_KEY, ordering
        )
        self._holdings = KeyedTable(
            self.bucketed("holdings", PERSON_KEY), ROW_ORD, ordering
        )
        self._persons = KeyedTable(
            self.bucketed("link", PERSON_KEY), PERSON_KEY, ordering
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.select(*_RELATION_COLUMNS).writeStream.foreachBatch(self.apply)

    def apply(self, relations: DataFrame, batch_id: int) -> None:
        """Upsert each table from the previous step's commit, so a restart can resume at any step."""

        def upsert_batch(
            table: KeyedTable, build_changes: Callable[[], DataFrame]
        ) -> DataFrame:
            if not table.stored.has_batch(batch_id):
                table.merge(
                    build_changes().withColumn("batch_id", F.lit(batch_id)),
                    batch_id=batch_id,
                )
            return table.stored.read_last_written().filter(
                F.col("batch_id") == batch_id
            )

        account_changes = upsert_batch(
            self._accounts, lambda: self._taken_accounts(relations)
        )
        relation_changes = upsert_batch(
            self._holdings, lambda: _build_relation_changes(account_changes)
        )
        upsert_batch(
            self._persons,
            lambda: self._relinked(relation_changes.select(PERSON_KEY).distinct()),
        )

    def _taken_accounts(self, relations: DataFrame) -> DataFrame:
        """Return each account's new first relation, along with the relation it replaces, if any."""
        incoming = keep_first(relations, ACCOUNT_KEY)
        has_state = self._accounts.stored.latest() is not None
        existing = (
            self._accounts.rows_for(incoming)
            if has_state
            else incoming.filter(F.lit(False))
        )
        existing = existing.select(*_RELATION_COLUMNS).toDF(
            "held_key", "held_by", "held_ord"
        )
        joined = incoming.join(existing, F.equal_null(ACCOUNT_KEY, "held_key"), "left")
        is_earlier = F.isnull("held_ord") | (F.col(ROW_ORD) < F.col("held_ord"))
        return joined.filter(is_earlier).drop("held_key")

    def _relinked(self, persons: DataFrame) -> DataFrame:
        """Return the first account of each given person, or null if they no longer hold any."""
        holdings = self._holdings.read(
            self._holdings.stored.buckets_of(persons)
        ).filter("is_held")
        first_per_person = keep_first(holdings.select(*_RELATION_COLUMNS), PERSON_KEY)
        return persons.join(first_per_person, PERSON_KEY, "left")

    def read(self) -> DataFrame:
        return (
            self._persons.read()
            .filter(F.isnotnull(ACCOUNT_KEY))
            .select(*_RELATION_COLUMNS)
        )


def _build_relation_changes(account_changes: DataFrame) -> DataFrame:
    inserts = account_changes.select(*_RELATION_COLUMNS, F.lit(True).alias("is_held"))
    tombstones = account_changes.select(
        ACCOUNT_KEY, "held_by", "held_ord", F.lit(False)
    )
    return inserts.union(tombstones).filter(F.isnotnull(PERSON_KEY))


def stream_link(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the relations out of order. The final link table matches the batch job's result."""
    relations = read_export(spark, data_dir, RELATIONS)
    return run_fresh_replay(
        spark,
        output,
        "link",
        lambda replay_dir: replay(LinkStream(spark, replay_dir), relations, ROW_ORD),
    )
