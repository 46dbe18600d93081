"""A merge-on-read table with one current row per key and cheap upserts."""

from __future__ import annotations

from collections.abc import Collection
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.operators.dedup import keep_last
from loanrisk.sources.stored import BucketedTable

# After this many merges into a bucket, its deltas are compacted into a new base.
MAX_DELTA_PARTS = 8


class KeyedTable:
    """A bucketed table in which each bucket has a base with one row per key, followed by deltas.

    A key's current row is the one with the highest ``order``. Apart from compaction, a merge writes
    only its own batch, so its cost is independent of table size. Because the ordering is stored in
    the rows, a late or replayed batch cannot overwrite newer state. For the same reason, deletes
    must be tombstone rows. Null is a valid key. All rows of a key must map to the same bucket.
    """

    def __init__(self, table: BucketedTable, key: str, order: Column):
        self.stored = table
        self._key = key
        self._order = order

    def replace(self, df: DataFrame, **metadata: Any) -> None:
        """Overwrite the table with ``df``, which must have one row per key."""
        self.stored.write(df, **metadata)

    def merge(self, changes_df: DataFrame, **metadata: Any) -> None:
        bucket_parts = self.stored.parts_by_bucket()
        buckets_to_compact = {
            bucket
            for bucket, parts in bucket_parts.items()
            if len(parts) > MAX_DELTA_PARTS
        }
        if buckets_to_compact:
            changes_df = self.stored.read_buckets(buckets_to_compact).unionByName(
                changes_df
            )
        self.stored.write(
            self._winners(changes_df),
            keep=self.stored.parts_outside(buckets_to_compact),
            **metadata,
        )

    def read(
        self, buckets: Collection[int] | None = None, pending: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows of some or all buckets, as if ``pending`` were merged if given.

        Only changed keys are deduplicated; the remaining base rows are returned as is.
        """
        bucket_parts = self.stored.parts_by_bucket(buckets).values()
        base_df = self.stored.read_parts([parts[0] for parts in bucket_parts])
        delta_parts = [part for parts in bucket_parts for part in parts[1:]]
        if not delta_parts and pending is None:
            return base_df
        changes_df = self.stored.read_parts(delta_parts)
        if pending is not None:
            changes_df = changes_df.unionByName(self._winners(pending))
        versions_df = self._by_keys_of(base_df, changes_df, "left_semi").unionByName(
            changes_df
        )
        return self._by_keys_of(base_df, changes_df, "left_anti").unionByName(
            self._winners(versions_df)
        )

    def rows_for(self, batch_df: DataFrame) -> DataFrame:
        """Return the current rows for a batch's keys, reading only that batch's buckets."""
        buckets_df = self.stored.read_buckets(self.stored.buckets_of(batch_df))
        return self._winners(self._by_keys_of(buckets_df, batch_df, "left_semi"))

    def _by_keys_of(self, df: DataFrame, other_df: DataFrame, how: str) -> DataFrame:
        keys_df = other_df.select(F.col(self._key).alias("wanted_key"))
        return df.join(keys_df, F.equal_null(self._key, "wanted_key"), how)

    def _winners(self, df: DataFrame) -> DataFrame:
        return keep_last(df, self._key, self._order)
