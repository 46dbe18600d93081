"""Versioned outputs with atomic commits.

Data is always written to a new subfolder, called a *part*. A part becomes visible only when a
numbered commit file lists it, and readers use the latest commit. A rerun therefore replaces the
previous output atomically, and a failed run leaves it intact. Each output has one writer at a time.
"""

from __future__ import annotations

import json
import time
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanrisk.sources import files

# Retention period for superseded parts, so queries that are still reading them can finish.
READER_GRACE_SECONDS = 3_600
# Number of appended parts at one level that are compacted into a single part at the next level.
PARTS_PER_MERGE = 8

_BUCKET = "bucket"


@dataclass(frozen=True)
class Commit:
    """One version of an output: its parts and the metadata recorded by the writer."""

    number: int
    parts: Sequence[str]
    notes: Mapping[str, Any]


class StoredOutput:
    """An output folder whose current content is defined by its latest commit."""

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self.spark = spark
        self.path = files.join(folder, name)
        self._commits = files.join(self.path, "_commits")
        self._known: Commit | None = None
        self._own_parts: dict[str, files.ManagedFolder] = {}
        self._superseded_at: dict[str, float] = {}

    def latest(self) -> Commit | None:
        """Return the latest commit, if any, listing the folder only if a newer one may exist."""
        if self._known is None or files.exists(
            self.spark, self._file(self._known.number + 1)
        ):
            names = [
                n
                for n in files.list_names(self.spark, self._commits)
                if n.endswith(".json")
            ]
            if names:
                commit_json = files.read_text(
                    self.spark, files.join(self._commits, names[-1])
                )
                self._known = Commit(**json.loads(commit_json))
        return self._known

    def current(self) -> Commit:
        commit = self.latest()
        if commit is None:
            raise FileNotFoundError(f"nothing has been completed in {self.path}")
        return commit

    def folder(self) -> str:
        """Return the folder written by the last successful ``publish``."""
        (part,) = self.current().parts
        return files.join(self.path, part)

    @contextmanager
    def publish(self, **metadata: Any) -> Iterator[str]:
        """Yield a new folder, which replaces the current content if the block succeeds."""
        part = self._new_part()
        yield part.path
        self.commit([part.name], **metadata)

    def commit(self, parts: Sequence[str], **metadata: Any) -> None:
        """Commit ``parts`` as the current version."""
        previous = self.latest()
        commit = Commit(previous.number + 1 if previous else 1, list(parts), metadata)
        files.write_text(
            self.spark, self._file(commit.number), json.dumps(asdict(commit))
        )
        self._known = commit
        self._remove_own_leftovers(commit)

    def _remove_own_leftovers(self, commit: Commit) -> None:
        """Delete this writer's unreferenced parts once their grace period has expired.

        This stops a long-running stream from accumulating parts. Parts from other runs are kept.
        """
        now = time.monotonic()
        for name in self._own_parts.keys() - {
            part.partition("/")[0] for part in commit.parts
        }:
            if now - self._superseded_at.setdefault(name, now) >= READER_GRACE_SECONDS:
                self._own_parts.pop(name).remove()
                del self._superseded_at[name]

    def _file(self, version: int) -> str:
        return files.join(self._commits, f"{version:012d}.json")

    def _new_part(self) -> files.ManagedFolder:
        part = files.ManagedFolder(self.spark, self.path, "data")
        self._own_parts[part.name] = part
        return part


class StoredTable(StoredOutput):
    """A stored output whose parts are Parquet folders with a common schema.

    Streaming writers record their ``batch_id`` in each commit to detect batches that are replayed
    after a restart.
    """

    def read(self) -> DataFrame:
        return self.read_parts(self.current().parts)

    def read_parts(self, parts: Sequence[str]) -> DataFrame:
        """Read the given parts of the current version."""
        schema = StructType.fromJson(self.current().notes["schema"])
        if not parts:
            null_columns = (
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(0, numPartitions=1).select(*null_columns)
        return self.spark.read.schema(schema).parquet(
            *(files.join(self.path, p) for p in parts)
        )

    def new_parts(self, rows: DataFrame) -> list[str]:
        """Write rows without committing them."""
        part = self._new_part()
        rows.write.parquet(part.path)
        return [part.name]

    def write(self, rows: DataFrame, keep: Sequence[str] = (), **metadata: Any) -> None:
        """Commit a new version containing the parts in ``keep`` followed by ``rows``."""
        self.commit(
            [*keep, *self.new_parts(rows)], schema=rows.schema.jsonValue(), **metadata
        )

    def append(self, rows: DataFrame, **metadata: Any) -> None:
        latest = self.latest()
        parts, append_count = self.grown(latest.parts if latest else (), rows)
        self.commit(
            parts, schema=rows.schema.jsonValue(), appends=append_count, **metadata
        )

    def grown(self, parts: Sequence[str], rows: DataFrame) -> tuple[list[str], int]:
        """Write ``rows`` after ``parts`` and return the parts and ``appends`` count to commit.

        Tiered compaction merges every ``PARTS_PER_MERGE`` parts of a level into one, so n appends
        leave O(log n) parts and write each row O(log n) times.
        """
        latest = self.latest()
        append_count = quotient = 1 + (latest.notes.get("appends", 0) if latest else 0)
        merge_start = len(parts)
        while quotient % PARTS_PER_MERGE == 0:
            quotient = quotient // PARTS_PER_MERGE
            merge_start = merge_start - (PARTS_PER_MERGE - 1)
        if parts[merge_start:]:
            rows = self.read_parts(parts[merge_start:]).unionByName(rows)
        return [*parts[:merge_start], *StoredTable.new_parts(self, rows)], append_count

    def has_batch(self, batch_id: int) -> bool:
        latest = self.latest()
        return latest is not None and latest.notes.get("batch_id", -1) >= batch_id


class BucketedTable(StoredTable):
    """A stored table hash-bucketed by key, so accessing a few keys touches only their buckets.

    Subsequent writers must use the same key and bucket count, or overwrite the whole table.
    """

    def __init__(
        self, spark: SparkSession, folder: str, name: str, key: str, buckets: int
    ):
        super().__init__(spark, folder, name)
        # Hash the key as a string so it maps to the same bucket regardless of its integer type.
        self.bucket: Column = F.pmod(
            F.xxhash64(F.col(key).cast("string")), F.lit(buckets)
        )

    def buckets_of(self, rows: DataFrame) -> set[int]:
        return set(rows.agg(F.collect_set(self.bucket)).first()[0])

    def parts_by_bucket(
        self, buckets: Collection[int] | None = None
    ) -> dict[int, list[str]]:
        """Map non-empty ``buckets`` (all by default) to their current parts, oldest first."""
        latest, bucket_parts = self.latest(), {}
        for part in latest.parts if latest else ():
            _, separator, bucket_id = part.partition(f"/{_BUCKET}=")
            if separator and (buckets is None or int(bucket_id) in buckets):
                bucket_parts.setdefault(int(bucket_id), []).append(part)
        return bucket_parts

    def parts_outside(self, buckets: Collection[int] | None) -> list[str]:
        latest = self.latest()
        excluded_parts = set(chain(*self.parts_by_bucket(buckets).values()))
        return (
            [part for part in latest.parts if part not in excluded_parts]
            if latest
            else []
        )

    def read_buckets(self, buckets: Collection[int]) -> DataFrame:
        return self.read_parts(list(chain(*self.parts_by_bucket(buckets).values())))

    def read_last_written(self) -> DataFrame:
        """Read the rows from the most recent non-empty write."""
        parts = self.current().parts
        return self.read_parts(
            [p for p in parts if p.startswith(parts[-1].partition("/")[0])]
        )

    def new_parts(self, rows: DataFrame) -> list[str]:
        """Write rows without committing them, as one part per non-empty bucket."""
        part = self._new_part()
        bucketed_df = rows.withColumn(_BUCKET, self.bucket).hint("rebalance", _BUCKET)
        bucketed_df.write.partitionBy(_BUCKET).parquet(part.path)
        names = files.list_names(self.spark, part.path)
        return [f"{part.name}/{name}" for name in names if name.startswith(_BUCKET)]


def store(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Create or overwrite the table ``name`` and return the written rows."""
    table = StoredTable(rows.sparkSession, folder, name)
    table.write(rows)
    return table.read()


def read_stored(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the current version of a table from a job's output folder."""
    return StoredTable(spark, folder, name).read()
