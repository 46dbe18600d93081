"""Sharding that preserves the corpus's source mix, using proportional stratified interleaving.

Documents are randomly ordered and ranked within each source. Dividing the rank by the source's size
spaces every source evenly over the interval from 0 to 1. Any subinterval, and so every shard and
every contiguous range of slots in a shard, contains each source in proportion.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.functions.draws import DEFAULT_SEED, random_long
from loanrisk.llm.corpus import DOC_ID, join_results, deduplicate_by_id
from loanrisk.sources.stored import StoredOutput
from loanrisk.sources.workspace import materialize

SHARDS_DIR = "shards"
_RANGES_PER_PARTITION = 16


def assign_shards(
    docs: DataFrame, shards: int, stratum_col: str = "source", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add each document's ``shard`` and its ``slot`` in that shard, consecutive from 0.

    Shard sizes differ by at most one row. Only ids and sources are ranked, in evenly sized ranges
    regardless of source skew, and the documents are shuffled once to join their assignments.

    Text is not used, so null, empty, long and identical texts get no special handling. Null sources
    form their own stratum. Rows with a null id are dropped and the rest are deduplicated by id.
    Existing columns with the output names are overwritten. Empty input returns no rows.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    docs = deduplicate_by_id(docs)
    doc_strata = docs.select(DOC_ID, F.col(stratum_col).alias("stratum"))
    stratum_ranks = _with_rank(
        doc_strata, _uniform(seed, "shuffle", DOC_ID), within=["stratum"]
    )
    # Give each source its own random offset, or very small sources would cluster at the midpoint.
    fraction = (F.col("rank") + _uniform(seed, "phase", "stratum")) / F.col("total")
    fractional_ranks = materialize(
        stratum_ranks.select(DOC_ID, fraction.alias("fraction")), "fractions"
    )
    global_ranks = _with_rank(fractional_ranks, F.col("fraction"), within=[])
    assignments = global_ranks.withColumn(
        "shard", F.expr(f"rank * {shards} div total")
    ).select(
        DOC_ID,
        F.col("shard").cast("int"),
        F.expr(f"rank - (shard * total + {shards - 1}) div {shards}").alias("slot"),
    )
    return join_results(docs, assignments, "inner")


def write_shards(sharded: DataFrame, output_path: str) -> str:
    """Write one ``shard=<n>`` partition directory per shard, and return their parent directory.

    A shard is written by multiple tasks. Reading its files in name order yields rows in slot order.
    """
    with StoredOutput(
        sharded.sparkSession, output_path, SHARDS_DIR
    ).publish() as output_dir:
        sorted_docs = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
            "shard", "slot"
        )
        sorted_docs.write.partitionBy("shard").parquet(output_dir)
    return output_dir


def _uniform(seed: int, purpose: str, key_col: str) -> Column:
    return F.shiftrightunsigned(random_long(seed, purpose, key_col), 11) / float(2**53)


def _with_rank(df: DataFrame, value: Column, within: Sequence[str]) -> DataFrame:
    """Add a zero-based ``rank`` by ``value`` (spread over 0 to 1) and the group size as ``total``.

    Rows are numbered within narrow ranges of the value. Only a group's per-range counts go to a
    single task, where a cumulative sum gives the starting rank of each range.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = df.withColumns(
        {
            "value": value,
            "range": F.floor(value * num_partitions * _RANGES_PER_PARTITION),
        }
    )
    keys = [*within, "range"]
    group_window = Window.partitionBy(*within)
    # A struct join key is null-safe, so null sources match.
    join_key = F.struct(*keys).alias("cell")
    range_offsets = (
        df.groupBy(*keys)
        .count()
        .select(
            join_key,
            (F.sum("count").over(group_window.orderBy("range")) - F.col("count")).alias(
                "before"
            ),
            F.sum("count").over(group_window).alias("total"),
        )
    )
    rank_in_range = (
        F.row_number().over(Window.partitionBy("cell").orderBy("value", DOC_ID)) - 1
    )
    numbered = df.select("*", join_key).withColumn("in_range", rank_in_range)
    return numbered.join(range_offsets, "cell").withColumn(
        "rank", F.col("before") + F.col("in_range")
    )
