"""Score a stream of requests with the stored forests and monitor their flag rates.

Requests may arrive arbitrarily late and retries must not be counted twice, so requests are
deduplicated by ID without a watermark. Each ID adds one small entry to Spark's state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from loanrisk.book.requests import distinct_requests
from loanrisk.models.stored_forests import StoredForests
from loanrisk.schema import ACCOUNT_KEY, PLAIN, PRIVATE
from loanrisk.sources import files
from loanrisk.sources.stored import StoredTable
from loanrisk.sources.tables import REQUEST_ID, read_forest_trees, read_requests
from loanrisk.streaming.job import StreamJob, replay, run_fresh_replay


class RequestScoreStream(StreamJob):
    """Appends one score per request and model. Spark's file sink guarantees exactly-once output."""

    def __init__(self, spark: SparkSession, output: str, forests: StoredForests):
        super().__init__(spark, output)
        self._forests = forests
        self._scores = files.join(output, "request_scores")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        scores = self._forests.transform(distinct_requests(stream)).select(
            REQUEST_ID, "model_name", ACCOUNT_KEY, "score", "prediction"
        )
        return scores.writeStream.format("parquet").option("path", self._scores)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self._scores)


class DailyFlagRateStream(StreamJob):
    """Counts flags and model disagreements by request date, overwriting the table on each batch."""

    def __init__(self, spark: SparkSession, output: str, forests: StoredForests):
        super().__init__(spark, output)
        self._forests = forests
        self._days = StoredTable(spark, output, "daily_flag_rate")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        flags = distinct_requests(stream).select(
            F.col("requested_at").cast("date").alias("request_day"),
            *(self._forests.flags(name).alias(name) for name in (PLAIN, PRIVATE)),
        )
        daily_stats = flags.groupBy("request_day").agg(
            F.count("*").alias("request_count"),
            *(F.count_if(name).alias(f"{name}_flagged") for name in (PLAIN, PRIVATE)),
            F.count_if(F.col(PLAIN) != F.col(PRIVATE)).alias("disagreements"),
            *(
                (F.count_if(name) / F.count("*")).alias(f"{name}_rate")
                for name in (PLAIN, PRIVATE)
            ),
        )
        return daily_stats.writeStream.outputMode("complete").foreachBatch(self.apply)

    def apply(self, daily_stats: DataFrame, batch_id: int) -> None:
        # Do not skip replayed batches: they contain the same totals, and Spark only commits the
        # aggregation state when the batch is consumed.
        self._days.write(daily_stats, batch_id=batch_id)

    def read(self) -> DataFrame:
        return self._days.read()


def stream_request_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Replay the requests and return one score per request and stored forest."""
    forests = StoredForests.load(read_forest_trees(spark, data_dir, models))
    requests = read_requests(spark, data_dir)

    def run_replay(replay_dir: str) -> DataFrame:
        return replay(
            RequestScoreStream(spark, replay_dir, forests), requests, REQUEST_ID
        )

    return run_fresh_replay(spark, output, "request_scores", run_replay)


def stream_daily_flag_rate(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Replay the requests and return the two forests' daily flag rates and disagreement counts."""
    forests = StoredForests.load(read_forest_trees(spark, data_dir, models))
    requests = read_requests(spark, data_dir)

    def run_replay(replay_dir: str) -> DataFrame:
        return replay(
            DailyFlagRateStream(spark, replay_dir, forests), requests, REQUEST_ID
        )

    return run_fresh_replay(spark, output, "daily_flag_rate", run_replay)
