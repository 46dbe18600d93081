"""Run the model comparison in five checkpointed stages so an interrupted run can be resumed."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.book.loan_book import LoanBook, delinquency_label
from loanrisk.book.model_inputs import ModelInputs
from loanrisk.book.wide_rows import WIDE_TABLE_COLUMNS, build_wide_rows
from loanrisk.functions.draws import DEFAULT_SEED, derive_seed
from loanrisk.models.forest_pair import ForestPair
from loanrisk.models.plain_forest import MAX_TRAINING_ROWS
from loanrisk.operators.linking import two_pass_link
from loanrisk.plans.comparison import read_report, write_report
from loanrisk.schema import DELAY, LABEL, RELATIONS, TRAIN
from loanrisk.sources.stored import StoredOutput
from loanrisk.sources.workspace import resolve_output_folder

STAGES = ("link", "wide", "inputs", "models", "report")


class RunStoppedError(Exception):
    """Raised when a staged run is stopped on request. Its completed stages can be reused."""


class StagedComparison:
    """A resumable model comparison that skips stages completed by an earlier run.

    A stage is complete only once its commit is recorded, so partial output is never used. The
    commit stores a fingerprint of the stage's inputs: the input folder and settings, or the exact
    output of the previous stage. If the fingerprint changes, that stage and all downstream stages
    are rebuilt. The tables in the input folder must not change between runs.

    ``should_stop(stage, step)`` is called before each stage and between writes within a stage.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output: str,
        seed: int,
        should_stop: Callable[[str, str], bool] = lambda stage, step: False,
        max_training_rows: int | None = MAX_TRAINING_ROWS,
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._seed = seed
        self._should_stop = should_stop
        self._max_training_rows = max_training_rows
        self._runs = StoredOutput(spark, output, "runs")
        self._stages = {stage: StoredOutput(spark, output, stage) for stage in STAGES}

    def run(self) -> DataFrame:
        """Run the remaining stages and return ``summary()``."""
        self._runs.commit([])
        run_no = self._runs.current().number
        builders = (self._link, self._wide, self._inputs, self._models, self._report)
        settings = (self._data_dir, self._max_training_rows)
        fingerprint = f"{derive_seed(self._seed, 'staged run', *settings):x}"
        for (stage, stage_output), build in zip(self._stages.items(), builders):
            commit = stage_output.latest()
            if commit is None or commit.notes.get("basis") != fingerprint:
                self._pause(stage, "start")
                with stage_output.publish(basis=fingerprint, run_no=run_no) as folder:
                    build(folder)
            (fingerprint,) = stage_output.current().parts
        return self.summary()

    def folder(self, stage: str) -> str:
        """Return the output folder of a completed stage."""
        return self._stages[stage].folder()

    def saved_items(self, stage: str) -> DataFrame:
        """Read a completed stage's output. The ``models`` stage yields one row per tree."""
        folder = self.folder(stage)
        if stage == "inputs":
            return ModelInputs.load(self._spark, folder).rows
        if stage == "models":
            return (
                ForestPair.saved_nodes(self._spark, folder).select("tree_id").distinct()
            )
        if stage == "report":
            return read_report(self._spark, folder)
        return self._spark.read.parquet(folder)

    def summary(self) -> DataFrame:
        """Return each stage's saved item count and the number of the run that produced it."""
        stage_summaries = (
            self.saved_items(stage).agg(
                F.lit(stage).alias("stage"),
                F.count("*").alias("saved_items"),
                F.lit(stage_output.current().notes["run_no"]).alias("finished_in_run"),
            )
            for stage, stage_output in self._stages.items()
        )
        return reduce(DataFrame.unionByName, stage_summaries)

    def _pause(self, stage: str, step: str) -> None:
        if self._should_stop(stage, step):
            raise RunStoppedError(f"stopped in stage '{stage}' at '{step}'")

    @cached_property
    def _book(self) -> LoanBook:
        return LoanBook.from_tables(self._spark, self._data_dir)

    def _link(self, folder: str) -> None:
        two_pass_link(self._book[RELATIONS]).write.parquet(folder)

    def _wide(self, folder: str) -> None:
        book = self._book.with_link(self.saved_items("link"))
        build_wide_rows(book).select(*WIDE_TABLE_COLUMNS).write.parquet(folder)

    def _inputs(self, folder: str) -> None:
        wide = self.saved_items("wide").withColumn(
            LABEL, delinquency_label(F.col(DELAY))
        )
        inputs = ModelInputs.split_rows(wide, self._seed)
        inputs.save(folder, on_written=lambda split: self._pause("inputs", split))

    def _models(self, folder: str) -> None:
        inputs = ModelInputs.load(self._spark, self.folder("inputs"))
        inputs.fit_forests(self._seed, self._max_training_rows).save(
            self._spark, folder
        )

    def _report(self, folder: str) -> None:
        forests = ForestPair.load(self._spark, self.folder("models"))
        write_report(
            forests, ModelInputs.load(self._spark, self.folder("inputs")), folder
        )


def staged_comparison(
    spark: SparkSession,
    data_dir: str,
    output: str,
    seed: int,
    max_training_rows: int | None = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Run the staged comparison, resuming any interrupted run with the same output and seed."""
    comparison = StagedComparison(
        spark, data_dir, output, seed, max_training_rows=max_training_rows
    )
    return comparison.run()


def resume_stopped_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
    max_training_rows: int | None = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Test recovery by stopping a run between the training and test set writes, then resuming it.

    Each call starts from scratch and writes its stages to the stored output ``drill``.
    """

    def stop_after_train_write(stage: str, step: str) -> bool:
        return (stage, step) == ("inputs", TRAIN)

    with StoredOutput(
        spark, resolve_output_folder(spark, output), "drill"
    ).publish() as folder:
        with suppress(RunStoppedError):
            StagedComparison(
                spark, data_dir, folder, seed, stop_after_train_write, max_training_rows
            ).run()
        return staged_comparison(spark, data_dir, folder, seed, max_training_rows)
