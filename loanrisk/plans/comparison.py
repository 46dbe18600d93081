"""Main job: compare severe delinquency prediction accuracy with and without differential privacy.

The split is not grouped by loan, so a loan's rows leak across train and test and inflate the
non-private forest's accuracy. ``studies.account_split_comparison`` measures the effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.book.loan_book import LoanBook
from loanrisk.book.model_inputs import ModelInputs, materialize_wide_rows
from loanrisk.functions.draws import DEFAULT_SEED
from loanrisk.functions.numbers import rounded_ratio
from loanrisk.models.forest_pair import ForestPair
from loanrisk.models.plain_forest import MAX_TRAINING_ROWS
from loanrisk.operators.metrics import confusion_matrix
from loanrisk.schema import PLAIN, PRIVATE, TEST, TRAIN
from loanrisk.sources import files
from loanrisk.sources.stored import StoredOutput
from loanrisk.sources.workspace import resolve_output_folder

# Templates for the accuracy report, one line per model.
REPORT_LINES = {
    PLAIN: "The accuracy of the plain model was: {:.4f}",
    PRIVATE: "The accuracy of the DP model was: {:.4f}",
}
REPORT_FILE = "accuracy.txt"

_REPORT_TABLE = "accuracy"


def model_comparison(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
    max_training_rows: int | None = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Join, encode, split and standardise the inputs, fit both forests, and report accuracy."""
    book = LoanBook.from_tables(spark, data_dir)
    return compare_models(
        book, resolve_output_folder(spark, output), seed, max_training_rows
    )


def compare_models(
    book: LoanBook, output: str, seed: int, max_training_rows: int | None
) -> DataFrame:
    """Run the comparison on a loan book and write the report to ``<output>/report``."""
    inputs = ModelInputs.split_rows(materialize_wide_rows(book), seed)
    forests = inputs.fit_forests(seed, max_training_rows)
    with StoredOutput(book.spark, output, "report").publish() as folder:
        write_report(forests, inputs, folder)
    return read_report(book.spark, folder)


def write_report(forests: ForestPair, inputs: ModelInputs, folder: str) -> None:
    """Write each model's test accuracy to a Parquet table and a two-line text file."""
    spark = inputs.rows.sparkSession
    summary = inputs.summary
    train_count = (
        sum(summary.class_sizes.values()) if summary else inputs.vectors(TRAIN).count()
    )
    confusion_matrix(forests.transform(inputs.vectors(TEST)), ["model"]).select(
        "model",
        F.lit(train_count).cast("long").alias("train_rows"),
        F.col("all_rows").alias("test_rows"),
        F.col("positive_rows").alias("test_positives"),
        "correct_rows",
        rounded_ratio("correct_rows", "all_rows").alias("accuracy"),
    ).write.parquet(files.join(folder, _REPORT_TABLE))

    accuracy = dict(read_report(spark, folder).select("model", "accuracy").collect())
    text = "".join(
        template.format(accuracy[model]) + "\n"
        for model, template in REPORT_LINES.items()
    )
    files.write_text(spark, files.join(folder, REPORT_FILE), text)


def read_report(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(files.join(folder, _REPORT_TABLE))
