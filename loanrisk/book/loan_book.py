"""A bank's exports, the one-to-one link table between persons and loans, and the labelling rule."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property, partial
from math import prod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.functions.numbers import Range, flag
from loanrisk.operators.linking import two_pass_link
from loanrisk.operators.skew import (
    TARGET_ROWS_PER_CELL,
    JoinSide,
    KeyRowCounts,
    estimate_hot_keys,
    collect_large_keys,
)
from loanrisk.schema import (
    ACCOUNT_KEY,
    ACCOUNTS,
    DELAY,
    DELAY_SCALE,
    EXPORTS,
    JOINED_EXPORTS,
    PERSON_KEY,
    RELATIONS,
    ROW_ORD,
    DELINQUENCY_THRESHOLD,
    ExportSpec,
)
from loanrisk.session import in_parallel
from loanrisk.sources.csv_exports import QUARANTINE, load_exports
from loanrisk.sources.stored import store
from loanrisk.sources.tables import read_export
from loanrisk.sources.workspace import materialize


def scaled_delay(delay_range: Range, delay: Column | str = DELAY) -> Column:
    """Min-max scale the delay to [0, 210], returning null where the result is undefined."""
    return delay_range.rescale(delay, DELAY_SCALE)


def delinquency_label(rescaled_delay: Column) -> Column:
    """Return 1 if the rescaled delay exceeds 180 (the top seventh of the range), otherwise 0."""
    return flag(rescaled_delay > DELINQUENCY_THRESHOLD)


def build_export_join_side(
    export: ExportSpec, df: DataFrame, hot_keys: KeyRowCounts
) -> JoinSide:
    """Build a ``JoinSide`` for an export, aliasing ``row_ord`` to the export's position column."""
    renamed_df = df.select(F.col(ROW_ORD).alias(export.position), *export.needed)
    return JoinSide(renamed_df, (export.position,), hot_keys)


class LoanBook:
    """Some or all of the five exports, each with ``row_ord`` and with null for missing numbers.

    The link table and shared statistics are computed lazily and cached.
    """

    def __init__(
        self, tables: Mapping[ExportSpec, DataFrame], link: DataFrame | None = None
    ):
        self._tables = dict(tables)
        self._given_link = link
        self.spark: SparkSession = next(iter(tables.values())).sparkSession

    @classmethod
    def from_tables(
        cls, spark: SparkSession, data_dir: str, exports: Sequence[ExportSpec] = EXPORTS
    ) -> LoanBook:
        """Read typed tables, failing fast if a required column is missing."""
        readers = (partial(read_export, spark, data_dir, export) for export in exports)
        return cls(dict(zip(exports, in_parallel(spark, *readers))))

    @classmethod
    def from_csv(
        cls, spark: SparkSession, csv_dir: str, output: str, multiline: bool = False
    ) -> LoanBook:
        """Load the CSV files under ``csv_dir`` and quarantine rejected records in ``output``."""
        records = load_exports(spark, csv_dir, EXPORTS, multiline)
        book = cls({export: records.accepted(export) for export in EXPORTS})
        write_quarantine = partial(store, records.rejected(), output, QUARANTINE)
        in_parallel(spark, write_quarantine, lambda: book.link, lambda: book.heavy)
        return book

    def __getitem__(self, export: ExportSpec) -> DataFrame:
        return self._tables[export]

    def with_link(self, link: DataFrame) -> LoanBook:
        """Return a book with the same exports and a previously saved or custom link table."""
        return LoanBook(self._tables, link)

    @cached_property
    def link(self) -> DataFrame:
        """One-to-one mapping between ``account_key`` and ``person_key``."""
        if self._given_link is not None:
            return self._given_link.select(ACCOUNT_KEY, PERSON_KEY)
        return materialize(two_pass_link(self[RELATIONS]).drop(ROW_ORD), "link")

    @cached_property
    def delay_range(self) -> Range:
        """Minimum and maximum delay across linked account rows."""
        per_account_df = (
            self[ACCOUNTS]
            .groupBy(ACCOUNT_KEY)
            .agg(F.min(DELAY).alias("low"), F.max(DELAY).alias("high"))
        )
        linked_df = per_account_df.join(self.link, ACCOUNT_KEY, "left_semi")
        return Range(*linked_df.agg(F.min("low"), F.max("high")).first())

    @cached_property
    def heavy(self) -> dict[ExportSpec, KeyRowCounts]:
        """Estimated hot keys for each export that is joined to the link table."""
        exports = [export for export in self._tables if export != RELATIONS]
        return dict(
            zip(
                exports,
                estimate_hot_keys(*((self[export], export.key) for export in exports)),
            )
        )

    @cached_property
    def fan_out(self) -> dict[ExportSpec, KeyRowCounts]:
        """Exact per-export row counts for loans with a high join fan-out.

        These loans may not be hot keys in any single export, so every key has to be counted.
        """
        exports = [export for export in JOINED_EXPORTS if export in self._tables]
        loans_df = self.link
        for export in sorted(exports, key=lambda export: export.key):
            counts_df = (
                self[export].groupBy(export.key).agg(F.count("*").alias(export.name))
            )
            loans_df = loans_df.join(
                counts_df.filter(F.col(export.name) > 1), export.key, "left"
            )
        combinations = prod(F.coalesce(export.name, F.lit(1.0)) for export in exports)
        skewed_loans = collect_large_keys(
            loans_df.withColumn("combinations", combinations),
            "combinations",
            TARGET_ROWS_PER_CELL,
        )
        return {
            e: {loan[e.key]: loan[e.name] for loan in skewed_loans if loan[e.name]}
            for e in exports
        }

    def prepared(self, for_wide_rows: bool = False) -> LoanBook:
        """Precompute the delay range and key skew statistics in parallel, and return ``self``."""
        in_parallel(self.spark, lambda: self.link, lambda: self.heavy)
        in_parallel(
            self.spark, lambda: self.delay_range, lambda: for_wide_rows and self.fan_out
        )
        return self

    def side(self, export: ExportSpec) -> JoinSide:
        return build_export_join_side(
            export, self[export], {**self.heavy[export], **self.fan_out[export]}
        )

    def linked(self, export: ExportSpec, how: str = "inner") -> DataFrame:
        """Join an export to the link table to add the other key. ``left`` keeps unmatched rows."""
        export_side = JoinSide(self[export], (ROW_ORD,), self.heavy[export])
        return export_side.join(JoinSide(self.link), export.key, how).rows
