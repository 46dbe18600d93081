"""Schemas of the five loan book exports, shared column names and modelling constants."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

ACCOUNT_KEY = "account_key"
PERSON_KEY = "person_key"
DELAY = "delay_days"

# Unique row ordinal within an export; lower values come first.
ROW_ORD = "row_ord"

# Columns added by the jobs. These are never used as model features.
ROW_ID = "row_id"
LABEL = "target_variable"
SPLIT = "split"
TRAIN, TEST = "train", "test"

# The names of the two models.
PLAIN, PRIVATE = "plain", "private"

# Array column holding the feature vector passed to the models.
FEATURES = "features"

# Label definition: delays are rescaled to 0-210, and a loan above 180 is severely delinquent.
DELAY_SCALE = 210.0
DELINQUENCY_THRESHOLD = 180.0

# Defaults for imputing missing categorical values. Missing numeric values are filled with 0.
CATEGORY_DEFAULTS = {"marital_status": "single", "gender": "M"}

# Categorical features. Their one-hot indicators follow the numeric features in this order.
CATEGORICAL_FEATURES = ("gender", "marital_status")

# Fraction of rows held out for testing.
TEST_FRACTION = 0.3


@dataclass(frozen=True)
class ExportSpec:
    """Specification of an export: its table name, CSV file name and the columns the jobs use."""

    name: str
    file_name: str
    keys: tuple[str, ...]
    numbers: tuple[str, ...] = ()
    texts: tuple[str, ...] = ()
    optional_texts: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        """The join key between this export and the link table."""
        (key,) = self.keys
        return key

    @property
    def position(self) -> str:
        """The alias of this export's ``row_ord`` column after joining with other exports."""
        return f"{self.name}_ord"

    @property
    def values(self) -> tuple[str, ...]:
        return self.numbers + self.texts

    @property
    def needed(self) -> tuple[str, ...]:
        return self.keys + self.values

    @property
    def columns(self) -> tuple[str, ...]:
        return self.needed + self.optional_texts


def file_names(exports: Iterable[ExportSpec]) -> list[str]:
    return [export.file_name for export in exports]


# File and column names match the bank's source exports.
RELATIONS = ExportSpec(
    "relations", "ca_relation_typed.csv", keys=(PERSON_KEY, ACCOUNT_KEY)
)
ACCOUNTS = ExportSpec(
    "accounts",
    "account_typed.csv",
    keys=(ACCOUNT_KEY,),
    numbers=(
        "base_interest_rate",
        "repay_frequency",
        "number_of_total_installments",
        "delay_days",
        "overdue_expenses",
        "total_balance",
        "collateral_amount",
    ),
)
DEPOSITS = ExportSpec(
    "deposits",
    "deposit_account_typed.csv",
    keys=(PERSON_KEY,),
    numbers=("accounting_balance", "available_balance"),
)
PAYMENTS = ExportSpec(
    "payments",
    "payment_typed.csv",
    keys=(ACCOUNT_KEY,),
    numbers=("capital_amount", "payinterest", "payexpenses"),
)
PERSONS = ExportSpec(
    "persons",
    "person_typed.csv",
    keys=(PERSON_KEY,),
    texts=("marital_status", "gender"),
)

# Exports joined into a wide row. This order determines its column order and row ID components.
JOINED_EXPORTS = (ACCOUNTS, DEPOSITS, PAYMENTS, PERSONS)
EXPORTS = (RELATIONS, *JOINED_EXPORTS)

WIDE_VALUE_COLUMNS = tuple(
    column for export in JOINED_EXPORTS for column in export.values
)
WIDE_NUMERIC_COLUMNS = tuple(
    column for export in JOINED_EXPORTS for column in export.numbers
)

# The label is derived from the delay, so exclude the delay to avoid target leakage.
NUMERIC_FEATURES = tuple(column for column in WIDE_NUMERIC_COLUMNS if column != DELAY)
