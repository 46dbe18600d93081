"""DuckDB reference queries for the preparation jobs that do not use random sampling."""

from loanrisk.book.sql import (
    FINITE_OR_NULL_TEMPLATE,
    LABEL_CTES,
    MOMENT_CTES,
    WIDE_CTES,
    format_columns,
)
from loanrisk.schema import CATEGORICAL_FEATURES, DEPOSITS, PAYMENTS, WIDE_VALUE_COLUMNS

DELINQUENCY_LABELS = f"""
WITH {LABEL_CTES}
SELECT row_ord, account_key, person_key, scaled_delay, target_variable FROM labelled
"""

CLEAN_TABLES = f"""
WITH {LABEL_CTES},
cleaned AS (
    SELECT 'accounts' AS source, * REPLACE (scaled_delay AS delay_days) FROM labelled
    UNION ALL BY NAME
    SELECT 'deposits' AS source, deposits.row_ord, account_key, {format_columns(FINITE_OR_NULL_TEMPLATE, DEPOSITS.numbers)}
    FROM deposits JOIN link USING (person_key)
    UNION ALL BY NAME
    SELECT 'payments' AS source, payments.row_ord, account_key, {format_columns(FINITE_OR_NULL_TEMPLATE, PAYMENTS.numbers)}
    FROM payments JOIN link USING (account_key)
    UNION ALL BY NAME
    SELECT 'persons' AS source, persons.row_ord, account_key, marital_status, gender
    FROM persons JOIN link USING (person_key)
)
SELECT source, row_ord, account_key, {format_columns("{0}", WIDE_VALUE_COLUMNS)} FROM cleaned
"""

WIDE_TABLE = f"""
WITH {WIDE_CTES} SELECT row_id, account_key, {format_columns("{0}", WIDE_VALUE_COLUMNS)} FROM wide
"""

_ONE_HOT_TEMPLATE = """(
    SELECT coalesce(string_agg((level = wide.{0})::INT, '' ORDER BY level_no), '')
    FROM levels WHERE column_name = '{0}' AND level_no > 0
) AS {0}_indicators"""

ONE_HOT_ROWS = f"WITH {MOMENT_CTES} SELECT row_id, {format_columns(_ONE_HOT_TEMPLATE, CATEGORICAL_FEATURES)} FROM wide"
