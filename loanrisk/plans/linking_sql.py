"""DuckDB reference queries for the linking jobs."""

from loanrisk.book.sql import FINITE_OR_NULL_TEMPLATE, LINK_CTES, format_columns
from loanrisk.schema import ACCOUNTS, JOINED_EXPORTS, PAYMENTS

FIRST_ROW_PER_PERSON = """
SELECT * FROM persons QUALIFY row_number() OVER (PARTITION BY person_key ORDER BY row_ord) = 1
"""

ONE_TO_ONE_LINK = f"WITH {LINK_CTES} SELECT * FROM link"

PAYMENT_HOLDER_LOOKUP = f"""
WITH {LINK_CTES}
SELECT payments.row_ord, account_key, person_key, {format_columns(FINITE_OR_NULL_TEMPLATE, PAYMENTS.numbers)}
FROM payments LEFT JOIN link USING (account_key)
"""

LINK_LOSS_AUDIT = """
WITH by_account AS (
    SELECT *, min(row_ord) OVER (PARTITION BY account_key) AS account_winner FROM relations
),
by_person AS (
    SELECT *, min(row_ord) FILTER (row_ord = account_winner) OVER (PARTITION BY person_key)
              AS person_winner
    FROM by_account
)
SELECT row_ord, person_key, account_key,
       CASE WHEN account_winner < row_ord THEN 'account_taken'
            WHEN person_winner < row_ord THEN 'person_taken'
            WHEN account_key IS NULL OR person_key IS NULL THEN 'null_key'
            ELSE 'kept' END AS fate,
       CASE WHEN account_winner < row_ord THEN account_winner
            WHEN person_winner < row_ord THEN person_winner END AS winner_row_ord
FROM by_person
"""

_ROW_OUTCOMES = " UNION ALL ".join(f"""
    SELECT '{export.name}' AS source, {export.key} AS entity_key,
           CASE WHEN {export.key} IS NULL THEN 'null_key'
                WHEN {export.key} IN (SELECT {export.key} FROM link) THEN 'linked'
                WHEN {export.key} IN (SELECT {export.key} FROM relations) THEN 'lost_in_link'
                ELSE 'no_relation' END AS fate
    FROM {export.name}""" for export in JOINED_EXPORTS)

LINK_COVERAGE = f"""
WITH {LINK_CTES},
row_fates AS ({_ROW_OUTCOMES}),
outcomes AS (
    SELECT source, unnest(['null_key', 'linked', 'lost_in_link', 'no_relation']) AS fate
    FROM unnest(['accounts', 'deposits', 'payments', 'persons']) AS sources(source)
)
SELECT outcomes.source, outcomes.fate,
       count(row_fates.fate) AS row_count, count(DISTINCT entity_key) AS key_count
FROM outcomes LEFT JOIN row_fates USING (source, fate)
GROUP BY outcomes.source, outcomes.fate
"""

REPEATED_KEY_REPORT = f"""
SELECT 'accounts' AS source, account_key AS entity_key, count(*) AS row_count,
       count(DISTINCT [{format_columns("{0}", ACCOUNTS.numbers)}]) AS variants, min(row_ord) AS first_row_ord
FROM (SELECT row_ord, account_key, {format_columns(FINITE_OR_NULL_TEMPLATE, ACCOUNTS.numbers)} FROM accounts)
WHERE account_key IS NOT NULL GROUP BY account_key HAVING count(*) > 1
UNION ALL
SELECT 'persons', person_key, count(*), count(DISTINCT [marital_status, gender]), min(row_ord)
FROM persons
WHERE person_key IS NOT NULL GROUP BY person_key HAVING count(*) > 1
"""

BORROWER_GROUPS = """
WITH RECURSIVE ties AS (
    SELECT DISTINCT account_key, person_key FROM relations
    WHERE account_key IS NOT NULL AND person_key IS NOT NULL
),
smallest(account_key, group_key) USING KEY (account_key) AS (
    SELECT DISTINCT account_key, account_key FROM relations WHERE account_key IS NOT NULL
    UNION ALL
    SELECT ties.account_key, min(offers.group_key)
    FROM (
        SELECT person_key, min(group_key) AS group_key
        FROM smallest JOIN ties USING (account_key) GROUP BY person_key
    ) offers
    JOIN ties USING (person_key)
    JOIN recurring.smallest known ON known.account_key = ties.account_key
    WHERE offers.group_key < known.group_key
    GROUP BY ties.account_key
),
sizes AS (
    SELECT group_key, count(DISTINCT account_key) AS group_accounts,
           count(DISTINCT person_key) AS group_persons
    FROM smallest LEFT JOIN ties USING (account_key) GROUP BY group_key
)
SELECT account_key, group_key, group_accounts, group_persons
FROM smallest JOIN sizes USING (group_key)
"""
