"""Reusable DuckDB SQL fragments for the link table, labels and wide rows.

Each ``_CTES`` constant is a list of common table expressions, including their dependencies.
They favour readability over performance.
"""

from __future__ import annotations

from collections.abc import Iterable

from loanrisk.schema import ACCOUNTS, NUMERIC_FEATURES


def format_columns(template: str, columns: Iterable[str], separator: str = ", ") -> str:
    """Substitute each column name for ``{0}`` in the template and join the results."""
    return separator.join(template.format(column) for column in columns)


FINITE_OR_NULL_TEMPLATE = "CASE WHEN isfinite({0}) THEN {0} END AS {0}"
FINITE_OR_ZERO_TEMPLATE = "CASE WHEN isfinite({0}) THEN {0} ELSE 0 END AS {0}"
FILLED_CATEGORIES = "coalesce(marital_status, 'single') AS marital_status, coalesce(gender, 'M') AS gender"
FEATURE_LIST = ", ".join(NUMERIC_FEATURES)

SCALED_DELAY = """(delay_days - min(delay_days) OVER ())
    / nullif(max(delay_days) OVER () - min(delay_days) OVER (), 0) * 210"""
DELINQUENCY_LABEL_EXPR = "CASE WHEN scaled_delay > 180 THEN 1 ELSE 0 END"

LINK_CTES = """
account_firsts AS (
    SELECT * FROM relations
    QUALIFY row_number() OVER (PARTITION BY account_key ORDER BY row_ord) = 1
),
person_firsts AS (
    SELECT * FROM account_firsts
    QUALIFY row_number() OVER (PARTITION BY person_key ORDER BY row_ord) = 1
),
link AS (
    SELECT account_key, person_key, row_ord FROM person_firsts
    WHERE account_key IS NOT NULL AND person_key IS NOT NULL
)"""

LABEL_CTES = f"""{LINK_CTES},
linked_accounts AS (
    SELECT accounts.row_ord, account_key, person_key, {format_columns(FINITE_OR_NULL_TEMPLATE, ACCOUNTS.numbers)}
    FROM accounts JOIN link USING (account_key)
),
scaled_accounts AS (SELECT *, {SCALED_DELAY} AS scaled_delay FROM linked_accounts),
labelled AS (SELECT *, {DELINQUENCY_LABEL_EXPR} AS target_variable FROM scaled_accounts)"""

WIDE_CTES = f"""{LABEL_CTES},
joined AS (
    SELECT a.*,
           d.row_ord AS deposits_ord, d.accounting_balance, d.available_balance,
           p.row_ord AS payments_ord, p.capital_amount, p.payinterest, p.payexpenses,
           s.row_ord AS persons_ord, s.marital_status, s.gender,
           a.row_ord AS accounts_ord
    FROM labelled a
    LEFT JOIN deposits d ON d.person_key = a.person_key
    LEFT JOIN payments p ON p.account_key = a.account_key
    LEFT JOIN persons s ON s.person_key = a.person_key
),
wide AS (
    SELECT concat(accounts_ord, ':', deposits_ord, ':', payments_ord, ':', persons_ord) AS row_id,
           account_key, person_key, coalesce(scaled_delay, 0) AS delay_days,
           {format_columns(FINITE_OR_ZERO_TEMPLATE, NUMERIC_FEATURES)}, {FILLED_CATEGORIES}, target_variable
    FROM joined
)"""

MOMENT_CTES = f"""{WIDE_CTES},
feature_names AS (
    SELECT unnest({list(NUMERIC_FEATURES)}) AS feature,
           unnest(range({len(NUMERIC_FEATURES)}))::INT AS feature_no
),
wide_cells AS (UNPIVOT wide ON {FEATURE_LIST} INTO NAME feature VALUE x),
feature_statistics AS (
    SELECT feature, feature_no, count(x) AS wide_rows, avg(x) AS mean_value,
           CASE WHEN min(x) = max(x) THEN 0 ELSE stddev_pop(x) END AS std_value,
           min(x) AS min_value, max(x) AS max_value
    FROM feature_names LEFT JOIN wide_cells USING (feature)
    GROUP BY feature, feature_no
),
moments AS (
    SELECT *, CASE WHEN std_value = 0 THEN 1 ELSE std_value END AS divisor FROM feature_statistics
),
level_counts AS (
    SELECT column_name, level, count(*) AS wide_rows
    FROM (UNPIVOT wide ON gender, marital_status INTO NAME column_name VALUE level)
    GROUP BY column_name, level
),
levels AS (
    SELECT *, (row_number() OVER (PARTITION BY column_name ORDER BY level) - 1)::INT AS level_no
    FROM level_counts
)"""

REQUEST_CTES = f"""
requests AS (
    SELECT DISTINCT request_id, requested_at, account_key,
           {format_columns(FINITE_OR_ZERO_TEMPLATE, NUMERIC_FEATURES)}, {FILLED_CATEGORIES}
    FROM score_requests
)"""

ACCOUNT_STATE_CTES = f"""
exported AS (
    SELECT account_key, NULL::BIGINT AS update_id, {format_columns(FINITE_OR_NULL_TEMPLATE, ACCOUNTS.numbers)}
    FROM accounts WHERE account_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_key ORDER BY row_ord) = 1
),
last_updates AS (
    SELECT * FROM account_updates WHERE account_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account_key ORDER BY changed_at DESC, update_id DESC
    ) = 1
),
updated AS (
    SELECT * FROM exported ANTI JOIN last_updates USING (account_key)
    UNION ALL
    SELECT account_key, update_id, {format_columns(FINITE_OR_NULL_TEMPLATE, ACCOUNTS.numbers)}
    FROM last_updates WHERE NOT is_closed
)"""
