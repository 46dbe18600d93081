"""DuckDB reference queries for the profiling jobs, computed over the full wide table."""

from loanrisk.book.sql import LABEL_CTES, LINK_CTES, MOMENT_CTES, WIDE_CTES
from loanrisk.schema import JOINED_EXPORTS

LINKED_COLUMN_RANGES = f"WITH {LINK_CTES}" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name,
           count(*) FILTER (isfinite({name})) AS present_rows,
           count(*) FILTER (isfinite({name}) IS NOT TRUE) AS missing_rows,
           min({name}) FILTER (isfinite({name})) AS min_value,
           max({name}) FILTER (isfinite({name})) AS max_value
    FROM {export.name} SEMI JOIN link USING ({export.key})"""
    for export in JOINED_EXPORTS
    for name in export.numbers
)

CATEGORY_LEVELS = f"""
WITH {MOMENT_CTES}
SELECT column_name, level, level_no, wide_rows,
       CASE WHEN level_no > 0 THEN column_name || '_' || level END AS indicator_name
FROM levels
"""

CLASS_COUNTS = f"""
WITH {WIDE_CTES},
classes AS (
    SELECT target_variable, count(*) AS wide_rows, sum(count(*)) OVER () AS n
    FROM wide GROUP BY target_variable
),
floors AS (
    SELECT *, n - (3 * n + 9) // 10 AS places, wide_rows * places // n AS whole,
           wide_rows * places % n AS remainder
    FROM classes
),
quotas AS (
    SELECT *, whole + (row_number() OVER (ORDER BY remainder DESC, target_variable)
                       <= places - sum(whole) OVER ())::INT AS quota
    FROM floors
)
SELECT target_variable, wide_rows, wide_rows / n AS class_share,
       quota::BIGINT AS train_rows, (wide_rows - quota)::BIGINT AS test_rows
FROM quotas
"""

FEATURE_MOMENTS = f"""
WITH {MOMENT_CTES} SELECT feature, wide_rows, mean_value, std_value, divisor FROM moments
"""

FEATURE_CLASS_PROFILE = f"""
WITH {MOMENT_CTES}
SELECT feature, target_variable, count(*) AS wide_rows, avg(x) AS mean_value,
       CASE WHEN min(x) = max(x) THEN 0 ELSE stddev_pop(x) END AS std_value,
       min(x) AS min_value, max(x) AS max_value
FROM wide_cells GROUP BY feature, target_variable
"""

FANOUT_BY_ACCOUNT = f"""
WITH {WIDE_CTES}
SELECT account_key, person_key,
       count(DISTINCT accounts_ord) AS account_rows, count(DISTINCT payments_ord) AS payment_rows,
       count(DISTINCT deposits_ord) AS deposit_rows, count(DISTINCT persons_ord) AS person_rows,
       count(*) AS wide_rows, count(*) / sum(count(*)) OVER () AS wide_share
FROM joined GROUP BY account_key, person_key
"""

IMPUTATION_AUDIT = f"WITH {WIDE_CTES}" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name,
           count(*) FILTER ({export.position} IS NULL) AS unmatched_rows,
           count({export.position}) FILTER ({is_present} IS NOT TRUE) AS missing_rows,
           count(*) FILTER ({is_present}) AS present_rows
    FROM joined"""
    for export in JOINED_EXPORTS
    for name in export.values
    for is_present in [
        f"isfinite({name})" if name in export.numbers else f"({name} IS NOT NULL)"
    ]
)

DELINQUENCY_BY_SEGMENT = f"""
WITH {WIDE_CTES}
SELECT gender, marital_status,
       count(*) AS wide_rows,
       count(*) FILTER (target_variable = 1) AS positive_rows,
       positive_rows / wide_rows AS row_rate,
       count(DISTINCT account_key) AS account_count,
       count(DISTINCT account_key) FILTER (target_variable = 1) AS positive_accounts,
       positive_accounts / account_count AS account_rate
FROM wide GROUP BY gender, marital_status
"""

LABEL_RULE_COMPARISON = f"""
WITH {LABEL_CTES}
SELECT target_variable, CASE WHEN delay_days > 180 THEN 1 ELSE 0 END AS over_180_days,
       count(*) AS account_rows, count(*) - count(delay_days) AS missing_delays,
       min(delay_days) AS min_days, max(delay_days) AS max_days
FROM labelled GROUP BY target_variable, over_180_days
"""
