"""DuckDB reference queries for the scoring request jobs."""

from loanrisk.book.sql import FEATURE_LIST, MOMENT_CTES, REQUEST_CTES, format_columns
from loanrisk.schema import NUMERIC_FEATURES

_CTES = f"""{MOMENT_CTES}, {REQUEST_CTES},
request_cells AS (UNPIVOT requests ON {FEATURE_LIST} INTO NAME feature VALUE x),
standardized AS (
    SELECT request_id, feature_no, feature, (x - mean_value) / divisor AS feature_value
    FROM request_cells JOIN moments USING (feature)
)"""

STANDARDIZED_REQUESTS = f"""
WITH {_CTES}
SELECT request_id, {format_columns("max(feature_value) FILTER (feature = '{0}') AS {0}", NUMERIC_FEATURES)}
FROM standardized GROUP BY request_id
"""

REQUEST_FEATURE_VECTORS = f"""
WITH {_CTES},
indicators AS (
    SELECT column_name, level,
           ({len(NUMERIC_FEATURES) - 1} + row_number() OVER (ORDER BY column_name, level_no))::INT
           AS feature_no
    FROM levels WHERE level_no > 0
),
request_texts AS (UNPIVOT requests ON gender, marital_status INTO NAME column_name VALUE text)
SELECT * FROM standardized
UNION ALL
SELECT request_id, feature_no, column_name || '_' || level, (text = level)::DOUBLE
FROM request_texts JOIN indicators USING (column_name)
"""

REQUEST_DRIFT = f"""
WITH {_CTES}
SELECT feature, mean_value AS fitted_mean, avg(x) AS request_mean,
       (avg(x) - mean_value) / divisor AS mean_shift,
       count(*) FILTER (x < min_value) AS below_range,
       count(*) FILTER (x > max_value) AS above_range
FROM moments LEFT JOIN request_cells USING (feature)
GROUP BY feature, mean_value, divisor
"""

REQUEST_UNSEEN_LEVELS = f"""
WITH {_CTES}
SELECT column_name, level, count(*) AS request_count
FROM (UNPIVOT requests ON gender, marital_status INTO NAME column_name VALUE level)
ANTI JOIN levels USING (column_name, level)
GROUP BY column_name, level
"""
