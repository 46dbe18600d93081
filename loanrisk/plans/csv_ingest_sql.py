"""DuckDB reference queries for the CSV jobs, run directly against the archived lines."""

from loanrisk.book.sql import LINK_CTES, WIDE_CTES, format_columns
from loanrisk.functions.csv_cells import MISSING_TOKENS
from loanrisk.schema import ACCOUNTS, EXPORTS, JOINED_EXPORTS, WIDE_VALUE_COLUMNS

_IS_DECIMAL = r"""coalesce(
    regexp_full_match({0}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
    AND isfinite(try_cast(trim({0}) AS DOUBLE)), false)"""

_EXPORT_SCHEMA_VALUES = ", ".join(
    f"('{export.file_name}', {list(export.needed)}, {list(export.numbers)}::VARCHAR[])"
    for export in EXPORTS
)

CELL_TEMPLATE = "texts[list_position(header, '{0}')]"

RECORD_CTES = f"""
lines AS (
    SELECT folder, file_name, line_text,
           row_number() OVER (PARTITION BY folder, file_name ORDER BY line_id) - 1 AS record_no,
           [CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
            FOR cell IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
    FROM csv_lines WHERE replace(line_text, ' ', '') <> ''
),
headers AS (SELECT folder, file_name, cells AS header FROM lines WHERE record_no = 0),
records AS (
    SELECT *, row_number() OVER (ORDER BY folder, file_name, record_no) AS row_ord,
           [CASE WHEN NOT list_contains({list(MISSING_TOKENS)}, cell) THEN cell END
            FOR cell IN cells] AS texts
    FROM lines JOIN headers USING (folder, file_name) WHERE record_no > 0
),
checked AS MATERIALIZED (
    SELECT *, CASE WHEN NOT list_has_all(header, needed) THEN 'missing_column'
                   WHEN len(string_split(line_text, '"')) % 2 = 0 THEN 'unbalanced_quotes'
                   WHEN len(cells) > len(header) THEN 'too_many_cells'
                   WHEN list_bool_or([
                       text IS NOT NULL AND NOT {_IS_DECIMAL.format("text")}
                       FOR text IN [texts[list_position(header, name)] FOR name IN numbers]
                   ]) THEN 'bad_number' END AS reason
    FROM records JOIN (VALUES {_EXPORT_SCHEMA_VALUES}) declared(file_name, needed, numbers) USING (file_name)
),
accepted AS MATERIALIZED (SELECT * FROM checked WHERE reason IS NULL)"""

# Expose the five exports as CTEs named after their tables, so typed-table queries can be reused.
EXPORT_CTES = f"{RECORD_CTES}, " + ", ".join(f"""
{export.name} AS (
    SELECT folder, file_name, record_no, row_ord, header, texts,
           {format_columns("trim(" + CELL_TEMPLATE + ")::DOUBLE AS {0}, ", export.numbers, "")}
           {format_columns(CELL_TEMPLATE + " AS {0}", export.keys + export.texts)}
    FROM accepted WHERE file_name = '{export.file_name}'
)""" for export in EXPORTS)

CSV_SCAN = f"""
WITH {EXPORT_CTES} SELECT folder, record_no, {format_columns("{0}", ACCOUNTS.needed)} FROM accounts
"""

CSV_REJECTS = f"""
WITH {RECORD_CTES}
SELECT folder, file_name, record_no, reason, line_text FROM checked WHERE reason IS NOT NULL
"""

CSV_COLUMN_TYPES = f"""
WITH {RECORD_CTES},
header_names AS (
    SELECT folder, file_name, unnest(header) AS column_name, generate_subscripts(header, 1) AS place
    FROM headers
),
column_cells AS (
    SELECT file_name, column_name, record_no, texts[place] AS text
    FROM header_names
    LEFT JOIN (SELECT * FROM records WHERE len(cells) <= len(header)) USING (folder, file_name)
)
SELECT file_name, column_name, count(record_no) AS cells, cells - count(text) AS missing_cells,
       CASE WHEN cells > 0 AND cells = count(try_cast(trim(text) AS BIGINT))
                                       FILTER (regexp_full_match(text, ' *[+-]?[0-9]+ *'))
            THEN 'bigint'
            WHEN count(text) = count(*) FILTER ({_IS_DECIMAL.format("text")}) THEN 'double'
            ELSE 'string' END AS inferred_type
FROM column_cells GROUP BY file_name, column_name
"""

CSV_LOAD_AND_LINK = f"WITH {EXPORT_CTES}, {LINK_CTES}" + " UNION ALL ".join(f"""
    SELECT folder, file_name, record_no, person_key, account_key
    FROM {export.name} JOIN link USING ({export.key})""" for export in JOINED_EXPORTS)

CSV_WIDE_TABLE = f"""
WITH {EXPORT_CTES}, {WIDE_CTES} SELECT account_key, {format_columns("{0}", WIDE_VALUE_COLUMNS)} FROM wide
"""
