"""Column expressions for splitting CSV lines into cells and parsing cell values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanrisk.functions.numbers import finite

# Tokens treated as null in the exports, whether or not they are quoted.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# All quantifiers are possessive to avoid backtracking and keep matching linear in cell length.
_CELL_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
_DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_INTEGER_PATTERN = r"\A *+[+-]?+[0-9]++ *+\z"


def split_cells(line: Column) -> Column:
    """Split a CSV line into cells, preserving quotes. Lines without quotes take a fast path."""
    quoted_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CELL_PATTERN), 1
    )
    return F.when(line.contains('"'), quoted_cells).otherwise(F.split(line, ","))


def has_unbalanced_quotes(text: Column) -> Column:
    """Check for an odd number of quotes, which means the text opens or closes a quoted cell."""
    quote_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))
    return quote_count % 2 == 1


def unquote(cell: Column) -> Column:
    """Strip a cell's enclosing quotes and unescape doubled inner quotes."""
    unescaped = F.replace(
        cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        cell.startswith('"') & cell.endswith('"') & (cell != '"'), unescaped
    ).otherwise(cell)


def present(text: Column) -> Column:
    """Replace missing-value tokens with null."""
    return F.when(~text.isin(*MISSING_TOKENS), text)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a finite DOUBLE, returning null if it is invalid.

    The pattern is needed because a cast alone also accepts ``1d``, ``0x1p3`` and ``Infinity``.
    """
    return F.when(text.rlike(_DECIMAL_PATTERN), finite(text.try_cast("double")))


def parse_integer(text: Column) -> Column:
    """Parse a string as a 64-bit integer, returning null if it is invalid."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))
