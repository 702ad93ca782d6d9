"""Column expressions for parsing CSV cells as missing values, numbers or categories."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tacholab.functions.numeric import is_finite

# Strings treated as missing values, matching the defaults of the pandas CSV reader.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_NUMBER_PATTERN = rf"\A\s*+{DECIMAL_PATTERN}(?:[eE][+-]?\d++)?\s*+\z"


def null_if_missing(column_name: str) -> Column:
    """Cast the column to string and replace exact missing-value tokens with null. Padded tokens are kept as text."""
    # One SQL string reaches the JVM in a single call; `isin` would make several calls per token and column.
    tokens = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    return F.expr(
        f"CASE WHEN string(`{column_name}`) NOT IN ({tokens}) THEN string(`{column_name}`) END"
    )


def has_value(cell: Column) -> Column:
    """Return true if the cell is not a missing-value token, or null for null input."""
    return ~cell.isin(*MISSING_TOKENS)


def parse_number(cell: Column) -> Column:
    """Parse the cell as a finite double, or return null. A plain cast would also accept `1d` and `Infinity`."""
    number = cell.try_cast("double")
    return F.when(cell.rlike(_NUMBER_PATTERN) & is_finite(number), number)


def strip_white_space(cell: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, including non-breaking spaces."""
    # Trimming by a character set copies the string several times, and most cells begin and end in visible ASCII.
    is_trimmed = cell.between("!", "~") & F.substring(cell, -1, 1).between("!", "~")
    return F.when(is_trimmed, cell).otherwise(F.btrim(cell, F.lit(WHITESPACE)))


def number_as_text(number: Column) -> Column:
    """Format a double as a decimal string without an exponent or trailing zeros: '2', '2.5', '0.00001'."""
    is_small_integer = (F.abs(number) < 1e15) & (number == F.rint(number))
    full_precision = F.format_string("%.340f", number)
    return F.when(is_small_integer, number.cast("long").cast("string")).when(
        number.isNotNull(), F.rtrim(F.rtrim(full_precision, F.lit("0")), F.lit("."))
    )


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map literal, sent to Spark as a single JSON string regardless of its size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def array_literal(values: Iterable[str] | Iterable[float], element_type: str) -> Column:
    """Build an array literal from the values."""
    return collection_literal(list(values), f"array<{element_type}>")
