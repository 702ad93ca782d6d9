"""Schema validation that runs before any processing starts."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame

logger = logging.getLogger(__name__)


class SchemaError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(
    df: DataFrame, required: Iterable[str], dataset_name: str
) -> DataFrame:
    """Return `df`, or raise `SchemaError` listing all missing columns. Names are case-sensitive."""
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise SchemaError(
            f"The {dataset_name} lack required columns: {', '.join(missing)}"
        )
    return df


def warn_of_extra_columns(
    df: DataFrame, expected: Iterable[str], dataset_name: str
) -> list[str]:
    """Return the unexpected columns of `df`, logging a warning if there are any."""
    expected_names = set(expected)
    extra = [name for name in df.columns if name not in expected_names]
    if extra:
        logger.warning("The %s have extra columns: %s", dataset_name, ", ".join(extra))
    return extra
