"""Detection and normalization of missing values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

MISSING_LABEL = "NONE"


def is_finite(number: Column) -> Column:
    """Return true for finite numbers, false for NaN or infinity, and null for null."""
    return F.abs(number) < float("inf")


def finite_or_null(number: Column) -> Column:
    return when(is_finite(number), number)


def normalize_missing(
    value: Column,
    tokens: Sequence[str],
    *,
    label: str = MISSING_LABEL,
    fill_nulls: bool = True,
) -> Column:
    """Replace values in ``tokens`` with ``label``, as well as nulls if ``fill_nulls`` is set."""
    is_missing = (
        value.isin(*tokens) | value.isNull() if fill_nulls else value.isin(*tokens)
    )
    return when(is_missing, label).otherwise(value)
