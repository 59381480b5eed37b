"""Numeric expressions shared by the scorers and feature jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, rint, when

SCORE_DECIMALS = 9


def at_decimals(number: Column | str, decimals: int = SCORE_DECIMALS) -> Column:
    """Round ``number`` half up to ``decimals`` decimal places.

    Floating-point sums vary slightly with partitioning, so scores are compared at a fixed
    precision. This implementation avoids the per-row decimal conversion in ``round``.
    """
    number = col(number) if isinstance(number, str) else number
    scaled = number * 10.0**decimals
    nearest = rint(scaled)
    return (
        when(scaled - nearest == 0.5, nearest + 1).otherwise(nearest) / 10.0**decimals
    )


def count_rows() -> Column:
    return count(lit(1))


def total(amount: Column | str) -> Column:
    """Sum ``amount``, returning 0 if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0))
