"""Expressions for recommendation lists, stored as arrays of article ids in rank order."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from rackrank.functions.ids import format_article_id

# Above this limit, one column per rank makes the row too wide for code generation.
MAX_RANK_COLUMNS = 32


def long_array(values: Iterable[int] = ()) -> Column:
    """An ``array<bigint>`` constant, which may be empty."""
    return expr(
        f"CAST(array({', '.join(f'{value:d}L' for value in values)}) AS array<bigint>)"
    )


def pad_with_fallback(
    items: Column, fallback: Column, k: int, *, distinct: bool = False
) -> Column:
    """Append ``fallback`` to ``items``, which may be null, and return the first ``k`` elements.

    An article in both arrays can appear twice unless ``distinct`` is set.
    """
    combined = concat(coalesce(items, long_array()), fallback)
    return F.slice(array_distinct(combined) if distinct else combined, 1, k)


def format_prediction(article_ids: Column) -> Column:
    """Join the zero-padded ids with spaces. An empty array produces an empty string."""
    return array_join(transform(article_ids, format_article_id), " ")


def parse_prediction(prediction: Column) -> Column:
    """Split a space-separated prediction into strings. An empty string produces an empty array."""
    return when(prediction == "", array()).otherwise(split(prediction, " "))


def collect_ordered(value: Column | str, *order_by: Column | str) -> Column:
    """Aggregate ``value`` into an array sorted by ``order_by`` ascending.

    Use only on groups of bounded size, such as after a top-k filter.
    """
    value = col(value) if isinstance(value, str) else value
    return sort_array(collect_list(struct(*order_by, value.alias("_value"))))["_value"]


def collect_ranked(value: str, k: int, rank: str = "rank") -> Column:
    """Aggregate a numeric column into an array ordered by ``rank`` (1-based, at most ``k``).

    For small ``k``, one aggregate per rank avoids a sort and an object aggregation buffer.
    """
    if k > MAX_RANK_COLUMNS:
        return collect_ordered(value, rank)
    rank_aggs = ", ".join(
        f"max(IF({rank} = {i}, {value}, NULL))" for i in range(1, k + 1)
    )
    return expr(f"slice(array({rank_aggs}), 1, max({rank}))")
