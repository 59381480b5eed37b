"""Ranking and top-k selection within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dense_rank,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from rackrank.functions.lists import collect_ranked
from rackrank.functions.numbers import at_decimals

Ordering = Sequence[Column | str]


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Ordering,
    k: int,
    *,
    rank: str = "rank",
    dense: bool = False,
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in the ``rank`` column.

    With ``dense``, ties share a rank and the top ``k`` ranks are kept. Spark applies the limit in
    each task before the shuffle, which reduces the impact of skewed groups.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    rank_expr = dense_rank() if dense else row_number()
    return df.withColumn(rank, rank_expr.over(window)).filter(col(rank) <= k)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Ordering
) -> DataFrame:
    return top_k_per_group(df, keys, order_by, 1, rank="_first").drop("_first")


def sample_by_hash(
    df: DataFrame, keys: Sequence[str], num_rows: int, limit: int
) -> DataFrame:
    """Deterministically sample up to ``limit`` of the ``num_rows`` input rows by hashing ``keys``.

    A pre-filter keeps about twice ``limit`` rows, so only a small subset needs sorting.
    """
    normalized_hash = xxhash64(*keys) / 2.0**64 + 0.5
    candidates_df = df.filter(normalized_hash <= (2 * limit + 32) / max(num_rows, 1))
    return candidates_df.orderBy(normalized_hash).limit(limit)


def top_k_articles(scored_df: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Return ``keys, rank, article_id, score`` for the top ``k`` scores. The lower ID wins ties."""
    ranked_df = top_k_per_group(
        scored_df, keys, [at_decimals("score").desc(), "article_id"], k
    )
    return ranked_df.select(*keys, "rank", "article_id", "score")


def collect_ranked_lists(top_k_df: DataFrame, k: int) -> DataFrame:
    """Collect top-``k`` rows into one ``article_ids`` array per customer, ordered by rank."""
    return top_k_df.groupBy("customer_id").agg(
        collect_ranked("article_id", k).alias("article_ids")
    )


def flag_best_result(
    results_df: DataFrame,
    flag_col: str,
    order_by: Ordering,
    eligible: Column | None = None,
) -> DataFrame:
    """Add the boolean ``flag_col``, true only for the first eligible row in ``order_by`` order.

    ``results_df`` has one row per fold or setting, so it is small enough for an unpartitioned
    window. ``order_by`` must hold plain values, sorted ascending, that uniquely identify a row.
    """
    sort_key = struct(*order_by)
    if eligible is not None:
        sort_key = when(eligible, sort_key)
    best_key = F.min(sort_key).over(Window.partitionBy())
    return results_df.withColumn(flag_col, coalesce(sort_key == best_key, lit(False)))
