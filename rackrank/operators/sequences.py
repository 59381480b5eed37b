"""Per-customer purchase sequences: histories, training examples and dataset splits.

A *log* is a DataFrame of complete purchases with ``row_no``, ``t_dat``, ``customer_id`` and
``article_id``. Purchases are ordered by date, and within a day by ``row_no``.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    posexplode,
    reverse,
    row_number,
    sequence,
    when,
)

from rackrank.functions.lists import collect_ranked, long_array
from rackrank.functions.numbers import count_rows
from rackrank.operators.numbering import number_rows_in_large_groups
from rackrank.operators.partitioning import find_skewed_keys
from rackrank.operators.ranking import top_k_per_group
from rackrank.session import HEAVY_GROUP_ROWS

REQUIRED_FIELDS = ("t_dat", "customer_id", "article_id")
TIME_ORDER = ("t_dat", "row_no")
MAX_HISTORY = 50

# Default train, validation and test split weights.
SPLIT_WEIGHTS = (99, 0, 1)

# Up to this many preceding purchases, one lag() each is cheaper than a sliding collect_list().
MAX_LAG_COLUMNS = 8


def is_complete() -> Column:
    """Return a predicate that is true when the date, customer and article are all non-null."""
    has_date, has_customer, has_article = (
        col(name).isNotNull() for name in REQUIRED_FIELDS
    )
    return has_date & has_customer & has_article


def filter_complete_purchases(purchases: DataFrame) -> DataFrame:
    return purchases.filter(is_complete())


def get_latest_purchases(
    log: DataFrame, n: int, order_by: Sequence[str] = TIME_ORDER
) -> DataFrame:
    """Return each customer's last ``n`` purchases, ranked by ``lag`` (1 is the latest)."""
    return top_k_per_group(
        log, ["customer_id"], [desc(name) for name in order_by], n, rank="lag"
    )


def get_latest_histories(log: DataFrame, n: int) -> DataFrame:
    """Return each customer's last ``n`` purchased articles as ``history``, oldest first."""
    history = reverse(collect_ranked("article_id", n, "lag")).alias("history")
    return get_latest_purchases(log, n).groupBy("customer_id").agg(history)


def explode_history(df: DataFrame, max_lag: int) -> DataFrame:
    """Explode the last ``max_lag`` history items into ``article_id`` and ``lag`` (1 is latest)."""
    latest_first = F.slice(reverse("history"), 1, max_lag)
    other_cols = [name for name in df.columns if name != "history"]
    exploded = df.select(
        *other_cols, posexplode(latest_first).alias("lag", "article_id")
    )
    return exploded.withColumn("lag", col("lag") + 1)


def with_sequence_columns(
    log: DataFrame, max_history: int = 0, skewed_keys: Sequence | None = None
) -> DataFrame:
    """Add per-customer sequence columns to each purchase.

    Adds ``step`` (the number of earlier purchases), ``length`` (the total number of purchases) and
    ``history`` (the articles of up to ``max_history`` preceding purchases, oldest first).

    Non-skewed customers need a single window pass. A skewed customer's rows are numbered across
    tasks and partitioned into blocks, each of which overlaps the end of the previous block.

    :param skewed_keys: the skewed customer ids, if the caller can find them more cheaply than by
        detecting them in ``log``.
    """
    skewed_keys = (
        find_skewed_keys(log, "customer_id") if skewed_keys is None else skewed_keys
    )
    if not skewed_keys:
        return _build_timelines(log, max_history)
    is_skewed = col("customer_id").isin(skewed_keys)
    non_skewed = _build_timelines(log.filter(~is_skewed), max_history)
    return non_skewed.unionByName(
        _build_timelines_in_blocks(log.filter(is_skewed), max_history)
    )


def has_prior_purchase() -> Column:
    """Return a predicate for :func:`with_sequence_columns` rows that have an earlier purchase."""
    return col("step") > 0


def leave_last_out() -> Column:
    """Return the leave-last-out split label for a row of :func:`with_sequence_columns`.

    The last purchase is ``test`` and the second to last is ``valid``. A purchase is held out only
    if the customer still has a ``train`` example.
    """
    rank_from_end = col("length") - col("step")
    can_hold_out = col("step") >= 2
    held_out = when(can_hold_out & (rank_from_end == 1), "test").when(
        can_hold_out & (rank_from_end == 2), "valid"
    )
    return held_out.otherwise("train")


def ratio_split(weights: Sequence[float] = SPLIT_WEIGHTS) -> Column:
    """Return the ratio-based split label for a row of :func:`with_sequence_columns`.

    ``weights`` are for ``train``, ``valid`` and ``test``. Validation and test get their fraction of
    a customer's examples, rounded down. A split with a positive weight that would be empty gets one
    example, test first, as long as one remains for training.
    """
    exact_weights = [Fraction(str(weight)) for weight in weights]
    if len(exact_weights) != 3 or min(exact_weights) < 0 or exact_weights[0] == 0:
        raise ValueError(
            "give three weights: a positive one for train, then valid and test"
        )
    num_examples = col("length") - 1

    def get_split_size(weight: Fraction) -> Column:
        ratio = weight / sum(exact_weights)
        return call_function(
            "div", num_examples * ratio.numerator, lit(ratio.denominator)
        )

    valid_size = get_split_size(exact_weights[1])
    test_size = get_split_size(exact_weights[2])
    if exact_weights[2]:
        test_size = when(
            (test_size == 0) & (num_examples - valid_size > 1), 1
        ).otherwise(test_size)
    if exact_weights[1]:
        valid_size = when(
            (valid_size == 0) & (num_examples - test_size > 1), 1
        ).otherwise(valid_size)
    rank_from_end = col("length") - col("step")
    held_out = when(rank_from_end <= test_size, "test").when(
        rank_from_end <= test_size + valid_size, "valid"
    )
    return held_out.otherwise("train")


def _build_timelines(log: DataFrame, max_history: int) -> DataFrame:
    customer_window = Window.partitionBy("customer_id").orderBy(*TIME_ORDER)
    unbounded_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return log.select(
        "*",
        (row_number().over(customer_window).cast("bigint") - 1).alias("step"),
        count_rows().over(unbounded_window).alias("length"),
        _collect_history(customer_window, max_history).alias("history"),
    )


def _build_timelines_in_blocks(log: DataFrame, max_history: int) -> DataFrame:
    numbered = number_rows_in_large_groups(
        log, "customer_id", TIME_ORDER, "step", "length"
    )
    if not max_history:
        return numbered.withColumn("history", long_array())
    block_size = max(HEAVY_GROUP_ROWS.get(log.sparkSession) // 8, max_history)
    primary_block = expr(f"step DIV {block_size}")
    last_overlap_block = expr(f"(step + {max_history}) DIV {block_size}")
    block_window = Window.partitionBy("customer_id", "_block").orderBy("step")
    return (
        numbered.withColumn(
            "_block", explode(sequence(primary_block, last_overlap_block))
        )
        .withColumn("history", _collect_history(block_window, max_history))
        .filter(col("_block") == primary_block)
        .drop("_block")
    )


def _collect_history(window: WindowSpec, max_history: int) -> Column:
    if not max_history:
        return long_array()
    if max_history <= MAX_LAG_COLUMNS:
        lag_cols = [
            F.lag("article_id", lag).over(window) for lag in range(1, max_history + 1)
        ]
        return reverse(F.slice(array(*lag_cols), 1, row_number().over(window) - 1))
    return collect_list("article_id").over(window.rowsBetween(-max_history, -1))
