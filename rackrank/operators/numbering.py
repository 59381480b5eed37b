"""Consecutive row numbering without moving a whole table or large group into one partition."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, monotonically_increasing_id, shiftright

from rackrank.functions.lists import long_array
from rackrank.functions.numbers import count_rows
from rackrank.operators.partitioning import join_dimension
from rackrank.operators.ranking import Ordering
from rackrank.sources.scratch import materialize

# monotonically_increasing_id() uses this many low bits for the row counter and the rest for the
# partition ID.
COUNTER_BITS = 33


def number_rows(
    df: DataFrame, order_by: Ordering, index_col: str, start: int = 0
) -> DataFrame:
    """Add the bigint row number ``index_col``, counting from ``start`` in ``order_by`` order.

    ``order_by`` must uniquely identify a row. Rows are range-partitioned, sorted and numbered
    within each partition, then materialized because the range boundaries are sampled and would
    change on recomputation. Partition sizes give the offsets from local to global row numbers.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_mark", monotonically_increasing_id())
    )
    partition_id = shiftright("_mark", COUNTER_BITS).cast("int")
    local_index = col("_mark").bitwiseAND((1 << COUNTER_BITS) - 1)
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    preceding_sizes = (
        partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))
    )
    offsets = long_array(accumulate(preceding_sizes, initial=start))
    return sorted_df.withColumn(
        index_col, get(offsets, partition_id) + local_index
    ).drop("_mark")


def number_rows_in_large_groups(
    df: DataFrame, key: str, order_by: Ordering, index_col: str, size_col: str
) -> DataFrame:
    """Add a zero-based row number per group as ``index_col`` and the group size as ``size_col``.

    Each number is the global row number minus the group's minimum, so a group can span partitions.
    """
    indexed_df = number_rows(df, [key, *order_by], index_col)
    groups_df = indexed_df.groupBy(key).agg(
        F.min(index_col).alias("_first"), count_rows().alias(size_col)
    )
    position = col(index_col) - col("_first")
    return (
        join_dimension(indexed_df, groups_df, key)
        .withColumn(index_col, position)
        .drop("_first")
    )


def with_row_index(df: DataFrame) -> DataFrame:
    """Add a consecutive zero-based ``row_index``, ordered by the non-consecutive ``row_no``."""
    return number_rows(df, ["row_no"], "row_index")
