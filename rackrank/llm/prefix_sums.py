"""Distributed prefix sums over a whole table, without moving it into a single partition."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, monotonically_increasing_id, shiftright

from rackrank.functions.lists import long_array
from rackrank.operators.numbering import COUNTER_BITS
from rackrank.operators.ranking import Ordering
from rackrank.sources.scratch import materialize


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Ordering, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the sum of the non-null integer ``value_col`` over all preceding rows.

    The sorted rows are materialized because range partition boundaries would change if recomputed.
    Each partition is summed in its own task and offset by the totals of the preceding partitions.
    """
    sorted_df = df.orderBy(*order_by).withColumn("_mark", monotonically_increasing_id())
    partitioned_df = materialize(sorted_df).withColumn(
        "_range", shiftright("_mark", COUNTER_BITS).cast("int")
    )
    totals = dict(partitioned_df.groupBy("_range").agg(F.sum(value_col)).collect())
    n_partitions = max(totals, default=0) + 1
    offsets = long_array(
        accumulate((totals.get(i, 0) for i in range(n_partitions)), initial=0)
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy("_mark")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = (
        get(offsets, "_range") + F.sum(value_col).over(running_window) - col(value_col)
    )
    return (
        partitioned_df.repartitionById(n_partitions, "_range")
        .withColumn(output_col, prefix_sum)
        .drop("_mark", "_range")
    )
