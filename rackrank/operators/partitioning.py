"""Join and partitioning helpers for data that is skewed by customer or article."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
)

from rackrank.session import (
    BROADCAST_IDS,
    HEAVY_GROUP_ROWS,
    MODEL_BROADCAST_BYTES,
    is_local,
)

# Any key excluded by this limit accounts for less than 0.01% of the rows.
MAX_SKEWED_KEYS = 10_000

# Expected number of sampled rows for a key right at the skew threshold.
SAMPLES_PER_SKEWED_KEY = 200

# Several tasks per core reduce the impact of stragglers and limit recomputation on executor loss.
TASK_WAVES = 4


def find_skewed_keys(df: DataFrame, key: str) -> list:
    """Return the non-null values of ``key`` that have too many rows for one task.

    Group sizes are estimated from a small sample of the key column, so the shuffle is minimal.
    The estimate only affects the execution strategy: callers return the same result either way.
    """
    threshold = HEAVY_GROUP_ROWS.get(df.sparkSession)
    fraction = min(1.0, SAMPLES_PER_SKEWED_KEY / threshold)
    counts_df = (
        df.select(key).dropna().sample(fraction=fraction, seed=0).groupBy(key).count()
    )
    skewed_df = counts_df.filter(col("count") > threshold * fraction).orderBy(
        desc("count"), key
    )
    return [row[0] for row in skewed_df.take(MAX_SKEWED_KEYS)]


def join_dimension(
    fact_df: DataFrame, dim_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed fact table to a computed dimension with few rows per key.

    AQE broadcasts ``dim_df`` if its runtime size allows, and otherwise splits skewed partitions.
    Splitting requires both sides to come directly from a shuffle, which is not the case for a
    dimension that was just aggregated by the join key. The rebalance hint adds that shuffle.
    """
    return fact_df.join(
        dim_df.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )


def can_broadcast_ids(ids_df: DataFrame, max_count: int) -> bool:
    """Return whether a DataFrame of at most ``max_count`` IDs is small enough to broadcast."""
    return max_count <= BROADCAST_IDS.get(ids_df.sparkSession)


def broadcast_if_small(ids_df: DataFrame, max_count: int) -> DataFrame:
    """Add a broadcast hint if ``max_count`` is within the limit. Larger ID sets are shuffled."""
    return broadcast(ids_df) if can_broadcast_ids(ids_df, max_count) else ids_df


def join_vectors(
    fact_df: DataFrame,
    vectors_df: DataFrame,
    key: str,
    values_per_row: int,
    how: str = "inner",
) -> DataFrame:
    """Join vectors with a broadcast join if they fit the size limit, or a salted join otherwise.

    This triggers a count of ``vectors_df``, which should already be materialized.
    """
    estimated_bytes = vectors_df.count() * (values_per_row + 8) * 8
    if estimated_bytes <= MODEL_BROADCAST_BYTES.get(vectors_df.sparkSession):
        return fact_df.join(broadcast(vectors_df), key, how)
    return salted_join(fact_df, vectors_df, key, how)


def salted_join(
    fact_df: DataFrame, dim_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or left join, salting the keys from :func:`find_skewed_keys` across all tasks.

    AQE splits skewed partitions by input size, which is not enough when narrow fact rows each join
    to a wide row, such as a bestseller's vector. Only dimension rows of skewed keys are replicated.
    The salt is a hash of the fact row, so it is deterministic across task retries. Floating-point
    columns are excluded from the hash because a recomputed sum may round differently.
    """
    if how not in ("inner", "left"):
        raise ValueError("only inner and left joins can be salted")
    if not (skewed_keys := find_skewed_keys(fact_df, key)):
        return fact_df.join(dim_df, key, how)
    num_salts = when(
        col(key).isin(skewed_keys),
        TASK_WAVES * get_target_parallelism(fact_df.sparkSession),
    ).otherwise(1)
    hash_cols = [
        name
        for name, dtype in fact_df.dtypes
        if "float" not in dtype and "double" not in dtype
    ]
    salted_df = fact_df.withColumn("_salt", pmod(F.hash(key, *hash_cols), num_salts))
    replicated_df = dim_df.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df.hint("merge"), [key, "_salt"], how).drop(
        "_salt"
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to keep all cores busy.

    A cluster may scale up, so outside local mode the shuffle partition count is a lower bound.
    """
    cores = spark.sparkContext.defaultParallelism
    return cores if is_local(spark) else max(cores, get_shuffle_partitions(spark))


def repartition_evenly(df: DataFrame, num_rows: int, rows_per_task: int) -> DataFrame:
    """Repartition ``num_rows`` small but compute-intensive rows evenly across the cluster."""
    num_tasks = max(
        1,
        min(num_rows, get_target_parallelism(df.sparkSession)),
        math.ceil(num_rows / rows_per_task),
    )
    return df.repartition(num_tasks)


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like :func:`repartition_evenly`, for an unknown number of rows with unique ``keys``.

    AQE coalesces partitions by size, which would concentrate expensive work in a few tasks. An
    explicit partition count prevents that, but Spark removes the repartition if an earlier shuffle
    has the same keys and count. The session's default count is therefore avoided.
    """
    num_tasks = get_target_parallelism(df.sparkSession)
    is_default = num_tasks == get_shuffle_partitions(df.sparkSession)
    return df.repartition(2 * num_tasks if is_default else num_tasks, *keys)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan only if it has too few input splits to keep the cores busy."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() < cores else df


def coalesce_for_sketches(df: DataFrame) -> DataFrame:
    """Coalesce input splits for aggregations that emit a full sketch per task.

    The number of sketches to merge then scales with cluster size rather than data size.
    """
    return df.coalesce(TASK_WAVES * get_target_parallelism(df.sparkSession))
