"""Block-partitioned joins between wide article rows and the narrow rows that reference them.

A regular join copies an article's vector to every purchase, and the next shuffle moves all those
copies. Instead, the narrow rows are hash-partitioned into blocks, and each wide row is replicated
once per block that references it. Each task joins both sides locally and emits only its results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, lit, pmod, xxhash64

from rackrank.functions.numbers import count_rows, total
from rackrank.functions.vectors import vector_sum
from rackrank.operators.arrays import (
    MAX_BLOCK_ELEMENTS,
    safe_row_norms,
    split_row_blocks,
    to_list_array,
    to_matrix,
)
from rackrank.operators.partitioning import find_skewed_keys
from rackrank.session import BLOCK_BYTES

BLOCK_COLUMN = "_block"

# Estimated task memory for a row with a customer id, an article id and one or two numeric values.
PAIR_BYTES = 100

# The block count is capped at the core count times 2**MAX_DOUBLINGS.
MAX_DOUBLINGS = 16


def compute_block_count(spark: SparkSession, size_bytes: int) -> int:
    """Return the smallest block count that fits ``size_bytes`` and divides evenly across cores."""
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * max(
        1, math.ceil(size_bytes / BLOCK_BYTES.get(spark) / num_cores)
    )


def estimate_blocks_for_references(
    references_df: DataFrame, row_bytes: int, other_bytes: int = 0
) -> int:
    """Estimate how many blocks are needed for each to fit the wide rows it references.

    :param references_df: a single column of wide-row keys, with one row per reference.
    :param other_bytes: the total size of all other data across the blocks.
    """
    spark = references_df.sparkSession
    candidates = [
        spark.sparkContext.defaultParallelism << i for i in range(MAX_DOUBLINGS + 1)
    ]
    estimate_exprs = (
        total(1 - F.pow(lit(1 - 1 / num_blocks), "count")) for num_blocks in candidates
    )
    estimates = (
        references_df.groupBy(*references_df.columns)
        .count()
        .agg(*estimate_exprs)
        .first()
    )
    for num_blocks, expected_rows in zip(candidates, estimates):
        if expected_rows * row_bytes + other_bytes / num_blocks <= BLOCK_BYTES.get(
            spark
        ):
            return num_blocks
    return candidates[-1]


def assign_blocks(df: DataFrame, keys: Sequence[str], num_blocks: int) -> DataFrame:
    """Add ``BLOCK_COLUMN`` by hashing ``keys``, so rows with equal keys share a block."""
    return df.withColumn(
        BLOCK_COLUMN, pmod(xxhash64(*keys), lit(num_blocks)).cast("int")
    )


def replicate_to_blocks(
    wide_df: DataFrame, references_df: DataFrame, key: str
) -> DataFrame:
    """Replicate each row of ``wide_df`` to every block where ``references_df`` has its ``key``."""
    return references_df.select(BLOCK_COLUMN, key).distinct().join(wide_df, key)


def map_blocks(
    buffered_dfs: Sequence[DataFrame],
    streamed_df: DataFrame,
    num_blocks: int,
    block_fn: Callable[..., Iterator[pa.RecordBatch]],
    schema: str,
    order_by: str,
) -> DataFrame:
    """Call ``block_fn`` per block, with one table per buffered input and the streamed batches.

    Inputs that have the ``order_by`` column are sorted by it. Blocks with no streamed rows produce
    no output. Columns with the same name must have the same type in all inputs.
    """
    columns = [df.drop(BLOCK_COLUMN).columns for df in (*buffered_dfs, streamed_df)]
    num_buffered = len(buffered_dfs)

    def process_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        buffers = [[] for _ in range(num_buffered)]
        for batch in batches:
            starts = np.searchsorted(
                batch["_frame"].to_numpy(), np.arange(num_buffered + 1)
            )
            for i in range(num_buffered):
                buffers[i].append(batch[starts[i] : starts[i + 1]].select(columns[i]))
            if starts[num_buffered] < len(batch):
                tables = [
                    pa.Table.from_batches(buffers.pop(0)).combine_chunks()
                    for _ in range(num_buffered)
                ]
                remaining = chain([batch[starts[num_buffered] :]], batches)
                yield from block_fn(
                    *tables,
                    (chunk.select(columns[num_buffered]) for chunk in remaining),
                )

    union_df = streamed_df.withColumn("_frame", lit(num_buffered))
    for i, df in enumerate(buffered_dfs):
        union_df = union_df.unionByName(df.withColumn("_frame", lit(i)), True)
    partitioned_df = union_df.repartitionById(
        num_blocks, BLOCK_COLUMN
    ).sortWithinPartitions("_frame", order_by)
    return partitioned_df.drop(BLOCK_COLUMN).mapInArrow(process_block, schema)


def sum_weighted_vectors(
    pairs_df: DataFrame,
    vectors_df: DataFrame,
    width: int,
    *,
    of_directions: bool = False,
) -> DataFrame:
    """Return ``customer_id, vector`` with the weighted sum of each customer's article vectors.

    Articles without a vector contribute nothing. Skewed customers are aggregated in two stages,
    with the partial sums distributed across all tasks.

    :param pairs_df: materialized ``customer_id, article_id, weight``, with one row per pair.
    :param vectors_df: materialized ``article_id, vector``, with vectors of length ``width``.
    :param of_directions: L2-normalise each vector in double precision before summing.
    """

    def sum_block(
        pairs: pa.Table, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        customer_ids = pc.unique(pairs["customer_id"])
        customer_indices = pc.index_in(pairs["customer_id"], customer_ids).to_numpy()
        article_ids = pairs["article_id"].to_numpy()
        weights = pairs["weight"].to_numpy()
        sums = np.zeros((len(customer_ids), width))
        step = max(1, MAX_BLOCK_ELEMENTS // width)
        for batch in batches:
            ids, matrix = batch["article_id"].to_numpy(), to_matrix(
                batch["vector"], width, None
            )
            norms = safe_row_norms(matrix) if of_directions else np.ones(len(ids))
            starts, stops = (
                np.searchsorted(article_ids, ids, side) for side in ("left", "right")
            )
            for vector, norm, start, stop in zip(matrix, norms, starts, stops):
                for offset in range(start, stop, step):
                    chunk = slice(offset, min(offset + step, stop))
                    sums[customer_indices[chunk]] += weights[chunk, None] * (
                        vector / norm
                    )
        for chunk in split_row_blocks(*sums.shape):
            yield pa.record_batch(
                {
                    "customer_id": customer_ids[chunk],
                    "vector": to_list_array(sums[chunk]),
                }
            )

    def aggregate_in_blocks(df: DataFrame, partition_key: str) -> DataFrame:
        num_rows, num_customers = df.agg(
            count_rows(), approx_count_distinct("customer_id")
        ).first()
        num_blocks = compute_block_count(
            df.sparkSession, max(num_rows * PAIR_BYTES, num_customers * width * 8)
        )
        blocks_df = assign_blocks(df, [partition_key], num_blocks)
        replicated_df = replicate_to_blocks(
            vectors_df.select("article_id", "vector"), blocks_df, "article_id"
        )
        schema = f"customer_id {dict(df.dtypes)['customer_id']}, vector array<double>"
        return map_blocks(
            [blocks_df], replicated_df, num_blocks, sum_block, schema, "article_id"
        )

    if not (skewed_keys := find_skewed_keys(pairs_df, "customer_id")):
        return aggregate_in_blocks(pairs_df, "customer_id")
    is_skewed = col("customer_id").isin(skewed_keys)
    partial_sums_df = aggregate_in_blocks(pairs_df.filter(is_skewed), "article_id")
    skewed_sums_df = partial_sums_df.groupBy("customer_id").agg(
        vector_sum(col("vector")).alias("vector")
    )
    return aggregate_in_blocks(pairs_df.filter(~is_skewed), "customer_id").unionByName(
        skewed_sums_df
    )
