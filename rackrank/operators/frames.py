"""Helpers for building and combining DataFrames and running Spark jobs concurrently."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial, reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

MAX_CONCURRENT_STEPS = 8


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows."""
    return reduce(DataFrame.unionByName, dfs)


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which avoids starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently, so one step's final tasks don't leave cores idle."""
    # Each step gets its own copy of the job group and other thread-local Spark properties.
    steps = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [pool.submit(copy_context().run, step) for step in steps]
        return [future.result() for future in futures]


def overlapping(
    spark: SparkSession,
    steps: Sequence[Callable[[Callable[[], object]], Result]],
    max_workers: int,
) -> Result:
    """Start ``steps`` in order, up to ``max_workers`` at a time, and return the last one's result.

    Each step receives a callback that blocks until the previous step ends and raises if it failed.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = deque()
        for step in steps:
            if len(futures) == max_workers:
                futures.popleft().result()
            task = partial(step, futures[-1].result if futures else lambda: None)
            futures.append(
                pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
            )
        return futures[-1].result()
