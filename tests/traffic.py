"""Helpers for measuring shuffle volume from Spark's stage metrics."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession

from rackrank.session import MODEL_BROADCAST_BYTES
from tests.support import with_settings

# Simulate tables that are too large to broadcast.
NO_BROADCAST_SETTINGS = {
    MODEL_BROADCAST_BYTES.key: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.autoBroadcastJoinThreshold": -1,
}


class ShuffleMetrics(NamedTuple):
    result: object
    shuffled_bytes: int
    shuffled_rows: int


def with_broadcast_disabled(spark: SparkSession, **settings: object) -> SparkSession:
    return with_settings(spark, NO_BROADCAST_SETTINGS | settings)


def measure_shuffle(
    spark: SparkSession, action: Callable[[], object]
) -> ShuffleMetrics:
    """Run ``action`` and measure its shuffle writes, ignoring other threads' jobs in the session."""
    context = spark.sparkContext
    job_group = uuid.uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    tracker = context.statusTracker()
    status_store = context._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in {sid for job in jobs for sid in job.stageIds}
    ]
    assert stages
    return ShuffleMetrics(
        result,
        sum(stage.shuffleWriteBytes() for stage in stages),
        sum(stage.shuffleWriteRecords() for stage in stages),
    )


def write_purchase_log(
    spark: SparkSession,
    output_dir: Path,
    num_rows: int,
    num_customers: int,
    article_expr: str,
) -> str:
    """Write a synthetic purchase log with round-robin customers and realistically long hashed IDs."""
    purchases_df = spark.range(num_rows, numPartitions=1).selectExpr(
        "id AS row_no",
        "date_sub(DATE '2020-09-22', int(pmod(hash(id), 21))) AS t_dat",
        f"sha2(string(id % {num_customers}), 256) AS customer_id",
        f"bigint({article_expr}) AS article_id",
        "1d AS price",
    )
    purchases_df.write.parquet(str(output_dir / "purchases.parquet"))
    return str(output_dir)
