"""Spark session setup and library configuration."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import suppress
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer Spark setting that limits how much data a single task or node holds."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Groups with more rows than this are split across tasks before sorting.
HEAVY_GROUP_ROWS = Setting("spark.rackrank.heavyGroupRows", 100_000)

# If an ID is paired with more IDs than this, its factor model sums are computed in multiple tasks.
FACTOR_PARTNERS = Setting("spark.rackrank.factorPartners", 1_000_000)

# Maximum number of IDs to broadcast when filtering rows by ID without a shuffle.
BROADCAST_IDS = Setting("spark.rackrank.broadcastIds", 1_000_000)

# Maximum number of photos selected by article ID in one scan. Larger sets use multiple scans.
PHOTOS_PER_READ = Setting("spark.rackrank.photosPerRead", 100_000)

# Maximum size of a model or vector table to broadcast. Larger ones use a shuffle join.
MODEL_BROADCAST_BYTES = Setting("spark.rackrank.modelBroadcastBytes", 128 << 20)

# Approximate per-task size of a block of customers and the articles they reference.
BLOCK_BYTES = Setting("spark.rackrank.blockBytes", 128 << 20)

# Maximum vector data per task for each side of a shuffle-based vector search.
SEARCH_TILE_BYTES = Setting("spark.rackrank.searchTileBytes", 32 << 20)

# Maximum total size of the centroids, since every vector search task holds all of them.
CENTROID_BYTES = Setting("spark.rackrank.centroidBytes", 64 << 20)

# Number of hash buckets in a new keyed table. Each is read and compacted independently.
TABLE_BUCKETS = Setting("spark.rackrank.tableBuckets", 16)

# Number of hash buckets (state store rows) for a new stream's keys. Each bucket that a micro-batch
# touches costs one Python call and a rewrite of that row.
STATE_BUCKETS = Setting("spark.rackrank.stateBuckets", 16_384)

# Without the second setting, Spark leaves a skewed join key in one task whenever the next operator
# could reuse the join's partitioning.
SKEW_JOIN_CONF = {
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Arrow batches default to at most 10,000 rows or 64 MB. With full-text columns, every running task
# holds that much off-heap memory in both the executor and the Python worker.
TEXT_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20)}

RECOMMENDED_CONF = {
    **SKEW_JOIN_CONF,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``conf``."""
    builder = SparkSession.builder.appName("rackrank").config(
        map={**RECOMMENDED_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session_without_codegen(spark: SparkSession) -> SparkSession:
    """Return a copy of ``spark`` with expression codegen disabled, leaving the original unchanged.

    File sources regenerate code for every file. For single-row files, this takes longer than the
    read itself.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Static configs cannot be set at runtime, but already apply to every session.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    session.conf.set("spark.sql.codegen.factoryMode", "NO_CODEGEN")
    return session


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def enable_skew_handling(spark: SparkSession) -> None:
    """Enable skew join optimization on an existing session, preserving explicit settings."""
    _set_conf_defaults(spark, SKEW_JOIN_CONF)


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit."""
    _set_conf_defaults(spark, TEXT_BATCH_CONF)


def _set_conf_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
