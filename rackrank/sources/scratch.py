"""Intermediate results, written to shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from rackrank.session import is_local
from rackrank.sources import filesystem
from rackrank.sources.outputs import store

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Cleanup callbacks to run when the caller's innermost scratch_scope() exits.
_scope: ContextVar[ExitStack] = ContextVar("scope")


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch directory configured by ``spark.checkpoint.dir``.

    If it is unset, a local session falls back to a temporary directory that is deleted at process
    exit. On a cluster the setting is required, as a directory shared by all nodes cannot be inferred.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = _get_temp_folder()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's scratch directory."""
    app_dir = f"rackrank-{spark.sparkContext.applicationId}"
    return filesystem.join(
        get_scratch_root(spark), app_dir, f"{prefix}-{uuid.uuid4().hex}"
    )


def new_scoped_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a :func:`new_scratch_path` that is deleted when the :func:`scratch_scope` exits."""
    path = new_scratch_path(spark, prefix)
    _register_cleanup(_delete_folder, spark, path)
    return path


def broadcast_in_scope(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast ``value`` until the :func:`scratch_scope` exits. The caller must check its size."""
    broadcast_var = spark.sparkContext.broadcast(value)
    _register_cleanup(broadcast_var.destroy)
    return broadcast_var


def cache_in_scope(df: DataFrame) -> DataFrame:
    """Cache ``df`` with its current partitioning until the :func:`scratch_scope` exits.

    Partitions are recomputed after executor loss, so derive ``df`` from a materialized table.
    """
    df.persist().count()
    _register_cleanup(df.unpersist)
    return df


def materialize(df: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Compute ``df`` once and truncate its lineage. Unlike a cache, this survives executor loss.

    Parquet allows column pruning and gives the planner accurate size statistics, so only small
    tables are broadcast. However, it encodes arrays element by element, so DataFrames with
    embeddings use a reliable checkpoint, which copies whole rows. ``options`` are passed to the
    Parquet writer.
    """
    path = new_scoped_scratch_path(df.sparkSession, "step")
    if any(dtype in ("array<float>", "array<double>") for _, dtype in df.dtypes):
        checkpointed_df = _drop_size_estimate(df).checkpoint()
        checkpoint_path = (
            checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
        _register_cleanup(_delete_folder, df.sparkSession, checkpoint_path)
        return checkpointed_df
    return store(df, path, options)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, release the intermediate tables and broadcast variables created in the block.

    DataFrames built in the block may depend on them, so write any results before it exits. Fails
    fast, before any stage runs, on a cluster with no shared directory configured.
    """
    get_scratch_root(spark)
    with ExitStack() as stack:
        stack.callback(_scope.reset, _scope.set(stack))
        yield


class IterationCheckpointer:
    """Retains only the latest result of an iterative computation in scratch storage."""

    def __init__(self):
        self._latest = ExitStack()
        _register_cleanup(lambda: self._latest.close())

    @contextmanager
    def next_version(self) -> Iterator[None]:
        """Release the previous iteration's resources once the block has stored its result."""
        with ExitStack() as stack:
            token = _scope.set(stack)
            try:
                yield
            finally:
                _scope.reset(token)
            previous_stack, self._latest = self._latest, stack.pop_all()
        previous_stack.close()


def _register_cleanup(callback: Callable, *args) -> None:
    if stack := _scope.get(None):
        stack.callback(callback, *args)


def _delete_folder(spark: SparkSession, own_folder: str) -> None:
    fs, path = filesystem.locate(spark, own_folder)
    fs.delete(path, True)


def _get_temp_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="rackrank-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def _drop_size_estimate(df: DataFrame) -> DataFrame:
    """Return the same rows without the planner's size estimate.

    The estimate counts an array as one element and carries over to a checkpoint, so a huge
    embedding table could be broadcast. A union with an RDD, even an empty one, has unknown size.
    """
    spark = df.sparkSession
    return df.union(spark.createDataFrame(spark.sparkContext.emptyRDD(), df.schema))
