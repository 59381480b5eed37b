"""Read corpus tables from a data directory and load the associated tokenizer files."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rackrank.session import enable_skew_handling
from rackrank.sources import filesystem
from rackrank.sources.scratch import broadcast_in_scope

# Tables below this size with only a few files are repartitioned across all cores after reading.
SMALL_TABLE_BYTES = 256 << 20

MAX_VOCABULARY_BYTES = 64 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name``, repartitioning only if it would leave most cores idle."""
    enable_skew_handling(spark)
    path = filesystem.join(data_dir, f"{name}.parquet")
    df = spark.read.parquet(path)
    fs, hadoop_path = filesystem.locate(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    n_cores = spark.sparkContext.defaultParallelism
    is_small = (
        2 * summary.getFileCount() < n_cores and summary.getLength() < SMALL_TABLE_BYTES
    )
    return df.repartition(n_cores) if is_small else df


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``doc_id`` and ``text`` columns of the documents table."""
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary_file(path: str) -> bytes:
    """Read a local vocabulary file, raising ``ValueError`` if it is too large to broadcast."""
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    return Path(path).read_bytes()


def cache_per_worker(spark: SparkSession, value: object, factory: Callable) -> Callable:
    """Return a getter that builds ``factory(value)`` once per Python worker, for all its tasks."""
    broadcast = broadcast_in_scope(spark, {"value": value})

    def get_or_create():
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["value"])
        return cache["built"]

    return get_or_create
