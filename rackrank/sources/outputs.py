"""Safely overwrite a job's previous output without deleting inputs or unrelated files."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import islice

from pyspark.sql import DataFrame, DataFrameWriter

from rackrank.sources import filesystem

LAYOUT_METADATA_FILE = "_layout.json"

# File name prefixes that identify a Spark output directory, and how many names to check.
OUTPUT_PREFIXES = (
    "part-",
    "_SUCCESS",
    "_temporary",
    "spark-staging-",
    LAYOUT_METADATA_FILE,
)
MAX_NAMES_TO_CHECK = 20


def create_safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites ``path`` only if it is Spark output not read by ``df``.

    Spark's overwrite mode clears the target directory first, regardless of its contents.
    """
    spark = df.sparkSession
    if not filesystem.exists(spark, path):
        return df.write
    names = islice(filesystem.list_names(spark, path), MAX_NAMES_TO_CHECK)
    if not all(name.removeprefix(".").startswith(OUTPUT_PREFIXES) for name in names):
        raise FileExistsError(f"{path} holds something other than earlier output")
    if any(check_inputs_under_folder(df, path)):
        raise FileExistsError(f"{path} is an input of what would replace it")
    return df.write.mode("overwrite")


def check_inputs_under_folder(df: DataFrame, folder: str) -> list[bool]:
    """Return one flag per input file of ``df``, indicating whether it is under ``folder``."""
    prefix = filesystem.join(filesystem.qualify_path(df.sparkSession, folder), "")
    return [filesystem.plain_path(uri).startswith(prefix) for uri in df.inputFiles()]


def store(
    df: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``df`` as Parquet, overwriting previous output, and read it back."""
    create_safe_overwrite_writer(df, path).options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
