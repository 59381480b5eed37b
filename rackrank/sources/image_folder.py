"""Product photo directories as tables of ``image_path``, ``modified_at`` and ``image_bytes``.

Files are listed and read by Spark's ``binaryFile`` source, which skips hidden files and cannot open
names containing a colon. A PyArrow fallback searches for those only if the directory contains any.

``binaryFile`` also collects every file name on the driver, so directories with more than
``PHOTOS_PER_READ`` files use the fallback for all files, listing and reading them on the executors.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_trunc, lit, substr, timestamp_micros, when

from rackrank.functions.numbers import total
from rackrank.operators.frames import union_all
from rackrank.operators.partitioning import repartition_evenly
from rackrank.session import PHOTOS_PER_READ
from rackrank.sources import filesystem
from rackrank.sources.scratch import materialize

IGNORED_PATH_PATTERN = r"(?:^|/)[._]|:|\._COPYING_(?:/|$)"

FILES_PER_TASK = 10_000
FOLDERS_PER_TASK = 16
FILES_PER_BATCH = 64


def read_binary_files(
    spark: SparkSession, root: str, *, below: str = "", suffix: str = ""
) -> DataFrame:
    """Recursively read the non-empty files under ``root/below`` whose names end in ``suffix``.

    Paths are relative to ``root``. If the sizes of the files that Spark lists add up to the
    directory size, none were skipped and the fallback is not needed.
    """
    prefix = filesystem.join(filesystem.qualify_path(spark, root), "")
    path, (file_count, total_bytes) = col(
        "image_path"
    ), filesystem.get_file_count_and_size(spark, prefix + below)
    if file_count > PHOTOS_PER_READ.get(spark) and _is_readable_by_executors(
        spark, root
    ):
        # Match the millisecond precision that binaryFile returns for small directories.
        truncated_mtime = date_trunc("millisecond", "modified_at")
        mtime = when(path.rlike(IGNORED_PATH_PATTERN), col("modified_at")).otherwise(
            truncated_mtime
        )
        files_df = _list_files_distributed(spark, root, below).filter(
            path.endswith(suffix)
        )
        return _load_file_contents(files_df.withColumn("modified_at", mtime), root)

    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    raw_df = reader.load(filesystem.escape_glob(prefix + below))
    images_df = raw_df.filter(~col("_metadata.file_name").rlike(":|%3A")).select(
        substr("path", lit(len(prefix) + 1)).alias("image_path"),
        col("modificationTime").alias("modified_at"),
        col("content").alias("image_bytes"),
        "length",
    )
    images_df = images_df.filter(
        (col("length") > 0) & ~path.rlike(IGNORED_PATH_PATTERN)
    )
    (listed_bytes,) = images_df.agg(total("length")).first()
    images_df = images_df.filter(col("_metadata.file_name").endswith(suffix)).drop(
        "length"
    )
    if listed_bytes == total_bytes:
        return images_df
    skipped_df = _list_files_distributed(
        spark, root, below, IGNORED_PATH_PATTERN
    ).filter(path.endswith(suffix))
    return images_df.unionByName(_load_file_contents(skipped_df, root))


def _is_readable_by_executors(spark: SparkSession, root: str) -> bool:
    """Return whether PyArrow can access ``root``. Some file systems are only supported by Spark."""
    try:
        fs, base = FileSystem.from_uri(_to_arrow_uri(spark, root))
        return fs.get_file_info(base).type == FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def _list_files_distributed(
    spark: SparkSession, root: str, below: str, pattern: str = ""
) -> DataFrame:
    """List ``image_path, modified_at`` for files matching ``pattern``, searching breadth-first."""
    uri = _to_arrow_uri(spark, root)

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = FileSystem.from_uri(uri)
        for batch in batches:
            for folder in batch["path"].to_pylist():
                entries = [
                    {
                        "path": path,
                        "is_file": info.is_file,
                        "micros": (info.mtime_ns or 0) // 1000,
                    }
                    for info in fs.get_file_info(
                        FileSelector(posixpath.join(base, folder))
                    )
                    for path in [posixpath.join(folder, info.base_name)]
                    if not info.is_file or (info.size and re.search(pattern, path))
                ]
                if entries:
                    yield pa.RecordBatch.from_pylist(entries)

    schema = "path string, is_file boolean, micros bigint"
    level_dfs = []
    folders_df = spark.range(1).select(lit(below).alias("path"))
    folder_count = 1
    while folder_count:
        listing_df = repartition_evenly(
            folders_df, folder_count, FOLDERS_PER_TASK
        ).mapInArrow(list_folders, schema)
        level_dfs.append(materialize(listing_df))
        folders_df = level_dfs[-1].filter("NOT is_file").select("path")
        folder_count = folders_df.count()
    files_df = union_all(level_dfs).filter("is_file")
    return files_df.select(
        col("path").alias("image_path"), timestamp_micros("micros").alias("modified_at")
    )


def _load_file_contents(files_df: DataFrame, root: str) -> DataFrame:
    uri = _to_arrow_uri(files_df.sparkSession, root)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = FileSystem.from_uri(uri)
        for batch in batches:
            for start in range(0, batch.num_rows, FILES_PER_BATCH):
                chunk = batch.slice(start, FILES_PER_BATCH)
                contents = []
                for path in chunk["image_path"].to_pylist():
                    with fs.open_input_file(posixpath.join(base, path)) as file:
                        contents.append(file.read())
                yield chunk.append_column(
                    "image_bytes", pa.array(contents, pa.binary())
                )

    paths_df = repartition_evenly(
        files_df.select("image_path", "modified_at"), files_df.count(), FILES_PER_TASK
    )
    return paths_df.mapInArrow(
        read_files, "image_path string, modified_at timestamp, image_bytes binary"
    )


def write_image_folder(images_df: DataFrame, root: str) -> None:
    """Write each row's ``image_bytes`` to ``root/image_path``. Retries overwrite the files."""
    spark = images_df.sparkSession
    uri = _to_arrow_uri(spark, root)
    root_fs, root_path = FileSystem.from_uri(uri)
    root_fs.create_dir(root_path)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = FileSystem.from_uri(uri)
        for batch in batches:
            for path, content in zip(
                batch["image_path"].to_pylist(), batch["image_bytes"]
            ):
                if path.startswith("/") or ".." in path.split("/"):
                    raise ValueError(f"{path!r} points outside the photo folder")
                output_path = posixpath.join(base, path)
                fs.create_dir(posixpath.dirname(output_path))
                with fs.open_output_stream(output_path, compression=None) as file:
                    file.write(content.as_buffer())
            yield batch.select(["image_path"])

    written_df = images_df.select("image_path", "image_bytes").mapInArrow(
        write_files, "image_path string"
    )
    written_df.write.format("noop").mode("append").save()


def _to_arrow_uri(spark: SparkSession, path: str) -> str:
    scheme, rest = filesystem.qualify_path(spark, path).split(":", 1)
    scheme = {"s3a": "s3", "s3n": "s3"}.get(scheme, scheme)
    return f"{scheme}:{'' if rest.startswith('//') else '//'}{quote(rest, safe='/:@')}"
