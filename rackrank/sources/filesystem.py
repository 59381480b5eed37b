"""Helpers for paths and small metadata files on any file system that Spark can resolve."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def join(base: str, *parts: str) -> str:
    """Append path segments to a local path or a URI."""
    return "/".join([str(base).rstrip("/"), *parts])


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def plain_path(uri: str) -> str:
    """Normalize a file URI reported by Spark to the format returned by :func:`qualify_path`."""
    return unquote(uri).replace(":///", ":/", 1)


def input_files(df: DataFrame) -> list[str]:
    """Return ``df.inputFiles()``, fetched from the JVM in one call instead of several per file."""
    uris = df.sparkSession._jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles())
    joined_uris = uris.mkString("\n")
    return joined_uris.split("\n") if joined_uris else []


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, path: str) -> Iterator[str]:
    """Lazily yield the entry names in a directory, or the file name if ``path`` is a file."""
    fs, hadoop_path = locate(spark, path)
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        yield entries.next().getPath().getName()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    return get_file_count_and_size(spark, path)[1]


def get_file_count_and_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the number of files at or under ``path`` and their total size in bytes."""
    fs, hadoop_path = locate(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def first_line(spark: SparkSession, path: str) -> str | None:
    """Return the first line of an optionally compressed UTF-8 file, or None if it is empty."""
    (fs, hadoop_path), jvm = locate(spark, path), spark._jvm
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        fs.getConf()
    ).getCodec(hadoop_path)
    stream = (
        codec.createInputStream(fs.open(hadoop_path)) if codec else fs.open(hadoop_path)
    )
    try:
        return jvm.java.io.BufferedReader(
            jvm.java.io.InputStreamReader(stream, "UTF-8")
        ).readLine()
    finally:
        stream.close()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its file system scheme."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_parquet_columns(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of the first data file at ``path``, including partition columns.

    With an explicit schema, Spark reads missing columns as null; without one, it runs a schema
    inference job. Reading a single footer is enough to detect missing columns.
    """
    fs, hadoop_path = locate(spark, path)
    root = fs.makeQualified(hadoop_path).toString()
    files = fs.listFiles(hadoop_path, True)
    while files.hasNext():
        file = files.next().getPath()
        relative_path = file.toString().removeprefix(root)
        if not re.search("/[._]", relative_path):
            reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
            schema = reader.readFooter(fs.getConf(), file).getFileMetaData().getSchema()
            data_columns = map(schema.getFieldName, range(schema.getFieldCount()))
            return [*data_columns, *re.findall("/([^/=]+)=", relative_path)]
    return []


def read_json(spark: SparkSession, path: str) -> dict:
    fs, hadoop_path = locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Write or overwrite a JSON file. Non-JSON types such as dates are serialized as strings."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content, indent=1, default=str).encode())
    finally:
        stream.close()


def write_json_atomic(spark: SparkSession, path: str, content: dict) -> None:
    """Atomically create a JSON file. The file must not already exist."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_json(spark, temp_path, content)
    fs, hadoop_path = locate(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        locate(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"another writer has already published {path}")


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
