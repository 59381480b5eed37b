"""Batch and streaming readers for the source tables."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from rackrank.sources import filesystem
from rackrank.sources.csv_files import read_csv
from rackrank.sources.image_folder import read_binary_files
from rackrank.sources.interaction_files import read_as_purchases
from rackrank.sources.schemas import EMBEDDING_WIDTH, TABLES, MissingColumnError, to_ddl
from rackrank.sources.wide_tables import columns_to_arrays, get_wide_column_types

IMAGE_FOLDER = "images"
INTERACTION_SUFFIX = ".inter"

# By default, a file stream ignores new files that are over a week older than the newest one.
MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class TablePaths:
    """Source table locations: a data directory, with optional per-table overrides in ``paths``.

    Every job accepts an instance as its ``data_dir``. A table resolves to ``<name>.parquet``, then
    ``<name>.csv``, each a file or a directory; images may be in an ``images`` directory.
    ``headers`` maps column names to CSV header names where they differ. ``multi_line`` declares
    whether CSV fields may span lines; setting it lets the files be read in place.
    """

    folder: str
    paths: Mapping[str, str] = field(default_factory=dict)
    headers: Mapping[str, str] = field(default_factory=dict)
    multi_line: bool | None = None

    def __post_init__(self):
        columns = {
            column for column_types in TABLES.values() for column in column_types
        }
        if unknown := [
            *self.paths.keys() - TABLES.keys(),
            *self.headers.keys() - columns,
        ]:
            raise ValueError(f"no source table or column is named {', '.join(unknown)}")

    @classmethod
    def of(cls, data_dir: str | TablePaths) -> TablePaths:
        return data_dir if isinstance(data_dir, cls) else cls(str(data_dir))

    def locate(self, spark: SparkSession, name: str) -> str:
        if name in self.paths:
            return str(self.paths[name]).rstrip("/")
        candidates = [
            f"{name}.parquet",
            IMAGE_FOLDER if name == "article_images" else f"{name}.csv",
        ]
        for path in (
            filesystem.join(self.folder, candidate) for candidate in candidates
        ):
            if filesystem.exists(spark, path):
                return path
        raise FileNotFoundError(
            f"{self.folder} holds neither {' nor '.join(candidates)}"
        )


def is_csv(path: str) -> bool:
    return ".csv" in posixpath.basename(path)


def read_table(
    spark: SparkSession,
    data_dir: str | TablePaths,
    name: str,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Read ``columns`` (default: all) from a source table, using their declared types.

    CSV rows are numbered in file order if there is no ``row_no`` column. CSV embeddings have one
    column per dimension. A purchases path ending in ``.inter`` is read as interaction files.
    """
    column_types = {column: TABLES[name][column] for column in columns or TABLES[name]}
    sources = TablePaths.of(data_dir)
    path = sources.locate(spark, name)
    if is_csv(path) and name == "article_vectors":
        wide_df = read_csv(
            spark,
            path,
            get_wide_column_types(EMBEDDING_WIDTH),
            multi_line=sources.multi_line,
        )
        return wide_df.select(
            "article_id", *columns_to_arrays("vec", EMBEDDING_WIDTH)
        ).select(*column_types)
    if is_csv(path):
        csv_types = {
            sources.headers.get(column, column): dtype
            for column, dtype in column_types.items()
        }
        csv_df = read_csv(
            spark, path, csv_types, position="row_no", multi_line=sources.multi_line
        )
        # A customer record always has an ID, so read an empty field as an empty string, not null.
        non_null_columns = (
            ["customer_id"]
            if name == "customers" and "customer_id" in column_types
            else []
        )
        return csv_df.toDF(*column_types).fillna("", non_null_columns)
    if name == "purchases" and path.endswith(INTERACTION_SUFFIX):
        return read_as_purchases(spark, path, column_types)
    if name == "article_images" and posixpath.basename(path) == IMAGE_FOLDER:
        return read_binary_files(
            spark, posixpath.dirname(path), below=IMAGE_FOLDER
        ).select(*column_types)
    file_columns = [
        column.lower()
        for column in filesystem.read_parquet_columns(spark, path) or column_types
    ]
    if missing := [column for column in column_types if column not in file_columns]:
        raise MissingColumnError(path, missing)
    return spark.read.schema(to_ddl(column_types)).parquet(path).select(*column_types)


def stream_table(
    spark: SparkSession,
    data_dir: str | TablePaths,
    name: str,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet table as a file stream, using its declared schema."""
    reader = spark.readStream.schema(to_ddl(TABLES[name])).option(
        "maxFileAge", MAX_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source needs a directory or a glob; the braces turn a single file path into a glob.
    parent_dir, basename = posixpath.split(TablePaths.of(data_dir).locate(spark, name))
    return reader.parquet(posixpath.join(parent_dir, f"{{{basename}}}"))
