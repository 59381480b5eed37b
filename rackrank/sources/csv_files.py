"""Read and write CSV files with a header, double-quoted fields and quotes escaped by doubling."""

from __future__ import annotations

import csv
import hashlib
import posixpath
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    bit_and,
    col,
    concat_ws,
    count_if,
    monotonically_increasing_id,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from rackrank.functions.calendar import parse_date
from rackrank.functions.text import named
from rackrank.operators.frames import union_all
from rackrank.operators.numbering import number_rows
from rackrank.sources import filesystem
from rackrank.sources.csv_records import read_records
from rackrank.sources.outputs import LAYOUT_METADATA_FILE, create_safe_overwrite_writer
from rackrank.sources.schemas import MissingColumnError

# By default, Spark escapes quotes with a backslash and trims fields on write.
CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

HEADER_READERS = 16

# Candidate types for schema inference, in priority order, and the regex their values must match.
TYPE_PATTERNS = {
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    "decimal(38, 0)": r"[+-]?\d+",
    "double": r"[+-]?(?:[\d.]+(?:e[+-]?\d+)?|inf|infinity)|nan",
    "date": r"\d{4}-\d\d-\d\d",
    "timestamp": r"\d{4}-\d\d-\d\d.*",
    "boolean": "true|false",
}


@dataclass(frozen=True)
class CsvLayout:
    """Files that share a header, and whether they contain multiline fields (None if unknown)."""

    paths: list[str]
    columns: list[str]
    multi_line: bool | None


def write_csv(df: DataFrame, path: str, *, sep: str = ",") -> None:
    """Write a directory of CSV files, each with a header, overwriting previous output.

    If ``df`` is sorted, file names follow its sort order. A metadata file records the header and
    whether any field is multiline, so readers do not have to inspect the data.
    """
    # Readers skip blank lines, so whitespace-only values in a single-column file must be quoted.
    quote_all = len(df.columns) == 1
    row_text = concat_ws(
        "", *(named(name) for name, dtype in df.dtypes if dtype == "string")
    )
    observation = Observation()
    observed_df = df.observe(
        observation,
        count_if(row_text.contains("\n") | row_text.contains("\r")).alias("n"),
    )
    writer = create_safe_overwrite_writer(observed_df, path)
    writer.options(**CSV_OPTIONS, sep=sep, emptyValue="", quoteAll=quote_all).csv(path)
    metadata = {"columns": df.columns, "multi_line": bool(observation.get["n"])}
    metadata["files"] = _hash_file_names(_list_files(df.sparkSession, path))
    filesystem.write_json(
        df.sparkSession, filesystem.join(path, LAYOUT_METADATA_FILE), metadata
    )


def read_fields(
    spark: SparkSession, layout: CsvLayout, *, sep: str = ",", with_place: bool = False
) -> DataFrame:
    """Read the files in ``layout`` as string columns in a single scan. Empty fields become null.

    :param with_place: add ``_place``, a sort key of file name and then position within the file.
    """
    options = {**CSV_OPTIONS, "sep": sep}
    if layout.multi_line is None:
        df = read_records(spark, layout.paths, len(layout.columns), options)
        df = df.toDF(*layout.columns, "_place")
        return df if with_place else df.drop("_place")
    schema = StructType([StructField(name, StringType()) for name in layout.columns])
    reader = spark.read.schema(schema).options(**options)
    df = reader.options(multiLine=layout.multi_line, enforceSchema=False).csv(
        layout.paths
    )
    sort_key = (
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    return df.withColumn("_place", struct(*sort_key)) if with_place else df


def find_layouts(
    spark: SparkSession, path: str, *, sep: str = ",", multi_line: bool | None = None
) -> list[CsvLayout]:
    """Group the files at ``path`` by their header.

    The header and multiline flag come from the :func:`write_csv` metadata if it matches the files.
    Otherwise, only the first line of each file is read and the caller's ``multi_line`` is used.
    """
    files = _list_files(spark, path)
    metadata_path = filesystem.join(path, LAYOUT_METADATA_FILE)
    metadata = (
        filesystem.read_json(spark, metadata_path)
        if filesystem.exists(spark, metadata_path)
        else {}
    )
    if files and metadata.get("files") == _hash_file_names(files):
        return [CsvLayout([str(path)], metadata["columns"], metadata["multi_line"])]

    paths_by_header: dict[str, list[str]] = {}
    with ThreadPoolExecutor(HEADER_READERS) as pool:
        for file, header in zip(
            files, pool.map(partial(filesystem.first_line, spark), files)
        ):
            if header is not None:
                paths = paths_by_header.setdefault(header.removeprefix("\ufeff"), [])
                paths.append(filesystem.escape_glob(file))
    return [
        CsvLayout(paths, _split_header(header, sep), multi_line)
        for header, paths in paths_by_header.items()
    ]


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    *,
    sep: str = ",",
    position: str | None = None,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read columns by case-insensitive header name, regardless of their order in each file.

    :param types: the columns to read and their SQL types. By default, all columns are read as
        strings. A missing column or a value that cannot be cast to its type raises an error.
    :param position: a column in ``types`` that may be missing from the files. If so, it is filled
        with each record's zero-based row number, with files ordered by name.
    :param multi_line: whether fields may span lines, if known. False reads the files directly, and
        True does so without splitting them. None parses them once into the scratch directory.
    """
    layouts = find_layouts(spark, path, sep=sep, multi_line=multi_line)
    if not layouts:
        raise FileNotFoundError(f"{path} holds no CSV file with a header")
    types = dict(types or dict.fromkeys(layouts[0].columns, "string"))
    add_row_number = position in types and all(
        _find_missing_columns([position], layout) for layout in layouts
    )
    source_types = {
        name: dtype
        for name, dtype in types.items()
        if not (add_row_number and name == position)
    }

    columns = [
        _cast_field(named(name), dtype).alias(name)
        for name, dtype in source_types.items()
    ]
    if add_row_number:
        columns.append(col("_place"))
    dfs = []
    for layout in layouts:
        if missing := _find_missing_columns(source_types, layout):
            raise MissingColumnError(layout.paths[0], missing)
        dfs.append(
            read_fields(spark, layout, sep=sep, with_place=add_row_number).select(
                *columns
            )
        )
    records_df = union_all(dfs)
    if add_row_number:
        records_df = number_rows(records_df, ["_place"], position)
    return records_df.select(*map(named, types))


def read_csv_inferred(
    spark: SparkSession, path: str, *, sep: str = ",", multi_line: bool | None = None
) -> DataFrame:
    """Read each column as the first ``TYPE_PATTERNS`` type matching all its values, or as string.

    Leading zeros are lost. The files are scanned once, or twice if ``multi_line`` is known.
    """
    raw_df = read_csv(spark, path, sep=sep, multi_line=multi_line)
    candidate_types = list(TYPE_PATTERNS)

    def build_type_mask(field: Column) -> Column:
        flags = (
            when(
                field.rlike(rf"(?i)\A(?:{pattern})\z")
                & field.try_cast(dtype).isNotNull(),
                1 << bit,
            )
            for bit, (dtype, pattern) in enumerate(TYPE_PATTERNS.items())
        )
        return bit_and(
            when(field.isNotNull(), sum(flag.otherwise(0) for flag in flags))
        )

    type_masks = raw_df.agg(
        *(build_type_mask(named(name)) for name in raw_df.columns)
    ).first()
    types = (
        candidate_types[(mask & -mask).bit_length() - 1] if mask else "string"
        for mask in type_masks
    )
    return raw_df.select(
        *(
            named(name).cast(dtype).alias(name)
            for name, dtype in zip(raw_df.columns, types)
        )
    )


def _list_files(spark: SparkSession, path: str) -> list[str]:
    return sorted(map(filesystem.plain_path, spark.read.text(str(path)).inputFiles()))


def _hash_file_names(files: Sequence[str]) -> str:
    return hashlib.sha256("/".join(map(posixpath.basename, files)).encode()).hexdigest()


def _split_header(header: str, sep: str) -> list[str]:
    return next(csv.reader([header], delimiter=sep))


def _cast_field(field: Column, dtype: str) -> Column:
    return parse_date(field) if dtype == "date" else field.cast(dtype)


def _find_missing_columns(names: Iterable[str], layout: CsvLayout) -> list[str]:
    header_columns = {column.lower() for column in layout.columns}
    return [name for name in names if name.lower() not in header_columns]
