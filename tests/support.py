"""Helpers for building small test datasets and comparing results."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rackrank.sources.schemas import TABLES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}

TUESDAY = dt.date(2020, 9, 22)


def get_sample_data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def day(days_back: int) -> dt.date:
    return TUESDAY - dt.timedelta(days=days_back)


def to_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow source table. Omitted fields are null, and ``row_no`` increases with gaps."""
    schema = pa.schema(
        [(column, ARROW_TYPES[dtype]) for column, dtype in TABLES[name].items()]
    )
    numbered_rows = [{"row_no": 3 * index + 5, **row} for index, row in enumerate(rows)]
    return pa.Table.from_pylist(numbered_rows, schema)


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all source tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def purchases(*rows: tuple) -> list[dict]:
    """Build purchase records from ``(date, customer_id, article_id[, price])`` tuples."""
    return [
        dict(zip(("t_dat", "customer_id", "article_id", "price"), row)) for row in rows
    ]


def make_jpeg(spark: SparkSession, grey: bool = False) -> bytes:
    """Create a 96 x 64 JPEG, red on the left and blue on the right, optionally in greyscale."""
    jvm = spark._jvm
    image = jvm.java.awt.image.BufferedImage(96, 64, 10 if grey else 1)
    stream = jvm.java.io.ByteArrayOutputStream()
    row = spark.sparkContext._gateway.new_array(jvm.int, 96)
    row[:] = [0xFF0000] * 48 + [0x0000FF] * 48
    image.setRGB(0, 0, 96, 64, row, 0, 0)
    jvm.javax.imageio.ImageIO.write(image, "jpg", stream)
    return bytes(stream.toByteArray())


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def load_timelines(data_dir: str) -> dict[str, list[int]]:
    """Return each customer's purchased article IDs in chronological order."""
    fields = ("t_dat", "row_no", "customer_id", "article_id")
    rows = [
        tuple(row[name] for name in fields)
        for row in read_table_rows(data_dir, "purchases")
    ]
    result: dict[str, list[int]] = {}
    for _, _, customer_id, article_id in sorted(row for row in rows if None not in row):
        result.setdefault(customer_id, []).append(article_id)
    return result


def load_valid_vectors(
    data_dir: str, table: str, column: str, dim: int
) -> dict[int, np.ndarray]:
    """Return the vectors of length ``dim`` with only finite values, keyed by article ID."""
    rows = read_table_rows(data_dir, table)
    vectors = {row["article_id"]: np.array(row[column] or [], float) for row in rows}
    return {n: v for n, v in vectors.items() if len(v) == dim and np.isfinite(v).all()}


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect(
        config={"memory_limit": "4GB", "temp_directory": ""}
    ) as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(query).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, sorted with floating-point columns last in the sort key."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = list(zip(*(column.to_pylist() for column in table.columns)))
    is_float = [
        "float" in str(dtype) or "double" in str(dtype) for dtype in table.schema.types
    ]
    column_order = sorted(range(len(is_float)), key=is_float.__getitem__)
    return sorted(
        rows, key=lambda row: [(row[n] is not None, row[n]) for n in column_order]
    )


def close(left, right, tolerance: float = 1e-9) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(
            close(*pair, tolerance) for pair in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float | int):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, column types and rows match, ignoring row order."""
    actual, expected = (
        x.toArrow() if isinstance(x, DataFrame) else x for x in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected), (
        _get_column_types(actual),
        _get_column_types(expected),
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert actual_row == expected_row or close(actual_row, expected_row), (
            actual_row,
            expected_row,
        )


def read_report(output_dir: Path) -> dict:
    return json.loads((output_dir / "report.json").read_text())


def read_part_file_lines(output_dir: Path) -> list[list[str]]:
    """Read the lines of each CSV part file, in filename order."""
    return [path.read_text().splitlines() for path in sorted(output_dir.glob("part-*"))]


def with_settings(spark: SparkSession, overrides: Mapping[str, object]) -> SparkSession:
    """Clone the session and apply config overrides, leaving the original session unchanged."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in overrides.items():
        session.conf.set(key, str(value))
    return session


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        return f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype)

    return [(field.name, format_type(field.type)) for field in table.schema]
