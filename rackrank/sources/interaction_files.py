"""Read and write interaction files, the tab-separated format used by recommender training tools.

Each header field is ``name:type``. The types are ``token`` (string), ``float``, and their
space-separated sequences ``token_seq`` and ``float_seq``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_join, coalesce, col, split, transform

from rackrank.functions.calendar import epoch_seconds_to_date
from rackrank.functions.text import named, plain_decimal
from rackrank.operators.frames import union_all
from rackrank.sources.csv_files import find_layouts, read_csv, read_fields, write_csv
from rackrank.sources.schemas import MissingColumnError

INTERACTION_FIELDS = {"customer_id": "token", "article_id": "token", "t_dat": "float"}


def write_interactions(
    df: DataFrame, path: str, fields: Mapping[str, str] = INTERACTION_FIELDS
) -> None:
    """Write the ``fields`` of ``df``, preserving row order and overwriting previous output."""
    columns = [
        _format_field(named(name), field_type).alias(f"{name}:{field_type}")
        for name, field_type in fields.items()
    ]
    write_csv(df.select(*columns), path, sep="\t")


def read_interactions(
    spark: SparkSession, path: str, required: Sequence[str] = tuple(INTERACTION_FIELDS)
) -> DataFrame:
    """Read all fields using the header's names and types. The ``required`` fields must exist."""
    dfs = []
    for layout in find_layouts(spark, path, sep="\t"):
        field_specs = {field: field.rpartition(":")[::2] for field in layout.columns}
        names = [name for name, _ in field_specs.values()]
        if missing := [name for name in required if name not in names]:
            raise MissingColumnError(layout.paths[0], missing)
        raw_df = read_fields(spark, layout, sep="\t")
        columns = [
            _parse_field(named(field), field_type).alias(name)
            for field, (name, field_type) in field_specs.items()
        ]
        dfs.append(raw_df.select(*columns))
    if not dfs:
        raise MissingColumnError(path, list(required))
    return union_all(dfs)


def read_as_purchases(
    spark: SparkSession, path: str, types: Mapping[str, str]
) -> DataFrame:
    """Read interactions into the purchase schema ``types``, with ``row_no`` in file order."""
    source_types = {}
    for name, dtype in types.items():
        if dtype in ("date", "double"):
            source_types[f"{name}:float"] = "double"
        else:
            source_types[name if name == "row_no" else f"{name}:token"] = dtype
    records_df = read_csv(spark, path, source_types, sep="\t", position="row_no").toDF(
        *types
    )
    date_columns = [name for name, dtype in types.items() if dtype == "date"]
    return records_df.withColumns(
        {name: epoch_seconds_to_date(col(name)) for name in date_columns}
    )


def _format_field(value: Column, field_type: str) -> Column:
    if field_type.endswith("_seq"):
        element_type = field_type.removesuffix("_seq")
        return array_join(
            transform(value, lambda x: _format_field(x, element_type)), " "
        )
    return (
        plain_decimal(value)
        if _sql_type(field_type) == "double"
        else value.cast("string")
    )


def _parse_field(text: Column, field_type: str) -> Column:
    if field_type.endswith("_seq"):
        elements = coalesce(split(text, " "), array().cast("array<string>"))
        return elements.cast(f"array<{_sql_type(field_type.removesuffix('_seq'))}>")
    return text.cast(_sql_type(field_type))


def _sql_type(field_type: str) -> str:
    if field_type not in ("token", "float"):
        raise ValueError(f"unknown interaction field type {field_type!r}")
    return "string" if field_type == "token" else "double"
