"""Wide interchange format for embeddings: ``image_0``, ``image_1``... and ``detail_desc_0``..."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Column name prefix for each embedding modality.
COLUMN_PREFIXES = {"image": "image", "text": "detail_desc"}

# Embedding values rarely repeat, and dictionary-encoding a thousand columns halves throughput.
WIDE_PARQUET_OPTIONS = {"parquet.enable.dictionary": "false"}


def arrays_to_columns(suffix: str, dim: int) -> list[str]:
    """Return SQL expressions that expand ``image_<suffix>`` and ``text_<suffix>`` into columns."""
    return [
        f"{modality}_{suffix}[{index}] AS {name}"
        for modality in COLUMN_PREFIXES
        for index, name in enumerate(_get_column_names(modality, dim))
    ]


def columns_to_arrays(suffix: str, dim: int) -> list[Column]:
    """Rebuild the image and text arrays from wide columns. Inverse of :func:`arrays_to_columns`."""
    return [
        expr(f"array({', '.join(_get_column_names(modality, dim))})").alias(
            f"{modality}_{suffix}"
        )
        for modality in COLUMN_PREFIXES
    ]


def get_wide_column_types(dim: int) -> dict[str, str]:
    """Return the types of the ID and embedding columns, keyed by column name."""
    embedding_types = {
        name: "float"
        for modality in COLUMN_PREFIXES
        for name in _get_column_names(modality, dim)
    }
    return {"article_id": "bigint", **embedding_types}


def _get_column_names(modality: str, dim: int) -> list[str]:
    return [f"{COLUMN_PREFIXES[modality]}_{index}" for index in range(dim)]
