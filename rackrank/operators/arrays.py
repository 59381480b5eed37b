"""Conversions between Arrow columns and NumPy arrays for use inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rackrank.functions.numbers import SCORE_DECIMALS

ArrowListArray = pa.ListArray | pa.ChunkedArray

# Maximum number of elements that a task processes at once.
MAX_BLOCK_ELEMENTS = 1 << 20


class RankedArticles(NamedTuple):
    """Ranked articles as parallel arrays. ``rows`` holds the input row index of each entry."""

    rows: np.ndarray
    ranks: np.ndarray
    ids: np.ndarray
    scores: np.ndarray

    # Scores that differ by more than this cannot tie after rounding.
    TIE_MARGIN = 2 * 10.0**-SCORE_DECIMALS


def to_matrix(list_array: ArrowListArray, width: int, dtype=np.float64) -> np.ndarray:
    """Convert each list to a matrix row. Every list must contain ``width`` non-null values."""
    values = _combine_chunks(list_array).flatten().to_numpy(zero_copy_only=False)
    return values.astype(dtype or values.dtype, copy=False).reshape(
        len(list_array), width
    )


def to_padded_matrix(list_array: ArrowListArray, padding: int | float) -> np.ndarray:
    """Convert each list to a right-padded matrix row, treating null lists as empty."""
    list_array = _combine_chunks(list_array)
    lengths = list_array.value_lengths().fill_null(0).to_numpy()
    value_mask = np.arange(lengths.max(initial=1)) < lengths[:, None]
    matrix = np.full(value_mask.shape, padding)
    matrix[value_mask] = list_array.flatten().to_numpy(zero_copy_only=False)
    return matrix


def to_list_array(
    matrix: np.ndarray, null_mask: np.ndarray | None = None
) -> pa.ListArray:
    """Convert each matrix row to a list, or to null where ``null_mask`` is true."""
    num_rows, width = matrix.shape
    offsets = pa.array(np.arange(num_rows + 1, dtype=np.int32) * width)
    mask = None if null_mask is None else pa.array(null_mask)
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()), mask=mask)


def split_row_blocks(num_rows: int, num_columns: int) -> list[slice]:
    """Split rows into slices sized for ``MAX_BLOCK_ELEMENTS``, returning at least one slice."""
    step = max(1, MAX_BLOCK_ELEMENTS // num_columns)
    return [slice(start, start + step) for start in range(0, max(num_rows, 1), step)]


def rebatch_to_tables(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Combine record batches into tables of approximately ``target_rows`` rows."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (num_rows := num_rows + len(batch)) >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def safe_row_norms(vectors: np.ndarray) -> np.ndarray:
    """Return row-wise L2 norms in double precision, clamped to avoid division by zero."""
    return np.maximum(
        np.sqrt(np.einsum("ij,ij->i", vectors, vectors, dtype=float)), 1e-100
    )


def top_k_per_row(
    row_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> RankedArticles:
    """Return the top ``k`` entries per row by rounded score, breaking ties by lowest id."""
    order = np.lexsort(
        (ids, -np.floor(scores * 10.0**SCORE_DECIMALS + 0.5), row_indices)
    )
    sizes = np.bincount(row_indices)
    ranks = np.arange(1, len(order) + 1) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    top_k = order[ranks <= k]
    return RankedArticles(
        row_indices[top_k], ranks[ranks <= k], ids[top_k], scores[top_k]
    )


def ranked_to_arrow(
    keys: pa.RecordBatch | pa.Table, ranked: RankedArticles
) -> pa.RecordBatch | pa.Table:
    """Convert ``ranked`` to Arrow, prefixing each entry with its corresponding row of ``keys``."""
    return (
        keys.take(ranked.rows)
        .append_column("rank", pa.array(ranked.ranks, pa.int32()))
        .append_column("article_id", pa.array(ranked.ids))
        .append_column("score", pa.array(ranked.scores))
    )


def ranked_schema(keys_df: DataFrame) -> str:
    """Return the DDL schema for the output of :func:`ranked_to_arrow`."""
    fields = [f"`{name}` {dtype}" for name, dtype in keys_df.dtypes]
    return ", ".join([*fields, "rank int, article_id bigint, score double"])


def _combine_chunks(list_array: ArrowListArray) -> pa.ListArray:
    if not isinstance(list_array, pa.ChunkedArray):
        return list_array
    return (
        list_array.chunk(0)
        if list_array.num_chunks == 1
        else list_array.combine_chunks()
    )
