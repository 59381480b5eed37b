"""PCA whitening of embeddings: project onto the top components and scale to unit variance.

The covariance matrix is never computed. Rows are materialized once as binary blocks, using the
smallest lossless dtype. Each Lanczos iteration is a single shuffle-free pass over the blocks, in
which each task centres its rows and returns one vector.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    arrow_udf,
    col,
    desc,
    explode,
    get,
    lit,
    posexplode,
    try_add,
    try_multiply,
    try_subtract,
    when,
    zip_with,
)

from rackrank.functions.lists import long_array
from rackrank.functions.vectors import is_valid_vector
from rackrank.llm.buffers import flat_bytes
from rackrank.llm.lanczos import compute_truncated_svd
from rackrank.operators.arrays import to_list_array, to_matrix
from rackrank.operators.partitioning import coalesce_for_sketches
from rackrank.sources.scratch import materialize, scratch_scope

VALUES_PER_BLOCK = 1 << 12

# Number of values centred per chunk, sized to stay in the CPU cache for both matrix products.
CENTRED_VALUES = 1 << 16

# Below this many values per task, scheduling overhead outweighs the gain in parallelism.
MIN_VALUES_PER_TASK = 1 << 22


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening transform, with unit-norm ``components`` sorted by descending variance.

    ``rows`` is the training row count and ``totals`` holds the per-dimension sums. Variances are
    population variances (divided by ``rows``). Each component's largest loading is positive.
    """

    rows: int
    totals: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def width(self) -> int:
        return len(self.totals)

    @property
    def explained(self) -> np.ndarray:
        return self.variances / self.total_variance

    def apply(self, vector_col: str) -> Column:
        """Whiten a vector column, returning null for vectors that fitting would exclude."""
        mean = self.totals / max(self.rows, 1)
        width = self.width
        projection = self.components.T / np.sqrt(self.variances)

        @arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            is_not_null = np.asarray(vectors.is_valid())
            values = np.zeros((len(vectors), projection.shape[1]))
            values[is_not_null] = (
                to_matrix(vectors.drop_null(), width) - mean
            ) @ projection
            return to_list_array(values, ~is_not_null)

        return whiten(when(is_finite(vector_col, width), col(vector_col)))

    def identity_error(self, vectors_df: DataFrame, column: str) -> float:
        """Return the max absolute error between the whitened covariance and the identity matrix."""
        rank = len(self.variances)
        if not rank:
            return 0.0

        def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
            augmented = np.pad(
                to_matrix(batch[0], rank), ((0, 0), (0, 1)), constant_values=1
            )
            return (augmented.T @ augmented).ravel()

        whitened_df = vectors_df.filter(is_finite(column, self.width)).select(
            self.apply(column)
        )
        sums = _sum_over_batches(whitened_df, compute_moments, (rank + 1) ** 2).reshape(
            rank + 1, -1
        )
        means = sums / max(sums[-1, -1], 1)
        covariance = means[:-1, :-1] - np.outer(means[-1, :-1], means[-1, :-1])
        return float(np.abs(covariance - np.eye(rank)).max())


def is_finite(vector_col: str, width: int | None = None) -> Column:
    """Check that a vector is non-empty, has only finite values and matches ``width``, if given."""
    values = col(vector_col).cast("array<double>")
    return is_valid_vector(values, array_size(values) if width is None else width)


def fit_whitening(
    vectors_df: DataFrame, column: str, components: int = 32
) -> Whitening:
    """Fit up to ``components`` principal components on a numeric array ``column``.

    Vectors are excluded if they are null or empty, contain a null or non-finite value, or differ
    from the most common length (ties go to the longest). Rows are not deduplicated, and other
    columns are ignored.

    Zero-variance directions are dropped, so identical rows, a single row or empty input yield no
    components. Components with equal variance form an arbitrary basis of their subspace.
    """
    if components < 1:
        raise ValueError("components must be positive")
    finite_df = vectors_df.select(col(column).alias("vector")).filter(
        is_finite("vector")
    )
    width_counts_df = finite_df.groupBy(F.size("vector").alias("width")).count()
    width, num_rows = width_counts_df.orderBy(desc("count"), desc("width")).first() or (
        0,
        0,
    )
    if not num_rows:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)
    valid_df = finite_df.filter(F.size("vector") == width)
    if _get_element_type(valid_df) == "decimal":
        valid_df = valid_df.select(col("vector").cast("array<double>"))
    by_dimension = valid_df.select(posexplode("vector")).groupBy("pos")
    summary = (
        by_dimension.agg(F.sum("col"), F.min("col"), F.max("col"))
        .toArrow()
        .sort_by("pos")
    )
    totals, minima, maxima = (summary.column(i).to_numpy() for i in (1, 2, 3))
    packing = _Packing.of(num_rows, totals, minima, maxima)

    def compute_gram_products(
        input_vectors: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        def multiply_chunk(matrix: np.ndarray) -> np.ndarray:
            left_vectors = (matrix @ vector for vector in input_vectors)
            return np.concatenate(
                [np.append(left @ matrix, left @ left) for left in left_vectors]
            )

        sums = _sum_over_batches(
            blocks_df,
            packing.over_centred(multiply_chunk),
            len(input_vectors) * (width + 1),
        )
        sums_by_vector = sums.reshape(len(input_vectors), -1)
        return sums_by_vector[:, -1], sums_by_vector[:, :-1]

    with scratch_scope(vectors_df.sparkSession):
        blocks_df = materialize(valid_df.mapInArrow(packing.packed, "block binary"))
        blocks_df = blocks_df.coalesce(
            1 + math.ceil(num_rows * width / MIN_VALUES_PER_TASK)
        )
        (sum_squares,) = _sum_over_batches(
            blocks_df, packing.over_centred(lambda x: np.square(x).sum()), 1
        )
        eigenvalues, directions = compute_truncated_svd(
            compute_gram_products, width, sum_squares, components
        )
    top_loadings = np.take_along_axis(
        directions, np.abs(directions).argmax(axis=1)[:, None], 1
    )
    return Whitening(
        num_rows,
        totals,
        directions * np.sign(top_loadings),
        eigenvalues / num_rows,
        sum_squares / num_rows,
    )


def build_whitening_report(
    vectors_df: DataFrame, column: str, components: int = 32
) -> DataFrame:
    """Whiten quantised vectors and return one row per valid vector (``vec_id``) and ``component``.

    ``n`` is the training row count. ``deviation`` is the exact squared distance from the mean
    multiplied by n^2, or null if it overflows a long. ``explained`` is the component's explained
    variance ratio, and ``identity_error`` is computed from the ``whitened`` values. Invalid vectors
    are excluded as in :func:`fit_whitening`. Null and duplicate ids are allowed.
    """
    vectors_df = vectors_df.select("vec_id", col(column).alias("vector"))
    if _get_element_type(vectors_df) in ("float", "double", "decimal"):
        raise TypeError("exact deviations need vectors of integers")
    model = fit_whitening(vectors_df, "vector", components)
    n = lit(model.rows).cast("long")
    offsets = zip_with(
        "vector",
        long_array(model.totals),
        lambda value, total: try_subtract(try_multiply(n, value), total),
    )
    deviation = aggregate(
        offsets, lit(0).cast("long"), lambda acc, x: try_add(acc, try_multiply(x, x))
    )
    # Explode a single-element array so the optimiser cannot recompute the sum for each component.
    whitened_df = vectors_df.filter(is_finite("vector", model.width)).select(
        "vec_id",
        explode(array(deviation)).alias("deviation"),
        model.apply("vector").alias("values"),
    )
    variance_ratios = lit(model.explained.tolist()).cast("array<double>")
    return whitened_df.select("vec_id", "deviation", posexplode("values")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        col("col").alias("whitened"),
        get(variance_ratios, "pos").alias("explained"),
        lit(model.identity_error(vectors_df, "vector")).alias("identity_error"),
    )


@dataclass(frozen=True)
class _Packing:
    """Encodes rows as offsets from ``origin``. ``dtype`` and ``mean`` describe the offsets."""

    origin: np.ndarray
    dtype: np.dtype
    mean: np.ndarray

    @classmethod
    def of(
        cls, num_rows: int, totals: np.ndarray, minima: np.ndarray, maxima: np.ndarray
    ) -> _Packing:
        if minima.dtype.kind == "f":
            mean = np.where(minima < maxima, totals / num_rows, minima)
            return cls(np.zeros_like(minima), minima.dtype, mean)
        exact_minima = minima.astype(object)
        max_range = (maxima.astype(object) - exact_minima).max()
        mean = (totals.astype(object) - num_rows * exact_minima) / num_rows
        return cls(
            minima.astype(np.int64), np.min_scalar_type(max_range), mean.astype(float)
        )

    def packed(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, VALUES_PER_BLOCK // len(self.mean))
        for batch in batches:
            matrix = (to_matrix(batch[0], len(self.mean), None) - self.origin).astype(
                self.dtype
            )
            blocks = [
                matrix[row : row + step].tobytes()
                for row in range(0, len(matrix), step)
            ]
            yield pa.record_batch({"block": pa.array(blocks, pa.binary())})

    def over_centred(self, matrix_fn: Callable) -> Callable:
        """Return a function that decodes a batch and sums ``matrix_fn`` over its centred chunks."""
        step = max(1, CENTRED_VALUES // len(self.mean))

        def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
            buffer, _ = flat_bytes(batch[0].cast(pa.large_binary()))
            matrix = buffer.view(self.dtype).reshape(-1, len(self.mean))
            starts = range(0, len(matrix), step)
            return sum(
                matrix_fn(matrix[row : row + step] - self.mean) for row in starts
            )

        return aggregate_batch


def _get_element_type(vectors_df: DataFrame) -> str:
    return vectors_df.schema["vector"].dataType.elementType.typeName()


def _sum_over_batches(df: DataFrame, batch_fn: Callable, size: int) -> np.ndarray:
    """Sum the ``size``-element results of ``batch_fn`` over all batches.

    The number of partial sums scales with the core count.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"sums": to_list_array(sum(map(batch_fn, batches), np.zeros((1, size))))}
        )

    partial_sums = (
        coalesce_for_sketches(df)
        .mapInArrow(sum_partition, "sums array<double>")
        .toArrow()
    )
    return to_matrix(partial_sums["sums"], size).sum(axis=0)
