"""Batch inference with caller-supplied encoders for images, descriptions and purchase histories.

An encoder is passed as a *loader*: a zero-argument function that returns the encoder. Each task
calls it once, so the model is loaded on the executor instead of being serialised with the query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, arrow_udf, col, collect_list, struct, when

from rackrank.functions.numbers import count_rows
from rackrank.operators.arrays import to_list_array, to_matrix
from rackrank.operators.partitioning import join_vectors

# Takes a list of file contents or strings and returns one embedding per input.
Encoder = Callable[[list], np.ndarray]

# Takes a file's bytes and returns an RGB pixel array [height, width, 3], or None.
Decoder = Callable[[bytes], np.ndarray | None]

# Takes article vectors [batch, steps, dim], ordered oldest to newest, and a mask [batch, steps]
# that is false for padding and unknown articles. Returns one embedding per history.
SequenceEncoder = Callable[[np.ndarray, np.ndarray], np.ndarray]

BATCH_SIZE = 16
SEQUENCE_BATCH_SIZE = 512


def embed(
    content: Column,
    load_encoder: Callable[[], Encoder],
    batch_size: int = BATCH_SIZE,
    placeholder: Callable[[], bytes | str] | None = None,
) -> Column:
    """The ``array<float>`` that the encoder gives for a binary or text column.

    :param placeholder: makes the content that stands in for null. It is encoded at most once per
        task. Without it, null gives null.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be positive")

    @arrow_udf("array<float>")
    def embed(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = partial(_encode_batch, load_encoder())
        null_vector = None
        for array in arrays:
            non_null = array.drop_null()
            chunks = [
                encode(non_null.slice(start, batch_size).to_pylist())
                for start in range(0, len(non_null), batch_size)
            ]
            null_mask = array.is_null().to_numpy(zero_copy_only=False)
            indices = np.where(null_mask, len(non_null), np.cumsum(~null_mask) - 1)
            if placeholder is not None and null_mask.any():
                null_vector = (
                    encode([placeholder()]) if null_vector is None else null_vector
                )
                chunks.append(null_vector)
                null_mask = None
            embeddings = (
                np.concatenate(chunks) if chunks else np.zeros((0, 0), np.float32)
            )
            yield to_list_array(embeddings).take(pa.array(indices, mask=null_mask))

    # Mark the UDF as nondeterministic so the optimiser doesn't re-evaluate it inside a filter.
    return embed.asNondeterministic()(content)


def embed_images(
    files_df: DataFrame,
    load_decoder: Callable[[], Decoder],
    load_encoder: Callable[[], Encoder],
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Map rows of ``article_id`` and file content to ``article_id, width, height, image_features``.

    Each task decodes and encodes one batch at a time, so pixel data stays within the task. Rows for
    which the decoder returns None are dropped.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be positive")

    def embed_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode, encode = load_decoder(), load_encoder()
        decoded = (
            (article_id.as_py(), pixels)
            for batch in batches
            for article_id, content in zip(*batch.columns)
            if (pixels := decode(content.as_py())) is not None
        )
        while image_batch := list(islice(decoded, batch_size)):
            ids, images = map(list, zip(*image_batch))
            height, width = np.array([image.shape[:2] for image in images], np.int32).T
            columns = [
                pa.array(ids),
                width,
                height,
                to_list_array(_encode_batch(encode, images)),
            ]
            yield pa.record_batch(
                columns, ["article_id", "width", "height", "image_features"]
            )

    schema = "article_id bigint, width int, height int, image_features array<float>"
    return files_df.mapInArrow(embed_partition, schema)


def embed_histories(
    purchases_df: DataFrame,
    weights_df: DataFrame,
    dim: int,
    load_encoder: Callable[[], SequenceEncoder],
    *,
    batch_size: int = SEQUENCE_BATCH_SIZE,
    keys: Sequence[str] = ("customer_id",),
) -> DataFrame:
    """Return one ``vector`` per purchase history, with its ``history_length`` and ``known_count``.

    Articles without weights are masked but keep their position. A history with no known articles
    gets a null vector. Weights are joined to the purchases, so no task needs the full embedding
    table.

    :param purchases_df: ``keys, article_id, lag`` for a bounded number of purchases per history.
    :param weights_df: a materialized table of ``article_id, vector``, with ``dim`` values each.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be positive")

    @arrow_udf("array<double>")
    def embed_history(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = load_encoder()
        for array in arrays:
            # Batch histories of similar length together to minimise padding.
            length_order = np.argsort(array.value_lengths().to_numpy())
            chunks = []
            for start in range(0, len(array), batch_size):
                histories = array.take(length_order[start : start + batch_size])
                lengths = histories.value_lengths().to_numpy()
                entries = histories.flatten()
                row_indices = np.repeat(np.arange(len(histories)), lengths)
                lags = entries.field("lag").to_numpy()
                mask = np.zeros((len(histories), lags.max(initial=1)), bool)
                vectors = np.zeros((*mask.shape, dim), np.float32)
                mask[row_indices, -lags] = True
                vectors[row_indices, -lags] = to_matrix(
                    entries.field("vector"), dim, np.float32
                )
                chunks.append(
                    to_list_array(
                        np.asarray(encode(vectors, mask), float), lengths == 0
                    )
                )
            yield pa.concat_arrays(chunks).take(np.argsort(length_order))

    entry = when(col("vector").isNotNull(), struct("lag", "vector"))
    histories_df = (
        join_vectors(
            purchases_df,
            weights_df.select("article_id", "vector"),
            "article_id",
            dim,
            "left",
        )
        .groupBy(*keys)
        .agg(
            count_rows().cast("int").alias("history_length"),
            collect_list(entry).alias("known"),
        )
    )
    return histories_df.select(
        *keys,
        "history_length",
        array_size("known").alias("known_count"),
        embed_history.asNondeterministic()("known").alias("vector"),
    )


def _encode_batch(encode: Encoder, inputs: list) -> np.ndarray:
    embeddings = np.asarray(encode(inputs), dtype=np.float32)
    if embeddings.ndim != 2 or len(embeddings) != len(inputs):
        raise ValueError(
            f"the encoder gave shape {embeddings.shape} for {len(inputs)} inputs"
        )
    return embeddings
