"""Rank each document's shingles by ascending document frequency across the corpus.

One row per shingle would be several times the size of the corpus. Instead, each task pre-aggregates
a block of documents and sends its distinct shingles and counts, as packed rows, to the hash buckets
that sum them. A shingle present in every document costs one entry per block. Buckets return ranks
only for shingles seen at least twice, and each block's postings map them back to its documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8, octet_length

from rackrank.functions.numbers import total
from rackrank.llm import buffers
from rackrank.llm.hashed_words import compute_set_digests, build_shingle_sets
from rackrank.llm.packing import pack, unpack
from rackrank.operators.partitioning import get_target_parallelism
from rackrank.session import Setting

# Approximate number of shingles a task sorts at once, per document block or per bucket.
SHINGLES_PER_SORT = Setting("spark.rackrank.sortedShingles", 1 << 20)

BYTES_PER_WORD = 6

# Number of low hash bytes that identify a shingle within its bucket. High bits select the bucket.
KEY_BYTES = 6

# A rank packs a log-scale frequency level (high bits) and a serial number (low bits). Levels
# distinguish all frequencies up to 144, and higher frequencies that differ by 0.7%.
LEVELS_PER_DOUBLING = 100
SERIAL_BITS = 51

POSTINGS_FIELD = "roster struct<doc_ids: array<long>, figures: binary, holders: binary, owners: binary>"
RANK_REQUEST_SCHEMA = f"bucket long, block long, first int, keys binary, holders array<int>, {POSTINGS_FIELD}"
RANK_RESPONSE_SCHEMA = (
    f"block long, places array<int>, ranks array<long>, {POSTINGS_FIELD}"
)
SET_SCHEMA = (
    "doc_id long, n_shingles long, digest_a long, digest_b long, "
    "mean_level double, shared array<long>"
)


def build_ranked_shingle_sets(
    documents: DataFrame, shingle_size: int, min_percent: int
) -> DataFrame:
    """Return one ``SET_SCHEMA`` row per document. Identical sets have identical digests.

    ``shared`` holds the ascending ranks of shingles that also occur in another document. The rest
    sort first and cannot match, so only their count matters. The list is empty if it covers less
    than ``min_percent`` of the set, and for all but one of the identical sets within a block.
    """
    spark = documents.sparkSession
    limit = SHINGLES_PER_SORT.get(spark)
    (corpus_bytes,) = documents.agg(total(octet_length("text"))).first()
    n_buckets = max(
        get_target_parallelism(spark), math.ceil(corpus_bytes / BYTES_PER_WORD / limit)
    )
    request_schema, response_schema = map(
        buffers.arrow_schema, (RANK_REQUEST_SCHEMA, RANK_RESPONSE_SCHEMA)
    )

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for block_idx, block in enumerate(_iter_blocks(batches, shingle_size, limit)):
            requests, postings = _build_rank_requests(*block, n_buckets)
            for rows in (
                requests,
                {
                    "bucket": [(partition_id + block_idx) % n_buckets],
                    "roster": [postings],
                },
            ):
                block_column = {
                    "block": np.full(
                        len(rows["bucket"]), partition_id << 32 | block_idx
                    )
                }
                yield buffers.build_padded_batch(rows | block_column, request_schema)

    def rank_bucket(rows: pa.Table) -> pa.Table:
        postings = rows.select(["block", "roster"]).drop_null()
        parts = [
            {name: postings[name].combine_chunks() for name in postings.column_names}
        ]
        if len(postings) < len(rows):
            parts.append(
                _build_rank_responses(
                    rows.drop_columns("roster").drop_null(), n_buckets
                )
            )
        return pa.Table.from_batches(
            [buffers.build_padded_batch(part, response_schema) for part in parts]
        )

    def assemble_block(rows: pa.Table) -> pa.Table:
        return _assemble_ranked_sets(rows, min_percent)

    # Sort the input so that a retried task deterministically rebuilds the same blocks.
    texts_df = documents.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    requests_df = texts_df.sortWithinPartitions("doc_id", "text").mapInArrow(
        emit_requests, RANK_REQUEST_SCHEMA
    )
    responses_df = requests_df.groupBy("bucket").applyInArrow(
        rank_bucket, RANK_RESPONSE_SCHEMA
    )
    return responses_df.groupBy("block").applyInArrow(assemble_block, SET_SCHEMA)


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], shingle_size: int, limit: int
) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Yield document ids, shingle hashes and set offsets in blocks of about ``limit`` shingles."""
    chunks = buffers.iter_chunks_with_ids(batches)
    while True:
        doc_ids, hashes, sizes = [], [], []
        for ids, texts in chunks:
            chunk_hashes, offsets = build_shingle_sets(texts, shingle_size)
            doc_ids += ids.to_pylist()
            hashes.append(chunk_hashes)
            sizes.append(np.diff(offsets))
            if len(doc_ids) + sum(map(len, hashes)) >= limit:
                break
        if not doc_ids:
            return
        yield doc_ids, np.concatenate(hashes), buffers.lengths_to_offsets(
            np.concatenate(sizes)
        )


def _build_rank_requests(
    doc_ids: list, hashes: np.ndarray, offsets: np.ndarray, n_buckets: int
) -> tuple[dict, dict]:
    """Return a block's distinct shingles grouped by bucket, and its shingle-to-document postings."""
    order = np.argsort(hashes)
    sorted_hashes = hashes[order]
    shingle_starts = np.flatnonzero(
        np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])[: len(order)]
    )
    distinct = sorted_hashes[shingle_starts]
    doc_counts = np.diff(shingle_starts, append=len(order)).astype(np.int32)
    bucket_ids = ((distinct >> 32) * n_buckets >> 32).astype(np.int64)
    bucket_starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
    bucket_offsets = np.append(bucket_starts, len(distinct))
    keys = distinct.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES].ravel()
    requests = {
        "bucket": bucket_ids[bucket_starts],
        "first": bucket_starts,
        "keys": buffers.to_binary_array(keys, KEY_BYTES * bucket_offsets),
        "holders": buffers.lists(doc_counts, bucket_offsets),
    }
    postings = {
        "doc_ids": doc_ids,
        "figures": pack(
            np.concatenate([np.diff(offsets), *compute_set_digests(hashes, offsets)])
        ),
        "holders": pack(doc_counts),
        "owners": pack(buffers.owners(offsets).astype(np.int32)[order]),
    }
    return requests, postings


def _build_rank_responses(requests: pa.Table, n_buckets: int) -> dict:
    """Return, per block, the positions and ranks of shingles that occur in multiple documents."""
    doc_counts, request_offsets = buffers.flatten_lists(
        requests["holders"].combine_chunks()
    )
    key_bytes, _ = buffers.flat_bytes(
        requests["keys"].combine_chunks().cast(pa.large_binary())
    )
    keys = np.zeros((len(doc_counts), 8), np.uint8)
    keys[:, :KEY_BYTES] = key_bytes.reshape(-1, KEY_BYTES)
    _, shingle_idx = np.unique(keys.view(np.uint64).ravel(), return_inverse=True)
    doc_freq = np.bincount(shingle_idx, doc_counts)
    serials = np.cumsum(doc_freq > 1) * n_buckets + requests["bucket"][0].as_py()

    shared_idx = np.flatnonzero((doc_freq > 1)[shingle_idx])
    levels = (LEVELS_PER_DOUBLING * np.log2(doc_freq[shingle_idx[shared_idx]])).astype(
        np.int64
    )
    offsets = np.searchsorted(shared_idx, request_offsets)
    positions = shared_idx + np.repeat(
        requests["first"].to_numpy() - request_offsets[:-1], np.diff(offsets)
    )
    nonempty_idx = np.flatnonzero(np.diff(offsets))
    offsets = np.append(offsets[nonempty_idx], len(shared_idx))
    return {
        "block": requests["block"].to_numpy()[nonempty_idx],
        "places": buffers.lists(positions.astype(np.int32), offsets),
        "ranks": buffers.lists(
            levels << SERIAL_BITS | serials[shingle_idx[shared_idx]], offsets
        ),
    }


def _assemble_ranked_sets(responses: pa.Table, min_percent: int) -> pa.Table:
    (postings,) = responses["roster"].drop_null().to_pylist()
    sizes, *digests = unpack(postings["figures"], np.int64).reshape(3, -1)
    doc_counts, posting_docs = (
        unpack(postings[name], np.int32) for name in ("holders", "owners")
    )
    positions, ranks = (
        responses[name].combine_chunks().flatten().to_numpy()
        for name in ("places", "ranks")
    )
    doc_idx = posting_docs[
        buffers.concat_ranges(
            buffers.lengths_to_offsets(doc_counts)[positions], doc_counts[positions]
        )
    ]
    ranks = np.repeat(ranks, doc_counts[positions])

    n_shared = np.bincount(doc_idx, minlength=len(sizes))
    is_candidate = np.zeros(len(sizes), bool)
    is_candidate[np.unique(np.column_stack(digests), axis=0, return_index=True)[1]] = (
        True
    )
    is_candidate &= 100 * n_shared >= min_percent * sizes
    selected_idx = np.flatnonzero(is_candidate[doc_idx])
    sorted_ranks = ranks[
        selected_idx[np.lexsort((ranks[selected_idx], doc_idx[selected_idx]))]
    ]
    level_sums = np.bincount(doc_idx, ranks >> SERIAL_BITS, len(sizes))
    return pa.table(
        {
            "doc_id": pa.array(postings["doc_ids"], pa.int64()),
            "n_shingles": sizes,
            "digest_a": digests[0],
            "digest_b": digests[1],
            "mean_level": level_sums / np.maximum(sizes, 1),
            "shared": buffers.lists(
                sorted_ranks, buffers.lengths_to_offsets(n_shared * is_candidate)
            ),
        }
    )
