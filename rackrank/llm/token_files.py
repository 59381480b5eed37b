"""Read and write binary token files. Ids are stored by frequency rank, so common ones take one byte.

A dataset directory contains ``blocks/`` (the binary files), ``index/`` (a Parquet table of each
file's starting token offset) and ``format.json`` (the ids by rank, written last). Each file is a
sequence of blocks of whole documents, in ascending ``doc_id`` order. The little-endian block layout
is: a ``HEADER_FORMAT`` header, one ``ENTRY_DTYPE`` entry per document, the control bytes and then
the data bytes of the ranks (see :mod:`stream_vbyte`), and a line feed.

Blocks are written with Spark's text writer, which copies their bytes unchanged. This works on any
file system Spark supports, and failed or duplicate task attempts leave no orphaned files.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    monotonically_increasing_id,
    substring_index,
    xxhash64,
)

from rackrank.llm import buffers, stream_vbyte
from rackrank.llm.library_tokenizer import LibraryTokenizer
from rackrank.llm.prefix_sums import with_exclusive_prefix_sum
from rackrank.llm.tables import cache_per_worker, read_vocabulary_file
from rackrank.operators.partitioning import broadcast_if_small
from rackrank.sources import filesystem
from rackrank.sources.scratch import materialize, scratch_scope

MAGIC = b"RVB1"

# Magic bytes, a monotonically increasing block number, and the document, token and data byte counts.
HEADER_FORMAT = "<4sQIQQ"
ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("id_is_null", "?"), ("n_tokens", "<u4")])

BLOCKS_PER_FILE = 16
INDEX_SCHEMA = "file string, position long, n_tokens long"


def write_token_files(
    documents: DataFrame, directory: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write the ids to a new ``directory``.

    Token frequencies are computed over all documents. A null or empty text produces only ``end_id``,
    and a very long text gets its own block. Null ids sort last, and rows with duplicate ``doc_id``
    values are all written, ordered by text hash. Other columns are ignored. Empty input produces a
    directory with no blocks.
    """
    spark = documents.sparkSession
    if filesystem.exists(spark, directory):
        raise FileExistsError(f"{directory} exists already")
    tokenizer_json = read_vocabulary_file(tokenizer_path).decode()
    vocab_size = max(LibraryTokenizer(tokenizer_json).id_count, end_id + 1)
    id_dtype = np.dtype("<u2" if vocab_size <= 1 << 16 else "<u4")

    def tokenize(texts: pa.Array) -> pa.Array:
        ids, offsets = buffers.flatten_lists(get_tokenizer().encode(texts))
        terminated_ids = np.insert(ids.astype(id_dtype), offsets[1:], end_id)
        byte_offsets = (offsets + np.arange(len(offsets))) * id_dtype.itemsize
        return buffers.to_binary_array(terminated_ids, byte_offsets).cast(pa.binary())

    with scratch_scope(spark):
        get_tokenizer = cache_per_worker(spark, tokenizer_json, LibraryTokenizer)
        encoded_df = documents.select(
            col("doc_id").cast("long"),
            # The unique id lets a large group of identical rows span several range partitions.
            F.struct(xxhash64("text"), monotonically_increasing_id()).alias("tie"),
            buffers.make_text_udf(tokenize, "binary")("text").alias("ids"),
        )
        encoded_df = materialize(encoded_df, {"compression": "zstd"})
        ids_by_rank = np.argsort(
            -_count_token_frequencies(encoded_df, id_dtype, vocab_size), kind="stable"
        )
        _write_blocks(
            encoded_df, id_dtype, np.argsort(ids_by_rank).astype("<u4"), directory
        )
        _write_index(spark, directory)
    metadata = {"end_id": end_id, "ids_by_rank": ids_by_rank.tolist()}
    filesystem.write_json_atomic(
        spark, filesystem.join(directory, "format.json"), metadata
    )


def read_token_files(
    spark: SparkSession, directory: str, *, packed: bool = False
) -> DataFrame:
    """Read ``doc_id, start, n_tokens, token_ids`` per document; ``start`` is its global token offset.

    Ids are returned as an array or, if ``packed``, as little-endian uint32 bytes. Raises
    ``ValueError`` if an indexed block file is missing or a block file is not in the index.
    """
    metadata = filesystem.read_json(spark, filesystem.join(directory, "format.json"))
    ids_by_rank = np.array(metadata["ids_by_rank"], "<i4")

    def decode_file(content: pa.Buffer, start: int) -> Iterator[pa.RecordBatch]:
        for block in _parse_blocks(content):
            offsets = buffers.lengths_to_offsets(block.entries["n_tokens"])
            ids = ids_by_rank.take(
                stream_vbyte.decode(block.control, block.data, offsets[-1])
            )
            packed_ids = buffers.to_binary_array(ids, 4 * offsets).cast(pa.binary())
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        block.entries["doc_id"].copy(),
                        mask=block.entries["id_is_null"].copy(),
                    ),
                    "start": start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": packed_ids if packed else buffers.lists(ids, offsets),
                }
            )
            start += offsets[-1]

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, start in zip(batch["content"], batch["start"].to_pylist()):
                yield from decode_file(content.as_buffer(), start)

    index_df = spark.read.schema("file string, start long").parquet(
        filesystem.join(directory, "index")
    )
    files_df = _read_block_files(spark, directory)
    name_counts_df = (
        files_df.select("file").union(index_df.select("file")).groupBy("file").count()
    )
    if unmatched := name_counts_df.filter("count != 2").first():
        raise ValueError(
            f"the index of {directory} and its files differ in {unmatched.file}"
        )
    files_df = files_df.join(broadcast_if_small(index_df, index_df.count()), "file")
    ids_type = "binary" if packed else "array<int>"
    return files_df.mapInArrow(
        decode_batches, f"doc_id long, start long, n_tokens long, token_ids {ids_type}"
    )


class Block(NamedTuple):
    position: int
    entries: np.ndarray
    control: np.ndarray
    data: np.ndarray

    def to_bytes(self) -> bytes:
        sizes = len(self.entries), self.entries["n_tokens"].sum(), len(self.data)
        sections = (part.tobytes() for part in (self.entries, self.control, self.data))
        return b"".join(
            [struct.pack(HEADER_FORMAT, MAGIC, self.position, *sizes), *sections]
        )


def _parse_blocks(content: pa.Buffer) -> Iterator[Block]:
    remaining = np.frombuffer(content, np.uint8)
    while len(remaining):
        magic, position, n_documents, n_tokens, n_bytes = struct.unpack_from(
            HEADER_FORMAT, remaining
        )
        sizes = [
            n_documents * ENTRY_DTYPE.itemsize,
            stream_vbyte.control_size(n_tokens),
            n_bytes,
            1,
        ]
        body = remaining[struct.calcsize(HEADER_FORMAT) :]
        entries, control, data, terminator, remaining = np.split(body, np.cumsum(sizes))
        if magic != MAGIC or terminator.tobytes() != b"\n":
            raise ValueError("a token file is damaged or cut short")
        yield Block(position, entries.view(ENTRY_DTYPE), control, data)


def _count_token_frequencies(
    encoded_df: DataFrame, id_dtype: np.dtype, vocab_size: int
) -> np.ndarray:
    """Count occurrences of each token id. Each task pre-aggregates to one row per distinct id."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for chunk in buffers.iter_chunks(batch["ids"]):
                ids = buffers.flat_bytes(chunk)[0].view(id_dtype)
                counts += np.bincount(ids, minlength=vocab_size)
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch({"id": seen_ids, "uses": counts[seen_ids]})

    partial_counts_df = encoded_df.select("ids").mapInArrow(
        count_tokens, "id long, uses long"
    )
    totals = partial_counts_df.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    frequencies = np.zeros(vocab_size, np.int64)
    frequencies[totals["id"].to_numpy()] = totals["uses"].to_numpy()
    return frequencies


def _write_blocks(
    encoded_df: DataFrame, id_dtype: np.dtype, ranks: np.ndarray, directory: str
) -> None:
    def build_block(rows: pa.RecordBatch, ids: pa.Array) -> Block:
        data, offsets = buffers.flat_bytes(ids)
        entries = np.empty(len(rows), ENTRY_DTYPE)
        entries["doc_id"] = rows["doc_id"].fill_null(0)
        entries["id_is_null"] = rows["doc_id"].is_null()
        entries["n_tokens"] = np.diff(offsets) // id_dtype.itemsize
        encoded_ranks = stream_vbyte.encode(ranks.take(data.view(id_dtype)))
        return Block(rows["position"][0].as_py(), entries, *encoded_ranks)

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for ids in buffers.iter_chunks(batch["ids"]):
                block = build_block(batch.slice(row_offset, len(ids)), ids)
                yield pa.record_batch({"block": [block.to_bytes()]})
                row_offset += len(ids)

    sorted_df = encoded_df.orderBy(asc_nulls_last("doc_id"), "tie").select(
        "doc_id", "ids", monotonically_increasing_id().alias("position")
    )
    blocks_df = sorted_df.mapInArrow(serialize_blocks, "block binary").select(
        col("block").cast("string")
    )
    writer = blocks_df.write.options(
        maxRecordsPerFile=BLOCKS_PER_FILE, compression="none", lineSep="\n"
    )
    writer.text(filesystem.join(directory, "blocks"))


def _write_index(spark: SparkSession, directory: str) -> None:
    """Build the index from the committed files, which also validates their block structure."""

    def summarize_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["file"].to_pylist(), batch["content"]):
                blocks = list(_parse_blocks(content.as_buffer()))
                n_tokens = sum(int(block.entries["n_tokens"].sum()) for block in blocks)
                summary = {
                    "file": file,
                    "position": blocks[0].position,
                    "n_tokens": n_tokens,
                }
                yield pa.RecordBatch.from_pylist([summary])

    files_df = materialize(
        _read_block_files(spark, directory).mapInArrow(summarize_files, INDEX_SCHEMA)
    )
    index_df = with_exclusive_prefix_sum(files_df, ["position"], "n_tokens", "start")
    index_df.write.parquet(filesystem.join(directory, "index"))


def _read_block_files(spark: SparkSession, directory: str) -> DataFrame:
    files_df = spark.read.format("binaryFile").load(
        filesystem.join(directory, "blocks")
    )
    file_name = substring_index("path", "/", -1)
    return files_df.filter("length > 0").select(file_name.alias("file"), "content")
