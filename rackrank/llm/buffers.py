"""Vectorized byte buffer utilities for processing batches of text in Arrow tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Approximate chunk size. Limits memory, as intermediate arrays are many times larger than the text.
CHUNK_BYTES = 1 << 20

HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that applies ``func`` to a text column, chunked by :func:`iter_chunks`.

    Invalid UTF-8 bytes are replaced with U+FFFD first.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, iter_chunks(texts, chunk_bytes))
        # Workers are reused across tasks and would otherwise retain freed memory in later stages.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    udf = arrow_udf(process_batches, return_type)
    return lambda text: udf(make_valid_utf8(text))


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive ``large_binary`` chunks without splitting any text. Nulls become empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets = flat_bytes(texts)
    chunk_starts = np.flatnonzero(np.diff(offsets[:-1] // chunk_bytes, prepend=-1))
    for start, end in pairwise([*chunk_starts, len(texts)]):
        yield texts[start:end]


def iter_chunks_with_ids(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Yield matching ``(doc_id, text)`` arrays, chunked by :func:`iter_chunks`."""
    for batch in batches:
        start = 0
        for texts in iter_chunks(batch["text"], chunk_bytes):
            yield batch["doc_id"].slice(start, len(texts)), texts
            start += len(texts)


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def build_padded_batch(
    columns: Mapping[str, object], schema: pa.Schema
) -> pa.RecordBatch:
    """Build a record batch with ``schema``, filling missing columns with nulls."""
    num_rows = len(next(iter(columns.values())))

    def build_column(field: pa.Field) -> pa.Array:
        if (values := columns.get(field.name)) is None:
            return pa.nulls(num_rows, field.type)
        is_arrow = isinstance(values, pa.Array)
        return values.cast(field.type) if is_arrow else pa.array(values, field.type)

    return pa.record_batch(list(map(build_column, schema)), schema=schema)


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a ``large_binary`` array's bytes and the value offsets into it."""
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a ``large_binary`` array from data and offsets. Inverse of :func:`flat_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(values: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return flat values and offsets, treating null lists as empty. Inverse of :func:`lists`."""
    lengths = pc.list_value_length(values).fill_null(0).to_numpy()
    return values.flatten().to_numpy(), lengths_to_offsets(lengths)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def load_unaligned(
    data: np.ndarray, byte_offsets: np.ndarray, dtype: str
) -> np.ndarray:
    """Read a ``dtype`` integer at each of ``byte_offsets``, zero-padding reads past the end."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=1)[byte_offsets]


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class PieceCache:
    """Cache of token ids for short text pieces, so that common pieces are encoded only once.

    Stores the first ``capacity`` pieces seen, which in practice include the frequent ones. Each
    worker has its own cache, so pieces and ids are stored in flat buffers instead of Python
    objects. Lookups are by hash, with a byte comparison to guard against collisions.
    """

    LONGEST_PIECE = 32

    def __init__(self, capacity: int = 600_000):
        self.capacity = capacity
        self.pieces = _GrowableBinaryArray()
        self.packed = _GrowableBinaryArray()
        self.hashes = np.empty(0, np.uint32)
        self.places = np.empty(0, np.int32)

    def encode(
        self,
        pieces: pa.Array,
        encode_fn: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-piece offsets, calling ``encode_fn`` on cache misses."""
        dict_array = pieces.dictionary_encode()
        distinct = dict_array.dictionary.cast(pa.large_binary())
        is_hit, cache_indices = self._find(distinct)
        packed = self.packed.take(cache_indices)
        if len(misses := np.flatnonzero(~is_hit)):
            ids, offsets = encode_fn(dict_array.dictionary.take(misses))
            computed = to_binary_array(ids.astype(np.int32), 4 * offsets)
            self._remember(distinct.take(misses), computed)
            packed = pa.concat_arrays([packed, computed])
        order = (
            np.where(is_hit, np.cumsum(is_hit), len(cache_indices) + np.cumsum(~is_hit))
            - 1
        )
        data, offsets = flat_bytes(packed.take(order).take(dict_array.indices))
        return data.view(np.int32), offsets // 4

    def _find(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a cache hit mask for ``pieces`` and the cache index of each hit."""
        if not len(self.places):
            return np.zeros(len(pieces), bool), self.places
        indices = self.places.take(
            np.searchsorted(self.hashes, self._hashed(pieces)), mode="clip"
        )
        is_hit = pc.equal(self.pieces.take(indices), pieces).to_numpy(
            zero_copy_only=False
        )
        return is_hit, indices[is_hit]

    def _remember(self, pieces: pa.Array, packed: pa.Array) -> None:
        size = len(self.places)
        is_short = np.diff(flat_bytes(pieces)[1]) <= self.LONGEST_PIECE
        if not len(to_cache := np.flatnonzero(is_short)[: self.capacity - size]):
            return
        hashes = self._hashed(pieces.take(to_cache))
        order = np.argsort(hashes)
        self.pieces.extend(pieces.take(to_cache))
        self.packed.extend(packed.take(to_cache))
        insert_at = np.searchsorted(self.hashes, hashes[order], "right")
        self.hashes = np.insert(self.hashes, insert_at, hashes[order])
        self.places = np.insert(self.places, insert_at, size + order)

    def _hashed(self, pieces: pa.Array) -> np.ndarray:
        """Hash each piece's length and first ``LONGEST_PIECE`` bytes, eight bytes at a time."""
        data, offsets = flat_bytes(pieces)
        lengths = np.diff(offsets)
        hashes = lengths.astype(np.uint64)
        for start in range(0, self.LONGEST_PIECE, 8):
            active = np.flatnonzero(lengths > start)
            extra_bits = 8 * (start + 8 - lengths[active]).clip(0).astype(np.uint64)
            word = (
                load_unaligned(data, offsets[active] + start, "<u8")
                << extra_bits
                >> extra_bits
            )
            mixed = (hashes[active] * HASH_FACTOR ^ word) * HASH_FACTOR
            hashes[active] = mixed ^ mixed >> 32
        return hashes.astype(np.uint32)


class _GrowableBinaryArray:
    """A ``large_binary`` array that is extended in place."""

    def __init__(self):
        self.data, self.bounds = bytearray(), bytearray(8)

    def extend(self, values: pa.Array) -> None:
        data, offsets = flat_bytes(values)
        self.bounds += (offsets[1:] + len(self.data)).tobytes()
        self.data += data.tobytes()

    def take(self, indices: np.ndarray) -> pa.Array:
        data = np.frombuffer(self.data, np.uint8)
        offsets = np.frombuffer(self.bounds, np.int64)
        return to_binary_array(data, offsets).take(indices)
