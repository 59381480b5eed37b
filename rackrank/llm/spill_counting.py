"""Compute the document frequency of each id pair with an external merge sort.

1. Each task buffers a bounded number of pair-document records, then spills one zstd-compressed run
   per radix partition. The partition key is the low bits of the pair's first id.
2. Each partition's runs go through a k-way heap merge, in multiple passes if needed. A run stores a
   pair once, ahead of its documents, so a pair present in every document costs one entry per run.
3. The final pass reads pairs sorted by first id and finds the maximum count for each first id.
4. Each partition's totals are joined back to the spilled records and aggregated by document.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, pmod, sequence, xxhash64

from rackrank.llm.packing import pack, unpack
from rackrank.operators.partitioning import repartition_by_keys, get_target_parallelism
from rackrank.session import Setting
from rackrank.sources.scratch import materialize

# Number of records a task buffers before spilling.
SPILL_RECORDS = Setting("spark.rackrank.spillRecords", 1_000_000)

# Approximate number of runs per heap merge, and of spills aggregated per task.
MERGE_FAN_IN = Setting("spark.rackrank.mergeFanIn", 64)

ID_BITS = 20
ID_MASK = (1 << ID_BITS) - 1
NUM_PARTITIONS = 1 << 6

# Pairs per compressed frame. A merge holds one decompressed frame per run at a time.
PAIRS_PER_FRAME = 4096

RUN_SCHEMA = "partition int, frames array<binary>, places binary, links binary"
MERGED_SCHEMA = "spill long, partition int, frames array<binary>"

Entries = Iterator[tuple[int, int]]


class Records(NamedTuple):
    """Parallel arrays of packed id pair, document index and link count, per pair and document."""

    pairs: np.ndarray
    places: np.ndarray
    links: np.ndarray


def build_spill_runs(buffered_records: Sequence[Records]) -> Iterator[dict]:
    """Yield sorted runs as ``RUN_SCHEMA`` rows. ``frames`` holds each pair and its record count."""
    pairs, doc_idx, link_counts = map(np.concatenate, zip(*buffered_records))
    partition_ids = ((pairs >> ID_BITS) % NUM_PARTITIONS).astype(np.uint8)
    sizes = np.bincount(partition_ids, minlength=NUM_PARTITIONS)
    indices_by_partition = np.split(
        np.argsort(partition_ids, kind="stable"), np.cumsum(sizes)
    )
    for partition in np.flatnonzero(sizes).tolist():
        indices = indices_by_partition[partition]
        indices = indices[np.argsort(pairs[indices], kind="stable")]
        starts = np.flatnonzero(np.diff(pairs[indices], prepend=-1))
        entries = np.column_stack(
            [pairs[indices[starts]], np.diff(starts, append=len(indices))]
        )
        chunks = np.split(
            entries, range(PAIRS_PER_FRAME, len(entries), PAIRS_PER_FRAME)
        )
        yield {
            "partition": partition,
            "frames": list(map(_frame, chunks)),
            "places": pack(np.diff(doc_idx[indices], prepend=0).astype(np.int32)),
            "links": pack(link_counts[indices]),
        }


def merge_runs(runs: DataFrame, n_spills: int) -> DataFrame:
    """Merge to one materialized run per partition, with pair values of ``2 * count + is_best``."""
    fan_in = max(2, MERGE_FAN_IN.get(runs.sparkSession))
    while True:
        n_spills = max(1, math.ceil(n_spills / fan_in))
        runs = materialize(_merge_pass(runs, n_spills))
        if n_spills == 1:
            return runs.drop("spill")


def decode_pair_counts(totals: DataFrame) -> DataFrame:
    """Decode the output of :func:`merge_runs` into ``a_id, b_id, documents, is_best`` rows."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            for pairs, values in map(_decode_frame, row["frames"]):
                ids = (x.astype(np.int32) for x in (pairs >> ID_BITS, pairs & ID_MASK))
                names = ["a_id", "b_id", "documents", "is_best"]
                yield pa.record_batch([*ids, values >> 1, values & 1 == 1], names)

    return totals.mapInArrow(
        decode_batches, "a_id int, b_id int, documents long, is_best boolean"
    )


def compute_document_contributions(
    runs: DataFrame, totals: DataFrame, n_spills: int
) -> DataFrame:
    """Return ``spill, place, n_best, count_sum`` for each document with at least one record."""
    spark = runs.sparkSession
    n_tasks = max(
        1,
        min(n_spills, get_target_parallelism(spark)),
        math.ceil(n_spills / MERGE_FAN_IN.get(spark)),
    )
    task_id = pmod(xxhash64("spill"), lit(n_tasks)).cast("int")
    all_task_ids = explode(sequence(lit(0), lit(n_tasks - 1)))
    combined_df = runs.withColumn("task", task_id).unionByName(
        totals.withColumn("task", all_task_ids), allowMissingColumns=True
    )
    totals_first_df = combined_df.repartitionById(n_tasks, "task").sortWithinPartitions(
        "partition", "spill"
    )
    return totals_first_df.mapInArrow(
        _sum_contributions, "spill long, place long, n_best long, count_sum long"
    )


def _merge_pass(runs: DataFrame, n_outputs: int) -> DataFrame:
    def merge_group(key: tuple, input_runs: pa.Table) -> pa.Table:
        merged = heapq.merge(*map(_iter_entries, input_runs["frames"].to_pylist()))
        entries = (
            (pair, sum(count for _, count in group))
            for pair, group in groupby(merged, itemgetter(0))
        )
        if n_outputs == 1:
            entries = _flag_best_pairs(entries)
        frames = []
        while chunk := list(islice(entries, PAIRS_PER_FRAME)):
            frames.append(_frame(np.array(chunk)))
        return pa.table({"spill": [key[0]], "partition": [key[1]], "frames": [frames]})

    output_id = pmod(xxhash64("spill"), lit(n_outputs)).alias("spill")
    partitioned_df = repartition_by_keys(
        runs.select(output_id, "partition", "frames"), ["spill", "partition"]
    )
    return partitioned_df.groupBy("spill", "partition").applyInArrow(
        merge_group, MERGED_SCHEMA
    )


def _flag_best_pairs(entries: Entries) -> Entries:
    """Flag each first id's most frequent pairs. The second vocabulary's size bounds memory use."""
    for _, group in groupby(entries, lambda entry: entry[0] >> ID_BITS):
        group = list(group)
        max_count = max(count for _, count in group)
        yield from ((pair, 2 * count + (count == max_count)) for pair, count in group)


def _sum_contributions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums_by_spill = defaultdict(lambda: np.zeros((2, 0), np.int64))
    for row in _iter_rows(batches):
        pairs, values = map(np.concatenate, zip(*map(_decode_frame, row["frames"])))
        if row["spill"] is None:
            lookup_pairs, lookup_totals = pairs, values
            continue
        record_totals = np.repeat(
            lookup_totals[np.searchsorted(lookup_pairs, pairs)], values
        )
        doc_idx = np.cumsum(unpack(row["places"], np.int32))
        link_counts = unpack(row["links"], np.int64)
        sums = sums_by_spill[row["spill"]]
        if (padding := doc_idx.max() + 1 - sums.shape[1]) > 0:
            sums = sums_by_spill[row["spill"]] = np.pad(sums, ((0, 0), (0, padding)))
        np.add.at(sums[0], doc_idx, link_counts * (record_totals & 1))
        np.add.at(sums[1], doc_idx, link_counts * (record_totals >> 1))
    for spill, sums in sums_by_spill.items():
        doc_idx = np.flatnonzero(sums[1])
        columns = [np.full(len(doc_idx), spill), doc_idx, *sums[:, doc_idx]]
        yield pa.record_batch(columns, ["spill", "place", "n_best", "count_sum"])


def _frame(entries: np.ndarray) -> bytes:
    return pack(np.concatenate([np.diff(entries[:, 0], prepend=0), entries[:, 1]]))


def _decode_frame(frame: bytes) -> tuple[np.ndarray, np.ndarray]:
    deltas, values = unpack(frame, np.int64).reshape(2, -1)
    return np.cumsum(deltas), values


def _iter_entries(frames: Iterable[bytes]) -> Entries:
    for pairs, values in map(_decode_frame, frames):
        yield from zip(pairs.tolist(), values.tolist())


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_idx in range(len(batch)):
            yield from batch.slice(row_idx, 1).to_pylist()
