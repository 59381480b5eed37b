"""Align two tokenizers on a corpus to learn a mapping between their vocabularies.

Each text is split into groups at the byte offsets where tokenizers A and B share a token boundary.
Within a group, every A token is linked to every B token. An id pair's count is the number of
documents in which it is linked. A pair is a best match if it has the highest count for its A id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, make_valid_utf8, when

from rackrank.llm import buffers
from rackrank.llm.spill_counting import (
    RUN_SCHEMA,
    SPILL_RECORDS,
    compute_document_contributions,
    decode_pair_counts,
    merge_runs,
    build_spill_runs,
)
from rackrank.llm.tables import cache_per_worker, read_vocabulary_file
from rackrank.llm.tokenizer_pair import TokenizerPair
from rackrank.sources.scratch import materialize

METRIC_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")

# The alignment pass emits two row types: documents (non-null `place`) and spill runs.
SPILL_SCHEMA = (
    "spill long, place long, doc_id long, n_a long, n_b long, n_groups long, n_links long, "
    f"groups string, {RUN_SCHEMA}"
)

CHUNK_BYTES = 1 << 19


@dataclass(frozen=True)
class Alignment:
    """Result of aligning two tokenizers on a corpus.

    ``documents`` has ``doc_id``, the ``METRIC_COLUMNS``, ``n_best`` (number of best-match links),
    ``count_sum`` (sum of pair counts over the document's links) and ``groups``. ``pairs`` has
    ``a_id, b_id, documents, is_best``; its ``is_best`` rows map vocabulary A to vocabulary B.
    """

    documents: DataFrame
    pairs: DataFrame


def align_tokenizers(
    documents: DataFrame,
    byte_level_file: str,
    sentencepiece_file: str,
    *,
    keep: Callable[[Column], Column] = lambda groups: groups,
) -> Alignment:
    """Align tokenizers A (byte-level) and B (SentencePiece) on each full, space-prefixed ``text``.

    No special tokens are added, and special-token strings in the input are treated as plain text.
    ``groups`` serializes the ids as ``a1,a2|b1;a3|b2,b3``. This is several times larger than the
    text, so pass a ``keep`` transform to reduce the column before it is materialized.

    Null and empty texts produce no tokens, zero metrics and an empty ``groups`` string, as do texts
    that fail to round-trip through either tokenizer. A task holds one megabyte of text in memory,
    or a single longer text. Every row counts as a document, even with a null or duplicate id. All
    pairs tied for the highest count are best matches. Other columns are ignored. Empty input
    produces empty output.
    """
    spark = documents.sparkSession
    vocabularies = read_vocabulary_file(byte_level_file), read_vocabulary_file(
        sentencepiece_file
    )
    spill_df = _align_and_spill(
        documents, cache_per_worker(spark, vocabularies, TokenizerPair)
    )
    stored_df = materialize(spill_df.withColumn("groups", keep(col("groups"))))

    runs = stored_df.filter("place IS NULL").select(
        "spill", "partition", "frames", "places", "links"
    )
    num_spills = runs.select("spill").distinct().count()
    pair_counts = merge_runs(runs, num_spills)
    doc_scores = compute_document_contributions(runs, pair_counts, num_spills)
    scored_df = stored_df.filter("place IS NOT NULL").join(
        doc_scores, ["spill", "place"], "left"
    )
    score_cols = (
        coalesce(name, lit(0)).alias(name) for name in ("n_best", "count_sum")
    )
    return Alignment(
        scored_df.select("doc_id", *METRIC_COLUMNS, *score_cols, "groups"),
        decode_pair_counts(pair_counts),
    )


def _align_and_spill(
    documents: DataFrame, get_tokenizers: Callable[[], TokenizerPair]
) -> DataFrame:
    spill_threshold = SPILL_RECORDS.get(documents.sparkSession)
    schema = buffers.arrow_schema(SPILL_SCHEMA)

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = buffers.iter_chunks_with_ids(batches, CHUNK_BYTES)
        spill_id = TaskContext.get().partitionId() << 32
        while True:
            spill_buffer, n_docs, n_records = [], 0, 0
            for ids, texts in chunks:
                groups = get_tokenizers().groups(texts)
                cols = {
                    "spill": np.full(len(ids), spill_id),
                    "place": n_docs + np.arange(len(ids)),
                }
                cols |= {"doc_id": ids, "groups": get_tokenizers().listing(groups)}
                yield buffers.build_padded_batch(cols | groups.figures(), schema)
                records = groups.records()
                spill_buffer.append(records._replace(places=n_docs + records.places))
                n_docs = n_docs + len(ids)
                n_records = n_records + len(records.pairs)
                if n_docs + n_records >= spill_threshold:
                    break
            if not spill_buffer:
                return
            runs = [run | {"spill": spill_id} for run in build_spill_runs(spill_buffer)]
            yield pa.RecordBatch.from_pylist(runs, schema)
            spill_id += 1

    prefixed_text = when(col("text") != "", concat(lit(" "), make_valid_utf8("text")))
    texts = documents.select(col("doc_id").cast("long"), prefixed_text.alias("text"))
    return texts.mapInArrow(align_partition, SPILL_SCHEMA)
