"""Measure how much a revision changes a text's fingerprint, using another document as a baseline.

The baseline is the next document by ID. Rows are range-partitioned by ID, and the first row of each
range is replicated to the end of the previous range (flagged ``is_guest``), wrapping around. Texts
are therefore shuffled once, and a single task revises, fingerprints and compares the rows of each
range without a join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    first,
    get,
    lead,
    length,
    lit,
    pmod,
    posexplode,
    row_number,
    sha2,
    when,
)

from rackrank.functions.lists import long_array
from rackrank.llm.expressions import text_or_empty
from rackrank.llm.fingerprints import (
    SAMPLES,
    estimate_similarity,
    signature_or_zeros,
    compute_signatures,
)
from rackrank.operators.numbering import number_rows
from rackrank.operators.partitioning import get_target_parallelism
from rackrank.session import Setting
from rackrank.sources.scratch import scratch_scope

# Maximum rows per range, assuming distinct IDs. The driver holds one ID per range.
ROWS_PER_RANGE = Setting("spark.rackrank.revisionRangeRows", 65_536)

MAX_ID = (1 << 63) - 1


def compare_revisions(
    documents: DataFrame,
    revise: Callable[[Column, Column], Column],
    samples: int = SAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Compare each full ``text`` with ``revise(text, next_text)`` and with the next text.

    Returns ``doc_id, n_chars, revised_sha256, signature, revised_signature`` and the similarity
    scores ``near_revised`` and ``near_next``. The next row is determined by ``doc_id`` (nulls
    last), then by text. The last row wraps around to the first, so a single row is paired with
    itself.

    Null texts and revisions are treated as empty. Duplicate rows and rows with null or duplicate
    IDs are preserved. Other columns are ignored. Empty input produces empty output.
    """
    id_window = Window.partitionBy("range").orderBy(
        "is_guest", asc_nulls_last("doc_id"), "text"
    )
    paired_df = _partition_by_range(
        documents.select("doc_id", text_or_empty().alias("text"))
    ).withColumns(
        {
            "place": row_number().over(id_window),
            "next_text": lead("text").over(id_window),
        }
    )
    revised_text = coalesce(revise(col("text"), text_or_empty("next_text")), lit(""))
    metric_cols = {
        "n_chars": length("text").cast("long"),
        "revised_sha256": sha2("revised", 256),
    }
    metrics_df = paired_df.withColumn("revised", revised_text).withColumns(metric_cols)

    # Attach the digest to a third, one-word placeholder text. This avoids hashing it with every
    # sample and preserves rows with no words. A struct key would disable Spark's fast hash map.
    key_cols = ["range", "place", "is_guest", "doc_id", "n_chars"]
    exploded_texts = posexplode(array("text", "revised", lit("digest"))).alias(
        "version", "text"
    )
    digest = when(col("version") == 2, col("revised_sha256")).otherwise("")
    versions_df = metrics_df.select(
        *key_cols, "revised_sha256", exploded_texts
    ).withColumn("digest", digest)
    signatures_df = compute_signatures(
        versions_df, [*key_cols, "version", "digest"], samples, seed
    )

    def get_signature(version: int) -> Column:
        version_signature = when(col("version") == version, col("signature"))
        return signature_or_zeros(first(version_signature, ignorenulls=True), samples)

    pivoted_df = signatures_df.groupBy(*key_cols).agg(
        F.max("digest").alias("revised_sha256"),
        get_signature(0).alias("signature"),
        get_signature(1).alias("revised_signature"),
    )
    next_signature = lead("signature").over(
        Window.partitionBy("range").orderBy("place")
    )
    similarity_cols = {
        "near_revised": estimate_similarity("signature", "revised_signature"),
        "near_next": estimate_similarity("signature", "following"),
    }
    similarities_df = pivoted_df.withColumn("following", next_signature).withColumns(
        similarity_cols
    )
    return similarities_df.filter("is_guest = 0").drop(
        "range", "place", "is_guest", "following"
    )


def _partition_by_range(documents: DataFrame) -> DataFrame:
    """Place each ID ``range`` in its own partition, adding boundary replicas flagged ``is_guest``."""
    sort_key = coalesce(col("doc_id").cast("long"), lit(MAX_ID))
    range_starts = _compute_range_starts(documents.select(sort_key.alias("position")))
    assigned_df = documents.withColumn(
        "home", _find_floor_index(range_starts, sort_key)
    )
    is_range_start = get(long_array(range_starts), "home") == sort_key
    replica_flag = explode(when(is_range_start, lit([0, 1])).otherwise(lit([0])))
    target_range = pmod(col("home") - col("is_guest"), len(range_starts))
    replicated_df = assigned_df.withColumn("is_guest", replica_flag).withColumn(
        "range", target_range
    )
    return replicated_df.drop("home").repartitionById(len(range_starts), "range")


def _compute_range_starts(positions_df: DataFrame) -> list[int]:
    spark = positions_df.sparkSession
    with scratch_scope(spark):
        numbered_df = number_rows(positions_df, ["position"], "number")
        range_size = min(
            ROWS_PER_RANGE.get(spark),
            math.ceil(numbered_df.count() / get_target_parallelism(spark)),
        )
        starts = numbered_df.filter(col("number") % max(range_size, 1) == 0).toArrow()[
            "position"
        ]
    return sorted(starts.unique().to_pylist()) or [0]


def _find_floor_index(sorted_values: Sequence[int], target: Column) -> Column:
    """Binary search ``sorted_values`` for the index of the last element that is <= ``target``."""
    values = long_array(sorted_values)
    strides = [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))]

    def advance(index: Column, stride: Column) -> Column:
        return when(get(values, index + stride) <= target, index + stride).otherwise(
            index
        )

    return aggregate(lit(strides), lit(0), advance)
