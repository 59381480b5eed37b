"""Near-duplicate detection using MinHash LSH with tensored banding and exact edge verification.

1. Collapse documents with identical shingle sets into one node, so duplicates add no further work.
2. Drop half-keys that are unique to one node, and combine the rest pairwise into LSH table keys.
3. Turn each bucket into a star graph around its most central member, instead of listing all pairs.
4. Compare each node with the centre it shares the most buckets with. This merges nearly all groups.
5. A star covers every bucket of its centre. If it still spans multiple components, compare its
   members in tiles of bounded size, so that no bucket is capped and no candidate is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log2,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftleft,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from rackrank.llm import buffers
from rackrank.llm.components import connected_components, with_root
from rackrank.llm.expressions import row_key, unused_column_name, with_struct_fields
from rackrank.llm.minhash import MinHash
from rackrank.operators.partitioning import (
    broadcast_if_small,
    join_dimension,
    repartition_by_keys,
)
from rackrank.session import Setting, limit_arrow_batch_bytes
from rackrank.sources.scratch import materialize

# Target number of shingles per block. Each comparison task holds two blocks of a star in memory.
SHINGLES_PER_BLOCK = Setting("spark.rackrank.duplicateBlockShingles", 1 << 19)

# Approximate limit on sets per block, since comparison cost is quadratic in the number of sets.
SETS_PER_BLOCK = 128

# Per-set overhead, in shingles, used to size a star. Stars larger than a block are pruned first.
SET_OVERHEAD = 64

DIGEST_COLUMNS = ["digest_a", "digest_b"]
SKETCH_SCHEMA = "n_shingles long, digest_a long, digest_b long, halves array<long>"
NODE_BITS = 56
MIXED_SIDE = -1


def find_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each ``doc_id, text`` input row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true when
    it equals ``doc_id``. Null texts and texts without words have no shingles and match nothing.
    Texts are never truncated, and duplicate rows are preserved. A null id is chosen only if the
    group has no other id. Other columns are ignored. Empty input produces empty output.
    """
    component_id = col("first.doc_id")
    return _with_group_representative(documents, minhash).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep one row, with all its columns, per group found by :func:`find_near_duplicates`.

    Among rows with the same ``doc_id`` and ``text``, the one whose JSON sorts first is kept. Only
    those rows are shuffled, provided the keys of the dropped rows are few enough to broadcast.
    """
    key_col = unused_column_name(documents)
    is_kept = (col("key") == col("first.key")).alias("stays")
    key_counts = (
        _with_group_representative(documents, minhash)
        .groupBy(col("key").alias(key_col), is_kept)
        .count()
    )
    affected_keys = materialize(key_counts.filter("count > 1 OR NOT stays"))
    n_affected, n_repeated = affected_keys.agg(count("*"), count_if("stays")).first()
    keyed = documents.withColumn(key_col, row_key())
    unique_rows = keyed.join(
        broadcast_if_small(affected_keys, n_affected), key_col, "anti"
    ).drop(key_col)
    if not n_repeated:
        return unique_rows

    repeated_rows = keyed.join(
        broadcast_if_small(affected_keys.filter("stays"), n_repeated), key_col, "semi"
    )
    row_number_col = unused_column_name(keyed)
    window = Window.partitionBy(key_col).orderBy(to_json(struct("*")))
    deduplicated = repeated_rows.withColumn(
        row_number_col, row_number().over(window)
    ).filter(col(row_number_col) == 1)
    return unique_rows.union(deduplicated.drop(key_col, row_number_col))


def _with_group_representative(documents: DataFrame, minhash: MinHash) -> DataFrame:
    """Return ``doc_id, key, n_shingles`` per row, with its representative's id and key in ``first``."""
    limit_arrow_batch_bytes(documents.sparkSession)
    texts = documents.select("doc_id", row_key().alias("key"), "text")
    sketch_udf = buffers.make_text_udf(minhash.sketches, SKETCH_SCHEMA)
    sketches = materialize(with_struct_fields(texts, sketch_udf("text")).drop("text"))

    doc_ref = struct(isnull("doc_id").alias("is_null"), "doc_id", "key")
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy(*DIGEST_COLUMNS)
        .agg(F.min(doc_ref).alias("first"), first("halves").alias("halves"))
        .withColumn("node", monotonically_increasing_id())
    )
    star_edges = materialize(_build_star_edges(_build_lsh_keys(nodes)))
    candidates = materialize(_get_candidate_texts(texts, nodes, star_edges))

    components = connected_components(
        _find_best_centre_edges(star_edges, candidates, minhash)
    )
    unresolved = materialize(
        _find_unresolved_stars(star_edges, candidates, components, minhash)
    )
    merged_components = connected_components(_find_remaining_edges(unresolved, minhash))

    grouped = with_root(nodes.drop("halves"), "node", components, "component")
    grouped = materialize(
        with_root(grouped, "component", merged_components, "component")
    )
    representatives = grouped.groupBy("component").agg(F.min("first").alias("first"))
    digest_lookup = join_dimension(
        grouped.drop("first"), representatives, "component"
    ).select(*DIGEST_COLUMNS, "first")
    return sketches.join(digest_lookup, DIGEST_COLUMNS, "left").withColumn(
        "first", coalesce("first", doc_ref)
    )


def _build_lsh_keys(nodes: DataFrame) -> DataFrame:
    """Return ``node, crowd, table_key``. ``crowd`` sums the counts of the node's shared half-keys."""
    half_keys = nodes.select("node", explode("halves").alias("half"))
    shared_counts = half_keys.groupBy("half").count().filter("count > 1")
    by_node = join_dimension(half_keys, shared_counts, "half").groupBy("node")
    sorted_halves = sort_array(collect_list("half")).alias("shared")
    shared_halves = materialize(
        by_node.agg(sorted_halves, F.sum("count").alias("crowd"))
    )
    left_halves = shared_halves.select(
        "*", posexplode("shared").alias("place", "left_half")
    )
    right_halves = F.slice("shared", col("place") + 2, size("shared"))
    pairs = left_halves.select(
        "node", "crowd", "left_half", explode(right_halves).alias("right_half")
    )
    return pairs.select(
        "node", "crowd", xxhash64("left_half", "right_half").alias("table_key")
    )


def _build_star_edges(lsh_keys: DataFrame) -> DataFrame:
    """Return ``node, centre, tables``. ``tables`` counts the node's buckets with that centre."""
    centrality = least(floor(4 * log2("crowd")), lit(127))
    most_central = F.max(shiftleft(centrality, NODE_BITS) + col("node"))
    centres = lsh_keys.groupBy("table_key").agg(
        most_central.bitwiseAND((1 << NODE_BITS) - 1).alias("centre")
    )
    # Force a sort-merge join: the planner ignores the explode's fan-out and would broadcast the keys.
    edges = lsh_keys.join(centres.hint("rebalance").hint("merge"), "table_key").filter(
        "node != centre"
    )
    return edges.groupBy("node", "centre").agg(count("*").alias("tables"))


def _get_candidate_texts(
    texts: DataFrame, nodes: DataFrame, star_edges: DataFrame
) -> DataFrame:
    """Return ``node, text`` for nodes that share a bucket with another node."""
    candidate_nodes = star_edges.select(
        explode(array("node", "centre")).alias("node")
    ).distinct()
    candidate_keys = materialize(
        nodes.join(candidate_nodes, "node").select("node", "first.key")
    )
    candidate_texts = texts.join(
        broadcast_if_small(candidate_keys, candidate_keys.count()), "key"
    )
    return candidate_texts.select(
        "node", make_valid_utf8("text").alias("text")
    ).dropDuplicates(["node"])


def _find_best_centre_edges(
    star_edges: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Verify each node against its most frequent centre, replicating the centre once per block."""

    def verify_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre_set = None
        for batch in batches:
            centre_mask = batch["node"].to_numpy() == batch["centre"].to_numpy()
            is_edge = []
            for is_centre, node_set in zip(
                centre_mask, minhash.each_set(batch["text"])
            ):
                centre_set = node_set if is_centre else centre_set
                is_edge.append(
                    not is_centre and minhash.are_linked(node_set, centre_set)
                )
            yield batch.select(["node", "centre"]).filter(pa.array(is_edge, pa.bool_()))

    best_centres = star_edges.groupBy("node").agg(
        F.max(struct("tables", "centre"))["centre"].alias("centre")
    )
    block_counts = best_centres.groupBy("centre").agg(
        ceil(count("*") / SETS_PER_BLOCK).alias("blocks")
    )
    assignments = join_dimension(best_centres, block_counts, "centre").withColumn(
        "block", pmod(xxhash64("node"), "blocks")
    )
    block_members = assignments.select(
        "centre", "block", explode(array("node", "centre")).alias("node")
    )
    blocks = (
        materialize(block_members.distinct())
        .join(candidates, "node")
        .repartition("centre", "block")
    )
    sorted_blocks = blocks.sortWithinPartitions(
        "centre", "block", col("node") != col("centre")
    )
    return sorted_blocks.mapInArrow(verify_edges, "node long, centre long")


def _find_unresolved_stars(
    star_edges: DataFrame,
    candidates: DataFrame,
    components: DataFrame,
    minhash: MinHash,
) -> DataFrame:
    """Return ``star, component, node, shingles`` for stars that span multiple components."""
    endpoints = star_edges.select("centre", explode(array("node", "centre"))).toDF(
        "star", "node"
    )
    members = materialize(
        with_root(endpoints.distinct(), "node", components, "component")
    )
    unresolved_stars = (
        members.groupBy("star").agg(_spans_components()).filter("is_spread")
    )
    by_node = join_dimension(members, unresolved_stars, "star").groupBy(
        "node", "component"
    )
    with_text = by_node.agg(collect_list("star").alias("stars")).join(
        candidates, "node"
    )
    shingles = buffers.make_text_udf(minhash.listed_sets, "array<long>")("text")
    with_shingles = with_struct_fields(with_text, struct(shingles.alias("shingles")))
    return with_shingles.select(
        explode("stars").alias("star"), "component", "node", "shingles"
    )


def _spans_components() -> Column:
    return (F.min("component") < F.max("component")).alias("is_spread")


def _find_remaining_edges(unresolved: DataFrame, minhash: MinHash) -> DataFrame:
    """Return enough component pairs to merge all components that contain matching sets."""
    shingles_per_block = SHINGLES_PER_BLOCK.get(unresolved.sparkSession)
    star_sizes = unresolved.groupBy("star").agg(
        F.sum(size("shingles") + SET_OVERHEAD).alias("size")
    )
    large_stars = materialize(star_sizes.filter(col("size") > shingles_per_block))
    if not large_stars.isEmpty():
        prunable = _find_prunable_members(
            unresolved.join(large_stars, "star", "semi"), minhash
        )
        unresolved = materialize(unresolved.join(prunable, ["star", "node"], "anti"))

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        columns = (tile[name].to_numpy() for name in ("component", "asks", "answers"))
        pairs = minhash.joins_between(tile["shingles"].combine_chunks(), *columns)
        edges = np.array(pairs, np.int64).reshape(-1, 2)
        return pa.table({"one": edges[:, 0], "other": edges[:, 1]})

    tiled = repartition_by_keys(
        _assign_tiles(unresolved, shingles_per_block), ["star", "tile"]
    )
    return tiled.groupBy("star", "tile").applyInArrow(
        find_tile_edges, "one long, other long"
    )


def _find_prunable_members(members: DataFrame, minhash: MinHash) -> DataFrame:
    """Return members that share too few shingles with their star's other components to match.

    The bound is exact and prunes, in linear time, texts that have only a passage in common.
    """
    occurrences = members.withColumn("shingle", explode("shingles")).select(
        "star", "component", "node", xxhash64("star", "shingle").alias("shingle")
    )
    shared_shingles = (
        occurrences.groupBy("shingle").agg(_spans_components()).filter("is_spread")
    )
    below_threshold = 100 * count("is_spread") < minhash.min_percent * count("*")
    by_member = join_dimension(occurrences, shared_shingles, "shingle", "left").groupBy(
        "star", "node"
    )
    return by_member.agg(below_threshold.alias("too_few")).filter("too_few")


def _assign_tiles(members: DataFrame, shingles_per_block: int) -> DataFrame:
    """Hash members into blocks and replicate each to every tile (block pair) containing its block.

    Each large component gets its own ``side``, whose blocks are never compared with each other, so
    a huge group with a few outliers has linear cost. All small components share ``MIXED_SIDE``.
    """
    load = F.sum(size("shingles") / shingles_per_block + 1 / SETS_PER_BLOCK).alias(
        "load"
    )
    side = when(col("load") > 1, col("component")).otherwise(MIXED_SIDE)
    component_sides = materialize(
        members.groupBy("star", "component").agg(load).withColumn("side", side)
    )
    sides = materialize(
        component_sides.groupBy("star", "side").agg(ceil(F.sum("load")).alias("parts"))
    )
    side_pairs = sides.join(
        sides.toDF("star", "other_side", "other_parts"), "star"
    ).filter((col("side") != col("other_side")) | (col("side") == MIXED_SIDE))
    routes = materialize(
        join_dimension(component_sides.drop("load"), side_pairs, ["star", "side"])
    )
    replicated = members.join(routes, ["star", "component"])
    replicated = replicated.withColumn(
        "other_part", explode(sequence(lit(0), col("other_parts") - 1))
    )

    block = array("side", pmod(xxhash64("node"), "parts"))
    other_block = array("other_side", "other_part")
    return replicated.select(
        "star",
        xxhash64(least(block, other_block), greatest(block, other_block)).alias("tile"),
        (block <= other_block).alias("asks"),
        (block >= other_block).alias("answers"),
        "component",
        "shingles",
    )
