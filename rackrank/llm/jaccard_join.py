"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Shingles are sorted by ascending frequency, and identical sets are deduplicated into one node.
2. Nodes are joined on their prefix shingles. A node is pruned from a shingle's posting list if the
   length and positional filters rule out every other node in the list.
3. Each shingle is assigned to the most typical node containing it, the hub. Nodes containing a hub's
   assigned shingles form a star, so a set is shuffled once per star rather than once per shingle.
4. Each star is split into blocks of bounded size, and each block is joined with itself and the hub.
   Only the largest stars have multiple blocks, which are then joined with each other in tiles.

A pair is verified only in the star of its first common shingle, and in only one tile of that star.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from rackrank.functions.numbers import count_rows, total
from rackrank.llm import buffers
from rackrank.llm.components import connected_components, with_root
from rackrank.llm.prefix_filter import PrefixIndex
from rackrank.llm.shingle_ranks import build_ranked_shingle_sets
from rackrank.operators.partitioning import join_dimension, repartition_by_keys
from rackrank.session import Setting
from rackrank.sources.scratch import materialize

# Target number of sets per block of a star. Blocks of large sets hold fewer.
SETS_PER_BLOCK = Setting("spark.rackrank.joinBlockSets", 256)

# When sizing blocks, this many shingles count as one additional set.
SHINGLES_PER_SET = 2048

DIGEST_COLUMNS = ["digest_a", "digest_b"]
EDGE_SCHEMA = "node long, other long, overlap long"


@dataclass(frozen=True)
class JaccardJoin:
    """Materialized join state: document ``sets``, their equivalence ``classes``, and ``stars``."""

    sets: DataFrame
    classes: DataFrame
    stars: DataFrame
    min_percent: int

    @classmethod
    def of(
        cls, documents: DataFrame, shingle_words: int = 5, min_percent: int = 80
    ) -> JaccardJoin:
        """Prepare a join linking rows with a Jaccard similarity of at least ``min_percent`` percent.

        Each set holds the distinct hashes of the ``shingle_words``-word shingles of the full,
        ASCII-lowercased ``text``. A shorter text is one shingle. A text that is null or has no words
        has an empty set and matches nothing. Every input row, including duplicates, is a document
        with its own result row. A null ``doc_id`` is the minimum only if there is no non-null id.
        Other columns are ignored. Empty input produces empty output.
        """
        if shingle_words < 1 or not 0 < min_percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and min_percent between 1 and 100"
            )
        n_shared = size("shared")
        prefix_size = (
            n_shared - expr(f"int(({min_percent} * n_shingles + 99) DIV 100)") + 1
        )
        derived_cols = {
            "node": when(n_shared > 0, monotonically_increasing_id()),
            "n_shared": n_shared,
            "prefix": F.slice("shared", 1, greatest(prefix_size, lit(0))),
        }
        sets = build_ranked_shingle_sets(documents, shingle_words, min_percent)
        sets = materialize(sets.withColumns(derived_cols), {"compression": "zstd"})
        classes = materialize(
            sets.filter("n_shingles > 0")
            .groupBy(*DIGEST_COLUMNS, "n_shingles")
            .agg(F.min("doc_id").alias("class_id"), F.min("node").alias("node"))
        )
        nodes = sets.join(classes.select("node"), "node", "semi")
        return cls(sets, classes, _build_stars(nodes, min_percent), min_percent)

    def members(self) -> DataFrame:
        """Return ``doc_id, n_shingles, class_id``. The class id is the minimum id with the same set."""
        return self._by_document(self.classes, "class_id")

    def pairs(self) -> DataFrame:
        """Return one ``class_id, other_id, intersection, union`` row per pair of linked classes."""
        links = self._all_links()
        class_lookup = self.classes.select("node", "class_id", "n_shingles")
        links = links.join(class_lookup, "node").join(
            class_lookup.toDF("other", "other_id", "size"), "other"
        )
        ids = array_sort(array("class_id", "other_id"))
        return links.select(
            ids[0].alias("class_id"),
            ids[1].alias("other_id"),
            col("overlap").alias("intersection"),
            expr("n_shingles + size - overlap").alias("union"),
        )

    def link_counts(self) -> DataFrame:
        """Return :meth:`members` with ``n_links``, the number of other rows linked to each row.

        Exact duplicates are counted from their class size, without ever enumerating their pairs.
        """
        non_empty_sets = self.sets.filter("n_shingles > 0")
        class_sizes = materialize(
            self.classes.join(
                non_empty_sets.groupBy(*DIGEST_COLUMNS).count(), DIGEST_COLUMNS
            )
        )
        both_directions = expr("stack(2, node, other, other, node) AS (node, other)")
        neighbour_sizes = class_sizes.select(col("node").alias("other"), "count")
        directed_links = (
            self._all_links().select(both_directions).join(neighbour_sizes, "other")
        )
        neighbour_counts = directed_links.groupBy("node").agg(
            F.sum("count").alias("reached")
        )
        inter_class = neighbour_counts.join(class_sizes, "node").select(
            *DIGEST_COLUMNS, "reached"
        )
        intra_class = class_sizes.select(*DIGEST_COLUMNS, col("count") - 1)
        counts = (
            inter_class.union(intra_class)
            .groupBy(*DIGEST_COLUMNS)
            .agg(F.sum("reached").alias("n_links"))
        )
        labels = counts.join(
            class_sizes.select(*DIGEST_COLUMNS, "class_id"), DIGEST_COLUMNS
        )
        return join_dimension(self.sets, labels, DIGEST_COLUMNS, "left").select(
            "doc_id",
            "n_shingles",
            coalesce("class_id", "doc_id").alias("class_id"),
            coalesce("n_links", lit(0)).alias("n_links"),
        )

    def components(self) -> DataFrame:
        """Return ``doc_id, n_shingles, component_id``, labelling each component by its minimum id.

        Sets that are already connected are not compared, so the cost of a large near-duplicate
        cluster is proportional to its size rather than its number of pairs.
        """
        block_components = connected_components(
            self._links(self._within_blocks(), spanning=True)
        )
        labelled = with_root(
            self.classes.dropna(subset="node"), "node", block_components, "component"
        )
        if not self._crowded().isEmpty():
            tiles = _assign_cross_block_tiles(
                with_root(self._crowded(), "node", block_components, "component")
            )
            merged_components = connected_components(self._links(tiles, spanning=True))
            labelled = with_root(labelled, "component", merged_components, "component")
        labelled = materialize(labelled)
        min_ids = labelled.groupBy("component").agg(
            F.min("class_id").alias("component_id")
        )
        labels = join_dimension(labelled, min_ids, "component").select(
            *DIGEST_COLUMNS, "component_id"
        )
        return self._by_document(labels, "component_id")

    def _by_document(self, labels: DataFrame, label_col: str) -> DataFrame:
        joined = self.sets.join(
            labels.select(*DIGEST_COLUMNS, label_col), DIGEST_COLUMNS, "left"
        )
        return joined.select(
            "doc_id", "n_shingles", coalesce(label_col, "doc_id").alias(label_col)
        )

    def _all_links(self) -> DataFrame:
        singletons = self._crowded().withColumn("component", col("node"))
        return self._links(self._within_blocks()).union(
            self._links(_assign_cross_block_tiles(singletons))
        )

    def _crowded(self) -> DataFrame:
        return self.stars.filter("blocks > 1 AND node != star")

    def _within_blocks(self) -> DataFrame:
        spokes = self.stars.filter("node != star")
        hubs = self.stars.filter("node = star").drop("block")
        block_members = spokes.unionByName(
            spokes.select("star", "block").distinct().join(hubs, "star")
        )
        node_labels = (
            col("node").alias(name) for name in ("block", "side", "component")
        )
        return block_members.select(
            "star", col("block").alias("tile"), "node", "openers", *node_labels
        )

    def _links(self, tiles: DataFrame, spanning: bool = False) -> DataFrame:
        """Find links between a tile's members that differ in ``block``, ``side`` and ``component``.

        :param spanning: return only the component pairs needed to form a spanning forest.
        """
        min_percent = self.min_percent

        def join_tile(tile: pa.Table) -> pa.Table:
            return _find_tile_edges(tile, min_percent, spanning)

        tile_sets = tiles.join(self.sets.select("node", "n_shingles", "shared"), "node")
        by_tile = repartition_by_keys(tile_sets, ["star", "tile"]).groupBy(
            "star", "tile"
        )
        links = by_tile.applyInArrow(join_tile, EDGE_SCHEMA)
        return links.drop("overlap") if spanning else links


def _build_stars(nodes: DataFrame, min_percent: int) -> DataFrame:
    """Build and materialize ``star, node, openers, load, blocks, block``.

    ``openers`` holds the positions of the star's shingles in the node's prefix. A position's
    ``reach`` is the size of the largest set that can still match if no earlier shingle is shared.
    """
    max_match_size = f"({100 + min_percent} * bigint(n_shared - place) - {min_percent} * n_shingles) DIV {min_percent}"
    load = (1 + col("n_shared") / SHINGLES_PER_SET) / SETS_PER_BLOCK.get(
        nodes.sparkSession
    )
    node_cols = "node", "n_shingles", "n_shared", "mean_level"
    postings = nodes.select(*node_cols, posexplode("prefix").alias("place", "shingle"))
    postings = postings.withColumn("reach", expr(max_match_size))
    shingle_stats = postings.groupBy("shingle").agg(
        count_rows().alias("holders"),
        F.min("n_shingles").alias("least_size"),
        F.max("reach").alias("most_reach"),
        F.max(struct("mean_level", "node"))["node"].alias("star"),
    )
    members = materialize(
        join_dimension(
            postings,
            shingle_stats.filter("holders > 1 AND most_reach >= least_size"),
            "shingle",
        )
        .filter("reach >= least_size AND n_shingles <= most_reach")
        .groupBy("star", "node")
        .agg(collect_list("place").alias("openers"), first(load).alias("load"))
    )
    sizes = members.groupBy("star").agg(
        ceil(F.sum("load")).alias("blocks"), count_rows()
    )
    sizes = (
        sizes.toDF("star", "blocks", "members").filter("members > 1").drop("members")
    )
    return materialize(
        join_dimension(members, sizes, "star").withColumn(
            "block", _node_hash_bucket("blocks")
        )
    )


def _assign_cross_block_tiles(members: DataFrame) -> DataFrame:
    """Hash each star's members into new buckets and replicate them to one tile per bucket pair.

    The buckets of the star's largest component are numbered last and never paired with each other.
    """
    loads = members.groupBy("star", "component").agg(F.sum("load").alias("load"))
    largest = loads.groupBy("star").agg(
        F.max(struct("load", "component")).alias("largest")
    )
    outside_largest = col("component") != col("largest.component")
    members = materialize(
        join_dimension(members, largest, "star").withColumn("is_stray", outside_largest)
    )
    bucket_counts = members.groupBy("star").agg(
        ceil(total(when(col("is_stray"), col("load")))).alias("strays"),
        ceil(F.max("largest.load")).alias("settled"),
    )
    n_other_buckets = col("strays")
    n_largest_buckets = col("settled")
    bucket = when(col("is_stray"), _node_hash_bucket("strays")).otherwise(
        n_other_buckets + _node_hash_bucket("settled")
    )
    n_tiles = when(col("is_stray"), n_other_buckets + n_largest_buckets).otherwise(
        n_other_buckets
    )
    tile_members = members.join(
        materialize(bucket_counts.filter("strays > 0")), "star"
    ).withColumn("part", bucket)
    tile_members = tile_members.withColumn(
        "other", explode(sequence(lit(0), n_tiles - 1))
    )
    tile = least("part", "other") * (n_other_buckets + n_largest_buckets) + greatest(
        "part", "other"
    )
    side = when(col("part") == col("other"), col("node")).otherwise(col("part"))
    labels = "block", side.alias("side"), "component"
    return tile_members.select("star", tile.alias("tile"), "node", "openers", *labels)


def _node_hash_bucket(n_buckets_col: str) -> Column:
    return pmod(xxhash64("node"), n_buckets_col)


def _find_tile_edges(tile: pa.Table, min_percent: int, spanning: bool) -> pa.Table:
    tile = tile.sort_by([("n_shingles", "ascending"), ("node", "ascending")])
    node, block, side, component = (
        tile[name].to_numpy().copy() for name in ("node", "block", "side", "component")
    )
    index = PrefixIndex(
        tile["n_shingles"].to_numpy(), tile["shared"].combine_chunks(), min_percent
    )
    prefix_positions, bounds = buffers.flatten_lists(tile["openers"].combine_chunks())
    links = [np.zeros((3, 0), np.int64)]
    for i in range(1, len(tile)):
        is_eligible = (
            (block != block[i]) & (side != side[i]) & (component != component[i])
        )
        if not is_eligible[:i].any():
            continue
        candidates = index.candidates(
            i, is_eligible, prefix_positions[bounds[i] : bounds[i + 1]]
        )
        if not len(candidates):
            continue
        candidates, overlaps = index.verified(i, candidates)
        if spanning:
            matched_components = np.unique(component[candidates])
            links.append(
                np.stack(np.broadcast_arrays(component[i], matched_components, 0))
            )
            component[np.isin(component, matched_components)] = component[i]
        else:
            links.append(
                np.stack(np.broadcast_arrays(node[i], node[candidates], overlaps))
            )
    return pa.table(list(np.hstack(links)), ["node", "other", "overlap"])
