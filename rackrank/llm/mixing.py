"""Mix the sources of a corpus according to target weights, with exact token budgets.

A source whose budget exceeds its size is repeated for whole epochs. To fill the remainder, its
documents are range-sorted by a hash, a distributed prefix sum of their sizes finds the document
that exhausts the budget, and everything before that cutoff is included once more. Only keys and
sizes are sorted, a large source spans many partitions, and the sources table is never collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat_ws,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
    xxhash64,
)

from rackrank.functions.numbers import total
from rackrank.llm.expressions import extract_matches, text_or_empty, words
from rackrank.llm.prefix_sums import with_exclusive_prefix_sum
from rackrank.operators.numbering import number_rows
from rackrank.operators.partitioning import join_dimension
from rackrank.sources.scratch import materialize

PLAN_COLUMNS = ("size", "source_size", "target", "taken")


def word_count() -> Column:
    return F.size(words(text_or_empty())).cast("long")


def plan_mix(
    documents: DataFrame,
    weights: DataFrame | Sequence[float],
    size: Column,
    *,
    total_share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Add ``size, source_size, target, taken`` to rows with ``doc_id`` and ``source``.

    ``weights`` is a table of ``source, weight``, or a sequence cycled over the sources in ascending
    order. The budget, ``total_share`` of the total size, is split across sources by weight. Each
    ``target`` is capped at ``max_epochs`` times its source's size, and the excess is redistributed
    to the other sources. ``taken`` counts a row's tokens in the mix, including repeats; per source
    it sums to the rounded target.

    A null source is treated as a separate source and sorts last. Sources without a positive weight
    get no tokens. A null or negative size counts as 0. Rows are ordered by a hash of ``seed`` and
    ``doc_id``, then by content, so results are deterministic. Rows with null or duplicate ids and
    duplicate rows each count as a separate document. Result columns overwrite input columns of the
    same name. Empty input produces empty output.
    """
    plan = _build_plan(documents, weights, size, total_share, max_epochs, seed)
    passthrough_cols = [
        name for name in documents.columns if name.lower() not in PLAN_COLUMNS
    ]
    return plan.select(
        *(col("row")[name].alias(name) for name in passthrough_cols), *PLAN_COLUMNS
    )


def mix_documents(
    documents: DataFrame,
    weights: DataFrame | Sequence[float],
    *,
    total_share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
    whole_documents: bool = False,
) -> DataFrame:
    """Return the documents that :func:`plan_mix` samples by word count, with one row per copy.

    The ``text`` that exhausts a source's budget is truncated at that word. With ``whole_documents``
    it is instead included in full if at least half of it fits. Texts without words are excluded.
    """
    plan = _build_plan(
        documents, weights, word_count(), total_share, max_epochs, seed
    ).filter("taken > 0")
    remaining_words = explode(sequence("taken", lit(1), -col("size")))
    copies = plan.withColumn("owed", remaining_words)
    if whole_documents:
        return copies.filter("2 * owed >= size").select("row.*")
    text = col("row.text")
    prefix = concat_ws(
        "", F.slice(extract_matches(text, r"\G\s*+\S+"), 1, col("owed").cast("int"))
    )
    truncated = when(col("owed") < col("size"), prefix).otherwise(text)
    return copies.select(col("row").withField("text", truncated).alias("row")).select(
        "row.*"
    )


def _build_plan(
    documents: DataFrame,
    weights: DataFrame | Sequence[float],
    size: Column,
    total_share: float,
    max_epochs: float,
    seed: int,
) -> DataFrame:
    """Return each input row as a ``row`` struct, alongside the ``PLAN_COLUMNS``."""
    size = greatest(size.cast("long"), lit(0))
    content_hash = xxhash64("text") if "text" in documents.columns else lit(0)
    # Materialize the generated ids so that they are a stable tiebreaker, even for duplicate rows.
    rows = materialize(
        documents.select(
            struct("*").alias("row"),
            _source_key(),
            size.alias("size"),
            xxhash64(lit(seed), "doc_id").alias("draw"),
            content_hash.alias("content"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    sort_cols = ["draw", "size", "content", "serial"]
    sources = _assign_source_weights(rows, weights)
    target = _compute_token_targets(sources, total_share, max_epochs)
    budget = floor(least(target + 0.5, max_epochs * col("source_size")))
    sources = sources.withColumns({"target": target, "budget": budget}).withColumns(
        {
            "epochs": expr("budget DIV greatest(source_size, 1)"),
            "rest": expr("budget % greatest(source_size, 1)"),
        }
    )

    row_offsets = with_exclusive_prefix_sum(
        rows.select("key", *sort_cols), ["key.source", *sort_cols], "size", "before"
    )
    source_offsets = with_exclusive_prefix_sum(
        sources, ["key.source"], "source_size", "start"
    )
    remaining = col("start") + col("rest") - col("before")
    cutoffs = (
        join_dimension(row_offsets, source_offsets, "key")
        .filter((remaining >= 0) & (remaining < col("size")))
        .select("key", struct(*sort_cols).alias("cut"), remaining.alias("at_cut"))
    )

    sort_key = struct(*sort_cols)
    partial_epoch_tokens = when(sort_key < col("cut"), col("size")).when(
        sort_key == col("cut"), col("at_cut")
    )
    sampled_tokens = col("epochs") * col("size") + partial_epoch_tokens.otherwise(0)
    source_plan = materialize(sources.join(cutoffs, "key", "left"))
    return (
        rows.join(source_plan, "key")
        .withColumn("taken", sampled_tokens)
        .select("row", *PLAN_COLUMNS)
    )


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct(col("source").alias("source")).alias("key")


def _assign_source_weights(
    rows: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    source_sizes = rows.groupBy("key").agg(F.sum("size").alias("source_size"))
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy(_source_key()).agg(
            F.sum("weight").alias("weight")
        )
        weighted = materialize(source_sizes.join(source_weights, "key", "left"))
    else:
        numbered = number_rows(source_sizes, [asc_nulls_last("key.source")], "number")
        cyclic_weight = get(
            lit(list(weights)), (col("number") % len(weights)).cast("int")
        )
        weighted = numbered.withColumn("weight", cyclic_weight).drop("number")
    return weighted.withColumn(
        "weight", greatest(col("weight").cast("double"), lit(0.0))
    )


def _compute_token_targets(
    sources: DataFrame, total_share: float, max_epochs: float
) -> Column:
    """Allocate by water-filling: raise tokens per unit weight until no more sources hit their cap."""
    cap = max_epochs * col("source_size")
    weight = col("weight")
    tokens_per_weight, n_capped = 0.0, None
    while True:
        is_capped = tokens_per_weight * weight > cap
        sums = sources.agg(
            count_if(is_capped).alias("stopped"),
            (total_share * total("source_size") - total(when(is_capped, cap))).alias(
                "free"
            ),
            total(when(~is_capped, weight)).alias("weight"),
        ).first()
        if sums.stopped == n_capped or not sums.weight:
            return least(tokens_per_weight * weight, cap)
        tokens_per_weight = max(tokens_per_weight, sums.free / sums.weight)
        n_capped = sums.stopped
