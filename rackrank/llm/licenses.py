"""Detect licence notices by diagonal voting, using only built-in Spark functions.

Each word n-gram of each text is hashed and joined to its positions in the templates. All hits from
an exact copy of a template fall on one diagonal: text position minus template position is constant.
An inserted or deleted word shifts later hits to a neighbouring diagonal, so nearby diagonals are
merged, and the merged span is accepted if it is similar enough to the template.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    lower,
    max_by,
    min_by,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rackrank.llm.expressions import (
    join_results,
    count_matches,
    extract_matches,
    row_key,
    text_or_empty,
)
from rackrank.llm.license_templates import TEMPLATES, Template
from rackrank.operators.partitioning import broadcast_if_small

# Digits, ASCII letters and all non-ASCII characters, in Java and Python regex syntax.
LICENSE_WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"
TEMPLATE_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")

NGRAM_SIZE = 3

# A template shorter than this is a phrase and must match word for word.
MIN_NOTICE_WORDS = 8

# Diagonals within this distance are merged into a single match of a notice.
DIAGONAL_SLACK = 6


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = 0.7,
) -> DataFrame:
    """Add columns summarising the :func:`license_spans` in each row's ``text``.

    ``n_words`` is the word count. ``n_base`` counts base template matches, and ``first_word`` and
    ``last_word`` are their minimum and maximum start positions, or null. ``base_labels`` and
    ``labels`` are sorted arrays of distinct labels, and ``score`` is the highest span score, or 0.

    Null text is treated as empty, and long texts are never truncated. Rows with null or duplicate
    ids and duplicate rows are all preserved. Result columns overwrite input columns of the same
    name, and other columns pass through. Empty input produces empty output.
    """
    base_start = when(col("is_base"), col("first_word"))
    base_label = when(col("is_base"), col("label"))
    summaries = (
        license_spans(documents, templates, min_score)
        .groupBy("key")
        .agg(
            count(base_start).alias("n_base"),
            F.min(base_start).alias("first_word"),
            F.max(base_start).alias("last_word"),
            sort_array(collect_set(base_label)).alias("base_labels"),
            sort_array(collect_set("label")).alias("labels"),
            F.max("score").alias("score"),
        )
    )
    n_words = count_matches(text_or_empty(), LICENSE_WORD_PATTERN)
    defaults = {
        "n_base": lit(0),
        "base_labels": array(),
        "labels": array(),
        "score": lit(0),
    }
    scanned = join_results(documents.withColumn("n_words", n_words), summaries)
    return scanned.withColumns(
        {name: coalesce(name, value) for name, value in defaults.items()}
    )


def license_spans(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = 0.7,
) -> DataFrame:
    """Return ``key, doc_id, label, is_base, first_word, last_word, score`` for each verified span.

    ``score`` is the number of matched template words divided by the template or span length,
    whichever is greater. Phrases must score 1 and notices at least ``min_score``. If a word matches
    more than once, the match nearest the diagonal with the most votes is used, so repeated text
    next to a notice does not extend its span. Rows with the same ``doc_id`` and ``text`` share a
    ``key`` and are reported once.
    """
    lengths = [
        len(TEMPLATE_WORD_PATTERN.findall(template.text)) for template in templates
    ]
    if not lengths or not all(lengths):
        raise ValueError("templates are needed, each with at least one word")
    ngram_sizes = sorted({min(NGRAM_SIZE, length) for length in lengths})
    index = broadcast_if_small(
        _build_template_ngrams(documents.sparkSession, templates), sum(lengths)
    )

    texts = documents.select(
        row_key().alias("key"), "doc_id", _extract_words(text_or_empty())
    )
    ngrams = _explode_ngrams(texts.withColumn("width", explode(lit(ngram_sizes))))
    # Written as an equality, this check would become a join key and be computed for every n-gram.
    is_exact_match = array_contains(array("template_gram"), col("gram"))
    hits = ngrams.join(index, "gram_hash").filter(is_exact_match)

    group_cols = ["key", "doc_id", "template", "label", "is_base", "length"]
    is_phrase = col("length") < MIN_NOTICE_WORDS
    diagonals = (
        hits.withColumn("word", explode("template_words"))
        .groupBy(*group_cols, (col("place") - col("template_place")).alias("diagonal"))
        .agg(collect_set("word").alias("votes"))
    )

    window = Window.partitionBy("key").orderBy("template", "diagonal")
    gap = col("diagonal") - lag("diagonal").over(window)
    is_band_start = (is_phrase | (gap > DIAGONAL_SLACK)).eqNullSafe(True).cast("long")
    bands = diagonals.withColumn("opens", is_band_start).withColumn(
        "band", F.sum("opens").over(window)
    )

    rank_key = struct(size("votes"), -col("diagonal"))
    best_diagonal = max_by("diagonal", rank_key).over(
        Window.partitionBy("key", "template", "band")
    )
    text_position = (col("diagonal") + col("word")).cast("long")
    spans = (
        bands.withColumn("drift", F.abs(col("diagonal") - best_diagonal))
        .withColumn("word", explode("votes"))
        .groupBy(*group_cols, "band", "word")
        .agg(min_by(text_position, struct("drift", "diagonal")).alias("in_text"))
        .groupBy(*group_cols, "band")
        .agg(
            F.min("in_text").alias("first_word"),
            F.max("in_text").alias("last_word"),
            count("word").alias("found"),
        )
    )
    score = col("found") / greatest("length", col("last_word") - col("first_word") + 1)
    verified = spans.filter(score >= when(is_phrase, 1.0).otherwise(min_score))
    return verified.select(
        "key",
        "doc_id",
        "label",
        "is_base",
        "first_word",
        "last_word",
        score.alias("score"),
    )


def _extract_words(text: Column) -> Column:
    """Extract lowercased words. No non-ASCII letter lowercases to one used in a base phrase."""
    return extract_matches(lower(text), LICENSE_WORD_PATTERN).alias("words")


def _explode_ngrams(texts: DataFrame) -> DataFrame:
    """Explode ``words`` into one ``place, gram, gram_hash`` row per n-gram of size ``width``."""
    start, width = col("place"), col("width")
    max_start = size("words") - width
    exploded = texts.withColumn(
        "place", explode(when(max_start >= 0, sequence(lit(0), max_start)))
    )
    ngram_words = (when(width > n, get("words", start + n)) for n in range(NGRAM_SIZE))
    ngram_cols = {
        "gram_hash": xxhash64(*ngram_words),
        "gram": F.slice("words", start + 1, width),
    }
    return exploded.withColumns(ngram_cols).drop("words")


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    records = (
        struct(
            lit(template_id).alias("template"),
            lit(template.label).alias("label"),
            lit(template.is_base).alias("is_base"),
            _extract_words(lit(template.text)),
        )
        for template_id, template in enumerate(templates)
    )
    templates_df = spark.range(1, numPartitions=1).select(inline(array(*records)))
    size_cols = {
        "length": size("words"),
        "width": least(size("words"), lit(NGRAM_SIZE)),
    }
    return _explode_ngrams(templates_df.withColumns(size_cols)).select(
        "gram_hash",
        "template",
        "label",
        "is_base",
        "length",
        col("place").alias("template_place"),
        col("gram").alias("template_gram"),
        sequence("place", col("place") + col("width") - 1).alias("template_words"),
    )
