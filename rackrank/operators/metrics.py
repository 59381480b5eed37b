"""Evaluation metrics for ranking and regression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    get,
    inline,
    least,
    lit,
    log2,
    sequence,
    sort_array,
    stddev_pop,
    struct,
    transform,
    try_divide,
    var_pop,
    when,
)

from rackrank.functions.numbers import count_rows
from rackrank.operators.partitioning import join_dimension

RANKING_METRICS = ("recall", "mrr", "ndcg", "hit", "precision")


def find_hits(truth_df: DataFrame, recommendations_df: DataFrame, k: int) -> DataFrame:
    """Return ``truth_size`` and ``hits`` (ascending hit positions) for each evaluation case.

    A ground-truth article is a hit at its first position in the top ``k``. Duplicates in a list
    occupy positions but don't count again, and a case without recommendations has no hits.

    :param truth_df: distinct ``customer_id, article_id`` rows. Ground truth is never collected into
        an array, so a customer may have any number of purchases.
    :param recommendations_df: ``customer_id, article_ids``. Any additional columns distinguish
        cases for the same customer.
    """
    joined_df = join_dimension(truth_df, recommendations_df, "customer_id", "left")
    case_keys = [
        name for name in joined_df.columns if name not in ("article_id", "article_ids")
    ]
    position = array_position("article_ids", col("article_id"))
    hits = sort_array(collect_list(when(position.between(1, k), position)))
    return joined_df.groupBy(*case_keys).agg(
        count_rows().alias("truth_size"), hits.alias("hits")
    )


def find_target_hits(
    cases_df: DataFrame, ranked_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Like :func:`find_hits`, for cases with one relevant article, ``ranked_df.target_id``."""
    matches_df = ranked_df.filter("article_id = target_id").select(*on, "rank")
    hits = array_compact(array(col("rank").cast("bigint")))
    joined_df = cases_df.join(matches_df, list(on), "left")
    return joined_df.select(
        *on, lit(1).cast("bigint").alias("truth_size"), hits.alias("hits")
    )


def case_metric(name: str, k: int) -> Column:
    """Compute one of ``RANKING_METRICS``, or ``map`` (average precision), from a case's hits."""
    hits = col("hits")
    hit_count = array_size("hits")
    max_hits = least("truth_size", lit(k))

    def array_sum(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x)

    def dcg(positions: Column) -> Column:
        return array_sum(transform(positions, lambda position: 1 / log2(position + 1)))

    match name:
        case "recall":
            return hit_count / col("truth_size")
        case "precision":
            return hit_count / k
        case "hit":
            return (hit_count > 0).cast("double")
        case "mrr":
            return coalesce(1 / get(hits, 0), lit(0.0))
        case "ndcg":
            return dcg(hits) / dcg(sequence(lit(1), max_hits))
        case "map":
            return (
                array_sum(transform(hits, lambda position, i: (i + 1) / position))
                / max_hits
            )
    raise ValueError(f"unknown ranking metric {name!r}")


def mean_metrics(
    cases_df: DataFrame,
    k: int,
    metrics: Sequence[str] = RANKING_METRICS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the number of ``cases`` and the mean of each metric as ``<name>_at_<k>``."""
    means = [avg(case_metric(name, k)).alias(f"{name}_at_{k}") for name in metrics]
    return cases_df.groupBy(*by).agg(count_rows().alias("cases"), *means)


def reindex_metrics(labels_df: DataFrame, metrics_df: DataFrame) -> DataFrame:
    """Left join the metrics to ``labels_df``. Unmatched labels get 0 cases and null means."""
    return labels_df.join(metrics_df, labels_df.columns, "left").fillna({"cases": 0})


def regression_scores(
    df: DataFrame, label: str, prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``test_rows``, ``mse``, ``mae`` and ``r2``. ``r2`` is null for a constant label."""
    error = col(label) - col(prediction)
    mse = avg(error * error)
    return df.groupBy(*by).agg(
        count_rows().alias("test_rows"),
        mse.alias("mse"),
        avg(F.abs(error)).alias("mae"),
        when(F.min(label) < F.max(label), 1 - try_divide(mse, var_pop(label))).alias(
            "r2"
        ),
    )


def summarize_folds(
    df: DataFrame, metrics: Sequence[str] = ("mse", "mae", "r2")
) -> DataFrame:
    """Return each metric's non-null fold count, mean and population standard deviation."""
    summaries = [
        struct(
            lit(metric).alias("metric"),
            count(metric).cast("int").alias("folds"),
            avg(metric).alias("mean_score"),
            stddev_pop(metric).alias("std_score"),
        )
        for metric in metrics
    ]
    return df.agg(array(*summaries).alias("rows")).select(inline("rows"))
