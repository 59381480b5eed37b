"""Approximate aggregations for very large logs. Tasks shuffle small sketches instead of rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    call_function,
    col,
    get,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    unix_date,
)

from rackrank.functions.calendar import DAYS_PER_WEEK, week_ending
from rackrank.functions.missing import is_finite
from rackrank.functions.numbers import count_rows
from rackrank.operators.partitioning import coalesce_for_sketches
from rackrank.operators.profiling import distinct_sketch
from rackrank.plans.workspace import Workspace


def approx_weekly_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly, rolling four-week and cumulative distinct buyer counts.

    The log is scanned once to build an HLL sketch per week. Longer windows merge those sketches.
    """
    log = coalesce_for_sketches(Workspace(spark, data_dir).log())
    weekly = log.groupBy(week_ending("t_dat").alias("week_end")).agg(
        count_rows().alias("units"), distinct_sketch(col("customer_id")).alias("buyers")
    )
    week_window = Window.orderBy(unix_date("week_end"))
    frame_starts = {
        "buyers_4_weeks": -3 * DAYS_PER_WEEK,
        "buyers_to_date": Window.unboundedPreceding,
    }
    merged = {
        name: hll_union_agg("buyers").over(
            week_window.rangeBetween(start, Window.currentRow)
        )
        for name, start in frame_starts.items()
    }
    sketches = {"buyers_week": col("buyers"), **merged}
    estimates = [
        hll_sketch_estimate(sketch).alias(name) for name, sketch in sketches.items()
    ]
    return weekly.select("week_end", "units", *estimates)


def approx_price_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (1, 25, 50, 75, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate price percentiles per product group, each within ``rank_error`` of its true rank."""
    workspace = Workspace(spark, data_dir)
    group_col = "product_group_name"
    valid_prices = workspace.table("purchases", "article_id", "price").filter(
        is_finite(col("price"))
    )
    articles = workspace.table("articles", "article_id", group_col).dropna()
    joined = coalesce_for_sketches(valid_prices).join(articles, "article_id")
    quantiles = percentile_approx(
        "price", [pct / 100 for pct in percents], round(1 / rank_error)
    )
    return (
        joined.groupBy(group_col)
        .agg(count_rows().alias("price_count"), quantiles.alias("prices"))
        .select(group_col, "price_count", posexplode("prices").alias("place", "price"))
        .withColumn("pct", get(lit(list(percents)), col("place")))
        .select(group_col, "pct", "price_count", "price")
    )


def approx_bestsellers(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Return all articles with at least ``share`` of a week's purchases, and none below half that.

    A frequent-items sketch with ``20 / share`` counters has an error below ``share / 5``,
    so a threshold of ``0.75 * share`` separates the two groups.
    """
    log = coalesce_for_sketches(Workspace(spark, data_dir).log())
    k = math.ceil(2 / share)
    num_counters = math.ceil(20 / share)
    top_items = call_function(
        "approx_top_k", col("article_id"), lit(k), lit(num_counters)
    )
    return (
        log.groupBy(week_ending("t_dat").alias("week_end"))
        .agg(count_rows().alias("week_units"), top_items.alias("leaders"))
        .select(
            "week_end",
            "week_units",
            inline("leaders").alias("article_id", "units_estimate"),
        )
        .filter(col("units_estimate") >= 0.75 * share * col("week_units"))
        .select("week_end", "article_id", "week_units", "units_estimate")
    )
