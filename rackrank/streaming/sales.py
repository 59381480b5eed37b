"""Sales metrics, updated incrementally from the purchase stream."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    date_from_unix_date,
    lit,
    unix_date,
    when,
)

from rackrank.functions.calendar import date_literal, week_ending
from rackrank.functions.numbers import total
from rackrank.models.trend import (
    LIST_LENGTH,
    TrendModel,
    get_top_trending,
    aggregate_weekly_units,
)
from rackrank.operators.frames import union_all
from rackrank.operators.sequences import filter_complete_purchases
from rackrank.plans.incremental import LIST_SCHEMA, WEEK_KEY
from rackrank.sources import filesystem
from rackrank.sources.scratch import materialize
from rackrank.sources.versioned_table import KeyedTable, VersionedTable
from rackrank.streaming.keyed_state import merge_into_state, summaries
from rackrank.streaming.runner import StreamWorkspace

WEEKLY_SCHEMA = "week_end date, article_id bigint, units bigint"
PUBLISHED_SCHEMA = "rank int, article_id bigint, trend_score bigint, week_end date"
HITS_SCHEMA = "t_dat date, purchase_count bigint, listed_count bigint, hit_rate double"


def stream_weekly_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Maintain the ``weekly_sales`` table. Late purchases count in the week they were made."""
    workspace = StreamWorkspace(spark, data_dir, output_dir)
    weekly_table = KeyedTable(
        spark, workspace.path("weekly_sales"), WEEKLY_SCHEMA, WEEK_KEY
    )
    counts_df = aggregate_weekly_units(
        filter_complete_purchases(workspace.stream("purchases", files_per_batch))
    )
    # Upserting a replayed batch is idempotent. Skipping it would leave it unconsumed, and Spark
    # would not update the running counts.
    workspace.run(
        counts_df,
        lambda batch_df, _: weekly_table.upsert(batch_df),
        follow=follow,
        mode="update",
    )
    return weekly_table.read()


def stream_trending_top(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = LIST_LENGTH,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Publish the latest week's top ``k`` trending articles to ``trending`` after every batch.

    Spark's state store tracks each article's weeks with sales and its latest week's units. Scores
    never decrease within a week, so only the previous top ``k`` and the batch's articles are ranked.
    """
    workspace = StreamWorkspace(spark, data_dir, output_dir)
    trending_table = VersionedTable(spark, workspace.path("trending"), PUBLISHED_SCHEMA)

    def summarise_batch(batch: pa.Table) -> Iterator[tuple[int, tuple]]:
        weekly_counts = batch.group_by(["article_id", "week"]).aggregate(
            [([], "count_all")]
        )
        by_article = weekly_counts.group_by("article_id").aggregate(
            [("week", "list"), ("count_all", "list")]
        )
        for row in by_article.to_pylist():
            weeks, units = zip(*sorted(zip(row["week_list"], row["count_all_list"])))
            yield row["article_id"], (weeks, units[-1])

    def merge_summaries(left: list, right: list) -> list:
        all_weeks = sorted({*left[0], *right[0]})
        return [
            all_weeks,
            sum(units for weeks, units in (left, right) if weeks[-1] == all_weeks[-1]),
        ]

    def to_output_row(summary: list) -> dict:
        weeks, units = summary
        return {"trend_score": units * len(weeks), "week_end": weeks[-1]}

    def publish_top_k(batch_df: DataFrame, _: int) -> None:
        batch_df = materialize(
            batch_df.withColumn("week_end", date_from_unix_date("week_end"))
        )
        candidates_df = batch_df.unionByName(trending_table.read().drop("rank"))
        week_end = date_literal(candidates_df.agg(F.max("week_end")).first()[0])
        by_article = candidates_df.filter(col("week_end") == week_end).groupBy(
            "article_id"
        )
        top_k_df = get_top_trending(
            by_article.agg(F.max("trend_score").alias("trend_score")), k
        )
        trending_table.replace(top_k_df.withColumn("week_end", week_end))

    purchases_df = filter_complete_purchases(
        workspace.stream("purchases", files_per_batch)
    )
    sales_df = purchases_df.select(
        "article_id", unix_date(week_ending("t_dat")).alias("week")
    )
    summaries_df = summaries(sales_df, "article_id", summarise_batch)
    schema = "trend_score bigint, week_end int"
    scores_df = merge_into_state(
        summaries_df, merge_summaries, to_output_row, schema, workspace.state_buckets()
    )
    workspace.run(scores_df, publish_top_k, follow=follow, mode="update")
    return trending_table.read().drop("week_end")


def stream_list_hits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Track the daily hit rate: the share of purchases found in the customer's recommendations.

    The first run saves recommendations as of the start of the latest week to ``lists``, and
    monitoring begins with that week. When a later week's first purchase arrives, its recommendations
    are built from all earlier purchases received so far and saved once under ``later_lists``. Late
    purchases are evaluated against their own week's recommendations. Metrics go to ``daily_hits``.
    """
    workspace = StreamWorkspace(spark, data_dir, output_dir)
    first_week, initial_recs_df = _get_initial_lists(workspace)
    count_columns = ("purchase_count", "listed_count")
    hits_table = KeyedTable(spark, workspace.path("daily_hits"), HITS_SCHEMA, ["t_dat"])

    def update_daily_hits(batch_df: DataFrame, batch_id: int) -> None:
        later_weeks_df = batch_df.select("week_end").filter(
            ~first_week.eqNullSafe(col("week_end"))
        )
        later_recs_dfs = (
            _get_subsequent_lists(workspace, week_end)
            for (week_end,) in later_weeks_df.distinct().collect()
        )
        purchase_counts_df = batch_df.groupBy(
            "week_end", "t_dat", "customer_id", "article_id"
        ).count()
        hit_count = when(array_contains("article_ids", col("article_id")), col("count"))
        increments_df = materialize(
            purchase_counts_df.join(
                union_all([initial_recs_df, *later_recs_dfs]),
                ["week_end", "customer_id"],
            )
            .groupBy("t_dat")
            .agg(
                total("count").alias("purchase_count"),
                total(hit_count).alias("listed_count"),
            )
        )
        combined_df = (
            hits_table.rows_for(increments_df)
            .drop("hit_rate")
            .unionByName(increments_df)
        )
        totals_df = combined_df.groupBy("t_dat").agg(
            *(F.sum(name).alias(name) for name in count_columns)
        )
        hit_rate = col("listed_count") / col("purchase_count")
        hits_table.upsert(totals_df.withColumn("hit_rate", hit_rate), batch_id)

    purchases_df = filter_complete_purchases(
        workspace.stream("purchases", files_per_batch)
    )
    with_week_df = purchases_df.withColumn("week_end", week_ending("t_dat"))
    monitored_df = with_week_df.filter(
        first_week.isNull() | (col("week_end") >= first_week)
    )
    workspace.run(monitored_df, update_daily_hits, follow=follow)
    return hits_table.read()


def _get_initial_lists(workspace: StreamWorkspace) -> tuple[Column, DataFrame]:
    """Return the first monitored week's end date (null if no sales yet) and its recommendations."""
    week_file = workspace.path("week.json")

    def save_recommendations() -> None:
        purchases_df = workspace.log()
        model = TrendModel.fit(purchases_df)
        workspace.save(
            model.before(model.week_end).lists(purchases_df, workspace.audience()),
            "lists",
        )
        filesystem.write_json(workspace.spark, week_file, {"day": model.as_of})

    recs_df = workspace.spark.read.schema(LIST_SCHEMA).parquet(
        workspace.made_once("lists", save_recommendations)
    )
    week_end = week_ending(
        lit(filesystem.read_json(workspace.spark, week_file)["day"]).cast("date")
    )
    return week_end, recs_df.withColumn("week_end", week_end)


def _get_subsequent_lists(
    workspace: StreamWorkspace, week_end_date: dt.date
) -> DataFrame:
    table_name = f"later_lists/{week_end_date}"
    week_end = date_literal(week_end_date)

    def save_recommendations() -> None:
        purchases_df = workspace.log()
        workspace.save(
            TrendModel.fit(purchases_df)
            .before(week_end)
            .lists(purchases_df, workspace.audience()),
            table_name,
        )

    recs_df = workspace.spark.read.schema(LIST_SCHEMA).parquet(
        workspace.made_once(table_name, save_recommendations)
    )
    return recs_df.withColumn("week_end", week_end)
