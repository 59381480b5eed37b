"""Trend model diagnostics: score breakdown, time decay fit and recommendation churn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import array_except, array_size, col, datediff, lag

from rackrank.functions.numbers import count_rows
from rackrank.models.trend import LIST_LENGTH, TimeDecay, TrendModel
from rackrank.operators.dictionaries import CustomerSurrogateKeys
from rackrank.operators.frames import run_concurrently
from rackrank.plans.workspace import Workspace
from rackrank.sources.scratch import materialize


def purchase_worth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score (``worth``) and its factors for each purchase of a still-selling article."""
    log = Workspace(spark, data_dir).ordered_log()
    decay_weight = TimeDecay().weight(col("days"))
    weighted = TrendModel.fit(log).weighted_purchases(log)
    return weighted.select(
        "row_no",
        "customer_id",
        "article_id",
        "week_end",
        "days",
        "quotient",
        decay_weight.alias("decay_weight"),
        (col("quotient") * decay_weight).alias("worth"),
    )


def repurchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repurchases by the number of days since the customer last bought the article.

    Includes the trend model's ``decay_weight`` for each gap, so the observed and assumed curves can
    be compared. Multiple units on the same day count as one purchase.
    """
    daily_purchases = Workspace(spark, data_dir).log().distinct()
    previous_date = lag("t_dat").over(
        Window.partitionBy("customer_id", "article_id").orderBy("t_dat")
    )
    gaps = daily_purchases.select(
        datediff("t_dat", previous_date).alias("gap_days")
    ).dropna()
    gap_counts = gaps.groupBy("gap_days").agg(count_rows().alias("repurchases"))
    return gap_counts.withColumn("decay_weight", TimeDecay().weight(col("gap_days")))


def list_churn(
    spark: SparkSession, data_dir: str, *, k: int = LIST_LENGTH
) -> DataFrame:
    """Count audience members by the number of recommended articles that are new since last week."""
    workspace = Workspace(spark, data_dir)
    purchases = workspace.log()
    surrogate_keys = CustomerSurrogateKeys.of(workspace.audience())
    audience = surrogate_keys.encode(workspace.audience())
    model, log = run_concurrently(
        spark,
        lambda: TrendModel.fit(purchases),
        lambda: materialize(surrogate_keys.encode(purchases)),
    )
    current_lists, previous_lists = run_concurrently(
        spark,
        lambda: model.lists(log, audience, k),
        lambda: model.before(model.week_end).lists(log, audience, k),
    )
    joined = current_lists.join(
        previous_lists.withColumnRenamed("article_ids", "shown_before"), "customer_id"
    )
    new_article_count = array_size(array_except("article_ids", "shown_before"))
    return joined.groupBy(new_article_count.alias("new_articles")).agg(
        count_rows().alias("customers")
    )
