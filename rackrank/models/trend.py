"""Trend-based repurchase recommender.

Customers tend to repurchase articles, especially recently bought ones that are still selling. Each
purchase is scored as the ratio of the article's final-week sales to its sales in the purchase week,
multiplied by a time-decay weight. Personalised lists are padded with currently trending articles.
"""

from __future__ import annotations

import datetime as dt
import math
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    date_sub,
    desc,
    exp,
    explode,
    greatest,
    lit,
    map_from_entries,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
)

from rackrank.functions.calendar import date_literal, days_since, week_ending
from rackrank.functions.ids import pack_id, unpack_id
from rackrank.functions.lists import long_array, pad_with_fallback
from rackrank.functions.numbers import at_decimals, count_rows, total
from rackrank.operators.partitioning import (
    MAX_SKEWED_KEYS,
    TASK_WAVES,
    get_target_parallelism,
)
from rackrank.operators.ranking import collect_ranked_lists, top_k_per_group
from rackrank.operators.sequences import is_complete
from rackrank.session import HEAVY_GROUP_ROWS
from rackrank.sources.scratch import materialize

LIST_LENGTH = 12
MIN_SCORE = 100.0
SCORE_DECIMALS = 6


@dataclass(frozen=True)
class TimeDecay:
    """The weight of a purchase ``x`` days old: ``slow/sqrt(x) + fast*exp(-rate*x) - offset``."""

    slow: float = 25_000.0
    fast: float = 150_000.0
    rate: float = 0.2
    offset: float = 1_000.0

    def weight(self, days: Column) -> Column:
        """Return the decay weight, floored at 0."""
        raw_weight = (
            self.slow / sqrt(days) + self.fast * exp(-self.rate * days) - self.offset
        )
        return greatest(raw_weight, lit(0.0))

    def score(self) -> Column:
        """Return the ``score`` aggregate: the sum of ``quotient``, decayed by age in ``days``."""
        purchase_score = col("quotient") * self.weight(col("days"))
        return at_decimals(F.sum(purchase_score), SCORE_DECIMALS).alias("score")

    def horizon(self) -> int:
        """Return the maximum age in days with a positive weight."""

        def has_zero_weight(days: int) -> bool:
            return (
                self.slow / days**0.5 + self.fast * math.exp(-self.rate * days)
                <= self.offset
            )

        return bisect_left(range(1, dt.date.max.toordinal()), True, key=has_zero_weight)


def aggregate_weekly_units(
    purchases_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count purchases per ``week_end`` and article as ``units``, for batch or streaming input."""
    grouped = purchases_df.groupBy(
        *by, week_ending("t_dat").alias("week_end"), "article_id"
    )
    return grouped.agg(count_rows().alias("units"))


def trend_scores(
    weekly_df: DataFrame, final_week: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Score articles sold in ``final_week`` as that week's units times their weeks with sales.

    This is equivalent to summing the sales ratio over an article's purchases, but yields an exact
    integer and requires only the weekly counts.
    """
    sales_df = weekly_df.withColumn(
        "_final", when(col("week_end") == final_week, col("units"))
    )
    return (
        sales_df.groupBy(*by, "article_id")
        .agg(F.max("_final").alias("final_units"), count_rows().alias("weeks_sold"))
        .filter(col("final_units").isNotNull())
        .withColumn("trend_score", col("final_units") * col("weeks_sold"))
    )


def trend_order() -> list[Column]:
    """Return sort keys for descending trend score, breaking ties by lowest article id."""
    return [desc("trend_score"), asc("article_id")]


def repurchase_order() -> list[Column]:
    """Return sort keys for descending repurchase score, breaking ties by lowest article id."""
    return [desc("score"), asc("article_id")]


def get_top_trending(scores_df: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return ``rank, article_id, trend_score`` for the top ``k`` rows of :func:`trend_scores`."""
    top_df = scores_df.orderBy(*trend_order()).limit(k)
    return top_k_per_group(top_df, [], trend_order(), k).select(
        "rank", "article_id", "trend_score"
    )


@dataclass(frozen=True)
class TrendModel:
    """Materialized weekly sales and the reference date for computing purchase age."""

    weekly: DataFrame
    as_of: dt.date | None
    skipped: int = 0

    @classmethod
    def fit(cls, purchases_df: DataFrame, as_of: dt.date | None = None) -> TrendModel:
        """Compute weekly sales, the latest purchase date and the skipped row count in one pass.

        :param as_of: the recommendation date. Later purchases are ignored. Defaults to the latest
            purchase date.
        """
        is_valid = is_complete()
        if as_of is not None:
            is_valid &= col("t_dat") <= date_literal(as_of)
        weekly_df = materialize(
            purchases_df.groupBy(
                when(is_valid, week_ending("t_dat")).alias("week_end"), "article_id"
            ).agg(count_rows().alias("units"), F.max("t_dat").alias("last_sale"))
        )
        has_week = col("week_end").isNotNull()
        latest_date, skipped_count = weekly_df.agg(
            F.max(when(has_week, col("last_sale"))),
            total(when(~has_week, col("units"))),
        ).first()
        return cls(weekly_df.filter(has_week), as_of or latest_date, skipped_count)

    def before(self, week_end: Column) -> TrendModel:
        """Return a model limited to weeks before ``week_end``, without rescanning purchases."""
        prior_weeks_df = self.weekly.filter(col("week_end") < week_end)
        return TrendModel(
            prior_weeks_df, prior_weeks_df.agg(F.max("last_sale")).first()[0]
        )

    @property
    def week_end(self) -> Column:
        """The last day of the final week, or null if there are no purchases."""
        return week_ending(date_literal(self.as_of))

    def trend_scores(self) -> DataFrame:
        return trend_scores(self.weekly, self.week_end)

    def fallback(self, k: int = LIST_LENGTH) -> Column:
        """Return the top ``k`` trending article ids as an array literal, in rank order."""
        top_rows = self.trend_scores().orderBy(*trend_order()).take(k)
        return long_array(row.article_id for row in top_rows)

    def quotients(self, *, keep_unsold: bool = False) -> DataFrame:
        """Return weekly sales with ``quotient``, the ratio of final-week units to that week's.

        Articles with no final-week sales are dropped, or get a ratio of 0 with ``keep_unsold``.
        """
        units_if_final = when(col("week_end") == self.week_end, col("units"))
        final_units = F.max(units_if_final.otherwise(0)).over(
            Window.partitionBy("article_id")
        )
        sales_ratio = (final_units / col("units")).alias("quotient")
        ratios_df = self.weekly.select("week_end", "article_id", "units", sales_ratio)
        return ratios_df if keep_unsold else ratios_df.filter("quotient > 0")

    def weighted_purchases(self, purchases_df: DataFrame) -> DataFrame:
        """Return past purchases of articles still selling, with ``quotient`` and age in ``days``."""
        as_of = date_literal(self.as_of)
        return (
            purchases_df.filter(col("t_dat") <= as_of)
            .withColumns(
                {"week_end": week_ending("t_dat"), "days": days_since("t_dat", as_of)}
            )
            .join(self.quotients().drop("units"), ["week_end", "article_id"])
        )

    def repurchase_scores(
        self, purchases_df: DataFrame, decay: TimeDecay = TimeDecay()
    ) -> DataFrame:
        """Sum time-decayed purchase scores, returning ``customer_id, article_id, score``.

        Purchases older than the decay horizon are not read. The rest are joined to a per-article
        map of weekly ratios, so the aggregation reuses the join's partitioning. Best sellers are
        salted by customer to mitigate skew.
        """
        as_of = date_literal(self.as_of)
        start_date = date_sub(as_of, decay.horizon())
        recent_df = purchases_df.filter(col("t_dat").between(start_date, as_of))
        by_article = (
            self.quotients().filter(col("week_end") >= start_date).groupBy("article_id")
        )
        ratio_by_week = map_from_entries(collect_list(struct("week_end", "quotient")))

        max_salts = TASK_WAVES * get_target_parallelism(purchases_df.sparkSession)
        num_salts = when(
            col("article_id").isin(self._best_sellers()), max_salts
        ).otherwise(1)
        all_salts = explode(sequence(lit(0), num_salts - 1))
        ratios_df = by_article.agg(ratio_by_week.alias("_by_week")).withColumn(
            "_salt", all_salts
        )
        return (
            recent_df.withColumn("_salt", pmod(F.hash("customer_id"), num_salts))
            .join(ratios_df, ["article_id", "_salt"])
            .withColumn("quotient", col("_by_week")[week_ending("t_dat")])
            .filter(col("quotient").isNotNull())
            .withColumn("days", days_since("t_dat", as_of))
            .groupBy("customer_id", "article_id", "_salt")
            .agg(decay.score())
            .drop("_salt")
        )

    def _best_sellers(self) -> list[int]:
        """Return skewed article ids, which have too many purchases for a single task."""
        sales_df = self.weekly.groupBy("article_id").agg(F.sum("units").alias("units"))
        skewed_df = sales_df.filter(
            col("units") > HEAVY_GROUP_ROWS.get(sales_df.sparkSession)
        )
        return [
            row.article_id
            for row in skewed_df.orderBy(desc("units")).take(MAX_SKEWED_KEYS)
        ]

    def own_articles(
        self,
        purchases_df: DataFrame,
        k: int = LIST_LENGTH,
        min_score: float = MIN_SCORE,
        decay: TimeDecay = TimeDecay(),
    ) -> DataFrame:
        """Return each customer's top ``k`` articles scoring above ``min_score``, with ``rank``."""
        scores_df = self.repurchase_scores(purchases_df, decay).filter(
            col("score") > min_score
        )
        return top_k_per_group(scores_df, ["customer_id"], repurchase_order(), k)

    def own_lists(self, purchases_df: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
        """Return ``customer_id, article_ids`` for customers with repurchase candidates."""
        if dict(purchases_df.dtypes)["customer_id"] != "string":
            return collect_ranked_lists(self.own_articles(purchases_df, k), k)
        lists_df = self.own_lists(
            purchases_df.withColumn("customer_id", pack_id(col("customer_id"))), k
        )
        return lists_df.withColumn("customer_id", unpack_id(col("customer_id")))

    def lists(
        self, purchases_df: DataFrame, audience_df: DataFrame, k: int = LIST_LENGTH
    ) -> DataFrame:
        """Add repurchase recommendations to ``audience_df``, padded with trending articles.

        ``audience_df`` must have one row per customer. Lists are not deduplicated, so a repurchase
        candidate that is also trending can appear twice.
        """
        padded = pad_with_fallback(col("article_ids"), self.fallback(k), k)
        repurchase_df = self.own_lists(purchases_df, k)
        return audience_df.join(repurchase_df, "customer_id", "left").withColumn(
            "article_ids", padded
        )
