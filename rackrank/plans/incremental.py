"""Incremental updates of stored tables from POS exports and new recommendation lists."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros, when

from rackrank.functions.calendar import date_literal
from rackrank.models.trend import LIST_LENGTH, TrendModel, aggregate_weekly_units
from rackrank.operators.dictionaries import CustomerSurrogateKeys
from rackrank.operators.frames import run_concurrently
from rackrank.plans.workspace import Workspace
from rackrank.sources import filesystem
from rackrank.sources.scratch import materialize
from rackrank.sources.till_exports import PurchaseStore
from rackrank.sources.versioned_table import KeyedTable

WEEK_KEY = ["week_end", "article_id"]
LIST_SCHEMA = "customer_id string, article_ids array<bigint>"


class WeeklySalesStore:
    """Units sold per week and article, updated incrementally from POS exports.

    New lines are first appended to a purchase store, which deduplicates them. The counts are then
    updated from that store and checkpoint the last version processed, so a failure at any point,
    a replayed batch or a redelivered file cannot double-count or lose a line.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "week_end date, article_id bigint, units bigint, added_units bigint"
        self.counts = KeyedTable(
            spark, filesystem.join(path, "weekly_sales"), schema, WEEK_KEY
        )
        self.lines = PurchaseStore(spark, path)

    def start_from(self, log: DataFrame) -> None:
        """Backfill the counts from the purchase log, unless the table is already initialised."""
        if not self.counts.head().version:
            self.counts.replace(
                aggregate_weekly_units(log).withColumn("added_units", lit(0)),
                batch_id=0,
            )

    def merge(self, feed: DataFrame) -> None:
        self.lines.load(feed)
        new_purchases, version = self.lines.purchases.added_after(
            self.counts.head().batch_id
        )
        increments = aggregate_weekly_units(new_purchases).withColumn(
            "added_units", col("units")
        )
        week_filter = col("week_end") >= date_literal(
            new_purchases.agg(F.min("t_dat")).first()[0]
        )
        grouped = (
            self.counts.rows_for(increments, week_filter)
            .unionByName(increments)
            .groupBy(*WEEK_KEY)
        )
        totals = grouped.agg(
            *(F.sum(name).alias(name) for name in ("units", "added_units"))
        )
        self.counts.upsert(totals, batch_id=version)


def ingest_purchase_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the POS exports into the typed table ``purchases``, and return it.

    Malformed lines go to ``quarantine``. Lines already ingested into ``output_dir`` are skipped.
    """
    return (
        _load_purchase_store(spark, data_dir, output_dir)
        .purchases.read()
        .drop("exported_at")
    )


def purchase_csv_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the POS exports, and return each quarantined line with its first validation failure."""
    return (
        _load_purchase_store(spark, data_dir, output_dir)
        .quarantine.read()
        .drop("exported_at")
    )


def merge_late_weekly_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = 2,
) -> DataFrame:
    """Merge the POS exports into the stored ``weekly_sales``, assigning weeks by purchase date.

    Files are merged in ``batches`` equal intervals of export time, to limit work lost on failure.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    store = WeeklySalesStore(spark, workspace.output_dir)
    feed = workspace.table("purchase_feed")
    export_micros = F.min(unix_micros("exported_at")).alias("exported")
    files, _ = run_concurrently(
        spark,
        lambda: materialize(feed.groupBy("file_name").agg(export_micros)),
        lambda: store.start_from(workspace.log()),
    )
    min_ts, max_ts = files.agg(F.min("exported"), F.max("exported")).first()
    if min_ts is not None:
        boundaries = [
            min_ts + (max_ts + 1 - min_ts) * n // batches for n in range(batches + 1)
        ]
        for start, stop in pairwise(boundaries):
            batch_files = files.filter(col("exported").between(start, stop - 1))
            store.merge(feed.join(batch_files, "file_name", "left_semi"))
    return store.counts.read()


def override_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Upsert this week's personal lists into ``personal_lists``, overwriting each list in full.

    A new table is seeded with last week's lists. Returns the table with each customer's
    ``outcome``: ``inserted``, ``replaced``, ``unchanged``, or ``kept`` if there is no new list.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    table = KeyedTable(
        spark, workspace.path("personal_lists"), LIST_SCHEMA, ["customer_id"]
    )
    purchases = workspace.log()
    trend, customer_keys = run_concurrently(
        spark,
        lambda: TrendModel.fit(purchases),
        lambda: CustomerSurrogateKeys.of(purchases),
    )
    encoded_log = materialize(customer_keys.encode(purchases))

    def build_personal_lists(model: TrendModel) -> DataFrame:
        return customer_keys.decode(model.own_lists(encoded_log, k))

    def seed_table() -> None:
        if not table.head().version:
            table.replace(build_personal_lists(trend.before(trend.week_end)))

    new_lists, _ = run_concurrently(
        spark, lambda: materialize(build_personal_lists(trend)), seed_table
    )
    stored_lists = table.read().withColumnRenamed("article_ids", "stored")
    outcome = (
        when(col("stored").isNull(), "inserted")
        .when(col("stored") == col("article_ids"), "unchanged")
        .otherwise("replaced")
    )
    changes = new_lists.join(stored_lists, "customer_id", "left").withColumn(
        "outcome", outcome
    )
    table.upsert(changes.filter(col("outcome") != "unchanged"))
    outcomes = changes.select("customer_id", "outcome")
    return (
        table.read().join(outcomes, "customer_id", "left").fillna({"outcome": "kept"})
    )


def _load_purchase_store(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> PurchaseStore:
    workspace = Workspace(spark, data_dir, output_dir)
    store = PurchaseStore(spark, workspace.output_dir)
    store.load(workspace.table("purchase_feed"))
    return store
