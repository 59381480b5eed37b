"""Per-customer histories and next-item recommendations, in event-time order despite late data.

Each customer's latest purchases and purchase count are kept in Spark's state store. The output
tables are only sinks, so a micro-batch reads just the state buckets containing its customers.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, unix_date

from rackrank.functions.lists import long_array
from rackrank.models.trend import LIST_LENGTH
from rackrank.operators.ranking import collect_ranked_lists
from rackrank.operators.sequences import (
    MAX_HISTORY,
    filter_complete_purchases,
    get_latest_purchases,
)
from rackrank.plans.next_item import MODEL, stored_model
from rackrank.sources.scratch import materialize
from rackrank.sources.till_exports import LINE_KEY, parse_lines
from rackrank.sources.versioned_table import KeyedTable
from rackrank.streaming.keyed_state import merge_into_state, summaries
from rackrank.streaming.runner import StreamWorkspace

HISTORY_SCHEMA = (
    "customer_id string, history array<bigint>, purchase_count bigint, last_date date"
)
LISTS_SCHEMA = "customer_id string, line_count bigint, article_ids array<bigint>"

LOGGED_HISTORIES_TABLE = "logged_histories"


def stream_customer_histories(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_history: int = MAX_HISTORY,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Maintain each customer's last ``max_history`` purchases and total count in ``histories``."""
    workspace = StreamWorkspace(spark, data_dir, output_dir)
    table = KeyedTable(
        spark, workspace.path("histories"), HISTORY_SCHEMA, ["customer_id"]
    )
    purchases_df = filter_complete_purchases(
        workspace.stream("purchases", files_per_batch)
    )
    updates_df = _update_histories(
        workspace, _latest(purchases_df, max_history, col("row_no")), max_history
    )
    # Upserting a replayed batch is idempotent. Skipping it would also skip its state update.
    workspace.run(
        updates_df,
        lambda batch_df, _: table.upsert(batch_df),
        follow=follow,
        mode="update",
    )
    return table.read()


def stream_next_item_lists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_path: str | None = None,
    k: int = LIST_LENGTH,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Refresh a customer's row in ``next_item_lists`` whenever a POS line arrives for them.

    Each valid line is counted once, however late a duplicate arrives. Histories are seeded from the
    purchase log on the first run. Within a day, logged purchases sort before POS lines.

    :param model_path: path to a model saved by ``next_item_model``. By default, a model is fitted
        on the purchase log on the first run and reused afterwards.
    """
    workspace = StreamWorkspace(spark, data_dir, output_dir)
    model = stored_model(
        workspace,
        model_path or workspace.made_once(MODEL, lambda: stored_model(workspace)),
    )
    table = KeyedTable(
        spark, workspace.path("next_item_lists"), LISTS_SCHEMA, ["customer_id"]
    )
    max_lag = model.max_lag

    def save_seed_histories() -> None:
        recent_df = get_latest_purchases(workspace.ordered_log(), max_lag)
        workspace.save(
            _latest(recent_df, max_lag, lit(0), col("row_no"), counted=False),
            LOGGED_HISTORIES_TABLE,
        )

    def refresh_recommendations(batch_df: DataFrame, _: int) -> None:
        batch_df = materialize(batch_df.filter("purchase_count > 0"))
        recs_df = collect_ranked_lists(
            model.recommend(batch_df.select("customer_id", "history"), k), k
        )
        counts_df = batch_df.withColumnRenamed("purchase_count", "line_count")
        updates_df = counts_df.join(recs_df, "customer_id", "left")
        table.upsert(
            updates_df.withColumn("article_ids", coalesce("article_ids", long_array()))
        )

    reader = spark.readStream.schema("customer_id string, summary string")
    seed_df = reader.parquet(
        workspace.made_once(LOGGED_HISTORIES_TABLE, save_seed_histories)
    )
    valid_df = parse_lines(workspace.stream("purchase_feed", files_per_batch)).filter(
        "reason IS NULL"
    )
    summaries_df = _latest(
        valid_df.dropDuplicates(LINE_KEY), max_lag, lit(1), *map(col, LINE_KEY)
    )
    workspace.run(
        _update_histories(workspace, seed_df.union(summaries_df), max_lag),
        refresh_recommendations,
        follow=follow,
        mode="update",
    )
    return table.read()


def _latest(
    purchases_df: DataFrame, n: int, *tiebreakers: Column, counted: bool = True
) -> DataFrame:
    """Pre-aggregate each customer's purchase count and last ``n`` purchases.

    Each purchase is ``(day, *tiebreakers, article_id)``. The count is zero if ``counted`` is false.
    """
    sort_keys = [unix_date("t_dat"), *tiebreakers, col("article_id")]
    field_names = [f"field_{index}" for index in range(len(sort_keys))]

    def summarise_batch(batch: pa.Table) -> Iterator[tuple[str, tuple]]:
        sorted_batch = batch.sort_by([(name, "ascending") for name in field_names])
        by_customer = sorted_batch.group_by("customer_id", use_threads=False)
        for row in by_customer.aggregate(
            [(name, "list") for name in field_names]
        ).to_pylist():
            fields = [row[f"{name}_list"] for name in field_names]
            latest_purchases = list(zip(*(field[-n:] for field in fields)))
            yield row["customer_id"], (counted * len(fields[0]), latest_purchases)

    events_df = purchases_df.select("customer_id", *sort_keys).toDF(
        "customer_id", *field_names
    )
    return summaries(events_df, "customer_id", summarise_batch)


def _update_histories(
    workspace: StreamWorkspace, summaries_df: DataFrame, n: int
) -> DataFrame:
    """Merge :func:`_latest` summaries into state and emit the updated ``HISTORY_SCHEMA`` rows."""

    def merge_summaries(left: list, right: list) -> list:
        return [left[0] + right[0], sorted(left[1] + right[1])[-n:]]

    def to_output_row(summary: list) -> dict:
        count, purchases = summary
        return {
            "history": [purchase[-1] for purchase in purchases],
            "count": count,
            "day": purchases[-1][0],
        }

    schema = "history array<bigint>, count bigint, day int"
    updates_df = merge_into_state(
        summaries_df, merge_summaries, to_output_row, schema, workspace.state_buckets()
    )
    return updates_df.selectExpr(
        "customer_id",
        "history",
        "count AS purchase_count",
        "date_from_unix_date(day) AS last_date",
    )
