"""Exactly-once streaming ingestion of point-of-sale (POS) exports and product images."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    octet_length,
    timestamp_seconds,
    when,
)

from rackrank.functions.calendar import SECONDS_PER_DAY, epoch_seconds
from rackrank.functions.ids import article_id_filed_at
from rackrank.models.encoders import byte_pair_encoder
from rackrank.operators.dictionaries import translate_ids
from rackrank.operators.frames import run_concurrently
from rackrank.operators.inference import BATCH_SIZE, Encoder, embed
from rackrank.operators.scaling import Scale
from rackrank.plans.customers import DICTIONARY_TABLE, get_or_create_dictionary
from rackrank.plans.transactions import PRICE_SCALE, UNKNOWN_CUSTOMER, model_columns
from rackrank.sources.scratch import materialize
from rackrank.sources.till_exports import (
    LINE_SCHEMA,
    PURCHASE_SCHEMA,
    PurchaseStore,
    parse_lines,
    append_new_lines,
)
from rackrank.sources.versioned_table import AppendTable
from rackrank.streaming.runner import StreamWorkspace

PREPARED_LINE_SCHEMA = (
    f"{LINE_SCHEMA}, epoch_seconds double, customer_ordinal bigint, article_id bigint, "
    "price double, interaction double"
)


def stream_ingest_purchases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Load POS exports into ``purchases`` and ``quarantine``, and return per-file statistics.

    A line is late if its purchase date is before its UTC export date.
    """
    workspace = StreamWorkspace(spark, data_dir, output_dir)
    store = PurchaseStore(spark, workspace.output_dir)
    feed_df = workspace.stream("purchase_feed", files_per_batch)
    workspace.run(feed_df, lambda batch_df, _: store.load(batch_df), follow=follow)

    lines_df = store.purchases.read().unionByName(
        store.quarantine.read(), allowMissingColumns=True
    )
    next_day_start = timestamp_seconds(
        epoch_seconds("t_dat").cast("bigint") + SECONDS_PER_DAY
    )
    return lines_df.groupBy("file_name").agg(
        count("t_dat").alias("valid_lines"),
        count("reason").alias("rejected_lines"),
        count_if(next_day_start <= col("exported_at")).alias("late_lines"),
        F.min("t_dat").alias("first_date"),
        F.max("t_dat").alias("last_date"),
    )


def stream_prepare_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    dictionary_path: str | None = None,
    price_scale_path: str | None = None,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Convert incoming POS lines to model input, using a fixed ID dictionary and price scaler.

    Valid rows go to ``prepared``. Invalid lines and lines with unknown customers go to
    ``set_aside`` with a rejection reason.

    :param dictionary_path: path to the dictionary saved by ``prepare_customers``.
    :param price_scale_path: path to the scaler saved by ``prepare_transactions``. If either path is
        omitted, that artifact is fitted on the source tables on the first run and then reused.
    """
    workspace = StreamWorkspace(spark, data_dir, output_dir)

    def fit_price_scaler() -> None:
        Scale.fit(workspace.table("purchases", "price"), "price").save(
            spark, workspace.path(PRICE_SCALE)
        )

    dictionary_path = dictionary_path or workspace.made_once(
        DICTIONARY_TABLE, lambda: get_or_create_dictionary(workspace)
    )
    dictionary = get_or_create_dictionary(workspace, dictionary_path)
    price_scaler = Scale.load(
        spark, price_scale_path or workspace.made_once(PRICE_SCALE, fit_price_scaler)
    )
    prepared_table = AppendTable(
        spark, workspace.path("prepared"), PREPARED_LINE_SCHEMA
    )
    rejected_schema = f"{PURCHASE_SCHEMA}, reason string, raw_line string"
    rejected_table = AppendTable(spark, workspace.path("set_aside"), rejected_schema)

    def prepare_batch(batch_df: DataFrame, _: int) -> None:
        parsed_df = parse_lines(batch_df.distinct())
        encoded_df = translate_ids(
            parsed_df, dictionary, "customer_id", "customer_ordinal", "null"
        )
        unknown_reason = when(col("customer_ordinal").isNull(), UNKNOWN_CUSTOMER)
        lines_df = materialize(
            encoded_df.withColumn("reason", coalesce("reason", unknown_reason))
        )
        valid_df = lines_df.filter("reason IS NULL").withColumns(
            model_columns(price_scaler)
        )
        append_new_lines(
            lines_df,
            (prepared_table, valid_df),
            (rejected_table, lines_df.filter("reason IS NOT NULL")),
        )

    workspace.run(
        workspace.stream("purchase_feed", files_per_batch), prepare_batch, follow=follow
    )
    return prepared_table.read().drop("exported_at")


def stream_embed_images(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    image_encoder: Callable[[], Encoder] = byte_pair_encoder,
    batch_size: int = BATCH_SIZE,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Embed incoming images into ``image_vectors``. Files matching no article go to ``strays``."""
    workspace = StreamWorkspace(spark, data_dir, output_dir)
    vectors_schema = "article_id bigint, byte_count bigint, image_features array<float>"
    vectors_table = AppendTable(spark, workspace.path("image_vectors"), vectors_schema)
    unmatched_schema = "image_path string, modified_at timestamp, byte_count bigint"
    unmatched_table = AppendTable(spark, workspace.path("strays"), unmatched_schema)

    def embed_batch(batch_df: DataFrame, batch_id: int) -> None:
        images_df = batch_df.withColumn(
            "article_id", article_id_filed_at(col("image_path"))
        )
        # Encode before joining with the catalogue to avoid shuffling the image bytes.
        image_bytes = when(col("article_id").isNotNull(), col("image_bytes"))
        encoded_df = images_df.withColumns(
            {
                "byte_count": octet_length("image_bytes"),
                "image_features": embed(image_bytes, image_encoder, batch_size),
            }
        ).drop("image_bytes")
        catalog_df = workspace.table("articles", "article_id").withColumn(
            "listed", lit(True)
        )
        joined_df = materialize(encoded_df.join(catalog_df, "article_id", "left"))
        run_concurrently(
            spark,
            lambda: vectors_table.append(joined_df.filter("listed"), batch_id),
            lambda: unmatched_table.append(
                joined_df.filter("listed IS NULL"), batch_id
            ),
        )

    workspace.run(
        workspace.stream("article_images", files_per_batch), embed_batch, follow=follow
    )
    return vectors_table.read()
