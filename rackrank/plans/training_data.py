"""Build next-item training data from the purchase log: vocabularies, examples and splits."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    conv,
    element_at,
    least,
    lit,
    sha2,
    struct,
    substring,
)

from rackrank.functions.lists import collect_ordered
from rackrank.operators.activity import CountRange, keep_active
from rackrank.operators.dictionaries import translate_ids, vocabulary
from rackrank.operators.frames import run_concurrently, union_all
from rackrank.operators.sequences import (
    MAX_HISTORY,
    with_sequence_columns,
    has_prior_purchase,
    get_latest_purchases,
    leave_last_out,
    ratio_split,
)
from rackrank.plans.workspace import Workspace

# Maps each id column of the log to its ordinal column.
ORDINAL_COLUMNS = {"customer_id": "customer_ordinal", "article_id": "article_ordinal"}

# With fewer purchases, holding one out would leave a customer without a training example.
MIN_PURCHASES_TO_TEST = 3


def activity_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    min_customer: int = 10,
    max_customer: int | None = None,
    min_article: int = 10,
    max_article: int | None = None,
) -> DataFrame:
    """Iteratively drop customers and articles until all purchase counts are within range."""
    return keep_active(
        Workspace(spark, data_dir).ordered_log(),
        customers=CountRange(min_customer, max_customer),
        articles=CountRange(min_article, max_article),
    )


def model_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index the log's customers and articles from 1 by first appearance; 0 is reserved for padding.

    Saves ``customer_id_vocabulary``, ``article_id_vocabulary``, and ``encoded_log`` with the
    ordinals in place of the ids.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    encoded = log = workspace.ordered_log()

    def save_vocabulary(id_col: str) -> DataFrame:
        return workspace.save(vocabulary(log, id_col), f"{id_col}_vocabulary")

    vocabularies = run_concurrently(
        spark, *(partial(save_vocabulary, id_col) for id_col in ORDINAL_COLUMNS)
    )
    for (id_col, ordinal_col), vocab in zip(ORDINAL_COLUMNS.items(), vocabularies):
        lookup = vocab.withColumnRenamed("ordinal", ordinal_col)
        encoded = translate_ids(encoded, lookup, id_col, ordinal_col)
    workspace.save(encoded.drop(*ORDINAL_COLUMNS), "encoded_log")
    return union_all(
        vocab.select(
            lit(id_col).alias("field"),
            col(id_col).cast("string").alias("token"),
            "ordinal",
            col("row_count").alias("purchase_count"),
        )
        for id_col, vocab in zip(ORDINAL_COLUMNS, vocabularies)
    )


def customer_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    parts_of_256: int = 26,
) -> DataFrame:
    """Save the full histories of about ``parts_of_256`` / 256 of the customers as ``sample``.

    Customers are sampled by the first byte of the SHA-256 of their id, so the selection is
    deterministic and independent of other rows.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    hash_bucket = conv(substring(sha2("customer_id", 256), 1, 2), 16, 10).cast("int")
    return workspace.save(
        workspace.ordered_log().filter(hash_bucket < parts_of_256), "sample"
    )


def sequence_examples(
    spark: SparkSession, data_dir: str, *, max_history: int = MAX_HISTORY
) -> DataFrame:
    """Build a (history, target) example for every purchase except each customer's first."""
    log = Workspace(spark, data_dir).ordered_log()
    examples = with_sequence_columns(log, max_history).filter(has_prior_purchase())
    return examples.select("row_no", "customer_id", "step", "history", _target_column())


def temporal_ratio_split(
    spark: SparkSession,
    data_dir: str,
    *,
    train: float = 99,
    valid: float = 0,
    test: float = 1,
) -> DataFrame:
    """Split each customer's examples chronologically, in proportion to the three weights."""
    return _split_examples(spark, data_dir, ratio_split((train, valid, test)))


def leave_last_out_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out each customer's last example for test and the one before it for validation."""
    return _split_examples(spark, data_dir, leave_last_out())


def latest_test_example(
    spark: SparkSession, data_dir: str, *, max_history: int = MAX_HISTORY
) -> DataFrame:
    """Return the latest purchase and its preceding history for each customer with a test example."""
    log = Workspace(spark, data_dir).ordered_log()
    recent = get_latest_purchases(log, max(max_history + 1, MIN_PURCHASES_TO_TEST))
    purchases = collect_ordered(
        struct("row_no", "t_dat", _target_column()), -col("lag")
    )
    sequences = recent.groupBy("customer_id").agg(purchases.alias("purchases"))
    sequence_length = array_size("purchases")
    history_length = least(sequence_length - 1, lit(max_history))
    history = F.slice(
        "purchases.target_id", sequence_length - history_length, history_length
    )
    return (
        sequences.filter(sequence_length >= MIN_PURCHASES_TO_TEST)
        .withColumn("last", element_at("purchases", -1))
        .select("customer_id", "last.*", history.alias("history"))
    )


def _split_examples(spark: SparkSession, data_dir: str, split: Column) -> DataFrame:
    examples = with_sequence_columns(Workspace(spark, data_dir).ordered_log()).filter(
        has_prior_purchase()
    )
    return examples.select(
        "row_no", "customer_id", _target_column(), split.alias("split")
    )


def _target_column() -> Column:
    return col("article_id").alias("target_id")
