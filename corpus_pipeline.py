"""Pipeline from raw ``documents`` to token ids: filter, deduplicate, mask PII, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the input columns. The first stage drops texts that are null or have
no words; if passed directly to a later stage, they are handled as its operator documents. Null ids
and sources, very long texts and extra columns of any name pass through every stage. Repeated rows
are deduplicated. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct

from rackrank.llm.byte_bpe import ByteBpe
from rackrank.llm.expressions import unused_column_name
from rackrank.llm.mixing import mix_documents
from rackrank.llm.near_duplicates import drop_near_duplicates
from rackrank.llm.pii import SpanClassifier
from rackrank.llm.quality_classifier import fit_quality_classifier
from rackrank.llm.queries import BYTE_RANKS_FILE, SOURCE_WEIGHTS
from rackrank.llm.tables import read_corpus_table, resolve_tokenizer_path
from rackrank.session import enable_skew_handling
from rackrank.sources.outputs import store
from rackrank.sources.scratch import new_scratch_path, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on ``docs`` and return the rows it accepts."""
    nested_df = docs.select("text", struct("*").alias("row"))
    return (
        fit_quality_classifier(docs).classify(nested_df).filter("kept").select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (5-word shingle similarity >= 80%), keeping each group's lowest id."""
    enable_skew_handling(spark)
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars``, keeping all rows."""
    return _recompute_char_counts(SpanClassifier.fit(docs).mask(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by ``SOURCE_WEIGHTS``, emitting each row zero to three times.

    Each source meets its word budget exactly, so one output row per source may be truncated.
    """
    enable_skew_handling(spark)
    return _recompute_char_counts(mix_documents(docs, SOURCE_WEIGHTS))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, a token count and a lossless round-trip flag."""
    tokenizer = ByteBpe.from_ranks(spark, resolve_tokenizer_path(BYTE_RANKS_FILE))
    tmp_col = unused_column_name(docs)
    renamed = docs.withColumnRenamed("decoded", tmp_col)
    encoded = tokenizer.encode(renamed, offsets=False, round_trip=True)
    is_lossless = col("decoded") == coalesce("text", lit("")).cast("binary")
    stats = {"n_tokens": size("token_ids").cast("long"), "is_lossless": is_lossless}
    return (
        encoded.withColumns(stats)
        .drop("text", "decoded")
        .withColumnRenamed(tmp_col, "decoded")
    )


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", coalesce(length("text"), "n_chars").cast("long"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` in order, materializing each result as Parquet in shared scratch storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = store(stage(spark, docs, sf_dir), new_scratch_path(spark, name))
    return docs
