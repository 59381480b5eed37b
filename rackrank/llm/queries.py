"""Reports that each run one operator over the full ``documents`` table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
    when,
)

from rackrank.llm.alignment import align_tokenizers
from rackrank.llm.byte_bpe import ByteBpe
from rackrank.llm.jaccard_join import JaccardJoin
from rackrank.llm.licenses import scan_licenses
from rackrank.llm.minhash import MinHash
from rackrank.llm.mixing import PLAN_COLUMNS, plan_mix, word_count
from rackrank.llm.near_duplicates import find_near_duplicates
from rackrank.llm.pii import SpanClassifier
from rackrank.llm.pii_kinds import KINDS
from rackrank.llm.quality_classifier import fit_quality_classifier
from rackrank.llm.quality_rules import apply_quality_rules
from rackrank.llm.tables import read_corpus_table, read_texts, resolve_tokenizer_path
from rackrank.llm.token_files import read_token_files, write_token_files
from rackrank.sources.scratch import new_scratch_path

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
END_ID = 2

# Mixing weights, assigned cyclically to sources in ascending name order.
SOURCE_WEIGHTS = (5, 2, 1)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and its base phrase count and first/last positions."""
    return scan_licenses(read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        array_join("base_labels", ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text metrics and whether it passes the quality rules."""
    return apply_quality_rules(read_texts(spark, data_dir)).documents.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality",
    )


def byte_bpe(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count and digests of its token IDs and decoded text."""
    tokenizer = ByteBpe.from_ranks(
        spark, resolve_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir)
    )
    encoded_df = tokenizer.encode(
        read_texts(spark, data_dir), offsets=False, round_trip=True
    )
    serialized_ids = concat_ws(" ", col("token_ids").cast("array<string>"))
    return encoded_df.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count taken from each document when mixing sources by ``SOURCE_WEIGHTS``."""
    documents = read_corpus_table(spark, data_dir, "documents")
    word_counts_df = documents.select("doc_id", "source", word_count().alias("size"))
    return plan_mix(word_counts_df, SOURCE_WEIGHTS, col("size")).select(
        "doc_id", *PLAN_COLUMNS, "source"
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files and read back each document's offset, length and checksum."""
    output_path = output_dir or new_scratch_path(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    write_token_files(read_texts(spark, data_dir), output_path, tokenizer_path, END_ID)
    tokens_df = read_token_files(spark, output_path, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a classifier on the corpus and return each document's score and whether it passes."""
    documents = read_texts(spark, data_dir)
    classified_df = fit_quality_classifier(documents).classify(documents)
    return classified_df.select("doc_id", "kept", "score", "weak_label")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the base PII kinds."""

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span["kind"] == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    documents = read_texts(spark, data_dir)
    spans_df = SpanClassifier.fit(documents).find(documents)
    return spans_df.select(
        "doc_id",
        *(count_spans(kind.name) for kind in KINDS if kind.is_base),
        sha2(
            serialize_spans(F.filter("spans", lambda span: span["is_base"])), 256
        ).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates with MinHash on two-word shingles, at 80% similarity or higher."""
    return find_near_duplicates(read_texts(spark, data_dir), MinHash(shingle_words=2))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingles have an exact Jaccard similarity of 85% or more."""
    return JaccardJoin.of(
        read_texts(spark, data_dir), shingle_words=4, min_percent=85
    ).components()


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level tokens with its SentencePiece tokens."""

    def hash_groups(groups: Column) -> Column:
        return when(groups == "", "").otherwise(sha2(groups, 256))

    filenames = BYTE_TOKENIZER_FILE, PIECE_MODEL_FILE
    tokenizer_paths = (
        resolve_tokenizer_path(filename, tokenizer_dir) for filename in filenames
    )
    alignment = align_tokenizers(
        read_texts(spark, data_dir), *tokenizer_paths, keep=hash_groups
    )
    return alignment.documents.withColumnRenamed("groups", "groups_sha256")
