"""A weakly supervised quality classifier that needs no labelled documents.

Overlapping heuristics vote on every document, and expectation-maximisation estimates their
accuracies from the whole corpus. The posteriors of a bounded sample serve as soft labels for a
logistic regression on hashed features, which also scores texts on which the heuristics abstain or
disagree.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from rackrank.llm import buffers
from rackrank.llm.expressions import with_struct_fields
from rackrank.llm.label_model import DEFECT_CHECK_PRIORS, LabelModel, fit_label_model
from rackrank.llm.quality_signals import (
    HEURISTICS,
    Signals,
    feature_count,
    level_weights,
)
from rackrank.session import limit_arrow_batch_bytes
from rackrank.sources.scratch import materialize

SGD_STEPS = 1500
BATCH_SIZE = 32
INITIAL_LEARNING_RATE = 8.0
WEIGHT_DECAY = 1e-5

# Warm-start the classifier from the label model's weights scaled by this factor, so it can detect
# defects that are absent from the training sample.
CAUTION = 0.5


@dataclass(frozen=True)
class QualityClassifier:
    label_model: LabelModel
    word_buckets: int
    weights: np.ndarray

    def classify(self, documents: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Add ``score``, the predicted probability that the full ``text`` is good, and ``kept``.

        ``weak_label`` holds the label model's posterior for comparison. Null texts and texts with
        no words score 0. All rows are returned, including duplicates, regardless of other column
        values. Output columns overwrite existing columns of the same name. Empty input produces
        empty output. No shuffle is required.
        """
        limit_arrow_batch_bytes(documents.sparkSession)
        model = self.label_model
        word_buckets = self.word_buckets
        weights = self.weights

        def classify_batch(texts: pa.Array) -> pa.Array:
            signals = Signals(texts)
            text_indices, buckets, values = signals.features(word_buckets)
            logits = model.prior_log_odds + np.bincount(
                text_indices, weights[buckets] * values, len(texts)
            )
            scores = np.where(signals.words.counts > 0, 1 / (1 + np.exp(-logits)), 0.0)
            columns = [model.posteriors(signals.votes()), scores, scores >= min_score]
            return pa.StructArray.from_arrays(columns, ["weak_label", "score", "kept"])

        classify_udf = buffers.make_text_udf(
            classify_batch, "weak_label double, score double, kept boolean"
        )
        return with_struct_fields(documents, classify_udf("text"))


def fit_quality_classifier(
    documents: DataFrame,
    *,
    sample_size: int = 8192,
    word_buckets: int = 4096,
    seed: int = 0,
) -> QualityClassifier:
    """Fit the label model on every ``text`` and the classifier on up to ``sample_size`` texts.

    The sample consists of the distinct texts with the smallest hashes, so duplicates count as one
    example and sampling is deterministic. Each example has at most ``word_buckets`` + 2048
    features, regardless of text length. If the input is empty, the classifier predicts the prior
    probability that a text is good.
    """

    def compute_votes(texts: pa.Array) -> pa.Array:
        votes = Signals(texts).votes()
        return buffers.lists(votes.ravel(), np.arange(len(texts) + 1) * len(HEURISTICS))

    limit_arrow_batch_bytes(documents.sparkSession)
    hashed_df = documents.select("text", xxhash64(lit(seed), "text").alias("draw"))
    votes_col = buffers.make_text_udf(compute_votes, "array<tinyint>")("text").alias(
        "votes"
    )
    votes_df = materialize(hashed_df.select("draw", votes_col))
    names = [heuristic.name for heuristic in HEURISTICS]
    model = fit_label_model(
        names, votes_df.groupBy("votes").count().collect(), DEFECT_CHECK_PRIORS
    )

    sample_hashes_df = (
        votes_df.select("draw").distinct().orderBy("draw").limit(sample_size)
    )
    hash_threshold = sample_hashes_df.agg(F.max("draw")).first()[0]
    if hash_threshold is None:
        return QualityClassifier(
            model, word_buckets, np.zeros(feature_count(word_buckets))
        )
    sample_df = hashed_df.filter(col("draw") <= hash_threshold).dropDuplicates(["draw"])
    examples = _collect_training_examples(sample_df, model, word_buckets)
    initial_weights = level_weights(-1, model.yes_weights, word_buckets)
    initial_weights += level_weights(1, model.no_weights, word_buckets)
    weights = _fit_logistic_sgd(
        examples, CAUTION * initial_weights, model.prior_log_odds, seed
    )
    return QualityClassifier(model, word_buckets, weights)


def _collect_training_examples(
    sample_df: DataFrame, model: LabelModel, word_buckets: int
) -> pa.RecordBatch:
    def featurize_batch(texts: pa.Array) -> pa.Array:
        signals = Signals(texts)
        text_indices, buckets, values = signals.features(word_buckets)
        order = np.argsort(text_indices, kind="stable")
        offsets = buffers.lengths_to_offsets(np.bincount(text_indices))
        columns = [
            model.posteriors(signals.votes()),
            buffers.lists(buckets[order].astype(np.int32), offsets),
            buffers.lists(values[order].astype(np.float32), offsets),
        ]
        return pa.StructArray.from_arrays(columns, ["label", "buckets", "values"])

    schema = "label double, buckets array<int>, values array<float>"
    examples_df = with_struct_fields(
        sample_df, buffers.make_text_udf(featurize_batch, schema)("text")
    ).drop("text")
    return examples_df.toArrow().sort_by("draw").combine_chunks().to_batches()[0]


def _fit_logistic_sgd(
    examples: pa.RecordBatch, initial_weights: np.ndarray, bias: float, seed: int
) -> np.ndarray:
    """Fit logistic regression on soft labels by mini-batch SGD with linear learning rate decay."""
    rng = np.random.default_rng(seed)
    weights = initial_weights.copy()
    for learning_rate in np.linspace(INITIAL_LEARNING_RATE, 0, SGD_STEPS):
        batch = examples.take(rng.integers(len(examples), size=BATCH_SIZE))
        buckets, offsets = buffers.flatten_lists(batch["buckets"])
        values = batch["values"].flatten().to_numpy()
        logits = bias + np.add.reduceat(weights[buckets] * values, offsets[:-1])
        errors = 1 / (1 + np.exp(-logits)) - batch["label"].to_numpy()
        gradient = np.bincount(
            buckets, np.repeat(errors, np.diff(offsets)) * values, len(weights)
        )
        weights -= learning_rate * (gradient / BATCH_SIZE + WEIGHT_DECAY * weights)
    return weights
