"""Detect and mask PII with weak supervision, using only built-in Spark functions.

Regex, gazetteer and context labellers vote on candidate spans. Expectation-maximisation estimates
their accuracies from all candidates in the corpus, and its posteriors serve as soft labels for a
logistic span classifier. The classifier also uses features that no labeller sees, including hashed
words in and around a name, so it can detect unlisted names in the same contexts as listed ones.
Training needs only aggregated vote and feature counts, whose size does not grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_max,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    explode,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    pmod,
    regexp_extract,
    right,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    upper,
    when,
    zip_with,
)

from rackrank.llm.expressions import (
    let,
    logistic,
    extract_matches,
    prefix_scan,
    text_or_empty,
    with_struct_fields,
)
from rackrank.llm.label_model import (
    ABSTAIN,
    LabelModelPriors,
    Prior,
    LabelModel,
    fit_label_model,
)
from rackrank.llm.pii_kinds import IMPERSONAL_CUES, KINDS, PiiKind, make_regex_labeller

LABELLERS = ("check", "form", "head", "tail", "adjacent_cue", "nearby_cue")

# Assume a candidate is not PII if all labellers abstain, and that each is informative but noisy.
PII_PRIORS = LabelModelPriors(
    Prior(0.4, 0.3, 0.4), Prior(0.85, 0.75, 0.98), Prior(0.85, 0.75, 0.98)
)

CONTEXT_CHARS = 40
LENGTH_CLASSES = 4
WORD_BUCKETS = 1 << 14
NEWTON_STEPS = 25

# The classifier has three weights per labeller: negative, abstain and positive.
NUM_VOTE_WEIGHTS = 3 * len(LABELLERS)

# Regularise towards the label model's weights scaled by CAUTION, with a strength equivalent to
# RIDGE spans. This lets the classifier score vote combinations that were not seen in training.
CAUTION, RIDGE = 0.5, 10.0

UTF32_BOM = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression classifier for candidate PII spans.

    ``weights`` covers the votes, followed by the kind, length class and quoting indicators.
    ``word_weights`` holds the log odds that each hashed word bucket adds for an open kind.

    :meth:`find` and :meth:`mask` scan texts of any length in full, without a shuffle. Null or empty
    texts have no spans and are left unchanged. All rows are preserved, including duplicates,
    regardless of their other columns; ``spans`` overwrites an existing column of that name. Empty
    input produces empty output.
    """

    kinds: Sequence[PiiKind]
    label_model: LabelModel
    weights: np.ndarray
    word_weights: np.ndarray
    min_probability: float = 0.5

    @classmethod
    def fit(
        cls, documents: DataFrame, kinds: Sequence[PiiKind] = KINDS
    ) -> SpanClassifier:
        """Train on all candidate spans in ``text``, falling back to the priors if there are none."""
        candidates = documents.select(
            inline(_extract_candidates(text_or_empty(), kinds))
        )
        # Count each candidate once with its indicators, and once with each of its words.
        exploded = candidates.withColumn(
            "word", explode(array_append("words", lit(None)))
        )
        indicators = when(isnull("word"), col("indicators")).alias("indicators")
        count_rows = exploded.groupBy("votes", indicators, "word").count().collect()
        feature_counts = sorted(
            (votes, indices, n)
            for votes, indices, word, n in count_rows
            if word is None
        )
        model = fit_label_model(
            LABELLERS, [(votes, n) for votes, _, n in feature_counts], PII_PRIORS
        )

        votes = np.array([votes for votes, _, _ in feature_counts], int).reshape(
            -1, len(LABELLERS)
        )
        features = np.zeros(
            (len(feature_counts), NUM_VOTE_WEIGHTS + len(kinds) + LENGTH_CLASSES + 2)
        )
        for row, row_votes, (_, indices, _) in zip(features, votes, feature_counts):
            row[np.arange(1, NUM_VOTE_WEIGHTS, 3) + row_votes] = row[indices] = 1
        prior_weights = np.zeros(features.shape[1])
        prior_weights[0:NUM_VOTE_WEIGHTS:3], prior_weights[2:NUM_VOTE_WEIGHTS:3] = (
            model.no_weights,
            model.yes_weights,
        )
        prior_weights[NUM_VOTE_WEIGHTS : NUM_VOTE_WEIGHTS + len(kinds)] = (
            model.prior_log_odds
        )
        counts = np.array([n for _, _, n in feature_counts], float)
        weights = _fit_logistic(
            features, model.posteriors(votes), counts, CAUTION * prior_weights
        )
        word_counts = sorted(
            (word, votes, n) for votes, _, word, n in count_rows if word is not None
        )
        return cls(kinds, model, weights, _fit_word_weights(word_counts, model))

    def find(self, documents: DataFrame) -> DataFrame:
        """Add a ``spans`` column by applying :meth:`spans` to ``text``."""
        return with_struct_fields(
            documents, struct(self.spans(text_or_empty()).alias("spans"))
        )

    def mask(self, documents: DataFrame) -> DataFrame:
        """Replace spans in ``text`` with tags such as ``[EMAIL]``. Overlapping spans share one tag."""
        text = col("text")
        masked = let(
            self.spans(text_or_empty()),
            lambda spans: when(size(spans) > 0, _mask_spans(text, spans)).otherwise(
                text
            ),
        )
        return with_struct_fields(documents, struct(masked.alias("text")))

    def spans(self, text: Column) -> Column:
        """Return an array of ``kind, start, end, is_base, probability`` in start, then kind order.

        Offsets are in code points, and ends are exclusive. Every base candidate that passes its
        check is included. Other candidates must reach ``min_probability``, have a positive vote
        unless their kind is open, and not be contained in an earlier span.
        """
        kind_names = lit([kind.name for kind in self.kinds])
        weights = lit(self.weights.tolist())
        base_flags = lit([kind.is_base for kind in self.kinds])
        open_flags = lit([kind.is_open for kind in self.kinds])
        serialised_weights = lit(
            " ".join(map(repr, self.word_weights.round(3).tolist()))
        )
        word_weights = split(serialised_weights, " ").cast("array<double>")

        def classify(candidate: Column) -> Column:
            terms = concat(
                transform(
                    candidate["votes"], lambda vote, i: get(weights, 3 * i + vote + 1)
                ),
                transform(candidate["indicators"], lambda index: get(weights, index)),
                transform(candidate["words"], lambda bucket: get(word_weights, bucket)),
            )
            probability = logistic(aggregate(terms, lit(0.0), lambda a, b: a + b))
            is_base = get(base_flags, candidate["rank"])
            passes_check = candidate["votes"][LABELLERS.index("check")] > 0
            is_open = get(open_flags, candidate["rank"])
            has_support = is_open | (array_max(candidate["votes"]) > 0)
            is_likely = has_support & (probability >= self.min_probability)
            is_accepted = when(is_base, passes_check).otherwise(is_likely)
            span = struct(
                get(kind_names, candidate["rank"]).alias("kind"),
                candidate["start"].alias("start"),
                candidate["end"].alias("end"),
                is_base.alias("is_base"),
                probability.alias("probability"),
            )
            return when(is_accepted, span)

        accepted = array_compact(
            transform(sort_array(_extract_candidates(text, self.kinds)), classify)
        )
        return array_compact(
            _map_with_max_prior_end(
                accepted,
                lambda span, max_prior_end: when(
                    span["is_base"] | (span["end"] > max_prior_end), span
                ),
            )
        )


def _extract_candidates(text: Column, kinds: Sequence[PiiKind]) -> Column:
    """Return an array of ``start, rank, end, votes, indicators, words``. ``rank`` indexes ``kinds``."""
    prefilters = list(dict.fromkeys(kind.needs for kind in kinds))

    def extract_all_kinds(prefilter_hits: Column) -> Column:
        by_kind = (
            when(
                prefilter_hits[prefilters.index(kind.needs)],
                _extract_candidates_of_kind(text, kinds, kind_index),
            )
            for kind_index, kind in enumerate(kinds)
        )
        return flatten(array_compact(array(*by_kind)))

    return let(
        array(*(text.rlike(pattern) for pattern in prefilters)), extract_all_kinds
    )


def _extract_candidates_of_kind(
    text: Column, kinds: Sequence[PiiKind], kind_index: int
) -> Column:
    """Extract candidates of one kind, deriving offsets from cumulative match and gap lengths.

    Candidates that may overlap are captured with a lookahead and consume only one code point.
    """
    kind = kinds[kind_index]
    pattern, group = (
        (f"(?=({kind.pattern}))(?s:.)", 1) if kind.overlaps else (kind.pattern, 0)
    )

    def consumed_length(match: Column) -> Column:
        return lit(1) if kind.overlaps else length(match)

    def build_candidates(matches: Column, gaps: Column) -> Column:
        def build_candidate(scan_offset: Column, i: Column) -> Column:
            match = get(matches, i)
            before = right(get(gaps, i), lit(CONTEXT_CHARS))
            start = scan_offset - consumed_length(match)
            unconsumed_length = length(match) - consumed_length(match)
            after = substring(
                get(gaps, i + 1), unconsumed_length + 1, lit(CONTEXT_CHARS)
            )
            words = (
                _hash_context_words(before, match, after)
                if kind.is_open
                else array().cast("array<int>")
            )
            return struct(
                start.alias("start"),
                lit(kind_index).alias("rank"),
                (start + length(match)).alias("end"),
                _apply_labellers(kind, match, before).alias("votes"),
                _indicator_indices(len(kinds), kind_index, match, before).alias(
                    "indicators"
                ),
                words.alias("words"),
            )

        strides = transform(
            matches, lambda match, i: length(get(gaps, i)) + consumed_length(match)
        )
        return transform(prefix_scan(strides, lambda a, b: a + b), build_candidate)

    def build_if_matched(matches: Column) -> Column:
        candidates = let(
            split(text, pattern), lambda gaps: build_candidates(matches, gaps)
        )
        return when(size(matches) > 0, candidates)

    return let(extract_matches(text, pattern, group), build_if_matched)


def _apply_labellers(kind: PiiKind, match: Column, before: Column) -> Column:
    """Return a candidate's votes, in ``LABELLERS`` order."""
    positive_cue, negative_cue = (
        rf"(?iu)(?<!\p{{L}})(?:{'|'.join(words.split())})(?!\p{{L}})"
        for words in (kind.cues, IMPERSONAL_CUES)
    )
    connector = r"\W*(?:(?:address|at|by|is|no|number|on)\W*)?$"
    match_votes = (
        labeller(match) for labeller in (kind.check, kind.form, kind.head, kind.tail)
    )
    nearby_labeller = (
        make_regex_labeller()
        if kind.is_open
        else make_regex_labeller(positive_cue, negative_cue)
    )
    context_votes = make_regex_labeller(
        positive_cue + connector, negative_cue + connector
    )(before), nearby_labeller(before)
    votes = array(*match_votes, *context_votes)
    return transform(
        votes, lambda vote: coalesce(2 * vote.cast("int") - 1, lit(ABSTAIN))
    )


def _indicator_indices(
    n_kinds: int, kind_index: int, match: Column, before: Column
) -> Column:
    """Return the weight indices of a candidate's kind, length class and quoting indicators."""
    length_class = least((length(match) / 12).cast("int"), lit(LENGTH_CLASSES - 1))
    is_quoted = before.rlike("[\"']$").cast("int")
    offset = NUM_VOTE_WEIGHTS + n_kinds
    return array(
        lit(NUM_VOTE_WEIGHTS + kind_index),
        offset + length_class,
        offset + LENGTH_CLASSES + is_quoted,
    )


def _hash_context_words(before: Column, match: Column, after: Column) -> Column:
    """Hash a candidate's preceding, first, last and following words into feature buckets."""
    words = array(
        regexp_extract(before, r"(?<!\S)(\S*+)\s*+\z", 1),
        substring_index(match, " ", 1),
        substring_index(match, " ", -1),
        regexp_extract(after, r"^\s*+(\S*+)", 1),
    )
    return transform(
        words, lambda word, position: pmod(F.hash(position, word), lit(WORD_BUCKETS))
    )


def _map_with_max_prior_end(spans: Column, func) -> Column:
    """Map ``func(span, max_prior_end)`` over sorted spans, passing the largest end of earlier spans."""

    def map_spans(bound_spans: Column) -> Column:
        prior_ends = F.slice(array_prepend(bound_spans["end"], 0), 1, size(bound_spans))
        return zip_with(bound_spans, prefix_scan(prior_ends, greatest), func)

    return let(spans, map_spans)


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with tags, slicing the text as fixed-width UTF-32 for constant-time indexing."""

    def build_masked_text(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(UTF32_BOM), chunk), "UTF-32")

        def render_gap_and_tag(span: Column, max_prior_end: Column) -> Column:
            tag = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= max_prior_end,
                concat(slice_text(max_prior_end, span["start"]), tag),
            )

        tail = slice_text(array_max(spans["end"]), length(text))
        return concat_ws("", _map_with_max_prior_end(spans, render_gap_and_tag), tail)

    return let(encode(text, "UTF-32"), build_masked_text)


def _fit_word_weights(word_counts: Sequence[tuple], model: LabelModel) -> np.ndarray:
    """Return each word bucket's soft-label log odds relative to the baseline across all buckets.

    The baseline is floored at the prior, so only positive votes can produce a positive weight.
    """
    if not word_counts:
        return np.zeros(WORD_BUCKETS)
    buckets, votes, counts = map(np.array, zip(*word_counts))
    pii_counts = counts * model.posteriors(votes)
    base_rate = max(pii_counts.sum() / counts.sum(), model.positive_share)
    positives, negatives = (
        np.bincount(buckets, x, WORD_BUCKETS) for x in (pii_counts, counts - pii_counts)
    )
    return np.log(
        (positives / base_rate + RIDGE) / (negatives / (1 - base_rate) + RIDGE)
    )


def _fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    prior_weights: np.ndarray,
) -> np.ndarray:
    """Fit a regularised logistic regression to soft ``labels`` using clipped Newton steps."""
    weights = prior_weights.copy()
    for _ in range(NEWTON_STEPS):
        predicted = 1 / (1 + np.exp(-features @ weights))
        gradient = (counts * (predicted - labels)) @ features + RIDGE * (
            weights - prior_weights
        )
        hessian = (features.T * counts * predicted * (1 - predicted)) @ features
        step = np.linalg.solve(hessian + RIDGE * np.eye(len(weights)), gradient)
        weights -= step / max(1.0, np.abs(step).max())
    return weights
