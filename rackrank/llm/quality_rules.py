"""Voting-based quality rules, implemented with built-in Spark functions only.

Each rule votes for or against a document, or abstains. A label model estimates each rule's accuracy
from their agreement across the corpus, and each document is scored by its posterior probability of
being good. This prevents one unreliable rule from rejecting a document that the others accept.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    length,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from rackrank.llm.expressions import (
    WORD_PATTERN,
    count_matches,
    let,
    text_or_empty,
    with_struct_fields,
    words,
)
from rackrank.llm.label_model import (
    ABSTAIN,
    DEFECT_CHECK_PRIORS,
    NO,
    YES,
    LabelModel,
    check_labeller_count,
    fit_label_model,
)
from rackrank.sources.scratch import materialize

WINDOW_WORDS = 3
START_BITS = 31


@dataclass(frozen=True)
class Rule:
    """A threshold rule on ``statistic``, a SQL expression over :func:`compute_text_metrics` fields.

    The rule votes YES at or beyond the ``good`` threshold and NO at or beyond ``bad``. It abstains
    between the thresholds, on a null statistic, and on texts with fewer than ``min_words`` words.
    """

    name: str
    statistic: str
    good: float
    bad: float
    min_words: int = 1

    def vote(self) -> Column:
        defect_score = (expr(self.statistic) - self.good) / (self.bad - self.good)
        too_short = col("n_words") < self.min_words
        vote_col = (
            when(too_short, ABSTAIN)
            .when(defect_score <= 0, YES)
            .when(defect_score >= 1, NO)
        )
        return vote_col.otherwise(ABSTAIN)


RULES = (
    Rule("symbols", "n_symbols / n_words", good=0.05, bad=0.2),
    Rule("punctuation_runs", "n_punctuation_runs / n_words", good=0.03, bad=0.2),
    Rule("non_letters", "n_non_letters / word_chars", good=0.1, bad=0.24, min_words=10),
    Rule(
        "letterless_words",
        "n_letterless_words / n_words",
        good=0.1,
        bad=0.25,
        min_words=10,
    ),
    Rule("capitals", "n_capitals / word_chars", good=0.15, bad=0.4, min_words=5),
    Rule(
        "word_length", "abs(word_chars / n_words - 5.5)", good=1.5, bad=3, min_words=10
    ),
    Rule("duplicate_lines", "n_dup_lines / n_lines", good=0.15, bad=0.35),
    Rule(
        "repeated_phrases", "n_repeat_words / n_words", good=0.25, bad=0.5, min_words=10
    ),
    Rule(
        "vocabulary",
        "ln(n_distinct_words) / ln(n_words)",
        good=0.88,
        bad=0.76,
        min_words=20,
    ),
    Rule("sentences", "n_sentence_ends / n_words", good=0.02, bad=0.002, min_words=50),
)


@dataclass(frozen=True)
class QualityResult:
    documents: DataFrame
    model: LabelModel


def apply_quality_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    carry: Sequence[str] = ("doc_id",),
    min_probability: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> QualityResult:
    """Compute metrics once per ``text``, fit the rules' accuracies on all rows, and score each row.

    The result has the ``carry`` passthrough columns, the :func:`compute_text_metrics` fields, and:

    - ``votes``: 1, 0 or -1 for each rule, and ``quality``, the posterior probability of being good;
    - ``base_failed``: fewer than ``min_words`` words, or over ``max_repeat_percent`` repeated ones;
    - ``kept``: not ``base_failed``, and ``quality`` of at least ``min_probability``.

    Null text is treated as empty: all metrics are 0, every rule abstains and the base check fails.
    Texts are never truncated. IDs are only passed through, so rows with null or duplicate IDs are
    preserved. Output columns overwrite passthrough columns of the same name. Empty input produces
    empty output.
    """
    check_labeller_count(rules)
    metrics_df = with_struct_fields(documents, compute_text_metrics(text_or_empty()))
    metric_names = (
        documents.select(compute_text_metrics(text_or_empty())).schema[0].dataType.names
    )
    metrics_df = metrics_df.select(*dict.fromkeys([*carry, *metric_names]))
    votes_df = materialize(
        metrics_df.withColumn("votes", array(*(rule.vote() for rule in rules)))
    )
    vote_counts = votes_df.groupBy("votes").count().collect()
    model = fit_label_model(
        [rule.name for rule in rules], vote_counts, DEFECT_CHECK_PRIORS
    )

    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    scored_df = votes_df.withColumns(
        {"quality": model.posterior(col("votes")), "base_failed": base_failed}
    )
    passes_filter = ~col("base_failed") & (col("quality") >= min_probability)
    return QualityResult(scored_df.withColumn("kept", passes_filter), model)


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of counts for the full text, splitting words on ASCII whitespace.

    Only lines containing a word are counted, and ``n_dup_lines`` counts duplicates of an earlier
    line. ``n_repeat_words`` counts words covered by a trigram that occurs at least twice.
    Characters are counted as code points.
    """

    def build_metrics(tokens: Column, lines: Column) -> Column:
        fields = {
            "n_words": size(tokens),
            "word_chars": length(concat_ws("", tokens)),
            "n_symbols": count_matches(text, "[#*$%&|<>]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_window_words(
                tokens, _find_duplicate_hash_starts(tokens)
            ),
            "n_lines": size(lines),
            "n_distinct_words": size(array_distinct(tokens)),
            "n_capitals": count_matches(text, r"\p{Lu}"),
            "n_non_letters": count_matches(text, r"[!-@\[-`{-~]"),
            "n_letterless_words": count_matches(text, r"\s[^\p{L}\s]++(?!\S)"),
            "n_punctuation_runs": count_matches(text, r"\p{Punct}\p{Punct}+"),
            "n_sentence_ends": count_matches(text, r"[.!?]"),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        words(text),
        lambda tokens: let(nonblank_lines, lambda lines: build_metrics(tokens, lines)),
    )


def _window(tokens: Column, start: Column) -> list[Column]:
    """Return the word window at ``start``. Trailing partial windows each have a unique word count."""
    return [get(tokens, start + offset) for offset in range(WINDOW_WORDS)]


def _filter_duplicated(
    entries: Column, is_match: Callable[[Column, Column], Column]
) -> Column:
    """Sort ``entries`` and keep those that match an adjacent entry according to ``is_match``."""
    return let(
        sort_array(entries),
        lambda sorted_entries: F.filter(
            sorted_entries,
            lambda x, i: is_match(x, get(sorted_entries, i - 1))
            | is_match(x, get(sorted_entries, i + 1)),
        ),
    )


def _find_duplicate_hash_starts(tokens: Column) -> Column:
    """Return the start indices of windows with duplicate hashes.

    Each hash and start index is packed into a single long, which is cheap to sort.
    """

    def pack_hash_and_start(_: Column, start: Column) -> Column:
        return shiftleft(xxhash64(*_window(tokens, start)), START_BITS).bitwiseOR(start)

    duplicates = _filter_duplicated(
        transform(tokens, pack_hash_and_start),
        lambda a, b: shiftright(a.bitwiseXOR(b), START_BITS) == 0,
    )
    return transform(
        duplicates, lambda entry: entry.bitwiseAND((1 << START_BITS) - 1).cast("int")
    )


def _count_repeated_window_words(tokens: Column, starts: Column) -> Column:
    def build_window_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *_window(tokens, start)).alias("text"), start.alias("at")
        )

    duplicates = _filter_duplicated(
        transform(starts, build_window_struct), lambda a, b: a["text"] == b["text"]
    )
    word_indices = transform(
        duplicates["at"], lambda start: array(*(start + n for n in range(WINDOW_WORDS)))
    )
    return size(array_distinct(flatten(word_indices)))
