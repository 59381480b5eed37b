"""Test the label model, quality rules and quality classifier. All texts are synthetic."""

import math
import random
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rackrank.llm import queries
from rackrank.llm.label_model import LabelModelPriors, Prior, fit_label_model
from rackrank.llm.quality_classifier import fit_quality_classifier
from rackrank.llm.quality_rules import RULES, Rule, apply_quality_rules
from rackrank.llm.quality_signals import Signals
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    split_words,
    read_table_rows,
    add_conflicting_columns,
)

TEXT_CORRUPTIONS = (
    lambda words: " ".join(f"{word}###" for word in words),
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " | ".join(words),
    lambda words: " ".join(word for word in words[:8] for _ in range(20)),
    lambda words: "\n".join([" ".join(words[:12])] * 15),
)
CLEAN_ROWS = [(n, generate_text(n, 60 + n)) for n in range(150)]
LOW_QUALITY_ROWS = [
    (1000 + n, TEXT_CORRUPTIONS[n % 5](generate_text(-n, 90).split()))
    for n in range(30)
]


def reference_counts(text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def collect_kept_ids(scored_df):
    return sorted(row.doc_id for row in scored_df.filter("kept").collect())


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random((40_000, 1)) < 0.7
    sensitivity = [0.95, 0.8, 0.9, 0.6, 0.7]
    specificity = [0.7, 0.9, 0.85, 0.6, 0.95]
    is_correct = rng.random((len(y_true), 5)) < np.where(
        y_true, sensitivity, specificity
    )
    votes = np.where(is_correct == y_true, 1, -1) * (rng.random(is_correct.shape) < 0.8)
    weak_priors = LabelModelPriors(Prior(0.5, 0.01), Prior(0.7, 0.01), Prior(0.7, 0.01))
    model = fit_label_model("abcde", Counter(map(tuple, votes)).items(), weak_priors)
    assert model.positive_share == pytest.approx(0.7, abs=0.02)
    assert model.sensitivity == pytest.approx(sensitivity, abs=0.02)
    assert model.specificity == pytest.approx(specificity, abs=0.02)


@pytest.mark.side_by_side
def test_rule_counts_match_brute_force_on_edge_cases(spark):
    passage = " ".join(map(str, range(25)))
    rows = [
        *make_edge_case_rows(),
        *LOW_QUALITY_ROWS,
        (7, f"{passage} {generate_text(9, 50)} {passage}"),
        (8, "a\r\na\na\n \n "),
    ]
    df = add_conflicting_columns(documents(spark, rows), "n_words", "kept")
    scored_df = apply_quality_rules(
        df, carry=["doc_id", "n_words", "kept", "votes"]
    ).documents
    count_columns = (
        "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    )
    expected = [(doc_id, *reference_counts(text)) for doc_id, text in rows]
    assert sort_rows(scored_df.select("doc_id", *count_columns)) == sort_rows(expected)
    assert scored_df.filter("base_failed AND kept").isEmpty()


def reference_votes(text):
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, _ = reference_counts(
        text
    )
    if not n_words:
        return [0] * len(RULES)
    words = split_words(text)
    punctuation_pattern = f"[{re.escape(string.punctuation)}]"
    statistics = {
        "symbols": n_symbols / n_words,
        "punctuation_runs": len(re.findall(punctuation_pattern + "{2,}", text))
        / n_words,
        "non_letters": sum(c in string.punctuation + string.digits for c in text)
        / word_chars,
        "letterless_words": sum(not any(map(str.isalpha, word)) for word in words[1:])
        / n_words,
        "capitals": sum(c.isupper() and c.isalpha() for c in text) / word_chars,
        "word_length": abs(word_chars / n_words - 5.5),
        "duplicate_lines": n_dup_lines
        / sum(bool(split_words(x)) for x in text.split("\n")),
        "repeated_phrases": n_repeat_words / n_words,
        "vocabulary": math.log(len(set(words))) / math.log(max(n_words, 2)),
        "sentences": sum(c in ".!?" for c in text) / n_words,
    }

    def compute_vote(rule):
        value = statistics[rule.name]
        sign = 1 if rule.good < rule.bad else -1
        return (sign * value <= sign * rule.good) - (sign * value >= sign * rule.bad)

    return [compute_vote(rule) if n_words >= rule.min_words else 0 for rule in RULES]


@pytest.mark.side_by_side
def test_votes_and_predictions_match_naive_bayes_reference(spark):
    rows = list(
        enumerate(
            text for _, text in [*make_edge_case_rows(), *CLEAN_ROWS, *LOW_QUALITY_ROWS]
        )
    )
    result = apply_quality_rules(documents(spark, rows))
    model = result.model
    for row, (_, text) in zip(
        result.documents.orderBy("doc_id").collect(), rows, strict=True
    ):
        p_good = model.positive_share
        p_bad = 1 - model.positive_share
        for vote, sensitivity, specificity in zip(
            reference_votes(text), model.sensitivity, model.specificity
        ):
            p_good *= {1: sensitivity, 0: 1, -1: 1 - sensitivity}[vote]
            p_bad *= {1: 1 - specificity, 0: 1, -1: specificity}[vote]
        assert row.votes == reference_votes(text)
        assert row.quality == pytest.approx(p_good / (p_good + p_bad))
        assert row.kept == (p_good >= p_bad and not reference_counts(text)[-1])


@pytest.mark.side_by_side
def test_noisy_rule_is_outvoted(spark):
    noisy_rule = Rule("coin", "n_words % 2", good=0, bad=1)
    result = apply_quality_rules(
        documents(spark, CLEAN_ROWS + LOW_QUALITY_ROWS), [*RULES, noisy_rule]
    )
    assert collect_kept_ids(result.documents) == [doc_id for doc_id, _ in CLEAN_ROWS]
    assert result.model.sensitivity.argmin() == len(RULES)


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "rows",
    [
        CLEAN_ROWS + LOW_QUALITY_ROWS,
        CLEAN_ROWS,
        LOW_QUALITY_ROWS,
        CLEAN_ROWS[:2] + LOW_QUALITY_ROWS[:5],
        [],
    ],
)
def test_classifier_keeps_only_clean_rows_regardless_of_class_balance(spark, rows):
    df = add_conflicting_columns(documents(spark, rows), "kept", "score")
    classified_df = fit_quality_classifier(df).classify(df)
    assert collect_kept_ids(classified_df) == [
        doc_id for doc_id, _ in rows if doc_id < 1000
    ]


@pytest.mark.side_by_side
def test_classifier_keeps_short_texts_with_numbers_or_quotes(spark):
    notes = [
        (1, "Ring us on +1 (555) 555-0100 about order 9597024294303453 today."),
        (2, 'She wrote "yes" and (later) "perhaps" to them.'),
    ]
    classifier = fit_quality_classifier(
        documents(spark, CLEAN_ROWS + LOW_QUALITY_ROWS + notes)
    )
    classified_df = classifier.classify(documents(spark, notes))
    assert collect_kept_ids(classified_df.filter("weak_label > 0.5")) == [1, 2]


@pytest.mark.side_by_side
def test_classifier_handles_non_latin_scripts_and_text_without_spaces(
    spark, larger_sample
):
    chinese = (
        "清晨的山村还笼罩在薄雾里，河边的柳树已经抽出了新芽。老人挑着两筐青菜慢慢走向集市，"
        "路上遇见几个背书包的孩子。他们一边赶路，一边讨论昨天课堂上没有解开的那道难题。"
        "太阳升起以后，田野渐渐热闹起来，远处传来拖拉机的声音。今年雨水充足，大家都盼望秋天有好收成。"
    )
    russian = (
        "Ранним утром над рекой поднимался туман. Старый рыбак проверил сети, сложил улов в "
        "корзину и медленно пошёл к деревне. По дороге ему встретились дети, которые спорили о "
        "вчерашней задаче. К полудню небо прояснилось, и на рынке стало шумно. Торговцы "
        "предлагали мёд, яблоки и свежий хлеб, а приезжие спрашивали дорогу к «Старой мельнице»."
    )
    rng = random.Random(0)
    emoji = list(map(chr, range(0x1F600, 0x1F640)))
    low_quality_texts = [
        " ".join(
            "".join(rng.choices("★€■●◆§", k=rng.randint(2, 6))) for _ in range(300)
        ),
        russian.encode().decode("cp1252", "replace"),
        chinese.encode().decode("latin-1"),
        "".join(rng.choices(emoji, k=500)),
        " ".join(rng.choices(emoji, k=500)),
        "buy," * 1000,
        "x" * 5000,
    ]
    classifier = fit_quality_classifier(
        spark.read.parquet(f"{larger_sample}/documents.parquet")
    )
    classified_df = classifier.classify(
        documents(spark, enumerate([chinese, russian, *low_quality_texts]))
    )
    assert collect_kept_ids(classified_df) == [0, 1], classified_df.drop(
        "text"
    ).collect()


@pytest.mark.side_by_side
def test_batch_scores_match_single_document_scores(spark, sample):
    texts = dict(read_table_rows(sample, "documents", "doc_id", "text"))
    classifier = fit_quality_classifier(documents(spark, texts.items()))
    rows = queries.quality_classifier(spark, sample).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        signals = Signals(pa.array([texts[row.doc_id].encode()], pa.large_binary()))
        _, buckets, values = signals.features(classifier.word_buckets)
        margin = (
            classifier.label_model.prior_log_odds + classifier.weights[buckets] @ values
        )
        assert row.score == pytest.approx(1 / (1 + np.exp(-margin))) and row.kept == (
            margin >= 0
        )


@pytest.mark.side_by_side
def test_classifier_scores_edge_case_rows(spark):
    df = documents(spark, make_edge_case_rows())
    rows = fit_quality_classifier(df).classify(df).collect()
    assert sort_rows(row[:2] for row in rows) == sort_rows(make_edge_case_rows())
    assert all(
        row.score == 0 and not row.kept for row in rows if not split_words(row.text)
    )
    assert all(row.kept for row in rows if len(split_words(row.text)) > 50)


@pytest.mark.side_by_side
def test_classifier_is_accurate_on_held_out_documents(spark, larger_sample):
    corpus_df = spark.read.parquet(f"{larger_sample}/documents.parquet")
    classifier = fit_quality_classifier(
        corpus_df.filter("doc_id % 2 = 0"), sample_size=300
    )
    held_out = classifier.classify(corpus_df.filter("doc_id % 2 = 1")).collect()
    labels = dict(read_table_rows(larger_sample, "labels", "doc_id", "quality"))
    is_correct = [
        row.kept == labels[row.doc_id] for row in held_out if row.doc_id in labels
    ]
    assert np.mean(is_correct) > 0.97


@pytest.mark.side_by_side
def test_rules_agree_with_held_out_labels(spark, larger_sample):
    labels = dict(read_table_rows(larger_sample, "labels", "doc_id", "quality"))
    rows = queries.quality_rules(spark, larger_sample).filter("n_words >= 50").collect()
    assert (
        np.mean(
            [row.kept == labels[row.doc_id] for row in rows if row.doc_id in labels]
        )
        > 0.98
    )
    assert apply_quality_rules(documents(spark, [])).documents.isEmpty()
