import random
import re
from collections import defaultdict

import pytest

from rackrank.llm import queries
from rackrank.llm.license_templates import BASE_PHRASES, NOTICES, TEMPLATES, Template
from rackrank.llm.licenses import license_spans, scan_licenses
from tests.llm.corpus import (
    write_data_dir,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)

pytestmark = pytest.mark.side_by_side

MIT = next(notice for notice in NOTICES if notice.label == "mit").text.split()
LICENSE_PHRASE_TEXTS = [
    "CC-BY",
    "cc by cc cc by by, Cc_By",
    "GNU General\nPublic---License. ALL RIGHTS RESERVED",
    "all rights réserved, general public licenses, écc by, cc by\u00a0, all rİghts reserved",
    "general public, rights reserved",
    generate_text(6, 30_000) + " all rights reserved",
    "cc by " * 3000,
]


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_spans(template, text):
    """Yield ``(first_word, last_word, score)`` by comparing all text and template positions."""
    words = tokenize_words(text)
    pattern = tokenize_words(template.text)
    width = min(3, len(pattern))
    is_phrase = len(pattern) < 8
    matches = defaultdict(set)
    for text_pos in range(len(words) - width + 1):
        for pattern_pos in range(len(pattern) - width + 1):
            if (
                words[text_pos : text_pos + width]
                == pattern[pattern_pos : pattern_pos + width]
            ):
                matches[text_pos - pattern_pos].update(
                    range(pattern_pos, pattern_pos + width)
                )
    bands = []
    for diagonal in sorted(matches):
        if is_phrase or not bands or diagonal - bands[-1][-1] > 6:
            bands.append([])
        bands[-1].append(diagonal)
    for band in bands:
        best_diagonal, alignment = (
            max(band, key=lambda diagonal: len(matches[diagonal])),
            {},
        )
        for diagonal in sorted(
            band, key=lambda diagonal: abs(diagonal - best_diagonal)
        ):
            alignment = {pos: diagonal + pos for pos in matches[diagonal]} | alignment
        first = min(alignment.values())
        last = max(alignment.values())
        score = len(alignment) / max(len(pattern), last - first + 1)
        if score >= (1 if is_phrase else 0.7):
            yield first, last, score


def generate_text_with_edited_templates(seed):
    """Generate synthetic text around templates with words randomly deleted, inserted or replaced."""
    rng, words = random.Random(seed), []
    for template in [*rng.choices(NOTICES, k=2), rng.choice(TEMPLATES)]:
        edited = template.text.split()
        for _ in range(rng.randint(0, 4)):
            pos = rng.randint(0, len(edited))
            edited[pos : pos + rng.randint(0, 2)] = ["filler"] * rng.randint(0, 2)
        words += [*generate_text(seed, rng.randint(0, 12)).split(), *edited]
    return " ".join(words)


def reference_summary(text):
    words = tokenize_words(text)
    matches = sorted(
        (start, phrase.label)
        for phrase in BASE_PHRASES
        for start in range(len(words))
        if words[start : start + len(phrase.text.split())] == phrase.text.split()
    )
    bounds = (matches[0][0], matches[-1][0]) if matches else (None, None)
    return (
        len(words),
        len(matches),
        *bounds,
        ",".join(sorted({label for _, label in matches})),
    )


def test_base_phrases_match_brute_force_on_edge_cases(crowded, tmp_path):
    rows = [
        *make_edge_case_rows(),
        *enumerate(LICENSE_PHRASE_TEXTS),
        (1, LICENSE_PHRASE_TEXTS[1]),
        (None, LICENSE_PHRASE_TEXTS[2]),
    ]
    result = queries.license_scan(
        crowded, write_data_dir(documents(crowded, rows), tmp_path)
    ).collect()
    expected = [(doc_id, *reference_summary(text)) for doc_id, text in rows]
    assert sort_rows(row[:6] for row in result) == sort_rows(expected)
    assert all(
        row.labels == row.base_labels and row.score == bool(row.n_base)
        for row in result
    )


def test_labels_scores_and_spans_of_edited_templates_match_brute_force(spark, tmp_path):
    rows = [(n, generate_text_with_edited_templates(n)) for n in range(200)]
    spans_by_doc = {
        n: [
            (tmpl.label, *span)
            for tmpl in TEMPLATES
            for span in reference_spans(tmpl, text)
        ]
        for n, text in rows
    }
    expected = [(n, *span) for n, spans in spans_by_doc.items() for span in spans]
    assert sum(score < 1 for *_, score in expected) > 100
    spans_df = license_spans(documents(spark, rows)).drop("key", "is_base")
    assert sort_rows(spans_df) == sort_rows(expected)

    result = queries.license_scan(
        spark, write_data_dir(documents(spark, rows), tmp_path)
    )
    assert sort_rows(result["doc_id", "labels", "score"]) == sort_rows(
        (
            n,
            ",".join(sorted({span[0] for span in spans})),
            max([0.0, *(span[3] for span in spans)]),
        )
        for n, spans in spans_by_doc.items()
    )


def test_edited_notices_match_across_adjacent_diagonals(spark):
    texts = [
        ["lead", "in", *MIT],
        [*MIT[:9], "two", "more", *MIT[9:19], *MIT[20:]],
        [*MIT, *MIT],
        [*MIT[:14], *generate_text(1, 40).split(), *MIT[14:]],
        MIT[::-1],
    ]
    spans_df = license_spans(documents(spark, enumerate(map(" ".join, texts))))
    size = len(MIT)
    assert sort_rows(
        spans_df.select("doc_id", "label", "first_word", "last_word", "score")
    ) == [
        (0, "mit", 2, size + 1, 1.0),
        (1, "mit", 0, size, (size - 1) / (size + 1)),
        (2, "mit", 0, size - 1, 1.0),
        (2, "mit", size, 2 * size - 1, 1.0),
    ]


def test_spans_include_trigrams_next_to_edits_and_ignore_repeated_fragments(spark):
    # Synthetic variants of a license notice.
    texts = [
        "This is free, unencumbered software released into the public domain",
        "This is free and unencumbered software released to the public domain",
        "This is free and fully unencumbered software released now into the public domain",
        "This is free and unencumbered software released into the public domain. Long live the "
        "public domain",
        "This is free, you see. This is free, unencumbered software released into the public domain",
        "This is free to all who work in the public domain",
    ]
    spans_df = license_spans(documents(spark, enumerate(texts)))
    assert sort_rows(
        spans_df.select("doc_id", "label", "first_word", "last_word", "score")
    ) == [
        (0, "unlicense", 0, 9, 10 / 11),
        (1, "unlicense", 0, 10, 10 / 11),
        (2, "unlicense", 0, 12, 11 / 13),
        (3, "unlicense", 0, 10, 1.0),
        (4, "unlicense", 5, 14, 10 / 11),
    ]


def test_scan_handles_custom_templates_conflicting_columns_and_empty_input(spark):
    df = add_conflicting_columns(
        documents(spark, [(1, "Copyleft!")]), "labels", "score"
    )
    row = scan_licenses(df, [Template("left", "copyleft")]).first()
    assert (row.labels, row.base_labels, row.score, row.key) == (
        ["left"],
        [],
        1.0,
        "extra",
    )
    assert scan_licenses(documents(spark, [])).collect() == []
