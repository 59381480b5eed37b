import math
import struct
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from rackrank.llm import fingerprints
from rackrank.llm.fingerprints import (
    signature_to_hex,
    estimate_similarity,
    with_signatures,
)
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    spark_xxhash64,
    split_words,
    add_conflicting_columns,
)

# Per-term weights for pairs of documents. The first pair has the same terms with different weights.
WEIGHTINGS = [
    [(1, 5), (9, 2), (3, 3)],
    [(1, 1), (1, 0), (0, 1), (1, 1)],
    [(40, 50), (1, 0)],
    [(1, 2)] * 60 + [(7, 0)] * 5,
]
TRIALS = 120


@pytest.mark.side_by_side
def test_collision_rate_approximates_weighted_jaccard_similarity(spark):
    def build_text(case, trial, side):
        counts = Counter(
            {f"t{trial}x{i}": pair[side] for i, pair in enumerate(WEIGHTINGS[case])}
        )
        return " ".join(counts.elements())

    cases = np.ndindex(len(WEIGHTINGS), TRIALS, 2)
    signatures_df = with_signatures(
        documents(spark, [(i, build_text(*case)) for i, case in enumerate(cases)])
    )
    rows = [row.signature for row in signatures_df.orderBy("doc_id").collect()]
    signatures = np.reshape(rows, (len(WEIGHTINGS), TRIALS, 2, -1))
    collision_rates = (signatures[:, :, 0] == signatures[:, :, 1]).mean(axis=(1, 2))
    expected = [sum(map(min, pairs)) / sum(map(max, pairs)) for pairs in WEIGHTINGS]
    assert collision_rates == pytest.approx(expected, abs=0.025)


def reference_sample(text: str, sample_index: int) -> int:
    def hash_longs(*values: int) -> int:
        return spark_xxhash64(*(struct.pack("<q", value) for value in values))

    def to_uniforms(bits: int) -> list[float]:
        return [(half + 0.5) / 2**32 for half in divmod(bits % 2**64, 2**32)]

    candidates = []
    for word, weight in Counter(split_words(text.lower())).items():
        term_hash = spark_xxhash64(word.encode()) >> 2
        bits = hash_longs(term_hash + sample_index)
        (u, v), (w, _) = to_uniforms(bits), to_uniforms(hash_longs(bits))
        c = -math.log((1 - u) * w)
        r = -math.log(v * -math.log(1 - u) / c)
        beta = -math.log(v) / r
        t = math.floor(math.log(weight) / r + beta)
        candidates.append((c / math.exp(r * (t - beta + 1)), hash_longs(term_hash, t)))
    return (min(candidates)[1] + 2**31) % 2**32 - 2**31


@pytest.mark.side_by_side
def test_signatures_match_unpruned_python_reference(spark):
    rows = [(i, generate_text(i, 1 + 150 * i)) for i in range(4)]
    result = with_signatures(documents(spark, rows)).orderBy("doc_id").collect()
    expected = [[reference_sample(text, i) for i in range(32)] for _, text in rows]
    assert [row.signature for row in result] == expected


def test_term_pruning_does_not_change_signatures(spark, monkeypatch):
    input_df = documents(spark, make_edge_case_rows())
    pruned = sort_rows(with_signatures(input_df))
    monkeypatch.setattr(fingerprints, "HOPELESS", float("inf"))
    assert sort_rows(with_signatures(input_df)) == pruned


@pytest.mark.side_by_side
def test_edge_case_rows_are_preserved_and_duplicate_texts_share_signatures(crowded):
    rows = make_edge_case_rows() + [
        (500 + i, text) for i, (_, text) in enumerate(make_edge_case_rows())
    ]
    signatures_df = with_signatures(
        add_conflicting_columns(documents(crowded, rows), "signature")
    )
    result = signatures_df.select(
        "doc_id", "text", signature_to_hex("signature").alias("hex"), "weight"
    ).collect()
    assert sort_rows(row[:2] for row in result) == sort_rows(rows)
    assert len({row[1:] for row in result}) == len({text for _, text in rows})
    assert all((set(row.hex) == {"0"}) == (not split_words(row.text)) for row in result)
    assert with_signatures(documents(crowded, [])).collect() == []


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "first, count", [(0x4E00, 3000), (0x20000, 3000), (ord("a"), 26)]
)
def test_near_duplicate_texts_without_whitespace_have_similar_signatures(
    spark, first, count
):
    # Build synthetic texts from random characters.
    code_points = np.random.default_rng(0).integers(first, first + count, (2, 2000))
    text, unrelated_text = ("".join(map(chr, row)) for row in code_points)
    input_df = documents(spark, enumerate([text, text[:-1] + "?", unrelated_text]))
    original, edited, unrelated = (
        row.signature for row in sorted(with_signatures(input_df).collect())
    )
    assert (
        np.equal(original, edited).mean() > 0.85
        and np.equal(original, unrelated).mean() < 0.1
    )


@pytest.mark.side_by_side
def test_estimate_similarity_compares_signatures_elementwise(spark):
    similarity = estimate_similarity(lit([1, 2, 3, 4]), lit([1, 3, 2, 5]))
    assert spark.range(1).select(similarity).first()[0] == 0.25
