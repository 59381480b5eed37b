import math
import struct
from collections import Counter
from itertools import cycle

import pytest

from rackrank.llm import queries
from rackrank.llm.mixing import mix_documents, plan_mix, word_count
from rackrank.operators.frames import literal_frame
from tests.llm.corpus import (
    sort_rows,
    make_edge_case_rows,
    generate_text,
    spark_xxhash64,
    split_words,
    read_table_rows,
    add_conflicting_columns,
)

pytestmark = pytest.mark.side_by_side

SCHEMA = "doc_id long, text string, source string"
SOURCES = ["hot", "hot", "hot", "Zed", "é", "b", None]
ROWS = [
    *((*row, "odd") for row in make_edge_case_rows()),
    *(
        (200 + n, generate_text(n, 20 + 7 * (n % 40)), SOURCES[n % 7])
        for n in range(400)
    ),
    *[(900, generate_text(7, 500), "same")] * 30,
    (901, "few words", "A"),
    (902, None, "empty"),
]


def expected_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sizes.total() - sum(capped.values())) / sum(uncapped.values())
        if not (
            over_cap := {
                s: 3 * sizes[s] for s in uncapped if scale * uncapped[s] > 3 * sizes[s]
            }
        ):
            return sizes, capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= over_cap


def test_each_source_gets_exact_budget_regardless_of_partitioning(spark, crowded):
    df = add_conflicting_columns(
        literal_frame(crowded, ROWS, SCHEMA), "size", "taken"
    ).repartition(5)
    plan_df = plan_mix(df, [5, 2, 1], word_count())
    sizes, targets = expected_targets(ROWS)
    sampled_words = Counter()
    truncated_docs = Counter()
    for row in plan_df.collect():
        assert (row.size, row.source_size) == (
            len(split_words(row.text)),
            sizes[row.source],
        )
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 3 * row.size and row.draw == "extra"
        sampled_words[row.source] += row.taken
        truncated_docs[row.source] += bool(row.size and row.taken % row.size)
    assert sampled_words == {
        source: math.floor(target + 0.5) for source, target in targets.items()
    }
    assert max(truncated_docs.values()) == 1

    reordered_plan_df = plan_mix(
        literal_frame(spark, ROWS[::-1], SCHEMA), [5, 2, 1], word_count()
    )
    assert sort_rows(reordered_plan_df["doc_id", "taken"]) == sort_rows(
        plan_df["doc_id", "taken"]
    )
    assert reordered_plan_df.count() == len(ROWS)


def test_source_mix_samples_documents_in_hash_order(spark, sample):
    rows = read_table_rows(sample, "documents", "doc_id", "text", "source")
    rows.sort(
        key=lambda row: spark_xxhash64(struct.pack("<i", 0), struct.pack("<q", row[0]))
    )
    remaining = {
        source: math.floor(target + 0.5)
        for source, target in expected_targets(rows)[1].items()
    }
    expected = Counter()
    for doc_id, text, source in rows * 3:
        num_words = min(remaining[source], len(split_words(text)))
        expected[doc_id] += num_words
        remaining[source] -= num_words
    assert (
        dict(queries.source_mix(spark, sample).select("doc_id", "taken").collect())
        == expected
    )


def test_mix_upsamples_and_truncates_texts_to_match_weights(spark):
    rows = [
        (1, " a b  c d", "up"),
        (2, "e f g h i j k l", "down"),
        (3, "m n o", "unlisted"),
    ]
    weights_df = literal_frame(
        spark, [("up", 11.0), ("down", 4.0)], "source string, weight double"
    )
    mixed_df = mix_documents(literal_frame(spark, rows, SCHEMA), weights_df)
    assert sorted(row.text for row in mixed_df.collect()) == [
        " a b  c",
        *[" a b  c d"] * 2,
        "e f g h",
    ]


def test_different_seeds_sample_different_documents(spark):
    df = literal_frame(spark, [(n, "word", "only") for n in range(60)], SCHEMA)
    first, second = (
        mix_documents(df, [1], total_share=0.5, seed=n).collect() for n in (0, 1)
    )
    assert len(first) == len(second) == 30 and set(first) != set(second)


def test_empty_input_produces_empty_mix(spark):
    assert mix_documents(literal_frame(spark, [], SCHEMA), [5, 2, 1]).collect() == []
