"""Test the exact Jaccard join against a brute-force all-pairs reference. All texts are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rackrank.llm import jaccard_join, queries, queries_sql, shingle_ranks
from rackrank.llm.components import connected_components, with_root
from rackrank.llm.jaccard_join import JaccardJoin
from rackrank.llm.prefix_filter import PrefixIndex
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    split_words,
    add_conflicting_columns,
)
from tests.support import assert_tables_equal, with_settings

SMALL_BLOCK_SETTINGS = {
    jaccard_join.SETS_PER_BLOCK.key: 6,
    shingle_ranks.SHINGLES_PER_SORT.key: 3000,
}


def shingles(text: str | None, width: int) -> frozenset:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def least(ids) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


def reference_jaccard_join(rows, width: int, percent: int) -> tuple[list, list, list]:
    """Compute the expected members, pairs and connected components by brute force."""
    sets = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    class_ids = {s: least(n for n, other in sets if other == s) for _, s in sets if s}
    groups, pairs = {s: {s} for s in class_ids}, []
    for left, right in combinations(class_ids, 2):
        overlap = len(left & right)
        if 100 * overlap >= percent * (union := len(left) + len(right) - overlap):
            ids = sorted(
                [class_ids[left], class_ids[right]], key=lambda n: (n is None, n)
            )
            pairs.append((*ids, overlap, union))
            merged = groups[left] | groups[right]
            groups |= dict.fromkeys(merged, merged)
    members = [(n, len(s), class_ids.get(s, n)) for n, s in sets]
    components = [
        (n, len(s), least(map(class_ids.get, groups[s])) if s else n) for n, s in sets
    ]
    return members, pairs, components


def apply_random_edits(text: str, rng: random.Random, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 2)] = [f"x{rng.randrange(4)}"] * rng.randint(
            0, 1
        )
    return " ".join(words[: len(words) - rng.choice([0, 0, 3, 9])])


def generate_near_duplicates() -> list[tuple]:
    """Generate near-threshold clusters, an edit chain, duplicates and texts with a shared prefix."""
    rng, texts = random.Random(0), []
    for seed, (num_words, cluster_size) in enumerate(
        [(90, 70), (40, 25), (400, 12), (12, 10)]
    ):
        texts += [
            apply_random_edits(
                generate_text(seed + 10, num_words), rng, rng.randint(0, 4)
            )
            for _ in range(cluster_size)
        ]
    for _ in range(25):
        texts.append(
            apply_random_edits(
                texts[-1] if len(texts) > 117 else generate_text(20, 300), rng, 2
            )
        )
    texts += [texts[3].upper()] * 20 + [
        generate_text(21, 60) + " " + generate_text(n, n) for n in range(1, 30)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, start=1000))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 40), max_size=9), st.integers(0, 3)),
        max_size=8,
    ),
    st.sampled_from([1, 50, 70, 85, 100]),
)
def test_candidate_filters_have_no_false_negatives(mutations, percent):
    sets = [
        (set(range(30)) ^ flipped, n_unique)
        for flipped, n_unique in [(set(), 0), *mutations]
    ]
    sets.sort(key=lambda entry: len(entry[0]) + entry[1])
    sizes = np.array([len(tokens) + n_unique for tokens, n_unique in sets])
    index = PrefixIndex(
        sizes, pa.array([sorted(tokens) for tokens, _ in sets]), percent
    )
    for probe, (tokens, _) in enumerate(sets):
        overlaps = {n: len(tokens & other) for n, (other, _) in enumerate(sets[:probe])}
        expected = {
            n: overlap
            for n, overlap in overlaps.items()
            if 100 * overlap >= percent * (sizes[probe] + sizes[n] - overlap)
        }
        candidates = index.candidates(probe, np.ones(len(sets), bool), np.arange(50))
        assert dict(zip(*index.verified(probe, candidates))) == expected


@pytest.mark.parametrize(
    ("other", "is_candidate"),
    [
        pytest.param(range(0, 180, 2), True, id="linked"),
        pytest.param(range(0, 150, 2), False, id="too short"),
        pytest.param(range(1, 200, 2), False, id="no common prefix"),
        pytest.param(range(30, 230, 2), False, id="first match too late"),
        pytest.param([0, *range(101, 200)], False, id="suffixes apart"),
    ],
)
def test_each_filter_prunes_candidates_before_verification(other, is_candidate):
    sets = pa.array([list(other), list(range(0, 200, 2))])
    index = PrefixIndex(np.array([len(other), 100]), sets, 80)
    assert len(index.candidates(1, np.ones(2, bool), np.arange(100))) == is_candidate


@pytest.mark.side_by_side
def test_shingles_are_ranked_by_global_frequency(crowded):
    rows = generate_near_duplicates()
    counts = Counter(shingle for _, text in rows for shingle in shingles(text, 4))
    df = documents(with_settings(crowded, SMALL_BLOCK_SETTINGS), rows)
    ranked_sets = (
        shingle_ranks.build_ranked_shingle_sets(df, 4, 1)
        .filter("size(shared) > 0")
        .collect()
    )
    assert len(ranked_sets) > 100
    for row in ranked_sets:
        levels = np.array(row.shared) >> shingle_ranks.SERIAL_BITS
        actual = np.ceil(
            2 ** (levels / shingle_ranks.LEVELS_PER_DOUBLING) - 1e-9
        ).tolist()
        frequencies = [
            counts[shingle] for shingle in shingles(dict(rows)[row.doc_id], 4)
        ]
        assert actual == sorted(count for count in frequencies if count > 1)


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("width", "percent", "is_crowded"), [(4, 85, False), (4, 85, True), (2, 60, True)]
)
def test_finds_each_similar_pair_exactly_once(
    spark, crowded, width, percent, is_crowded
):
    session = with_settings(crowded, SMALL_BLOCK_SETTINGS) if is_crowded else spark
    rows = [
        *make_edge_case_rows(),
        *generate_near_duplicates(),
        (None, generate_text(1, 80) + " more"),
        (5000, "TWO\twords"),
    ]
    df = add_conflicting_columns(
        documents(session, rows), "shared", "star", "block", "n_shingles"
    )
    join = JaccardJoin.of(df, width, percent)
    results = join.members(), join.pairs(), join.components()
    for result, expected in zip(results, reference_jaccard_join(rows, width, percent)):
        assert sort_rows(result) == sort_rows(expected)


@pytest.mark.side_by_side
def test_link_counts_include_exact_duplicates(spark):
    rows = [*make_edge_case_rows(), *generate_near_duplicates()]
    sets = [shingles(text, 4) for _, text in rows]
    counts = Counter()
    for (n, left), (m, right) in combinations(enumerate(sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= 85 * (len(left) + len(right) - overlap):
            counts.update([n, m])
    expected = [
        (*member, counts[n])
        for n, member in enumerate(reference_jaccard_join(rows, 4, 85)[0])
    ]
    join = JaccardJoin.of(
        documents(with_settings(spark, SMALL_BLOCK_SETTINGS), rows), 4, 85
    )
    assert sort_rows(join.link_counts()) == sort_rows(expected)


@pytest.mark.side_by_side
def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix: str, num_words: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(num_words))

    rows = [
        (1, make_text("a", 103)),
        (2, make_text("a", 88)),
        (3, make_text("b", 103)),
        (4, make_text("b", 87)),
    ]
    assert sort_rows(JaccardJoin.of(documents(spark, rows), 4, 85).pairs()) == [
        (1, 2, 85, 100)
    ]


@pytest.mark.side_by_side
def test_large_near_duplicate_cluster_skips_cross_block_comparisons(spark):
    words = generate_text(5, 150).split()
    variants = [
        [*words[: n % 150], f"x{n}", *words[n % 150 + 1 :]] for n in range(3000)
    ]
    join = JaccardJoin.of(documents(spark, enumerate(map(" ".join, variants))), 4, 85)
    assert join.components().filter("component_id = 0").count() == 3000

    links_df = join._links(join._within_blocks(), spanning=True)
    multi_block_df = with_root(
        join._crowded(), "node", connected_components(links_df), "component"
    )
    assert links_df.count() < 4 * 3000 and not multi_block_df.isEmpty()
    assert jaccard_join._assign_cross_block_tiles(multi_block_df).isEmpty()


@pytest.mark.side_by_side
@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_input_produces_no_pairs(spark, rows):
    join = JaccardJoin.of(documents(spark, rows))
    assert sort_rows(join.components()) == [(n, 0, n) for n, _ in rows]
    assert join.pairs().isEmpty()


@pytest.mark.side_by_side
def test_similar_documents_matches_reference_sql(spark, larger_sample):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{larger_sample}/documents.parquet'"
        )
        expected = connection.sql(queries_sql.SIMILAR_DOCUMENTS).to_arrow_table()
    assert_tables_equal(queries.similar_documents(spark, larger_sample), expected)
