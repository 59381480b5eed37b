"""Test cross-tokenizer alignment against both reference libraries run on full, synthetic texts."""

import hashlib
from collections import Counter
from functools import cache
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rackrank.llm import queries, spill_counting
from rackrank.llm.alignment import align_tokenizers
from rackrank.llm.tables import read_vocabulary_file, resolve_tokenizer_path
from rackrank.llm.tokenizer_pair import Groups, TokenizerPair
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    add_conflicting_columns,
)
from tests.support import with_settings

TOKENIZER_FILES = [
    resolve_tokenizer_path(name)
    for name in (queries.BYTE_TOKENIZER_FILE, queries.PIECE_MODEL_FILE)
]
FRAGMENTS = [*" \n\r\t,.;'é日  ▁\x00😀", "  ", "the", "'s", "7", "<s>", "<|endoftext|>"]


@cache
def libraries():
    tokenizer_a = Tokenizer.from_file(TOKENIZER_FILES[0])
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(model_file=TOKENIZER_FILES[1])


@cache
def tokenizer_pair() -> TokenizerPair:
    return TokenizerPair(tuple(map(read_vocabulary_file, TOKENIZER_FILES)))


def reference_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    tokenizer_a, tokenizer_b = libraries()
    b_ids = tokenizer_b.encode(text or "")
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(b_id)
            else piece.replace("▁", " ").encode()
        )
        for b_id, piece in zip(b_ids, map(tokenizer_b.id_to_piece, b_ids))
    ]
    if not text or b"".join(b_bytes) != f" {text}".encode():
        return []
    encoded = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    a_ends = dict(zip(accumulate(map(len, encoded.tokens)), encoded.ids))
    b_ends = dict(zip(accumulate(map(len, b_bytes)), b_ids))
    groups = [([], [])]
    for end in sorted(a_ends | b_ends):
        for token_ids, ends in zip(groups[-1], (a_ends, b_ends)):
            token_ids += [ends[end]] if end in ends else []
        if end in a_ends and end in b_ends:
            groups.append(([], []))
    return groups[:-1]


def listing(groups) -> str:
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )


def reference_alignment(rows) -> tuple[list[tuple], list[tuple]]:
    doc_groups = [reference_groups(text) for _, text in rows]
    doc_links = [
        Counter(pair for group in groups for pair in product(*group))
        for groups in doc_groups
    ]
    doc_freq = Counter(pair for links in doc_links for pair in links)
    max_doc_freq = Counter()
    for (a_id, _), count in doc_freq.items():
        max_doc_freq[a_id] = max(max_doc_freq[a_id], count)
    doc_rows = [
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            links.total(),
            sum(
                count
                for pair, count in links.items()
                if doc_freq[pair] == max_doc_freq[pair[0]]
            ),
            sum(count * doc_freq[pair] for pair, count in links.items()),
            listing(groups),
        )
        for (doc_id, _), groups, links in zip(rows, doc_groups, doc_links)
    ]
    return doc_rows, [
        (*pair, n, n == max_doc_freq[pair[0]]) for pair, n in doc_freq.items()
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=9).map("".join), min_size=1)
)
def test_cached_word_groups_match_full_text_tokenization(texts):
    pair = tokenizer_pair()
    prefixed = pa.array(
        [f" {text}".encode() if text else b"" for text in texts], pa.large_binary()
    )
    assert pair.keeps_words_apart
    expected = [listing(reference_groups(text)) for text in texts]
    assert pair.listing(pair.groups(prefixed)).to_pylist() == expected


def test_large_group_counts_links_without_enumerating_token_pairs():
    codes = np.repeat([4, 5, 10, 11], [99_999, 1, 99_999, 1])
    groups = Groups(codes, np.array([0, len(codes)]))
    assert (
        groups.records().links.tolist()
        == groups.figures()["n_links"].tolist()
        == [10**10]
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("many_runs", [False, True])
def test_edge_cases_match_reference_with_single_or_multi_pass_merge(
    spark, crowded, many_runs
):
    spill_conf = {
        spill_counting.SPILL_RECORDS.key: 50,
        spill_counting.MERGE_FAN_IN.key: 2,
    }
    session = with_settings(crowded, spill_conf) if many_runs else spark
    special_rows = [
        (200, "a <|endoftext|> <s></s><unk> <0x41>"),
        (201, "not▁spelled"),
        (202, " "),
    ]
    rows = [
        *make_edge_case_rows(),
        *special_rows,
        *((300 + i, generate_text(i, 9)) for i in range(120)),
    ]
    input_df = add_conflicting_columns(
        documents(session, rows), "spill", "groups", "n_a"
    )
    aligned = align_tokenizers(input_df, *TOKENIZER_FILES)
    expected_docs, expected_pairs = reference_alignment(rows)
    assert (201, 0, 0, 0, 0, 0, 0, "") in expected_docs
    assert sort_rows(aligned.documents) == sort_rows(expected_docs)
    assert sort_rows(aligned.pairs) == sort_rows(expected_pairs)


@pytest.mark.side_by_side
def test_alignment_report_matches_reference_on_sample_documents(spark, sample):
    doc_rows, _ = reference_alignment(
        read_table_rows(sample, "documents", "doc_id", "text")
    )
    expected = [
        (*metrics, serialized and hashlib.sha256(serialized.encode()).hexdigest())
        for *metrics, serialized in doc_rows
    ]
    assert sort_rows(queries.tokenizer_alignment(spark, sample)) == sort_rows(expected)


@pytest.mark.side_by_side
@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_tokens_produces_no_pairs(spark, rows):
    aligned = align_tokenizers(documents(spark, rows), *TOKENIZER_FILES)
    assert sort_rows(aligned.documents) == [
        (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id, _ in rows
    ]
    assert aligned.pairs.isEmpty()
