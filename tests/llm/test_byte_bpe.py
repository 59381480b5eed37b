import base64
import hashlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from rackrank.llm import queries
from rackrank.llm.buffers import iter_chunks
from rackrank.llm.byte_bpe import ByteBpe, Codec
from rackrank.llm.tables import resolve_tokenizer_path
from tests.llm.corpus import (
    write_data_dir,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@cache
def both(name: str = queries.BYTE_RANKS_FILE) -> tuple[Codec, tiktoken.Encoding]:
    lines = map(
        bytes.split, Path(resolve_tokenizer_path(name)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return Codec(sorted(ranks, key=ranks.get)), reference


def assert_encoding_matches_reference(texts, name: str = queries.BYTE_RANKS_FILE):
    codec, reference = both(name)
    actual = [
        ids
        for chunk in iter_chunks(pa.array(texts))
        for ids in codec.encode(chunk).to_pylist()
    ]
    assert actual == [reference.encode_ordinary(text) for text in texts]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.text("''' \n\u00a0stmdrvleS1.é😀", max_size=14), min_size=1, max_size=5)
)
def test_contraction_and_whitespace_splitting_matches_tiktoken(texts):
    assert_encoding_matches_reference(texts)


@pytest.mark.parametrize("window", [1, 7, 50])
def test_long_piece_merges_are_independent_of_window_size(monkeypatch, window):
    monkeypatch.setattr("rackrank.llm.byte_bpe.HEAP_WINDOW", window)
    unspaced = "".join(filter(str.isalpha, generate_text(6, 300)))
    assert_encoding_matches_reference(
        [unspaced, "x" * 777, "=" * 501, "ab" * 300, "日本語" * 90, "10" * 200]
    )


def test_unicode_character_classes_match_tiktoken():
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x33000),
        *range(0xE0000, 0xE0200),
        0x10FFFF,
    ]
    assert_encoding_matches_reference(
        [f"{chr(point)}'s {chr(point)}1  {chr(point)}" for point in code_points]
    )


@pytest.mark.parametrize(
    "name", [queries.BYTE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def test_long_piece_merges_match_tiktoken(name):
    unspaced = "".join(filter(str.isalpha, generate_text(5, 3000)))
    assert_encoding_matches_reference(
        [unspaced, unspaced[:128], "a" * 999, "=" * 4001, " " * 300, "語" * 99], name
    )


@pytest.mark.side_by_side
def test_edge_case_digests_match_tiktoken(spark, tmp_path):
    def build_expected_row(doc_id, text):
        ids = both()[1].encode_ordinary(text or "")
        hash_inputs = " ".join(map(str, ids)), text or ""
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(s.encode()).hexdigest() for s in hash_inputs),
        )

    result_df = queries.byte_bpe(
        spark, write_data_dir(documents(spark, make_edge_case_rows()), tmp_path)
    )
    assert sort_rows(result_df) == sort_rows(
        build_expected_row(*row) for row in make_edge_case_rows()
    )


@pytest.mark.side_by_side
def test_offsets_match_token_starts_and_ids_round_trip(spark):
    tokenizer = ByteBpe.from_ranks(
        spark, resolve_tokenizer_path(queries.BYTE_RANKS_FILE)
    )
    encoded_df = tokenizer.encode(
        add_conflicting_columns(documents(spark, make_edge_case_rows()), "token_ids")
    )
    for row in encoded_df.withColumn("again", tokenizer.decode("token_ids")).collect():
        lengths = map(len, both()[1].decode_tokens_bytes(row.token_ids))
        assert row.token_offsets == list(accumulate(lengths, initial=0))[:-1]
        assert (row.again.decode(), row._spare0) == (row.text or "", "extra")
    assert tokenizer.encode(documents(spark, [])).collect() == []
