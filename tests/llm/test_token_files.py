import json
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rackrank.llm import queries, stream_vbyte
from rackrank.llm.buffers import iter_chunks
from rackrank.llm.library_tokenizer import LATIN_LETTERS, LibraryTokenizer
from rackrank.llm.tables import resolve_tokenizer_path
from rackrank.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import (
    write_data_dir,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)

FRAGMENTS = [*"aZ.,' \n\t1é\u0301\u00a0\u2003Σİ😀", "'s", "<|endoftext|>"]


@given(
    st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, (1 << bits) - 1)))
)
def test_stream_vbyte_round_trips_with_minimal_bytes(values):
    control, data = stream_vbyte.encode(np.array(values, np.uint32))
    assert stream_vbyte.decode(control, data, len(values)).tolist() == values
    assert len(data) == sum(max(1, -(-value.bit_length() // 8)) for value in values)


def test_stream_vbyte_control_and_data_layout():
    control, data = stream_vbyte.encode(np.array([1, 0x0302, 0x060504, 0x0A090807, 11]))
    assert (control.tolist(), data.tolist()) == ([0b11_10_01_00, 0], list(range(1, 12)))


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_encoding(name):
    cached = LibraryTokenizer(Path(resolve_tokenizer_path(name)).read_text())
    assert cached.keeps_words_apart
    assert bool(cached.letter_forms) == (name == queries.WORD_TOKENIZER_FILE)

    @settings(max_examples=300, deadline=None)
    @example([f" a{letter}{letter}b {letter}" for letter in LATIN_LETTERS])
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=3
        )
    )
    def assert_encodings_match(texts):
        expected = [
            cached.tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert cached.encode(next(iter_chunks(pa.array(texts)))).to_pylist() == expected

    assert_encodings_match()


@pytest.mark.side_by_side
def test_multiple_token_files_round_trip_in_doc_id_order(crowded, tmp_path):
    rows = make_edge_case_rows() + [
        (5000 - 3 * n, generate_text(n, n % 30)) for n in range(1000)
    ]
    tokenizer_path = resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE)
    output_dir = tmp_path / "tokens"
    write_token_files(
        add_conflicting_columns(documents(crowded, rows), "ids", "tie"),
        str(output_dir),
        tokenizer_path,
        2,
    )
    actual = read_token_files(crowded, str(output_dir)).orderBy("start").collect()

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [
        (n, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2])
        for n, t in rows
    ]
    assert sort_rows((row.doc_id, row.token_ids) for row in actual) == sort_rows(
        expected
    )
    assert [row.doc_id for row in actual] == [
        *sorted(n for n, _ in rows if n is not None),
        None,
        None,
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual),
    ][:-1]
    assert len(list(output_dir.glob("blocks/part-*"))) > 3

    token_counts = Counter(token_id for _, ids in expected for token_id in ids)
    counts_by_rank = [
        token_counts[token_id]
        for token_id in json.loads((output_dir / "format.json").read_text())[
            "ids_by_rank"
        ]
    ]
    assert counts_by_rank == sorted(counts_by_rank, reverse=True)
    with pytest.raises(FileExistsError):
        write_token_files(documents(crowded, rows), str(output_dir), tokenizer_path, 2)

    max(output_dir.glob("blocks/part-*"), key=lambda file: file.stat().st_size).unlink()
    with pytest.raises(ValueError, match="differ in part-"):
        read_token_files(crowded, str(output_dir))


@pytest.mark.side_by_side
@pytest.mark.parametrize("rows", [[], [(7, None), (3, "")]])
def test_report_handles_empty_input_and_empty_texts(spark, tmp_path, rows):
    result = queries.token_files(
        spark, write_data_dir(documents(spark, rows), tmp_path)
    )
    checksum = zlib.crc32(b"\2\0\0\0")
    assert sort_rows(result) == [(3, 0, 1, checksum), (7, 1, 1, checksum)][: len(rows)]
