from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from musterbook.llm.byte_bpe import (
    decode,
    encode,
    load_encoding,
    split_at_safe_boundaries,
)
from musterbook.llm.corpus import RANK_FILE, resolve_tokenizer_path
from tests.llm.corpora import (
    assert_same_records,
    documents,
    make_edge_case_documents,
    collect_checked_rows,
    table,
)


@pytest.fixture(scope="module")
def encoding():
    return load_encoding(resolve_tokenizer_path(RANK_FILE))


@settings(deadline=None, max_examples=500)
@given(
    text=st.text("ast'l 1²\n\t.,!é日。 \u0085\x1ć", max_size=60),
    part_chars=st.integers(1, 5),
)
def test_splitting_at_safe_boundaries_preserves_tokens(encoding, text, part_chars):
    chunked_tokens = [
        token
        for part in split_at_safe_boundaries(text, part_chars)
        for token in encoding.encode_ordinary(part)
    ]
    assert chunked_tokens == encoding.encode_ordinary(text)


@pytest.mark.parametrize("part_chars", [8, 1 << 16])
def test_token_ids_match_reference_tokenizer_and_round_trip(
    spark, encoding, part_chars
):
    hard_to_split_texts = [
        "it's   they'll\n\n 123456 " * 9,
        "z" * 3000,
        " " * 500 + "x \n" + "-" * 99,
    ]
    rows = [*make_edge_case_documents(), *enumerate(hard_to_split_texts)]
    actual = collect_checked_rows(
        decode(encode(documents(spark, rows), encoding, part_chars), encoding),
        "token_ids",
        "decoded",
    )
    assert_same_records(
        ((row.doc_id, tuple(row.token_ids), bytes(row.decoded)) for row in actual),
        (
            (doc_id, tuple(encoding.encode_ordinary(text or "")), (text or "").encode())
            for doc_id, text in rows
        ),
    )


def test_whitespace_run_exceeding_tokenizer_regex_limit_round_trips(spark, encoding):
    text = " " * 1_200_000 + "end"
    assert (
        decode(encode(documents(spark, [(1, text)]), encoding), encoding)
        .first()
        .decoded
        == text.encode()
    )


def test_decode_returns_raw_bytes_and_null_for_invalid_ids(spark, encoding):
    partial_utf8_token = encoding.encode_single_token(b"\xc3")
    token_lists = [[partial_utf8_token], [], None, [None], [-1], [10**6]]
    tokens_df = table(spark, list(zip(token_lists)), token_ids=pa.list_(pa.int32()))
    assert [row.decoded for row in decode(tokens_df, encoding).collect()] == [
        b"\xc3",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_handles_empty_input(spark, encoding):
    assert (
        collect_checked_rows(
            decode(encode(documents(spark, []), encoding), encoding),
            "token_ids",
            "decoded",
        )
        == []
    )
