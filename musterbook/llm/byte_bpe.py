"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from musterbook.llm.batches import (
    lengths_to_offsets,
    decoded,
    to_list_array,
    to_struct_array,
    make_text_udf,
)
from musterbook.llm.documents import text_bytes, with_struct_fields

# The published pre-tokenization pattern of the 50k byte-level vocabularies. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Positions where a `SPLIT_PATTERN` match always ends, regardless of the surrounding text.
SAFE_SPLIT_PATTERN = regex.compile(
    r"(?<=\S)(?=\s)|(?<=\p{L})(?=[0-9.,;:!?、。，])|(?<=[0-9])(?=[A-Za-z.,;:!?])"
)
CHUNK_CHARS = 1 << 16


def load_encoding(rank_file: str) -> tiktoken.Encoding:
    """Load an encoding, without special tokens, from a file with one base64 token and its rank per line."""
    entries = (
        line.split()
        for line in Path(rank_file).read_bytes().splitlines()
        if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        f"file:{rank_file}",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def encode(
    documents: DataFrame, encoding: tiktoken.Encoding, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Encode the full `text` into a `token_ids` column. There is no shuffle; only the vocabulary is broadcast.

    Long texts are encoded in chunks of about `chunk_chars`, split at boundaries that don't affect tokenization. Null
    or empty text produces no ids. Special token strings are treated as ordinary text.
    Duplicate rows get identical results, empty input gives empty output, and an existing `token_ids` is overwritten.
    """
    encoding_bc = documents.sparkSession.sparkContext.broadcast(encoding)
    encode_udf = make_text_udf(
        lambda texts: _encode_batch(encoding_bc.value, texts, chunk_chars), "array<int>"
    )
    return documents.withColumn("token_ids", encode_udf(text_bytes()))


def decode(df: DataFrame, encoding: tiktoken.Encoding) -> DataFrame:
    """Decode `token_ids` into a `decoded` column. It is binary because the ids may begin or end mid-character.

    The result is null if the array is null, or contains a null or an out-of-vocabulary id.
    """
    encoding_bc = df.sparkSession.sparkContext.broadcast(encoding)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for token_ids in batches:
            yield _decode_batch(encoding_bc.value, token_ids)

    return df.withColumn("decoded", arrow_udf(decode_batches, "binary")("token_ids"))


def round_trip(
    documents: DataFrame, encoding: tiktoken.Encoding, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Combine `encode` and `decode` in a single UDF, so that each task needs one Python worker instead of two."""
    encoding_bc = documents.sparkSession.sparkContext.broadcast(encoding)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        token_ids = _encode_batch(encoding_bc.value, texts, chunk_chars)
        return to_struct_array(
            token_ids=token_ids, decoded=_decode_batch(encoding_bc.value, token_ids)
        )

    return with_struct_fields(
        documents,
        make_text_udf(encode_and_decode, "token_ids array<int>, decoded binary")(
            text_bytes()
        ),
    )


def split_at_safe_boundaries(text: str, chunk_chars: int) -> Iterator[str]:
    """Split text at the first safe boundary after every `chunk_chars` characters."""
    start = 0
    while len(text) - start > chunk_chars and (
        boundary := SAFE_SPLIT_PATTERN.search(text, start + chunk_chars)
    ):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _encode_batch(
    encoding: tiktoken.Encoding, texts: pa.Array, chunk_chars: int
) -> pa.Array:
    ids = [_encode_text(encoding, text, chunk_chars) for text in decoded(texts)]
    return to_list_array(
        np.concatenate([np.zeros(0, np.int32), *ids]),
        lengths_to_offsets([len(row) for row in ids]),
    )


def _decode_batch(encoding: tiktoken.Encoding, token_ids: pa.Array) -> pa.Array:
    return pa.array(
        [_decode_ids(encoding, ids.values) for ids in token_ids], pa.binary()
    )


def _encode_text(
    encoding: tiktoken.Encoding, text: str, chunk_chars: int
) -> np.ndarray:
    def encode_chunk(chunk: str) -> list[int]:
        if len(chunk) <= 2 * chunk_chars:
            return encoding.encode_ordinary(chunk)
        # A long chunk with no safe boundary can overflow the stack of tiktoken's regex engine.
        matches = regex.finditer(SPLIT_PATTERN, chunk)
        return [
            token
            for match in matches
            for token in encoding._encode_single_piece(match[0])
        ]

    return np.concatenate(
        [
            np.array(encode_chunk(chunk), np.int32)
            for chunk in split_at_safe_boundaries(text, chunk_chars)
        ]
    )


def _decode_ids(encoding: tiktoken.Encoding, ids: pa.Array | None) -> bytes | None:
    if ids is None or ids.null_count:
        return None
    try:
        return encoding.decode_bytes(ids.to_numpy().tolist())
    except (KeyError, OverflowError):
        return None
