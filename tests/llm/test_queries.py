"""Test queries on the sample corpus against their SQL definitions or by their accuracy on held-out documents."""

from __future__ import annotations

import zlib
from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest

from musterbook.llm import queries
from musterbook.llm.byte_bpe import load_encoding
from musterbook.llm.corpus import RANK_FILE, resolve_tokenizer_path
from musterbook.llm.definitions import sql_definitions
from tests.compare import assert_same_table
from tests.llm import test_quality_rules, test_suffix_dedup
from tests.llm.corpora import assert_same_records


def read_column_by_doc_id(data_dir, table_name, column_name):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table[column_name].to_pylist()))


@pytest.mark.parametrize("name", sql_definitions())
def test_query_matches_sql_definition(spark, sample_dir, name):
    connection = duckdb.connect()
    for table_name in ("documents", "benchmark"):
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{sample_dir}/{table_name}.parquet'"
        )
    expected = connection.sql(sql_definitions()[name]).to_arrow_table()
    assert_same_table(getattr(queries, name)(spark, sample_dir).toArrow(), expected)


def test_quality_accuracy_on_held_out_documents(spark, sample_dir):
    labels = read_column_by_doc_id(sample_dir, "labels", "quality")
    rows = queries.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert sum(correct) >= 0.97 * len(correct) > 0


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    languages = read_column_by_doc_id(sample_dir, "documents", "lang")
    rows = queries.document_languages(spark, sample_dir).collect()
    correct = [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
    assert sum(correct) >= 0.98 * len(correct) > 0


def test_token_counts_cover_every_document(spark, sample_dir):
    rows = queries.word_piece_counts(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        read_column_by_doc_id(sample_dir, "documents", "text")
    )
    assert all(row.n_unknown <= row.n_words <= row.n_tokens for row in rows)


def test_shards_are_balanced_by_byte_size(spark, sample_dir):
    texts = read_column_by_doc_id(sample_dir, "documents", "text")
    rows = queries.shard_assignment(spark, sample_dir).collect()
    expected = (
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    )
    assert_same_records((row[:3] for row in rows), expected)
    sizes = [sum(row.size for row in rows if row.shard == shard) for shard in range(8)]
    assert max(sizes) - min(sizes) <= max(row.size for row in rows)


def test_bpe_round_trip_digests_match_reference(spark, sample_dir):
    encoding = load_encoding(resolve_tokenizer_path(RANK_FILE))

    def compute_expected_row(doc_id, text):
        token_ids = encoding.encode_ordinary(text)
        return (
            doc_id,
            len(token_ids),
            sha256(" ".join(map(str, token_ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    rows = queries.byte_bpe_round_trip(spark, sample_dir).collect()
    assert_same_records(
        map(tuple, rows),
        (
            compute_expected_row(*row)
            for row in read_column_by_doc_id(sample_dir, "documents", "text").items()
        ),
    )


def test_repeated_bytes_match_brute_force(spark, sample_dir):
    expected = test_suffix_dedup.brute_force_suffix_dedup(
        list(read_column_by_doc_id(sample_dir, "documents", "text").items()), 400
    )
    assert_same_records(
        map(tuple, queries.repeated_bytes(spark, sample_dir).collect()),
        (
            (*counts, len(spans), sha256(kept_bytes).hexdigest())
            for *counts, spans, kept_bytes in expected
        ),
    )


def test_rule_verdicts_match_brute_force_and_keep_good_documents(spark, sample_dir):
    texts = read_column_by_doc_id(sample_dir, "documents", "text")
    labels = read_column_by_doc_id(sample_dir, "labels", "quality")
    rows = queries.rule_verdicts(spark, sample_dir).collect()
    for row in rows:
        doc_id, n_words, n_chars, n_symbols, _, n_repeat_words, _, n_dup_lines = (
            test_quality_rules.compute_expected_measures(row[0], texts[row[0]])
        )
        assert row[:7] == (
            doc_id,
            n_words,
            n_chars,
            n_symbols,
            n_dup_lines,
            n_repeat_words,
            n_words < 20 or 100 * n_repeat_words > 30 * n_words,
        )
        assert not (row.base_failed and row.kept)
    correct = [
        row.kept == labels[row.doc_id]
        for row in rows
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(correct) >= 0.98 * len(correct) > 0
