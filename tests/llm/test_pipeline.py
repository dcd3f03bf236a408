from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from musterbook.llm.byte_bpe import load_encoding
from musterbook.llm.corpus import RANK_FILE, resolve_tokenizer_path
from tests.llm.corpora import (
    assert_same_records,
    documents,
    make_edge_case_documents,
    table,
)
from tests.llm.test_quality_classifier import good_text, junk_text


def write_corpus(spark, folder, rows, labels, benchmark_items):
    documents(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    ).write.parquet(f"{folder}/documents.parquet")
    table(spark, labels, doc_id=pa.int64(), quality=pa.int32()).write.parquet(
        f"{folder}/labels.parquet"
    )
    table(spark, benchmark_items, item_id=pa.int64(), text=pa.string()).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    rows = make_edge_case_documents()
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("odd"),
        rows,
        [(row[0], 1) for row in rows],
        [(1, "x")],
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(1)
    clean_docs = {doc_id: good_text(rng, 20) for doc_id in range(40)}
    junk_docs = {doc_id: junk_text(rng, 5) for doc_id in range(100, 130)}
    passage = " ".join(clean_docs[3].split()[10:70])
    unique_text = good_text(rng, 12)
    question = good_text(rng, 4)
    injected_docs = {
        200: clean_docs[1],
        201: f"{clean_docs[2]} One more.",
        202: f"{passage}\n{unique_text}",
        203: question,
    }
    labels = [
        *((doc_id, 1) for doc_id in clean_docs),
        *((doc_id, 0) for doc_id in junk_docs),
    ]
    folder = write_corpus(
        spark,
        tmp_path,
        [*(clean_docs | junk_docs | injected_docs).items(), (300, None)],
        labels,
        [(1, question)],
    )

    encoding = load_encoding(resolve_tokenizer_path(RANK_FILE))
    rows = corpus_pipeline.run(spark, folder).collect()
    assert_same_records(
        ((row.doc_id, encoding.decode(row.token_ids)) for row in rows),
        (clean_docs | {202: unique_text}).items(),
    )
    assert all(row.round_trips and row.n_tokens == len(row.token_ids) for row in rows)


@pytest.mark.parametrize(
    ("stage", "rows_lost"),
    list(zip(dict(corpus_pipeline.STAGES).values(), [4, 3, 1, 1])),
)
def test_stage_handles_edge_cases_and_preserves_schema(
    spark, odd_dir, stage, rows_lost
):
    input_df = spark.read.parquet(f"{odd_dir}/documents.parquet")
    output_df = stage(spark, input_df, odd_dir)
    rows = output_df.collect()
    assert (
        output_df.dtypes == input_df.dtypes
        and len(rows) == len(make_edge_case_documents()) - rows_lost
    )
    assert set(rows) <= set(input_df.collect())


def test_removing_repeated_passages_updates_n_chars(spark, tmp_path):
    passage = " ".join(f"é{i}" for i in range(50))
    folder = write_corpus(
        spark, tmp_path, [(1, passage), (2, f"{passage} été")], [], []
    )
    deduplicated = corpus_pipeline.cut_repeated_passages(
        spark, spark.read.parquet(f"{folder}/documents.parquet"), folder
    )
    assert_same_records(
        ((row.text, row.n_chars) for row in deduplicated.collect()),
        [(passage, len(passage)), ("été", 3)],
    )


def test_encodes_all_edge_case_documents(spark, odd_dir):
    encoded = corpus_pipeline.encode_tokens(
        spark, spark.read.parquet(f"{odd_dir}/documents.parquet"), odd_dir
    )
    assert [row.round_trips for row in encoded.collect()] == [True] * len(
        make_edge_case_documents()
    )


def test_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )
