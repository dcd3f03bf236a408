"""Queries that run each operator with its production settings on the full `documents` table in a data directory.

Texts and id lists are reported as digests so that results are cheap to compare across runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    crc32,
    lit,
    sha2,
    size,
)

from musterbook.llm import byte_bpe
from musterbook.llm.corpus import (
    RANK_FILE,
    WORD_PIECE_FILE,
    is_held_out,
    read_table,
    resolve_tokenizer_path,
)
from musterbook.llm.decontamination import mark_contamination
from musterbook.llm.documents import text_bytes, text_words
from musterbook.llm.language_id import fit_language_model, identify_languages
from musterbook.llm.near_dedup import mark_near_duplicates
from musterbook.llm.quality_classifier import fit_quality_model, score_quality
from musterbook.llm.quality_rules import BASE_RULES, apply_rules
from musterbook.llm.sharding import assign_shards, with_text_metadata
from musterbook.llm.substring_dedup import remove_repeated_passages
from musterbook.llm.suffix_dedup import remove_repeated_bytes
from musterbook.llm.token_counts import Vocabulary, count_tokens
from musterbook.workspace import materialize


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a line-level model trained without the held-out labels."""
    documents = _read_texts(spark, data_dir)
    model = fit_quality_model(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return score_quality(documents, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        "predicted",
        _array_size("lines").alias("n_lines"),
        _array_size(F.filter("lines", lambda line: line["p_good"] < 0.5)).alias(
            "n_bad_lines"
        ),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and language spans with a model trained without the held-out set."""
    model = fit_language_model(
        read_table(spark, data_dir, "documents").filter(~is_held_out())
    )
    predictions = identify_languages(_read_texts(spark, data_dir), model)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "spans"
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words, greedy WordPiece tokens and unknown words in each document."""
    vocabulary = Vocabulary.load(resolve_tokenizer_path(WORD_PIECE_FILE, tokenizer_dir))
    return count_tokens(_read_texts(spark, data_dir), vocabulary).drop("text")


def shard_assignment(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign each document a shard and slot.

    Shards are balanced by byte size, so `law` is always "bytes" and `grown_shard` is always null.
    """
    with_metadata = with_text_metadata(_read_texts(spark, data_dir)).withColumn(
        "text_crc32", crc32(text_bytes())
    )
    return assign_shards(materialize(with_metadata.drop("text")), shards=shards).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document to byte-level BPE token ids and decode them back."""
    encoding = byte_bpe.load_encoding(resolve_tokenizer_path(RANK_FILE, tokenizer_dir))
    return byte_bpe.round_trip(_read_texts(spark, data_dir), encoding).select(
        "doc_id",
        _array_size("token_ids").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 400-byte substrings that occur more than once in the corpus."""
    return remove_repeated_bytes(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _array_size("removed_spans").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document match benchmark text verbatim, and which items they match."""
    return mark_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the copy to keep."""
    return mark_near_duplicates(_read_texts(spark, data_dir)).drop("text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-word passages that also occur in an earlier document."""
    normalized_text = array_join(text_words("kept_text"), " ")
    deduplicated = remove_repeated_passages(_read_texts(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and rule results, flagging base rule failures (length, repeated phrases)."""
    return apply_rules(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", lit([rule.name for rule in BASE_RULES])).alias(
            "base_failed"
        ),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _array_size(values: Column | str) -> Column:
    return size(values).cast("long")
