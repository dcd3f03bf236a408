"""Helpers for reading corpus tables, selecting the held-out split and locating tokenizer files."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

RANK_FILE = "byte_bpe_50k.tiktoken"
WORD_PIECE_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents` (doc_id, text, lang, ...), `labels` (doc_id, quality) or `benchmark` (item_id, text)."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Check whether `doc_id` is in the deterministic 25% split excluded from training. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`.

    The file only needs to exist on the submitting machine.
    """
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
