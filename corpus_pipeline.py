"""Convert raw documents to training tokens: quality filtering, near and substring dedup, decontamination, encoding.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the `documents`, `labels` and
`benchmark` tables. All stages but the last preserve the input columns, including extra columns with any name. Texts
are never truncated, and empty input produces empty output. Duplicate rows are treated identically, except that the
near-duplicate stage keeps only one.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from musterbook.llm import byte_bpe
from musterbook.llm.corpus import (
    RANK_FILE,
    is_held_out,
    read_table,
    resolve_tokenizer_path,
)
from musterbook.llm.decontamination import remove_contaminated_documents
from musterbook.llm.documents import nest_original_columns, text_bytes
from musterbook.llm.near_dedup import remove_near_duplicates
from musterbook.llm.quality_classifier import fit_quality_model, score_quality
from musterbook.llm.substring_dedup import remove_repeated_passages
from musterbook.session import build_session
from musterbook.workspace import scratch_scope, stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including all documents with no words.

    The classifier is trained on the labeled input documents that aren't held out. With none, it rejects everything.
    """
    model = fit_quality_model(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out())
    )
    return (
        score_quality(nest_original_columns(docs), model)
        .filter(col("predicted") == 1)
        .select("original.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per cluster of exact or near duplicates. Texts with no words never match."""
    return remove_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove from `text` the 50-word passages that occur in an earlier document, and update `n_chars`.

    Documents that lose all their words are dropped. Those that lose none, including null texts, are unchanged.
    """
    cleaned = remove_repeated_passages(nest_original_columns(docs))
    is_unchanged = col("n_removed") == 0
    updated_row = col("original").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    filtered = cleaned.filter(is_unchanged | (col("n_removed") < col("n_words")))
    return filtered.select(
        when(is_unchanged, col("original")).otherwise(updated_row).alias("row")
    ).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words are verbatim benchmark text. Texts with no words are kept."""
    return remove_contaminated_documents(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id`, `token_ids`, `n_tokens` (0 for null text) and whether the ids decode to the text."""
    encoding = byte_bpe.load_encoding(resolve_tokenizer_path(RANK_FILE))
    return byte_bpe.round_trip(docs.select("doc_id", "text"), encoding).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == text_bytes()).alias("round_trips"),
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back by the next stage. It
    is deleted as soon as the next stage's output has been written.
    """

    @stored
    def run_stages(documents: DataFrame, num_stages: int) -> DataFrame:
        _, last_stage = STAGES[num_stages - 1]
        return last_stage(
            spark,
            run_stages(documents, num_stages - 1) if num_stages > 1 else documents,
            sf_dir,
        )

    return run_stages(read_table(spark, sf_dir, "documents"), len(STAGES))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "data",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the tokens")
    args = parser.parse_args()
    with scratch_scope():
        run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
