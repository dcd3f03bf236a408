"""Document quality scoring with a conditional random field (CRF) that labels each line as good or bad."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, posexplode, xxhash64

from musterbook.llm.batches import (
    to_binary_array,
    flat,
    to_list_array,
    chunk_offsets,
    row_sums,
    offsets_to_row_indices,
    to_struct_array,
    make_text_udf,
)
from musterbook.llm.chain_crf import ChainCrf
from musterbook.llm.documents import text_bytes, with_struct_fields
from musterbook.llm.line_features import FEATURE_BINS, extract_line_features

CHAIN_LINES = 64
MAX_CHAINS = 10_000
THRESHOLD = 0.7


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_chains: int = MAX_CHAINS,
    ridge: float = 0.5,
) -> ChainCrf:
    """Fit a line-level CRF on `labels` (`doc_id`, `quality` 0 or 1). Each line inherits its document's label.

    Training uses a hash-based sample of at most `max_chains` chains of up to 64 consecutive lines, taken from at most
    `max_chains` labelled documents. Only their binned features (12 bytes per line) are collected to the driver.
    Null labels, null ids and ids with conflicting labels are ignored, and duplicate rows count once.
    With no labels, the model assigns every line a probability of 0.5.
    """
    sampled_labels = (
        labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("worst"), F.max("quality").alias("best"))
        .filter(col("worst") == col("best"))
        .join(documents.select("doc_id").distinct(), "doc_id")
        .select("doc_id", (col("best") == 1).alias("good"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_chains)
    )
    build_chains_udf = make_text_udf(_build_training_chains, "array<binary>")
    chains = (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "good", build_chains_udf(text_bytes()).alias("chains"))
        .select("doc_id", "good", posexplode("chains").alias("place", "bins"))
        .select(xxhash64("place", "doc_id").alias("draw"), "good", "bins")
        .distinct()
        .orderBy("draw", "bins")
        .limit(max_chains)
        .toArrow()
    )
    bins, offsets = flat(chains["bins"].combine_chunks())
    offsets //= len(FEATURE_BINS)
    line_labels = np.repeat(chains["good"].to_numpy(), np.diff(offsets))
    return ChainCrf.fit(
        bins.reshape(-1, len(FEATURE_BINS)), offsets, line_labels, ridge
    )


def score_quality(
    documents: DataFrame, model: ChainCrf, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `lines`, `score` and `predicted` (1 if the score is at least `threshold`), using only the full `text`.

    For each non-blank line, `lines` holds its zero-based `number`, its `length` and the probability `p_good`. The
    score is the length-weighted mean of these probabilities. Null or blank texts score 0. Duplicate rows get
    identical results, empty input returns no rows, and input columns with the same name as an output are overwritten.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        lines = extract_line_features(texts)
        p_good = model.marginals(lines.bins, lines.bounds)
        weighted_sums = np.bincount(
            offsets_to_row_indices(lines.bounds), p_good * lines.lengths, len(texts)
        )
        return to_struct_array(
            lines=to_list_array(
                to_struct_array(
                    number=lines.numbers, length=lines.lengths, p_good=p_good
                ),
                lines.bounds,
            ),
            score=weighted_sums / np.maximum(row_sums(lines.lengths, lines.bounds), 1),
        )

    score_udf = make_text_udf(
        score_batch,
        "lines array<struct<number: long, length: long, p_good: double>>, score double",
    )
    scored = with_struct_fields(documents, score_udf(text_bytes()))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _build_training_chains(texts: pa.Array) -> pa.Array:
    lines = extract_line_features(texts)
    chain_offsets = chunk_offsets(lines.bounds, CHAIN_LINES)
    return to_list_array(
        to_binary_array(lines.bins.ravel(), chain_offsets * len(FEATURE_BINS)),
        np.searchsorted(chain_offsets, lines.bounds),
    )
