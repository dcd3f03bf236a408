"""Language identification for texts that may mix languages.

Each word's candidate languages are restricted to those that use its script. Naive Bayes over character n-grams
scores the candidates, and Viterbi decoding labels the words, with a penalty for every language switch.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, desc, lit

from musterbook.llm.batches import (
    flat,
    to_list_array,
    row_sums,
    offsets_to_row_indices,
    split_batches,
    to_struct_array,
    make_text_udf,
)
from musterbook.llm.documents import text_bytes, with_struct_fields
from musterbook.llm.scripts import NUM_SCRIPTS, build_script_table, split_by_script
from musterbook.llm.viterbi import decode_best_spans

UNDETERMINED = "und"
MAX_LANGUAGES = 256
NGRAM_ORDERS = 4
BUCKET_BITS = 18
NUM_BUCKETS = 1 << BUCKET_BITS
SMOOTHING = 0.01
MIN_SCRIPT_SHARE = 0.02

# Scores are quantized to integer points. A word's cost is capped at MAX_WORD_COST for languages that use its script.
POINTS_PER_NAT = 100
MAX_WORD_COST = 5 * POINTS_PER_NAT
MAX_SWITCH_PENALTY = 100


class LanguageModel(NamedTuple):
    """A fitted language identification model. Uses 1 MB per language.

    Attributes:
        languages: Language labels, most frequent first.
        grams: Log-probabilities of the hashed n-grams, per language.
        written_in: Mask of the scripts each language uses.
        script_of: Lookup table from code point to script.
    """

    languages: list[str]
    grams: np.ndarray
    written_in: np.ndarray
    script_of: np.ndarray


def fit_language_model(
    documents: DataFrame, max_languages: int = MAX_LANGUAGES
) -> LanguageModel:
    """Fit a model from n-gram and script counts over the full `text` of all rows with a `lang`, including duplicates.

    Counts are pre-aggregated per task and then summed by Spark, so the model's size is independent of the corpus
    size. The model is broadcast, so more than `max_languages` distinct values of `lang` raise a `ValueError`.
    """
    labelled = documents.filter(col("lang").isNotNull())
    language_counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .limit(max_languages + 1)
    )
    languages = [row[0] for row in language_counts.collect()]
    if len(languages) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")

    script_of = build_script_table()
    language_index = (
        array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    )
    totals = (
        labelled.select(language_index.alias("language"), text_bytes().alias("text"))
        .mapInArrow(
            partial(_count_features, script_of),
            "language long, feature long, count long",
        )
        .groupBy("language", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros((max(len(languages), 1), NUM_BUCKETS + NUM_SCRIPTS))
    counts[totals["language"].to_numpy(), totals["feature"].to_numpy()] = totals[
        "count"
    ].to_numpy()
    ngram_freqs, script_freqs = (
        part / np.maximum(part.sum(axis=1, keepdims=True), 1)
        for part in np.hsplit(counts, [NUM_BUCKETS])
    )
    log_probabilities = np.log(ngram_freqs + SMOOTHING / NUM_BUCKETS).astype(np.float32)
    return LanguageModel(
        languages or [UNDETERMINED],
        log_probabilities,
        script_freqs >= MIN_SCRIPT_SHARE,
        script_of,
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = 12
) -> DataFrame:
    """Add `spans`, `lang_pred` and `score`, using only the full `text`. `switch_penalty` is in nats.

    Each span has a `lang` and runs from the `start` of its first word to the `end` of its last, as zero-based
    character offsets. `lang_pred` is the language with the most letters (ties go to the more frequent language), and
    `score` is its fraction of all letters. Letters in a script unknown to the model count toward no language.
    Text that is null or has no letters gets `und` with score 0, as does all text if the model saw no language.

    Duplicate rows get identical results, and empty input gives empty output. Input columns with the same name as a
    result column are overwritten.
    """
    if not 0 <= switch_penalty <= MAX_SWITCH_PENALTY:
        raise ValueError(f"switch_penalty must be between 0 and {MAX_SWITCH_PENALTY}")
    broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(model))

    def predict_languages(texts: pa.Array) -> pa.Array:
        return _identify_batch(
            LanguageModel(*broadcast_model.value),
            round(switch_penalty * POINTS_PER_NAT),
            texts,
        )

    result_schema = "spans array<struct<start: long, end: long, lang: string>>, lang_pred string, score double"
    return with_struct_fields(
        documents, make_text_udf(predict_languages, result_schema)(text_bytes())
    )


def _identify_batch(model: LanguageModel, penalty: int, texts: pa.Array) -> pa.Array:
    words = split_by_script(texts, model.script_of)
    word_ids, vocabulary = words.numbered()
    scripts = np.zeros(len(vocabulary), np.uint8)
    scripts[word_ids] = words.scripts
    span_word_offsets, labels = decode_best_spans(
        _word_scores(model, vocabulary, scripts, penalty),
        word_ids,
        words.bounds,
        penalty,
    )

    text_span_offsets = np.searchsorted(span_word_offsets, words.bounds)
    known_letter_counts = words.letters * model.written_in.any(axis=0)[words.scripts]
    letters_by_language = np.zeros((len(texts), len(model.languages)))
    np.add.at(
        letters_by_language,
        (offsets_to_row_indices(text_span_offsets), labels),
        row_sums(known_letter_counts, span_word_offsets),
    )
    total_letters = row_sums(words.letters, words.bounds)
    language_names = pa.array([*model.languages, UNDETERMINED])
    spans = to_struct_array(
        start=words.starts[span_word_offsets[:-1]],
        end=words.ends[span_word_offsets[1:] - 1],
        lang=language_names.take(labels),
    )
    return to_struct_array(
        spans=to_list_array(spans, text_span_offsets),
        lang_pred=language_names.take(
            np.where(
                total_letters > 0,
                letters_by_language.argmax(axis=1),
                len(model.languages),
            )
        ),
        score=letters_by_language.max(axis=1) / np.maximum(total_letters, 1),
    )


def _word_scores(
    model: LanguageModel, words: pa.Array, scripts: np.ndarray, penalty: int
) -> np.ndarray:
    """Return a word-by-language matrix of scores in points, with 0 for the most likely language.

    A language that does not use the word's script costs more than two switch penalties.
    """
    buckets, offsets = _ngram_buckets(words)
    is_candidate = model.written_in[:, scripts]
    log_likelihoods = np.zeros(is_candidate.shape, np.float32)
    for language in np.flatnonzero(is_candidate.any(axis=1)):
        position_scores = (
            np.append(model.grams[language], np.float32(0)).take(buckets).mean(axis=0)
        )
        log_likelihoods[language] = np.add.reduceat(position_scores, offsets[:-1])
    best = log_likelihoods.max(axis=0, where=is_candidate, initial=-np.inf)
    scores = np.clip((log_likelihoods - best) * POINTS_PER_NAT, -MAX_WORD_COST, 0)
    excluded_scores = is_candidate.any(axis=0) * -(2 * penalty + MAX_WORD_COST)
    return np.where(is_candidate, scores.round(), excluded_scores).T.astype(
        np.int16, order="C"
    )


def _ngram_buckets(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the character n-grams of each word, including word boundary markers, into buckets.

    Returns the buckets, indexed by n-gram order and position, and each word's position offsets. An n-gram that would
    cross into the next word gets the sentinel bucket `NUM_BUCKETS`.
    """
    code_points, offsets = flat(words, np.uint32)
    padded = np.append(
        np.insert(code_points, offsets[:-1], 0), np.zeros(NGRAM_ORDERS, np.uint32)
    )
    n_positions = len(code_points) + len(words)
    buckets = np.empty((NGRAM_ORDERS, n_positions), np.intp)
    hashes = np.ones(n_positions, np.uint32)
    within_word = np.ones(n_positions, bool)
    for shift in range(NGRAM_ORDERS):
        next_chars = padded[shift : shift + n_positions]
        hashes = (hashes ^ hashes >> 15 ^ next_chars) * np.uint32(0x9E3779B1)
        buckets[shift] = np.where(
            within_word, hashes >> (32 - BUCKET_BITS), NUM_BUCKETS
        )
        within_word &= (next_chars != 0) | (shift == 0)
    return buckets, offsets + np.arange(len(offsets))


def _count_features(
    script_of: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count one partition's features per language. The features are the n-gram buckets, followed by the scripts."""
    totals: dict[int, np.ndarray] = defaultdict(
        lambda: np.zeros(NUM_BUCKETS + NUM_SCRIPTS)
    )
    for batch in split_batches(batches):
        languages = batch["language"].to_numpy()
        for language in np.unique(languages):
            words = split_by_script(
                batch["text"].filter(languages == language), script_of
            )
            word_ids, vocabulary = words.numbered()
            buckets, offsets = _ngram_buckets(vocabulary)
            occurrences = np.tile(
                np.repeat(np.bincount(word_ids), np.diff(offsets)), NGRAM_ORDERS
            )
            totals[language][:NUM_BUCKETS] += np.bincount(
                buckets.ravel(), occurrences, NUM_BUCKETS
            )[:NUM_BUCKETS]
            totals[language][NUM_BUCKETS:] += np.bincount(
                words.scripts, words.letters, NUM_SCRIPTS
            )
    for language, counts in totals.items():
        feature_ids = np.flatnonzero(counts)
        columns = {
            "language": np.full(len(feature_ids), language),
            "feature": feature_ids,
            "count": counts[feature_ids].astype(np.int64),
        }
        yield pa.record_batch(columns)
