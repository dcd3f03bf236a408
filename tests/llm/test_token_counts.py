from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import WordPiece
from tokenizers.pre_tokenizers import BertPreTokenizer

from musterbook.llm.corpus import WORD_PIECE_FILE, resolve_tokenizer_path
from musterbook.llm.token_counts import (
    AutomatonArrays,
    LongestMatchAutomaton,
    Vocabulary,
    count_tokens,
)
from tests.llm.corpora import (
    assert_same_records,
    documents,
    make_edge_case_documents,
    collect_checked_rows,
)

ADDED_COLUMNS = ("n_words", "n_tokens", "n_unknown")
VOCABULARY_STRATEGY = st.frozensets(st.text("ab", min_size=1, max_size=5), max_size=12)


def count_greedy_tokens(vocabulary, word):
    count = 0
    while word:
        candidates = vocabulary.continuing if count else vocabulary.beginning
        match_length = max(
            (len(piece) for piece in candidates if word.startswith(piece)), default=0
        )
        if not match_length:
            return 0
        word, count = word[match_length:], count + 1
    return count


@settings(deadline=None, max_examples=300)
@given(
    VOCABULARY_STRATEGY,
    VOCABULARY_STRATEGY,
    st.lists(st.text("ab", min_size=1, max_size=14), min_size=10),
)
def test_automaton_counts_match_greedy_tokenization(
    initial_pieces, continuation_pieces, words
):
    vocabulary = Vocabulary(initial_pieces, continuation_pieces)
    automaton = LongestMatchAutomaton.build(vocabulary)
    assert [automaton.pieces_in(word) for word in words] == [
        count_greedy_tokens(vocabulary, word) for word in words
    ]


@settings(deadline=None, max_examples=60)
@given(
    VOCABULARY_STRATEGY,
    VOCABULARY_STRATEGY,
    st.lists(st.text("ab", min_size=1, max_size=14), min_size=30),
)
def test_vectorized_counts_match_greedy_tokenization(
    initial_pieces, continuation_pieces, words
):
    vocabulary = Vocabulary(initial_pieces, continuation_pieces)
    arrays = AutomatonArrays.of(LongestMatchAutomaton.build(vocabulary))
    code_points = np.array([*map(ord, "".join(words) + " ")])
    offsets = np.cumsum([0, *map(len, words)])
    token_counts = arrays.pieces_in(code_points, offsets[:-1], offsets[1:])
    assert token_counts.tolist() == [
        count_greedy_tokens(vocabulary, word) for word in words
    ]


def test_counts_match_reference_word_piece_tokenizer(spark):
    vocabulary = Vocabulary.load(resolve_tokenizer_path(WORD_PIECE_FILE))
    pieces = [
        "[UNK]",
        *vocabulary.beginning,
        *(f"##{piece}" for piece in vocabulary.continuing),
    ]
    tokenizer = Tokenizer(
        WordPiece(
            {piece: token_id for token_id, piece in enumerate(pieces)},
            max_input_chars_per_word=10**6,
        )
    )
    tokenizer.pre_tokenizer = BertPreTokenizer()

    def compute_expected_row(doc_id, text):
        encoded = tokenizer.encode(text or "")
        return (
            doc_id,
            len(set(encoded.word_ids)),
            len(encoded.ids),
            encoded.ids.count(0),
        )

    rows = [
        *make_edge_case_documents(),
        (1, "Unbelievably, it's «well-known»: a\U00013000b costs $5."),
        (2, "ab" * 300),
    ]
    actual = collect_checked_rows(
        count_tokens(documents(spark, rows), vocabulary), *ADDED_COLUMNS
    )
    assert_same_records(
        ((r.doc_id, r.n_words, r.n_tokens, r.n_unknown) for r in actual),
        (compute_expected_row(*row) for row in rows),
    )
    assert any(row.n_unknown for row in actual)


def test_loads_vocabulary_file_and_handles_empty_input(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("a\nabcdx\n##b\n##c\n##cdy\n##dz\n")
    vocabulary = Vocabulary.load(str(tmp_path / "vocab.txt"))
    [row] = collect_checked_rows(
        count_tokens(documents(spark, [(1, "abcdz abcz")]), vocabulary), *ADDED_COLUMNS
    )
    assert (row.n_words, row.n_tokens, row.n_unknown) == (2, 5, 1)
    assert (
        collect_checked_rows(
            count_tokens(documents(spark, []), vocabulary), *ADDED_COLUMNS
        )
        == []
    )
