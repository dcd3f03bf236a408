"""Count WordPiece tokens in linear time without materializing them (Song et al., 2021, "Fast WordPiece Tokenization").

The vocabulary is a trie with two roots, one for word-initial pieces and one for continuation pieces. When a node has
no edge for the next character, it gives the number of pieces that longest-match-first would have emitted, and its
failure link points to the node for the remaining suffix. No character is read twice.
"""

from __future__ import annotations

import sys
from collections import deque
from collections.abc import Iterable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

from musterbook.llm.batches import flat, row_sums, to_struct_array, make_text_udf
from musterbook.llm.documents import text_bytes, with_struct_fields
from musterbook.llm.words import split_words

# As WordPiece models expect, whitespace separates words and each punctuation mark or ASCII symbol is its own word.
PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
LETTER, MARK, SPACE = range(3)

WORD_START, WORD_REST, NOWHERE = 0, 1, -1
# Longer words are processed one at a time, since a vectorized step only pays off when it covers many words.
MAX_VECTORIZED_CHARS = 256


class Vocabulary(NamedTuple):
    """Word-initial and continuation pieces, with their markers stripped."""

    beginning: frozenset[str]
    continuing: frozenset[str]

    @classmethod
    def of(cls, pieces: Iterable[str]) -> Vocabulary:
        """Build a vocabulary from WordPiece notation, where continuation pieces start with `##`."""
        pieces = frozenset(pieces)
        continuation_pieces = {piece for piece in pieces if piece.startswith("##")}
        return cls(
            pieces - continuation_pieces,
            frozenset(piece[2:] for piece in continuation_pieces),
        )

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a vocabulary from a text file with one piece per line, or from a SentencePiece `.model`.

        SentencePiece marks word-initial pieces with `▁`. Its single-character pieces are allowed at any position.
        """
        if not path.endswith(".model"):
            return cls.of(Path(path).read_text(encoding="utf-8").split())
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (model.is_control, model.is_unknown, model.is_byte)
        pieces = {
            model.id_to_piece(piece_id)
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        }
        continuation_pieces = frozenset(
            piece for piece in pieces if not piece.startswith("▁")
        )
        characters = frozenset(
            piece for piece in continuation_pieces if len(piece) == 1
        )
        return cls(
            characters | {piece[1:] for piece in pieces - continuation_pieces},
            continuation_pieces,
        )


class LongestMatchAutomaton(NamedTuple):
    """A trie storing each node's `children` by character, `failure` link, and count of pieces `popped` by that link."""

    children: list[dict[str, int]]
    failure: list[int]
    popped: list[int]

    @classmethod
    def build(cls, vocabulary: Vocabulary) -> LongestMatchAutomaton:
        children, terminal_nodes = _build_trie(vocabulary)
        failure = [NOWHERE] * len(children)
        popped = [0] * len(children)
        queue = deque([WORD_START, WORD_REST])
        while queue:
            parent = queue.popleft()
            for character, node in children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    failure[node], popped[node] = WORD_REST, 1
                    continue
                fallback, count = failure[parent], popped[parent]
                while fallback != NOWHERE and character not in children[fallback]:
                    fallback, count = failure[fallback], count + popped[fallback]
                if fallback != NOWHERE:
                    failure[node], popped[node] = children[fallback][character], count
        return cls(children, failure, popped)

    def pieces_in(self, word: str) -> int:
        """Return the number of pieces in a word's greedy tokenization, or 0 if it cannot be tokenized."""
        children, failure, popped = self
        node, count = WORD_START, 0
        for character in word:
            while (child := children[node].get(character)) is None:
                node, count = failure[node], count + popped[node]
                if node == NOWHERE:
                    return 0
            node = child
        while node not in (WORD_REST, NOWHERE):
            node, count = failure[node], count + popped[node]
        return count if node == WORD_REST else 0


class AutomatonArrays(NamedTuple):
    """An automaton as arrays: sorted `edges`, their `targets`, failure links, and code point classes (`kind_of`)."""

    edges: np.ndarray
    targets: np.ndarray
    failure: np.ndarray
    popped: np.ndarray
    kind_of: np.ndarray

    @classmethod
    def of(cls, automaton: LongestMatchAutomaton) -> AutomatonArrays:
        nodes = enumerate(automaton.children)
        edges = sorted(
            (_edge_key(node, ord(label)), child)
            for node, children in nodes
            for label, child in children.items()
        )
        edges.append((_edge_key(len(automaton.children), 0), NOWHERE))
        return cls(
            *map(np.array, (*zip(*edges), automaton.failure, automaton.popped)),
            _character_kinds(),
        )

    def pieces_in(
        self, code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Vectorized `LongestMatchAutomaton.pieces_in`. No word may include the last element of `code_points`."""
        piece_counts, running_counts = np.zeros((2, len(starts)), np.int64)
        word_indices, positions, nodes = (
            np.arange(len(starts)),
            starts,
            np.full(len(starts), WORD_START),
        )
        while len(word_indices):
            edge_keys = _edge_key(nodes, code_points[positions])
            edge_indices = np.searchsorted(self.edges, edge_keys)
            can_advance = (self.edges[edge_indices] == edge_keys) & (positions < ends)
            running_counts = np.where(
                can_advance, running_counts, running_counts + self.popped[nodes]
            )
            nodes, positions = (
                np.where(can_advance, self.targets[edge_indices], self.failure[nodes]),
                positions + can_advance,
            )
            is_tokenized = (positions == ends) & (nodes == WORD_REST)
            piece_counts[word_indices[is_tokenized]] = running_counts[is_tokenized]
            active = np.flatnonzero(~is_tokenized & (nodes != NOWHERE))
            word_indices, positions, ends, nodes, running_counts = (
                state[active]
                for state in (word_indices, positions, ends, nodes, running_counts)
            )
        return piece_counts


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `n_words`, `n_tokens` and `n_unknown` for the whole `text`. Only the automaton is broadcast.

    A word that cannot be tokenized greedily counts as one unknown token. Word length is unlimited and case is
    preserved. All counts are zero for null or empty text. Duplicate rows get identical results, and empty input
    returns no rows. Existing columns with the same names as the output columns are overwritten.
    """
    automaton = LongestMatchAutomaton.build(vocabulary)
    broadcast_automaton = documents.sparkSession.sparkContext.broadcast(
        (tuple(automaton), tuple(AutomatonArrays.of(automaton)))
    )

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        automaton_fields, arrays = broadcast_automaton.value
        return _count_batch(
            LongestMatchAutomaton(*automaton_fields), AutomatonArrays(*arrays), texts
        )

    count_udf = make_text_udf(
        count_batch_tokens, "n_words long, n_tokens long, n_unknown long"
    )
    return with_struct_fields(documents, count_udf(text_bytes()))


def _count_batch(
    automaton: LongestMatchAutomaton, arrays: AutomatonArrays, texts: pa.Array
) -> pa.Array:
    """Count tokens once per distinct whitespace-delimited run, then sum over the occurrences in each text."""
    runs = split_words(texts)
    run_ids, distinct_runs = runs.numbered()
    data, run_bounds = flat(distinct_runs)
    text = np.insert(data, run_bounds[1:], ord(" ")).tobytes().decode(errors="replace")
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    starts, ends = _word_ranges(arrays.kind_of[code_points])
    bounds = np.append(
        0, np.searchsorted(starts, np.flatnonzero(code_points == ord(" ")))
    )

    counts = np.zeros(len(starts), np.int64)
    is_long = ends - starts > MAX_VECTORIZED_CHARS
    counts[~is_long] = arrays.pieces_in(code_points, starts[~is_long], ends[~is_long])
    counts[is_long] = [
        automaton.pieces_in(text[start:end])
        for start, end in zip(starts[is_long], ends[is_long])
    ]
    per_word = {
        "n_words": np.ones_like(counts),
        "n_tokens": np.maximum(counts, 1),
        "n_unknown": counts == 0,
    }
    per_run = {name: row_sums(values, bounds) for name, values in per_word.items()}
    return to_struct_array(
        **{
            name: row_sums(values[run_ids], runs.bounds)
            for name, values in per_run.items()
        }
    )


def _word_ranges(char_classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return word start and end offsets from an array of character classes, which must end with `SPACE`."""
    is_punctuation = char_classes == MARK
    is_letter = char_classes == LETTER
    starts, inclusive_ends = (
        np.flatnonzero(is_punctuation | (is_letter & ~np.roll(is_letter, shift)))
        for shift in (1, -1)
    )
    return starts, inclusive_ends + 1


def _character_kinds() -> np.ndarray:
    characters = "".join(map(chr, range(sys.maxunicode + 1)))
    char_classes = np.full(len(characters), LETTER, np.uint8)
    for char_class, pattern in ((MARK, f"[{PUNCTUATION}]"), (SPACE, r"\s")):
        char_classes[
            [match.start() for match in regex.finditer(pattern, characters)]
        ] = char_class
    return char_classes


def _edge_key(node: int | np.ndarray, code_point: int | np.ndarray) -> int | np.ndarray:
    return node * (sys.maxunicode + 1) + code_point


def _build_trie(vocabulary: Vocabulary) -> tuple[list[dict[str, int]], set[int]]:
    children: list[dict[str, int]] = [{}, {}]
    terminal_nodes = set()
    for root, pieces in (
        (WORD_START, vocabulary.beginning),
        (WORD_REST, vocabulary.continuing),
    ):
        for piece in sorted(pieces):
            node = root
            for character in piece:
                node = children[node].setdefault(character, len(children))
                if node == len(children):
                    children.append({})
            terminal_nodes.add(node)
    return children, terminal_nodes
