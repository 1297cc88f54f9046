"""Count greedy WordPiece tokens in linear time without materializing them.

The vocabulary is a trie with failure links (Song et al., "Fast WordPiece Tokenization", 2021).
When the next byte has no edge, the failure link leads to the state left after popping the longest
matching pieces. Each link stores only the number of pieces popped. No byte is read twice.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rosterbridge.llm.arrays import EncodedWords, lengths_to_offsets
from rosterbridge.llm.documents import (
    restore_columns,
    add_working_columns,
    text_or_empty,
)
from rosterbridge.llm.vocabulary import read_tokenizer_json
from rosterbridge.llm.workers import apply_arrow_udf

# Trie roots for word-initial and continuation pieces, and the dead state (no match).
_WORD_START, _WITHIN_WORD, _STUCK = 0, 1, -1
# Each distinct word is matched once per slice, so larger slices gain more from deduplication.
_SLICE_BYTES = 8 << 20


@dataclass(frozen=True)
class PieceAutomaton:
    """A vocabulary trie with failure links.

    ``edges`` maps ``state << 8 | byte`` to the next state; the lists are indexed by state.
    """

    edges: dict[int, int]
    failure: list[int]
    popped: list[int]

    @classmethod
    def of(
        cls, initial: Iterable[bytes], continuation: Iterable[bytes]
    ) -> PieceAutomaton:
        edges, depths, terminal_states = {}, [0, 0], set()
        for root, pieces in ((_WORD_START, initial), (_WITHIN_WORD, continuation)):
            for piece in sorted(pieces):
                state = root
                for depth, byte in enumerate(piece, 1):
                    state = edges.setdefault(state << 8 | byte, len(depths))
                    if state == len(depths):
                        depths.append(depth)
                terminal_states.add(state)

        failure = [_STUCK] * len(depths)
        popped = [0] * len(depths)
        for edge, state in sorted(edges.items(), key=lambda item: depths[item[1]]):
            if state in terminal_states:
                failure[state], popped[state] = _WITHIN_WORD, 1
                continue
            parent, byte = divmod(edge, 256)
            fallback, pieces = failure[parent], popped[parent]
            while fallback != _STUCK and fallback << 8 | byte not in edges:
                fallback, pieces = failure[fallback], pieces + popped[fallback]
            if fallback != _STUCK:
                failure[state], popped[state] = edges[fallback << 8 | byte], pieces
        return cls(edges, failure, popped)

    def pieces_in(self, word: bytes) -> int:
        """Return the word's longest-match-first piece count, or 0 if it cannot be tokenized."""
        get_transition = self.edges.get
        failure = self.failure
        popped = self.popped
        state, n_pieces = _WORD_START, 0
        for byte in word:
            while (next_state := get_transition(state << 8 | byte)) is None:
                state, n_pieces = failure[state], n_pieces + popped[state]
                if state == _STUCK:
                    return 0
            state = next_state
        while state != _WITHIN_WORD:
            state, n_pieces = failure[state], n_pieces + popped[state]
            if state == _STUCK:
                return 0
        return n_pieces

    def count(self, texts: pa.Array) -> pa.StructArray:
        """Return ``(n_words, n_tokens, n_unknown)`` for each text. Texts must be non-null."""
        words = EncodedWords.of(texts)
        piece_counts = np.fromiter(map(self.pieces_in, words.spellings()), np.int32)[
            words.codes
        ]
        n_unknown = np.diff(lengths_to_offsets(piece_counts == 0)[words.bounds])
        n_tokens = np.diff(lengths_to_offsets(piece_counts)[words.bounds]) + n_unknown
        field_names = ["n_words", "n_tokens", "n_unknown"]
        return pa.StructArray.from_arrays(
            [np.diff(words.bounds), n_tokens, n_unknown], field_names
        )


def _byte_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping used by byte-level vocabularies.

    Printable bytes represent themselves; the rest are assigned code points starting at U+0100.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    others = sorted(set(range(256)) - set(printable))
    return {
        chr(code): byte
        for code, byte in [*zip(printable, printable), *enumerate(others, 256)]
    }


def read_automaton(spark: SparkSession, path: str) -> PieceAutomaton:
    """Build an automaton from the WordPiece or byte-level vocabulary in a ``tokenizers`` file.

    In a byte-level vocabulary, pieces with a leading space are word-initial and the rest are
    continuations. A single byte can be either, so no word is unknown.
    """
    definition = json.loads(read_tokenizer_json(spark, path))
    model = definition["model"]
    added_tokens = {token["content"] for token in definition["added_tokens"]}
    tokens = [token for token in model["vocab"] if token not in added_tokens]
    if model["type"] == "WordPiece":
        prefix, pieces = model["continuing_subword_prefix"].encode(), list(
            map(str.encode, tokens)
        )
        return PieceAutomaton.of(
            pieces,
            [
                piece.removeprefix(prefix)
                for piece in pieces
                if piece.startswith(prefix)
            ],
        )
    if (definition["decoder"] or {}).get("type") != "ByteLevel":
        raise ValueError(
            f"{path} holds neither a WordPiece nor a byte-level vocabulary"
        )
    alphabet = _byte_alphabet()
    pieces = [bytes(map(alphabet.get, token)) for token in tokens]
    return PieceAutomaton.of(
        {
            piece.removeprefix(b" ")
            for piece in pieces
            if piece[:1] == b" " or len(piece) == 1
        },
        [piece for piece in pieces if piece[:1] != b" "],
    )


def count_tokens(docs: DataFrame, automaton: PieceAutomaton) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` to every row, without a shuffle.

    Words are split on ASCII whitespace, are not normalized, and have no length limit. A word that
    cannot be tokenized counts as one unknown token. All three counts are 0 for null or empty text.
    See ``documents`` for how duplicate rows, extra columns and empty tables are handled.
    """
    broadcast_automaton = docs.sparkSession.sparkContext.broadcast(automaton)
    count_columns = ("n_words", "n_tokens", "n_unknown")
    counts = apply_arrow_udf(
        docs.sparkSession,
        text_or_empty(),
        lambda texts: broadcast_automaton.value.count(texts),
        ", ".join(f"{name} long" for name in count_columns),
        _SLICE_BYTES,
    )
    working_df = add_working_columns(docs, counts=counts)
    return restore_columns(
        working_df, docs, **{name: f"counts.{name}" for name in count_columns}
    )
