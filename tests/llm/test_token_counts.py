from __future__ import annotations

from base64 import b64decode
from pathlib import Path

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import WordPiece
from tokenizers.pre_tokenizers import WhitespaceSplit

from rosterbridge.llm.queries import BYTE_TOKENIZER
from rosterbridge.llm.token_counts import PieceAutomaton, count_tokens, read_automaton
from rosterbridge.llm.vocabulary import resolve_tokenizer_path
from tests.llm import plain
from tests.support import rows

PIECES = st.sets(st.text("abc", min_size=1, max_size=5).map(str.encode), max_size=25)


@given(
    PIECES, PIECES, st.lists(st.text("abc", min_size=1, max_size=14).map(str.encode))
)
@settings(max_examples=300, deadline=None, database=None)
def test_automaton_counts_equal_greedy_longest_match(
    initial_pieces, continuation_pieces, words
):
    initial_pieces = initial_pieces | {b"a"}
    continuation_pieces = continuation_pieces | {b"a", b"b"}
    automaton = PieceAutomaton.of(initial_pieces, continuation_pieces)
    for word in words:
        assert automaton.pieces_in(word) == plain.count_greedy_pieces(
            word, initial_pieces, continuation_pieces
        )


def test_counts_match_wordpiece_tokenizer(spark, docs_of, tmp_path):
    # Synthetic vocabulary.
    pieces = ["[UNK]", "a", "abcdx", "é", "##b", "##c", "##cdy", "##dz", "##é"]
    tokenizer = Tokenizer(
        WordPiece({piece: token_id for token_id, piece in enumerate(pieces)})
    )
    tokenizer.pre_tokenizer = WhitespaceSplit()
    tokenizer.save(path := str(tmp_path / "pieces.json"))
    texts = ["abcdz abcdx  éé\naé", "abcd b ##b ##bc abcz", "è"]
    encodings = [tokenizer.encode(text).ids for text in texts]
    counts_df = count_tokens(docs_of(enumerate(texts)), read_automaton(spark, path))
    assert rows(counts_df, "doc_id", "n_tokens", "n_unknown") == [
        (doc_id, len(ids), ids.count(0)) for doc_id, ids in enumerate(encodings)
    ]


def test_handles_edge_case_rows_with_byte_level_vocabulary(spark, docs_of):
    ranks = (
        Path(resolve_tokenizer_path(BYTE_TOKENIZER))
        .with_suffix(".tiktoken")
        .read_bytes()
    )
    pieces = {b64decode(line.split()[0]) for line in ranks.splitlines()}
    initial_pieces = {
        piece.lstrip(b" ") for piece in pieces if piece[:1] == b" " or len(piece) == 1
    }
    long_word = "".join(plain.generate_words("word", 3000))
    records = [*plain.EDGE_CASE_DOCS, (6, long_word), (7, "a " * 300_000)]
    expected = []
    for doc_id, text in records:
        words = (text or "").encode().split()
        n_tokens = sum(
            plain.count_greedy_pieces(word, initial_pieces, pieces) for word in words
        )
        expected.append((doc_id, len(words), n_tokens, 0))

    automaton = read_automaton(spark, resolve_tokenizer_path(BYTE_TOKENIZER))
    counts_df = count_tokens(
        plain.with_conflicting_columns(docs_of(records)), automaton
    )
    assert rows(
        counts_df, "doc_id", "n_words", "n_tokens", "n_unknown"
    ) == plain.in_order(expected)
    assert plain.conflicting_columns_preserved(counts_df)
    assert count_tokens(docs_of([]), automaton).isEmpty()
    assert rows(count_tokens(docs_of([(1, None)]), automaton)) == [(1, None, 0, 0, 0)]
