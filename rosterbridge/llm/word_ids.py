"""Batch-encode individual words into token IDs.

For a short word, a tokenizer spends three times as long on normalization, pre-tokenization and
building the result as on merging subwords. However, most words are *plain*: letters followed by at
most one punctuation mark. These take a fast path that normalizes them with a translation table and
passes them directly to the tokenizer's model in batches. All other words go through the full
tokenizer pipeline. Both paths produce the same IDs.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from rosterbridge.llm.arrays import lengths_to_offsets, to_list_array
from rosterbridge.llm.vocabulary import encode_texts, tokenizer_of

# Unicode's Latin, Greek and Cyrillic blocks, in which no two letters combine under normalization.
_LETTER_CODES = (*range(0x41, 0x250), *range(0x386, 0x3CF), *range(0x400, 0x482))
_TRAILING_PUNCTUATION = ".,;:!?"
_WORDS_PER_LINE = 64


def _pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    """Normalize and pre-tokenize ``text``, returning the input to the tokenizer's model."""
    if tokenizer.normalizer is not None:
        text = tokenizer.normalizer.normalize_str(text)
    if tokenizer.pre_tokenizer is None:
        return [text]
    return [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]


class WordEncoder:
    """Encodes words to the same token IDs as ``tokenizer``.

    The fast path (``has_shortcut``) requires a vocabulary with an end-of-word suffix.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._model = Tokenizer(tokenizer.model)
        self._model.pre_tokenizer = WhitespaceSplit()

        letters = filter(str.isalpha, map(chr, _LETTER_CODES))
        char_map = {letter: _pre_tokenize(tokenizer, letter) for letter in letters}
        char_map = {
            letter: parts[0] for letter, parts in char_map.items() if len(parts) == 1
        }
        self._respelling = str.maketrans(
            char_map | {mark: f" {mark}" for mark in _TRAILING_PUNCTUATION}
        )
        self._plain = f"^[{''.join(char_map)}]+[{_TRAILING_PUNCTUATION}]?$"

        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocab = tokenizer.get_vocab()
        self._is_end = np.zeros(max(vocab.values(), default=0) + 1, bool)
        for token, token_id in vocab.items():
            self._is_end[token_id] = bool(suffix) and token.endswith(suffix)
        self.has_shortcut = bool(suffix and char_map) and self._shortcut_holds(
            list(char_map)
        )

    def _shortcut_holds(self, letters: list[str]) -> bool:
        """Check that the fast path is safe for this tokenizer.

        No added token may occur inside a plain word, and both paths must encode every letter and
        punctuation mark identically.
        """
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(
            set(token.content) <= {*letters, *_TRAILING_PUNCTUATION}
            for token in added_tokens
        ):
            return False
        probe = [f"{letter}a{letter}" for letter in letters]
        probe += [f"The{mark}" for mark in _TRAILING_PUNCTUATION]
        expected = encode_texts(self._tokenizer, probe).values.to_numpy()
        all_ends_marked = self._is_end[expected].sum() == len(probe) + len(
            _TRAILING_PUNCTUATION
        )
        return bool(all_ends_marked) and np.array_equal(self._merged(probe), expected)

    def _merged(self, plain_words: list[str]) -> np.ndarray:
        """Return the concatenated token IDs of ``plain_words``."""
        lines = [
            " ".join(plain_words[start : start + _WORDS_PER_LINE]).translate(
                self._respelling
            )
            for start in range(0, len(plain_words), _WORDS_PER_LINE)
        ]
        return encode_texts(self._model, lines, texts_per_call=16).values.to_numpy()

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        ids = self._merged(words.to_pylist())
        part_counts = (
            1
            + pc.count_substring_regex(words, f"[{_TRAILING_PUNCTUATION}]$").to_numpy()
        )
        part_offsets = np.append(0, np.flatnonzero(self._is_end[ids]) + 1)
        return to_list_array(part_offsets[lengths_to_offsets(part_counts)], ids)

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token IDs of each word, without adding special tokens.

        Words must be non-null. An empty word produces an empty list.
        """
        if not self.has_shortcut:
            return encode_texts(self._tokenizer, words.to_pylist())
        is_plain = pc.match_substring_regex(words, self._plain).to_numpy(
            zero_copy_only=False
        )
        plain_ids = self._encode_plain(words.filter(is_plain))
        fallback_ids = encode_texts(
            self._tokenizer, words.filter(~is_plain).to_pylist()
        )
        indices = (
            np.where(is_plain, is_plain.cumsum(), len(plain_ids) + (~is_plain).cumsum())
            - 1
        )
        return pa.concat_arrays([plain_ids, fallback_ids]).take(indices)


@lru_cache(maxsize=1)
def word_encoder_of(definition: str) -> WordEncoder:
    """Build a ``WordEncoder`` from a tokenizer's JSON. Cached per worker across tasks."""
    return WordEncoder(tokenizer_of(definition))
