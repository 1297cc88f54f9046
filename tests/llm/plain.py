"""Brute-force reference implementations of the operators, and synthetic test data."""

from __future__ import annotations

import random
import re
import struct
from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

LONGEST_PIECE = 130

# Column names that the operators use internally, plus one that requires quoting.
CLASHING_NAMES = (
    "doc",
    "variant",
    "digest",
    "rows",
    "row",
    "spans",
    "chunks",
    "data",
    "position",
    "found",
    "_key_hash",
    "_own_0",
    "odd.name",
)

# Edge cases every operator must handle: null or blank text, duplicate rows, duplicate or null IDs.
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "Twice listed, naïve 東京 <|endoftext|>it's"),
    (4, "Twice listed, naïve 東京 <|endoftext|>it's"),
    (5, "one text under a shared id"),
    (5, "ΑΝΟΤΗΕΡΣ e\u0301 \u0301x\u00a0y\x1cz\x00 12.5"),
    (None, "a text without an id"),
]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: lit(name) for name in CLASHING_NAMES})


def conflicting_columns_preserved(result: DataFrame) -> bool:
    table = result.toArrow()
    return all(set(table[name].to_pylist()) == {name} for name in CLASHING_NAMES)


def in_order(records: Iterable[tuple]) -> list[tuple]:
    """Sort records with nulls first, matching the order of ``tests.support.rows``."""
    return sorted(records, key=lambda row: [(cell is not None, cell) for cell in row])


def generate_words(
    seed: object, count: int, letters: str = "abcdefghijklmnop"
) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(count)]


def generate_text(seed: object, count: int, letters: str = "abcdefghijklmnop") -> str:
    return " ".join(generate_words(seed, count, letters))


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _extract_lowercase_words(pattern: str, text: str | None) -> list[str]:
    return re.findall(
        pattern, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )


def find_near_duplicates(docs: list[tuple], shingle_size: int) -> list[tuple]:
    """Return ``(doc_id, n_shingles, component_id)`` rows using all-pairs Jaccard similarity."""
    shingles = {}
    for doc_id, text in docs:
        words = _extract_lowercase_words(r"[^\x20\x09-\x0D]+", text)
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    labels = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if (
            100 * len(shingles[a] & shingles[b])
            >= 80 * len(shingles[a] | shingles[b])
            > 0
        ):
            low, high = sorted([labels[a], labels[b]])
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), labels[doc_id]) for doc_id in shingles
    )


def find_contamination(
    docs: list[tuple], items: list[tuple], window: int = 10
) -> list[tuple]:
    """Return ``(doc_id, n_words, n_hit, item_ids)`` rows using exhaustive n-gram matching."""
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    ngram_index = {}
    for item_id, text in items:
        words = _extract_lowercase_words(pattern, text)
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + window]), set()).add(
                item_id
            )
    results, lengths = [], set(map(len, ngram_index))
    for doc_id, text in docs:
        words = _extract_lowercase_words(pattern, text)
        hits = set()
        item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if matched_ids := ngram_index.get(tuple(words[start : start + length])):
                    hits.update(range(start, start + length))
                    item_ids |= matched_ids
        results.append(
            (doc_id, len(words), len(hits), tuple(sorted(map(str, item_ids - {None}))))
        )
    return in_order(results)


def remove_repeated_spans(docs: list[tuple], window: int) -> list[tuple]:
    """Remove previously seen byte windows and return ``(doc_id, removed spans, kept bytes)``."""
    seen, results = set(), []
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = tuple(match.span() for match in re.finditer(b"\1+", mask))
        results.append(
            (doc_id, spans, bytes(b for b, removed in zip(data, mask) if not removed))
        )
    return results


def count_greedy_pieces(
    word: bytes, start_vocab: set[bytes], continuation_vocab: set[bytes]
) -> int:
    """Count subword pieces by greedy longest match, or return 0 if the word cannot be tokenized."""
    n_pieces = 0
    while word:
        vocab = continuation_vocab if n_pieces else start_vocab
        lengths = range(1, min(len(word), LONGEST_PIECE) + 1)
        longest = max(
            (length for length in lengths if word[:length] in vocab), default=0
        )
        if not longest:
            return 0
        word, n_pieces = word[longest:], n_pieces + 1
    return n_pieces
