"""Language identification with a byte-level convolutional network.

The network is trained on a bounded sample that Spark draws from the labelled rows. Tasks then
split every text into fixed-length windows, classify them in batches, and average the predictions,
weighting each window by its number of letter bytes. Prediction needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    octet_length,
    pmod,
    substring,
    xxhash64,
)

from rosterbridge.errors import JobError
from rosterbridge.functions.columns import map_lookup
from rosterbridge.llm.arrays import lengths_to_offsets, flatten_bytes, concat_ranges
from rosterbridge.llm.byte_network import (
    ByteNetwork,
    NetworkConfig,
    train,
    extract_windows,
)
from rosterbridge.llm.documents import (
    restore_columns,
    add_working_columns,
    text_or_empty,
)
from rosterbridge.llm.workers import apply_arrow_udf
from rosterbridge.operators.ranking import top_n_per_key

UNDETERMINED = "und"
EXCERPT_BYTES = 1024
_LETTER = r"\p{L}"
_SAMPLING_BUCKETS = 2**52


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its language labels. Both are absent if no text was labelled."""

    languages: tuple[str, ...]
    network: ByteNetwork | None
    design: NetworkConfig

    def _shares(self, texts: pa.Array) -> np.ndarray:
        """Return a text-by-language probability matrix. Every text must contain a letter."""
        data, offsets = flatten_bytes(texts)
        window_counts = -(-np.diff(offsets) // self.design.window)
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        starts = (
            offsets[text_indices] + concat_ranges(0, window_counts) * self.design.window
        )
        windows = extract_windows(
            data, starts, offsets[text_indices + 1], self.design.window_bytes
        )

        non_overlapping = windows[:, : self.design.window]
        lowercased = non_overlapping | 0x20
        letter_counts = (
            (lowercased >= ord("a")) & (lowercased <= ord("z"))
            | (non_overlapping >= 0x80)
        ).sum(axis=1)
        weighted_probs = self.network.probabilities(windows) * letter_counts[:, None]
        totals = np.add.reduceat(weighted_probs, lengths_to_offsets(window_counts)[:-1])
        return totals / totals.sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``(lang_pred, score)`` for each text. Texts must be non-null."""
        label_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letter.any():
            probs = self._shares(texts.filter(has_letter))
            label_indices[has_letter], scores[has_letter] = probs.argmax(
                axis=1
            ), probs.max(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_indices)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])


def _collect_training_sample(labelled: DataFrame, max_examples: int) -> pa.Table:
    """Collect one excerpt from each of up to ``max_examples`` texts, with equal language quotas."""
    eligible = labelled.filter(col("lang").isNotNull() & col("text").rlike(_LETTER))
    eligible = eligible.select(col("lang").cast("string"), "text")
    counts = eligible.groupBy("lang").count().limit(max_examples + 1).collect()
    if len(counts) > max_examples:
        raise JobError(f"{max_examples} examples cannot cover all values of lang")
    quota = max_examples // max(1, len(counts))

    # Downsample by hash to about twice the quota before shuffling.
    bucket = pmod(xxhash64("text"), lit(_SAMPLING_BUCKETS))
    sample_rate = map_lookup(
        "lang", {lang: 2 * quota / n_rows for lang, n_rows in counts}, "double"
    )
    max_start = greatest(octet_length("text") - EXCERPT_BYTES + 1, lit(1))
    start = pmod(F.hash("text"), max_start) + 1
    excerpt = substring(col("text").cast("binary"), start, EXCERPT_BYTES)
    candidates = eligible.filter(bucket < sample_rate * _SAMPLING_BUCKETS).select(
        "lang", bucket, excerpt
    )
    candidates = candidates.toDF("lang", "lot", "excerpt").distinct()
    sample = top_n_per_key(
        candidates, ["lang"], ["lot", "excerpt"], quota, "place"
    ).toArrow()
    return sample.sort_by([("lang", "ascending"), ("place", "ascending")])


def fit_language_model(
    labelled: DataFrame,
    max_examples: int = 8000,
    design: NetworkConfig = NetworkConfig(),
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, ignoring rows with no label or no letters.

    At most ``max_examples`` excerpts of ``EXCERPT_BYTES`` each are collected. Sampling is based on
    content, so row order does not matter and duplicate texts count once.
    """
    sample = _collect_training_sample(labelled, max_examples)
    if not len(sample):
        return LanguageModel((), None, design)
    labels = sample["lang"].combine_chunks().dictionary_encode()
    data, offsets = flatten_bytes(sample["excerpt"].combine_chunks())
    network = train(data, offsets, labels.indices.to_numpy(), design)
    return LanguageModel(tuple(labels.dictionary.to_pylist()), network, design)


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    return_type = "lang_pred string, score double"
    return apply_arrow_udf(
        docs.sparkSession, text_or_empty(), model.predict, return_type
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score``, the weighted mean probability across windows.

    Prediction uses the full ``text`` and no other column. A text that is null or has no letters
    gets ``und`` with score 0, as does every text if the model has no languages. Ties go to the
    first language by name. See ``documents`` for the handling of duplicate rows, extra columns
    and empty tables.
    """
    working_df = add_working_columns(docs, found=_predict_language(docs, model))
    return restore_columns(
        working_df, docs, lang_pred="found.lang_pred", score="found.score"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages. A model without languages cannot
    classify anything, so only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(_LETTER))
    prediction = _predict_language(docs, model)
    allowed_languages = list(model.languages if languages is None else languages)
    return docs.filter(
        prediction.lang_pred.isin(allowed_languages) & (prediction.score >= min_score)
    )
