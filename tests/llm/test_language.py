from __future__ import annotations

import numpy as np
import pytest

from rosterbridge.errors import JobError
from rosterbridge.llm.byte_network import ByteNetwork, NetworkConfig, train
from rosterbridge.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language,
)
from tests.llm import plain
from tests.support import create_df, rows, values

# Synthetic languages with disjoint alphabets.
ALPHABETS = {"aa": "abcdef", "bb": "uvwxyz", "gg": "αβγδεζ"}
FAST_DESIGN = NetworkConfig(steps=120)


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [
        (plain.generate_text(n, 60, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for n in range(40)
    ]
    edge_cases = [
        (None, "zz"),
        ("12 34", "zz"),
        ("unlabelled", None),
        *[texts[0]] * 100,
    ]
    return create_df(spark, "text string, lang string", texts + edge_cases)


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, design=FAST_DESIGN)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    windows = rng.integers(97, 110, (6, 20), np.uint8)
    labels = np.arange(6) % 3
    config = NetworkConfig(window=16, filters_per_width=2, steps=0)
    untrained = train(windows.ravel(), np.arange(7) * 20, labels, config)
    network = ByteNetwork(*(weights.astype(np.float64) for weights in untrained))

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()

    for weights, gradient in zip(network, network.gradients(windows, labels)):
        step = 1e-7 * rng.normal(size=weights.shape)
        loss_before = compute_loss()
        weights += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_prediction_uses_full_text(model, docs_of):
    def generate_mixed_text(n_aa_words: int, n_bb_words: int) -> str:
        return plain.generate_text(
            "x", n_aa_words, ALPHABETS["aa"]
        ) + plain.generate_text("y", n_bb_words, ALPHABETS["bb"])

    docs = docs_of(
        [
            (1, generate_mixed_text(20_000, 180_000)),
            (2, generate_mixed_text(300, 200)),
            (3, "βαζδε γαδεβ"),
        ]
    )
    assert rows(identify_language(docs, model), "doc_id", "lang_pred", "score") == [
        (1, "bb", pytest.approx(0.9, abs=0.03)),
        (2, "aa", pytest.approx(0.6, abs=0.05)),
        (3, "gg", pytest.approx(1.0, abs=0.1)),
    ]
    assert values(
        filter_by_language(docs, model, ["aa", "bb"], min_score=0.8), "doc_id"
    ) == [1]


def test_training_sample_is_bounded_and_independent_of_row_order(labelled):
    model_a, model_b = (
        fit_language_model(labelled.repartition(n), 30, NetworkConfig(steps=3))
        for n in (1, 5)
    )
    assert model_a.languages == ("aa", "bb", "gg")
    assert all(map(np.array_equal, model_a.network, model_b.network))
    with pytest.raises(JobError):
        fit_language_model(labelled, max_examples=2)


def test_handles_edge_case_rows(model, docs_of):
    docs = plain.with_conflicting_columns(
        docs_of([*plain.EDGE_CASE_DOCS, (0, "12 + 3 = € …")])
    )
    predictions_df = identify_language(docs, model)
    assert rows(predictions_df.filter("lang_pred = 'und'"), "doc_id", "score") == [
        (n, 0) for n in range(4)
    ]
    assert predictions_df.count() == 9 and plain.conflicting_columns_preserved(
        predictions_df
    )
    assert values(filter_by_language(docs, model, min_score=0), "doc_id") == [
        None,
        4,
        4,
        5,
        5,
    ]
    assert identify_language(docs_of([]), model).isEmpty()


def test_untrained_model_rejects_only_texts_without_letters(labelled, docs_of):
    untrained_model = fit_language_model(labelled.limit(0))
    docs = docs_of(plain.EDGE_CASE_DOCS)
    assert set(
        rows(identify_language(docs, untrained_model), "lang_pred", "score")
    ) == {("und", 0)}
    assert values(filter_by_language(docs, untrained_model), "doc_id") == [
        None,
        4,
        4,
        5,
        5,
    ]
