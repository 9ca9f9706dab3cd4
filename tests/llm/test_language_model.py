"""Test the language model's counts, normalisation and held-out likelihood on synthetic text."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from basinrank.llm.language_model import LanguageModel, _tokenize
from basinrank.llm.log_bilinear import TrainingConfig
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    create_edge_case_documents,
    split_words,
)
from tests.support import collect_by_key

# Use few word units and broadcast counts so that most words exercise the rare-word code paths.
SMALL_TRAINING_CONFIG = TrainingConfig(
    word_units=20, frequent_tokens=40, shard_tokens=8000
)


def make_patterned_text(seed: int) -> str:
    """Generate a text in which each of ten marker words is followed by its paired word and then a random word."""
    rng = random.Random(seed)
    return " ".join(
        f"{(n := rng.randrange(10))}marker {n}partner {word}"
        for word in generate_words(seed, 40)
    )


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(
        documents(spark, [make_patterned_text(seed) for seed in range(300)]),
        SMALL_TRAINING_CONFIG,
    )


def test_counts_and_base_scores_for_edge_case_rows(spark):
    docs = create_edge_case_documents(spark)
    model = LanguageModel.fit(docs.filter("doc_id != 6"), SMALL_TRAINING_CONFIG)
    tokens = {
        doc_id: [*split_words(text, lower=True), None]
        for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    counts = Counter(
        token for doc_id, words in tokens.items() if doc_id != 6 for token in words
    )
    assert (model.total, model.distinct) == (counts.total(), len(counts))
    actual = collect_by_key(
        model.score(docs), "n_tokens", "n_known", "base_score", "score", key="doc_id"
    )
    assert actual.keys() == tokens.keys()
    denominator = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, words in tokens.items():
        base_score = sum(
            math.log10((counts[word] + 0.1) / denominator) for word in words
        )
        assert actual[doc_id][:3] == (
            len(words),
            sum(word in counts for word in words),
            pytest.approx(base_score, rel=1e-10),
        )
        assert -math.inf < actual[doc_id][3] < 0


def test_model_learns_word_order(spark, model):
    words = make_patterned_text(1000).split()
    scores_df = model.score(
        documents(spark, [" ".join(words), " ".join(reversed(words))])
    )
    (base_score, ordered_score), (_, reversed_score) = (
        scores_df.orderBy("doc_id").select("base_score", "score").collect()
    )
    assert ordered_score > base_score + 0.4 * len(words)
    assert reversed_score < base_score


def test_unit_and_within_class_probabilities_sum_to_one(model):
    network = model.network
    units = np.arange(len(network.log_frequencies))
    for context in ([len(units), len(units)], [515, 3]):
        log_probs = network.log_probabilities(
            np.tile(context, (len(units), 1)), units, network.log_normalisers()
        )
        assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)
    tokens, counts = (column.to_numpy() for column in model.counts.toArrow().columns)
    smoothed_totals = np.bincount(model.lexicon.look_up(tokens)[0], counts + 0.1)
    np.testing.assert_allclose(
        smoothed_totals[: len(model.class_totals)] + 0.1, model.class_totals
    )


def test_score_matches_reference_softmax_log_likelihood(spark, model):
    network = model.network
    counts = dict(model.counts.collect())
    text = f"{make_patterned_text(1001)} unheard-of"
    inputs, outputs, positions, biases = network.views(network.parameters.astype(float))
    tokens = _tokenize([text.encode()])[0]
    expected, context = 0.0, [len(biases)] * 2
    for token, unit in zip(tokens.tolist(), model.lexicon.look_up(tokens)[0].tolist()):
        weights = np.exp(
            outputs @ (inputs[context].ravel() @ positions)
            + biases
            + network.log_frequencies
        )
        within_class_prob = (
            (counts.get(token, 0) + 0.1) / model.class_totals[unit]
            if unit < len(model.class_totals)
            else 1
        )
        expected = expected + math.log10(
            weights[unit] / weights.sum() * within_class_prob
        )
        context = [unit, context[0]]
    assert model.score(documents(spark, [text])).first().score == pytest.approx(
        expected, rel=1e-5
    )


def test_model_is_independent_of_partitioning(spark, model):
    refitted_model = LanguageModel.fit(
        documents(
            spark, [make_patterned_text(seed) for seed in range(300)]
        ).repartition(5),
        SMALL_TRAINING_CONFIG,
    )
    np.testing.assert_allclose(
        refitted_model.network.parameters, model.network.parameters, atol=1e-4
    )


def test_all_tokens_are_unknown_without_training_data(spark):
    docs = documents(spark, ["two words"])
    assert LanguageModel.fit(docs.limit(0)).score(docs).first()[:4] == (
        0,
        3,
        0,
        pytest.approx(0),
    )
