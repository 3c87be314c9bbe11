"""Tests for deleted interpolation against in-memory n-gram counts and reference expectation-maximisation."""

import math
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from shelflake.llm import language_model, ngram_counts
from tests.llm.brute_force import TrigramModel
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted_by_doc_id


def generate_markov_text(rng: Random) -> str:
    """Generate text in which most words are determined by the previous one or two words."""
    token_ids = [rng.randrange(5), rng.randrange(40)]
    for _ in range(rng.randrange(60)):
        token_ids.append(
            rng.choice(
                [token_ids[-1] + 1, token_ids[-1] * token_ids[-2], rng.randrange(40)]
            )
            % 40
        )
    return " ".join(rng.choice("wW") + str(token_id) for token_id in token_ids)


def compute_deleted_interpolation_weights(
    model: TrigramModel, texts: list
) -> dict[tuple, np.ndarray]:
    estimates_by_bucket = defaultdict(list)
    weights = {}
    for text in texts:
        for bucket, estimates in model.estimates(text, deleted=True):
            estimates_by_bucket[bucket].append(estimates)
    for bucket, estimates in estimates_by_bucket.items():
        estimates = np.array(estimates)
        bucket_weights = np.ones(bucket[0] + 1)
        for _ in range(500):
            weighted_probs = estimates * bucket_weights
            bucket_weights = (
                weighted_probs / weighted_probs.sum(axis=1, keepdims=True)
            ).sum(axis=0) + 1 / len(bucket_weights)
        weights[bucket] = bucket_weights / bucket_weights.sum()
    return weights


def test_scores_match_reference_model_and_beat_unigram_baseline_on_held_out_texts(
    spark, monkeypatch
):
    monkeypatch.setattr(ngram_counts, "TEXT_BYTES_PER_BLOCK", 2_000)
    rng = Random(1)
    texts = [
        "words never seen w1",
        *EDGE_CASE_TEXTS,
        *(generate_markov_text(rng) for _ in range(391)),
        "w1 w2 w3 " * 20_000,
    ]
    training_texts = [text for doc_id, text in enumerate(texts) if doc_id % 5]
    model = TrigramModel(training_texts)
    weights = compute_deleted_interpolation_weights(model, training_texts)
    train_tokens = model.contexts[()]

    results = collect_sorted_by_doc_id(
        language_model.score(documents(spark, texts), col("doc_id") % 5 > 0)
    )
    for row, text in zip(results, texts, strict=True):
        counts = [model.ngrams[trigram[2:]] for trigram in model.of(text)]
        unigram_score = sum(
            math.log10((count + 0.1) / (train_tokens + 0.1 * (model.vocabulary + 1)))
            for count in counts
        )
        interpolated_score = sum(
            math.log10(weights[bucket] @ estimates)
            for bucket, estimates in model.estimates(text, deleted=False)
        )
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (
            len(counts),
            np.count_nonzero(counts),
            train_tokens,
        )
        assert (row["unigram_score"], row["score"]) == (
            pytest.approx(unigram_score),
            pytest.approx(interpolated_score, rel=0.01),
        )
    held_out = [row for row in results[1:-1] if not row["training"]]
    assert sum(row["score"] for row in held_out) > 0.9 * sum(
        row["unigram_score"] for row in held_out
    )


def test_all_tokens_are_unknown_when_training_set_is_empty(spark):
    scores_df = language_model.score(
        documents(spark, ["a b", None]), lit(None).cast("boolean"), order=2
    )
    assert sorted(scores_df.collect()) == [
        (0, False, 3, 0, 0, 0, 0),
        (1, False, 1, 0, 0, 0, 0),
    ]


def test_expectation_maximisation_recovers_mixture_weights():
    components = np.array([[0.7, 0.2, 0.1], [0.1, 0.3, 0.6]])
    counts = 1e6 * np.array([0.25, 0.75]) @ components
    np.testing.assert_allclose(
        language_model.expectation_maximisation(components, counts),
        [0.25, 0.75],
        atol=1e-4,
    )
