"""Tests for language model scoring, checked against a pure-Python implementation of deleted interpolation."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from duesight.llm.language_model import (
    LEVELS,
    fit_weights,
    score_corpus,
    score_documents,
)
from duesight.llm.ngram_counts import count_ngrams
from duesight.llm.queries import language_model_scores
from tests.llm.corpus import (
    assert_matches_reference_sql,
    documents,
    prose,
    table,
    with_clashing_columns,
    words,
)
from tests.support import sample_dir, values

START, END = object(), object()
PHRASES = [prose(seed, 1 + seed % 4) for seed in range(150)]
TEXTS = [
    " ".join(random.Random(seed).choices(PHRASES, range(150, 0, -1), k=seed % 30))
    for seed in range(90)
]
TRAINING = TEXTS[:75]


def trigrams(text):
    tokens = [START, START, *words(text), END]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def reference_ngram_estimates(text, train_texts, vocab_size):
    """Yield each token's weight bucket and its uniform, unigram, bigram and trigram probability estimates."""
    ngrams = Counter(
        trigram[skip:]
        for doc in train_texts
        for trigram in trigrams(doc)
        for skip in range(3)
    )
    contexts = Counter(ngram[:-1] for ngram in ngrams.elements())
    for trigram in trigrams(text):
        seen = [trigram[skip:] for skip in (2, 1, 0) if contexts[trigram[skip:-1]]]
        estimates = [ngrams[ngram] / contexts[ngram[:-1]] for ngram in seen] + [0] * (
            3 - len(seen)
        )
        yield len(seen) * LEVELS + contexts[seen[-1][:-1]].bit_length(), np.array(
            [1 / (vocab_size + 1), *estimates]
        )


@pytest.fixture(scope="module")
def fitted(spark):
    docs = documents(spark, TEXTS).selectExpr(
        "doc_id AS key", "text", f"doc_id < {len(TRAINING)} AS trains"
    )
    corpus = count_ngrams(docs, 3, block_bytes=2_000)
    return corpus, fit_weights(corpus)


def test_scores_interpolate_maximum_likelihood_estimates(fitted):
    corpus, weights = fitted
    vocab_size = len({word for text in TRAINING for word in words(text)}) + 1
    expected = [
        sum(
            math.log10(weights[:, bucket] @ p)
            for bucket, p in reference_ngram_estimates(text, TRAINING, vocab_size)
        )
        for text in TEXTS
    ]
    assert [
        score for _, score in values(score_corpus(corpus, weights), "key", "score")
    ] == pytest.approx(expected)


def test_probabilities_sum_to_one(fitted):
    corpus, weights = fitted
    outcomes = {word for text in TRAINING[:9] for word in words(text)} | {"unknown", ""}
    for context in ("", PHRASES[3], "never seen"):
        pos = len(words(context))
        events = [
            list(
                reference_ngram_estimates(
                    f"{context} {word}", TRAINING[:9], len(outcomes) - 1
                )
            )[pos]
            for word in outcomes
        ]
        assert sum(
            weights[:, bucket] @ estimates for bucket, estimates in events
        ) == pytest.approx(1)


def test_weights_are_near_optimal_on_held_out_texts(fitted):
    corpus, weights = fitted
    train_folds = (TRAINING[:i] + TRAINING[i + 1 :] for i in range(len(TRAINING)))
    vocab_size = corpus.training.vocabulary
    events = [
        event
        for text, fold in zip(TRAINING, train_folds)
        for event in reference_ngram_estimates(text, fold, vocab_size)
    ]
    buckets = np.array([bucket for bucket, _ in events])
    estimates = np.array([probs for _, probs in events]).T

    def log_likelihood(mixture):
        return np.log10((mixture[:, buckets] * estimates).sum(axis=0)).mean()

    uniform = optimal = np.full_like(weights, 0.25)
    for _ in range(300):
        joint = optimal[:, buckets] * estimates
        optimal = np.array(
            [
                np.bincount(buckets, posterior, weights.shape[1])
                for posterior in joint / joint.sum(axis=0)
            ]
        )
        optimal /= np.maximum(optimal.sum(axis=0), 1e-9)
    assert (
        log_likelihood(uniform) + 0.05
        < log_likelihood(weights)
        <= log_likelihood(optimal)
        < log_likelihood(weights) + 0.01
    )


def test_sample_scores_match_reference_sql_and_beat_unigram_baseline(spark):
    data_dir = sample_dir("sf0.001")
    scores_df = language_model_scores(spark, data_dir)
    assert_matches_reference_sql(scores_df, "unigram_scores", data_dir)
    assert (
        scores_df.filter("held_out")
        .agg(F.sum("score") > F.sum("base_score"))
        .first()[0]
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "A b"),
        (0, None),
        (1, ""),
        (2, "a B"),
        (2, "a B"),
        (3, "a " * 400_000),
    ]
    scores_df = score_documents(
        with_clashing_columns(table(spark, rows)), col("doc_id") < 3, order=2
    )
    actual = values(
        scores_df, "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "score"
    )
    assert [row[:5] for row in actual] == [
        (None, True, 3, 3, 8),
        (0, False, 1, 1, 8),
        (1, False, 1, 1, 8),
        *[(2, False, 3, 3, 8)] * 2,
        (3, True, 400_001, 400_001, 8),
    ]
    assert all(-math.inf < row[5] < 0 for row in actual)


def test_handles_empty_training_set(spark):
    scores_df = score_documents(documents(spark, ["a b"]), lit(False))
    assert values(scores_df, "n_known", "base_score", "score") == [(0, 0, 0)]
    assert score_documents(documents(spark, []), lit(True)).count() == 0
