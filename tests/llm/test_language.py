"""Tests for language identification, checked against held-out documents and a pure-Python naive Bayes reference."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from duesight.llm.language import (
    NgramHashing,
    identify_language,
    filter_by_language,
    train_language_id,
)
from duesight.llm.queries import document_languages, read_table
from tests.llm.corpus import (
    SYLLABLES,
    assert_extra_columns_preserved,
    documents,
    prose,
    table,
    with_clashing_columns,
)
from tests.support import sample_dir, values


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, prose(seed, language=language), language)
        for language in SYLLABLES
        for seed in range(5)
    ]
    return train_language_id(
        table(spark, [*rows, (8, None, "dd"), (9, "123", "dd"), (None, prose(9), None)])
    )


def test_accuracy_on_held_out_documents(spark):
    data_dir = sample_dir("sf0.001")
    docs = read_table(spark, data_dir, "documents")
    held_out_df = (
        document_languages(spark, data_dir).filter("held_out").join(docs, "doc_id")
    )
    count, accuracy = held_out_df.agg(
        F.count("*"), avg((col("lang_pred") == col("lang")).cast("int"))
    ).first()
    assert count > 20 and accuracy > 0.97


def test_score_matches_naive_bayes_posterior(spark):
    def count_ngrams(text):
        return Counter(
            text[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(text) - n + 1)
        )

    counts = {
        "x": count_ngrams(" abab ") + count_ngrams(" ab ba "),
        "y": count_ngrams(" bbä "),
    }
    vocabulary = counts["x"] + counts["y"]

    def joint_probability(language, prior):
        total = counts[language].total() + 0.1 * len(vocabulary)
        known_ngrams = (
            ngram for ngram in count_ngrams(" bb q ").elements() if ngram in vocabulary
        )
        return prior * math.prod(
            (counts[language][ngram] + 0.1) / total for ngram in known_ngrams
        )

    trained_model = train_language_id(
        table(spark, [(0, "abab", "x"), (1, "AB, ba!", "x"), (2, "bbÄ", "y")])
    )
    posterior = joint_probability("y", 1 / 3) / (
        joint_probability("x", 2 / 3) + joint_probability("y", 1 / 3)
    )
    predictions_df = identify_language(documents(spark, ["bb q"]), trained_model)
    assert values(predictions_df, "lang_pred", "score") == [
        ("y", pytest.approx(posterior))
    ]


def test_handles_edge_case_rows(spark, model):
    multilingual_text = prose(1, 2_000, "aa") + " " + prose(2, 100_000, "cc")
    rows = [
        (0, None),
        (1, ""),
        (2, "12 + 3 = 😀"),
        (3, multilingual_text),
        *[(None, prose(7, 9, "bb"))] * 2,
    ]
    docs = with_clashing_columns(table(spark, rows))
    predictions_df = identify_language(docs, model)
    assert model.languages == ("aa", "bb", "cc")
    assert values(predictions_df, "doc_id", "lang_pred", "score") == [
        *[(None, "bb", 1.0)] * 2,
        *[(doc_id, "und", 0.0) for doc_id in range(3)],
        (3, "cc", 1.0),
    ]
    assert_extra_columns_preserved(predictions_df, "score")
    filtered_df = filter_by_language(docs, model, languages=["bb"])
    assert filtered_df.columns == docs.columns and values(filtered_df, "doc_id") == [
        (None,),
        (None,),
    ]


def test_breaks_ties_alphabetically(spark):
    tied_model = train_language_id(table(spark, [(0, "same", "y"), (1, "same", "x")]))
    assert values(
        identify_language(documents(spark, ["same"]), tied_model), "lang_pred", "score"
    ) == [("x", 0.5)]


def test_handles_empty_inputs(spark, model):
    untrained_model = train_language_id(documents(spark, []))
    docs = documents(spark, ["words", "42", None])
    assert identify_language(documents(spark, []), model).count() == 0
    assert set(
        values(identify_language(docs, untrained_model), "lang_pred", "score")
    ) == {("und", 0.0)}
    assert values(filter_by_language(docs, untrained_model), "text") == [("words",)]


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="too many"):
        train_language_id(
            table(spark, [(0, "a", "x"), (1, "b", "y")]), NgramHashing(bits=26)
        )
