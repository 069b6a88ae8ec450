"""Tests for near-duplicate clustering, checked against exact Jaccard similarity for all pairs of shingle sets."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from duesight.llm.minhash import MinHash
from duesight.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from duesight.llm.queries import near_duplicate_classes
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    assert_matches_reference_sql,
    documents,
    replace_random_words,
    prose,
    table,
    with_clashing_columns,
    words,
)
from tests.support import sample_dir, values


def brute_force_clusters(texts, shingle_size=5):
    shingles = [
        {
            tuple(w[i : i + shingle_size])
            for i in range(max(len(w) - shingle_size + 1, bool(w)))
        }
        for w in map(words, texts)
    ]
    component = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if shingles[i] and 100 * len(shingles[i] & shingles[j]) >= 80 * len(
            shingles[i] | shingles[j]
        ):
            low, high = sorted([component[i], component[j]])
            component = [low if label == high else label for label in component]
    return [
        (i, len(shingles[i]), component[i], component[i] == i)
        for i in range(len(texts))
    ]


def test_sample_clusters_match_reference_sql(spark):
    data_dir = sample_dir("sf0.001")
    assert_matches_reference_sql(
        near_duplicate_classes(spark, data_dir), "near_duplicate_classes", data_dir
    )


@pytest.mark.usefixtures("as_if_large")
def test_handles_large_clusters_transitive_matches_and_shared_passages(spark):
    base = prose(1, 150)
    passage = prose(2, 90)
    tokens = prose(3, 400).split()
    texts = [replace_random_words(base, 1 + seed % 5, seed) for seed in range(80)] + [
        base
    ] * 40
    texts += [f"{passage} {prose(seed, 5 + seed % 40)}" for seed in range(100, 160)]
    texts += [" ".join(tokens[start : start + 100]) for start in range(0, 300, 8)]
    assert values(
        find_near_duplicates(documents(spark, texts), block_weight=25_000)
    ) == brute_force_clusters(texts)


@pytest.mark.parametrize("block_weight", [1_500, 500_000])
def test_finds_duplicates_that_do_not_match_bucket_representative(spark, block_weight):
    # All texts hash to the same LSH buckets, and the first member is not a near-duplicate of any other.
    class SingleBucketMinHash(MinHash):
        def signatures(self, sets):
            return np.zeros((len(sets), self.n_hashes), "<u2")

    texts = [prose(0)] + [
        replace_random_words(prose(group), 1, seed)
        for group in (1, 2, 3)
        for seed in range(group + 1)
    ]
    clusters_df = find_near_duplicates(
        documents(spark, texts),
        SingleBucketMinHash(miss_probability=0.5),
        block_weight=block_weight,
    )
    assert values(clusters_df) == brute_force_clusters(texts)
    assert (
        sum(is_representative for *_, is_representative in brute_force_clusters(texts))
        == 4
    )


def test_handles_edge_case_texts_and_exact_threshold(spark):
    tokens_a = prose(4, 104).split()
    long_text = prose(5, 150_000)
    tokens_b = prose(6, 104).split()
    texts = [
        None,
        "",
        " \n",
        None,
        "one",
        "ONE",
        "one two",
        "É",
        "é",
        "a " * 900,
        "a " * 7,
        long_text,
        replace_random_words(long_text, 50, 1),
    ]
    texts += [
        " ".join(tokens)
        for tokens in (tokens_a, tokens_a[:84], tokens_b, tokens_b[:83])
    ]
    actual = values(find_near_duplicates(documents(spark, texts)))
    assert actual == brute_force_clusters(texts)
    assert [is_representative for *_, is_representative in actual[-4:]] == [
        True,
        False,
        True,
        True,
    ]


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = prose(1)
    rows = [
        (5, text),
        (3, replace_random_words(text, 1, 0)),
        (7, prose(2)),
        (7, prose(2)),
        (None, text),
        (8, None),
        (9, None),
    ]
    deduplicated_df = drop_near_duplicates(with_clashing_columns(table(spark, rows)))
    assert values(deduplicated_df, "doc_id") == [(None,), (3,), (7,), (8,), (9,)]
    assert_extra_columns_preserved(deduplicated_df)


def test_handles_empty_input(spark):
    assert values(find_near_duplicates(documents(spark, []))) == []


def test_posterior_matches_beta_tail_probability():
    similarity = (np.arange(100_000) + 0.5) / 100_000
    density = similarity**20 * (1 - similarity) ** 12
    assert MinHash().chance_of_link(20, 32) == pytest.approx(
        density[similarity > 0.8].sum() / density.sum()
    )


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    minhash = MinHash()
    texts = [prose(seed, 104).split() for seed in range(300)]

    def compute_signatures(n_words):
        return minhash.signatures(
            minhash.shingle_sets(pa.array([" ".join(text[:n_words]) for text in texts]))
        )

    original = compute_signatures(104)
    similar = compute_signatures(84)
    dissimilar = compute_signatures(44)
    assert (original == similar).mean() == pytest.approx(0.8, abs=0.01)
    assert minhash.share_a_band(original, similar, minhash.bands).all()
    assert len(minhash.plausible(original, similar)) == 300
    assert len(minhash.plausible(original, dissimilar)) == 0
