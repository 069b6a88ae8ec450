"""Tests for source mixing, checked against hand-computed targets and weighted sampling probabilities."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from duesight.llm.mixing import assign_round_robin_weights, mix_sources, expand_epochs
from duesight.llm.queries import source_mixture, build_standard_mix
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    prose,
    table,
    with_clashing_columns,
)
from tests.support import sample_dir, values


def test_assigns_weights_round_robin_in_code_point_order(spark):
    docs = table(
        spark, [(0, "", "", source) for source in ("b", None, "B", "😀", "￿", "b")]
    )
    assert dict(values(assign_round_robin_weights(docs, (3, 1, 2)))) == {
        "B": 3,
        "b": 1,
        "￿": 2,
        "😀": 3,
        None: 1,
    }


@pytest.mark.usefixtures("as_if_large")
def test_redistributes_excess_budget_from_capped_sources(spark):
    # Weights 3, 1, 2 split the 1,500-word budget into 750, 250, 500. Source a is capped at 200, and its excess pushes
    # the null source past its cap of 600, so b gets the remaining 700: one full epoch plus ten documents.
    sources = ["a"] * 10 + ["b"] * 60 + [None] * 30
    docs = table(
        spark,
        [
            (doc_id, prose(doc_id, 10), None, source)
            for doc_id, source in enumerate(sources)
        ],
    )
    mixed_df = build_standard_mix(with_clashing_columns(docs))
    assert Counter(
        values(mixed_df, "source", "source_size", "target", "copies", "taken")
    ) == {
        ("a", 100, 200.0, 2, 20): 10,
        ("b", 600, 700.0, 2, 20): 10,
        ("b", 600, 700.0, 1, 10): 50,
        (None, 300, 600.0, 2, 20): 30,
    }
    assert Counter(values(expand_epochs(mixed_df), "epoch")) == {(1,): 100, (2,): 50}
    assert values(
        build_standard_mix(docs.repartition(3)), "doc_id", "copies"
    ) == values(mixed_df, "doc_id", "copies")
    assert_extra_columns_preserved(mixed_df, "size", "copies")


def test_sampling_probability_is_proportional_to_quality(spark):
    # Sample one of the two documents in each source. Their quality scores are 1 and 3.
    docs = spark.range(4_000).select(
        col("id").alias("doc_id"), expr("id DIV 2").alias("source")
    )
    is_high_quality = col("doc_id") % 2
    mixed_df = mix_sources(
        docs,
        docs.select("source", lit(1).alias("weight")),
        0.5,
        1,
        lit(1),
        1 + 2 * is_high_quality,
    )
    n_sampled, n_high_quality = mixed_df.agg(
        F.sum("copies"), F.sum(col("copies") * is_high_quality)
    ).first()
    assert n_sampled == 2_000 and n_high_quality / n_sampled == pytest.approx(
        0.75, abs=0.03
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (0, None, None, "a"),
        (1, " ", None, "empty"),
        (2, "no weight", None, "unlisted"),
    ]
    rows += [(None, prose(1, 100_000), None, "a")] * 2
    weights = spark.sql(
        "VALUES ('a', -1), ('a', 2), ('empty', 1), ('absent', 5) AS weights(source, weight)"
    )
    mixed_df = mix_sources(table(spark, rows), weights, scale=3, quality=lit(None))
    assert values(mixed_df, "doc_id", "size", "target", "copies") == [
        *[(None, 100_000, 400_000.0, 2)] * 2,
        (0, 0, 400_000.0, 0),
        (1, 0, 0.0, 0),
        (2, 2, 0.0, 0),
    ]


def test_sample_sources_are_within_half_a_document_of_target_size(spark):
    agg_exprs = [
        F.max("source_size"),
        F.max("target"),
        F.sum("taken"),
        F.max("size"),
        F.max("copies"),
    ]
    stats = values(
        source_mixture(spark, sample_dir("sf0.01")).groupBy("source").agg(*agg_exprs)
    )
    assert sum(row[2] for row in stats) == pytest.approx(
        1.5 * sum(row[1] for row in stats)
    )
    assert all(
        abs(sampled - target) <= size / 2 and copies <= 2
        for _, _, target, sampled, size, copies in stats
    )


def test_handles_empty_input(spark):
    assert build_standard_mix(table(spark, [])).count() == 0
