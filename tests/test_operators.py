"""Test the generic operators against brute-force results on skewed data."""

import random
import statistics
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from duesight.operators import selection
from duesight.operators.components import connected_components
from duesight.operators.ordered import (
    as_of_join,
    exact_median,
    greatest_before,
    sum_preceding,
    with_row_number,
)
from duesight.operators.reshape import fill_missing_periods, repeat_rows
from duesight.operators.skew import find_hot_keys, salted_lookup_join
from duesight.sources.tables import RawTables
from tests.support import day, values


def make_dataframe(spark, **columns):
    return spark.createDataFrame(
        pa.table({name: list(column) for name, column in columns.items()})
    )


def generate_skewed_keys(rng, count, num_keys=300):
    return [
        rng.choice(
            ["hot", "hot", None, *(f"k{rng.randrange(num_keys)}" for _ in range(3))]
        )
        for _ in range(count)
    ]


def largest_task_share(df):
    partition_sizes = Counter(
        df.select(spark_partition_id().alias("task"), "*").toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_join_distributes_hot_key_and_preserves_rows(spark, null_safe):
    keys = generate_skewed_keys(random.Random(1), 6000)
    lookup = {"hot": 1, None: 2, **{f"k{i}": i for i in range(200)}}
    joined_df = salted_lookup_join(
        make_dataframe(spark, key=keys, number=range(len(keys))),
        make_dataframe(spark, key=lookup, value=lookup.values()),
        ["key"],
        ["number"],
        null_safe=null_safe,
    )
    expected = [
        (row_id, lookup.get(key) if key or null_safe else None)
        for row_id, key in enumerate(keys)
    ]
    assert values(joined_df, "number", "value") == expected
    assert largest_task_share(joined_df) < 0.2


def test_small_input_is_not_scanned_for_hot_keys(spark, odd_dir):
    assert not find_hot_keys(RawTables(spark, odd_dir)["calls"], ["account_id"])


@pytest.mark.usefixtures("as_if_large")
def test_as_of_join_matches_brute_force(spark):
    rng = random.Random(2)

    def generate_times(count):
        return [
            rng.choice([50, 50, None, rng.randrange(100), rng.randrange(100)])
            for _ in range(count)
        ]

    probes = {
        "key": generate_skewed_keys(rng, 900),
        "at": generate_times(900),
        "number": range(900),
    }
    weights = [rng.randrange(1000) for _ in range(1500)]
    events = {
        "key": generate_skewed_keys(rng, 1500),
        "at": generate_times(1500),
        "most": weights,
        "summed": weights,
    }
    aggs = [greatest_before("most"), sum_preceding("summed")]
    joined_df = as_of_join(
        make_dataframe(spark, **probes),
        make_dataframe(spark, **events),
        ["key"],
        "at",
        aggs,
    )

    expected = []
    for key, ts, row_id in zip(*probes.values()):
        matches = [
            w
            for k, t, w, _ in zip(*events.values())
            if None not in (key, ts, t) and k == key and t <= ts
        ]
        expected.append(
            (row_id, max(matches), sum(matches)) if matches else (row_id, None, None)
        )
    assert values(joined_df, "number", "most", "summed") == expected
    assert largest_task_share(joined_df) < 0.2


@pytest.mark.usefixtures("as_if_large")
def test_row_numbers_are_contiguous_across_segments(spark):
    rng = random.Random(3)
    scores = [rng.choice([0.5, rng.random()]) for _ in range(2000)]
    ranked_df = with_row_number(
        make_dataframe(spark, score=scores, id=range(2000)),
        [desc("score"), "id"],
        "place",
    )
    sorted_ids = sorted(range(2000), key=lambda row_id: (-scores[row_id], row_id))
    assert values(ranked_df, "place", "id") == list(enumerate(sorted_ids, start=1))


@pytest.mark.usefixtures("as_if_large")
def test_median_is_exact(spark):
    rng = random.Random(4)
    groups = {
        "even": [rng.random() for _ in range(1000)],
        "odd": [rng.random() for _ in range(501)],
        "one": [7.0],
        "split": [1.0] * 300 + [4.0] * 300,
        "tied": [float(rng.randrange(5)) for _ in range(400)],
    }
    rows = [(name, value) for name, group in groups.items() for value in [*group, None]]
    medians_df = exact_median(
        make_dataframe(spark, **dict(zip(("name", "value"), zip(*rows)))),
        ["name"],
        "value",
        "median",
    )
    assert values(medians_df) == [
        (name, statistics.median(group)) for name, group in groups.items()
    ]


@pytest.mark.parametrize("edges_per_chunk", [1, 1_000_000])
def test_connected_components_handles_chain_and_star_graphs(
    spark, configure, edges_per_chunk
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    nodes = random.Random(5).sample(range(10_000), 160)
    chain, star = nodes[:60], nodes[60:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        (star[1], star[0]),
        (-1, -1),
        (-2, None),
    ]
    roots_df = connected_components(
        make_dataframe(spark, **dict(zip("ab", zip(*edges)))), edges_per_chunk
    )
    assert values(roots_df) == sorted(
        (node, min(comp))
        for comp in (chain, star)
        for node in comp
        if node != min(comp)
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("filter_words", [2, selection.FILTER_WORDS])
def test_semi_and_anti_joins_are_exact_with_saturated_bloom_filter(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(selection, "FILTER_WORDS", filter_words)
    df = make_dataframe(spark, key=[None, *range(1000)])
    keys_df = make_dataframe(spark, key=[None, None, 5000, *range(100), *range(100)])
    assert values(selection.semi_join(df, keys_df, ["key"], ["key"])) == [
        (key,) for key in (None, *range(100))
    ]
    assert values(selection.anti_join(df, keys_df, ["key"])) == [
        (key,) for key in range(100, 1000)
    ]
    assert (selection.prefilter_by_keys(df, keys_df, ["key"]).count() == 101) == (
        filter_words > 2
    )


def test_repeat_rows_distributes_large_counts_across_partitions(spark):
    repeated_df = repeat_rows(
        make_dataframe(spark, name=["many", "one"], times=[5003, 1]), "times", chunk=50
    )
    assert Counter(values(repeated_df)) == {("many",): 5003, ("one",): 1}
    assert largest_task_share(repeated_df) < 0.3


def test_fills_missing_periods_across_year_boundary(spark):
    monthly_df = make_dataframe(
        spark, month=[day("2026-02-01"), day("2025-11-01")], figure=[2, 1]
    )
    assert [
        value for _, value in values(fill_missing_periods(monthly_df, "month"))
    ] == [1, None, None, 2]
