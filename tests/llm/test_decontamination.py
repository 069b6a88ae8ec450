"""Tests for decontamination, checked against a brute-force comparison of all document and benchmark item offsets."""

import random
from os.path import commonprefix

import pyarrow as pa
import pytest

from duesight.llm.decontamination import drop_contaminated, find_contamination
from duesight.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    assert_matches_reference_sql,
    documents,
    prose,
    table,
    with_clashing_columns,
)
from tests.support import index_by_key, sample_dir, values

ITEM_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def test_sample_contamination_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    assert_matches_reference_sql(
        benchmark_contamination(spark, data_dir), "benchmark_hits", data_dir
    )


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_bytes": 300, "block_bytes": 100}], ids=["whole", "in_pieces"]
)
def test_hits_and_longest_matches_agree_with_brute_force(spark, sizes):
    rng = random.Random(1)
    texts = [rng.choices("abc", k=rng.randrange(40)) for _ in range(60)]
    items = [
        rng.choices("abcd", [5, 5, 5, 1], k=length)
        for length in (0, 4, 5, 6, *range(9, 18))
    ]
    benchmark = table(spark, enumerate(map(" ".join, items)), ITEM_SCHEMA)
    results = index_by_key(
        find_contamination(
            documents(spark, map(", ".join, texts)), benchmark, window=6, **sizes
        ),
        "doc_id",
    )
    for doc_id, text in enumerate(texts):
        matches = [
            (length, start, str(item_id))
            for item_id, item in enumerate(items)
            for start in range(len(text))
            for offset in range(len(item))
            if (length := len(commonprefix([text[start:], item[offset:]])))
        ]
        hits = [
            (length, start, item)
            for length, start, item in matches
            if length >= min(6, len(items[int(item)]))
        ]
        row, longest = results[doc_id], results[doc_id]["longest_match"]
        covered = {
            (item, pos)
            for length, start, item in hits
            for pos in range(start, start + length)
        }
        assert {
            (p["item_id"], pos)
            for p in row["passages"]
            for pos in range(p["start"], p["end"])
        } == covered
        assert (row["n_words"], row["n_hit"]) == (
            len(text),
            len({pos for _, pos in covered}),
        )
        assert row["item_ids"] == sorted({item for item, _ in covered})
        assert (longest is None) == (not matches)
        if matches:
            length, start = longest["length"], longest["start"]
            assert (-length, start) == min(
                (-length, start) for length, start, _ in matches
            )
            assert (
                items[int(longest["item_id"])][longest["item_start"] :][:length]
                == text[start : start + length]
            )


@pytest.mark.usefixtures("as_if_large")
def test_drops_documents_at_exact_threshold_and_handles_edge_cases(spark):
    item = prose(1, 13)
    rows = [
        (0, f"{prose(2, 247)} {item.upper()}"),
        (1, f"{prose(2, 248)} {item}"),
        (2, item.rsplit(" ", 1)[0]),
        (3, item.rsplit(" ", 1)[1]),
        (4, "again " * 300_000),
        (None, item),
        *[(5, None), (6, "")] * 2,
    ]
    benchmark = table(
        spark,
        [(1, item), (1, item), (2, None), (3, "?!"), (None, "again " * 40)],
        ITEM_SCHEMA,
    )
    clean_df = drop_contaminated(with_clashing_columns(table(spark, rows)), benchmark)
    assert values(clean_df, "doc_id") == [(doc_id,) for doc_id in (1, 2, 3, 5, 5, 6, 6)]
    assert_extra_columns_preserved(clean_df)


def test_match_shorter_than_window_is_reported_but_not_counted_as_hit(spark):
    item = prose(1, 20).split()
    docs = documents(spark, [" ".join(["0", *item[3:15], "0"]), "0"])
    results = index_by_key(
        find_contamination(docs, table(spark, [(7, " ".join(item))], ITEM_SCHEMA)),
        "doc_id",
    )
    assert results[0]["longest_match"] == {
        "length": 12,
        "start": 1,
        "item_id": "7",
        "item_start": 3,
    }
    assert (
        results[0]["n_hit"],
        results[0]["contaminated"],
        results[1]["longest_match"],
    ) == (0, False, None)


def test_handles_empty_inputs(spark):
    result_df = find_contamination(
        documents(spark, ["two words", None]), table(spark, [], ITEM_SCHEMA)
    )
    assert values(result_df) == [
        (0, 2, 0, [], False, [], None),
        (1, 0, 0, [], False, [], None),
    ]
    assert (
        find_contamination(
            documents(spark, []), table(spark, [(1, "word")], ITEM_SCHEMA)
        ).count()
        == 0
    )
