"""End-to-end pipeline tests. Each synthetic document must either be dropped by a specific stage or pass all stages."""

from collections import Counter

import pyarrow as pa

from corpus_pipeline import STAGES, run
from tests.llm.corpus import replace_random_words, prose, table, with_clashing_columns
from tests.support import values

BENCHMARK_ITEM = prose(99, 30)


def write_corpus(spark, data_dir, rows):
    docs = with_clashing_columns(table(spark, rows))
    docs.write.parquet(str(data_dir / "documents.parquet"))
    benchmark = table(
        spark,
        [(1, BENCHMARK_ITEM)],
        pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    )
    benchmark.write.parquet(str(data_dir / "benchmark.parquet"))
    return docs.columns


def test_each_stage_drops_expected_documents(spark, tmp_path):
    languages = ["aa", "bb", "aa", None] * 5
    valid_rows = [
        (n, prose(n, 200, lang or "aa"), lang, [None, "web"][n % 2])
        for n, lang in enumerate(languages)
    ]
    invalid_by_stage = {
        "language_id": [None, "", "1 2 3 " * 40],
        "quality_rules": [prose(40, 10), prose(41).replace(" ", "### ")],
        "near_dedup": [valid_rows[0][1], replace_random_words(valid_rows[2][1], 2, 0)],
        "decontamination": [f"{prose(42)} {BENCHMARK_ITEM}"],
    }
    invalid_by_id = {
        100 * step + n: text
        for step, texts in enumerate(invalid_by_stage.values(), 1)
        for n, text in enumerate(texts)
    }
    columns = write_corpus(
        spark,
        tmp_path,
        valid_rows
        + [(doc_id, text, "aa", "web") for doc_id, text in invalid_by_id.items()],
    )
    mixed_df = run(spark, str(tmp_path), str(tmp_path / "out"))

    assert [name for name, _ in STAGES] == [*invalid_by_stage, "source_mixing"]
    for step, name in enumerate(invalid_by_stage, 1):
        stage_df = spark.read.parquet(str(tmp_path / "out" / f"{name}.parquet"))
        expected_ids = [
            *range(len(valid_rows)),
            *(doc_id for doc_id in invalid_by_id if doc_id // 100 > step),
        ]
        assert stage_df.columns == columns and values(stage_df, "doc_id") == [
            (doc_id,) for doc_id in expected_ids
        ]
    assert Counter(values(mixed_df, "source", "epoch")) == {
        ("web", 1): 10,
        ("web", 2): 10,
        (None, 1): 10,
    }


def test_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert run(spark, str(tmp_path)).count() == 0
