"""Corpus test helpers: synthetic text, edge-case rows and DuckDB reference queries over the sample tables."""

import random
import re
import string
import zlib
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from duesight.check_sql import build_sql_statement
from tests.support import assert_same_rows

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Synthetic languages, each with a distinct set of syllables.
SYLLABLES = {
    "aa": "ka lo mi ta ren su po ne di va".split(),
    "bb": "ström ük tz ach ei pf ung sch ör ver".split(),
    "cc": "жа ни ко ву ст ля ор ме ды пи".split(),
}
# Names that collide with the operators' output or temporary columns.
CLASHING_COLUMNS = (
    "score kept size rule host license n_words n_chars component bucket weight draw page features copies "
    "_record _entry _salt _word _bits _prediction _right_doc_id _right_source _right_url"
).split() + ["odd.name"]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(seed: int, n_words: int = 120, language: str = "aa") -> str:
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace ``n_edits`` randomly chosen words in ``text`` with unique tokens."""
    tokens = text.split()
    for position in random.Random(seed).sample(range(len(tokens)), n_edits):
        tokens[position] = f"edit{seed}x{position}"
    return " ".join(tokens)


def words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Tokenize ``text`` into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").translate(_LOWER))


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: pa.Schema = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame with ``schema``, filling omitted trailing columns with nulls."""
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return table(spark, enumerate(texts))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add any ``CLASHING_COLUMNS`` missing from ``df``, set to the literal "extra"."""
    return df.withColumns(
        {name: lit("extra") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def assert_extra_columns_preserved(result: DataFrame, *replaced: str) -> None:
    """Assert that column names are unique and that all extra columns except ``replaced`` are unchanged."""
    assert len(set(result.columns)) == len(result.columns)
    rows = result.toArrow().to_pylist()
    assert rows and all(
        row[name] == "extra"
        for row in rows
        for name in CLASHING_COLUMNS
        if name not in replaced
    )


def assert_no_python_or_cross_join(result: DataFrame) -> None:
    """Assert that the physical plan has no Python evaluation, Cartesian product or nested loop join."""
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search(
        "EvalPython|InArrow|InPandas|ExistingRDD|CartesianProduct|NestedLoopJoin", plan
    )


def assert_matches_reference_sql(
    result: DataFrame, query_name: str, data_dir: str
) -> None:
    """Assert that ``result`` matches the named DuckDB reference query on every column the query returns."""
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for view in ("documents", "benchmark", "pages"):
            connection.execute(
                f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{data_dir}/{view}.parquet')"
            )
        expected = pa.table(connection.sql(build_sql_statement(query_name)))
    assert_same_rows(result.select(*expected.column_names), expected)
