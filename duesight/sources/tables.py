"""Readers for the raw feeds in a data directory and the tables in a stored golden layer."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from duesight.sources.csv_files import (
    CsvSource,
    SourceError,
    read_source,
    cast_to_schema,
)
from duesight.sources.schemas import GOLDEN_SCHEMAS, SCHEMAS, to_ddl
from duesight.sources.storage import exists, materialize

Tables = Mapping[str, DataFrame]


def find_table_path(spark: SparkSession, folder: str, name: str) -> str | None:
    """Return ``folder/NAME.parquet``, falling back to ``folder/NAME.csv``, or ``None`` if neither exists."""
    return next(
        (
            path
            for path in (f"{folder}/{name}.parquet", f"{folder}/{name}.csv")
            if exists(spark, path)
        ),
        None,
    )


class RawTables(Mapping[str, DataFrame]):
    """Mapping of feed names to DataFrames, loaded lazily from ``NAME.parquet`` with ``NAME.csv`` as a fallback."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self._open(table)
        return self._opened[table]

    def __contains__(self, table: object) -> bool:
        return (
            table in SCHEMAS
            and find_table_path(self._spark, self._folder, str(table)) is not None
        )

    def __iter__(self) -> Iterator[str]:
        return (table for table in SCHEMAS if table in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def _open(self, table: str) -> DataFrame:
        schema = SCHEMAS[table]
        path = find_table_path(self._spark, self._folder, table)
        if path is None:
            raise SourceError(
                f"{self._folder} has neither {table}.parquet nor {table}.csv"
            )
        if path.endswith(".csv"):
            return read_source(self._spark, path, table)
        if table == "agent_sessions":
            # Staging parses the login and logout timestamps, so cast them back to the raw feed's string type.
            return self._spark.read.parquet(path).select(
                *(col(name).cast(data_type) for name, data_type in schema.items())
            )
        return self._spark.read.schema(to_ddl(schema)).parquet(path)


def read_golden_layer(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the five ``golden_NAME`` tables, keyed by feed. Raise ``SourceError`` if a table or column is missing."""
    tables = {}
    for table, schema in GOLDEN_SCHEMAS.items():
        path = find_table_path(spark, folder, f"golden_{table}")
        if path is None:
            raise SourceError(f"{folder} has no golden_{table}")
        is_csv = path.endswith(".csv")
        df = CsvSource(spark, path).text() if is_csv else spark.read.parquet(path)
        if missing := [name for name in schema if name not in df.columns]:
            raise SourceError(f"{path} lacks the columns {', '.join(missing)}")
        tables[table] = (
            materialize(cast_to_schema(df, schema)) if is_csv else df.select(*schema)
        )
    return tables
