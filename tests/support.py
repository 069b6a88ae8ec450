"""Helpers for building small feeds and for comparing results."""

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from duesight.check_sql import build_sql_statement
from duesight.sources.schemas import MONEY, SCHEMAS, TEXT, TIME

ARROW_TYPES = {
    TEXT: pa.string(),
    TIME: pa.timestamp("us"),
    MONEY: pa.decimal128(18, 2),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
}
PARSERS = {TIME: datetime.fromisoformat, "date": date.fromisoformat, MONEY: Decimal}

at = datetime.fromisoformat
day = date.fromisoformat


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def feed(table: str, rows: Iterable[Mapping[str, object]]) -> pa.Table:
    """Build an Arrow table with a feed's schema.

    Timestamps may be ISO strings. Omitted columns are null, except for the load metadata columns.
    """
    schema = SCHEMAS[table]

    def normalise_row(load_seq: int, row: Mapping[str, object]) -> dict[str, object]:
        assert set(row) <= set(
            schema
        ), f"{table} has no column {set(row) - set(schema)}"
        record = {"load_seq": load_seq, "ingestion_at": "2026-01-01", **row}
        return {
            name: (
                PARSERS[dtype](str(record[name])) if dtype in PARSERS else record[name]
            )
            for name, dtype in schema.items()
            if record.get(name) is not None
        }

    arrow_schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in schema.items()}
    )
    return pa.Table.from_pylist(
        [normalise_row(i, row) for i, row in enumerate(rows, start=1)], arrow_schema
    )


def write_feeds(folder: Path, **rows_by_table: Iterable[Mapping[str, object]]) -> str:
    """Write all feeds as Parquet and return the folder path. Feeds with no rows given are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            feed(table, rows_by_table.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the feeds in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named reference query against the feeds in ``data_dir``."""
    return run_sql(build_sql_statement(name), data_dir)


def values(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with floating-point columns last in the sort key."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    table = table.select(columns) if columns else table
    is_float = [pa.types.is_floating(dtype) for dtype in table.schema.types]
    sort_indices = sorted(range(table.num_columns), key=is_float.__getitem__)

    def sort_key(row: Sequence) -> list[tuple]:
        return [
            (0,) if row[i] is None else (1, round(row[i], 6) if is_float[i] else row[i])
            for i in sort_indices
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def index_by_key(data: DataFrame | pa.Table, *keys: str) -> dict:
    """Collect rows as dictionaries indexed by key, asserting that the key is unique."""
    records = (data.toArrow() if isinstance(data, DataFrame) else data).to_pylist()
    records_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in records
    }
    assert len(records_by_key) == len(records), f"{keys} repeat"
    return records_by_key


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order. Only floats are compared with a tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for actual_row, expected_row in zip(values(actual), values(expected)):
        for name, left, right in zip(actual.column_names, actual_row, expected_row):
            both_floats = isinstance(left, float) and isinstance(right, float)
            is_equal = (
                math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
                if both_floats
                else left == right
            )
            assert (
                is_equal
            ), f"{name} is {left!r}, not {right!r}, in\n{actual_row}\n{expected_row}"


def paid(
    payment_id: str | None,
    event_at: str | None,
    amount: object = 100,
    **overrides: object,
) -> dict[str, object]:
    """Build a payment row, defaulting to status ``SUCCESS`` and account ``A``."""
    row = {
        "payment_id": payment_id,
        "account_id": "A",
        "event_at": event_at,
        "amount": amount,
    }
    return {**row, "payment_status": "SUCCESS", **overrides}


def make_call_row(
    call_id: str | None, event_at: str | None, **overrides: object
) -> dict[str, object]:
    """Build a call row, defaulting to UTC and account ``A``."""
    return {
        "call_id": call_id,
        "account_id": "A",
        "event_at": event_at,
        "timezone": "UTC",
        **overrides,
    }


def read_file_contents(folder: Path) -> dict[Path, bytes]:
    """Read every file under ``folder``, so tests can verify that a job left it unchanged."""
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}
