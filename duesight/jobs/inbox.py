"""Incremental ingestion for stateful jobs: assign stable load columns to CSV feeds that lack them.

Record order and file timestamps change whenever a file is added or touched, so recomputing load columns on each
read would make a job skip some rows and stage others twice. The inbox assigns each new file's records sequence
numbers above the current maximum and persists them with the list of ingested files. Ingested files must not change.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest

from duesight.functions.measures import coalesce_zero
from duesight.operators.reshape import union_with_label
from duesight.sources.batches import BatchLog
from duesight.sources.csv_files import CsvSource, SourceError, cast_to_schema
from duesight.sources.schemas import LOADED_TABLES, SCHEMAS, TEXT
from duesight.sources.tables import RawTables, find_table_path

_FILE_SCHEMA = {"path": TEXT, "length": "bigint", "modificationTime": "timestamp"}


class _FeedIngestor:
    """Tracks the ingested files of one CSV feed and loads the new ones."""

    def __init__(self, spark: SparkSession, path: str, table: str, state_dir: str):
        self.table = table
        schema = {**SCHEMAS[table], **_FILE_SCHEMA, "kind": TEXT}
        self.log = BatchLog(
            spark, f"{state_dir}/inbox/{table}", schema, partition_by=["kind"]
        )
        ingested_files = (
            self.log.read().filter(col("kind") == "file").select(*_FILE_SCHEMA)
        )
        self.new_files = (
            spark.read.format("binaryFile")
            .load(path)
            .select(*_FILE_SCHEMA)
            .subtract(ingested_files)
        )
        if modified_file := self.new_files.join(
            ingested_files, "path", "left_semi"
        ).first():
            raise SourceError(
                f"{modified_file['path']} has changed since it was loaded; deliver new rows in a new file"
            )
        paths = [row["path"] for row in self.new_files.collect()]
        self.source = CsvSource(spark, *paths) if paths else None
        needs_load_columns = self.source is not None and self.source.lacks_load_columns(
            table
        )
        if self.log.batches() and self.source is not None and not needs_load_columns:
            raise SourceError(
                f"The files of {path} must all come with load columns, or all without"
            )
        self.is_needed = needs_load_columns or bool(self.log.batches())

    def _rows(self) -> DataFrame:
        return self.log.read().filter(col("kind") == "row").select(*SCHEMAS[self.table])

    def receive(self) -> DataFrame:
        """Add load columns to the new records, append them to the log, and return the full feed."""
        if self.source is not None:
            last_seq, last_time = (
                self._rows().agg(F.max(name)).scalar()
                for name in ("load_seq", "ingestion_at")
            )
            load_columns = {
                "load_seq": col("load_seq") + coalesce_zero(last_seq),
                "ingestion_at": greatest(
                    "ingestion_at", last_time + expr("INTERVAL 1 MICROSECOND")
                ),
            }
            df = cast_to_schema(
                self.source.declared_text(self.table), SCHEMAS[self.table]
            ).withColumns(load_columns)
            self.log.append(
                union_with_label("kind", {"row": df, "file": self.new_files}),
                self.log.next_batch(),
            )
        return self._rows()


def ingest_feeds(
    spark: SparkSession, data_dir: str, state_dir: str
) -> dict[str, DataFrame]:
    """Return the feeds in ``data_dir`` with stable load columns. All feeds are validated before any is written."""
    paths = {
        table: find_table_path(spark, data_dir, table) or "" for table in LOADED_TABLES
    }
    feeds = [
        _FeedIngestor(spark, path, table, state_dir)
        for table, path in paths.items()
        if path.endswith(".csv")
    ]
    ingested = {feed.table: feed.receive() for feed in feeds if feed.is_needed}
    raw = RawTables(spark, data_dir)
    return {
        table: ingested[table] if table in ingested else raw[table] for table in raw
    }
