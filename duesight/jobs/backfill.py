"""Golden events and daily metrics partitioned by day, so that any date range can be backfilled independently."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, current_timestamp, lit

from duesight import __version__
from duesight.functions.measures import money_total, coalesce_zero
from duesight.functions.rules import call_counts
from duesight.functions.times import day_of, to_naive_utc
from duesight.jobs.deliveries import received_before, replay_folder
from duesight.jobs.upserts import complete_payments, related_calls
from duesight.operators.reshape import side_by_side
from duesight.operators.selection import semi_join
from duesight.plans.golden.events import (
    canonical_calls,
    canonical_payments,
    select_best_payment_versions,
    with_utc_time,
)
from duesight.policy import METRIC_VERSION
from duesight.sources.batches import BatchLog
from duesight.sources.schemas import MONEY_TOTAL, TEXT, TIME, to_ddl
from duesight.sources.storage import (
    run_concurrently,
    glob,
    materialize_all,
    write_table,
)
from duesight.sources.tables import RawTables, Tables

DAILY_SCHEMA = {
    "day": "date",
    "call_count": "bigint",
    "answered_calls": "bigint",
    "valid_payments": "bigint",
    "recovery": MONEY_TOTAL,
    "backfilled": "boolean",
}
RUN_SCHEMA = {
    "run_at": TIME,
    "start_day": "date",
    "end_day": "date",
    "code_version": TEXT,
    "metric_version": TEXT,
}


def aggregate_daily_metrics(calls: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate calls, answered calls, valid payments and recovery for each ``day`` with a golden call or recovery."""
    payment_aggs = [
        count("*").alias("valid_payments"),
        money_total("amount").alias("recovery"),
    ]
    daily = side_by_side(
        ["day"],
        calls.groupBy("day").agg(*call_counts()),
        payments.filter("is_valid_recovery").groupBy("day").agg(*payment_aggs),
    )
    return daily.filter(col("day").isNotNull()).withColumns(
        {name: coalesce_zero(name) for name in daily.columns[1:]}
    )


class DailyStore:
    """Stores ``golden_calls``, ``golden_payments`` and ``daily_metrics`` in one directory, partitioned by UTC day."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir
        self.runs = BatchLog(spark, f"{state_dir}/daily_runs", RUN_SCHEMA)

    def metrics(self) -> DataFrame:
        """Read the stored daily metrics."""
        stored_metrics = self.spark.read.schema(to_ddl(DAILY_SCHEMA)).parquet(
            f"{self.state_dir}/daily_metrics"
        )
        return stored_metrics.select(*DAILY_SCHEMA)

    def build(self, raw: Tables) -> None:
        """Create or overwrite all daily partitions."""
        accounts = raw["accounts"]
        self._store(
            canonical_calls(raw["calls"], accounts),
            canonical_payments(raw["payments"], accounts),
            None,
        )

    def backfill(self, raw: Tables, start: date, end: date) -> None:
        """Recompute the partitions from ``start`` through ``end``, leaving all other partitions untouched.

        The golden rules run on all rows for the IDs in the range, including rows dated outside it, so
        the result for the range matches a full rebuild exactly.
        """
        if end < start:
            raise ValueError(f"The backfill ends on {end}, before it starts on {start}")

        def in_date_range(timestamp_col: str) -> Column:
            return day_of(timestamp_col).between(start, end)

        calls, payments = materialize_all(
            related_calls(
                raw["calls"],
                with_utc_time(raw["calls"]).filter(in_date_range("event_at_utc")),
            ),
            semi_join(
                raw["payments"],
                raw["payments"].filter(in_date_range("event_at")),
                ["payment_id"],
                ["load_seq"],
            ),
        )
        self._store(
            canonical_calls(calls, raw["accounts"]).filter(
                in_date_range("event_at_utc")
            ),
            complete_payments(
                select_best_payment_versions(payments, raw["accounts"]).filter(
                    in_date_range("event_at")
                ),
                raw["payments"],
            ),
            (start, end),
        )

    def _store(
        self,
        calls: DataFrame,
        payments: DataFrame,
        date_range: tuple[date, date] | None,
    ) -> None:
        day = day_of("event_at_utc")
        calls, payments = materialize_all(
            calls.withColumn("day", day), payments.withColumn("day", day)
        )
        metrics = aggregate_daily_metrics(calls, payments).withColumn(
            "backfilled", lit(date_range is not None)
        )
        tables = {
            "golden_calls": calls,
            "golden_payments": payments,
            "daily_metrics": metrics,
        }
        run_concurrently(
            self.spark,
            {
                name: partial(self._replace, name, df, date_range)
                for name, df in tables.items()
            },
        )
        start, end = date_range or (None, None)
        run_metadata = {
            "run_at": to_naive_utc(current_timestamp()),
            "start_day": lit(start).cast("date"),
            "end_day": lit(end).cast("date"),
            "code_version": lit(__version__),
            "metric_version": lit(METRIC_VERSION),
        }
        self.runs.append(
            self.spark.range(1).withColumns(run_metadata), self.runs.next_batch()
        )

    def _replace(
        self, name: str, df: DataFrame, date_range: tuple[date, date] | None
    ) -> None:
        """Overwrite a table, or only its partitions in ``date_range``. Rebalancing splits skewed days across files."""
        path = f"{self.state_dir}/{name}"
        writer = df.hint("rebalance", "day").write.mode("overwrite").partitionBy("day")
        writer.option(
            "partitionOverwriteMode", "static" if date_range is None else "dynamic"
        ).parquet(path)
        if date_range is None:
            return
        # Dynamic overwrite skips partitions that no longer have rows, so clear those with an empty write.
        written_days = {row["day"] for row in df.select("day").distinct().collect()}
        for partition in glob(self.spark, f"{path}/day=????-??-??"):
            day = date.fromisoformat(partition.rsplit("=", 1)[1])
            if date_range[0] <= day <= date_range[1] and day not in written_days:
                write_table(df.drop("day").limit(0), partition)


def build_days(spark: SparkSession, data_dir: str, state_dir: str) -> DataFrame:
    """Create or replace the day-partitioned golden events and daily metrics, and return the metrics."""
    store = DailyStore(spark, state_dir)
    store.build(RawTables(spark, data_dir))
    return store.metrics()


def backfill_days(
    spark: SparkSession, data_dir: str, state_dir: str, start: date, end: date
) -> DataFrame:
    """Backfill a range of daily partitions from the raw feeds, and return all daily metrics."""
    store = DailyStore(spark, state_dir)
    store.backfill(RawTables(spark, data_dir), start, end)
    return store.metrics()


def backfill_date_range(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    built_on: date = date(2026, 4, 15),
    start: date = date(2026, 1, 1),
    end: date = date(2026, 3, 31),
) -> DataFrame:
    """Build the daily tables as of ``built_on``, then backfill a date range from the full raw data."""
    raw = RawTables(spark, data_dir)
    store = DailyStore(spark, replay_folder(spark, output_dir))
    store.build(received_before(raw, built_on))
    store.backfill(raw, start, end)
    return store.metrics()
