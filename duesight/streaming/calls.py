"""Streaming jobs for call deduplication and data quality monitoring."""

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit

from duesight.functions.measures import ratio
from duesight.functions.times import day_of, timestamp_literal, month_of
from duesight.operators.selection import prefilter_by_keys
from duesight.operators.skew import join_on_keys, with_membership
from duesight.plans.quality.checks import EXCEPTION_SCHEMA, as_exceptions
from duesight.sources.batches import BatchLog, KeyedTable, TieredLog
from duesight.sources.schemas import business_columns, business_schema
from duesight.sources.storage import materialize
from duesight.sources.tables import Tables
from duesight.streaming.job import StreamJob, add_to_totals

# Map each violation metric to the column checked for nulls, or to the foreign key and the master table it references.
NULL_CHECKS = {
    "null_call_ids": "call_id",
    "missing_times": "event_at",
    "missing_accounts": "account_id",
    "missing_agents": "agent_id",
}
FOREIGN_KEY_CHECKS = {
    "unknown_accounts": ("account_id", "accounts"),
    "unknown_agents": ("agent_id", "agents"),
}


class CallDeduplicator(StreamJob):
    """Appends each distinct call event exactly once, no matter how late it or its duplicates arrive.

    Batches are deduplicated against the output table, which avoids keeping the same data in a state store.
    Duplicates have the same ``event_at``, so only events in the batch's time range for each month are compared.
    """

    def __init__(
        self, spark: SparkSession, landing_dir: str, state_dir: str, **options: int
    ):
        super().__init__(spark, landing_dir, state_dir, **options)
        schema = {**business_schema("calls"), "event_month": "date"}
        self.events = TieredLog(
            spark, f"{state_dir}/call_events", schema, ["event_month", "event_at"]
        )

    def stream(self) -> DataFrame:
        return self.feed("calls").select(
            *business_columns("calls"), month_of("event_at").alias("event_month")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        time_ranges = (
            batch_df.groupBy("event_month")
            .agg(F.min("event_at"), F.max("event_at"))
            .collect()
        )
        range_filters = (
            (
                col("event_month").isNull()
                if month is None
                else (col("event_month") == month)
                & col("event_at").between(
                    timestamp_literal(start), timestamp_literal(end)
                )
            )
            for month, start, end in time_ranges
        )
        existing_df = self.events.read(before=batch_id).filter(
            reduce(operator.or_, range_filters, lit(False))
        )
        existing_df = prefilter_by_keys(existing_df, batch_df, ["call_id", "event_at"])
        self.events.append(
            join_on_keys(
                batch_df.distinct(),
                existing_df,
                batch_df.columns,
                "left_anti",
                null_safe=True,
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.events.read().drop("event_month")


class CallQualityMonitor(StreamJob):
    """Counts null fields and foreign key violations per ingestion day, and logs each call that fails a check."""

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        state_dir: str,
        masters: Tables,
        **options: int,
    ):
        super().__init__(spark, landing_dir, state_dir, **options)
        self.masters = masters
        count_schema = dict.fromkeys(
            ["row_count", *NULL_CHECKS, *FOREIGN_KEY_CHECKS, "exception_rows"], "bigint"
        )
        schema = {"ingestion_day": "date", **count_schema}
        self.daily = KeyedTable(
            spark, f"{state_dir}/daily_quality", schema, ["ingestion_day"]
        )
        self.exceptions = BatchLog(
            spark, f"{state_dir}/quality_exceptions", EXCEPTION_SCHEMA
        )

    def stream(self) -> DataFrame:
        return self.feed("calls")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        violations = {
            name: col(column).isNull() for name, column in NULL_CHECKS.items()
        }
        for name, (column, master) in FOREIGN_KEY_CHECKS.items():
            batch_df = with_membership(
                batch_df, self.masters[master], [column], f"in_{master}", ["load_seq"]
            )
            violations[name] = col(column).isNotNull() & ~col(f"in_{master}")
        batch_df = materialize(batch_df)
        self.exceptions.append(as_exceptions(batch_df, "calls", violations), batch_id)
        daily_counts = batch_df.groupBy(
            day_of("ingestion_at").alias("ingestion_day")
        ).agg(
            count("*").alias("row_count"),
            *(
                count_if(condition).alias(name)
                for name, condition in violations.items()
            ),
            count_if(greatest(*violations.values())).alias("exception_rows"),
        )
        add_to_totals(self.daily, daily_counts, batch_id)

    def result(self) -> DataFrame:
        return self.daily.read().withColumn(
            "exception_rate", ratio("exception_rows", "row_count")
        )
