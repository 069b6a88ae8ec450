"""Correct reported monthly recovery for late-arriving payments.

A month is first reported at month end and accepts late rows until its correction window closes.
Rows that arrive after that are quarantined and do not change the stored total unless they are backfilled.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    date_add,
    greatest,
    last_day,
    lead,
    lit,
    struct,
    when,
)

from duesight.functions.measures import (
    coalesce_false,
    money_difference,
    money_total,
    coalesce_zero,
)
from duesight.functions.rules import is_valid_recovery
from duesight.functions.times import day_of, in_range, month_of
from duesight.jobs.deliveries import replay_folder
from duesight.jobs.upserts import versions_of
from duesight.operators.reshape import side_by_side
from duesight.plans.golden.audit import successful_recovery
from duesight.plans.golden.events import (
    payment_version_order,
    with_completeness_score,
    winning_payments,
)
from duesight.policy import CORRECTION_DAYS, DELIVERY_CUTOFFS
from duesight.sources.batches import BatchLog, KeyedTable
from duesight.sources.schemas import MONEY_TOTAL, SCHEMAS
from duesight.sources.tables import RawTables

MONTHLY_SCHEMA = {
    "month": "date",
    "first_reported": MONEY_TOTAL,
    "corrected": MONEY_TOTAL,
    "late_rows": "bigint",
}


class MonthlyRecoveryStore:
    """Stores monthly recovery totals in a state directory."""

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        correction_days: int = CORRECTION_DAYS,
    ):
        self.spark = spark
        self.months = KeyedTable(
            spark, f"{state_dir}/monthly_recovery", MONTHLY_SCHEMA, ["month"]
        )
        self.set_aside = BatchLog(
            spark, f"{state_dir}/too_late_payments", SCHEMAS["payments"]
        )
        self.runs = BatchLog(spark, f"{state_dir}/correction_runs", {"as_of": "date"})
        self._window = timedelta(correction_days)
        self._end = add_months("month", 1)
        self._close = date_add(self._end, correction_days)

    def update(
        self, payments: DataFrame, accounts: DataFrame, as_of: date
    ) -> DataFrame:
        """Process the rows ingested before ``as_of``, and return the months that were inserted or updated.

        Only IDs with a new row or a row in an open month are looked up. Their bounds are pushed down to Parquet.
        """
        batch_id = self.runs.next_batch()
        last_as_of = self.runs.read().agg(F.max("as_of")).first()[0]
        if last_as_of is not None and as_of < last_as_of:
            raise ValueError(
                f"The book is already updated to {last_as_of}, which is after {as_of}"
            )
        ingested = payments.filter(in_range("ingestion_at", None, as_of)).withColumn(
            "month", month_of("event_at")
        )
        is_new = in_range("ingestion_at", last_as_of, None)
        first_open_month = (
            None if last_as_of is None else (last_as_of - self._window).replace(day=1)
        )
        self.set_aside.append(
            ingested.filter(is_new & (day_of("ingestion_at") >= self._close)), batch_id
        )

        if last_as_of is not None:
            ingested = versions_of(
                ingested,
                ingested.filter(in_range("event_at", first_open_month, None) | is_new),
                "payment_id",
            )
        stored_totals = self.months.read(before=batch_id)
        closed_months = stored_totals.filter(
            col("month") < lit(first_open_month)
        ).select("month")
        totals = (
            self._figures(ingested, accounts)
            .filter(self._end <= lit(as_of))
            .join(closed_months, "month", "left_anti")
        )
        upserted_months = self.months.upsert(totals.subtract(stored_totals), batch_id)
        self.runs.append(
            self.spark.range(1).select(lit(as_of).alias("as_of")), batch_id
        )
        return upserted_months

    def backfill(
        self, payments: DataFrame, accounts: DataFrame, start: date, end: date
    ) -> DataFrame:
        """Restate months beginning in ``[start, end]`` to include quarantined rows, and return the full report."""
        batch_id = self.runs.next_batch()
        as_of = self.runs.read().agg(F.max("as_of")).first()[0]
        if as_of is None or self.set_aside.has(batch_id):
            raise ValueError("A backfill needs a book whose last update has finished")
        ingested = payments.filter(in_range("ingestion_at", None, as_of))
        month = month_of("event_at")
        versions = versions_of(
            ingested, ingested.filter(month.between(start, end)), "payment_id"
        )
        payments_by_month = winning_payments(versions, accounts).groupBy(
            month.alias("month")
        )
        stored_totals = self.months.read().filter(col("month").between(start, end))
        restated = stored_totals.drop("corrected").join(
            payments_by_month.agg(successful_recovery().alias("corrected")),
            "month",
            "left",
        )
        # Log the run first. Otherwise, after a crash, an update could reuse this batch ID and skip its own write.
        self.runs.append(
            self.spark.range(1).select(lit(as_of).alias("as_of")), batch_id
        )
        self.months.upsert(
            restated.withColumn("corrected", coalesce_zero("corrected")), batch_id
        )
        return self.report(ingested, accounts)

    def _figures(self, payments: DataFrame, accounts: DataFrame) -> DataFrame:
        """Compute each month's recovery as of month end and as of its close, in a single pass.

        Payments are deduplicated to the best version per ID and ingestion date, so each window partition has at
        most one row per day. The running best version is effective from that date until the ID's next ingestion date.
        """
        recovery_amount = when(is_valid_recovery(), col("amount")).alias("counted")
        ingestion_window = Window.partitionBy("payment_id").orderBy("received")
        best_versions = (
            with_completeness_score(payments, accounts)
            .groupBy("payment_id", day_of("ingestion_at").alias("received"))
            .agg(F.max(struct(*payment_version_order(), recovery_amount)).alias("best"))
            .withColumns(
                {
                    "best": F.max("best").over(ingestion_window),
                    "next_received": lead("received").over(ingestion_window),
                }
            )
            .withColumn("month", month_of("best.event_at"))
        )

        def sum_recovery_as_of(day: Column) -> Column:
            return money_total(
                "best.counted",
                (col("received") < day) & ~coalesce_false(col("next_received") < day),
            )

        ingestion_date = day_of("ingestion_at")
        late_count = count_if(
            (ingestion_date >= self._end) & (ingestion_date < self._close)
        ).alias("late_rows")
        recovery_aggs = [
            sum_recovery_as_of(self._end).alias("first_reported"),
            sum_recovery_as_of(self._close).alias("corrected"),
        ]
        totals = side_by_side(
            ["month"],
            best_versions.groupBy("month").agg(*recovery_aggs),
            payments.groupBy("month").agg(late_count),
        )
        return totals.withColumns(
            {name: coalesce_zero(name) for name in ("first_reported", "corrected")}
        )

    def report(self, payments: DataFrame, accounts: DataFrame) -> DataFrame:
        """Return the stored monthly totals, their corrections, and the amount left to backfill from ``payments``."""
        month = month_of("event_at").alias("month")
        final_totals = (
            winning_payments(payments, accounts)
            .groupBy(month)
            .agg(successful_recovery().alias("final"))
        )
        too_late_counts = (
            self.set_aside.read().groupBy(month).agg(count("*").alias("too_late_rows"))
        )
        return (
            side_by_side(["month"], self.months.read(), final_totals, too_late_counts)
            .filter(col("corrected").isNotNull())
            .select(
                "month",
                "first_reported",
                "corrected",
                money_difference("corrected", "first_reported").alias("correction"),
                money_difference(coalesce_zero("final"), "corrected").alias(
                    "left_for_backfill"
                ),
                "late_rows",
                coalesce_zero("too_late_rows").alias("too_late_rows"),
            )
        )


def correct_recovery(
    spark: SparkSession, data_dir: str, state_dir: str, as_of: date
) -> DataFrame:
    """Update the stored monthly recovery with payments ingested before ``as_of``, and return the report."""
    raw = RawTables(spark, data_dir)
    store = MonthlyRecoveryStore(spark, state_dir)
    store.update(raw["payments"], raw["accounts"], as_of)
    return store.report(
        raw["payments"].filter(in_range("ingestion_at", None, as_of)), raw["accounts"]
    )


def backfill_recovery(
    spark: SparkSession, data_dir: str, state_dir: str, start: date, end: date
) -> DataFrame:
    """Backfill a range of stored months with payments that missed the correction window, and return the report."""
    raw = RawTables(spark, data_dir)
    return MonthlyRecoveryStore(spark, state_dir).backfill(
        raw["payments"], raw["accounts"], start, end
    )


def late_payment_correction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = DELIVERY_CUTOFFS,
) -> DataFrame:
    """Replay monthly reporting at each cutoff date and once more after the last row, and return the report."""
    raw = RawTables(spark, data_dir)
    store = MonthlyRecoveryStore(spark, replay_folder(spark, output_dir))
    final_cutoff_expr = date_add(
        greatest(day_of(F.max("ingestion_at")), last_day(day_of(F.max("event_at")))), 1
    )
    final_cutoff = raw["payments"].agg(final_cutoff_expr).first()[0]
    for as_of in sorted({*cutoffs, final_cutoff} - {None}):
        store.update(raw["payments"], raw["accounts"], as_of)
    return store.report(raw["payments"], raw["accounts"])
