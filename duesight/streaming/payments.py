"""Streaming payment jobs for provisional daily recovery totals and incrementally updated attribution."""

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, floor, lit, unix_date

from duesight.functions.measures import coalesce_false
from duesight.functions.rules import is_valid_recovery
from duesight.functions.times import day_of, days
from duesight.operators.dedup import top_row_per_key
from duesight.operators.reshape import union_with_label, union_by_name
from duesight.operators.selection import (
    anti_join,
    filter_by_key_range,
    semi_join,
    prefilter_by_keys,
)
from duesight.operators.skew import join_on_keys, salted_lookup_join
from duesight.plans.attribution.models import (
    ATTRIBUTION_SCHEMA,
    attribute_to_latest_touch,
)
from duesight.plans.attribution.timeline import TOUCH_SCHEMA, build_touch_timeline
from duesight.plans.golden.events import (
    PAYMENT_FACT_COLUMNS,
    payment_version_order,
    with_completeness_score,
    valid_recoveries,
    with_utc_time,
)
from duesight.policy import ATTRIBUTION_DAYS, CORRECTION_DAYS
from duesight.sources.batches import BatchLog, KeyedTable, TieredLog
from duesight.sources.schemas import MONEY_TOTAL, SCHEMAS, TEXT, to_ddl
from duesight.sources.storage import empty_table, materialize
from duesight.sources.tables import Tables
from duesight.streaming.job import StreamJob, add_to_totals

BEST_VERSION_SCHEMA = {
    **{
        name: SCHEMAS["payments"][name]
        for name in ("payment_id", *PAYMENT_FACT_COLUMNS, "load_seq")
    },
    "completeness": "int",
}
DAILY_RECOVERY_SCHEMA = {
    "day": "date",
    "valid_payments": "bigint",
    "recovery": MONEY_TOTAL,
    "too_late_rows": "bigint",
}
BACKFILL_SCHEMA = {"start": "date", "end": "date"}


class _PaymentJob(StreamJob):
    """Base class for jobs that store the highest-ranked version of each payment seen so far."""

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        state_dir: str,
        masters: Tables,
        **options: int,
    ):
        super().__init__(spark, landing_dir, state_dir, **options)
        self.accounts = masters["accounts"]
        self.winners = KeyedTable(
            spark, f"{state_dir}/winning_payments", BEST_VERSION_SCHEMA, ["payment_id"]
        )

    def holders(self, payments: DataFrame, batch_id: int) -> DataFrame:
        """Return the best versions stored before this batch for the IDs in ``payments``."""
        candidates = filter_by_key_range(
            self.winners.read(before=batch_id), payments, "payment_id"
        )
        return semi_join(candidates, payments, ["payment_id"], ["load_seq"])

    def update_winners(
        self, payments: DataFrame, existing_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Upsert and return the best incoming version of each payment, if it is new or outranks the stored version."""
        incoming_df = with_completeness_score(payments, self.accounts).select(
            *BEST_VERSION_SCHEMA
        )
        versions = union_by_name(
            [existing_df.withColumn("is_holder", lit(True)), incoming_df]
        )
        best_versions = top_row_per_key(
            versions,
            ["payment_id"],
            [*payment_version_order(), "is_holder"],
            versions.columns[1:],
        )
        return self.winners.upsert(
            best_versions.filter(col("is_holder").isNull()), batch_id
        )


class DailyRecoveryTracker(_PaymentJob):
    """Keeps daily recovery current. A better version withdraws the earlier one, even from another day.

    Rows that are undated, or arrive after the correction window, are stored apart for a backfill. A request for one
    is a row of the stream, so the checkpoint orders it among the payments and a stop cannot apply it twice.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        state_dir: str,
        masters: Tables,
        **options: int,
    ):
        super().__init__(spark, landing_dir, state_dir, masters, **options)
        self.daily = KeyedTable(
            spark, f"{state_dir}/daily_recovery", DAILY_RECOVERY_SCHEMA, ["day"]
        )
        self.set_aside = BatchLog(
            spark, f"{state_dir}/set_aside_payments", SCHEMAS["payments"]
        )
        self.admitted = BatchLog(
            spark, f"{state_dir}/admitted_payments", SCHEMAS["payments"]
        )
        self.requests = BatchLog(
            spark, f"{state_dir}/backfill_requests", BACKFILL_SCHEMA
        )

    def request_backfill(self, start: date, end: date) -> None:
        """Queue quarantined rows dated ``start`` through ``end`` for the next batch. Safe while the job is running."""
        request = self.spark.range(0, 1, 1, 1).select(
            lit(start).alias("start"), lit(end).alias("end")
        )
        self.requests.append(request, self.requests.next_batch())

    def stream(self) -> DataFrame:
        requests = self.spark.readStream.schema(to_ddl(BACKFILL_SCHEMA)).parquet(
            f"{self.requests.path}/batch=*"
        )
        return union_with_label(
            "kind", {"payment": self.feed("payments"), "request": requests}
        )

    def _admit(self, requests: DataFrame, batch_id: int) -> DataFrame:
        """Log and return quarantined rows in the requested date ranges that have not been backfilled yet."""
        range_filters = [
            day_of("event_at").between(*request)
            for request in requests.select(*BACKFILL_SCHEMA).collect()
        ]
        if not range_filters:
            return empty_table(self.spark, self.admitted.schema)
        requested_df = self.set_aside.read(before=batch_id + 1).filter(
            reduce(or_, range_filters)
        )
        return self.admitted.append(
            anti_join(requested_df, self.admitted.read(before=batch_id), ["load_seq"]),
            batch_id,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        payments, requests = (
            batch_df.filter(col("kind") == kind) for kind in ("payment", "request")
        )
        is_on_time = coalesce_false(
            col("ingestion_at") <= col("event_at") + days(CORRECTION_DAYS)
        )
        self.set_aside.append(payments.filter(~is_on_time), batch_id)
        backfill_df = self._admit(requests, batch_id)
        accepted_df = (
            payments.filter(is_on_time).select(*backfill_df.columns).union(backfill_df)
        )
        existing_df = materialize(self.holders(accepted_df, batch_id))
        upserted_df = self.update_winners(accepted_df, existing_df, batch_id)
        superseded_df = join_on_keys(
            existing_df, upserted_df, ["payment_id"], "left_semi", null_safe=True
        )
        day = day_of("event_at").alias("day")

        def to_deltas(versions: DataFrame, sign: int) -> DataFrame:
            metrics = [
                lit(sign).alias("valid_payments"),
                (col("amount") * sign).alias("recovery"),
            ]
            return versions.filter(is_valid_recovery()).select(day, *metrics)

        late_deltas = payments.select(
            day, (~is_on_time).cast("int").alias("too_late_rows")
        ).filter(col("day").isNotNull())
        backfill_deltas = backfill_df.select(day, lit(-1).alias("too_late_rows"))
        add_to_totals(
            self.daily,
            union_by_name(
                [
                    to_deltas(upserted_df, 1),
                    to_deltas(superseded_df, -1),
                    late_deltas,
                    backfill_deltas,
                ]
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.daily.read()


def _find_affected_payments(attributions: DataFrame, touches: DataFrame) -> DataFrame:
    """Return the payments whose attribution could change because of the new ``touches``."""
    time_ranges = touches.groupBy("account_id").agg(
        F.min("touched_at").alias("first"), F.max("touched_at").alias("last")
    )
    earliest, latest = (
        touches.agg(agg_func("touched_at")).scalar() for agg_func in (F.min, F.max)
    )
    in_range_df = attributions.filter(
        col("paid_at").between(earliest, latest + days(ATTRIBUTION_DAYS))
    )
    candidates = salted_lookup_join(
        prefilter_by_keys(in_range_df, touches, ["account_id"]),
        time_ranges,
        ["account_id"],
        ["payment_id"],
        "inner",
    )
    lower_bound = coalesce("touched_at", col("paid_at") - days(ATTRIBUTION_DAYS))
    return candidates.filter(
        (col("first") <= col("paid_at")) & (col("last") >= lower_bound)
    ).drop("first", "last")


def _time_bucket(timestamp: Column) -> Column:
    """Return a timestamp's bucket index. Buckets are as wide as the attribution window, so a window spans two."""
    return floor(unix_date(day_of(timestamp)) / ATTRIBUTION_DAYS)


def _find_candidate_touches(payments: DataFrame, touches: DataFrame) -> DataFrame:
    """Return all touches in the attribution window of a payment on the same account, with few false positives."""
    earliest, latest = (
        payments.agg(agg_func("paid_at")).scalar() for agg_func in (F.min, F.max)
    )
    in_range_df = touches.filter(
        col("touched_at").between(earliest - days(ATTRIBUTION_DAYS), latest)
    )
    payment_bucket = _time_bucket(col("paid_at"))
    bucket_keys = payments.select(
        "account_id",
        explode(array(payment_bucket - 1, payment_bucket)).alias("stretch"),
    )
    bucketed_df = in_range_df.withColumn("stretch", _time_bucket(col("touched_at")))
    return prefilter_by_keys(bucketed_df, bucket_keys, bucket_keys.columns).drop(
        "stretch"
    )


def _compute_changed_attributions(
    affected_df: DataFrame, touches: DataFrame
) -> DataFrame:
    """Recompute attribution for the payments in ``affected_df`` and return only new or changed rows."""
    recoveries = affected_df.select("payment_id", "account_id", "paid_at", "amount")
    recomputed_df = attribute_to_latest_touch(
        recoveries, _find_candidate_touches(affected_df, touches)
    )
    previous_df = affected_df.filter(col("method").isNotNull())
    return join_on_keys(
        recomputed_df,
        previous_df,
        list(ATTRIBUTION_SCHEMA),
        "left_anti",
        null_safe=True,
    )


class LatestTouchTracker(_PaymentJob):
    """Attributes payments as they arrive and updates the attribution when a touch or payment version arrives late.

    The four feeds are unioned into one stream, so a single checkpoint covers them regardless of arrival order.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        state_dir: str,
        masters: Tables,
        **options: int,
    ):
        super().__init__(spark, landing_dir, state_dir, masters, **options)
        schema = {**SCHEMAS["payments"], **TOUCH_SCHEMA, "kind": TEXT}
        self.arrivals = TieredLog(
            spark, f"{state_dir}/arrivals", schema, ["kind", "touched_at"]
        )
        self.attribution = KeyedTable(
            spark, f"{state_dir}/attribution", ATTRIBUTION_SCHEMA, ["payment_id"]
        )

    def stream(self) -> DataFrame:
        touches = build_touch_timeline(
            with_utc_time(self.feed("calls")),
            self.feed("message_events"),
            self.feed("field_visits"),
        )
        return union_with_label(
            "kind", {"payment": self.feed("payments"), "touch": touches}
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        is_touch = col("kind") == "touch"
        incoming_df = self.arrivals.append(batch_df, batch_id)
        payments = incoming_df.filter(~is_touch)
        upserted_df = self.update_winners(
            payments, self.holders(payments, batch_id), batch_id
        )
        attributions = self.attribution.read(before=batch_id)
        touch_affected_df = _find_affected_payments(
            attributions, incoming_df.filter(is_touch)
        )
        same_version_df = join_on_keys(
            touch_affected_df,
            upserted_df.select("payment_id"),
            ["payment_id"],
            "left_anti",
            null_safe=True,
        )
        affected_df = materialize(
            union_by_name([same_version_df, valid_recoveries(upserted_df)])
        )
        invalid_df = upserted_df.filter(~is_valid_recovery())
        deletes_df = semi_join(
            filter_by_key_range(attributions, invalid_df, "payment_id"),
            invalid_df,
            ["payment_id"],
            ["payment_id"],
        )
        touches = (
            self.arrivals.read(before=batch_id + 1)
            .filter(is_touch)
            .select(*TOUCH_SCHEMA)
        )
        self.attribution.upsert(
            _compute_changed_attributions(affected_df, touches), batch_id, deletes_df
        )

    def result(self) -> DataFrame:
        return self.attribution.read()
