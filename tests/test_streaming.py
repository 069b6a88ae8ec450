"""Streaming jobs converge to the batch result regardless of micro-batch boundaries or a mid-batch failure."""

from collections import Counter
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from duesight.catalog import backfill_daily_recovery
from duesight.sources.schemas import business_columns
from duesight.sources.tables import RawTables
from duesight.streaming.calls import CallDeduplicator, CallQualityMonitor
from duesight.streaming.payments import DailyRecoveryTracker, LatestTouchTracker
from duesight.streaming.status import AccountStatusTracker
from tests.support import (
    assert_same_rows,
    make_call_row,
    day,
    run_reference_sql,
    feed,
    paid,
    values,
    write_feeds,
)

TOUCH_FEEDS = ("calls", "message_events", "field_visits")


@pytest.fixture
def folders(tmp_path):
    return str(tmp_path / "landing"), str(tmp_path / "state")


def write_landing_file(job, table, rows):
    table_dir = Path(job.landing_dir) / table
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


@pytest.fixture
def run_with_a_stop(odd_dir, stop_once):
    """Return a runner that ingests three micro-batches, failing the second once after it writes ``failing_table``."""

    def run(job, tables, failing_table):
        for batch_id in range(3):
            for table in tables:
                rows = pq.read_table(f"{odd_dir}/{table}.parquet")
                write_landing_file(
                    job, table, rows.take(list(range(batch_id, rows.num_rows, 3)))
                )
            if batch_id == 1:
                stop_once(failing_table, after_writing=True)
                with pytest.raises(StreamingQueryException, match="on purpose"):
                    job.catch_up()
            else:
                job.catch_up()
        return job.result()

    return run


@pytest.mark.usefixtures("either_size")
def test_call_events_are_written_exactly_once(spark, odd_dir, folders, run_with_a_stop):
    events_df = run_with_a_stop(
        CallDeduplicator(spark, *folders), ["calls"], "call_events"
    )
    assert_same_rows(
        events_df,
        run_reference_sql("distinct_calls", odd_dir).select(business_columns("calls")),
    )


def test_final_statuses_match_current_intervals(
    spark, odd_dir, folders, run_with_a_stop
):
    statuses_df = run_with_a_stop(
        AccountStatusTracker(spark, *folders),
        ["account_status_history"],
        "current_status",
    )
    intervals = run_reference_sql("account_status_intervals", odd_dir)
    expected = values(
        intervals.filter(intervals["is_current"]),
        "account_id",
        "status",
        "valid_from",
        "recorded_at",
    )
    assert (
        values(statuses_df, "account_id", "status", "status_since", "recorded_at")
        == expected
    )


def test_invalid_calls_are_counted_and_stored_exactly_once(
    spark, odd_dir, folders, run_with_a_stop
):
    job = CallQualityMonitor(spark, *folders, RawTables(spark, odd_dir))
    daily_df = run_with_a_stop(job, ["calls"], "daily_quality")
    calls, accounts, agents = (
        pq.read_table(f"{odd_dir}/{name}.parquet")
        for name in ("calls", "accounts", "agents")
    )
    known_accounts = set(accounts["account_id"].to_pylist())
    known_agents = set(agents["agent_id"].to_pylist()) - {None}
    invalid = [
        call
        for call in calls.to_pylist()
        if None in (call["call_id"], call["event_at"])
        or call["account_id"] not in known_accounts
        or call["agent_id"] not in known_agents
    ]
    totals, errors = (
        Counter(call["ingestion_at"].date() for call in rows)
        for rows in (calls.to_pylist(), invalid)
    )
    expected = sorted((date, count, errors[date]) for date, count in totals.items())
    assert values(daily_df, "ingestion_day", "row_count", "exception_rows") == expected
    exceptions = values(job.exceptions.read(), "load_seq", "rule")
    assert len(exceptions) == len(set(exceptions))
    assert {load_seq for load_seq, _ in exceptions} == {
        call["load_seq"] for call in invalid
    }


@pytest.mark.usefixtures("either_size")
def test_daily_recovery_includes_rows_within_allowed_lateness(
    spark, odd_dir, tmp_path, folders, run_with_a_stop
):
    job = DailyRecoveryTracker(spark, *folders, RawTables(spark, odd_dir))
    daily_df = run_with_a_stop(job, ["payments"], "winning_payments")
    payments, accounts = (
        pq.read_table(f"{odd_dir}/{name}.parquet").to_pylist()
        for name in ("payments", "accounts")
    )
    dated_payments = [row for row in payments if row["event_at"]]
    accepted = [
        row
        for row in dated_payments
        if row["ingestion_at"] - row["event_at"] <= timedelta(30)
    ]
    expected = {row["event_at"].date(): [0, 0, 0] for row in dated_payments}
    for row in dated_payments:
        expected[row["event_at"].date()][2] += row not in accepted
    accepted_dir = write_feeds(
        tmp_path / "accepted", payments=accepted, accounts=accounts
    )
    for paid_at, amount in values(
        run_reference_sql("valid_recoveries", accepted_dir), "paid_at", "amount"
    ):
        expected[paid_at.date()][0] += 1
        expected[paid_at.date()][1] += amount
    assert {date: metrics for date, *metrics in values(daily_df)} == expected
    assert job.set_aside.read().count() == len(payments) - len(accepted)


def test_backfill_applies_late_payments_in_range_exactly_once(
    spark, odd_dir, folders, stop_once
):
    job = DailyRecoveryTracker(spark, *folders, RawTables(spark, odd_dir))
    jan_10, jan_20, feb_10 = map(day, ("2026-01-10", "2026-01-20", "2026-02-10"))
    payments = [
        paid("moved", "2026-01-10", 1, ingestion_at="2026-01-10"),
        *[paid("moved", "2026-01-20", 10, ingestion_at="2026-06-01")] * 2,
        paid("outside", "2026-02-10", 100, ingestion_at="2026-06-01"),
        paid("undated", None, 1000),
    ]
    write_landing_file(job, "payments", feed("payments", payments))
    assert values(job.catch_up()) == [
        (jan_10, 1, 1, 0),
        (jan_20, 0, 0, 2),
        (feb_10, 0, 0, 1),
    ]

    job.request_backfill(jan_20, jan_20)
    stop_once("admitted_payments", after_writing=True)
    with pytest.raises(StreamingQueryException, match="on purpose"):
        job.catch_up()
    assert values(job.catch_up()) == [
        (jan_10, 0, 0, 0),
        (jan_20, 1, 10, 0),
        (feb_10, 0, 0, 1),
    ]
    overlapping_backfill_df = backfill_daily_recovery(
        spark, *folders, odd_dir, jan_10, feb_10
    )
    assert values(overlapping_backfill_df) == [
        (jan_10, 0, 0, 0),
        (jan_20, 1, 10, 0),
        (feb_10, 1, 100, 0),
    ]


@pytest.mark.usefixtures("either_size")
def test_streaming_attribution_matches_batch_attribution(
    spark, odd_dir, folders, run_with_a_stop
):
    job = LatestTouchTracker(spark, *folders, RawTables(spark, odd_dir))
    attributed_df = run_with_a_stop(job, ["payments", *TOUCH_FEEDS], "winning_payments")
    assert_same_rows(
        attributed_df, run_reference_sql("latest_touch_attribution", odd_dir)
    )


def test_late_rows_update_only_affected_payments(spark, odd_dir, folders):
    job = LatestTouchTracker(spark, *folders, RawTables(spark, odd_dir))
    for table in TOUCH_FEEDS:
        write_landing_file(job, table, feed(table, []))
    initial_payments = [
        paid("credited", "2026-03-10"),
        paid("earlier", "2026-03-01"),
        paid("reversed", "2026-03-01"),
    ]
    write_landing_file(job, "payments", feed("payments", initial_payments))
    job.catch_up()
    write_landing_file(job, "calls", feed("calls", [make_call_row("C", "2026-03-05")]))
    write_landing_file(
        job,
        "payments",
        feed(
            "payments",
            [paid("reversed", "2026-03-02", payment_status="REVERSED", load_seq=9)],
        ),
    )
    assert values(job.catch_up(), "payment_id", "interaction_id") == [
        ("credited", "C"),
        ("earlier", None),
    ]
    changes_df = job.attribution.changes.read_batches([1])
    assert values(changes_df, "payment_id", "deleted") == [
        ("credited", False),
        ("reversed", True),
    ]
