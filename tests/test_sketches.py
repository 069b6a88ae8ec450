"""Sketch estimates match the exact values within their error bounds."""

import math
from collections import defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from duesight.plans.attribution.timeline import approx_rolling_reach
from duesight.plans.quality.profiling import (
    LAG_QUANTILES,
    approx_arrival_lag,
    approx_column_profile,
)
from duesight.policy import CHANNELS
from duesight.sources.schemas import CORE_TABLES, business_columns
from tests.support import (
    index_by_key,
    make_call_row,
    run_reference_sql,
    sample_dir,
    values,
    write_feeds,
)


@pytest.fixture(params=["odd", "sf0.01"])
def data_dir(request, odd_dir):
    return odd_dir if request.param == "odd" else sample_dir(request.param)


def approx_count(exact):
    return pytest.approx(exact, abs=max(2, 0.05 * exact))


def test_column_profile(spark, data_dir):
    expected = {}
    for table in CORE_TABLES:
        for name, column in (
            pq.read_table(f"{data_dir}/{table}.parquet").to_pydict().items()
        ):
            if name in business_columns(table):
                expected[table, name] = (
                    len(column),
                    column.count(None),
                    approx_count(len(set(column) - {None})),
                )
    assert {
        row[:2]: row[2:] for row in values(approx_column_profile(spark, data_dir))
    } == expected


def test_rolling_reach(spark, data_dir):
    touches = run_reference_sql("interaction_timeline", data_dir).to_pylist()
    windows = defaultdict(list)
    for touch in touches:
        for day_offset in range(30):
            for channel in (touch["channel"], "ANY"):
                windows[
                    touch["touched_at"].date() + timedelta(day_offset), channel
                ].append(touch["account_id"])
    start, end = (
        agg(touch["touched_at"].date() for touch in touches) for agg in (min, max)
    )
    keys = [
        (start + timedelta(n), channel)
        for n in range((end - start).days + 1)
        for channel in (*CHANNELS, "ANY")
    ]
    expected = {
        key: (len(windows[key]), approx_count(len(set(windows[key])))) for key in keys
    }
    assert {
        row[:2]: row[2:] for row in values(approx_rolling_reach(spark, data_dir))
    } == expected


def test_rolling_reach_is_zero_for_empty_windows(spark, tmp_path):
    input_dir = write_feeds(
        tmp_path,
        calls=[make_call_row("1", "2026-01-01"), make_call_row("2", "2026-02-02")],
    )
    reach = values(
        approx_rolling_reach(spark, input_dir).filter("channel = 'CALL'"),
        "day",
        "approx_accounts",
    )
    assert [account_count for _, account_count in reach] == [1] * 30 + [0, 0, 1]


def test_arrival_lag(spark, data_dir):
    lags = defaultdict(list)
    for row in pq.read_table(f"{data_dir}/payments.parquet").to_pylist():
        if row["event_at"] is not None:
            lags[row["provider_id"]].append(
                (row["ingestion_at"] - row["event_at"]).total_seconds() / 3600
            )
    result = index_by_key(approx_arrival_lag(spark, data_dir), "provider_id")
    assert result.keys() == lags.keys()
    for provider, row in result.items():
        lag_hours, count = sorted(lags[provider]), len(lags[provider])
        assert (row["row_count"], row["over_30_days"]) == (
            count,
            sum(lag > 720 for lag in lag_hours),
        )
        for name, quantile in LAG_QUANTILES.items():
            min_rank = math.floor((quantile - 0.002) * count)
            max_rank = math.ceil((quantile + 0.002) * count)
            assert (
                lag_hours[max(min_rank, 1) - 1]
                <= row[name]
                <= lag_hours[min(max_rank, count) - 1]
            )
