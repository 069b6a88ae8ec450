"""Test time zone conversion and session timestamp parsing."""

from datetime import UTC, timedelta
from zoneinfo import ZoneInfo

import pyarrow as pa

from duesight.functions.times import local_to_utc, parse_timestamp
from tests.odd_feeds import MALFORMED_TIMESTAMPS
from tests.support import at

# Each zone is sampled around these dates to cover UTC offset transitions, including a 30-minute one and a skipped day.
ZONE_TRANSITION_DATES = {
    "America/New_York": ("2024-03-10", "2024-11-03"),
    "Australia/Lord_Howe": ("2024-04-07", "2024-10-06"),
    "Pacific/Apia": ("2011-12-30",),
    "Asia/Kolkata": ("1945-10-15", "1970-01-01", "2026-03-01"),
    "Asia/Dubai": ("2026-03-01",),
    "UTC": ("2026-03-01",),
    "EST": ("2024-03-10",),
    "ROC": ("2026-03-01",),
}


def convert_to_utc(spark, rows):
    table = pa.table(dict(zip(("local", "zone"), map(list, zip(*rows)))))
    df = spark.createDataFrame(table, "local timestamp_ntz, zone string")
    return [row[0] for row in df.select(local_to_utc("local", "zone")).collect()]


def test_local_to_utc_matches_zoneinfo(spark):
    rows = [
        (at(day) + timedelta(minutes=15 * step), zone)
        for zone, days in ZONE_TRANSITION_DATES.items()
        for day in days
        for step in range(-200, 300)
    ]

    def to_unambiguous_utc(local_time, zone):
        fold_0, fold_1 = (
            local_time.replace(tzinfo=ZoneInfo(zone), fold=fold).astimezone(UTC)
            for fold in (0, 1)
        )
        return fold_0.replace(tzinfo=None) if fold_0 == fold_1 else None

    assert convert_to_utc(spark, rows) == [to_unambiguous_utc(*row) for row in rows]


def test_local_to_utc_requires_exact_zone_names(spark):
    zones = [
        "IST",
        "utc",
        "Asia/kolkata",
        " UTC",
        "+05:30",
        "GMT+5",
        "Asia/Unknown",
        "SystemV/EST5",
        "",
        None,
    ]
    rows = [(at("2026-03-01 02:00"), zone) for zone in zones] + [(None, "UTC")]
    assert set(convert_to_utc(spark, rows)) == {None}


def test_parse_timestamp_tolerates_only_t_separator_and_surrounding_spaces(spark):
    valid = ["2026-03-01 09:00:00", "2026-03-01T09:00:00", "  2026-03-01 09:00:00 "]
    invalid = [*MALFORMED_TIMESTAMPS, "0000-01-01 00:00:00", None]
    df = spark.createDataFrame(pa.table({"text": valid + invalid}))
    parsed = [row[0] for row in df.select(parse_timestamp("text")).collect()]
    assert parsed == [at("2026-03-01 09:00")] * len(valid) + [None] * len(invalid)
