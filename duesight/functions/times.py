"""Expressions for timezone-naive timestamps. None of them depend on the session time zone."""

from datetime import date
from functools import cache
from typing import Literal
from zoneinfo import available_timezones

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    create_map,
    expr,
    lit,
    month,
    trim,
    trunc,
    try_element_at,
    unix_micros,
    when,
    year,
)

from duesight.functions import ColumnOrName, as_column
from duesight.policy import COMMON_ZONES
from duesight.sources.schemas import TIME

Period = Literal["day", "month"]

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

_EPOCH = date(1970, 1, 1)
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\z"

# IANA names that the JVM does not list, mapped to equivalent time zones.
_TIMEZONE_ALIASES = {
    "EST": "Etc/GMT+5",
    "GMT+0": "Etc/GMT",
    "GMT-0": "Etc/GMT",
    "HST": "Etc/GMT+10",
    "MST": "Etc/GMT+7",
    "ROC": "Asia/Taipei",
}


def timestamp_literal(value: date) -> Column:
    """Convert a naive datetime, or a date at midnight, to a timestamp literal."""
    return lit(value.isoformat()).cast(TIME)


def days(count: int) -> Column:
    """Return an interval of ``count`` 24-hour days."""
    return expr(f"INTERVAL {int(count)} DAYS")


def in_range(timestamp: ColumnOrName, start: date | None, end: date | None) -> Column:
    """Check ``start <= timestamp < end``. ``None`` means unbounded; with neither bound, even null matches."""
    start_condition = (
        lit(True) if start is None else as_column(timestamp) >= timestamp_literal(start)
    )
    return (
        start_condition
        if end is None
        else start_condition & (as_column(timestamp) < timestamp_literal(end))
    )


def day_of(timestamp: ColumnOrName) -> Column:
    """Return the date of a timestamp."""
    return as_column(timestamp).cast("date")


def month_of(timestamp: ColumnOrName) -> Column:
    """Return the first day of a timestamp's calendar month."""
    return trunc(day_of(timestamp), "month")


def truncate_to_period(timestamp: ColumnOrName, period: Period) -> Column:
    """Truncate a timestamp to its ``day`` or ``month``, aliased to the period name."""
    return (day_of(timestamp) if period == "day" else month_of(timestamp)).alias(period)


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    start, end = day_of(start), day_of(end)
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in seconds as an exact decimal, so that sums do not depend on row order."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def to_hours(seconds: ColumnOrName) -> Column:
    """Convert seconds to fractional hours."""
    return as_column(seconds).cast("double") / SECONDS_PER_HOUR


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in fractional hours."""
    return to_hours(seconds_between(start, end))


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``, allowing a ``T`` separator and surrounding spaces. Other input yields null."""
    trimmed = trim(text)
    return when(trimmed.rlike(_TIMESTAMP_PATTERN), trimmed.try_cast(TIME))


def to_naive_utc(instant: Column) -> Column:
    """Convert a timezone-aware Spark timestamp, such as ``current_timestamp()``, to a naive UTC timestamp."""
    return timestamp_literal(_EPOCH) + unix_micros(instant) * expr(
        "INTERVAL '0.000001' SECOND"
    )


def local_to_utc(timestamp_col: str, zone_col: str) -> Column:
    """Convert the local time in ``timestamp_col`` to UTC, using the time zone named in ``zone_col``.

    Returns null if the zone is not an exact IANA name, or if the time falls in a gap or overlap caused by an
    offset transition such as DST, which Spark would resolve silently. To detect these, the time is also
    converted with the next day's offset. If the two results differ, a transition is near, and the time is
    unambiguous only if the first result round-trips and the second does not.

    Per-row time zone lookups are slow, so common fixed-offset zones use a fast path that subtracts the offset.
    """
    utc = lit("UTC")
    local_time = col(timestamp_col)
    jvm_zone = _to_jvm_timezone(col(zone_col))
    utc_time = convert_timezone(jvm_zone, utc, local_time)
    alternate_utc_time = convert_timezone(jvm_zone, utc, local_time + days(1)) - days(1)

    def round_trips(instant: Column) -> Column:
        return convert_timezone(utc, jvm_zone, instant) == local_time

    is_unambiguous = (utc_time == alternate_utc_time) | (
        round_trips(utc_time) & ~round_trips(alternate_utc_time)
    )
    fallback = when(
        expr(f"`{zone_col}` IN ({_quoted_zone_names()})"),
        when(is_unambiguous, utc_time),
    )
    is_after_epoch = local_time > timestamp_literal(_EPOCH) + days(1)
    fast_paths = (
        when(
            (col(zone_col) == name) & is_after_epoch,
            local_time - expr(f"INTERVAL {seconds} SECONDS"),
        )
        for name, seconds in _get_fixed_utc_offsets().items()
    )
    return coalesce(*fast_paths, fallback)


def _to_jvm_timezone(zone: Column) -> Column:
    aliases = create_map(
        *(lit(name) for pair in _TIMEZONE_ALIASES.items() for name in pair)
    )
    return coalesce(try_element_at(aliases, zone), zone)


@cache
def _get_fixed_utc_offsets() -> dict[str, int]:
    """Return the UTC offset in seconds of each common zone with no past or scheduled transition since 1970."""
    java_time = SparkContext.getOrCreate()._jvm.java.time
    rules_by_zone = {
        name: java_time.ZoneId.of(name).getRules() for name in COMMON_ZONES
    }
    return {
        name: rules.getOffset(java_time.Instant.EPOCH).getTotalSeconds()
        for name, rules in rules_by_zone.items()
        if rules.nextTransition(java_time.Instant.EPOCH) is None
    }


@cache
def _quoted_zone_names() -> str:
    jvm = SparkContext.getOrCreate()._jvm
    jvm_zones = set(
        jvm.java.lang.String.join(
            ",", jvm.java.time.ZoneId.getAvailableZoneIds()
        ).split(",")
    )
    names = (jvm_zones & available_timezones()) | set(_TIMEZONE_ALIASES)
    return ", ".join(f"'{name}'" for name in sorted(names))
