"""Combine calls, messages and field visits into a single UTC touch timeline."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    sequence,
    when,
)

from duesight.functions.measures import distinct_sketch, coalesce_zero, total
from duesight.functions.times import day_of
from duesight.operators.reshape import (
    aggregate_to_rows,
    fill_missing_periods,
    union_by_name,
)
from duesight.plans.golden.events import call_events, with_utc_time
from duesight.policy import CHANNELS
from duesight.sources.schemas import TEXT, TIME
from duesight.sources.tables import RawTables, Tables

# Column order matters: the columns after account_id form the sort key, whose maximum is the latest touch.
TOUCH_SCHEMA = {
    "account_id": TEXT,
    "touched_at": TIME,
    "channel": TEXT,
    "interaction_id": TEXT,
    "agent_id": TEXT,
    "campaign_id": TEXT,
    "vendor_id": TEXT,
}
ANY_CHANNEL = "ANY"


def build_touch_timeline(
    calls: DataFrame, messages: DataFrame, visits: DataFrame
) -> DataFrame:
    """Union the touch sources, dropping rows with a null account or timestamp. ``calls`` must have ``event_at_utc``."""
    call_renames = {"event_at_utc": "touched_at", "call_id": "interaction_id"}
    sources = [
        calls.withColumnsRenamed(call_renames).withColumn("channel", lit("CALL")),
        messages.withColumnRenamed("event_at", "touched_at"),
        visits.withColumnRenamed("event_at", "touched_at").withColumn(
            "channel", lit("FIELD_VISIT")
        ),
    ]
    touches = union_by_name(
        source.select(*(name for name in TOUCH_SCHEMA if name in source.columns))
        for source in sources
    )
    return touches.filter(col("account_id").isNotNull() & col("touched_at").isNotNull())


def get_deduplicated_touches(raw: Tables, calls: DataFrame | None = None) -> DataFrame:
    """Return the deduplicated touch timeline. Pass ``calls`` to reuse precomputed golden calls."""
    calls = call_events(raw["calls"]) if calls is None else calls
    return build_touch_timeline(
        calls, raw["message_events"].distinct(), raw["field_visits"].distinct()
    )


def get_raw_touches(raw: Tables) -> DataFrame:
    """Return the touch timeline without deduplication, saving three shuffles when only the latest touch is needed."""
    return build_touch_timeline(
        with_utc_time(raw["calls"]), raw["message_events"], raw["field_visits"]
    )


def estimate_rolling_reach(touches: DataFrame, window_days: int = 30) -> DataFrame:
    """Compute exact touch counts and approximate distinct accounts per day and channel over a trailing window.

    Touches are scanned once into a HyperLogLog sketch per day and channel. The rolling windows only merge
    these daily aggregates.
    """
    channel_filters = {channel: col("channel") == channel for channel in CHANNELS} | {
        ANY_CHANNEL: lit(True)
    }
    reached_accounts = touches.select(
        day_of("touched_at").alias("day"),
        *(
            when(condition, col("account_id")).alias(channel)
            for channel, condition in channel_filters.items()
        ),
    )
    daily_sketches = reached_accounts.groupBy("day").agg(
        *(count(channel).alias(f"{channel}_touches") for channel in channel_filters),
        *(distinct_sketch(channel).alias(channel) for channel in channel_filters),
    )
    last_report_day = least(
        date_add("day", window_days - 1), F.max("day").over(Window.partitionBy())
    )
    windowed_sketches = (
        fill_missing_periods(daily_sketches, "day")
        .withColumn("last_reported", last_report_day)
        .withColumn("day", explode(sequence("day", "last_reported")))
    )
    rows = (
        {
            "channel": channel,
            "touch_count": total(f"{channel}_touches"),
            "approx_accounts": coalesce_zero(
                hll_sketch_estimate(hll_union_agg(channel))
            ),
        }
        for channel in channel_filters
    )
    return aggregate_to_rows(windowed_sketches, ["day"], rows)


def interaction_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's deduplicated calls, messages and field visits with UTC timestamps."""
    return get_deduplicated_touches(RawTables(spark, data_dir))


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct accounts reached per day and channel over a trailing 30-day window."""
    return estimate_rolling_reach(get_deduplicated_touches(RawTables(spark, data_dir)))
