"""Latest-touch, any-touch and path attribution.

All three use a single as-of join, so their cost scales with the sum of payments and touches rather than
their product, even for an account that has millions of both.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode_outer,
    expr,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from duesight.functions.measures import (
    money_total,
    coalesce_zero,
    percent,
    rounded_percent,
    total,
)
from duesight.functions.times import days
from duesight.operators.ordered import as_of_join, greatest_before, sum_preceding
from duesight.operators.reshape import aggregate_to_rows, explode_rows, union_by_name
from duesight.operators.skew import HotKeys, find_hot_keys, salted_lookup_join
from duesight.plans.attribution.timeline import (
    ANY_CHANNEL,
    TOUCH_SCHEMA,
    get_raw_touches,
    get_deduplicated_touches,
)
from duesight.plans.golden.events import get_valid_recoveries
from duesight.policy import ATTRIBUTION_DAYS, ATTRIBUTION_WINDOWS, CHANNELS, NO_TOUCH
from duesight.sources.schemas import MONEY, TEXT, TIME
from duesight.sources.storage import materialize, publish
from duesight.sources.tables import RawTables, Tables

ATTRIBUTION_SCHEMA = {
    "payment_id": TEXT,
    "account_id": TEXT,
    "paid_at": TIME,
    "amount": MONEY,
    "channel": TEXT,
    "interaction_id": TEXT,
    "touched_at": TIME,
    "agent_id": TEXT,
    "campaign_id": TEXT,
    "vendor_id": TEXT,
    "window_days": "int",
    "method": TEXT,
}


def _is_within_window(touch_time_col: str, window_days: int | None) -> Column:
    """Check whether a prior touch falls within the payment's lookback window (lower bound inclusive)."""
    if window_days is None:
        return col(touch_time_col).isNotNull()
    return col(touch_time_col) >= col("paid_at") - days(window_days)


def attribute_to_latest_touch(
    recoveries: DataFrame,
    touches: DataFrame,
    window_days: int = ATTRIBUTION_DAYS,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Attribute each recovery to its account's latest touch in the window, or to ``NO_PRIOR_INTERACTION``.

    Timestamp ties are broken by channel and then by the ID columns. Each touch is joined as a single struct,
    so a null agent or campaign is never filled from an older touch. The four ID columns are optional in
    ``touches``; any that are missing are also omitted from the result.
    """
    touch_struct = struct(
        *(name for name in list(TOUCH_SCHEMA)[1:] if name in touches.columns)
    )
    events = touches.select(
        "account_id", col("touched_at").alias("paid_at"), touch_struct.alias("touch")
    )
    attributed = (
        as_of_join(
            recoveries,
            events,
            ["account_id"],
            "paid_at",
            [greatest_before("touch")],
            hot,
        )
        .withColumn(
            "touch",
            when(_is_within_window("touch.touched_at", window_days), col("touch")),
        )
        .select(*recoveries.columns, "touch.*")
        .withColumns(
            {
                "channel": coalesce("channel", lit(NO_TOUCH)),
                "window_days": lit(window_days),
                "method": lit("LATEST_TOUCH"),
            }
        )
    )
    return attributed.select(
        *(name for name in ATTRIBUTION_SCHEMA if name in attributed.columns)
    )


def find_hot_accounts(raw: Tables) -> HotKeys:
    """Find accounts with skewed payment or touch counts, using the raw feeds because they are cheapest to scan."""
    feeds = ("payments", "calls", "message_events", "field_visits")
    return find_hot_keys(
        union_by_name(raw[feed].select("account_id") for feed in feeds), ["account_id"]
    )


def build_attribution(
    raw: Tables,
    window_days: int = ATTRIBUTION_DAYS,
    recoveries: DataFrame | None = None,
) -> DataFrame:
    """Build latest-touch attribution from the raw feeds. Pass ``recoveries`` to reuse precomputed valid recoveries."""
    recoveries = get_valid_recoveries(raw) if recoveries is None else recoveries
    return attribute_to_latest_touch(
        recoveries, get_raw_touches(raw), window_days, find_hot_accounts(raw)
    )


def build_channel_attribution(
    raw: Tables, window_days: int = ATTRIBUTION_DAYS
) -> DataFrame:
    """Build latest-touch attribution with only each touch's timestamp and channel, to reduce shuffle size."""
    touches = get_raw_touches(raw).select("account_id", "touched_at", "channel")
    return attribute_to_latest_touch(
        get_valid_recoveries(raw), touches, window_days, find_hot_accounts(raw)
    )


def summarise_windows(
    attributed: DataFrame, windows: Sequence[int] = ATTRIBUTION_WINDOWS
) -> DataFrame:
    """Aggregate payment count, recovery and recovery share by channel and lookback window.

    ``attributed`` must have been built with the longest window.
    """
    window_rows = (
        {
            "window_days": lookback,
            "channel": when(
                _is_within_window("touched_at", lookback), col("channel")
            ).otherwise(NO_TOUCH),
        }
        for lookback in windows
    )
    window_total = F.sum("recovery").over(Window.partitionBy("window_days"))
    return (
        explode_rows(attributed, ["amount"], window_rows)
        .groupBy("window_days", "channel")
        .agg(count("*").alias("payment_count"), money_total("amount").alias("recovery"))
        .withColumn("recovery_share_pct", rounded_percent("recovery", window_total))
    )


def measure_touch_coverage(
    recoveries: DataFrame,
    touches: DataFrame,
    windows: Sequence[int] = ATTRIBUTION_WINDOWS,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Compute the recovery preceded by any touch on each channel, per window and with an unbounded lookback."""
    channel_times = [
        when(col("channel") == channel, col("touched_at")).alias(channel)
        for channel in CHANNELS
    ]
    events = touches.select(
        "account_id",
        col("touched_at").alias("paid_at"),
        *channel_times,
        col("touched_at").alias(ANY_CHANNEL)
    )
    channels = (*CHANNELS, ANY_CHANNEL)
    joined = as_of_join(
        recoveries,
        events,
        ["account_id"],
        "paid_at",
        [*map(greatest_before, channels)],
        hot,
    )

    def build_row(lookback: int | None, channel: str) -> dict[str, object]:
        is_covered = _is_within_window(channel, lookback)
        return {
            "lookback": "UNBOUNDED" if lookback is None else str(lookback),
            "channel": channel,
            "payment_count": count_if(is_covered),
            "recovery": money_total("amount", is_covered),
            "all_recovery": money_total("amount"),
        }

    coverage = aggregate_to_rows(
        joined,
        [],
        (
            build_row(lookback, channel)
            for lookback in (*windows, None)
            for channel in channels
        ),
    )
    return coverage.withColumn(
        "recovery_share_pct", percent("recovery", "all_recovery")
    ).drop("all_recovery")


def summarise_paths(
    recoveries: DataFrame, touches: DataFrame, window_days: int = ATTRIBUTION_DAYS
) -> DataFrame:
    """Aggregate payments, recovery and touches by path (the channels in the window, ordered by latest touch).

    Each payment does two as-of lookups per channel on its account: one at the payment time and one just
    before the window starts. The difference between the two running counts is the number of touches in the
    window. Collected arrays hold one element per channel, never one per touch.
    """
    account_channels = touches.groupBy("account_id").agg(
        collect_set("channel").alias("channels")
    )
    payment_channels = salted_lookup_join(
        recoveries, account_channels, ["account_id"], ["payment_id"]
    ).withColumn("channel", explode_outer("channels"))
    before_window = col("paid_at") - days(window_days) - expr("INTERVAL 1 MICROSECOND")
    window_bounds = explode_rows(
        payment_channels,
        [*recoveries.columns, "channel"],
        [
            {"touched_at": col("paid_at"), "sign": 1},
            {"touched_at": before_window, "sign": -1},
        ],
    )
    events = touches.withColumns(
        {"latest": col("touched_at"), "seen": lit(1).cast("bigint")}
    )
    running_aggs = [greatest_before("latest"), sum_preceding("seen")]
    path_step = when(
        _is_within_window("latest", window_days), struct("latest", "channel")
    )
    payment_paths = (
        as_of_join(
            window_bounds, events, ["account_id", "channel"], "touched_at", running_aggs
        )
        .groupBy("payment_id", "amount")
        .agg(
            sort_array(collect_list(path_step)).alias("steps"),
            F.sum(col("sign") * coalesce_zero("seen")).alias("touches"),
        )
    )
    path = when(size("steps") > 0, array_join("steps.channel", ">")).otherwise(NO_TOUCH)
    return payment_paths.groupBy(path.alias("path")).agg(
        count("*").alias("payment_count"),
        money_total("amount").alias("recovery"),
        total("touches").alias("touch_count"),
    )


def latest_touch_attribution(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window_days: int = ATTRIBUTION_DAYS,
) -> DataFrame:
    """Attribute each successful payment to the latest prior interaction and publish the result."""
    return publish(
        build_attribution(RawTables(spark, data_dir), window_days),
        output_dir,
        "latest_touch_attribution",
    )


def attribution_window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare latest-touch recovery per channel across attribution windows."""
    return summarise_windows(
        build_channel_attribution(RawTables(spark, data_dir), max(ATTRIBUTION_WINDOWS))
    )


def any_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute recovery to every channel with a prior touch. Channel shares can overlap."""
    raw = RawTables(spark, data_dir)
    return measure_touch_coverage(
        get_valid_recoveries(raw), get_raw_touches(raw), hot=find_hot_accounts(raw)
    )


def touch_paths(
    spark: SparkSession, data_dir: str, window_days: int = ATTRIBUTION_DAYS
) -> DataFrame:
    """Summarise the channel sequences that precede payments, which latest-touch attribution does not capture."""
    raw = RawTables(spark, data_dir)
    touches = materialize(
        get_deduplicated_touches(raw).select("account_id", "touched_at", "channel")
    )
    return summarise_paths(materialize(get_valid_recoveries(raw)), touches, window_days)
