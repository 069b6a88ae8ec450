"""Registry of the reports, batch jobs and streaming jobs that can be run by name."""

import inspect
import pkgutil
from collections.abc import Callable
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from duesight import jobs, plans
from duesight.sources.tables import RawTables
from duesight.streaming.calls import CallDeduplicator, CallQualityMonitor
from duesight.streaming.payments import DailyRecoveryTracker, LatestTouchTracker
from duesight.streaming.status import AccountStatusTracker

Command = Callable[..., DataFrame]

STANDALONE_STREAMS = {
    "dedup_calls": CallDeduplicator,
    "account_status": AccountStatusTracker,
}
STREAMS_WITH_MASTER_DATA = {
    "quality_monitor": CallQualityMonitor,
    "daily_recovery": DailyRecoveryTracker,
    "latest_touch": LatestTouchTracker,
}


def stream(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    job: str,
    master_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Run a streaming job on all available data, or indefinitely given a trigger interval such as "1 minute".

    The jobs are dedup_calls, account_status, quality_monitor, daily_recovery and latest_touch. The last
    three read account and agent master data from ``master_dir``.
    """
    if job in STANDALONE_STREAMS:
        streaming_job = STANDALONE_STREAMS[job](spark, landing_dir, state_dir)
    elif job not in STREAMS_WITH_MASTER_DATA:
        raise ValueError(
            f"Unknown streaming job {job!r}; choose from {[*STANDALONE_STREAMS, *STREAMS_WITH_MASTER_DATA]}"
        )
    elif master_dir is None:
        raise ValueError(f"The streaming job {job} needs a master folder")
    else:
        streaming_job = STREAMS_WITH_MASTER_DATA[job](
            spark, landing_dir, state_dir, RawTables(spark, master_dir)
        )
    streaming_job.start(every).awaitTermination()
    return streaming_job.result()


def backfill_daily_recovery(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    master_dir: str,
    start: date,
    end: date,
) -> DataFrame:
    """Catch up a stopped daily_recovery stream, then backfill too-late payments dated ``start`` through ``end``."""
    tracker = DailyRecoveryTracker(
        spark, landing_dir, state_dir, RawTables(spark, master_dir)
    )
    tracker.catch_up()
    tracker.request_backfill(start, end)
    return tracker.catch_up()


def discover_commands() -> dict[str, Command]:
    """Return all commands by name, including the streaming commands.

    A public function in ``plans`` or ``jobs`` is a command if it returns a DataFrame and its first two
    parameters are ``spark`` and a ``*_dir`` path.
    """
    commands: dict[str, Command] = {}
    for package in (plans, jobs):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                first_param, second_param, *_ = [
                    *inspect.signature(function).parameters,
                    "",
                    "",
                ]
                is_public_definition = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                returns_dataframe = function.__annotations__.get("return") is DataFrame
                if (
                    is_public_definition
                    and returns_dataframe
                    and first_param == "spark"
                    and second_param.endswith("_dir")
                ):
                    commands[name] = function
    return {
        **commands,
        "stream": stream,
        "backfill_daily_recovery": backfill_daily_recovery,
    }
