"""Shared pytest fixtures, including the Spark session."""

import pytest

from duesight.session import build_session
from duesight.sources.batches import BatchLog
from tests.odd_feeds import write_edge_case_feeds


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.default.parallelism": "2",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_feeds(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of a test."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Force large-input query plans, so hot keys are split and ordered operations span multiple segments."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(params=["small", "as_if_large"])
def either_size(request):
    """Run a test with both small-input and large-input query plans."""
    if request.param != "small":
        request.getfixturevalue(request.param)


@pytest.fixture
def stop_once(monkeypatch):
    """Inject a one-time failure just before or just after the next write to a given table."""
    original_append = BatchLog.append

    def inject_failure(table, after_writing=False):
        def failing_append(log, df, batch_id):
            if f"/{table}/" not in f"{log.path}/":
                return original_append(log, df, batch_id)
            monkeypatch.setattr(BatchLog, "append", original_append)
            if after_writing:
                original_append(log, df, batch_id)
            raise RuntimeError("stopped on purpose")

        monkeypatch.setattr(BatchLog, "append", failing_append)

    return inject_failure
