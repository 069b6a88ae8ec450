"""Incremental jobs update only the affected state and are idempotent across failures and reruns."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from duesight.jobs.backfill import DailyStore, backfill_days, build_days
from duesight.jobs.corrections import (
    MonthlyRecoveryStore,
    backfill_recovery,
    correct_recovery,
)
from duesight.sources.batches import KeyedTable, TieredLog
from duesight.sources.storage import (
    exists,
    materialize,
    materialize_all,
    scratch_scope,
    get_shared_root,
)
from duesight.sources.tables import RawTables
from tests.support import (
    at,
    day,
    read_file_contents,
    paid,
    values,
    write_feeds,
)


def test_keyed_table_applies_batches_in_order_across_snapshots(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        {"key": "string", "value": "bigint"},
        ["key"],
        snapshot_every=3,
    )

    def make_df(mapping):
        columns = {
            "key": pa.array(list(mapping), pa.string()),
            "value": pa.array(mapping.values(), pa.int64()),
        }
        return spark.createDataFrame(pa.table(columns))

    changes = [
        ({"a": 1, None: 1}, []),
        ({"b": 2}, ["a"]),
        ({None: 3}, []),
        ({"a": 4}, [None]),
        ({"a": 5}, ["b"]),
    ]
    expected = [{}]
    for batch_id, (upserted, deleted) in enumerate(changes):
        table.upsert(make_df(upserted), batch_id, make_df(dict.fromkeys(deleted)))
        expected.append(
            {
                key: value
                for key, value in {**expected[-1], **upserted}.items()
                if key not in deleted
            }
        )
    table.upsert(make_df({"a": 99}), 1)
    assert [
        dict(values(table.read(before=batch_id))) for batch_id in range(6)
    ] == expected
    assert table.snapshots.batches() == [2]

    (tmp_path / "changes" / "batch=4" / "_SUCCESS").unlink()
    assert dict(values(table.read())) == expected[4]
    table.upsert(make_df({"c": 6}), 7)
    with pytest.raises(ValueError, match="cannot be applied after"):
        table.upsert(make_df({"c": 0}), 6)


def test_tiered_log_compaction_limits_directories_read(spark, tmp_path, stop_once):
    log = TieredLog(
        spark,
        str(tmp_path / "log"),
        {"parity": "bigint", "id": "bigint"},
        ["parity", "id"],
        fan_in=3,
    )
    batches = [
        spark.range(i, i + 1, 1, 1).selectExpr("id % 2 AS parity", "id")
        for i in range(13)
    ]
    for batch_id, batch_df in enumerate(batches):
        if batch_id == 8:
            stop_once("log_tier2")
            with pytest.raises(RuntimeError, match="on purpose"):
                log.append(batch_df, batch_id)
            assert log.read().count() == 9
        log.append(batch_df, batch_id)
    for before, num_dirs in ((2, 2), (9, 1), (13, 3)):
        assert values(log.read(before), "id") == [
            (batch_id,) for batch_id in range(before)
        ]
        assert (
            len({path.split("/parity=")[0] for path in log.read(before).inputFiles()})
            == num_dirs
        )


def test_scratch_scope_uses_shared_root_and_deletes_only_its_own_files(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        files = [
            df.inputFiles()[0] for df in materialize_all(spark.range(1), spark.range(2))
        ]
        assert all(
            exists(spark, path) and Path(get_shared_root(spark)).name in path
            for path in files
        )
    assert not any(exists(spark, path) for path in files)
    assert unscoped_df.count() == 3


@pytest.mark.usefixtures("either_size")
def test_late_payments_correct_open_months_only(spark, tmp_path):
    payments = [
        paid("on time", "2026-01-10", 1, ingestion_at="2026-01-31 23:00"),
        paid("late", "2026-01-10", 10, ingestion_at="2026-03-02 23:00"),
        paid("too late", "2026-01-10", 100, ingestion_at="2026-03-03"),
        paid("undisturbed", "2025-12-10", 7, ingestion_at="2025-12-10"),
    ]
    data_dir = write_feeds(tmp_path / "raw", payments=payments)
    state_dir = str(tmp_path / "state")
    raw = RawTables(spark, data_dir)
    store = MonthlyRecoveryStore(spark, state_dir)

    def update(as_of):
        return values(
            store.update(raw["payments"], raw["accounts"], day(as_of)),
            "month",
            "corrected",
        )

    assert update("2026-02-01") == [(day("2025-12-01"), 7), (day("2026-01-01"), 1)]
    assert update("2026-03-03") == [(day("2026-01-01"), 11)]
    assert update("2026-04-01") == []
    assert values(store.set_aside.read(), "payment_id") == [("too late",)]
    assert values(correct_recovery(spark, data_dir, state_dir, day("2026-04-01")))[1][
        1:
    ] == (1, 11, 10, 100, 1, 1)
    restated_df = backfill_recovery(
        spark, data_dir, state_dir, day("2026-01-01"), day("2026-01-31")
    )
    assert values(restated_df, "corrected", "left_for_backfill") == [(7, 0), (111, 0)]


def test_backfill_clears_stale_partitions_only_within_its_range(spark, tmp_path):
    state_dir = tmp_path / "state"
    initial_payments = [paid("moves out", "2026-01-10"), paid("outside", "2026-02-10")]
    late_payments = [paid("moves out", "2026-02-10"), paid("new", "2026-01-31 23:59")]
    build_days(
        spark,
        write_feeds(tmp_path / "known", payments=initial_payments),
        str(state_dir),
    )
    out_of_range = read_file_contents(state_dir / "golden_payments" / "day=2026-02-10")
    data_dir = write_feeds(tmp_path / "all", payments=initial_payments + late_payments)
    for _ in range(2):
        metrics_df = backfill_days(
            spark, data_dir, str(state_dir), day("2026-01-01"), day("2026-01-31")
        )
        daily_metrics = values(metrics_df, "day", "valid_payments", "backfilled")
        assert daily_metrics == [
            (day("2026-01-31"), 1, True),
            (day("2026-02-10"), 1, False),
        ]
    assert (
        out_of_range
        and read_file_contents(state_dir / "golden_payments" / "day=2026-02-10")
        == out_of_range
    )
    assert values(
        spark.read.parquet(str(state_dir / "golden_payments")), "payment_id"
    ) == [("new",), ("outside",)]
    assert values(DailyStore(spark, str(state_dir)).runs.read(), "end_day") == [
        (None,),
        *[(day("2026-01-31"),)] * 2,
    ]
