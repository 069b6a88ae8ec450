"""Reports with a SQL equivalent return the same rows as their DuckDB reference queries."""

import pytest

from duesight.catalog import discover_commands
from duesight.check_sql import find_sql_files
from tests.support import assert_same_rows, run_reference_sql

COMMANDS_WITH_SQL = {
    name: command
    for name, command in discover_commands().items()
    if name in find_sql_files()
}
REPORTS = [
    name
    for name, command in COMMANDS_WITH_SQL.items()
    if command.__module__.startswith("duesight.plans")
]


@pytest.mark.usefixtures("as_if_large")
def test_golden_payments_scans_source_at_most_three_times(spark, capsys, odd_dir):
    result_df = COMMANDS_WITH_SQL["golden_payments"](spark, odd_dir)
    result_df.explain()
    scans = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "FileScan" in line and "payment_id" in line
    ]
    assert 0 < len(scans) <= 3
    assert_same_rows(result_df, run_reference_sql("golden_payments", odd_dir))


@pytest.mark.parametrize("name", ["timestamp_profile", "local_time_activity"])
def test_session_settings_do_not_change_results(spark, configure, odd_dir, name):
    configure(
        {
            "spark.sql.session.timeZone": "America/Santiago",
            "spark.sql.ansi.enabled": "false",
        }
    )
    assert_same_rows(
        COMMANDS_WITH_SQL[name](spark, odd_dir), run_reference_sql(name, odd_dir)
    )
