"""Tests for CSV I/O and for jobs that read a directory of raw files or staging tables."""

import csv
from decimal import Decimal

import pytest
from pyspark.sql.functions import spark_partition_id

from duesight.jobs.dashboard import report_from_golden
from duesight.jobs.golden_build import build_golden_files
from duesight.jobs.investigation import investigate, take_inventory
from duesight.jobs.staging import stage_files
from duesight.jobs.warehouse import clean_staging, publish_golden_layer
from duesight.sources.csv_files import (
    CsvSource,
    SourceError,
    read_folder,
    read_source,
    write_csv,
)
from duesight.sources.schemas import business_columns
from duesight.sources.storage import register_layer
from duesight.sources.tables import RawTables
from tests.support import (
    assert_same_rows,
    index_by_key,
    run_reference_sql,
    read_file_contents,
    values,
)

PAYMENT_HEADER = ",".join(business_columns("payments"))


@pytest.fixture(scope="module")
def csv_dir(spark, odd_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("csv")
    for table, df in RawTables(spark, odd_dir).items():
        write_csv(df.repartition(3), f"{output_dir}/{table}.csv")
    return output_dir


def write_lines(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))
    return str(path)


@pytest.mark.parametrize("threshold", ["10m", "-1"])
@pytest.mark.parametrize("table", ["borrowers", "field_visits", "promises_to_pay"])
def test_csv_round_trip_preserves_values(
    spark, configure, odd_dir, csv_dir, table, threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    assert_same_rows(
        RawTables(spark, str(csv_dir))[table], RawTables(spark, odd_dir)[table]
    )


@pytest.mark.usefixtures("as_if_large")
def test_large_csv_is_partitioned_and_preserves_row_order(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    path = write_lines(
        tmp_path / "payments.csv",
        PAYMENT_HEADER,
        *(f'P{n},"a,b",,,,1,,,' for n in range(1, 801)),
    )
    text_df = CsvSource(spark, path).text()
    assert text_df.select(spark_partition_id()).distinct().count() > 5
    actual = values(read_source(spark, path, "payments"), "load_seq", "payment_id")
    assert actual == [(n, f"P{n}") for n in range(1, 801)]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("line_end", ["\r\n", "\n"], ids=["crlf", "lf"])
def test_multiline_csv_is_partitioned_and_preserves_line_breaks(
    spark, configure, tmp_path, line_end
):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    texts = [
        "x\r\ny",
        "x\ny",
        "x\ry",
        "\n",
        "\r",
        'a "\r\n\r\n" b,',
        "plain",
        "#",
        "long\r\n" * 500,
    ] * 4
    with open(tmp_path / "payments.csv", "w", newline="") as file:
        writer = csv.writer(file, lineterminator=line_end, quoting=csv.QUOTE_ALL)
        writer.writerows(
            [business_columns("payments"), *([text, *[""] * 7, text] for text in texts)]
        )
    path = str(tmp_path / "payments.csv")
    assert (
        CsvSource(spark, path).text().select(spark_partition_id()).distinct().count()
        > 5
    )
    actual = values(
        read_source(spark, path, "payments"), "load_seq", "payment_id", "provider_id"
    )
    assert actual == [
        (load_seq, text, text) for load_seq, text in enumerate(texts, start=1)
    ]


@pytest.mark.parametrize(
    "content, refusal",
    [('a,b\n1,"x\n2,y\n', "never closed"), ('a,b\r1,"x\ny"\r', "must end in LF")],
)
def test_ambiguous_record_boundaries_are_rejected(spark, tmp_path, content, refusal):
    (tmp_path / "broken.csv").write_bytes(content.encode())
    with pytest.raises(Exception, match=refusal):
        CsvSource(spark, str(tmp_path / "broken.csv")).text().collect()


def test_strict_read_raises_on_cast_failure(spark, tmp_path):
    path = write_lines(tmp_path / "payments.csv", PAYMENT_HEADER, "P,,,,,plenty,,,")
    with pytest.raises(Exception, match="amount is not a valid decimal"):
        read_source(spark, path, "payments").collect()


def test_staging_reads_spreadsheet_export_without_truncating_fractions(spark, tmp_path):
    lines = [
        ",".join(business_columns("accounts")),
        "A,,,,,120.0,,,2026-01-01,,1.0",
        "B,,,,,1.50,,,,,1.0",
    ]
    (tmp_path / "accounts.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    stage_files(spark, str(tmp_path), str(tmp_path / "staging"), ["accounts"])
    staged = spark.read.parquet(str(tmp_path / "staging" / "accounts.parquet"))
    columns = ("account_id", "dpd", "schema_version", "cast_failed_flag")
    assert values(staged, *columns) == [
        ("A", 120, "1.0", False),
        ("B", None, "1.0", True),
    ]


def test_staging_keeps_and_flags_rows_with_cast_failures(spark, tmp_path):
    # Synthetic rows with two intentionally malformed fields.
    rows = [
        "P1,A,NA,2026-03-01 10:00:00,N/A,12.50, Success ,,",
        'P2,A,"",yesterday,R,plenty,SUCCESS,,',
    ]
    write_lines(tmp_path / "raw" / "payments.csv", PAYMENT_HEADER, *rows, rows[0])
    report = stage_files(
        spark, str(tmp_path / "raw"), str(tmp_path / "staging"), ["payments"]
    )
    counts = {name: tuple(metrics) for _, name, *metrics in values(report)}
    assert (counts["amount"], counts["borrower_id"], counts["load_seq"]) == (
        (3, 0, 1, 2),
        (3, 3, 0, 0),
        (3, 0, 0, 3),
    )

    staged = index_by_key(
        spark.read.parquet(str(tmp_path / "staging" / "payments.parquet")), "load_seq"
    )
    assert (staged[1]["amount"], staged[1]["payment_status"]) == (
        Decimal("12.50"),
        " Success ",
    )
    assert [staged[load_seq]["cast_failed_flag"] for load_seq in (1, 2, 3)] == [
        False,
        True,
        False,
    ]
    assert dict(staged[2]["failed_text"]) == {
        "event_at": "yesterday",
        "amount": "plenty",
    }
    assert all(
        row["source_file"].endswith("payments.csv") and row["staged_at"]
        for row in staged.values()
    )


@pytest.mark.parametrize("bad_part", ["a.csv", "z.csv"])
def test_staging_rejects_header_mismatch_in_any_part_and_preserves_existing_table(
    spark, tmp_path, bad_part
):
    source = tmp_path / "raw" / "agent_sessions.csv"
    staging = tmp_path / "staging"
    write_lines(
        source / "m.csv", "session_id,agent_id,login_at,logout_at", "S,G,,", "T,G,,"
    )
    stage_files(spark, str(source.parent), str(staging), ["agent_sessions"])
    before = read_file_contents(staging)
    write_lines(source / bad_part, "session_id,agent_id,logout_at,login_at", "U,G,,")
    with pytest.raises(SourceError, match="header"):
        stage_files(spark, str(source.parent), str(staging), ["agent_sessions"])
    assert read_file_contents(staging) == before


def test_reporting_rejects_incomplete_golden_layer(spark, odd_dir, tmp_path):
    for expected_error in ("has no golden_borrowers", "lacks the columns name"):
        with pytest.raises(SourceError, match=expected_error):
            report_from_golden(spark, str(tmp_path), odd_dir, str(tmp_path / "reports"))
        write_lines(tmp_path / "golden_borrowers.csv", "borrower_id", "B")
    assert not (tmp_path / "reports").exists()


@pytest.mark.parametrize("job", [build_golden_files, investigate])
def test_missing_source_fails_before_writing_output(spark, tmp_path, job):
    write_lines(tmp_path / "raw" / "payments.csv", PAYMENT_HEADER)
    with pytest.raises(SourceError, match="borrowers, accounts, agents, calls"):
        job(spark, str(tmp_path / "raw"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_inventory_profiles_records_as_strings_and_stores_inferred_schema(
    spark, tmp_path
):
    write_lines(
        tmp_path / "raw" / "odd.name.csv",
        "n,a.b",
        '7,"x\ny"',
        '7,"x\ny"',
        '007,"x\ny"',
        "8,",
        '8,""',
    )
    write_lines(tmp_path / "raw" / "bare.csv", "only,a,header")
    inventory = take_inventory(spark, str(tmp_path / "raw"), str(tmp_path))
    assert values(inventory) == [("bare", 0, 3, 0, 2), ("odd.name", 5, 2, 1, 1)]
    stored = index_by_key(
        spark.read.parquet(str(tmp_path / "raw_file_inventory.parquet")), "dataset"
    )
    assert stored["odd.name"]["inferred_schema"] == "struct<n:int,a.b:string>"
    assert (
        values(read_folder(spark, str(tmp_path / "raw"))["odd.name"], "n")
        == [(7,)] * 3 + [(8,)] * 2
    )


def test_layer_cannot_overwrite_its_input(spark, odd_dir):
    with pytest.raises(ValueError, match="folder of its own"):
        clean_staging(spark, odd_dir, f"file:{odd_dir}/")


def test_published_layer_can_be_queried_in_sql(spark, odd_dir, tmp_path):
    publish_golden_layer(spark, odd_dir, str(tmp_path))
    for _ in range(2):
        register_layer(spark, str(tmp_path / "golden"), "golden")
    assert len(spark.catalog.listTables("golden")) == 8
    expected = run_reference_sql("clean_payments", odd_dir).select(
        business_columns("payments")
    )
    assert_same_rows(spark.sql("SELECT * FROM golden.payments"), expected)
