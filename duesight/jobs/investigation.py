"""Inventory and data quality profiling for a directory of unvalidated raw CSV files."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    format_string,
    lit,
    row_number,
    zip_with,
)

from duesight.functions.measures import money_total, total
from duesight.functions.rules import has_unresolved_borrower, is_valid_recovery
from duesight.operators.dedup import count_occurrences_by_hash
from duesight.operators.reshape import (
    aggregate_to_rows,
    union_with_label,
    union_by_name,
)
from duesight.plans.features.agents import summarise_sessions
from duesight.plans.golden.audit import successful_recovery
from duesight.plans.golden.entities import canonical_accounts, canonical_borrowers
from duesight.plans.metrics.promises import measure_kept_rate
from duesight.plans.portfolio.makeup import compute_coverage, compute_segment_mix
from duesight.plans.quality.profiling import (
    count_categories,
    profile_keys,
    profile_missing_values,
    profile_status_history,
)
from duesight.sources.csv_files import (
    CsvSource,
    SourceError,
    find_sources,
    infer_types,
    require_sources,
    cast_to_schema,
)
from duesight.sources.schemas import (
    CORE_TABLES,
    MONEY_TOTAL,
    SCHEMAS,
    TEXT,
    business_columns,
    id_column,
)
from duesight.sources.storage import run_concurrently, materialize, publish
from duesight.sources.tables import Tables

INVESTIGATED_TABLES = (
    *CORE_TABLES,
    "account_status_history",
    "call_attempts",
    "field_visits",
    "promises_to_pay",
    "agent_sessions",
)


def _rename_columns_by_position(text: DataFrame) -> DataFrame:
    return text.toDF(*(f"field_{i}" for i in range(len(text.columns))))


def _profile_raw_text(text: DataFrame, header: Sequence[str]) -> DataFrame:
    """Profile a source, counting duplicates on raw strings because inferred types would equate ``007`` and ``7``."""
    text = _rename_columns_by_position(text)
    stats_df = infer_types(
        count_occurrences_by_hash(text, text.columns),
        text.columns,
        total("occurrences").alias("row_count"),
        lit(len(header)).alias("column_count"),
        (total("occurrences") - count("*")).alias("exact_duplicates"),
    )
    fields = zip_with(
        lit(list(header)), "types", lambda name, dtype: concat_ws(":", name, dtype)
    )
    schema = format_string("struct<%s>", array_join(fields, ","))
    return materialize(stats_df.withColumn("inferred_schema", schema).drop("types"))


def _profile_source(spark: SparkSession, path: str) -> DataFrame:
    source = CsvSource(spark, path)
    return _profile_raw_text(
        materialize(_rename_columns_by_position(source.text())), source.columns
    )


def _publish_inventory(
    profiles: Mapping[str, DataFrame], output_dir: str | None
) -> DataFrame:
    by_size = Window.orderBy(desc("row_count"), "dataset")
    inventory = union_with_label("dataset", profiles).withColumn(
        "size_rank", row_number().over(by_size)
    )
    return publish(inventory, output_dir, "raw_file_inventory")


def take_inventory(
    spark: SparkSession, raw_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return row, column and duplicate counts for each CSV source in ``raw_dir``, ranked by row count.

    No declared schema is required. The published table also includes each source's inferred schema.
    """
    sources = find_sources(spark, raw_dir)
    if not sources:
        raise SourceError(f"{raw_dir} has no CSV source")
    profiles = run_concurrently(
        spark,
        {name: partial(_profile_source, spark, path) for name, path in sources.items()},
    )
    return _publish_inventory(profiles, output_dir).drop("inferred_schema")


def main_findings(raw: Tables) -> DataFrame:
    """Report duplicates, conflicts, broken foreign keys and overstated recovery as ``dataset, finding, value``."""

    def aggregate_findings(table: str, df: DataFrame, **metrics: Column) -> DataFrame:
        rows = (
            {"dataset": table, "finding": name, "value": expr.cast(MONEY_TOTAL)}
            for name, expr in metrics.items()
        )
        return aggregate_to_rows(df, [], rows)

    def profile_duplicates(table: str, **metrics: Column) -> DataFrame:
        return aggregate_findings(
            table,
            count_occurrences_by_hash(raw[table], business_columns(table)),
            raw_rows=total("occurrences"),
            unique_ids=count_distinct(id_column(table)),
            exact_duplicates=total("occurrences") - count("*"),
            **metrics,
        )

    conflict_count = count_if("borrower_profile_conflict_flag")
    return union_by_name(
        [
            profile_duplicates("borrowers"),
            aggregate_findings(
                "borrowers",
                canonical_borrowers(raw["borrowers"]),
                conflicting_ids=conflict_count,
            ),
            profile_duplicates(
                "calls",
                missing_agent_ids=total("occurrences", col("agent_id").isNull()),
                missing_timestamps=total("occurrences", col("event_at").isNull()),
            ),
            profile_duplicates(
                "payments",
                raw_recovery=money_total(
                    col("amount") * col("occurrences"), is_valid_recovery()
                ),
                deduplicated_recovery=successful_recovery(),
            ),
            aggregate_findings(
                "accounts",
                canonical_accounts(raw["accounts"], raw["borrowers"]),
                missing_links=count_if("borrower_link_missing_flag"),
                unresolved_links=count_if("borrower_link_unresolved_flag"),
                total_unresolved=count_if(has_unresolved_borrower()),
            ),
        ]
    )


def investigate(spark: SparkSession, raw_dir: str, output_dir: str) -> DataFrame:
    """Profile the CSV sources in ``raw_dir``, publish every report, and return the published main findings.

    The job fails before writing anything if a required source or one of its columns is missing.
    Each source is parsed once, into a table that holds both typed values and raw strings.
    """

    def load_source(path: str, table: str) -> tuple[DataFrame, DataFrame]:
        source = CsvSource(spark, path)
        schema = SCHEMAS[table]
        cast_columns = [name for name, dtype in schema.items() if dtype != TEXT]
        raw_columns = (col(name).alias(f"{name}_text") for name in cast_columns)
        df = materialize(
            cast_to_schema(source.declared_text(table), schema, *raw_columns)
        )
        text = df.select(
            *(
                f"{name}_text" if name in cast_columns else name
                for name in source.columns
            )
        )
        return df.select(*schema), text.toDF(*source.columns)

    paths = require_sources(spark, raw_dir, INVESTIGATED_TABLES)
    loaded = run_concurrently(
        spark,
        {table: partial(load_source, path, table) for table, path in paths.items()},
    )
    raw = {table: typed_df for table, (typed_df, _) in loaded.items()}
    reports = {
        "findings": main_findings(raw),
        "key_profile": profile_keys(raw),
        "missing_value_profile": profile_missing_values(raw),
        "category_frequencies": count_categories(raw),
        "status_history_profile": profile_status_history(raw["account_status_history"]),
        "portfolio_mix": compute_segment_mix(raw["accounts"]),
        "contact_coverage": compute_coverage(raw),
        "ptp_kept_rate": measure_kept_rate(raw["promises_to_pay"]),
        "session_summary": summarise_sessions(raw["agent_sessions"]),
    }
    steps = {
        name: partial(publish, df, output_dir, name) for name, df in reports.items()
    }
    sources = find_sources(spark, raw_dir)
    steps |= {path: partial(_profile_source, spark, path) for path in sources.values()}
    steps |= {
        paths[table]: partial(_profile_raw_text, text, text.columns)
        for table, (_, text) in loaded.items()
    }
    results = run_concurrently(spark, steps)
    _publish_inventory(
        {name: results[path] for name, path in sources.items()}, output_dir
    )
    return results["findings"]
