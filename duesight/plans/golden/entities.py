"""Golden borrowers, accounts and agents. Conflicts and broken foreign keys are flagged, never repaired."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, lit

from duesight.functions.measures import varies
from duesight.operators.dedup import (
    top_row_per_key,
    count_occurrences,
    deduplicate_keep_first,
)
from duesight.operators.skew import (
    HotKeys,
    find_hot_keys,
    apply_per_key,
    with_membership,
)
from duesight.sources.schemas import business_columns
from duesight.sources.tables import RawTables

BORROWER_ATTRIBUTES = ("name", "phone", "email", "city", "state")
AGENT_ATTRIBUTES = (
    "employee_code",
    "agent_name",
    "vendor_id",
    "team",
    "status",
    "joined_at",
)

# Rank profiles by latest update, nulls last, breaking ties in favour of the later source row.
PROFILE_ORDER_COLUMNS = ("updated_at", "load_seq")


def has_conflicting_values(attributes: tuple[str, ...]) -> Column:
    """Return an aggregate expression that is true if any attribute has multiple distinct non-null values."""
    return reduce(or_, map(varies, attributes))


def canonical_borrowers(borrowers: DataFrame) -> DataFrame:
    """Return the latest profile for each borrower after removing exact duplicates.

    ``borrower_profile_conflict_flag`` marks ids with conflicting versions. ``identity_conflict_flag``
    marks ids that appear in multiple source rows, including exact duplicates.
    """
    columns = business_columns("borrowers")
    flags = {
        "borrower_profile_conflict_flag": has_conflicting_values(BORROWER_ATTRIBUTES),
        "identity_conflict_flag": (count("*") > 1) | bool_or("has_copy"),
    }

    def select_latest_profiles(df: DataFrame, _: HotKeys) -> DataFrame:
        versions = deduplicate_keep_first(
            df, columns, also={"has_copy": varies("load_seq")}
        )
        return top_row_per_key(
            versions, ["borrower_id"], PROFILE_ORDER_COLUMNS, columns[1:], flags
        )

    latest_profiles = apply_per_key(
        borrowers.filter(col("borrower_id").isNotNull()),
        "borrower_id",
        select_latest_profiles,
    )
    return latest_profiles.withColumn(
        "profile_snapshot_rule", lit("latest_updated_at_after_exact_dedup")
    )


def canonical_accounts(accounts: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Return all accounts, flagging those whose ``borrower_id`` is null or not found in ``borrowers``."""
    joined = with_membership(
        accounts, borrowers, ["borrower_id"], "is_known", ["account_id"]
    )
    is_missing = col("borrower_id").isNull()
    return joined.select(
        *business_columns("accounts"),
        is_missing.alias("borrower_link_missing_flag"),
        (~is_missing & ~col("is_known")).alias("borrower_link_unresolved_flag"),
    )


def get_latest_agent_profiles(agents: DataFrame) -> DataFrame:
    """Return each agent's latest profile, flagging conflicts. Exact duplicates are not removed first."""
    return top_row_per_key(
        agents.filter(col("agent_id").isNotNull()),
        ["agent_id"],
        PROFILE_ORDER_COLUMNS,
        business_columns("agents")[1:],
        {"agent_profile_conflict_flag": has_conflicting_values(AGENT_ATTRIBUTES)},
    )


def canonical_agents(
    agents: DataFrame, all_agents: DataFrame | None = None
) -> DataFrame:
    """Return the latest agent profiles, flagging employee codes that appear in multiple source rows.

    The count includes the agent's own rows and treats null as a code. When ``agents`` is a subset of
    the ids, pass the full table as ``all_agents`` to count codes across all rows.
    """
    all_agents = agents if all_agents is None else all_agents
    flagged = with_membership(
        get_latest_agent_profiles(agents),
        count_occurrences(all_agents, ["employee_code"]).filter(col("occurrences") > 1),
        ["employee_code"],
        "employee_code_not_unique_global_flag",
        ["agent_id"],
        null_safe=True,
        hot=find_hot_keys(agents, ["employee_code"]),
    )
    return flagged.withColumn(
        "profile_snapshot_rule", lit("latest_updated_at_after_retaining_agent_id")
    )


def golden_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one current profile per borrower, with identity conflicts flagged."""
    return canonical_borrowers(RawTables(spark, data_dir)["borrowers"])


def golden_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account master, with missing and unresolved borrower links flagged."""
    raw = RawTables(spark, data_dir)
    return canonical_accounts(raw["accounts"], raw["borrowers"])


def golden_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one current profile per agent, with conflicts and duplicate employee codes flagged."""
    return canonical_agents(RawTables(spark, data_dir)["agents"])
