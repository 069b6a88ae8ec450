"""Reports on duplicate, conflicting and shared identifiers. They are diagnostic only and do not merge entities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    when,
)

from duesight.functions.measures import coalesce_zero, varies
from duesight.operators.components import connected_components
from duesight.operators.dedup import count_occurrences
from duesight.operators.reshape import explode_rows, union_with_label
from duesight.operators.skew import find_hot_keys, salted_lookup_join
from duesight.plans.golden.audit import successful_recovery
from duesight.plans.golden.events import get_distinct_payment_versions, winning_payments
from duesight.sources.schemas import CORE_TABLES, business_columns, id_column
from duesight.sources.storage import materialize
from duesight.sources.tables import RawTables, Tables

ATTRIBUTE_COUNTS = {
    "names": "name",
    "phones": "phone",
    "emails": "email",
    "cities": "city",
    "states": "state",
}


def find_profile_conflicts(borrowers: DataFrame) -> DataFrame:
    """Return borrower IDs with conflicting attribute values, and the distinct count of each attribute."""
    return (
        borrowers.filter(col("borrower_id").isNotNull())
        .groupBy("borrower_id")
        .agg(
            count("*").alias("raw_rows"),
            *(
                count_distinct(column).alias(name)
                for name, column in ATTRIBUTE_COUNTS.items()
            ),
        )
        .filter(greatest(*ATTRIBUTE_COUNTS) > 1)
    )


def find_reference_collisions(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return payment references used by multiple accounts, with the golden recovery amount for each.

    A simple aggregation finds the colliding references first, so only their rows are deduplicated and counted.
    """
    key = "payment_reference"
    collision_flags = (
        payments.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(varies("account_id").alias("collides"))
    )
    colliding_payments = salted_lookup_join(
        payments, collision_flags.filter("collides"), [key], ["load_seq"], "left_semi"
    )
    counts = (
        get_distinct_payment_versions(colliding_payments)
        .groupBy(key)
        .agg(
            count("*").alias("reference_row_count"),
            count_distinct("account_id").alias("reference_account_count"),
            count_distinct("payment_id").alias("payment_ids"),
        )
    )
    golden_payments = winning_payments(
        payments, accounts, [key, "amount", "payment_status"]
    )
    recovery = golden_payments.groupBy(key).agg(
        successful_recovery().alias("golden_recovery")
    )
    return counts.join(recovery, key, "left").withColumn(
        "golden_recovery", coalesce_zero("golden_recovery")
    )


def find_duplicate_ids(raw: Tables) -> DataFrame:
    """Return each core table's duplicate IDs, including null, with counts of distinct versions and exact duplicates."""

    def count_versions_per_id(table: str) -> DataFrame:
        return (
            count_occurrences(raw[table], business_columns(table))
            .groupBy(col(id_column(table)).alias("record_id"))
            .agg(F.sum("occurrences").alias("raw_rows"), count("*").alias("versions"))
        )

    duplicates = union_with_label(
        "dataset", {table: count_versions_per_id(table) for table in CORE_TABLES}
    ).filter(col("raw_rows") > 1)
    return duplicates.withColumns(
        {
            "exact_copies": col("raw_rows") - col("versions"),
            "is_conflict": col("versions") > 1,
        }
    )


def cluster_by_shared_values(member_values: DataFrame) -> DataFrame:
    """Group the ``member`` IDs of ``member_values`` into connected components linked by a shared non-null ``value``.

    Returns one row per member with its ``cluster_id`` (the minimum member ID), ``own_values`` and ``shared_values``,
    and its cluster's ``cluster_members`` and ``cluster_values``. Members that share a value are linked only to the
    minimum member with that value, so a placeholder shared by n members produces n edges rather than n squared.
    """
    member_values = member_values.filter(col("member").isNotNull())
    pairs = member_values.select("member", "value").distinct()
    shared_values = (
        pairs.groupBy("value")
        .agg(F.min("member").alias("first_holder"), count("value").alias("holders"))
        .filter(col("holders") > 1)
    )
    edges = salted_lookup_join(
        pairs,
        shared_values,
        ["value"],
        ["member"],
        hot=find_hot_keys(member_values, ["value"]),
    )
    edges = materialize(
        edges.select(
            "member", "first_holder", col("value").isNotNull().alias("has_value")
        )
    )
    components = connected_components(edges.select("member", "first_holder")).toDF(
        "member", "cluster_id"
    )
    is_min_member = coalesce("first_holder", "member") == col("member")
    members = (
        edges.groupBy("member")
        .agg(
            count_if("has_value").alias("own_values"),
            count("first_holder").alias("shared_values"),
            count_if(col("has_value") & is_min_member).alias("first_held"),
        )
        .join(components, "member", "left")
        .withColumn("cluster_id", coalesce("cluster_id", "member"))
    )
    clusters = members.groupBy("cluster_id").agg(
        count("*").alias("cluster_members"), F.sum("first_held").alias("cluster_values")
    )
    return salted_lookup_join(
        members.drop("first_held"), clusters, ["cluster_id"], ["member"]
    )


def cluster_agents(agents: DataFrame) -> DataFrame:
    """Cluster agents by shared employee code, including codes from historical record versions."""
    member_values = agents.select(
        col("agent_id").alias("member"), col("employee_code").alias("value")
    )
    return cluster_by_shared_values(member_values).selectExpr(
        "member AS agent_id",
        "cluster_id",
        "cluster_members AS cluster_agents",
        "cluster_values AS cluster_codes",
        "own_values AS own_codes",
        "shared_values AS shared_codes",
    )


def cluster_borrowers(borrowers: DataFrame) -> DataFrame:
    """Cluster borrowers by shared phone or email.

    Empty values do not link borrowers. Placeholder values do, which makes them visible in the report.
    """

    def build_contact_row(column: str) -> dict[str, object]:
        value = concat(lit(f"{column}:"), column)
        return {"member": col("borrower_id"), "value": when(col(column) != "", value)}

    clusters = cluster_by_shared_values(
        explode_rows(
            borrowers, [], [build_contact_row("phone"), build_contact_row("email")]
        )
    )
    return clusters.selectExpr(
        "member AS borrower_id", "cluster_id", "cluster_members AS cluster_size"
    )


def borrower_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report borrower IDs with conflicting profiles and the attributes that differ."""
    return find_profile_conflicts(RawTables(spark, data_dir)["borrowers"])


def payment_reference_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payment references used by more than one account and the recovery amount affected."""
    raw = RawTables(spark, data_dir)
    return find_reference_collisions(raw["payments"], raw["accounts"])


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate business keys, distinguishing exact duplicates from conflicting versions."""
    return find_duplicate_ids(RawTables(spark, data_dir))


def agent_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report clusters of agent IDs that are linked by employee code and may be the same person."""
    return cluster_agents(RawTables(spark, data_dir)["agents"])


def borrower_contact_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report clusters of borrower IDs that share contact details and may be the same person or household."""
    return cluster_borrowers(RawTables(spark, data_dir)["borrowers"])
