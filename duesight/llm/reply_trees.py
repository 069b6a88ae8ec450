"""Find the highest-scoring root-to-leaf paths in reply trees using binary lifting.

Each self-join of the parent links doubles the jump distance, so a tree of depth d takes log2(d) joins. Each jump
table holds only the messages with an ancestor at that distance. Only IDs and scores are shuffled, one row per
message or path step, and the join key includes the message, so a large tree is distributed across the cluster.
Adaptive query execution splits the skewed joins that occur when many paths share an ancestor.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    inline,
    lit,
    nanvl,
    row_number,
    struct,
    when,
)

from duesight.functions.measures import coalesce_zero
from duesight.operators.skew import join_on_keys
from duesight.sources.storage import materialize

MESSAGE_KEYS = ["conv_id", "message_id"]


def _join_jumps(df: DataFrame, jumps: DataFrame, how: str) -> DataFrame:
    """Look up message ``at`` in a jump table, adding its ancestor (``landing``) and score sum (``further_gain``)."""
    lookup = jumps.select(
        "conv_id", col("message_id").alias("at"), col("at").alias("landing"), "gain"
    )
    return join_on_keys(
        df,
        lookup.withColumnRenamed("gain", "further_gain"),
        ["conv_id", "at"],
        how,
        null_safe=True,
    )


def _build_parent_links(nodes: DataFrame) -> DataFrame:
    """Build one-step jumps for messages whose parent exists, with its ID as ``at`` and its score as ``gain``."""
    replies = nodes.filter(col("parent_id").isNotNull()).select(
        *MESSAGE_KEYS, col("parent_id").alias("at")
    )
    parents = nodes.select(
        "conv_id", col("message_id").alias("at"), col("score").alias("gain")
    )
    return join_on_keys(replies, parents, ["conv_id", "at"], "inner", null_safe=True)


def _build_jump_tables(links: DataFrame) -> tuple[dict[int, DataFrame], DataFrame]:
    """Return the jump tables keyed by distance, longest first, and the messages whose ancestors form a cycle."""
    jump_tables = []
    jumps = links
    n_jumps = links.count()
    while n_jumps:
        score = col("gain") + col("further_gain")
        doubled = _join_jumps(jumps, jumps, "inner").select(
            *MESSAGE_KEYS, col("landing").alias("at"), score.alias("gain")
        )
        doubled = materialize(doubled)
        if (n_doubled := doubled.count()) == n_jumps:
            break
        jump_tables.append(jumps)
        jumps, n_jumps = doubled, n_doubled
    return {
        2**level: jump_tables[level] for level in reversed(range(len(jump_tables)))
    }, jumps


def _rank_leaves(leaves: DataFrame, jump_tables: dict[int, DataFrame]) -> DataFrame:
    """Score every leaf-to-root path and add its rank within the conversation as ``branch``, best first."""
    paths = leaves.selectExpr(
        "conv_id",
        "message_id AS leaf_id",
        "message_id AS at",
        "score AS gain",
        "1L AS length",
    )
    for distance, jumps in jump_tables.items():
        updates = {
            "at": coalesce("landing", "at"),
            "gain": col("gain") + coalesce_zero("further_gain"),
            "length": col("length")
            + when(col("landing").isNotNull(), distance).otherwise(0),
        }
        paths = (
            _join_jumps(paths, jumps, "left")
            .withColumns(updates)
            .select(*paths.columns)
        )
    rank_window = Window.partitionBy("conv_id").orderBy(
        desc("path_score"), desc("length"), "leaf_id"
    )
    scored_paths = paths.withColumn("path_score", col("gain") / col("length"))
    return scored_paths.withColumn("branch", row_number().over(rank_window))


def find_best_paths(messages: DataFrame, max_branches: int = 1) -> DataFrame:
    """Return each tree's highest-scoring paths, with one row for the ``message_id`` at each ``position``.

    A path is identified by ``conv_id`` and ``branch``, and its rows include ``path_score`` and ``length``.

    ``messages`` has one row per ``conv_id`` and ``message_id``, with a ``parent_id`` and a ``score``. A path's score
    is its mean message score, treating null and NaN as 0. Ties are broken by longer path, then smaller leaf ID.
    Messages with a null or missing parent are roots. Messages whose ancestors form a cycle are excluded.
    """
    score = coalesce_zero(nanvl(col("score").cast("double"), lit(0.0)))
    nodes = materialize(
        messages.select(*MESSAGE_KEYS, "parent_id", score.alias("score"))
    )
    links = materialize(_build_parent_links(nodes))
    jump_tables, cyclic = _build_jump_tables(links)
    excluded = (
        links.select("conv_id", col("at").alias("message_id"))
        .union(cyclic.select(*MESSAGE_KEYS))
        .distinct()
    )
    leaves = join_on_keys(nodes, excluded, MESSAGE_KEYS, "left_anti", null_safe=True)
    top_paths = _rank_leaves(leaves, jump_tables).filter(col("branch") <= max_branches)

    # Each distance from the leaf has a unique binary representation, so each ancestor is reached exactly once.
    path_columns = ["conv_id", "branch", "path_score", "length"]
    path_nodes = top_paths.select(
        *path_columns, (col("length") - 1).alias("position"), col("leaf_id").alias("at")
    )
    for distance, jumps in jump_tables.items():
        current = struct("position", "at")
        ancestor = struct(
            (col("position") - distance).alias("position"), col("landing").alias("at")
        )
        expanded = when(col("landing").isNull(), array(current)).otherwise(
            array(current, ancestor)
        )
        path_nodes = _join_jumps(path_nodes, jumps, "left").select(
            *path_columns, inline(expanded)
        )
    return path_nodes.withColumnRenamed("at", "message_id")
