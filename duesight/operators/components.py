"""Connected components, computed by alternating large-star and small-star steps.

The steps follow Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). They never
increase the edge count, and the number of iterations is logarithmic in the path length. An edge always
points from a ``node`` to a smaller ``parent``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from duesight.operators.skew import salted_lookup_join
from duesight.sources.storage import materialize

EDGES_PER_CHUNK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Map each ``node`` in a two-column undirected edge list to its component's smallest node, as ``parent``.

    The smallest node itself has no row. Iterates until convergence, regardless of path length.
    """
    src, dst = edges.columns
    edges = edges.filter(col(src) != col(dst)).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("parent")
    )
    while True:
        edges = materialize(_contract_chunks(edges, edges_per_chunk).distinct())
        if _is_star_forest(edges):
            return edges
        edges = _small_star(materialize(_large_star(edges)))


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node, parent, parent, node) AS (centre, neighbour)"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_parents = edges.groupBy(col("node").alias("parent")).agg(
        F.min("parent").alias("smallest")
    )
    joined = salted_lookup_join(edges, min_parents, ["parent"], ["node"])
    return joined.select(
        "node", coalesce("smallest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    relinked_node = when(col("parent") == col("smallest"), col("node")).otherwise(
        col("parent")
    )
    joined = salted_lookup_join(edges, min_parents, ["node"], ["parent"], "inner")
    return joined.select(
        relinked_node.alias("node"), col("smallest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has no other edge."""
    nodes = (
        _symmetrise_edges(edges)
        .groupBy("centre")
        .agg(count("*").alias("degree"), F.min("neighbour").alias("smallest"))
    )
    return nodes.filter(
        (col("smallest") < col("centre")) & (col("degree") > 1)
    ).isEmpty()


def _contract_chunks(edges: DataFrame, edges_per_chunk: int) -> DataFrame:
    """Contract each chunk of a partition's edges into stars with the same connectivity, saving most iterations.

    The logic is in nested functions so that executors do not need this package installed.
    """

    def build_stars(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        table = pa.Table.from_batches(batches)
        nodes = pc.unique(
            pa.chunked_array(table["node"].chunks + table["parent"].chunks)
        ).sort()
        src, dst = (
            pc.index_in(table[endpoint], nodes).to_numpy()
            for endpoint in ("node", "parent")
        )
        root = np.arange(len(nodes))
        while (root[src] != root[dst]).any():
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while (root[root] != root).any():
                root = root[root]
        leaves = np.flatnonzero(root != np.arange(len(nodes)))
        return pa.record_batch(
            [nodes.take(leaves), nodes.take(root[leaves])], names=["node", "parent"]
        )

    def contract_partition(batches):
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(buffered.num_rows for buffered in chunk) >= edges_per_chunk:
                yield build_stars(chunk)
                chunk = []
        if chunk:
            yield build_stars(chunk)

    node_type = dict(edges.dtypes)["node"]
    return edges.mapInArrow(contract_partition, f"node {node_type}, parent {node_type}")
