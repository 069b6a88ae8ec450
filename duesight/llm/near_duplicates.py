"""Near-duplicate clustering using MinHash LSH, Bayesian pruning and exact verification.

An LSH bucket may hold a third of the corpus, so its pairs are never enumerated. Each stage reduces the next one's work:

1. Texts with identical shingle sets are deduplicated to one representative.
2. Each bucket member is compared only with the bucket's leader. This takes linear time and merges most components.
3. A bucket whose other members still span several components may contain more edges. A member is pruned if so many
   of its shingles are unique among the remaining documents that no pair containing it can reach the threshold.
4. The remaining members are partitioned into bounded-size tiles, where members of different components are compared.
   A tile returns only the edges that merge two components.

No stage loses connectivity, so the clusters are the same as from comparing every pair that shares a band.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from duesight.functions.measures import coalesce_zero
from duesight.llm.columns import meets_min_ratio
from duesight.llm.minhash import SIGNATURE_TYPE, MinHash
from duesight.llm.tokens import limit_arrow_batches, sliced_udf
from duesight.operators.components import EDGES_PER_CHUNK, connected_components
from duesight.operators.selection import anti_join, semi_join
from duesight.operators.skew import HotKeys, find_hot_keys, salted_lookup_join
from duesight.sources.storage import materialize, materialize_all, releasing_shuffles

# A tile is a pair of blocks. A member's weight is its shingle count plus a fixed overhead, which limits a block to
# about 500 members.
BLOCK_WEIGHT = 500_000
MEMBER_WEIGHT = 1_000

_BUCKET_KEYS = ["band", "bucket"]
_MEMBER_COLUMNS = [*_BUCKET_KEYS, "doc_id", "n_shingles", "component"]


def _pair_with_bucket_leaders(
    representatives: DataFrame, minhash: MinHash
) -> DataFrame:
    """Pair each LSH bucket's ``leader`` (its smallest ``doc_id``) with every other member of the bucket."""
    band_bytes = minhash.rows_per_band * SIGNATURE_TYPE.itemsize
    band_hashes = [
        xxhash64(substring("signature", band * band_bytes + 1, band_bytes))
        for band in range(minhash.bands)
    ]
    members = representatives.select(
        "doc_id", "n_shingles", posexplode(array(*band_hashes)).alias(*_BUCKET_KEYS)
    )
    buckets = members.groupBy(*_BUCKET_KEYS).agg(
        F.min("doc_id").alias("leader"), count("*").alias("members")
    )
    shared_buckets = buckets.filter(col("members") > 1).drop("members")
    return salted_lookup_join(
        members, shared_buckets, _BUCKET_KEYS, ["doc_id"], "inner"
    ).filter(col("doc_id") != col("leader"))


def _filter_candidate_pairs(
    pairs: DataFrame, values: DataFrame, predicate: Column, hot_keys: HotKeys
) -> DataFrame:
    """Filter pairs by ``predicate`` on ``own`` and ``led``, the member's and the leader's entries in ``values``."""
    with_member_value = pairs.join(values.toDF("doc_id", "own"), "doc_id")
    with_both_values = salted_lookup_join(
        with_member_value,
        values.toDF("leader", "led"),
        ["leader"],
        ["doc_id"],
        "inner",
        hot=hot_keys,
    )
    return (
        with_both_values.select("doc_id", "leader", predicate.alias("passes"))
        .filter("passes")
        .drop("passes")
    )


def _compute_components(edges: DataFrame) -> DataFrame:
    """Compute connected components from materialized edges.

    Coalescing gives each task a full chunk of edges to contract, which avoids most passes.
    """
    return connected_components(edges.coalesce(edges.count() // EDGES_PER_CHUNK + 1))


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.toDF("doc_id", "component"), "doc_id", "left")
    return joined.withColumn("component", coalesce("component", "doc_id"))


def _filter_multi_component_buckets(members: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Return the members of buckets that span multiple components, with per-bucket statistics.

    ``core`` is the bucket's largest component by weight, whose members need not be compared with each other.
    """
    component_stats = members.groupBy(*_BUCKET_KEYS, "component").agg(
        F.sum(col("n_shingles") + MEMBER_WEIGHT).alias("weight"),
        F.min("n_shingles").alias("smallest"),
    )
    bucket_stats = component_stats.groupBy(*_BUCKET_KEYS).agg(
        F.max(struct("weight", "component")).alias("core"),
        F.sum("weight").alias("weight"),
        F.min("smallest").alias("smallest"),
    )
    multi_component_buckets = bucket_stats.filter(col("weight") > col("core.weight"))
    return salted_lookup_join(
        members.select(*_MEMBER_COLUMNS),
        multi_component_buckets,
        _BUCKET_KEYS,
        ["doc_id"],
        "inner",
        hot=hot_keys,
    )


def _prune_by_similarity_bound(
    members: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep the members whose upper bound on Jaccard similarity within their bucket reaches the threshold.

    The bound assumes a best-case match that contains all of the member's non-unique shingles, and as few others as
    the bucket's minimum set size allows.
    """
    shingles = sliced_udf(minhash.list_shingles, "array<long>")("text")
    unique_shingle_counts = (
        texts.join(members.select("doc_id").distinct(), "doc_id")
        .select("doc_id", shingles.alias("shingles"))
        .select("doc_id", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("holders"))
        .filter(col("holders") == 1)
        .groupBy("doc_id")
        .agg(count("*").alias("private"))
    )
    intersection_size = col("n_shingles") - coalesce_zero("private")
    union_size = coalesce_zero("private") + greatest("smallest", intersection_size)
    return members.join(unique_shingle_counts, "doc_id", "left").filter(
        meets_min_ratio(intersection_size, union_size, minhash.threshold)
    )


def _assign_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Hash-partition each bucket into blocks, and replicate each member to its block's ``(low, high)`` tiles.

    Core blocks are numbered after the non-core blocks and are paired only with them. A small bucket is one block.
    """
    in_core = col("component") == col("core.component")
    is_small = col("weight") <= block_weight
    n_non_core_blocks = ceil((col("weight") - col("core.weight")) / block_weight)
    n_core_blocks = ceil(col("core.weight") / block_weight)
    doc_hash = xxhash64("doc_id")
    block = when(in_core, n_non_core_blocks + pmod(doc_hash, n_core_blocks)).otherwise(
        pmod(doc_hash, n_non_core_blocks)
    )
    n_partner_blocks = (
        when(is_small, 1)
        .when(in_core, n_non_core_blocks)
        .otherwise(n_non_core_blocks + n_core_blocks)
    )
    return members.select(
        *_MEMBER_COLUMNS,
        in_core.alias("in_core"),
        when(is_small, 0).otherwise(block).alias("block"),
        explode(sequence(lit(0), n_partner_blocks - 1)).alias("partner"),
    ).withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )


def _find_edges_in_tiles(
    tiled_members: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Find a spanning forest of near-duplicate edges between each tile's components (fewer edges than tile rows)."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by(
            [("block", "ascending"), ("in_core", "ascending"), ("doc_id", "ascending")]
        )
        band, low, high = (tile[name][0].as_py() for name in ("band", "low", "high"))
        block = tile["block"].to_numpy()
        in_core = tile["in_core"].to_numpy()
        component = np.unique(tile["component"].to_numpy(), return_inverse=True)[1]
        shingle_sets = minhash.shingle_sets(tile["text"].combine_chunks())
        signatures = minhash.signatures(shingle_sets)
        edges = []
        for src in np.flatnonzero((block == low) & ~in_core):
            candidates = np.flatnonzero(
                (block == high)
                & (component != component[src])
                & (np.arange(len(block)) > src)
            )
            src_signatures = np.broadcast_to(
                signatures[src], (len(candidates), minhash.n_hashes)
            )
            candidates = candidates[
                minhash.plausible(src_signatures, signatures[candidates])
            ]
            # Verify each pair only in the first band it shares.
            for dst in candidates[
                ~minhash.share_a_band(
                    src_signatures[: len(candidates)], signatures[candidates], band
                )
            ]:
                if component[dst] != component[src] and minhash.is_link(
                    shingle_sets[src], shingle_sets[dst]
                ):
                    component[component == component[dst]] = component[src]
                    edges.append((src, dst))
        endpoints = np.array(edges, np.int64).reshape(-1, 2)
        return pa.table(
            {
                "one": tile["component"].take(endpoints[:, 0]),
                "other": tile["component"].take(endpoints[:, 1]),
            }
        )

    schema = tiled_members.select(
        col("component").alias("one"), col("component").alias("other")
    ).schema
    return (
        tiled_members.join(texts, "doc_id")
        .groupBy(*_BUCKET_KEYS, "low", "high")
        .applyInArrow(find_tile_edges, schema)
    )


def _cluster_near_duplicates(
    docs: DataFrame, representatives: DataFrame, minhash: MinHash, block_weight: int
) -> DataFrame:
    """Map each representative connected to a smaller ``doc_id`` to the smallest ``doc_id`` in its component."""
    leader_pairs = materialize(_pair_with_bucket_leaders(representatives, minhash))
    hot_leaders = find_hot_keys(leader_pairs, ["leader"])
    hot_buckets = find_hot_keys(leader_pairs, _BUCKET_KEYS)
    candidates = leader_pairs.select("doc_id", "leader").distinct()
    candidate_ids = leader_pairs.select(
        explode(array("doc_id", "leader")).alias("doc_id")
    )
    passes_screening = sliced_udf(minhash.screen_pairs, "boolean")("own", "led")
    is_near_duplicate = sliced_udf(minhash.verify_pairs, "boolean")("own", "led")
    screened_pairs, texts = materialize_all(
        _filter_candidate_pairs(
            candidates,
            representatives.select("doc_id", "signature"),
            passes_screening,
            hot_leaders,
        ),
        semi_join(docs, candidate_ids, ["doc_id"], ["text"]).distinct(),
    )
    components = _compute_components(
        materialize(
            _filter_candidate_pairs(
                screened_pairs, texts, is_near_duplicate, hot_leaders
            )
        )
    )

    unresolved_members = materialize(
        _filter_multi_component_buckets(
            _with_component(leader_pairs, components), hot_buckets
        )
    )
    if unresolved_members.isEmpty():
        return components
    remaining_members = materialize(
        _prune_by_similarity_bound(unresolved_members, texts, minhash).select(
            *_MEMBER_COLUMNS
        )
    )
    tiled_members = _assign_tiles(
        _filter_multi_component_buckets(remaining_members, hot_buckets), block_weight
    )
    new_edges = materialize(_find_edges_in_tiles(tiled_members, texts, minhash))
    return (
        components
        if new_edges.isEmpty()
        else _compute_components(components.union(new_edges))
    )


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    key: str = "doc_id",
    text: str = "text",
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Cluster near-duplicates and return the key, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest key in the connected component, and the document with that key is ``kept``.
    Texts are split on ASCII whitespace with A-Z lowercased. The similarity threshold is inclusive.
    Texts with no words and rows with a null key match nothing and are always kept. Duplicate rows get the same
    result. ``block_weight`` controls task size and does not affect the result.
    """
    docs = docs.select(col(key).alias("doc_id"), col(text).alias("text"))
    limit_arrow_batches(docs.sparkSession)
    sketch = sliced_udf(
        minhash.sketch_texts, "n_shingles long, fingerprint binary, signature binary"
    )("text")
    is_comparable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    with releasing_shuffles(docs.sparkSession):
        sketches = materialize(
            docs.select("doc_id", sketch.alias("sketch")).select("doc_id", "sketch.*")
        )
        fingerprint_groups = sketches.filter(is_comparable).groupBy(
            "fingerprint", "n_shingles", "signature"
        )
        representatives = materialize(
            fingerprint_groups.agg(F.min("doc_id").alias("doc_id"))
        )
        components = _cluster_near_duplicates(
            docs, representatives, minhash, block_weight
        )
    component_lookup = _with_component(representatives, components).select(
        "fingerprint", "component"
    )
    component = when(is_comparable, col("component")).otherwise(col("doc_id"))
    return salted_lookup_join(
        sketches, component_lookup, ["fingerprint"], ["doc_id"]
    ).select(
        col("doc_id").alias(key),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` marks as ``kept``, unchanged and one per non-null key."""
    clusters = find_near_duplicates(docs, minhash, key, text).filter(
        col(key).isNotNull()
    )
    key_stats = clusters.groupBy(key).agg(
        F.max("kept").alias("kept"), count("*").alias("n_rows")
    )
    affected_keys = materialize(key_stats.filter(~col("kept") | (col("n_rows") > 1)))
    deduplicated_docs = semi_join(
        docs, affected_keys.filter("kept"), [key], [text]
    ).dropDuplicates([key])
    return anti_join(docs, affected_keys, [key]).union(deduplicated_docs)
