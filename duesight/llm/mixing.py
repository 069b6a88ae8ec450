"""Mix sources to target weights using full epochs and weighted sampling without replacement.

Each document's sampling key is an exponential random draw divided by its quality, and a source's documents are
selected in key order (Efraimidis and Spirakis, "Weighted random sampling with a reservoir", 2006). Prefix sums run
over range-partitioned segments, so a source can be of any size, and they produce one cutoff key per source. Each
document is then selected by comparing its own key with the cutoff, so the texts need no sort or per-document join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    nullif,
    octet_length,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from duesight.functions.measures import coalesce_false, coalesce_zero, total
from duesight.llm.columns import extract_matches, with_lookup_fields, split_words
from duesight.operators.ordered import (
    with_segmented_aggregates,
    sum_preceding,
    with_row_number,
)
from duesight.operators.skew import find_hot_keys, join_on_keys, salted_lookup_join
from duesight.sources.storage import materialize


def word_count(text: str = "text") -> Column:
    """Count the words delimited by ASCII whitespace; 0 for null."""
    return F.size(split_words(text)).cast("long")


def prose_quality(text: str = "text") -> Column:
    """Return a quality weight that is 1 for plain prose and falls with the markup character ratio, to 0.5 at 1%."""
    return 1 / (
        1
        + 100
        * coalesce_zero(
            try_divide(F.size(extract_matches(text, "[#*$%&|<>]")), octet_length(text))
        )
    )


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign the weights in ``weight_cycle`` to sources round-robin, in code point order with nulls last."""
    sources = docs.select(col(source).alias("source")).distinct()
    numbered_sources = with_row_number(sources, [asc_nulls_last("source")], "position")
    weights = lit([float(weight) for weight in weight_cycle])
    return numbered_sources.select(
        "source",
        weights[((col("position") - 1) % len(weight_cycle)).cast("int")].alias(
            "weight"
        ),
    )


def _positive_or_null(weight: Column) -> Column:
    """Return ``weight`` if it is a positive number, otherwise null."""
    return nullif(greatest(nanvl(weight.cast("double"), lit(0.0)), lit(0.0)), lit(0.0))


def _with_targets(sources: DataFrame, scale: float, max_epochs: float) -> DataFrame:
    """Allocate the budget by weight as each source's ``target``, redistributing any excess over a source's cap."""
    budget = scale * sources.agg(total("source_size")).first()[0]
    cap = col("source_size") * float(max_epochs)
    size_per_weight = 0.0
    while True:
        is_capped = cap <= size_per_weight * col("weight")
        capped_size, uncapped_weight = sources.agg(
            total(cap, is_capped), total("weight", ~is_capped)
        ).first()
        if (
            not uncapped_weight
            or (budget - capped_size) / uncapped_weight <= size_per_weight
        ):
            return sources.withColumn(
                "target", least(cap, size_per_weight * col("weight"))
            )
        size_per_weight = (budget - capped_size) / uncapped_weight


def _with_cutoffs(targets: DataFrame, draws: DataFrame) -> DataFrame:
    """Add each source's number of full ``epochs`` and ``cutoff``, the largest sampling key in its partial epoch."""
    plan = targets.withColumn(
        "epochs", coalesce_zero(floor(try_divide("target", "source_size")))
    )
    prefix_sums = with_segmented_aggregates(
        draws, ["source"], ["draw"], {"before": sum_preceding("size")}
    )
    draws_with_targets = salted_lookup_join(
        prefix_sums,
        plan,
        ["source"],
        ["draw"],
        "inner",
        True,
        find_hot_keys(draws, ["source"]),
    )
    remainder = col("target") - col("epochs") * col("source_size")
    selected_draws = draws_with_targets.filter(
        coalesce_zero("before") + col("size") / 2 <= remainder
    )
    return join_on_keys(
        plan,
        selected_draws.groupBy("source").agg(F.max("draw").alias("cutoff")),
        ["source"],
        null_safe=True,
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_epochs: float = 2,
    size: Column | None = None,
    quality: Column | None = None,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Compute how many copies of each document to include in a weighted mix of sources.

    Adds each row's ``size``, its source's ``source_size`` and ``target``, ``copies`` and ``taken`` (copies * size).

    The budget is ``scale`` times the total corpus size, allocated by ``weights``, a table of ``source`` and
    ``weight``. Each source is capped at ``max_epochs`` times its own size. Documents are never split, so a source's
    sampled size is within half a document of its target. ``size`` and ``quality`` must be deterministic row-level
    expressions, and default to :func:`word_count` and :func:`prose_quality`. The same ``seed`` gives the same mix.

    Null is a valid source and key. A source without a positive weight is not sampled, and one listed more than once
    uses its largest weight. Documents of size 0 or null are never selected, and those without a positive quality are
    sampled last. Duplicate rows are all counted and share a sampling key, so they are selected or skipped together.
    """
    size = greatest(word_count() if size is None else size.cast("long"), lit(0))
    quality = prose_quality() if quality is None else quality
    uniform = (shiftrightunsigned(xxhash64(lit(seed), key), 12) + 0.5) / 2**52
    sampling_key = -log(uniform) / coalesce(_positive_or_null(quality), lit(1e-100))

    doc_draws = docs.select(
        col(source).alias("source"), sampling_key.alias("draw"), size.alias("size")
    )
    draws = materialize(
        doc_draws.groupBy("source", "draw").agg(F.sum("size").alias("size"))
    )
    source_sizes = draws.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy("source").agg(
        F.max(_positive_or_null(col("weight"))).alias("weight")
    )
    sources = materialize(
        join_on_keys(source_sizes, source_weights, ["source"], null_safe=True).fillna(
            {"weight": 0.0}
        )
    )
    plan = materialize(_with_cutoffs(_with_targets(sources, scale, max_epochs), draws))

    def build_allocation(source_plan: Column) -> Column:
        copies = source_plan["epochs"] + coalesce_false(
            sampling_key <= source_plan["cutoff"]
        ).cast("long")
        source_fields = (
            source_plan[name].alias(name) for name in ("source_size", "target")
        )
        return struct(size.alias("size"), *source_fields, copies.alias("copies"))

    copies = when(col("size") > 0, col("copies")).otherwise(0)
    return with_lookup_fields(docs, source, plan, key, build_allocation).withColumns(
        {"taken": copies * col("size"), "copies": copies}
    )


def expand_epochs(mixed_docs: DataFrame) -> DataFrame:
    """Build the mixed corpus by repeating each row ``copies`` times, with a 1-based ``epoch`` column."""
    return mixed_docs.withColumn(
        "epoch", explode(when(col("copies") > 0, sequence(lit(1), "copies")))
    )
