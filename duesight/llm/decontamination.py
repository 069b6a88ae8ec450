"""Benchmark decontamination with suffix arrays over the training text.

Each task splits its documents into shards, builds a suffix array per shard, and searches it for every suffix of the
benchmark items. The benchmark is broadcast in blocks of bounded size, and each block requires one corpus scan.
Only matches are shuffled, never text, so even a passage shared by a third of the corpus does not cause data skew.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    collect_set,
    expr,
    flatten,
    floor,
    greatest,
    min_by,
    octet_length,
    sort_array,
    struct,
    when,
)

from duesight.functions.measures import coalesce_zero
from duesight.llm.columns import coalesce_empty, meets_min_ratio
from duesight.llm.suffix_arrays import SuffixArray
from duesight.llm.tokens import (
    PUNCTUATION_TRANSLATION,
    Tokens,
    limit_arrow_batches,
    run_start_mask,
    sliced_udf,
    tokenize,
)
from duesight.operators.ordered import with_segmented_aggregates, sum_preceding
from duesight.operators.selection import anti_join
from duesight.sources.storage import materialize

WINDOW_WORDS = 13
MIN_HIT_SHARE = 0.05
SHARD_BYTES = 4 * 2**20
BLOCK_BYTES = 8 * 2**20

_PASSAGE_SCHEMA = "struct<start long, end long, item_id string>"
_MATCH_SCHEMA = "struct<length long, start long, item_id string, item_start long>"
_FINDINGS_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "passages": pa.list_(
            pa.struct({"start": pa.int64(), "end": pa.int64(), "item_id": pa.string()})
        ),
        "longest_match": pa.struct(
            {
                "length": pa.int64(),
                "start": pa.int64(),
                "item_id": pa.string(),
                "item_start": pa.int64(),
            }
        ),
    }
)


def _locate_position(starts: np.ndarray, position: int) -> tuple[int, int]:
    """Map a global position to ``(text index, offset within that text)``, given each text's start offset."""
    text_index = int(np.searchsorted(starts, position, side="right")) - 1
    return text_index, int(position - starts[text_index])


class _ShardSearch:
    """Searches one document shard for one block of benchmark items."""

    def __init__(self, documents: Tokens, items: Tokens, window: int):
        self.index = SuffixArray(documents)
        lengths = np.diff(items.offsets)
        self.item_starts = items.offsets[:-1] + np.arange(len(lengths))
        self.widths = np.clip(lengths, 1, window)
        # Per item: suffix array ranges of its n-grams. Per shard position: longest match length and its query suffix.
        self.windows: dict[int, set[tuple[int, int]]] = defaultdict(set)
        self.match_lengths, self.match_suffixes = np.zeros(
            (2, len(self.index.symbols)), np.int64
        )
        self.item_of = np.repeat(np.arange(len(lengths)), lengths + 1)
        self._search(self.index.encode(items))

    def _search(self, queries: np.ndarray) -> None:
        for depth, suffixes, low, high in self.index.search(queries):
            items = self.item_of[suffixes]
            is_full_ngram = self.widths[items] == depth
            for item, range_start, range_end in zip(
                items[is_full_ngram], low[is_full_ngram], high[is_full_ngram]
            ):
                self.windows[item].add((range_start, range_end))
            unique_indices = np.unique(low, return_index=True)[1]
            positions = self.index.positions(low[unique_indices], high[unique_indices])
            self.match_lengths[positions] = depth
            self.match_suffixes[positions] = np.repeat(
                suffixes[unique_indices], (high - low)[unique_indices]
            )

    def passages(self) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(document, start, end, item)`` for each contiguous word span covered by one item's n-grams."""
        for item, ranges in self.windows.items():
            starts = np.sort(self.index.positions(*np.array(list(ranges)).T))
            width = self.widths[item]
            for run in np.split(starts, np.flatnonzero(np.diff(starts) > width) + 1):
                document, start = _locate_position(self.index.document_starts, run[0])
                yield document, start, int(start + run[-1] - run[0] + width), item

    def longest_matches(self) -> Iterator[tuple[int, int, int, int, int]]:
        """Return ``(document, length, start, item, item_start)`` for each document's first longest match."""
        n = len(self.match_lengths)
        starts = self.index.document_starts
        # The minimum composite key selects the longest match, breaking ties by earliest position.
        best_positions = (
            np.minimum.reduceat(np.arange(n) - self.match_lengths * n, starts) % n
        )
        documents = np.flatnonzero(self.match_lengths[best_positions])
        positions = best_positions[documents]
        lengths = self.match_lengths[positions]
        suffixes = self.match_suffixes[positions]
        items = self.item_of[suffixes]
        columns = (
            documents,
            lengths,
            positions - starts[documents],
            items,
            suffixes - self.item_starts[items],
        )
        return zip(*(column.tolist() for column in columns))


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the deduplicated items in one or more blocks, each exceeding ``block_bytes`` by at most one item."""
    items = benchmark.select(
        coalesce_empty(col("item_id").cast("string")).alias("item_id"),
        coalesce_empty("text").alias("text"),
    )
    sizes_df = items.distinct().withColumn(
        "bytes", octet_length("item_id") + octet_length("text")
    )
    offsets_df = with_segmented_aggregates(
        sizes_df, [], ["item_id", "text"], {"before": sum_preceding("bytes")}
    )
    blocks_df = materialize(
        offsets_df.select(
            "item_id",
            "text",
            floor(coalesce_zero("before") / block_bytes).alias("block"),
        )
    )
    for block in sorted(
        row.block for row in blocks_df.select("block").distinct().collect()
    ) or [0]:
        yield blocks_df.filter(col("block") == block).toArrow().sort_by(
            [("item_id", "ascending"), ("text", "ascending")]
        )


def _search_corpus(
    docs: DataFrame, items: pa.Table, window: int, shard_bytes: int
) -> DataFrame:
    """Return each document's matches against one block of benchmark items."""
    limit_arrow_batches(docs.sparkSession)
    tokenized = items["item_id"].to_pylist(), tuple(
        tokenize(items["text"], PUNCTUATION_TRANSLATION)
    )
    broadcast_block = docs.sparkSession.sparkContext.broadcast(tokenized)

    def search_shard(texts: pa.Array) -> pa.Array:
        (item_ids, item_tokens), documents = broadcast_block.value, tokenize(
            texts, PUNCTUATION_TRANSLATION
        )
        search = _ShardSearch(documents, Tokens(*item_tokens), window)
        findings = [
            {"n_words": n_words, "passages": []}
            for n_words in np.diff(documents.offsets).tolist()
        ]
        for document, start, end, item in search.passages():
            findings[document]["passages"].append((start, end, item_ids[item]))
        for document, length, start, item, item_start in search.longest_matches():
            findings[document]["longest_match"] = (
                length,
                start,
                item_ids[item],
                item_start,
            )
        return pa.array(findings, _FINDINGS_ARROW_TYPE)

    search_udf = sliced_udf(
        search_shard,
        f"n_words long, passages array<{_PASSAGE_SCHEMA}>, longest_match {_MATCH_SCHEMA}",
        shard_bytes,
    )
    return docs.select("doc_id", search_udf("text").alias("found")).select(
        "doc_id", "found.*"
    )


def _count_covered_words(passages: str) -> Column:
    """Count the words covered by at least one passage. Passages must be sorted by start offset."""

    def merge_passage(acc: Column, passage: Column) -> Column:
        end = greatest(acc["end"], passage["end"])
        n_new_words = end - greatest(acc["end"], passage["start"])
        return struct((acc["words"] + n_new_words).alias("words"), end.alias("end"))

    return aggregate(
        passages, expr("named_struct('words', 0L, 'end', 0L)"), merge_passage
    )["words"]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_hit_share: float = MIN_HIT_SHARE,
    key: str = "doc_id",
    text: str = "text",
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document key with its exact overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Word offsets are zero-based.
    An n-gram is ``window`` consecutive words of an item, or the whole item if it is shorter. Columns after the key:

    * ``n_words`` and ``n_hit``: the total word count and the number of words covered by a matching n-gram.
    * ``item_ids``: the ids of the items with a matching n-gram, as sorted strings.
    * ``contaminated``: whether ``n_hit`` is positive and at least ``min_hit_share`` of ``n_words``.
    * ``passages``: ``start``, exclusive ``end`` and ``item_id`` of each contiguous span covered by one item's n-grams.
    * ``longest_match``: ``length``, ``start``, ``item_id`` and ``item_start`` of the longest exact match, even if it
      is shorter than ``window``. Ties are broken by earliest position. Null if no word matches.

    Null text has no words, a null item id becomes an empty string, and an empty benchmark matches nothing. Duplicate
    rows in either table count once, and null is treated as a regular key value. ``shard_bytes`` and ``block_bytes``
    do not affect the result.
    """
    docs = docs.select(col(key).alias("doc_id"), col(text).alias("text"))
    block_results = [
        _search_corpus(docs, items, window, shard_bytes)
        for items in _iter_benchmark_blocks(benchmark, block_bytes)
    ]
    match = col("longest_match")
    longest_first = when(match.isNotNull(), struct(-match["length"], match))
    merged_df = (
        reduce(DataFrame.union, block_results)
        .groupBy("doc_id")
        .agg(
            F.max("n_words").alias("n_words"),
            sort_array(flatten(collect_set("passages"))).alias("passages"),
            min_by(match, longest_first).alias("longest_match"),
        )
        .withColumn("n_hit", _count_covered_words("passages"))
    )
    return merged_df.select(
        col("doc_id").alias(key),
        "n_words",
        "n_hit",
        sort_array(array_distinct(col("passages.item_id"))).alias("item_ids"),
        (
            (col("n_hit") > 0)
            & meets_min_ratio(col("n_hit"), col("n_words"), min_hit_share)
        ).alias("contaminated"),
        "passages",
        "longest_match",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_hit_share: float = MIN_HIT_SHARE,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop rows whose key is flagged by :func:`find_contamination`. Other rows, including duplicates, are unchanged."""
    findings = find_contamination(docs, benchmark, window, min_hit_share, key, text)
    return anti_join(
        docs, materialize(findings.filter("contaminated").select(key)), [key]
    )
