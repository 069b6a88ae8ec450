"""Train a DOM node classifier and use it to extract the main text of HTML pages.

Each page is exploded into one row per DOM node. Gradient-boosted trees predict the log odds that a node's subtree
contains main text. Decoding then selects the most probable set of nodes in which no node is kept without its parent.
A page's rows stay contiguous within their partition, so extraction runs in a single stage without a shuffle.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    length,
    lit,
    octet_length,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from duesight.llm.extraction.dom import (
    BOILERPLATE_HINTS,
    HINT_FLAGS,
    DomForest,
    parse_pages,
)
from duesight.llm.extraction.features import build_feature_matrix
from duesight.llm.extraction.layouts import MAIN_TEXT_MARKER, generated_page
from duesight.llm.tokens import to_byte_strings, slices

SAMPLE_PAGES = 300
MAX_SAMPLE_PAGE_BYTES = 2**18
SYNTHETIC_PAGES = 1_200


def _parse_html_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, DomForest]]:
    for chunk in (
        batch[row_slice] for batch in batches for row_slice in slices(batch["html"])
    ):
        yield chunk, parse_pages(
            page.decode(errors="replace") for page in to_byte_strings(chunk["html"])
        )


def _to_feature_lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def _article_block_mask(forest: DomForest) -> np.ndarray:
    """Return a mask of main text blocks, inferred from the markup of pages with exactly one article."""
    boilerplate_depth = forest.above(forest.hints & BOILERPLATE_HINTS > 0)
    is_article = (forest.hints & HINT_FLAGS["article"] > 0) & (boilerplate_depth == 0)
    article_depth = forest.above(is_article)
    header_depth = forest.above(forest.hints & HINT_FLAGS["header"] > 0)
    has_one_article = (
        np.bincount(forest.page(), is_article & (article_depth == 1))[forest.page()]
        == 1
    )
    is_headline = forest.is_a("headline")[forest.parent] & (
        boilerplate_depth <= header_depth
    )
    # Link-heavy containers are navigation, whereas link-heavy paragraphs are still main text.
    is_nav = forest.is_a("container") & (
        2 * forest.below(forest.link_chars) > forest.below(forest.chars)
    )
    in_nav = forest.above(is_nav & (article_depth[forest.parent] > 0)) > 0
    is_body_text = (
        (boilerplate_depth == 0) & (forest.chars > forest.hinted_chars) & ~in_nav
    )
    return (
        forest.is_a("text")
        & has_one_article
        & (article_depth > 0)
        & (is_body_text | is_headline)
    )


def _synthetic_main_block_mask(forest: DomForest) -> np.ndarray:
    return np.array(
        [text is not None and MAIN_TEXT_MARKER in text for text in forest.texts]
    )


def _build_labelled_nodes(
    pages: DataFrame, mask_fn: Callable[[DomForest], np.ndarray], certain: bool
) -> DataFrame:
    """Return ``features`` and ``label`` for every node whose subtree contains text.

    Unless ``certain`` is set, pages where ``mask_fn`` finds no main text are treated as unlabelled and skipped.
    """

    def label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, forest in _parse_html_batches(batches):
            has_main_text = forest.below(mask_fn(forest)) > 0
            is_example = (certain | has_main_text[forest.roots()][forest.page()]) & (
                forest.below(forest.chars) > 0
            )
            features = _to_feature_lists(build_feature_matrix(forest)[is_example])
            yield pa.record_batch(
                {"features": features, "label": has_main_text[is_example].astype(float)}
            )

    return pages.mapInArrow(label_nodes, "features array<float>, label double")


def train_extractor(
    pages: DataFrame,
    sample_pages: int = SAMPLE_PAGES,
    generated_pages: int = SYNTHETIC_PAGES,
    max_page_bytes: int = MAX_SAMPLE_PAGE_BYTES,
    html_col: str = "html",
) -> GBTClassificationModel:
    """Fit the node classifier without manual labels.

    The training set combines ``generated_pages`` synthetic pages with a sample of up to ``sample_pages`` input pages
    of at most ``max_page_bytes`` each. Sampled pages are weakly labelled from their article markup. Pages without
    such markup, or an empty input, contribute no examples.
    """

    def generate_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"html": [generated_page(seed) for seed in batch["id"].to_pylist()]}
            )

    # Pre-filter by hash so that tasks do not emit many more pages than the sample needs.
    sample_key = shiftrightunsigned(xxhash64("html"), 11) / 2**53
    eligible = (octet_length("html") <= max_page_bytes) & (
        sample_key < 2 * sample_pages / max(pages.count(), 1)
    )
    sample = (
        pages.select(col(html_col).alias("html"))
        .filter(eligible)
        .distinct()
        .orderBy(sample_key)
        .limit(sample_pages)
    )
    synthetic_pages = pages.sparkSession.range(0, generated_pages, 1, 4).mapInArrow(
        generate_pages, "html string"
    )
    nodes = _build_labelled_nodes(sample, _article_block_mask, certain=False)
    nodes = nodes.union(
        _build_labelled_nodes(synthetic_pages, _synthetic_main_block_mask, certain=True)
    )
    examples = nodes.select(
        array_to_vector("features").alias("features"), "label"
    ).cache()
    try:
        return GBTClassifier(
            maxIter=16, maxDepth=7, stepSize=0.4, minInstancesPerNode=5, seed=0
        ).fit(examples)
    finally:
        examples.unpersist()


def decode(parents: list[int], log_odds: list[float]) -> list[bool]:
    """Return the node mask that maximises the total log odds, subject to keeping the parent of every kept node.

    Nodes are in document order, and a root is its own parent. High-scoring paragraphs can outweigh a low-scoring
    container, and pruning a container prunes its paragraphs too. A subtree with exactly zero gain is pruned.
    """
    gain = list(log_odds)
    for node in reversed(range(len(parents))):
        if gain[node] > 0 and parents[node] != node:
            gain[parents[node]] += gain[node]
    keep_mask: list[bool] = []
    for node, parent in enumerate(parents):
        keep_mask.append(gain[node] > 0 and (parent == node or keep_mask[parent]))
    return keep_mask


def _explode_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per node. ``up`` is the row offset back to the parent, and ``page`` is set on root rows only."""
    for chunk, forest in _parse_html_batches(batches):
        parent_offsets = np.arange(len(forest.parent)) - forest.parent
        yield pa.record_batch(
            {
                "page": chunk["page"].take(
                    pa.array(forest.page(), mask=parent_offsets > 0)
                ),
                "up": parent_offsets,
                "text": pa.array(forest.texts, pa.string()),
                "features": _to_feature_lists(build_feature_matrix(forest)),
            }
        )


def _rebatch_by_page(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align batch boundaries with root nodes so that no page spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        roots = np.flatnonzero(batch["up"].to_numpy() == 0)
        if len(roots) and (pending or roots[-1]):
            yield pa.concat_batches([*pending, batch[: roots[-1]]])
            pending, batch = [], batch[roots[-1] :]
        pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)


def _assemble_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for nodes in _rebatch_by_page(batches):
        offsets, texts = nodes["up"].to_numpy(), nodes["text"].to_numpy(
            zero_copy_only=False
        )
        keep_mask = decode(
            (np.arange(len(offsets)) - offsets).tolist(),
            nodes["log_odds"].to_numpy().tolist(),
        )
        roots = np.flatnonzero(offsets == 0)
        pages = [
            "\n".join(filter(None, blocks))
            for blocks in np.split(np.where(keep_mask, texts, None), roots[1:])
        ]
        yield pa.record_batch({"page": nodes["page"].take(roots), "text": pages})


def extract_main_text(
    pages: DataFrame, model: GBTClassificationModel, html_col: str = "html"
) -> DataFrame:
    """Replace the HTML column with the extracted main ``text``, and add its length in code points as ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines in
    document order. Null or empty pages, and pages without main text, produce an empty string. Malformed markup is
    parsed on a best-effort basis. Rows are processed independently, so duplicate rows get the same result.
    """
    # Pack the passthrough columns into one struct, with a placeholder field for the extracted text.
    columns = pages.drop(html_col).withColumn("text", lit("")).columns
    fields = (
        lit("").alias(name) if name == "text" else pages[f"`{name.replace('`', '``')}`"]
        for name in columns
    )
    packed = pages.select(struct(*fields).alias("page"), col(html_col).alias("html"))

    def build_output_schema(ddl: str) -> StructType:
        return StructType(
            [packed.schema.toNullable()["page"], *StructType.fromDDL(ddl)]
        )

    nodes = packed.mapInArrow(
        _explode_nodes,
        build_output_schema("up long, text string, features array<float>"),
    )
    scored = model.transform(nodes.withColumn("features", array_to_vector("features")))
    margins = scored.select(
        "page",
        "up",
        "text",
        (2 * vector_to_array("rawPrediction")[1]).alias("log_odds"),
    )
    extracted = margins.mapInArrow(_assemble_pages, build_output_schema("text string"))
    result = extracted.select(
        col("page").withField("text", col("text")).alias("page")
    ).select("page.*")
    return result.withColumn("n_chars", length("text").cast("long"))
