"""DOM node features for the classifier. None of them is lexical, so they are language-independent."""

import numpy as np

from duesight.llm.extraction.dom import (
    BOILERPLATE_HINTS,
    CONTENT_HINTS,
    HINT_FLAGS,
    NODE_KINDS,
    DomForest,
)

Features = dict[str, np.ndarray]

_NO_HEADLINE = -(10**6)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _get_element_indices(forest: DomForest) -> np.ndarray:
    """Return each node's own index or, for a text block, the index of its parent element."""
    return np.where(forest.is_a("text"), forest.parent, np.arange(len(forest.parent)))


def _find_headlines(forest: DomForest) -> np.ndarray:
    """Return the index of each page's last non-link ``h1`` text block, falling back to the page's root.

    Earlier ``h1`` headings, and those immediately followed by a menu, are skipped as they are usually the site name.
    """
    blocks = np.flatnonzero(forest.is_a("text"))
    page = forest.page()[blocks]
    is_link = (2 * forest.link_chars >= forest.chars)[blocks]
    before_menu = (
        np.roll(is_link, -1)
        & (np.roll(page, -1) == page)
        & (np.roll(blocks, -1) > blocks)
    )
    eligible = forest.is_a("headline")[forest.parent[blocks]] & ~is_link & ~before_menu
    headlines = forest.roots()
    np.maximum.at(headlines, page[eligible], blocks[eligible])
    return headlines


def _subtree_features(forest: DomForest) -> Features:
    """Compute each subtree's text length, position in the page, and link, tag and sentence densities."""
    chars = forest.below(forest.chars)
    blocks = forest.below(forest.is_a("text"))
    root = forest.roots()[forest.page()]
    chars_before = np.cumsum(forest.chars) - forest.chars
    headline = _find_headlines(forest)[forest.page()]
    is_text = forest.is_a("text")
    blocks_before = np.cumsum(is_text) - is_text
    return {
        "chars": chars,
        "blocks": blocks,
        "chars_per_block": _safe_ratio(chars, blocks),
        "chars_per_tag": _safe_ratio(chars, forest.below(forest.inline_tags + 1)),
        "link_density": _safe_ratio(forest.below(forest.link_chars), chars),
        "hinted_density": _safe_ratio(forest.below(forest.hinted_chars), chars),
        "sentence_density": _safe_ratio(forest.below(forest.sentence_ends), blocks),
        "paragraph_density": _safe_ratio(
            forest.below(forest.chars * forest.is_a("paragraph")[forest.parent]), chars
        ),
        "containers": forest.below(forest.is_a("container")),
        "link_block_share": _safe_ratio(
            forest.below(is_text & (2 * forest.link_chars >= forest.chars)), blocks
        ),
        "holds_headline": forest.below(is_text & (np.arange(len(chars)) == headline))
        > 0,
        "blocks_after_headline": np.where(
            headline > root, blocks_before - blocks_before[headline], _NO_HEADLINE
        ),
        "blocks_to_page_end": blocks[root]
        - blocks
        - (blocks_before - blocks_before[root]),
        "share_of_page": _safe_ratio(chars, chars[root]),
        "position_in_page": _safe_ratio(chars_before - chars_before[root], chars[root]),
        "depth": forest.above(np.ones(len(chars), bool)),
    }


def _count_boilerplate_ancestors(forest: DomForest, subtree: Features) -> np.ndarray:
    """Count the nodes with a boilerplate hint among each node and its ancestors.

    Wrappers that contain both the headline and other text are excluded regardless of hints, unless they are headers.
    """
    wraps_article = (
        subtree["holds_headline"]
        & (subtree["blocks"] > 1)
        & (forest.hints & HINT_FLAGS["header"] == 0)
    )
    return forest.above((forest.hints & BOILERPLATE_HINTS > 0) & ~wraps_article)


def _markup_features(forest: DomForest, subtree: Features) -> Features:
    """Encode each element's kind and the hints from its own and its ancestors' attribute tokens."""
    element = _get_element_indices(forest)
    return {
        "is_text": forest.is_a("text"),
        **{f"is_{kind}": forest.is_a(kind)[element] for kind in NODE_KINDS[1:]},
        **{
            f"under_{name}": forest.above(forest.hints & bit > 0) > 0
            for name, bit in HINT_FLAGS.items()
        },
        "suspects_above": _count_boilerplate_ancestors(forest, subtree),
        "in_quotation": forest.above(forest.is_a("quotation")) > 0,
    }


def _sibling_features(forest: DomForest, subtree: Features) -> Features:
    """Compute features that compare each element with its siblings."""
    parent = forest.parent
    element = _get_element_indices(forest)
    is_nonempty_child = (parent != np.arange(len(parent))) & (subtree["chars"] > 0)

    def sum_over_siblings(values: np.ndarray) -> np.ndarray:
        return np.bincount(parent, values * is_nonempty_child, len(parent))[parent]

    n_siblings = sum_over_siblings(np.ones(len(parent)))
    style_group = np.unique(
        parent * (forest.style.max() + 2) + forest.style, return_inverse=True
    )[1]
    features = {
        "siblings": n_siblings,
        "look_alike_siblings": np.bincount(style_group, is_nonempty_child)[style_group],
        "sibling_paragraph_share": _safe_ratio(
            sum_over_siblings(forest.is_a("paragraph")), n_siblings
        ),
        "sibling_mean_chars": _safe_ratio(
            sum_over_siblings(subtree["chars"]), n_siblings
        ),
        "sibling_link_density": _safe_ratio(
            sum_over_siblings(subtree["link_density"]), n_siblings
        ),
        "share_of_parent": _safe_ratio(subtree["chars"], subtree["chars"][parent]),
    }
    return {name: values[element] for name, values in features.items()}


def _find_densest_containers(
    forest: DomForest, subtree: Features, siblings: Features
) -> np.ndarray:
    """Find each page's container with the most prose in its own blocks, weighted by hints and headline proximity."""
    element = _get_element_indices(forest)
    container = np.where(
        forest.is_a("container")[element], element, forest.parent[element]
    )
    direct_chars = np.bincount(
        container, forest.chars - forest.link_chars, len(container)
    )
    # Single-block sibling containers with the same style act as paragraphs, so they also count towards their parent.
    is_paragraph = (subtree["blocks"] == 1) & (siblings["look_alike_siblings"] > 1)
    prose_chars = direct_chars + np.bincount(
        forest.parent, direct_chars * is_paragraph, len(container)
    )
    n_content_hints = np.minimum(forest.above(forest.hints & CONTENT_HINTS > 0), 2)
    near_headline = np.isin(subtree["blocks_after_headline"], (0, 1, 2))
    score = (
        prose_chars
        * (1 - subtree["link_block_share"])
        * (1 + 2 * n_content_hints)
        * (1 + 9 * near_headline)
    )
    # Penalise likely notices and footers at either end of the page, and containers that end before the headline.
    at_page_edge = (subtree["position_in_page"] == 0) != (
        subtree["blocks_to_page_end"] == 0
    )
    before_headline = forest.end <= _find_headlines(forest)[forest.page()]
    score *= np.where(at_page_edge, 0.3, 1) * np.where(before_headline, 0.02, 1)
    score *= 0.001 ** np.minimum(_count_boilerplate_ancestors(forest, subtree), 3)
    return np.lexsort((-score, forest.page()))[forest.roots()]


def _layout_features(
    forest: DomForest, subtree: Features, siblings: Features
) -> Features:
    """Compute each node's position relative to the path from its page's root to the densest container.

    In the feature names, "spine" is that path and "centre" is that container. A node's "branch" is its highest
    ancestor off the path, and its "fork" is its lowest common ancestor (LCA) with the densest container.
    """
    node = np.arange(len(forest.parent))
    densest = _find_densest_containers(forest, subtree, siblings)[forest.page()]
    on_path = (node <= densest) & (densest < forest.end)
    branch = np.maximum.accumulate(node * on_path[forest.parent])
    lca = np.where(on_path, node, forest.parent[branch])
    next_on_path = np.zeros_like(node)
    np.maximum.at(next_on_path, forest.parent[on_path], node[on_path])

    def count_on_path_below_lca(flags: np.ndarray) -> np.ndarray:
        ancestor_counts = forest.above(flags)
        return ancestor_counts[densest] - ancestor_counts[lca]

    branch_features = "chars blocks containers link_density paragraph_density sentence_density holds_headline".split()
    return {
        "on_spine": on_path,
        "after_centre": node >= forest.end[densest],
        "fork_height": subtree["depth"][densest] - subtree["depth"][lca],
        "depth_in_branch": subtree["depth"] - subtree["depth"][lca],
        "boilerplate_hints_off_spine": forest.above(
            (forest.hints & BOILERPLATE_HINTS > 0) & ~on_path
        ),
        "content_hints_left_behind": count_on_path_below_lca(
            forest.hints & CONTENT_HINTS > 0
        ),
        "articles_left_behind": count_on_path_below_lca(
            forest.hints & HINT_FLAGS["article"] > 0
        ),
        "headline_left_behind": count_on_path_below_lca(subtree["holds_headline"]),
        "branch_looks_like_spine": forest.style[branch]
        == forest.style[next_on_path[lca]],
        "branch_is_container": forest.is_a("container")[branch],
        "fork_share_of_page": subtree["share_of_page"][lca],
        "fork_link_density": subtree["link_density"][lca],
        "fork_blocks_after_headline": subtree["blocks_after_headline"][lca],
        **{f"branch_{name}": subtree[name][branch] for name in branch_features},
    }


def build_feature_matrix(forest: DomForest) -> np.ndarray:
    """Build the node-by-feature matrix. A page's rows do not depend on the other pages in the forest."""
    subtree = _subtree_features(forest)
    siblings = _sibling_features(forest, subtree)
    features = (
        subtree
        | siblings
        | _markup_features(forest, subtree)
        | _layout_features(forest, subtree, siblings)
    )
    return np.ascontiguousarray(np.array(list(features.values()), np.float32).T)
