"""Language-independent numeric features for DOM nodes, vectorized over a batch of pages."""

import re
from collections.abc import Iterable

import numpy as np

from kerbline.llm.batches import sizes_to_offsets, run_start_mask
from kerbline.llm.html_dom import BOILERPLATE_BITS, ROLE_BITS, TEXT_TAG, parse_page

_TAG_GROUPS = (
    "p",
    "h1",
    "h2 h3 h4 h5 h6",
    "article",
    "main",
    "nav aside footer form dialog",
    "header",
    "li dd dt",
    "ul ol dl",
    "table tr td th caption",
    "blockquote pre figure figcaption",
    "div",
    TEXT_TAG,
)
_TAG_KINDS = {
    tag: kind for kind, group in enumerate(_TAG_GROUPS) for tag in group.split()
}
_INHERITED_FEATURES = (
    "is_article",
    "is_main",
    "is_nav",
    "is_blockquote",
    "named_content",
    "named_header",
    "named_furniture",
)
_SENTENCE_ENDS = tuple(".!?…。！？")
_TRAILING_DIGITS = re.compile(r"\d+$")
_MIN_OPENING_CHARS = 40


class Forest:
    """The DOM trees of a batch of pages, flattened in page order. Each root node is its own parent."""

    def __init__(self, htmls: Iterable[str | None]):
        self.pages = [parse_page(html) for html in htmls]
        self.nodes = [node for page in self.pages for node in page.nodes]
        node_counts = np.array([len(page.nodes) for page in self.pages])
        self.page_offsets = sizes_to_offsets(node_counts)
        self.page = np.repeat(np.arange(len(node_counts)), node_counts)
        self.root = self.page_offsets[self.page]
        self.place = np.arange(len(self.nodes))
        self.parent = self.root + np.array([node.parent for node in self.nodes])
        self.end = self.root + np.array([node.end for node in self.nodes])
        self.is_child = self.place != self.root

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.end, values, len(values) + 1)[:-1])

    def of_children(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.parent, values * self.is_child, len(self.place))

    def sibling_kinds(self, names: Iterable[str]) -> np.ndarray:
        """Return a group ID for each node, shared by siblings with the same name."""
        name_to_id: dict[str, int] = {}
        name_ids = np.array(
            [name_to_id.setdefault(name, len(name_to_id)) for name in names]
        )
        return np.unique(self.parent * len(name_to_id) + name_ids, return_inverse=True)[
            1
        ]

    def best_of_page(self, values: np.ndarray) -> np.ndarray:
        """For each node, return the index of its page's highest-valued node. Ties resolve to the first one."""
        return np.lexsort((-values, self.page))[self.root]

    def holds(self, node_indices: np.ndarray) -> np.ndarray:
        return (self.place <= node_indices) & (node_indices < self.end)


def extract_node_features(forest: Forest) -> np.ndarray:
    """Return the feature matrix, with shape ``(num_features, num_nodes)``."""
    features = _markup_features(forest)
    features |= _text_density_features(forest)
    features |= _sibling_features(forest, features)
    features |= _position_features(forest, features)
    return np.array(list(features.values()), np.float32)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _markup_features(forest: Forest) -> dict[str, np.ndarray]:
    """Compute features from tags, attribute tokens and node depth."""
    tag_kinds = np.array([_TAG_KINDS.get(node.tag, -1) for node in forest.nodes])
    roles = np.array([node.roles for node in forest.nodes])
    features = {
        f"is_{group.split()[0]}": tag_kinds == kind
        for kind, group in enumerate(_TAG_GROUPS)
    }
    features |= {f"named_{role}": roles & bit > 0 for role, bit in ROLE_BITS.items()}
    features["named_furniture"] = roles & BOILERPLATE_BITS > 0
    features |= {
        f"within_{name}": forest.above(features[name]) for name in _INHERITED_FEATURES
    }
    return features | {"depth": forest.above(forest.is_child)}


def _text_density_features(forest: Forest) -> dict[str, np.ndarray]:
    """Compute text length, density and composition features for each subtree."""
    node_stats = [
        (
            len(node.text),
            node.link_chars,
            node.furniture_chars,
            node.elements,
            node.controls,
        )
        + (bool(node.text), node.text.endswith(_SENTENCE_ENDS), "©" in node.text)
        for node in forest.nodes
    ]
    subtree_sums = map(forest.below, np.array(node_stats).T)
    (
        chars,
        link_chars,
        boilerplate_chars,
        elements,
        controls,
        leaves,
        sentences,
        copyright_marks,
    ) = subtree_sums
    link_density = _safe_ratio(link_chars, chars)
    return {
        "chars": chars,
        "plain_chars": chars - link_chars,
        "leaves": leaves,
        "is_leaf": forest.end == forest.place + 1,
        "chars_per_element": _safe_ratio(chars, elements),
        "chars_per_leaf": _safe_ratio(chars, leaves),
        "elements_per_leaf": _safe_ratio(elements, leaves),
        "parent_elements_per_leaf": _safe_ratio(elements - 1, leaves)[forest.parent],
        "link_density": link_density,
        "parent_link_density": link_density[forest.parent],
        "inline_furniture_density": _safe_ratio(boilerplate_chars, chars),
        "sentence_share": _safe_ratio(sentences, leaves),
        "copyright_share": _safe_ratio(copyright_marks, leaves),
        "control_share": _safe_ratio(controls, leaves),
        "parent_control_share": _safe_ratio(controls, leaves)[forest.parent],
        "share_of_page": _safe_ratio(chars, chars[forest.root]),
        "nodes_after": forest.end[forest.root] - forest.end,
    }


def _sibling_features(
    forest: Forest, base: dict[str, np.ndarray]
) -> dict[str, np.ndarray]:
    """Compare each node with its siblings. Comments and teasers tend to appear as runs of similar siblings."""
    group_ids = forest.sibling_kinds(
        _TRAILING_DIGITS.sub("", node.name) for node in forest.nodes
    )
    group_sizes = np.bincount(group_ids)
    num_siblings = forest.of_children(1)[forest.parent]
    by_parent = np.argsort(forest.parent, kind="stable")
    prev_sibling = np.empty_like(by_parent)
    prev_sibling[by_parent] = np.where(
        run_start_mask(forest.parent[by_parent]), by_parent, np.roll(by_parent, 1)
    )
    is_link_heavy = base["link_density"] > 0.5
    return {
        "siblings": num_siblings,
        "look_alikes": group_sizes[group_ids],
        "look_alike_text_share": _safe_ratio(
            np.bincount(group_ids, base["chars"])[group_ids],
            base["chars"][forest.parent],
        ),
        "within_repeated": forest.above(
            (group_sizes[group_ids] > 1) & (base["leaves"] > 1)
        ),
        "share_of_parent": _safe_ratio(base["chars"], base["chars"][forest.parent]),
        "sibling_mean_chars": _safe_ratio(base["chars"][forest.parent], num_siblings),
        "sibling_paragraph_share": _safe_ratio(
            forest.of_children(base["is_p"])[forest.parent], num_siblings
        ),
        "sibling_link_share": _safe_ratio(
            forest.of_children(is_link_heavy)[forest.parent], num_siblings
        ),
        "linked_leaf_share": _safe_ratio(
            forest.below(is_link_heavy & base["is_leaf"]), base["leaves"]
        ),
        "previous_link_density": base["link_density"][prev_sibling],
        "is_first": forest.place == forest.parent + 1,
        "is_last": forest.end == forest.end[forest.parent],
        "has_attributes": np.array([" " in node.name for node in forest.nodes]),
    }


def _position_features(
    forest: Forest, base: dict[str, np.ndarray]
) -> dict[str, np.ndarray]:
    """Locate each node relative to the likely headline, the first prose after it, and the block with the most prose."""
    title_match = np.array(
        [
            _title_overlap(node.text, page.title)
            for page in forest.pages
            for node in page.nodes
        ]
    )
    is_candidate = (base["is_h1"] | base["is_h2"] | (title_match > 0.4)) & (
        base["within_is_nav"] == 0
    )
    headline_score = (
        4 * title_match
        + 2 * base["is_h1"]
        + (base["within_named_content"] > 0)
        - base["link_density"]
    )
    headline = forest.best_of_page(
        is_candidate * (2 + headline_score - 1.5 * (base["within_named_furniture"] > 0))
    )

    # An element with a boilerplate name (e.g. "has-sidebar") is only a wrapper if it contains the main content.
    has_headline = (base["is_h1"] | (title_match > 0.4))[headline]
    is_wrapper = np.where(
        has_headline, forest.holds(headline), base["share_of_page"] > 0.9
    )
    features = {
        f"under_{role}": forest.above(base[f"named_{role}"] & ~is_wrapper) > 0
        for role in ("furniture", "header", "comments", "meta")
    }
    prose_chars = base["is_leaf"] * base["plain_chars"] * ~features["under_furniture"]
    prose_share = _safe_ratio(
        forest.below(prose_chars), forest.below(prose_chars)[forest.root]
    )
    content_score = forest.of_children(prose_chars)
    content_score += forest.of_children(content_score) / 2
    top_block = forest.best_of_page(content_score)
    first_paragraph = forest.best_of_page(
        (forest.place > headline) * np.minimum(prose_chars, _MIN_OPENING_CHARS)
    )
    features |= {
        "title_match": title_match,
        "page_is_titled": has_headline,
        "headline_in_content": base["within_named_content"][headline],
        "richest_in_content": base["within_named_content"][top_block],
        "prose_share": prose_share,
        "parent_prose_share": prose_share[forest.parent],
        "mass": _safe_ratio(content_score, content_score[top_block]),
        "parent_mass": _safe_ratio(content_score, content_score[top_block])[
            forest.parent
        ],
    }
    is_branching = forest.of_children(1) > 1
    for name, ref_node in {
        "headline": headline,
        "opening": first_paragraph,
        "richest": top_block,
    }.items():
        shared_branches = forest.above(forest.holds(ref_node) & is_branching)
        features[f"branches_from_{name}"] = shared_branches[ref_node] - shared_branches
        features[f"side_of_{name}"] = np.where(
            forest.holds(ref_node), 0, np.sign(forest.place - ref_node)
        )
    common_ancestor_counts = forest.above(
        forest.holds(headline) & forest.holds(first_paragraph) & is_branching
    )
    features["branches_from_both"] = (
        common_ancestor_counts[first_paragraph] - common_ancestor_counts
    )
    # Articles often continue in siblings with the same name as the element they start in.
    group_ids = forest.sibling_kinds(node.name for node in forest.nodes)
    contains_start = forest.holds(headline) | forest.holds(first_paragraph)
    is_continuation = (
        (np.bincount(group_ids, contains_start)[group_ids] > 0)
        & ~contains_start
        & base["has_attributes"]
    )
    features["within_twin"] = forest.above(is_continuation) > 0
    features["within_other_article"] = (
        forest.above(base["is_article"] & ~contains_start) > 0
    )
    return features


def _title_overlap(text: str, title: str) -> float:
    """Return the shorter-to-longer length ratio if one string contains the other, otherwise 0."""
    shorter, longer = (text, title) if len(text) < len(title) else (title, text)
    return len(shorter) / len(longer) if shorter and shorter in longer else 0.0
