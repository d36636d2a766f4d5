"""Feature extraction for DOM nodes: markup, text length, link density and position in the page."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np

from tieout.llm.arrays import counts_to_offsets, counts_to_parent_indices, find_runs
from tieout.llm.pages.dom import CONTROL_TAGS, ROOT, TEXT, DomTree
from tieout.llm.pages.hints import HINT_WORDS

LANDMARK_TAGS = ("article", "main")
BOILERPLATE_TAGS = frozenset(
    ["nav", "menu", "footer", "aside", "dialog", "form", *CONTROL_TAGS]
)

# Tags grouped by role. Unlisted tags share one additional group.
_TAG_GROUPS = [
    [TEXT],
    ["p", "blockquote", "pre"],
    ["h1"],
    ["h2", "h3", "h4", "h5", "h6"],
    ["li", "dd", "dt", "th", "figcaption", "caption"],
    ["ul", "ol", "dl"],
    ["table", "tr", "figure"],
    ["div", "section", "td", "center"],
    [ROOT],
    ["article"],
    ["main"],
    ["header"],
    ["nav", "menu", "footer", "aside", "dialog"],
    ["form", "fieldset"],
    CONTROL_TAGS,
]
_TAG_TO_GROUP = {tag: group for group, tags in enumerate(_TAG_GROUPS) for tag in tags}
_HINT_TO_INDEX = {hint: index for index, hint in enumerate([None, *HINT_WORDS])}

# Each feature template crosses two categorical properties, whose values must be below _VALUE_COUNT.
_VALUE_COUNT = 16
_TEMPLATE_COUNT = 12
FEATURE_COUNT = _TEMPLATE_COUNT * _VALUE_COUNT**2


@dataclass(frozen=True)
class Forest:
    """A batch of DOM trees with global node indices. ``levels`` groups the nodes by depth, roots first."""

    offsets: np.ndarray
    parents: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(cls, trees: Sequence[DomTree]) -> "Forest":
        sizes = np.array([len(tree.parents) for tree in trees])
        offsets = counts_to_offsets(sizes)
        parents = np.fromiter(
            chain.from_iterable(tree.parents for tree in trees), int
        ) + np.repeat(offsets[:-1], sizes)
        depths = (parents != np.arange(len(parents))).astype(int)
        ancestors = parents
        while (ancestor_depths := depths[ancestors]).any():
            depths = depths + ancestor_depths
            ancestors = ancestors[ancestors]
        order = np.argsort(depths, kind="stable")
        return cls(offsets, parents, np.split(order, find_runs(depths[order])[0][1:]))

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        sums = values.copy()
        for level in self.levels[:0:-1]:
            np.add.at(sums, self.parents[level], sums[level])
        return sums

    def within(self, mask: np.ndarray) -> np.ndarray:
        """Return whether each node or any of its ancestors is selected by ``mask``."""
        inherited = mask.copy()
        for level in self.levels[1:]:
            inherited[level] |= inherited[self.parents[level]]
        return inherited


def extract_node_features(trees: Sequence[DomTree], forest: Forest) -> np.ndarray:
    """Return a matrix of feature indices with one row per template and one column per node."""
    tag = np.array(
        [
            _TAG_TO_GROUP.get(tag, len(_TAG_GROUPS))
            for tree in trees
            for tag in tree.tags
        ]
    )
    hint = np.array([_HINT_TO_INDEX[hint] for tree in trees for hint in tree.hints])
    root = forest.offsets[counts_to_parent_indices(np.diff(forest.offsets))]

    def in_tag_groups(*tags: str) -> np.ndarray:
        return np.isin(tag, [_TAG_TO_GROUP[name] for name in tags])

    node_counts = np.zeros((len(tag), 4), int)
    leaves = [
        offset + node
        for offset, tree in zip(forest.offsets.tolist(), trees)
        for node, _, _ in tree.texts
    ]
    node_counts[leaves, 0] = [
        len(text.strip()) for tree in trees for _, _, text in tree.texts
    ]
    node_counts[leaves, 1] = [count for tree in trees for count in tree.link_characters]
    node_counts[:, 2], node_counts[:, 3] = in_tag_groups("h1"), in_tag_groups("main")
    chars, link_chars, h1_count, main_count = forest.subtree_sums(node_counts).T

    # Exclude text that the markup identifies as boilerplate, so it can't outweigh the article however long it is.
    has_boilerplate_hint = (hint > 0) & (hint != _HINT_TO_INDEX["content"])
    wraps_page = (h1_count + main_count > 0) | (
        chars >= np.where(in_tag_groups("form"), 0.6, 1) * chars[root]
    )
    in_boilerplate = forest.within(
        (has_boilerplate_hint | in_tag_groups(*BOILERPLATE_TAGS)) & ~wraps_page
    )
    prose_chars = forest.subtree_sums(
        np.where(
            in_boilerplate, 0, np.maximum(node_counts[:, 0] - node_counts[:, 1], 0)
        )
    )

    length = np.digitize(chars, [1, 12, 30, 80, 200, 600])
    link_density = np.digitize(link_chars / np.maximum(chars, 1), [0.01, 0.3, 0.6, 0.9])
    prose_share = np.digitize(
        prose_chars / np.maximum(prose_chars[root], 1), [1e-12, 0.1, 0.3, 0.6, 0.9]
    )
    headline_position = _relative_position(h1_count, node_counts[:, 2], root)
    landmark_position = _position_relative_to_innermost(
        forest, in_tag_groups(*LANDMARK_TAGS) & ~in_boilerplate, h1_count > 0, root
    )
    has_most_prose = in_tag_groups("div", "form", ROOT, *LANDMARK_TAGS) & (
        prose_chars > 0.7 * prose_chars[root]
    )
    prose_position = _position_relative_to_innermost(
        forest, has_most_prose, h1_count > 0, root
    )
    feature_crosses = [
        (tag, length),
        (tag, link_density),
        (tag, prose_share),
        (tag, headline_position),
        (tag, landmark_position),
        (hint, prose_share),
        (hint, headline_position),
        (2 * landmark_position + in_boilerplate, link_density),
        (prose_share, headline_position),
        (tag, prose_position),
        (prose_position, length),
        (tag, tag[forest.parents]),
    ]
    return np.array(
        [
            (index * _VALUE_COUNT + first) * _VALUE_COUNT + second
            for index, (first, second) in enumerate(feature_crosses)
        ]
    )


def _position_relative_to_innermost(
    forest: Forest, is_target: np.ndarray, has_headline: np.ndarray, root: np.ndarray
) -> np.ndarray:
    """Return each node's :func:`_relative_position` to the innermost target elements, or 4 if it is inside one.

    If any of a page's targets contain a headline, only those targets are considered.
    """
    page_has_headline_target = (
        forest.subtree_sums((is_target & has_headline).astype(int))[root] > 0
    )
    candidates = is_target & (has_headline | ~page_has_headline_target)
    innermost = candidates & (forest.subtree_sums(candidates.astype(int)) == 1)
    position = _relative_position(
        forest.subtree_sums(innermost.astype(int)), innermost, root
    )
    return np.where(forest.within(innermost) & ~innermost, 4, position)


def _relative_position(
    subtree_counts: np.ndarray, is_target: np.ndarray, root: np.ndarray
) -> np.ndarray:
    """Encode each node's position relative to the target elements in its page.

    Returns 0 if the page has no target, 1 before the first target, 2 after it, and 3 if the node is or contains one.
    """
    targets_before = np.cumsum(is_target) - is_target
    return np.select(
        [
            subtree_counts > 0,
            targets_before > targets_before[root],
            subtree_counts[root] > 0,
        ],
        [3, 2, 1],
    )
