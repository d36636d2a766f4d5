"""Train the tree model on labelled pages and use it to extract the main text from a DataFrame of pages."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.llm.pages.dom import DomTree, parse
from tieout.llm.pages.features import (
    LANDMARK_TAGS,
    BOILERPLATE_TAGS,
    Forest,
    extract_node_features,
)
from tieout.llm.pages.layouts import generate_starter_pages
from tieout.llm.pages.tree_model import BOILERPLATE, CONTENT, FRAME, TreeModel
from tieout.llm.sampling import collect_sample
from tieout.llm.tasks import map_chunks, sanitize_text


def train_extractor(
    pages: DataFrame,
    sample_size: int = 64,
    max_page_bytes: int = 2**18,
    num_starter_pages: int = 400,
) -> TreeModel:
    """Fit the model on a bounded sample of the ``html`` in ``pages``, plus synthetic labelled pages.

    Up to ``sample_size`` pages of at most ``max_page_bytes`` are sampled by hash. Labels come from
    ``data-main-text="yes"`` and ``"no"`` attributes. An unlabelled page is labelled automatically if it has exactly
    one ``article`` or ``main`` element. A copy with those tags replaced by ``div`` is also added, so the model
    generalises to the site's pages that lack them. Other pages are skipped. Empty input still yields a usable model.
    """
    eligible_pages = pages.select(sanitize_text("html")).filter(
        F.octet_length("html").between(1, max_page_bytes)
    )
    return fit_pages(
        [
            *collect_sample(eligible_pages, sample_size),
            *generate_starter_pages(num_starter_pages),
        ]
    )


def extract_main_text(pages: DataFrame, model: TreeModel) -> DataFrame:
    """Extract each page's main text, dropping menus, headers, footers, sidebars, notices, ads, forms and comments.

    ``pages`` must have ``page_id``, ``url`` and ``html`` columns. The HTML is parsed in full, and a text node is
    kept if its marginal probability of being content exceeds 0.5. Character references are decoded, whitespace is
    collapsed, and blocks are joined with a single space in document order.

    Returns one row per input row: ``page_id``, ``url``, ``text`` and ``n_chars`` (text length in code points).

    The text is empty if the HTML is null or empty, or the page has no content. Null ids and URLs pass through, and
    rows are not deduplicated. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    input_df = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        sanitize_text("html"),
    )
    extracted_df = map_chunks(
        input_df,
        partial(_extract_batch, model=model),
        "page_id long, url string, text string",
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def fit_pages(pages: Sequence[str]) -> TreeModel:
    """Fit the model on the pages that have explicit labels or can be labelled automatically."""
    trees = [
        labelled_tree
        for html in pages
        for labelled_tree in _augment_labelled_tree(parse(html))
    ]
    forest = Forest.of(trees)
    return TreeModel.fit(
        forest,
        extract_node_features(trees, forest),
        np.concatenate([derive_node_states(tree) for tree in trees]),
    )


def predict_main_texts(model: TreeModel, pages: Sequence[str]) -> list[str]:
    trees = [parse(html) for html in pages]
    forest = Forest.of(trees)
    is_content = (
        model.content_marginals(forest, extract_node_features(trees, forest)) > 0.5
    )
    return [
        tree.text_of(mask.tolist())
        for tree, mask in zip(trees, np.split(is_content, forest.offsets[1:]))
    ]


def _extract_batch(piece: pa.RecordBatch, model: TreeModel) -> Sequence:
    return (
        piece["page_id"],
        piece["url"],
        predict_main_texts(model, piece["html"].to_pylist()),
    )


def _augment_labelled_tree(tree: DomTree) -> list[DomTree]:
    if tree.marks:
        return [tree]
    landmark = next(
        (tree.tags.index(tag) for tag in LANDMARK_TAGS if tree.tags.count(tag) == 1),
        None,
    )
    if landmark is None:
        return []
    nodes = enumerate(zip(tree.tags, tree.hints))
    labels = {
        node: False
        for node, (tag, hint) in nodes
        if tag in BOILERPLATE_TAGS or hint not in (None, "content")
    }
    labelled_tree = replace(tree, marks=labels | {landmark: True})
    return [
        labelled_tree,
        replace(
            labelled_tree,
            tags=["div" if tag in LANDMARK_TAGS else tag for tag in tree.tags],
        ),
    ]


def derive_node_states(tree: DomTree) -> np.ndarray:
    """Propagate labels down the tree, then assign ``FRAME`` to the non-content ancestors of content nodes."""
    states = np.full(len(tree.parents), BOILERPLATE)
    for node, parent in enumerate(tree.parents):
        if tree.marks.get(node, states[parent] == CONTENT):
            states[node] = CONTENT
    for node, parent in reversed(list(enumerate(tree.parents))):
        if states[node] != BOILERPLATE and states[parent] == BOILERPLATE:
            states[parent] = FRAME
    return states
