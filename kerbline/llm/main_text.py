"""Extract the main text of web pages, removing menus, ads, comments and other boilerplate.

Gradient-boosted trees predict the log-odds that each DOM node contains main content. Classifying nodes
independently could keep a paragraph but drop its enclosing block, so the best *consistent* selection is decoded
over the tree: every selected node has a selected parent and, unless it is a leaf, a selected child.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.llm.batches import (
    SLICE_SIZE,
    slice_by_size,
    make_list_array,
    share,
    get_sizes,
    sliced_udf,
)
from kerbline.llm.boosting import BoostedTrees, fit_trees
from kerbline.llm.corpus import read_texts, text_or_empty
from kerbline.llm.html_features import Forest, extract_node_features
from kerbline.llm.page_layouts import generate_synthetic_pages
from kerbline.sources.scratch import checkpoint_with_metrics

NUM_SYNTHETIC_PAGES = 2400


def fit_extractor(
    labelled_df: DataFrame, max_nodes: int = 120_000, trees: int = 100, depth: int = 6
) -> BoostedTrees:
    """Train an extractor on ``html`` labelled with ``main_text``, which has one block per line.

    A node is positive if a block in its subtree matches one of those lines. Training uses at most ``max_nodes`` nodes,
    sampled by hash. Nulls are treated as empty strings. Empty input yields a model with no trees that extracts no text.
    """

    def label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pages in (
                batch[span]
                for span in slice_by_size(get_sizes(batch["html"]), SLICE_SIZE)
            ):
                forest = Forest(pages["html"].to_pylist())
                main_blocks = [
                    _split_blocks(text) for text in pages["text"].to_pylist()
                ]
                is_main = [
                    node.text in main_blocks[page_idx]
                    for node, page_idx in zip(forest.nodes, forest.page)
                ]
                features = extract_node_features(forest).T
                yield pa.record_batch(
                    {
                        "page": pages["page"].take(forest.page),
                        "node": forest.place - forest.root,
                        "label": forest.below(np.array(is_main)) > 0,
                        "features": make_list_array(
                            np.full(len(features), features.shape[1]), features.ravel()
                        ),
                    }
                )

    pages_df = labelled_df.select(
        "html",
        text_or_empty("main_text").alias("text"),
        F.xxhash64("html").alias("page"),
    )
    nodes_df = pages_df.mapInArrow(
        label_nodes, "page bigint, node bigint, label boolean, features array<float>"
    )
    sample_key = F.shiftrightunsigned(F.xxhash64("page", "node"), 11) / 2**53
    nodes_df, num_nodes = checkpoint_with_metrics(
        nodes_df.select(sample_key.alias("draw"), "label", "features"), F.count("*")
    )
    sample = (
        nodes_df.filter(F.col("draw") * num_nodes < max_nodes)
        .orderBy("draw", "label")
        .limit(max_nodes)
        .toArrow()
    )
    if not len(sample):
        return BoostedTrees(())
    feature_matrix = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(sample), -1)
    )
    return fit_trees(
        np.ascontiguousarray(feature_matrix.T), sample["label"].to_numpy(), trees, depth
    )


def _split_blocks(main_text: str) -> set[str]:
    return {" ".join(line.split()) for line in main_text.split("\n")} - {""}


def fit_default_extractor(spark: SparkSession) -> BoostedTrees:
    """Train an extractor on common synthetic layouts. Labelled pages from the target sites give better results."""
    return fit_extractor(generate_synthetic_pages(spark, NUM_SYNTHETIC_PAGES))


def select_content_nodes(parents: np.ndarray, logits: np.ndarray) -> list[bool]:
    """Return the node mask that maximizes the sum of logits. Parents must precede children; a root is its own parent.

    A bottom-up pass sets each node's gain to its logit plus its children's positive gains, or the best child's gain
    if none is positive. A top-down pass selects the nodes that contribute to a positive gain. Ties resolve to
    dropping the node, then to the earlier child.
    """
    parents, gains = parents.tolist(), logits.tolist()
    best_child: dict[int, int] = {}
    for node in reversed(range(len(parents))):
        if node in best_child:
            gains[node] += min(0, gains[best_child[node]])
        if (parent := parents[node]) != node:
            gains[parent] += max(0, gains[node])
            if gains[node] >= gains[best_child.setdefault(parent, node)]:
                best_child[parent] = node
    selected = []
    for node, parent in enumerate(parents):
        has_gain = gains[node] > 0
        selected.append(
            has_gain
            if parent == node
            else selected[parent] and (has_gain or best_child[parent] == node)
        )
    return selected


def extract_main_blocks(htmls: pa.Array, model: BoostedTrees) -> pa.Array:
    """Return the text of each page's main content blocks in document order."""
    forest = Forest(htmls.to_pylist())
    selected = select_content_nodes(
        forest.parent, model.logits(extract_node_features(forest))
    )
    texts = [
        node.text if is_selected else ""
        for node, is_selected in zip(forest.nodes, selected)
    ]
    blocks_by_page = [
        list(filter(None, texts[start:end]))
        for start, end in pairwise(forest.page_offsets)
    ]
    return pa.array(blocks_by_page, pa.list_(pa.string()))


def with_main_text(
    pages_df: DataFrame, model: BoostedTrees, separator: str = "\n"
) -> DataFrame:
    """Add or overwrite ``text`` with the main content blocks of the full ``html``, joined by ``separator``.

    HTML entities are decoded and whitespace within a block is collapsed. Pages that are null, empty or have no
    main content yield ''. There is no length or depth limit. All rows are preserved, including duplicates.
    """
    broadcast_model = share(pages_df.sparkSession, model)
    blocks = sliced_udf(
        lambda htmls: extract_main_blocks(htmls, broadcast_model.value), "array<string>"
    )("html")
    return pages_df.withColumn("text", F.array_join(blocks, separator))


def run_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page as a single line."""
    extracted_df = with_main_text(
        read_texts(spark, data_dir, "pages"),
        fit_default_extractor(spark),
        separator=" ",
    )
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )
