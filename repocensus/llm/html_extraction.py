"""Extract the main text of web pages by classifying each block with a decision tree."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repocensus.llm.decision_tree import DecisionTree, fit_decision_tree
from repocensus.llm.html_blocks import FEATURES, extract_text_blocks
from repocensus.llm.html_examples import generate_labelled_pages

MAX_DEPTH = 12
MIN_LEAF_BLOCKS = 5
SPLIT_COST = 4


def extract_main_text(
    pages_df: DataFrame, classifier: DecisionTree | None = None
) -> DataFrame:
    """Replace the ``html`` column with ``text``: the content blocks in order, joined by newlines.

    If no ``classifier`` is given, one is trained on the built-in examples. Pages are parsed in
    full, however long or malformed. A null, empty or boilerplate-only page yields an empty string.
    Rows are processed independently with no shuffle, so duplicate rows and nulls in other columns
    are preserved. An existing ``text`` column is overwritten.
    """
    tree = classifier or fit_block_classifier(generate_labelled_pages())

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html.as_py() or "", tree) for html in batch], pa.string()
        )

    return pages_df.withColumn(
        "text", F.arrow_udf(extract_batch, "string")("html")
    ).drop("html")


def train_block_classifier(
    labelled_df: DataFrame, *, max_pages: int = 2000
) -> DecisionTree:
    """Train on a deterministic sample of at most ``max_pages`` rows of ``html, main_text``.

    A block is labelled as content if it matches a line of ``main_text``. Rows with a null in either
    column are dropped. Raises an error if no blocks remain.
    """
    pages_df = labelled_df.select("html", "main_text").dropna()
    return fit_block_classifier(
        pages_df.orderBy(F.xxhash64("html", "main_text")).take(max_pages)
    )


def fit_block_classifier(pages: Iterable[tuple[str, str]]) -> DecisionTree:
    """Train on in-memory ``(html, main_text)`` pairs. See :func:`train_block_classifier`."""
    features = [np.empty((0, len(FEATURES)), np.float32)]
    labels = []
    for html, content in pages:
        texts, page_features = extract_text_blocks(html)
        content_lines = set(content.split("\n"))
        features.append(page_features)
        labels += [text in content_lines for text in texts]
    tree_params = {
        "max_depth": MAX_DEPTH,
        "min_leaf": MIN_LEAF_BLOCKS,
        "split_cost": SPLIT_COST,
    }
    return fit_decision_tree(np.concatenate(features), np.array(labels), **tree_params)


def main_text(html: str, classifier: DecisionTree) -> str:
    """Extract the main text of a single page."""
    texts, features = extract_text_blocks(html)
    return "\n".join(
        text
        for text, is_content in zip(texts, classifier.predict(features))
        if is_content
    )
