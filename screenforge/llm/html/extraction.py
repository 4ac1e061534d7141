"""Train the node classifier and use it to extract main text from HTML."""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenforge.llm.html.boosting import BoostedTrees
from screenforge.llm.html.dom import KINDS, Forest
from screenforge.llm.html.features import node_features
from screenforge.llm.html.layouts import generate_layout_pages
from screenforge.llm.kernels import bytes_of, make_slice_udf, slices

LAYOUT_PAGES = 1500
MAX_TRAINING_NODES = 150_000

_SLICE_BYTES = 1 << 20


def train_extractor(
    annotated_pages: DataFrame,
    max_nodes: int = MAX_TRAINING_NODES,
    n_trees: int = 40,
    depth: int = 6,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Train a classifier for nodes containing main text, using ``html`` annotated with ``LABEL_ATTRIBUTE``.

    Pages are parsed on the executors. The trees are fitted on at most ``max_nodes`` nodes, sampled from
    the pages with the lowest hashes. Raises ``ValueError`` if the pages have no text.
    """
    pages = annotated_pages.select(
        bytes_of("html").alias("html"), F.xxhash64("html").alias("draw")
    )
    nodes = pages.mapInArrow(
        _extract_labelled_nodes,
        "draw bigint, node bigint, label boolean, features binary",
    )
    sample = nodes.orderBy("draw", "node").limit(max_nodes).toArrow()
    if not len(sample):
        raise ValueError("the annotated pages have no text to learn from")
    features = np.frombuffer(
        b"".join(sample["features"].to_pylist()), np.float32
    ).reshape(len(sample), -1)
    return BoostedTrees.fit(
        features.T.copy(), sample["label"].to_numpy(), n_trees, depth, learning_rate
    )


def train_default_extractor(spark: SparkSession) -> BoostedTrees:
    """Train a general-purpose model for when no annotated pages are available. Deterministic; takes seconds."""
    return train_extractor(generate_layout_pages(spark, LAYOUT_PAGES))


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each row's full ``html``, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and the trimmed blocks
    are joined with newlines in document order; ``<br>`` ends a block. The text is empty if the HTML is
    null or empty or the model finds no main text. Malformed markup is parsed roughly as in a browser.
    """
    extract_udf = make_slice_udf(
        lambda: partial(main_texts, model), "string", _SLICE_BYTES
    )
    return pages.select("page_id", "url", extract_udf(bytes_of("html")).alias("text"))


def main_texts(model: BoostedTrees, pages: pa.Array) -> pa.Array:
    """Extract the main text of each page in an Arrow binary array."""
    forest = _parse_pages(pages)
    is_selected = decode_node_selection(
        forest, model.log_odds(_build_feature_matrix(forest))
    )
    page_indices = np.cumsum(forest.depths == 0) - 1
    blocks = [[] for _ in range(len(pages))]
    for node in np.flatnonzero(is_selected & (forest.kinds == KINDS["text"])).tolist():
        blocks[page_indices[node]].append(forest.texts[node])
    return pa.array(["\n".join(page_blocks) for page_blocks in blocks], pa.string())


def decode_node_selection(forest: Forest, log_odds: np.ndarray) -> np.ndarray:
    """Return a mask of the most likely node selection that is consistent with the tree structure.

    A selected node needs a selected parent, and a selected element needs a selected child. A bottom-up pass
    computes each subtree's best score given that its root is selected; a top-down pass recovers the selection.
    """
    levels, n_nodes = forest.levels(), len(log_odds)
    scores = log_odds.astype(float)
    best_child_score = np.where(forest.kinds == KINDS["text"], 0.0, -np.inf)
    for level in reversed(levels):
        scores[level] += np.minimum(best_child_score[level], 0)
        np.add.at(scores, forest.parents[level], np.maximum(scores[level], 0))
        np.maximum.at(best_child_score, forest.parents[level], scores[level])

    is_selected = np.zeros(n_nodes, bool)
    roots = np.flatnonzero(forest.depths == 0)
    is_selected[roots] = scores[roots] + np.minimum(best_child_score[roots], 0) > 0
    for level in levels:
        parents = forest.parents[level]
        is_selected[level] = is_selected[parents] & (
            (scores[level] > 0) | (scores[level] == best_child_score[parents])
        )
    return is_selected


def _parse_pages(pages: pa.Array) -> Forest:
    return Forest.of(page.decode(errors="replace") for page in pages.to_pylist())


def _build_feature_matrix(forest: Forest) -> np.ndarray:
    return np.stack(list(node_features(forest).values()))


def _extract_labelled_nodes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for pages in chain.from_iterable(slices(batch, _SLICE_BYTES) for batch in batches):
        forest = _parse_pages(pages["html"])
        nodes = np.flatnonzero(forest.subtree_sums(forest.chars))
        yield pa.record_batch(
            {
                "draw": pc.take(
                    pages["draw"], np.cumsum(forest.depths == 0)[nodes] - 1
                ),
                "node": nodes - forest.roots[nodes],
                "label": forest.subtree_sums(forest.chars * forest.is_main)[nodes] > 0,
                "features": pa.array(
                    map(bytes, _build_feature_matrix(forest).T[nodes]), pa.binary()
                ),
            }
        )
