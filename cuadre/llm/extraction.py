"""Main-text extraction from web pages, using a graphical model over each page's DOM tree.

Each node is *clutter* (boilerplate), *content*, or a *frame* (an ancestor of the article).
Parent-child potentials propagate evidence: a long reader comment is clutter because of its
enclosing section, and a one-word paragraph is content because of its siblings. All weights are
learned from labelled pages.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from cuadre.llm.page_features import NUM_FEATURES, FEATURES_PER_NODE, PageBatch
from cuadre.llm.sampling import sample_by_hash
from cuadre.llm.tree_model import Forest, TreeModel, fit_tree_model
from cuadre.llm.words import as_strings, apply_text_udf

STATES = CLUTTER, CONTENT, FRAME = range(3)
MAX_TRAINING_PAGES = 3000

_PAGES_PER_BATCH = 32


def train_extractor(
    labelled_pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> TreeModel:
    """Fit the model on rows of ``html`` and ``main_text`` (one content block per line).

    Training uses at most ``max_pages`` rows, sampled by lowest hash. Rows with a null are ignored,
    and a model trained on no rows extracts nothing.
    """
    pages = (
        labelled_pages.select("html", "main_text")
        .dropna()
        .withColumn("draw", xxhash64("*"))
    )
    sampled = sample_by_hash(pages, col("draw"), max_pages)
    repartitioned = sampled.repartition(
        labelled_pages.sparkSession.sparkContext.defaultParallelism
    )
    nodes = apply_text_udf(_label_nodes, "array<int>", "html", "main_text").alias(
        "nodes"
    )
    examples = (
        repartitioned.select("draw", nodes)
        .toArrow()
        .sort_by("draw")["nodes"]
        .combine_chunks()
    )

    batches = []
    for start in range(0, len(examples), _PAGES_PER_BATCH):
        table = examples[start : start + _PAGES_PER_BATCH].flatten().to_numpy()
        table = table.reshape(-1, 3 + FEATURES_PER_NODE).astype(np.int64)
        forest = Forest(np.arange(len(table)) - table[:, 0], table[:, 1])
        batches.append((forest, table[:, 3:], table[:, 2]))
    return fit_tree_model(batches, NUM_FEATURES, len(STATES))


def extract_main_text(pages: DataFrame, model: TreeModel) -> DataFrame:
    """Add or replace the ``text`` column with the main text extracted from ``html``.

    The text has one line per block with a content probability above 0.5, in document order. Null
    or empty HTML gives an empty string. Malformed, very long or deeply nested markup is parsed in
    full. Rows are processed independently, so duplicate rows give duplicate results.
    """

    def extract_batch(sources: pa.Array) -> pa.Array:
        batch = PageBatch(as_strings(sources))
        marginals, _ = model.marginals(batch.forest, batch.features)
        content_indices = np.flatnonzero(batch.is_text & (marginals[:, CONTENT] > 0.5))
        lines = [batch.texts[index] for index in content_indices.tolist()]
        offsets = np.searchsorted(content_indices, batch.bounds).tolist()
        return pa.array(
            ["\n".join(lines[start:end]) for start, end in pairwise(offsets)],
            pa.string(),
        )

    return pages.withColumn("text", apply_text_udf(extract_batch, "string", "html"))


def _label_nodes(sources: pa.Array, main_texts: pa.Array) -> pa.Array:
    """Return each node's parent offset, depth, state and features, as one flat array per page.

    The article is the deepest element containing all content blocks, and its ancestors are frames.
    """
    pages = PageBatch(as_strings(sources))
    forest = pages.forest
    content_lines = [set(text.split("\n")) for text in as_strings(main_texts)]
    is_content = pages.is_text & [
        text in content_lines[page] for text, page in zip(pages.texts, pages.page)
    ]
    n_content = forest.subtree_sums(is_content.astype(np.int64))
    states = np.where(n_content > 0, CONTENT, CLUTTER)
    has_all_content = (
        (n_content > 0)
        & (n_content == n_content[pages.bounds[pages.page]])
        & ~pages.is_text
    )
    states[forest.parents[has_all_content & (forest.depths > 0)]] = FRAME

    parent_offsets = np.arange(len(states)) - forest.parents
    table = np.column_stack(
        [parent_offsets, forest.depths, states, pages.features]
    ).astype(np.int32)
    return pa.ListArray.from_arrays(pages.bounds * table.shape[1], table.ravel())
