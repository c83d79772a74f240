"""Extract the main text of web pages using a conditional random field (CRF) over the DOM tree.

Each node is boilerplate (``FURNITURE``), an ancestor of the article (``FRAME``) or article content (``ARTICLE``).
Unary potentials score a node's own markup and text, and pairwise parent-child potentials propagate evidence across
the page, so a one-word paragraph inside the article is kept while a long reader comment is dropped. Both kinds of
potential are learned from labelled pages.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from salecast.llm import arrays
from salecast.llm.dom import FlatDom
from salecast.llm.dom_features import NODE_KINDS, DomLayout
from salecast.llm.tree_crf import Forest, TreeCrf
from salecast.llm.words import encode_utf8

STATES = FURNITURE, FRAME, ARTICLE = range(3)
PAGES_PER_BATCH = 25

_EXAMPLE_COLUMNS = ("parents", "depths", "edge_kinds", "features", "states")


def extract_main_text(
    pages: DataFrame, model: TreeCrf, min_marginal: float = 0.5
) -> DataFrame:
    """Return ``(page_id, url, text, n_chars, marginals)`` for each ``(page_id, url, html)`` row, without a shuffle.

    ``text`` contains the blocks whose probability of being article content exceeds ``min_marginal``, one per line in
    document order; ``marginals`` lists those probabilities. HTML entities are decoded, and whitespace within a block
    is collapsed to single spaces. Scripts, styles, form controls and hidden elements are always excluded.

    Null or empty HTML yields empty text, and malformed markup is parsed on a best-effort basis. Rows are processed
    independently, so null and duplicate ids and URLs pass through. Other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, "html"):
            layout = _build_layout(batch["html"])
            marginals = model.marginals(layout.forest())[:, ARTICLE]
            article_nodes = np.flatnonzero(
                (marginals > min_marginal) & (layout.chars > 0)
            )
            nodes_by_page = np.split(
                article_nodes, article_nodes.searchsorted(layout.roots[1:])
            )
            texts = [
                "\n".join(layout.outline.texts[node] for node in nodes.tolist())
                for nodes in nodes_by_page
            ]
            extracted = {
                "text": texts,
                "n_chars": [len(text) for text in texts],
                "marginals": pa.array(
                    [marginals[nodes] for nodes in nodes_by_page],
                    pa.list_(pa.float64()),
                ),
            }
            yield pa.record_batch(
                {"page_id": batch["page_id"], "url": batch["url"]} | extracted
            )

    rows = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        col("html").cast("string"),
    )
    return rows.mapInArrow(
        extract,
        "page_id long, url string, text string, n_chars long, marginals array<double>",
    )


def fit_extractor(labelled: DataFrame, max_pages: int = 2000) -> TreeCrf:
    """Train the CRF on a sample of at most ``max_pages`` ``(html, text)`` rows, where ``text`` is the expected output.

    Pages are parsed and labelled on the executors, and only per-node training arrays are collected to the driver.
    Rows with a null in either column are skipped. Raises ``ValueError`` if no rows remain.
    """
    sample = (
        labelled.select("html", "text")
        .dropna()
        .withColumn("draw", xxhash64("html", "text"))
    )
    sample = (
        sample.orderBy("draw")
        .limit(max_pages)
        .repartition(labelled.sparkSession.sparkContext.defaultParallelism)
    )
    schema = ", ".join(
        ["draw long", *(f"{name} array<int>" for name in _EXAMPLE_COLUMNS)]
    )
    pages = (
        sample.mapInArrow(_build_training_examples, schema).toArrow().sort_by("draw")
    )
    if not len(pages):
        raise ValueError("There is no labelled page to learn from.")
    batches = [
        _to_forest(pages[start : start + PAGES_PER_BATCH])
        for start in range(0, len(pages), PAGES_PER_BATCH)
    ]
    return TreeCrf.fit(batches, len(STATES), len(NODE_KINDS) ** 2)


def _build_layout(pages: pa.Array) -> DomLayout:
    dom = FlatDom()
    for html in encode_utf8(pages):
        dom.add_page(html.decode(errors="replace"))
    return DomLayout(dom)


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per page with its tree arrays and node labels. Parent indices are relative to the page root."""
    for batch in arrays.slice_batches(batches, "html"):
        layout = _build_layout(batch["html"])
        forest = layout.forest()
        parents = np.where(
            forest.parents < 0, -1, forest.parents - layout.roots[layout.pages]
        )
        columns = (
            parents,
            forest.depths,
            forest.edge_kinds,
            forest.features,
            _label_nodes(layout, batch["text"].to_pylist()),
        )
        lists = [
            [
                part.ravel()
                for part in np.split(column.astype(np.int32), layout.roots[1:])
            ]
            for column in columns
        ]
        yield pa.record_batch(
            [batch["draw"], *map(pa.array, lists)], ["draw", *_EXAMPLE_COLUMNS]
        )


def _to_forest(pages: pa.Table) -> tuple[Forest, np.ndarray]:
    columns = (np.concatenate(pages[name].to_numpy()) for name in _EXAMPLE_COLUMNS)
    parents, depths, edge_kinds, features, states = columns
    roots = np.flatnonzero(parents < 0)[np.cumsum(parents < 0) - 1]
    parents = np.where(parents < 0, -1, parents + roots)
    return (
        Forest(parents, depths, edge_kinds, features.reshape(len(states), -1)),
        states,
    )


def _label_nodes(layout: DomLayout, texts: list[str]) -> np.ndarray:
    """Derive each node's ground-truth state from its page's expected text.

    Nodes containing main text are ``ARTICLE``, up to the lowest element that contains all of it. That element's
    ancestors are ``FRAME``, and all other nodes are ``FURNITURE``.
    """
    is_main = np.zeros(len(layout.nodes), bool)
    for root, text in zip(layout.roots, texts):
        is_main[_match_main_blocks(layout, root, text)] = True
    main_counts = layout.below(is_main)
    contains_all = (main_counts > 0) & (
        main_counts == main_counts[layout.roots][layout.pages]
    )
    states = np.where(main_counts > 0, ARTICLE, FURNITURE)
    states[
        layout.parents[
            contains_all & (layout.parents >= 0) & (layout.ends - layout.nodes > 2)
        ]
    ] = FRAME
    return states


def _match_main_blocks(layout: DomLayout, root: int, text: str) -> list[int]:
    """Match the lines of ``text`` to a page's text blocks in order, and return the matched node indices."""
    nodes_by_text, matched = defaultdict(list), [root]
    for node in range(root, layout.ends[root]):
        nodes_by_text[layout.outline.texts.get(node)].append(node)
    for line in text.split("\n"):
        candidates = nodes_by_text[" ".join(line.split())]
        next_index = bisect_right(candidates, matched[-1])
        matched += candidates[next_index : next_index + 1]
    return matched[1:]
