"""DOM node features for the text extraction model, vectorized over a batch of pages."""

from __future__ import annotations

import zlib

import numpy as np

from salecast.llm import dom
from salecast.llm.arrays import lengths_to_bounds, mix
from salecast.llm.tree_crf import Forest

FEATURE_BUCKETS = 1 << 18
NODE_KINDS = (
    dom.PAGE,
    dom.TEXT,
    dom.TEXT_TAGS,
    dom.HEADING_TAGS,
    dom.ITEM_TAGS,
    dom.LIST_TAGS,
    dom.CONTAINER_TAGS,
)
TAGS = " ".join(NODE_KINDS).split()

_TAG_CODES = {tag: code for code, tag in enumerate(TAGS)}
_KIND_OF_TAG = np.array(
    [kind for kind, tags in enumerate(NODE_KINDS) for _ in tags.split()]
)
_RATIO_BIN_EDGES = (0.001, 0.1, 0.3, 0.5, 0.7, 0.9, 0.999)


class DomLayout:
    """Array representation of a ``FlatDom``, with subtree aggregations and page-level features.

    Content text refers to text that is outside both links and boilerplate.
    """

    def __init__(self, flat_dom: dom.FlatDom) -> None:
        self.outline = flat_dom
        self.parents, self.ends, self.hints = map(
            np.array, (flat_dom.parents, flat_dom.ends, flat_dom.hints)
        )
        self.tags = np.array([_TAG_CODES[tag] for tag in flat_dom.tags])
        self.nodes = np.arange(len(self.tags))
        self.roots = np.flatnonzero(self.parents < 0)
        self.pages = np.cumsum(self.parents < 0) - 1
        self.chars, self.link_chars = np.zeros((2, len(self.tags)), np.int64)
        self.chars[list(flat_dom.texts)] = [
            len(text) for text in flat_dom.texts.values()
        ]
        self.link_chars[list(flat_dom.link_chars)] = list(flat_dom.link_chars.values())

    def forest(self) -> Forest:
        """Build one tree per page with hashed node features, each crossed with the node kind."""
        kinds = _KIND_OF_TAG[self.tags]
        subtree_chars = self.below(self.chars)
        n_blocks = self.below(self.chars > 0)
        has_main_marker = self.below(self._is("h1 main")) > 0
        has_main_marker |= self.below(self._first_of_page(self._is("article h1"))) > 0
        in_boilerplate = self.inside(
            (self.hints >= dom.FURNITURE_HINT) & ~has_main_marker
        )
        content_chars = (self.chars - self.link_chars) * ~in_boilerplate
        content_share = _bucketize_ratio(
            self.below(content_chars), self.below(content_chars)[self.roots][self.pages]
        )
        link_density = _bucketize_ratio(self.below(self.link_chars), subtree_chars)
        paragraph_chars = self._paragraph_mass(content_chars)
        headline_relation = self._relation(self._headlines(content_chars))
        content_relation = self._relation(self._best(paragraph_chars))
        landmark_relation = self._relation(self._landmarks(content_chars))
        has_controls = (
            self.below(np.bincount(self.outline.with_controls, minlength=len(kinds)))
            > 0
        )
        name_hashes = np.array(
            [
                (_hash_word(words[0]), _hash_word(words[-1])) if words else (0, 0)
                for words in self.outline.names
            ]
        )
        feature_crosses = [
            (self.tags,),
            (self.tags, self.tags[self.parents] * (self.parents >= 0)),
            (self.hints, has_main_marker),
            (self.hints, headline_relation),
            (in_boilerplate,),
            (name_hashes[:, 0],),
            (name_hashes[:, 1],),
            (link_density, np.minimum(n_blocks, 3)),
            (np.log2(subtree_chars + 1).astype(np.int64).clip(0, 9),),
            (content_share,),
            (
                _bucketize_ratio(
                    paragraph_chars,
                    np.maximum.reduceat(paragraph_chars, self.roots)[self.pages],
                ),
            ),
            (headline_relation, content_relation),
            (headline_relation, self.tags),
            (content_relation, self.tags),
            (landmark_relation,),
            (has_controls, has_main_marker),
            (
                self._like_a_sibling(),
                np.minimum(n_blocks, 3),
                self.below(self._is(dom.HEADING_TAGS)) > 0,
            ),
        ]
        features = np.column_stack(
            [
                _feature_bucket(index, kinds, *columns)
                for index, columns in enumerate(feature_crosses)
            ]
        )
        edge_kinds = kinds * len(NODE_KINDS) + kinds[self.parents]
        return Forest(self.parents, np.array(self.outline.depths), edge_kinds, features)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree, including the node itself."""
        prefix_sums = lengths_to_bounds(values)
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def inside(self, mask: np.ndarray) -> np.ndarray:
        """Return whether ``mask`` is set for each node or any of its ancestors."""
        return np.maximum.accumulate(self.ends * mask) > self.nodes

    def _is(self, tags: str) -> np.ndarray:
        return np.isin(self.tags, [_TAG_CODES[tag] for tag in tags.split()])

    def _first_of_page(self, mask: np.ndarray) -> np.ndarray:
        return self.nodes == self._best(mask.astype(np.int64))[self.pages]

    def _best(self, scores: np.ndarray) -> np.ndarray:
        """Return the first highest-scoring node of each page, or -1 if no score is positive."""
        top_nodes = np.lexsort((-scores, self.pages))[self.roots]
        return np.where(scores[top_nodes] > 0, top_nodes, -1)

    def _headlines(self, content_chars: np.ndarray) -> np.ndarray:
        """Return each page's top-ranked non-boilerplate heading, breaking ties by how much content text follows."""
        rank = sum(
            weight * self._is(tag) for weight, tag in enumerate(("h3", "h2", "h1"), 1)
        ) * (self.below(content_chars) > 0)
        rank *= 2 + self.inside(self._is("article main"))
        candidates = np.flatnonzero(
            (rank > 0) & (rank == np.maximum.reduceat(rank, self.roots)[self.pages])
        )
        prefix_sums = lengths_to_bounds(content_chars)
        section_chars = np.zeros_like(content_chars)
        section_ends = np.minimum(
            np.append(candidates, len(content_chars))[1:],
            self.ends[self.roots][self.pages[candidates]],
        )
        section_chars[candidates] = prefix_sums[section_ends] - prefix_sums[candidates]
        return self._best(section_chars)

    def _landmarks(self, content_chars: np.ndarray) -> np.ndarray:
        """Return each page's ``article`` with an ``h1``, or else its ``article`` or ``main`` with the most content."""
        is_titled_article = self._is("article") & (self.below(self._is("h1")) > 0)
        return self._best(
            self._is("article main") * self.below(content_chars)
            + (is_titled_article.astype(np.int64) << 40)
        )

    def _paragraph_mass(self, content_chars: np.ndarray) -> np.ndarray:
        """Count content characters in each node's own text and its paragraph, heading or single-block children."""
        parents = np.where(self.parents < 0, self.nodes, self.parents)
        is_paragraph_like = self._is(f"{dom.TEXT_TAGS} {dom.HEADING_TAGS}") | (
            self.ends - self.nodes == 2
        )
        return np.bincount(
            np.where(is_paragraph_like[parents], parents[parents], parents),
            content_chars,
            len(content_chars),
        )

    def _relation(self, anchors: np.ndarray) -> np.ndarray:
        """Encode each node's relationship to its page's anchor node, and whether it comes after the anchor.

        The cases are: no anchor, self, parent, other ancestor, descendant, sibling, sibling's descendant and other.
        """
        anchor = anchors[self.pages]
        anchor_parent = self.parents[anchor]
        conditions = [
            anchor < 0,
            self.nodes == anchor,
            self.nodes == anchor_parent,
            (self.nodes < anchor) & (anchor < self.ends),
            (anchor < self.nodes) & (self.nodes < self.ends[anchor]),
            self.parents == anchor_parent,
            (anchor_parent < self.nodes) & (self.nodes < self.ends[anchor_parent]),
        ]
        return 2 * np.select(conditions, range(len(conditions)), len(conditions)) + (
            self.nodes > anchor
        )

    def _like_a_sibling(self) -> np.ndarray:
        """Flag nodes with the same tag, first-child tag and hints as an adjacent sibling, such as feed items."""
        last_node = len(self.tags) - 1
        signature = (
            self.tags * len(TAGS) + self.tags[np.minimum(self.nodes + 1, last_node)]
        ) * 4 + self.hints
        next_node = np.minimum(self.ends, last_node)
        has_next_sibling = (
            (self.ends <= last_node)
            & (self.parents >= 0)
            & (self.parents[next_node] == self.parents)
        )
        is_similar = (
            has_next_sibling
            & (signature[next_node] == signature)
            & (self.ends > self.nodes + 1)
            & (self.ends[next_node] > next_node + 1)
        )
        is_similar[next_node[is_similar]] = True
        return is_similar


def _bucketize_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.digitize(numerator / np.maximum(denominator, 1), _RATIO_BIN_EDGES)


def _hash_word(word: str) -> int:
    return zlib.crc32(word.encode())


def _feature_bucket(feature_index: int, *columns: np.ndarray) -> np.ndarray:
    hashes = np.full(len(columns[0]), feature_index + 1, np.uint64)
    for column in columns:
        hashes = mix(hashes) + column.astype(np.uint64)
    return (mix(hashes) % FEATURE_BUCKETS).astype(np.int32)
