"""Compute Merkle-tree fingerprints of texts using only built-in Spark functions and no shuffle.

The tree levels are root, section, paragraph (one line of text) and sentence. Sections use content-defined chunking:
a section ends at a blank line or at a paragraph whose digest is below a threshold (one in eight on average), so an
insertion does not shift other boundaries. Equal roots mean equal texts, and differing subtrees locate the edits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_remove,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    lit,
    log2,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

SENTENCE_BOUNDARY_PATTERN = r"(?<=[.!?] |[。！？])"
SECTION_BOUNDARY_THRESHOLD = "2"
DIGEST_CHARS = 64


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Return ``(doc_id, fingerprint, tree)`` for each ``(doc_id, text)`` row; the fingerprint is the root digest.

    Rows are processed independently, so null and duplicate ids pass through. Null text is treated as empty. Other
    columns are ignored.
    """
    trees = documents.select("doc_id", merkle_tree(col("text")).alias("tree"))
    return trees.select("doc_id", col("tree.digest").alias("fingerprint"), "tree")


def merkle_tree(text: Column) -> Column:
    """Build a text's Merkle tree as ``(digest, sections: [(digest, paragraphs: [(digest, number, sentences)])])``.

    Digests are hex-encoded SHA-256, and paragraph numbers are zero-based. Each sentence is stored as its digest
    followed by its length. Null text is treated as empty.
    """
    lines = split(coalesce(text, lit("")), "\n")
    sections = _let(transform(lines, _build_paragraph_node), _build_sections)
    return _let(
        sections,
        lambda nodes: struct(
            _node_digest("root", nodes["digest"]), nodes.alias("sections")
        ),
    )


def tree_similarity(tree: Column, other: Column) -> Column:
    """Return the length-weighted Jaccard similarity of two trees' distinct sentences.

    Equal roots score exactly 1. Otherwise, 1 is added to the denominator so the score stays below 1.
    """

    def jaccard(pair: Column) -> Column:
        return _total_sentence_length(array_intersect(pair[0], pair[1])) / (
            _total_sentence_length(array_union(pair[0], pair[1])) + 1
        )

    sentences = array(
        *(
            flatten(_flatten_paragraphs(side["sections"])["sentences"])
            for side in (tree, other)
        )
    )
    return when(tree["digest"] == other["digest"], 1.0).otherwise(
        _let(sentences, jaccard)
    )


def edited_paragraphs(tree: Column, other: Column) -> Column:
    """Return the sorted numbers of paragraphs in changed sections of ``tree`` that are absent from those of ``other``.

    Only sections whose digest is not in both trees are compared, so moving a section does not count as an edit. Pass
    the new version first to get added or modified paragraphs, or the old version first to get removed ones.
    """

    def get_candidates(source: Column, reference: Column) -> Column:
        return _flatten_paragraphs(
            _unmatched_nodes(source["sections"], reference["sections"])
        )

    numbers = _unmatched_nodes(
        get_candidates(tree, other), get_candidates(other, tree)
    )["number"]
    return when(tree["digest"] != other["digest"], sort_array(numbers)).otherwise(
        array().cast("array<int>")
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it at each use in a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def _node_digest(level: str, children: Column) -> Column:
    return sha2(concat_ws(" ", lit(level), children), 256).alias("digest")


def _build_paragraph_node(line: Column, number: Column) -> Column:
    sentences = array_remove(split(line, SENTENCE_BOUNDARY_PATTERN), "")
    return _let(
        transform(
            sentences,
            lambda sentence: concat(
                sha2(sentence, 256), F.length(sentence).cast("string")
            ),
        ),
        lambda leaves: struct(
            _node_digest("paragraph", leaves),
            number.alias("number"),
            leaves.alias("sentences"),
        ),
    )


def _build_sections(paragraphs: Column) -> Column:
    def build_node(start: Column, end: Column) -> Column:
        children = F.slice(paragraphs, start + 1, end - start)
        return _let(
            children,
            lambda nodes: struct(
                _node_digest("section", nodes["digest"]), nodes.alias("paragraphs")
            ),
        )

    def is_section_boundary(paragraph: Column) -> Column:
        return (size(paragraph["sentences"]) == 0) | (
            paragraph["digest"] < SECTION_BOUNDARY_THRESHOLD
        )

    boundaries = F.filter(paragraphs, is_section_boundary)
    stops = array_union(
        transform(boundaries, lambda node: node["number"] + 1), array(size(paragraphs))
    )
    return _let(
        stops,
        lambda ends: transform(
            ends, lambda end, i: build_node(coalesce(get(ends, i - 1), lit(0)), end)
        ),
    )


def _flatten_paragraphs(sections: Column) -> Column:
    return flatten(sections["paragraphs"])


def _total_sentence_length(sentences: Column) -> Column:
    lengths = transform(
        sentences, lambda leaf: substr(leaf, lit(DIGEST_CHARS + 1)).cast("long")
    )
    return aggregate(lengths, lit(0).cast("long"), lambda total, length: total + length)


def _unmatched_nodes(nodes: Column, others: Column) -> Column:
    """Return the nodes whose digest is not in ``others``, using binary search because the arrays can be very long."""

    def is_missing(digests: Column, digest: Column) -> Column:
        def search_step(position: Column, bit: Column) -> Column:
            probe = position + F.pow(2, bit).cast("int")
            return when(get(digests, probe) <= digest, probe).otherwise(position)

        bits = sequence(log2(size(digests) + 1).cast("int"), lit(0), lit(-1))
        return ~get(digests, aggregate(bits, lit(0), search_step)).eqNullSafe(digest)

    sorted_digests = sort_array(others["digest"])
    return _let(
        sorted_digests,
        lambda digests: F.filter(
            nodes, lambda node: is_missing(digests, node["digest"])
        ),
    )
