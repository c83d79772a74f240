"""Synthetic text and DataFrame helpers for the corpus tests."""

import random
import re

from pyspark.sql.functions import lit

DOCUMENTS = "doc_id long, text string, lang string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row row_key node size hash digest block length offset score tree verdict copies budget draw piece"


def words(count, seed, alphabet="abcdefghijklmnopqrstuvwxyz"):
    """Generate random words that are unlikely to repeat."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def random_text(count, seed, alphabet="abcdefghijklmnopqrstuvwxyz"):
    """Generate one line of random words."""
    return " ".join(words(count, seed, alphabet))


def plain_words(text):
    """Lowercase A-Z and split on ASCII whitespace, as a reference tokenizer independent of the library."""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def with_conflicting_columns(df):
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS.split()})


def make_documents(spark, rows):
    """Build documents from texts (IDs from 0) or ``(doc_id, text[, lang[, source]])``, with conflicting columns."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return with_conflicting_columns(
        spark.createDataFrame(
            [(*row, None, None)[:4] for row in rows], DOCUMENTS
        ).coalesce(3)
    )


def collect_by_id(df, key="doc_id"):
    """Collect a small DataFrame into a dict by ``key``, asserting that the key is unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def classes(ids, edges):
    """Map each ID to the smallest ID in its connected component, using union-find."""
    parent = {node: node for node in ids}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in ids}


def has_python_stage(df):
    """Return whether the physical plan runs Python on the executors."""
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
