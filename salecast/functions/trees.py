"""Column expressions for evaluating boosted trees.

A tree is a ``nodes`` array with its root at index 0. A split node tests ``features`` at index ``slot`` and stores the
indices of its children; a leaf stores a log-odds contribution.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def next_node() -> Column:
    """Traverse one level: return the child of ``node`` selected by the features, or ``node`` itself if it is a leaf."""
    feature_value = "get(features, node.slot)"
    child_index = f"IF({feature_value} IS NULL, node.missing, IF({feature_value} < node.cut, node.below, node.above))"
    return expr(f"IF(node.leaf IS NULL, nodes[{child_index}], node)")


def tree_depth() -> Column:
    """Compute the maximum number of splits on any path through ``nodes``, using breadth-first traversal."""
    splits = "filter(walk.level, at -> nodes[at].leaf IS NULL)"
    children = f"flatten(transform({splits}, at -> array(nodes[at].below, nodes[at].above, nodes[at].missing)))"
    next_state = f"struct(array_distinct({children}) AS level, walk.depth + 1 AS depth)"
    initial_state = "struct(array(0) AS level, -1 AS depth)"
    return expr(
        f"aggregate(nodes, {initial_state}, (walk, unused) -> IF(size(walk.level) = 0, walk, {next_state})).depth"
    )


def log_loss(margin_col: str = "margin", label_col: str = "label") -> Column:
    """Compute log loss (natural log) from a log-odds margin, in a numerically stable form that cannot overflow."""
    return expr(
        f"greatest({margin_col}, 0) - {label_col} * {margin_col} + log1p(exp(-abs({margin_col})))"
    )
