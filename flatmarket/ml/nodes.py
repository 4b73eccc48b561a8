"""Node table helpers for newly trained trees, where ``node_id`` encodes the tree number and heap index."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, get, isnotnull, lit, when

from flatmarket.ml.kernels.subtrees import TREE_SPAN
from flatmarket.ml.model import INNER, LEAF

_HEAP_INDEX_SQL = f"(node_id % {TREE_SPAN}L)"
_DEPTH_SQL = f"(length(bin({_HEAP_INDEX_SQL})) - 1)"


def make_node_id(tree_no: Column, heap_index: Column | int = 1) -> Column:
    """Build a node id from a tree number and heap index, defaulting to the root."""
    return (tree_no.cast("bigint") * TREE_SPAN + heap_index).alias("node_id")


def depth() -> Column:
    return expr(_DEPTH_SQL)


def left_child() -> Column:
    """Return the left child's id. Add 1 to get the right child's id."""
    return expr(f"node_id + {_HEAP_INDEX_SQL}")


def path_to_root() -> Column:
    """Return the ids of a node and all its ancestors."""
    return expr(
        f"transform(sequence(0, {_DEPTH_SQL}), up -> node_id - {_HEAP_INDEX_SQL} + shiftright({_HEAP_INDEX_SQL}, up))"
    )


def describe(nodes_df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Convert rows from ``subtrees.NODE_SCHEMA`` to the schema of ``Model.nodes``."""
    has_split = isnotnull("input_no")
    return nodes_df.select(
        "node_id",
        expr(f"node_id DIV {TREE_SPAN}L AS tree_no"),
        depth().alias("node_depth"),
        when(has_split, INNER).otherwise(LEAF).alias("node_type"),
        get(lit(list(feature_names)), "input_no").alias("feature_name"),
        "threshold",
        when(has_split, left_child()).alias("left_id"),
        when(has_split, left_child() + 1).alias("right_id"),
        "leaf_value",
        "n_samples",
        "gain",
    )
