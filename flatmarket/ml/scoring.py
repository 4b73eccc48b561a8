"""Distributed scoring of tree ensembles.

Traversal starts at each root. It takes the left child if the input is at most the threshold and the right child
otherwise, including when either value is missing. It ends at a leaf, or yields no value if a child is missing.

Models within ``limits.BROADCAST_ROWS`` are broadcast, so the input is not shuffled. Larger models are written to the
shared folder, and each task reads one tree at a time while accumulating a running total per row. This avoids writing
intermediate results for each (row, tree) pair.

File-based scoring requires trees within ``limits.TASK_NODES`` and a folder that PyArrow can read. Otherwise, and when
predicting leaf IDs for a large model, only the top levels are broadcast. Each traversal is then cogrouped with the
subtree it has reached, so shuffle size grows with the sum of traversals and nodes rather than their product.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    arrow_udf,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from flatmarket import limits
from flatmarket.functions.numeric import (
    nan_to_null,
    deterministic_mean,
    deterministic_sum,
)
from flatmarket.ml.kernels import tree_files, walk
from flatmarket.ml.model import LEAF, Model, input_array
from flatmarket.operators.joins import Lookup
from flatmarket.operators.reshape import stack
from flatmarket.scratch import (
    frees_scratch,
    materialize,
    materialize_with_count,
    scratch_scope,
)
from flatmarket.session import shuffle_partitions

MAX_TREES = 100_000

_TRAVERSAL_SCHEMA = (
    "_row bigint, node_id bigint, leaf_value double, _inputs array<double>"
)

# Cache broadcasts so that a streaming query sends its model to the executors once, not once per micro-batch.
_broadcast_cache: WeakKeyDictionary[Model, Broadcast] = WeakKeyDictionary()


def predict(
    rows: DataFrame, model: Model, name: str, offered: Sequence[str] | None = None
) -> DataFrame:
    """Add prediction column ``name``, null if no tree yields a value. Only ``offered`` columns are used as inputs.

    Averaged predictions are clamped to the range of their leaf values to guard against rounding error.
    """
    inputs = input_array(rows, model.features, offered)
    average = model.combine_rule != "sum"
    if _fits_broadcast(model):
        predict_udf = _make_traversal_udf(
            _get_model_broadcast(model),
            partial(walk.combined_values, average=average),
            "double",
        )
        return rows.withColumn(name, predict_udf(inputs) + model.base_value)

    scored_df = score_from_tree_files(
        rows,
        model,
        inputs,
        partial(tree_files.combined_values, average=average),
        name,
        "double",
    )
    if scored_df is not None:
        return scored_df.withColumn(name, scored_df[f"`{name}`"] + model.base_value)

    numbered = _materialize_with_row_ids(rows, inputs)
    clamped_mean = least(
        greatest(deterministic_mean("leaf_value"), F.min("leaf_value")),
        F.max("leaf_value"),
    )
    leaf_aggregate = clamped_mean if average else deterministic_sum("leaf_value")
    predictions_df = (
        _traverse_to_leaves(numbered, model)
        .groupBy("_row")
        .agg((leaf_aggregate + model.base_value).alias(name))
    )
    return numbered.join(predictions_df, "_row", "left").select(*rows.columns, name)


def predict_leaves(rows: DataFrame, model: Model, keep: Sequence[str]) -> DataFrame:
    """Return the ``keep`` columns and the leaf ``node_id`` for each (row, tree) pair that reaches a leaf."""
    inputs = input_array(rows, model.features)
    if _fits_broadcast(model):
        return rows.select(
            *keep, _explode_leaf_ids(_get_model_broadcast(model), inputs)
        )

    numbered = _materialize_with_row_ids(rows, inputs)
    return numbered.join(_traverse_to_leaves(numbered, model), "_row").select(
        *keep, "node_id"
    )


def score_from_tree_files(
    rows: DataFrame,
    model: Model,
    inputs: Column,
    kernel: tree_files.Kernel,
    name: str,
    data_type: str,
    node_columns: Sequence[str] = (),
) -> DataFrame | None:
    """Add column ``name`` by applying ``kernel`` to all trees and each row's ``inputs``, without collecting nodes.

    Return None if a tree exceeds the per-task node limit or PyArrow cannot read the shared folder.
    """
    spark = rows.sparkSession
    if (
        not model.nodes.groupBy("tree_no")
        .count()
        .filter(col("count") > limits.TASK_NODES.of(spark))
        .isEmpty()
    ):
        return None
    with scratch_scope() as keep:
        nodes_df = _traversal_nodes(model, "tree_no", *node_columns).repartitionByRange(
            "tree_no"
        )
        paths = sorted(
            materialize(
                nodes_df.sortWithinPartitions("tree_no", "node_id")
            ).inputFiles()
        )
        if not all(map(tree_files.can_read, paths[:1])):
            return None
        score_batches = partial(
            tree_files.score,
            paths=paths,
            kernel=kernel,
            rows_at_once=limits.TASK_ROWS.of(spark),
        )

        @arrow_udf(data_type)
        def traverse_trees(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return score_batches(batches)

        # Scoring is CPU-intensive even for small inputs, so repartition to use all cores.
        repartitioned_df = rows.repartition(spark.sparkContext.defaultParallelism)
        return keep(
            materialize(repartitioned_df.withColumn(name, traverse_trees(inputs)))
        )


def _fits_broadcast(model: Model) -> bool:
    return model.n_nodes <= limits.BROADCAST_ROWS.of(model.nodes.sparkSession)


def _traversal_nodes(model: Model, *extra_columns: str) -> DataFrame:
    """Select the node columns needed for traversal. Splits on unknown features get a null threshold and go right."""
    feature_position = array_position(lit(model.feature_names), col("feature_name"))
    return model.nodes.select(
        "node_id",
        (col("node_depth") == 0).alias("is_root"),
        (col("node_type") == LEAF).alias("is_leaf"),
        greatest(feature_position - 1, lit(0)).cast("int").alias("input_no"),
        when(feature_position > 0, nan_to_null("threshold")).alias("threshold"),
        "left_id",
        "right_id",
        nan_to_null("leaf_value").alias("leaf_value"),
        *extra_columns,
    )


def _broadcast(nodes_df: DataFrame) -> Broadcast:
    return nodes_df.sparkSession.sparkContext.broadcast(
        walk.pack_nodes(nodes_df.toArrow())
    )


def _get_model_broadcast(model: Model) -> Broadcast:
    if model not in _broadcast_cache:
        _broadcast_cache[model] = _broadcast(_traversal_nodes(model))
    return _broadcast_cache[model]


def _make_traversal_udf(
    trees: Broadcast, kernel: Callable, data_type: str
) -> Callable[[Column], Column]:
    @arrow_udf(data_type)
    def traverse_trees(inputs: pa.Array) -> pa.Array:
        return kernel(trees.value, inputs)

    # The UDF is deterministic, but marking it nondeterministic stops downstream filters from re-evaluating it.
    return traverse_trees.asNondeterministic()


def _explode_leaf_ids(trees: Broadcast, inputs: Column) -> Column:
    return explode(
        _make_traversal_udf(trees, walk.leaf_ids, "array<bigint>")(inputs)
    ).alias("node_id")


def _materialize_with_row_ids(rows: DataFrame, inputs: Column) -> DataFrame:
    return materialize(
        rows.withColumns({"_row": monotonically_increasing_id(), "_inputs": inputs})
    )


@frees_scratch
def _traverse_to_leaves(numbered: DataFrame, model: Model) -> DataFrame:
    """Return ``_row``, ``node_id`` and ``leaf_value`` for every traversal that reaches a leaf."""
    spark = numbered.sparkSession
    nodes_df = _traversal_nodes(model)
    roots_df, n_trees = materialize_with_count(
        nodes_df.filter("is_root").select("node_id")
    )
    if n_trees > MAX_TREES:
        raise ValueError(f"Expected at most {MAX_TREES} trees")
    top_levels_df, _ = _extract_subtrees(
        nodes_df,
        roots_df,
        _max_full_tree_depth(limits.BROADCAST_ROWS.of(spark) // max(n_trees, 1)),
    )
    pending_df = numbered.select(
        "_row", "_inputs", _explode_leaf_ids(_broadcast(top_levels_df), col("_inputs"))
    )
    completed_dfs = []
    while not completed_dfs or not pending_df.isEmpty():
        traversals_df = materialize(_traverse_subtrees(pending_df, nodes_df))
        completed_dfs.append(traversals_df.filter("_inputs IS NULL").drop("_inputs"))
        pending_df = traversals_df.filter("_inputs IS NOT NULL").drop("leaf_value")
    return stack(completed_dfs)


def _max_full_tree_depth(n_nodes: int) -> int:
    """Return the depth, in splits, of the largest perfect binary tree with at most ``n_nodes`` nodes."""
    return max((n_nodes + 1).bit_length() - 2, 0)


def _extract_subtrees(
    nodes_df: DataFrame, frontier_df: DataFrame, max_depth: int
) -> tuple[DataFrame, int]:
    """Return the subtrees rooted at ``frontier_df``, truncated at ``max_depth``, and their total node count.

    Nodes inherit their root's extra columns. Split nodes at the last level become leaves flagged with ``goes_on``.
    """
    passthrough_columns = [name for name in frontier_df.columns if name != "node_id"]
    level_dfs, n_nodes = [], 0
    for depth in range(max_depth + 1):
        level_df, level_size = materialize_with_count(
            frontier_df.join(nodes_df, "node_id")
        )
        is_truncated = ~col("is_leaf") & (depth == max_depth)
        level_dfs.append(
            level_df.withColumns(
                {"goes_on": is_truncated, "is_leaf": col("is_leaf") | is_truncated}
            )
        )
        n_nodes += level_size
        if level_size == 0:
            break
        child_ids = explode(array_distinct(array("left_id", "right_id"))).alias(
            "node_id"
        )
        frontier_df = level_df.filter("NOT is_leaf").select(
            *passthrough_columns, child_ids
        )
    return stack(level_dfs), n_nodes


def _traverse_subtrees(traversals_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Advance each traversal from its ``node_id`` as far as the per-task node limit allows.

    To avoid skew, each subtree is replicated once per ``limits.TASK_ROWS`` traversals that reach it.
    """
    spark = traversals_df.sparkSession
    max_task_rows = limits.TASK_ROWS.of(spark)
    max_task_nodes = max(limits.TASK_NODES.of(spark), 3)
    counts_df = materialize(
        traversals_df.groupBy("node_id")
        .count()
        .withColumn("copies", ceil(col("count") / max_task_rows))
    )
    roots_df = counts_df.select("node_id", col("node_id").alias("start_id"), "copies")
    subtrees_df, n_nodes = _extract_subtrees(
        nodes_df, roots_df, _max_full_tree_depth(max_task_nodes)
    )

    n_traversals = counts_df.agg(F.sum("count")).first()[0] or 0
    n_groups = lit(
        max(
            shuffle_partitions(spark),
            math.ceil(n_traversals / max_task_rows + n_nodes / max_task_nodes),
        )
    )
    replicated_df = subtrees_df.withColumn(
        "copy", explode(sequence(lit(0), col("copies") - 1))
    )
    replicated_df = replicated_df.withColumn(
        "group", pmod(xxhash64("start_id", "copy"), n_groups)
    )
    salted_df = Lookup(counts_df.filter("copies > 1").drop("count"), ["node_id"]).join(
        traversals_df, "left"
    )
    salt = pmod(xxhash64("_row"), coalesce("copies", lit(1)))
    salted_df = salted_df.withColumn("group", pmod(xxhash64("node_id", salt), n_groups))
    return (
        salted_df.groupBy("group")
        .cogroup(replicated_df.groupBy("group"))
        .applyInArrow(walk.stops, _TRAVERSAL_SCHEMA)
    )
