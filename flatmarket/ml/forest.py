"""Random forests with absolute or squared error loss, trained on row-partitioned data at any scale.

Spark ML's forests support only squared error, are limited to depth 30 and have no minimum split size, so this module
follows PLANET (Panda et al., VLDB 2009). Rows are stored once, in blocks, and each tree's bootstrap sample is derived
from the row hashes. Roots and nodes too large for one task are split by aggregating over the blocks, with all trees
sharing the same few jobs. Only the rows of smaller nodes are shuffled, each node to one task that builds its subtree.
"""

import heapq
import math
import pickle
from collections.abc import Sequence
from functools import partial
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    transform,
)

from flatmarket import limits, schemas
from flatmarket.ml import nodes
from flatmarket.ml.kernels import tree_tops
from flatmarket.ml.kernels.node_search import DONE, Search
from flatmarket.ml.kernels.subtrees import (
    MAX_ROWS,
    NODE_SCHEMA,
    TREE_SPAN,
    ForestSettings,
)
from flatmarket.ml.kernels.tree_tops import MESSAGE_SCHEMA, PartialTrees
from flatmarket.ml.model import Feature, Model, TrainingColumns, input_array
from flatmarket.operators.joins import Lookup
from flatmarket.operators.ranking import with_row_number
from flatmarket.operators.reshape import create_empty_df, create_small_df, stack
from flatmarket.operators.sampling import SEED, seeded_hash
from flatmarket.scratch import materialize, materialize_with_count, scratch_scope

MIN_BLOCKS = 4
# Maximum number of split searches advanced in one job. Each uses about 30 kB.
MAX_CONCURRENT_SEARCHES = 1024
# At this node size, building the subtree in one task is faster than a distributed split, even with idle cores.
QUICK_NODE_ROWS = 5_000
# Number of tree groups that share the passes for splitting large nodes. Histograms are far smaller than shuffled rows.
GROUPS_PER_SEARCH = 16


class RankedRows:
    """Training rows stored in blocks with the rank of each preprocessed value, reusable across fits."""

    def __init__(
        self,
        train: DataFrame,
        training_columns: TrainingColumns,
        features: Sequence[Feature],
    ):
        self._spark = train.sparkSession
        self._features = features
        # After imputation, a feature is null only if it has no training values at all, so treat it as a constant.
        feature_values = transform(
            input_array(train, features), lambda value: coalesce(value, lit(0.0))
        )
        target = col(training_columns.target).cast("double")
        examples = train.select(
            target.alias("target"),
            seeded_hash(SEED, *training_columns.identity).alias("lot"),
            monotonically_increasing_id().alias("row_no"),
            array_append(feature_values, target).alias("values"),
        )
        with scratch_scope() as keep:
            examples, self._n_rows = materialize_with_count(examples)
            parallelism = min(
                self._spark.sparkContext.defaultParallelism,
                self._n_rows // QUICK_NODE_ROWS,
            )
            self._n_blocks = max(
                MIN_BLOCKS,
                parallelism,
                math.ceil(self._n_rows / limits.BLOCK_ROWS.of(self._spark)),
            )
            entries = examples.select(
                "target",
                "lot",
                "row_no",
                posexplode("values").alias("column_no", "value"),
            )
            rank_keys = ["column_no", "value"]
            ranks = Lookup.of(
                with_row_number(
                    entries.select(*rank_keys).distinct(), rank_keys, "rank"
                ),
                rank_keys,
            )
            column_mins = sorted(
                ranks.table.groupBy("column_no")
                .agg(F.min("rank"), F.min("value"))
                .collect()
            )
            self._rank_bounds = np.array(
                [rank for _, rank, _ in column_mins] + [ranks.size + 1]
            )
            self._lowest_target = column_mins[-1][-1] if column_mins else 0.0
            self._blocks = keep(materialize(self._in_blocks(ranks.join(entries))))

    def fit(self, settings: ForestSettings) -> Model:
        """Train a forest. The result is independent of input partitioning and of block and task size limits.

        Internal nodes store the prediction they would make as leaves, so the forest can be pruned later.
        """
        n_cores = self._spark.sparkContext.defaultParallelism
        max_task_rows = min(limits.TASK_ROWS.of(self._spark), MAX_ROWS)
        # Rows are shuffled once per tree, so train only enough trees at a time to keep the cluster busy.
        tree_ids = range(settings.n_trees if self._n_rows else 0)
        trees_per_group = math.ceil(
            2 * max(max_task_rows, QUICK_NODE_ROWS) * n_cores / max(self._n_rows, 1)
        )
        node_dfs = [create_empty_df(self._spark, NODE_SCHEMA)]
        for tree_batch in batched(tree_ids, trees_per_group * GROUPS_PER_SEARCH):
            tops = PartialTrees(settings, dict.fromkeys(tree_batch, 0))
            max_subtree_rows = min(
                max_task_rows,
                max(self._n_rows * len(tree_batch) // n_cores, QUICK_NODE_ROWS),
            )
            large_nodes, sizes = self._split_large_nodes(tops, max_subtree_rows)
            node_dfs.append(large_nodes)
            n_groups = math.ceil(len(tree_batch) / trees_per_group)
            for group in map(
                set, batched(tree_batch, math.ceil(len(tree_batch) / n_groups))
            ):
                subtrees = self._finish(
                    tops,
                    {
                        node: size
                        for node, size in sizes.items()
                        if node // TREE_SPAN in group
                    },
                )
                node_dfs.append(
                    subtrees if tree_ids[-1] in group else materialize(subtrees)
                )
        feature_names = [feature.name for feature in self._features]
        return Model(
            self._features,
            *materialize_with_count(nodes.describe(stack(node_dfs), feature_names)),
        )

    def _in_blocks(self, entries: DataFrame) -> DataFrame:
        partitioned = entries.withColumn(
            "block", pmod("lot", lit(self._n_blocks)).cast("int")
        )
        sort_keys = ["target", "lot", "row_no", "column_no"]
        partitioned = partitioned.repartitionById(
            self._n_blocks, "block"
        ).sortWithinPartitions(*sort_keys)
        build_block = partial(tree_tops.make_block, n_columns=len(self._features) + 1)
        return partitioned.mapInArrow(build_block, "block int, data binary")

    def _split_large_nodes(
        self, tops: PartialTrees, max_subtree_rows: int
    ) -> tuple[DataFrame, dict[int, int]]:
        """Split the roots and all nodes with more than ``max_subtree_rows`` rows.

        Returns those nodes and the row counts of their remaining, smaller children.
        """
        settings = tops.settings
        start_search = partial(
            Search.begin, rank_bounds=self._rank_bounds, settings=settings
        )
        searches = [
            start_search(tree_id * TREE_SPAN + 1, center=self._lowest_target)
            for tree_id in tops.attempts
        ]
        large_nodes, small_node_sizes = [], {}
        while searches:
            updated = self._step(tops, searches[:MAX_CONCURRENT_SEARCHES])
            searches = searches[MAX_CONCURRENT_SEARCHES:]
            for node in updated:
                if node.step != DONE:
                    searches.append(node)
                elif node.size == 0:
                    tops.attempts[node.node_id // TREE_SPAN] += 1
                    searches.append(start_search(node.node_id, center=node.center))
                elif len(node.tests) == 0:
                    large_nodes.append(
                        (node.node_id, node.size, node.value, None, None, None)
                    )
                else:
                    feature_idx, split_rank, n_left, _ = node.tests[0].tolist()
                    large_nodes.append(
                        (
                            node.node_id,
                            node.size,
                            node.value,
                            feature_idx,
                            node.threshold,
                            node.gain,
                        )
                    )
                    tops.splits[node.node_id] = feature_idx, split_rank
                    for child, size in zip(
                        tree_tops.children(node.node_id), (n_left, node.size - n_left)
                    ):
                        if size > max_subtree_rows:
                            searches.append(start_search(child, center=node.value))
                        else:
                            small_node_sizes[child] = size
        return (
            create_small_df(self._spark, large_nodes, NODE_SCHEMA).coalesce(1),
            small_node_sizes,
        )

    def _step(self, tops: PartialTrees, searches: Sequence[Search]) -> list[Search]:
        """Advance every search by one step in a single pass over the blocks."""
        by_node = {search.node_id: search for search in searches}
        histograms = self._blocks.mapInArrow(
            partial(tree_tops.tally_blocks, tops=tops, searches=by_node), MESSAGE_SCHEMA
        )
        n_tasks = min(len(searches), math.ceil(len(searches) * self._n_blocks / 256))
        shuffled = histograms.repartition(n_tasks, "node_id").sortWithinPartitions(
            "node_id", "block"
        )
        advance = partial(
            tree_tops.advance_searches, searches=by_node, settings=tops.settings
        )
        return [
            Search(**pickle.loads(row.data))
            for row in shuffled.mapInArrow(advance, "data binary").collect()
        ]

    def _finish(self, tops: PartialTrees, sizes: dict[int, int]) -> DataFrame:
        """Build the subtree of each node in ``sizes``, using balanced tasks that fill whole waves across the cores."""
        n_cores = self._spark.sparkContext.defaultParallelism
        n_waves = math.ceil(
            sum(sizes.values())
            / max(limits.TASK_ROWS.of(self._spark), QUICK_NODE_ROWS)
            / n_cores
        )
        n_tasks = max(1, min(len(sizes), n_waves * n_cores))
        task_by_node = _assign_nodes_to_tasks(sizes, n_tasks)
        routed = self._blocks.mapInArrow(
            partial(tree_tops.deal_rows, tops=tops, turns=task_by_node),
            f"{MESSAGE_SCHEMA}, turn int",
        )
        shuffled = routed.repartitionById(n_tasks, "turn").sortWithinPartitions(
            "node_id", "block"
        )
        return shuffled.mapInArrow(
            partial(tree_tops.grow_subtrees, settings=tops.settings),
            schemas.to_ddl(NODE_SCHEMA),
        )


def _assign_nodes_to_tasks(sizes: dict[int, int], n_tasks: int) -> dict[int, int]:
    """Greedily assign each node, largest first, to the task with the fewest rows so far."""
    loads = [(0, task_id) for task_id in range(n_tasks)]
    task_by_node = {}
    for node_id in sorted(sizes, key=lambda n: (-sizes[n], n)):
        load, task_by_node[node_id] = loads[0]
        heapq.heapreplace(loads, (load + sizes[node_id], task_by_node[node_id]))
    return task_by_node


def fit_forest(
    train: DataFrame,
    training_columns: TrainingColumns,
    features: Sequence[Feature],
    settings: ForestSettings,
) -> Model:
    """Train a single random forest on the preprocessed ``features``."""
    return RankedRows(train, training_columns, features).fit(settings)
