"""Forest training tasks: aggregate block statistics for large nodes and distribute rows for subtree training."""

import pickle
from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from flatmarket.ml.kernels.arrays import downcast_integers
from flatmarket.ml.kernels.draws import bootstrap_counts
from flatmarket.ml.kernels.node_search import (
    NodeRows,
    Search,
    RowSelection,
    add_tallies,
)
from flatmarket.ml.kernels.subtrees import TREE_SPAN, ForestSettings, grow

# One serialized payload per (node, block) pair.
MESSAGE_SCHEMA = "node_id bigint, block int, data binary"

Batches = Iterable[pa.RecordBatch]

# Small subtrees are batched up to about this many rows to amortize NumPy call overhead.
_ROWS_PER_BATCH = 50_000


@dataclass
class PartialTrees:
    """The upper tree levels grown so far: each tree's bootstrap attempt and each split's feature and rank cutoff."""

    settings: ForestSettings
    attempts: dict[int, int]
    splits: dict[int, tuple[int, int]] = field(default_factory=dict)

    def members(
        self, blocks: Batches, node_ids: Collection[int]
    ) -> Iterator[tuple[int, int, NodeRows]]:
        """Yield (node id, block number, rows) per requested node and block. Only roots are yielded when empty."""
        for block_no, (row_keys, values, ranks) in _deserialize_messages(
            blocks, "block"
        ):
            for tree_no in {node_id // TREE_SPAN for node_id in node_ids}:
                weights = np.ones(len(row_keys), int)
                if self.settings.bootstrap:
                    weights = bootstrap_counts(
                        row_keys, self.settings.seed, tree_no, self.attempts[tree_no]
                    )
                stack = [(tree_no * TREE_SPAN + 1, np.flatnonzero(weights))]
                while stack:
                    node_id, rows = stack.pop()
                    if node_id in node_ids:
                        yield node_id, block_no, NodeRows(
                            RowSelection(values, rows),
                            RowSelection(ranks, rows),
                            weights[rows],
                        )
                    elif node_id in self.splits:
                        input_no, cutoff = self.splits[node_id]
                        goes_left = ranks[:, input_no].take(rows) <= cutoff
                        branches = zip(
                            children(node_id),
                            (rows.compress(goes_left), rows.compress(~goes_left)),
                        )
                        stack += [
                            (child_id, child_rows)
                            for child_id, child_rows in branches
                            if len(child_rows)
                        ]


def children(node_id: int) -> tuple[int, int]:
    left_id = node_id + node_id % TREE_SPAN
    return left_id, left_id + 1


def make_block(batches: Batches, n_columns: int) -> Iterator[pa.RecordBatch]:
    """Serialize a long-format partition, which must be in row-major order, into one column-major block."""
    if batches := list(batches):
        table = pa.Table.from_batches(batches)
        row_keys, values, ranks = (
            table[name].to_numpy().reshape(-1, n_columns)
            for name in ("lot", "value", "rank")
        )
        data = pickle.dumps(
            (
                row_keys[:, 0],
                np.asfortranarray(values),
                np.asfortranarray(downcast_integers(ranks)),
            )
        )
        yield pa.record_batch({"block": batches[0]["block"][:1], "data": [data]})


def tally_blocks(
    blocks: Batches, tops: PartialTrees, searches: Mapping[int, Search]
) -> Iterator[pa.RecordBatch]:
    for node_id, block_no, rows in tops.members(blocks, searches):
        yield _serialize_message(node_id, block_no, searches[node_id].tally(rows))


def advance_searches(
    tallies: Batches, searches: Mapping[int, Search], settings: ForestSettings
) -> Iterator[pa.RecordBatch]:
    """Merge partial aggregates, advance each split search and yield its new state. Input must be sorted by node."""
    for node_id, group in groupby(
        _deserialize_messages(tallies, "node_id"), itemgetter(0)
    ):
        search = searches[node_id].advance(
            reduce(add_tallies, map(itemgetter(1), group)), settings
        )
        yield pa.record_batch({"data": [pickle.dumps(vars(search))]})


def deal_rows(
    blocks: Batches, tops: PartialTrees, turns: Mapping[int, int]
) -> Iterator[pa.RecordBatch]:
    """Yield the serialized rows of each node in ``turns``, tagged with the node's assigned ``turn``."""
    for node_id, block_no, rows in tops.members(blocks, turns):
        message = _serialize_message(
            node_id, block_no, (rows.values[:, :], rows.weights.astype(np.int8))
        )
        yield message.append_column("turn", pa.array([turns[node_id]], pa.int32()))


def grow_subtrees(dealt: Batches, settings: ForestSettings) -> Iterator[pa.RecordBatch]:
    """Grow the subtree rooted at each node from the output of ``deal_rows``, which must be sorted by node."""
    buffer, n_rows = [], 0
    for node_id, group in groupby(
        _deserialize_messages(dealt, "node_id"), itemgetter(0)
    ):
        values, weights = map(np.concatenate, zip(*map(itemgetter(1), group)))
        if buffer and n_rows + len(weights) > _ROWS_PER_BATCH:
            yield from grow(*map(np.concatenate, zip(*buffer)), settings).to_batches()
            buffer, n_rows = [], 0
        target_order = np.argsort(values[:, -1], kind="stable")
        buffer.append(
            (
                np.full(len(weights), node_id),
                RowSelection(values, target_order)[:, :],
                weights[target_order],
            )
        )
        n_rows += len(weights)
    if buffer:
        yield from grow(*map(np.concatenate, zip(*buffer)), settings).to_batches()


def _serialize_message(node_id: int, block_no: int, payload: tuple) -> pa.RecordBatch:
    block = pa.array([block_no], pa.int32())
    return pa.record_batch(
        {"node_id": [node_id], "block": block, "data": [pickle.dumps(payload)]}
    )


def _deserialize_messages(
    batches: Batches, key_column: str
) -> Iterator[tuple[int, tuple]]:
    for batch in batches:
        for key, data in zip(batch[key_column].to_pylist(), batch["data"]):
            yield key, pickle.loads(data.as_buffer())
