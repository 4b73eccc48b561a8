"""Score a task's rows by streaming the model, one tree at a time, from Parquet files on shared storage."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyarrow.parquet import ParquetFile

from flatmarket.ml.kernels.arrays import to_matrix
from flatmarket.ml.kernels.walk import find_terminal_nodes, pack_nodes

# (tree number, node table) pairs, in ascending node id order.
Trees = Iterable[tuple[int, pa.Table]]
Kernel = Callable[[Trees, np.ndarray], pa.Array]


def can_read(path: str) -> bool:
    """Check whether PyArrow can access the file. Some file systems are only supported by Spark."""
    try:
        filesystem, file_path = FileSystem.from_uri(path)
        return filesystem.get_file_info(file_path).is_file
    except (pa.ArrowException, OSError):
        return False


def score(
    batches: Iterable[pa.Array], paths: Sequence[str], kernel: Kernel, rows_at_once: int
) -> Iterator[pa.Array]:
    """Score input batches with ``kernel``, buffering rows to amortize the cost of reading the model."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= max(rows_at_once, 1):
            yield kernel(_read_trees(paths), to_matrix(pa.chunked_array(buffer)))
            buffer, n_rows = [], 0
    if n_rows:
        yield kernel(_read_trees(paths), to_matrix(pa.chunked_array(buffer)))


def combined_values(trees: Trees, inputs: np.ndarray, average: bool) -> pa.Array:
    """Return the sum or mean of each row's leaf values, or null if the row reaches no leaf."""
    total = np.zeros(len(inputs))
    n_values = np.zeros(len(inputs), int)
    min_values = max_values = np.full(len(inputs), np.nan)
    for _, nodes in trees:
        tree = pack_nodes(nodes)
        for values in tree["leaf_value"].take(find_terminal_nodes(tree, inputs)):
            has_value = ~np.isnan(values)
            total += np.where(has_value, values, 0)
            n_values += has_value
            min_values = np.fmin(min_values, values)
            max_values = np.fmax(max_values, values)
    predictions = (
        np.clip(total / np.maximum(n_values, 1), min_values, max_values)
        if average
        else total
    )
    return pa.array(predictions, mask=n_values == 0)


def predict_pruned_means(
    trees: Trees, inputs: np.ndarray, cuts: Sequence[tuple[int, int, int]]
) -> pa.Array:
    """Return each row's mean predictions, pruning the forest to each (n_trees, max_depth, min_split) in ``cuts``."""
    rules, rule_idx = np.unique(
        [config[1:] for config in cuts], axis=0, return_inverse=True
    )
    n_trees = np.array([config[0] for config in cuts])
    totals = np.zeros((len(inputs), len(rules)))
    means = np.full((len(inputs), len(cuts)), np.nan)
    for tree_no, nodes in trees:
        tree = pack_nodes(nodes)
        (terminals,) = find_terminal_nodes(tree, inputs)
        totals += _pruned_node_values(
            nodes, tree["right_then_left"].reshape(-1, 2), *rules.T
        ).take(terminals, axis=0)
        is_complete = n_trees == tree_no + 1
        means[:, is_complete] = totals[:, rule_idx[is_complete]] / (tree_no + 1)
    offsets = np.arange(0, means.size + 1, len(cuts), dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(means.ravel(), from_pandas=True))


def _pruned_node_values(
    nodes: pa.Table, children: np.ndarray, max_depth: np.ndarray, min_split: np.ndarray
) -> np.ndarray:
    """Return each node's value per pruning rule. A pruned node inherits from the ancestor that becomes a leaf."""
    depths, sizes, is_leaf = (
        nodes[name].to_numpy() for name in ("node_depth", "n_samples", "is_leaf")
    )
    should_prune = (depths[:, None] >= max_depth) | (sizes[:, None] < min_split)
    values = np.repeat(nodes["leaf_value"].to_numpy()[:, None], len(max_depth), axis=1)
    pruned_splits = np.flatnonzero(should_prune.any(axis=1) & ~is_leaf)
    for depth in np.unique(depths[pruned_splits]):
        parents = pruned_splits[depths[pruned_splits] == depth]
        for child_idx in children[parents].T:
            values[child_idx] = np.where(
                should_prune[parents], values[parents], values[child_idx]
            )
    return values


def _read_trees(paths: Sequence[str]) -> Trees:
    for tree_no, group in groupby(_read_tree_batches(paths), itemgetter(0)):
        yield tree_no, pa.Table.from_batches(map(itemgetter(1), group)).combine_chunks()


def _read_tree_batches(paths: Sequence[str]) -> Iterator[tuple[int, pa.RecordBatch]]:
    for filesystem, file_path in map(FileSystem.from_uri, paths):
        with filesystem.open_input_file(file_path) as file:
            for batch in ParquetFile(file).iter_batches(use_threads=False):
                tree_nos = batch["tree_no"].to_numpy()
                for start, end in pairwise(
                    [0, *(np.flatnonzero(np.diff(tree_nos)) + 1), len(batch)]
                ):
                    yield int(tree_nos[start]), batch[start:end]
