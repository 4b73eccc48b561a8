"""Vectorized traversal of all trees in a model for a batch of rows."""

import numpy as np
import pyarrow as pa

from flatmarket.ml.kernels.arrays import to_matrix

# Number of (row, tree) pairs per batch. Larger batches would not fit in the CPU cache.
_TRAVERSALS_PER_BATCH = 32_768
_NODE_ORDER = [("node_id", "ascending"), ("is_leaf", "ascending")]


def pack_nodes(nodes: pa.Table) -> dict[str, np.ndarray]:
    """Flatten a node table into arrays, with children as indices. The last index is a sentinel for missing nodes."""
    nodes = nodes.sort_by(_NODE_ORDER)
    ids = nodes["node_id"].to_numpy()
    sentinel = len(ids)

    def find_indices(children: pa.ChunkedArray) -> np.ndarray:
        child_ids = children.fill_null(0).to_numpy()
        indices = np.minimum(np.searchsorted(ids, child_ids), sentinel - 1)
        return np.where(
            (ids[indices] == child_ids) & children.is_valid().to_numpy(),
            indices,
            sentinel,
        )

    return {
        "roots": np.flatnonzero(nodes["is_root"].to_numpy()),
        "node_id": np.append(ids, 0),
        "is_inner": np.append(~nodes["is_leaf"].to_numpy(), False),
        "leaf_value": np.append(nodes["leaf_value"].to_numpy(), np.nan),
        "input_no": nodes["input_no"].to_numpy(),
        "threshold": nodes["threshold"].to_numpy(),
        "right_then_left": np.column_stack(
            [find_indices(nodes["right_id"]), find_indices(nodes["left_id"])]
        ).ravel(),
    }


def find_terminal_nodes(trees: dict[str, np.ndarray], inputs: np.ndarray) -> np.ndarray:
    """Return the terminal node index for each (tree, row) pair."""
    return _descend(trees, inputs, np.repeat(trees["roots"], len(inputs)))


def _descend(
    trees: dict[str, np.ndarray], inputs: np.ndarray, node_idx: np.ndarray
) -> np.ndarray:
    """Advance ``node_idx`` in place to the terminal nodes. Traversal i uses row ``i % n_rows``; NaN goes right."""
    n_rows, n_features = inputs.shape
    values = inputs.ravel()
    for start in range(0, len(node_idx), _TRAVERSALS_PER_BATCH):
        active = start + np.flatnonzero(
            trees["is_inner"][node_idx[start : start + _TRAVERSALS_PER_BATCH]]
        )
        current = node_idx[active]
        row_offsets = active % n_rows * n_features
        while len(active):
            goes_left = values.take(
                row_offsets + trees["input_no"].take(current)
            ) <= trees["threshold"].take(current)
            node_idx[active] = current = trees["right_then_left"].take(
                2 * current + goes_left
            )
            unfinished = np.flatnonzero(trees["is_inner"].take(current))
            if len(unfinished) < len(active):
                active = active.take(unfinished)
                current = current.take(unfinished)
                row_offsets = row_offsets.take(unfinished)
    return node_idx.reshape(-1, n_rows)


def combined_values(
    trees: dict[str, np.ndarray], inputs: pa.Array, average: bool
) -> pa.Array:
    """Return the sum or mean of each row's leaf values, or null if the row reaches no leaf."""
    values = trees["leaf_value"][find_terminal_nodes(trees, to_matrix(inputs))]
    n_values = np.count_nonzero(~np.isnan(values), axis=0)
    predictions = np.nansum(values, axis=0)
    if average and len(values):
        # Clip because rounding error can push the mean of equal values slightly out of range.
        predictions = np.clip(
            predictions / np.maximum(n_values, 1),
            np.fmin.reduce(values),
            np.fmax.reduce(values),
        )
    return pa.array(predictions, mask=n_values == 0)


def leaf_ids(trees: dict[str, np.ndarray], inputs: pa.Array) -> pa.Array:
    """Return the list of leaf ids reached by each row."""
    terminals = find_terminal_nodes(trees, to_matrix(inputs)).T
    is_leaf = terminals < len(trees["node_id"]) - 1
    offsets = np.append(0, np.cumsum(is_leaf.sum(axis=1))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, trees["node_id"][terminals[is_leaf]])


def stops(walks: pa.Table, nodes: pa.Table) -> pa.Table:
    """Advance each traversal from its ``node_id`` to a leaf of ``nodes``.

    ``_inputs`` is retained if the leaf has ``goes_on`` set, and is null otherwise.
    """
    nodes = nodes.sort_by(_NODE_ORDER)
    ids = nodes["node_id"].to_numpy()
    walks = walks.filter(np.isin(walks["node_id"].to_numpy(), ids))
    node_idx = np.searchsorted(ids, walks["node_id"].to_numpy())
    if len(node_idx):
        (node_idx,) = _descend(pack_nodes(nodes), to_matrix(walks["_inputs"]), node_idx)
    rows_at_leaf = np.flatnonzero(node_idx < len(ids))
    leaves = nodes.take(node_idx[rows_at_leaf])
    return pa.table(
        {
            "_row": walks["_row"].take(rows_at_leaf),
            "node_id": leaves["node_id"],
            "leaf_value": leaves["leaf_value"],
            "_inputs": walks["_inputs"].take(
                pa.array(rows_at_leaf, mask=~leaves["goes_on"].to_numpy())
            ),
        }
    )
