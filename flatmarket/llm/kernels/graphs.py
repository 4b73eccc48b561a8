"""Partition-local connected components steps. Every edge points from a ``child`` to a smaller ``parent``."""

import numpy as np
import pyarrow as pa


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the components of each node pair in place. ``roots`` maps each node to the smallest in its component."""
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def large_star(edges: pa.Table) -> pa.Table:
    """Link descendants of this partition's nodes to the smallest known node: their root, or its parent if any."""
    child, parent, is_local_parent = (
        edges[name].to_numpy() for name in ("child", "parent", "own_parent")
    )
    nodes, roots = _find_components(child[is_local_parent], parent[is_local_parent])
    targets = nodes.copy()
    is_outgoing = ~is_local_parent & np.isin(child, nodes)
    np.minimum.at(
        targets, np.searchsorted(nodes, child[is_outgoing]), parent[is_outgoing]
    )
    return _build_edge_table(nodes, targets[roots], roots)


def small_star(edges: pa.Table) -> pa.Table:
    """Assign each local node one parent. Only a component's smallest local node links to a root in another partition."""
    child = edges["child"].to_numpy()
    nodes, roots = _find_components(child, edges["parent"].to_numpy())
    local_idx = np.flatnonzero(np.isin(nodes, child))
    representatives = np.full(len(nodes), len(nodes))
    np.minimum.at(representatives, roots[local_idx], local_idx)
    non_representatives = local_idx[representatives[roots[local_idx]] != local_idx]
    parents = roots.copy()
    parents[non_representatives] = representatives[roots[non_representatives]]
    return _build_edge_table(nodes, nodes[parents], roots)


def to_roots(edges: pa.Table) -> pa.Table:
    """Link every node directly to the smallest node of its connected component within ``edges``."""
    nodes, roots = _find_components(
        edges["child"].to_numpy(), edges["parent"].to_numpy()
    )
    return _build_edge_table(nodes, nodes[roots], roots)


def _find_components(
    child: np.ndarray, parent: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    nodes, node_idx = np.unique(np.concatenate((child, parent)), return_inverse=True)
    roots = np.arange(len(nodes))
    union_components(roots, node_idx[: len(child)], node_idx[len(child) :])
    return nodes, roots


def _build_edge_table(
    nodes: np.ndarray, parents: np.ndarray, roots: np.ndarray
) -> pa.Table:
    has_parent = roots != np.arange(len(nodes))
    return pa.table({"child": nodes[has_parent], "parent": parents[has_parent]})
