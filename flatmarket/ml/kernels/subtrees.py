"""Level-wise training of subtrees whose rows fit in a single task.

The rows of a level are stored in one array, sorted by node and then by target. The split search processes nodes in
small batches, each working on its own copy of the feature ranks so that the working set stays in the CPU cache.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa

from flatmarket.ml.kernels.arrays import pick
from flatmarket.ml.kernels.draws import sample_candidate_inputs

# Candidate thresholds (percentiles 5 to 95), used when a feature has more distinct values than there are quantiles.
SPLIT_QUANTILES = np.linspace(5, 95, 20) / 100
# node_id = tree number * TREE_SPAN + heap index. The root has index 1, and the children of p are 2p and 2p + 1.
MAX_DEPTH = 45
TREE_SPAN = 2 ** (MAX_DEPTH + 1)

NODE_SCHEMA = {
    "node_id": "bigint",
    "n_samples": "bigint",
    "leaf_value": "double",
    "input_no": "int",
    "threshold": "double",
    "gain": "double",
}

_KEY_BITS = 21
# Maximum number of rows per call to ``grow``.
MAX_ROWS = 2**_KEY_BITS
# Number of (row, feature) or (row, split) pairs per batch. Larger batches would not fit in the CPU cache.
_PAIRS_PER_BATCH = 131_072
# Maximum number of target bins per node when computing lower bounds on the absolute error.
_MAX_BANDS = 128
# Tolerance for rounding error in a lower bound, as a fraction of the node's error.
_BOUND_SLACK = 1e-4
# Approximate cost of one binary search, measured in cumulative sum steps.
_STEPS_PER_SEARCH = 16


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Leaves predict the median for ``absolute`` loss and the mean for ``squared``.

    A split requires ``min_split`` rows in the node and ``min_leaf`` in each child. Each node considers
    ``inputs_per_node`` random features, or all of them if None. Rows are weighted by their bootstrap counts.
    """

    n_trees: int = 200
    max_depth: int = 30
    min_split: int = 15
    min_leaf: int = 1
    loss: str = "absolute"
    inputs_per_node: int | None = None
    bootstrap: bool = True
    seed: int = 42

    def __post_init__(self) -> None:
        if self.loss not in ("absolute", "squared"):
            raise ValueError(f"Unknown loss: {self.loss}")
        if (
            not 0 <= self.max_depth <= MAX_DEPTH
            or self.n_trees < 1
            or self.min_leaf < 1
        ):
            raise ValueError(
                f"Need at least one tree, one row per leaf and a depth from 0 to {MAX_DEPTH}"
            )


def can_split(
    node_ids: np.ndarray | int, sizes: np.ndarray | int, settings: ForestSettings
) -> np.ndarray | bool:
    return (sizes >= settings.min_split) & (
        node_ids % TREE_SPAN < 2**settings.max_depth
    )


def interpolate(low: np.ndarray, high: np.ndarray, fraction: np.ndarray) -> np.ndarray:
    """Linearly interpolate a threshold, falling back to ``low`` if ``high`` would also go to the left child."""
    threshold = low + (high - low) * fraction
    return np.where(threshold < high, threshold, low)


def grow(
    node_ids: np.ndarray,
    values: np.ndarray,
    weights: np.ndarray,
    settings: ForestSettings,
) -> pa.Table:
    """Grow the subtrees rooted at the given nodes. Rows must be sorted by node, then by target (the last column)."""
    y = values[:, -1].copy()
    n_features = values.shape[1] - 1
    ranks = np.stack([_dense_ranks(column) for column in values.T[:-1]])
    starts = np.flatnonzero(np.diff(node_ids, prepend=0))
    lengths = np.diff(starts, append=len(y))
    level = _Level(
        node_ids[starts],
        lengths,
        np.arange(len(y)),
        weights.astype(np.int32),
        y,
        settings.loss,
    )

    level_tables = []
    while len(level.ids):
        splittable = np.flatnonzero(
            level.varies & can_split(level.ids, level.sizes, settings)
        )
        input_no = np.full(len(level.ids), -1, np.int32)
        threshold = np.zeros(len(level.ids))
        gain = np.zeros(len(level.ids))
        sides = np.full(len(level.rows), -1, np.int8)
        candidates = sample_candidate_inputs(
            level.ids[splittable], n_features, settings.inputs_per_node, settings.seed
        )
        for batch in _batch_by_size(
            level.sizes[splittable], _PAIRS_PER_BATCH // candidates.shape[1]
        ):
            nodes = splittable[batch]
            entries, batch_level = level.only(nodes)
            best_splits = batch_level.best_tests(
                values, ranks, candidates[batch].T, settings.min_leaf
            )
            input_no[nodes], threshold[nodes], gain[nodes], sides[entries] = best_splits
        split_columns = [
            pa.array(column, mask=input_no < 0)
            for column in (input_no, threshold, gain)
        ]
        level_tables.append(
            pa.table(
                [level.ids, level.sizes, level.values, *split_columns],
                list(NODE_SCHEMA),
            )
        )
        level = level.below(sides)
    return pa.concat_tables(level_tables).sort_by("node_id").combine_chunks()


def _dense_ranks(column: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each value.

    ``sort`` is much faster than ``argsort``, so rows are presorted by a key that packs the truncated value with the
    row index. ``argsort`` then only has to reorder values that are equal after truncation.
    """
    bits = column.view(np.int64)
    sortable_bits = bits ^ (bits >> 63 & np.iinfo(np.int64).max)
    order = np.sort(sortable_bits & -MAX_ROWS | np.arange(len(column))) & (MAX_ROWS - 1)
    order = pick(order, pick(column, order).argsort(kind="stable"))
    sorted_col = pick(column, order)
    ranks = np.zeros(len(column), np.int32)
    ranks[order[1:]] = np.cumsum(
        (sorted_col[1:] != sorted_col[:-1]) & ~np.isnan(sorted_col[:-1]), dtype=np.int32
    )
    return ranks


def _batch_by_size(sizes: np.ndarray, limit: int) -> Iterator[np.ndarray]:
    """Yield indices of similarly sized items in batches totalling at most ``limit``. Oversized items go alone."""
    remaining = np.argsort(-sizes, kind="stable")
    while len(remaining):
        n_items = max(limit // sizes[remaining[0]], 1)
        yield remaining[:n_items]
        remaining = remaining[n_items:]


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.repeat(starts - lengths.cumsum() + lengths, lengths) + np.arange(
        lengths.sum()
    )


def _make_run_lookup(
    cum_weights: np.ndarray, n_lookups: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function mapping sample positions to run indices, given the cumulative weight at each run's end.

    Uses binary search unless there are enough lookups to amortize building a lookup table.
    """
    if cum_weights[-1] > _STEPS_PER_SEARCH * n_lookups:
        return partial(cum_weights.searchsorted, side="right")
    is_run_start = np.zeros(cum_weights[-1], np.int32)
    is_run_start[cum_weights[:-1]] = 1
    return partial(pick, is_run_start.cumsum(dtype=np.int32))


def _concat_inputs(parts: tuple[np.ndarray, ...]) -> np.ndarray:
    """Concatenate arrays along the feature axis. A single array is returned without copying."""
    return parts[0] if len(parts) == 1 else np.concatenate(parts, axis=-2)


def _least_absolute_error(cum_histogram: np.ndarray) -> np.ndarray:
    """Compute a lower bound on the absolute error from a cumulative histogram of packed counts and residual sums.

    The error is the sum of the upper half minus the sum of the lower half. The bound treats every value as equal to
    its bin's mean, since any spread within a bin can only increase the error.
    """
    n_splits = cum_histogram[0].size
    size = np.rint(cum_histogram[-1])
    median_bin = (
        (cum_histogram[1:-1] < size / 2 - 0.25)
        .view(np.uint8)
        .sum(axis=0, dtype=np.uint8)
    )
    edge_idx = median_bin * np.int64(n_splits) + np.arange(n_splits).reshape(
        median_bin.shape
    )
    stats_below = pick(cum_histogram, edge_idx)
    bin_stats = pick(cum_histogram[1:], edge_idx) - stats_below
    bin_count = np.maximum(np.rint(bin_stats), 1)
    # The packed counts cancel out because both halves have the same number of rows.
    return (
        cum_histogram[-1]
        - 2 * stats_below
        - (size - 2 * np.rint(stats_below)) * bin_stats / bin_count
    )


class _Level:
    """Nodes of one level and their *entries*. An entry is one of a node's ``rows``, weighted by its bootstrap count.

    ``ids``, ``sizes``, ``values`` and ``varies`` are per-node arrays. ``lengths`` is the number of entries per node.

    Candidate split arrays have the axes (threshold, feature, node).
    """

    def __init__(
        self,
        ids: np.ndarray,
        lengths: np.ndarray,
        rows: np.ndarray,
        weights: np.ndarray,
        y: np.ndarray,
        loss: str,
    ):
        self.ids, self.rows = ids, rows
        self._lengths = lengths
        self._weights = weights
        self._y = y
        self._loss = loss
        self._absolute = loss == "absolute"

        self._lasts = lengths.cumsum() - 1
        self._starts = self._lasts - lengths + 1
        y_min = y[rows[self._starts]]
        y_max = y[rows[self._lasts]]
        self.varies = y_min < y_max

        self._weight_so_far = np.cumsum(weights)
        self._before = self._weight_so_far[self._starts] - weights[self._starts]
        self.sizes = self._weight_so_far[self._lasts] - self._before
        if self._absolute:
            median_pos = self._before + np.stack([self.sizes - 1, self.sizes]) // 2
            self.values = y[
                rows[np.searchsorted(self._weight_so_far, median_pos, side="right")]
            ].mean(axis=0)
        else:
            self.values = np.clip(
                np.add.reduceat(weights * self._targets, self._starts) / self.sizes,
                y_min,
                y_max,
            )

    def only(self, nodes: np.ndarray) -> tuple[np.ndarray, "_Level"]:
        """Return the entry indices of the given nodes and a level restricted to those nodes."""
        entries = _concat_ranges(self._starts[nodes], self._lengths[nodes])
        return entries, self._of_entries(self.ids[nodes], self._lengths[nodes], entries)

    def below(self, sides: np.ndarray) -> "_Level":
        """Build the next level from each entry's split side, with all left children before the right children."""
        by_side = [np.flatnonzero(sides == side) for side in (0, 1)]
        lengths = np.concatenate(
            [
                np.diff(part.searchsorted(self._starts), append=len(part))
                for part in by_side
            ]
        )
        left_ids = self.ids + self.ids % TREE_SPAN
        ids = np.concatenate([left_ids, left_ids + 1])
        return self._of_entries(
            ids[lengths > 0], lengths[lengths > 0], np.concatenate(by_side)
        )

    def best_tests(
        self,
        values: np.ndarray,
        all_ranks: np.ndarray,
        candidate_features: np.ndarray,
        min_leaf: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the feature, threshold and gain of each node's best split, and the side each entry goes to.

        ``candidate_features`` has one column per node. Feature and side are -1 if the node has no valid split.
        """
        if len(candidate_features) == len(all_ranks):
            ranks = pick(all_ranks, self.rows, axis=1)
        else:
            ranks = pick(
                all_ranks, self._by_entry(candidate_features * len(values)) + self.rows
            )
        chunks = np.array_split(
            ranks, min(math.ceil(ranks.size / _PAIRS_PER_BATCH), len(ranks))
        )
        results = zip(*[self._candidates(chunk, min_leaf) for chunk in chunks])
        order, left_ends, n_left, split_errors, low_cardinality = (
            _concat_inputs(parts) for parts in results
        )
        if self._absolute:
            split_errors = self._settle(ranks, order, left_ends, split_errors)

        # Compare in single precision so that equivalent splits tie regardless of summation order.
        split_errors = split_errors.astype(np.float32)
        nodes = np.arange(len(self.ids))
        candidate_idx = split_errors.min(axis=0).argmin(axis=0)
        threshold_idx = split_errors[:, candidate_idx, nodes].argmin(axis=0)
        features = candidate_features[candidate_idx, nodes]
        best = (threshold_idx, candidate_idx, nodes)
        fractions, positions = self._percentiles
        in_gap = positions[threshold_idx, nodes] + 1 == n_left[best]
        boundary_entries = order[
            candidate_idx, np.stack([left_ends[best], left_ends[best] + in_gap])
        ]
        low, high = values[self.rows[boundary_entries], features]
        thresholds = interpolate(
            low,
            high,
            fractions[threshold_idx, nodes] * ~low_cardinality[candidate_idx, nodes],
        )
        gains = np.maximum(self._errors.astype(np.float32) - split_errors[best], 0)

        has_split = split_errors[best] < np.inf
        split_ranks = pick(
            ranks,
            self._by_entry(candidate_idx * len(self.rows)) + np.arange(len(self.rows)),
        )
        goes_right = split_ranks > self._by_entry(
            ranks[candidate_idx, boundary_entries[0]]
        )
        sides = np.where(self._by_entry(has_split), goes_right, np.int8(-1))
        return np.where(has_split, features, -1), thresholds, gains, sides

    def _candidates(self, ranks: np.ndarray, min_leaf: int) -> tuple[np.ndarray, ...]:
        """Return the entry sort order, candidate splits and low-cardinality flags for each feature in ``ranks``.

        A split is described by the last sorted position on its left side, its left sample count and its error. For
        absolute loss, the error is only a lower bound.
        """
        # Pack node, rank and entry into a single sort key, because ``sort`` is much faster than ``argsort``.
        keys = np.left_shift(ranks, _KEY_BITS, dtype=np.int64)
        keys |= self._keys
        keys.sort()
        order = keys & (MAX_ROWS - 1)
        keys -= order
        is_run_end = np.ones(keys.shape, bool)
        np.not_equal(keys[:, 1:], keys[:, :-1], out=is_run_end[:, :-1])
        run_ends = np.flatnonzero(is_run_end)
        weights = pick(self._weights, order).ravel()
        cum_weights = pick(weights.cumsum(dtype=np.int32), run_ends).astype(int)
        find_run = _make_run_lookup(
            cum_weights, len(SPLIT_QUANTILES) * len(ranks) * len(self.ids)
        )

        # Split after runs of equal values: every run for low-cardinality features, otherwise at the percentiles.
        candidate_idx = np.arange(len(ranks))[:, None]
        offsets = self._before + self._weight_so_far[-1] * candidate_idx
        first_run = find_run(offsets)
        last_run = find_run(offsets + self.sizes - 1)
        low_cardinality = last_run - first_run < len(SPLIT_QUANTILES)
        n_thresholds = min(self._lengths.max() - 1, len(SPLIT_QUANTILES))
        runs = np.minimum(first_run + np.arange(n_thresholds)[:, None, None], last_run)
        if not low_cardinality.all():
            runs = np.where(
                low_cardinality, runs, find_run(offsets + self._percentiles[1][:, None])
            )
        left_ends = pick(run_ends, runs) - len(self.rows) * candidate_idx
        n_left = pick(cum_weights, runs) - offsets

        if self._absolute:
            errors = self._absolute_bounds(order, left_ends)
        else:
            # A node's residuals sum to 0, so the cumulative sum resets at each node boundary.
            residuals = (
                pick(self._residuals, order).repeat(weights).reshape(len(ranks), -1)
            )
            left_sum = residuals.cumsum(axis=1).take(n_left + (offsets - 1))
            errors = self._errors - left_sum * left_sum * self.sizes / np.maximum(
                n_left * (self.sizes - n_left), 1
            )
        is_invalid = (n_left < min_leaf) | (n_left > self.sizes - min_leaf)
        is_invalid[1:] |= runs[1:] == runs[:-1]
        np.putmask(errors, is_invalid, np.inf)
        return order, left_ends, n_left, errors, low_cardinality

    def _of_entries(
        self, ids: np.ndarray, lengths: np.ndarray, entries: np.ndarray
    ) -> "_Level":
        return _Level(
            ids,
            lengths,
            pick(self.rows, entries),
            pick(self._weights, entries),
            self._y,
            self._loss,
        )

    def _by_entry(self, node_values: np.ndarray) -> np.ndarray:
        return node_values.repeat(self._lengths, axis=-1)

    @cached_property
    def _keys(self) -> np.ndarray:
        return self._by_entry(np.arange(len(self.ids)) << 2 * _KEY_BITS) | np.arange(
            len(self.rows)
        )

    @cached_property
    def _targets(self) -> np.ndarray:
        return pick(self._y, self.rows)

    @cached_property
    def _residuals(self) -> np.ndarray:
        return self._targets - self._by_entry(self.values)

    @cached_property
    def _errors(self) -> np.ndarray:
        weighted = self._weights * self._residuals
        return np.add.reduceat(
            np.abs(weighted) if self._absolute else weighted * self._residuals,
            self._starts,
        )

    @cached_property
    def _percentiles(self) -> tuple[np.ndarray, np.ndarray]:
        """The interpolation fraction and lower position of each percentile in each node's sorted samples."""
        fractions, positions = np.modf(SPLIT_QUANTILES[:, None] * (self.sizes - 1))
        return fractions, positions.astype(np.int64)

    @cached_property
    def _bands(self) -> tuple[int, np.ndarray]:
        """The number of equal-frequency target bins per node, and the one-based bin index of each entry."""
        n_bins = min(math.isqrt(self.sizes.max()) // 3 + 3, _MAX_BANDS)
        lengths = np.diff(self._lengths[:, None] * np.arange(n_bins + 1) // n_bins)
        return n_bins, np.tile(np.arange(1, n_bins + 1), len(self.ids)).repeat(
            lengths.ravel()
        )

    @cached_property
    def _tallies(self) -> np.ndarray:
        """Packed statistics per entry: its weight plus its weighted residual divided by eight times the node's error.

        A node's scaled residuals never sum to more than 1/8, so a single total encodes both count and residual sum.
        """
        return self._weights * (1 + self._residuals / self._by_entry(8 * self._errors))

    def _absolute_bounds(self, order: np.ndarray, left_ends: np.ndarray) -> np.ndarray:
        """Compute a lower bound on each split's error from a histogram by target bin and threshold interval."""
        n_bins, bins = self._bands
        shape = (n_bins + 1, len(left_ends) + 1, *left_ends.shape[1:])
        intervals = np.arange(math.prod(shape[1:])).reshape(shape[1], -1)
        ends = np.empty((*shape[2:], shape[1]), int)
        ends[..., :-1], ends[..., -1] = np.moveaxis(left_ends, 0, -1), self._lasts
        cell_idx = pick(bins * intervals.size, order).ravel()
        cell_idx += np.repeat(
            intervals.T.ravel(),
            np.diff(ends.reshape(len(ends), -1), prepend=-1).ravel(),
        )
        histogram = np.zeros(shape)
        np.add.at(histogram.ravel(), cell_idx, pick(self._tallies, order).ravel())
        for cells in (histogram[1:], histogram[1:].swapaxes(0, 1)):
            # Along an outer axis, this loop is several times faster than ``cumsum``.
            for previous, current in pairwise(cells):
                current += previous
        left = _least_absolute_error(histogram)
        right = _least_absolute_error(
            np.subtract(histogram[:, -1:].copy(), histogram, out=histogram)
        )
        return (left + right)[:-1] * (8 * self._errors)

    def _settle(
        self,
        ranks: np.ndarray,
        order: np.ndarray,
        left_ends: np.ndarray,
        bounds: np.ndarray,
    ) -> np.ndarray:
        """Compute the exact absolute error of each split, or infinity if its lower bound rules it out.

        A split is skipped if it cannot match the exact error of the split with the smallest bound in its node.
        """

        def compute_errors(splits: np.ndarray) -> np.ndarray:
            _, candidate_idx, nodes = np.unravel_index(splits, left_ends.shape)
            cutoffs = ranks[candidate_idx, order[candidate_idx, left_ends.take(splits)]]
            errors = self._errors[nodes]
            for batch in _batch_by_size(self._lengths[nodes], _PAIRS_PER_BATCH // 4):
                errors[batch] -= self._absolute_gains(
                    ranks, nodes[batch], candidate_idx[batch], cutoffs[batch]
                )
            return errors

        best_by_bound = bounds.reshape(-1, len(self.ids)).argmin(axis=0) * len(
            self.ids
        ) + np.arange(len(self.ids))
        baseline_errors = compute_errors(best_by_bound)
        is_viable = bounds <= baseline_errors + _BOUND_SLACK * self._errors
        split_errors = np.full(bounds.shape, np.inf, np.float32)
        split_errors.put(
            best_by_bound,
            np.where(is_viable.take(best_by_bound), baseline_errors, np.inf),
        )
        is_viable.put(best_by_bound, False)
        remaining = np.flatnonzero(is_viable)
        split_errors.put(remaining, compute_errors(remaining))
        return split_errors

    def _absolute_gains(
        self,
        ranks: np.ndarray,
        nodes: np.ndarray,
        features: np.ndarray,
        cutoffs: np.ndarray,
    ) -> np.ndarray:
        """Compute each split's reduction in absolute error without computing medians.

        A gap between adjacent targets contributes to the error once per row on its lower-weight side. The error
        therefore falls as the *imbalance* at each gap (weight below minus weight above) grows in magnitude. The
        children's combined imbalance is the larger of the parent's imbalance and the difference between their own.
        """
        lengths = self._lengths[nodes]
        entries = _concat_ranges(self._starts[nodes], lengths)
        starts = lengths.cumsum() - lengths
        goes_left = pick(
            ranks, np.repeat(features * ranks.shape[1], lengths) + entries
        ) <= np.repeat(cutoffs, lengths)
        deltas = pick(self._weights, entries) * (4 * goes_left.view(np.int8) - 2)
        # For each split, the difference runs from -weight_diff to +weight_diff (left weight minus right weight).
        weight_diff = np.add.reduceat(deltas, starts, dtype=np.int32) // 2
        deltas[starts] -= weight_diff + np.append(0, weight_diff[:-1])
        gaps, parent_imbalance = (pick(array, entries) for array in self._gaps_and_tilt)
        imbalance = np.maximum(np.abs(deltas.cumsum(dtype=np.int32)), parent_imbalance)
        return np.add.reduceat((imbalance - parent_imbalance) * gaps, starts) / 2

    @cached_property
    def _gaps_and_tilt(self) -> tuple[np.ndarray, np.ndarray]:
        gaps = np.diff(self._targets, append=0)
        gaps[self._lasts] = 0
        return gaps, np.abs(
            2 * self._weight_so_far - self._by_entry(2 * self._before + self.sizes)
        ).astype(np.int32)
