"""Find the exact best split for a node whose rows span many blocks, using small per-block histograms.

A search takes a few steps. In each, every block builds a histogram of its rows for the node, and the merged histogram
determines the next step:

* ``CUTS`` narrows down the ranks of each feature's quantiles, or of its distinct values if it has low cardinality.
* ``ERRORS`` sums the targets on each side of each candidate split. For absolute error, the sums are grouped into target
  bins, which bounds each split's error. Splits that cannot be optimal are pruned, and bins that contain a median are
  subdivided until the result is exact.
* ``THRESHOLD`` fetches the feature values on either side of the best split point.

A *rank* indexes the distinct (column, value) pairs, ordered by column and then value. The last column is the target.
"""

from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from flatmarket.ml.kernels.arrays import downcast_integers, pick
from flatmarket.ml.kernels.draws import sample_candidate_inputs
from flatmarket.ml.kernels.subtrees import (
    SPLIT_QUANTILES,
    ForestSettings,
    interpolate,
    can_split,
)

CUTS, ERRORS, THRESHOLD, DONE = range(4)

# Rows with rank <= ``cut`` go left. ``share`` is the fraction used to interpolate the threshold toward the next value.
SPLIT_DTYPE = np.dtype(
    [("input_no", int), ("cut", int), ("n_left", int), ("share", float)]
)

# Each step divides a rank window into _FAN_OUT parts. Candidate splits times target bins stays near _BAND_CELLS.
_FAN_OUT = 32
_BAND_CELLS = 20_000

# A list of arrays merged across blocks by sum, and one array merged by element-wise minimum.
Histogram = tuple[list[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class RowSelection:
    """A lazy row subset of a column-major matrix. Only the requested columns are copied."""

    matrix: np.ndarray
    rows: np.ndarray

    def __getitem__(
        self, key: tuple[slice | np.ndarray, int | slice | np.ndarray]
    ) -> np.ndarray:
        rows, columns = key
        return pick(self.matrix.T[columns], self.rows[rows], axis=-1).T


class NodeRows(NamedTuple):
    """A node's rows within one block, sorted by ascending target and weighted by bootstrap count."""

    values: np.ndarray | RowSelection
    ranks: np.ndarray | RowSelection
    weights: np.ndarray


@dataclass(frozen=True)
class Search:
    """Split search state for one node. Once ``DONE``, ``tests`` holds the best split, or is empty for a leaf."""

    node_id: int
    # The first rank of each column, followed by the exclusive end of the last column.
    rank_bounds: np.ndarray
    # Targets are centered on this value to keep the sums small.
    center: float
    columns: np.ndarray
    has_few_values: np.ndarray
    # Starts and widths of the rank ranges that contain a split point.
    windows: np.ndarray
    step: int = CUTS
    size: int = 0
    tests: np.ndarray | None = None
    # Target bin edges: the first rank of each bin, followed by the exclusive end of the last bin.
    bands: np.ndarray | None = None
    value: float | None = None
    gain: float | None = None
    threshold: float | None = None

    @classmethod
    def begin(
        cls,
        node_id: int,
        rank_bounds: np.ndarray,
        center: float,
        settings: ForestSettings,
    ) -> "Search":
        n_features = len(rank_bounds) - 2
        features = sample_candidate_inputs(
            np.array([node_id]), n_features, settings.inputs_per_node, settings.seed
        )
        columns = np.append(features, n_features)
        edges = _subdivide_ranges(
            rank_bounds[columns], np.diff(rank_bounds)[columns], len(SPLIT_QUANTILES)
        )
        windows = np.stack([edges[:, :-1], np.diff(edges)])[:, np.diff(edges) > 0]
        return cls(
            node_id, rank_bounds, center, columns, np.ones(len(columns), bool), windows
        )

    def tally(self, rows: NodeRows) -> Histogram:
        return (self._count_windows, self._sum_bands, self._flank_cut)[self.step](rows)

    def advance(self, histogram: Histogram, settings: ForestSettings) -> "Search":
        return (self._narrow_windows, self._compare_tests, self._place_threshold)[
            self.step
        ](histogram, settings)

    def _window_edges(self) -> np.ndarray:
        return _subdivide_ranges(*self.windows, min(_FAN_OUT, self.windows[1].max()))

    def _count_windows(self, rows: NodeRows) -> Histogram:
        sample_idx = np.repeat(np.arange(len(rows.weights)), rows.weights)
        ranks = np.sort(pick(rows.ranks[:, self.columns].T, sample_idx, axis=1))
        n_below = np.searchsorted(ranks.ravel(), self._window_edges())
        return [
            np.array(len(sample_idx)),
            downcast_integers(n_below[:, :1]),
            downcast_integers(np.diff(n_below)),
        ], np.zeros(0)

    def _narrow_windows(
        self, histogram: Histogram, settings: ForestSettings
    ) -> "Search":
        (size, n_below, counts), _ = histogram
        if size == 0:
            return replace(self, step=DONE)
        edges = self._window_edges()
        non_empty = counts > 0
        windows = np.stack([edges[:, :-1], np.diff(edges)])[:, non_empty]
        # Every column contains all rows, so a cumulative count across columns gives both the column and the offset.
        cum_counts = (n_below + counts.cumsum(axis=1))[non_empty]
        column_idx = (cum_counts - 1) // size
        low_cardinality = self.has_few_values & (
            np.bincount(column_idx) <= len(SPLIT_QUANTILES)
        )
        fractions, positions = np.modf(SPLIT_QUANTILES * (size - 1))
        positions = (
            size * np.arange(len(self.columns))[:, None] + positions.astype(int)
        ).ravel()
        quantile_windows, first_idx = np.unique(
            np.searchsorted(cum_counts, positions, side="right"), return_index=True
        )
        selected = low_cardinality[column_idx]
        selected[quantile_windows] = True
        if windows[1, selected].max() > 1:
            return replace(
                self, has_few_values=low_cardinality, windows=windows[:, selected]
            )

        splits = np.zeros(len(cum_counts), SPLIT_DTYPE)
        splits["input_no"], splits["cut"] = self.columns[column_idx], windows[0]
        splits["n_left"] = cum_counts - size * column_idx
        between_values = (
            positions[first_idx] + 1 == cum_counts[quantile_windows]
        ) & ~low_cardinality[column_idx[quantile_windows]]
        splits["share"][quantile_windows] = (
            fractions[first_idx % len(SPLIT_QUANTILES)] * between_values
        )
        return self._with_tests(splits[selected], int(size), settings)

    def _with_tests(
        self, splits: np.ndarray, size: int, settings: ForestSettings
    ) -> "Search":
        is_target = splits["input_no"] == self.columns[-1]
        is_valid = ~is_target & (
            np.minimum(splits["n_left"], size - splits["n_left"]) >= settings.min_leaf
        )
        bin_edges = self.rank_bounds[-2:]
        if settings.loss == "absolute":
            bin_edges = np.union1d(bin_edges, splits["cut"][is_target][1::2] + 1)
        valid_splits = splits[is_valid & can_split(self.node_id, size, settings)]
        return replace(
            self, step=ERRORS, size=size, tests=valid_splits, bands=bin_edges
        )

    def _cells(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate feature and target columns, and the ends of the rank ranges between split points.

        The last range contains all rows.
        """
        columns = np.union1d(self.tests["input_no"], self.columns[-1:])
        return columns, np.union1d(self.tests["cut"] + 1, self.rank_bounds[columns + 1])

    def _sum_bands(self, rows: NodeRows) -> Histogram:
        (columns, ends), n_bins = self._cells(), len(self.bands) - 1
        targets = rows.values[:, -1]
        bin_idx = np.searchsorted(self.bands, rows.ranks[:, -1], side="right") - 1
        cell_idx = (
            np.searchsorted(ends, rows.ranks[:, columns].T, side="right") * n_bins
            + bin_idx
        ).ravel()
        weighted_residuals = rows.weights * (targets - self.center)
        counts, sums = (
            np.bincount(
                cell_idx, np.tile(weights, len(columns)), len(ends) * n_bins
            ).reshape(-1, n_bins)
            for weights in (rows.weights, weighted_residuals)
        )
        extremes = np.full((2, n_bins), np.inf)
        np.minimum.at(extremes[0], bin_idx, targets)
        np.minimum.at(extremes[1], bin_idx, -targets)
        return [
            downcast_integers(counts),
            sums,
            np.sum(weighted_residuals * (targets - self.center)),
        ], extremes

    def _sides(self, cells: np.ndarray) -> np.ndarray:
        """Aggregate histogram cells into left and right totals, indexed by (side, split, target bin)."""
        columns, ends = self._cells()
        left = cells.cumsum(axis=0)[np.searchsorted(ends, self.tests["cut"] + 1)]
        left -= np.searchsorted(columns, self.tests["input_no"])[:, None] * cells[-1]
        return np.stack([left, cells[-1] - left])

    def _compare_tests(
        self, histogram: Histogram, settings: ForestSettings
    ) -> "Search":
        (counts, sums, sum_squares), extremes = histogram
        counts, bin_mins, bin_maxes = counts.astype(int), extremes[0], -extremes[1]
        if bin_mins.min() == bin_maxes.max():
            return self._with_best(bin_mins.min(), 0.0, np.zeros(0))
        if settings.loss == "squared":
            mean = sums[-1, 0] / self.size
            n_left = self.tests["n_left"].astype(float)
            left_residual_sums = self._sides(sums)[0, :, 0] - n_left * mean
            node_error = sum_squares - self.size * mean * mean
            split_errors = (
                node_error
                - left_residual_sums
                * left_residual_sums
                * self.size
                / (n_left * (self.size - n_left))
            )
            return self._with_best(
                np.clip(self.center + mean, bin_mins[0], bin_maxes[0]),
                node_error,
                split_errors,
            )

        bin_ranges = np.maximum(bin_maxes - bin_mins, 0)
        node_error, node_slack = _absolute_bounds(counts[-1], sums[-1], bin_ranges)
        lower_bounds, slack = (
            a.sum(axis=0)
            for a in _absolute_bounds(
                self._sides(counts), self._sides(sums), bin_ranges
            )
        )
        best_upper_bound = (lower_bounds + slack.sum(axis=1)).min(
            initial=np.inf
        ) + 1e-6 * (node_error + node_slack.sum())
        is_candidate = lower_bounds <= best_upper_bound
        median_bins = np.searchsorted(
            counts[-1].cumsum(), [(self.size - 1) // 2, self.size // 2], side="right"
        )
        inexact_bins = np.union1d(
            np.flatnonzero(slack[is_candidate].any(axis=0)),
            median_bins[bin_ranges[median_bins] > 0],
        )
        search = replace(self, tests=self.tests[is_candidate])
        if len(inexact_bins) == 0:
            return search._with_best(
                bin_mins[median_bins].mean(), node_error, lower_bounds[is_candidate]
            )
        fan_out = np.clip(
            _BAND_CELLS // ((len(search.tests) + 1) * len(inexact_bins)), 2, 1024
        )
        refined_edges = _subdivide_ranges(
            self.bands[inexact_bins], np.diff(self.bands)[inexact_bins], fan_out
        )
        # Only bins that contain a median still need their edges.
        cum_counts = self._sides(counts)[:, is_candidate].cumsum(axis=2)
        required_bins = np.append(
            (2 * cum_counts < cum_counts[:, :, -1:]).sum(axis=2), median_bins
        )
        return replace(
            search,
            bands=np.union1d(
                refined_edges, self.bands[[0, -1, *required_bins, *(required_bins + 1)]]
            ),
        )

    def _with_best(
        self, value: float, node_error: float, split_errors: np.ndarray
    ) -> "Search":
        """Select the split with the lowest error.

        As in ``subtrees``, errors are compared in single precision and ties go to the first split.
        """
        if len(split_errors) == 0:
            return replace(self, step=DONE, tests=self.tests[:0], value=float(value))
        best_idx = split_errors.astype(np.float32).argmin()
        gain = max(np.float32(node_error) - np.float32(split_errors[best_idx]), 0)
        return replace(
            self,
            step=THRESHOLD,
            tests=self.tests[[best_idx]],
            value=float(value),
            gain=float(gain),
        )

    def _flank_cut(self, rows: NodeRows) -> Histogram:
        feature_idx, split_rank, _, _ = self.tests[0]
        values = rows.values[:, feature_idx]
        is_left = rows.ranks[:, feature_idx] <= split_rank
        return [], np.array(
            [
                -values[is_left].max(initial=-np.inf),
                values[~is_left].min(initial=np.inf),
            ]
        )

    def _place_threshold(
        self, histogram: Histogram, settings: ForestSettings
    ) -> "Search":
        _, (neg_left_max, right_min) = histogram
        return replace(
            self,
            step=DONE,
            threshold=float(
                interpolate(-neg_left_max, right_min, self.tests["share"][0])
            ),
        )


def add_tallies(left: Histogram, right: Histogram) -> Histogram:
    sums = [
        np.add(a, b, dtype=np.result_type(a, b, np.int64))
        for a, b in zip(left[0], right[0])
    ]
    return sums, np.minimum(left[1], right[1])


def _subdivide_ranges(
    starts: np.ndarray, widths: np.ndarray, n_parts: int
) -> np.ndarray:
    """Return the edges that divide each range into ``n_parts`` subranges."""
    return starts[:, None] + widths[:, None] * np.arange(n_parts + 1) // n_parts


def _absolute_bounds(
    counts: np.ndarray, sums: np.ndarray, bin_ranges: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a lower bound on the absolute error of the binned rows, and the maximum additional error per bin.

    The error is the sum of the upper half of the targets minus the sum of the lower half, so only a bin that straddles
    the median adds uncertainty.
    """
    n_lower = np.clip(
        counts.sum(axis=-1, keepdims=True) / 2 - (counts.cumsum(axis=-1) - counts),
        0,
        counts,
    )
    sizes = np.maximum(counts, 1)
    return ((counts - 2 * n_lower) * sums / sizes).sum(axis=-1), 2 * n_lower * (
        counts - n_lower
    ) / sizes * bin_ranges
