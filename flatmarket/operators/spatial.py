"""Exact nearest-neighbour and radius joins on the sphere, implemented with equi-joins only.

*Points* are distinct ``longitude`` and ``latitude`` pairs. *Sites* are distinct ``site_longitude`` and
``site_latitude`` pairs, each with a ``weight`` (the number of rows that share it) and any other columns.
Both inputs may be arbitrarily large. Two spatial indexes limit the number of candidate pairs:

* A uniform grid finds every site within a fixed radius in a single join. This resolves most points.
* A tree of nested cells handles the rest: points far from any site (even thousands of kilometres) or in
  dense areas. It is traversed top-down with one join per level, pruning cells that cannot affect the result.

Cells are 3D cubes around the unit sphere, so the poles and the antimeridian need no special handling.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    least,
    lit,
    nth_value,
    when,
    xxhash64,
)

from flatmarket import limits
from flatmarket.functions.geo import EARTH_RADIUS_KM, haversine_km, unit_vector
from flatmarket.operators.joins import Lookup
from flatmarket.operators.reshape import stack
from flatmarket.scratch import materialize, materialize_with_count
from flatmarket.session import shuffle_partitions, run_concurrently

POINT_COLUMNS = ["longitude", "latitude"]
SITE_COLUMNS = ["site_longitude", "site_latitude"]

# Points in a grid cell with more candidate sites than this fall back to the tree.
DENSE_CELL_THRESHOLD = 1024
# Tree level 0 holds the eight octants. Each level divides the cell size by four: 0.8 km at 7, 3 mm at 16.
STREET_LEVEL = 7
FINEST_LEVEL = 16
# Traversal starts at the finest level with at most MAX_TOP_CELLS cells, and stops at the first level
# where no cell has more than MAX_LEAF_SITES sites.
MAX_TOP_CELLS = 64
MAX_LEAF_SITES = 256
# Estimated number of cells sorted per point at each level of a traversal.
CELLS_PER_POINT = 128
# Margin on every bound, so that rounding errors never exclude a true neighbour.
TOLERANCE_KM = 1e-3

_DIAMETER_KM = 2 * EARTH_RADIUS_KM
_AXES = ("x", "y", "z")
_SITE_AXES = ("site_x", "site_y", "site_z")


def join_within_distance(
    points: DataFrame, sites: DataFrame, radius_km: float
) -> DataFrame:
    """Return all point-site pairs within ``radius_km``, with ``dist_km``. Duplicate site coordinates are allowed."""
    # Materialize the grid so that Spark uses its actual size when deciding whether to broadcast it.
    grid = materialize(_explode_to_grid_cells(_with_site_vector(sites), radius_km))
    pairs = _prepare_points(points).join(grid, _is_in_grid_cell(radius_km))
    return _filter_by_distance(pairs, f"{radius_km}D").select(
        *POINT_COLUMNS, *sites.columns, "dist_km"
    )


class SiteIndex:
    """Spatial index over sites. ``reach_km`` is the grid's search radius and the maximum query radius."""

    def __init__(self, sites: DataFrame, reach_km: float):
        self._pair_columns = [*POINT_COLUMNS, *sites.columns, "dist_km"]
        site_vectors, n_sites = materialize_with_count(_with_site_vector(sites))
        self._grid, self._tree = run_concurrently(
            sites.sparkSession,
            lambda: _GridIndex(site_vectors, reach_km),
            lambda: _Octree(site_vectors, n_sites),
        )

    def neighbours(
        self, points: DataFrame, k: int = 0, radii_km: Sequence[float] = ()
    ) -> DataFrame:
        """Return point-site pairs with ``dist_km`` for k-nearest-neighbour and radius count queries.

        Each point's pairs include its nearest sites up to a cumulative weight of ``k``, plus ties. For each radius
        in ``radii_km``, summing ``counted`` over the pairs within it gives the total site weight within it.
        A pair may represent an aggregated group of sites, in which case it has ``counted`` but null site columns.
        """
        if max(radii_km, default=0) > self._grid.reach_km:
            raise ValueError(f"The index reaches only {self._grid.reach_km} km")
        points = _prepare_points(points)
        grid_radius_sql = f"{max(radii_km, default=-1)}D"
        tree_results = []
        if radii_km and self._grid.has_crowds:
            groups = self._tree.groups_within(
                self._grid.points_in_crowds(points), radii_km
            )
            tree_results += [
                group.selectExpr(*POINT_COLUMNS, "dist_km", "weight AS counted")
                for group in groups
            ]
        if k:
            points = materialize(self._grid.with_sure_radius(points, k))
            grid_radius_sql = (
                f"IF(has_sites, greatest(sure_km, {grid_radius_sql}), -1D)"
            )
            tree_pairs = self._tree.nearest(points.filter("sure_km IS NULL"), k)
            tree_results.append(
                tree_pairs.filter(f"dist_km > {grid_radius_sql}").select(
                    *self._pair_columns
                )
            )
        grid_pairs = self._grid.pairs_up_to(points, grid_radius_sql).selectExpr(
            *self._pair_columns, "weight AS counted"
        )
        return stack([grid_pairs, *tree_results])


class _GridIndex:
    """Uniform grid that replicates each site to all cells within ``reach_km``, excluding dense cells."""

    def __init__(self, sites: DataFrame, reach_km: float):
        self.reach_km = reach_km
        entries = _explode_to_grid_cells(sites, reach_km)
        self._crowded = (
            entries.groupBy("grid_cell")
            .count()
            .filter(col("count") > DENSE_CELL_THRESHOLD)
        )
        self.has_crowds = not self._crowded.isEmpty()
        if self.has_crowds:
            self._crowded = materialize(self._crowded)
            entries = entries.join(self._crowded, "grid_cell", "left_anti")
        # A hash join is much faster when each cell's entries are contiguous in memory.
        self._entries = materialize(entries.sortWithinPartitions("grid_cell"))

    def points_in_crowds(self, points: DataFrame) -> DataFrame:
        return points.join(self._crowded, _is_in_grid_cell(self.reach_km), "left_semi")

    def pairs_up_to(self, points: DataFrame, max_km_sql: str) -> DataFrame:
        return _filter_by_distance(
            points.join(self._entries, _is_in_grid_cell(self.reach_km)), max_km_sql
        )

    def with_sure_radius(self, points: DataFrame, k: int) -> DataFrame:
        """Add ``sure_km``, a radius guaranteed to contain a site weight of at least ``k``, and ``has_sites``.

        ``sure_km`` is null if the grid finds no such radius up to ``reach_km``. ``has_sites`` is true if the
        grid finds any site within ``reach_km``.
        """
        radii = [fraction * self.reach_km for fraction in (0.25, 0.5, 0.75, 1.0)]
        when_clauses = [
            f"WHEN sum(IF(chord_km < {_arc_to_chord_km(km) - TOLERANCE_KM}D, weight, 0)) >= {k} THEN {km}D"
            for km in radii
        ]
        return (
            points.join(
                self._entries,
                _is_in_grid_cell(self.reach_km) & _is_chord_within(f"{self.reach_km}D"),
                "left",
            )
            .withColumn("chord_km", expr(_chord_km_sql("site")))
            .groupBy(*points.columns)
            .agg(
                expr(f"CASE {' '.join(when_clauses)} END AS sure_km"),
                expr("count(weight) > 0 AS has_sites"),
            )
        )


def _grid_cell_size(reach_km: float) -> float:
    """Return the cell size in Earth radii: twice the search radius, so a site's range overlaps at most eight cells."""
    return 2 * (reach_km + TOLERANCE_KM) / EARTH_RADIUS_KM


def _explode_to_grid_cells(sites: DataFrame, reach_km: float) -> DataFrame:
    x, y, z = (
        f"floor({axis} / {_grid_cell_size(reach_km)}D - 0.5D)" for axis in _SITE_AXES
    )
    cell_ids = [
        f"xxhash64({x} + {i}, {y} + {j}, {z} + {k})"
        for i in (0, 1)
        for j in (0, 1)
        for k in (0, 1)
    ]
    return sites.selectExpr("*", f"explode(array({', '.join(cell_ids)})) AS grid_cell")


def _is_in_grid_cell(reach_km: float) -> Column:
    return expr(
        f"xxhash64({', '.join(f'floor({axis} / {_grid_cell_size(reach_km)}D)' for axis in _AXES)}) = grid_cell"
    )


class _Octree:
    """Tree of nested cells, each with the total weight and the spherical bounding circle of its sites."""

    def __init__(self, sites: DataFrame, n_sites: int):
        self._sites = sites
        self._levels, n_cells = self._choose_levels()
        cells = materialize(self._describe_cells()) if self._levels else None
        # Most points in a city expand the same few cells, so every join must handle skewed keys.
        self._cells = {
            level: Lookup(cells.filter(f"level = {level}"), ["parent"], n_cells[level])
            for level in self._levels
        }
        leaf_sites = sites.withColumn(
            "parent", _octree_cell_id(str(self._levels.stop - 1))
        )
        self._leaf_sites = Lookup(leaf_sites, ["parent"], n_sites)

    def nearest(self, points: DataFrame, k: int) -> DataFrame:
        """Find nearest-neighbour candidates, pruning cells beyond a distance guaranteed to contain ``k`` sites.

        The distance bound is tightened at each level. The partition count is derived from the number of points:
        they are so small in bytes that Spark would otherwise process them all in a single task.
        """
        spark = points.sparkSession
        required_partitions = math.ceil(
            points.count()
            * CELLS_PER_POINT
            / max(limits.TASK_ROWS.of(spark), CELLS_PER_POINT)
        )
        n_partitions = max(shuffle_partitions(spark), required_partitions)
        distance_window = Window.partitionBy("lot", *POINT_COLUMNS).orderBy("to_km")
        unbounded_window = distance_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        kth_cell_km = nth_value("to_km", k).over(unbounded_window)
        frontier = _explode_to_octants(
            points.repartition(n_partitions, "lot")
        ).withColumn("bound_km", lit(math.inf))
        for level in self._levels:
            child_cells = self._open(frontier, level, "bound_km")
            if not self._cells[level].fits_broadcast:
                child_cells = child_cells.repartition(n_partitions, "lot")
            frontier = (
                child_cells.withColumn("bound_km", least("bound_km", kth_cell_km))
                .filter("from_km <= bound_km")
                .selectExpr(*points.columns, "bound_km", "cell AS parent")
            )
        return self._open_to_sites(frontier, "bound_km")

    def groups_within(
        self, points: DataFrame, radii_km: Sequence[float]
    ) -> list[DataFrame]:
        """Return the weighted site groups within the largest radius of each point.

        Only cells that cross a radius boundary are expanded. Other cells count as one site with their total weight.
        """
        crosses_boundary = expr(
            " OR ".join(f"{km}D BETWEEN from_km AND to_km" for km in radii_km)
        )
        frontier = _explode_to_octants(points)
        max_km_sql = f"{max(radii_km)}D"
        groups = []
        for level in self._levels:
            cells = materialize(self._open(frontier, level, max_km_sql))
            groups.append(cells.filter(~crosses_boundary))
            frontier = cells.filter(crosses_boundary).selectExpr(
                *points.columns, "cell AS parent"
            )
        return [*groups, self._open_to_sites(frontier, max_km_sql)]

    def _open(self, frontier: DataFrame, level: int, max_km_sql: str) -> DataFrame:
        """Join points to the in-range child cells of ``parent``. ``from_km`` and ``to_km`` bound the site distances."""
        return (
            self._cells[level]
            .join(frontier)
            .filter(f"{_chord_km_sql('cell')} - radius_km <= {max_km_sql}")
            .selectExpr(
                "*",
                f"asin(least({_chord_km_sql('cell')} / {_DIAMETER_KM}, 1D)) * {_DIAMETER_KM} AS dist_km",
            )
            .selectExpr(
                "*", "dist_km - radius_km AS from_km", "dist_km + radius_km AS to_km"
            )
        )

    def _open_to_sites(self, frontier: DataFrame, max_km_sql: str) -> DataFrame:
        return _filter_by_distance(self._leaf_sites.join(frontier), max_km_sql)

    def _choose_levels(self) -> tuple[range, dict[int, int]]:
        """Return the levels to traverse between the octants and the sites, and the cell count per level."""

        def collect_level_stats(min_level: int, max_level: int) -> list[Row]:
            cells = (
                self._sites_by_level(min_level, max_level)
                .groupBy("level", _octree_cell_id("level"))
                .count()
            )
            return (
                cells.groupBy("level")
                .agg(count("*").alias("n_cells"), F.max("count").alias("fullest"))
                .collect()
            )

        level_stats = collect_level_stats(0, STREET_LEVEL)
        if all(row.fullest > MAX_LEAF_SITES for row in level_stats):
            level_stats += collect_level_stats(STREET_LEVEL + 1, FINEST_LEVEL)
        leaf_level = min(
            (
                row.level
                for row in level_stats
                if row.fullest <= MAX_LEAF_SITES or row.level == FINEST_LEVEL
            ),
            default=0,
        )
        top_level = max(
            (row.level for row in level_stats if row.n_cells <= MAX_TOP_CELLS),
            default=0,
        )
        return range(max(min(top_level, leaf_level), 1), leaf_level + 1), {
            row.level: row.n_cells for row in level_stats
        }

    def _describe_cells(self) -> DataFrame:
        parent_id = _octree_cell_id(f"IF(level = {self._levels[0]}, 0, level - 1)")
        midpoint = [f"(min({axis}) + max({axis})) / 2" for axis in _SITE_AXES]
        norm = f"sqrt({' + '.join(f'pow({coord}, 2)' for coord in midpoint)})"
        half_diagonal = f"sqrt({' + '.join(f'pow(max({axis}) - min({axis}), 2)' for axis in _SITE_AXES)}) / 2"
        return (
            self._sites_by_level(self._levels[0], self._levels[-1])
            .groupBy(
                "level",
                parent_id.alias("parent"),
                _octree_cell_id("level").alias("cell"),
            )
            .agg(
                F.sum("weight").alias("weight"),
                expr(
                    f"asin({half_diagonal}) * {EARTH_RADIUS_KM} + {TOLERANCE_KM} AS radius_km"
                ),
                *[
                    expr(f"{coord} / {norm} AS cell_{axis}")
                    for axis, coord in zip(_AXES, midpoint)
                ],
            )
        )

    def _sites_by_level(self, min_level: int, max_level: int) -> DataFrame:
        return self._sites.selectExpr(
            "*", f"explode(sequence({min_level}, {max_level})) AS level"
        )


def _octree_cell_id(level_sql: str) -> Column:
    """Return a site's cell ID at a level. Cell sizes are powers of two, so cells nest exactly in floating point."""
    indices_sql = ", ".join(
        f"floor({axis} * pow(4, {level_sql}) / 2)" for axis in _SITE_AXES
    )
    return expr(f"xxhash64({level_sql}, {indices_sql})")


def _explode_to_octants(points: DataFrame) -> DataFrame:
    octant_ids = [
        f"xxhash64(0, {i}L, {j}L, {k}L)"
        for i in (-1, 0)
        for j in (-1, 0)
        for k in (-1, 0)
    ]
    return points.selectExpr("*", f"explode(array({', '.join(octant_ids)})) AS parent")


def _prepare_points(points: DataFrame) -> DataFrame:
    """Add unit vectors and repartition by the coordinate hash ``lot``.

    A small input fans out into many pairs, so it is repartitioned first. ``lot`` keeps each point's pairs co-located.
    """
    point_vectors = points.select(
        xxhash64(*POINT_COLUMNS).alias("lot"), *POINT_COLUMNS
    ).withColumns(dict(zip(_AXES, unit_vector(*POINT_COLUMNS))))
    return point_vectors.repartition(shuffle_partitions(points.sparkSession), "lot")


def _with_site_vector(sites: DataFrame) -> DataFrame:
    return sites.withColumns(dict(zip(_SITE_AXES, unit_vector(*SITE_COLUMNS))))


def _filter_by_distance(pairs: DataFrame, max_km_sql: str) -> DataFrame:
    """Add ``dist_km`` and keep the point-site pairs that are at most ``max_km_sql`` apart."""
    return pairs.withColumn(
        "dist_km",
        when(_is_chord_within(max_km_sql), haversine_km(*POINT_COLUMNS, *SITE_COLUMNS)),
    ).filter(f"dist_km <= {max_km_sql}")


def _is_chord_within(max_km_sql: str) -> Column:
    """Build a prefilter on chord distance, which is cheap to compute and never exceeds the great-circle distance."""
    return expr(f"{_chord_km_sql('site')} <= {max_km_sql} + {TOLERANCE_KM}D")


def _chord_km_sql(prefix: str) -> str:
    """Return the SQL expression for the chord distance from a point to a ``site`` or a ``cell``."""
    sum_of_squares = " + ".join(
        f"({axis} - {prefix}_{axis}) * ({axis} - {prefix}_{axis})" for axis in _AXES
    )
    return f"sqrt({sum_of_squares}) * {EARTH_RADIUS_KM}D"


def _arc_to_chord_km(arc_km: float) -> float:
    return _DIAMETER_KM * math.sin(min(arc_km / _DIAMETER_KM, math.pi / 2))
