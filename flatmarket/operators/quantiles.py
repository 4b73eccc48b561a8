"""Exact quantiles per group, for groups of any size.

Spark's built-in ``percentile`` holds all of a group's values in one task. This module counts the groups first
and sorts those within ``limits.GROUP_ROWS`` in memory. For larger groups, it iteratively refines histograms
around the target ranks until few enough values remain to sort; only bin counts are shuffled.

Quantiles are linearly interpolated at zero-based position ``fraction * (n - 1)``. Nulls and NaN are
ignored, and the result is null if no values remain. The input is scanned more than once, so it should be
a table or a view that is cheap to recompute.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from flatmarket import limits
from flatmarket.functions.numeric import double_array_sql
from flatmarket.operators.joins import Lookup
from flatmarket.scratch import materialize

# The initial histogram uses log-scale bins about 0.4% wide. Refinements split a bin into equal-width bins.
BINS_PER_LOG_UNIT = 256
BINS_PER_REFINEMENT = 4096
# With fewer large groups than this, the initial probe collects them all and avoids recomputing the counts.
FEW_GROUPS_THRESHOLD = 100


class Quantile(NamedTuple):
    column: str
    fraction: float


def build_median_specs(columns: Sequence[str]) -> dict[str, Quantile]:
    """Return a median spec for each column, keyed by column name."""
    return {name: Quantile(name, 0.5) for name in columns}


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    specs: Mapping[str, Quantile],
    extra_aggs: Sequence[Column] = (),
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return one row per group with its keys, any ``extra_aggs`` and the quantiles in ``specs``.

    Pass precomputed group sizes (the keys and a ``count`` column) as ``sizes`` to save a scan.
    """
    is_large = col("count") > limits.GROUP_ROWS.of(df.sparkSession)
    large_groups_df = (
        (df.groupBy(*keys).count() if sizes is None else sizes)
        .filter(is_large)
        .select(*keys)
    )
    collected_groups = large_groups_df.limit(FEW_GROUPS_THRESHOLD).toArrow()
    if collected_groups.num_rows == 0:
        return _compute_small_group_quantiles(df, keys, specs, extra_aggs)
    if collected_groups.num_rows < FEW_GROUPS_THRESHOLD:
        large_groups_df = df.sparkSession.createDataFrame(
            collected_groups, large_groups_df.schema
        ).coalesce(1)

    # Struct comparison is null-safe, so groups with null keys also match.
    join_key = struct(*keys).alias("_key")
    large_group_lookup = Lookup.of(
        large_groups_df.select(join_key, monotonically_increasing_id().alias("_group")),
        ["_key"],
    )
    keyed_df = df.select("*", join_key)
    return _compute_small_group_quantiles(
        large_group_lookup.join(keyed_df, "left_anti"), keys, specs, extra_aggs
    ).unionByName(
        _compute_large_group_quantiles(
            materialize(large_group_lookup.join(keyed_df).drop("_key")),
            keys,
            specs,
            extra_aggs,
        )
    )


def compute_column_quantiles(
    df: DataFrame, columns: Sequence[str], fractions: Sequence[float]
) -> dict[str, list[float | None]]:
    """Compute ungrouped quantiles, returning one value per fraction for each column."""
    values_df = _unpivot_to_series(df, columns, group="0")
    if df.count() <= limits.GROUP_ROWS.of(df.sparkSession):
        sorted_df = values_df.groupBy("series").agg(
            sort_array(collect_list("value")).alias("sorted")
        )
        quantiles_df = sorted_df.selectExpr(
            "series", _sorted_array_quantiles_sql(fractions)
        )
    else:
        quantiles_df = _compute_quantiles_by_refinement(values_df, fractions)
    quantiles_by_series = dict(quantiles_df.collect())
    return {
        name: quantiles_by_series.get(index, [None] * len(fractions))
        for index, name in enumerate(columns)
    }


def _get_distinct_columns(specs: Mapping[str, Quantile]) -> list[str]:
    return list(dict.fromkeys(quantile.column for quantile in specs.values()))


def _get_distinct_fractions(specs: Mapping[str, Quantile]) -> list[float]:
    return sorted({quantile.fraction for quantile in specs.values()})


def _value_sql(column: str) -> str:
    return f"nanvl(double(`{column}`), NULL)"


def _interpolate_sql(values_by_rank: str, position: str) -> str:
    """Build SQL to interpolate at ``position`` in ``values_by_rank``, an array or map indexed by zero-based rank."""
    low = f"{values_by_rank}[floor({position})]"
    high = f"{values_by_rank}[ceil({position})]"
    weight = f"({position} - floor({position}))"
    return f"IF({low} = {high}, {low}, {low} * (1 - {weight}) + {high} * {weight})"


def _sorted_array_quantiles_sql(fractions: Sequence[float]) -> str:
    """Build SQL that computes an array of quantiles from an array named ``sorted``."""
    quantile_sql = _interpolate_sql("sorted", "p * (size(sorted) - 1)")
    return f"transform({double_array_sql(fractions)}, p -> IF(size(sorted) = 0, NULL, {quantile_sql}))"


def _compute_small_group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    specs: Mapping[str, Quantile],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    columns = _get_distinct_columns(specs)
    fractions = _get_distinct_fractions(specs)
    collect_expr = expr(
        f"collect_list(array({', '.join(map(_value_sql, columns))})) AS _rows"
    )
    sorted_values_sql = (
        "sort_array(array_compact(transform(_rows, entry -> entry[no])))"
    )
    column_arrays_sql = (
        f"transform(sequence(0, {len(columns) - 1}), no -> {sorted_values_sql})"
    )
    quantile_exprs = [
        f"_found[{columns.index(column)}][{fractions.index(fraction)}] AS `{name}`"
        for name, (column, fraction) in specs.items()
    ]
    # Partial aggregation does not shrink collect_list data, so shuffling the raw rows is cheaper.
    return (
        df.repartition(*keys)
        .groupBy(*keys)
        .agg(collect_expr, *extra_aggs)
        .selectExpr(
            "*",
            f"transform({column_arrays_sql}, sorted -> {_sorted_array_quantiles_sql(fractions)}) AS _found",
        )
        .selectExpr("* EXCEPT (_rows, _found)", *quantile_exprs)
    )


def _compute_large_group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    specs: Mapping[str, Quantile],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    columns = _get_distinct_columns(specs)
    fractions = _get_distinct_fractions(specs)
    quantile_exprs = [
        expr(
            f"max(quantiles[{fractions.index(p)}]) FILTER (WHERE series % {len(columns)} = {columns.index(column)})"
        ).alias(name)
        for name, (column, p) in specs.items()
    ]
    series_quantiles_df = _compute_quantiles_by_refinement(
        _unpivot_to_series(df, columns, "_group"), fractions
    )
    group_quantiles_df = series_quantiles_df.groupBy(
        expr(f"series DIV {len(columns)} AS _group")
    ).agg(*quantile_exprs)
    groups_df = df.groupBy("_group", *keys).agg(count("*").alias("_size"), *extra_aggs)
    return groups_df.join(group_quantiles_df, "_group", "left").drop("_group", "_size")


def _unpivot_to_series(df: DataFrame, columns: Sequence[str], group: str) -> DataFrame:
    """Unpivot to one row per non-missing ``value``, with a ``series`` ID encoding its group ID and column index."""
    return (
        df.selectExpr(
            f"{group} AS group_no",
            f"posexplode(array({', '.join(map(_value_sql, columns))}))",
        )
        .selectExpr(f"group_no * {len(columns)} + pos AS series", "col AS value")
        .filter("value IS NOT NULL")
    )


def _compute_quantiles_by_refinement(
    values_df: DataFrame, fractions: Sequence[float]
) -> DataFrame:
    """Compute the ``quantiles`` of each series by iterative histogram refinement.

    Each range covers ``size`` values from ``low`` to ``high``. ``before`` counts the smaller values in the series and
    ``ranks`` lists the target ranks in the range. Ranges are split until they are small enough or hold one value.
    """
    positions_sql = f"transform({double_array_sql(fractions)}, p -> p * (n_values - 1))"
    log_bin = expr(
        f"rint(signum(value) * log1p(abs(value)) * {BINS_PER_LOG_UNIT}) AS part"
    )
    initial_bins_df = (
        values_df.groupBy("series", log_bin)
        .agg(*_build_range_aggregates())
        .selectExpr(
            "*", "0L AS before", "sum(size) OVER (PARTITION BY series) AS n_values"
        )
        .selectExpr(
            "*",
            f"array_distinct(flatten(transform({positions_sql}, at -> array(floor(at), ceil(at))))) AS ranks",
        )
    )
    ranges_df = materialize(_filter_ranges_by_target_ranks(initial_bins_df))
    needs_split = expr(
        f"size > {limits.GROUP_ROWS.of(values_df.sparkSession)} AND low < high"
    )
    while not ranges_df.filter(needs_split).isEmpty():
        ranges_df = materialize(
            ranges_df.filter(~needs_split).unionByName(
                _split_ranges(values_df, ranges_df.filter(needs_split), _bin_index())
            )
        )

    rank_values_df = _split_ranges(values_df, ranges_df, col("value")).selectExpr(
        "series", "n_values", "explode(ranks) AS rank", "low"
    )
    rank_maps_df = rank_values_df.groupBy("series", "n_values").agg(
        expr("map_from_entries(collect_list((rank, low))) AS ranked")
    )
    return rank_maps_df.selectExpr(
        "series",
        f"transform({positions_sql}, at -> {_interpolate_sql('ranked', 'at')}) AS quantiles",
    )


def _build_range_aggregates() -> list[Column]:
    return [
        expr("count(*) AS size"),
        expr("min(value) AS low"),
        expr("max(value) AS high"),
    ]


def _bin_index() -> Column:
    """Assign values to equal-width bins. Each range endpoint gets its own bin, so every split makes progress."""
    interior_bin_sql = f"floor((value - low) / (high - low) * {BINS_PER_REFINEMENT})"
    return expr(
        f"CASE value WHEN low THEN -1 WHEN high THEN -2 ELSE {interior_bin_sql} END"
    )


def _split_ranges(
    values_df: DataFrame, ranges_df: DataFrame, bin_expr: Column
) -> DataFrame:
    range_keys = ["series", "before"]
    in_range_df = (
        Lookup(ranges_df.select(*range_keys, "low", "high"), ["series"])
        .join(values_df)
        .filter("value BETWEEN low AND high")
    )
    bins_df = in_range_df.groupBy(*range_keys, bin_expr.alias("part")).agg(
        *_build_range_aggregates()
    )
    return _filter_ranges_by_target_ranks(
        bins_df.join(ranges_df.select(*range_keys, "n_values", "ranks"), range_keys)
    )


def _filter_ranges_by_target_ranks(bins_df: DataFrame) -> DataFrame:
    """Return the bins that contain a target rank as the next set of ranges."""
    rank_offset_sql = "before + sum(size) OVER (PARTITION BY series, before ORDER BY low) - size AS before"
    return (
        bins_df.selectExpr(
            "series", "size", "low", "high", "n_values", rank_offset_sql, "ranks"
        )
        .withColumn(
            "ranks",
            expr("filter(ranks, rank -> rank >= before AND rank < before + size)"),
        )
        .filter("cardinality(ranks) > 0")
    )
