"""Column-level profiling for any DataFrame. Non-numeric columns are profiled as strings."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, inline, lit
from pyspark.sql.types import NumericType

from flatmarket.operators.quantiles import compute_column_quantiles
from flatmarket.operators.ranking import compute_mode_per_group
from flatmarket.operators.reshape import create_empty_df, melt, create_small_df, stack

TOTAL = "(total)"
QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}
PROFILE_SCHEMA = {
    "column_name": "string",
    "n_filled": "bigint",
    "n_distinct": "bigint",
    "top_value": "string",
    "top_count": "bigint",
    **dict.fromkeys(
        ("mean_value", "std_value", "min_value", *QUARTILES, "max_value"), "double"
    ),
}

# Approximate quartiles have a rank error of at most 0.5%; distinct counts have a typical error of 0.8%.
SKETCH_ACCURACY = 200
DISTINCT_SKETCH_BITS = 14


def _numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def _value_sql(df: DataFrame) -> dict[str, str]:
    """Map each column to SQL that casts it to double (with NaN as null) if numeric, or to string otherwise."""
    numeric_columns = _numeric_columns(df)
    return {
        name: (
            f"nanvl(double(`{name}`), NULL)"
            if name in numeric_columns
            else f"string(`{name}`)"
        )
        for name in df.columns
    }


def _aggregate_columns(
    df: DataFrame, build_agg_sql: Callable[[str, str], str]
) -> DataFrame:
    """Aggregate all columns in one pass. ``build_agg_sql(name, value)`` returns the SQL aggregates for one column."""
    struct_exprs = [
        f"struct({name!r} AS column_name, {build_agg_sql(name, value)})"
        for name, value in _value_sql(df).items()
    ]
    return df.selectExpr(f"array({', '.join(struct_exprs)}) AS entries").select(
        inline("entries")
    )


def profile(df: DataFrame) -> DataFrame:
    """Compute exact counts and modes for string columns, and summary statistics and quartiles for numeric ones."""
    numeric_columns = _numeric_columns(df)
    text_columns = [name for name in df.columns if name not in numeric_columns]
    profile_dfs = [create_empty_df(df.sparkSession, PROFILE_SCHEMA)]
    if text_columns:
        profile_dfs.append(_text_profile(df, text_columns))
    if numeric_columns:
        profile_dfs.append(_numeric_profile(df.select(*numeric_columns)))
    return stack(profile_dfs)


def _text_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    column_names_df = df.sparkSession.range(1).select(
        explode(lit(columns)).alias("column_name")
    )
    stats_df = compute_mode_per_group(
        melt(df, columns, data_type="string"), ["column_name"], "value"
    )
    return column_names_df.join(stats_df, "column_name", "left").fillna(
        0, ["n_filled", "n_distinct"]
    )


def _numeric_profile(df: DataFrame) -> DataFrame:
    stats_df = _aggregate_columns(
        df,
        lambda _, value: f"count({value}) AS n_filled, avg({value}) AS mean_value, "
        f"stddev_samp({value}) AS std_value, min({value}) AS min_value, max({value}) AS max_value",
    )
    quartiles_by_column = compute_column_quantiles(
        df, df.columns, list(QUARTILES.values())
    )
    schema = {"column_name": "string", **dict.fromkeys(QUARTILES, "double")}
    quartiles_df = create_small_df(
        df.sparkSession,
        [(name, *values) for name, values in quartiles_by_column.items()],
        schema,
    )
    return stats_df.join(quartiles_df, "column_name")


def compute_approximate_profile(df: DataFrame) -> DataFrame:
    """Profile ``df`` in a single pass, estimating distinct counts and quartiles with fixed-size sketches."""
    numeric_columns = _numeric_columns(df)
    fractions_sql = ", ".join(map(str, QUARTILES.values()))

    def build_agg_sql(name: str, value: str) -> str:
        if name in numeric_columns:
            return (
                f"count({value}) AS n_filled, NULL AS n_distinct, "
                f"min({value}) AS min_value, max({value}) AS max_value, "
                f"percentile_approx({value}, array({fractions_sql}), {SKETCH_ACCURACY}) AS quartiles"
            )
        # Hash the values first, because the HLL sketch ignores empty strings.
        sketch_sql = f"hll_sketch_agg(nvl2({value}, xxhash64({value}), NULL), {DISTINCT_SKETCH_BITS})"
        return (
            f"count({value}) AS n_filled, hll_sketch_estimate({sketch_sql}) AS n_distinct, "
            "NULL AS min_value, NULL AS max_value, NULL AS quartiles"
        )

    quartile_columns = [
        col("quartiles")[index].alias(label) for index, label in enumerate(QUARTILES)
    ]
    return _aggregate_columns(df, build_agg_sql).select(
        "column_name",
        "n_filled",
        "n_distinct",
        "min_value",
        *quartile_columns,
        "max_value",
    )


def count_missing_values(df: DataFrame) -> DataFrame:
    """Return ``n_rows`` and the null or NaN count ``n_missing`` for each column, plus a total row."""
    counts_df = _aggregate_columns(
        df,
        lambda _, value: f"count(*) AS n_rows, count(*) - count({value}) AS n_missing",
    )
    return (
        counts_df.rollup("column_name")
        .agg(F.max("n_rows").alias("n_rows"), F.sum("n_missing").alias("n_missing"))
        .fillna(TOTAL, "column_name")
    )
