"""Helpers for creating, unioning and unpivoting DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flatmarket import schemas


def create_empty_df(spark: SparkSession, schema: schemas.Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schemas.to_ddl(schema)).limit(0)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: schemas.Schema
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it requires no Python worker."""
    spark_schema = StructType.fromDDL(schemas.to_ddl(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema, row, strict=True)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return (
        spark.createDataFrame(arrow_table, spark_schema)
        if arrow_table.num_rows
        else create_empty_df(spark, schema)
    )


def stack(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def melt(
    df: DataFrame,
    columns: Sequence[str],
    id_columns: Sequence[str] = (),
    data_type: str = "double",
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``value`` rows, retaining ``id_columns``."""
    structs_sql = ", ".join(
        f"struct({name!r} AS column_name, {data_type}(`{name}`) AS value)"
        for name in columns
    )
    return df.selectExpr(
        *[f"`{name}`" for name in id_columns], f"inline(array({structs_sql}))"
    )
