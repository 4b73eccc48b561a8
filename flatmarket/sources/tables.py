"""Read and write Parquet tables at ``<folder>/<name>.parquet``: a file, a folder of files, or a versioned folder."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from flatmarket import schemas
from flatmarket.sources import versions


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with the schema inferred from its files, so missing columns can be detected."""
    return spark.read.parquet(versions.current(spark, table_path(folder, name)))


def read_with_declared_schema(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its schema from ``schemas.TABLES``, avoiding schema inference."""
    path = versions.current(spark, table_path(folder, name))
    return spark.read.schema(schemas.to_ddl(schemas.TABLES[name])).parquet(path)


def write_table_version(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write the next version of a table and return a DataFrame that reads it back."""
    with versions.next_version(df.sparkSession, table_path(folder, name)) as path:
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def require_columns(df: DataFrame, required: Iterable[str]) -> None:
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise ValueError(f"Missing columns: {', '.join(missing)}")
