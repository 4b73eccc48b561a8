"""Helpers for generating and loading synthetic test documents."""

import os
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flatmarket.operators.reshape import create_small_df

TEXT_SCHEMA = {"doc_id": "bigint", "text": "string"}
DOCUMENT_SCHEMA = TEXT_SCHEMA | {
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}

# Names that the operators use for their intermediate columns.
COLLIDING_NAMES = """
    document document_ text_hash words word position shingle window token count group_rows first node bucket mask part
    chat entry rank shard start stop digest payload labels content metadata votes lines score rule host fingerprint kept
    block bits divided
""".split()


def generate_text(seed: object, n_words: int) -> str:
    """Generate sentences of synthetic words. Texts with different seeds share no long word sequences."""
    rng = random.Random(str(seed))
    syllables = "an ber co da el fi gor hu is jo ka lé mi nu or pa".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(
        f"{word}." if i % 11 == 0 or i == n_words else word
        for i, word in enumerate(words, 1)
    )


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: dict[str, str] = TEXT_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose column name collisions in operators."""
    extra_cols = {name: lit("extra") for name in COLLIDING_NAMES if name not in schema}
    return create_small_df(spark, rows, schema).repartition(3).withColumns(extra_cols)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(tuple(row) for row in df.select(*columns).collect())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def tokenizer_path(name: str) -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def run_sql(folder: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages", "conversations"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{Path(folder, f'{name}.parquet')}'"
            )
        return connection.sql(statement).to_arrow_table()
