"""Token id storage in raw binary shards, with constant-time document lookup through a minimal perfect hash index.

Directory layout::

    shards/*.ids       token ids for a range of documents, concatenated in doc_id order, 2 or 4 bytes each
    index/<n>.mph      fingerprint, shard, offset and length of each key that hashes to partition n
    keys.parquet       all doc_id values
    shards.parquet     ordered manifest of the valid shards, each with its global token offset
    settings.parquet   token id dtype and number of index partitions; written last
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)
from tokenizers import Tokenizer

from flatmarket import files, limits, schemas
from flatmarket.llm.batching import configure_arrow_batch_size
from flatmarket.llm.kernels import token_files
from flatmarket.llm.kernels.batches import WorkerCachedBroadcast
from flatmarket.llm.text import null_to_empty
from flatmarket.operators.reshape import create_small_df
from flatmarket.scratch import materialize, scratch_scope
from flatmarket.session import run_concurrently

_SHARD_SCHEMA = {"shard": "int", "file": "string", "first_token": "bigint"}
_SETTINGS_SCHEMA = {
    "id_type": "string",
    "n_parts": "int",
    "filled_parts": "array<bigint>",
}


@dataclass(frozen=True)
class TokenStore:
    spark: SparkSession
    folder: str
    id_type: str
    n_parts: int
    filled_parts: list[int]

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer_file: str,
        end_id: int,
        keys_per_part: int = 65_536,
    ) -> "TokenStore":
        """Tokenize rows of ``doc_id`` and ``text``, append ``end_id`` to each, and write them to a new store.

        ``folder`` must be on storage shared by all executors. One shard is written per shuffle partition. Failed or
        retried tasks may leave orphaned shards that are not in the manifest.

        A null or empty text is stored as just ``end_id``, and invalid UTF-8 bytes become U+FFFD. Rows are deduplicated
        by id, keeping the text that sorts first, and rows with a null id are dropped. Other columns are ignored, and
        empty input produces an empty store.
        """
        spark, folder = docs.sparkSession, files.qualify_path(docs.sparkSession, folder)
        if files.matching(
            spark, f"{folder}/{{index,keys.parquet,shards.parquet,settings.parquet}}"
        ):
            raise FileExistsError(
                f"{folder} holds a token store already, or part of one"
            )
        tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
        id_type = (
            "<u2"
            if max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
            < 2**16
            else "<u4"
        )

        with scratch_scope():
            locations = materialize(
                _write_shards(docs, f"{folder}/shards", tokenizer_json, end_id, id_type)
            )
            shards, n_keys = _number_shards(locations)
            n_parts = max(
                spark.sparkContext.defaultParallelism, math.ceil(n_keys / keys_per_part)
            )
            filled_parts, _, _ = run_concurrently(
                spark,
                lambda: _write_index(
                    locations.join(broadcast(shards), "file"),
                    f"{folder}/index",
                    n_parts,
                ),
                lambda: locations.select("doc_id").write.parquet(
                    f"{folder}/keys.parquet"
                ),
                lambda: shards.coalesce(1).write.parquet(f"{folder}/shards.parquet"),
            )
        create_small_df(
            spark, [(id_type, n_parts, filled_parts)], _SETTINGS_SCHEMA
        ).write.parquet(f"{folder}/settings.parquet")
        return cls.open(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "TokenStore":
        settings = spark.read.schema(schemas.to_ddl(_SETTINGS_SCHEMA)).parquet(
            files.require_path(spark, f"{folder}/settings.parquet")
        )
        return cls(spark, files.qualify_path(spark, folder), *settings.first())

    def keys(self) -> DataFrame:
        return self.spark.read.schema("doc_id long").parquet(
            f"{self.folder}/keys.parquet"
        )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Look up each distinct ``doc_id``, skipping ids that are null or not in the store.

        Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``packed_ids``
        (little-endian unsigned 32-bit integers). Reads only the index partitions and token ids of the requested keys.
        """
        index_dir = f"{self.folder}/index"

        def locate_keys(part_keys: pa.Table) -> pa.Table:
            return token_files.locate(
                part_keys["doc_id"].to_numpy(),
                f"{index_dir}/{part_keys['part'][0]}.mph",
            )

        requested = (
            keys.select(col("doc_id").cast("long"))
            .dropna()
            .distinct()
            .withColumn("part", _index_partition(self.n_parts))
        )
        empty_parts = sorted(set(range(self.n_parts)).difference(self.filled_parts))
        requested = requested.filter(~col("part").isin(empty_parts))
        index_entries = requested.groupBy("part").applyInArrow(
            locate_keys, "doc_id long, offset long, shard int, n_tokens int"
        )

        shards = self.spark.read.schema(schemas.to_ddl(_SHARD_SCHEMA)).parquet(
            f"{self.folder}/shards.parquet"
        )
        start = (col("first_token") + col("offset")).alias("start")
        locations = index_entries.repartitionById(max(1, shards.count()), "shard").join(
            broadcast(shards), "shard"
        )
        locations = locations.select(
            "doc_id", start, col("n_tokens").cast("long"), "file", "offset"
        )
        read_payloads = partial(
            token_files.read_payloads,
            folder=f"{self.folder}/shards",
            id_type=self.id_type,
        )
        output_schema = "doc_id long, start long, n_tokens long, packed_ids binary"
        return locations.sortWithinPartitions("start").mapInArrow(
            read_payloads, output_schema
        )


def _index_partition(n_parts: int) -> Column:
    return pmod(xxhash64("doc_id"), lit(n_parts))


def _write_shards(
    docs: DataFrame, folder: str, tokenizer_json: str, end_id: int, id_type: str
) -> DataFrame:
    encoder = WorkerCachedBroadcast(
        docs.sparkSession, token_files.TextEncoder, tokenizer_json
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return token_files.write_shard(batches, encoder.get(), folder, end_id, id_type)

    texts = docs.select(
        col("doc_id").cast("long"), null_to_empty("text").alias("text")
    ).dropna(subset="doc_id")
    sorted_texts = (
        configure_arrow_batch_size(texts)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    sorted_texts = sorted_texts.withColumn("text", make_valid_utf8("text"))
    return sorted_texts.mapInArrow(
        write_partition, "doc_id long, file string, offset long, n_tokens long"
    )


def _number_shards(locations: DataFrame) -> tuple[DataFrame, int]:
    """Return the shard manifest, numbered in ``doc_id`` order, and the total document count."""
    spark = locations.sparkSession
    shard_stats = locations.groupBy("file").agg(
        F.min("doc_id"), F.sum("n_tokens"), count("*")
    )
    shards, n_tokens, n_keys = [], 0, 0
    for file, _, n_shard_tokens, n_shard_keys in sorted(
        limits.collect_bounded(shard_stats, limits.BROADCAST_ROWS.of(spark), "shards"),
        key=lambda shard: shard[1],
    ):
        shards.append((len(shards), file, n_tokens))
        n_tokens = n_tokens + n_shard_tokens
        n_keys = n_keys + n_shard_keys
    return create_small_df(spark, shards, _SHARD_SCHEMA), n_keys


def _write_index(entries: DataFrame, folder: str, n_parts: int) -> list[int]:
    """Write the non-empty index partitions and return their ids. Idempotent: a retried task writes identical bytes."""

    def write_partition(part: pa.Table) -> pa.Table:
        token_files.write_index_part(part, f"{folder}/{part['part'][0]}.mph")
        return part.select(["part"]).slice(0, 1)

    entries_by_part = entries.select(
        _index_partition(n_parts).alias("part"), "doc_id", "shard", "offset", "n_tokens"
    ).groupBy("part")
    return sorted(
        row.part
        for row in entries_by_part.applyInArrow(write_partition, "part long").collect()
    )
