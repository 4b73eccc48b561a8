"""Incremental Parquet tables with atomic batch writes whose cost scales with the data each batch affects."""

import json
import uuid
from collections import deque
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field
from itertools import chain, count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from flatmarket import files, limits
from flatmarket.operators.joins import Lookup
from flatmarket.operators.reshape import create_empty_df, stack
from flatmarket.schemas import Schema, to_ddl
from flatmarket.scratch import materialize_with_count, scratch_scope

MIN_BUCKETS = 8

_LAYOUT_FILE = "_layout.json"


class AppendTable:
    """An append-only table with one folder per batch. Appends are idempotent and committed by a completion marker."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        self._spark = spark
        self._path = path
        self._schema = schema

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch unless already committed. Partial writes are never read, and each retry uses a new folder."""
        base_folder = f"{self._path}/{batch_id:012d}"
        for folder in chain(
            [base_folder], (f"{base_folder}-{attempt}" for attempt in count(2))
        ):
            if not files.exists(self._spark, folder):
                df.select(*self._schema).write.parquet(folder)
                files.mark_done(self._spark, folder)
            if files.is_done(self._spark, folder):
                return

    def read(self) -> DataFrame:
        return _read_folders(
            self._spark,
            self._path,
            files.list_done_subfolders(self._spark, self._path),
            self._schema,
        )


@dataclass(frozen=True)
class _BucketManifest:
    """The row count and folder of each bucket in a table version. The folder is None for empty buckets."""

    sizes: list[int] = field(default_factory=list)
    folders: list[str | None] = field(default_factory=list)


class KeyedTable:
    """A versioned table, hash-bucketed by key. Writes replace only the affected buckets; reads are plain scans.

    Each version is a folder holding the buckets it wrote and a manifest of all current buckets. A completion marker
    commits the version, so an interrupted write is invisible to readers and safe to retry. The bucket count doubles
    when buckets outgrow ``limits.BUCKET_ROWS``. Buckets written by this instance are deleted ``keep_versions``
    versions after they are replaced.

    Keys must be non-null but need not be unique. ``bucket_by`` optionally selects a subset of the keys to hash on.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: Schema,
        bucket_by: Sequence[str] | None = None,
        keep_versions: int = 8,
    ):
        self._spark = spark
        self._path = path
        self._keys = list(keys)
        self._schema = schema
        self._bucket_by = list(bucket_by or keys)
        self._keep_versions = keep_versions
        self._known_versions: list[int] = []
        self._own_folders: set[str] = set()
        self._replaced: deque[set[str]] = deque()

    @property
    def latest_version(self) -> int | None:
        return max(self._versions(), default=None)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot preceding version ``before``."""
        return self._scan(self._layout(before).folders)

    def matching(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows of ``read`` whose bucketing keys appear in ``keys_df``, scanning only their buckets."""
        manifest = self._layout(before)
        if not any(manifest.sizes):
            return self._scan([])
        key_lookup = Lookup.of(
            keys_df.select(*self._bucket_by).distinct(), self._bucket_by
        )
        buckets = self._buckets_of(key_lookup.table, len(manifest.sizes))
        return key_lookup.join(
            self._scan(manifest.folders[bucket] for bucket in buckets), "left_semi"
        ).select(*self._schema)

    def upsert(
        self, df: DataFrame, clear: DataFrame | None = None, version: int | None = None
    ) -> None:
        """Atomically replace all rows for the keys in ``df`` and delete rows whose keys appear only in ``clear``.

        Streaming jobs pass the batch ID as ``version``, so a batch that is already committed is skipped.
        """
        latest = self.latest_version
        if version is None:
            version = 0 if latest is None else latest + 1
        elif latest is not None and version <= latest:
            return

        old_manifest = self._layout()
        df = df.select(*self._schema)
        with scratch_scope():
            if any(old_manifest.sizes):
                new_manifest = self._merge(df, clear, old_manifest, version)
            else:
                new_manifest = self._write(df, self._empty_layout(df.count()), version)
        folder = f"{self._path}/{version:012d}"
        files.write_text(
            self._spark, f"{folder}/{_LAYOUT_FILE}", json.dumps(asdict(new_manifest))
        )
        files.mark_done(self._spark, folder)
        self._known_versions.append(version)
        self._retire(
            self._own_folders.intersection(old_manifest.folders).difference(
                new_manifest.folders
            )
        )

    def _merge(
        self,
        df: DataFrame,
        clear: DataFrame | None,
        old_manifest: _BucketManifest,
        version: int,
    ) -> _BucketManifest:
        df, n_rows = materialize_with_count(df)
        changes = [df] if clear is None else [df, clear]
        changed_keys = Lookup.of(
            stack(change_df.select(*self._keys) for change_df in changes).distinct(),
            self._keys,
        )
        if changed_keys.size == 0:
            return old_manifest

        base_manifest = self._empty_layout(sum(old_manifest.sizes) + n_rows)
        affected_buckets = set(range(len(old_manifest.sizes)))
        if len(base_manifest.sizes) <= len(old_manifest.sizes):
            affected_buckets = self._buckets_of(
                changed_keys.table, len(old_manifest.sizes)
            )
            base_manifest = _BucketManifest(
                [
                    0 if bucket in affected_buckets else size
                    for bucket, size in enumerate(old_manifest.sizes)
                ],
                [
                    None if bucket in affected_buckets else folder
                    for bucket, folder in enumerate(old_manifest.folders)
                ],
            )
        unchanged_df = changed_keys.join(
            self._scan(old_manifest.folders[bucket] for bucket in affected_buckets),
            "left_anti",
        )
        return self._write(stack([df, unchanged_df]), base_manifest, version)

    def _write(
        self, df: DataFrame, base_manifest: _BucketManifest, version: int
    ) -> _BucketManifest:
        """Write ``df`` and return the combined manifest. The target buckets must be empty in ``base_manifest``."""
        subfolder = f"{version:012d}/{uuid.uuid4().hex}"
        bucketed_df = df.withColumn("_bucket", self._bucket(len(base_manifest.sizes)))
        bucketed_df.hint("rebalance", "_bucket").write.partitionBy("_bucket").parquet(
            f"{self._path}/{subfolder}"
        )
        written_df = self._spark.read.schema(bucketed_df.schema).parquet(
            f"{self._path}/{subfolder}"
        )
        sizes = list(base_manifest.sizes)
        folders = list(base_manifest.folders)
        for bucket, size in written_df.groupBy("_bucket").count().collect():
            sizes[bucket], folders[bucket] = size, f"{subfolder}/_bucket={bucket}"
            self._own_folders.add(folders[bucket])
        return _BucketManifest(sizes, folders)

    def _retire(self, folders: set[str]) -> None:
        self._own_folders -= folders
        self._replaced.append(folders)
        while len(self._replaced) > self._keep_versions:
            for folder in self._replaced.popleft():
                files.remove_owned_folder(self._spark, f"{self._path}/{folder}")

    def _empty_layout(self, n_rows: int) -> _BucketManifest:
        n_buckets = max(
            MIN_BUCKETS,
            1 << (n_rows // limits.BUCKET_ROWS.of(self._spark)).bit_length(),
        )
        return _BucketManifest([0] * n_buckets, [None] * n_buckets)

    def _bucket(self, n_buckets: int) -> Column:
        key_cols = [col(name).cast(self._schema[name]) for name in self._bucket_by]
        return pmod(xxhash64(*key_cols), lit(n_buckets)).cast("int")

    def _buckets_of(self, keys_df: DataFrame, n_buckets: int) -> set[int]:
        return {
            bucket
            for (bucket,) in keys_df.select(self._bucket(n_buckets))
            .distinct()
            .collect()
        }

    def _scan(self, folders: Iterable[str | None]) -> DataFrame:
        return _read_folders(
            self._spark, self._path, filter(None, folders), self._schema
        )

    def _versions(self) -> list[int]:
        """Return committed versions. Once one is cached, probe for its successors instead of listing the full history."""
        versions = self._known_versions
        if not versions:
            versions += map(int, files.list_done_subfolders(self._spark, self._path))
        while versions and files.is_done(
            self._spark, f"{self._path}/{versions[-1] + 1:012d}"
        ):
            versions.append(versions[-1] + 1)
        return versions

    def _layout(self, before: int | None = None) -> _BucketManifest:
        version = next(
            (v for v in reversed(self._versions()) if before is None or v < before),
            None,
        )
        if version is None:
            return _BucketManifest()
        return _BucketManifest(
            **json.loads(
                files.read_text(
                    self._spark, f"{self._path}/{version:012d}/{_LAYOUT_FILE}"
                )
            )
        )


def _read_folders(
    spark: SparkSession, path: str, subfolders: Iterable[str], schema: Schema
) -> DataFrame:
    folders = [f"{path}/{name}" for name in subfolders]
    return (
        spark.read.schema(to_ddl(schema)).parquet(*folders)
        if folders
        else create_empty_df(spark, schema)
    )
