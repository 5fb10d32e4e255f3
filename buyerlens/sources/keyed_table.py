"""Upserts on plain Parquet, at a cost proportional to the change size rather than the table size."""

import re
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from buyerlens.errors import IncompleteInputError
from buyerlens.operators.joins import null_safe_join
from buyerlens.operators.screens import prefilter_by_keys
from buyerlens.sources.files import HadoopFileSystem
from buyerlens.sources.parquet import create_parquet_writer
from buyerlens.sources.summaries import create_summary_df

# Version kinds: a full table snapshot, changed rows, compacted base rows of some buckets, or their compacted changes.
_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_BASE = "base"
_DIGEST = "digest"
_VERSION_FOLDER_PATTERN = re.compile(r"(\d+)-([a-z]+)-of-(\d+)(?:-batch-(\d+))?")
_BUCKET_COLUMN = "_bucket"
_CHANGE_FIELDS = [
    StructField("_version", LongType()),
    StructField("_deleted", BooleanType()),
]


class _Version(NamedTuple):
    number: int
    path: str
    kind: str
    buckets: int
    batch: int | None


class _BucketFolder(NamedTuple):
    """The folder of one bucket in one version."""

    bucket: int
    path: str
    is_change: bool


class KeyedTable:
    """A merge-on-read table with one row per key, stored as base rows plus changes, bucketed by the first key column.

    Each write goes to a new folder and is committed once Spark writes its success marker. Writes are
    therefore atomic for readers, and a failed job leaves the table unchanged. Concurrent writers are
    not supported. Null is a valid key value.

    ``buckets`` sets the bucket count of a new table and defaults to one per cluster core. A bucket with more
    than ``compact_after`` folders is compacted. Folders written by this instance are deleted once their
    replacements are also superseded; ``superseded`` lists those left by earlier runs for a retention job.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: str | StructType,
        compact_after: int = 32,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.compact_after = compact_after
        self._files = HadoopFileSystem(spark)
        self._own: set[_Version] = set()
        self._listings: dict[_Version, list[_BucketFolder]] = {}
        versions = self._versions()
        self.buckets = (
            versions[-1].buckets
            if versions
            else buckets or spark.sparkContext.defaultParallelism
        )

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return any(
            self._files.is_finished(version.path) for version in self._versions()
        )

    def read(self, before_batch: int | None = None) -> DataFrame:
        """Read the current rows or, if ``before_batch`` is a replayed micro-batch, the rows before it was applied."""
        return self._merged(self._live_parts(self._version_of(before_batch)))

    def lookup(self, keys_df: DataFrame, before_batch: int | None = None) -> DataFrame:
        """Return the rows that match a row of ``keys_df`` on all of its columns.

        If these include the first key column, only the matching buckets are read. Rows are filtered before
        their versions are merged, so a small lookup never shuffles the table.
        """

        def filter_matches(df: DataFrame) -> DataFrame:
            return null_safe_join(
                prefilter_by_keys(df, keys_df),
                keys_df.distinct(),
                keys_df.columns,
                "left_semi",
            )

        folders = self._live_parts(self._version_of(before_batch))
        if folders and self.key[0] in keys_df.columns:
            folders = _filter_by_buckets(
                folders, set(keys_df.agg(collect_set(self._bucket())).first()[0])
            )
        if set(keys_df.columns) <= set(self.key):
            return self._present(
                self._newest(filter_matches(self._scan(folders)), folders)
            )
        return self._merged(folders, filter_matches)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._write(df.select(self._declared_columns()), self._next_version(_SNAPSHOT))
        self._retire(range(self.buckets))

    def upsert(
        self,
        df: DataFrame,
        delete_where: Column | None = None,
        batch: int | None = None,
    ) -> DataFrame:
        """Upsert ``df``, which must have one row per key, deleting the keys of rows that match ``delete_where``.

        Writes are idempotent per streaming ``batch``. Returns the inserted and updated rows as stored.
        """
        if not (version := self._version_of(batch)):
            version = self._next_version(_CHANGES, batch)
            is_deleted = (
                lit(False) if delete_where is None else delete_where.eqNullSafe(True)
            )
            metadata_columns = [
                lit(version.number).cast("long").alias("_version"),
                is_deleted.alias("_deleted"),
            ]
            self._write(
                df.select(*self._declared_columns(), *metadata_columns), version
            )
            self._compact()
        return self._present(self._scan(self._parts(version)))

    def superseded(self) -> list[str]:
        """List the folders that are no longer needed to read the current rows or replay the latest write."""
        committed = [
            version
            for version in self._versions()
            if self._files.is_finished(version.path)
        ]
        latest = next(
            (
                version
                for version in reversed(committed)
                if version.kind in (_SNAPSHOT, _CHANGES)
            ),
            None,
        )
        retained = {
            *self._live_parts(),
            *self._live_parts(latest),
            *(self._parts(latest) if latest else ()),
        }
        return [
            folder.path
            for version in committed
            for folder in self._parts(version)
            if folder not in retained
        ]

    def _declared_columns(self) -> list[Column]:
        return [col(field.name).cast(field.dataType) for field in self.schema]

    def _bucket(self) -> Column:
        key_field = self.schema[self.key[0]]
        return pmod(
            xxhash64(col(key_field.name).cast(key_field.dataType)), lit(self.buckets)
        )

    def _write(self, df: DataFrame, version: _Version) -> None:
        bucketed = df.withColumn(_BUCKET_COLUMN, self._bucket()).hint(
            "rebalance", _BUCKET_COLUMN
        )
        create_parquet_writer(
            bucketed.sortWithinPartitions(_BUCKET_COLUMN, *self.key)
        ).partitionBy(_BUCKET_COLUMN).save(version.path)
        self._own.add(version)

    def _compact(self) -> None:
        """Compact buckets with too many folders. A base is rewritten only once its changes reach half its size."""
        live = self._live_parts()
        counts = Counter(folder.bucket for folder in live)
        scores = Counter()
        for folder in _filter_by_buckets(
            live, {bucket for bucket in counts if counts[bucket] > self.compact_after}
        ):
            scores[folder.bucket] += self._files.size(folder.path) * (
                2 if folder.is_change else -1
            )
        if scores:
            self._retire(scores)
        if to_rewrite := {bucket for bucket, score in scores.items() if score >= 0}:
            self._write(
                self._merged(_filter_by_buckets(live, to_rewrite)),
                base := self._next_version(_BASE),
            )
            # A bucket whose rows were all deleted still needs an empty folder to supersede its earlier versions.
            for bucket in to_rewrite:
                self._files.make_folder(f"{base.path}/{_BUCKET_COLUMN}={bucket}")
        if changes := [
            folder
            for folder in _filter_by_buckets(live, scores.keys() - to_rewrite)
            if folder.is_change
        ]:
            self._write(
                self._newest(self._scan(changes), changes), self._next_version(_DIGEST)
            )

    def _retire(self, buckets: Collection[int]) -> None:
        """Delete the superseded folders that this instance wrote for the given buckets."""
        superseded = set(self.superseded())
        for version in list(self._own):
            stale = [
                folder
                for folder in _filter_by_buckets(self._parts(version), buckets)
                if folder.path in superseded
            ]
            for folder in stale:
                self._files.remove_own_folder(folder.path)
                self._parts(version).remove(folder)
            if stale and not self._parts(version) and version.kind != _SNAPSHOT:
                self._files.remove_own_folder(version.path)
                self._own.remove(version)

    def _scan(self, folders: Sequence[_BucketFolder]) -> DataFrame:
        """Read all rows from the bucket folders. ``_CHANGE_FIELDS`` are null for base rows."""
        schema = StructType([*self.schema, *_CHANGE_FIELDS])
        if not folders:
            return create_summary_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(folder.path for folder in folders)
        )

    def _newest(self, df: DataFrame, folders: Sequence[_BucketFolder]) -> DataFrame:
        """Deduplicate the rows read from ``folders``, keeping the latest version of each key."""
        if len({folder.bucket for folder in folders}) == len(folders):
            return df
        latest_row = max_by(struct("*"), coalesce("_version", lit(0)))
        return df.groupBy(self.key).agg(latest_row.alias("row")).select("row.*")

    def _present(self, df: DataFrame) -> DataFrame:
        return df.filter("_deleted IS NOT TRUE").select(self.schema.names)

    def _merged(
        self,
        folders: Sequence[_BucketFolder],
        row_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Merge unchanged base rows with the latest changes, applying ``row_filter`` to both."""
        base_rows = row_filter(
            self._present(
                self._scan([folder for folder in folders if not folder.is_change])
            )
        )
        if not (changes := [folder for folder in folders if folder.is_change]):
            return base_rows
        unchanged_rows = null_safe_join(
            base_rows, self._scan(changes).select(self.key), self.key, "left_anti"
        )
        return unchanged_rows.unionByName(
            row_filter(self._present(self._newest(self._scan(changes), changes)))
        )

    def _versions(self) -> list[_Version]:
        matches = [
            _VERSION_FOLDER_PATTERN.fullmatch(name)
            for name in self._files.names(self.path)
            if name[0].isdigit()
        ]
        if not all(matches):
            raise IncompleteInputError(
                f"{self.path} holds folders of another layout; build the table anew"
            )
        return [
            _Version(
                int(m[1]), f"{self.path}/{m[0]}", m[2], int(m[3]), m[4] and int(m[4])
            )
            for m in matches
        ]

    def _next_version(self, kind: str, batch: int | None = None) -> _Version:
        number = max((version.number for version in self._versions()), default=0) + 1
        name = f"{number:010d}-{kind}-of-{self.buckets}" + (
            "" if batch is None else f"-batch-{batch}"
        )
        return _Version(number, f"{self.path}/{name}", kind, self.buckets, batch)

    def _version_of(self, batch: int | None) -> _Version | None:
        if batch is None:
            return None
        return next(
            (
                v
                for v in self._versions()
                if v.batch == batch and self._files.is_finished(v.path)
            ),
            None,
        )

    def _parts(self, version: _Version) -> list[_BucketFolder]:
        """List the bucket folders of a committed version. They are immutable, so the listing is cached."""
        if version not in self._listings:
            names = [
                name
                for name in self._files.names(version.path)
                if name.startswith(_BUCKET_COLUMN)
            ]
            is_change = version.kind in (_CHANGES, _DIGEST)
            self._listings[version] = [
                _BucketFolder(int(n.split("=")[1]), f"{version.path}/{n}", is_change)
                for n in names
            ]
        return self._listings[version]

    def _live_parts(
        self, before_version: _Version | None = None
    ) -> list[_BucketFolder]:
        """List each bucket's live, committed folders, from the latest version back to its base."""
        live, resolved, compacted = [], set(), set()
        for version in reversed(self._versions()):
            if (
                before_version
                and version.number >= before_version.number
                or not self._files.is_finished(version.path)
            ):
                continue
            folders = self._parts(version)
            live += [
                f
                for f in folders
                if f.bucket not in resolved
                and not (f.is_change and f.bucket in compacted)
            ]
            if version.kind != _CHANGES:
                (compacted if version.kind == _DIGEST else resolved).update(
                    folder.bucket for folder in folders
                )
            if version.kind == _SNAPSHOT or len(resolved) == self.buckets:
                break
        return live


def _filter_by_buckets(
    folders: Sequence[_BucketFolder], buckets: Collection[int]
) -> list[_BucketFolder]:
    return [folder for folder in folders if folder.bucket in buckets]
