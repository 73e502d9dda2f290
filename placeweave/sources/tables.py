"""Parquet tables with atomic commits, for jobs that update their output.

Each commit writes its own directory, followed by a commit marker. Readers see only directories with
a marker, so an interrupted write leaves the table unchanged, and retrying a commit with the same
label is a no-op. A table supports only one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from itertools import count, takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, concat, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from placeweave.operators.skew import HotKeys, anti_join, semi_join
from placeweave.session import choose_partition_count
from placeweave.sources import files

MIN_BUCKETS = 16

_COMMIT_MARKER = "_committed"
_MERGED = "merged"


class _Step(NamedTuple):
    number: int
    kind: str
    label: str
    folder: str

    @property
    def merges(self) -> int:
        return int(self.kind.partition(_MERGED)[2] or 0)


class _Table:
    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self._known: list[_Step] = []

    def labels(self) -> list[str]:
        """Return the labels of completed commits, oldest first."""
        return [commit.label for commit in self._steps() if commit.label]

    def _steps(self, before: str | None = None) -> list[_Step]:
        """Return the commit history, listing all markers once and then probing only for the next."""
        while new_commits := self._marked(
            f"{self._known[-1].number + 1:010d}-*" if self._known else "*"
        ):
            self._known = sorted({*self._known, *new_commits})
        return list(takewhile(lambda commit: commit.label != before, self._known))

    def _marked(self, pattern: str) -> list[_Step]:
        commits = []
        for marker in files.matching(
            self.spark, files.join(self.path, pattern, _COMMIT_MARKER)
        ):
            folder = marker.rpartition("/")[0]
            number, kind, label = folder.rpartition("/")[2].split("-", 2)
            commits.append(_Step(int(number), kind, label, folder))
        return commits

    def _commit(
        self, rows: DataFrame, kind: str, label: str | None, *partition_cols: str
    ) -> None:
        commits = self._steps()
        if label and any(commit.label == label for commit in commits):
            return
        number = commits[-1].number + 1 if commits else 0
        name = f"{number:010d}-{kind}-{uuid.uuid4().hex if label is None else label}"
        folder = files.join(self.path, name)
        writer = rows.withColumn("_step", lit(number)).write.partitionBy(
            *partition_cols
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            folder
        )
        files.write_note(self.spark, files.join(folder, _COMMIT_MARKER), {})

    def _scan(self, commits: Sequence[_Step]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, _step int, _removed boolean")
        rows = reader.parquet(
            *(commit.folder for commit in commits), recursiveFileLookup=True
        )
        return rows if commits else rows.limit(0)


class AppendTable(_Table):
    """An append-only table with tiered compaction.

    Every ``merge_every`` commits at one level are compacted into a single commit at the next.
    Read and write amplification grow logarithmically with the number of commits.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, merge_every: int = 32
    ) -> None:
        if merge_every < 2:
            raise ValueError(f"a merge takes two steps at least: {merge_every}")
        super().__init__(spark, path, schema)
        self.merge_every = merge_every

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append rows, unless a commit with this label already exists."""
        self._commit(rows.select(*self.columns), "rows", label)
        for level in count():
            to_compact = [
                commit for commit in self._current(None) if commit.merges <= level
            ]
            if len(to_compact) < self.merge_every:
                return
            compacted = self._scan(to_compact).select(*self.columns).hint("rebalance")
            self._commit(compacted, f"{_MERGED}{level + 1}", label="")

    def read(self, before: str | None = None) -> DataFrame:
        """Read all rows, or only those written before the commit labelled ``before``."""
        return self._scan(self._current(before)).select(*self.columns)

    def _current(self, before: str | None) -> list[_Step]:
        """Return the active commits. A compaction supersedes all earlier lower-level commits."""
        active = []
        for commit in self._steps(before):
            active = [
                *(earlier for earlier in active if earlier.merges >= commit.merges),
                commit,
            ]
        return active


class KeyedTable(_Table):
    """A merge-on-read table in which a commit replaces or deletes all rows for the given keys.

    Each upsert stores only its own rows, which are merged with the latest snapshot on read. After
    ``max_upserts`` upserts, a new snapshot is written. If ``bucket_by`` is set, snapshots are
    partitioned by the hash of those columns, so that selective reads open only a few files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        max_upserts: int = 50,
        *,
        bucket_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.max_upserts = max_upserts
        self.bucket_by = list(bucket_by)
        self._last_read: tuple[list[_Step], HotKeys] = [], {}

    def replace(self, rows: DataFrame, label: str | None = None) -> None:
        """Overwrite the table with ``rows``. This is the only way to add rows with a null key."""
        rows = rows.select(*self.columns)
        if self.bucket_by:
            rows = rows.withColumn(
                "bucket", self._bucket(max(choose_partition_count(rows), MIN_BUCKETS))
            )
            self._commit(rows.hint("rebalance", "bucket"), "snapshot", label, "bucket")
        else:
            self._commit(rows, "snapshot", label)

    def upsert(
        self,
        rows: DataFrame,
        label: str | None = None,
        *,
        remove: DataFrame | None = None,
    ) -> None:
        """Replace all rows for the keys in ``rows``, and delete those for the keys in ``remove``."""
        rows = rows.select(*self.columns)
        if remove is not None:
            tombstones = remove.select(*self.keys, lit(True).alias("_removed"))
            rows = rows.unionByName(tombstones, allowMissingColumns=True)
        self._commit(rows, "upsert", label)
        if len(self._current(None)[1]) >= self.max_upserts:
            self.replace(self.read(), label="")

    def read(
        self,
        before: str | None = None,
        *,
        only: DataFrame | None = None,
        keep: Callable[..., DataFrame] | None = None,
    ) -> DataFrame:
        """Read the current table, or its state before the commit labelled ``before``.

        ``only`` filters on the ``bucket_by`` columns, or on the keys if the table is not bucketed.
        If a finer filter is passed as ``keep``, ``only`` is used just for bucket pruning.
        ``keep`` takes a DataFrame and, like :func:`semi_join`, its ``hot_keys``.
        """
        snapshot, upserts = self._current(before)
        filter_cols = self.bucket_by or self.keys

        def filter_rows(rows: DataFrame, hot_keys: HotKeys | None = None) -> DataFrame:
            if keep is not None:
                return keep(rows, hot_keys=hot_keys)
            return (
                rows
                if only is None
                else semi_join(rows, only, filter_cols, hot_keys=hot_keys)
            )

        if only is not None and snapshot:
            snapshot = self._buckets_with(only, *snapshot)
        snapshot_rows = self._scan(snapshot)
        hot_keys = self._hot_keys_of(snapshot)
        rows = filter_rows(snapshot_rows, hot_keys)
        if upserts:
            # When filtering on non-key columns, a key's updated rows may no longer match.
            defer_filter = filter_cols != self.keys
            updates = (
                self._scan(upserts)
                if defer_filter
                else filter_rows(self._scan(upserts))
            )
            rows = anti_join(
                rows, updates, self.keys, drawn_from=snapshot_rows, hot_keys=hot_keys
            )
            if len(upserts) > 1:
                latest_commits = updates.groupBy(*self.keys).agg(
                    F.max("_step").alias("_step")
                )
                updates = updates.join(
                    latest_commits, [*self.keys, "_step"], "left_semi"
                )
            updates = updates.filter("_removed IS NULL")
            rows = rows.unionByName(filter_rows(updates) if defer_filter else updates)
        return rows.select(*self.columns)

    def superseded_files(self) -> list[str]:
        """Return globs of data files that only older versions need, for a retention job to expire.

        Their commit markers must be kept, since they record which commits have been applied.
        """
        snapshot, upserts = self._current(None)
        superseded = (
            commit for commit in self._steps() if commit not in snapshot + upserts
        )
        glob_by_kind = {"snapshot": "bucket=*/*.parquet"} if self.bucket_by else {}
        return [
            files.join(commit.folder, glob_by_kind.get(commit.kind, "*.parquet"))
            for commit in superseded
        ]

    def _bucket(self, num_buckets: int) -> Column:
        """Return an expression for a row's bucket name, such as ``3of16``."""
        fields = StructType.fromDDL(self.schema)
        typed_cols = (col(name).cast(fields[name].dataType) for name in self.bucket_by)
        return concat(
            pmod(xxhash64(*typed_cols), lit(num_buckets)), lit(f"of{num_buckets}")
        )

    def _buckets_with(self, values: DataFrame, snapshot: _Step) -> list[_Step]:
        """Prune a snapshot to the buckets that could contain the given values."""
        folders = files.matching(self.spark, files.join(snapshot.folder, "bucket=*"))
        if not folders:
            return [snapshot]
        bucket = self._bucket(int(folders[0].rpartition("of")[2]))
        target_buckets = set(values.select(collect_set(bucket)).first()[0])
        matching_folders = [
            folder for folder in folders if folder.rpartition("=")[2] in target_buckets
        ]
        if matching_folders == folders:
            return [snapshot]
        return [snapshot._replace(folder=folder) for folder in matching_folders]

    def _hot_keys_of(self, partitions: list[_Step]) -> HotKeys:
        """Return the hot-key cache, shared by consecutive reads of the same immutable partitions."""
        cached_partitions, hot_keys = self._last_read
        if partitions != cached_partitions:
            hot_keys = {}
            self._last_read = partitions, hot_keys
        return hot_keys

    def _current(self, before: str | None) -> tuple[list[_Step], list[_Step]]:
        """Return the latest snapshot, if any, and the upserts committed after it."""
        snapshot, upserts = [], []
        for commit in self._steps(before):
            if commit.kind == "snapshot":
                snapshot, upserts = [commit], []
            else:
                upserts.append(commit)
        return snapshot, upserts
