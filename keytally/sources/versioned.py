"""A versioned, merge-on-read Parquet table whose write cost scales with the size of the change."""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.types import StructType

from keytally.sources.commits import CommitStore, get_marker_path
from keytally.sources.storage import escape_glob

CHANGES = "changes"
SNAPSHOT = "snapshot"

AntiJoin = Callable[[DataFrame, DataFrame, list[str]], DataFrame]


def _default_anti_join(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    return rows.join(keys, on, "left_anti")


class _Segment(NamedTuple):
    version: int
    kind: str
    folder: str


class VersionedTable:
    """A table of numbered versions, each a full snapshot or a delta from the previous version.

    With a `key`, changed rows replace all earlier rows with that key; without one they are appended.
    Each version is written at most once, so retrying a write is idempotent. A keyed table is compacted
    into a new snapshot after `compact_after` versions to keep reads cheap. `anti_join` is the function
    that removes rows from the snapshot when their key has changed since.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        key: Sequence[str] = (),
        compact_after: int = 16,
        anti_join: AntiJoin = _default_anti_join,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self.key = list(key)
        self.compact_after = compact_after
        self._anti_join = anti_join
        self._commits = CommitStore(spark, root)

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 if the table has never been written."""
        return max((segment.version for segment in self._pieces()), default=-1)

    def replace(self, rows: DataFrame, version: int) -> None:
        """Write `rows` as the full snapshot of a version."""
        self._write(rows, version, SNAPSHOT)

    def change(self, rows: DataFrame, version: int) -> None:
        """Write a version by upserting `rows`, or by appending them if the table has no key."""
        self._write(rows, version, CHANGES)
        if self.key and len(self._live_pieces(version)) > self.compact_after:
            self.replace(self.read(version), version)

    def changes(self, version: int) -> DataFrame:
        """Return the rows that were passed to `change` for a version."""
        return self._load(
            [s for s in self._pieces() if (s.version, s.kind) == (version, CHANGES)]
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of a version (default: latest). It is empty before its first version."""
        segments = self._live_pieces(version)
        if not self.key or len(segments) < 2:
            return self._load(segments)
        base, *deltas = segments
        changes_df = self._load_numbered(deltas)
        latest_versions_df = changes_df.groupBy(*self.key).agg(
            F.max("_version").alias("_version")
        )
        if len(deltas) > 1:
            changes_df = changes_df.join(
                latest_versions_df, [*self.key, "_version"], "left_semi"
            )
        unchanged_df = self._anti_join(self._load([base]), latest_versions_df, self.key)
        return unchanged_df.unionByName(changes_df.drop("_version")).select(
            *self.schema.names
        )

    def lookup(self, keys: DataFrame, version: int) -> DataFrame:
        """Return the rows for `keys` as of a version. Intended for tables with few rows per key."""
        segments = self._live_pieces(version)
        if len(segments) < 2:
            return self._load(segments).join(keys, self.key, "left_semi")
        version_rank = rank().over(
            Window.partitionBy(*self.key).orderBy(desc("_version"))
        )
        matched_df = (
            self._load_numbered(segments)
            .join(keys, self.key, "left_semi")
            .withColumn("_age", version_rank)
        )
        return matched_df.filter(col("_age") == 1).select(*self.schema.names)

    def history(self) -> DataFrame:
        """Return the current rows plus those superseded since the last snapshot, without a join."""
        return self._load(self._live_pieces(None))

    def superseded(self) -> list[str]:
        """Return the paths that only old versions need. The caller is responsible for deleting them.

        The version before the latest stays readable, because a restarted job may still need it.
        """
        live_segments = self._live_pieces(self.latest_version() - 1)
        obsolete_dirs = [
            segment.folder
            for segment in self._pieces()
            if live_segments and segment < live_segments[0]
        ]
        return [
            path
            for segment_dir in obsolete_dirs
            for path in (get_marker_path(segment_dir), segment_dir)
        ]

    def _write(self, rows: DataFrame, version: int, kind: str) -> None:
        writer = rows.select(*self.schema.names).write
        self._commits.write_once(f"{version:010d}-{kind}", writer.parquet)

    def _pieces(self) -> list[_Segment]:
        parsed_commits = (
            (name.split("-"), path) for name, path in self._commits.finished().items()
        )
        return sorted(
            _Segment(int(version), kind, path)
            for (version, kind), path in parsed_commits
        )

    def _live_pieces(self, version: int | None) -> list[_Segment]:
        segments = [
            s for s in self._pieces() if version is None or s.version <= version
        ]
        snapshot_indices = [
            i for i, segment in enumerate(segments) if segment.kind == SNAPSHOT
        ]
        return segments[max(snapshot_indices, default=0) :]

    def _load_numbered(self, segments: Sequence[_Segment]) -> DataFrame:
        versioned_dfs = (
            self._load([s]).withColumn("_version", lit(s.version)) for s in segments
        )
        return reduce(DataFrame.union, versioned_dfs)

    def _load(self, segments: Sequence[_Segment]) -> DataFrame:
        if not segments:
            null_cols = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return self.spark.range(1).select(*null_cols).limit(0)
        return self.spark.read.schema(self.schema).parquet(
            *(escape_glob(s.folder) for s in segments)
        )
