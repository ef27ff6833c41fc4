"""Versioned Parquet tables stored as immutable commit folders.

Plain Parquet has no atomic update: an overwrite deletes the table before writing, and rewrites all of it however
small the change. Here each write goes to a new folder ``<version>-<kind>-<attempt>`` and is committed only once
Spark writes the success marker. An interrupted job therefore leaves the last version intact, and write cost is
proportional to the changed rows. Concurrent writers are not supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaymill.operators.joins import Lookup, union_all
from assaymill.session import BROADCAST_BYTES, empty_dataframe
from assaymill.sources.filesystem import SUCCESS_MARKER_OPTIONS, SUCCESS_MARKER, glob

_SNAPSHOT = "snapshot"
_APPEND = "append"
_UPSERT = "upsert"
_COMMIT_FOLDER_GLOB = f"[0-9]*-{{{_SNAPSHOT},{_APPEND},{_UPSERT}}}-*"
# Estimated memory per key in a hash table.
_KEY_BYTES = 64


class _Commit(NamedTuple):
    version: int
    kind: str
    folder: str


class Changes(NamedTuple):
    """The rows for the changed keys, before and after the change."""

    removed: DataFrame
    added: DataFrame


class VersionedTable:
    """A table at ``path``. With ``keys``, which must not be null, it takes upserts; without, appends.

    Writes return their version. A write that names a version which already exists changes nothing, so a
    stream gets exactly-once output by using its batch ids as versions.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.columns = self._scan([]).columns

    def version(self) -> int:
        """Return the latest version, or -1 before the first write."""
        return max((commit.version for commit in self._commits()), default=-1)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest."""
        commits = self._live_commits(version)
        base_commits = [commit for commit in commits if commit.kind != _UPSERT]
        upserts = [commit for commit in commits if commit.kind == _UPSERT]
        if not upserts:
            return self._scan(base_commits)
        if not base_commits:
            return self._newest_rows(upserts)
        changed_keys = self._scan(upserts).select(*self.keys)
        unchanged_df = self._scan(base_commits).join(
            changed_keys.hint(self._join_strategy(upserts)), self.keys, "left_anti"
        )
        return self._newest_rows(upserts).unionByName(unchanged_df)

    def changes(self, since: int, until: int) -> Changes | None:
        """Return the changes in versions ``(since, until]``, or None unless all of those versions are upserts."""
        upserts = [
            commit
            for commit in self._commits()
            if since < commit.version <= until and commit.kind == _UPSERT
        ]
        if len(upserts) < until - since:
            return None
        return Changes(
            self.rows_for(self._scan(upserts), self.keys, since),
            self._newest_rows(upserts),
        )

    def rows_for(
        self, keys_df: DataFrame, keys: Sequence[str], version: int
    ) -> DataFrame:
        """Return the rows as of ``version`` that match ``keys_df`` on ``keys``.

        A range filter on the first key is pushed down to the scan. For keys that increase over time, such as
        sample IDs, Parquet statistics then allow most historical data to be skipped.
        """
        if not self._live_commits(version):
            return self._scan([])
        lookup = Lookup(
            keys_df.select(*keys).distinct(),
            keys,
            low=f"min({keys[0]})",
            high=f"max({keys[0]})",
        )
        in_range = F.col(keys[0]).between(
            F.lit(lookup.metrics["low"]), F.lit(lookup.metrics["high"])
        )
        return lookup.join(self.read(version).filter(in_range), "left_semi").select(
            *self.columns
        )

    def written_in(self, version: int) -> DataFrame:
        """Return the rows appended or upserted in ``version``."""
        commits = [
            commit for commit in self._commits(version) if commit.kind != _SNAPSHOT
        ]
        return (
            self._scan_changes(commits)
            .filter("_dropped IS NOT TRUE")
            .select(*self.columns)
        )

    def replace(self, df: DataFrame, version: int | None = None) -> int:
        """Replace the table's contents with ``df``."""
        return self._write(df.select(*self.columns), _SNAPSHOT, self._numbered(version))

    def append(self, df: DataFrame, version: int | None = None) -> int:
        if self.keys:
            raise ValueError(f"{self.path} has keys, so it takes upserts.")
        return self._write(df.select(*self.columns), _APPEND, self._numbered(version))

    def upsert(
        self, df: DataFrame, version: int | None = None, drop: DataFrame | None = None
    ) -> int:
        """Upsert ``df``, replacing all existing rows for its keys. Delete existing rows for the keys in ``drop``."""
        if not self.keys:
            raise ValueError(f"{self.path} has no keys, so it takes appends.")
        version = self._numbered(version)
        changes = df.selectExpr(*self.columns, "false AS _dropped")
        if drop is not None:
            changes = union_all(
                [changes, drop.selectExpr(*self.keys, "true AS _dropped")]
            )
        return self._write(
            changes.selectExpr("*", f"{version}L AS _version"), _UPSERT, version
        )

    def merge(self, df: DataFrame) -> int:
        """Upsert with automatic compaction, for batch jobs with read-heavy tables.

        Compacts once there are too many changed keys to broadcast, since every read would otherwise shuffle the table.
        """
        version = self.upsert(df)
        commits = self._live_commits(version)
        if (
            len(commits) > 1
            and self._join_strategy([c for c in commits if c.kind == _UPSERT])
            != "broadcast"
        ):
            self.compact()
        return version

    def compact(self) -> str | None:
        """Compact the latest version into one plain Parquet folder for faster reads, and return that folder."""
        commits = self._live_commits(None)
        if not commits:
            return None
        if commits[-1].kind != _SNAPSHOT:
            self._write(self.read(commits[-1].version), _SNAPSHOT, commits[-1].version)
        return self._live_commits(None)[0].folder

    def obsolete_folders(self, keep_from: int) -> list[str]:
        """Return the folders not needed by version ``keep_from`` or later, for an external retention job to delete."""
        live_folders = {commit.folder for commit in self._live_commits(keep_from)}
        attempts = map(_parse_folder, glob(self.spark, self.path, _COMMIT_FOLDER_GLOB))
        return [
            attempt.folder
            for attempt in attempts
            if attempt.version < keep_from and attempt.folder not in live_folders
        ]

    def _numbered(self, version: int | None) -> int:
        return self.version() + 1 if version is None else version

    def _write(self, df: DataFrame, kind: str, version: int) -> int:
        if any(commit.kind == kind for commit in self._commits(version)):
            # A replayed micro-batch must still be evaluated, or its stream would not commit its state.
            df.write.format("noop").mode("append").save()
        else:
            df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
                f"{self.path}/{version:010d}-{kind}-{uuid.uuid4().hex[:12]}"
            )
        return version

    def _commits(self, version: int | None = None) -> list[_Commit]:
        """List the completed commits in order, optionally filtered to one ``version``."""
        folder_glob = _COMMIT_FOLDER_GLOB if version is None else f"{version:010d}-*"
        markers = glob(self.spark, self.path, f"{folder_glob}/{SUCCESS_MARKER}")
        commits = [_parse_folder(marker.rpartition("/")[0]) for marker in markers]
        if len({(commit.version, commit.kind) for commit in commits}) < len(commits):
            raise RuntimeError(
                f"Two writers have stored the same version of {self.path}."
            )
        return commits

    def _live_commits(self, version: int | None) -> list[_Commit]:
        """Return the latest snapshot and all subsequent commits, as of ``version``."""
        commits = [
            commit
            for commit in self._commits()
            if version is None or commit.version <= version
        ]
        snapshots = [commit for commit in commits if commit.kind == _SNAPSHOT]
        if not snapshots:
            return commits
        return [
            snapshots[-1],
            *(commit for commit in commits if commit.version > snapshots[-1].version),
        ]

    def _newest_rows(self, upserts: Sequence[_Commit]) -> DataFrame:
        """Return each key's rows from its latest commit in ``upserts``, excluding tombstones."""
        changes = self._scan_changes(upserts)
        if len(upserts) > 1:
            latest_versions = changes.groupBy(*self.keys).agg(
                F.max("_version").alias("_version")
            )
            changes = changes.join(
                latest_versions.hint(self._join_strategy(upserts)),
                [*self.keys, "_version"],
                "left_semi",
            )
        return changes.filter("NOT _dropped").select(*self.columns)

    def _join_strategy(self, upserts: Sequence[_Commit]) -> str:
        """Choose a broadcast join if the upserted keys fit, otherwise sort-merge. Counts come from Parquet footers."""
        return (
            "broadcast"
            if self._scan(upserts).count() * _KEY_BYTES
            <= BROADCAST_BYTES.of(self.spark)
            else "merge"
        )

    def _scan(self, commits: Sequence[_Commit], schema: str | None = None) -> DataFrame:
        if not commits:
            return empty_dataframe(self.spark, schema or self.schema)
        return self.spark.read.schema(schema or self.schema).parquet(
            *(commit.folder for commit in commits)
        )

    def _scan_changes(self, commits: Sequence[_Commit]) -> DataFrame:
        return self._scan(commits, f"{self.schema}, _dropped boolean, _version bigint")


def _parse_folder(folder: str) -> _Commit:
    version, kind, _attempt = folder.rpartition("/")[2].split("-")
    return _Commit(int(version), kind, folder)
