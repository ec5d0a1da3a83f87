"""Atomic replace, append and upsert on plain Parquet, for one writer at a time.

Each write goes to a new directory under ``data/`` and is committed by an empty marker file in
``commits/`` that references it. Nothing is overwritten, so a failed write leaves the table
unchanged, and a concurrent reader keeps seeing the version it started with.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from io import BytesIO

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from recallhouse.operators.key_set import KeySet
from recallhouse.operators.keyed import get_latest_records
from recallhouse.operators.skew import join_with_group_sizes
from recallhouse.schemas import Schema, to_ddl
from recallhouse.storage.paths import NewFolder, SharedPath
from recallhouse.storage.scratch import write_and_count, materialize, write_and_reread

_log = logging.getLogger(__name__)

SNAPSHOT = "snapshot"  # the whole table
ADDITIONS = "additions"  # rows whose keys are known to be new
CHANGES = "changes"  # rows that may replace existing ones
COMPACTED = "folded"  # compacted changes that supersede all commits since the snapshot

# Stored with every row: the version of the commit that wrote it.
_VERSION_COLUMN = "_version"

# IDs and timestamps are close in value, so they benefit from Parquet v2 delta encoding.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

# Compaction thresholds: total active commits, and commits since merge-on-read became necessary.
_MAX_WRITES = 100
_MAX_MERGE_WRITES = 8

# The snapshot is not rewritten while later commits hold less than this fraction of its row count.
_REWRITE_RATIO = 0.25

# Directories written by this run, keyed by name. Only these may be deleted.
_OWN_FOLDERS: dict[str, NewFolder] = {}


@dataclass(frozen=True)
class Commit:
    """Metadata for one write. ``label`` is set by the writer and defaults to a unique value."""

    version: int
    kind: str
    rows: int
    folder: str
    label: str

    @classmethod
    def from_marker(cls, marker: str) -> "Commit":
        version, kind, row_count, folder, label = marker.split(".", 4)
        return cls(int(version), kind, int(row_count), folder, label)

    @property
    def merges(self) -> bool:
        return self.kind in (CHANGES, COMPACTED)

    @property
    def marker(self) -> str:
        return f"{self.version:010d}.{self.kind}.{self.rows}.{self.folder}.{self.label}"


class Table:
    """A merge-on-read table with a declared schema and one row per ``key``.

    An upsert writes only its own batch, which is merged at read time. For duplicate keys, the row
    with the highest ``precedence`` values is kept, and ties go to the latest write.
    ``derived`` maps computed columns to SQL expressions over the other columns; they are not stored.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: Schema,
        key: Sequence[str],
        precedence: Sequence[str] = (),
        derived: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.location = location
        self.schema = schema
        self.key = list(key)
        self.precedence = list(precedence)
        self.derived = dict(derived or {})

    def selection(self, columns: Schema) -> list[str]:
        """Return SQL expressions that select or derive ``columns`` from the data files."""
        return [
            f"{self.derived.get(name, f'`{name}`')} AS `{name}`" for name in columns
        ]

    def _in_files(self, columns: Schema) -> Schema:
        return {
            name: data_type
            for name, data_type in columns.items()
            if name not in self.derived
        }

    def _history(self) -> list[Commit]:
        markers = SharedPath(self.spark, f"{self.location}/commits").children()
        return [Commit.from_marker(marker) for marker in markers]

    def commits(self) -> list[Commit]:
        """Return the active published commits, starting from the latest snapshot."""
        return _get_active_commits(self._history())

    def unused_folders(self, retention: timedelta = timedelta()) -> list[str]:
        """Return the data directories of commits superseded more than ``retention`` ago."""
        cutoff = datetime.now(timezone.utc) - retention
        history = self._history()
        markers = (
            SharedPath(self.spark, f"{self.location}/commits/{c.marker}")
            for c in history
        )
        old_commits = [
            commit
            for commit, marker in zip(history, markers)
            if marker.modified() <= cutoff
        ]
        superseded = {
            commit.folder
            for commit in set(old_commits) - set(_get_active_commits(old_commits))
        }
        folders = SharedPath(self.spark, f"{self.location}/data").children()
        return [
            f"{self.location}/data/{folder}"
            for folder in folders
            if folder in superseded
        ]

    def free(self, retention: timedelta) -> list[str]:
        """Delete the ``unused_folders`` written by this run and return those from earlier runs."""
        remaining = []
        for location in self.unused_folders(retention):
            if owned_folder := _OWN_FOLDERS.pop(location.rpartition("/")[2], None):
                owned_folder.remove()
            else:
                remaining.append(location)
        return remaining

    def count(self) -> int:
        """Return the row count. Runs a Spark job only if commits need to be merged."""
        commits = self.commits()
        return (
            self.read().count()
            if any(c.merges for c in commits)
            else _row_count(commits)
        )

    def count_unmerged(self) -> int:
        """Return the row count of a ``scan`` of all ``commits`` without running a Spark job."""
        return _row_count(self.commits())

    def label(self) -> str | None:
        """Return the label of the latest commit, or None if the table is empty."""
        commits = self.commits()
        return commits[-1].label if _row_count(commits) else None

    def read(self, including: Commit | None = None) -> DataFrame:
        """Read the current rows, optionally including a staged commit as if it were published."""
        return self._merge(
            _get_active_commits(self.commits() + ([including] if including else []))
        )

    def _merge(self, commits: Sequence[Commit]) -> DataFrame:
        upserts = [commit for commit in commits if commit.merges]
        if not upserts:
            return self.scan(commits)
        versioned_schema = {**self.schema, _VERSION_COLUMN: "int"}
        base_df = self._scan(
            [commit for commit in commits if not commit.merges], versioned_schema
        )
        candidates_df = self._scan(upserts, versioned_schema)
        changed_keys = KeySet(candidates_df.select(self.key), _row_count(upserts))
        _, unchanged_df = changed_keys.split(base_df)
        if self.precedence:
            # Rows with all-null precedence never outrank a later row, so their files are skipped.
            with_precedence_df = base_df.where(
                " OR ".join(f"{column} IS NOT NULL" for column in self.precedence)
            )
            candidates_df = candidates_df.unionByName(
                changed_keys.split(with_precedence_df)[0]
            )
        if self.precedence or len(upserts) > 1:
            candidates_df = get_latest_records(
                candidates_df, self.key, [*self.precedence, _VERSION_COLUMN]
            )
        return unchanged_df.unionByName(candidates_df).select(*self.schema)

    def scan(self, commits: Sequence[Commit]) -> DataFrame:
        """Read ``commits`` without merging, so a key appears once per commit that contains it."""
        return self._scan(commits, self.schema)

    def _scan(self, commits: Sequence[Commit], schema: Schema) -> DataFrame:
        paths = [
            f"{self.location}/data/{commit.folder}" for commit in commits if commit.rows
        ]
        if paths:
            df = self.spark.read.schema(to_ddl(self._in_files(schema))).parquet(*paths)
            return df.selectExpr(*self.selection(schema)) if self.derived else df
        null_exprs = [
            f"cast(NULL AS {data_type}) AS `{name}`"
            for name, data_type in schema.items()
        ]
        return self.spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")

    def stage(self, df: DataFrame, kind: str, label: str | None = None) -> Commit:
        """Write ``df`` without making it visible to readers. It must have one row per key."""
        commits = self.commits()
        version = _next_version(commits)
        folder = NewFolder(self.spark, f"{self.location}/data")
        versioned_df = df.select(
            *self._in_files(self.schema), F.lit(version).alias(_VERSION_COLUMN)
        )
        _, count = write_and_count(
            write_and_reread, versioned_df, folder.location, **PARQUET_OPTIONS
        )
        _OWN_FOLDERS[folder.name] = folder
        if count and not _row_count(commits):
            kind = SNAPSHOT
        return Commit(version, kind, count, folder.name, label or folder.name)

    def publish(self, commit: Commit) -> None:
        """Make a staged commit visible to readers. An empty non-snapshot commit is a no-op."""
        if commit.version != _next_version(self.commits()):
            raise RuntimeError(f"{self.location} was changed by another writer")
        if commit.rows or commit.kind == SNAPSHOT:
            SharedPath(self.spark, f"{self.location}/commits/{commit.marker}").write()
            _log.info(
                "%s: stored %d rows as %s", self.location, commit.rows, commit.kind
            )

    def create(self) -> None:
        """Create an empty table with the declared schema if none exists. Runs no Spark job."""
        if not self.commits():
            folder = NewFolder(self.spark, f"{self.location}/data")
            buffer = BytesIO()
            pq.write_table(to_arrow_schema(self.scan([]).schema).empty_table(), buffer)
            SharedPath(self.spark, f"{folder.location}/empty.parquet").write(
                buffer.getvalue()
            )
            _OWN_FOLDERS[folder.name] = folder
            self.publish(Commit(1, SNAPSHOT, 0, folder.name, folder.name))

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        self.publish(self.stage(df, SNAPSHOT, label))

    def upsert(self, df: DataFrame, reduced: bool = False) -> None:
        """Insert or update rows. Set ``reduced`` to avoid a shuffle if keys are already unique.

        Otherwise rows are deduplicated by highest ``precedence``, with JSON text as the tiebreaker.
        """
        if not reduced:
            order_by = [*self.precedence, "to_json(struct(*))"]
            df = get_latest_records(df.select(*self.schema), self.key, order_by)
        self.publish(self.stage(df, CHANGES))

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append rows with new keys. Retrying the latest write with its label is idempotent."""
        commit = self.stage(df, ADDITIONS, label)
        if commit.label != self.label():
            self.publish(commit)

    def compact_if_due(self) -> None:
        """Compact commits once their number slows reads, at a cost proportional to their size."""
        commits = self.commits()
        merge_depth = max(
            (len(commits) - i for i, c in enumerate(commits) if c.merges), default=0
        )
        if len(commits) < _MAX_WRITES and merge_depth < _MAX_MERGE_WRITES:
            return
        keep_snapshot = (
            merge_depth and _row_count(commits[1:]) < _REWRITE_RATIO * commits[0].rows
        )
        df, kind = (
            (self._merge(commits[1:]), COMPACTED)
            if keep_snapshot
            else (self.read(), SNAPSHOT)
        )
        sorted_df = df.repartitionByRange(*self.key).sortWithinPartitions(*self.key)
        self.publish(self.stage(sorted_df, kind, self.label()))


class GroupedTable(Table):
    """A table whose upserts replace all existing rows of each ``group`` present in the batch.

    Reads resolve the latest commit for each group and avoid shuffling nearly all rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: Schema,
        key: Sequence[str],
        group: Sequence[str],
        derived: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, location, schema, key, derived=derived)
        self.group = list(group)

    def _merge(self, commits: Sequence[Commit]) -> DataFrame:
        if not any(commit.merges for commit in commits):
            return self.scan(commits)
        versioned_schema = {**self.schema, _VERSION_COLUMN: "int"}
        version_key = [*self.group, _VERSION_COLUMN]
        version_window = Window.partitionBy(self.group).orderBy(_VERSION_COLUMN)

        def count_group_rows(subset: Sequence[Commit]) -> DataFrame:
            return (
                self._scan(subset, versioned_schema)
                .groupBy(version_key)
                .agg(F.count("*").alias("_rows"))
            )

        # The later commits are enough to identify stale rows: each version of a group supersedes
        # the previous one, and the earliest supersedes that group's rows in the first commit.
        previous_version = F.lag(_VERSION_COLUMN, default=commits[0].version).over(
            version_window
        )
        later_versions_df = materialize(
            count_group_rows(commits[1:]).withColumn("_replaces", previous_version)
        )
        stale_keys = KeySet(
            later_versions_df.selectExpr(*self.group, f"_replaces AS {_VERSION_COLUMN}")
        )
        maybe_stale_df, current_df = stale_keys.sift(
            self._scan(commits, versioned_schema)
        )
        if stale_keys.is_small:
            return current_df.select(*self.schema)
        versions_df = count_group_rows(commits[:1]).unionByName(
            later_versions_df.drop("_replaces")
        )
        is_latest = F.lead(_VERSION_COLUMN).over(version_window).isNull()
        current_versions_df = materialize(
            versions_df.withColumn("_newest", is_latest).where("_newest")
        )
        maybe_stale_df, _ = KeySet(current_versions_df.select(version_key)).sift(
            maybe_stale_df
        )
        verified_df = join_with_group_sizes(
            maybe_stale_df, current_versions_df, version_key, "_rows"
        )
        return current_df.select(*self.schema).union(verified_df.select(*self.schema))


def _get_active_commits(history: Sequence[Commit]) -> list[Commit]:
    """Return the commits that have not been superseded by a later one."""
    commits = []
    for commit in history:
        del commits[{SNAPSHOT: 0, COMPACTED: 1}.get(commit.kind, len(commits)) :]
        commits.append(commit)
    return commits


def _row_count(commits: Sequence[Commit]) -> int:
    return sum(commit.rows for commit in commits)


def _next_version(commits: Sequence[Commit]) -> int:
    return commits[-1].version + 1 if commits else 1
