"""Versioned Parquet tables with atomic commits.

Each write goes to a new `version=<n>` directory and is then recorded in the commit log. Readers see
only committed versions, so an interrupted job never exposes partial data, and a job can read the
table it is writing to. A table supports only one writer at a time.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterhouse.errors import MissingInputError
from meterhouse.functions.clock import MINUTE, period_number, utc_day
from meterhouse.operators.joins import skew_join
from meterhouse.operators.sieve import semi_join_keys, anti_join_keys
from meterhouse.sources.folders import Folder, TemporaryFolder
from meterhouse.sources.periods import DAY_COLUMN, MINUTE_COLUMN, PartitionFilter
from meterhouse.sources.sizing import SCAN_BYTES, bounded_tasks

# Tombstone flag: upserting a row with this column set to true deletes its key from the table.
DELETED_COLUMN = "is_deleted"

_VERSION_COLUMN = "version"
_COMMIT_LOG = "_published"
# Match the row group size to the scan size, since files can only be split at row group boundaries.
_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": SCAN_BYTES}

# Column names reserved for internal table metadata.
RESERVED_COLUMNS = (DELETED_COLUMN, _VERSION_COLUMN, DAY_COLUMN, MINUTE_COLUMN)


class Commit(NamedTuple):
    """A committed write: its version, operation (replace, compact, append or upsert) and label."""

    version: int
    kind: str
    label: str

    @property
    def note_name(self) -> str:
        """The file name of this commit's log entry."""
        return f"{self.version:010d}+{self.kind}+{self.label}"


class FileGroup(NamedTuple):
    """One version's files in a `day` partition (empty if unpartitioned). `tier` is their compaction level."""

    version: int
    day: str
    tier: int = 0


class Table:
    """A versioned Parquet table.

    Use `upsert` for tables with a `key` and `append` for tables without one. `day_of` names the
    timestamp column whose UTC date partitions the files. Rows are repartitioned by day and sorted
    by minute before writing, unless the caller passes `in_time_order` to mark them as already sorted.

    A write can carry a `label`, such as a micro-batch ID. An append or upsert that repeats the
    latest label writes nothing, which makes replays after a failure idempotent.
    `on_publish` is called after every commit.
    """

    def __init__(
        self,
        folder: Folder,
        key: Sequence[str] = (),
        day_of: str | None = None,
        on_publish: Callable[["Table"], None] = lambda _table: None,
    ):
        self.folder = folder
        self.key = list(key)
        self.day_of = day_of
        self._on_publish = on_publish

    def as_written(self) -> "Table":
        """Return this existing table with the key and partitioning from its latest commit."""
        metadata = self._note(self.live_writes()[-1])
        return Table(self.folder, metadata["key"], metadata["day_of"], self._on_publish)

    def writes(self) -> list[Commit]:
        """Return all commits, oldest first."""
        entries = (
            name.split("+", 2)
            for name in (self.folder / _COMMIT_LOG).names()
            if not name.startswith(".")
        )
        return [Commit(int(version), kind, label) for version, kind, label in entries]

    def live_writes(self) -> list[Commit]:
        """Return the current snapshot's commits: the last replace or compaction and all later ones."""
        return self._writes_since("replace", "compact")

    def load(self) -> Commit:
        """Return the base commit: the last replace, or else the first commit. Compaction doesn't change it."""
        return self._writes_since("replace")[0]

    def parts(self) -> list[FileGroup]:
        """Return the file groups in the current snapshot, oldest first."""
        return [
            FileGroup(*group) for group in self._note(self.live_writes()[-1])["parts"]
        ]

    def latest_label(self) -> str | None:
        """Return the label of the latest labelled commit, if any."""
        commit = self._latest_labelled()
        return commit.label if commit else None

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self.writes())

    def replace(
        self, df: DataFrame, label: str = "", *, in_time_order: bool = False
    ) -> DataFrame:
        """Overwrite the table with `df` and return the written rows."""
        return self._write(df, "replace", label, in_time_order)

    def adopt(self, temp_folder: TemporaryFolder, name: str, schema: StructType) -> str:
        """Overwrite the table with already written Parquet files, read with `schema`, and return their new path."""
        commit = Commit(self._next_version(), "replace", "")
        temp_folder.hand_over(
            name, Folder(self.folder.spark, self.path_of(commit.version))
        )
        self._publish(commit, schema, self._parts_of(commit.version))
        return self.path_of(commit.version)

    def append(
        self, df: DataFrame, label: str = "", *, in_time_order: bool = False
    ) -> DataFrame:
        """Append `df` and return the written rows."""
        if self.key:
            raise ValueError(f"{self.folder.path} has a key and takes upserts")
        return self._write(df, "append", label, in_time_order)

    def upsert(
        self,
        df: DataFrame,
        label: str = "",
        *,
        instead_of: DataFrame | None = None,
        in_time_order: bool = False,
    ) -> DataFrame:
        """Upsert `df`, replacing all existing rows with a matching key, and return the written rows.

        Keys in `df` must be unique. Existing rows passed as `instead_of` are deleted unless their
        key is also in `df`. Only the changes are written, so the cost is independent of table size.
        """
        if not self.key:
            raise ValueError(f"{self.folder.path} has no key to upsert by")
        if instead_of is not None:
            tombstones = instead_of.select(*self.key, F.lit(True).alias(DELETED_COLUMN))
            df = self._first_per_key(
                df.unionByName(tombstones, allowMissingColumns=True),
                F.asc_nulls_first(DELETED_COLUMN),
            )
        elif DELETED_COLUMN not in df.columns:
            df = df.withColumn(DELETED_COLUMN, F.lit(False))
        return _drop_tombstones(self._write(df, "upsert", label, in_time_order))

    def read(
        self,
        partition_filter: PartitionFilter | None = None,
        *,
        keys: DataFrame | None = None,
        with_deleted: bool = False,
    ) -> DataFrame:
        """Read the current snapshot.

        `partition_filter` prunes the scan to the files for the given periods. `keys` filters on a
        subset of the key columns and is applied before row versions are compared.
        """
        groups = [
            group
            for group in self.parts()
            if partition_filter is None or group.day in partition_filter.days
        ]
        # Upserts in other partitions can supersede the selected rows, unless the timestamp is part of the key.
        predicate = partition_filter.condition() if partition_filter else F.lit(True)
        delta_args = (
            (groups, predicate)
            if self.day_of in self.key or not self.key
            else (self.parts(), F.lit(True))
        )
        df = (
            self._merged(groups, *delta_args, keys)
            .where(predicate)
            .drop(_VERSION_COLUMN, DAY_COLUMN, MINUTE_COLUMN)
        )
        return df if with_deleted else _drop_tombstones(df)

    def read_writes(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the rows written by commits of the same kind, including rows that were later superseded."""
        df = self._scan(
            [FileGroup(commit.version, "") for commit in commits], commits[-1]
        )
        return df.drop(_VERSION_COLUMN, DAY_COLUMN, MINUTE_COLUMN)

    def compact(self) -> None:
        """Compact all appends and upserts into one version so that reads need no merge."""
        if [commit.kind for commit in self.live_writes()] not in (
            ["replace"],
            ["compact"],
        ):
            self.retain(self.read(with_deleted=True))

    def retain(self, df: DataFrame, *, in_time_order: bool = False) -> None:
        """Compact the table to the subset `df`, keeping the base commit and labels so incremental jobs can resume."""
        self._write(df, "compact", "", in_time_order)

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by day and sort by minute for `in_time_order`. Columns derived afterwards avoid the shuffle."""
        rebalanced = df.withColumn(DAY_COLUMN, utc_day(self.day_of)).hint(
            "rebalance", DAY_COLUMN
        )
        return rebalanced.sortWithinPartitions(period_number(self.day_of, MINUTE)).drop(
            DAY_COLUMN
        )

    def path_of(self, version: int) -> str:
        """Return the path of a version's plain Parquet directory."""
        return f"{self.folder.path}/{_VERSION_COLUMN}={version}"

    def superseded_folders(self) -> list[str]:
        """List directories that readers no longer need. Deleting them is left to the owner's retention job."""
        referenced = {
            entry.version for entry in (*self.parts(), self._latest_labelled()) if entry
        }
        unreferenced = sorted(set(self._versions()) - referenced)
        return [
            self.path_of(version)
            for version in unreferenced
            if version < self.writes()[-1].version
        ]

    def former_folders(self) -> list[str]:
        """List directories outside the current snapshot, including uncommitted ones and those kept for replay."""
        live_versions = {group.version for group in self.parts()}
        return [
            self.path_of(version)
            for version in sorted(set(self._versions()) - live_versions)
        ]

    def _merged(
        self,
        base_groups: Sequence[FileGroup],
        delta_groups: Sequence[FileGroup],
        delta_filter: Column,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Merge the upserts in `delta_groups` that match `delta_filter` into the non-upsert rows in `base_groups`."""

        def scan(groups: Sequence[FileGroup], upserts: bool) -> DataFrame | None:
            commits = {
                commit.version: commit
                for commit in live_commits
                if (commit.kind == "upsert") == upserts
            }
            if not commits:
                return None
            df = self._scan(
                [group for group in groups if group.version in commits],
                commits[max(commits)],
            )
            if keys is None:
                return df
            if upserts:
                return skew_join(df, keys, keys.columns, "left_semi", nulls_match=True)
            return semi_join_keys(df, keys)

        live_commits = self.live_writes()
        base_df = scan(base_groups, upserts=False)
        delta_df = scan(delta_groups, upserts=True)
        if delta_df is None:
            return base_df
        latest_df = delta_df = delta_df.where(delta_filter)
        if sum(commit.kind == "upsert" for commit in live_commits) > 1:
            latest_df = self._first_per_key(delta_df, F.desc(_VERSION_COLUMN))
        if base_df is None:
            return latest_df
        return anti_join_keys(base_df, delta_df.select(*self.key)).unionByName(
            latest_df, allowMissingColumns=True
        )

    def _first_per_key(self, df: DataFrame, order_by: Column) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(order_by)
        )
        return df.withColumn("_place", row_number).where("_place = 1").drop("_place")

    def _scan(self, groups: Sequence[FileGroup], schema_commit: Commit) -> DataFrame:
        metadata = self._note(schema_commit)
        schema = StructType.fromJson(metadata["schema"]).add(_VERSION_COLUMN, "long")
        if metadata["day_of"]:
            schema = schema.add(MINUTE_COLUMN, "long").add(DAY_COLUMN, "date")
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(
            *(f"{self.path_of(group.version)}/{group.day}" for group in groups)
        )

    def _write(
        self, df: DataFrame, kind: str, label: str, in_time_order: bool = False
    ) -> DataFrame:
        commit = self._latest_labelled() if label and kind != "replace" else None
        if not commit or commit.label != label:
            existing_groups = (
                self.parts() if kind in ("append", "upsert") and self.exists() else []
            )
            commit = Commit(self._store(df, in_time_order), kind, label)
            self._publish(
                commit, df.schema, existing_groups + self._parts_of(commit.version)
            )
        return self.read_writes([commit])

    def _store(self, df: DataFrame, in_time_order: bool = False) -> int:
        """Write the data files for a new version and return the version number."""
        version = self._next_version()
        partition_column = None
        if self.day_of:
            period_columns = {
                DAY_COLUMN: utc_day(self.day_of),
                MINUTE_COLUMN: period_number(self.day_of, MINUTE),
            }
            df = (df if in_time_order else self.gather(df)).withColumns(period_columns)
            partition_column = DAY_COLUMN
        with bounded_tasks(df.sparkSession):
            df.write.options(**_WRITE_OPTIONS).parquet(
                self.path_of(version), partitionBy=partition_column
            )
        return version

    def _publish(
        self, commit: Commit, schema: StructType, groups: Sequence[FileGroup]
    ) -> None:
        metadata = {
            "schema": schema.jsonValue(),
            "key": self.key,
            "day_of": self.day_of,
            "parts": groups,
        }
        (self.folder / _COMMIT_LOG).write_note(commit.note_name, metadata)
        self._on_publish(self)

    def _note(self, commit: Commit) -> dict:
        return (self.folder / _COMMIT_LOG).read_note(commit.note_name)

    def _parts_of(self, version: int) -> list[FileGroup]:
        names = [
            name
            for name in (self.folder / f"{_VERSION_COLUMN}={version}").names()
            if name[0] not in "._"
        ]
        return (
            [FileGroup(version, day) for day in names]
            if self.day_of
            else [FileGroup(version, "")] * bool(names)
        )

    def _writes_since(self, *kinds: str) -> list[Commit]:
        commits = self.writes()
        if not commits:
            raise MissingInputError(f"no table is stored at {self.folder.path}")
        return commits[
            max(
                (index for index, commit in enumerate(commits) if commit.kind in kinds),
                default=0,
            ) :
        ]

    def _next_version(self) -> int:
        # Include directories left by interrupted writes so that a new version never collides with one.
        return max(self._versions(), default=0) + 1

    def _versions(self) -> list[int]:
        return [
            int(name.partition("=")[2])
            for name in self.folder.names()
            if name.startswith(f"{_VERSION_COLUMN}=")
        ]

    def _latest_labelled(self) -> Commit | None:
        return next(
            (commit for commit in reversed(self.writes()) if commit.label), None
        )


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return (
        df.where(~F.col(DELETED_COLUMN).eqNullSafe(True)).drop(DELETED_COLUMN)
        if DELETED_COLUMN in df.columns
        else df
    )
