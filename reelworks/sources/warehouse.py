"""The output directory: Parquet tables with atomic multi-table commits.

A job writes its rows to new folders and then publishes a small manifest that lists the folders of every table. Readers
use the latest manifest, so a failed run leaves the existing tables unchanged. Files are never overwritten.
"""

import copy
import json
import threading
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks.operators.changes import replace_by_key, with_amendments, delete_by_key
from reelworks.sources.buckets import read_buckets, split_hot_keys, write_buckets
from reelworks.sources.export import BRIDGES, Export, deduplicate_by_key
from reelworks.sources.files import Folder
from reelworks.sources.layout import (
    AMENDMENT_TABLES,
    BUCKETED_TABLES,
    TIME_PARTITIONING,
    find_overlapping_folders,
    period_of,
)
from reelworks.sources.schemas import CONNECTION_KEY, LOADED_KEYS
from reelworks.sources.scratch import map_concurrently, new_folder, scratch_scope

# Too large to copy on append. Until loaded, each is read as the union of its exported and appended rows.
LARGE_TABLES = ("connections", "viewings", "reviews", "film_files", *BRIDGES)

EMPTY_MANIFEST = {"version": 0, "tables": {}, "progress": {}}

# The progress key that stores the bucket count, and the name suffix of bucketed folders.
BUCKETS_NOTE = "load/buckets"
IN_BUCKETS = "-buckets"

# Maximum number of time ranges in a single filter predicate.
MAX_SPANS = 64

# Serializes manifest publishing across streams that run in the same process.
_PUBLISH_LOCK = threading.Lock()


class ConcurrentModificationError(RuntimeError):
    """Another job modified a table between this job's read and its commit."""


class Warehouse:
    """The current tables, read from ``output_dir`` if a job has written them and from the export otherwise.

    Without ``output_dir``, results go to a new folder under ``spark.checkpoint.dir``, as a dry run.
    """

    def __init__(
        self, spark: SparkSession, input_dir: str, output_dir: str | None = None
    ):
        self.spark = spark
        self.export = Export(spark, input_dir)
        self.folder = Folder(spark, output_dir or new_folder(spark, "warehouse"))
        manifest_json = self.folder.read_last("_manifests/*.json")
        self._manifest = json.loads(manifest_json) if manifest_json else EMPTY_MANIFEST
        self._applies_amendments = True

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name, self.folders(name))

    def __contains__(self, name: str) -> bool:
        """Return whether the table has been committed to the warehouse."""
        return name in self._manifest["tables"]

    def __iter__(self) -> Iterator[str]:
        """Iterate over the names of the committed tables."""
        return iter(self._manifest["tables"])

    @property
    def generation(self) -> int:
        """The number of times the warehouse has been reset."""
        return self._manifest.get("generation", 0)

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._manifest["version"]

    @property
    def n_buckets(self) -> int | None:
        """The bucket count for connections and views, or None if the warehouse has not been loaded."""
        return self.progress(BUCKETS_NOTE)

    def unamended(self) -> "Warehouse":
        """Return a view of the warehouse that drops amended columns, avoiding the amendment join."""
        tables = copy.copy(self)
        tables._applies_amendments = False
        return tables

    def amended(
        self, name: str, df: DataFrame, folders: list[str] | None = None
    ) -> DataFrame:
        """Apply amendments to base rows read from a table, or from a subset of its ``folders``."""
        if AMENDMENT_TABLES.get(name) not in self:
            return df
        amendments = self._amendments_to(name, folders)
        key = LOADED_KEYS[name]
        if self._applies_amendments:
            return with_amendments(df, amendments, key)
        return df.drop(*amendments.drop(*key).columns)

    def lacking(self, name: str, column: str) -> DataFrame:
        """Read rows whose amended column is still null. Amendments never set nulls, so the filter is pushed down."""

        def exclude_amended(df: DataFrame, amendments: DataFrame) -> DataFrame:
            return delete_by_key(df, amendments.select(LOADED_KEYS[name]))

        return self._join_amendments(name, self.folders(name), exclude_amended).filter(
            F.isnull(column)
        )

    def by_bucket(self, name: str) -> tuple[DataFrame, DataFrame | None]:
        """Return a loaded table's bucketed rows and its hot-key rows, if any, without applying amendments."""
        unbucketed = [
            folder for folder in self.folders(name) if f"{IN_BUCKETS}/" not in folder
        ]
        bucketed = sorted(set(self.folders(name)) - set(unbucketed))
        schema = self._manifest["tables"][name]["schema"]
        bucketed_df = read_buckets(
            self.spark,
            self.folder.full_path,
            bucketed,
            schema,
            CONNECTION_KEY,
            self.n_buckets,
        )
        return bucketed_df, self._read_stored(name, unbucketed) if unbucketed else None

    def sources(self, name: str) -> dict[str, str]:
        """Return the paths of a table's files and folders, keyed by an identifier of their content."""
        stored_paths = {folder: self.folder / folder for folder in self.folders(name)}
        return (
            self.export.sources(name) | stored_paths
            if self.rests_on_export(name)
            else stored_paths
        )

    def unique(self, name: str) -> DataFrame:
        """Read the table deduplicated by key. This requires a shuffle only while it is backed by the export."""
        return (
            deduplicate_by_key(name, self[name])
            if self.rests_on_export(name)
            else self[name]
        )

    def between(
        self, name: str, column: str, first_day: date, last_day: date
    ) -> DataFrame:
        """Read rows whose partition column is in the inclusive date range, pruning other partitions."""
        folders = [
            path
            for path in self.folders(name)
            if TIME_PARTITIONING[name].may_hold(path, column, first_day, last_day)
        ]
        return self._read(name, folders).filter(
            F.col(column).cast("date").between(first_day, last_day)
        )

    def near(self, name: str, first_day: date, last_day: date) -> DataFrame:
        """Read all rows of the partitions in which any partition column may overlap the date range."""
        partitioning = TIME_PARTITIONING[name]

        def may_overlap(folder: str) -> bool:
            return any(
                partitioning.may_hold(folder, column, first_day, last_day)
                for column in partitioning.columns
            )

        return self._read(name, list(filter(may_overlap, self.folders(name))))

    def in_months(self, name: str, column: str, months: Collection[int]) -> DataFrame:
        """Read rows whose partition column is in the given months of any year, pruning other partitions."""
        partitioning = TIME_PARTITIONING[name]
        folders = [
            path
            for path in self.folders(name)
            if int(partitioning.value_of(path, column).split("-")[1]) in months
        ]
        return self._read(name, folders).filter(F.month(column).isin(*months))

    def on_day(self, name: str, day: date) -> DataFrame:
        """Read a report's partition for the given day, without the partition column."""
        (column,) = TIME_PARTITIONING[name].columns
        return self.between(name, column, day, day).drop(column)

    def around(self, name: str, batch: DataFrame) -> DataFrame:
        """Read the partitions that a batch touches, which are the only ones that can contain its keys."""
        return self._read(name, self._folders_around(name, batch))

    def during(self, name: str, batch: DataFrame) -> DataFrame:
        """Like ``around``, but filter to the batch's time range in each partition so other files are skipped."""
        partitioning = TIME_PARTITIONING[name]
        (column,) = partitioning.columns
        bounds = (agg_fn(column).cast("string") for agg_fn in (F.min, F.max))
        spans = {
            period: span
            for period, *span in batch.groupBy(partitioning.of_row())
            .agg(*bounds)
            .collect()
        }
        df = self._read(
            name,
            [folder for folder in self.folders(name) if period_of(folder) in spans],
        )
        predicate = " OR ".join(
            f"{column} BETWEEN '{start}' AND '{end}'" for start, end in spans.values()
        )
        return df.filter(predicate) if 0 < len(spans) <= MAX_SPANS else df

    def folders(self, name: str) -> list[str]:
        """Return the folders of a stored table, relative to the output directory."""
        return self._manifest["tables"][name]["folders"] if name in self else []

    def rests_on_export(self, name: str) -> bool:
        """Return whether any of a table's rows are read directly from the export, and so may contain duplicates."""
        return (
            self._manifest["tables"][name]["with_export"]
            if name in self
            else name in LOADED_KEYS
        )

    def progress(self, job: str) -> int | str | None:
        """Return the progress marker from the job's latest commit."""
        return self._manifest["progress"].get(job)

    @contextmanager
    def commit(
        self, progress: dict[str, int | str] | None = None
    ) -> Iterator["Commit"]:
        """Stage changes and commit them atomically with the ``progress`` markers if the block exits without error."""
        commit = Commit(self, progress or {})
        yield commit
        entries = map_concurrently(
            self.spark, lambda write: write(), commit.writes.values()
        )
        with _PUBLISH_LOCK:
            self._publish(dict(zip(commit.writes, entries)), commit)

    def note(self, progress: dict[str, int | str]) -> None:
        """Commit progress markers without changing any table."""
        with self.commit(progress):
            pass

    def compact(self, name: str) -> None:
        """Rewrite a table to consolidate the small folders left by appends and merge in its amendments."""
        with self.commit() as commit:
            commit.replace(name, self.unique(name))

    def _publish(self, new_entries: dict, commit: "Commit") -> None:
        latest = self._newest_manifest()
        changed = sorted(new_entries.keys() | commit.dropped)
        conflicts = [
            name
            for name in changed
            if latest["tables"].get(name) != self._manifest["tables"].get(name)
        ]
        if conflicts or latest.get("generation", 0) != self.generation:
            names = ", ".join(conflicts) or "all tables"
            raise ConcurrentModificationError(
                f"{names} changed in {self.folder.path}; run the job again"
            )
        base = EMPTY_MANIFEST if commit.afresh else latest
        manifest = {
            "version": latest["version"] + 1,
            "generation": self.generation + commit.afresh,
            "tables": {
                name: entry
                for name, entry in base["tables"].items()
                if name not in commit.dropped
            }
            | new_entries,
            "progress": base["progress"] | commit.progress,
        }
        self.folder.create(
            _manifest_name(manifest["version"]), json.dumps(manifest, indent=1)
        )
        self._manifest = manifest

    def _newest_manifest(self) -> dict:
        """Find the latest manifest by reading forward from the current version, avoiding a full directory listing."""
        latest = self._manifest
        while manifest_json := self.folder.read_last(
            _manifest_name(latest["version"] + 1)
        ):
            latest = json.loads(manifest_json)
        return latest

    def _folders_around(self, name: str, batch: DataFrame) -> list[str]:
        folders = self.folders(name)
        partitioning = TIME_PARTITIONING.get(name)
        if not (
            folders and partitioning and set(partitioning.columns) <= set(batch.columns)
        ):
            return folders
        batch_periods = {
            period
            for (period,) in batch.select(partitioning.of_row()).distinct().collect()
        }
        return [folder for folder in folders if period_of(folder) in batch_periods]

    def _read(self, name: str, folders: list[str]) -> DataFrame:
        if name in AMENDMENT_TABLES and self._applies_amendments:
            return self._join_amendments(
                name, folders, partial(with_amendments, key=LOADED_KEYS[name])
            )
        return self.amended(name, self._read_folders(name, folders))

    def _join_amendments(
        self,
        name: str,
        folders: list[str],
        join_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> DataFrame:
        """Join folders to the amendments for their partitions. Partitions without amendments skip the join."""
        amendment_folders = self.folders(AMENDMENT_TABLES[name])
        if amendment_folders and self.rests_on_export(name):
            return join_fn(
                self._read_folders(name, folders), self[AMENDMENT_TABLES[name]]
            )
        if not (affected := find_overlapping_folders(folders, amendment_folders)):
            return self._read_folders(name, folders)
        joined = join_fn(
            self._read_stored(name, affected), self._amendments_to(name, affected)
        )
        unaffected = sorted(set(folders) - set(affected))
        return (
            joined.union(self._read_stored(name, unaffected)) if unaffected else joined
        )

    def _amendments_to(self, name: str, folders: list[str] | None) -> DataFrame:
        amendment_folders = self.folders(AMENDMENT_TABLES[name])
        return self._read_stored(
            AMENDMENT_TABLES[name],
            (
                amendment_folders
                if folders is None
                else find_overlapping_folders(amendment_folders, folders)
            ),
        )

    def _read_folders(self, name: str, folders: list[str]) -> DataFrame:
        if name not in self:
            return self.export.table(name)
        stored = self._read_stored(name, folders)
        return (
            self.export.table(name).unionByName(stored)
            if self.rests_on_export(name)
            else stored
        )

    def _read_stored(self, name: str, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self._manifest["tables"][name]["schema"])
        return reader.parquet(*(self.folder / folder for folder in folders))

    def _write(
        self, name: str, df: DataFrame, n_buckets: int | None = None
    ) -> list[str]:
        """Write rows to a new folder and return the resulting data folders."""
        folder = f"{name}/{uuid.uuid4().hex}"
        if name not in TIME_PARTITIONING:
            df.write.parquet(self.folder / folder)
            return [folder]
        if n_buckets and name in BUCKETED_TABLES:
            return self._write_buckets(name, df, folder + IN_BUCKETS, n_buckets)
        # Rebalance to write few files per partition while splitting large partitions across tasks.
        partitioned = df.withColumn("period", TIME_PARTITIONING[name].of_row()).hint(
            "rebalance", "period"
        )
        partitioned.write.partitionBy("period").parquet(self.folder / folder)
        return self.folder.glob(f"{folder}/period=*")

    def _write_buckets(
        self, name: str, df: DataFrame, folder: str, n_buckets: int
    ) -> list[str]:
        with scratch_scope():
            is_key_unique = LOADED_KEYS[name] == CONNECTION_KEY
            df, hot_key_df = (
                (df, None)
                if is_key_unique
                else split_hot_keys(df, CONNECTION_KEY, n_buckets)
            )
            partitioned = df.withColumn("period", TIME_PARTITIONING[name].of_row())
            write_buckets(
                partitioned,
                f"{self.folder.full_path}/{folder}",
                CONNECTION_KEY,
                n_buckets,
                "period",
            )
            return self.folder.glob(f"{folder}/period=*") + (
                self._write(name, hot_key_df) if hot_key_df else []
            )


class Commit:
    """Staged table changes, at most one per table, and ``progress`` markers to commit atomically."""

    def __init__(self, tables: Warehouse, progress: dict[str, int | str]):
        self._tables = tables
        self.writes: dict[str, Callable[[], dict]] = {}
        self.progress = dict(progress)
        self.dropped: set[str] = set()
        self.afresh = False

    def start_afresh(self) -> None:
        """Reset the warehouse, keeping only the tables and progress markers in this commit."""
        self.afresh = True

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace the whole table."""
        self._add(name, df, kept=[])
        if name in AMENDMENT_TABLES:
            self.drop(AMENDMENT_TABLES[name])

    def drop(self, name: str) -> None:
        """Remove a table from the manifest without deleting its files."""
        self.dropped.add(name)

    def amend(self, name: str, updates: DataFrame) -> None:
        """Record merge-on-read updates by key, without rewriting stored rows. New values must not be null."""
        self.append(
            AMENDMENT_TABLES[name],
            updates.withColumn("revision", F.lit(self._tables.version)),
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows without rewriting the stored ones."""
        tables = self._tables
        is_export_backed = tables.rests_on_export(name)
        if is_export_backed and name not in LARGE_TABLES:
            self.replace(name, tables.unique(name).unionByName(df))
        else:
            columns = (
                tables._read_folders(name, []).columns
                if is_export_backed or name in tables
                else df.columns
            )
            self._add(name, df.select(columns), tables.folders(name), is_export_backed)

    def rewrite(
        self, name: str, folders: list[str], condition: Column | str = "true"
    ) -> None:
        """Compact the given folders, applying their amendments and keeping only rows that match ``condition``."""
        tables = self._tables
        retained_folders = [
            folder for folder in tables.folders(name) if folder not in folders
        ]
        df = tables.amended(name, tables._read_stored(name, folders), folders)
        self._add(
            name, df.filter(condition), retained_folders, tables.rests_on_export(name)
        )

    def replace_keys(self, name: str, df: DataFrame, keys: DataFrame) -> None:
        """Delete rows matching ``keys`` and insert ``df``. Partitions that cannot hold the keys are not rewritten."""
        tables = self._tables
        if tables.rests_on_export(name) or AMENDMENT_TABLES.get(name) in tables:
            self.replace(name, replace_by_key(tables.unique(name), df, keys))
        elif name in tables:
            affected_folders = tables._folders_around(name, keys)
            retained_folders = sorted(set(tables.folders(name)) - set(affected_folders))
            self._add(
                name,
                replace_by_key(tables._read(name, affected_folders), df, keys),
                retained_folders,
            )
        else:
            self.replace(name, df)

    def upsert(self, name: str, df: DataFrame, key: list[str]) -> None:
        """Insert rows, replacing any existing rows with the same key."""
        self.replace_keys(name, df, df.select(key))

    def replace_day(self, name: str, df: DataFrame, day: date) -> None:
        """Write a report's partition for the given day, replacing any existing one."""
        partitioning = TIME_PARTITIONING[name]
        retained_folders = [
            folder
            for folder in self._tables.folders(name)
            if period_of(folder) != day.isoformat()
        ]
        self._add(
            name,
            df.select(F.lit(day).alias(*partitioning.columns), "*"),
            retained_folders,
        )

    def _add(
        self, name: str, df: DataFrame, kept: list[str], with_export: bool = False
    ) -> None:
        if name in self.writes:
            raise ValueError(f"{name} is changed twice in one commit")

        def write() -> dict:
            n_buckets = (
                self.progress.get(BUCKETS_NOTE)
                if self.afresh
                else self._tables.n_buckets
            )
            folders = kept + self._tables._write(name, df, n_buckets)
            return {
                "schema": ", ".join(map(" ".join, df.dtypes)),
                "folders": folders,
                "with_export": with_export,
            }

        self.writes[name] = write


def _manifest_name(version: int) -> str:
    return f"_manifests/{version:012d}.json"
