"""Versioned Parquet tables with atomic, idempotent commits.

Each commit is a regular Spark write to its own folder, named after its version. It becomes visible
once the folder is marked complete. Commits are immutable, so an interrupted write leaves the
previous version intact and old versions stay readable. A table supports only one writer at a time.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lead, least, lit, substring_index, when

from orderloom.operators.joins import Lookup
from orderloom.operators.skew import fits_one_task, repartition_by_row_count
from orderloom.sources import filesystem
from orderloom.sources.tables import create_local_dataframe

# A commit is a snapshot ("full"), a delta, or a delta compacted with all commits from version N on ("fromN").
_COMMIT_FOLDER = re.compile(r"commit=(\d+)-(?:full|delta|from(\d+))-\w+")

# Lookups of up to this many keys push down a filter, so Parquet can skip pages that cannot match.
_MAX_FILTER_KEYS = 1000


class VersionedTable:
    """A table stored as numbered commits under ``path``."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self._empty = create_local_dataframe(spark, schema)
        self._folders = {
            int(match[1]): name
            for name in filesystem.list_names(spark, path)
            if (match := _COMMIT_FOLDER.fullmatch(name))
            and filesystem.is_complete(spark, f"{path}/{name}")
        }

    @property
    def versions(self) -> list[int]:
        """The committed versions, oldest first."""
        return sorted(self._folders)

    @property
    def latest_version(self) -> int:
        """The highest committed version; 0 for a new table."""
        return max(self._folders, default=0)

    def _versions_up_to(self, version: int | None) -> list[int]:
        if version is not None and version not in self._folders:
            raise LookupError(f"{self.path} has no version {version}.")
        return [v for v in self.versions if version is None or v <= version]

    def _commit(
        self, version: int, commit_type: str, write_fn: Callable[[str], None]
    ) -> None:
        """Create a commit folder with ``write_fn`` and mark it complete. No-op if ``version`` exists."""
        if version in self._folders:
            return
        if version <= self.latest_version:
            raise ValueError(
                f"Version {version} is not above version {self.latest_version} of {self.path}."
            )
        name = f"commit={version:012d}-{commit_type}-{uuid.uuid4().hex[:12]}"
        write_fn(f"{self.path}/{name}")
        filesystem.mark_complete(self.spark, f"{self.path}/{name}")
        self._folders[version] = name

    def _conform(self, rows: DataFrame, *extra_columns: str) -> DataFrame:
        cast_exprs = (
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in self._empty.dtypes
        )
        return rows.selectExpr(*cast_exprs, *extra_columns)

    def _scan(self, versions: Sequence[int]) -> DataFrame:
        """Read the given commits, with a ``commit`` column that starts with the zero-padded version."""
        empty_df = self._empty.withColumn("commit", lit(""))
        if not versions:
            return empty_df
        reader = self.spark.read.schema(empty_df.schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{self._folders[v]}" for v in versions))


class AppendTable(VersionedTable):
    """An append-only versioned table."""

    def append(self, rows: DataFrame, version: int) -> None:
        """Commit ``rows`` as ``version``. No-op if that version exists."""
        self._commit(version, "delta", self._conform(rows).write.parquet)

    def read(self, version: int | None = None, *, after: int = 0) -> DataFrame:
        """Read commits later than ``after``, up to and including ``version`` (default: latest)."""
        return self._scan([v for v in self._versions_up_to(version) if v > after]).drop(
            "commit"
        )


class KeyedTable(VersionedTable):
    """A merge-on-read table with one current row per non-null key, where later commits replace earlier rows.

    An upsert writes only the changed rows, sorted by key, and reads merge them with the last full snapshot.
    Beyond ``max_deltas`` live commits, an upsert compacts the latest ones, adding older commits while each is at
    most twice the accumulated size. This bounds read amplification, and small changes never rewrite a large table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        max_deltas: int = 16,
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self.max_deltas = max_deltas

    def upsert(self, rows: DataFrame, version: int) -> None:
        """Upsert ``rows``, which must be unique by key, as ``version``. No-op if that version exists."""
        changes_df = self._conform(rows)
        live_versions = self._live_versions()
        to_compact = self._due_for_merging(live_versions)
        if to_compact:
            changes_df = changes_df.unionByName(
                self._overlay(to_compact).join(changes_df, self.key, "left_anti")
            )
        self._write(
            changes_df,
            version,
            (
                "full"
                if to_compact == live_versions
                else f"from{to_compact[0]}" if to_compact else "delta"
            ),
        )

    def upsert_versions(self, rows: DataFrame, last_version: int) -> None:
        """Commit all pending versions up to ``last_version`` from one write, partitioned by the ``version`` column."""
        pending_df = self._conform(
            rows.where(col("version") > self.latest_version), "version"
        )
        with filesystem.temporary_folder(
            self.spark, self.path, "_staging"
        ) as staging_dir:
            pending_df.write.partitionBy("version").parquet(f"{staging_dir}/rows")
            for version in range(self.latest_version + 1, last_version + 1):
                partition_dir, commit_type = f"{staging_dir}/rows/version={version}", (
                    "delta" if self.versions else "full"
                )
                filesystem.make_folder(self.spark, partition_dir)
                self._commit(
                    version,
                    commit_type,
                    partial(filesystem.rename, self.spark, partition_dir),
                )

    def replace(self, rows: DataFrame, version: int) -> None:
        """Commit ``rows`` as a full snapshot."""
        self._write(self._conform(rows), version, "full")

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (default: latest)."""
        return self._overlay(self._live_versions(version))

    def history(self) -> DataFrame:
        """Read all versions in one scan. Each row is valid from ``from_version`` to ``until_version`` (exclusive)."""
        history_df = self._scan(self.versions).withColumn(
            "from_version", substring_index("commit", "-", 1).cast("bigint")
        )
        next_row_version = lead("from_version").over(
            Window.partitionBy(*self.key).orderBy("from_version")
        )
        later_snapshots = (
            when(col("from_version") < snapshot, snapshot)
            for snapshot in self._snapshots()
        )
        until_version = least(
            next_row_version, *later_snapshots, lit(self.latest_version + 1)
        )
        return history_df.withColumn("until_version", until_version).drop("commit")

    def live_rows(self, keys_df: DataFrame) -> DataFrame:
        """Return rows matching the key columns in ``keys_df``, with their ``commit``. May include superseded rows.

        The table isn't shuffled unless there are too many keys to broadcast.
        """
        stored_df = self._scan(self._live_versions())
        join_keys = [name for name in self.key if name in keys_df.columns]
        if not self.versions:
            return stored_df
        key_lookup = Lookup.of(keys_df.select(*join_keys).distinct())
        if key_lookup.row_count <= _MAX_FILTER_KEYS:
            stored_df = stored_df.where(
                col(join_keys[0]).isin([row[0] for row in key_lookup.table.collect()])
            )
        return key_lookup.join_to(stored_df, join_keys, "left_semi")

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows matching the key columns in ``keys_df``."""
        return self._newest(self.live_rows(keys_df), len(self._live_versions()))

    def _write(self, rows: DataFrame, version: int, commit_type: str) -> None:
        self._commit(
            version, commit_type, rows.sortWithinPartitions(*self.key).write.parquet
        )

    def _overlay(self, versions: Sequence[int]) -> DataFrame:
        """Read the first commit as the base and apply the remaining commits as upserts."""
        base_df = self._scan(versions[:1]).drop("commit")
        if len(versions) < 2:
            return base_df
        changes_df = self._scan(versions[1:])
        # The keys of a small change set are broadcast. Larger ones use a sort-merge join.
        if not fits_one_task(change_count := changes_df.count()):
            row_count = base_df.count() + change_count
            base_df, changes_df = (
                repartition_by_row_count(df, self.key, row_count)
                for df in (base_df, changes_df)
            )
        return self._newest(changes_df, len(versions) - 1).unionByName(
            base_df.join(changes_df, self.key, "left_anti")
        )

    def _due_for_merging(self, live_versions: list[int]) -> list[int]:
        if len(live_versions) <= self.max_deltas:
            return []
        sizes = [
            filesystem.size_in_bytes(
                self.spark, f"{self.path}/{self._folders[version]}"
            )
            for version in live_versions
        ]
        start_index = len(live_versions) - 1
        while start_index and sizes[start_index - 1] <= 2 * sum(sizes[start_index:]):
            start_index -= 1
        return live_versions[start_index:]

    def _live_versions(self, version: int | None = None) -> list[int]:
        """Return the versions not yet superseded by a snapshot or compaction as of ``version``."""
        live_versions = []
        for commit in self._versions_up_to(version):
            name = self._folders[commit]
            start_version = (
                0
                if "-full-" in name
                else int(_COMMIT_FOLDER.fullmatch(name)[2] or commit)
            )
            live_versions = [*(v for v in live_versions if v < start_version), commit]
        return live_versions

    def _snapshots(self) -> list[int]:
        return [version for version, name in self._folders.items() if "-full-" in name]

    def _newest(self, rows: DataFrame, commit_count: int) -> DataFrame:
        """Return the latest row per key. A key has at most one row per commit, so window partitions stay small."""
        if commit_count > 1:
            row_number = F.row_number().over(
                Window.partitionBy(*self.key).orderBy(desc("commit"))
            )
            rows = rows.withColumn("_age", row_number).where("_age = 1")
        return rows.drop("commit", "_age")
