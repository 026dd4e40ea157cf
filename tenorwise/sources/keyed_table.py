"""Upserts and deletes on partitioned Parquet, for jobs that update a table incrementally."""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    concat,
    desc,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
    year,
)
from pyspark.sql.types import StructType

from tenorwise.plans.sieve import flag_matching_keys
from tenorwise.plans.sizing import get_parallelism
from tenorwise.sources.folders import (
    OwnedFolders,
    list_complete_subfolders,
    exists,
    glob_paths,
    make_folder,
    write_note,
)
from tenorwise.sources.schemas import COMPRESSION, TableLayout, column_names

# Config key for the number of hash buckets in new tables. The default scales with the cluster.
BUCKETS_CONFIG_KEY = "spark.tenorwise.buckets"
TASKS_PER_BUCKET = 32

_PARTITION_PATH_PATTERN = re.compile(
    r"commit=(\d+)/rows/_month=(-?\d+)/_bucket=(\d+)-of-(\d+)$"
)


class Partition(NamedTuple):
    """A table partition, identified by its month, hash bucket and total number of ``buckets``."""

    month: int
    bucket: int
    buckets: int

    def folder(self, commit: int) -> str:
        return f"commit={commit}/rows/_month={self.month}/_bucket={self.bucket}-of-{self.buckets}"


@dataclass(frozen=True)
class PartitionSpec:
    """The key columns to partition on: one by hash and, optionally, a date column by month."""

    by_hash: str
    by_month: str | None = None

    def month(self) -> Column:
        date_col = self.by_month
        return year(date_col) * 100 + F.month(date_col) if date_col else lit(0)

    def bucket(self, buckets: int) -> Column:
        return pmod(xxhash64(self.by_hash), lit(buckets))


class KeyedTable:
    """A partitioned table that is updated by key through numbered commits.

    A commit replaces all rows for its keys. Affected partitions are merged and rewritten to the
    commit's own folder (copy-on-write), so each partition has one current folder and a read is a
    plain scan. Commits are atomic: a failed write leaves the previous snapshot readable. They are
    also idempotent: a completed commit number is skipped, so replaying a micro-batch is safe.
    Key columns must not be null, and only a single writer is supported.

    The snapshot before the latest commit also stays readable. Older folders are deleted if this
    instance wrote them. Cleanup after earlier runs is left to the table's owner, who only needs to
    retain :meth:`live_folders`.

    With ``version`` columns, each key has one row, which is never deleted, and the highest version
    takes precedence regardless of commit order.

    Rows are shuffled by partition and sorted by key before writing. For tables too large for that,
    set ``in_place`` to write without a shuffle. With a ``layout``, the files contain its stored
    columns, which new rows must provide, and ``schema`` is derived from them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        version: Sequence[str] = (),
        partitioning: PartitionSpec | None = None,
        in_place: bool = False,
        layout: TableLayout | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.key = list(key)
        self.version = list(version)
        self.columns = column_names(schema)
        self.partitioning = partitioning or PartitionSpec(by_hash=self.key[0])
        self._in_place = in_place
        self._schema, self._derived = layout or TableLayout(schema)
        self._stored = column_names(self._schema)
        self._own = OwnedFolders(spark, folder)

    def next_commit(self) -> int:
        """Return the latest completed commit number plus one, or 0 for a new table."""
        return max(self._commits(), default=-1) + 1

    def read(
        self,
        before: int | None = None,
        near: DataFrame | None = None,
        onward: bool = False,
    ) -> DataFrame:
        """Read the current snapshot, or the one just ``before`` the latest or next commit.

        Args:
            near: the keys to look up, with one or both partitioning columns. Other partitions are
                pruned, so rows for other keys may be missing.
            onward: also scan later months in the matching buckets.
        """
        folders = self._folders(before)
        partitions = (
            folders
            if near is None or len(folders) < 2
            else self._near(folders, near, onward)
        )
        return self._in_full(
            self._scan([folders[partition] for partition in partitions])
        )

    def changes(self, commit: int) -> DataFrame:
        """Return the latest commit's upserted rows, and its deleted keys flagged ``is_removed``."""
        folder = f"{self.folder}/commit={commit}/changes"
        if exists(self.spark, folder):
            return self._in_full(self._scan_changes(folder), "is_removed")
        return self.read(before=commit + 1).withColumn("is_removed", lit(False))

    def upsert(
        self, rows: DataFrame, commit: int, remove: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` by key, and delete the keys in ``remove`` that are not in ``rows``."""
        changes = rows.selectExpr(*self._stored, "false AS is_removed")
        if remove is not None:
            tombstones = remove.selectExpr(*self.key, "true AS is_removed")
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._commit(changes, commit)

    def replace(self, old_df: DataFrame, new_df: DataFrame, commit: int) -> None:
        """Commit the diff from the stored ``old_df`` to ``new_df``, each with one row per key."""
        value_cols_sql = ", ".join(
            column for column in self._stored if column not in self.key
        )
        changes = (
            old_df.selectExpr(*self.key, f"struct({value_cols_sql}) AS old")
            .join(
                new_df.selectExpr(*self.key, f"struct({value_cols_sql}) AS new"),
                self.key,
                "full",
            )
            .where("NOT old <=> new")
            .selectExpr(*self.key, "new.*", "new IS NULL AS is_removed")
        )
        self._commit(changes, commit)

    def live_folders(self) -> set[str]:
        """Return the relative folders that hold the last two snapshots and the latest changes."""
        latest = self.next_commit() - 1
        live = {
            *self._folders().values(),
            *self._folders(latest).values(),
            f"commit={latest}/changes",
        }
        return live | {folder.split("/")[0] for folder in live}

    def _commits(self) -> set[int]:
        names = list_complete_subfolders(self.spark, self.folder)
        return {int(name.removeprefix("commit=")) for name in names}

    def _folders(self, before: int | None = None) -> dict[Partition, str]:
        """Map each partition to its latest committed folder, optionally ``before`` a commit."""
        visible_commits = {
            commit for commit in self._commits() if before is None or commit < before
        }
        paths = glob_paths(self.spark, self.folder, "commit=*/rows/_month=*/_bucket=*")
        parsed = sorted(
            tuple(map(int, _PARTITION_PATH_PATTERN.search(path).groups()))
            for path in paths
        )
        return {
            Partition(*fields): Partition(*fields).folder(n)
            for n, *fields in parsed
            if n in visible_commits
        }

    def _near(
        self, partitions: Iterable[Partition], near: DataFrame, onward: bool
    ) -> list[Partition]:
        spec = self.partitioning
        buckets = self._buckets(partitions)
        month = spec.month() if spec.by_month in near.columns else lit(0)
        bucket = spec.bucket(buckets) if spec.by_hash in near.columns else lit(None)
        months_by_bucket = dict(
            near.groupBy(bucket.alias("bucket")).agg(collect_set(month)).collect()
        )
        onward = onward or spec.by_month not in near.columns

        def should_scan(partition: Partition) -> bool:
            months = months_by_bucket.get(partition.bucket) or months_by_bucket.get(
                None, []
            )
            return (
                any(start <= partition.month for start in months)
                if onward
                else partition.month in months
            )

        return list(filter(should_scan, partitions))

    def _buckets(self, partitions: Iterable[Partition]) -> int:
        """Return the bucket count, which is fixed once the table's first rows are written."""
        default_buckets = get_parallelism(self.spark) // TASKS_PER_BUCKET + 1
        configured_buckets = int(
            self.spark.conf.get(BUCKETS_CONFIG_KEY, str(default_buckets))
        )
        return next((partition.buckets for partition in partitions), configured_buckets)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return (
                self.spark.range(0)
                .select()
                .to(StructType.fromDDL(self._schema))
                .limit(0)
            )
        paths = (f"{self.folder}/{folder}" for folder in folders)
        return self.spark.read.schema(self._schema).parquet(*paths)

    def _scan_changes(self, folder: str) -> DataFrame:
        return self.spark.read.schema(f"{self._schema}, is_removed boolean").parquet(
            folder
        )

    def _in_full(self, stored_df: DataFrame, *extra_cols: str) -> DataFrame:
        if not self._derived:
            return stored_df
        return stored_df.selectExpr("*", *self._derived).select(
            *self.columns, *extra_cols
        )

    def _commit(self, changes: DataFrame, commit: int) -> None:
        if commit < self.next_commit():
            return
        commit_folder = f"commit={commit}"
        partition_folders = self._folders()
        if partition_folders:
            self._merge(changes, commit, partition_folders)
        else:
            self._write(
                changes.where("NOT is_removed"),
                commit,
                self._buckets(partition_folders),
            )
        write_note(self.spark, f"{self.folder}/{commit_folder}/_SUCCESS", "")

        live = self.live_folders()
        self._own.add(*(name for name in live if name.split("/")[0] == commit_folder))
        self._own.remove_all_but(live)

    def _merge(
        self, changes: DataFrame, commit: int, folders: dict[Partition, str]
    ) -> None:
        """Save ``changes`` and rewrite the affected partitions."""
        spec = self.partitioning
        buckets = self._buckets(folders)
        observation = Observation()
        metric = collect_set(struct(spec.month(), spec.bucket(buckets))).alias("parts")
        changes_path = f"{self.folder}/commit={commit}/changes"
        changes.observe(observation, metric).write.parquet(
            changes_path, mode="overwrite", compression=COMPRESSION
        )
        affected = [Partition(*fields, buckets) for fields in observation.get["parts"]]
        if affected:
            old_df = self._scan(
                [folders[partition] for partition in affected if partition in folders]
            )
            self._write(
                self._merged(old_df, self._scan_changes(changes_path)), commit, buckets
            )
        # A partition whose rows were all deleted needs an empty folder to supersede the old one.
        for partition in affected:
            make_folder(self.spark, f"{self.folder}/{partition.folder(commit)}")

    def _merged(self, old_df: DataFrame, changes: DataFrame) -> DataFrame:
        new_df = changes.where("NOT is_removed").select(*self._stored)
        if not self.version:
            unchanged_df = flag_matching_keys(
                old_df, changes, self.key, "_changed"
            ).where("NOT _changed")
            return unchanged_df.drop("_changed").unionByName(new_df)
        version_window = Window.partitionBy(*self.key).orderBy(*map(desc, self.version))
        ranked_df = old_df.unionByName(new_df).withColumn(
            "_place", row_number().over(version_window)
        )
        return ranked_df.where("_place = 1")

    def _write(self, rows: DataFrame, commit: int, buckets: int) -> None:
        spec = self.partitioning
        rows = rows.select(*self._stored)
        if self._in_place and buckets == 1 and not spec.by_month:
            # Skip partitionBy, which sorts rows by partition even when there is only one.
            partition_path = f"{self.folder}/{Partition(0, 0, 1).folder(commit)}"
            rows.write.parquet(
                partition_path, mode="overwrite", compression=COMPRESSION
            )
            return
        bucket = concat(spec.bucket(buckets), lit(f"-of-{buckets}"))
        partition_cols = {"_month": spec.month(), "_bucket": bucket}
        rows = rows.withColumns(partition_cols)
        if not self._in_place:
            rows = rows.hint("rebalance", *partition_cols).sortWithinPartitions(
                *partition_cols, *self.key
            )
        (
            rows.write.partitionBy(*partition_cols)
            .options(partitionOverwriteMode="static", compression=COMPRESSION)
            .parquet(f"{self.folder}/commit={commit}/rows", mode="overwrite")
        )
