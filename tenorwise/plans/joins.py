"""Joins from a large, skewed fact table to a lookup table with one or a few rows per key."""

import copy
from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tenorwise.plans.lineage import checkpoint_measured
from tenorwise.plans.sizing import (
    get_broadcast_threshold,
    estimate_row_bytes,
    get_parallelism,
)

# Split hot keys finely enough that every task gets many salt buckets, which balances the load.
PARTS_PER_TASK = 32

ROWS_PER_TASK = 400_000

SALT_COLUMN = "_salt"


def row_salt_hash(spread_by: str) -> Column:
    """Hash ``spread_by`` with the partition ID, which spreads duplicates and is stable on retry."""
    return xxhash64(spread_by, spark_partition_id())


class HotKeys:
    """The skewed keys of ``rows`` and the number of salt buckets that each needs.

    A key is hot if its rows exceed one bucket. All ``key_sets`` are counted in a single pass. A key
    set cannot have more hot keys than there are buckets, which bounds the broadcast size. A null
    key can also be hot.

    Attributes:
        tasks: the partition count that gives at most about ``rows_per_task`` rows per partition.
    """

    def __init__(
        self,
        rows: DataFrame,
        *key_sets: Sequence[str],
        rows_per_task: int = ROWS_PER_TASK,
    ):
        key_hashes = rows.select(
            explode(array(*map(self._hash, key_sets))).alias("_key_hash")
        )
        key_counts, metrics = checkpoint_measured(
            key_hashes.groupBy("_key_hash").count(), n=F.sum("count")
        )
        total_rows = (metrics["n"] or 0) // len(key_sets)
        parallelism = get_parallelism(rows.sparkSession)
        self.tasks = max(parallelism, total_rows // rows_per_task)
        # The load evens out when tasks run in many waves, so each task needs fewer buckets.
        rows_per_bucket = (
            total_rows
            // max(PARTS_PER_TASK * parallelism, PARTS_PER_TASK * self.tasks // 8)
            + 1
        )
        self._hot = key_counts.where(col("count") > rows_per_bucket).select(
            "_key_hash", ceil(col("count") / rows_per_bucket).alias("_parts")
        )

    @staticmethod
    def _hash(keys: Sequence[str]) -> Column:
        return xxhash64(lit(",".join(keys)), *keys)

    def with_parts(self, rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
        """Add column ``name`` with the salt bucket count of each row's key: 1 unless it is hot."""
        joined = rows.withColumn("_key_hash", self._hash(keys)).join(
            broadcast(self._hot), "_key_hash", "left"
        )
        return joined.select(*rows.columns, coalesce("_parts", lit(1)).alias(name))

    def scatter(self, facts: DataFrame, keys: Sequence[str], by: Column) -> DataFrame:
        """Add ``SALT_COLUMN``, distributing each hot key's rows over buckets using hash ``by``."""
        return self.with_parts(facts, keys, SALT_COLUMN).withColumn(
            SALT_COLUMN, pmod(by, col(SALT_COLUMN))
        )

    def replicate(self, table: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replicate each row of ``table`` once per possible ``SALT_COLUMN`` value of its key."""
        salt_values = explode(sequence(lit(0), col(SALT_COLUMN) - 1))
        return self.with_parts(table, keys, SALT_COLUMN).withColumn(
            SALT_COLUMN, salt_values
        )


class Lookup:
    """A keyed table that is checkpointed and measured once, and picks its join strategy by size.

    Curve and portfolio tables grow with the data, so they are broadcast only if their measured
    size is within ``spark.sql.autoBroadcastJoinThreshold``. Otherwise, both sides are shuffled and
    the hot keys of the large side are salted.

    Attributes:
        rows: the checkpointed table.
        metrics: its size in ``bytes``, plus any aggregates passed as keyword arguments.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], **metrics: Column):
        self.keys = list(keys)
        size_bytes = coalesce(F.sum(estimate_row_bytes(rows.schema)), lit(0))
        self.rows, self.metrics = checkpoint_measured(rows, bytes=size_bytes, **metrics)

    @classmethod
    def of(cls, table: DataFrame | Self, keys: Sequence[str]) -> Self:
        """Return ``table`` if it is already a lookup, otherwise build one keyed by ``keys``."""
        return table if isinstance(table, cls) else cls(table, keys)

    def narrowed(self, *columns: str, where: str = "true") -> Self:
        """Filter and project to the keys and ``columns``. Reuses the measured size, so no job runs."""
        projected = copy.copy(self)
        projected.rows = self.rows.where(where).select(*self.keys, *columns)
        return projected

    def slimmed(self, *columns: str) -> Self:
        """Project to the keys and ``columns``, remeasuring if the full table cannot be broadcast."""
        projected = self.narrowed(*columns)
        return (
            projected if self.fits_broadcast else type(self)(projected.rows, self.keys)
        )

    @property
    def is_empty(self) -> bool:
        return self.metrics["bytes"] == 0

    @property
    def fits_broadcast(self) -> bool:
        return self.metrics["bytes"] <= get_broadcast_threshold(self.rows.sparkSession)

    def join_to(
        self,
        facts: DataFrame,
        spread_by: str | None,
        how: str = "inner",
        count_on: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``facts``, as the left side, to this table.

        Args:
            spread_by: a column that varies within a join key, used to salt hot keys.
                ``None`` if no key can be hot, as in a history with one row per date.
            how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
            count_on: a table with the same hot keys as ``facts`` that is cheaper to compute.
        """
        if self.fits_broadcast:
            return facts.join(broadcast(self.rows), self.keys, how)
        if spread_by is None:
            return facts.join(self.rows.hint("merge"), self.keys, how)
        hot_keys = HotKeys(facts if count_on is None else count_on, self.keys)
        return self.join_salted(
            hot_keys.scatter(facts, self.keys, row_salt_hash(spread_by)), hot_keys, how
        )

    def join_salted(
        self, salted_facts: DataFrame, hot_keys: HotKeys, how: str = "inner"
    ) -> DataFrame:
        """Join facts salted by ``hot_keys``. Facts partitioned by key and salt are not reshuffled."""
        if self.fits_broadcast:
            return self.join_to(salted_facts.drop(SALT_COLUMN), None, how)
        replicated = hot_keys.replicate(self.rows, self.keys).hint("merge")
        return salted_facts.join(replicated, [*self.keys, SALT_COLUMN], how).drop(
            SALT_COLUMN
        )

    def matching(self, facts: DataFrame, spread_by: str | None = None) -> DataFrame:
        """Return the ``facts`` whose key is in this table, using a left semi join."""
        return self.join_to(facts, spread_by, "left_semi")
