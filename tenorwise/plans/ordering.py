"""Sorting and window operations over groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    col,
    count,
    desc,
    greatest,
    monotonically_increasing_id,
    spark_partition_id,
)

from tenorwise.plans.joins import Lookup
from tenorwise.plans.lineage import checkpoint
from tenorwise.plans.sizing import get_parallelism


def range_partition_and_sort(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range partition and sort, adding the partition ID ``_range`` and a row ID ``_row``.

    ``_row`` is consecutive within each partition. ``order_by`` must uniquely identify a row, so
    that a retried task assigns the same IDs.
    """
    return (
        df.repartitionByRange(get_parallelism(df.sparkSession), *order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``, the 1-based row number within ``keys`` by the unique ``order_by``.

    A large group spans several range partitions. The window runs only over their row counts.
    """
    sorted_df = checkpoint(range_partition_and_sort(df, [*keys, *order_by]))
    running_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_range"))
    offsets = (
        sorted_df.groupBy(*keys, "_range")
        .agg(count("*").alias("_rows"), F.max("_row").alias("_last_row"))
        .select(*keys, "_range", (running_count - col("_last_row")).alias("_offset"))
    )
    joined = Lookup(offsets, [*keys, "_range"]).join_to(sorted_df, spread_by=None)
    return joined.select(*df.columns, (col("_row") + col("_offset")).alias(output_col))


def with_running_max(
    df: DataFrame,
    keys: Sequence[str],
    bucket_col: str,
    order_col: str,
    value_col: str,
    output_filter: Column,
    reverse_value_col: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return rows matching ``output_filter``, with ``value_col`` replaced by its running maximum.

    The maximum is taken over all rows within ``keys``, ordered by ``order_col`` and including ties.

    ``bucket_col`` must be non-decreasing in ``order_col``. A per-bucket aggregate supplies the
    maximum of the earlier buckets. Only buckets with an output row are sorted, each independently.
    A group small enough to sort in one task may have a null bucket throughout, skipping that step.

    Args:
        reverse_value_col: another column, replaced by its maximum from each row to the group's end.
        num_partitions: the number of partitions used for sorting.
    """
    directions = {value_col: asc} | (
        {reverse_value_col: desc} if reverse_value_col else {}
    )
    bucket_keys = [bucket_col, *keys]
    bucket_maxima = (
        df.where(col(bucket_col).isNotNull())
        .groupBy(*bucket_keys)
        .agg(
            *(F.max(name).alias(name) for name in directions),
            bool_or(output_filter).alias("_wanted"),
        )
    )
    preceding_window = Window.partitionBy(*keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_maxima, running_maxima = [], {}
    for name, direction in directions.items():
        preceding_maxima.append(
            F.max(name)
            .over(preceding_window.orderBy(direction(bucket_col)))
            .alias(f"_past_{name}")
        )
        bucket_window = Window.partitionBy(*bucket_keys).orderBy(direction(order_col))
        running_maxima[name] = greatest(
            F.max(name).over(bucket_window), f"_past_{name}"
        )
    repartitioned = df.repartition(
        num_partitions or get_parallelism(df.sparkSession), *bucket_keys
    )
    return (
        Lookup(
            bucket_maxima.select(*bucket_keys, "_wanted", *preceding_maxima).where(
                "_wanted"
            ),
            bucket_keys,
        )
        .join_to(repartitioned, spread_by=None, how="left")
        .where(col(bucket_col).isNull() | col("_wanted"))
        .withColumns(running_maxima)
        .where(output_filter)
        .select(df.columns)
    )


def sort_before_join(df: DataFrame, *order_by: str) -> DataFrame:
    """Sort within partitions while rows are still narrow, ahead of an order-preserving join.

    Spark eliminates a sort that feeds a join unless a nondeterministic operator lies between them.
    The always-true filter serves as that operator.
    """
    return df.sortWithinPartitions(*order_by).where(spark_partition_id() >= 0)
