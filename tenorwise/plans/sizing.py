"""Size checks, size estimates and partition counts."""

import re

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

# Rows take about 40 times their Parquet size in memory while a task sorts or groups them.
SCANNED_BYTES_PER_TASK = 6 << 20

_FIXED_BYTES_SQL = "8L"


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small table to the driver, raising instead of truncating if it exceeds ``limit``."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"more than {limit} {description}")
    return collected


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate the in-memory size of each row of ``schema``, including nested values."""
    return expr(
        " + ".join(
            ["16L", *(_value_bytes_sql(f"`{f.name}`", f.dataType) for f in schema)]
        )
    )


def _value_bytes_sql(value_sql: str, kind: DataType) -> str:
    if isinstance(kind, StringType | BinaryType):
        return f"16L + coalesce(octet_length({value_sql}), 0)"
    if isinstance(kind, VariantType):
        return _value_bytes_sql(f"to_json({value_sql})", StringType())
    if isinstance(kind, MapType):
        key_bytes_sql = _value_bytes_sql(
            f"map_keys({value_sql})", ArrayType(kind.keyType)
        )
        return f"{key_bytes_sql} + {_value_bytes_sql(f'map_values({value_sql})', ArrayType(kind.valueType))}"
    if isinstance(kind, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _value_bytes_sql(f"{value_sql}.`{f.name}`", f.dataType)
                    for f in kind
                ),
            ]
        )
    if isinstance(kind, ArrayType):
        element_bytes_sql = _value_bytes_sql("item", kind.elementType)
        if element_bytes_sql == _FIXED_BYTES_SQL:
            return f"24L + {_FIXED_BYTES_SQL} * coalesce(array_size({value_sql}), 0)"
        return f"24L + coalesce(aggregate({value_sql}, 0L, (total, item) -> total + {element_bytes_sql}), 0)"
    return _FIXED_BYTES_SQL


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for a compute-bound stage, which AQE would coalesce by data size.

    This is the number of cores, or of shuffle partitions if that is explicitly set and greater.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "1"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate a task count from the input file sizes of ``rows``, without running a job.

    The result is at least :func:`get_parallelism`. Checkpoints are ignored, as Spark can greatly
    overestimate their size.
    """
    java_leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    leaves = map(java_leaves.apply, range(java_leaves.size()))
    scans = (leaf for leaf in leaves if leaf.nodeName() == "LogicalRelation")
    relations = (scan.relation() for scan in scans)
    input_bytes = sum(
        relation.sizeInBytes()
        for relation in relations
        if "HadoopFs" in relation.getClass().getName()
    )
    return max(
        get_parallelism(rows.sparkSession), input_bytes // SCANNED_BYTES_PER_TASK
    )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into partitions of bounded size. The keys must not be skewed."""
    return rows.repartition(estimate_task_count(rows), *keys)


def repartition_small_scan(scan: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan that would leave most cores idle. A larger scan is returned unchanged."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(cores, *keys)
        if 2 * scan.rdd.getNumPartitions() <= cores
        else scan
    )
