"""DataFrame helpers shared by the corpus operators. All of them execute in the JVM."""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    isnull,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from tenorwise.sources.folders import create_scratch_folder, scratch_scope

# The column names produced by :func:`document_key`.
DOCUMENT_KEY_COLUMNS = ["key_id", "key_hash"]

FILTER_WORDS = 1 << 20

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# One session entry per in-progress write for which this module enabled shuffle cleanup.
_active_writers: list[SparkSession] = []
_active_writers_lock = threading.Lock()


def document_key() -> list[Column]:
    """Return a non-null join key shared only by rows with the same ``doc_id`` and ``text``."""
    return [
        coalesce(col("doc_id").cast("long"), lit(0)).alias("key_id"),
        xxhash64("doc_id", "text", isnull("text")).alias("key_hash"),
    ]


def source_key() -> Column:
    """Return a non-null join key for ``source`` that sorts by code point, with nulls last."""
    return coalesce(concat(lit("+"), col("source")), lit("~")).alias("source_key")


def pack_row(rows: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Pack all input columns into a ``row`` struct alongside ``extra_cols``, avoiding name collisions."""
    return rows.select(struct("*").alias("row"), *extra_cols)


def unpack_row(rows: DataFrame, /, **result_cols: Column) -> DataFrame:
    """Restore the columns packed by :func:`pack_row`, adding or overwriting ``result_cols``."""
    field_names = rows.schema["row"].dataType.names
    columns = {name.lower(): col("row")[name].alias(name) for name in field_names}
    columns |= {name: column.alias(name) for name, column in result_cols.items()}
    return rows.select(*columns.values())


def materialize(
    rows: DataFrame,
    path: str | None = None,
    options: Mapping[str, object] | None = None,
) -> DataFrame:
    """Write ``rows`` as Parquet to a new ``path``, by default a scratch folder, and read them back.

    Upstream shuffle files are cleaned up immediately, so a multi-step job only needs enough local
    disk for its largest step rather than for all steps combined.
    """
    spark = rows.sparkSession
    path = path or f"{create_scratch_folder(spark)}/rows"
    with _shuffle_cleanup_enabled(spark):
        rows.write.options(**options or {}).parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable ``SHUFFLE_CLEANUP_CONF`` while any write needs it, unless the session already sets it."""
    with _active_writers_lock:
        owns_conf = (
            spark in _active_writers
            or spark.conf.get(SHUFFLE_CLEANUP_CONF, None) is None
        )
        if owns_conf:
            _active_writers.append(spark)
            spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _active_writers_lock:
            if owns_conf:
                _active_writers.remove(spark)
                if spark not in _active_writers:
                    spark.conf.unset(SHUFFLE_CLEANUP_CONF)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate tables it materialized."""
    path = f"{create_scratch_folder(spark)}/rows"
    with scratch_scope(spark):
        return materialize(build_df(), path)


def bloom_prefilter(
    rows: DataFrame, build_side: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter ``rows`` before a join on ``keys``, keeping every row that matches ``build_side``.

    Uses a Bloom filter of at most ``FILTER_WORDS`` rows, regardless of the size of ``build_side``.
    A saturated filter only passes more false positives to the join.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6), lit(FILTER_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_filter = build_side.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_bit_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(bit_mask) != 0)
    return rows.join(broadcast(bloom_filter), is_bit_set, "left_semi")
