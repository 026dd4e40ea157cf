"""Split a corpus into shuffled shards stratified by source.

Each source is shuffled independently and its rows are spaced evenly over the interval from 0 to 1.
Sorting all rows by this fractional rank interleaves the sources proportionally, so any contiguous
range, including any shard or shard prefix, has nearly the same source distribution as the corpus.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    to_json,
    unhex,
    xxhash64,
)

from tenorwise.llm.frames import (
    pack_row,
    unpack_row,
    source_key,
    materialize,
    materialize_with_cleanup,
)
from tenorwise.plans.joins import Lookup
from tenorwise.plans.ordering import with_row_number
from tenorwise.plans.sizing import spread

ROWS_PER_FILE = 50_000
REPEATS_PER_TASK = 10_000

_NUM_PHASES = 1 << 20
_LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def assign_shards(docs: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """Add each row's 0-based ``shard`` and its ``slot``, a contiguous 0-based index in the shard.

    Shard row counts differ by at most one. The result depends on the rows and the ``seed``, not on
    input order or partitioning. A null ``source`` is its own stratum, and null or empty texts get
    no special handling. Duplicate rows, such as those in a multi-epoch mix, are placed
    independently. Ranks are computed on digests, so texts are shuffled only once. Text length is
    ignored, so shards are balanced by row count rather than by bytes.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    rows = pack_row(docs, source_key()).withColumn(
        "digest", unhex(sha2(to_json("row", _LOSSLESS_JSON_OPTIONS), 256))
    )
    assignments = materialize_with_cleanup(
        docs.sparkSession, lambda: _compute_shard_slots(rows, shards, seed)
    )
    distinct_rows = rows.select("digest", "row").dropDuplicates(["digest"])
    if assignments.where(col("copy") > REPEATS_PER_TASK).isEmpty():
        sharded = distinct_rows.join(assignments.hint("merge"), "digest")
    else:
        sharded = Lookup(distinct_rows, ["digest"]).join_to(
            assignments, spread_by="copy"
        )
    return unpack_row(sharded, shard=col("shard"), slot=col("slot"))


def _compute_shard_slots(rows: DataFrame, shards: int, seed: int) -> DataFrame:
    """Compute the ``shard`` and ``slot`` for each ``copy`` (1-based) of each ``digest``."""
    copy_counts = materialize(
        rows.groupBy("source_key", "digest").agg(count("*").alias("copies"))
    )
    source_counts = Lookup(
        copy_counts.groupBy("source_key").agg(F.sum("copies").alias("source_rows")),
        ["source_key"],
        total=F.sum("source_rows"),
    )
    total = source_counts.metrics["total"] or 1

    range_starts = explode(sequence(lit(1), "copies", lit(REPEATS_PER_TASK)))
    range_end = least("copies", col("first") + REPEATS_PER_TASK - 1)
    shuffled = (
        spread(copy_counts.withColumn("first", range_starts), "digest", "first")
        .withColumn("copy", explode(sequence("first", range_end)))
        .withColumn("draw", xxhash64(lit(seed), "digest", "copy"))
    )
    ranked = with_row_number(
        shuffled, ["source_key"], ["draw", "digest", "copy"], "rank"
    )

    # Offset each source by its own phase; otherwise all single-row sources land in the middle shard.
    phase = pmod(xxhash64(lit(seed), "source_key"), lit(_NUM_PHASES)) / _NUM_PHASES
    fraction = (col("rank") - phase) / col("source_rows")
    fractional_ranks = source_counts.join_to(ranked, spread_by="rank").select(
        "digest", "copy", "source_key", fraction.alias("fraction")
    )
    return (
        with_row_number(fractional_ranks, [], ["fraction", "source_key"], "place")
        .withColumn("shard", expr(f"(place - 1) * {shards} div {total}"))
        .withColumn(
            "slot", expr(f"place - 1 - (shard * {total} + {shards - 1}) div {shards}")
        )
        .select("digest", "copy", col("shard").cast("int"), "slot")
    )


def repartition_by_slot(
    sharded: DataFrame, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Co-locate each range of ``rows_per_file`` consecutive slots, sorted by shard and slot."""
    file_index = floor(col("slot") / rows_per_file)
    return spread(sharded, "shard", file_index).sortWithinPartitions("shard", "slot")


def write_shards(
    sharded: DataFrame, folder: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write Parquet to a new ``folder``, with one file per ``shard=S/part=P``, sorted by slot."""
    with_part = sharded.withColumn("part", floor(col("slot") / rows_per_file))
    ordered = spread(with_part, "shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    ordered.write.partitionBy("shard", "part").parquet(folder)
