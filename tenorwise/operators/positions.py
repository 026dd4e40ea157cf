"""Position validation, change data capture (CDC) and the standard book."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when, xxhash64

from tenorwise.functions.bonds import DEFAULT_PAYMENTS_PER_YEAR
from tenorwise.grid import CURVE_KEY
from tenorwise.plans.joins import ROWS_PER_TASK, SALT_COLUMN, HotKeys
from tenorwise.plans.ordering import with_row_number
from tenorwise.plans.sieve import split_by_bloom_filter

POSITION_COLUMNS = (
    "position_id",
    "portfolio_id",
    "curve_id",
    "instrument",
    "kind",
    "maturity_years",
    "notional",
    "coupon_rate",
    "payments_per_year",
)

# Validation rules for position terms, in evaluation order, keyed by the status assigned on
# failure. NaN is greater than every number in Spark, so it fails each upper bound.
TERM_CHECKS = {
    "bad_kind": "kind IN ('bond', 'swap')",
    "bad_maturity": "maturity_years >= 0 AND maturity_years <= 100",
    "bad_notional": "notional <> 0 AND abs(notional) < double('Infinity')",
    "bad_coupon": "coupon_rate IS NULL OR abs(coupon_rate) <= 1",
    "bad_frequency": "payments_per_year IS NULL OR payments_per_year BETWEEN 1 AND 12",
}

CHANGE_TYPES = ("upsert", "delete")

PORTFOLIO_KEY = ("portfolio_id",)

# The standard book: (label, kind, years to maturity) per instrument, all with the same notional.
STANDARD_BOOK = (
    ("2Y Treasury Note", "bond", 2),
    ("10Y Treasury Note", "bond", 10),
    ("30Y Treasury Bond", "bond", 30),
    ("5Y Receive-Fixed Swap", "swap", 5),
)
STANDARD_NOTIONAL = 1_000_000.0


def first_failed_check() -> Column:
    """Return the status of the first validation rule a row fails, or null if all pass."""
    cases = " ".join(
        f"WHEN ({check}) IS NOT TRUE THEN '{status}'"
        for status, check in TERM_CHECKS.items()
    )
    return expr(f"CASE {cases} END")


def has_valid_terms() -> Column:
    """Return a predicate for rows that pass every check, in a form that supports pushdown."""
    return expr(" AND ".join(f"({check})" for check in TERM_CHECKS.values()))


def repartition_positions(
    positions: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> tuple[DataFrame, HotKeys]:
    """Repartition positions by curve and salt in one shuffle, co-locating each portfolio's rows.

    Skewed curves are salted by portfolio. Large portfolios are split further and flagged with
    ``is_split``. The returned hot keys allow joining a lookup by curve without another shuffle.
    """
    hot_keys = HotKeys(positions, CURVE_KEY, PORTFOLIO_KEY, rows_per_task=rows_per_task)
    flagged = hot_keys.with_parts(positions, PORTFOLIO_KEY, "is_split").withColumn(
        "is_split", col("is_split") > 1
    )
    salt_hash = xxhash64("portfolio_id", when(col("is_split"), col("position_id")))
    return (
        hot_keys.scatter(flagged, CURVE_KEY, salt_hash).repartition(
            hot_keys.tasks, *CURVE_KEY, SALT_COLUMN
        ),
        hot_keys,
    )


def build_standard_book(curves: DataFrame) -> DataFrame:
    """Expand each row of ``curves`` into the four standard par instruments, keeping its columns.

    All instruments belong to portfolio 1, and ``position_id`` starts at 1 within each curve.
    """
    instruments = ", ".join(
        f"struct({position_id}L AS position_id, '{label}' AS instrument, '{kind}' AS kind,"
        f" {years}D AS maturity_years)"
        for position_id, (label, kind, years) in enumerate(STANDARD_BOOK, 1)
    )
    return curves.selectExpr(
        "*",
        f"inline(array({instruments}))",
        "1L AS portfolio_id",
        f"{STANDARD_NOTIONAL}D AS notional",
        "double(NULL) AS coupon_rate",
        f"{DEFAULT_PAYMENTS_PER_YEAR} AS payments_per_year",
    )


def build_standard_positions(curves: DataFrame) -> DataFrame:
    """Return :func:`build_standard_book` as a positions table with sequential ids across curves."""
    book = build_standard_book(
        with_row_number(curves.select(*CURVE_KEY), [], CURVE_KEY, "curve_no")
    )
    position_id = col("position_id") + (col("curve_no") - 1) * len(STANDARD_BOOK)
    return book.withColumn("position_id", position_id).select(*POSITION_COLUMNS)


def to_initial_upserts(positions: DataFrame) -> DataFrame:
    """Convert positions to upserts with a null timestamp and id, which sort before real changes."""
    null_change_columns = "timestamp(NULL) AS changed_at", "bigint(NULL) AS change_id"
    return positions.selectExpr(
        *POSITION_COLUMNS, "'upsert' AS change_type", *null_change_columns
    )


def deciding_changes(changes: DataFrame, *within: str) -> DataFrame:
    """Return each position's latest upsert or delete, by ``changed_at`` and then ``change_id``.

    Any ``within`` columns are added to the grouping key.
    """
    change = struct("changed_at", "change_id", "change_type", *POSITION_COLUMNS[1:])
    return (
        changes.where(col("change_type").isin(*CHANGE_TYPES))
        .groupBy("position_id", *within)
        .agg(F.max(change).alias("change"))
        .select("position_id", *within, "change.*")
    )


def merge_latest_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge ``changes`` into a stored ``snapshot`` of :func:`deciding_changes`, keeping the latest.

    Most positions have one row and no change. They skip deduplication, so only their ids are
    shuffled.
    """
    duplicate_ids = (
        snapshot.groupBy("position_id").count().where("count > 1").select("position_id")
    )
    affected_ids = changes.select("position_id").union(duplicate_ids)
    candidates, unaffected = split_by_bloom_filter(
        snapshot, affected_ids, ["position_id"]
    )
    return unaffected.unionByName(deciding_changes(candidates.unionByName(changes)))


def find_unknown_changes(changes: DataFrame) -> DataFrame:
    """Return the distinct changes that are neither an upsert nor a delete."""
    return changes.where(~col("change_type").isin(*CHANGE_TYPES)).distinct()


def get_upserted_positions(latest_changes: DataFrame) -> DataFrame:
    """Return the upserts from :func:`deciding_changes` as positions with a ``last_change_id``."""
    upserts = latest_changes.where("change_type = 'upsert'")
    return upserts.select(*POSITION_COLUMNS, col("change_id").alias("last_change_id"))


def list_distinct_instruments(positions: DataFrame) -> DataFrame:
    """Return each portfolio's distinct instruments, ranked by first appearance in ``place``."""
    instruments = (
        positions.where("instrument IS NOT NULL")
        .groupBy("portfolio_id", "instrument")
        .agg(
            F.min("position_id").alias("first_position_id"),
            count("*").alias("position_count"),
        )
    )
    return with_row_number(
        instruments, ["portfolio_id"], ["first_position_id"], "place"
    ).select(
        "portfolio_id", "instrument", "place", "first_position_id", "position_count"
    )
