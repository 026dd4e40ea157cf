"""Parse and deduplicate the raw quote feed into one typed quote per curve, tenor and date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, struct, when

from tenorwise.functions.parsing import parse_yield, classify_quote
from tenorwise.functions.times import to_utc_midnight
from tenorwise.grid import TenorGrid
from tenorwise.plans.joins import Lookup

SERIES_KEY = ("curve_id", "tenor")
QUOTE_KEY = (*SERIES_KEY, "obs_date")


def get_listed_series(manifest: DataFrame, grid: TenorGrid) -> DataFrame:
    """Return the id, curve and tenor of each manifest series whose tenor is on the grid."""
    return manifest.where(grid.has_tenor()).select("series_id", *SERIES_KEY)


def with_yields(messages: DataFrame) -> DataFrame:
    """Add ``yield_pct`` and ``status`` columns parsed from ``value_text``."""
    text = col("value_text")
    return messages.withColumn("yield_pct", parse_yield(text)).withColumn(
        "status", classify_quote(text, col("yield_pct"))
    )


def get_latest_versions(feed: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest message and the message count per series, date and ``extra_keys``.

    Deduplication runs before any join: however often a series is quoted, each task emits one row
    per date for it, and only the latest value is parsed. Rows stay clustered by series, so they
    compress well when shuffled or written.
    """
    return (
        feed.groupBy("series_id", "obs_date", *extra_keys)
        .agg(
            F.max(struct("published_at", "quote_id", "value_text")).alias("latest"),
            count("*").alias("message_rows"),
        )
        .select("series_id", "obs_date", *extra_keys, "message_rows", "latest.*")
        .transform(with_yields)
    )


def get_current_quotes(
    feed: DataFrame, manifest: DataFrame, grid: TenorGrid
) -> DataFrame:
    """Return the current quote for each curve, tenor and date.

    Keeps the latest ``published_at``, breaking ties by highest ``quote_id``, regardless of value:
    a later missing-value marker overrides an earlier numeric yield.
    """
    return (
        get_latest_versions(feed.where("obs_date IS NOT NULL"))
        .join(get_listed_series(manifest, grid), "series_id")
        .select(*QUOTE_KEY, "quote_id", "yield_pct", "status", "published_at")
    )


def get_quote_versions_by_cutoff(
    feed: DataFrame, manifest: DataFrame, grid: TenorGrid, cutoffs: Sequence[date]
) -> DataFrame:
    """Return the latest version of each quote in each interval between ascending ``cutoffs``.

    ``first_seen`` is the 1-based index of the first cutoff (at midnight UTC) after publication.
    """
    published_at = col("published_at")
    first_seen = coalesce(
        *[
            when(published_at < to_utc_midnight(cutoff), index)
            for index, cutoff in enumerate(cutoffs, 1)
        ]
    )
    eligible = feed.where(
        col("obs_date").isNotNull() & (published_at < to_utc_midnight(cutoffs[-1]))
    )
    return (
        get_latest_versions(eligible.withColumn("first_seen", first_seen), "first_seen")
        .join(get_listed_series(manifest, grid), "series_id")
        .select(*QUOTE_KEY, "first_seen", "yield_pct")
    )


def get_quarantined_quotes(
    feed: DataFrame, manifest: DataFrame, grid: TenorGrid
) -> DataFrame:
    """Return the distinct invalid messages, each with the first rejection reason that applies.

    The reasons are ``undated``, ``unlisted_series``, ``unknown_tenor`` and ``junk_value``.
    """
    series_error = when(isnull("tenor"), "unlisted_series").when(
        ~grid.has_tenor(), "unknown_tenor"
    )
    # Join the feed to its few invalid series, since the manifest may be too large to broadcast.
    invalid_series = (
        feed.select("series_id")
        .distinct()
        .join(manifest, "series_id", "left")
        .select("series_id", series_error.alias("fault"))
        .where("fault IS NOT NULL")
    )
    reason = coalesce(
        when(col("obs_date").isNull(), "undated"),
        col("fault"),
        when(col("status") == "junk", "junk_value"),
    )
    return (
        Lookup(invalid_series, ["series_id"])
        .join_to(with_yields(feed), "quote_id", "left")
        .select(*feed.columns, reason.alias("reason"))
        .where("reason IS NOT NULL")
        .distinct()
    )


def merge_download(stored: DataFrame, download: DataFrame) -> DataFrame:
    """Upsert downloaded quotes into stored ones, with an ``outcome`` for every key in either.

    New keys are ``inserted``, changed yields are ``updated`` and all other rows are ``kept``. A
    download never deletes a row or overwrites a yield with null.
    """
    existing = stored.selectExpr(
        *QUOTE_KEY, "yield_pct AS old_yield_pct", "true AS stored"
    )
    outcome_sql = """CASE WHEN stored IS NULL THEN 'inserted'
                      WHEN yield_pct IS NULL OR yield_pct = old_yield_pct THEN 'kept'
                      ELSE 'updated' END"""
    return (
        existing.join(download, list(QUOTE_KEY), "full")
        .withColumn("outcome", expr(outcome_sql))
        .selectExpr(
            *QUOTE_KEY,
            "old_yield_pct",
            "coalesce(yield_pct, old_yield_pct) AS yield_pct",
            "outcome",
        )
    )
