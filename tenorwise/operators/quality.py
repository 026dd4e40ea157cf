"""Data quality checks for quote series: coverage, gaps, stale values, revisions and spikes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    expr,
    get,
    lag,
    lead,
    size,
    sort_array,
)

from tenorwise.functions.parsing import parse_yield
from tenorwise.functions.times import MICROS_PER_MINUTE, epoch_period_index
from tenorwise.grid import TenorGrid
from tenorwise.operators.quotes import (
    QUOTE_KEY,
    SERIES_KEY,
    get_latest_versions,
    get_listed_series,
)
from tenorwise.plans.joins import Lookup
from tenorwise.plans.sizing import spread
from tenorwise.settings import DEFAULT_SETTINGS, Settings


def profile_series(feed: DataFrame, manifest: DataFrame, grid: TenorGrid) -> DataFrame:
    """Return message counts, date coverage and missing and junk counts for each listed series.

    Missing and junk counts consider only the latest version of each quote.
    """
    profile = (
        get_latest_versions(feed)
        .groupBy("series_id")
        .agg(
            F.sum("message_rows").alias("message_rows"),
            count("obs_date").alias("date_count"),
            expr("count(obs_date) FILTER (WHERE status = 'missing') AS missing_count"),
            expr("count(obs_date) FILTER (WHERE status = 'junk') AS junk_count"),
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
        )
    )
    return (
        get_listed_series(manifest, grid).join(profile, "series_id", "left").fillna(0)
    )


def find_quote_gaps(
    panel: DataFrame, grid: TenorGrid, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find runs of consecutive dates on which a tenor of an aligned panel has no yield.

    Dates with fewer than ``settings.min_tenors`` quotes are ignored. Each gap is keyed by the last
    non-null quote before it, which is also the value a forward fill would use.
    """
    last_quote_sql = """last(if(quoted[{i}] IS NULL, NULL, struct(obs_date, quoted[{i}] AS pct)), true)
                    OVER (PARTITION BY curve_id ORDER BY obs_date ROWS UNBOUNDED PRECEDING)"""
    incomplete_dates = (
        panel.where(col("quoted_count") >= settings.min_tenors)
        .withColumn("last_quotes", grid.array(last_quote_sql))
        .where(col("quoted_count") < len(grid))
    )
    fillable_count_sql = f"int(least(date_count, {settings.fill_limit}))"
    return (
        grid.unpack(
            incomplete_dates,
            *SERIES_KEY,
            "obs_date",
            yield_pct="quoted",
            before="last_quotes",
        )
        .where("yield_pct IS NULL")
        .groupBy(*SERIES_KEY, "before")
        .agg(
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
            count("*").alias("date_count"),
        )
        .selectExpr(
            "* EXCEPT (before)",
            "before.pct AS last_yield_pct",
            f"if(before IS NULL, 0, {fillable_count_sql}) AS fillable_count",
        )
    )


def find_stale_runs(quotes: DataFrame, min_quotes: int = 5) -> DataFrame:
    """Find runs of at least ``min_quotes`` identical yields. Null yields do not break a run."""
    date_window = Window.partitionBy(*SERIES_KEY).orderBy("obs_date")
    return (
        spread(quotes.where("yield_pct IS NOT NULL"), *SERIES_KEY)
        .withColumns(
            {
                "moved": lag("yield_pct").over(date_window) != col("yield_pct"),
                "is_last": lead("obs_date").over(date_window).isNull(),
            }
        )
        .withColumn("run", count_if("moved").over(date_window))
        .groupBy(*SERIES_KEY, "run")
        .agg(
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
            count("*").alias("quote_count"),
            F.max("yield_pct").alias("yield_pct"),
            bool_or("is_last").alias("ongoing"),
        )
        .where(col("quote_count") >= min_quotes)
        .drop("run")
    )


def detect_quote_spikes(
    quotes: DataFrame,
    half_window: int = 5,
    min_deviation_pct: float = 0.15,
    mad_multiplier: float = 5.0,
) -> DataFrame:
    """Detect outliers against a centred rolling median with ``half_window`` quotes on each side.

    A quote is a spike if its absolute deviation from the median exceeds both ``min_deviation_pct``
    and ``mad_multiplier`` times the median absolute deviation (MAD).
    """
    rolling_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy("obs_date")
        .rowsBetween(-half_window, half_window)
    )
    abs_deviation = F.abs("deviation_pct") - 1e-9
    window_deviations_sql = "transform(nearby, value -> abs(value - median_pct))"
    return (
        quotes.where("yield_pct IS NOT NULL")
        .withColumn("nearby", collect_list("yield_pct").over(rolling_window))
        .where(size("nearby") == 2 * half_window + 1)
        .withColumn("median_pct", get(sort_array("nearby"), half_window))
        .withColumn("deviation_pct", col("yield_pct") - col("median_pct"))
        .where(abs_deviation > min_deviation_pct)
        .withColumn(
            "mad_pct", get(sort_array(expr(window_deviations_sql)), half_window)
        )
        .where(abs_deviation > mad_multiplier * col("mad_pct"))
        .select(*QUOTE_KEY, "yield_pct", "median_pct", "mad_pct", "deviation_pct")
    )


def _merge_version_segments(segments: DataFrame, *keys: str) -> DataFrame:
    """Merge consecutive version segments per ``keys``, counting revisions at their boundaries."""
    previous_closing = lag("closing").over(Window.partitionBy(*keys).orderBy("opening"))
    is_revised_sql = (
        "previous IS NOT NULL AND NOT (previous.yield_pct <=> opening.yield_pct)"
    )
    return (
        segments.withColumn("previous", previous_closing)
        .withColumn("seam", expr(f"if({is_revised_sql}, opening.published_at, NULL)"))
        .groupBy(*keys)
        .agg(
            F.min("opening").alias("opening"),
            F.max("closing").alias("closing"),
            F.sum("version_count").alias("version_count"),
            expr("sum(revision_count) + count(seam) AS revision_count"),
            expr("max(greatest(last_revised_at, seam)) AS last_revised_at"),
        )
    )


def find_quote_revisions(
    feed: DataFrame, manifest: DataFrame, grid: TenorGrid
) -> DataFrame:
    """Find revised quotes, with their revision count, first and final yield and last revision time.

    An aggregation first finds the few quotes whose yield differs between versions. Only those are
    sorted, first within each minute and then across minutes, to avoid skew from a quote with very
    many versions.
    """
    key_columns = ["obs_date", "series_id"]
    versions = feed.where("obs_date IS NOT NULL").select(
        *key_columns,
        "published_at",
        "quote_id",
        parse_yield(col("value_text")).alias("yield_pct"),
    )
    yields_differ_sql = (
        "min(yield_pct) < max(yield_pct) OR count(yield_pct) NOT IN (0, count(1))"
    )
    revised = (
        versions.groupBy(*key_columns)
        .agg(expr(f"{yields_differ_sql} AS disagree"))
        .where("disagree")
    )
    segments = (
        Lookup(revised.select(*key_columns), key_columns)
        .matching(versions, "quote_id")
        .distinct()
        .withColumn("minute", epoch_period_index("published_at", MICROS_PER_MINUTE))
        .selectExpr(
            *key_columns,
            "minute",
            "struct(published_at, quote_id, yield_pct) AS opening",
            "opening AS closing",
            "1L AS version_count",
            "0L AS revision_count",
            "timestamp(NULL) AS last_revised_at",
        )
    )
    return (
        _merge_version_segments(
            _merge_version_segments(segments, *key_columns, "minute"), *key_columns
        )
        .join(get_listed_series(manifest, grid), "series_id")
        .selectExpr(
            *QUOTE_KEY,
            "version_count",
            "revision_count",
            "opening.yield_pct AS first_yield_pct",
            "closing.yield_pct AS final_yield_pct",
            "last_revised_at",
        )
    )
