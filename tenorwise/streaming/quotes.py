"""Streaming jobs for quotes: current quotes, file coverage, hourly bars and feed outages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lead, struct, unix_micros

from tenorwise.functions.parsing import parse_yield
from tenorwise.functions.times import (
    MICROS_PER_HOUR,
    min_epoch_day,
    is_on_or_after_day,
    epoch_period_index,
    to_utc_date,
    truncate_to_utc_hour,
)
from tenorwise.grid import CURVE_KEY, TenorGrid
from tenorwise.jobs.curve_store import BY_CURVE_AND_MONTH, QuoteStore
from tenorwise.operators.downloads import Download
from tenorwise.operators.quotes import SERIES_KEY, get_listed_series
from tenorwise.plans.joins import Lookup
from tenorwise.plans.lineage import checkpoint
from tenorwise.plans.sizing import spread
from tenorwise.settings import DEFAULT_SETTINGS, Settings
from tenorwise.sources.keyed_table import PartitionSpec
from tenorwise.sources.results import ResultStore, run_concurrently
from tenorwise.sources.schemas import RESULT_SCHEMAS
from tenorwise.streaming.job import StreamingJob


class CurrentQuotes(StreamingJob):
    """Maintains the latest version of each quote, handling late and duplicate messages."""

    def __init__(self, results: ResultStore, manifest: DataFrame, grid: TenorGrid):
        super().__init__(results)
        self._store = QuoteStore(results, manifest, grid)

    def merge(self, batch: DataFrame, commit: int) -> None:
        self._store.merge(batch, commit)

    def read(self) -> DataFrame:
        return self._store.table.read()


class FileCoverage(StreamingJob):
    """Ingests yield files as they arrive and tracks which dates of each curve have enough tenors."""

    feeds = ("quote_files",)

    def __init__(
        self,
        results: ResultStore,
        manifest: DataFrame,
        grid: TenorGrid,
        settings: Settings = DEFAULT_SETTINGS,
    ):
        super().__init__(results)
        # Parsed quotes are already colocated by series and sorted by date, so no shuffle is needed.
        self.quotes = results.keyed(
            "file_quotes", RESULT_SCHEMAS["file_quotes"], SERIES_KEY, in_place=True
        )
        self.quarantine = results.keyed(
            "quarantined_lines", RESULT_SCHEMAS["quarantined_lines"], ["file_name"]
        )
        self._coverage = results.keyed(
            "coverage",
            "curve_id string, obs_date date, series_count int, quoted_count int, usable boolean",
            CURVE_KEY,
        )
        self._manifest = manifest
        self._grid = grid
        self._min_tenors = settings.min_tenors

    def merge(self, batch: DataFrame, commit: int) -> None:
        download = Download(batch, self._manifest, self._grid)
        new_counts = download.quotes().selectExpr(
            "curve_id",
            "obs_date",
            "1 AS series_count",
            "int(yield_pct IS NOT NULL) AS quoted_count",
        )
        affected_curves = Lookup(new_counts.select("curve_id").distinct(), CURVE_KEY)
        coverage = (
            affected_curves.matching(
                self._coverage.read(commit, near=affected_curves.rows)
            )
            .drop("usable")
            .unionByName(new_counts)
            .groupBy("curve_id", "obs_date")
            .agg(
                expr("int(sum(series_count)) AS series_count"),
                expr("int(sum(quoted_count)) AS quoted_count"),
            )
            .withColumn("usable", col("quoted_count") >= self._min_tenors)
        )
        run_concurrently(
            batch.sparkSession,
            lambda: self.quotes.upsert(download.quotes(), commit),
            lambda: self.quarantine.upsert(download.quarantined_lines(), commit),
            lambda: self._coverage.upsert(coverage, commit),
        )

    def read(self) -> DataFrame:
        return self._coverage.read()


class HourlyBars(StreamingJob):
    """Builds OHLC bars per series and UTC hour from quotes published on their observation date.

    Ticks are keyed by message ID to deduplicate redeliveries. Each batch recomputes only the hours
    it affects.
    """

    def __init__(self, results: ResultStore, manifest: DataFrame, grid: TenorGrid):
        super().__init__(results)
        self._series = get_listed_series(manifest, grid)
        self._ticks = results.keyed(
            "ticks",
            "obs_date date, hour_start timestamp, series_id string, quote_id long,"
            " published_at timestamp, yield_pct double",
            ["obs_date", "quote_id"],
            partitioning=PartitionSpec(by_hash="quote_id", by_month="obs_date"),
        )
        self._bars = results.keyed(
            "bars",
            "obs_date date, curve_id string, tenor string, hour_start timestamp, quote_count long,"
            " open_pct double, high_pct double, low_pct double, close_pct double",
            ["obs_date", "hour_start", "curve_id", "tenor"],
            partitioning=BY_CURVE_AND_MONTH,
        )

    def merge(self, batch: DataFrame, commit: int) -> None:
        bar_key = ["obs_date", "hour_start", "series_id"]
        ticks = batch.where(col("obs_date") == to_utc_date("published_at")).withColumns(
            {
                "hour_start": truncate_to_utc_hour("published_at"),
                "yield_pct": parse_yield(col("value_text")),
            }
        )
        valid_ticks = ticks.where("yield_pct IS NOT NULL").select(*self._ticks.columns)
        self._ticks.upsert(valid_ticks.distinct(), commit)

        hours = self._ticks.changes(commit).select("obs_date", "hour_start").distinct()
        affected_hours = Lookup(
            hours, ["hour_start"], earliest=min_epoch_day("obs_date")
        )
        stored_ticks = self._ticks.read(near=affected_hours.rows)
        recent_ticks = stored_ticks.where(
            is_on_or_after_day("obs_date", affected_hours.metrics["earliest"])
        )
        tick = struct("published_at", "quote_id", "yield_pct")
        # Shuffle before aggregating: most bars have one tick, which is half the size of a partial aggregate.
        bars = (
            spread(affected_hours.matching(recent_ticks, "quote_id"), *bar_key)
            .groupBy(*bar_key)
            .agg(
                count("*").alias("quote_count"),
                F.min(tick)["yield_pct"].alias("open_pct"),
                F.max("yield_pct").alias("high_pct"),
                F.min("yield_pct").alias("low_pct"),
                F.max(tick)["yield_pct"].alias("close_pct"),
            )
            .join(self._series, "series_id")
        )
        self._bars.upsert(bars, commit)

    def read(self) -> DataFrame:
        return self._bars.read().drop("obs_date")


class FeedOutages(StreamingJob):
    """Detects gaps of more than ``max_silence_hours`` between the messages of a series.

    Only the activity sessions between outages are stored. A new message can extend or merge
    sessions but never split one, so individual messages do not need to be retained.
    """

    def __init__(self, results: ResultStore, max_silence_hours: int = 84):
        super().__init__(results)
        self._max_silence = max_silence_hours * MICROS_PER_HOUR
        self._spells = results.keyed(
            "outages",
            "series_id string, alive_from timestamp, silent_from timestamp, silent_until timestamp",
            ["series_id"],
        )

    def merge(self, batch: DataFrame, commit: int) -> None:
        session_bounds = (
            F.min("alive_from").alias("alive_from"),
            F.max("silent_from").alias("silent_from"),
        )
        # Pre-aggregate into time buckets as long as the maximum allowed gap, which cannot contain an outage.
        new_sessions = checkpoint(
            batch.selectExpr(
                "*", "published_at AS alive_from", "published_at AS silent_from"
            )
            .groupBy("series_id", epoch_period_index("published_at", self._max_silence))
            .agg(*session_bounds)
            .select("series_id", "alive_from", "silent_from")
        )
        stored_sessions = self._spells.read(commit, near=new_sessions).join(
            new_sessions, "series_id", "left_semi"
        )
        series_window = Window.partitionBy("series_id").orderBy("alive_from")
        previous_end = F.max("silent_from").over(
            series_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap_micros = unix_micros("alive_from") - unix_micros(previous_end)
        sessions = (
            new_sessions.unionByName(stored_sessions.drop("silent_until"))
            .withColumn("ends_outage", gap_micros > self._max_silence)
            .withColumn("spell", count_if("ends_outage").over(series_window))
            .groupBy("series_id", "spell")
            .agg(*session_bounds)
            .withColumn("silent_until", lead("alive_from").over(series_window))
        )
        self._spells.upsert(sessions, commit)

    def read(self) -> DataFrame:
        gap_sql = "unix_micros(silent_until) - unix_micros(silent_from)"
        return (
            self._spells.read()
            .where("silent_until IS NOT NULL")
            .selectExpr(
                "* EXCEPT (alive_from)",
                f"({gap_sql}) / {MICROS_PER_HOUR} AS silent_hours",
            )
        )
