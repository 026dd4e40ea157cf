"""Queries that clean daily yield curves and derive analytics from them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tenorwise.functions.times import to_utc_midnight
from tenorwise.grid import TenorGrid
from tenorwise.jobs import csv_exchange
from tenorwise.jobs.curve_store import CurveStore
from tenorwise.jobs.risk_run import RiskRun
from tenorwise.market import Market
from tenorwise.operators import cleaning, curves, events, imputation, regimes, smoothing
from tenorwise.settings import DEFAULT_SETTINGS, Settings
from tenorwise.sources.results import ResultStore
from tenorwise.sources.tables import Tables

# Maturities in months that lie before, between and beyond the quoted tenors.
OFF_GRID_MONTHS = (0, 9, 36, 84, 180, 300, 480)


def _load_clean_curves(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, TenorGrid]:
    market = Market.from_feed(Tables(spark, data_dir))
    return market.clean(), market.grid


def align_tenors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each curve's series on the union of their dates, leaving missing values unfilled."""
    market = Market.from_feed(Tables(spark, data_dir))
    yield_cols = market.grid.columns("quoted", "y")
    return market.panel().select("curve_id", "obs_date", *yield_cols, "quoted_count")


def clean_yield_curves(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Drop sparse dates, forward-fill short gaps, report the rest and save the complete curves."""
    run = RiskRun.from_feed(Tables(spark, data_dir), output_dir, settings=settings)
    run.run(["clean_yield_curves"])
    return run.results.read("clean_curves")


def export_clean_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the downloaded files as a clean date-by-tenor CSV panel and read it back."""
    tables = Tables(spark, data_dir)
    return csv_exchange.export_clean_panel(
        tables.download_folder,
        tables.manifest,
        tables.grid,
        ResultStore(spark, output_dir),
    )


def refresh_clean_curves(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stored_until: date = date(2024, 12, 1),
) -> DataFrame:
    """Incrementally refresh curves stored as of ``stored_until`` and return the changed values."""
    tables = Tables(spark, data_dir)
    store = CurveStore(ResultStore(spark, output_dir), tables.manifest, tables.grid)
    is_stored = col("published_at") < to_utc_midnight(stored_until)
    store.merge(tables.feed.where(is_stored), commit=0)
    return store.refresh(tables.feed.where(~is_stored))


def panel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and date range of each curve's panel before and after cleaning."""
    market = Market.from_feed(Tables(spark, data_dir))
    return cleaning.profile_panel(market.dates(), market.grid)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the dates dropped and the values filled during cleaning, per curve."""
    market = Market.from_feed(Tables(spark, data_dir))
    return cleaning.build_cleaning_audit(market.dates(), market.grid)


def dropped_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dates dropped as sparse or incomplete, with their missing tenors."""
    market = Market.from_feed(Tables(spark, data_dir))
    return cleaning.dropped_dates(market.dates(), market.grid)


def base_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each curve on its latest clean date, the base curve used to value positions."""
    clean_df, grid = _load_clean_curves(spark, data_dir)
    return curves.explode_base_curves_by_tenor(curves.base_curves(clean_df), grid)


def curve_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last three clean dates of each curve, to sanity-check a load."""
    return curves.get_head_and_tail(*_load_clean_curves(spark, data_dir))


def tenor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the clean history of the four benchmark tenors for charting."""
    return curves.get_tenor_history(*_load_clean_curves(spark, data_dir))


def events_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the market events that fall within each curve's clean date range."""
    clean_df, _ = _load_clean_curves(spark, data_dir)
    return events.events_in_range(
        clean_df, Tables(spark, data_dir).read("market_events")
    )


def interpolate_curve_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build constant-maturity yield histories between and beyond the quoted tenors."""
    return curves.interpolate_constant_maturities(
        *_load_clean_curves(spark, data_dir), OFF_GRID_MONTHS
    )


def inversion_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each curve's inversion periods, when the 10Y yield was below the 2Y yield."""
    return curves.find_inversion_periods(*_load_clean_curves(spark, data_dir))


def bootstrap_zero_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap discount factors and zero rates, treating the clean yields as par rates."""
    return curves.build_zero_curves(*_load_clean_curves(spark, data_dir))


def fit_smooth_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a four-parameter Nelson-Siegel model for each curve and clean date."""
    return smoothing.smooth_curves(*_load_clean_curves(spark, data_dir))


def curve_regimes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster all daily curves into five shape regimes and save the centroids."""
    assignments_df, centroids_df = regimes.cluster_shape_regimes(
        *_load_clean_curves(spark, data_dir)
    )
    ResultStore(spark, output_dir).write(regime_centres=centroids_df)
    return assignments_df


def impute_missing_quotes(
    spark: SparkSession, data_dir: str, trained_until: date = date(2024, 10, 1)
) -> DataFrame:
    """Impute forward-filled yields from the other tenors and evaluate on later observed quotes."""
    market = Market.from_feed(Tables(spark, data_dir))
    return imputation.impute_yields(market.curves, market.grid, trained_until)
