"""Queries that fit the yield curve factor model and calibrate shocks from it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tenorwise.grid import TenorGrid
from tenorwise.jobs.risk_run import RiskRun
from tenorwise.jobs.training import train_model
from tenorwise.market import Market
from tenorwise.operators import (
    cross_curve,
    events,
    factors,
    model_checks,
    scenarios,
    volatility,
)
from tenorwise.settings import DEFAULT_SETTINGS, Settings
from tenorwise.sources.results import ResultStore
from tenorwise.sources.saved_stages import read_model
from tenorwise.sources.tables import Tables


def _load_daily_changes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, TenorGrid]:
    """Return daily changes and the tenor grid, without checkpointing, for single-pass jobs."""
    market = Market.from_feed(Tables(spark, data_dir))
    return (
        factors.daily_changes(factors.with_changes(market.clean(), market.grid)),
        market.grid,
    )


def daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and standardise each tenor's yield change between consecutive clean dates."""
    changes_df, grid = _load_daily_changes(spark, data_dir)
    return factors.explode_changes_by_tenor(factors.standardize(changes_df, grid), grid)


def fit_curve_factors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit level, slope and curvature factors to each curve, and save the model and its scores."""
    run = RiskRun.from_feed(Tables(spark, data_dir), output_dir, settings=settings)
    run.run(run.stages(through="fit_curve_factors"))
    return run.results.read("loadings")


def calibrate_scenarios(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Calibrate six shocks per factor from the saved scores and save them as basis-point shifts."""
    run = RiskRun.from_feed(Tables(spark, data_dir), output_dir, settings=settings)
    run.run(run.stages(through="calibrate_scenarios"))
    return run.results.read("scenario_shifts")


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trained_until: date = date(2024, 10, 1),
) -> DataFrame:
    """Train and save a model on changes before ``trained_until``, reload it and score the rest."""
    market = Market.from_feed(Tables(spark, data_dir))
    results = ResultStore(spark, output_dir)
    train_model(market, trained_until, results)
    holdout_df = market.changes.where(col("obs_date") >= trained_until)
    return factors.compute_factor_scores(
        holdout_df, read_model(results, market.grid), market.grid
    )


def factor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the level, slope and curvature scores of each daily curve change."""
    return Market.from_feed(Tables(spark, data_dir)).scores.drop("sigmas")


def explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each curve's explained variance ratio, per factor and cumulatively."""
    return factors.compute_explained_variance(
        factors.fit_factors(*_load_daily_changes(spark, data_dir))
    )


def loadings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each curve's loadings as a labelled component-by-tenor matrix."""
    changes_df, grid = _load_daily_changes(spark, data_dir)
    return factors.build_loadings_report(factors.fit_factors(changes_df, grid), grid)


def shock_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise scores per factor: standard deviation, sigma shocks, tail percentiles, extremes."""
    return Market.from_feed(Tables(spark, data_dir)).shock_summary


def shock_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days that exceeded each sigma shock, to measure its empirical severity."""
    return scenarios.compute_shock_coverage(
        Market.from_feed(Tables(spark, data_dir)).scores
    )


def shocked_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each base curve under all 18 scenarios, for downstream pricing systems."""
    market = Market.from_feed(Tables(spark, data_dir))
    base_with_shifts_df = market.base.join(market.shifts, "curve_id")
    return scenarios.shock_curves(
        base_with_shifts_df, market.grid, *scenarios.SCENARIO_KEY
    )


def curve_fan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each base curve with its four sigma-shocked curves, per factor."""
    market = Market.from_feed(Tables(spark, data_dir))
    return scenarios.build_curve_fan(market.base, market.sigma_shifts, market.grid)


def factor_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each daily change from the factors and return the residuals."""
    return Market.from_feed(Tables(spark, data_dir)).residuals


def rich_cheap_tenors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each curve's tenors by how far recent residuals deviate from their historical range."""
    market = Market.from_feed(Tables(spark, data_dir))
    return model_checks.rank_rich_cheap_tenors(market.residuals, market.grid)


def shock_confidence_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a 90% confidence band for each one-sigma shift by refitting on bootstrap samples."""
    market = Market.from_feed(Tables(spark, data_dir))
    return model_checks.compute_shock_bands(market.changes, market.model, market.grid)


def rolling_factor_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit at each month end on the last 250 changes to track drift in loadings and shocks."""
    changes_df, grid = _load_daily_changes(spark, data_dir)
    return scenarios.compute_model_drift(
        factors.fit_rolling_factors(changes_df, grid), grid
    )


def extreme_factor_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dates of each factor's most extreme scores, with the nearest market event."""
    tables = Tables(spark, data_dir)
    return events.extreme_days(
        Market.from_feed(tables).scores, tables.read("market_events")
    )


def ten_day_shocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ten-day factor shocks with daily shocks scaled by the square root of time."""
    return scenarios.compute_holding_period_shocks(
        Market.from_feed(Tables(spark, data_dir)).scores, 10
    )


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tenor's rolling-window and exponentially weighted daily volatility."""
    return volatility.compute_rolling_volatility(*_load_daily_changes(spark, data_dir))


def approx_change_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of daily changes across all curves, as market-wide shock sizes."""
    return volatility.estimate_market_percentiles(*_load_daily_changes(spark, data_dir))


def forecast_factor_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model each factor's volatility clustering and forecast its sigma for the next date."""
    return volatility.forecast_volatility(
        Market.from_feed(Tables(spark, data_dir)).scores
    )


def correlated_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each curve's top five peers by level correlation, as candidate proxies and hedges."""
    return cross_curve.find_most_correlated_curves(
        Market.from_feed(Tables(spark, data_dir)).scores
    )


def cross_curve_factors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit three factors jointly across all fitted curves, save the loadings and score each date."""
    market = Market.from_feed(Tables(spark, data_dir))
    fitted_changes_df = market.changes.join(market.model, "curve_id", "left_semi")
    standardized_df = factors.standardize(fitted_changes_df, market.grid)
    scores_df, loadings_df = cross_curve.fit_market_factors(
        standardized_df, market.grid
    )
    ResultStore(spark, output_dir).write(market_loadings=loadings_df)
    return scores_df
