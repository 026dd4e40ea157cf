"""Queries for value at risk (VaR), reverse stress testing and hedging."""

from pyspark.sql import DataFrame, SparkSession

from tenorwise.market import Market
from tenorwise.operators import factor_risk, hedging, historical, model_checks
from tenorwise.operators.family_var import compute_family_var
from tenorwise.operators.hierarchy import Hierarchy
from tenorwise.plans.joins import Lookup
from tenorwise.sources.tables import Tables


def _histories(tables: Tables) -> Lookup:
    market = Market.from_feed(tables)
    return historical.build_curve_histories(market.base, market.changes, tables.grid)


def _simulate_history(tables: Tables) -> DataFrame:
    return historical.simulate_history(
        tables.positions, _histories(tables), tables.grid
    )


def factor_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute factor exposures and one-day parametric VaR from key-rate risk."""
    tables = Tables(spark, data_dir)
    curves = Market.from_feed(tables).base_with_sigmas()
    return factor_risk.compute_parametric_var(tables.positions, curves, tables.grid)


def explain_daily_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each portfolio's latest daily P&L to level, slope, curvature and a residual."""
    tables = Tables(spark, data_dir)
    market = Market.from_feed(tables)
    curves = market.base_with_sigmas()
    latest_df = market.curves.where("is_latest")
    return factor_risk.attribute_latest_pnl(
        tables.positions, curves, latest_df, market.scores, tables.grid
    )


def factor_model_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ten-day 99% VaR by simulating all three factors, with full repricing."""
    tables = Tables(spark, data_dir)
    curves = Market.from_feed(tables).base_with_sigmas()
    return factor_risk.compute_simulated_var(tables.positions, curves, tables.grid)


def reverse_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the upward and downward level shocks at which each portfolio reaches its loss limit."""
    tables = Tables(spark, data_dir)
    curves = Market.from_feed(tables).base_with_sigmas()
    portfolios_df = tables.read("portfolios")
    return factor_risk.run_reverse_stress(
        tables.positions, curves, portfolios_df, tables.grid
    )


def historical_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice current positions under each historical curve change, per portfolio and date."""
    return historical.explode_daily_pnl(_simulate_history(Tables(spark, data_dir)))


def historical_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's one-day historical VaR and expected shortfall."""
    return historical.compute_historical_var(_simulate_history(Tables(spark, data_dir)))


def family_historical_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each portfolio family's historical VaR with the sum of its members' VaRs."""
    tables = Tables(spark, data_dir)
    return compute_family_var(
        _simulate_history(tables), Hierarchy(tables.read("portfolios"))
    )


def var_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days on which each portfolio's loss exceeded its trailing 99% VaR."""
    return historical.backtest_var(_simulate_history(Tables(spark, data_dir)))


def shortfall_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each portfolio's expected shortfall to its positions."""
    tables = Tables(spark, data_dir)
    return historical.compute_shortfall_contributions(
        tables.positions, _histories(tables), tables.grid
    )


def validate_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the three-factor model by comparing actual and modelled P&L per portfolio."""
    tables = Tables(spark, data_dir)
    market = Market.from_feed(tables)
    return model_checks.compute_model_errors(
        tables.positions, market.base, market.residuals, tables.grid
    )


def factor_hedges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size the 2Y, 10Y and 30Y bond trades that neutralise each portfolio's factor exposures."""
    tables = Tables(spark, data_dir)
    curves = Market.from_feed(tables).base_with_sigmas()
    return hedging.compute_factor_hedges(tables.positions, curves, tables.grid)


def minimax_hedges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the standard trades that minimise each portfolio's worst-case loss within a budget."""
    tables = Tables(spark, data_dir)
    market = Market.from_feed(tables)
    return hedging.compute_minimax_hedges(
        tables.positions, market.base_with(market.shifts), tables.grid
    )
