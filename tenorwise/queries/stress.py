"""Queries for P&L under factor scenarios, user-defined stress scenarios and historical events."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tenorwise.grid import CURVE_KEY
from tenorwise.jobs.merges import PnlStore
from tenorwise.jobs.risk_run import RiskRun
from tenorwise.market import Market, PointInTimeMarkets
from tenorwise.operators import events, limits, netting, pnl_reports, severity, stress
from tenorwise.operators.curves import base_curves
from tenorwise.operators.hierarchy import Hierarchy
from tenorwise.operators.positions import build_standard_book
from tenorwise.operators.repricing import PNL_COLUMNS, apply_scenarios, reprice
from tenorwise.operators.scenarios import SCENARIO_KEY, filter_scenarios
from tenorwise.operators.valuation import with_valuations
from tenorwise.plans.joins import Lookup
from tenorwise.settings import DEFAULT_SETTINGS
from tenorwise.sources.results import ResultStore
from tenorwise.sources.tables import Tables


def _base(tables: Tables) -> Lookup:
    return Lookup(base_curves(Market.from_feed(tables).clean()), CURVE_KEY)


def _compute_scenario_pnl(tables: Tables) -> DataFrame:
    market = Market.from_feed(tables)
    curves = market.base_with(market.shifts)
    return reprice(tables.positions, curves, tables.grid, by_portfolio=True)


def _compute_sigma_pnl(tables: Tables, *scenario_keys: tuple[int, str]) -> DataFrame:
    """Compute position P&L, repricing only the sigma scenarios in ``scenario_keys``."""
    market = Market.from_feed(tables)
    curves = market.base_with(filter_scenarios(market.sigma_shifts, scenario_keys))
    return reprice(
        tables.positions, curves, tables.grid, by_portfolio=len(scenario_keys) > 1
    )


def reprice_scenarios(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each position's P&L under each factor scenario, split into its three components."""
    tables = Tables(spark, data_dir)
    run = RiskRun.from_feed(tables, output_dir, positions=tables.positions)
    run.run(run.stages(through="reprice_scenarios"))
    return run.results.read("scenario_pnl").drop("instrument", "base_date")


def standard_book_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stress the same four instruments on every curve for a like-for-like comparison."""
    market = Market.from_feed(Tables(spark, data_dir))
    valued_df = with_valuations(
        build_standard_book(market.base_with(market.shifts)), market.grid
    )
    measure_cols = (
        "base_ytm_pct",
        "dv01",
        "delta_yield_bps",
        "new_price",
        *PNL_COLUMNS,
        "residual_pnl",
    )
    pnl_df = apply_scenarios(valued_df, market.grid)
    return pnl_df.select("curve_id", *SCENARIO_KEY, "instrument", *measure_cols)


def portfolio_scenario_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main report: P&L by portfolio, curve and scenario, rounded to whole units."""
    return pnl_reports.summarize_portfolios(
        _compute_scenario_pnl(Tables(spark, data_dir))
    )


def scenario_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report position-level P&L under the two-sigma level shock, rounded for display."""
    return pnl_reports.build_drilldown(
        _compute_sigma_pnl(Tables(spark, data_dir), pnl_reports.HEADLINE_SCENARIO)
    )


def pnl_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each portfolio's level-by-slope heat map by summing the P&L of the separate shocks."""
    return pnl_reports.build_pnl_grid(
        _compute_sigma_pnl(Tables(spark, data_dir), *pnl_reports.GRID_SCENARIOS)
    )


def key_scenario_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each portfolio's P&L to its instruments in five key scenarios, with totals."""
    pnl_df = _compute_sigma_pnl(
        Tables(spark, data_dir), *DEFAULT_SETTINGS.key_scenarios
    )
    return pnl_reports.attribute_pnl_by_instrument(pnl_df)


def joint_shock_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice under joint level and slope shocks and measure the additive approximation's error."""
    tables = Tables(spark, data_dir)
    market = Market.from_feed(tables)
    shifts_df = market.sigma_shifts
    return pnl_reports.build_joint_shock_grid(
        tables.positions, market.base, shifts_df, tables.grid
    )


def worst_scenario_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the worst scenario per portfolio and curve, with its five largest position losses."""
    tables = Tables(spark, data_dir)
    market = Market.from_feed(tables)
    curves = market.base_with(market.shifts)
    return pnl_reports.find_largest_losers(tables.positions, curves, tables.grid)


def approx_pnl_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each scenario's position P&L distribution and portfolios with a losing position."""
    return pnl_reports.estimate_pnl_distribution(
        _compute_scenario_pnl(Tables(spark, data_dir))
    )


def refresh_scenario_pnl(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh stored scenario P&L for changed positions and report the change per portfolio."""
    tables = Tables(spark, data_dir)
    market = Market.from_feed(tables)
    store = PnlStore(
        ResultStore(spark, output_dir), market.base_with(market.shifts), tables.grid
    )
    store.open(tables.positions)
    return store.refresh(tables.read("position_changes"))


def explain_stress_change(
    spark: SparkSession, data_dir: str, old_run: date = date(2024, 12, 1)
) -> DataFrame:
    """Attribute the headline P&L change since ``old_run`` to curve, model and position changes."""
    tables = Tables(spark, data_dir)
    market = PointInTimeMarkets(tables, [old_run, date.max])
    headline_shifts_df = filter_scenarios(
        market.sigma_shifts, [pnl_reports.HEADLINE_SCENARIO]
    )
    runs_df = market.base.join(headline_shifts_df, list(market.keys))
    old_df, new_df = (
        runs_df.where(col("cutoff") == cutoff) for cutoff in (old_run, date.max)
    )
    changes_df = tables.read("position_changes")
    return pnl_reports.attribute_pnl_change(
        tables.positions, changes_df, old_df, new_df, tables.grid
    )


def stress_pnl(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reprice all portfolios under the user-defined scenarios and save the stressed curves."""
    tables = Tables(spark, data_dir)
    grid = tables.grid
    base_lookup = _base(tables)
    shifts_df = tables.read("stress_shifts")
    scenarios = stress.StressScenarios(shifts_df, grid)
    ResultStore(spark, output_dir).write(
        stressed_curves=stress.stressed_curves(base_lookup.rows, scenarios, grid),
        ignored_shifts=stress.ignored_shifts(shifts_df, grid),
    )
    return stress.compute_stress_totals(tables.positions, base_lookup, scenarios, grid)


def stress_limit_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each portfolio's worst user-defined stress loss with its limit and flag breaches."""
    tables = Tables(spark, data_dir)
    scenarios = stress.StressScenarios(tables.read("stress_shifts"), tables.grid)
    totals_df = stress.compute_stress_totals(
        tables.positions, _base(tables), scenarios, tables.grid
    )
    return stress.compute_limit_usage(totals_df, tables.read("portfolios"))


def hierarchy_stress_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each portfolio family's worst user-defined stress loss with its root's limit."""
    tables = Tables(spark, data_dir)
    scenarios = stress.StressScenarios(tables.read("stress_shifts"), tables.grid)
    return stress.compute_family_limit_usage(
        tables.positions,
        _base(tables),
        scenarios,
        tables.read("portfolios"),
        tables.grid,
    )


def scenario_netting_benefit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each portfolio family's stress netting benefit and its worst and best members."""
    tables = Tables(spark, data_dir)
    scenarios = stress.StressScenarios(tables.read("stress_shifts"), tables.grid)
    totals_df = stress.compute_stress_totals(
        tables.positions, _base(tables), scenarios, tables.grid
    )
    return netting.compute_netting_benefit(
        totals_df, Hierarchy(tables.read("portfolios"))
    )


def stress_scenario_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Express user-defined scenarios in factor sigmas and find the fastest comparable past move."""
    tables = Tables(spark, data_dir)
    market = Market.from_feed(tables)
    scenarios = stress.StressScenarios(tables.read("stress_shifts"), tables.grid)
    return severity.compute_scenario_severity(
        market.curves, market.model, scenarios, tables.grid
    )


def limit_breach_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the position changes and find every stress limit breach period, however short."""
    tables = Tables(spark, data_dir)
    scenarios = stress.StressScenarios(tables.read("stress_shifts"), tables.grid)
    changes_df = tables.read("position_changes")
    portfolios_df = tables.read("portfolios")
    return limits.find_breach_periods(
        tables.positions,
        changes_df,
        _base(tables),
        scenarios,
        portfolios_df,
        tables.grid,
    )


def event_replay_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice current positions under the curve move in the week after each past market event."""
    tables = Tables(spark, data_dir)
    market = Market.from_feed(tables)
    event_moves_df = events.event_moves(
        market.curves, tables.read("market_events"), tables.grid
    )
    return events.replay_events(
        tables.positions, market.base, event_moves_df, tables.grid
    )
