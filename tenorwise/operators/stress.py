"""User-defined stress scenarios, applied uniformly to every curve, and loss limit checks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    when,
)

from tenorwise.functions.numbers import is_finite, sum_columns
from tenorwise.grid import TenorGrid
from tenorwise.operators.hierarchy import Hierarchy
from tenorwise.operators.repricing import CENT, apply_scenarios, aggregate_pnl
from tenorwise.operators.scenarios import group_scenarios, shock_curves
from tenorwise.operators.valuation import value_positions
from tenorwise.plans.joins import Lookup
from tenorwise.plans.lineage import checkpoint_measured

SCENARIOS_PER_BATCH = 256


class StressScenarios:
    """Any number of user-defined scenarios, hashed into batches for joining to other rows.

    Missing or non-finite shifts default to zero. Shifts for tenors outside the grid are ignored
    rather than interpolated.
    """

    def __init__(self, stress_shifts: DataFrame, grid: TenorGrid):
        finite_shift = when(is_finite("shift_bps"), col("shift_bps"))
        scenarios, metrics = checkpoint_measured(
            stress_shifts.withColumn("shift_bps", finite_shift)
            .groupBy("scenario")
            .agg(grid.pack("shift_bps").alias("given"))
            .select(
                "scenario", grid.array("coalesce(given[{i}], 0)").alias("shift_bps")
            ),
            count=count("*"),
        )
        self._last_pack = metrics["count"] // SCENARIOS_PER_BATCH
        batched = scenarios.withColumn(
            "pack", pmod(F.hash("scenario"), lit(self._last_pack + 1))
        )
        self._packs = Lookup(group_scenarios(batched, ["pack"]), ["pack"])

    def attach(self, df: DataFrame, salt_by: str) -> DataFrame:
        """Replicate each row of ``df`` once per batch, adding that batch's ``scenarios`` array."""
        batch_ids = explode(sequence(lit(0), lit(self._last_pack)))
        return self._packs.join_to(df.withColumn("pack", batch_ids), salt_by).drop(
            "pack"
        )


def ignored_shifts(stress_shifts: DataFrame, grid: TenorGrid) -> DataFrame:
    """Return the shifts ignored for an unknown tenor or a non-finite value, with the ``reason``."""
    reason = when(~grid.has_tenor(), "unknown_tenor").when(
        ~is_finite("shift_bps"), "not_finite"
    )
    return stress_shifts.withColumn("reason", reason).where("reason IS NOT NULL")


def stressed_curves(
    base_curves: DataFrame, scenarios: StressScenarios, grid: TenorGrid
) -> DataFrame:
    """Apply each scenario to every base curve, returning one row per tenor."""
    curves_with_shifts = scenarios.attach(base_curves, "curve_id").select(
        "curve_id", "yields", inline("scenarios")
    )
    return shock_curves(curves_with_shifts, grid, "scenario")


def compute_stress_totals(
    positions: DataFrame,
    base_curves: DataFrame | Lookup,
    scenarios: StressScenarios,
    grid: TenorGrid,
) -> DataFrame:
    """Aggregate stress P&L per portfolio and scenario, across all curves."""
    valued_positions = value_positions(positions, base_curves, grid, by_portfolio=True)
    pnl = apply_scenarios(scenarios.attach(valued_positions, "position_id"), grid)
    return aggregate_pnl(pnl, ("portfolio_id", "scenario"))


def get_valid_limits(portfolios: DataFrame) -> DataFrame:
    """Return the ``portfolio_id`` and ``loss_limit`` where the limit is finite and non-negative."""
    is_valid = is_finite("loss_limit") & (col("loss_limit") >= 0)
    return portfolios.where(is_valid).select("portfolio_id", "loss_limit")


def _find_worst_losses(totals: DataFrame) -> DataFrame:
    return (
        totals.withColumn(
            "least", F.min("total_pnl").over(Window.partitionBy("portfolio_id"))
        )
        .where(col("total_pnl") <= col("least") + CENT)
        .groupBy("portfolio_id")
        .agg(
            F.min("scenario").alias("worst_scenario"),
            expr("greatest(0D, -min(least)) AS worst_loss"),
        )
    )


def _compare_to_limits(losses: DataFrame, portfolios: DataFrame) -> DataFrame:
    return losses.join(get_valid_limits(portfolios), "portfolio_id", "left").selectExpr(
        "*",
        "try_divide(worst_loss, loss_limit) AS limit_usage",
        f"coalesce(worst_loss - loss_limit > {CENT}D, false) AS breached",
    )


def compute_limit_usage(totals: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Compare each portfolio's worst stress loss with its loss limit, if it has a valid one.

    Scenarios within a cent of the worst loss count as tied, and the first by name is reported.
    """
    return _compare_to_limits(_find_worst_losses(totals), portfolios)


def compute_family_limit_usage(
    positions: DataFrame,
    base_curves: Lookup,
    scenarios: StressScenarios,
    portfolios: DataFrame,
    grid: TenorGrid,
) -> DataFrame:
    """Like :func:`compute_limit_usage`, but roll up each listed portfolio with its descendants.

    Gains and losses are netted within each scenario before the worst is selected.
    """
    hierarchy = Hierarchy(portfolios)
    grouped_positions = value_positions(positions, base_curves, grid).groupBy(
        "portfolio_id"
    )
    position_counts = hierarchy.family_totals(
        grouped_positions.agg(count("*").alias("position_count"))
    )
    portfolio_totals = compute_stress_totals(positions, base_curves, scenarios, grid)
    portfolio_pnl = portfolio_totals.select("portfolio_id", "scenario", "total_pnl")
    rolled_up_pnl = hierarchy.roll_up(
        portfolio_pnl, ["scenario"], sum_columns("total_pnl")
    )
    losses = (
        position_counts.drop("in_loop")
        .join(_find_worst_losses(rolled_up_pnl), "portfolio_id", "left")
        .withColumn("worst_loss", coalesce("worst_loss", lit(0.0)))
    )
    return _compare_to_limits(losses, portfolios)
