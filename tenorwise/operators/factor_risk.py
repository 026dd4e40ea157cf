"""Factor-based portfolio risk: exposures, simulated value at risk (VaR) and reverse stress tests.

``curves`` is always a table of fitted base curves with their one-sigma shifts in ``sigma_bps``.
"""

from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    expr,
    format_string,
    lit,
    raise_error,
    struct,
    when,
)

from tenorwise.functions.bonds import unit_price
from tenorwise.functions.interpolation import interpolate_sql
from tenorwise.functions.numbers import is_finite, collect_sorted_list
from tenorwise.grid import CURVE_KEY, TenorGrid
from tenorwise.operators.bulk_repricing import compute_worst_pnl
from tenorwise.operators.portfolio_series import compute_portfolio_series
from tenorwise.operators.repricing import reprice
from tenorwise.operators.valuation import (
    SLEEVE_KEY,
    compute_key_rate_risk,
    value_positions,
)
from tenorwise.plans.joins import Lookup
from tenorwise.plans.lineage import checkpoint
from tenorwise.sources.folders import materialize_to_parquet

FACTORS = ("level", "slope", "curvature")
EXPOSURE_COLUMNS = tuple(f"{name}_exposure" for name in FACTORS)

# The 99th percentile of the standard normal distribution.
Z_SCORE_99 = 2.326348

# Size and generating vector of a quasi-Monte Carlo lattice on the unit cube. With the points mapped
# to normal draws, the estimated 99th percentile of a linear or quadratic loss lies roughly between
# the true 98.7th and 99.3rd percentiles.
LATTICE_POINTS = 4093
LATTICE_GENERATOR = (1, 1695, 3832)

# Rounds of refining the bracket around a limit crossing, and subintervals searched per round.
REFINEMENT_ROUNDS = 3
REFINEMENT_INTERVALS = 16


def require_three_factor_sigmas() -> Column:
    """Return ``sigma_bps``, failing the query unless it has exactly the three reported factors."""
    error_message = format_string(
        "curve %s must have exactly three factors", "curve_id"
    )
    has_three_factors = array_size("sigma_bps") == len(FACTORS)
    return when(has_three_factors, col("sigma_bps")).otherwise(
        raise_error(error_message)
    )


def compute_factor_exposures(
    positions: DataFrame, curves: Lookup, grid: TenorGrid
) -> DataFrame:
    """Compute the first-order P&L of a one-sigma move in each factor, per portfolio and curve.

    The other columns of ``curves`` are passed through.
    """
    key_rates = compute_key_rate_risk(value_positions(positions, curves, grid), grid)
    return curves.join_to(key_rates, "portfolio_id", count_on=positions).withColumns(
        {
            name: -grid.total(f"key_rates[{{i}}] * sigma_bps[{pc}][{{i}}]")
            for pc, name in enumerate(EXPOSURE_COLUMNS)
        }
    )


def compute_parametric_var(
    positions: DataFrame, curves: DataFrame, grid: TenorGrid
) -> DataFrame:
    """Compute factor exposures and one-day 99% VaR, assuming independent normal factors."""
    sigma = expr(f"sqrt({' + '.join(f'{name} * {name}' for name in EXPOSURE_COLUMNS)})")
    validated_curves = Lookup(
        curves.withColumn("sigma_bps", require_three_factor_sigmas()), CURVE_KEY
    )
    return compute_factor_exposures(positions, validated_curves, grid).select(
        *SLEEVE_KEY,
        *EXPOSURE_COLUMNS,
        sigma.alias("sigma_pnl"),
        (Z_SCORE_99 * sigma).alias("var_99"),
    )


def attribute_latest_pnl(
    positions: DataFrame,
    curves: DataFrame,
    latest_changes: DataFrame,
    scores: DataFrame,
    grid: TenorGrid,
) -> DataFrame:
    """Attribute each portfolio's P&L from its curve's latest change to the three factors.

    A factor's contribution is what the portfolio would lose if only that component of the change
    were reversed. ``unexplained_pnl`` is the residual: tenor-specific moves and factor interactions.
    """

    def build_reversal_scenario(component: str, shift_bps: str) -> Column:
        return struct(
            lit(component).alias("part"), grid.array(f"-{shift_bps}").alias("shift_bps")
        )

    shifts = {"day_pnl": "100 * changes[{i}]"} | {
        f"{name}_pnl": f"sigmas[{pc}] * sigma_bps[{pc}][{{i}}]"
        for pc, name in enumerate(FACTORS)
    }
    scenario_curves = (
        scores.join(latest_changes, ["curve_id", "obs_date"])
        .groupBy("curve_id", "changes")
        .agg(collect_sorted_list("sigmas", "pc").alias("sigmas"))
        .join(curves, "curve_id")
        .withColumn(
            "scenarios",
            array(*[build_reversal_scenario(*item) for item in shifts.items()]),
        )
    )
    return (
        reprice(positions, scenario_curves, grid)
        .groupBy(*SLEEVE_KEY, "base_date")
        .agg(
            *[
                expr(f"sum(if(part = '{component}', -total_pnl, 0)) AS {component}")
                for component in shifts
            ]
        )
        .selectExpr("*", f"{' - '.join(shifts)} AS unexplained_pnl")
    )


def generate_normal_lattice() -> np.ndarray:
    """Generate a deterministic, low-discrepancy sample of three independent standard normals."""
    cells = np.outer(np.arange(LATTICE_POINTS), LATTICE_GENERATOR) % LATTICE_POINTS
    return np.vectorize(NormalDist().inv_cdf)((cells + 0.5) / LATTICE_POINTS)


def compute_simulated_var(
    positions: DataFrame, curves: DataFrame, grid: TenorGrid, horizon_days: int = 10
) -> DataFrame:
    """Compute 99% VaR over ``horizon_days`` by full repricing under three joint normal factors.

    The draws are fixed and the estimate is rounded to the cent, so reruns give identical rows.
    """
    draws = generate_normal_lattice() * np.sqrt(horizon_days)
    tail_count = int(np.ceil(0.01 * len(draws)))
    scenario_curves = curves.withColumn("moves_bps", require_three_factor_sigmas())
    worst_pnl = compute_worst_pnl(
        positions, scenario_curves, grid, tail_count, mix=draws
    )
    return worst_pnl.selectExpr(
        *SLEEVE_KEY, "position_count", "0 - bround(array_max(worst), 2) AS var_99"
    )


def _bracket_limit_crossings(
    positions: DataFrame,
    curves: Lookup,
    limits: DataFrame,
    grid: TenorGrid,
    max_sigmas: int,
) -> DataFrame:
    """Find the integer sigma multiple just ``below`` the first breach, per portfolio and direction."""
    multiples = np.arange(-max_sigmas, max_sigmas + 1, dtype=float)[:, None]
    is_breach_sql = f"k -> pnl[{max_sigmas} + direction * k] <= -loss_limit"
    first_breach_sql = f"nullif(array_position(transform(sequence(1, {max_sigmas}), {is_breach_sql}), true), 0)"
    return (
        compute_portfolio_series(positions, curves, grid, mix=multiples)
        .join(limits, "portfolio_id")
        .selectExpr(
            "portfolio_id", "explode(array(1, -1)) AS direction", "loss_limit", "pnl"
        )
        .selectExpr("* EXCEPT (pnl)", f"double({first_breach_sql} - 1) AS below")
    )


def _refine_crossings(
    valued_positions: DataFrame, crossings: DataFrame, width: float
) -> DataFrame:
    """Advance each ``below`` to the start of the first subinterval of ``width`` to reach the limit.

    ``sigma_multiple`` is the crossing point, linearly interpolated within that subinterval.
    """
    step_size = width / REFINEMENT_INTERVALS
    ytm_sql = f"ytm + direction * (below + step * {step_size}D) * sigma_move"
    loss = expr(f"notional * (unit_price - {unit_price(ytm_sql)})")
    first_breach_sql = (
        "array_position(transform(losses, loss -> loss >= loss_limit), true)"
    )
    crossing_columns = ("portfolio_id", "direction", "loss_limit", "below")
    return (
        Lookup(crossings.select(*crossing_columns), ["portfolio_id"])
        .join_to(valued_positions, "position_id")
        .selectExpr("*", f"explode(sequence(0, {REFINEMENT_INTERVALS})) AS step")
        .groupBy(*crossing_columns, "step")
        .agg(F.sum(loss).alias("loss"))
        .groupBy(*crossing_columns)
        .agg(collect_sorted_list("loss", "step").alias("losses"))
        # The endpoints are known to bracket the limit, even if floating-point error says otherwise.
        .selectExpr(
            "*",
            f"int(greatest(coalesce(nullif({first_breach_sql}, 0), size(losses)), 2)) - 2 AS step",
            "try_divide(loss_limit - losses[step], losses[step + 1] - losses[step]) AS rest",
        )
        .withColumn("below", col("below") + col("step") * step_size)
        .withColumn(
            "sigma_multiple",
            expr(f"below + {step_size}D * least(greatest(rest, 0), 1)"),
        )
    )


def run_reverse_stress(
    positions: DataFrame,
    curves: DataFrame,
    portfolios: DataFrame,
    grid: TenorGrid,
    max_sigmas: int = 100,
) -> DataFrame:
    """Find the smallest up and down level shocks, in sigmas, that hit each portfolio's loss limit.

    Losses are not necessarily monotonic, so all integer multiples are evaluated before the first
    crossing is refined. Each round aggregates all portfolios at once.
    """
    level_shocks = Lookup(
        curves.selectExpr("*", "slice(sigma_bps, 1, 1) AS moves_bps"), CURVE_KEY
    )
    limits = portfolios.where(is_finite("loss_limit") & (col("loss_limit") > 0))
    brackets = checkpoint(
        _bracket_limit_crossings(positions, level_shocks, limits, grid, max_sigmas)
    )

    valued_positions = materialize_to_parquet(
        value_positions(positions, level_shocks, grid, by_portfolio=True).selectExpr(
            "position_id",
            "portfolio_id",
            "notional",
            "coupon_rate",
            "frequency",
            "periods",
            "ytm",
            "unit_price",
            f"{interpolate_sql('sigma_bps[0]')} * 1e-4 AS sigma_move",
        )
    )
    crossings = brackets.where("below IS NOT NULL")
    for refinement in range(REFINEMENT_ROUNDS):
        crossings = _refine_crossings(
            valued_positions, crossings, REFINEMENT_INTERVALS**-refinement
        )

    return crossings.unionByName(
        brackets.where("below IS NULL"), allowMissingColumns=True
    ).selectExpr(
        "portfolio_id",
        "direction",
        "loss_limit",
        "below IS NOT NULL AS reached",
        "sigma_multiple",
    )
