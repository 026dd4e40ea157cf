"""Full repricing of positions under a few scenarios each, with P&L attribution.

Scenarios are stored as one array column per curve, so positions are joined and valued once, and
are exploded to one row per scenario only after that join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tenorwise.functions.bonds import unit_price
from tenorwise.functions.interpolation import interpolate_sql
from tenorwise.functions.numbers import sum_columns
from tenorwise.grid import TenorGrid
from tenorwise.operators.scenarios import SCENARIO_KEY
from tenorwise.operators.valuation import SLEEVE_KEY, unit_value_sql, value_positions
from tenorwise.plans.joins import Lookup
from tenorwise.sources.schemas import SCENARIO_PNL_LAYOUT

PNL_COLUMNS = ("total_pnl", "duration_pnl", "convexity_pnl")

# Tolerance for comparing monetary amounts.
CENT = 0.01


def apply_scenarios(valued_positions: DataFrame, grid: TenorGrid) -> DataFrame:
    """Explode each valued position's ``scenarios`` array and fully reprice it under each scenario.

    Terms and coupon are held constant. ``total_pnl`` is decomposed into ``duration_pnl``,
    ``convexity_pnl`` and the remaining ``residual_pnl``. The duration and convexity terms scale
    with price for a bond, but with notional for a swap, whose value is near zero.
    """
    return (
        valued_positions.selectExpr("* EXCEPT (scenarios)", "inline(scenarios)")
        .selectExpr("*", f"{interpolate_sql('shift_bps')} AS delta_yield_bps")
        .selectExpr("*", "delta_yield_bps * 1e-4 AS move")
        .selectExpr(
            "*", f"{unit_value_sql(unit_price('ytm + move'))} AS new_unit_value"
        )
        .selectExpr("* EXCEPT (move)", "price AS base_price")
        .selectExpr("*", *SCENARIO_PNL_LAYOUT.derived)
    )


def reprice(
    positions: DataFrame,
    curves: DataFrame | Lookup,
    grid: TenorGrid,
    by_portfolio: bool = False,
) -> DataFrame:
    """Value and reprice raw positions on ``curves``, which must have ``yields`` and ``scenarios``."""
    return apply_scenarios(value_positions(positions, curves, grid, by_portfolio), grid)


def aggregate_pnl(
    pnl: DataFrame, keys: Sequence[str] = (*SLEEVE_KEY, *SCENARIO_KEY)
) -> DataFrame:
    """Sum position P&L without rounding, by default per portfolio, curve and scenario."""
    return pnl.groupBy(*keys).agg(
        count("*").alias("position_count"), *sum_columns(*PNL_COLUMNS)
    )
