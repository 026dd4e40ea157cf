"""Hedges using the standard instruments, solved independently per portfolio and curve."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr

from tenorwise.functions.arrow import (
    split_to_list_array,
    matrix_to_list_array,
    list_array_to_matrix,
    to_struct_array,
)
from tenorwise.functions.bonds import (
    BASIS_POINT,
    DEFAULT_PAYMENTS_PER_YEAR,
    compute_unit_premiums,
)
from tenorwise.functions.numbers import collect_sorted_list
from tenorwise.grid import CURVE_KEY, TenorGrid
from tenorwise.operators.factor_risk import (
    EXPOSURE_COLUMNS,
    compute_factor_exposures,
    require_three_factor_sigmas,
)
from tenorwise.operators.positions import STANDARD_BOOK, build_standard_book
from tenorwise.operators.repricing import apply_scenarios, reprice
from tenorwise.operators.valuation import SLEEVE_KEY, with_valuations
from tenorwise.plans.joins import Lookup

FACTOR_HEDGE_TENORS = ("2Y", "10Y", "30Y")
# Below this singular value ratio, the exposure matrix is too ill-conditioned to hedge three factors.
MIN_SINGULAR_RATIO = 1e-6

PIVOT_TOLERANCE = 1e-10


def compute_factor_hedges(
    positions: DataFrame, curves: DataFrame, grid: TenorGrid
) -> DataFrame:
    """Compute notionals of three par bonds that offset each portfolio's factor exposures per curve.

    ``curves`` must contain ``yields`` and ``sigma_bps``. The hedge exposure matrix is inverted once
    per curve, so each portfolio needs only a matrix-vector product.
    """
    tenor_indices = [grid.slot(tenor) for tenor in FACTOR_HEDGE_TENORS]
    periods = np.floor(np.array(grid.years)[tenor_indices] * DEFAULT_PAYMENTS_PER_YEAR)
    num_tenors = len(grid)

    @arrow_udf("array<double>")
    def invert_exposures(yields: pa.Array, sigma_bps: pa.Array) -> pa.Array:
        par_rates = (
            list_array_to_matrix(yields, num_tenors)[:, tenor_indices]
            / 100
            / DEFAULT_PAYMENTS_PER_YEAR
        )
        pnl_per_bp = compute_unit_premiums(
            par_rates, par_rates + BASIS_POINT / DEFAULT_PAYMENTS_PER_YEAR, periods
        )
        shifts = list_array_to_matrix(sigma_bps.flatten(), num_tenors)[
            :, tenor_indices
        ].reshape(-1, 3, 3)
        matrices = np.nan_to_num(
            pnl_per_bp[:, None, :] * shifts, posinf=0.0, neginf=0.0
        )
        singular_values = np.linalg.svd(matrices, compute_uv=False)
        is_invertible = (
            singular_values[:, -1] > MIN_SINGULAR_RATIO * singular_values[:, 0]
        )
        return split_to_list_array(
            pa.array(np.linalg.inv(matrices[is_invertible]).ravel()), is_invertible * 9
        )

    def notional_sql(hedge_idx: int, tenor: str) -> str:
        terms = (
            f"inverse[{3 * hedge_idx + pc}] * {name}"
            for pc, name in enumerate(EXPOSURE_COLUMNS)
        )
        return f"0 - ({' + '.join(terms)}) AS notional_{tenor.lower()}"

    notional_exprs = [notional_sql(*hedge) for hedge in enumerate(FACTOR_HEDGE_TENORS)]
    curves_with_inverse = curves.withColumn(
        "inverse", invert_exposures("yields", require_three_factor_sigmas())
    )
    exposures = compute_factor_exposures(
        positions, Lookup(curves_with_inverse, CURVE_KEY), grid
    )
    return exposures.where("size(inverse) > 0").selectExpr(*SLEEVE_KEY, *notional_exprs)


def solve_linear_programs(
    a_ub: np.ndarray, b_ub: np.ndarray, objective: np.ndarray
) -> np.ndarray:
    """Maximise ``objective @ x`` subject to ``a_ub @ x <= b_ub`` and ``x >= 0``, in batch.

    Each problem must have a finite optimum and non-negative ``b_ub``. Uses the simplex method with
    Bland's rule to prevent cycling.
    """
    num_problems, num_constraints, num_vars = a_ub.shape
    tableau = np.zeros(
        (num_problems, num_constraints + 1, num_vars + num_constraints + 1)
    )
    tableau[:, :-1, :num_vars] = a_ub
    tableau[:, :-1, num_vars:-1] = np.eye(num_constraints)
    tableau[:, :-1, -1] = b_ub
    tableau[:, -1, :num_vars] = objective
    basis = np.tile(num_vars + np.arange(num_constraints), (num_problems, 1))

    active = np.arange(num_problems)
    while len(
        active := active[(tableau[active, -1, :-1] > PIVOT_TOLERANCE).any(axis=1)]
    ):
        active_tableau = tableau[active]
        batch_idx = np.arange(len(active))
        entering = (active_tableau[:, -1, :-1] > PIVOT_TOLERANCE).argmax(axis=1)
        pivot_col = active_tableau[batch_idx, :, entering]
        ratios = np.full((len(active), num_constraints), np.inf)
        rhs = np.maximum(active_tableau[:, :-1, -1], 0)
        np.divide(
            rhs,
            pivot_col[:, :-1],
            out=ratios,
            where=pivot_col[:, :-1] > PIVOT_TOLERANCE,
        )
        is_min_ratio = ratios == ratios.min(axis=1, keepdims=True)
        leaving = np.where(is_min_ratio, basis[active], np.inf).argmin(axis=1)

        pivot_row = (
            active_tableau[batch_idx, leaving] / pivot_col[batch_idx, leaving, None]
        )
        active_tableau -= pivot_col[:, :, None] * pivot_row[:, None, :]
        active_tableau[batch_idx, leaving] = pivot_row
        tableau[active], basis[active, leaving] = active_tableau, entering

    solution = np.zeros((num_problems, num_vars + num_constraints))
    np.put_along_axis(solution, basis, tableau[:, :-1, -1], axis=1)
    return solution[:, :num_vars]


def solve_minimax_weights(
    scenario_pnl: np.ndarray, hedge_pnl: np.ndarray
) -> np.ndarray:
    """Find the signed hedge weights, with L1 norm at most 1, that maximise the worst-case P&L.

    ``scenario_pnl`` has shape (problems, scenarios) and ``hedge_pnl`` has shape (problems,
    scenarios, instruments). The decision variables are the improvement in worst-case P&L, the
    amounts bought and the amounts sold.
    """
    num_problems, num_scenarios, num_instruments = hedge_pnl.shape
    a_ub = np.zeros((num_problems, num_scenarios + 1, 2 * num_instruments + 1))
    a_ub[:, :-1, 0] = 1.0
    a_ub[:, :-1, 1:] = np.concatenate([-hedge_pnl, hedge_pnl], axis=2)
    a_ub[:, -1, 1:] = 1.0
    b_ub = np.column_stack(
        [scenario_pnl - scenario_pnl.min(axis=1, keepdims=True), np.ones(num_problems)]
    )
    trades = solve_linear_programs(a_ub, b_ub, np.eye(2 * num_instruments + 1)[0])[
        :, 1:
    ]
    return trades[:, :num_instruments] - trades[:, num_instruments:]


def compute_minimax_hedges(
    positions: DataFrame, curves: DataFrame, grid: TenorGrid, budget_share: float = 0.25
) -> DataFrame:
    """Compute the trades in the standard book that minimise each portfolio's worst-case loss.

    ``curves`` must contain ``yields`` and ``scenarios``. Gross hedge notional is capped at
    ``budget_share`` of the portfolio's gross notional on that curve. Spark first aggregates
    positions to one P&L per scenario, so problem size is independent of portfolio size.
    """
    num_instruments = len(STANDARD_BOOK)

    @arrow_udf("struct<notionals array<double>, hedged_loss double>")
    def solve_hedges(
        scenario_pnl: pa.Array, unit_pnl: pa.Array, budgets: pa.Array
    ) -> pa.Array:
        unhedged_pnl = list_array_to_matrix(scenario_pnl, len(scenario_pnl[0]))
        hedge_pnl = list_array_to_matrix(unit_pnl, num_instruments).reshape(
            *unhedged_pnl.shape, num_instruments
        )
        budget = budgets.to_numpy()[:, None]
        notionals = budget * solve_minimax_weights(unhedged_pnl / budget, hedge_pnl)
        hedged_pnl = unhedged_pnl + np.einsum("psi,pi->ps", hedge_pnl, notionals)
        return to_struct_array(
            notionals=matrix_to_list_array(notionals),
            hedged_loss=-hedged_pnl.min(axis=1),
        )

    curve_lookup = Lookup(curves, CURVE_KEY)
    unit_pnl_by_curve = (
        apply_scenarios(
            with_valuations(build_standard_book(curve_lookup.rows), grid), grid
        )
        .withColumn("unit", expr("total_pnl / notional"))
        .groupBy("curve_id")
        .agg(
            collect_sorted_list("unit", "pc", "shock_ord", "position_id").alias("units")
        )
    )
    sleeves = (
        reprice(positions, curve_lookup, grid, by_portfolio=True)
        .groupBy(*SLEEVE_KEY, "pc", "shock_ord")
        .agg(F.sum("total_pnl").alias("pnl"), F.sum(F.abs("notional")).alias("gross"))
        .groupBy(*SLEEVE_KEY)
        .agg(
            collect_sorted_list("pnl", "pc", "shock_ord").alias("results"),
            (budget_share * F.max("gross")).alias("budget"),
        )
    )
    return (
        Lookup(unit_pnl_by_curve, CURVE_KEY)
        .join_to(sleeves, "portfolio_id", count_on=positions)
        .withColumn("best", solve_hedges("results", "units", "budget"))
        .selectExpr(
            *SLEEVE_KEY,
            "budget",
            "-array_min(results) AS unhedged_loss",
            *[
                f"best.notionals[{idx}] AS {kind}_{years}y"
                for idx, (_, kind, years) in enumerate(STANDARD_BOOK)
            ],
            "best.hedged_loss",
        )
    )
