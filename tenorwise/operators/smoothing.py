"""Nelson-Siegel curve fitting: level, slope and curvature, with decay parameter ``tau`` in years."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tenorwise.functions.arrow import list_array_to_matrix, to_struct_array
from tenorwise.grid import TenorGrid

TAUS = np.geomspace(0.25, 10.0, 512)

_FIT_COLUMNS = ("beta_0", "beta_1", "beta_2", "tau", "rmse_bps")


def build_nelson_siegel_basis(years: np.ndarray, taus: np.ndarray) -> np.ndarray:
    """Return the level, slope and curvature loadings, with shape ``(taus, tenors, 3)``."""
    x = years / taus[:, None]
    slope = -np.expm1(-x) / x
    return np.stack([np.ones_like(x), slope, slope - np.exp(-x)], axis=2)


def fit_nelson_siegel(years: np.ndarray, yields: np.ndarray) -> np.ndarray:
    """Return the least-squares betas, tau and RMSE in basis points for each row of ``yields``.

    For a given tau the fit is linear and its squared error is a fixed quadratic form of the yields.
    One matrix product therefore grid-searches tau for every curve, and parabolic interpolation
    refines the best value.
    """
    design = build_nelson_siegel_basis(years, TAUS)
    residual_projector = np.eye(len(years)) - design @ np.linalg.pinv(design)
    centred = yields - yields.mean(axis=1, keepdims=True)
    outer_products = (centred[:, :, None] * centred[:, None, :]).reshape(
        len(yields), -1
    )
    squared_errors = outer_products @ residual_projector.reshape(len(TAUS), -1).T

    best_index = squared_errors.argmin(axis=1)
    mid_index = best_index.clip(1, len(TAUS) - 2)
    left, centre, right = (
        squared_errors[np.arange(len(best_index)), mid_index + offset]
        for offset in (-1, 0, 1)
    )
    second_diff = left - 2 * centre + right
    refined_index = np.where(
        second_diff > 0,
        mid_index + (left - right) / (2 * np.where(second_diff > 0, second_diff, 1)),
        best_index,
    )
    taus = np.interp(refined_index, np.arange(len(TAUS)), TAUS)

    design = build_nelson_siegel_basis(years, taus)
    betas = np.linalg.solve(design.mT @ design, design.mT @ yields[:, :, None])
    rmse = np.sqrt(np.mean(((design @ betas)[:, :, 0] - yields) ** 2, axis=1))
    return np.column_stack([betas[:, :, 0], taus, 100 * rmse])


def smooth_curves(curves: DataFrame, grid: TenorGrid) -> DataFrame:
    """Fit Nelson-Siegel parameters to every clean curve, without a shuffle."""
    years = np.array(grid.years)

    @arrow_udf(", ".join(f"{name} double" for name in _FIT_COLUMNS))
    def fit(yields: pa.Array) -> pa.Array:
        return to_struct_array(
            **dict(
                zip(
                    _FIT_COLUMNS,
                    fit_nelson_siegel(
                        years, list_array_to_matrix(yields, len(years))
                    ).T,
                )
            )
        )

    return curves.withColumn("fit", fit("yields")).select(
        "curve_id", "obs_date", "fit.*"
    )
