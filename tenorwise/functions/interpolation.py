"""Curve interpolation: linear in years between tenors, with flat extrapolation at both ends.

Each maturity is located on the grid once. After that, any number of curves can be interpolated at
that maturity with two array lookups each.
"""

from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from tenorwise.grid import TenorGrid


def locate(
    df: DataFrame, grid: TenorGrid, maturity: str = "maturity_years"
) -> DataFrame:
    """Add the bracketing grid indices ``shorter`` and ``longer``, and the latter's ``weight``."""
    knots = [f"{float(years)}D" for years in grid.years]
    slopes = [f"{1 / (end - start)}D" for start, end in pairwise(grid.years)] + ["0D"]
    lower_index = " + ".join(
        ["0", *(f"int(({maturity}) >= {knot})" for knot in knots[1:])]
    )
    offset_years = (
        f"greatest({maturity}, {knots[0]}) - get(array({', '.join(knots)}), shorter)"
    )
    return df.selectExpr("*", f"{lower_index} AS shorter").selectExpr(
        "*",
        f"least(shorter + 1, {len(grid) - 1}) AS longer",
        f"({offset_years}) * get(array({', '.join(slopes)}), shorter) AS weight",
    )


def interpolate_sql(curve: str) -> str:
    """Return SQL that interpolates the array ``curve`` using the columns from :func:`locate`."""
    return f"(get({curve}, shorter) + (get({curve}, longer) - get({curve}, shorter)) * weight)"


def build_interpolation_matrix(
    years: tuple[float, ...], maturities: np.ndarray
) -> np.ndarray:
    """Build the maturities-by-tenors matrix that interpolates any curve in one multiplication."""
    return np.column_stack(
        [np.interp(maturities, years, basis) for basis in np.eye(len(years))]
    )
