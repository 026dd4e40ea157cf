"""Principal component analysis (PCA) of each curve's standardised daily changes.

A model has one row per curve and component ``pc``. It holds the arrays ``means``, ``scales`` and
``loadings``, the ``variance_ratio``, the sample standard deviation ``std_dev`` of the component's
scores and the ``change_count`` that it was fitted on.
"""

from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    lead,
    lit,
    row_number,
    size,
    struct,
    trunc,
    try_element_at,
    when,
)

from tenorwise.functions.arrow import (
    split_to_list_array,
    matrix_to_list_array,
    list_array_to_matrix,
    to_struct_array,
)
from tenorwise.functions.numbers import round_half_even
from tenorwise.grid import CURVE_KEY, TenorGrid
from tenorwise.plans.joins import Lookup
from tenorwise.settings import DEFAULT_SETTINGS

# Labels for the first three components. Later ones are labelled PC4, PC5 and so on.
PC_LABELS = ("PC1 – Level", "PC2 – Slope", "PC3 – Curvature")

# Maps a component to its anchor tenor and the required sign of that tenor's loading. The level
# component has no anchor tenor: its mean loading is made positive.
SIGN_ANCHORS = {2: ("30Y", 1), 3: ("10Y", -1)}

# A tenor with a standard deviation below this is treated as constant and left unscaled.
MIN_SCALE = 1e-12
# A component with less variance than this is noise, and its curve is not fitted.
MIN_EIGENVALUE = 1e-9


def pc_label() -> Column:
    """Return the display name of the component in the ``pc`` column."""
    known_label = try_element_at(lit(list(PC_LABELS)), col("pc"))
    return coalesce(known_label, expr("concat('PC', pc)")).alias("pc_label")


def with_changes(
    curves: DataFrame, grid: TenorGrid, keys: Sequence[str] = CURVE_KEY
) -> DataFrame:
    """Add the array of yield ``changes`` since the previous clean date and an ``is_latest`` flag.

    Changes are in percentage points, and null on a curve's first date. A gap spanning a weekend or
    dropped dates counts as a single change.
    """
    over_clause = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY obs_date)"
    diffs_sql = ", ".join(grid.each("yields[{i}] - previous[{i}]"))
    return curves.selectExpr(
        "*",
        f"lag(yields) {over_clause} AS previous",
        f"lead(obs_date) {over_clause} IS NULL AS is_latest",
    ).selectExpr(
        "* EXCEPT (previous)",
        f"if(previous IS NULL, NULL, array({diffs_sql})) AS changes",
    )


def daily_changes(history: DataFrame, keys: Sequence[str] = CURVE_KEY) -> DataFrame:
    """Filter the output of :func:`with_changes` to dates with non-null ``changes``."""
    return history.where("changes IS NOT NULL").select(*keys, "obs_date", "changes")


def _scales_expr(grid: TenorGrid) -> Column:
    return grid.array(f"if(deviations[{{i}}] < {MIN_SCALE}, 1D, deviations[{{i}}])")


def _z_scores_expr(grid: TenorGrid) -> Column:
    return grid.array("(changes[{i}] - means[{i}]) / scales[{i}]")


def standardize(changes: DataFrame, grid: TenorGrid) -> DataFrame:
    """Add each curve's ``means`` and population ``scales``, and the standardised changes ``z``."""
    over_clause = "OVER (PARTITION BY curve_id)"
    return (
        changes.select(
            "*",
            grid.array(f"avg(changes[{{i}}]) {over_clause}").alias("means"),
            grid.array(f"stddev_pop(changes[{{i}}]) {over_clause}").alias("deviations"),
        )
        .withColumn("scales", _scales_expr(grid))
        .withColumn("z", _z_scores_expr(grid))
        .drop("deviations")
    )


def explode_changes_by_tenor(standardized: DataFrame, grid: TenorGrid) -> DataFrame:
    """Explode the output of :func:`standardize` to long format, with one row per tenor."""
    id_cols = ("curve_id", "obs_date", "tenor")
    return grid.unpack(
        standardized, *id_cols, change_pct="changes", scale="scales", z="z"
    )


def normalize_loading_signs(loadings: np.ndarray, tenors: Sequence[str]) -> np.ndarray:
    """Resolve the sign ambiguity of eigenvectors with shape (curves, components, tenors).

    A component without a usable anchor is oriented so its largest-magnitude loading is positive.
    """
    max_abs_idx = np.abs(loadings).argmax(axis=2)[..., None]
    anchors = np.take_along_axis(loadings, max_abs_idx, axis=2)[..., 0]
    anchors[:, 0] = loadings[:, 0].mean(axis=1)
    for pc, (tenor, sign) in SIGN_ANCHORS.items():
        if pc <= loadings.shape[1] and tenor in tenors:
            anchors[:, pc - 1] = sign * loadings[:, pc - 1, tenors.index(tenor)]
    return np.where(anchors[..., None] < 0, -loadings, loadings)


def _make_pca_solver(tenors: tuple[str, ...], num_components: int):
    """Build a UDF mapping a curve's moments to its components, or to none if its rank is too low."""
    num_tenors = len(tenors)

    @arrow_udf(
        "array<struct<pc int, variance double, share double, loadings array<double>>>"
    )
    def decompose(moments: pa.Array) -> pa.Array:
        std_dev, scale = (
            list_array_to_matrix(moments.field(n), num_tenors)
            for n in ("deviations", "scales")
        )
        row_idx, col_idx = np.triu_indices(num_tenors, 1)
        covariance = np.eye(num_tenors) * std_dev[:, None, :] ** 2
        covariance[:, row_idx, col_idx] = list_array_to_matrix(
            moments.field("covariances"), len(row_idx)
        )
        covariance /= scale[:, :, None] * scale[:, None, :]
        covariance[~np.isfinite(covariance).all(axis=(1, 2))] = 0.0

        eigvals, eigvecs = np.linalg.eigh(covariance, UPLO="U")
        is_fitted = eigvals[:, -num_components] > MIN_EIGENVALUE
        eigvals = eigvals[is_fitted, ::-1]
        eigvecs = eigvecs[is_fitted].transpose(0, 2, 1)[:, ::-1]
        components = to_struct_array(
            pc=np.tile(np.arange(1, num_components + 1, dtype=np.int32), len(eigvals)),
            variance=eigvals[:, :num_components].ravel(),
            share=(eigvals / eigvals.sum(axis=1, keepdims=True))[
                :, :num_components
            ].ravel(),
            loadings=matrix_to_list_array(
                normalize_loading_signs(eigvecs[:, :num_components], tenors).reshape(
                    -1, num_tenors
                )
            ),
        )
        return split_to_list_array(components, is_fitted * num_components)

    return decompose


def fit_factors(
    changes: DataFrame,
    grid: TenorGrid,
    num_components: int = DEFAULT_SETTINGS.components,
    keys: Sequence[str] = CURVE_KEY,
) -> DataFrame:
    """Fit one PCA model per curve, omitting curves with too few changes or independent moves.

    Spark aggregates the moments, so NumPy receives only one tenor-by-tenor matrix per curve.
    """
    if len(grid) < max(num_components, 2):
        raise ValueError(
            f"{len(grid)} tenors are too few to fit {num_components} components"
        )
    covariances_sql = ", ".join(
        f"covar_pop(changes[{i}], changes[{j}])"
        for i, j in combinations(range(len(grid)), 2)
    )
    moments = struct("covariances", "deviations", "scales")
    return (
        changes.groupBy(*keys)
        .agg(
            count("*").alias("change_count"),
            grid.array("avg(changes[{i}])").alias("means"),
            grid.array("stddev_pop(changes[{i}])").alias("deviations"),
            expr(f"array({covariances_sql})").alias("covariances"),
        )
        .where(col("change_count") > num_components)
        .withColumn("scales", _scales_expr(grid))
        .select("*", inline(_make_pca_solver(grid.labels, num_components)(moments)))
        .selectExpr(
            *keys,
            "pc",
            "change_count",
            "means",
            "scales",
            "loadings",
            "share AS variance_ratio",
            "sqrt(variance * change_count / (change_count - 1)) AS std_dev",
        )
    )


def fit_rolling_factors(
    changes: DataFrame, grid: TenorGrid, window: int = 250, min_dates: int = 60
) -> DataFrame:
    """Fit one model per curve and ``as_of_date``, the curve's last change date in each month.

    Each model uses the latest ``window`` changes and requires at least ``min_dates`` of history.
    Changes are exploded into their windows within the curve's partition, so the duplicated rows
    are never shuffled.
    """
    date_window = Window.partitionBy("curve_id").orderBy("obs_date")
    month = trunc("obs_date", "month")
    is_month_end = ~lead(month).over(date_window).eqNullSafe(month)
    is_refit = is_month_end & (row_number().over(date_window) >= min_dates)
    # A change is used by every refit on its own date or on one of the next window - 1 change dates.
    last_refit_idx = coalesce(
        lead("refits_so_far", window - 1).over(date_window), size("refits")
    )
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    windowed_changes = (
        changes.withColumn("refit", when(is_refit, col("obs_date")))
        .withColumn("refits_so_far", count("refit").over(date_window).cast("int"))
        .withColumn("refits", collect_list("refit").over(unbounded_window))
        .withColumn("first", expr("refits_so_far + int(refit IS NULL)"))
        .withColumn("reached", last_refit_idx)
        .selectExpr(
            "*", "explode(slice(refits, first, reached - first + 1)) AS as_of_date"
        )
    )
    return fit_factors(windowed_changes, grid, keys=("curve_id", "as_of_date"))


def _score_expr(grid: TenorGrid) -> Column:
    return grid.total(
        "loadings[{i}] * (changes[{i}] - means[{i}]) / scales[{i}]"
    ).alias("score")


def compute_factor_scores(
    changes: DataFrame,
    model: DataFrame | Lookup,
    grid: TenorGrid,
    keys: Sequence[str] = CURVE_KEY,
) -> DataFrame:
    """Compute each change's ``score`` per component, raw and in standard deviations (``sigmas``)."""
    return (
        Lookup.of(model, keys)
        .join_to(changes, spread_by=None)
        .select(*keys, "obs_date", "pc", "std_dev", _score_expr(grid))
        .selectExpr(*keys, "obs_date", "pc", "score", "score / std_dev AS sigmas")
    )


def compute_factor_residuals(
    changes: DataFrame, model: DataFrame, grid: TenorGrid
) -> DataFrame:
    """Split each tenor's change into a fitted value and a residual, in basis points."""
    # Project z onto the components. The projection matrix is the sum of their outer products.
    projector_row_sql = "transform(means, (_, j) -> aggregate(vectors, 0D, (sum, v) -> sum + v[{i}] * v[j]))"
    projectors = (
        model.groupBy("curve_id", "means", "scales")
        .agg(collect_list("loadings").alias("vectors"))
        .withColumn("projector", grid.array(projector_row_sql))
    )
    joined = Lookup(projectors, CURVE_KEY).join_to(changes, spread_by=None)
    id_cols = ("curve_id", "obs_date", "tenor")
    array_cols = {
        "change": "changes",
        "mean": "means",
        "scale": "scales",
        "row": "projector",
    }
    return (
        grid.unpack(
            joined.withColumn("z", _z_scores_expr(grid)), *id_cols, "z", **array_cols
        )
        .withColumn("explained", grid.total("row[{i}] * z[{i}]"))
        .selectExpr(
            *id_cols,
            "100 * change AS change_bps",
            "100 * (mean + scale * explained) AS fitted_bps",
            "change_bps - fitted_bps AS residual_bps",
        )
    )


def find_unfitted_curves(
    known_curves: DataFrame, changes: DataFrame, model: DataFrame, num_components: int
) -> DataFrame:
    """Return the ``known_curves`` that have no model, with their change count and the reason."""
    reason_sql = f"if(change_count <= {num_components}, 'too_few_changes', 'too_few_independent_moves')"
    return (
        known_curves.selectExpr("curve_id", "0L AS change_count", "false AS is_fitted")
        .union(changes.selectExpr("curve_id", "1L", "false"))
        .union(model.selectExpr("curve_id", "0L", "true"))
        .groupBy("curve_id")
        .agg(
            expr("sum(change_count) AS change_count"),
            expr("bool_or(is_fitted) AS is_fitted"),
        )
        .where("NOT is_fitted")
        .drop("is_fitted")
        .withColumn("reason", expr(reason_sql))
    )


def explode_loadings_by_tenor(model: DataFrame, grid: TenorGrid) -> DataFrame:
    """Explode a model's loadings to long format, with component labels."""
    id_cols = ("curve_id", "pc", "pc_label", "tenor")
    exploded = grid.unpack(
        model.select("*", pc_label()), *id_cols, "variance_ratio", loading="loadings"
    )
    return exploded.select(*id_cols, "loading", "variance_ratio")


def build_loadings_report(model: DataFrame, grid: TenorGrid) -> DataFrame:
    """Return the loadings as a labelled component-by-tenor matrix, rounded to three decimals."""
    matrix = model.select("curve_id", pc_label(), *grid.columns("loadings", "l"))
    rounded_cols = [round_half_even(name, 3) for name in grid.column_names("l")]
    return matrix.select("curve_id", "pc_label", *rounded_cols)


def compute_explained_variance(model: DataFrame) -> DataFrame:
    """Compute each curve's percentage of explained variance, per component and cumulatively."""
    variance_pct = col("variance_ratio") * 100
    cumulative_pct = F.sum(variance_pct).over(
        Window.partitionBy("curve_id").orderBy("pc")
    )
    return model.select(
        "curve_id",
        "pc",
        pc_label(),
        variance_pct.alias("variance_pct"),
        cumulative_pct.alias("cumulative_pct"),
    )
