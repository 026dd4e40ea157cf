"""Curve-shift scenarios calibrated from historical factor scores.

A shifts table has one row per curve and scenario, with the array column ``shift_bps``.
"""

from collections.abc import Mapping, Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    row_number,
    sort_array,
    stddev_samp,
    struct,
)

from tenorwise.functions.numbers import collect_sorted_list, sorted_percentile
from tenorwise.grid import CURVE_KEY, TenorGrid
from tenorwise.settings import DEFAULT_SETTINGS, Settings

SCENARIO_KEY = ("pc", "shock_type")

# Sigma shocks plotted in the curve fan and heat map, regardless of which others are calibrated.
CHARTED_SHOCKS = ("1-sigma", "2-sigma", "-1-sigma", "-2-sigma")
# Shocks that replay the historical maximum and minimum score, mapped to their summary column.
EXTREMES = {"Historical +Extreme": "hist_max", "Historical -Extreme": "hist_min"}

PERCENTILES = {"p01": 0.01, "p05": 0.05, "p95": 0.95, "p99": 0.99}


def shock_summary(scores: DataFrame, keys: Sequence[str] = CURVE_KEY) -> DataFrame:
    """Summarise each component's scores: standard deviation, exact percentiles and extremes."""
    return (
        scores.groupBy(*keys, "pc")
        .agg(
            count("*").alias("score_count"),
            avg("score").alias("mean"),
            stddev_samp("score").alias("std_dev"),
            sort_array(collect_list("score")).alias("ascending"),
            F.min("score").alias("hist_min"),
            F.max("score").alias("hist_max"),
        )
        .select(
            *keys,
            "pc",
            "score_count",
            "mean",
            "std_dev",
            expr("std_dev AS sigma_1"),
            expr("2 * std_dev AS sigma_2"),
            *[
                sorted_percentile("ascending", p).alias(name)
                for name, p in PERCENTILES.items()
            ],
            "hist_min",
            "hist_max",
        )
    )


def compute_shock_coverage(
    scores: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each sigma shock's one-sided breach count with that of a normal distribution.

    A ``breach_ratio`` well above 1 indicates fat tails: the shock is milder than its name suggests.
    """
    shocks = ", ".join(
        f"struct('{name}' AS shock_type, {multiple}D AS multiple,"
        f" {NormalDist().cdf(-abs(multiple))}D AS normal_share)"
        for name, multiple in settings.sigma_shocks.items()
    )
    return (
        scores.selectExpr("*", f"inline(array({shocks}))")
        .withColumn(
            "breached_on", expr("if(try_divide(sigmas, multiple) > 1, obs_date, NULL)")
        )
        .groupBy("curve_id", *SCENARIO_KEY)
        .agg(
            count("*").alias("score_count"),
            count("breached_on").alias("breach_count"),
            (count("breached_on") / F.sum("normal_share")).alias("breach_ratio"),
            F.max("breached_on").alias("last_breach_date"),
        )
    )


def compute_holding_period_shocks(scores: DataFrame, days: int = 10) -> DataFrame:
    """Summarise rolling sums of scores over all overlapping windows of ``days`` change dates.

    ``scaling_ratio`` is their standard deviation divided by the daily one times ``sqrt(days)``.
    Above 1, moves trend and scaling daily shocks understates the risk; below 1, they mean-revert.
    """
    series_window = Window.partitionBy("curve_id", "pc")
    date_window = series_window.orderBy("obs_date")
    rolling_sums = scores.select(
        "curve_id",
        "pc",
        row_number().over(date_window).alias("place"),
        F.sum("score").over(date_window.rowsBetween(1 - days, 0)).alias("run_score"),
        stddev_samp("score").over(series_window).alias("daily_std"),
    )
    full_windows = rolling_sums.where(col("place") >= days).withColumnRenamed(
        "run_score", "score"
    )
    return (
        shock_summary(full_windows, ("curve_id", "daily_std"))
        .where("score_count >= 2")
        .selectExpr(
            "curve_id",
            "pc",
            "score_count AS run_count",
            "std_dev",
            "p01",
            "p99",
            "hist_min",
            "hist_max",
            f"try_divide(std_dev, daily_std * sqrt({days})) AS scaling_ratio",
        )
    )


def _shift_bps_expr(score_sql: str, grid: TenorGrid) -> Column:
    """Convert a factor score to a shift in basis points. The mean change is not added back."""
    return grid.array(f"loadings[{{i}}] * {score_sql} * scales[{{i}}] * 100").alias(
        "shift_bps"
    )


def _build_shifts(
    components: DataFrame,
    shock_sizes: Mapping[str, str],
    grid: TenorGrid,
    keys: Sequence[str],
) -> DataFrame:
    shocks = ", ".join(
        f"struct('{name}' AS shock_type, {ordinal} AS shock_ord, {size_sql} AS size)"
        for ordinal, (name, size_sql) in enumerate(shock_sizes.items(), 1)
    )
    return components.selectExpr("*", f"inline(array({shocks}))").select(
        *keys, *SCENARIO_KEY, "shock_ord", _shift_bps_expr("size", grid)
    )


def _sigma_sizes_sql(settings: Settings) -> dict[str, str]:
    return {
        name: f"{multiple}D * std_dev"
        for name, multiple in settings.sigma_shocks.items()
    }


def sigma_shifts(
    model: DataFrame,
    grid: TenorGrid,
    keys: Sequence[str] = CURVE_KEY,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build each component's sigma shocks. Requires only the model, not its scores."""
    return _build_shifts(model, _sigma_sizes_sql(settings), grid, keys)


def calibrate_shifts(
    model: DataFrame,
    summary: DataFrame,
    grid: TenorGrid,
    keys: Sequence[str] = CURVE_KEY,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build each component's sigma shocks and two extreme shocks from a :func:`shock_summary`."""
    components = model.drop("std_dev").join(summary, [*keys, "pc"])
    return _build_shifts(components, _sigma_sizes_sql(settings) | EXTREMES, grid, keys)


def explode_shifts_by_tenor(shifts: DataFrame, grid: TenorGrid) -> DataFrame:
    """Explode shifts to long format, with one row per tenor."""
    return grid.unpack(
        shifts, "curve_id", *SCENARIO_KEY, "shock_ord", "tenor", shift_bps="shift_bps"
    )


def compute_model_drift(models: DataFrame, grid: TenorGrid) -> DataFrame:
    """Return the loadings and one-sigma shifts of models by ``as_of_date``, one row per tenor."""
    key_columns = ("curve_id", "as_of_date", "pc", "tenor")
    with_shifts = models.select("*", _shift_bps_expr("std_dev", grid))
    exploded = grid.unpack(
        with_shifts,
        *key_columns,
        "variance_ratio",
        loading="loadings",
        sigma_shift_bps="shift_bps",
    )
    return exploded.select(*key_columns, "loading", "variance_ratio", "sigma_shift_bps")


def filter_scenarios(
    df: DataFrame, scenario_keys: Sequence[tuple[int, str]]
) -> DataFrame:
    """Keep the rows whose (``pc``, ``shock_type``) pair is in ``scenario_keys``."""
    condition = lit(False)
    for pc, shock_type in scenario_keys:
        condition |= (col("pc") == pc) & (col("shock_type") == shock_type)
    return df.where(condition)


def group_scenarios(shifts: DataFrame, keys: Sequence[str] = CURVE_KEY) -> DataFrame:
    """Collect the few shifts of each key into ``scenarios``, a sorted array of non-key columns."""
    fields = [column for column in shifts.columns if column not in keys]
    sorted_scenarios = sort_array(collect_list(struct(*fields)))
    return shifts.groupBy(*keys).agg(sorted_scenarios.alias("scenarios"))


def compute_one_sigma_shifts(model: DataFrame, grid: TenorGrid) -> DataFrame:
    """Return one row per curve, with its one-sigma shifts in ``sigma_bps``, ordered by component."""
    return (
        model.select("curve_id", "pc", _shift_bps_expr("std_dev", grid))
        .groupBy("curve_id")
        .agg(collect_sorted_list("shift_bps", "pc").alias("sigma_bps"))
    )


def shock_curves(
    curves_with_shifts: DataFrame, grid: TenorGrid, *label_columns: str
) -> DataFrame:
    """Add ``shift_bps`` to ``yields``, returning one row per curve, ``label_columns`` and tenor."""
    shocked = curves_with_shifts.withColumn(
        "shocked", grid.array("yields[{i}] + shift_bps[{i}] / 100")
    )
    return grid.unpack(
        shocked, "curve_id", *label_columns, "tenor", "tenor_years", yield_pct="shocked"
    )


def build_curve_fan(
    base_curves: DataFrame, shifts: DataFrame, grid: TenorGrid
) -> DataFrame:
    """Build fan chart data for each component: the ``base`` line and one line per charted shock."""
    sigma_lines = shifts.where(col("shock_type").isin(*CHARTED_SHOCKS)).selectExpr(
        "curve_id", "pc", "shock_type AS line_label", "shift_bps"
    )
    zero_shift = struct(
        lit("base").alias("line_label"), grid.array("0D").alias("shift_bps")
    )
    lines = (
        group_scenarios(sigma_lines, ("curve_id", "pc"))
        .join(base_curves, "curve_id")
        .select(
            "curve_id", "pc", "yields", inline(array_append("scenarios", zero_shift))
        )
    )
    return shock_curves(lines, grid, "pc", "line_label")
