"""Views of clean curves: latest and as-of snapshots, interpolation and history."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    last,
    lead,
    lit,
    row_number,
    struct,
)

from tenorwise.functions.arrow import matrix_to_list_array, list_array_to_matrix
from tenorwise.functions.interpolation import (
    interpolate_sql,
    locate,
    build_interpolation_matrix,
)
from tenorwise.grid import CURVE_KEY, TenorGrid
from tenorwise.settings import DEFAULT_SETTINGS


def base_curves(curves: DataFrame, keys: Sequence[str] = CURVE_KEY) -> DataFrame:
    """Return each curve on its latest clean date, ``base_date``, for valuing positions."""
    latest = F.max(struct(col("obs_date").alias("base_date"), "yields", "filled"))
    return curves.groupBy(*keys).agg(latest.alias("latest")).select(*keys, "latest.*")


def explode_base_curves_by_tenor(base_curves: DataFrame, grid: TenorGrid) -> DataFrame:
    """Convert base curves to long format, with one row per tenor."""
    id_columns = ("curve_id", "tenor", "tenor_years", "base_date AS obs_date")
    return grid.unpack(base_curves, *id_columns, yield_pct="yields", filled="filled")


def get_last_two_curves(curves: DataFrame) -> DataFrame:
    """Return each base curve with the previous clean date's curve, or nulls if there is none."""
    date_window = Window.partitionBy("curve_id").orderBy("obs_date")
    return (
        curves.select(
            "curve_id",
            col("obs_date").alias("base_date"),
            "yields",
            lag("obs_date").over(date_window).alias("previous_date"),
            lag("yields").over(date_window).alias("previous_yields"),
            lead("obs_date").over(date_window).alias("next_date"),
        )
        .where("next_date IS NULL")
        .drop("next_date")
    )


def get_curves_as_of(curves: DataFrame, requests: DataFrame) -> DataFrame:
    """As-of join each ``curve_id`` and ``as_of`` in ``requests`` to the latest clean curve.

    Requests are deduplicated, unioned with the history and forward-filled from the last curve on
    or before their date, which avoids joining each request to the full history. Requests that
    predate the history are dropped.
    """
    history = curves.selectExpr(
        "curve_id",
        "obs_date AS as_of",
        "struct(obs_date AS curve_date, yields) AS curve",
    )
    distinct_requests = requests.select("curve_id", "as_of").distinct()
    as_of_window = (
        Window.partitionBy("curve_id")
        .orderBy("as_of", col("curve").isNull())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        history.unionByName(distinct_requests, allowMissingColumns=True)
        .withColumn("standing", last("curve", ignorenulls=True).over(as_of_window))
        .where("curve IS NULL AND standing IS NOT NULL")
        .select("curve_id", "as_of", "standing.*")
    )


def get_head_and_tail(
    curves: DataFrame, grid: TenorGrid, date_count: int = 3
) -> DataFrame:
    """Return each curve's first and last ``date_count`` clean dates, numbered from 1 at each end."""
    curve_window = Window.partitionBy("curve_id")
    return (
        curves.withColumn(
            "from_start", row_number().over(curve_window.orderBy("obs_date"))
        )
        .withColumn(
            "from_end", F.max("from_start").over(curve_window) - col("from_start") + 1
        )
        .selectExpr(
            "*", "stack(2, 'head', from_start, 'tail', from_end) AS (side, place)"
        )
        .where(col("place") <= date_count)
        .select("curve_id", "side", "place", "obs_date", *grid.columns("yields", "y"))
    )


def get_tenor_history(
    curves: DataFrame,
    grid: TenorGrid,
    tenors: Sequence[str] = DEFAULT_SETTINGS.charted_tenors,
) -> DataFrame:
    """Return the clean history of ``tenors``, skipping any that are not on the grid."""
    history = grid.unpack(curves, "curve_id", "obs_date", "tenor", yield_pct="yields")
    return history.where(col("tenor").isin(*tenors))


def interpolate_constant_maturities(
    curves: DataFrame, grid: TenorGrid, months: Sequence[int]
) -> DataFrame:
    """Interpolate the decimal yield ``ytm`` of every clean curve at each maturity in ``months``."""
    points = curves.withColumn("maturity_months", explode(lit(list(months))))
    return locate(points, grid, "maturity_months / 12D").selectExpr(
        "curve_id",
        "obs_date",
        "maturity_months",
        f"{interpolate_sql('yields')} / 100 AS ytm",
    )


def find_inversion_periods(
    curves: DataFrame, grid: TenorGrid, short_tenor: str = "2Y", long_tenor: str = "10Y"
) -> DataFrame:
    """Find runs of consecutive clean dates where ``long_tenor`` yields less than ``short_tenor``."""
    date_window = Window.partitionBy("curve_id").orderBy("obs_date")
    spread = expr(
        f"100 * (yields[{grid.slot(long_tenor)}] - yields[{grid.slot(short_tenor)}])"
    )
    return (
        curves.withColumn("spread_bps", spread)
        .withColumns(
            {
                "spell": count_if(col("spread_bps") >= 0).over(date_window),
                "is_last": lead("obs_date").over(date_window).isNull(),
            }
        )
        .where("spread_bps < 0")
        .groupBy("curve_id", "spell")
        .agg(
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
            count("*").alias("date_count"),
            F.min("spread_bps").alias("deepest_bps"),
            avg("spread_bps").alias("mean_bps"),
            bool_or("is_last").alias("ongoing"),
        )
        .drop("spell")
    )


def build_zero_curves(curves: DataFrame, grid: TenorGrid) -> DataFrame:
    """Bootstrap discount factors and zero rates, treating yields as semi-annual par coupons.

    Each half-year discount factor depends on the earlier ones, so the recursion runs in NumPy,
    vectorized over a batch of curves. Tenors that are not a multiple of six months are dropped.
    """
    tenor_periods = np.maximum(np.floor(2 * np.array(grid.years)), 1).astype(int)
    weights = build_interpolation_matrix(
        grid.years, np.arange(1, tenor_periods[-1] + 1) / 2
    )

    @arrow_udf("array<double>")
    def bootstrap(yields: pa.Array) -> pa.Array:
        coupons = weights @ list_array_to_matrix(yields, len(tenor_periods)).T / 200
        discount_factors = np.empty(coupons.shape)
        annuity = 0.0
        for period, coupon in enumerate(coupons):
            discount_factors[period] = (1 - annuity * coupon) / (1 + coupon)
            annuity = annuity + discount_factors[period]
        return matrix_to_list_array(discount_factors[tenor_periods - 1].T)

    id_columns = ("curve_id", "obs_date", "tenor")
    bootstrapped = curves.withColumn("factors", bootstrap("yields"))
    zero_rate_sql = "2 * expm1(-ln(discount_factor) / (2 * tenor_years))"
    return (
        grid.unpack(bootstrapped, *id_columns, "tenor_years", discount_factor="factors")
        .where("tenor_years > 0 AND tenor_years % 0.5D = 0")
        .selectExpr(
            *id_columns,
            "discount_factor",
            f"if(discount_factor > 1e-6, {zero_rate_sql}, NULL) AS zero_rate",
        )
    )
