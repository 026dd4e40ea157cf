"""Portfolio P&L attribution between two closes, computed from their saved results."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, xxhash64

from tenorwise.functions.bonds import unit_price, with_coupon_schedule
from tenorwise.functions.interpolation import interpolate_sql, locate
from tenorwise.functions.numbers import sum_columns
from tenorwise.grid import CURVE_KEY, TenorGrid
from tenorwise.operators.positions import get_upserted_positions
from tenorwise.operators.valuation import market_value_sql
from tenorwise.plans.joins import Lookup
from tenorwise.sources.results import ResultStore
from tenorwise.sources.saved_stages import (
    get_latest_curves,
    read_base_curves,
    read_base_dates,
)

_AMOUNT_COLUMNS = ("opening_price", "restatement_effect", "market_pnl", "closing_price")

# Classifies a position within a portfolio by comparing its last change at each of the two closes.
_CHANGE_TYPE_SQL = """CASE WHEN held_before IS NULL THEN 'new'
                WHEN held_now IS NULL THEN 'deleted'
                WHEN held_before <> held_now THEN 'changed'
                ELSE 'reset' END"""


def compute_pnl_attribution(
    prior_close: ResultStore, current_close: ResultStore, grid: TenorGrid
) -> DataFrame:
    """Split the opening-to-closing price change of each portfolio in either book into six effects.

    The prior positions are repriced twice, with their original terms and coupons:

    - ``restatement_effect``: on the prior base date's curve, as restated by the current quotes;
    - ``market_effect``: from the restated curve to the current base curve.

    Each position's residual is assigned to one of four book effects. ``new_effect`` and
    ``deleted_effect`` cover positions that the portfolio holds at only one close, even if they are
    rejected there, and ``changed_effect`` covers updated positions. ``reset_effect`` covers the
    rest: par coupon resets, and curves that became available or unavailable.
    """
    closing = current_close.read("valued_positions").withColumnRenamed(
        "price", "closing_price"
    )
    position_rows = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [
            _reprice_prior_positions(prior_close, current_close, grid),
            closing,
            _read_positions(prior_close, "before"),
            _read_positions(current_close, "now"),
        ],
    )
    residual = "closing_price - opening_price - market_pnl"
    book_effects = (
        expr(
            f"sum(if({_CHANGE_TYPE_SQL} = '{change_type}', {residual}, 0)) AS {change_type}_effect"
        )
        for change_type in ("new", "changed", "deleted", "reset")
    )
    # Unchanged positions need no per-position grouping, so they are summed directly per portfolio.
    changed_positions = current_close.read("book").where("change_id IS NOT NULL")
    changed_ids = Lookup(
        changed_positions.selectExpr("position_id", "position_id changed_id"),
        ["position_id"],
    )
    return (
        changed_ids.join_to(position_rows, None, "left")
        .fillna(0.0, _AMOUNT_COLUMNS)
        .groupBy("portfolio_id", "changed_id")
        .agg(
            *sum_columns(*_AMOUNT_COLUMNS),
            *(F.max(name).alias(name) for name in ("held_before", "held_now")),
        )
        .groupBy("portfolio_id")
        .agg(
            *sum_columns("opening_price", "restatement_effect"),
            expr("sum(market_pnl - restatement_effect) AS market_effect"),
            *book_effects,
            *sum_columns("closing_price"),
        )
    )


def _read_positions(close: ResultStore, suffix: str) -> DataFrame:
    """Read the positions of a close, each with a non-null hash of its last change id."""
    change_hash = xxhash64("last_change_id").alias(f"held_{suffix}")
    return get_upserted_positions(close.read("book")).select(
        "portfolio_id", "position_id", change_hash
    )


def _reprice_prior_positions(
    prior_close: ResultStore, current_close: ResultStore, grid: TenorGrid
) -> DataFrame:
    """Reprice the prior close's valued positions on the restated and the current curves.

    If a curve has no clean dates left for either version, that version falls back to the prior
    base curve.
    """
    prior_base_dates = Lookup(read_base_dates(prior_close, grid), CURVE_KEY)
    restated_history = prior_base_dates.join_to(
        current_close.read("clean_curves"), None
    ).where("obs_date <= base_date")
    curve_versions = {
        "restated": get_latest_curves(restated_history, grid),
        "closing": read_base_curves(current_close, grid),
    }
    curves = read_base_curves(prior_close, grid)
    for name, version in curve_versions.items():
        version_yields = version.selectExpr("curve_id", f"yields AS {name}")
        curves = curves.join(version_yields, "curve_id", "left").withColumn(
            name, coalesce(name, "yields")
        )

    valued_positions = locate(
        with_coupon_schedule(prior_close.read("valued_positions")), grid
    )
    restated_value, closing_value = (
        market_value_sql(unit_price(f"{name}_ytm")) for name in curve_versions
    )
    return (
        Lookup(curves.select("curve_id", *curve_versions), CURVE_KEY)
        .join_to(valued_positions, "position_id")
        .selectExpr(
            "*",
            *(
                f"{interpolate_sql(name)} / 100 AS {name}_ytm"
                for name in curve_versions
            ),
        )
        .selectExpr(
            "portfolio_id",
            "position_id",
            "price AS opening_price",
            f"{restated_value} - price AS restatement_effect",
            f"{closing_value} - price AS market_pnl",
        )
    )
