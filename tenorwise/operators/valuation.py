"""Pricing and interest rate risk of bonds and swaps on their base curves.

Swaps receive fixed and the floating leg is valued at par. A swap is therefore worth the equivalent
bond minus the notional, and has that bond's DV01, duration and convexity.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, expr, least, lit, when

from tenorwise.functions import bonds
from tenorwise.functions.bonds import BASIS_POINT, unit_price
from tenorwise.functions.interpolation import interpolate_sql, locate
from tenorwise.functions.numbers import sum_columns
from tenorwise.grid import CURVE_KEY, TenorGrid
from tenorwise.operators.positions import (
    repartition_positions,
    has_valid_terms,
    first_failed_check,
)
from tenorwise.plans.joins import SALT_COLUMN, Lookup
from tenorwise.plans.lineage import checkpoint
from tenorwise.plans.ordering import sort_before_join
from tenorwise.plans.sieve import split_by_bloom_filter
from tenorwise.plans.sizing import estimate_task_count

# A sleeve is a portfolio's positions on one curve. Factor results are reported at this grain,
# because each curve has its own factors and the same scenario name means a different move on each.
SLEEVE_KEY = ("portfolio_id", "curve_id")

# The columns that determine the value per unit of notional on a given curve.
UNIT_TERM_COLUMNS = ("maturity_years", "payments_per_year", "coupon_rate", "kind")


def with_status(positions: DataFrame, curves: Lookup) -> DataFrame:
    """Left join positions to their curves and add a validation ``status``.

    The status is the first failed term check, else ``no_curve`` if unmatched, else ``accepted``.
    """
    curve_status = when(col("base_date").isNull(), "no_curve").otherwise("accepted")
    joined = curves.join_to(positions, "position_id", "left")
    return joined.withColumn("status", coalesce(first_failed_check(), curve_status))


def validate_positions(
    positions: DataFrame, base_curves: DataFrame | Lookup
) -> DataFrame:
    """Add the ``status`` from :func:`with_status` to every position, without the curve columns.

    If the curves are too large to broadcast, only positions that may be unmatched are shuffled.
    """
    curve_lookup = Lookup.of(base_curves, CURVE_KEY).narrowed(
        "base_date", where="base_date IS NOT NULL"
    )
    if curve_lookup.fits_broadcast:
        return with_status(positions, curve_lookup).select(*positions.columns, "status")
    missing_keys = (
        positions.select(*CURVE_KEY)
        .distinct()
        .join(curve_lookup.rows, list(CURVE_KEY), "left_anti")
    )
    maybe_unmatched, matched = split_by_bloom_filter(
        positions, checkpoint(missing_keys), CURVE_KEY
    )
    checked = with_status(maybe_unmatched, curve_lookup).select(
        *positions.columns, "status"
    )
    term_status = coalesce(first_failed_check(), lit("accepted"))
    return matched.withColumn("status", term_status).unionByName(checked)


def without_terms_unless(rows: DataFrame, condition: Column) -> DataFrame:
    """Null out the terms of rows that fail ``condition``, so all their measures evaluate to null."""
    term_columns = ("maturity_years", "notional", "payments_per_year")
    return rows.withColumns({name: when(condition, col(name)) for name in term_columns})


def unit_value_sql(bond_price: str) -> str:
    """Return SQL for the value per unit of notional, given the equivalent ``bond_price``."""
    return f"({bond_price} - if(kind = 'swap', 1D, 0D))"


def market_value_sql(bond_price: str) -> str:
    """Return SQL for a position's market value, given ``bond_price`` per unit of face value."""
    return f"notional * {unit_value_sql(bond_price)}"


def with_valuations(df: DataFrame, grid: TenorGrid) -> DataFrame:
    """Value rows that have both terms and a curve's ``yields``. A null coupon defaults to par.

    Adds ``ytm``, ``unit_price``, ``price``, ``dv01``, ``modified_duration`` and ``convexity``.
    ``dv01`` is the absolute change for a one basis point rise, so shorts add to a total instead of
    netting. ``convexity`` uses a central difference with a one basis point bump.
    """
    price_up, price_down = (unit_price(f"ytm {sign} {BASIS_POINT}D") for sign in "+-")
    second_derivative = (
        f"({price_up} + {price_down} - 2 * unit_price) / {BASIS_POINT**2}"
    )
    return (
        locate(bonds.with_coupon_schedule(df), grid)
        .selectExpr("*", f"{interpolate_sql('yields')} / 100 AS ytm")
        .withColumn("coupon_rate", expr("coalesce(coupon_rate, ytm)"))
        .transform(bonds.with_duration, "ytm")
        .selectExpr(
            "*",
            f"{market_value_sql('unit_price')} AS price",
            f"abs(notional * ({price_up} - unit_price)) AS dv01",
            f"try_divide({second_derivative}, unit_price) AS convexity",
        )
    )


def value_positions(
    positions: DataFrame,
    curves: DataFrame | Lookup,
    grid: TenorGrid,
    by_portfolio: bool = False,
) -> DataFrame:
    """Value the accepted positions on the ``yields`` of ``curves``, keeping the curve columns.

    A DataFrame is joined on ``curve_id``. Pass a lookup to reuse it or to join on other keys.

    ``by_portfolio`` co-locates positions by portfolio and curve, splitting large groups. Use it
    when many scenarios will be summed per portfolio: results are then aggregated map-side instead
    of being shuffled once per position and scenario. The positions are shuffled once, whether or
    not the curves can be broadcast. Within a partition, each curve's positions are sorted by their
    terms, so that equal and similar results are adjacent and compress well when written.
    """
    lookup = Lookup.of(curves, CURVE_KEY)
    valid_positions = positions.where(has_valid_terms())
    if not by_portfolio:
        joined = lookup.join_to(valid_positions, "position_id")
    elif lookup.fits_broadcast:
        range_partitioned = valid_positions.repartitionByRange(
            estimate_task_count(valid_positions),
            *CURVE_KEY,
            "portfolio_id",
            "position_id",
        )
        sorted_positions = sort_before_join(
            range_partitioned, *CURVE_KEY, *UNIT_TERM_COLUMNS, "position_id"
        )
        joined = lookup.join_to(sorted_positions, spread_by=None)
    else:
        salted_positions, hot_keys = repartition_positions(valid_positions)
        sorted_positions = sort_before_join(
            salted_positions, *CURVE_KEY, SALT_COLUMN, *UNIT_TERM_COLUMNS
        )
        joined = lookup.join_salted(sorted_positions, hot_keys).drop("is_split")
    return with_valuations(joined, grid)


def build_risk_lines(valuations: DataFrame) -> DataFrame:
    """Build a risk line per position and a total per portfolio. Only the totals are shuffled."""
    position_lines = valuations.selectExpr(
        "portfolio_id",
        "position_id",
        "false AS is_total",
        "instrument",
        "price",
        "dv01",
        "modified_duration",
    )
    totals = valuations.groupBy("portfolio_id").agg(*sum_columns("price", "dv01"))
    return position_lines.unionByName(
        totals.withColumn("is_total", lit(True)), allowMissingColumns=True
    )


def compute_book_totals(
    positions: DataFrame, base_curves: Lookup, grid: TenorGrid
) -> DataFrame:
    """Count valued and rejected positions per portfolio, and sum the valued positions' measures."""
    is_accepted = col("status") == "accepted"
    valuations = with_valuations(
        without_terms_unless(with_status(positions, base_curves), is_accepted), grid
    )
    measures = {"net_notional": "notional", "price": "price", "dv01": "dv01"}
    return valuations.groupBy("portfolio_id").agg(
        count_if(is_accepted).alias("valued_count"),
        count_if(~is_accepted).alias("rejected_count"),
        *[
            expr(f"coalesce(sum({column}), 0) AS {name}")
            for name, column in measures.items()
        ],
    )


def mark_portfolios(valuations: DataFrame, grid: TenorGrid) -> DataFrame:
    """Compute market value, DV01 and P&L since ``previous_yields``, per portfolio and curve."""
    return (
        valuations.selectExpr(
            "*", f"{interpolate_sql('previous_yields')} / 100 AS previous_ytm"
        )
        .selectExpr(
            "*", f"notional * (unit_price - {unit_price('previous_ytm')}) AS day_pnl"
        )
        .groupBy(*SLEEVE_KEY, "base_date", "previous_date")
        .agg(
            count("*").alias("position_count"), *sum_columns("price", "dv01", "day_pnl")
        )
    )


def compute_key_rate_risk(valuations: DataFrame, grid: TenorGrid) -> DataFrame:
    """Compute ``key_rates``, the signed loss from a 1 bp rise in each tenor, per portfolio and curve.

    A position's yield depends only on the two tenors that bracket its maturity, so it is repriced
    twice rather than once per tenor.
    """

    def bump_loss(weight_sql: str) -> Column:
        bumped_price = unit_price(f"ytm + ({weight_sql}) * {BASIS_POINT}D")
        return expr(f"notional * (unit_price - {bumped_price})")

    tenor_loss_sql = "sum(CASE {i} WHEN shorter THEN short_loss WHEN longer THEN long_loss ELSE 0 END)"
    return (
        valuations.withColumns(
            {"short_loss": bump_loss("1 - weight"), "long_loss": bump_loss("weight")}
        )
        .groupBy(*SLEEVE_KEY)
        .agg(grid.array(tenor_loss_sql).alias("key_rates"))
    )


def build_cash_flow_ladder(valuations: DataFrame) -> DataFrame:
    """Aggregate coupons, principal and their present value per portfolio and future year.

    Year 0 holds amounts due immediately: the floating leg of swaps, and the principal of positions
    with no full period remaining. Each year's coupons are summed in closed form, not exploded.
    """
    years_sql = "sequence(if(kind = 'swap' OR periods = 0, 0, 1), int(ceil(periods / frequency)))"
    coupon_pv_sql = f"coupon * {bonds.annuity_factor_sql('rate', 'due')} * {bonds.discount_factor_sql('rate', 'paid')}"
    principal_pv_sql = f"if(matures, notional * {bonds.discount_factor_sql('rate')}, 0)"
    return (
        valuations.selectExpr(
            "*",
            f"{bonds.period_rate_sql('ytm')} AS rate",
            "notional * coupon_rate / frequency AS coupon",
        )
        .selectExpr("*", f"explode({years_sql}) AS year_no")
        .selectExpr(
            "*",
            "greatest(year_no - 1, 0) * frequency AS paid",
            "least(year_no * frequency, periods) - paid AS due",
            "year_no * frequency >= periods AS matures",
            "if(year_no = 0 AND kind = 'swap', notional, 0) AS floating_leg",
        )
        .selectExpr(
            "*",
            "coupon * due AS coupon_amount",
            "if(matures, notional, 0) - floating_leg AS principal_amount",
            f"{coupon_pv_sql} + {principal_pv_sql} - floating_leg AS present_value",
        )
        .groupBy("portfolio_id", "year_no")
        .agg(*sum_columns("coupon_amount", "principal_amount", "present_value"))
    )


def compute_carry(
    valuations: DataFrame, grid: TenorGrid, funding_tenor: str = "1Y"
) -> DataFrame:
    """Compute one-year carry and roll-down per portfolio and curve, assuming an unchanged curve.

    Coupons are not reinvested. A bond's price, or a swap's floating leg, is funded at the
    ``funding_tenor`` yield for the holding period. ``pull_to_par`` is the effect of ageing at
    today's yield, and ``roll_down`` the effect of then using the yield at the shorter maturity.
    """
    funding_rate = f"yields[{grid.slot(funding_tenor)}] / 100"
    aged_positions = (
        valuations.drop("shorter", "longer", "weight")
        .withColumn("years_held", least("periods", "frequency") / col("frequency"))
        .withColumn("periods", expr("greatest(periods - frequency, 0)"))
    )
    return (
        locate(aged_positions, grid, "maturity_years - 1")
        .selectExpr(
            "*",
            f"{interpolate_sql('yields')} / 100 AS rolled",
            f"{unit_price('ytm')} AS aged",
        )
        .selectExpr(
            *SLEEVE_KEY,
            "notional * coupon_rate * years_held AS coupon_income",
            f"if(kind = 'swap', notional, price) * years_held * {funding_rate} AS funding_cost",
            "notional * (aged - unit_price) AS pull_to_par",
            f"notional * ({unit_price('rolled')} - aged) AS roll_down",
        )
        .groupBy(*SLEEVE_KEY)
        .agg(
            count("*").alias("position_count"),
            *sum_columns("coupon_income", "funding_cost", "pull_to_par", "roll_down"),
        )
        .selectExpr(
            "*",
            "coupon_income - funding_cost + pull_to_par + roll_down AS total_return",
        )
    )
