"""P&L reports for the factor scenarios."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    row_number,
    struct,
    when,
)

from tenorwise.functions.numbers import round_half_even
from tenorwise.grid import CURVE_KEY, TenorGrid
from tenorwise.operators.positions import (
    POSITION_COLUMNS,
    deciding_changes,
    get_upserted_positions,
)
from tenorwise.operators.repricing import CENT, PNL_COLUMNS, aggregate_pnl, reprice
from tenorwise.operators.scenarios import (
    CHARTED_SHOCKS,
    SCENARIO_KEY,
    filter_scenarios,
    group_scenarios,
)
from tenorwise.operators.valuation import SLEEVE_KEY
from tenorwise.plans.joins import Lookup
from tenorwise.plans.lineage import checkpoint
from tenorwise.settings import DEFAULT_SETTINGS

# (pc, shock_type) pairs for the headline scenario and the two axes of the heat map.
HEADLINE_SCENARIO = (1, "2-sigma")
GRID_SCENARIOS = tuple(product((1, 2), CHARTED_SHOCKS))


def summarize_portfolios(pnl: DataFrame) -> DataFrame:
    """Aggregate P&L per portfolio, curve and scenario, rounding to whole units after summing."""
    return aggregate_pnl(pnl).select(
        *SLEEVE_KEY, *SCENARIO_KEY, "position_count", *map(round_half_even, PNL_COLUMNS)
    )


def build_drilldown(
    pnl: DataFrame, scenario: tuple[int, str] = HEADLINE_SCENARIO
) -> DataFrame:
    """Return position-level P&L for one scenario, rounded for display."""
    return filter_scenarios(pnl, [scenario]).select(
        "position_id",
        *SLEEVE_KEY,
        "instrument",
        round_half_even("delta_yield_bps", 2),
        *map(round_half_even, PNL_COLUMNS),
    )


def attribute_pnl_by_instrument(
    pnl: DataFrame,
    scenarios: Sequence[tuple[int, str]] = DEFAULT_SETTINGS.key_scenarios,
) -> DataFrame:
    """Return P&L in thousands per instrument label, plus subtotal rows flagged by ``is_total``.

    Labels have nearly the same cardinality as positions, so each label's scenarios are aggregated
    in one wide row and exploded only after the shuffle.
    """

    def aggregate_scenario(pc: int, shock_type: str) -> Column:
        matches_scenario = (col("pc") == pc) & (col("shock_type") == shock_type)
        return struct(
            lit(pc).alias("pc"),
            lit(shock_type).alias("shock_type"),
            bool_or(matches_scenario).alias("is_priced"),
            (F.sum(when(matches_scenario, col("total_pnl"))) / 1000).alias(
                "pnl_thousands"
            ),
        )

    # An empty scenario list yields no rows, but a placeholder is still needed to resolve the schema.
    aggregates = [
        aggregate_scenario(*scenario)
        for scenario in dict.fromkeys(map(tuple, scenarios or [HEADLINE_SCENARIO]))
    ]
    return (
        filter_scenarios(pnl, scenarios)
        .groupingSets(
            [[*SLEEVE_KEY, "instrument"], list(SLEEVE_KEY)], *SLEEVE_KEY, "instrument"
        )
        .agg(
            (grouping("instrument") == 1).alias("is_total"),
            array(*aggregates).alias("lines"),
        )
        .selectExpr("*", "inline(lines)")
        .where("is_priced")
        .select(*SLEEVE_KEY, *SCENARIO_KEY, "is_total", "instrument", "pnl_thousands")
    )


def estimate_pnl_distribution(pnl: DataFrame) -> DataFrame:
    """Estimate position P&L percentiles and the count of portfolios with a losing position.

    Both are computed per curve and scenario with mergeable sketches, so partial aggregation handles
    curves of any size. The rank error is about 0.0005, and the count is accurate to about 1%.
    """
    losing_portfolio_id = when(col("total_pnl") < -CENT, col("portfolio_id"))
    return (
        pnl.groupBy("curve_id", *SCENARIO_KEY)
        .agg(
            count("*").alias("position_count"),
            percentile_approx("total_pnl", [0.01, 0.5, 0.99], 2000).alias("found"),
            hll_sketch_estimate(hll_sketch_agg(losing_portfolio_id, 14)).alias(
                "losing_portfolios"
            ),
        )
        .selectExpr(
            "curve_id",
            *SCENARIO_KEY,
            "position_count",
            "found[0] AS p01_pnl",
            "found[1] AS p50_pnl",
            "found[2] AS p99_pnl",
            "losing_portfolios",
        )
    )


def _select_axis_scenarios(df: DataFrame) -> DataFrame:
    """Filter to level and slope scenarios, adding a ``cell`` key with the other axis left empty."""
    cell_sql = "struct(if(pc = 1, shock_type, '') AS level, if(pc = 2, shock_type, '') AS slope)"
    return filter_scenarios(df, GRID_SCENARIOS).selectExpr("*", f"{cell_sql} AS cell")


def _build_heat_map(pnl: DataFrame) -> DataFrame:
    """Build the 16 cells per portfolio and curve, each with its joint and additive P&L."""

    def cell_pnl_sql(level: str, slope: str) -> str:
        return f"totals[concat({level}, '|', {slope})]"

    shocks = explode(lit(list(CHARTED_SHOCKS)))
    pnl_map_sql = (
        "map_from_entries(collect_list(struct(concat(level, '|', slope), total_pnl)))"
    )
    level_pnl_sql = cell_pnl_sql("level_shock", "''")
    slope_pnl_sql = cell_pnl_sql("''", "slope_shock")
    return (
        aggregate_pnl(pnl, (*SLEEVE_KEY, "cell.level", "cell.slope"))
        .groupBy(*SLEEVE_KEY)
        .agg(expr(f"{pnl_map_sql} AS totals"))
        .withColumn("level_shock", shocks)
        .withColumn("slope_shock", shocks)
        .selectExpr(
            "* EXCEPT (totals)",
            f"{cell_pnl_sql('level_shock', 'slope_shock')} AS joint_pnl",
            f"coalesce({level_pnl_sql}, 0) + coalesce({slope_pnl_sql}, 0) AS additive_pnl",
        )
    )


def build_pnl_grid(pnl: DataFrame) -> DataFrame:
    """Build the level-by-slope heat map in thousands by summing two single-factor P&Ls per cell.

    A scenario with no rows counts as 0.
    """
    return _build_heat_map(_select_axis_scenarios(pnl)).selectExpr(
        *SLEEVE_KEY,
        "level_shock",
        "slope_shock",
        "additive_pnl / 1000 AS pnl_thousands",
    )


def build_joint_shock_grid(
    positions: DataFrame, base: DataFrame, shifts: DataFrame, grid: TenorGrid
) -> DataFrame:
    """Build the heat map with both shocks applied jointly, and compare it with the additive P&L."""
    joint_scenarios_sql = """flatten(
        transform(filter(scenarios, axis -> axis.cell.slope = ''), across ->
        transform(filter(scenarios, axis -> axis.cell.level = ''), down ->
            struct(struct(across.cell.level, down.cell.slope) AS cell,
                   zip_with(across.shift_bps, down.shift_bps, (a, b) -> a + b) AS shift_bps))))"""
    axis_scenarios = group_scenarios(
        _select_axis_scenarios(shifts).select("curve_id", "cell", "shift_bps")
    )
    all_scenarios = axis_scenarios.selectExpr(
        "curve_id", f"concat(scenarios, {joint_scenarios_sql}) AS scenarios"
    )
    pnl = reprice(
        positions, base.join(all_scenarios, "curve_id"), grid, by_portfolio=True
    )
    return _build_heat_map(pnl).selectExpr(
        "*", "joint_pnl - additive_pnl AS interaction_pnl"
    )


def find_worst_scenarios(pnl: DataFrame) -> DataFrame:
    """Find the scenario with the largest loss per portfolio and curve, if any has a loss.

    Ties within a cent of the worst P&L go to the first scenario in reporting order.
    """
    min_pnl = F.min("total_pnl").over(Window.partitionBy(*SLEEVE_KEY))
    scenario = struct("pc", "shock_ord", col("total_pnl").alias("scenario_pnl"))
    return (
        aggregate_pnl(pnl, (*SLEEVE_KEY, "pc", "shock_ord"))
        .withColumn("least", min_pnl)
        .where(col("total_pnl") <= col("least") + CENT)
        .groupBy(*SLEEVE_KEY)
        .agg(F.min(scenario).alias("worst"))
        .select(*SLEEVE_KEY, "worst.*")
        .where(col("scenario_pnl") < -CENT)
    )


def find_largest_losers(
    positions: DataFrame, curves: DataFrame, grid: TenorGrid, top_n: int = 5
) -> DataFrame:
    """Find the ``top_n`` losing positions in the worst scenario of each portfolio and curve.

    ``curves`` holds ``yields`` and ``scenarios``. Position-level P&L from the first pass is not
    cached: each position is repriced again under the worst scenario only. Spark applies the rank
    limit in each task before the shuffle, which avoids fully sorting large portfolios.
    """
    curve_lookup = Lookup(curves, CURVE_KEY)
    worst_filter_sql = (
        "filter(scenarios, s -> s.pc = pc AND s.shock_ord = shock_ord) AS scenarios"
    )
    pnl = reprice(positions, curve_lookup, grid, by_portfolio=True)
    worst_scenarios = curve_lookup.join_to(
        find_worst_scenarios(pnl), "portfolio_id", count_on=positions
    )
    scenario_lookup = Lookup(
        worst_scenarios.selectExpr(
            *SLEEVE_KEY, "scenario_pnl", "yields", worst_filter_sql
        ),
        SLEEVE_KEY,
    )
    rank_window = Window.partitionBy(*SLEEVE_KEY).orderBy("total_pnl", "position_id")
    return (
        reprice(positions, scenario_lookup, grid)
        .withColumn("place", row_number().over(rank_window))
        .where((col("place") <= top_n) & (col("total_pnl") < -CENT))
        .select(
            *SLEEVE_KEY,
            "place",
            *SCENARIO_KEY,
            "scenario_pnl",
            "position_id",
            "total_pnl",
        )
    )


def attribute_pnl_change(
    positions: DataFrame,
    changes: DataFrame,
    old_curves: DataFrame,
    new_curves: DataFrame,
    grid: TenorGrid,
) -> DataFrame:
    """Attribute the change in one scenario's P&L to curve, model and book effects.

    ``old_curves`` and ``new_curves`` hold each curve's ``yields`` and that scenario's ``shift_bps``
    for the two runs. Curve, model and book are switched from old to new in that order. Positions
    are scanned once, and the book effect is computed from changed positions only.
    """
    steps_sql = """inline(array(
        struct(old.yields, array(struct('old' AS step, old.shift_bps)) AS scenarios),
        struct(new.yields, array(struct('curve' AS step, old.shift_bps),
                                 struct('model' AS step, new.shift_bps)) AS scenarios)))"""
    curves = (
        old_curves.alias("old")
        .join(new_curves.alias("new"), "curve_id")
        .selectExpr("curve_id", steps_sql)
    )

    latest_changes = checkpoint(deciding_changes(changes))
    changed_ids = latest_changes.selectExpr("position_id", "-1 AS book_change")
    old_book = positions.join(changed_ids, "position_id", "left").withColumn(
        "in_old", lit(True)
    )
    upserts = get_upserted_positions(latest_changes).selectExpr(
        *POSITION_COLUMNS, "1 AS book_change", "false AS in_old"
    )
    return (
        reprice(old_book.unionByName(upserts).fillna({"book_change": 0}), curves, grid)
        .groupBy(*SLEEVE_KEY)
        .agg(
            *[
                expr(f"sum(if(in_old AND step = '{step}', total_pnl, 0)) AS {step}_pnl")
                for step in ("old", "curve", "model")
            ],
            expr("sum(if(step = 'model', book_change * total_pnl, 0)) AS book_effect"),
        )
        .selectExpr(
            *SLEEVE_KEY,
            "old_pnl",
            "curve_pnl - old_pnl AS curve_effect",
            "model_pnl - curve_pnl AS model_effect",
            "book_effect",
            "model_pnl + book_effect AS new_pnl",
        )
    )
