"""Historical value at risk (VaR) and diversification benefit of portfolio families.

Percentiles are not additive, so each family needs its own daily P&L. It is rolled up the hierarchy
in blocks of days, with one column per day. This reduces the row count and keeps the roll-up a plain
sum, which Spark partially aggregates within tasks even if all portfolios share one parent.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, collect_list, expr, flatten

from tenorwise.functions.numbers import sum_columns
from tenorwise.operators.hierarchy import Hierarchy
from tenorwise.operators.historical import compute_historical_var
from tenorwise.plans.sizing import spread

BLOCK_DAYS = 32

_DAY_COLUMNS = [f"day_{offset}" for offset in range(BLOCK_DAYS)]
_STANDALONE_COLUMNS = ("member_count", "standalone_var_99")


def compute_family_var(simulated: DataFrame, hierarchy: Hierarchy) -> DataFrame:
    """Apply :func:`compute_historical_var` to each family that has a member in ``simulated``.

    A family covers the union of its members' dates; a member contributes zero P&L on dates it lacks.
    ``member_count`` counts the simulated members, and ``standalone_var_99`` sums their individual
    VaRs, each over its own dates. ``diversification_benefit`` is that sum minus the family's VaR.
    It can be negative because VaR is not subadditive: losses that are rare for each member can be
    more frequent for the family.
    """
    aggregates = sum_columns(*_DAY_COLUMNS, *_STANDALONE_COLUMNS)
    pnl = flatten(collect_list(array_compact(array(*_DAY_COLUMNS))))
    families = (
        hierarchy.roll_up(_split_into_day_blocks(simulated), ["block"], aggregates)
        .transform(spread, "portfolio_id")
        .groupBy("portfolio_id")
        .agg(pnl.alias("pnl"), *sum_columns(*_STANDALONE_COLUMNS))
    )
    benefit = col("standalone_var_99") - col("var_99")
    return compute_historical_var(families, *_STANDALONE_COLUMNS).withColumn(
        "diversification_benefit", benefit
    )


def _split_into_day_blocks(simulated: DataFrame) -> DataFrame:
    """Split each portfolio's daily P&L into one row per ``block``, with nulls for missing days.

    Only the first block carries the portfolio's standalone metrics. ``moves`` is sorted ascending,
    so each block is sliced from its portfolio's row without a shuffle.
    """
    is_block_start = "at = 0 OR blocks[at] <> blocks[at - 1]"
    start_indices = f"filter(transform(moves, (day, at) -> at), at -> {is_block_start})"
    slices = ", ".join(
        f"slice({name}, at + 1, {BLOCK_DAYS})" for name in ("moves", "pnl")
    )
    block_struct = f"struct(blocks[at] AS block, at = 0 AS is_first, map_from_arrays({slices}) AS by_day)"
    first_day = f"block * {BLOCK_DAYS}"
    return (
        compute_historical_var(simulated, "moves", "pnl")
        .withColumn(
            "blocks", expr(f"transform(moves, day -> int(floor(day / {BLOCK_DAYS})))")
        )
        .selectExpr(
            "portfolio_id",
            "var_99",
            f"inline(transform({start_indices}, at -> {block_struct}))",
        )
        .selectExpr(
            "portfolio_id",
            "block",
            *(
                f"by_day[{first_day} + {offset}] AS {day_col}"
                for offset, day_col in enumerate(_DAY_COLUMNS)
            ),
            "bigint(is_first) AS member_count",
            "if(is_first, var_99, 0) AS standalone_var_99",
        )
    )
