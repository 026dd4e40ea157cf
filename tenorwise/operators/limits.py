"""Stress loss limit breach periods per portfolio, derived from the position change feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    nullif,
    timestamp_micros,
    unix_micros,
)

from tenorwise.grid import TenorGrid
from tenorwise.operators.positions import POSITION_COLUMNS, deciding_changes
from tenorwise.operators.repricing import CENT, apply_scenarios
from tenorwise.operators.stress import StressScenarios, get_valid_limits
from tenorwise.operators.valuation import value_positions
from tenorwise.plans.joins import Lookup
from tenorwise.plans.lineage import checkpoint
from tenorwise.plans.ordering import with_row_number

INSTANTS_PER_BUCKET = 1024

# Instants are epoch microseconds. This sentinel represents the opening book.
_OPENING_INSTANT = -(2**62)
# Sum P&L as decimals so that removing a position exactly cancels its earlier contribution.
_DECIMAL_PNL_SQL = "CAST(least(greatest(total_pnl, -1e22), 1e22) AS decimal(30, 7))"


def build_position_versions(positions: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 position history, valid from ``since`` to a nullable ``until``."""
    deduplicated_changes = checkpoint(
        deciding_changes(
            changes.withColumn("since", unix_micros("changed_at")), "since"
        )
    )
    versions = with_row_number(
        deduplicated_changes, ["position_id"], ["since"], "version"
    )
    opening_versions = positions.selectExpr(
        "*", f"{_OPENING_INSTANT}L AS since", "0L AS version"
    )
    end_times = versions.selectExpr(
        "position_id", "version - 1 AS version", "since AS until"
    )
    return (
        versions.where("change_type = 'upsert'")
        .select(*POSITION_COLUMNS, "since", "version")
        .unionByName(opening_versions)
        .join(end_times, ["position_id", "version"], "left")
    )


def _compute_running_worst_losses(pnl: DataFrame) -> DataFrame:
    """Compute each portfolio's ``worst_loss`` after every change ``instant``, numbered by ``step``.

    Instants are bucketed so that, even for a portfolio with many changes, the cumulative sum over
    its full history only runs over bucket totals.
    """
    pnl_deltas = checkpoint(
        pnl.groupBy("portfolio_id", "scenario", "since", "until")
        .agg(expr(f"sum({_DECIMAL_PNL_SQL}) AS pnl"))
        .selectExpr("*", "stack(2, since, pnl, until, -pnl) AS (instant, move)")
        .where("instant IS NOT NULL")
        .groupBy("portfolio_id", "instant", "scenario")
        .agg(F.sum("move").alias("move"))
    )
    instant_key = ["portfolio_id", "instant"]
    bucket_key = ["portfolio_id", "bucket", "scenario"]
    steps = with_row_number(
        pnl_deltas.select(*instant_key).distinct(),
        ["portfolio_id"],
        ["instant"],
        "step",
    )
    bucket_id = expr(f"step div {INSTANTS_PER_BUCKET}")
    bucketed_deltas = pnl_deltas.join(steps, instant_key).withColumn(
        "bucket", bucket_id
    )

    bucket_window = Window.partitionBy("portfolio_id", "scenario").orderBy("bucket")
    running_total = F.sum(F.sum("move")).over(bucket_window)
    bucket_end_totals = bucketed_deltas.groupBy(*bucket_key).agg(
        running_total.alias("at_end")
    )
    reverse_window = Window.partitionBy(*bucket_key).orderBy(desc("step"))
    remaining_delta = F.sum("move").over(
        reverse_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bucketed_deltas.join(bucket_end_totals, bucket_key)
        .withColumn(
            "loss", (coalesce(remaining_delta, lit(0)) - col("at_end")).cast("double")
        )
        .groupBy(*instant_key, "step")
        .agg(F.max("loss").alias("worst_loss"))
    )


def find_breach_periods(
    positions: DataFrame,
    changes: DataFrame,
    base: DataFrame | Lookup,
    scenarios: StressScenarios,
    portfolios: DataFrame,
    grid: TenorGrid,
) -> DataFrame:
    """Find every contiguous period in which a portfolio's worst stress loss exceeded its limit.

    Changes with the same timestamp are applied atomically. ``started_at`` is null if the opening
    book was in breach, and ``ended_at`` is null if the breach is ongoing. Each position version is
    repriced only once.
    """
    limits = Lookup(get_valid_limits(portfolios), ["portfolio_id"])
    valued = value_positions(
        checkpoint(build_position_versions(positions, changes)), base, grid, True
    )
    pnl = apply_scenarios(scenarios.attach(valued, "position_id"), grid)
    losses = checkpoint(_compute_running_worst_losses(pnl))
    excess = col("worst_loss") - col("loss_limit")
    breaches = limits.join_to(losses, "step").where(excess > CENT)

    # Gaps and islands: step minus row number is constant across consecutive steps in breach.
    breach_periods = (
        with_row_number(breaches, ["portfolio_id"], ["step"], "breach_no")
        .groupBy(
            "portfolio_id",
            "loss_limit",
            (col("step") - col("breach_no")).alias("spell"),
        )
        .agg(
            timestamp_micros(nullif(F.min("instant"), lit(_OPENING_INSTANT))).alias(
                "started_at"
            ),
            (F.max("step") + 1).alias("step"),
            F.max("worst_loss").alias("peak_loss"),
        )
        .join(losses, ["portfolio_id", "step"], "left")
    )
    return with_row_number(
        breach_periods, ["portfolio_id"], ["step"], "spell_no"
    ).selectExpr(
        "portfolio_id",
        "int(spell_no)",
        "started_at",
        "timestamp_micros(instant) AS ended_at",
        "loss_limit",
        "peak_loss",
    )
