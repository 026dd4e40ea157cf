"""Netting of stress losses against gains within a family (a portfolio and its descendants)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tenorwise.functions.numbers import sum_columns
from tenorwise.operators.hierarchy import Hierarchy
from tenorwise.operators.repricing import CENT
from tenorwise.plans.joins import Lookup
from tenorwise.plans.lineage import checkpoint
from tenorwise.sources.folders import materialize_to_parquet

_PORTFOLIO_SCENARIO_KEYS = ["portfolio_id", "scenario"]


def compute_netting_benefit(totals: DataFrame, hierarchy: Hierarchy) -> DataFrame:
    """Compute the gross loss, gross gain and net loss per family and scenario.

    ``totals`` holds each portfolio's standalone ``total_pnl`` per ``scenario``. ``netting_benefit``
    is the lesser of the gross loss and the gross gain. The member with the largest loss is reported
    if that loss exceeds a cent, and ties within a cent go to the smallest ID. The same rules apply
    to the largest gain.
    """
    portfolio_pnl = checkpoint(totals.select(*_PORTFOLIO_SCENARIO_KEYS, "total_pnl"))
    loss_sql = "greatest(0D, -total_pnl)"
    gain_sql = "greatest(0D, total_pnl)"
    amounts = portfolio_pnl.selectExpr(
        *_PORTFOLIO_SCENARIO_KEYS,
        "1L AS member_count",
        f"{loss_sql} AS gross_loss",
        f"{gain_sql} AS gross_gain",
        f"{loss_sql} AS top_loss",
        f"{gain_sql} AS top_gain",
    )
    max_aggregates = [F.max(name).alias(name) for name in ("top_loss", "top_gain")]
    aggregates = [
        *sum_columns("member_count", "gross_loss", "gross_gain"),
        *max_aggregates,
    ]
    families = Lookup(
        hierarchy.roll_up(amounts, ["scenario"], aggregates), _PORTFOLIO_SCENARIO_KEYS
    )
    return families.rows.join(
        _find_top_contributors(portfolio_pnl, families, hierarchy),
        _PORTFOLIO_SCENARIO_KEYS,
        "left",
    ).selectExpr(
        *_PORTFOLIO_SCENARIO_KEYS,
        "member_count",
        "gross_loss",
        "gross_gain",
        "least(gross_loss, gross_gain) AS netting_benefit",
        "gross_loss - netting_benefit AS net_loss",
        f"if(top_loss > {CENT}D, top_loss_id, NULL) AS top_loss_id",
        "top_loss",
        f"if(top_gain > {CENT}D, top_gain_id, NULL) AS top_gain_id",
        "top_gain",
    )


def _find_top_contributors(
    portfolio_pnl: DataFrame, families: Lookup, hierarchy: Hierarchy
) -> DataFrame:
    """Find the smallest portfolio IDs within a cent of each family's largest loss and gain.

    A plain max aggregate is not enough: with the tolerance, a parent's top contributor may differ
    from those of all its children. Maxima never decrease up the hierarchy, though, so a candidate
    is pruned once it is more than a cent below one. Candidates with equal P&L roll up as one row.
    """

    def prune_candidates(df: DataFrame) -> DataFrame:
        join_input = df if families.fits_broadcast else materialize_to_parquet(df)
        return (
            families.narrowed("top_loss", "top_gain")
            .join_to(join_input, spread_by="top_id")
            .where(f"if(total_pnl < 0, top_loss, top_gain) - abs(total_pnl) <= {CENT}D")
            .select(df.columns)
        )

    candidates = portfolio_pnl.where("total_pnl <> 0").withColumn(
        "top_id", col("portfolio_id")
    )
    aggregates = [F.min("top_id").alias("top_id")]
    return (
        hierarchy.roll_up(
            candidates, ["scenario", "total_pnl"], aggregates, prune_candidates
        )
        .groupBy(*_PORTFOLIO_SCENARIO_KEYS)
        .agg(
            expr("min(if(total_pnl < 0, top_id, NULL)) AS top_loss_id"),
            expr("min(if(total_pnl > 0, top_id, NULL)) AS top_gain_id"),
        )
    )
