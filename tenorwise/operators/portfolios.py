"""Risk rolled up by desk and through the portfolio hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from tenorwise.functions.numbers import sum_columns
from tenorwise.operators.hierarchy import Hierarchy

NO_DESK = "(none)"

# Maturity band labels keyed by inclusive upper bound in years, followed by the open-ended band.
MATURITY_BANDS = {2: "0-2", 5: "2-5", 10: "5-10", 30: "10-30"}
LONGEST_BAND = "30+"


def build_desk_cube(valued_positions: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Build a cube of totals by desk, kind and maturity band; null marks a rolled-up dimension.

    Positions are pre-aggregated to at most ten rows per portfolio, so large portfolios do not skew
    the join or the cube.
    """
    when_clauses = " ".join(
        f"WHEN maturity_years <= {upper_bound} THEN '{label}'"
        for upper_bound, label in MATURITY_BANDS.items()
    )
    maturity_band = expr(
        f"CASE {when_clauses} ELSE '{LONGEST_BAND}' END AS maturity_band"
    )
    return (
        valued_positions.groupBy("portfolio_id", "kind", maturity_band)
        .agg(count("*").alias("positions"), *sum_columns("notional", "price", "dv01"))
        .join(portfolios.select("portfolio_id", "desk"), "portfolio_id", "left")
        .fillna({"desk": NO_DESK})
        .cube("desk", "kind", "maturity_band")
        .agg(
            F.sum("positions").alias("position_count"),
            count_distinct("portfolio_id").alias("portfolio_count"),
            F.sum("notional").alias("net_notional"),
            *sum_columns("price", "dv01"),
        )
    )


def compute_family_risk(
    valued_positions: DataFrame, portfolios: DataFrame
) -> DataFrame:
    """Roll up position count, value and DV01 over each listed portfolio and its descendants."""
    portfolio_totals = valued_positions.groupBy("portfolio_id").agg(
        count("*").alias("position_count"), *sum_columns("price", "dv01")
    )
    return Hierarchy(portfolios).family_totals(portfolio_totals)
