"""Tests for the number of positions each Python task prices and aggregates."""

import re

from tenorwise.operators import portfolio_series
from tests.support import GRID


def test_portfolio_series_bounds_positions_per_task(spark, capsys):
    curves = spark.range(100).selectExpr(
        "string(id) AS curve_id",
        "array_repeat(0D, 9) AS yields",
        "array(array_repeat(25D, 9)) AS moves_bps",
    )
    positions = spark.range(2_000_000).selectExpr(
        "id AS position_id",
        "id div 50 AS portfolio_id",
        "string(id % 100) AS curve_id",
        "'bond' AS kind",
        "1D AS maturity_years",
        "10D AS notional",
        "0D AS coupon_rate",
        "1 AS payments_per_year",
    )
    portfolio_series.compute_portfolio_series(positions, curves, GRID).explain()
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\),", capsys.readouterr().out
    )
    assert len(partition_counts) == 2 and min(map(int, partition_counts)) >= 20
