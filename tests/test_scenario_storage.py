"""Tests for compact storage of scenario results, where only some columns use disk space."""

from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tenorwise.operators.repricing import reprice
from tenorwise.sources.schemas import RESULT_SCHEMAS, column_names
from tests.support import GRID, make_base_curves, make_positions, collect_sorted_rows


def test_scenario_results_round_trip_exactly_in_under_half_the_size(
    spark, results, tmp_path
):
    scenario = (
        "struct(n AS pc, 'up' AS shock_type, array_repeat(sqrt(n), 9) AS shift_bps)"
    )
    scenarios = f"transform(sequence(1, 18), n -> {scenario}) AS scenarios"
    curves = make_base_curves(spark, a=range(1, 10)).selectExpr("*", scenarios)
    terms = (
        {
            "maturity_years": n / 17,
            "notional": n * 1e3,
            "kind": "bond" if n % 3 else "swap",
        }
        for n in range(1, 500)
    )
    pnl = reprice(make_positions(spark, *terms), curves, GRID).coalesce(1)
    results.write(scenario_pnl=pnl)
    expected = pnl.select(*column_names(RESULT_SCHEMAS["scenario_pnl"]))
    expected.write.parquet(str(tmp_path / "in_full"))

    saved = results.read("scenario_pnl")
    assert saved.dtypes == expected.dtypes and collect_sorted_rows(
        saved
    ) == collect_sorted_rows(expected)
    stored_bytes, full_bytes = (
        sum(file.stat().st_size for file in directory.glob("*.parquet"))
        for directory in (Path(results.path("scenario_pnl")), tmp_path / "in_full")
    )
    assert stored_bytes < full_bytes / 2


def test_results_for_positions_in_same_bond_are_stored_compactly(spark, results):
    scenario = (
        "struct(n AS pc, 'up' AS shock_type, array_repeat(sqrt(n), 9) AS shift_bps)"
    )
    scenarios = f"transform(sequence(1, 18), n -> {scenario}) AS scenarios"
    curves = make_base_curves(spark, a=range(1, 10)).selectExpr("*", scenarios)
    terms = (
        {"maturity_years": 1.0 + n % 25, "notional": n * 1234.5} for n in range(1, 2001)
    )
    results.write(
        scenario_pnl=reprice(make_positions(spark, *terms), curves, GRID).coalesce(1)
    )
    (file,) = Path(results.path("scenario_pnl")).glob("*.parquet")
    assert results.read("scenario_pnl").select("new_price").distinct().count() == 36_000
    assert file.stat().st_size < 4 * 36_000


@pytest.mark.parametrize("session", ["spark", "spark_without_broadcast"])
def test_repricing_output_is_clustered_by_bond(request, session):
    spark = request.getfixturevalue(session)
    scenarios = (
        "array(struct(1 AS pc, 'up' AS shock_type, array_repeat(1D, 9) AS shift_bps))"
    )
    curves = make_base_curves(spark, a=range(1, 10)).selectExpr(
        "*", f"{scenarios} AS scenarios"
    )
    terms = (
        {"maturity_years": 1.0 + n % 3, "portfolio_id": n % 50} for n in range(3000)
    )
    pnl = reprice(make_positions(spark, *terms), curves, GRID, by_portfolio=True)
    values = pnl.select("new_unit_value").collect()
    assert len(values) == 3000 and len(list(groupby(values))) < 300


def test_unit_value_shared_by_two_positions_compresses_below_eight_bytes(
    spark, results
):
    scenario = (
        "struct(n AS pc, 'up' AS shock_type, array_repeat(sqrt(n), 9) AS shift_bps)"
    )
    scenarios = f"transform(sequence(1, 18), n -> {scenario}) AS scenarios"
    curves = make_base_curves(spark, a=range(1, 10)).selectExpr("*", scenarios)
    terms = ({"maturity_years": 1 + n // 2 / 70} for n in range(4000))
    results.write(
        scenario_pnl=reprice(make_positions(spark, *terms), curves, GRID).coalesce(1)
    )
    (file,) = Path(results.path("scenario_pnl")).glob("*.parquet")
    footer = pq.read_metadata(file)
    column_chunk = footer.row_group(0).column(
        footer.schema.names.index("new_unit_value")
    )
    assert (
        column_chunk.num_values == 72_000
        and column_chunk.total_compressed_size < 8 * 36_000
    )
