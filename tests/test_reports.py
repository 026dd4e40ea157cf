"""Tests for reports, limits and model checks, using inputs small enough to verify by hand."""

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import col, lit, unix_seconds

from tenorwise import Market, TenorGrid
from tenorwise.functions.parsing import parse_yield
from tenorwise.grid import CURVE_KEY
from tenorwise.operators import (
    cleaning,
    curves,
    historical,
    limits,
    model_checks,
    stress,
)
from tenorwise.operators.factor_risk import attribute_latest_pnl
from tenorwise.operators.quality import detect_quote_spikes, profile_series
from tenorwise.operators.scenarios import compute_shock_coverage
from tenorwise.plans.joins import Lookup
from tenorwise.sources.quote_files import treasury_manifest
from tenorwise.sources.schemas import INPUT_SCHEMAS, RESULT_SCHEMAS
from tests.support import (
    GRID,
    at_hour,
    make_base_curves,
    make_position_changes,
    day,
    make_feed_messages,
    make_positions,
    make_quotes,
    random_panel,
    to_pandas,
    collect_sorted_rows,
)

# A one-year bill priced on a flat 0% curve. It loses 20% if yields rise by 25 percentage points,
# and gains 25% if they fall by 20 points.
BILL_TERMS = {"maturity_years": 1.0, "payments_per_year": 1, "coupon_rate": 0.0}
SHIFTS = [("up", "1Y", 2500.0), ("down", "1Y", -2000.0)]


@pytest.fixture(scope="module")
def market(spark):
    """Seven days with yields equal to the day index: one incomplete, one sparse and one filled."""
    panel = np.repeat(np.arange(7.0)[:, None], 9, axis=1)
    panel[0, 0] = panel[2, :3] = panel[4, 4] = np.nan
    return Market(make_quotes(spark, a=panel).cache())


@pytest.fixture(scope="module")
def scenarios(spark):
    return stress.StressScenarios(
        spark.createDataFrame(SHIFTS, INPUT_SCHEMAS["stress_shifts"]), GRID
    )


def make_portfolios(spark, *rows):
    return spark.createDataFrame(
        list(rows), "portfolio_id long, parent_id long, loss_limit double"
    )


def test_cleaning_audit_and_panel_profile(market):
    assert collect_sorted_rows(cleaning.build_cleaning_audit(market.dates(), GRID)) == [
        ("a", 7, 1, 1, 5, 1)
    ]
    assert collect_sorted_rows(cleaning.profile_panel(market.dates(), GRID)) == [
        ("a", "clean", 5, 9, day(1), day(6)),
        ("a", "raw", 7, 9, day(0), day(6)),
    ]


def test_parse_yield_accepts_long_decimals_only_if_finite(spark):
    text_df = spark.createDataFrame([("0" * 400 + "4.5",), ("9" * 400,)], "text string")
    assert text_df.select(parse_yield(col("text"))).collect() == [(4.5,), (None,)]


def test_grid_supports_more_than_64_tenors(spark):
    grid = TenorGrid(tuple(f"{years}Y" for years in range(1, 71)), tuple(range(1, 71)))
    rows = [("a", tenor, day(0), 4.0) for tenor in ("1Y", "65Y", "70Y")]
    dates = Market(
        spark.createDataFrame(rows, RESULT_SCHEMAS["file_quotes"]), grid
    ).dates()
    assert collect_sorted_rows(cleaning.profile_panel(dates, grid), "tenor_count") == [
        (0,),
        (3,),
    ]


def test_loadings_are_accurate_for_low_variance_tenors_with_drift(spark):
    panel = random_panel(200, seed=5)
    noise = np.random.default_rng(0).normal(0, 1e-7, (200, 2))
    panel[:, :2] = 0.25 * np.arange(200)[:, None] + noise
    changes = np.diff(panel, axis=0)
    expected = np.linalg.svd((changes - changes.mean(axis=0)) / changes.std(axis=0))[2][
        :3
    ]
    actual = [
        row[1]
        for row in collect_sorted_rows(
            Market(make_quotes(spark, a=panel)).model, "pc", "loadings"
        )
    ]
    assert_allclose(np.abs(actual), np.abs(expected), atol=1e-8)


def test_shock_coverage_counts_only_days_exceeding_shock(spark):
    rows = [("a", day(n), 1, sigmas) for n, sigmas in enumerate([2.5, 1.5, 1.0, -1.2])]
    scores = spark.createDataFrame(
        rows, "curve_id string, obs_date date, pc int, sigmas double"
    )
    coverage = to_pandas(compute_shock_coverage(scores)).set_index("shock_type")
    assert list(
        coverage.breach_count[["1-sigma", "2-sigma", "-1-sigma", "-2-sigma"]]
    ) == [2, 1, 1, 0]
    assert coverage.breach_ratio["2-sigma"] == pytest.approx(0.25 / 0.02275, rel=1e-4)
    assert coverage.last_breach_date["1-sigma"] == day(1)


def test_var_backtest_uses_trailing_window(spark):
    # The medians of the preceding three days are 2, 2, 1 and 1.
    rows = [(1, list(range(19723, 19730)), [3.0, 2.0, 1.0, 5.0, -2.0, 1.0, 0.5])]
    series = spark.createDataFrame(
        rows, "portfolio_id long, moves array<int>, pnl array<double>"
    )
    assert collect_sorted_rows(
        historical.backtest_var(series, 0.5, window=3, warm_up=3)
    ) == [(1, 4, 2, 4, day(6))]


def test_latest_pnl_is_attributed_to_factors(spark):
    # Yields rose from 0 to 25%: 15 points from level, 5 from slope and a residual of 5.
    sigma_bps = lit([[500.0] * 9] * 3)
    latest_changes = make_base_curves(spark, a=25.0).toDF(
        "curve_id", "obs_date", "changes"
    )
    scores = spark.createDataFrame(
        [("a", day(0), pc, sigmas) for pc, sigmas in enumerate([3.0, 1.0, 0.0], 1)],
        "curve_id string, obs_date date, pc int, sigmas double",
    )
    base = make_base_curves(spark, a=25.0).withColumn("sigma_bps", sigma_bps)
    (row,) = collect_sorted_rows(
        attribute_latest_pnl(
            make_positions(spark, BILL_TERMS), base, latest_changes, scores, GRID
        )
    )
    level_pnl = 80 - 100 / 1.1
    slope_pnl = 80 - 100 / 1.2
    assert row[3:] == pytest.approx(
        (-20, level_pnl, slope_pnl, 0, -20 - level_pnl - slope_pnl)
    )


def test_stress_writes_stressed_curves_and_ignored_shifts(awkward, results):
    awkward.run("stress_pnl", output_dir=results.folder)
    stressed = results.read("stressed_curves").where(
        "curve_id = 'one day' AND tenor IN ('2Y', '10Y')"
    )
    assert [row[-1] for row in collect_sorted_rows(stressed)] == [0, -0.8, 0, 0, 1, 1]
    assert collect_sorted_rows(results.read("ignored_shifts"), "tenor", "reason") == [
        ("10Y", "not_finite"),
        ("30Y", "not_finite"),
        ("7Y", "unknown_tenor"),
    ]


def test_gains_offset_losses_within_portfolio_hierarchy(spark, scenarios):
    positions = make_positions(
        spark, BILL_TERMS, BILL_TERMS | {"portfolio_id": 2, "notional": -60.0}
    )
    portfolios = make_portfolios(spark, (1, None, 10.0), (2, 1, 12.0), (3, 2, None))
    base = Lookup(make_base_curves(spark, a=0.0), CURVE_KEY)
    usage = stress.compute_family_limit_usage(
        positions, base, scenarios, portfolios, GRID
    )
    root, short_child, empty_leaf = collect_sorted_rows(usage)
    assert root == pytest.approx((1, 3, 2, "up", 8, 10, 0.8, False))
    assert short_child == pytest.approx((2, 2, 1, "down", 15, 12, 1.25, True))
    assert empty_leaf == (3, 1, 0, None, 0, None, None, False)


def test_breach_periods_apply_simultaneous_changes_together(
    spark, scenarios, monkeypatch
):
    monkeypatch.setattr(limits, "INSTANTS_PER_BUCKET", 2)
    changes = make_position_changes(
        spark,
        (1, 1, "upsert", BILL_TERMS | {"notional": 40.0}),
        (2, 2, "upsert", BILL_TERMS | {"notional": 500.0}),
        (3, 3, "upsert", BILL_TERMS | {"notional": -500.0, "changed_at": at_hour(2)}),
        (4, 3, "upsert", BILL_TERMS | {"notional": -400.0}),
        (5, 3, "upsert", BILL_TERMS | {"notional": -400.0, "portfolio_id": 2}),
        (6, 2, "delete", {}),
    )
    positions = make_positions(spark, BILL_TERMS)
    portfolios = make_portfolios(spark, (1, None, 10.0), (2, None, 0.0))
    breaches = limits.find_breach_periods(
        positions,
        changes.union(changes),
        make_base_curves(spark, a=0.0),
        scenarios,
        portfolios,
        GRID,
    )
    hour_cols = [
        (unix_seconds(column) / 3600 % 24).alias(column)
        for column in ("started_at", "ended_at")
    ]
    assert collect_sorted_rows(
        breaches.select("portfolio_id", "spell_no", *hour_cols, "peak_loss")
    ) == [
        (1, 1, None, 1, 20),
        (1, 2, 4, 6, 108),
        (2, 1, 5, None, 100),
    ]


def make_residuals(spark, rows):
    schema = "obs_date date, tenor string, change_bps double, fitted_bps double"
    return spark.createDataFrame(rows, schema).selectExpr(
        "*", "'a' AS curve_id", "change_bps - fitted_bps AS residual_bps"
    )


def test_tenors_are_ranked_by_absolute_residual_z_score(spark):
    # The two-day rolling sums are 1, 2, 3 for 2Y and 0, 0, -3 for 5Y.
    residuals = {"1M": [0, 0, 0, 0], "2Y": [0, 1, 1, 2], "5Y": [0, 0, 0, -3]}
    rows = [
        (day(n), tenor, float(values[n]), 0.0)
        for tenor, values in residuals.items()
        for n in range(4)
    ]
    ranked = model_checks.rank_rich_cheap_tenors(
        make_residuals(spark, rows), GRID, days=2, min_dates=4
    )
    first, second, last = collect_sorted_rows(
        ranked, "place", "tenor", "accumulated_bps", "z_score", "side"
    )
    assert first == pytest.approx((1, "5Y", -3, -2 / 3**0.5, "rich"))
    assert (second, last) == ((2, "2Y", 3, 1, "cheap"), (3, "1M", 0, None, None))


def test_model_errors_measure_unexplained_pnl(spark):
    # The bill's actual P&L is -20, 25 and 0; the model's P&L is 0, 25 and 0.
    moves = [(2500.0, 0.0), (-2000.0, -2000.0), (0.0, 0.0)]
    rows = [
        (day(n), tenor, *move) for n, move in enumerate(moves) for tenor in GRID.labels
    ]
    positions = make_positions(spark, BILL_TERMS)
    base = make_base_curves(spark, a=0.0)
    (row,) = collect_sorted_rows(
        model_checks.compute_model_errors(
            positions, base, make_residuals(spark, rows), GRID
        )
    )
    sigmas = np.sqrt([1525 / 3, 625 / 3, 400 / 3])
    assert row == pytest.approx(
        (1, 3, *sigmas, 1 - 400 / 1525, 875 / (1525 * 625) ** 0.5, 20)
    )


def test_series_profile_uses_latest_quotes(spark):
    initial_feed = make_feed_messages(
        spark, 1, {("DGS1", 0): "4", ("DGS1", 1): "4", ("DGS1", 5): "four"}
    )
    feed = initial_feed.union(make_feed_messages(spark, 2, {("DGS1", 1): "."}))
    profile = profile_series(feed, treasury_manifest(spark), GRID).where(
        "series_id = 'DGS1'"
    )
    assert collect_sorted_rows(profile) == [
        ("DGS1", "treasury", "1Y", 4, 3, 1, 1, day(0), day(5))
    ]


def test_spike_must_exceed_absolute_and_local_noise_thresholds(spark):
    def make_series(center_value: float, noise: float) -> list[list[float]]:
        return [
            [center_value if n == 5 else 4 + noise * (n % 3 - 1)] for n in range(11)
        ]

    quotes = make_quotes(
        spark,
        slip=make_series(5, 0.125),
        noisy=make_series(5, 0.25),
        small=make_series(4.125, 0),
    )
    assert collect_sorted_rows(detect_quote_spikes(quotes)) == [
        ("slip", "1M", day(5), 5, 4, 0.125, 1)
    ]
