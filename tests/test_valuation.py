"""Tests for bond valuation, using hand-calculated cases and a worked Treasury curve example."""

from fractions import Fraction
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from numpy.testing import assert_allclose

from tenorwise.functions.bonds import compute_unit_premiums
from tenorwise.operators import pnl_reports
from tenorwise.operators.factors import (
    compute_explained_variance,
    build_loadings_report,
    normalize_loading_signs,
)
from tenorwise.operators.positions import build_standard_book
from tenorwise.operators.repricing import apply_scenarios, aggregate_pnl
from tenorwise.operators.scenarios import (
    calibrate_shifts,
    build_curve_fan,
    group_scenarios,
)
from tenorwise.operators.valuation import (
    compute_carry,
    build_risk_lines,
    validate_positions,
    value_positions,
    with_valuations,
)
from tests.support import (
    GRID,
    make_base_curves,
    cash_flow_price,
    make_positions,
    to_pandas,
    collect_sorted_rows,
)

# Inputs for the worked example: Treasury yields in percent, per-tenor scales, loadings for three
# principal components, and the standard deviation, minimum and maximum of each component's scores.
YIELDS = [3.72, 3.69, 3.61, 3.51, 3.48, 3.65, 4.08, 4.66, 4.72]
SCALES, *LOADINGS = zip(
    (0.065192363289, 0.130988741783, -0.434193937400, -0.690991926885),
    (0.045225179508, 0.210140916478, -0.514631968913, -0.177000147674),
    (0.037053862260, 0.288319131042, -0.432107997306, 0.223378598902),
    (0.039746410327, 0.347814510342, -0.275909997831, 0.382129610478),
    (0.051284987656, 0.380676512589, -0.019439276809, 0.353585361078),
    (0.058522772199, 0.406871363086, 0.157173814176, 0.097498382143),
    (0.056589767340, 0.396926414160, 0.262173339538, -0.118062938981),
    (0.054734584488, 0.371697028603, 0.305779241079, -0.250643474429),
    (0.054044335163, 0.358345806662, 0.310593972051, -0.289811173229),
)
SCORE_STATISTICS = [
    (2.2891573352, -20.3205661016, 24.7861890243),
    (1.4260247518, -19.8287436919, 16.9811628683),
    (0.8985274873, -13.8170396453, 8.4188044733),
]


def value(spark, yields, *overrides):
    valued_df = value_positions(
        make_positions(spark, *overrides), make_base_curves(spark, a=yields), GRID
    )
    return to_pandas(valued_df.orderBy("position_id"))


@pytest.fixture(scope="module")
def example_model(spark):
    variance_ratios = [std_dev**2 / len(GRID) for std_dev, *_ in SCORE_STATISTICS]
    return spark.createDataFrame(
        [
            ("a", pc + 1, list(LOADINGS[pc]), list(SCALES), variance_ratios[pc])
            for pc in range(3)
        ],
        "curve_id string, pc int, loadings array<double>, scales array<double>,"
        " variance_ratio double",
    )


@pytest.fixture(scope="module")
def example_shifts(spark, example_model):
    score_stats_df = spark.createDataFrame(
        [("a", pc, *statistics) for pc, statistics in enumerate(SCORE_STATISTICS, 1)],
        "curve_id string, pc int, std_dev double, hist_min double, hist_max double",
    )
    return calibrate_shifts(example_model, score_stats_df, GRID)


@pytest.fixture(scope="module")
def example_pnl(spark, example_shifts):
    book_df = build_standard_book(
        make_base_curves(spark, a=YIELDS).join(
            group_scenarios(example_shifts), "curve_id"
        )
    )
    return apply_scenarios(with_valuations(book_df, GRID), GRID).cache()


def test_example_risk_and_two_sigma_level_shock(example_pnl):
    actual = to_pandas(
        example_pnl.where("pc = 1 AND shock_type = '2-sigma'").orderBy("position_id")
    )
    expected = {
        "price": ([1e6, 1e6, 1e6, 0], 1e-6),
        "dv01": ([191.5705, 814.0324, 1594.1097, 453.1504], 1e-3),
        "modified_duration": (
            [1.915937911, 8.144245147, 15.959574652, 4.532695029],
            1e-8,
        ),
        "convexity": ([4.667324, 78.460193, 369.872034, 23.819194], 1e-5),
        "delta_yield_bps": (
            [8.938239267, 10.283798247, 8.866620979, 10.901534985],
            1e-5,
        ),
        "total_pnl": ([-1710.6484, -8334.0369, -14006.4921, -4927.2094], 1e-3),
        "duration_pnl": ([-1712.5111, -8375.3774, -14150.7499, -4941.3333], 1e-3),
        "convexity_pnl": ([1.8644, 41.4884, 145.3911, 14.1538], 1e-3),
        "residual_pnl": ([-0.0016, -0.1479, -1.1332, -0.0298], 1e-3),
    }
    for column, (values, tolerance) in expected.items():
        assert_allclose(actual[column], values, rtol=0, atol=tolerance, err_msg=column)


def test_example_totals_in_all_scenarios(example_pnl):
    totals = to_pandas(
        aggregate_pnl(example_pnl, ["pc", "shock_ord"]).orderBy("pc", "shock_ord")
    )
    expected = [
        [-14539.4261, -28978.3867, 14640.8758, 29384.1972, -152231.4710, 133628.9876],
        [-6098.1018, -12171.2300, 6123.2176, 12271.6942, -71024.3698, 87461.2674],
        [2194.2994, 4396.4213, -2186.5045, -4365.2416, 20869.0044, -32777.4502],
    ]
    assert_allclose(totals.total_pnl, np.ravel(expected), rtol=0, atol=1e-3)


@pytest.mark.parametrize(
    "kept, corner", [("true", -41.1496167), ("pc <> 2", -28.9783867)]
)
def test_pnl_grid_sums_level_and_slope_and_treats_missing_as_zero(
    example_pnl, kept, corner
):
    pnl_grid = to_pandas(pnl_reports.build_pnl_grid(example_pnl.where(kept)))
    pnl_by_shocks = pnl_grid.set_index(["level_shock", "slope_shock"]).pnl_thousands
    assert len(pnl_grid) == 16
    assert pnl_by_shocks["2-sigma", "2-sigma"] == pytest.approx(corner, abs=1e-6)


def test_example_drilldown_is_rounded_for_display(example_pnl):
    assert [
        row[4:] for row in collect_sorted_rows(pnl_reports.build_drilldown(example_pnl))
    ] == [
        (8.94, -1711, -1713, 2),
        (10.28, -8334, -8375, 41),
        (8.87, -14006, -14151, 145),
        (10.9, -4927, -4941, 14),
    ]


def test_example_summary_is_rounded_after_aggregation(example_pnl):
    summary_df = pnl_reports.summarize_portfolios(example_pnl).where(
        "pc = 1 AND shock_type = '2-sigma'"
    )
    assert collect_sorted_rows(summary_df) == [
        (1, "a", 1, "2-sigma", 4, -28978, -29180, 203)
    ]


def test_example_attribution_in_thousands(example_pnl):
    attribution = to_pandas(pnl_reports.attribute_pnl_by_instrument(example_pnl))
    actual = attribution.fillna({"instrument": "all"}).set_index(
        ["instrument", "pc", "shock_type"]
    )
    assert len(attribution) == 25 and list(attribution.is_total) == list(
        attribution.instrument.isna()
    )
    assert actual.pnl_thousands["all"].round(3).to_dict() == {
        (1, "2-sigma"): -28.978,
        (1, "-2-sigma"): 29.384,
        (2, "2-sigma"): -12.171,
        (2, "-2-sigma"): 12.272,
        (3, "2-sigma"): 4.396,
    }
    assert actual.pnl_thousands["30Y Treasury Bond", 1, "2-sigma"] == pytest.approx(
        -14.0064921
    )


def test_example_total_dv01(spark):
    risk_df = build_risk_lines(
        with_valuations(build_standard_book(make_base_curves(spark, a=YIELDS)), GRID)
    )
    (total,) = collect_sorted_rows(risk_df.where("is_total"), "price", "dv01")
    assert risk_df.count() == 5 and total == pytest.approx((3e6, 3052.8630), abs=1e-3)


def test_example_loadings_report_and_explained_variance(example_model):
    level, _, curvature = collect_sorted_rows(
        build_loadings_report(example_model, GRID)
    )
    assert level[2:] == (0.131, 0.21, 0.288, 0.348, 0.381, 0.407, 0.397, 0.372, 0.358)
    assert curvature[1:4] == ("PC3 – Curvature", -0.691, -0.177)
    variance_rows = collect_sorted_rows(
        compute_explained_variance(example_model),
        "pc",
        "variance_pct",
        "cumulative_pct",
    )
    assert_allclose(
        variance_rows, [(1, 58.2, 58.2), (2, 22.6, 80.8), (3, 9.0, 89.8)], atol=0.05
    )


def test_example_curve_fan(spark, example_shifts):
    fan_df = build_curve_fan(make_base_curves(spark, a=YIELDS), example_shifts, GRID)
    yields_10y = dict(
        collect_sorted_rows(
            fan_df.where("pc = 1 AND tenor = '10Y'"), "line_label", "yield_pct"
        )
    )
    sigmas = {"base": 0, "1-sigma": 1, "2-sigma": 2, "-1-sigma": -1, "-2-sigma": -2}
    assert yields_10y == pytest.approx(
        {label: 4.08 + n * 0.051418991 for label, n in sigmas.items()}
    )
    assert fan_df.count() == 3 * 5 * 9


def test_one_year_carry_for_premium_bond(spark):
    overrides = {"coupon_rate": 0.05, "payments_per_year": 1}
    valued_df = value_positions(
        make_positions(spark, overrides), make_base_curves(spark, a=YIELDS), GRID
    )
    price = 5 / 1.0348 + 105 / 1.0348**2
    aged_price = 105 / 1.0348
    rolled_price = 105 / 1.0351
    ((*_, income, funding, pull_to_par, roll_down, total),) = collect_sorted_rows(
        compute_carry(valued_df, GRID)
    )
    assert_allclose(
        [income, funding, pull_to_par, roll_down],
        [5, price * 0.0351, aged_price - price, rolled_price - aged_price],
    )
    assert total == pytest.approx(5 + rolled_price - price * 1.0351)


def test_sign_normalization_recovers_example_loadings():
    flipped_loadings = np.array(list(product((1, -1), repeat=3)))[
        :, :, None
    ] * np.array(LOADINGS)
    assert (
        normalize_loading_signs(flipped_loadings, GRID.labels) == np.array(LOADINGS)
    ).all()


def test_yields_use_linear_interpolation_and_flat_extrapolation(spark):
    maturities = [*np.linspace(0, 35, 281), *GRID.years, 0.01]
    valuations = value(
        spark, YIELDS, *[{"maturity_years": float(years)} for years in maturities]
    )
    assert_allclose(
        valuations.ytm, np.interp(maturities, GRID.years, YIELDS) / 100, rtol=1e-15
    )
    assert_allclose(valuations.price, 100, rtol=1e-14)


def test_partial_coupon_period_is_truncated(spark):
    overrides = [
        {"maturity_years": years, "coupon_rate": 0.05} for years in (2.3, 2.0, 0.25)
    ]
    valuations = value(spark, 4.0, *overrides)
    assert valuations.price[0] == valuations.price[1]
    assert valuations.price[2] == 100
    assert (
        valuations.dv01[2]
        == valuations.modified_duration[2]
        == valuations.convexity[2]
        == 0
    )


def test_short_position_has_negative_value_but_positive_dv01(spark):
    valuations = value(
        spark, 4.0, {"maturity_years": 1.0, "coupon_rate": 0.0, "notional": -100.0}
    )
    assert valuations.price[0] == pytest.approx(-96.116878) and valuations.dv01[0] > 0
    assert valuations.modified_duration[0] == pytest.approx(0.980392)


@pytest.mark.parametrize(
    "percent", [0.0, 1e-15, 1e-6, -0.01, 0.03, 0.2, -0.7, 4.0, 35.0, -130.0]
)
def test_closed_form_price_and_duration_match_exact_cash_flow_sums(spark, percent):
    cases = list(product((1, 7, 100), (1, 2), (0.0, 0.05)))
    columns = ("maturity_years", "payments_per_year", "coupon_rate")
    valuations = value(
        spark, percent, *[dict(zip(columns, (float(y), m, c))) for y, m, c in cases]
    )
    for (years, frequency, coupon), row in zip(cases, valuations.itertuples()):
        discount_factor, periods = (
            1 / (1 + Fraction(row.ytm) / frequency),
            years * frequency,
        )
        payment = Fraction(coupon) / frequency
        present_values = {
            t: (payment + (t == periods)) * discount_factor**t
            for t in range(1, periods + 1)
        }
        price = sum(present_values.values())
        duration = (
            sum(t * pv for t, pv in present_values.items())
            * discount_factor
            / frequency
            / price
        )
        assert row.price == pytest.approx(float(100 * price), rel=1e-13)
        assert row.modified_duration == pytest.approx(float(duration), rel=1e-13)


@given(
    st.floats(0, 0.2),
    st.floats(-0.2, 1),
    st.sampled_from([1, 2, 12]),
    st.integers(0, 100),
)
def test_vectorized_pricing_matches_discounted_cash_flows(
    coupon, ytm, frequency, periods
):
    actual = 1 + compute_unit_premiums(
        coupon / frequency, np.array(ytm / frequency), periods
    )
    assert actual == pytest.approx(
        cash_flow_price(coupon, ytm, frequency, periods), rel=1e-11
    )


def test_status_reports_first_failed_validation(spark):
    cases = [
        (
            {"maturity_years": 100.0, "coupon_rate": -1.0, "payments_per_year": 12},
            "accepted",
        ),
        ({"kind": "swap ", "maturity_years": -1.0}, "bad_kind"),
        ({"maturity_years": float("nan"), "notional": 0.0}, "bad_maturity"),
        ({"notional": float("inf"), "coupon_rate": 4.0}, "bad_notional"),
        ({"coupon_rate": float("nan"), "payments_per_year": 0}, "bad_coupon"),
        ({"payments_per_year": 13, "curve_id": None}, "bad_frequency"),
        ({"curve_id": "A"}, "no_curve"),
    ]
    overrides, expected_statuses = zip(*cases)
    validated_df = validate_positions(
        make_positions(spark, *overrides), make_base_curves(spark, a=4.0)
    )
    assert collect_sorted_rows(validated_df, "position_id", "status") == list(
        enumerate(expected_statuses, 1)
    )
