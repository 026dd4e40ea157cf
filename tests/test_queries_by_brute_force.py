"""Tests for search, estimation and ML queries against brute-force reference implementations."""

from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import expr, lit

from tenorwise.jobs import trade_review
from tenorwise.operators.factor_risk import compute_simulated_var
from tests.support import (
    GRID,
    make_base_curves,
    by_tenor,
    cash_flow_price,
    day,
    make_positions,
    to_pandas,
    collect_sorted_rows,
)

SLEEVE_KEY = ["portfolio_id", "curve_id"]


def get_sorted_keys(df: pd.DataFrame, *columns: str) -> list[tuple]:
    return sorted(df[list(columns)].itertuples(index=False, name=None))


def get_clean_panel(data) -> pd.DataFrame:
    return by_tenor(
        data.expected("clean_yield_curves"), ["curve_id", "obs_date"], "yield_pct"
    )


def get_one_sigma_shifts(data) -> pd.DataFrame:
    shifts = data.expected("calibrate_scenarios").query("shock_type == '1-sigma'")
    return by_tenor(shifts, ["curve_id", "pc"], "shift_bps")


def get_positions_on_fitted_curves(data) -> pd.DataFrame:
    valued_positions = data.expected("valued")
    return valued_positions[
        valued_positions.curve_id.isin(
            get_one_sigma_shifts(data).index.unique("curve_id")
        )
    ]


def assert_rank_within(
    values: np.ndarray, estimate: float, quantile: float, tolerance: float
):
    assert (values < estimate - 1e-6).sum() <= (quantile + tolerance) * len(values) + 1
    assert (values <= estimate + 1e-6).sum() >= (quantile - tolerance) * len(values) - 1


def test_simulated_var_of_factor_neutral_book(spark):
    sigmas = np.array(
        [[6.0] * 9, np.linspace(-4, 4, 9), [-3, -1, 1, 2, 2, 1, -1, -2, -2]]
    )
    years = np.array([2, 5, 10, 30])
    shifts = sigmas[:, [GRID.slot(f"{maturity}Y") for maturity in years]]
    # Zero-coupon bonds whose first-order exposures cancel, so that only convexity is left.
    exposures = shifts * years / 1.04 ** (years + 1)
    notionals = 1e7 * np.append(np.linalg.solve(exposures[:, :3], exposures[:, 3]), -1)
    zero_coupon = {"coupon_rate": 0.0, "payments_per_year": 1}
    terms = zip(years.tolist(), notionals.tolist())
    positions = (
        zero_coupon | {"maturity_years": float(term), "notional": notional}
        for term, notional in terms
    )
    book = make_positions(spark, *positions)
    curves = make_base_curves(spark, a=4.0).withColumn(
        "sigma_bps", lit(sigmas.tolist())
    )

    draws = np.random.default_rng(0).normal(0, np.sqrt(10), (1_000_000, 3))
    losses = (1.04**-years - (1.04 + draws @ shifts / 1e4) ** -years) @ notionals
    assert (
        0.985
        <= (losses <= compute_simulated_var(book, curves, GRID).first().var_99).mean()
        <= 0.994
    )

    four_factor_curves = curves.withColumn(
        "sigma_bps", lit([*sigmas.tolist(), [1.0] * 9])
    )
    with pytest.raises(Exception, match="exactly three factors"):
        compute_simulated_var(book, four_factor_curves, GRID).collect()


def brute_force_minimax_loss(scenario_pnl: np.ndarray, hedge_pnl: np.ndarray) -> float:
    """Return the minimax loss for a budget of 1 by enumerating the feasible region's vertices."""
    signs = np.array(list(product((-1.0, 1.0), repeat=4)))
    constraints = np.block([[-hedge_pnl, np.ones((18, 1))], [signs, np.zeros((16, 1))]])
    bounds = np.concatenate([scenario_pnl, np.ones(16)])
    active_sets = np.array(list(combinations(range(34), 5)))
    active_sets = active_sets[np.abs(np.linalg.det(constraints[active_sets])) > 1e-25]
    points = np.linalg.solve(constraints[active_sets], bounds[active_sets, None])[
        :, :4, 0
    ]
    feasible_points = points[np.abs(points).sum(axis=1) <= 1 + 1e-9]
    return -(scenario_pnl + feasible_points @ hedge_pnl.T).min(axis=1).max()


def test_implied_yields_reproduce_trade_prices(data):
    trades = data.sql("SELECT DISTINCT * FROM bond_trades").fillna(
        {"payments_per_year": 2}
    )
    actual = trades.merge(
        data.run("implied_yields"), on="trade_id", how="outer", validate="1:1"
    )
    for trade in actual.itertuples():
        frequency = trade.payments_per_year
        periods = np.floor(trade.maturity_years * frequency)

        def price(ytm, trade=trade, frequency=frequency, periods=periods):
            return 100 * cash_flow_price(
                trade.coupon_rate, ytm, frequency, int(periods)
            )

        has_valid_terms = (
            trade.maturity_years <= 100
            and 0 <= trade.coupon_rate <= 1
            and 1 <= frequency <= 12
        )
        if not (has_valid_terms and periods >= 1 and 0 < trade.price_pct < np.inf):
            assert trade.status == "invalid"
        elif not price(2.0) <= trade.price_pct <= price(-0.5):
            assert trade.status == "out_of_range"
        else:
            ytm = trade.implied_ytm
            dollar_duration = (price(ytm - 1e-6) - price(ytm + 1e-6)) / 2e-6
            assert trade.status == "solved"
            assert price(ytm + 1e-10) <= trade.price_pct <= price(ytm - 1e-10)
            assert trade.modified_duration == pytest.approx(
                dollar_duration / trade.price_pct, rel=1e-6
            )
    unsolved = actual[actual.status != "solved"]
    assert unsolved[["implied_ytm", "modified_duration"]].isna().all(axis=None)


def test_every_holdout_trade_gets_a_probability(data):
    holdout = data.sql(
        "SELECT DISTINCT * FROM bond_trades WHERE traded_at >= '2024-10-01 00:00:00Z'"
    )
    scored = data.run("flag_off_market_trades")
    assert get_sorted_keys(scored, "trade_id", "off_market") == get_sorted_keys(
        holdout, "trade_id", "off_market"
    )
    assert scored.probability.between(0, 1).all()


def test_trade_classifier_meets_minimum_holdout_auc(sample):
    by_label = sample.run("flag_off_market_trades").groupby("off_market").probability
    positive_scores, negative_scores = (
        by_label.get_group(label).to_numpy() for label in (True, False)
    )
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.85


@pytest.fixture(scope="module")
def priced_trades(spark):
    """Return synthetic trades over 20 days, with noisy off-market labels based on the price gap."""
    return spark.range(600).selectExpr(
        "id AS trade_id",
        "timestamp_seconds(1704067200 + id % 20 * 86400) AS traded_at",
        "(id % 13) * (id % 13) / 100 AS price_gap",
        "(id % 13 > 8) <> (id % 11 = 0) AS off_market",
        "5D AS dv01",
        "1e4 AS notional",
        "100D AS price_pct",
        "date(traded_at) AS as_of",
        "date(traded_at) - int(id % 3) AS curve_date",
    )


def test_trade_classifier_converges_to_minimum_loss(priced_trades):
    features = trade_review.build_trade_features(priced_trades)
    model = trade_review.train_classifier(features)
    features_pdf = to_pandas(features)
    inputs = np.vstack(
        [*features_pdf.inputs, np.zeros((2, len(trade_review.FEATURE_EXPRESSIONS)))]
    )
    labels = np.append(features_pdf.off_market, [0, 1]).astype(float)
    varying_inputs = inputs[:, inputs.std(axis=0) > 0]
    design = np.column_stack(
        [varying_inputs / varying_inputs.std(axis=0, ddof=1), np.ones(len(labels))]
    )
    ridge = np.append(np.full(varying_inputs.shape[1], 0.001), 0)
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * (probabilities * (1 - probabilities)) @ design / len(
            labels
        ) + np.diag(ridge)
        gradient = design.T @ (probabilities - labels) / len(labels) + ridge * weights
        weights -= np.linalg.solve(hessian, gradient)
    min_loss = (
        np.logaddexp(0, (1 - 2 * labels) * (design @ weights)).mean()
        + ridge @ weights**2 / 2
    )
    assert model.summary.objectiveHistory[-1] == pytest.approx(min_loss, abs=1e-8)


def test_holdout_labels_do_not_leak_into_predictions(priced_trades, results):
    flipped = priced_trades.withColumn(
        "off_market", expr("off_market <> (trade_id % 20 >= 15)")
    )
    original_scores, flipped_scores = (
        collect_sorted_rows(
            trade_review.flag_trades(trades, day(15), results),
            "trade_id",
            "probability",
        )
        for trades in (priced_trades, flipped)
    )
    assert len(original_scores) == 150
    assert_allclose(original_scores, flipped_scores, atol=1e-9)
