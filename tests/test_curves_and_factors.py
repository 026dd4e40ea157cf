"""Tests for curve cleaning rules on hand-calculated cases and for factor model properties."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from tenorwise import Market, Settings, TenorGrid
from tenorwise.operators import (
    cross_curve,
    factors,
    imputation,
    regimes,
    scenarios,
    volatility,
)
from tests.support import (
    GRID,
    day,
    make_quotes,
    random_panel,
    to_pandas,
    collect_sorted_rows,
)

GAP = np.nan


def get_clean_1m_yields(spark, values, sparse_days=(), settings=Settings()):
    """Return the cleaned 1M yields by day, with only six tenors quoted on ``sparse_days``."""
    panel = np.full((len(values), len(GRID)), 5.0)
    panel[:, 0] = values
    panel[list(sparse_days), 6:] = GAP
    curves = Market(make_quotes(spark, a=panel), settings=settings).clean()
    return {(row.obs_date - day(0)).days: row.yields[0] for row in curves.collect()}


@pytest.mark.parametrize(
    "values, thin, expected",
    [
        pytest.param(
            [1, GAP, GAP, GAP, GAP, 2],
            [],
            {0: 1, 1: 1, 2: 1, 3: 1, 5: 2},
            id="long gap",
        ),
        pytest.param([GAP, 1], [], {1: 1}, id="leading gap"),
        pytest.param([1, 9, GAP], [1], {0: 1, 2: 1}, id="thin date is no source"),
        pytest.param(
            [1, 9, 9, 9, GAP], [1, 2, 3], {0: 1, 4: 1}, id="thin date uses no fill"
        ),
    ],
)
def test_forward_fill_uses_only_retained_dates(spark, values, thin, expected):
    assert get_clean_1m_yields(spark, values, thin) == expected


def test_min_tenors_and_fill_limit_are_configurable(spark):
    lenient_settings = Settings(min_tenors=6, fill_limit=1)
    assert get_clean_1m_yields(spark, [1, 9, GAP, GAP], [1], lenient_settings) == {
        0: 1,
        1: 9,
        2: 9,
    }
    assert get_clean_1m_yields(spark, [1, GAP], settings=Settings(fill_limit=0)) == {
        0: 1
    }


@pytest.mark.parametrize(
    "build",
    [
        lambda: Settings(fill_limit=-1),
        lambda: TenorGrid(("1Y", "1Y"), (1.0, 2.0)),
        lambda: TenorGrid(("2Y", "1Y"), (2.0, 1.0)),
        lambda: TenorGrid(("1'Y",), (1.0,)),
    ],
)
def test_invalid_configuration_raises(build):
    with pytest.raises(ValueError):
        build()


def test_standardize_uses_population_std_and_unit_scale_for_zero_variance(spark):
    panel = np.outer(np.arange(4), np.full(len(GRID), 0.1))
    panel[:, 0] = [0, 1, 3, 6]
    standardized = factors.standardize(
        Market(make_quotes(spark, a=panel)).changes, GRID
    ).orderBy("obs_date")
    z, scales = (np.stack(to_pandas(standardized)[name]) for name in ("z", "scales"))
    assert_allclose(z[:, :2], [[-1.224745, 0], [0, 0], [1.224745, 0]], atol=1e-6)
    assert (scales[:, 1:] == 1).all()


@pytest.mark.parametrize("components", [1, 5])
def test_pca_matches_numpy_svd_for_any_component_count(spark, components):
    panel = random_panel(80, seed=1)
    quotes = make_quotes(spark, a=panel, other=random_panel(50, seed=2))
    market = Market(quotes, settings=Settings(components=components))
    model = to_pandas(market.model.where("curve_id = 'a'").orderBy("pc"))
    scores = to_pandas(market.scores.where("curve_id = 'a'")).pivot(
        index="obs_date", columns="pc"
    )

    changes = np.diff(panel, axis=0)
    _, singular_values, axes = np.linalg.svd(
        (changes - changes.mean(axis=0)) / changes.std(axis=0)
    )
    cosine_similarity = np.stack(model.loadings) @ axes[:components].T
    assert_allclose(np.abs(cosine_similarity), np.eye(components), atol=1e-9)
    assert_allclose(
        model.variance_ratio,
        (singular_values**2 / (singular_values**2).sum())[:components],
    )
    assert_allclose(scores.score.cov(), np.diag(model.std_dev**2), atol=1e-9)
    assert_allclose(scores.score.mean(), 0, atol=1e-9)
    assert market.shifts.count() == 2 * components * 6


def test_rank_deficient_curves_are_reported_as_unfitted(spark):
    quotes = make_quotes(
        spark,
        fine=random_panel(5, seed=1),
        short=random_panel(4, seed=2),
        rigid=np.repeat(random_panel(30, seed=3)[:, :1], len(GRID), axis=1),
    )
    market = Market(quotes)
    assert collect_sorted_rows(
        factors.find_unfitted_curves(quotes, market.changes, market.model, 3)
    ) == [
        ("rigid", 29, "too_few_independent_moves"),
        ("short", 3, "too_few_changes"),
    ]


def test_fits_custom_grid_without_anchor_tenors(spark):
    grid = TenorGrid(GRID.labels[:5], GRID.years[:5])
    quotes = make_quotes(spark, a=random_panel(40, seed=1)[:, :5])
    market = Market(quotes, grid, Settings(min_tenors=4))
    loadings = np.stack(to_pandas(market.model).loadings)
    assert loadings.shape == (3, 5)
    assert (loadings.max(axis=1) == np.abs(loadings).max(axis=1)).all()


def test_percentiles_use_linear_interpolation(spark):
    scores = spark.createDataFrame(
        [("a", 1, score) for score in (8.0, 1.0, 4.0, 2.0)],
        "curve_id string, pc int, score double",
    )
    (percentiles,) = collect_sorted_rows(
        scenarios.shock_summary(scores), "p01", "p05", "p95", "p99"
    )
    assert percentiles == pytest.approx((1.03, 1.15, 7.4, 7.88))


def test_ewma_volatility_matches_pandas_across_many_blocks(spark):
    panel, decay = random_panel(400, seed=1), 0.05
    changes = Market(make_quotes(spark, a=panel)).changes
    volatility_df = volatility.compute_rolling_volatility(changes, GRID, decay=decay)
    squared_changes = pd.Series((100 * np.diff(panel[:, 0])) ** 2)
    assert_allclose(
        to_pandas(
            volatility_df.where("tenor = '1M'").orderBy("obs_date")
        ).weighted_vol_bps,
        np.sqrt(squared_changes.ewm(alpha=1 - decay, adjust=False).mean()),
    )


def test_market_factors_match_svd_when_singular_values_are_close(spark):
    noise = np.random.default_rng(0).standard_normal((300, 50, len(GRID)))
    rows = [
        (str(curve), day(n), noise[n, curve].tolist())
        for n, curve in np.ndindex(300, 50)
    ]
    standardized = spark.createDataFrame(
        rows, "curve_id string, obs_date date, z array<double>"
    )
    scores, _ = cross_curve.fit_market_factors(standardized, GRID)
    actual = to_pandas(scores).pivot(index="obs_date", columns="factor_no").score
    left_vectors, singular_values, _ = np.linalg.svd(noise.reshape(300, -1))
    assert_allclose(
        np.abs(actual), np.abs(left_vectors[:, :3] * singular_values[:3]), atol=1e-7
    )


@pytest.mark.parametrize(
    "copies, found", [([1], 1), ([4, 1, 1], 3), ([40, 1, 1, 1, 1, 1], 5)]
)
def test_regime_count_is_limited_by_distinct_shapes(spark, copies, found):
    panel = np.repeat(random_panel(len(copies), seed=1), copies, axis=0)
    assignments, centroids = regimes.cluster_shape_regimes(
        Market(make_quotes(spark, a=panel)).clean(), GRID
    )
    expected_regimes = set(range(1, found + 1))
    assert (
        set(to_pandas(assignments).regime)
        == set(to_pandas(centroids).regime)
        == expected_regimes
    )


def test_imputation_has_no_target_or_lookahead_leakage(spark):
    panel = random_panel(80, seed=1)
    perturbed = panel.copy()
    perturbed[70, 4] += 0.2
    perturbed[71:] += 1.0
    curves = Market(make_quotes(spark, a=panel, b=perturbed)).curves
    imputed = to_pandas(imputation.impute_yields(curves, GRID, trained_until=day(65)))
    first, second = imputed.estimate_pct[
        (imputed.obs_date == day(70)) & (imputed.tenor == "2Y")
    ]
    assert first == pytest.approx(second, abs=1e-12)
