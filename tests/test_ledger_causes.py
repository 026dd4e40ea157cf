"""Tests for the trade ledger's daily P&L attribution against hand-calculated values."""

import pytest

from tenorwise.operators.ledger import ATTRIBUTION_COLUMNS, DAYS_PER_YEAR, TradeLedger
from tenorwise.sources.schemas import INPUT_SCHEMAS
from tests.support import GRID, at_hour, day, collect_sorted_rows

NOTE_TRADE = {
    "trade_id": 1,
    "traded_at": at_hour(12),
    "portfolio_id": 1,
    "curve_id": "a",
    "maturity_years": 2.0,
    "notional": 100.0,
    "coupon_rate": 0.05,
    "payments_per_year": 1,
    "price_pct": 104.0,
}


def compute_pnl_attribution(
    spark, levels: dict[int, float], *overrides: dict
) -> list[tuple]:
    """Compute daily P&L attribution, with yields at the day's level plus 1% per year of maturity."""
    rows = [
        ("a", day(n), [level + years for years in GRID.years])
        for n, level in levels.items()
    ]
    curves = spark.createDataFrame(
        rows, "curve_id string, obs_date date, yields array<double>"
    )
    trades = spark.createDataFrame(
        [NOTE_TRADE | fields for fields in overrides], INPUT_SCHEMAS["bond_trades"]
    )
    return collect_sorted_rows(
        TradeLedger(trades, curves, GRID).daily_causes(),
        "obs_date",
        "new_count",
        *ATTRIBUTION_COLUMNS
    )


def test_duplicate_trade_is_attributed_once_across_booking_aging_and_curve_shift(spark):
    initial_value = 5 / 1.02 + 105 / 1.02**2

    def price_note(days: int, level: float = 0) -> float:
        return 105 / (1 + (level + 2 - days / DAYS_PER_YEAR) / 100)

    expected = [
        (0, 1, initial_value - 104, 0, 0, 0, 0),
        (
            100,
            0,
            0,
            5,
            price_note(0) - initial_value,
            price_note(100) - price_note(0),
            0,
        ),
        (
            101,
            0,
            0,
            0,
            0,
            price_note(101) - price_note(100),
            price_note(101, 1) - price_note(101),
        ),
        (400, 0, 0, 5, 100 - price_note(101, 1), 0, 0),
        (401, 0, 0, 0, 0, 0, 0),
    ]
    actual = compute_pnl_attribution(
        spark, {401: 3.0, 400: 2.0, 101: 1.0, 100: 0.0, 0: 0.0, -1: 9.0}, {}, {}
    )
    assert actual == [(day(n), *map(pytest.approx, values)) for n, *values in expected]


def test_sale_between_curve_dates_initially_has_carry_but_no_market_pnl(spark):
    sale = {"notional": -100.0, "maturity_years": 1.0}
    expected = (1, 104 - 105 / 1.01, -5, 105 / 1.01 - 100, 0, 0)
    assert compute_pnl_attribution(spark, {-1: 9.0, 2: 0.0}, sale) == [
        (day(2), *map(pytest.approx, expected))
    ]


def test_unbookable_trades_are_excluded_from_attribution(spark):
    invalid_trades = [
        {"price_pct": None},
        {"coupon_rate": None},
        {"curve_id": None},
        {"curve_id": "b"},
    ]
    assert compute_pnl_attribution(spark, {0: 0.0}, *invalid_trades) == []
