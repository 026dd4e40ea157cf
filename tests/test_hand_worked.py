"""Tests for queries against hand-calculated results on a small synthetic market.

Curve ``a`` is flat at 4%. Three blocks of its tenors rise in turn by 10 basis points for one day,
for ten cycles, so its factors are those blocks. Curve ``b`` is constant but has missing quotes. Most
positions have a single cash flow after one year, so their value is ``notional / (1 + yield)``.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime, time, timedelta
from math import sqrt
from statistics import stdev

import pytest
from pytest import approx

from tenorwise.queries.catalog import QUERIES
from tests.awkward_tables import write_table
from tests.support import GRID

TENOR_BLOCKS = (("1M", "3M", "6M", "1Y"), ("2Y", "20Y", "30Y"), ("5Y", "10Y"))

# Sample standard deviation of a block's daily changes, as a decimal. It moves on 20 of the 60 days.
SIGMA = 0.001 * sqrt(20 / 59)

# When the first block rises, each of its four tenors has a z-score of sqrt(3) and a loading of 0.5.
LEVEL_SCORE = 2 * sqrt(3)


def nth_day(offset: int) -> date:
    return date(2024, 10, 30) + timedelta(days=offset)


def utc_timestamp(day_offset: int, hour: int = 12) -> datetime:
    return datetime.combine(nth_day(day_offset), time(hour), UTC)


def zero_coupon_pnl(notional: float, shift: float, ytm: float = 0.04) -> float:
    """Return the P&L of a one-year zero-coupon bond when its yield changes by ``shift``."""
    return notional / (1 + ytm + shift) - notional / (1 + ytm)


def build_messages() -> list[tuple]:
    raw_quotes = {
        (f"a{tenor}", offset): "4.1" if offset % 6 == 2 * block_index + 1 else "4"
        for offset in range(61)
        for block_index, block in enumerate(TENOR_BLOCKS)
        for tenor in block
    }
    for offset in range(9):
        raw_quotes |= {
            (f"b{t}", offset): "4" for t in GRID.labels[: 6 if offset in (1, 8) else 9]
        }
    raw_quotes |= {
        ("b5Y", 2): "abc",
        ("b5Y", 3): ".",
        ("b5Y", 4): "",
        ("b5Y", 5): ".",
        ("b30Y", 7): ".",
    }
    rows = [
        (series, nth_day(offset), text, utc_timestamp(offset))
        for (series, offset), text in raw_quotes.items()
    ]
    rows += [
        ("b1M", nth_day(0), "5", utc_timestamp(0, 9)),
        ("b1M", nth_day(0), "4.0", utc_timestamp(0, 15)),
    ]
    rows += [
        ("b1M", None, "4", utc_timestamp(0)),
        ("stray", nth_day(0), "4", utc_timestamp(0)),
    ]
    return [(message_id, *row) for message_id, row in enumerate(rows)]


TABLES = {
    "tenors": list(zip(GRID.labels, range(1, 10), GRID.years)),
    "series_manifest": [
        (c + t, c, t, f"{c}{t}.csv") for c in "ab" for t in GRID.labels
    ],
    "yield_quotes": build_messages(),
    "portfolios": [(1, None, "one", "rates", None), (2, 1, "two", None, None)],
    "positions": [
        (1, 1, "a", "bill", "bond", 1.0, 1040.0, 0.0, 1),
        (2, 1, "a", "Bill", "bond", 1.0, -260.0, 0.0, 1),
        (3, 1, "a", "bill", "bond", 1.0, 520.0, 0.0, 1),
        (4, 2, "a", "", "bond", 1.5, 1040.0, 0.0, 1),
        (5, 3, "b", None, "swap", 2.0, 1000.0, None, 1),
        (0, 2, "a", "future", "future", 1.0, 1.0, 0.0, 1),
    ],
    "position_changes": [(1, 3, "delete", utc_timestamp(65), 1, *[None] * 7)],
    "bond_trades": [
        *[(1, utc_timestamp(2), 1, "a", "bill", 1.0, 1041.0, 0.0, 1, 96.0, None)] * 2,
        (2, utc_timestamp(0), 2, "b", "note", 2.007, 1000.0, 0.04, 1, 99.0, None),
        (3, utc_timestamp(1), 2, "b", "bill", 1.01, -520.0, 0.0, 1, 95.0, None),
        (4, utc_timestamp(8), 2, "b", "late", 1.0, 1.0, 0.0, 1, 95.0, None),
        (5, utc_timestamp(1), 2, "c", "lost", 1.0, 1.0, 0.0, 1, 95.0, None),
        (6, utc_timestamp(1), 2, "b", "free", 1.0, 1.0, 0.0, 1, 0.0, None),
        (7, utc_timestamp(1), 2, "b", "vague", 1.0, 1.0, None, 1, 95.0, None),
        (8, utc_timestamp(1), 2, "b", "past", -1.0, 1.0, 0.0, 1, 95.0, None),
    ],
    "market_events": [("auction", nth_day(6))],
    "stress_shifts": [
        *[("front", tenor, 20.0) for tenor in TENOR_BLOCKS[0]],
        *[("kink", "1Y", -10.0), ("kink", "2Y", 30.0)],
        *[("swing", "1Y", -10.0), ("swing", "10Y", 10.0)],
        ("still", "7Y", 50.0),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("hand_worked")
    for name, rows in TABLES.items():
        write_table(folder, name, rows)
    return str(folder)


@pytest.fixture(scope="module")
def answers(request, spark, folder):
    """Run the query of each selected ``test_<query>`` concurrently and yield futures by query name."""
    test_names = (
        item.name for item in request.session.items if item.module is request.module
    )
    query_names = [
        name for test in test_names if (name := test.removeprefix("test_")) in QUERIES
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            n: pool.submit(lambda n: QUERIES[n](spark, folder).collect(), n)
            for n in query_names
        }


@pytest.fixture
def rows(request, answers):
    """Return a function that filters this test's query result by key prefix and drops the prefix."""
    query_rows = answers[request.node.name.removeprefix("test_")].result()
    return lambda *key: sorted(
        (r[len(key) :] for r in query_rows if r[: len(key)] == key), key=str
    )


def test_base_curves(rows):
    assert rows("a", "1M") == [(1 / 12, nth_day(60), 4.0, False)] and len(rows()) == 18
    assert rows("b", "5Y") == [(5.0, nth_day(7), 4.0, False)]
    assert rows("b", "30Y") == [(30.0, nth_day(7), 4.0, True)]


def test_distinct_instruments(rows):
    assert rows(1) == [("Bill", 2, 2, 1), ("bill", 1, 1, 2)]
    assert rows(2) == [("", 2, 4, 1), ("future", 1, 0, 1)] and rows(3) == []


def test_dropped_dates(rows):
    assert sorted(rows()) == [
        ("b", nth_day(1), "thin", 6, "10Y,20Y,30Y"),
        ("b", nth_day(5), "incomplete", 8, "5Y"),
        ("b", nth_day(8), "thin", 6, "10Y,20Y,30Y"),
    ]


def test_quarantined_quotes(rows):
    assert {(row[1], row[2], row[-1]) for row in rows()} == {
        ("b5Y", nth_day(2), "junk_value"),
        ("b1M", None, "undated"),
        ("stray", nth_day(0), "unlisted_series"),
    }


def test_quote_gaps(rows):
    assert rows("b", "5Y") == [(nth_day(2), nth_day(5), 4, 4.0, 3)]
    assert (
        rows("b", "30Y") == [(nth_day(7), nth_day(7), 1, 4.0, 1)] and len(rows()) == 2
    )


def test_stale_quote_runs(rows):
    assert rows("b", "5Y") == [(nth_day(0), nth_day(8), 5, 4.0, True)]
    expected_runs = [
        (nth_day(n), nth_day(n + 4), 5, 4.0, n == 56) for n in range(2, 60, 6)
    ]
    assert sorted(rows("a", "1Y")) == expected_runs


def test_quote_revisions(rows):
    ((*revision, revised_at),) = rows()
    assert revision == [
        "b",
        "1M",
        nth_day(0),
        3,
        1,
        5.0,
        4.0,
    ] and revised_at.astimezone(UTC) == utc_timestamp(0)


def test_interpolate_curve_history(rows):
    expected_pct = {0: 4, 9: 4, 36: 4.1 - 0.1 / 3, 84: 4, 180: 4.05, 300: 4.1, 480: 4.1}
    assert {months: 100 * ytm for months, ytm in rows("a", nth_day(3))} == approx(
        expected_pct
    )


def test_inversion_spells(rows):
    depth = approx(-10)
    expected = [
        ("a", nth_day(n), nth_day(n), 1, depth, depth, False) for n in range(3, 60, 6)
    ]
    assert sorted(rows()) == expected


def test_bootstrap_zero_curves(rows):
    assert rows("a", nth_day(0), "30Y") == [approx((1.02**-60, 0.04))]
    annuity = 1 / 1.02 + 1 / 1.02**2
    annuity += (1 - 0.02025 * annuity) / 1.02025
    discount_factor_2y = (1 - 0.0205 * annuity) / 1.0205
    assert rows("a", nth_day(3), "2Y") == [
        approx((discount_factor_2y, 2 * (discount_factor_2y**-0.25 - 1)))
    ]


def test_shocked_curves(rows):
    assert rows("a", 1, "-2-sigma", "1Y") == [approx((1, 4 - 200 * SIGMA))]
    assert rows("a", 1, "-2-sigma", "2Y") == [approx((2, 4))] and len(rows()) == 162
    assert rows("a", 3, "Historical +Extreme", "10Y") == [approx((10, 3.9))]


def test_rolling_factor_refit(rows):
    assert (
        rows("a", nth_day(60), 1, "6M") == [approx((0.5, 4 / 9, 1e4 * SIGMA))]
        and len(rows()) == 27
    )
    assert rows("a", nth_day(60), 3, "5Y") == [
        approx((-sqrt(0.5), 2 / 9, -1e4 * SIGMA))
    ]


def test_extreme_factor_days(rows):
    assert rows("a", 1, "up") == [
        (
            rank,
            nth_day(6 * rank - 5),
            approx(LEVEL_SCORE),
            "auction" if rank == 2 else None,
        )
        for rank in range(1, 6)
    ]
    assert rows("a", 1, "down", 1) == [(nth_day(2), approx(-LEVEL_SCORE), None)]


def test_ten_day_shocks(rows):
    # Of the 51 windows, eight end on a day with elevated yields and nine start on one.
    std_dev = stdev([1] * 8 + [-1] * 9 + [0] * 34)
    max_score = LEVEL_SCORE
    expected = (
        51,
        max_score * std_dev,
        -max_score,
        max_score,
        -max_score,
        max_score,
        std_dev / sqrt(10 * 20 / 59),
    )
    assert rows("a", 1) == [approx(expected)]


def test_shortfall_contributions(rows):
    actual = [rows(position, 1)[0][0] for position in (1, 2, 3)]
    assert actual == approx(
        [-zero_coupon_pnl(notional, 0.001) for notional in (1040, -260, 520)]
    )


def test_joint_shock_grid(rows):
    # The maturity is midway between the 1Y and 2Y tenors, so half of each shock applies.
    joint = zero_coupon_pnl(1040, 2 * SIGMA)
    additive = 2 * zero_coupon_pnl(1040, SIGMA)
    assert rows(2, "a", "2-sigma", "2-sigma") == [
        approx((joint, additive, joint - additive))
    ]


def test_worst_scenario_drivers(rows):
    worst_scenario = 1, "2-sigma", approx(zero_coupon_pnl(1300, 2 * SIGMA))
    assert rows(1, "a") == [
        (1, *worst_scenario, 1, approx(zero_coupon_pnl(1040, 2 * SIGMA))),
        (2, *worst_scenario, 3, approx(zero_coupon_pnl(520, 2 * SIGMA))),
    ]


def test_explain_stress_change(rows):
    # November ends after 31 daily changes, with the first block's yields elevated.
    old_shift = 2 * stdev([0.001] * 6 + [-0.001] * 5 + [0] * 20)
    old = zero_coupon_pnl(1300, old_shift, ytm=0.041)
    repriced = zero_coupon_pnl(1300, old_shift)
    refitted = zero_coupon_pnl(1300, 2 * SIGMA)
    new = zero_coupon_pnl(780, 2 * SIGMA)
    assert rows(1, "a") == [
        approx((old, repriced - old, refitted - repriced, new - refitted, new))
    ]


def test_event_replay_pnl(rows):
    assert rows(1) == [
        ("auction", nth_day(6), 3, 0, approx(zero_coupon_pnl(1300, 0.001)))
    ]
    assert rows(2) == [
        ("auction", nth_day(6), 1, 0, approx(zero_coupon_pnl(1040, 0.0005)))
    ]


def test_price_trades_as_of(rows):
    price = 100 / 1.041
    assert rows(1, nth_day(1)) == [
        approx((0.041, price, -zero_coupon_pnl(1041, 0.0001, ytm=0.041), 96 - price))
    ]
    assert rows(2) == [(None,) * 5] and rows(7) == rows(8) == []


def test_cash_flow_ladder(rows):
    assert rows(1) == [approx((1, 0, 1300, 1250))]
    swap_cash_flows = [
        (0, 0, -1000, -1000),
        (1, 40, 0, 40 / 1.04),
        (2, 40, 1000, 1000 / 1.04),
    ]
    assert rows(3) == list(map(approx, swap_cash_flows))


def test_desk_risk_cube(rows):
    assert rows("rates", "bond", "0-2") == [
        approx((3, 1, 1300, 1250, -zero_coupon_pnl(1820, 0.0001)))
    ]
    assert rows("(none)", None, None)[0][:4] == approx((2, 2, 2040, 1000))
    assert (
        rows(None, None, None)[0][:4] == approx((5, 3, 3340, 2250))
        and len(rows()) == 16
    )


def test_scenario_netting_benefit(rows):
    gain = zero_coupon_pnl(1300, -0.001)
    loss = -zero_coupon_pnl(1040, 0.001)
    assert rows(1, "kink") == [approx((2, loss, gain, loss, 0, 2, loss, 1, gain))]
    assert rows(2, "kink") == [approx((1, loss, 0, 0, loss, 2, loss, None, 0))]
    assert rows(1, "still") == [(2, 0, 0, 0, 0, None, 0, None, 0)] and rows(3) == []


def test_stress_scenario_severity(rows):
    assert rows("a", "front") == [approx((0.002 / SIGMA, 0, 0, 0, 0.5, None), abs=1e-9)]
    # The "swing" scenario shifts a quarter of one block and half of another, as days 1 to 5 do together.
    expected_swing = (
        -0.001 / 4 / SIGMA,
        0,
        -0.001 / 2 / SIGMA,
        1 - (1 / 4 + 1 / 2) / 2,
        1,
        4,
    )
    assert rows("a", "swing") == [approx(expected_swing, abs=1e-9)]
    assert rows("a", "still") == [(0, 0, 0, None, None, None)] and rows("b") == []


def test_trade_pnl_ledger(rows):
    # The par note pays a coupon after three days. The sold bill matures after four.
    assert sorted(rows(2, "b")) == [
        (nth_day(offset), *map(approx, values))
        for offset, *values in [
            (0, 1, 1000, 0, -990, 10, 10),
            (2, 2, 500, 0, -496, 4, -6),
            (3, 2, 500, 40, -456, 44, 40),
            (4, 2, 500, 40, -456, 44, 0),
            (6, 1, 1000, 40, -976, 24, -20),
            (7, 1, 1000, 40, -976, 24, 0),
        ]
    ]
    assert rows(1, "a", nth_day(60)) == [approx((0, 0, 0, 41.64, 41.64, 0))]


def test_ledger_is_idempotent_and_reports_unbooked_trades(spark, folder, results):
    def run_ledger() -> list:
        return sorted(
            QUERIES["trade_pnl_ledger"](spark, folder, results.folder).collect()
        )

    assert run_ledger() == run_ledger()
    assert dict(
        results.read("unbooked_trades").select("instrument", "reason").collect()
    ) == {
        "late": "after_last_curve_date",
        "lost": "no_curve",
        "free": "bad_price",
        "vague": "unknown_coupon",
        "past": "bad_maturity",
    }
