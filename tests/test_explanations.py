"""Tests for netting, scenario severity and value attribution against reference calculations."""

import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tenorwise.jobs.daily_close import DailyClose
from tenorwise.operators.hierarchy import Hierarchy
from tenorwise.operators.netting import compute_netting_benefit
from tenorwise.operators.severity import find_precedents
from tenorwise.sources.quote_files import TREASURY_SERIES, treasury_manifest
from tenorwise.sources.results import MissingResultError
from tests.support import (
    GRID,
    by_tenor,
    make_position_changes,
    day,
    make_positions,
    make_quotes,
    to_pandas,
    collect_sorted_rows,
)


def test_netting_matches_brute_force_with_many_near_ties(spark):
    rng = random.Random(0)
    parents = [None, *range(20), 23, 21, 22, *(rng.randrange(125) for _ in range(96))]
    pnl_by_member = {
        member: rng.choice([-1, 1]) * (rng.choice([0, 5, 5]) + rng.randrange(8) * 0.004)
        for member in rng.sample(range(125), 100)
    }
    families = {ancestor: set() for ancestor in range(len(parents))}
    for member in families:
        ancestor = member
        while ancestor in families and member not in families[ancestor]:
            families[ancestor].add(member)
            ancestor = parents[ancestor]

    def summarize_pnl(members: set[int], sign: int) -> tuple:
        amounts = {member: max(0, sign * pnl_by_member[member]) for member in members}
        max_amount = max(amounts.values())
        top_member = min(
            member for member in members if max_amount - amounts[member] <= 0.01
        )
        return (
            sum(amounts.values()),
            top_member if max_amount > 0.01 else None,
            max_amount,
        )

    expected = []
    for ancestor, family in families.items():
        if members := family & pnl_by_member.keys():
            (loss, *top_loser), (gain, *top_gainer) = summarize_pnl(
                members, -1
            ), summarize_pnl(members, 1)
            netted = min(loss, gain), max(loss - gain, 0)
            expected.append(
                (
                    ancestor,
                    "up",
                    len(members),
                    loss,
                    gain,
                    *netted,
                    *top_loser,
                    *top_gainer,
                )
            )

    portfolios = spark.createDataFrame(
        enumerate(parents), "portfolio_id long, parent_id long"
    )
    pnl_rows = [(member, "up", pnl) for member, pnl in pnl_by_member.items()]
    totals = spark.createDataFrame(
        pnl_rows, "portfolio_id long, scenario string, total_pnl double"
    )
    actual = collect_sorted_rows(compute_netting_benefit(totals, Hierarchy(portfolios)))
    assert actual == list(map(pytest.approx, expected))


@settings(deadline=None, max_examples=200, derandomize=True)
@given(st.lists(st.tuples(*[st.integers(1, 9)] * 3), min_size=2, max_size=40))
def test_precedents_match_brute_force_over_all_date_pairs(history):
    days = np.cumsum([gap for gap, *_ in history])
    yields = np.array(history)[:, 1:] / 10
    shifts = np.array([[30.0, 0.0], [-20.0, 40.0], [500.0, 500.0]])
    for shift, actual in zip(shifts, find_precedents(days, yields, shifts).T):
        moves = [
            (100 * (yields[j] - yields[i]) @ shift / (shift @ shift), days[j] - days[i])
            for i, j in combinations(range(len(days)), 2)
        ]
        min_days = min(
            (elapsed for shift_ratio, elapsed in moves if shift_ratio >= 1 - 1e-9),
            default=np.inf,
        )
        assert tuple(actual) == pytest.approx((max(moves)[0], min_days))


def test_explain_attributes_each_value_change_to_the_correct_effect(
    spark, results, tmp_path
):
    # The synthetic download restates the opening day from 4% to 5% and adds a day at 10%.
    (downloads := tmp_path / "downloads").mkdir()
    for series in TREASURY_SERIES.values():
        (downloads / f"{series}.csv").write_text(
            f"date,{series}\n{day(0)},5\n{day(1)},10"
        )
    bill = dict(
        curve_id="treasury", maturity_years=1.0, payments_per_year=1, coupon_rate=0.0
    )
    overrides = [{}, {"coupon_rate": None}, {}, {}, {"kind": "future"}]
    book = make_positions(
        spark,
        *(bill | {"portfolio_id": n} | fields for n, fields in enumerate(overrides, 1)),
    )
    changes = make_position_changes(
        spark,
        (1, 3, "upsert", bill | {"portfolio_id": 3, "notional": 210.0}),
        (2, 4, "upsert", bill | {"portfolio_id": 6, "notional": 100.0}),
        (3, 5, "upsert", bill | {"portfolio_id": 5, "notional": 11.0}),
    )
    daily_close = DailyClose(results, treasury_manifest(spark), GRID)
    daily_close.open(make_quotes(spark, treasury=[[4.0] * len(GRID)]), book)
    with pytest.raises(MissingResultError, match="close 1 is absent"):
        daily_close.explain(1)
    daily_close.close(1, str(downloads), changes)

    def get_mtimes() -> dict:
        return {
            path: path.stat().st_mtime_ns for path in (tmp_path / "results").rglob("*")
        }

    mtimes_before, (old, restated, new) = get_mtimes(), (
        100 / 1.04,
        100 / 1.05,
        100 / 1.1,
    )
    revaluation = old, restated - old, new - restated
    expected = [
        (1, *revaluation, 0, 0, 0, 0, new),
        (
            2,
            100,
            1.04 * restated - 100,
            1.04 * (new - restated),
            0,
            0,
            0,
            100 - 1.04 * new,
            100,
        ),
        (3, *revaluation, 0, 100, 0, 0, new + 100),
        (4, *revaluation, 0, 0, -new, 0, 0),
        (5, 0, 0, 0, 0, 10, 0, 0, 10),
        (6, 0, 0, 0, new, 0, 0, 0, new),
    ]
    assert (
        collect_sorted_rows(daily_close.explain(1))
        == list(map(pytest.approx, expected))
        and get_mtimes() == mtimes_before
    )
