"""Tests for portfolio family value at risk against hand-calculated and brute-force results."""

from collections import Counter

import numpy as np
import pytest

from tenorwise.functions.numbers import sum_columns
from tenorwise.operators.family_var import _split_into_day_blocks, compute_family_var
from tenorwise.operators.hierarchy import Hierarchy
from tests.support import collect_sorted_rows


def compute_family_measures(
    spark, parents: list, daily_pnl: dict[int, dict[int, float]]
) -> list[tuple]:
    """Compute family risk measures from each portfolio's parent ID and P&L by day number."""
    portfolios = spark.createDataFrame(
        enumerate(parents), "portfolio_id long, parent_id long"
    )
    rows = [
        (member, list(pnl_by_day), list(pnl_by_day.values()))
        for member, pnl_by_day in daily_pnl.items()
    ]
    series = spark.createDataFrame(
        rows, "portfolio_id long, moves array<int>, pnl array<double>"
    )
    return collect_sorted_rows(compute_family_var(series, Hierarchy(portfolios)))


def test_offsetting_children_net_to_zero_under_empty_parent(spark):
    daily_pnl = {1: {31: -100.0, 32: 100.0}, 2: {31: 100.0, 32: -100.0}}
    leaf_measures = (2, 90, 98, 100, 100, 1, 98, 0)
    expected = [
        (0, 2, 0, 0, 0, 0, 2, 196, 196),
        (1, *leaf_measures),
        (2, *leaf_measures),
    ]
    assert compute_family_measures(spark, [None, 0, 0, 0], daily_pnl) == list(
        map(pytest.approx, expected)
    )


def test_empty_pnl_returns_no_families(spark):
    assert compute_family_measures(spark, [None], {}) == []


def test_handles_chains_cycles_and_unknown_portfolios_with_misaligned_dates(spark):
    rng = np.random.default_rng(0)
    parents = [None, *range(6), 9, 7, 8, *rng.integers(0, 34, 20).tolist()]
    daily_pnl = {
        member: {
            day: rng.normal(0, 100)
            for day in range(-40, 20 + member)
            if rng.random() < 0.7
        }
        for member in rng.choice(34, 26, replace=False).tolist()
    }
    families = {ancestor: set() for ancestor in range(len(parents))}
    for member in families.keys() & daily_pnl.keys():
        ancestor = member
        while ancestor in families and member not in families[ancestor]:
            families[ancestor].add(member)
            ancestor = parents[ancestor]

    def compute_expected(members: set[int]) -> tuple:
        pnl_by_day = Counter()
        for member in members:
            pnl_by_day.update(daily_pnl[member])
        pnl = np.sort(list(pnl_by_day.values()))
        var_95, var_99 = -np.percentile(pnl, [5, 1])
        standalone_var = sum(
            -np.percentile(list(daily_pnl[member].values()), 1) for member in members
        )
        tail = pnl[: -(-len(pnl) // 40)]
        return (
            len(pnl),
            var_95,
            var_99,
            -tail.mean(),
            -pnl[0],
            len(members),
            standalone_var,
            standalone_var - var_99,
        )

    expected = [
        (ancestor, *compute_expected(members))
        for ancestor, members in families.items()
        if members
    ]
    assert compute_family_measures(spark, parents, daily_pnl) == list(
        map(pytest.approx, expected)
    )


def test_splits_days_into_blocks_without_shuffle(spark, capsys):
    series = [(1, [-1, 0, 31, 96], [1.0, 2.0, 3.0, 4.0])]
    schema = "portfolio_id long, moves array<int>, pnl array<double>"
    blocks = _split_into_day_blocks(spark.createDataFrame(series, schema))
    blocks.explain()
    assert "Exchange" not in capsys.readouterr().out
    actual = collect_sorted_rows(blocks, "block", "day_0", "day_31", "member_count")
    assert actual == [(-1, None, 1, 1), (0, 2, 3, 0), (3, 4, None, 0)]


def test_roll_up_excludes_leaves_from_intermediate_results(spark):
    portfolios = spark.range(500).selectExpr(
        "id AS portfolio_id", "least(id, 8) - 1 AS parent_id"
    )
    row_counts = []

    def record_row_count(df):
        row_counts.append(df.count())
        return df

    member_counts = portfolios.selectExpr("portfolio_id", "1L AS members")
    families = Hierarchy(portfolios).roll_up(
        member_counts, [], sum_columns("members"), record_row_count
    )
    expected = [
        (ancestor, 500 - ancestor if ancestor < 8 else 1) for ancestor in range(500)
    ]
    assert collect_sorted_rows(families, "portfolio_id", "members") == expected
    assert max(row_counts) == 8
