"""Tests for how positions are shuffled during a full risk run."""

import re
from threading import Lock

import pytest

from tenorwise.operators.valuation import validate_positions
from tenorwise.plans.lineage import checkpoint
from tenorwise.queries.catalog import QUERIES
from tenorwise.sources.results import ResultStore
from tests.support import make_base_curves, make_positions, collect_sorted_rows


@pytest.fixture
def book_shuffles(sample, monkeypatch, capsys):
    """Run a query with a broadcast threshold; list (table, columns) per position shuffle by curve."""
    original_write = ResultStore._write
    lock = Lock()
    recorded_shuffles = []

    def write_spy(results, name, rows):
        with lock:
            rows.explain("formatted")
            plan = capsys.readouterr().out
        shuffle_pattern = r"\) Exchange\nInput (.*notional.*)\nArguments: \w+\(curve_id"
        recorded_shuffles.extend(
            (name, columns) for columns in re.findall(shuffle_pattern, plan)
        )
        original_write(results, name, rows)

    def run_query(name: str, bytes_per_curve: int) -> list[tuple[str, str]]:
        spark = sample.spark.newSession()
        curve_count = sample.expected("base_curves").curve_id.nunique()
        spark.conf.set(
            "spark.sql.autoBroadcastJoinThreshold", bytes_per_curve * curve_count
        )
        QUERIES[name](spark, sample.tables.folder)
        return recorded_shuffles

    monkeypatch.setattr(ResultStore, "_write", write_spy)
    return run_query


def test_positions_on_known_curves_are_validated_without_shuffle(
    spark_without_broadcast,
):
    spark = spark_without_broadcast
    cases = 20 * [
        ({}, "accepted"),
        ({"kind": "loan"}, "bad_kind"),
        ({"curve_id": "unlisted"}, "no_curve"),
        ({"curve_id": "undated"}, "no_curve"),
        ({"curve_id": None}, "no_curve"),
        ({"curve_id": None, "notional": 0.0}, "bad_notional"),
    ]
    base = make_base_curves(spark, a=4.0, undated=4.0).selectExpr(
        "curve_id", "if(curve_id = 'a', base_date, NULL) AS base_date"
    )
    positions = make_positions(spark, *(terms for terms, _ in cases))
    duplicated = checkpoint(
        positions.union(positions).selectExpr("*", "spark_partition_id() AS home")
    )

    validated = validate_positions(duplicated, base).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    expected = [
        (position_id, status) for position_id, (_, status) in enumerate(cases, 1)
    ]
    assert collect_sorted_rows(validated, "position_id", "status") == sorted(
        2 * expected
    )
    assert all(
        row.task == row.home for row in validated.collect() if row.curve_id == "a"
    )
