"""Tests for end-to-end runs, restarts, backfills and merges into stored tables."""

import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.functions import col

from tenorwise.cli import main
from tenorwise.jobs.backfill import Backfill
from tenorwise.jobs.curve_store import CurveStore
from tenorwise.jobs.merges import PositionStore, QuoteHistory, PnlStore
from tenorwise.jobs.risk_run import STAGES, RiskRun
from tenorwise.operators.positions import POSITION_COLUMNS, build_standard_positions
from tenorwise.operators.repricing import reprice
from tenorwise.sources.quote_files import TREASURY_SERIES, treasury_manifest
from tests.support import (
    GRID,
    make_base_curves,
    make_position_changes,
    day,
    make_feed_messages,
    make_positions,
    make_quotes,
    random_panel,
    collect_sorted_rows,
)


def list_data_files(results, table_name: str) -> set[str]:
    """Return a table's Parquet file names. Spark generates new names on every write."""
    return {path.name for path in Path(results.path(table_name)).glob("*.parquet")}


def test_resume_revalues_changed_positions_and_reuses_curves(spark, results, tmp_path):
    make_positions(spark, *[{"notional": 7.0}] * 200).write.parquet(
        str(tmp_path / "book")
    )
    book = spark.read.parquet(str(tmp_path / "book"))
    run = RiskRun(
        results,
        quotes=make_quotes(spark, a=random_panel(3, seed=1)),
        by_portfolio=False,
    )

    def run_valuation(positions, *columns: str) -> list[tuple]:
        replace(run, positions=positions).run(
            ["clean_yield_curves", "value_positions"], True
        )
        return collect_sorted_rows(results.read("valued_positions"), *columns)

    for varying_id in (60, 160):
        position_ids = [*range(1, 60), varying_id, *range(61, 101)]
        actual = run_valuation(
            book.where(col("position_id").isin(position_ids)), "position_id"
        )
        assert actual == [(position_id,) for position_id in sorted(position_ids)]
    column_mapping = {"notional": "maturity_years", "maturity_years": "notional"}
    swapped_df = book.toDF(*(column_mapping.get(name, name) for name in book.columns))
    assert set(run_valuation(book.toDF(*book.columns), *column_mapping)) == {(7.0, 2.0)}
    assert set(run_valuation(swapped_df, *column_mapping)) == {(2.0, 7.0)}
    run_valuation(swapped_df)
    assert run.finished() == {"clean_yield_curves": 1, "value_positions": 4}


def test_standard_positions_have_unique_ids_across_curves(spark):
    book = build_standard_positions(make_base_curves(spark, a=4.0, b=3.0))
    assert collect_sorted_rows(book, "position_id", "curve_id") == list(
        enumerate("aaaabbbb", 1)
    )


def test_missing_download_folder_fails_before_any_stage(results, tmp_path, capsys):
    assert main(["run", str(tmp_path / "nowhere"), results.folder]) == 1
    assert "nowhere does not exist" in capsys.readouterr().err
    assert not Path(results.folder).exists()


def test_stage_failure_reports_stage_name_and_missing_table(results, downloads, capsys):
    assert (
        main(["run", str(downloads), results.folder, "--stage", "publish_reports"]) == 1
    )
    assert (
        "publish_reports failed: the table clean_curves is absent"
        in capsys.readouterr().err
    )


def test_cli_lists_and_runs_queries_by_name(sample, tmp_path, capsys):
    assert main(["list"]) == 0 and "check_manifest" in capsys.readouterr().out
    assert (
        main(
            ["query", "check_manifest", sample.tables.folder, "--output", str(tmp_path)]
        )
        == 0
    )
    actual = pd.read_parquet(tmp_path / "answers" / "check_manifest")
    assert len(actual) == len(sample.expected("check_manifest"))


def test_backfill_skips_completed_months_and_rerun_overwrites_only_its_partition(
    sample, results
):
    backfill = Backfill(results)
    may = date(2024, 5, 1)
    june = date(2024, 6, 1)

    def list_partition_files(month):
        return list_data_files(results, f"month_end_risk/run_month={month}")

    backfill.run(sample.tables, [may])
    may_files = list_partition_files(may)
    backfill.run(sample.tables, [may, june])
    june_files = list_partition_files(june)
    row_count = backfill.read().count()
    assert list_partition_files(may) == may_files and backfill.finished_months() == [
        may,
        june,
    ]

    backfill.run(sample.tables, [may], rerun=True)
    assert (
        list_partition_files(may).isdisjoint(may_files)
        and list_partition_files(june) == june_files
    )
    assert backfill.read().count() == row_count


def test_quote_history_merge_is_idempotent(spark, results):
    history = QuoteHistory(results)
    download = make_quotes(spark, a=[[1.0, 5.0], [3.0]])
    history.open(make_quotes(spark, a=[[1.0, 2.0, 4.0]]))
    outcomes = collect_sorted_rows(history.merge(download), "yield_pct", "outcome")
    merged = collect_sorted_rows(history.table.read())
    assert outcomes == [
        (1.0, "kept"),
        (3.0, "inserted"),
        (4.0, "kept"),
        (5.0, "updated"),
    ]
    assert collect_sorted_rows(history.merge(download), "outcome") == [("kept",)] * 4
    assert collect_sorted_rows(history.table.read()) == merged


def test_quote_withdrawal_updates_forward_filled_dates_idempotently(spark, results):
    raw_quotes = {
        (series, n): str(n) for series in TREASURY_SERIES.values() for n in range(10)
    }
    store = CurveStore(results, treasury_manifest(spark), GRID)
    store.refresh(
        make_feed_messages(spark, 1, raw_quotes | {("DGS2", n): "." for n in (5, 7, 8)})
    )
    withdrawal = make_feed_messages(spark, 2, {("DGS2", 6): "."})
    changed = store.refresh(withdrawal).where("tenor = '2Y'")
    assert collect_sorted_rows(
        changed, "obs_date", "outcome", "old_yield_pct", "new_yield_pct"
    ) == [
        (day(6), "updated", 6.0, 4.0),
        (day(7), "updated", 6.0, 4.0),
        (day(8), "deleted", 6.0, None),
    ]
    assert store.refresh(withdrawal).isEmpty() and store.table.read().count() == 9


def test_late_and_replayed_changes_do_not_overwrite_newer_ones(spark, results):
    position_store = PositionStore(results)
    position_store.open(make_positions(spark, {}, {}, {}))
    newer = make_position_changes(
        spark, (5, 1, "delete", {}), (6, 2, "upsert", {}), (7, 3, "review", {})
    )
    older = make_position_changes(spark, (1, 1, "upsert", {}), (2, 2, "delete", {}))
    for batch in (newer, older, newer):
        position_store.merge(batch)
        assert collect_sorted_rows(
            position_store.positions(), "position_id", "last_change_id"
        ) == [(2, 6), (3, None)]
    assert collect_sorted_rows(position_store.quarantine.read(), "change_id") == [(7,)]


def test_incremental_pnl_refresh_matches_full_recompute(spark, results):
    scenario = "struct(1 AS pc, 'up' AS shock_type, array_repeat(50D, 9) AS shift_bps)"
    curves = make_base_curves(spark, a=4.0).selectExpr(
        "*", f"array({scenario}) AS scenarios"
    )
    positions = make_positions(spark, {}, {}, {}, {})
    changes = make_position_changes(
        spark,
        (1, 1, "delete", {}),
        (2, 2, "upsert", {"kind": "future"}),
        (3, 3, "upsert", {"portfolio_id": 2}),
        (4, 9, "upsert", {}),
    )
    position_store = PositionStore(results)
    pnl_store = PnlStore(results, curves, GRID)
    position_store.open(positions)
    position_store.merge(changes)
    pnl_store.open(positions)
    portfolio_changes = pnl_store.refresh(changes)

    assert collect_sorted_rows(
        portfolio_changes, "portfolio_id", "old_count", "new_count"
    ) == [(1, 4, 2), (2, 0, 1)]
    recomputed = reprice(position_store.positions(), curves, GRID)
    assert collect_sorted_rows(pnl_store.table.read()) == collect_sorted_rows(
        recomputed, *pnl_store.table.columns
    )

    late_changes = make_position_changes(
        spark, (0, 1, "upsert", {}), (0, 9, "delete", {})
    )
    assert pnl_store.refresh(late_changes).isEmpty()
    assert collect_sorted_rows(pnl_store.table.read()) == collect_sorted_rows(
        recomputed, *pnl_store.table.columns
    )
