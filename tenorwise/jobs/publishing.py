"""Publish the report tables for the risk charts from a single set of saved results."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tenorwise.grid import TenorGrid
from tenorwise.operators.events import events_in_range
from tenorwise.operators.factors import (
    compute_explained_variance,
    build_loadings_report,
)
from tenorwise.operators.pnl_reports import attribute_pnl_by_instrument, build_pnl_grid
from tenorwise.operators.scenarios import build_curve_fan
from tenorwise.settings import DEFAULT_SETTINGS, Settings
from tenorwise.sources.results import ResultStore, run_concurrently
from tenorwise.sources.saved_stages import read_base_curves, read_model, read_shifts

# Default market events to annotate on the history chart, keyed by date.
DEFAULT_EVENTS = {
    "2008-09-15": "Global financial crisis",
    "2020-03-16": "Pandemic rate cuts",
    "2022-03-16": "Start of rate rises",
}


def _build_default_events(results: ResultStore) -> DataFrame:
    events_df = results.spark.createDataFrame(
        DEFAULT_EVENTS.items(), "day string, event_label string"
    )
    return events_df.selectExpr("event_label", "date(day) AS event_date")


def count_by_curve(tables: Mapping[str, DataFrame], column: str) -> DataFrame:
    """Count rows per table and curve, with the table name in ``column``."""
    tagged_dfs = (
        df.select(lit(name).alias(column), "curve_id") for name, df in tables.items()
    )
    union_df = reduce(DataFrame.union, tagged_dfs)
    return union_df.groupBy(column, "curve_id").agg(count("*").alias("row_count"))


def publish_reports(
    results: ResultStore,
    grid: TenorGrid,
    market_events: DataFrame | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Overwrite each report's directory under ``reports``. Nothing is written if an input is missing.

    Returns:
        The row count per ``report`` and curve, computed from the published files.
    """
    curves = results.read("clean_curves")
    pnl = results.read("scenario_pnl")
    base_curves = read_base_curves(results, grid)
    shifts = read_shifts(results, grid)
    model = read_model(results, grid).rows
    clean_dates = curves.where(col("tenor") == grid.labels[0])
    events = _build_default_events(results) if market_events is None else market_events
    charted_curves = curves.where(col("tenor").isin(*settings.charted_tenors))
    reports = {
        "tenor_history": charted_curves.drop("filled"),
        "events_in_range": events_in_range(clean_dates, events),
        "loadings_report": build_loadings_report(model, grid),
        "explained_variance": compute_explained_variance(model),
        "curve_fan": build_curve_fan(base_curves, shifts, grid),
        "pnl_grid": build_pnl_grid(pnl),
        "key_scenario_attribution": attribute_pnl_by_instrument(
            pnl, settings.key_scenarios
        ),
    }

    def write_report(name: str, df: DataFrame) -> tuple[str, DataFrame]:
        path = results.path(f"reports/{name}")
        df.write.mode("overwrite").parquet(path)
        return name, results.spark.read.schema(df.schema).parquet(path)

    published = run_concurrently(
        results.spark, *(partial(write_report, *item) for item in reports.items())
    )
    return count_by_curve(dict(published), "report")


def compute_result_totals(results: ResultStore) -> DataFrame:
    """Compute row counts and totals for the three outputs that depend on shock and report settings.

    Returns one row per ``result``, curve, portfolio (if any) and ``item`` (a scenario or tenor).
    """

    def aggregate_totals(
        name: str, df: DataFrame, item_expr: str, measure: str
    ) -> DataFrame:
        portfolio_expr = (
            "portfolio_id"
            if "portfolio_id" in df.columns
            else "bigint(NULL) AS portfolio_id"
        )
        return (
            df.selectExpr(
                f"'{name}' AS result",
                "curve_id",
                portfolio_expr,
                f"{item_expr} AS item",
                measure,
            )
            .groupBy("result", "curve_id", "portfolio_id", "item")
            .agg(count("*").alias("row_count"), F.sum(measure).alias("total"))
        )

    def read_report(name: str) -> DataFrame:
        return results.spark.read.parquet(results.path(f"reports/{name}"))

    scenario_expr = "concat(pc, '|', shock_type)"
    instruments = read_report("key_scenario_attribution").where("NOT is_total")
    return (
        aggregate_totals(
            "calibrate_scenarios",
            results.read("scenario_shifts"),
            scenario_expr,
            "shift_bps",
        )
        .union(
            aggregate_totals(
                "key_scenario_attribution", instruments, scenario_expr, "pnl_thousands"
            )
        )
        .union(
            aggregate_totals(
                "tenor_history", read_report("tenor_history"), "tenor", "yield_pct"
            )
        )
    )
