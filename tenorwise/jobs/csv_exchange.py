"""CSV export and import of results, with ``curve_id`` first and tenors in maturity order."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit

from tenorwise.grid import TenorGrid
from tenorwise.market import Market
from tenorwise.operators.cleaning import clean_curves
from tenorwise.operators.curves import explode_base_curves_by_tenor
from tenorwise.operators.downloads import Download
from tenorwise.operators.factors import pc_label
from tenorwise.operators.valuation import value_positions
from tenorwise.settings import DEFAULT_SETTINGS, Settings
from tenorwise.sources.csv_tables import read_csv, write_csv
from tenorwise.sources.quote_files import read_files
from tenorwise.sources.results import ResultStore, run_concurrently


@dataclass(frozen=True)
class CsvLayout:
    """A table laid out for CSV: ``curve_id``, the row label columns, then the numeric columns."""

    rows: DataFrame
    labels: Sequence[str]

    @classmethod
    def by_tenor(
        cls, df: DataFrame, labels: Sequence[str], array_col: str, grid: TenorGrid
    ) -> Self:
        """Build a layout that expands ``array_col`` into one column per tenor label."""
        tenor_exprs = grid.each(f"{array_col}[{{i}}] AS `{{tenor}}`")
        return cls(df.selectExpr("curve_id", *labels, *tenor_exprs), labels)

    def through_csv(self, path: str) -> Self:
        """Overwrite ``path`` with this table as CSV, and return the table read back from it."""
        write_csv(self.rows, path)
        return CsvLayout(
            read_csv(self.rows.sparkSession, path, self.rows.schema), self.labels
        )

    def cells(self) -> DataFrame:
        """Unpivot to one row per numeric value, with its ``row_label`` and ``column_label``."""
        value_cols = self.rows.columns[1 + len(self.labels) :]
        row_label = concat_ws("|", *[col(name).cast("string") for name in self.labels])
        return self.rows.withColumn("row_label", row_label).unpivot(
            ["curve_id", "row_label"], value_cols, "column_label", "cell_value"
        )


def export_clean_panel(
    download_dir: str,
    manifest: DataFrame,
    grid: TenorGrid,
    results: ResultStore,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Export the downloaded quotes as the date-by-tenor CSV ``clean_panel``, and read it back.

    Curves that cannot be built because a file is missing or empty are saved as ``lost_curves``.
    """
    download = Download(read_files(results.spark, download_dir), manifest, grid)
    curves = clean_curves(download.quotes(), grid, settings)
    panel = CsvLayout.by_tenor(curves, ["obs_date"], "yields", grid)
    reloaded_panel, _ = run_concurrently(
        results.spark,
        partial(panel.through_csv, results.path("clean_panel")),
        partial(results.write, lost_curves=download.lost_curves()),
    )
    return reloaded_panel.rows.toDF("curve_id", "obs_date", *grid.column_names("y"))


def round_trip_csv_results(
    market: Market, positions: DataFrame, results: ResultStore
) -> DataFrame:
    """Write five result tables as CSV, read them back, and return one row per numeric value."""
    grid = market.grid
    model = market.model.select("*", pc_label())
    shifts = market.shifts.select("*", pc_label())
    base_curves = explode_base_curves_by_tenor(market.base, grid).select(
        "curve_id", "tenor", "yield_pct"
    )
    valuations = value_positions(positions, market.base, grid)
    layouts = {
        "changes": CsvLayout.by_tenor(market.changes, ["obs_date"], "changes", grid),
        "loadings": CsvLayout.by_tenor(model, ["pc_label"], "loadings", grid),
        "base_curve": CsvLayout(base_curves, ["tenor"]),
        "shifts": CsvLayout.by_tenor(
            shifts, ["pc_label", "shock_type"], "shift_bps", grid
        ),
        "valuations": CsvLayout(
            valuations.select("curve_id", "position_id", "ytm", "price", "dv01"),
            ["position_id"],
        ),
    }

    def round_trip(stage: str, layout: CsvLayout) -> DataFrame:
        cells = layout.through_csv(results.path(f"exchange/{stage}")).cells()
        return cells.select(lit(stage).alias("stage"), "*")

    reloaded_dfs = run_concurrently(
        results.spark, *(partial(round_trip, *item) for item in layouts.items())
    )
    return reduce(DataFrame.union, reloaded_dfs)
