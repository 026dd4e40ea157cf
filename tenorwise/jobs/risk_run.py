"""End-to-end risk pipeline, from quotes and positions to scenario P&L.

Each stage reads the saved outputs of upstream stages and overwrites its own tables. Any stage can
therefore run on its own, and a run can resume after an interruption or a change of inputs or
settings.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, partial, reduce
from typing import NamedTuple, Self

from pyspark.sql import DataFrame

from tenorwise.grid import CURVE_KEY, STANDARD_GRID, TenorGrid
from tenorwise.jobs import csv_export, publishing
from tenorwise.jobs.loading import load_downloads, screen_positions
from tenorwise.jobs.run_log import RunLog
from tenorwise.operators import cleaning, factors, scenarios
from tenorwise.operators.curves import explode_base_curves_by_tenor
from tenorwise.operators.positions import POSITION_COLUMNS, build_standard_positions
from tenorwise.operators.quotes import get_current_quotes
from tenorwise.operators.repricing import aggregate_pnl, reprice
from tenorwise.operators.valuation import SLEEVE_KEY, value_positions
from tenorwise.plans.joins import Lookup
from tenorwise.plans.lineage import checkpoint
from tenorwise.settings import DEFAULT_SETTINGS, Settings
from tenorwise.sources import fingerprints, saved_stages
from tenorwise.sources.quote_files import require_folder
from tenorwise.sources.results import ResultStore, run_concurrently
from tenorwise.sources.tables import Tables

# Core stages in execution order, each mapped to its main output table and the column whose absolute
# values are summed for its control total.
CORE_STAGES = {
    "clean_yield_curves": ("clean_curves", "yield_pct"),
    "fit_curve_factors": ("loadings", "loading"),
    "calibrate_scenarios": ("scenario_shifts", "shift_bps"),
    "value_positions": ("valued_positions", "dv01"),
    "reprice_scenarios": ("scenario_pnl", "total_pnl"),
}


class StageDependencies(NamedTuple):
    """The upstream ``stages`` that a stage reads from, and the ``inputs`` and settings it uses."""

    stages: Sequence[str] = ()
    inputs: Sequence[str] = ()


STAGE_DEPENDENCIES = {
    "load_quote_files": StageDependencies(
        [], ["grid", "downloads", "manifest", "strict"]
    ),
    "clean_yield_curves": StageDependencies(
        ["load_quote_files"],
        ["grid", "quotes", "feed", "manifest", "min_tenors", "fill_limit"],
    ),
    "fit_curve_factors": StageDependencies(["clean_yield_curves"], ["components"]),
    "calibrate_scenarios": StageDependencies(["fit_curve_factors"], ["sigma_shocks"]),
    "value_positions": StageDependencies(
        ["clean_yield_curves"], ["positions", "strict"]
    ),
    "reprice_scenarios": StageDependencies(["calibrate_scenarios", "value_positions"]),
    "sum_portfolios": StageDependencies(["reprice_scenarios"]),
    "publish_reports": StageDependencies(
        ["reprice_scenarios"], ["market_events", "key_scenarios", "charted_tenors"]
    ),
    "export_csv": StageDependencies(["reprice_scenarios"]),
}
STAGES = tuple(STAGE_DEPENDENCIES)


@dataclass(frozen=True)
class RiskRun:
    """A pipeline run with its inputs and settings. Each name in ``STAGES`` is one of its methods.

    Attributes:
        results: the store that the stages write their tables to.
        quotes: typed quotes. If omitted, the series in ``manifest`` are parsed from the raw
            messages in ``feed``, falling back to the files in the ``downloads`` directory.
        positions: the positions to value. Defaults to the standard book on every curve.
        market_events: optional dated events for the history chart.
        strict: fail on a missing file, an invalid line or a rejected position.
        by_portfolio: co-locate positions by curve and portfolio for repricing. This shuffles the
            positions even if the curves can be broadcast, but pays off because the scenario results
            then use less storage and are aggregated locally within each partition.
    """

    results: ResultStore
    grid: TenorGrid = STANDARD_GRID
    quotes: DataFrame | None = None
    feed: DataFrame | None = None
    downloads: str | None = None
    manifest: DataFrame | None = None
    positions: DataFrame | None = None
    market_events: DataFrame | None = None
    settings: Settings = DEFAULT_SETTINGS
    strict: bool = False
    by_portfolio: bool = True

    @classmethod
    def from_feed(
        cls, tables: Tables, output_dir: str | None = None, **kwargs: object
    ) -> Self:
        """Create a run from the quote feed in ``tables``, passing ``kwargs`` to the constructor."""
        results = ResultStore(tables.spark, output_dir)
        return cls(
            results, tables.grid, feed=tables.feed, manifest=tables.manifest, **kwargs
        )

    def stages(self, through: str = STAGES[-1]) -> tuple[str, ...]:
        """Return this run's stages, up to and including ``through``."""
        from_files = self.quotes is None and self.feed is None
        return STAGES[0 if from_files else 1 : STAGES.index(through) + 1]

    def run(self, stages: Sequence[str] | None = None, resume: bool = False) -> None:
        """Run the given stages (all by default), stopping at the first failure.

        With ``resume``, a stage is skipped if a previous attempt completed it with the same inputs
        and settings, and no upstream stage has been rerun since.
        """
        stages = list(stages or self.stages())
        if unknown := set(stages) - set(self.stages()):
            raise ValueError(
                f"unknown stages {sorted(unknown)}; this run has {self.stages()}"
            )
        if self.feed is not None and self.manifest is None:
            raise ValueError("a feed needs its manifest")
        if "load_quote_files" in stages:
            if self.downloads is None or self.manifest is None:
                raise ValueError(
                    "give either quotes, or a download folder and its manifest"
                )
            require_folder(self.results.spark, self.downloads)
        log = RunLog(self.results)
        for stage in stages:
            get_fingerprints = cache(partial(self._basis, stage))
            if not (
                resume
                and stage in self.finished(log)
                and log.rests_on(stage, get_fingerprints)
            ):
                log.run(stage, getattr(self, stage), get_fingerprints)

    def finished(self, log: RunLog | None = None) -> dict[str, int]:
        """Map each completed stage whose outputs are still valid to the attempt that wrote them."""
        run_stages = self.stages()
        saved = [
            s
            for s in run_stages
            if s not in CORE_STAGES or self.results.has(CORE_STAGES[s][0])
        ]
        upstream = {
            stage: [
                dep for dep in STAGE_DEPENDENCIES[stage].stages if dep in run_stages
            ]
            for stage in saved
        }
        return (log or RunLog(self.results)).finished(upstream)

    def _basis(self, stage: str) -> dict[str, str]:
        def fingerprint_input(name: str) -> str:
            value = getattr(self if hasattr(self, name) else self.settings, name)
            if name == "downloads":
                return fingerprints.of_files(self.results.spark, [value])
            return (
                fingerprints.of_table(value)
                if isinstance(value, DataFrame)
                else repr(value)
            )

        return {
            name: fingerprint_input(name) for name in STAGE_DEPENDENCIES[stage].inputs
        }

    def _typed_quotes(self) -> DataFrame:
        if self.quotes is not None:
            return self.quotes
        if self.feed is not None:
            return get_current_quotes(self.feed, self.manifest, self.grid)
        return self.results.read("file_quotes")

    def control_totals(self) -> DataFrame:
        """Return the row count, control total and attempt number of each core stage's saved output.

        The attempt is null if an upstream stage has been rerun since the output was written.
        """
        attempts = self.finished()
        totals = (
            self.results.read(table).selectExpr(
                f"{ordinal} AS stage_ord",
                f"'{stage}' AS stage",
                f"int({attempts.get(stage, 'NULL')}) AS attempt",
                "count(1) AS row_count",
                f"coalesce(sum(abs({column})), 0) AS control_total",
            )
            for ordinal, (stage, (table, column)) in enumerate(CORE_STAGES.items(), 1)
        )
        return reduce(DataFrame.union, totals)

    def load_quote_files(self) -> None:
        """Save the downloaded quotes, the missing-file report and the quarantined lines."""
        load_downloads(
            self.downloads, self.manifest, self.grid, self.results, self.strict
        )

    def clean_yield_curves(self) -> None:
        """Save the clean curves and the dropped dates."""
        panel = cleaning.align_tenors(self._typed_quotes(), self.grid)
        dates = checkpoint(cleaning.classify_dates(panel, self.grid, self.settings))
        self.results.write(
            clean_curves=cleaning.explode_curves_by_tenor(
                cleaning.filter_clean_dates(dates), self.grid
            ),
            dropped_dates=cleaning.dropped_dates(dates, self.grid),
        )

    def fit_curve_factors(self) -> None:
        """Save the daily changes, the model, its scores and the curves that could not be fitted."""
        grid = self.grid
        history = factors.with_changes(
            saved_stages.read_curves(self.results, grid), grid
        )
        changes = checkpoint(factors.standardize(factors.daily_changes(history), grid))
        run_concurrently(
            self.results.spark,
            lambda: self._save_model(changes),
            lambda: self.results.write(
                daily_changes=factors.explode_changes_by_tenor(changes, grid)
            ),
        )

    def _save_model(self, changes: DataFrame) -> None:
        grid = self.grid
        components = self.settings.components
        model = Lookup(factors.fit_factors(changes, grid, components), CURVE_KEY)
        clean_df = self.results.read("clean_curves")
        dropped_df = self.results.read("dropped_dates")
        curve_ids = clean_df.select("curve_id").union(dropped_df.select("curve_id"))
        self.results.write(
            **saved_stages.model_to_tables(model.rows, grid),
            scores=factors.compute_factor_scores(
                factors.daily_changes(changes), model, grid
            ),
            unfitted_curves=factors.find_unfitted_curves(
                curve_ids, changes, model.rows, components
            ),
        )

    def calibrate_scenarios(self) -> None:
        """Save summary statistics of the factor scores and the scenario shifts calibrated to them."""
        scores = self.results.read("scores")
        model, _ = run_concurrently(
            self.results.spark,
            lambda: saved_stages.read_model(self.results, self.grid),
            lambda: self.results.write(shock_summary=scenarios.shock_summary(scores)),
        )
        summary = self.results.read("shock_summary")
        shifts = scenarios.calibrate_shifts(
            model.rows, summary, self.grid, settings=self.settings
        )
        self.results.write(
            scenario_shifts=scenarios.explode_shifts_by_tenor(shifts, self.grid)
        )

    def value_positions(self) -> None:
        """Save the base curves, the valued positions and the rejected positions."""
        clean_df = self.results.read("clean_curves")
        base_curves = Lookup(
            saved_stages.get_latest_curves(clean_df, self.grid), CURVE_KEY
        )
        book = (
            build_standard_positions(base_curves.rows)
            if self.positions is None
            else self.positions
        )
        valued_df = value_positions(book, base_curves.slimmed("yields"), self.grid)
        run_concurrently(
            self.results.spark,
            lambda: self.results.write(valued_positions=valued_df),
            lambda: self.results.write(
                base_curves=explode_base_curves_by_tenor(base_curves.rows, self.grid)
            ),
            lambda: screen_positions(
                book, base_curves.slimmed("base_date"), self.results, self.strict
            ),
        )

    def reprice_scenarios(self) -> None:
        """Save the P&L per position and scenario, and the positions that have no scenarios.

        This is the only stage that repartitions the positions. Only the saved terms and base
        coupons are shuffled: the base measures would double the shuffle size, and can be recomputed
        from those columns at a fraction of the repricing cost.
        """
        scenario_sets = scenarios.group_scenarios(
            saved_stages.read_shifts(self.results, self.grid)
        )
        base_curves = saved_stages.read_base_curves(self.results, self.grid)
        curves = Lookup(base_curves.join(scenario_sets, "curve_id", "left"), CURVE_KEY)
        valued_df = self.results.read("valued_positions").select(*POSITION_COLUMNS)
        pnl = reprice(valued_df, curves, self.grid, self.by_portfolio)
        unfitted_curves = Lookup(
            curves.narrowed(where="scenarios IS NULL").rows, CURVE_KEY
        )
        unstressed_df = unfitted_curves.matching(valued_df, "position_id")
        self.results.write(scenario_pnl=pnl, unstressed_positions=unstressed_df)

    def sum_portfolios(self) -> None:
        """Save the unrounded P&L aggregated by portfolio, curve and scenario."""
        group_keys = (*SLEEVE_KEY, *scenarios.SCENARIO_KEY, "base_date")
        self.results.write(
            portfolio_pnl=aggregate_pnl(self.results.read("scenario_pnl"), group_keys)
        )

    def publish_reports(self) -> None:
        """Publish the report tables for the risk charts."""
        publishing.publish_reports(
            self.results, self.grid, self.market_events, self.settings
        )

    def export_csv(self) -> None:
        """Export the saved results as CSV."""
        csv_export.export_results(self.results, self.grid)
