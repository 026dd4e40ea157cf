"""Market data derived from a set of quotes: cleaned curves, factor models and scenarios."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

from tenorwise.grid import CURVE_KEY, STANDARD_GRID, TenorGrid
from tenorwise.operators import cleaning, factors, scenarios
from tenorwise.operators.quotes import get_current_quotes, get_quote_versions_by_cutoff
from tenorwise.plans.joins import Lookup
from tenorwise.plans.lineage import checkpoint
from tenorwise.plans.sizing import estimate_task_count
from tenorwise.settings import DEFAULT_SETTINGS, Settings
from tenorwise.sources.tables import Tables


class Market:
    """Lazily computed yield curve data for a risk run.

    ``quotes`` has one ``yield_pct`` per ``curve_id``, ``tenor`` and ``obs_date``. The clean curves
    and the model are reused by several downstream steps, so each is checkpointed on first access.
    """

    keys: tuple[str, ...] = CURVE_KEY

    def __init__(
        self,
        quotes: DataFrame,
        grid: TenorGrid = STANDARD_GRID,
        settings: Settings = DEFAULT_SETTINGS,
    ):
        self.quotes = quotes
        self.grid = grid
        self.settings = settings

    @staticmethod
    def from_feed(tables: Tables, settings: Settings = DEFAULT_SETTINGS) -> Market:
        """Build a market from the current quotes after applying the entire feed."""
        quotes = get_current_quotes(tables.feed, tables.manifest, tables.grid)
        return Market(quotes, tables.grid, settings)

    def panel(self) -> DataFrame:
        """Pivot the quotes to one row per curve and date, leaving gaps unfilled."""
        return cleaning.align_tenors(self.quotes, self.grid)

    def dates(self) -> DataFrame:
        """Return the panel with short gaps filled and a cleaning status for each date."""
        return cleaning.classify_dates(
            self.panel(), self.grid, self.settings, self.keys
        )

    def clean(self) -> DataFrame:
        """Return the clean curves without checkpointing, for jobs that read them only once."""
        return cleaning.filter_clean_dates(self.dates(), self.keys)

    @cached_property
    def curves(self) -> DataFrame:
        return checkpoint(factors.with_changes(self.clean(), self.grid, self.keys))

    @cached_property
    def base(self) -> DataFrame:
        latest = self.curves.where("is_latest")
        return latest.selectExpr(
            *self.keys, "obs_date AS base_date", "yields", "filled"
        )

    @cached_property
    def changes(self) -> DataFrame:
        return factors.daily_changes(self.curves, self.keys)

    @cached_property
    def _fitted(self) -> Lookup:
        model = factors.fit_factors(
            self.changes, self.grid, self.settings.components, self.keys
        )
        return Lookup(model, self.keys)

    @property
    def model(self) -> DataFrame:
        return self._fitted.rows

    @cached_property
    def scores(self) -> DataFrame:
        changes = self.changes
        if not self._fitted.fits_broadcast:
            changes = changes.repartition(estimate_task_count(self.quotes), *self.keys)
        return factors.compute_factor_scores(
            changes, self._fitted, self.grid, self.keys
        )

    @cached_property
    def residuals(self) -> DataFrame:
        return factors.compute_factor_residuals(self.changes, self.model, self.grid)

    @cached_property
    def shock_summary(self) -> DataFrame:
        return scenarios.shock_summary(self.scores, self.keys)

    @cached_property
    def sigma_shifts(self) -> DataFrame:
        return scenarios.sigma_shifts(self.model, self.grid, self.keys, self.settings)

    @cached_property
    def shifts(self) -> DataFrame:
        summary = self.shock_summary
        return scenarios.calibrate_shifts(
            self.model, summary, self.grid, self.keys, self.settings
        )

    def base_with(self, shifts: DataFrame) -> DataFrame:
        """Inner-join the base curves with their ``shifts``, grouped into a ``scenarios`` array."""
        return self.base.join(
            scenarios.group_scenarios(shifts, self.keys), list(self.keys)
        )

    def base_with_sigmas(self) -> DataFrame:
        """Return the fitted base curves with their one-sigma shifts in ``sigma_bps``."""
        return self.base.join(
            scenarios.compute_one_sigma_shifts(self.model, self.grid), "curve_id"
        )


class PointInTimeMarkets(Market):
    """Point-in-time market snapshots as of 00:00 UTC on each date in ``cutoffs``.

    All snapshots are derived in one pass over the feed. Every table has ``cutoff`` as an extra key.
    """

    keys = ("curve_id", "cutoff")

    def __init__(
        self,
        tables: Tables,
        cutoffs: Sequence[date],
        settings: Settings = DEFAULT_SETTINGS,
    ):
        self.cutoffs = sorted(set(cutoffs))
        versions = get_quote_versions_by_cutoff(
            tables.feed, tables.manifest, tables.grid, self.cutoffs
        )
        super().__init__(versions, tables.grid, settings)

    def panel(self) -> DataFrame:
        return cleaning.align_tenors_as_of(self.quotes, self.grid, self.cutoffs)
