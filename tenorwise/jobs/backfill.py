"""Point-in-time backfill of month-end risk, using only the quotes known at each month end."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from tenorwise.market import PointInTimeMarkets
from tenorwise.operators.bulk_repricing import compute_worst_pnl
from tenorwise.settings import DEFAULT_SETTINGS, Settings
from tenorwise.sources.folders import list_complete_subfolders, is_complete, write_note
from tenorwise.sources.results import ResultStore
from tenorwise.sources.schemas import column_names
from tenorwise.sources.tables import Tables

_MONTH_END_RISK_SCHEMA = (
    "run_month date, portfolio_id long, curve_id string, base_date date, dv01 double,"
    " worst_pnl double"
)


def compute_month_end_risk(
    tables: Tables, months: Sequence[date], settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the current book's DV01 and worst scenario P&L per month, portfolio and curve.

    The month is an additional grouping key, so all months share one scan of the feed and one of
    the book.
    """
    cutoffs = [
        (month.replace(day=1) + timedelta(days=31)).replace(day=1) for month in months
    ]
    market = PointInTimeMarkets(tables, cutoffs, settings)
    curves = market.base_with(market.shifts).selectExpr(
        "* EXCEPT (scenarios)",
        "add_months(cutoff, -1) AS run_month",
        "scenarios.shift_bps AS moves_bps",
    )
    group_keys = ("run_month", "curve_id", "base_date")
    totals = compute_worst_pnl(
        tables.positions, curves, market.grid, count=1, keys=group_keys
    )
    return totals.selectExpr(
        *group_keys, "portfolio_id", "dv01", "worst[0] AS worst_pnl"
    )


class Backfill:
    """Month-end risk partitioned by month. A month is complete only once it is fully written."""

    def __init__(self, results: ResultStore):
        self._spark = results.spark
        self._folder = results.path("month_end_risk")

    def finished_months(self) -> list[date]:
        partition_names = list_complete_subfolders(self._spark, self._folder)
        return sorted(
            date.fromisoformat(name.removeprefix("run_month="))
            for name in partition_names
        )

    def run(
        self,
        tables: Tables,
        months: Sequence[date],
        settings: Settings = DEFAULT_SETTINGS,
        rerun: bool = False,
        months_per_batch: int = 12,
    ) -> None:
        """Compute and write the incomplete ``months``, or overwrite them all if ``rerun`` is set."""
        requested = {month.replace(day=1) for month in months}
        pending = sorted(
            requested if rerun else requested - set(self.finished_months())
        )
        for start in range(0, len(pending), months_per_batch):
            batch = pending[start : start + months_per_batch]
            self._store(compute_month_end_risk(tables, batch, settings), batch)

    def _store(self, df: DataFrame, months: Sequence[date]) -> None:
        """Overwrite the partitions for ``months`` in one write, then mark each as complete."""
        writer = df.write.partitionBy("run_month").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self._folder, mode="overwrite")
        for partition_path in (f"{self._folder}/run_month={month}" for month in months):
            if is_complete(self._spark, partition_path):
                # The old _SUCCESS marker survived, so this month now has no rows. Clear stale data.
                df.drop("run_month").limit(0).write.parquet(
                    partition_path, mode="overwrite"
                )
            else:
                write_note(self._spark, f"{partition_path}/_SUCCESS", "")

    def read(self) -> DataFrame:
        """Read the results of all completed months."""
        paths = [
            f"{self._folder}/run_month={month}" for month in self.finished_months()
        ]
        reader = self._spark.read.schema(_MONTH_END_RISK_SCHEMA).option(
            "basePath", self._folder
        )
        return reader.parquet(*paths).select(*column_names(_MONTH_END_RISK_SCHEMA))
