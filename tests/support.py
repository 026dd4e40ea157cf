"""Test data builders, reference pricing functions and result comparison helpers."""

from datetime import UTC, date, datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tenorwise import STANDARD_GRID as GRID
from tenorwise import Tables
from tenorwise.queries.catalog import QUERIES
from tenorwise.queries.sql_statements import load_statement
from tenorwise.sources.schemas import INPUT_SCHEMAS, RESULT_SCHEMAS

FIRST_DAY = date(2024, 1, 1)
DEFAULT_TERMS = {
    "portfolio_id": 1,
    "curve_id": "a",
    "kind": "bond",
    "maturity_years": 2.0,
    "notional": 100.0,
}


def day(number: int) -> date:
    return FIRST_DAY + timedelta(days=number)


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, selecting only ``columns`` if any are given."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


class Dataset:
    """A directory of input tables that can be queried with both Spark and DuckDB."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark = spark
        self.tables = Tables(spark, str(folder))
        self._duckdb = duckdb.connect()
        for name in INPUT_SCHEMAS:
            self._duckdb.execute(
                f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'"
            )
        self.expected = cache(self._expected)

    def run(self, query_name: str, **options) -> pd.DataFrame:
        """Run the named query on Spark and return the result as a pandas DataFrame."""
        return to_pandas(QUERIES[query_name](self.spark, self.tables.folder, **options))

    def sql(self, statement: str) -> pd.DataFrame:
        return self._duckdb.cursor().sql(statement).to_arrow_table().to_pandas()

    def export(self, statement: str, output_path: Path) -> None:
        """Write the result of a SQL statement as Parquet."""
        self._duckdb.cursor().execute(f"COPY ({statement}) TO '{output_path}'")

    def _expected(self, query_name: str) -> pd.DataFrame:
        return self.sql(load_statement(query_name))


def assert_same_rows(
    actual: pd.DataFrame, expected: pd.DataFrame, tolerance=lambda column: 1e-9
):
    """Assert that columns, types and rows match, ignoring row order.

    ``tolerance`` maps a column name to its absolute tolerance.
    """
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    measures = [
        name
        for name in expected
        if expected[name].dtype == float and name[-3:] != "_id"
    ]
    keys = [name for name in expected if name not in measures]
    actual, expected = (
        df.sort_values(keys, ignore_index=True) for df in (actual, expected)
    )
    for name in actual.select_dtypes("datetimetz"):
        expected[name] = expected[name].dt.tz_convert(actual[name].dt.tz)
    pd.testing.assert_frame_equal(actual[keys], expected[keys], check_exact=True)
    for name in measures:
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-12, atol=tolerance(name), err_msg=name
        )


def make_quotes(spark: SparkSession, **panels) -> DataFrame:
    """Build quotes from one days-by-tenors matrix per curve, skipping NaN values."""
    rows = [
        (curve_id, tenor, day(day_offset), float(value))
        for curve_id, panel in panels.items()
        for day_offset, yields in enumerate(panel)
        for tenor, value in zip(GRID.labels, yields)
        if not np.isnan(value)
    ]
    return spark.createDataFrame(rows, RESULT_SCHEMAS["file_quotes"])


def random_panel(n_days: int, seed: int, level: float = 4.0) -> np.ndarray:
    """Generate a synthetic days-by-tenors yield history from three factors plus noise."""
    rng = np.random.default_rng(seed)
    tenor_axis = np.linspace(-1, 1, len(GRID))
    loadings = np.array(
        [0.05 + 0 * tenor_axis, 0.04 * tenor_axis, 0.04 * (tenor_axis**2 - 0.4)]
    )
    daily_changes = rng.standard_normal((n_days, 3)) @ loadings + rng.normal(
        0, 0.004, (n_days, len(GRID))
    )
    return np.round(level + 0.1 * tenor_axis + daily_changes.cumsum(axis=0), 3)


def make_base_curves(spark: SparkSession, **curves) -> DataFrame:
    """Build base curves from yields in percent: nine per curve, or one for a flat curve."""
    rows = [
        (curve_id, FIRST_DAY, np.broadcast_to(yields, len(GRID)).astype(float).tolist())
        for curve_id, yields in curves.items()
    ]
    return spark.createDataFrame(
        rows, "curve_id string, base_date date, yields array<double>"
    )


def make_positions(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build one position per dict in ``overrides``, with IDs starting at 1.

    Each defaults to a two-year par bond with notional 100 on curve ``a``.
    """
    rows = [
        DEFAULT_TERMS | {"position_id": n} | override
        for n, override in enumerate(overrides, 1)
    ]
    return spark.createDataFrame(rows, INPUT_SCHEMAS["positions"])


def at_hour(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after midnight UTC on ``FIRST_DAY``."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def make_position_changes(
    spark: SparkSession, *changes: tuple[int, int, str, dict]
) -> DataFrame:
    """Build position changes from ``(change_id, position_id, change_type, terms)`` tuples.

    ``change_id`` is also used as the hour offset for ``changed_at``.
    """
    defaults = DEFAULT_TERMS | {"maturity_years": 5.0, "notional": 7.0}
    columns = ("change_id", "position_id", "change_type")
    rows = [
        defaults | dict(zip(columns, values), changed_at=at_hour(values[0])) | terms
        for *values, terms in changes
    ]
    return spark.createDataFrame(rows, INPUT_SCHEMAS["position_changes"])


def make_feed_messages(
    spark: SparkSession, hour: int, raw_values: dict[tuple[str, int], str]
) -> DataFrame:
    """Build feed messages published at ``hour`` from raw values keyed by series and day offset."""
    rows = [
        (10_000 * hour + i, series, day(day_offset), raw_value, at_hour(hour))
        for i, ((series, day_offset), raw_value) in enumerate(raw_values.items())
    ]
    return spark.createDataFrame(rows, INPUT_SCHEMAS["yield_quotes"])


def by_tenor(df: pd.DataFrame, keys: list[str], value_column: str) -> pd.DataFrame:
    """Pivot a long-format table to one column per tenor, in grid order."""
    return df.pivot(index=keys, columns="tenor", values=value_column)[list(GRID.labels)]


def cash_flow_price(coupon_rate, ytm, frequency, periods):
    """Discount each cash flow to get the price per unit of face value at one or more yields."""
    price = np.ones_like(ytm, dtype=float)
    for _ in range(periods):
        price = (price + coupon_rate / frequency) / (1 + ytm / frequency)
    return price


def cash_flow_pnl(valued_positions: pd.DataFrame, shifts_bps: np.ndarray) -> np.ndarray:
    """Return the total P&L of ``valued_positions`` for each scenario row in ``shifts_bps``."""
    total_pnl = np.zeros(len(shifts_bps))
    for position in valued_positions.itertuples():
        weights = [
            np.interp(position.maturity_years, GRID.years, unit_vector)
            for unit_vector in np.eye(len(GRID))
        ]
        ytm = position.ytm + shifts_bps @ weights / 1e4
        prices = cash_flow_price(position.coupon_rate, ytm, position.m, position.n)
        total_pnl += position.notional * (prices - position.unit_price)
    return total_pnl
