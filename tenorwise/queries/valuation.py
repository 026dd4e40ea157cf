"""Queries that validate, update and value positions, and aggregate their interest rate risk."""

from pyspark.sql import DataFrame, SparkSession

from tenorwise.jobs.loading import screen_positions
from tenorwise.jobs.merges import PositionStore
from tenorwise.jobs.risk_run import RiskRun
from tenorwise.market import Market
from tenorwise.operators import portfolios, positions, valuation
from tenorwise.operators.curves import base_curves
from tenorwise.sources.results import ResultStore
from tenorwise.sources.tables import Tables


def _base(tables: Tables) -> DataFrame:
    return base_curves(Market.from_feed(tables).clean())


def _value_positions(tables: Tables, by_portfolio: bool = False) -> DataFrame:
    return valuation.value_positions(
        tables.positions, _base(tables), tables.grid, by_portfolio
    )


def validate_positions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate each position's terms and curve, and quarantine rejected rows with the reason."""
    tables = Tables(spark, data_dir)
    results = ResultStore(spark, output_dir)
    validated_df = screen_positions(tables.positions, _base(tables), results, strict)
    return validated_df.select("position_id", "portfolio_id", "status")


def value_positions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the price, DV01, duration and convexity of every bond and swap on its base curve."""
    tables = Tables(spark, data_dir)
    run = RiskRun.from_feed(
        tables, output_dir, positions=tables.positions, by_portfolio=False
    )
    run.run(["clean_yield_curves", "value_positions"])
    term_cols = ("instrument", "maturity_years", "notional", "payments_per_year")
    return run.results.read("valued_positions").drop(*term_cols)


def standard_book_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value the four standard instruments on every base curve, with the book's total DV01."""
    tables = Tables(spark, data_dir)
    return valuation.with_valuations(
        positions.build_standard_book(_base(tables)), tables.grid
    ).selectExpr(
        "curve_id",
        "instrument",
        "kind",
        "base_date",
        "maturity_years",
        "ytm",
        "price",
        "dv01",
        "modified_duration",
        "convexity",
        "sum(dv01) OVER (PARTITION BY curve_id) AS book_dv01",
    )


def merge_position_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the feed of upserts and deletes to a stored copy of the positions."""
    tables = Tables(spark, data_dir)
    store = PositionStore(ResultStore(spark, output_dir))
    store.open(tables.positions)
    store.merge(tables.read("position_changes"))
    return store.positions()


def distinct_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each portfolio's instruments in order of first appearance, for legends and layouts."""
    return positions.list_distinct_instruments(
        Tables(spark, data_dir).read("positions")
    )


def portfolio_dv01(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each position's risk measures with its portfolio's total value and DV01."""
    return valuation.build_risk_lines(_value_positions(Tables(spark, data_dir)))


def key_rate_dv01(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute key-rate DV01 per portfolio and curve by bumping one tenor at a time."""
    tables = Tables(spark, data_dir)
    risk_df = valuation.compute_key_rate_risk(_value_positions(tables), tables.grid)
    return tables.grid.unpack(
        risk_df, *valuation.SLEEVE_KEY, "tenor", key_rate_dv01="key_rates"
    )


def cash_flow_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each portfolio's future coupons and principal by year, with present values."""
    return valuation.build_cash_flow_ladder(
        _value_positions(Tables(spark, data_dir), by_portfolio=True)
    )


def carry_and_roll_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project one-year portfolio coupons, funding, pull to par and roll-down on static curves."""
    tables = Tables(spark, data_dir)
    return valuation.compute_carry(_value_positions(tables), tables.grid)


def desk_risk_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate value and DV01 by desk, instrument type and maturity bucket, with all subtotals."""
    tables = Tables(spark, data_dir)
    return portfolios.build_desk_cube(
        _value_positions(tables), tables.read("portfolios")
    )


def portfolio_tree_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up value and DV01 through a portfolio hierarchy of any depth, tolerating cycles."""
    tables = Tables(spark, data_dir)
    return portfolios.compute_family_risk(
        _value_positions(tables), tables.read("portfolios")
    )
