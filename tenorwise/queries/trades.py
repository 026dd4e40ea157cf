"""Queries that compare bond trade prices with model prices and compute trade P&L."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenorwise.jobs.trade_review import flag_trades
from tenorwise.market import Market
from tenorwise.operators import trades
from tenorwise.operators.ledger import TradeLedger
from tenorwise.sources.results import ResultStore
from tenorwise.sources.tables import Tables


def price_trades_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trade's price with its model price on the last clean curve before its date."""
    tables = Tables(spark, data_dir)
    return trades.price_trades(
        tables.trades, Market.from_feed(tables).curves, tables.grid
    )


def trade_pnl_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each portfolio's daily ledger of holdings, cash and P&L from its bond trades."""
    tables = Tables(spark, data_dir)
    results = ResultStore(spark, output_dir)
    ledger = TradeLedger(tables.trades, Market.from_feed(tables).clean(), tables.grid)
    results.write(
        trade_ledger=ledger.daily_lines(), unbooked_trades=ledger.unbooked_trades()
    )
    return results.read("trade_ledger")


def ledger_pnl_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the trade ledger's daily P&L to trading, carry and curve moves."""
    tables = Tables(spark, data_dir)
    return TradeLedger(
        tables.trades, Market.from_feed(tables).clean(), tables.grid
    ).daily_causes()


def implied_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yield to maturity implied by each trade's price, and duration at that yield."""
    return trades.implied_yields(Tables(spark, data_dir).trades)


def flag_off_market_trades(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trained_until: date = date(2024, 10, 1),
) -> DataFrame:
    """Train an off-market price detector on trades before ``trained_until`` and score the rest."""
    tables = Tables(spark, data_dir)
    priced_df = trades.with_model_prices(
        tables.trades, Market.from_feed(tables).curves, tables.grid
    )
    return flag_trades(priced_df, trained_until, ResultStore(spark, output_dir))
