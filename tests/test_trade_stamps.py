"""Tests for the as-of join of trades to quotes with a 24-hour lookback, on skewed data."""

from tenorwise.operators.trades import join_latest_quotes


def test_join_latest_quotes_matches_range_join_with_single_shuffle(spark, capsys):
    # Skew the data: half of all rows fall on three days of one curve. Whole-hour timestamps
    # produce many ties at both boundaries of the lookback window.
    curve_expr = "if(id % 2 = 0, 'busy', nullif(string(id % 21), '0')) AS curve_id"
    ts_expr = (
        "timestamp_seconds(3600 * (pmod(hash(id), if(id % 2 = 0, 72, 2000)) - 30))"
    )
    trades = spark.range(1500).selectExpr(
        "id AS trade_id", curve_expr, f"{ts_expr} AS traded_at"
    )
    quotes = spark.range(2000, 3000).selectExpr(
        "id AS quote_id",
        curve_expr,
        f"{ts_expr} AS published_at",
        "date_from_unix_date(pmod(hash(-id), 500)) AS obs_date",
        "id / 100 AS yield_pct",
    )
    actual_df = join_latest_quotes(trades, quotes).select("trade_id", "quote_id")
    actual_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1

    expected_df = spark.sql(
        """SELECT trade_id, max(struct(obs_date, published_at, quote_id)).quote_id
           FROM {trades} t LEFT JOIN {quotes} q ON t.curve_id = q.curve_id
               AND unix_seconds(traded_at) - unix_seconds(published_at) BETWEEN 0 AND 86400
           GROUP BY trade_id""",
        trades=trades,
        quotes=quotes,
    )
    assert sorted(map(tuple, actual_df.collect())) == sorted(
        map(tuple, expected_df.collect())
    )
