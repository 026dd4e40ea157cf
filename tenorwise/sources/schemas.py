"""Explicit schemas for all input and result tables. Schemas are never inferred from files.

Columns ending in ``_pct`` are in percent and ``_bps`` in basis points; other rates are decimals.
"""

from typing import NamedTuple

_TERMS = (
    "maturity_years double, notional double, coupon_rate double, payments_per_year int"
)
_POSITION_COLUMNS = (
    f"portfolio_id long, curve_id string, instrument string, kind string, {_TERMS}"
)
_QUOTE_KEY = "curve_id string, tenor string, obs_date date"
_SCENARIO = "pc int, shock_type string"
_PNL = "total_pnl double, duration_pnl double, convexity_pnl double"
_YIELD_CHANGE_SQL = "(delta_yield_bps * 1e-4)"
_PNL_BASIS_SQL = "if(kind = 'swap', notional, base_price)"

INPUT_SCHEMAS = {
    "tenors": "tenor string, tenor_ord int, tenor_years double",
    "series_manifest": "series_id string, curve_id string, tenor string, file_name string",
    "yield_quotes": (
        "quote_id long, series_id string, obs_date date, value_text string, published_at timestamp"
    ),
    "quote_files": "file_name string, csv_text string",
    "portfolios": (
        "portfolio_id long, parent_id long, portfolio_name string, desk string, loss_limit double"
    ),
    "positions": f"position_id long, {_POSITION_COLUMNS}",
    "position_changes": (
        f"change_id long, position_id long, change_type string, changed_at timestamp, {_POSITION_COLUMNS}"
    ),
    "bond_trades": (
        "trade_id long, traded_at timestamp, portfolio_id long, curve_id string,"
        f" instrument string, {_TERMS}, price_pct double, off_market boolean"
    ),
    "stress_shifts": "scenario string, tenor string, shift_bps double",
    "market_events": "event_label string, event_date date",
}

RESULT_SCHEMAS = {
    # Loading
    "current_quotes": f"{_QUOTE_KEY}, quote_id long, yield_pct double, status string",
    "quarantined_quotes": f"{INPUT_SCHEMAS['yield_quotes']}, reason string",
    "file_quotes": f"{_QUOTE_KEY}, yield_pct double",
    "merged_quotes": f"{_QUOTE_KEY}, yield_pct double",
    "absent_files": "curve_id string, tenor string, file_name string",
    "quarantined_lines": "file_name string, line_no int, line string, reason string",
    "lost_curves": "curve_id string, tenor string, file_name string, reason string",
    # Cleaning
    "clean_curves": (
        "curve_id string, obs_date date, tenor string, yield_pct double, filled boolean"
    ),
    "dropped_dates": (
        "curve_id string, obs_date date, reason string, quoted_count int, lacking_tenors string"
    ),
    # Factors
    "daily_changes": (
        "curve_id string, obs_date date, tenor string, change_pct double, scale double, z double"
    ),
    "scaler": "curve_id string, tenor string, mean double, scale double",
    "loadings": (
        "curve_id string, pc int, pc_label string, tenor string, loading double,"
        " variance_ratio double"
    ),
    "spectrum": "curve_id string, pc int, variance_ratio double, std_dev double, change_count long",
    "scores": "curve_id string, obs_date date, pc int, score double",
    "unfitted_curves": "curve_id string, change_count long, reason string",
    "market_loadings": "curve_id string, tenor string, factor_no int, loading double",
    "regime_centres": "regime int, tenor string, shape_pct double",
    # Scenarios
    "shock_summary": (
        "curve_id string, pc int, score_count long, mean double, std_dev double, sigma_1 double,"
        " sigma_2 double, p01 double, p05 double, p95 double, p99 double, hist_min double,"
        " hist_max double"
    ),
    "scenario_shifts": (
        f"curve_id string, {_SCENARIO}, shock_ord int, tenor string, shift_bps double"
    ),
    "stressed_curves": (
        "curve_id string, scenario string, tenor string, tenor_years double, yield_pct double"
    ),
    "ignored_shifts": f"{INPUT_SCHEMAS['stress_shifts']}, reason string",
    # Valuation
    "base_curves": (
        "curve_id string, tenor string, tenor_years double, obs_date date, yield_pct double,"
        " filled boolean"
    ),
    "valued_positions": (
        f"{INPUT_SCHEMAS['positions']}, ytm double, price double, dv01 double, modified_duration double,"
        " convexity double"
    ),
    "rejected_positions": f"{INPUT_SCHEMAS['positions']}, status string",
    "book": f"{INPUT_SCHEMAS['positions']}, change_type string, changed_at timestamp, change_id long",
    "quarantined_changes": f"{INPUT_SCHEMAS['position_changes']}, reason string",
    # Repricing
    "scenario_pnl": (
        f"position_id long, {_SCENARIO}, portfolio_id long, curve_id string, instrument string,"
        " base_date date, base_price double, new_price double, base_ytm_pct double,"
        f" new_ytm_pct double, delta_yield_bps double, {_PNL}, residual_pnl double"
    ),
    "unstressed_positions": "position_id long, portfolio_id long, curve_id string",
    "portfolio_pnl": (
        f"portfolio_id long, curve_id string, {_SCENARIO}, base_date date, position_count long,"
        f" {_PNL}"
    ),
    "close_summary": (
        "portfolio_id long, rejected_count long, unstressed_count long, stressed_count long,"
        " opening_price double, market_pnl double, closing_price double, stress_loss double"
    ),
    # Trades
    "trade_ledger": (
        "portfolio_id long, curve_id string, obs_date date, open_count long, market_value double,"
        " coupon_income double, cash_balance double, total_pnl double, day_pnl double"
    ),
    "unbooked_trades": f"{INPUT_SCHEMAS['bond_trades']}, reason string",
}


class TableLayout(NamedTuple):
    """A table's physical schema and the SQL expressions for its derived columns."""

    stored: str
    derived: tuple[str, ...] = ()


# This is by far the largest table, so only two of a position's seven scenario-dependent values are
# stored. Both are per unit of notional, so they repeat across holdings of the same bond and
# compress well. Repricing derives the rest with this same SQL, so the results are bit-identical.
SCENARIO_PNL_LAYOUT = TableLayout(
    f"position_id long, {_SCENARIO}, portfolio_id long, curve_id string, instrument string,"
    " base_date date, kind string, notional double, base_price double, ytm double,"
    " modified_duration double, convexity double, delta_yield_bps double, new_unit_value double",
    (
        "notional * new_unit_value AS new_price",
        "100 * ytm AS base_ytm_pct",
        f"100 * (ytm + {_YIELD_CHANGE_SQL}) AS new_ytm_pct",
        "new_price - base_price AS total_pnl",
        f"-(modified_duration * {_PNL_BASIS_SQL}) * {_YIELD_CHANGE_SQL} AS duration_pnl",
        f"convexity * {_PNL_BASIS_SQL} * {_YIELD_CHANGE_SQL} * {_YIELD_CHANGE_SQL} / 2 AS convexity_pnl",
        "total_pnl - duration_pnl - convexity_pnl AS residual_pnl",
    ),
)

LAYOUTS = {name: TableLayout(schema) for name, schema in RESULT_SCHEMAS.items()} | {
    "scenario_pnl": SCENARIO_PNL_LAYOUT
}

COMPRESSION = "zstd"

# Parquet compresses each page independently and limits pages to 20,000 rows by default.
LARGE_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": 500_000,
    "parquet.page.size": 4 << 20,
}

# Columns whose values repeat only in nearby rows, by table. The compression codec finds these runs
# in plain-encoded values, but not in the bit-packed indices of Parquet dictionary encoding.
PLAIN_ENCODED_COLUMNS = {
    "scenario_pnl": (
        "position_id",
        "base_price",
        "ytm",
        "modified_duration",
        "convexity",
        "delta_yield_bps",
        "new_unit_value",
    ),
}


def column_names(schema: str) -> list[str]:
    """Return the column names in a DDL schema string. Struct and map columns are not supported."""
    return [field.split()[0] for field in schema.split(",")]
