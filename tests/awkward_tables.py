"""Small synthetic input tables that cover edge cases for the tests."""

from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from tenorwise import STANDARD_GRID as GRID
from tenorwise.sources.schemas import INPUT_SCHEMAS
from tests.support import random_panel

DAYS = list(pd.bdate_range("2024-05-01", "2024-12-20").date)
NAN, INF = float("nan"), float("inf")

MISSING_VALUE_TEXTS = (".", "", "NA", "NaN", None, " . ")
EDGE_CASE_TEXTS = (
    *MISSING_VALUE_TEXTS,
    "4,1",
    "4.",
    ".5",
    "1e2",
    "４.１",
    "4.1%",
    "\t4",
    "-0",
    "9" * 400,
)
EDGE_CASE_TERMS = (
    {"kind": "Bond"},
    {"kind": None},
    {"maturity_years": -0.25},
    {"maturity_years": NAN},
    {"maturity_years": 1e300},
    {"maturity_years": None},
    {"maturity_years": 0.0},
    {"maturity_years": 100.0, "payments_per_year": 12, "coupon_rate": 0.0},
    {"notional": 0.0},
    {"notional": NAN},
    {"notional": -INF},
    {"notional": None},
    {"coupon_rate": 4.5},
    {"coupon_rate": NAN},
    {"coupon_rate": -0.005},
    {"payments_per_year": 0},
    {"payments_per_year": 365},
    {"payments_per_year": 7},
    {"curve_id": None},
    {"curve_id": "PLAIN"},
    {"portfolio_id": 5_000_000_000},
)
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "long": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def utc_timestamp(day: date, hours: float) -> datetime:
    return datetime.combine(day, time(), UTC) + timedelta(hours=float(hours))


def write_table(output_dir: Path, name: str, rows: list) -> None:
    """Write an input table from dictionaries, or from tuples in column order."""
    fields = dict(field.split() for field in INPUT_SCHEMAS[name].split(","))
    schema = pa.schema(
        {column: ARROW_TYPES[type_name] for column, type_name in fields.items()}
    )
    records = [row if isinstance(row, dict) else dict(zip(fields, row)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
    )


def _generate_panels() -> dict[str, np.ndarray]:
    panels = {
        "plain": random_panel(len(DAYS), 1),
        'near, "zero" ': random_panel(len(DAYS), 2, level=0.0),
        "pegged–front": random_panel(len(DAYS), 3),
        "ended": random_panel(90, 4),
        "one day": np.zeros((1, len(GRID))),
        "parallel": np.repeat(random_panel(80, 5)[:, :1], len(GRID), axis=1),
        "no long end": random_panel(20, 6)[:, :-1],
    }
    panels["pegged–front"][:, 0] = 4.0
    panels["plain"][40:46, 7] = NAN
    panels["plain"][60, 3] *= 10
    panels["ended"][:2, 2] = NAN
    return panels


def _quotes(rng: np.random.Generator) -> dict[str, list]:
    manifest, feed, files = [("odd7", "plain", "7Y", "odd7.csv")], [], []
    for curve_index, (curve_id, panel) in enumerate(_generate_panels().items()):
        for tenor, yields in zip(GRID.labels, panel.T):
            series_id = f"S{curve_index}{tenor}"
            file_name = {"S01M": "../up.csv", "S03M": "_é 1+1%.csv"}.get(
                series_id, f"{series_id}.csv"
            )
            manifest.append((series_id, curve_id, tenor, file_name))
            lines = ["" if tenor == "5Y" else "\ufeffdate,value"]
            for day, value in zip(DAYS, yields):
                text = "." if np.isnan(value) else f"{value:.3f}"
                random_draw = rng.random()
                if random_draw < 0.03 and len(panel) > 80:
                    text = EDGE_CASE_TEXTS[rng.integers(len(EDGE_CASE_TEXTS))]
                elif random_draw < 0.08:
                    published_at = utc_timestamp(day, rng.choice([9, 21]))
                    feed.append((series_id, day, f"{value + 0.01:+.4f} ", published_at))
                elif random_draw < 0.09 and len(panel) > 80:
                    restated_text = rng.choice([".", f"{value - 0.02:.3f}"])
                    feed.append(
                        (
                            series_id,
                            day,
                            restated_text,
                            utc_timestamp(date(2024, 12, 21), 0),
                        )
                    )
                    lines.append(f"{day},{restated_text},note")
                feed.append((series_id, day, text, utc_timestamp(day, 21)))
                lines.append(f" {day} " if text is None else f"{day},{text}")
            lines += ["2024-02-30,1", "1/2/2024,1", "  ", "end of file"]
            files.append((file_name, ("\r\n" if curve_index % 2 else "\n").join(lines)))
    busy_day = DAYS[100]
    feed += [
        ("S010Y", busy_day, f"4.{tick % 7}", utc_timestamp(busy_day, tick // 3 / 90))
        for tick in range(400)
    ]
    feed += [
        ("S010Y", None, "4", utc_timestamp(DAYS[0], 0)),
        ("odd7", DAYS[0], "4", utc_timestamp(DAYS[0], 0)),
    ]
    feed += [
        ("stray", DAYS[0], "4", utc_timestamp(DAYS[0], hours))
        for hours in (0, 84, 168.001, 400)
    ]

    messages = [(quote_id, *message) for quote_id, message in enumerate(feed)]
    messages += messages[::50]
    files = [
        *files[:-3],
        (files[-2][0], None),
        (files[-1][0], "only a header"),
        ("stray.csv", ""),
    ]
    return {
        "series_manifest": manifest,
        "yield_quotes": [messages[index] for index in rng.permutation(len(messages))],
        "quote_files": files,
    }


def _generate_terms(rng: np.random.Generator, index: int) -> dict:
    terms = {
        "portfolio_id": int(rng.choice([1, 1, 1, 1, 2, 3, 5, 8, 13, 21, 30])),
        "curve_id": rng.choice(["plain", "plain", "plain", *_generate_panels()]),
        "instrument": [None, "", "Note", "note ", "Nöte"][index % 5],
        "kind": rng.choice(["bond", "bond", "swap"]),
        "maturity_years": rng.choice([0.3, 2.0, 30.0, 45.0, *rng.uniform(0, 30, 5)]),
        "notional": round(rng.normal(1e6, 1e6)),
        "coupon_rate": [None, 0.0, 0.03, 0.0525][rng.integers(4)],
        "payments_per_year": [None, 1, 2, 4][rng.integers(4)],
    }
    return terms | (
        EDGE_CASE_TERMS[index // 6 % len(EDGE_CASE_TERMS)] if index % 6 == 0 else {}
    )


def _book(rng: np.random.Generator) -> dict[str, list]:
    # The hierarchy has a deep chain, a cycle with descendants, a self-reference and an unknown parent.
    parents = {child_id: child_id - 1 for child_id in range(2, 31)} | {
        1: None,
        20: 24,
        30: 30,
        31: 99,
    }
    desks = [None, "rates", "Rates "]
    limits = [2e7, 3e5, None, 0.0, -1.0, NAN, 1e12, 2e6]
    changes = [
        {
            "change_id": 1000 - index,
            "position_id": int(rng.integers(150, 230)),
            "change_type": rng.choice(
                ["upsert", "upsert", "upsert", "delete", "DELETE"]
            ),
            "changed_at": utc_timestamp(date(2025, 1, 2), int(rng.integers(3))),
        }
        | _generate_terms(rng, index)
        for index in range(150)
    ]
    trading_days = [*DAYS, *DAYS[100:102] * 30]
    trades = [
        _generate_terms(rng, index)
        | {
            "trade_id": index,
            "traded_at": utc_timestamp(
                rng.choice(trading_days), rng.choice([-3, 0, 1, 21])
            ),
            "price_pct": [None, NAN, 0.0, -1.0, 1e-9, 1e9, *rng.normal(100, 8, 25)][
                index % 31
            ],
            "off_market": [None, False, False, True][rng.integers(4)],
        }
        for index in range(200)
    ]
    return {
        "portfolios": [
            (
                portfolio_id,
                parent_id,
                "fund",
                desks[portfolio_id % 3],
                limits[(portfolio_id - 1) % 8],
            )
            for portfolio_id, parent_id in parents.items()
        ],
        "positions": [
            {"position_id": index} | _generate_terms(rng, index) for index in range(200)
        ],
        "position_changes": changes + changes[::9],
        "bond_trades": trades + trades[::9],
    }


def write_edge_case_tables(output_dir: Path) -> None:
    rng = np.random.default_rng(0)
    event_dates = [
        DAYS[0],
        DAYS[60],
        DAYS[60],
        date(2024, 6, 1),
        DAYS[-1],
        date(1999, 1, 1),
        None,
    ]
    tables = {
        "tenors": list(zip(GRID.labels, range(1, 10), GRID.years))[::-1],
        "stress_shifts": [
            *[("up", tenor, 100.0) for tenor in GRID.labels],
            ("Zürich 'twist'", "2Y", -80.0),
            ("Zürich 'twist'", "10Y", NAN),
            ("Zürich 'twist'", "30Y", None),
            ("off the grid", "7Y", 50.0),
        ],
        "market_events": [("rate\ncut", day) for day in event_dates]
        + [("Auction", DAYS[60])],
        **_quotes(rng),
        **_book(rng),
    }
    for name, rows in tables.items():
        write_table(output_dir, name, rows)
