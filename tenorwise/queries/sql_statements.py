"""The queries restated as plain DuckDB SQL, a second implementation to test the first against.

Each file in ``sql`` is one ``SELECT`` over the input tables. A line ``-- uses: a, b as c`` in it
says that it reads the statement ``a`` like a table, and that ``b`` stands in for ``c``.
"""

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def has_statement(name: str) -> bool:
    """Whether the query ``name`` is also stated in SQL."""
    return (SQL_DIR / f"{name}.sql").exists()


def _add(parts: dict[str, str], name: str, alias: str) -> None:
    if alias not in parts:
        text = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
        for listed in re.findall(r"^-- uses: (.+)$", text, re.MULTILINE):
            for used in listed.split(", "):
                _add(parts, used.split()[0], used.split()[-1])
        parts[alias] = text


def load_statement(name: str) -> str:
    """Self-contained SQL for the query ``name``."""
    parts: dict[str, str] = {}
    _add(parts, name, name)
    tables = (f"{part} AS MATERIALIZED (\n{text})" for part, text in parts.items())
    return "WITH " + ",\n".join(tables) + f"\nSELECT * FROM {name}"
