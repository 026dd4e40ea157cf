"""The tenor grid and the array layout it defines for curves.

Internally, a curve on a given date is a single row with its yields in an array in grid order.
Interpolating, differencing, scoring and shocking are therefore row-level operations that need no
join or shuffle. Long format, with one row per tenor, is used only for inputs and outputs.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# Key columns of a curve history. Operators accept additional keys to process several versions of
# each history in one pass.
CURVE_KEY = ("curve_id",)


@dataclass(frozen=True)
class TenorGrid:
    """Tenor labels and their maturities in years, shortest first."""

    labels: tuple[str, ...]
    years: tuple[float, ...]

    def __post_init__(self) -> None:
        if not self.labels or len(self.labels) != len(self.years):
            raise ValueError(
                "a grid needs at least one tenor, and one maturity per tenor"
            )
        if len(set(self.labels)) < len(self.labels) or not all(
            map(str.isalnum, self.labels)
        ):
            raise ValueError(
                f"tenor labels must be distinct and alphanumeric: {self.labels}"
            )
        if any(shorter >= longer for shorter, longer in pairwise(self.years)):
            raise ValueError(f"tenor maturities must rise: {self.years}")

    @classmethod
    def from_table(cls, tenors: DataFrame) -> TenorGrid:
        """Read the configured grid from a table of ``tenor``, ``tenor_ord`` and ``tenor_years``."""
        rows = sorted(tenors.collect(), key=lambda row: row.tenor_ord)
        return cls(
            tuple(row.tenor for row in rows), tuple(row.tenor_years for row in rows)
        )

    def __len__(self) -> int:
        return len(self.labels)

    def slot(self, tenor: str) -> int:
        """Return the index of a tenor in a curve array."""
        if tenor not in self.labels:
            raise ValueError(f"tenor {tenor!r} is not on the grid {self.labels}")
        return self.labels.index(tenor)

    def each(self, template: str) -> list[str]:
        """Render a SQL template per tenor, with ``{i}`` as its index and ``{tenor}`` its label."""
        return [
            template.format(i=i, tenor=tenor) for i, tenor in enumerate(self.labels)
        ]

    def has_tenor(self) -> Column:
        """Return whether a row's ``tenor`` exactly matches a grid label."""
        return expr(f"tenor IN ({', '.join(map(repr, self.labels))})")

    def array(self, template: str) -> Column:
        """Build an array of ``template`` per tenor. Unlike ``zip_with``, this supports codegen."""
        return expr(f"array({', '.join(self.each(template))})")

    def total(self, template: str) -> Column:
        """Sum ``template`` over the tenors; null if any term is null."""
        return expr(" + ".join(self.each(f"({template})")))

    def pack(self, column: str) -> Column:
        """Return an aggregate that pivots a long-format ``column`` into an array by ``tenor``."""
        return self.array(f"max(if(tenor = '{{tenor}}', {column}, NULL))")

    def unpack(self, rows: DataFrame, *keep_cols: str, **array_cols: str) -> DataFrame:
        """Explode to one row per tenor, with ``keep_cols`` and an element of each array column.

        ``keep_cols`` may include ``tenor`` and ``tenor_years``. ``array_cols`` maps each output
        column name to its source array.
        """
        tenor_structs = ", ".join(
            f"struct({i} AS _slot, '{label}' AS tenor, {float(years)}D AS tenor_years)"
            for i, (label, years) in enumerate(zip(self.labels, self.years))
        )
        elements = [f"{array}[_slot] AS {name}" for name, array in array_cols.items()]
        return rows.selectExpr("*", f"inline(array({tenor_structs}))").selectExpr(
            *keep_cols, *elements
        )

    def column_names(self, prefix: str) -> list[str]:
        """Return one column name per tenor, such as ``y_1m`` to ``y_30y``."""
        return [f"{prefix}_{label.lower()}" for label in self.labels]

    def columns(self, array_col: str, prefix: str) -> list[Column]:
        """Expand ``array_col`` into one column per tenor, named by :meth:`column_names`."""
        return [
            expr(f"{array_col}[{i}] AS {name}")
            for i, name in enumerate(self.column_names(prefix))
        ]


# The constant maturities of the US Treasury curve.
STANDARD_GRID = TenorGrid(
    labels=("1M", "3M", "6M", "1Y", "2Y", "5Y", "10Y", "20Y", "30Y"),
    years=(1 / 12, 0.25, 0.5, 1.0, 2.0, 5.0, 10.0, 20.0, 30.0),
)
