"""Configuration for a risk run."""

import math
from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    """Parameters for curve cleaning, factor modelling, shock calibration and reporting.

    Attributes:
        min_tenors: minimum number of tenors with a yield; dates with fewer are dropped as sparse.
        fill_limit: maximum number of retained dates over which a quote is forward-filled.
        components: number of factors fitted to each curve.
        sigma_multiples: shock sizes in standard deviations of each factor's scores, in
            reporting order. A multiple of 3 defines the shock ``3-sigma``.
        key_scenarios: (factor number, shock name) pairs whose P&L is attributed to instruments.
        charted_tenors: tenors whose history is published.
    """

    min_tenors: int = 7
    fill_limit: int = 3
    components: int = 3
    sigma_multiples: tuple[float, ...] = (1, 2, -1, -2)
    key_scenarios: tuple[tuple[int, str], ...] = (
        (1, "2-sigma"),
        (1, "-2-sigma"),
        (2, "2-sigma"),
        (2, "-2-sigma"),
        (3, "2-sigma"),
    )
    charted_tenors: tuple[str, ...] = ("2Y", "5Y", "10Y", "30Y")

    def __post_init__(self) -> None:
        if self.min_tenors < 1 or self.fill_limit < 0 or self.components < 1:
            raise ValueError(
                f"min_tenors and components must be positive and fill_limit not negative: {self}"
            )
        valid_multiples = [
            multiple
            for multiple in self.sigma_shocks.values()
            if math.isfinite(multiple)
        ]
        if not valid_multiples or len(valid_multiples) < len(self.sigma_multiples):
            raise ValueError(
                f"sigma multiples must be distinct and finite: {self.sigma_multiples}"
            )

    @property
    def sigma_shocks(self) -> dict[str, float]:
        """Mapping from shock name to sigma multiple."""
        return {
            f"{multiple:g}-sigma": float(multiple) for multiple in self.sigma_multiples
        }


DEFAULT_SETTINGS = Settings()
