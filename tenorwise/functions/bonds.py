"""Spark SQL expressions for fixed-coupon bond arithmetic, per unit of face value.

All cash flows are discounted at a single yield, compounded at the coupon frequency. There is no day
count or accrued interest, and partial periods are dropped. All sums over coupons are in closed
form, so a 100-year monthly bond is as cheap to compute as a bill.

The formulas read the columns ``coupon_rate``, ``frequency`` and ``periods``. They are kept short
and use intermediate columns, because the JVM does not JIT-compile oversized generated methods.
"""

import numpy as np
from pyspark.sql import DataFrame

BASIS_POINT = 0.0001
DEFAULT_PAYMENTS_PER_YEAR = 2

# Too small to affect any realistic rate, but makes the 0/0 at a zero rate evaluate to its limit.
RATE_EPSILON = 1e-100


def with_coupon_schedule(bond_terms: DataFrame) -> DataFrame:
    """Add the coupon ``frequency`` and the number of whole ``periods`` remaining."""
    frequency = f"double(coalesce(payments_per_year, {DEFAULT_PAYMENTS_PER_YEAR}))"
    return bond_terms.selectExpr(
        "*",
        f"{frequency} AS frequency",
        f"double(floor(maturity_years * {frequency})) AS periods",
    )


def period_rate_sql(ytm: str) -> str:
    """Return SQL for the per-period rate of the decimal yield ``ytm``; never exactly zero."""
    return f"(({ytm}) / frequency + {RATE_EPSILON})"


def discount_factor_sql(rate: str, periods: str = "periods") -> str:
    """Return SQL for the present value of 1 paid after ``periods``.

    ``log1p`` preserves precision for small rates. It returns null at -100% and below, where the
    expression falls back to ``pow``.
    """
    return f"coalesce(exp(-{periods} * log1p({rate})), pow(1 + {rate}, -{periods}))"


def annuity_factor_sql(rate: str, periods: str = "periods") -> str:
    """Return SQL for the present value of 1 paid at the end of each of ``periods``."""
    discount_minus_one = (
        f"coalesce(expm1(-{periods} * log1p({rate})), pow(1 + {rate}, -{periods}) - 1)"
    )
    return f"({discount_minus_one} / -{rate})"


def unit_price(ytm: str) -> str:
    """Return SQL for the price at the decimal yield ``ytm``; 1 if no whole period remains."""
    rate = period_rate_sql(ytm)
    return f"(coupon_rate / frequency * {annuity_factor_sql(rate)} + {discount_factor_sql(rate)})"


def with_duration(bonds: DataFrame, ytm: str) -> DataFrame:
    """Add the ``unit_price`` and the ``modified_duration`` at the decimal yield ``ytm``.

    The closed form for the time-weighted annuity loses precision when total discounting is small,
    so a series expansion is used in that range.
    """

    def series_correction_sql(x: str) -> str:
        return (
            f"{x} * ({1 / 12}D - {x} * {x} * ({1 / 720}D - {x} * {x} * {1 / 30240}D))"
        )

    time_weighted_annuity = f"""if(abs(_total_growth) < 0.03D,
        _annuity * (0.5D * (periods + 1) + {series_correction_sql("_growth")} - periods * {series_correction_sql("_total_growth")}),
        (_annuity * (1 + _rate) - periods * _discount) / _rate)"""
    rate = period_rate_sql(ytm)
    return bonds.selectExpr(
        "*",
        f"{rate} AS _rate",
        f"log1p({rate}) AS _growth",
        f"periods * log1p({rate}) AS _total_growth",
        f"{annuity_factor_sql(rate)} AS _annuity",
        f"{discount_factor_sql(rate)} AS _discount",
        f"{unit_price(ytm)} AS unit_price",
    ).selectExpr(
        "* EXCEPT (_rate, _growth, _total_growth, _annuity, _discount)",
        f"""try_divide(coupon_rate / frequency * {time_weighted_annuity} + periods * _discount,
                       unit_price * frequency * (1 + _rate)) AS modified_duration""",
    )


def compute_unit_prices(
    coupon: np.ndarray, rate: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    """Compute :func:`unit_price` in NumPy from a per-period ``coupon`` and ``rate`` (> -100%)."""
    rate = rate + RATE_EPSILON
    log_discount = -periods * np.log1p(rate)
    return np.exp(log_discount) - coupon * np.expm1(log_discount) / rate


def compute_unit_premiums(
    coupon: np.ndarray, rate: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    """Compute the premium over par (unit price minus 1) at any rate.

    Faster than :func:`compute_unit_prices`, and sufficient for price differences.
    """
    rate = rate + RATE_EPSILON
    with np.errstate(all="ignore"):
        discount_minus_one = np.expm1(-periods * np.log1p(rate))
        if (rate <= -1).any():
            discount_minus_one = np.where(
                rate > -1, discount_minus_one, np.power(1 + rate, -periods) - 1
            )
        return discount_minus_one * (1 - coupon / rate)
