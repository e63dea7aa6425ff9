"""Percentages with a fixed number of decimals, rounded half up exactly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_half_up(numerator: str, denominator: str, places: int = 4) -> Column:
    """``100 * numerator / denominator`` rounded half up to ``places`` decimals.

    The rounding is done in integer arithmetic, so no floating-point error can
    push a value across a rounding boundary; only the final result is a
    double.  A zero or null denominator gives 0.0, as a dashboard expects.
    Both arguments are names of non-negative integer columns.
    """
    scale = 10**places
    n, d = f"`{numerator}`", f"`{denominator}`"
    rounded = F.expr(f"(CAST({n} AS DECIMAL(38,0)) * {200 * scale} + {d}) div ({d} * 2)")
    return (
        F.when(F.col(denominator).isNull() | (F.col(denominator) == 0), F.lit(0.0))
        .otherwise(rounded.cast("double") / F.lit(float(scale)))
    )


def round_money(c: Column | str, places: int = 2) -> Column:
    """Round an amount half up (away from zero) to ``places`` decimals."""
    return F.round(F.col(c) if isinstance(c, str) else c, places)
