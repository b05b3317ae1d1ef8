"""Rounding and percentage helpers matching the fitted tables' definitions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(x: Column) -> Column:
    """Round to 2 decimals with ties to even: rint(x * 100) / 100, in doubles."""
    return F.rint(x.cast("double") * F.lit(100.0)) / F.lit(100.0)


def round_n(x: Column, digits: int) -> Column:
    """Round to ``digits`` decimals with ties to even, in doubles."""
    scale = float(10 ** digits)
    return F.rint(x.cast("double") * F.lit(scale)) / F.lit(scale)


def share_pct(part: Column, total: Column) -> Column:
    """round2(part / total * 100); null when total is 0 or null."""
    ratio = F.try_divide(part.cast("double"), F.nullif(total.cast("double"), F.lit(0.0)))
    return round2(ratio * F.lit(100.0))
