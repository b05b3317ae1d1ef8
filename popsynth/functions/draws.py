"""Keyed, reproducible random draws.

``rand(seed)`` depends on how rows fall into partitions, so it changes when
the partition count does.  Every draw here is instead a hash of the row's
identity (seed, household, member) and a tag naming the draw, so the same
household gets the same values on any cluster size, in any order, and after
any task is retried.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2 ** 53)


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def keyed_uniform(tag: str, *keys) -> Column:
    """A uniform value strictly inside (0, 1), fixed by ``tag`` and ``keys``.

    The top 53 bits of ``xxhash64(tag, keys...)`` give the mantissa; adding
    one half keeps the value away from 0 and 1, so logs are finite.
    """
    h = F.xxhash64(F.lit(tag), *[_col(k) for k in keys])
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(_TWO_53)


def uniform_int(u: Column, lo, hi) -> Column:
    """Inclusive integer uniform ``I[lo, hi]`` from a uniform ``u``."""
    lo_c, hi_c = _lit(lo), _lit(hi)
    return (lo_c + F.floor(u * (hi_c - lo_c + F.lit(1)))).cast("long")


def uniform_range(u: Column, lo, hi) -> Column:
    """Continuous uniform ``U[lo, hi)`` from a uniform ``u``."""
    lo_c, hi_c = _lit(lo), _lit(hi)
    return lo_c.cast("double") + u * (hi_c - lo_c).cast("double")


def exponential(u: Column, mean) -> Column:
    """Exponential with the given mean, by inversion."""
    return -_lit(mean).cast("double") * F.log(u)


def normal(u1: Column, u2: Column, mean, rel_sd: float) -> Column:
    """Normal with standard deviation ``rel_sd * mean`` (Box-Muller)."""
    m = _lit(mean).cast("double")
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
    return m + F.lit(float(rel_sd)) * m * z


def bernoulli(u: Column, p) -> Column:
    """True with probability ``p``."""
    return u < _lit(p)


def dollars(x: Column) -> Column:
    """Truncate toward zero to whole dollars.

    ``x`` occurs only once, so that amounts made of amounts stay short as code.
    """
    return x.cast("long")


def _lit(v):
    return v if isinstance(v, Column) else F.lit(v)
