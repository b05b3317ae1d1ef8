"""Weighted sampling as joins.

A distribution table is folded into one alias table per conditioning key
(``draw_table``): an array of cells of equal chance, each holding at most two
outcomes.  Each row of the big side carries a keyed uniform ``u``; after an
equi-join on the key (the small side is broadcast once its size is checked)
``u`` names a cell and, within it, one of the two outcomes.  A draw thus takes
the same time for ten outcomes and for a thousand, and stays inside generated
code: no shuffle of the big side, no Python, no search through the table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from popsynth.functions.draws import (dollars, exponential, keyed_uniform, uniform_int,
                                      uniform_range)
from popsynth.operators.lookup import (HIGH, LOW, age_label_bounds, checked_broadcast,
                                       dollar_label_bounds)


#: Rows in a block in which ``weighted_sample`` sums weights.
SAMPLE_BLOCK_ROWS = 100_000


def _cells(outcomes: str) -> Column:
    """Cells of equal chance for an array of outcomes in ascending order of weight.

    Each cell is filled by one outcome, and up to the brim by a heavier one.
    The heaviest that has weight left fills the cells of the lightest in turn;
    once less than a cell is left of it, the next heaviest fills its cell up.
    """
    n = F.size(outcomes)
    total = F.aggregate(outcomes, F.lit(0.0), lambda a, o: a + o["weight"])

    def room(i: Column) -> Column:
        return F.get(outcomes, i)["weight"] * n / total

    def cell(keep: Column, own: Column, other: Column) -> Column:
        return F.struct(keep.alias("keep"), own.alias("own"), other.alias("other"))

    def fill(state: Column, _: Column) -> Column:
        light, heavy, left, cells = (state[c] for c in ("light", "heavy", "left", "cells"))
        last, spent = light >= heavy, left < 1
        made = (F.when(last, cell(F.lit(1.0), heavy, heavy)).when(spent, cell(left, heavy, heavy - 1))
                .otherwise(cell(F.least(room(light), F.lit(1.0)), light, heavy)))
        return F.struct(
            F.when(last | spent, light).otherwise(light + 1).alias("light"),
            F.when(spent & ~last, heavy - 1).otherwise(heavy).alias("heavy"),
            F.when(last, left).when(spent, room(heavy - 1) - (1 - left)).otherwise(left - (1 - room(light))).alias("left"),
            F.array_append(cells, made).alias("cells"))

    none = F.array().cast("array<struct<keep: double, own: int, other: int>>")
    start = F.struct(F.lit(0).alias("light"), (n - 1).alias("heavy"), room(n - 1).alias("left"), none.alias("cells"))
    return F.aggregate(F.sequence(F.lit(1), n), start, fill, lambda state: state["cells"])


def draw_table(dist: DataFrame, keys: list[str], values: list[str], weight: str,
               order: list[str] | None = None, name: str = "draws") -> DataFrame:
    """One row per key: ``<name>``, an array of cells (keep, own values, other values).

    A cell gives its own values in the share ``keep`` of its draws.  Rows with
    a null or non-positive weight are never drawn.  ``order`` tells outcomes of
    equal weight apart (default: ``values``), so the same table always gives
    the same draws.
    """
    outcome = F.struct(F.col(weight).cast("double").alias("weight"),
                       *(F.col(c).alias(f"by_{i}") for i, c in enumerate(order or values)), F.struct(*values).alias("values"))
    grouped = dist.where(F.col(weight) > 0).groupBy(*keys).agg(F.array_sort(F.collect_list(outcome)).alias("outcomes"))
    return grouped.select(*keys, F.transform(_cells("outcomes"), lambda c: F.struct(
        c["keep"].alias("keep"), F.get("outcomes", c["own"])["values"].alias("own"),
        F.get("outcomes", c["other"])["values"].alias("other"))).alias(name))


def with_pick(df: DataFrame, cells: str, u: Column, out: dict[str, str]) -> DataFrame:
    """Draw from the cells in column ``cells`` by ``u`` (at least 0, below 1), and drop them.

    ``out`` maps a drawn value to its new column; without cells it is null.
    Each step is a column of its own, so that its code is generated only once.
    """
    place, cell = f"{cells}_place", f"{cells}_cell"
    number = F.least(F.floor(place).cast("int"), F.array_size(cells) - 1)
    df = df.withColumn(place, u * F.array_size(cells)).withColumn(cell, F.get(cells, number))
    own = F.col(place) - F.floor(place) < F.col(cell)["keep"]
    drawn = {o: F.when(own, F.col(cell)["own"][v]).otherwise(F.col(cell)["other"][v]) for v, o in out.items()}
    return df.withColumns(drawn).drop(cells, place, cell)


def join_small(big: DataFrame, small: DataFrame, on: dict[str, str],
               how: str = "left") -> DataFrame:
    """Join a lookup side whose columns are renamed to the big side's keys.

    ``on`` maps big-side key -> small-side key.  The small side is broadcast
    only after its size is checked.
    """
    renamed = small
    for big_key, small_key in on.items():
        if big_key != small_key:
            renamed = renamed.withColumnRenamed(small_key, big_key)
    return big.join(checked_broadcast(renamed), list(on), how)


def weighted_draw(big: DataFrame, dist: DataFrame, on: dict[str, str], values: list[str],
                  weight: str, u: Column, out: dict[str, str], name: str,
                  order: list[str] | None = None) -> DataFrame:
    """Draw ``values`` from ``dist`` rows matching each big row's keys.

    ``out`` maps a value column to the output column; a row with no matching
    distribution rows gets nulls there, for the caller's fallback.
    """
    j = join_small(big, draw_table(dist, list(on.values()), values, weight, order, name), on)
    return with_pick(j, name, u, out)


def weighted_sample(dist: DataFrame, n: int, weight: str, seed: int = 0,
                    values: list[str] | None = None) -> DataFrame:
    """``n`` rows drawn with replacement in proportion to ``weight``.

    Every row owns a stretch of the line from 0 to the total weight, and each
    draw is a point on it.  The running sums are taken in blocks of hashed rows,
    and points meet stretches in short cells of the line, so neither gathers
    the table in one place.  Fails on a table with no positive weight.  Draw
    ``i`` (from 1) is fixed by ``seed`` and ``i``, so a larger ``n`` keeps the
    first draws.
    """
    if weight not in dist.columns:
        raise ValueError(f"weight column {weight!r} missing")
    values = values or [c for c in dist.columns if c != weight]
    rows = (dist.where(F.col(weight) > 0)
            .select(F.struct(*values).alias("row"), F.col(weight).cast("double").alias("share"))
            .withColumn("place", F.xxhash64("row")))
    blocks = 1 + rows.count() // SAMPLE_BLOCK_ROWS
    rows = rows.withColumn("block", F.pmod("place", F.lit(blocks)))
    held = dict(rows.groupBy("block").agg(F.sum("share")).collect())
    if not held:
        raise ValueError("cannot sample from a table with no positive weight")
    starts, total = [], 0.0
    for block in range(blocks):
        starts.append((block, total))
        total += held.get(block, 0.0)
    width = total / max(1, n // 8)

    def cell(x: Column) -> Column:
        return F.floor(x / width)

    before = F.broadcast(dist.sparkSession.createDataFrame(starts, "block long, start double"))
    order = Window.partitionBy("block").orderBy("place", "row", "share").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    stretches = (rows.join(before, "block").withColumn("high", F.col("start") + F.sum("share").over(order))
                 .withColumn("low", F.col("high") - F.col("share"))
                 .select("row", "low", "high", F.explode(F.sequence(cell(F.col("low")), cell(F.col("high")))).alias("cell")))
    draws = (dist.sparkSession.range(1, n + 1).withColumnRenamed("id", "draw")
             .withColumn("point", keyed_uniform("sample", F.lit(seed), "draw") * total)
             .withColumn("cell", cell(F.col("point"))))
    return (draws.join(stretches, "cell").where("low <= point and point < high")
            .select("draw", "row.*"))


# --- imputing values inside bracket labels ------------------------------------

def impute_age(label: Column, u: Column, u2: Column, plus_mean: float = 10.0,
               bad_label_range: tuple[int, int] | None = None) -> Column:
    """A whole age drawn inside an age label.

    ``a-b`` is uniform a..b; ``n+`` is n plus whole years of mean ``plus_mean``;
    ``<n`` is uniform 0..n-1; a plain number is itself.  A label that cannot be
    read gives null, or a uniform in ``bad_label_range``.

    The years above ``n`` are an exponential draw without its fraction.  Its own
    mean is a little higher, so that what is left has the mean asked for.
    """
    val = age_inside(*age_label_bounds(label), u, u2, plus_mean)
    if bad_label_range is not None:
        val = F.coalesce(val, uniform_int(u, bad_label_range[0], bad_label_range[1]))
    return val.cast("int")


def age_inside(lo: Column, hi: Column, u: Column, u2: Column, plus_mean: float) -> Column:
    """``impute_age`` for bounds that ``age_label_bounds`` has read already."""
    mean = 1 / math.log1p(1 / plus_mean)
    return (F.when(hi == HIGH, lo + dollars(exponential(u2, mean)))
            .otherwise(uniform_int(u, F.greatest(lo, F.lit(0)), hi)))


def impute_amount(label: Column, u: Column, plus_mean: float = 50000.0) -> Column:
    """A whole-dollar amount drawn inside a dollar label.

    ``<x`` is uniform 0..x-1; ``x+`` is x plus a truncated exponential of
    ``plus_mean``; ``a-b`` is uniform a..max(a, b-1).  Bounds are read after
    dropping ``$`` and commas, ``K`` and ``M`` applying to each bound on its own.
    """
    kind, lo, hi = dollar_label_bounds(label)
    lo_l, hi_l = F.floor(lo).cast("long"), F.floor(hi).cast("long")
    return (F.when(kind == "lt", uniform_int(u, F.lit(0), hi_l - 1))
            .when(kind == "plus", lo_l + dollars(exponential(u, plus_mean)))
            .when(kind == "range", uniform_int(u, lo_l, F.greatest(lo_l, hi_l - 1))))


def uniform_between(u: Column, lo, hi) -> Column:
    """Whole dollars from U[lo, hi)."""
    return dollars(uniform_range(u, lo, hi))


__all__ = ["draw_table", "with_pick", "join_small", "weighted_draw", "weighted_sample",
           "impute_age", "impute_amount", "uniform_between", "LOW"]
