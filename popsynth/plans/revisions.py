"""How late rows revised the household patterns of a vintage, month by month.

A unit's pattern can change only in a month in which one of its own rows
landed.  So each unit gives a few dated changes of weight between patterns, and
the table as of any month is the running sum of these changes.  No month's
table is fitted anew from the raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from popsynth.functions.stats import round2, share_pct
from popsynth.operators.survey import household_pattern
from popsynth.schemas import UNIT_KEY

VINTAGE = ["state_code", "year"]
ROLES = (24, 26, 27, 33)
MICROS_PER_DAY = 86_400_000_000


def landing_month(received_at: Column) -> Column:
    """First day of the stored month, whatever the session's time zone is."""
    days = F.floor(F.unix_micros(received_at) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.trunc(F.date_from_unix_date(days), "month")


def _unit_months(housing: DataFrame, persons: DataFrame) -> DataFrame:
    """One row per unit and month in which rows of it landed.

    Role counts are null where only the housing row landed, and the housing
    columns are null where only persons did.
    """
    month = landing_month(F.col("received_at")).alias("month")
    units = housing.select(*UNIT_KEY, month, "WGTP", "HHT", "NOC",
                           *(F.lit(None).cast("int").alias(f"role_{r}") for r in ROLES))
    people = persons.select(*UNIT_KEY, month, F.lit(None).cast("bigint").alias("WGTP"),
                            *(F.lit(None).cast("int").alias(c) for c in ("HHT", "NOC")),
                            *(F.when(F.col("RELSHIPP") == r, 1).otherwise(0).alias(f"role_{r}")
                              for r in ROLES))
    return units.unionByName(people).groupBy(*UNIT_KEY, "month").agg(
        *(F.max(c).alias(c) for c in ("WGTP", "HHT", "NOC")),
        *(F.sum(f"role_{r}").alias(f"role_{r}") for r in ROLES))


def _pattern_changes(unit_months: DataFrame) -> DataFrame:
    """(vintage, month, pattern, weight, units): what each month adds or takes away."""
    unit = Window.partitionBy(*UNIT_KEY).orderBy("month")
    so_far = unit.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = unit_months.select(
        *UNIT_KEY, "month", *(F.max(c).over(so_far).alias(c) for c in ("WGTP", "HHT", "NOC")),
        *(F.sum(f"role_{r}").over(so_far).alias(f"role_{r}") for r in ROLES))
    # Without its housing row, a unit has no weight yet and is in no pattern.
    now = F.when(F.col("WGTP").isNotNull(), household_pattern())
    steps = known.withColumn("now", now).withColumn("before", F.lag("now").over(unit))
    moves = F.array(F.struct(F.col("now").alias("pattern"), F.lit(1).alias("sign")),
                    F.struct(F.col("before").alias("pattern"), F.lit(-1).alias("sign")))
    return (steps.where(~F.col("now").eqNullSafe(F.col("before")))
            .select(*VINTAGE, "month", "WGTP", F.explode(moves).alias("move"))
            .where("move.pattern IS NOT NULL")
            .groupBy(*VINTAGE, "month", "move.pattern")
            .agg(F.sum(F.col("WGTP") * F.col("move.sign")).alias("weight"),
                 F.sum("move.sign").alias("units")))


def pattern_revisions(housing: DataFrame, persons: DataFrame) -> DataFrame:
    """Per vintage and landing month, the pattern shares as they were known then.

    A month counts if any row of the vintage landed in it.  ``change`` is the
    difference from the vintage's previous such month, null if the pattern did
    not occur in either.
    """
    unit_months = _unit_months(housing, persons)
    changes = _pattern_changes(unit_months)
    months = unit_months.select(*VINTAGE, "month").distinct()
    cells = months.join(changes.select(*VINTAGE, "pattern").distinct(), VINTAGE)
    line = Window.partitionBy(*VINTAGE, "pattern").orderBy("month")
    so_far = line.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = (cells.join(changes, [*VINTAGE, "month", "pattern"], "left")
            .withColumns({c: F.sum(F.coalesce(c, F.lit(0))).over(so_far) for c in ("weight", "units")}))
    total = F.sum("weight").over(Window.partitionBy(*VINTAGE, "month"))
    shares = held.withColumn("percentage", F.when(F.col("units") > 0, share_pct(F.col("weight"), total)))
    return (shares.withColumn("change", round2(F.col("percentage") - F.lag("percentage").over(line)))
            .where("units > 0")
            .select(*VINTAGE, F.col("month").alias("as_of_month"), "pattern", "weight", "percentage", "change"))
