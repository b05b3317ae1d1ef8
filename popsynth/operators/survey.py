"""Weighted survey kernels, generic over column names.

All of them are partial/final aggregates.  Shares and centres are computed on
already aggregated rows (one per group and value), so the windows they use
hold at most the distinct values of a group, never its raw rows: a group
that holds a third of all rows still costs only its distinct values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from popsynth.codebook import REGIONS, STATE_BATCHES
from popsynth.codebook import COUNTED_ROLES
from popsynth.functions.stats import share_pct
from popsynth.schemas import UNIT_KEY


def _not_null(cols) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols], F.lit(True))


def weighted_share(df: DataFrame, by: list[str], outcome: list[str], weight: str,
                   out: str = "weight", pct: str = "percentage") -> DataFrame:
    """Weighted frequency of ``outcome`` within ``by``, with its percentage.

    Rows with a null in any key are dropped before totals are taken.
    ``percentage`` is rint(out / total * 100 * 100) / 100, null for a zero total.
    """
    keys = by + outcome
    agg = (df.where(_not_null(keys))
           .groupBy(*keys).agg(F.sum(weight).alias(out)))
    total = F.sum(out).over(Window.partitionBy(*by)) if by else F.sum(out).over(Window.partitionBy())
    return agg.withColumn(pct, share_pct(F.col(out), total))


def _median_from_counts(keys, value: str, n: str) -> tuple[Column, Column]:
    """(lower middle, upper middle) value expressions over running counts."""
    lo_rank = F.floor((F.col("_tot") + 1) / 2)
    hi_rank = F.floor(F.col("_tot") / 2) + 1
    lo = F.min(F.when(F.col("_cum") >= lo_rank, F.col(value)))
    hi = F.min(F.when(F.col("_cum") >= hi_rank, F.col(value)))
    return lo, hi


def with_running_counts(vc: DataFrame, keys: list[str], value: str, n: str) -> DataFrame:
    """Add the running and total ``n`` per group, in ascending ``value`` order."""
    run = Window.partitionBy(*keys).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (vc.withColumn("_cum", F.sum(n).over(run))
            .withColumn("_tot", F.sum(n).over(Window.partitionBy(*keys))))


def amount_summary(df: DataFrame, keys: list[str], amount: str, weight: str,
                   weighted_mean: bool = True, mean: str = "mean_amount",
                   median: str = "median_amount", out_weight: str = "weight",
                   row_count: str | None = None) -> DataFrame:
    """Per group: mean of ``amount`` (weighted or not), exact unweighted median
    (mean of the two middle values for an even count) and the weight sum.

    Works from one row per (group, amount): the exchange carries distinct
    amounts, and the running-count window holds one group's distinct amounts.
    """
    df = df.where(_not_null(keys + [amount]))
    if weighted_mean:
        xw = F.col(amount) * F.col(weight)
    else:
        xw = F.col(amount)
    vc = df.groupBy(*keys, amount).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(weight).alias("_w"), F.sum(xw).alias("_xw"))
    vc = with_running_counts(vc, keys, amount, "_n")
    lo, hi = _median_from_counts(keys, amount, "_n")
    denom = F.sum("_w") if weighted_mean else F.sum("_n")
    aggs = [
        F.try_divide(F.sum("_xw").cast("double"),
                     F.nullif(denom.cast("double"), F.lit(0.0))).alias(mean),
        ((lo.cast("double") + hi.cast("double")) / F.lit(2.0)).alias(median),
        F.sum("_w").alias(out_weight),
    ]
    if row_count:
        aggs.append(F.sum("_n").alias(row_count))
    return vc.groupBy(*keys).agg(*aggs)


def exact_median(df: DataFrame, keys: list[str], value: str, out: str = "median") -> DataFrame:
    """Plain unweighted median per group, from value counts."""
    vc = df.where(_not_null(keys + [value])).groupBy(*keys, value).agg(
        F.count(F.lit(1)).alias("_n"))
    vc = with_running_counts(vc, keys, value, "_n")
    lo, hi = _median_from_counts(keys, value, "_n")
    return vc.groupBy(*keys).agg(
        ((lo.cast("double") + hi.cast("double")) / F.lit(2.0)).alias(out))


def weighted_median(df: DataFrame, keys: list[str], value: str, weight: str,
                    out: str = "median", out_weight: str = "weight") -> DataFrame:
    """Smallest value whose running weight, in ascending value order, reaches
    half the group's weight; also the group's weight sum."""
    vw = df.where(_not_null(keys + [value])).groupBy(*keys, value).agg(
        F.sum(weight).alias("_w"))
    vw = with_running_counts(vw, keys, value, "_w")
    reached = (F.col("_cum") * 2) >= F.col("_tot")
    return vw.groupBy(*keys).agg(
        F.min(F.when(reached, F.col(value))).alias(out), F.sum("_w").alias(out_weight))


def weighted_rate(df: DataFrame, keys: list[str], flag: Column, weight: str,
                  rate: str = "rate", total: str = "total_weighted") -> DataFrame:
    """Weighted percentage of rows with ``flag`` per group (2 decimals)."""
    hit = F.when(F.coalesce(flag, F.lit(False)), F.col(weight)).otherwise(F.lit(0))
    agg = df.where(_not_null(keys)).groupBy(*keys).agg(
        F.sum(hit).alias("_hit"), F.sum(weight).alias(total))
    return agg.withColumn(rate, share_pct(F.col("_hit"), F.col(total))).drop("_hit")


def role_count_columns(roles=COUNTED_ROLES, role_col: str = "RELSHIPP") -> list[Column]:
    """count_if(role = NN) for each listed role, named role_NN."""
    return [F.count_if(F.col(role_col) == r).alias(f"role_{r}") for r in roles]


def person_role_counts(persons: DataFrame, roles=COUNTED_ROLES, extra=()) -> DataFrame:
    """One row per unit that has persons: its role counts (and ``extra`` aggs)."""
    return persons.groupBy(*UNIT_KEY).agg(*role_count_columns(roles), *extra)


def relationship_counts(housing: DataFrame, persons: DataFrame,
                        roles=COUNTED_ROLES) -> DataFrame:
    """Per housing unit, the count of persons in each role.

    A left join: a unit without person rows keeps null counts, which is how
    the classifier tells "no persons" from "no person in that role".
    Both sides are hash-partitioned on the unit key by landing, so the
    aggregate and the join share one exchange per side.
    """
    counts = person_role_counts(persons, roles)
    return housing.select(*UNIT_KEY, "WGTP", "HHT", "NOC", "NP").join(
        counts, UNIT_KEY, "left")


def household_pattern(hht: Column | None = None, noc: Column | None = None) -> Column:
    """First-match pattern rule over HHT, NOC and role counts.

    Null HHT, NOC or counts make their tests false, so such units fall
    through to the residual class ``single_adult``.
    """
    hht = F.col("HHT") if hht is None else hht
    noc = F.col("NOC") if noc is None else noc

    def t(c: Column) -> Column:
        return F.coalesce(c, F.lit(False))

    married = t(hht == 1)
    return (F.when(married & t(noc == 0), F.lit("married_couple_no_children"))
            .when(married & t(noc > 0) & t(F.col("role_24") == 0),
                  F.lit("married_couple_with_children"))
            .when(married & t(F.col("role_24") > 0), F.lit("blended_family"))
            .when(t(hht.isin(2, 3)) & t(noc > 0), F.lit("single_parent"))
            .when(t(F.col("role_27") > 0) | t(F.col("role_26") > 0), F.lit("multigenerational"))
            .when(t(F.col("role_33") > 0), F.lit("unmarried_partners"))
            .otherwise(F.lit("single_adult")))


def classify_households(housing: DataFrame, persons: DataFrame, keep=()) -> DataFrame:
    """Every housing unit with its weight, household pattern and the ``keep`` columns."""
    counts = person_role_counts(persons, (24, 26, 27, 33))
    return (housing.select(*UNIT_KEY, "WGTP", "HHT", "NOC", *keep)
            .join(counts, UNIT_KEY, "left")
            .select(*UNIT_KEY, "WGTP", household_pattern().alias("pattern"), *keep))


def reconcile(housing: DataFrame, persons: DataFrame) -> DataFrame:
    """Per vintage, counts of housing and person rows that do not fit together.

    Persons are first summed up per unit, so the join has one row per unit on
    either side.
    """
    unit = ["SERIALNO", "state_code", "year"]
    role = F.col("RELSHIPP")
    people = persons.groupBy(*unit).agg(
        F.count("*").alias("members"), F.count_if(role.isin(20, 37, 38)).alias("heads"),
        F.count_if(role.isin(22, 23, 24) & (F.col("AGEP") < 18)).alias("children"))
    both = housing.select(*unit, "NP", "NOC", F.lit(True).alias("housed")).join(people, unit, "full")
    housed, members = F.col("housed").isNotNull(), F.coalesce("members", F.lit(0))
    return both.groupBy("state_code", "year").agg(
        F.count("housed").alias("units"), F.sum(members).alias("persons"),
        F.sum(F.when(housed, 0).otherwise(members)).alias("orphan_persons"),
        F.count_if(housed & ~F.col("NP").eqNullSafe(members)).alias("size_mismatches"),
        F.count_if(housed & (members > 0) & (F.col("heads") == 0)).alias("no_householder"),
        F.count_if(housed & (F.col("NOC") != F.coalesce("children", F.lit(0)))).alias("child_mismatches"))


def area_profiles(housing: DataFrame) -> DataFrame:
    """Households, owner share and median income per area and year.

    Rows are summed per state, year and income before they are counted into
    each of their areas.
    """
    areas = [(kind, name, state) for kind, lists in (("region", REGIONS), ("batch", STATE_BATCHES))
             for name, states in lists.items() for state in states.split()]
    places = F.broadcast(housing.sparkSession.createDataFrame(
        areas, "area_type string, area string, state_code string"))
    keys = ["area_type", "area", "year"]
    owned = F.when(F.col("TEN").isin(1, 2), F.col("WGTP")).otherwise(0)
    summed = (housing.groupBy("state_code", "year", "HINCP")
              .agg(F.sum("WGTP").alias("weight"), F.sum(owned).alias("owned")).join(places, "state_code"))
    middle = weighted_median(summed, keys, "HINCP", "weight", "median_income", "_known")
    share = F.try_divide(100.0 * F.sum("owned"), F.sum("weight"))
    return (summed.groupBy(*keys).agg(F.sum("weight").alias("households"), share.alias("owner_share"))
            .join(middle, keys, "left").select(*keys, "households", "owner_share", "median_income"))
