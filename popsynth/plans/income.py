"""Income of generated persons: eight sources, then household public assistance.

Person-level stages are column expressions plus broadcast lookups of fitted
tables.  Public assistance needs the household's summed income and size, a
window over ``household_id`` on the member table (partitioned on that key).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from popsynth.codebook import (RETIREMENT_GROUPS, SELF_EMPLOYMENT_BY_GROUP,
                               SELF_EMPLOYMENT_DEFAULT)
from popsynth.functions.draws import bernoulli, dollars, normal, uniform_int
from popsynth.operators.lookup import checked_broadcast
from popsynth.operators.sampling import join_small, uniform_between, weighted_draw
from popsynth.operators.steps import carrying, compiled_apart, unloaded
from popsynth.plans.distributions import Distributions
from popsynth.plans.households import u, with_table_bracket

V = {"state_code": "state_code", "year": "year"}
DERIVED = {"state_code": "state_code", "year": "pums_year", "bls_year": "bls_year"}
INCOME_COLUMNS = ["wage_income", "self_employment_income", "social_security_income",
                  "retirement_income", "interest_income", "dividend_income", "other_income",
                  "public_assistance_income"]
#: What income depends on.
INCOME_INPUTS = ["household_id", "draw_key", "member_idx", "state_code", "year", "bls_year", "relationship", "age",
                 "employment_status", "has_disability", "occupation_code"]
WAGE_CAP = 500_000
SELF_EMPLOYMENT_CAP = 250_000
UNEMPLOYMENT_CAP = 30_000
SOCIAL_SECURITY_CAP = 50_000
RETIREMENT_CAP = 200_000
INVESTMENT_CAP = 100_000
OTHER_INCOME_CAP = 50_000
ASSISTANCE_CAP = 15_000
DEFAULT_WAGE = 45_000


def _present(df: DataFrame, dists: Distributions, name: str, flag: str) -> DataFrame:
    present = dists.present(name)
    if present is None:
        return df.withColumn(flag, F.lit(False))
    keys = list(dists.vintage_keys(name))
    present = present.withColumn(flag, F.lit(True))
    return df.join(checked_broadcast(present), keys, "left").withColumn(
        flag, F.coalesce(F.col(flag), F.lit(False)))


def _clip(x: Column, lo, hi) -> Column:
    return F.greatest(F.lit(lo), F.least(F.lit(hi), x))


def is_adult() -> Column:
    return F.col("age") >= 18


def major_group(code: Column) -> Column:
    return F.substring(F.translate(code, "-", ""), 1, 2)


# --- wages, unemployment ---------------------------------------------------

def age_multiplier(age: Column) -> Column:
    """Default wage multiplier by age."""
    return (F.when(age < 25, F.lit(.60)).when(age < 35, F.lit(.85)).when(age < 45, F.lit(1.00))
            .when(age < 55, F.lit(1.10)).when(age < 65, F.lit(1.05)).otherwise(F.lit(.90)))


def assign_wages(people: DataFrame, dists: Distributions) -> DataFrame:
    """``wage_income`` for employed adults from their occupation's percentiles."""
    wages = dists.get("bls_occupation_wages")
    p = _present(people, dists, "age_income_adjustments", "_has_age_adjustment_table")
    p = _present(p, dists, "bls_occupation_wages", "_has_wage_table")
    pct_cols = ["p10_annual_wage", "p25_annual_wage", "median_annual_wage", "p75_annual_wage",
                "p90_annual_wage"]
    wkey = {"state_code": "state_code", "bls_year": "year"}
    if wages is not None:
        exact = wages.select("state_code", "year", F.col("soc_code").alias("_code"),
                             F.struct(*pct_cols).alias("_exact"))
        exact = exact.groupBy("state_code", "year", "_code").agg(F.first("_exact").alias("_exact"))
        p = join_small(p, exact, {**wkey, "occupation_code": "_code"})
        grp = wages.withColumn("_grp", major_group(F.col("soc_code"))).groupBy(
            "state_code", "year", "_grp").agg(
            F.max_by(F.struct(*pct_cols), F.struct("employment_count", F.col("soc_code")))
            .alias("_group_row"))
        p = p.withColumn("_pgrp", major_group(F.col("occupation_code")))
        p = join_small(p, grp, {**wkey, "_pgrp": "_grp"})
        row = F.coalesce(F.col("_exact"), F.col("_group_row"))
    else:
        row = F.lit(None)
        p = p.withColumn("_exact", F.lit(None))
    uw = u("wage_pick")
    chosen = (F.when(uw < .1, row["p10_annual_wage"]).when(uw < .3, row["p25_annual_wage"])
              .when(uw < .7, row["median_annual_wage"]).when(uw < .9, row["p75_annual_wage"])
              .otherwise(row["p90_annual_wage"])) if wages is not None else F.lit(None)
    base = F.when(chosen.isNull() | (chosen <= 0), F.lit(DEFAULT_WAGE)).otherwise(chosen)
    mult = F.when(F.col("_has_age_adjustment_table"), F.lit(1.0)).otherwise(age_multiplier(F.col("age")))
    us = u("wage_senior")
    senior = F.when(F.col("age") >= 65, F.when(us < .55, F.lit(.5)).when(us < .90, F.lit(1.0))
                    .otherwise(F.lit(1.1))).otherwise(F.lit(1.0))
    with_table = dollars(base.cast("double") * mult * senior)
    no_table = dollars(F.lit(float(DEFAULT_WAGE)) * mult)
    wage = F.when(F.col("_has_wage_table") & F.col("occupation_code").isNotNull(), with_table) \
        .otherwise(no_table)
    employed = (F.col("employment_status") == "employed") & is_adult()
    drop = ["_has_age_adjustment_table", "_has_wage_table", "_exact", "_group_row", "_pgrp"]
    return p.withColumn("wage_income", F.when(employed, F.least(wage, F.lit(WAGE_CAP)))
                        .otherwise(F.lit(0)).cast("long")).drop(*[c for c in drop if c in p.columns])


def assign_unemployment(people: DataFrame) -> DataFrame:
    """Unemployment benefits for unemployed adults, stored in ``wage_income``."""
    unemployed = (F.col("employment_status") == "unemployed") & is_adult()
    weekly = F.lit(250.0) + u("ui_weekly") * F.lit(400.0)
    weeks = uniform_int(u("ui_weeks"), 10, 26)
    amount = F.least(dollars(weekly * weeks), F.lit(UNEMPLOYMENT_CAP))
    benefit = F.when(bernoulli(u("ui_paid"), 0.40), amount).otherwise(F.lit(0))
    return people.withColumn("wage_income", F.when(unemployed, benefit)
                             .otherwise(F.col("wage_income")).cast("long"))


# --- self-employment ---------------------------------------------------------

def assign_self_employment(people: DataFrame) -> DataFrame:
    """Self-employment income for some employed adults, chance by major group."""
    m = F.create_map(*[F.lit(x) for kv in SELF_EMPLOYMENT_BY_GROUP.items() for x in kv])
    prob = F.coalesce(F.try_element_at(m, F.substring(F.col("occupation_code"), 1, 2)),
                      F.lit(SELF_EMPLOYMENT_DEFAULT))
    wage = F.col("wage_income")
    amount = F.when(wage > 0, dollars(wage * (F.lit(.2) + u("se_share") * F.lit(.6)))) \
        .otherwise(uniform_between(u("se_amount"), 20000, 100000))
    employed = (F.col("employment_status") == "employed") & is_adult()
    se = F.when(employed & bernoulli(u("se_has"), prob),
                F.least(amount, F.lit(SELF_EMPLOYMENT_CAP))).otherwise(F.lit(0))
    return people.withColumn("self_employment_income", se.cast("long"))


# --- Social Security, retirement ---------------------------------------------

def _bracket_mean(df: DataFrame, dists: Distributions, name: str, out: str) -> DataFrame:
    """``out`` = mean_amount of the table's first bracket holding the age."""
    t = dists.get(name)
    df = with_table_bracket(df, t, V, "age_bracket", F.col("age"), "_bk", "_bkarr")
    if t is None:
        return df.withColumn(out, F.lit(None).cast("double")).drop("_bk")
    means = t.groupBy("state_code", "year", "age_bracket").agg(F.first("mean_amount").alias(out))
    return join_small(df, means, {**V, "_bk": "age_bracket"}).drop("_bk")


def assign_social_security(people: DataFrame, dists: Distributions) -> DataFrame:
    """Social Security for people 62+ or disabled, from the bracket's mean."""
    p = _present(people, dists, "social_security", "_has_social_security_table")
    p = _bracket_mean(p, dists, "social_security", "_ss_mean")
    age, dis = F.col("age"), F.coalesce(F.col("has_disability"), F.lit(False))
    drawn = F.greatest(F.lit(0.0), normal(u("ss_a"), u("ss_b"), F.col("_ss_mean"), 0.20))
    drawn = F.when(dis & (age < 62), drawn * 0.7).otherwise(drawn)
    with_table = F.when(F.col("_ss_mean").isNull(), F.lit(0)) \
        .otherwise(F.least(dollars(drawn), F.lit(SOCIAL_SECURITY_CAP)))
    no_table = (F.when(dis, uniform_between(u("ss_u"), 12000, 24000))
                .when(age >= 67, uniform_between(u("ss_u"), 18000, 36000))
                .otherwise(uniform_between(u("ss_u"), 12000, 28000)))
    amount = F.when((age >= 62) | dis, F.when(F.col("_has_social_security_table"), with_table).otherwise(no_table)) \
        .otherwise(F.lit(0))
    return p.withColumn("social_security_income", amount.cast("long")).drop("_has_social_security_table", "_ss_mean")


def assign_retirement(people: DataFrame, dists: Distributions) -> DataFrame:
    """Retirement income for some adults 55+, likelier with age and in some groups."""
    p = _present(people, dists, "retirement_income", "_has_retirement_table")
    p = _bracket_mean(p, dists, "retirement_income", "_ret_mean")
    age = F.col("age")
    prob = F.least(F.lit(.8), F.lit(.10) + F.lit(.04) * (age - 55))
    prob = prob + F.when(F.substring(F.col("occupation_code"), 1, 2).isin(*RETIREMENT_GROUPS),
                         F.lit(.15)).otherwise(F.lit(0.0))
    drawn = _clip(normal(u("ret_a"), u("ret_b"), F.col("_ret_mean"), 0.25), 0.0,
                  float(RETIREMENT_CAP))
    with_table = F.when(F.col("_ret_mean").isNull(), uniform_between(u("ret_u"), 10000, 40000)) \
        .otherwise(dollars(drawn))
    no_table = F.when(age >= 70, uniform_between(u("ret_u"), 15000, 60000)) \
        .otherwise(uniform_between(u("ret_u"), 5000, 40000))
    amount = F.when((age >= 55) & bernoulli(u("ret_has"), prob),
                    F.when(F.col("_has_retirement_table"), with_table).otherwise(no_table)).otherwise(F.lit(0))
    return p.withColumn("retirement_income", amount.cast("long")).drop("_has_retirement_table", "_ret_mean")


# --- investment ------------------------------------------------------------------

def assign_investment(people: DataFrame, dists: Distributions) -> DataFrame:
    """Interest and dividend income, likelier with age and current income."""
    investment_table = dists.get("interest_and_dividend_income")
    p = _present(people, dists, "interest_and_dividend_income", "_has_investment_table")
    if investment_table is not None:
        p = weighted_draw(p, investment_table, V, ["income_bracket"], "weight", u("inv_bracket"),
                          {"income_bracket": "_inv_label"}, "_invcdf")
    else:
        p = p.withColumn("_inv_label", F.lit(None).cast("string"))
    age = F.col("age")
    current = (F.col("wage_income") + F.col("self_employment_income")
               + F.col("social_security_income") + F.col("retirement_income"))
    prob = (F.lit(.10) + F.when(age >= 45, .10).otherwise(0.0) + F.when(age >= 55, .10).otherwise(0.0)
            + F.when(age >= 65, .15).otherwise(0.0) + F.when(current > 50000, .10).otherwise(0.0)
            + F.when(current > 100000, .15).otherwise(0.0)
            + F.when(current > 150000, .15).otherwise(0.0))
    prob = F.least(F.lit(.8), prob)
    total_with = F.when(F.col("_inv_label") == "$1-500", F.lit(1.0) + u("inv_amt") * F.lit(499.0)) \
        .otherwise(F.lit(1000.0) + u("inv_amt") * F.lit(9000.0))
    share = F.lit(.3) + u("inv_share") * F.lit(.2)
    cap = F.lit(INVESTMENT_CAP)
    interest_with = F.least(dollars(total_with * share), cap)
    dividend_with = F.least(dollars(total_with * (F.lit(1.0) - share)), cap)
    ua, ub = u("inv_i"), u("inv_d")
    interest_without = (F.when(current > 100000, uniform_between(ua, 2000, 15000))
                        .when(current > 50000, uniform_between(ua, 500, 5000))
                        .otherwise(uniform_between(ua, 100, 2000)))
    dividend_without = (F.when(current > 100000, uniform_between(ub, 2000, 20000))
                        .when(current > 50000, uniform_between(ub, 500, 8000))
                        .otherwise(uniform_between(ub, 100, 3000)))
    gets = is_adult() & bernoulli(u("inv_has"), prob)
    use_table = F.col("_has_investment_table") & F.col("_inv_label").isNotNull()
    interest = F.when(gets, F.when(use_table, interest_with).otherwise(interest_without))
    dividend = F.when(gets, F.when(use_table, dividend_with).otherwise(dividend_without))
    return p.withColumns({
        "interest_income": F.coalesce(interest, F.lit(0)).cast("long"),
        "dividend_income": F.coalesce(dividend, F.lit(0)).cast("long"),
    }).drop("_has_investment_table", "_inv_label")


# --- other income ----------------------------------------------------------------

def assign_other_income(people: DataFrame, dists: Distributions) -> DataFrame:
    """About 8% of adults get other income from the fitted table's first row."""
    other_income_table = dists.get("other_income_by_employment_status")
    if other_income_table is not None:
        from popsynth.functions.bins import bracket_ordinal
        from popsynth.codebook import BINS
        first = other_income_table.groupBy("state_code", "year").agg(F.min_by(
            "mean_amount", F.struct("employment_status",
                                    bracket_ordinal("income_bracket",
                                                    BINS["other_income_amount"][1])))
            .alias("_oi_mean"))
        p = join_small(people, first, V)
        p = _present(p, dists, "other_income_by_employment_status", "_has_other_income_table")
    else:
        p = people.withColumns({"_oi_mean": F.lit(None).cast("double"),
                                "_has_other_income_table": F.lit(False)})
    drawn = dollars(_clip(normal(u("oi_a"), u("oi_b"), F.col("_oi_mean"), 0.30), 0.0,
                          float(OTHER_INCOME_CAP)))
    amount = F.when(F.col("_has_other_income_table") & F.col("_oi_mean").isNotNull(), drawn) \
        .otherwise(uniform_between(u("oi_u"), 1000, 10000))
    value = F.when(is_adult() & bernoulli(u("oi_has"), 0.08), amount).otherwise(F.lit(0))
    return p.withColumn("other_income", value.cast("long")).drop("_oi_mean", "_has_other_income_table")


# --- teen wages ------------------------------------------------------------------

def assign_teen_wages(people: DataFrame) -> DataFrame:
    """Employed children aged 16-17 earn U[5,000, 15,000); other children 0."""
    child = ~is_adult()
    teen = child & (F.col("employment_status") == "employed") & F.col("age").between(16, 17)
    wage = F.when(teen, uniform_between(u("teen_wage"), 5000, 15000)).otherwise(F.lit(0))
    return people.withColumn("wage_income", F.when(child, wage).otherwise(F.col("wage_income"))
                             .cast("long"))


def zero_child_income(people: DataFrame) -> DataFrame:
    """Children get no adult income sources."""
    child = ~is_adult()
    cols = ["self_employment_income", "social_security_income", "retirement_income",
            "interest_income", "dividend_income", "other_income"]
    return people.withColumns({c: F.when(child, F.lit(0)).otherwise(F.col(c)).cast("long")
                               for c in cols})


# --- public assistance -------------------------------------------------------------

def poverty_line(size: Column) -> Column:
    return F.lit(14580) + F.lit(5140) * (size - 1)


def assign_public_assistance(people: DataFrame, dists: Distributions) -> DataFrame:
    """Households under 1.5x the poverty line get assistance, paid to the householder."""
    w = Window.partitionBy("household_id")
    before = sum((F.coalesce(F.col(c), F.lit(0)) for c in INCOME_COLUMNS[:-1]), F.lit(0))
    p = people.withColumns({"_hh_income": F.sum(before).over(w),
                            "_hh_size": F.count(F.lit(1)).over(w)})
    assistance_table = dists.get("public_assistance_income")
    p = _present(p, dists, "public_assistance_income", "_has_assistance_table")
    if assistance_table is not None:
        p = weighted_draw(p, assistance_table, V, ["mean_amount"], "weighted_count", u("pa_bracket", None),
                          {"mean_amount": "_pa_mean"}, "_pacdf", order=["income_bracket"])
    else:
        p = p.withColumn("_pa_mean", F.lit(None).cast("double"))
    line = poverty_line(F.col("_hh_size"))
    eligible = F.col("_hh_income") < F.lit(1.5) * line
    drawn = dollars(_clip(normal(u("pa_a", None), u("pa_b", None), F.col("_pa_mean"), 0.20), 0.0,
                          float(ASSISTANCE_CAP)))
    no_table = F.when(F.col("_hh_income") < line, uniform_between(u("pa_u", None), 3000, 8000)) \
        .otherwise(uniform_between(u("pa_u", None), 1000, 4000))
    amount = F.when(F.col("_has_assistance_table") & F.col("_pa_mean").isNotNull(), drawn).otherwise(no_table)
    is_head = F.col("relationship") == "householder"
    value = F.when(eligible & is_head, amount).otherwise(F.lit(0))
    return p.withColumn("public_assistance_income", value.cast("long")).drop(
        "_hh_income", "_hh_size", "_has_assistance_table", "_pa_mean")


def build_income(members: DataFrame, dists: Distributions,
                 stages: dict | None = None) -> DataFrame:
    """Every income stage in order over all members."""
    rec = stages if stages is not None else {}
    m = carrying(assign_wages(members, dists), [*INCOME_INPUTS, "wage_income"])
    m = rec.setdefault("wages", compiled_apart(m))
    m = rec.setdefault("unemployment", compiled_apart(assign_unemployment(m)))
    m = rec.setdefault("self_employment", compiled_apart(assign_self_employment(m)))
    m = rec.setdefault("social_security", compiled_apart(assign_social_security(m, dists)))
    m = rec.setdefault("retirement", compiled_apart(assign_retirement(m, dists)))
    m = rec.setdefault("investment", compiled_apart(assign_investment(m, dists)))
    m = rec.setdefault("other_income", compiled_apart(assign_other_income(m, dists)))
    m = zero_child_income(m)
    m = rec.setdefault("teen_wages", compiled_apart(assign_teen_wages(m)))
    m = compiled_apart(assign_public_assistance(m, dists))
    return rec.setdefault("public_assistance", unloaded(m, members.columns))
