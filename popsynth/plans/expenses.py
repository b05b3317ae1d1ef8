"""Expenses and deductions of generated households.

Person-level amounts (student loan interest, educator expenses, IRA
contributions, tuition) are columns of the member table; one aggregate per
household (co-partitioned with the household table) feeds the household
stages: home ownership, property tax, mortgage interest, state tax, medical,
charity, child care, tuition and the deduction totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from popsynth.codebook import BINS, JOINT_TAX_PATTERNS, STATE_TAX_SINGLE
from popsynth.functions.bins import bracket_ordinal
from popsynth.functions.draws import bernoulli, dollars, exponential, normal, uniform_range
from popsynth.operators.lookup import bracket_arrays, checked_broadcast, first_holding
from popsynth.operators.sampling import join_small, uniform_between
from popsynth.operators.steps import carrying, compiled_apart, unloaded
from popsynth.plans.distributions import Distributions
from popsynth.plans.households import u
from popsynth.plans.income import INCOME_COLUMNS

V = {"state_code": "state_code", "year": "year"}
SALT_CAP = 10_000
STUDENT_LOAN_LIMIT = 2_500
CHILD_CARE_CAP = 16_000
IRA_LIMIT, IRA_LIMIT_50 = 6_500, 7_500
#: What the expenses of a household depend on.
EXPENSE_INPUTS = ["household_id", "draw_key", "state_code", "year", "pattern", "total_household_income", "member_count",
                  "householder_age", "has_householder", "any_senior", "any_disabled", "young_children",
                  "any_employed_adult", "student_loan_interest", "educator_expenses", "ira_contributions",
                  "_tuition_sum", "_students"]


def total_income() -> Column:
    return sum((F.coalesce(F.col(c), F.lit(0)) for c in INCOME_COLUMNS), F.lit(0)).cast("long")


# --- person-level: student loans, educator expenses, IRA and tuition costs ---

def assign_student_loan(people: DataFrame) -> DataFrame:
    """Student loan interest for some adults aged 22-50 by education and age."""
    edu, age = F.col("education"), F.col("age")
    prob = (F.when(edu.isin("masters", "doctorate", "professional"), F.lit(.50))
            .when(edu == "bachelors", F.lit(.40))
            .when(edu.isin("some_college", "associates"), F.lit(.25)).otherwise(F.lit(0.0)))
    mean = (F.when(edu.isin("masters", "doctorate", "professional"), F.lit(1800.0))
            .when(edu == "bachelors", F.lit(1400.0)).otherwise(F.lit(800.0)))
    prob = prob * F.when(age > 35, F.lit(.6)).otherwise(F.lit(1.0)) \
        * F.when(age > 45, F.lit(.5)).otherwise(F.lit(1.0))
    amount = F.greatest(F.lit(0), F.least(F.lit(STUDENT_LOAN_LIMIT),
                                          dollars(normal(u("sl_a"), u("sl_b"), mean, 0.3))))
    ok = (age >= 22) & (age <= 50) & bernoulli(u("sl_has"), prob)
    return people.withColumn("student_loan_interest",
                             F.when(ok, amount).otherwise(F.lit(0)).cast("long"))


def assign_educator(people: DataFrame) -> DataFrame:
    """Educator expenses for adults whose occupation code starts with 25."""
    code = F.translate(F.coalesce(F.col("occupation_code"), F.lit("")), "-", "")
    ok = (F.col("age") >= 18) & code.startswith("25") & bernoulli(u("edu_exp_has"), 0.70)
    return people.withColumn("educator_expenses", F.when(
        ok, uniform_between(u("edu_exp"), 150, 300)).otherwise(F.lit(0)).cast("long"))


def assign_ira(people: DataFrame) -> DataFrame:
    """IRA contributions for some employed adults aged 21-70."""
    age, wage = F.col("age"), F.coalesce(F.col("wage_income"), F.lit(0))
    prob = (F.when(wage < 25000, F.lit(.05)).when(wage < 50000, F.lit(.10))
            .when(wage < 100000, F.lit(.18)).otherwise(F.lit(.25)))
    prob = prob * F.when(age.between(35, 55), F.lit(1.3)).otherwise(F.lit(1.0))
    limit = F.when(age >= 50, F.lit(IRA_LIMIT_50)).otherwise(F.lit(IRA_LIMIT))
    amount = F.when(u("ira_full") < 0.30, limit).otherwise(
        dollars(F.lit(500.0) + u("ira_amt") * (limit * F.lit(0.8) - F.lit(500.0))))
    ok = ((F.col("employment_status") == "employed") & (age >= 21) & (age <= 70)
          & (age >= 18) & bernoulli(u("ira_has"), prob))
    return people.withColumn("ira_contributions",
                             F.when(ok, amount).otherwise(F.lit(0)).cast("long"))


def tuition_cost() -> Column:
    """A member's tuition if a student: undergraduates 18-24, graduates 25-35."""
    age, edu = F.col("age"), F.col("education")
    undergrad = age.between(18, 24) & edu.isin("some_college", "associates", "bachelors")
    graduate = (~age.between(18, 24)) & age.between(22, 35) & \
        edu.isin("masters", "doctorate", "professional")
    under_cost = F.when(u("tuition_kind") < 0.4, uniform_between(u("tuition"), 3000, 5000)) \
        .otherwise(uniform_between(u("tuition"), 8000, 15000))
    return (F.when(undergrad, under_cost)
            .when(graduate, uniform_between(u("tuition"), 10000, 30000))).cast("long")


def person_expenses(members: DataFrame) -> DataFrame:
    """Per-person deductions (adults only) and total income."""
    m = members.withColumn("total_income", total_income())
    m = assign_student_loan(m)
    m = assign_educator(m)
    m = assign_ira(m)
    adult = F.col("age") >= 18
    return m.withColumns({c: F.when(adult, F.col(c)).otherwise(F.lit(0)).cast("long")
                          for c in ["student_loan_interest", "educator_expenses",
                                    "ira_contributions"]})


def household_profile(members: DataFrame) -> DataFrame:
    """Per household: income, size, householder age, flags and deduction sums."""
    is_head = F.col("relationship") == "householder"
    adult = F.col("age") >= 18
    return members.groupBy("household_id").agg(
        F.sum("total_income").cast("long").alias("total_household_income"),
        F.count(F.lit(1)).cast("int").alias("member_count"),
        F.count_if(adult).cast("int").alias("adult_count"),
        F.count_if(~adult).cast("int").alias("child_count"),
        F.bool_or(F.coalesce(F.col("relationship") == "spouse", F.lit(False))).alias("is_married"),
        F.min_by(F.col("age"), F.when(is_head, F.col("member_idx"))).alias("householder_age"),
        F.bool_or(is_head).alias("has_householder"),
        F.bool_or(F.col("age") >= 65).alias("any_senior"),
        F.bool_or(F.coalesce(F.col("has_disability"), F.lit(False))).alias("any_disabled"),
        F.count_if((~adult) & (F.col("age") < 13)).cast("int").alias("young_children"),
        F.bool_or(adult & (F.col("employment_status") == "employed")).alias("any_employed_adult"),
        F.sum("student_loan_interest").cast("long").alias("student_loan_interest"),
        F.sum("educator_expenses").cast("long").alias("educator_expenses"),
        F.sum("ira_contributions").cast("long").alias("ira_contributions"),
        F.sum(tuition_cost()).cast("long").alias("_tuition_sum"),
        F.count(tuition_cost()).alias("_students"),
    )


# --- home ownership --------------------------------------------------------------

def _left_closed_age(age: Column) -> Column:
    return (F.when(age < 25, F.lit("<25")).when(age < 35, F.lit("25-34"))
            .when(age < 45, F.lit("35-44")).when(age < 55, F.lit("45-54"))
            .when(age < 65, F.lit("55-64")).otherwise(F.lit("65+")))


def _left_closed_income(x: Column) -> Column:
    return (F.when(x < 25000, F.lit("<$25K")).when(x < 50000, F.lit("$25-50K"))
            .when(x < 75000, F.lit("$50-75K")).when(x < 100000, F.lit("$75-100K"))
            .when(x < 150000, F.lit("$100-150K")).otherwise(F.lit("$150K+")))


def ownership_slices(tenure_table: DataFrame) -> DataFrame:
    """Per vintage, a map from 'age|income' (``*`` for all) to (owner, total) weight.

    The four slice levels are one GROUPING SETS aggregate of the tenure table.
    """
    owner = F.when(F.col("tenure").isin("owner_with_mortgage", "owner_free_clear"),
                   F.col("weighted_count")).otherwise(F.lit(0))
    t = tenure_table.withColumn("_owner", owner)
    g = t.groupingSets(
        [["state_code", "year", "age_bracket", "income_bracket"],
         ["state_code", "year", "income_bracket"],
         ["state_code", "year", "age_bracket"],
         ["state_code", "year"]],
        "state_code", "year", "age_bracket", "income_bracket").agg(
        F.sum("_owner").alias("owner_w"), F.sum("weighted_count").alias("total_w"),
        F.grouping_id().alias("_gid"))
    key = F.concat_ws("|", F.when(F.col("_gid").bitwiseAND(2) > 0, F.lit("*"))
                      .otherwise(F.col("age_bracket")),
                      F.when(F.col("_gid").bitwiseAND(1) > 0, F.lit("*"))
                      .otherwise(F.col("income_bracket")))
    g = g.where((F.col("_gid").bitwiseAND(2) > 0) | F.col("age_bracket").isNotNull())
    g = g.where((F.col("_gid").bitwiseAND(1) > 0) | F.col("income_bracket").isNotNull())
    return g.groupBy("state_code", "year").agg(F.map_from_entries(F.collect_list(
        F.struct(key, F.struct("owner_w", "total_w")))).alias("_own_map"))


def assign_homeownership(hh: DataFrame, dists: Distributions) -> DataFrame:
    """``is_owner`` from the first non-empty tenure slice, or fixed rates."""
    age, income = F.col("householder_age"), F.col("total_household_income")
    tenure_table = dists.get("homeownership_rates")
    a, i = _left_closed_age(age), _left_closed_income(income)
    if tenure_table is not None:
        h = join_small(hh, ownership_slices(tenure_table), V)
        m = F.col("_own_map")
        h = h.withColumns({"_own_age": a, "_own_income": i})
        h = h.withColumn("_own_cell", F.coalesce(
            F.element_at(m, F.concat_ws("|", "_own_age", "_own_income")),
            F.element_at(m, F.concat_ws("|", F.lit("*"), "_own_income")),
            F.element_at(m, F.concat_ws("|", "_own_age", F.lit("*"))),
            F.element_at(m, F.lit("*|*"))))
        cell = F.col("_own_cell")
        table_p = F.when(cell["total_w"] > 0, cell["owner_w"] / cell["total_w"])
    else:
        h = hh.withColumn("_own_map", F.lit(None))
        cell, table_p = F.lit(None), F.lit(None)
    base = (F.when(age < 25, F.lit(.25)).when(age < 35, F.lit(.37)).when(age < 45, F.lit(.55))
            .when(age < 55, F.lit(.65)).when(age < 65, F.lit(.70)).otherwise(F.lit(.78)))
    factor = (F.when(income < 25000, F.lit(.6)).when(income < 50000, F.lit(.8))
              .when(income < 100000, F.lit(1.0)).when(income < 150000, F.lit(1.1))
              .otherwise(F.lit(1.15)))
    hi = F.when(F.col("state_code") == "HI", F.lit(.91)).otherwise(F.lit(1.0))
    est = F.least(F.lit(.90), base * factor * hi)
    prob = F.when(F.col("_own_map").isNotNull() & cell.isNotNull(),
                  F.coalesce(table_p, F.lit(0.0))).otherwise(est) if tenure_table is not None else est
    owner = F.coalesce(F.col("has_householder"), F.lit(False)) & bernoulli(u("owner", None), prob)
    return h.withColumn("is_owner", owner).drop("_own_map", "_own_age", "_own_income", "_own_cell")


# --- property tax and mortgage interest -------------------------------------

def _income_bracket_mean(hh: DataFrame, table: DataFrame | None, out: str) -> DataFrame:
    """``out`` = mean_amount of the table's bracket for the household income
    (first present label holding it, else the last present label)."""
    if table is None:
        return hh.withColumn(out, F.lit(None).cast("double"))
    labels = BINS["housing_income"][1]
    arrays = bracket_arrays(table, ["state_code", "year"], "income_bracket",
                            bracket_ordinal("income_bracket", labels), bounds="dollar")
    arrays = arrays.withColumnRenamed("brackets", f"{out}_arr")
    h = join_small(hh, arrays, V)
    h = h.withColumn(f"{out}_label", first_holding(
        F.col(f"{out}_arr"), F.col("total_household_income").cast("double"), fallback_last=True))
    means = table.select("state_code", "year", F.col("income_bracket").alias(f"{out}_label"),
                         F.col("mean_amount").alias(out))
    return join_small(h, means, {**V, f"{out}_label": f"{out}_label"}).drop(
        f"{out}_arr", f"{out}_label")


def assign_property_tax(hh: DataFrame, dists: Distributions) -> DataFrame:
    """``property_taxes`` for owners from the bracket mean, or fixed ranges."""
    tax_table = dists.get("property_taxes")
    h = _income_bracket_mean(hh, tax_table, "_pt_mean")
    income = F.col("total_household_income")
    with_table = F.when(F.col("_pt_mean").isNull(), uniform_between(u("pt_u", None), 2000, 5000)) \
        .otherwise(F.greatest(F.lit(500), dollars(normal(u("pt_a", None), u("pt_b", None),
                                                         F.col("_pt_mean"), 0.25))))
    uu = u("pt_u", None)
    no_table = (F.when(income < 50000, uniform_between(uu, 1000, 2500))
                .when(income < 100000, uniform_between(uu, 2000, 4500))
                .when(income < 200000, uniform_between(uu, 3500, 7000))
                .otherwise(uniform_between(uu, 5000, 12000)))
    amount = with_table if tax_table is not None else no_table
    if tax_table is not None:
        h = _present_flag(h, dists, "property_taxes", "_has_tax_table")
        amount = F.when(F.col("_has_tax_table"), with_table).otherwise(no_table)
    out = F.when(F.col("is_owner"), amount).otherwise(F.lit(0)).cast("long")
    return h.withColumn("property_taxes", out).drop("_pt_mean", "_has_tax_table")


def assign_mortgage_interest(hh: DataFrame, dists: Distributions) -> DataFrame:
    """``mortgage_interest`` for owners, fewer among householders 65+."""
    mortgage_table = dists.get("mortgage_interest")
    h = _income_bracket_mean(hh, mortgage_table, "_mi_mean")
    income = F.col("total_household_income")
    uu = u("mi_u", None)
    with_table = F.when(F.col("_mi_mean").isNull(), uniform_between(uu, 5000, 15000)) \
        .otherwise(F.greatest(F.lit(0), dollars(normal(u("mi_a", None), u("mi_b", None),
                                                       F.col("_mi_mean"), 0.30))))
    no_table = (F.when(income < 50000, uniform_between(uu, 3000, 8000))
                .when(income < 100000, uniform_between(uu, 6000, 15000))
                .when(income < 200000, uniform_between(uu, 10000, 25000))
                .otherwise(uniform_between(uu, 15000, 35000)))
    if mortgage_table is not None:
        h = _present_flag(h, dists, "mortgage_interest", "_has_mortgage_table")
        amount = F.when(F.col("_has_mortgage_table"), with_table).otherwise(no_table)
    else:
        amount = no_table
    paid_off = (F.col("householder_age") >= 65) & bernoulli(u("mi_paid_off", None), 0.40)
    out = F.when(F.col("is_owner") & ~F.coalesce(paid_off, F.lit(False)), amount) \
        .otherwise(F.lit(0)).cast("long")
    return h.withColumn("mortgage_interest", out).drop("_mi_mean", "_has_mortgage_table")


def _present_flag(df: DataFrame, dists: Distributions, name: str, flag: str) -> DataFrame:
    present = dists.present(name).withColumn(flag, F.lit(True))
    return df.join(checked_broadcast(present), ["state_code", "year"], "left").withColumn(
        flag, F.coalesce(F.col(flag), F.lit(False)))


# --- state tax -------------------------------------------------------------------

def progressive_tax(income: Column, joint: Column) -> Column:
    """Sum over bands of rate x the part of income inside the band, truncated."""
    def band_sum(scale: int) -> Column:
        total, lo = F.lit(0.0), 0.0
        for hi, rate in STATE_TAX_SINGLE:
            top = income.cast("double") if hi is None else F.least(income.cast("double"),
                                                                   F.lit(float(hi * scale)))
            total = total + F.lit(rate) * F.greatest(F.lit(0.0), top - F.lit(lo))
            lo = float(hi * scale) if hi is not None else lo
        return total
    tax = F.when(joint, band_sum(2)).otherwise(band_sum(1))
    return F.when(income <= 0, F.lit(0)).otherwise(dollars(tax)).cast("long")


def assign_state_tax(hh: DataFrame) -> DataFrame:
    joint = F.col("pattern").isin(*JOINT_TAX_PATTERNS)
    return hh.withColumn("state_income_tax",
                         progressive_tax(F.col("total_household_income"), joint))


# --- medical, charity, child care and tuition ---------------------------------

def assign_medical(hh: DataFrame) -> DataFrame:
    prob = (F.lit(.10) + F.when(F.col("any_senior"), .25).otherwise(0.0)
            + F.when(F.col("any_disabled"), .20).otherwise(0.0)
            + F.when(F.col("member_count") >= 4, .10).otherwise(0.0))
    amount = dollars(F.col("total_household_income") * F.lit(0.075)
                     + exponential(u("medical_amt", None), 5000.0))
    return hh.withColumn("medical_expenses", F.when(bernoulli(u("medical", None), prob), amount)
                         .otherwise(F.lit(0)).cast("long"))


def assign_charity(hh: DataFrame) -> DataFrame:
    income = F.col("total_household_income")
    ur = u("charity_rate", None)
    rate = (F.when(income < 30000, F.lit(.005) + ur * .015)
            .when(income < 75000, F.lit(.01) + ur * .015)
            .when(income < 150000, F.lit(.015) + ur * .02)
            .otherwise(F.lit(.02) + ur * .04))
    amount = dollars(income * rate)
    big = bernoulli(u("charity_big", None), 0.05)
    amount = F.when(big, dollars(amount * (F.lit(1.5) + u("charity_mult", None) * 1.5))) \
        .otherwise(amount)
    amount = F.least(amount, dollars(income * F.lit(0.60)))
    return hh.withColumn("charitable_contributions",
                         F.when(bernoulli(u("charity", None), 0.65), amount)
                         .otherwise(F.lit(0)).cast("long"))


def assign_child_care(hh: DataFrame) -> DataFrame:
    n = F.col("young_children")
    cost = uniform_range(u("child_care", None), 8000, 15000)
    cost = dollars(F.when(n >= 2, cost * F.lit(0.85)).otherwise(cost))
    total = F.least(cost * n, F.lit(CHILD_CARE_CAP))
    ok = (n > 0) & F.coalesce(F.col("any_employed_adult"), F.lit(False)) & \
        bernoulli(u("child_care_has", None), 0.65)
    return hh.withColumn("child_care_expenses", F.when(ok, total).otherwise(F.lit(0)).cast("long"))


def assign_tuition(hh: DataFrame) -> DataFrame:
    ok = (F.col("_students") > 0) & bernoulli(u("tuition_has", None), 0.60)
    return hh.withColumn("education_expenses", F.when(ok, F.col("_tuition_sum"))
                         .otherwise(F.lit(0)).cast("long"))


def deduction_totals(hh: DataFrame) -> DataFrame:
    """Itemized (SALT-capped) and above-the-line totals."""
    income = F.col("total_household_income")
    itemized = (F.least(F.col("property_taxes") + F.col("state_income_tax"), F.lit(SALT_CAP))
                + F.col("mortgage_interest")
                + F.greatest(F.lit(0), F.col("medical_expenses") - dollars(income * F.lit(0.075)))
                + F.col("charitable_contributions"))
    above = F.col("student_loan_interest") + F.col("educator_expenses") + F.col("ira_contributions")
    return hh.withColumns({"total_itemized_deductions": itemized.cast("long"),
                           "total_above_line_deductions": above.cast("long")})


def build_expenses(hh: DataFrame, members: DataFrame, dists: Distributions,
                   stages: dict | None = None) -> tuple[DataFrame, DataFrame]:
    """Households with every expense and total, and members with their deductions."""
    rec = stages if stages is not None else {}
    m = rec.setdefault("person_expenses", compiled_apart(person_expenses(members)))
    profile = household_profile(m)
    # Counts come from the members themselves (an adult child counts as an adult).
    h = hh.drop(*[c for c in profile.columns if c != "household_id" and c in hh.columns])
    # Both sides are stored in small groups of households: hashing one needs no sort.
    h = h.join(profile.hint("shuffle_hash"), "household_id", "left")
    columns = h.columns
    h = carrying(h, EXPENSE_INPUTS)
    h = rec.setdefault("homeownership", compiled_apart(assign_homeownership(h, dists)))
    h = rec.setdefault("property_tax", compiled_apart(assign_property_tax(h, dists)))
    h = rec.setdefault("mortgage_interest", compiled_apart(assign_mortgage_interest(h, dists)))
    h = rec.setdefault("state_tax", compiled_apart(assign_state_tax(h)))
    h = rec.setdefault("medical", compiled_apart(assign_medical(h)))
    h = rec.setdefault("charity", compiled_apart(assign_charity(h)))
    h = rec.setdefault("child_care", compiled_apart(assign_child_care(h)))
    h = rec.setdefault("tuition", compiled_apart(assign_tuition(h)))
    h = rec.setdefault("deductions", unloaded(compiled_apart(deduction_totals(h)), columns))
    return h.drop("_tuition_sum", "_students"), m
