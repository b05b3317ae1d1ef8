"""Each rule of income and expenses on made-up households: exact laws, worked
examples, and rates within four standard errors."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from popsynth.codebook import BINS
from popsynth.plans import children, expenses, fidelity, households, income, summary, taxes
from popsynth.plans.distributions import Distributions

N = 20_000


def many(spark, **columns):
    """N households or persons with the same columns and draws of their own."""
    return spark.range(N).select(
        F.col("id").alias("draw_key"), F.col("id").cast("string").alias("household_id"),
        F.lit(0).alias("member_idx"), F.lit("CA").alias("state_code"), F.lit(2022).alias("year"),
        *(F.lit(v).alias(k) for k, v in columns.items()))


def values(df, column):
    return df.select(column).toPandas()[column]


def assert_rate(hits, chance):
    assert abs(hits.mean() - chance) <= 4 * (chance * (1 - chance) / len(hits)) ** 0.5


@pytest.mark.parametrize("pattern, total, tax", [
    ("single_adult", 50_000, 3_378), ("married_couple_no_children", 100_000, 6_757),
    ("single_parent", 0, 0), ("single_parent", -5, 0), ("single_adult", 2_400, 33)])
def test_state_tax(spark, pattern, total, tax):
    df = spark.createDataFrame([(pattern, total)], "pattern string, total_household_income bigint")
    assert expenses.assign_state_tax(df).first()["state_income_tax"] == tax


def test_deductions(spark):
    columns = ("total_household_income property_taxes state_income_tax mortgage_interest medical_expenses "
               "charitable_contributions student_loan_interest educator_expenses ira_contributions").split()
    row = spark.createDataFrame([(100_000, 4_000, 6_757, 9_000, 9_500, 2_000, 10, 20, 30)],
                                ", ".join(f"{c} bigint" for c in columns))
    out = expenses.deduction_totals(row).first()
    assert (out["total_itemized_deductions"], out["total_above_line_deductions"]) == (23_000, 60)


def test_public_assistance_ends_at_one_and_a_half_poverty_lines(spark):
    members = []
    for key, (name, earned) in enumerate((("under", 44_999), ("at", 45_000))):
        for i in range(4):
            members.append((name, key, i, "householder" if i == 0 else "child",
                            earned if i == 1 else 0))
    people = spark.createDataFrame(
        members, "household_id string, draw_key bigint, member_idx int, relationship string, wage_income bigint")
    people = people.withColumns({c: F.lit(0) for c in income.INCOME_COLUMNS[1:-1]})
    people = people.withColumns({"state_code": F.lit("CA"), "year": F.lit(2022)})
    got = {(r["household_id"], r["member_idx"]): r["public_assistance_income"]
           for r in income.assign_public_assistance(people, Distributions({})).collect()}
    assert 1_000 <= got.pop(("under", 0)) < 4_000
    assert set(got.values()) == {0}


@pytest.mark.parametrize("young, costs", [(1, (8_000, 14_999)), (2, (13_600, 16_000)), (3, (16_000, 16_000))])
def test_child_care(spark, young, costs):
    paid = values(expenses.assign_child_care(many(spark, young_children=young, any_employed_adult=True)),
                  "child_care_expenses")
    assert_rate(paid > 0, 0.65)
    assert costs[0] <= paid[paid > 0].min() and paid.max() <= costs[1]
    for nobody in (dict(young_children=0, any_employed_adult=True), dict(young_children=2, any_employed_adult=False)):
        assert not values(expenses.assign_child_care(many(spark, **nobody)), "child_care_expenses").any()


@pytest.mark.parametrize("age, education, chance", [
    (30, "masters", .5), (36, "bachelors", .24), (46, "associates", .075), (30, "high_school", 0),
    (30, "professional_doctorate", 0), (21, "masters", 0), (51, "masters", 0)])
def test_student_loans(spark, age, education, chance):
    paid = values(expenses.assign_student_loan(many(spark, age=age, education=education)), "student_loan_interest")
    assert_rate(paid > 0, chance)
    assert 0 <= paid.min() and paid.max() <= 2_500


@pytest.mark.parametrize("code, chance", [("25-2021", .7), ("15-1252", 0), (None, 0)])
def test_educator_expenses(spark, code, chance):
    people = many(spark, age=40).withColumn("occupation_code", F.lit(code).cast("string"))
    paid = values(expenses.assign_educator(people), "educator_expenses")
    assert_rate(paid > 0, chance)
    assert paid[paid > 0].between(150, 299).all()


@pytest.mark.parametrize("age, wage, chance, limit", [
    (30, 20_000, .05, 6_500), (40, 60_000, .234, 6_500), (60, 100_000, .25, 7_500), (20, 60_000, 0, 0), (71, 60_000, 0, 0)])
def test_retirement_accounts(spark, age, wage, chance, limit):
    paid = values(expenses.assign_ira(many(spark, age=age, wage_income=wage, employment_status="employed")),
                  "ira_contributions")
    given = paid[paid > 0]
    assert_rate(paid > 0, chance)
    assert ((given == limit) | given.between(500, .8 * limit)).all()
    if chance:
        assert_rate(given == limit, .3)


@pytest.mark.parametrize("total, low, high", [(20_000, .005, .02), (50_000, .01, .025), (200_000, .02, .06)])
def test_charity(spark, total, low, high):
    given = values(expenses.assign_charity(many(spark, total_household_income=total)), "charitable_contributions")
    assert_rate(given > 0, .65)
    assert given[given > 0].min() >= int(low * total) and given.max() <= 3 * high * total


@pytest.mark.parametrize("senior, disabled, size, chance", [
    (False, False, 1, .10), (True, False, 3, .35), (False, True, 4, .40), (True, True, 5, .65)])
def test_medical_expenses(spark, senior, disabled, size, chance):
    paid = values(expenses.assign_medical(many(
        spark, any_senior=senior, any_disabled=disabled, member_count=size, total_household_income=40_000)),
        "medical_expenses")
    assert_rate(paid > 0, chance)
    assert paid[paid > 0].min() >= 3_000


@pytest.mark.parametrize("age, status, earns", [
    (16, "employed", True), (17, "employed", True), (15, "employed", False), (17, "not_in_labor_force", False)])
def test_teen_wages(spark, age, status, earns):
    wages = values(income.assign_teen_wages(many(spark, age=age, employment_status=status, wage_income=0)),
                   "wage_income")
    assert wages.between(5_000, 14_999).all() if earns else not wages.any()
    if earns:
        assert abs(wages.mean() - 10_000) <= 4 * wages.std() / N ** .5


@pytest.mark.parametrize("age, education, chance", [
    (4, "none", 0), (5, "preschool", 0), (13, "elementary_middle", 0), (14, "high_school", .10), (17, "high_school", .35)])
def test_child_activity(spark, age, education, chance):
    out = children.assign_child_activity(many(spark, age=age)).toPandas()
    assert set(out["education"]) == {education}
    works = out["employment_status"] == "employed"
    assert_rate(works, chance)
    assert (out["occupation_code"].notna() == works).all() and (out["occupation_title"].notna() == works).all()
    if chance:
        for share in out.loc[works, "occupation_code"].value_counts(normalize=True):
            assert abs(share - 1 / 6) <= 4 * (5 / 36 / works.sum()) ** .5


def test_generated_members_next_to_fitted_shares(spark):
    keys = "state_code string, year int, age_bracket string, "
    dists = Distributions({
        "employment_by_age": spark.createDataFrame(
            [("CA", 2022, "25-34", "male", "employed", 3), ("CA", 2022, "25-34", "male", "unemployed", 1),
             ("CA", 2022, "65+", "female", "employed", 2)],
            keys + "sex string, employment_status string, weight bigint"),
        "education_by_age": spark.createDataFrame(
            [("CA", 2022, "25-29", "masters", 5)], keys + "education_level string, weighted_count bigint"),
        "homeownership_rates": spark.createDataFrame(
            [("CA", 2022, "25-34", "$50-75K", t, 1) for t in ("owner_with_mortgage", "owner_free_clear", "renter")],
            keys + "income_bracket string, tenure string, weighted_count bigint")})
    homes = spark.createDataFrame(
        [("h1", "CA", 2022, 25, 50_000, True), ("h2", "CA", 2022, 34, 74_999, True)],
        "household_id string, state string, year int, householder_age int, total_household_income bigint, is_owner boolean")
    people = spark.createDataFrame(
        [("CA", 2022, 25, "M", "employed", "masters"), ("CA", 2022, 34, "M", "employed", "bachelors"),
         ("CA", 2022, 17, "M", "employed", "high_school")],
        "state_code string, year int, age int, sex string, employment_status string, education string")
    got = {(r["measure"], r["age_bracket"], r["cell_group"], r["outcome"]):
           (round(r["fitted_share"], 3), r["members"], r["generated_share"])
           for r in fidelity.balance_members(homes, people, dists).collect()}
    assert got == {("employment", "25-34", "male", "employed"): (.75, 2, 1.0),
                   ("employment", "25-34", "male", "unemployed"): (.25, 2, 0.0),
                   ("employment", "65+", "female", "employed"): (1.0, 0, None),
                   ("education", "25-29", "all", "masters"): (1.0, 1, 1.0),
                   ("tenure", "25-34", "$50-75K", "owner"): (.667, 2, 1.0),
                   ("tenure", "25-34", "$50-75K", "renter"): (.333, 2, 0.0)}


def test_incomes_next_to_the_survey(spark):
    housing = spark.createDataFrame(
        [("a", "CA", 2022, 1, 1, 0, 10), ("b", "CA", 2022, 3, 1, 0, 20), ("c", "CA", 2022, 0, 1, 0, 99),
         ("d", "CA", 2022, 2, 1, 0, None), ("e", "CA", 2022, 2, 4, 0, 5)],
        "SERIALNO string, state_code string, year int, WGTP bigint, HHT int, NOC int, HINCP bigint")
    people = spark.createDataFrame([], "SERIALNO string, state_code string, year int, RELSHIPP int")
    couple = "married_couple_no_children"
    drawn = spark.createDataFrame([("CA", 2022, couple, 10), ("CA", 2022, couple, 15), ("CA", 2022, "single_parent", 1)],
                                  "state string, year int, pattern string, total_household_income bigint")
    got = {r["pattern"]: tuple(r)[3:] for r in fidelity.income_fidelity(housing, people, drawn).collect()}
    assert got == {couple: (20, 10, 2, 0.75), "single_adult": (5, None, 0, None)}


# --- draws from fitted tables: shares follow the weights of a made-up vintage ---

VINTAGE = "state_code string, year int"


def fitted(spark, **tables):
    """Distributions of one vintage from (columns, rows) by table name."""
    wage_years = {"education_occupation_probabilities": "state_code string, pums_year int, bls_year int",
                  "age_income_adjustments": "state_code string, pums_year int, bls_year int"}
    keys = {name: ("CA", 2022, 2022) if name in wage_years else ("CA", 2022) for name in tables}
    return Distributions({name: spark.createDataFrame([(*keys[name], *r) for r in rows], f"{wage_years.get(name, VINTAGE)}, {columns}")
                          for name, (columns, rows) in tables.items()})


def assert_shares(found, weights):
    """Each outcome of positive weight comes as often as its weight asks for, and no other comes."""
    total = sum(weights.values())
    assert set(found.unique()) <= {k for k, w in weights.items() if w}
    for outcome, w in weights.items():
        assert_rate(found == outcome, w / total) if 0 < w < total else None


EMPLOYMENT = ("age_bracket string, sex string, employment_status string, weight long", [
    ("18-24", "male", "employed", 30), ("18-24", "male", "unemployed", 10), ("18-24", "female", "employed", 60),
    ("25-64", "male", "employed", 200), ("25-64", "female", "armed_forces", 100), ("65+", "female", "not_in_labor_force", 100)])


def test_householder_ages_follow_the_brackets_within_bounds(spark):
    ages = values(households.assign_householder_age(many(spark, pattern="single_parent"), fitted(spark, employment_by_age=EMPLOYMENT)), "hh_age")
    assert (ages.min(), ages.max()) == (20, 65)
    assert_rate(ages == 65, 0.2)  # the open bracket, clamped to the bound
    assert_rate(ages.between(25, 64), 0.6)
    free = values(households.assign_householder_age(many(spark, pattern="multigenerational"), Distributions({})), "hh_age")
    assert (free.min(), free.max()) == (30, 75)


@pytest.mark.parametrize("label, least, most, rate", [
    ("1_to_2", 38, 39, 0.5), ("0", 40, 40, 1), ("-10_or_less", 50, 55, 1 / 6), ("10_or_more", 18, 30, None), ("odd", 40, 40, 1)])
def test_partner_ages_keep_the_drawn_gap(spark, label, least, most, rate):
    gaps = fitted(spark, spousal_age_gaps=("age_gap_bracket string, weight long", [(label, 5), ("3_to_5", 0)]))
    ages = values(households.assign_adult_ages(many(spark, relationship="spouse", hh_age=40), gaps), "age")
    assert least <= ages.min() and ages.max() <= most
    if rate:
        assert ages.min() == least and ages.max() == most
        assert (ages == most).all() if rate == 1 else assert_rate(ages == most, rate) is None


def test_relatives_ages(spark):
    dists = fitted(spark, employment_by_age=EMPLOYMENT)
    parents = values(households.assign_adult_ages(many(spark, relationship="parent", hh_age=60), dists), "age")
    assert (parents.min(), parents.max()) == (78, 95)
    others = values(households.assign_adult_ages(many(spark, relationship="other_relative", hh_age=60), dists), "age")
    for low, high, weight in ((18, 24, 100), (25, 64, 300), (65, 200, 100)):
        assert_rate(others.between(low, high), weight / 500)


def test_couples_take_their_sexes_from_one_pattern(spark):
    dists = fitted(spark, couple_sex_patterns=("couple_type string, sex_pattern string, weight long", [
        ("married", "M_F", 60), ("married", "F_M", 30), ("married", "F_F", 10), ("married", "M_M", 0), ("unmarried", "M_M", 9)]))
    heads = values(households.assign_householder_sex(many(spark, pattern="unmarried_partners"), dists), "hh_sex")
    assert_shares(heads, {"M": 60, "F": 40})
    for relationship, first, weights in (("spouse", "F", {"M": 30, "F": 10}), ("unmarried_partner", "M", {"M": 1}),
                                         ("householder", "F", {"F": 1}), ("other_relative", "M", {"M": 1, "F": 1})):
        people = many(spark, relationship=relationship, hh_sex=first)
        assert_shares(values(households.assign_adult_sex(people, dists), "sex"), weights)
    assert_shares(values(households.assign_adult_sex(many(spark, relationship="spouse", hh_sex="F"), Distributions({})), "sex"), {"M": 1})


def test_race_and_origin_by_age_with_fallbacks(spark):
    dists = fitted(spark, race_by_age=("age_bracket string, race string, weight long", [("18-34", "black", 1), ("18-34", "asian", 3)]),
                   race_distribution=("race string, weight long", [("white", 4), ("other", 1), ("asian", 0)]),
                   hispanic_origin_by_age=("age_bracket string, hispanic_origin string, weight long",
                                           [("35+", "hispanic", 3), ("35+", "not_hispanic", 1)]))
    for age, races, hispanic in ((30, {"black": 1, "asian": 3}, 0.18), (35, {"white": 4, "other": 1}, 0.75)):
        people = many(spark, age=age)
        assert_shares(values(households.assign_race(people, dists), "race"), races)
        assert_rate(values(households.assign_hispanic_origin(people, dists), "hispanic_origin"), hispanic)
    assert set(values(households.assign_race(many(spark, age=30), Distributions({})), "race")) == {"white"}


@pytest.mark.parametrize("age, sex, weights", [
    (24, "M", {"employed": 30, "unemployed": 10}), (25, "F", {"armed_forces": 1}), (130, "F", {"not_in_labor_force": 1}),
    (70, "M", {"employed": 25, "not_in_labor_force": 75})])
def test_employment_by_age_and_sex(spark, age, sex, weights):
    people = many(spark, age=age, sex=sex)
    assert_shares(values(households.assign_employment(people, fitted(spark, employment_by_age=EMPLOYMENT)), "employment_status"), weights)


def test_education_and_disability_by_age(spark):
    dists = fitted(spark, education_by_age=("age_bracket string, education_level string, weighted_count long",
                                            [("18-24", "some_college", 7), ("18-24", "masters", 1)]),
                   disability_by_age=("age_bracket string, disability_percentage double", [("18-24", 30.0)]))
    for age, levels, disabled in ((20, {"some_college": 7, "masters": 1}, 0.3), (60, {
            "high_school": 30, "some_college": 25, "bachelors": 25, "associates": 10, "masters": 10}, 0.2)):
        assert_shares(values(households.assign_education(many(spark, age=age), dists), "education"), levels)
        assert_rate(values(households.assign_disability(many(spark, age=age), dists), "has_disability"), disabled)


WAGES = ("soc_code string, occupation_title string, employment_count long, p10_annual_wage long, p25_annual_wage long, "
         "median_annual_wage long, p75_annual_wage long, p90_annual_wage long",
         [("11-1011", "Heads", 10, 10, 25, 50, 75, 900_000), ("11-2011", "Aids", 30, 1, 2, 3, 4, 5), ("29-1141", "Nurses", 60, 0, 1, 1, 1, 1)])


def test_occupations_by_education_then_by_employment(spark):
    dists = fitted(spark, bls_occupation_wages=WAGES, education_occupation_probabilities=(
        "education_level string, soc_major_group string, weighted_count long", [("hs_graduate", "11", 3), ("hs_graduate", "99", 1)]))
    people = many(spark, education="high_school", bls_year=2022, employment_status="employed").withColumns(
        {c: F.lit(None) for c in households.ADULT_COLUMNS if c not in (
            "household_id", "draw_key", "state_code", "year", "bls_year", "member_idx", "education", "employment_status")})
    # A group without wage rows takes any occupation of the state.
    any_one, group = {"Heads": .1, "Aids": .3, "Nurses": .6}, {"Heads": .25, "Aids": .75, "Nurses": 0}
    assert_shares(values(households.assign_occupation(people, dists), "occupation_title"),
                  {k: .75 * group[k] + .25 * any_one[k] for k in any_one})
    idle = people.withColumn("employment_status", F.lit("unemployed"))
    assert households.assign_occupation(idle, dists).where("occupation_code is not null").isEmpty()


def test_wages_follow_the_percentiles(spark):
    dists = fitted(spark, bls_occupation_wages=WAGES, age_income_adjustments=("age_bracket string", [("18-24",)]))
    people = many(spark, age=30, employment_status="employed", occupation_code="11-1011", bls_year=2022)
    assert_shares(values(income.assign_wages(people, dists), "wage_income"), {10: .1, 25: .2, 50: .4, 75: .2, 500_000: .1})
    other = people.withColumn("occupation_code", F.lit("11-9999"))  # the group's largest occupation stands in
    assert_shares(values(income.assign_wages(other, dists), "wage_income"), {1: .1, 2: .2, 3: .4, 4: .2, 5: .1})
    assert not values(income.assign_wages(people.withColumn("employment_status", F.lit("unemployed")), dists), "wage_income").any()
    assert set(values(income.assign_wages(people.withColumn("age", F.lit(20)), Distributions({})), "wage_income")) == {27_000}


@pytest.mark.parametrize("code, chance", [("33-1", .02), ("27-1", .30), ("55-1", .10), (None, .10)])
def test_self_employment_by_group(spark, code, chance):
    people = many(spark, age=30, employment_status="employed", occupation_code=code, wage_income=50_000)
    paid = values(income.assign_self_employment(people), "self_employment_income")
    assert_rate(paid > 0, chance)
    assert 10_000 <= paid[paid > 0].min() and paid.max() < 40_000


def test_unemployment_benefits(spark):
    paid = values(income.assign_unemployment(many(spark, age=30, employment_status="unemployed", wage_income=0)), "wage_income")
    assert_rate(paid > 0, .4)
    assert 2_500 <= paid[paid > 0].min() and paid.max() <= 16_900
    assert set(values(income.assign_unemployment(many(spark, age=30, employment_status="employed", wage_income=7)), "wage_income")) == {7}


def assert_mean(found, mean, deviation):
    assert abs(found.mean() - mean) <= 4 * deviation / len(found) ** 0.5 + 1  # amounts are cut to whole dollars


def test_pensions_follow_the_bracket_means(spark):
    table = ("age_bracket string, mean_amount double", [("62-69", 10_000.0)])
    dists = fitted(spark, social_security=table, retirement_income=table)
    old = many(spark, age=65, has_disability=False, occupation_code="11-1")
    assert_mean(values(income.assign_social_security(old, dists), "social_security_income"), 10_000, 2_000)
    paid = values(income.assign_retirement(old, dists), "retirement_income")
    assert_rate(paid > 0, .65)
    assert_mean(paid[paid > 0], 10_000, 2_500)
    for young in (many(spark, age=50, has_disability=True, occupation_code="11-1"),):
        assert not values(income.assign_social_security(young, dists), "social_security_income").any()
        assert not values(income.assign_retirement(young, dists), "retirement_income").any()


@pytest.mark.parametrize("age, wage, chance", [(30, 0, .10), (46, 60_000, .30), (70, 200_000, .80)])
def test_investment_income(spark, age, wage, chance):
    dists = fitted(spark, interest_and_dividend_income=("income_bracket string, weight long", [("$1-500", 1), ("$1K-5K", 1)]))
    people = many(spark, age=age, wage_income=wage, self_employment_income=0, social_security_income=0, retirement_income=0)
    found = income.assign_investment(people, dists).select("interest_income", "dividend_income").toPandas()
    total = found.sum(axis=1)
    assert_rate(total > 0, chance)
    paid = found[total >= 990]
    assert_rate(total[total > 0] < 500, .5)
    assert ((paid.interest_income + 1) / total[paid.index]).min() >= .3 and (paid.interest_income / total[paid.index]).max() <= .51


def test_other_income_takes_the_first_row(spark):
    dists = fitted(spark, other_income_by_employment_status=("employment_status int, income_bracket string, mean_amount double",
                                                             [(6, "$1-1K", 9.0), (1, "$1-1K", 5_000.0)]))
    paid = values(income.assign_other_income(many(spark, age=30), dists), "other_income")
    assert_rate(paid > 0, .08)
    assert_mean(paid[paid > 0], 5_000, 1_500)


def test_owners_by_cell_then_by_income_then_by_age(spark):
    ages, incomes = BINS["tenure_age"][1], BINS["tenure_income"][1]
    rows = [(ages[0], incomes[0], "owner_free_clear", 1), (ages[0], incomes[0], "renter", 3),
            (ages[-1], incomes[0], "owner_with_mortgage", 6), (ages[0], incomes[-1], "renter", 5)]
    dists = fitted(spark, homeownership_rates=("age_bracket string, income_bracket string, tenure string, weighted_count long", rows))
    # Its own cell; no cell but the income bracket; neither, so the age bracket.
    for age, earned, chance in ((20, 1_000, 1 / 4), (50, 1_000, 7 / 10), (20, 60_000, 1 / 9)):
        homes = many(spark, householder_age=age, total_household_income=earned, has_householder=True)
        assert_rate(values(expenses.assign_homeownership(homes, dists), "is_owner"), chance)
    nobody = many(spark, householder_age=20, total_household_income=1_000, has_householder=False)
    assert not values(expenses.assign_homeownership(nobody, dists), "is_owner").any()
    bare = many(spark, householder_age=30, total_household_income=60_000, has_householder=True)
    assert_rate(values(expenses.assign_homeownership(bare, Distributions({})), "is_owner"), .37)


def test_housing_costs_follow_the_bracket_means(spark):
    table = ("income_bracket string, mean_amount double", [("<$25K", 4_000.0)])
    dists = fitted(spark, property_taxes=table, mortgage_interest=table)
    owners = many(spark, is_owner=True, householder_age=70, total_household_income=10_000)
    taxes = values(expenses.assign_property_tax(owners, dists), "property_taxes")
    assert taxes.min() >= 500
    assert_mean(taxes, 4_000, 1_000)
    interest = values(expenses.assign_mortgage_interest(owners, dists), "mortgage_interest")
    assert_rate(interest == 0, .4)
    assert_mean(interest[interest > 0], 4_000, 1_200)


def test_tuition_is_paid_by_three_in_five(spark):
    paid = values(expenses.assign_tuition(many(spark, _students=1, _tuition_sum=9_000)), "education_expenses")
    assert_shares(paid, {9_000: 3, 0: 2})
    assert not values(expenses.assign_tuition(many(spark, _students=0, _tuition_sum=0)), "education_expenses").any()


# --- children -------------------------------------------------------------------

def test_child_counts_are_drawn_and_clamped(spark):
    dists = fitted(spark, children_by_parent_age=("parent_age_bracket string, num_children int, weight long",
                                                  [("25-34", 0, 1), ("25-34", 2, 2), ("25-34", 9, 1)]))
    homes = many(spark, pattern="single_parent", multigenerational_subpattern=None)
    profile = homes.select("household_id", F.lit(30).alias("youngest_age"), F.lit(1).alias("n_adults"))
    assert_shares(values(children.assign_child_count(homes, profile, dists), "child_count"), {1: 1, 2: 2, 4: 1})
    single = homes.withColumn("pattern", F.lit("single_adult"))
    assert not values(children.assign_child_count(single, profile, dists), "child_count").any()


def test_child_ages_stay_below_their_parents(spark):
    kids = many(spark, relationship="biological_child", youngest_age=20, oldest_age=60)
    dists = fitted(spark, child_age_distributions=("parent_age_bracket string, child_age_group string, weight long",
                                                   [("18-24", "0-2", 1), ("18-24", "14-17", 1)]))
    ages = values(children.assign_child_age(kids, dists), "age")
    assert_rate(ages == 6, .5)  # twenty less fourteen is the highest age
    assert set(ages) == {0, 1, 2, 6}


@pytest.mark.parametrize("races, hispanic, weights", [
    (["asian", "asian"], True, {"asian": 1}), (["asian", "black"], False, {"two_or_more": .7, "asian": .15, "black": .15}),
    ([None], False, {"two_or_more": 1})])
def test_children_inherit(spark, races, hispanic, weights):
    kids = many(spark, any_hispanic=hispanic).withColumn("adult_races", F.array(*(F.lit(r).cast("string") for r in races)))
    found = children.inherit_demographics(kids).toPandas()
    assert_shares(found["race"], weights)
    assert_shares(found["sex"], {"M": 1, "F": 1})
    assert_rate(found["hispanic_origin"], .9) if hispanic else None
    assert hispanic or not found["hispanic_origin"].any()
    assert not found["has_disability"].any()


# --- roll-ups -------------------------------------------------------------------

def test_summaries(spark):
    people = spark.createDataFrame([("a", 0, "householder", 70, "employed", 10, None), ("a", 1, "spouse", 17, None, 5, 2),
                                    ("b", 0, "parent", 18, "unemployed", None, None)],
                                   "household_id string, member_idx int, relationship string, age int, employment_status string, "
                                   "wage_income long, other_income long")
    people = people.withColumns({c: F.lit(None).cast("long") for c in income.INCOME_COLUMNS if c not in people.columns})
    persons = {(r[0], r[1]): tuple(r)[2:] for r in summary.person_summary(people).collect()}
    assert persons == {("a", 0): (10, True, False, True, True), ("a", 1): (7, False, True, None, False), ("b", 0): (0, True, False, False, False)}
    homes = {r[0]: tuple(r)[1:] for r in summary.household_summary(people).collect()}
    assert homes == {"a": (17, 1, 1, True, True, 0), "b": (0, 1, 0, False, False, None)}


def test_pattern_catalog(spark):
    patterns = fitted(spark, household_patterns=("pattern string, weight long", [("single_parent", 1), ("unheard_of", 2)])).get("household_patterns")
    assert [tuple(r)[2:] for r in summary.pattern_catalog(patterns).orderBy("rank").collect()] == [
        ("unheard_of", 2, 66.67, "medium", [0, 3], 1), ("single_parent", 1, 33.33, "simple", [1, 4], 2)]


def test_tax_returns(spark):
    # Made-up households: a couple with a working child and a grandfather, and a single parent.
    people = [("a", 0, "householder", 40, 100_000, 1_000), ("a", 1, "spouse", 39, 50_000, None), ("a", 2, "parent", 70, 60_000, None),
              ("a", 3, "biological_child", 17, 9_000, None), ("b", 0, "householder", 30, 20_000, 500), ("b", 1, "biological_child", 2, 0, None)]
    persons = spark.createDataFrame(people, "household_id string, member_idx int, relationship string, age int, total_income long, "
                                            "ira_contributions long").withColumns(dict.fromkeys(taxes.ABOVE_THE_LINE[:2], F.lit(0)))
    homes = spark.createDataFrame([("a", "CA", 2022, 30_000), ("b", "TX", 2021, 5)],
                                  "household_id string, state string, year int, total_itemized_deductions long")
    found = taxes.tax_returns(homes, persons).drop("members").collect()
    assert sorted(map(tuple, found)) == [
        ("a", "CA", 2022, 0, "married_filing_jointly", 1_000, 149_000, 30_000, 30_000, 119_000, 2_200 + 8_094 + 6_501),
        ("a", "CA", 2022, 2, "single", 0, 60_000, None, 13_850, 46_150, 1_100 + 4_047 + 313),
        ("b", "TX", 2021, 0, "head_of_household", 500, 19_500, 5, 20_800, 0, 0)]
