"""Runnable generation jobs over the input folder.

The stage jobs draw households for every vintage, as many as the vintage has
landed housing units, and return the columns of one generation stage.  They
run only the phases that the stage needs.  Requests play a part only in the
jobs that serve them, and these read the request table anew each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popsynth import jobs
from popsynth.catalog_jobs import input_state, run_folder
from popsynth.codebook import OPTIONAL_INPUTS
from popsynth.plans import distributions as dist_mod
from popsynth.plans import fidelity, population, requests, summary, taxes

# Fitted tables and drawn populations of a session, by the state of the input
# files, so that stage jobs that follow each other share their phases.
_KEPT: dict[tuple, object] = {}


def distributions(spark: SparkSession, data_dir: str) -> dist_mod.Distributions:
    """The fitted tables of the folder's survey."""
    key = ("fitted", *input_state(spark, data_dir))
    if key not in _KEPT:
        _KEPT[key] = dist_mod.from_folder(spark, data_dir)
    return _KEPT[key]


def _by_vintage(spark: SparkSession, data_dir: str, count: int | None = None,
                seed: int = 0) -> population.Generation:
    """``count`` households per vintage, or as many as it has landed housing units."""
    key = ("drawn", count, seed, *input_state(spark, data_dir))
    if key not in _KEPT:
        dists = distributions(spark, data_dir)
        landed = None if count else dists.housing.groupBy("state_code", "year").agg(
            F.count(F.lit(1)).alias("n"))
        _KEPT[key] = population.Generation(
            population.vintage_requests(dists, landed, count, seed), dists)
    return _KEPT[key]


def _stage(spark, data_dir, name):
    return _by_vintage(spark, data_dir).stage(name)


def serve_requests(spark: SparkSession, data_dir: str) -> population.Generation:
    """Generation for every valid request that the folder holds now."""
    validated = requests.validate_requests(jobs.requests(spark, data_dir))
    return population.Generation(requests.servable_requests(validated),
                                 distributions(spark, data_dir))


ADULT_KEY = ["household_id", "member_idx"]


def _adults(df: DataFrame) -> DataFrame:
    return df.where(F.col("age") >= 18) if "age" in df.columns else df


# --- requests ----------------------------------------------------------------

def validate_requests(spark, data_dir):
    return requests.validate_requests(jobs.requests(spark, data_dir))


# --- households and adults -------------------------------------------------------

def draw_households(spark, data_dir, state=None, year=None, count=None, complexity=None,
                    pattern=None, seed=0):
    """Households with their patterns, for every vintage or a chosen one.

    Without ``count``, a vintage gets as many as it has landed housing units.
    A pattern that a vintage lacks, or a complexity that leaves no pattern, is
    an error.
    """
    if (state, year, count, complexity, pattern, seed) == (None, None, None, None, None, 0):
        hh = _stage(spark, data_dir, "households")
    else:
        dists = distributions(spark, data_dir)
        chosen = population.vintage_requests(
            dists, None if count else jobs.housing(spark, data_dir).groupBy("state_code", "year").agg(
                F.count(F.lit(1)).alias("n")), count, seed, complexity, pattern)
        if state is not None:
            chosen = chosen.where(F.col("state_code") == state.upper())
        if year is not None:
            chosen = chosen.where(F.col("year") == year)
        drawn = population.Generation(chosen, dists)
        hh = drawn.stage("households")
        if chosen.isEmpty():
            raise ValueError(f"no household patterns for {state} {year}")
        if refused := drawn.rejects.select("state_code", "year", "reason").first():
            raise ValueError("cannot draw households for {} {}: {}".format(*refused))
    return hh.select("household_id", F.col("state_code").alias("state"), "year", "pattern",
                     "expected_complexity", "expected_adults", "expected_children_range")


def expand_adults(spark, data_dir):
    a = _stage(spark, data_dir, "adults_expanded")
    return a.select("household_id", "member_idx", "relationship", "pattern",
                    "multigenerational_subpattern")


def assign_householder_age(spark, data_dir):
    hh = _stage(spark, data_dir, "householder_age")
    return hh.select("household_id", "pattern", F.col("hh_age").alias("householder_age"))


def assign_partner_age(spark, data_dir):
    a = _stage(spark, data_dir, "adult_ages")
    return a.where(F.col("relationship").isin("spouse", "unmarried_partner")).select(
        *ADULT_KEY, "relationship", "age")


def assign_relative_age(spark, data_dir):
    a = _stage(spark, data_dir, "adult_ages")
    return a.where(~F.col("relationship").isin("householder", "spouse", "unmarried_partner")
                   ).select(*ADULT_KEY, "relationship", "age")


def assign_sex(spark, data_dir):
    return _stage(spark, data_dir, "adult_sex").select(*ADULT_KEY, "sex")


def assign_race(spark, data_dir):
    return _stage(spark, data_dir, "adult_race").select(*ADULT_KEY, "race")


def assign_hispanic_origin(spark, data_dir):
    return _stage(spark, data_dir, "adult_hispanic").select(*ADULT_KEY, "hispanic_origin")


def assign_employment(spark, data_dir):
    return _stage(spark, data_dir, "adult_employment").select(*ADULT_KEY, "employment_status")


def assign_education(spark, data_dir):
    return _stage(spark, data_dir, "adult_education").select(*ADULT_KEY, "education")


def assign_disability(spark, data_dir):
    return _stage(spark, data_dir, "adult_disability").select(*ADULT_KEY, "has_disability")


def assign_occupation(spark, data_dir):
    return _stage(spark, data_dir, "adults").select(*ADULT_KEY, "occupation_code",
                                                   "occupation_title")


# --- children --------------------------------------------------------------------

def assign_child_count(spark, data_dir):
    return _stage(spark, data_dir, "child_count").select("household_id", "pattern", "child_count")


def expand_children(spark, data_dir):
    return _stage(spark, data_dir, "children_expanded").select(*ADULT_KEY, "relationship",
                                                               "pattern")


def assign_child_age(spark, data_dir):
    return _stage(spark, data_dir, "child_ages").select(*ADULT_KEY, "relationship", "age")


def inherit_demographics(spark, data_dir):
    return _stage(spark, data_dir, "child_demographics").select(
        *ADULT_KEY, "sex", "race", "hispanic_origin", "has_disability")


def assign_child_activity(spark, data_dir):
    return _stage(spark, data_dir, "children").select(
        *ADULT_KEY, "education", "employment_status", "occupation_code", "occupation_title")


# --- income ----------------------------------------------------------------------

def assign_wages(spark, data_dir):
    return _adults(_stage(spark, data_dir, "wages")).select(*ADULT_KEY, "wage_income")


def assign_unemployment(spark, data_dir):
    m = _adults(_stage(spark, data_dir, "unemployment"))
    return m.where(F.col("employment_status") == "unemployed").select(*ADULT_KEY, "wage_income")


def assign_self_employment(spark, data_dir):
    return _adults(_stage(spark, data_dir, "self_employment")).select(
        *ADULT_KEY, "self_employment_income")


def assign_social_security(spark, data_dir):
    return _adults(_stage(spark, data_dir, "social_security")).select(
        *ADULT_KEY, "social_security_income")


def assign_retirement(spark, data_dir):
    return _adults(_stage(spark, data_dir, "retirement")).select(*ADULT_KEY, "retirement_income")


def assign_investment(spark, data_dir):
    return _adults(_stage(spark, data_dir, "investment")).select(
        *ADULT_KEY, "interest_income", "dividend_income")


def assign_other_income(spark, data_dir):
    return _adults(_stage(spark, data_dir, "other_income")).select(*ADULT_KEY, "other_income")


def assign_teen_wages(spark, data_dir):
    m = _stage(spark, data_dir, "teen_wages")
    return m.where(F.col("age") < 18).select(*ADULT_KEY, "wage_income")


def assign_public_assistance(spark, data_dir):
    return _stage(spark, data_dir, "public_assistance").select(*ADULT_KEY,
                                                               "public_assistance_income")


# --- expenses --------------------------------------------------------------------

def assign_homeownership(spark, data_dir):
    return _stage(spark, data_dir, "homeownership").select("household_id", "is_owner")


def assign_property_tax(spark, data_dir):
    return _stage(spark, data_dir, "property_tax").select("household_id", "property_taxes")


def assign_mortgage_interest(spark, data_dir):
    return _stage(spark, data_dir, "mortgage_interest").select("household_id",
                                                               "mortgage_interest")


def assign_state_tax(spark, data_dir):
    return _stage(spark, data_dir, "state_tax").select("household_id", "state_income_tax")


def assign_medical(spark, data_dir):
    return _stage(spark, data_dir, "medical").select("household_id", "medical_expenses")


def assign_charity(spark, data_dir):
    return _stage(spark, data_dir, "charity").select("household_id", "charitable_contributions")


def assign_student_loan(spark, data_dir):
    return _adults(_stage(spark, data_dir, "person_expenses")).select(
        *ADULT_KEY, "student_loan_interest")


def assign_educator(spark, data_dir):
    return _adults(_stage(spark, data_dir, "person_expenses")).select(
        *ADULT_KEY, "educator_expenses")


def assign_ira(spark, data_dir):
    return _adults(_stage(spark, data_dir, "person_expenses")).select(
        *ADULT_KEY, "ira_contributions")


def assign_child_care(spark, data_dir):
    return _stage(spark, data_dir, "child_care").select("household_id", "child_care_expenses")


def assign_tuition(spark, data_dir):
    return _stage(spark, data_dir, "tuition").select("household_id", "education_expenses")


def deduction_totals(spark, data_dir):
    return _stage(spark, data_dir, "deductions").select(
        "household_id", "total_itemized_deductions", "student_loan_interest",
        "educator_expenses", "ira_contributions", "total_above_line_deductions")


# --- roll-ups ---------------------------------------------------------------------

def person_summary(spark, data_dir):
    return summary.person_summary(_by_vintage(spark, data_dir).finished().persons)


def household_summary(spark, data_dir):
    return summary.household_summary(_by_vintage(spark, data_dir).finished().persons)


def nest_households(spark, data_dir):
    """Write one JSON document per household, in compact form, and read them back."""
    pop = _by_vintage(spark, data_dir).finished()
    nested = summary.nest_households(
        pop.households, pop.persons,
        person_fields=["member_idx", "person_id", "relationship", "age", "sex", "total_income"],
        household_fields=["household_id", "state", "year", "pattern", "adult_count",
                          "child_count"])
    path = f"{run_folder(spark, 'documents')}/households"
    summary.write_household_documents(nested, path)
    return spark.read.schema(nested.schema).json(path)


def pattern_catalog(spark, data_dir):
    return summary.pattern_catalog(distributions(spark, data_dir).get("household_patterns"))


def generate_from_requests(spark, data_dir):
    """Full nested households for every servable request, with their request id."""
    pop = serve_requests(spark, data_dir).finished()
    nested = summary.nest_households(pop.households, pop.persons,
                                     household_fields=summary.HOUSEHOLD_FIELDS + ["request_id"])
    return nested.select(*summary.HOUSEHOLD_FIELDS, "members", "request_id")


def request_rejects(spark, data_dir):
    """Requests that are invalid or cannot be served, with the reason."""
    validated = requests.validate_requests(jobs.requests(spark, data_dir))
    invalid = validated.where(~F.col("valid")).select("request_id", "reason")
    served = serve_requests(spark, data_dir)
    served.stage("households")
    unservable = served.rejects.select("request_id", "reason")
    return invalid.unionByName(unservable)


def generation_balance(spark, data_dir):
    """Fitted against generated pattern shares for every vintage served by
    requests that leave the pattern free."""
    validated = requests.validate_requests(jobs.requests(spark, data_dir))
    return summary.generation_balance(
        serve_requests(spark, data_dir).stage("households"), requests.servable_requests(validated),
        distributions(spark, data_dir).get("household_patterns"))


def generation_balance_members(spark, data_dir, count=None, seed=0):
    """Fitted against generated shares of employment, education and tenure."""
    pop = _by_vintage(spark, data_dir, count, seed).finished()
    return fidelity.balance_members(pop.households, pop.persons, distributions(spark, data_dir))


def income_fidelity(spark, data_dir, count=None, seed=0):
    """Survey incomes next to those of generated households, by vintage and pattern."""
    pop = _by_vintage(spark, data_dir, count, seed).finished()
    return fidelity.income_fidelity(jobs.housing(spark, data_dir), jobs.persons(spark, data_dir),
                                    pop.households)


def generate_population(spark, data_dir):
    """Per vintage, as many synthetic households as the vintage has landed
    housing units, with members, incomes, expenses and deductions."""
    pop = _by_vintage(spark, data_dir).finished()
    return summary.nest_households(pop.households, pop.persons)


def tax_returns(spark, data_dir, count=None, seed=0):
    """The federal return of every filing unit among generated households of all vintages."""
    pop = _by_vintage(spark, data_dir, count, seed).finished()
    return taxes.tax_returns(pop.households, pop.persons)


def fit_and_generate(spark, data_dir):
    """End to end: land the raw inputs, fit every vintage, publish the tables,
    read the published set back and generate households for every servable
    request from it.  Returns the nested households with their request id."""
    from popsynth.codebook import FITTED_TABLES
    from popsynth.sources import catalog, landing

    root = run_folder(spark, "fit-and-generate")
    landing.land_housing_batch(
        landing.read_housing(spark, jobs.table_path(data_dir, "housing_units")),
        f"{root}/landed/housing_units", f"{root}/landed/housing_quarantine")
    landing.land_person_batch(
        landing.read_persons(spark, jobs.table_path(data_dir, "person_records")),
        f"{root}/landed/person_records", f"{root}/landed/person_quarantine",
        housing_path=f"{root}/landed/housing_units", orphans_path=f"{root}/landed/orphans")
    housing = landing.read_landed_housing(spark, f"{root}/landed/housing_units")
    persons = landing.read_landed_persons(spark, f"{root}/landed/person_records")
    optional = {n: jobs.optional_input(spark, data_dir, n) for n in OPTIONAL_INPUTS}
    optional = {n: (df.dropDuplicates() if df is not None else None)
                for n, df in optional.items()}
    fitted = dist_mod.from_inputs(housing, persons, jobs.wage_sheet(spark, data_dir), optional)
    catalog.publish({n: fitted.get(n) for n in FITTED_TABLES + OPTIONAL_INPUTS},
                    f"{root}/catalog")
    published = dist_mod.from_snapshot(catalog.Snapshot(spark, f"{root}/catalog"))
    validated = requests.validate_requests(jobs.requests(spark, data_dir))
    pop = population.generate(requests.servable_requests(validated), published)
    return summary.nest_households(pop.households, pop.persons,
                                   household_fields=summary.HOUSEHOLD_FIELDS + ["request_id"])
