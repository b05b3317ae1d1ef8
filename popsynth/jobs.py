"""Runnable jobs: each takes a session and the folder holding the input tables.

The folder holds one Parquet dataset per table, named ``<table>.parquet``
(``housing_units``, ``person_records``, ``wage_sheet``, ``gen_requests`` and
the optional demographic priors).  Every job reads those inputs in full and
returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from popsynth.codebook import BINS
from popsynth.functions.bins import bracket_ordinal
from popsynth.functions.recode import (education_level, employment_label,
                                       sex_label, soc_major)
from popsynth.operators import sampling, survey
from popsynth.operators.lookup import (bracket_arrays, checked_broadcast,
                                       first_holding, literal_brackets)
from popsynth.plans import crosscheck, fit, revisions
from popsynth.schemas import OPTIONAL_SCHEMAS, REQUEST_SCHEMA
from popsynth.functions.draws import keyed_uniform
from popsynth.operators.sampling import impute_age, impute_amount
from popsynth.sources.landing import (land_housing_batch, land_person_batch,
                                      landed_housing, landed_persons,
                                      read_housing, read_landed_housing,
                                      read_landed_persons, read_persons)
from popsynth.sources import wages as wage_sources
from popsynth.sources.archives import read_archive_table
from popsynth.sources.workbooks import read_workbooks


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def housing(spark: SparkSession, data_dir: str, where: Column | str | None = None) -> DataFrame:
    """Landed housing rows read from ``data_dir``."""
    return landed_housing(read_housing(spark, table_path(data_dir, "housing_units")), where)


def persons(spark: SparkSession, data_dir: str, where: Column | str | None = None) -> DataFrame:
    """Landed person rows read from ``data_dir``."""
    return landed_persons(read_persons(spark, table_path(data_dir, "person_records")), where)


def wage_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return wage_sources.read_wage_sheet(spark, table_path(data_dir, "wage_sheet"))


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(REQUEST_SCHEMA).parquet(table_path(data_dir, "gen_requests"))


def optional_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """An optional prior table, or None when the folder has none."""
    from pyspark.sql.utils import AnalysisException
    try:
        return spark.read.schema(OPTIONAL_SCHEMAS[name]).parquet(table_path(data_dir, name))
    except AnalysisException:
        return None


# --- fitted tables ---------------------------------------------------------

def household_patterns(spark, data_dir):
    return fit.household_patterns(housing(spark, data_dir), persons(spark, data_dir))


def employment_by_age(spark, data_dir):
    return fit.employment_by_age(persons(spark, data_dir, fit.EMPLOYMENT_ROWS))


def children_by_parent_age(spark, data_dir):
    return fit.children_by_parent_age(housing(spark, data_dir),
                                      persons(spark, data_dir, fit.HOUSEHOLDER_ROWS))


def child_age_distributions(spark, data_dir):
    return fit.child_age_distributions(persons(spark, data_dir, fit.CHILD_OR_HOUSEHOLDER_ROWS))


def social_security(spark, data_dir):
    return fit.social_security(persons(spark, data_dir, fit.SOCIAL_SECURITY_ROWS))


def retirement_income(spark, data_dir):
    return fit.retirement_income(persons(spark, data_dir, fit.RETIREMENT_ROWS))


def interest_and_dividend_income(spark, data_dir):
    return fit.interest_and_dividend_income(persons(spark, data_dir, fit.INTEREST_ROWS))


def property_taxes(spark, data_dir):
    return fit.property_taxes(housing(spark, data_dir, fit.PROPERTY_TAX_ROWS))


def mortgage_interest(spark, data_dir):
    return fit.mortgage_interest(housing(spark, data_dir, fit.MORTGAGE_ROWS))


def homeownership_rates(spark, data_dir):
    return fit.homeownership_rates(housing(spark, data_dir, fit.TENURE_ROWS))


def education_by_age(spark, data_dir):
    return fit.education_by_age(persons(spark, data_dir, fit.EDUCATION_ROWS))


def disability_by_age(spark, data_dir):
    return fit.disability_by_age(persons(spark, data_dir, fit.DISABILITY_ROWS))


def other_income_by_employment_status(spark, data_dir):
    return fit.other_income_by_employment_status(persons(spark, data_dir, fit.OTHER_INCOME_ROWS))


def public_assistance_income(spark, data_dir):
    return fit.public_assistance_income(persons(spark, data_dir, fit.ASSISTANCE_ROWS))


def adult_child_ages(spark, data_dir):
    return fit.adult_child_ages(persons(spark, data_dir, fit.ADULT_CHILD_ROWS))


def stepchild_patterns(spark, data_dir):
    return fit.stepchild_patterns(housing(spark, data_dir), persons(
        spark, data_dir, fit.STEPCHILD_ROWS))


def multigenerational_patterns(spark, data_dir):
    return fit.multigenerational_patterns(housing(spark, data_dir), persons(
        spark, data_dir, fit.MULTIGENERATION_ROWS))


def unmarried_partner_patterns(spark, data_dir):
    return fit.unmarried_partner_patterns(housing(spark, data_dir), persons(spark, data_dir))


def bls_occupation_wages(spark, data_dir):
    return fit.bls_occupation_wages(wage_sheet(spark, data_dir))


def education_occupation_probabilities(spark, data_dir):
    return fit.education_occupation_probabilities(
        persons(spark, data_dir, fit.OCCUPATION_EDUCATION_ROWS))


def age_income_adjustments(spark, data_dir):
    return fit.age_income_adjustments(persons(spark, data_dir, fit.EARNER_ROWS))


def occupation_self_employment_probability(spark, data_dir):
    return fit.occupation_self_employment_probability(
        persons(spark, data_dir, fit.SELF_EMPLOYMENT_ROWS))


# --- kernels exposed as tables ----------------------------------------------

def relationship_counts(spark, data_dir):
    """Role counts per housing unit (null counts for units without persons)."""
    out = survey.relationship_counts(housing(spark, data_dir), persons(spark, data_dir))
    return out.drop("WGTP", "HHT", "NOC", "NP")


def classify_households(spark, data_dir):
    return survey.classify_households(housing(spark, data_dir), persons(spark, data_dir))


def pattern_revisions(spark, data_dir):
    """Each vintage's pattern shares as they were known at the end of every landing month."""
    return revisions.pattern_revisions(housing(spark, data_dir), persons(spark, data_dir))


def recode_persons(spark, data_dir):
    """Survey codes to the project's labels, one row per person."""
    p = persons(spark, data_dir)
    return p.select("SERIALNO", "SPORDER", "state_code", "year",
                    employment_label().alias("employment_status"), sex_label().alias("sex"),
                    education_level().alias("education_level"),
                    soc_major().alias("soc_major"))


def age_bracket_lookup(spark, data_dir):
    """Each person's employment-table age bracket; a miss takes the last label."""
    p = persons(spark, data_dir, "AGEP IS NOT NULL")
    labels = BINS["employment_age"][1]
    arr = literal_brackets(labels, "age")
    return p.select("SERIALNO", "SPORDER", "state_code", "year", F.col("AGEP").alias("age"),
                    first_holding(arr, F.col("AGEP"), fallback_last=True).alias("age_bracket"))


def income_bracket_lookup(spark, data_dir):
    """Each unit's income matched to its vintage's fitted property-tax brackets."""
    h = housing(spark, data_dir, "HINCP IS NOT NULL")
    taxes = fit.property_taxes(housing(spark, data_dir, fit.PROPERTY_TAX_ROWS))
    labels = BINS["housing_income"][1]
    arrays = bracket_arrays(taxes, ["state_code", "year"], "income_bracket",
                            bracket_ordinal("income_bracket", labels), bounds="dollar")
    j = h.select("SERIALNO", "state_code", "year", "HINCP").join(
        checked_broadcast(arrays), ["state_code", "year"], "left")
    return j.select("SERIALNO", "state_code", "year", "HINCP",
                    first_holding(F.col("brackets"), F.col("HINCP").cast("double"),
                                  fallback_last=True).alias("income_bracket"))


def weighted_sample(spark, data_dir, weight="PWGTP", n=None, seed=0):
    """Persons drawn with replacement by weight; by default as many as there are."""
    people = persons(spark, data_dir)
    return sampling.weighted_sample(people, people.count() if n is None else n, weight, seed,
                                    ["SERIALNO", "SPORDER", "state_code", "year", "PWGTP"])


# --- wage sheet ----------------------------------------------------------------

def land_wage_sheet(spark, data_dir):
    """Land the wage sheet, every measure parsed to a number, as a table by year."""
    path = f"{_run_folder(spark, 'wages')}/wage_sheet"
    landed = wage_sources.land_wage_sheet(wage_sheet(spark, data_dir))
    wage_sources.write_landed_wages(landed, path)
    return spark.read.schema(landed.schema).parquet(path).select(*landed.columns)


def select_state_wages(spark, data_dir, codes=None):
    return wage_sources.state_wages(wage_sheet(spark, data_dir), codes)


# --- landing ---------------------------------------------------------------------

def _run_folder(spark: SparkSession, name: str) -> str:
    import uuid
    from popsynth.session import shared_dir
    return f"{shared_dir(spark)}/popsynth-runs/{name}-{uuid.uuid4().hex}"


def land_housing_units(spark, data_dir):
    """Land the raw housing rows into a vintage-partitioned table (with a
    quarantine beside it) and read the landed table back."""
    root = _run_folder(spark, "land-housing")
    land_housing_batch(read_housing(spark, table_path(data_dir, "housing_units")),
                       f"{root}/housing_units", f"{root}/housing_quarantine")
    return read_landed_housing(spark, f"{root}/housing_units")


def land_person_records(spark, data_dir):
    """Land the housing rows, then the person rows with the orphan report,
    and read the landed person table back."""
    root = _run_folder(spark, "land-persons")
    land_housing_batch(read_housing(spark, table_path(data_dir, "housing_units")),
                       f"{root}/housing_units", f"{root}/housing_quarantine")
    land_person_batch(read_persons(spark, table_path(data_dir, "person_records")),
                      f"{root}/person_records", f"{root}/person_quarantine",
                      housing_path=f"{root}/housing_units", orphans_path=f"{root}/orphans")
    return read_landed_persons(spark, f"{root}/person_records")


# --- imputing values inside bracket labels ----------------------------------------

PERSON_ID = ["SERIALNO", "SPORDER", "state_code", "year"]


def impute_amounts(spark, data_dir):
    """Each person with interest income: its amount bracket and a whole-dollar
    amount drawn inside that bracket."""
    p = persons(spark, data_dir, fit.INTEREST_ROWS)
    label = fit._bin("INTP", "interest_amount")
    u = keyed_uniform("impute-amount", *PERSON_ID)
    return p.select(*PERSON_ID, label.alias("income_bracket")).select(
        "*", impute_amount(F.col("income_bracket"), u).cast("long").alias("amount"))


def impute_ages(spark, data_dir):
    """Each adult: its employment-table age bracket and a whole age drawn inside it."""
    p = persons(spark, data_dir, "AGEP >= 18")
    label = fit._bin("AGEP", "employment_age")
    u = keyed_uniform("impute-age", *PERSON_ID)
    u2 = keyed_uniform("impute-age-tail", *PERSON_ID)
    return p.select(*PERSON_ID, label.alias("age_bracket")).select(
        "*", impute_age(F.col("age_bracket"), u, u2, plus_mean=10.0).alias("imputed_age"))


def impute_child_ages(spark, data_dir):
    """Each child: its child-age bracket and a whole age drawn inside it."""
    p = persons(spark, data_dir, "AGEP < 18")
    label = fit._bin("AGEP", "child_age")
    u = keyed_uniform("impute-child-age", *PERSON_ID)
    u2 = keyed_uniform("impute-child-age-tail", *PERSON_ID)
    return p.select(*PERSON_ID, label.alias("age_bracket")).select(
        "*", impute_age(F.col("age_bracket"), u, u2, plus_mean=2.0,
                        bad_label_range=(0, 17)).alias("imputed_age"))


# --- approximate medians at scale -------------------------------------------------

# Rank error of the approximate medians, as a fraction of a group's rows.
MEDIAN_RANK_ERROR = 0.01


def approx_amount_medians(spark, data_dir, rank_error: float = MEDIAN_RANK_ERROR):
    """Per bracket of the four amount tables: an approximate median within
    ``rank_error`` of the exact middle rank, with exact weight and row count.

    ``percentile_approx`` keeps a fixed-size sketch per group that is merged
    map-side, so a group holding a third of all rows costs one sketch, not a
    sort of its rows.
    """
    accuracy = int(max(1, round(2.0 / rank_error)))
    p_ss = persons(spark, data_dir, fit.SOCIAL_SECURITY_ROWS)
    p_ret = persons(spark, data_dir, fit.RETIREMENT_ROWS)
    h_tax = housing(spark, data_dir, fit.PROPERTY_TAX_ROWS)
    h_mrg = housing(spark, data_dir, fit.MORTGAGE_ROWS)
    parts = [
        ("social_security", p_ss, fit._bin("AGEP", "social_security_age"),
         fit.social_security_amount(), "PWGTP"),
        ("retirement_income", p_ret, fit._bin("AGEP", "retirement_age"), F.col("RETP"), "PWGTP"),
        ("property_taxes", h_tax, fit._bin("HINCP", "housing_income"), F.col("TAXAMT"), "WGTP"),
        ("mortgage_interest", h_mrg, fit._bin("HINCP", "housing_income"),
         fit.mortgage_amount(), "WGTP"),
    ]
    out = None
    for name, df, bracket, amount, weight in parts:
        d = df.select("state_code", "year", bracket.alias("bracket"),
                      amount.cast("double").alias("_amount"), F.col(weight).alias("_w"))
        d = d.where(F.col("bracket").isNotNull() & F.col("_amount").isNotNull())
        g = d.groupBy("state_code", "year", "bracket").agg(
            F.percentile_approx("_amount", 0.5, accuracy).cast("double").alias("approx_median"),
            F.sum("_w").cast("long").alias("weight"),
            F.count(F.lit(1)).cast("long").alias("row_count"))
        g = g.select(F.lit(name).alias("table_name"), "state_code", "year", "bracket",
                     "approx_median", "weight", "row_count")
        out = g if out is None else out.unionByName(g)
    return out


# --- published archives -----------------------------------------------------------

def read_microdata(spark, data_dir):
    """Land the housing and person rows of the survey's archives as two tables; returns both."""
    archives = spark.read.parquet(table_path(data_dir, "survey_archives"))
    root = _run_folder(spark, "microdata")
    landed = []
    for kind in ("housing", "person"):
        rows = read_archive_table(archives.where(F.col("kind") == kind))
        rows.write.parquet(f"{root}/{kind}")
        landed.append(spark.read.schema(rows.schema).parquet(f"{root}/{kind}"))
    return landed[0].unionByName(landed[1])


def read_wage_workbooks(spark, data_dir):
    """Land the wage rows of the published workbooks as a table; returns it."""
    rows = read_workbooks(spark.read.parquet(table_path(data_dir, "wage_workbooks")))
    path = f"{_run_folder(spark, 'workbooks')}/wages"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


# --- checks and profiles ------------------------------------------------------------

def reconcile_microdata(spark, data_dir):
    """Per vintage, how far housing rows and person rows disagree."""
    return survey.reconcile(housing(spark, data_dir), persons(spark, data_dir))


def area_profiles(spark, data_dir):
    """Households, owner share and median income of regions and state batches by year."""
    return survey.area_profiles(housing(spark, data_dir, "TEN between 1 and 4"))


def occupation_crosscheck(spark, data_dir):
    """Workers and wages of the survey next to the wage sheet, by occupation group."""
    return crosscheck.occupation_crosscheck(persons(spark, data_dir, "ESR IN (1, 2)"), wage_sheet(spark, data_dir))
