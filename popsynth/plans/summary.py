"""Roll-ups of generated persons and households, nesting and the pattern catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from popsynth.functions.stats import share_pct
from popsynth.plans.households import pattern_meta
from popsynth.plans.income import INCOME_COLUMNS

PERSON_FIELDS = ["member_idx", "person_id", "relationship", "age", "sex", "race",
                 "hispanic_origin", "employment_status", "education", "occupation_code",
                 "occupation_title", "has_disability", "is_adult", "is_dependent",
                 *INCOME_COLUMNS, "total_income", "student_loan_interest", "educator_expenses",
                 "ira_contributions"]
HOUSEHOLD_FIELDS = ["household_id", "state", "year", "pattern", "expected_complexity",
                    "multigenerational_subpattern", "expected_adults", "expected_children_range",
                    "adult_count", "child_count", "is_married", "total_household_income",
                    "property_taxes", "mortgage_interest", "state_income_tax", "medical_expenses",
                    "charitable_contributions", "student_loan_interest", "educator_expenses",
                    "ira_contributions", "child_care_expenses", "education_expenses",
                    "total_itemized_deductions", "total_above_line_deductions",
                    "validation_score"]


def person_summary(persons: DataFrame) -> DataFrame:
    """Total income and adult, child, employed and senior flags per person."""
    total = sum((F.coalesce(F.col(c), F.lit(0)) for c in INCOME_COLUMNS), F.lit(0))
    return persons.select(
        "household_id", "member_idx", total.cast("long").alias("total_income"),
        (F.col("age") >= 18).alias("is_adult"), (F.col("age") < 18).alias("is_child"),
        (F.col("employment_status") == "employed").alias("is_employed"),
        (F.col("age") >= 65).alias("is_senior"))


def household_summary(persons: DataFrame) -> DataFrame:
    """Per household: income, adult and child counts, marriage, minors, householder."""
    total = sum((F.coalesce(F.col(c), F.lit(0)) for c in INCOME_COLUMNS), F.lit(0))
    head = F.col("relationship") == "householder"
    return persons.groupBy("household_id").agg(
        F.sum(total).cast("long").alias("total_household_income"),
        F.count_if(F.col("age") >= 18).cast("int").alias("adult_count"),
        F.count_if(F.col("age") < 18).cast("int").alias("child_count"),
        F.bool_or(F.coalesce(F.col("relationship") == "spouse", F.lit(False))).alias("is_married"),
        (F.count_if(F.col("age") < 18) > 0).alias("has_minors"),
        F.min(F.when(head, F.col("member_idx"))).cast("int").alias("householder_idx"))


def person_records(members: DataFrame) -> DataFrame:
    """Generated members with ids, flags and total income, in output form."""
    total = sum((F.coalesce(F.col(c), F.lit(0)) for c in INCOME_COLUMNS), F.lit(0))
    return members.withColumns({
        "person_id": F.concat("household_id", F.lit("-"), "member_idx"),
        "is_adult": F.col("age") >= 18,
        "is_dependent": F.lit(False),
        "total_income": total.cast("long"),
    })


def nest_households(households: DataFrame, persons: DataFrame,
                    person_fields=None, household_fields=None) -> DataFrame:
    """One row per household with its members ordered by member_idx.

    The per-household ``collect_list`` holds one household's members (a few
    rows).
    """
    person_fields = person_fields or PERSON_FIELDS
    household_fields = household_fields or HOUSEHOLD_FIELDS
    members = persons.groupBy("household_id").agg(
        F.array_sort(F.collect_list(F.struct(*person_fields))).alias("members"))
    h = households
    if "state" not in h.columns:
        h = h.withColumnRenamed("state_code", "state")
    if "validation_score" not in h.columns:
        h = h.withColumn("validation_score", F.lit(None).cast("double"))
    return h.select(*household_fields).join(members, "household_id", "left").withColumn(
        "members", F.coalesce(F.col("members"), F.array()))


def write_household_documents(nested: DataFrame, path: str) -> None:
    """One JSON document per household, null fields kept."""
    nested.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def pattern_catalog(patterns: DataFrame) -> DataFrame:
    """A vintage's patterns with weight, share, complexity and expected children."""
    vw = Window.partitionBy("state_code", "year")
    p = F.col("pattern")
    return patterns.select(
        "state_code", "year", "pattern", "weight",
        share_pct(F.col("weight"), F.sum("weight").over(vw)).alias("percentage"),
        pattern_meta("complexity", p).alias("complexity"),
        F.array(pattern_meta("children_lo", p).cast("int"),
                pattern_meta("children_hi", p).cast("int")).alias("expected_children"),
        F.row_number().over(vw.orderBy(F.desc("weight"), "pattern")).alias("rank"))


def generation_balance(households: DataFrame, requests: DataFrame,
                       patterns: DataFrame) -> DataFrame:
    """Per vintage and pattern: the fitted pattern share next to the share of
    the households drawn for requests that constrain neither pattern nor
    complexity, as a check that generation follows its tables.

    ``households`` has request_id, state_code, year and pattern (the drawn
    households); ``requests`` has request_id, pattern and complexity.  Both
    sides are grouped to one row per vintage and pattern before they meet,
    so the join is between small tables.  Patterns fitted but never drawn
    show 0 households.
    """
    free = requests.where(F.col("pattern").isNull() & F.col("complexity").isNull()).select(
        "request_id")
    drawn = (households.join(free, "request_id", "left_semi")
             .groupBy("state_code", "year", "pattern")
             .agg(F.count(F.lit(1)).alias("generated_households")))
    vintages = drawn.select("state_code", "year").distinct()
    fitted = patterns.join(vintages, ["state_code", "year"], "left_semi").select(
        "state_code", "year", "pattern", F.col("percentage").alias("fitted_percentage"))
    both = fitted.join(drawn, ["state_code", "year", "pattern"], "full_outer").withColumn(
        "generated_households", F.coalesce(F.col("generated_households"), F.lit(0)))
    vw = Window.partitionBy("state_code", "year")
    gen = share_pct(F.col("generated_households"), F.sum("generated_households").over(vw))
    return both.select(
        "state_code", "year", "pattern", "fitted_percentage", "generated_households",
        gen.alias("generated_percentage"),
        (gen - F.col("fitted_percentage")).alias("difference"))
