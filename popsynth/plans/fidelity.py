"""Checks that generated households resemble the survey they come from.

Both sides are summed to one row per cell, or per distinct income, before they
meet.  So the joins and windows here work on small tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from popsynth.codebook import BINS
from popsynth.operators.lookup import first_holding, literal_brackets
from popsynth.operators.survey import classify_households
from popsynth.plans.distributions import Distributions

VINTAGE = ["state_code", "year"]
CELL = [*VINTAGE, "measure", "age_bracket", "cell_group"]
OWNERS = ("owner_with_mortgage", "owner_free_clear")


def _fitted_cells(dists: Distributions) -> DataFrame:
    """(cell, outcome, weight) of the employment, education and tenure tables."""
    def cells(table: str, measure: str, group: Column, outcome: Column, weight: str) -> DataFrame:
        return dists.get(table).select(*VINTAGE, F.lit(measure).alias("measure"), "age_bracket",
                                       group.alias("cell_group"), outcome.alias("outcome"),
                                       F.col(weight).alias("weight"))

    tenure = F.when(F.col("tenure").isin(*OWNERS), "owner").otherwise("renter")
    return (cells("employment_by_age", "employment", F.col("sex"), F.col("employment_status"), "weight")
            .unionByName(cells("education_by_age", "education", F.lit("all"), F.col("education_level"),
                               "weighted_count"))
            .unionByName(cells("homeownership_rates", "tenure", F.col("income_bracket"), tenure,
                               "weighted_count"))
            .groupBy(*CELL, "outcome").agg(F.sum("weight").alias("weight")))


def _label(bins: str, value: str, bounds: str = "age") -> Column:
    """The label that holds a value, read as it is written: 25 is in 25-34."""
    return first_holding(literal_brackets(BINS[bins][1], bounds), F.col(value))


def _generated_cells(households: DataFrame, persons: DataFrame) -> DataFrame:
    """(cell, outcome, held): generated adults and households, counted by cell."""
    def measure(name: str, age: Column, group: Column, outcome: Column) -> Column:
        return F.struct(F.lit(name).alias("measure"), age.alias("age_bracket"),
                        group.alias("cell_group"), outcome.alias("outcome"))

    homes = households.select("household_id", F.col("state").alias("state_code"), "year",
                              "householder_age", "total_household_income", "is_owner")
    sex = F.when(F.col("sex") == "M", "male").otherwise("female")
    adults = persons.where("age >= 18").select(
        *VINTAGE, F.explode(F.array(
            measure("employment", _label("employment_age", "age"), sex, F.col("employment_status")),
            measure("education", _label("education_age", "age"), F.lit("all"), F.col("education")),
        )).alias("cell"))
    tenure = homes.select(*VINTAGE, measure(
        "tenure", _label("tenure_age", "householder_age"),
        _label("tenure_income", "total_household_income", "dollar"),
        F.when(F.col("is_owner"), "owner").otherwise("renter")).alias("cell"))
    return (adults.unionByName(tenure).select(*VINTAGE, "cell.*")
            .groupBy(*CELL, "outcome").agg(F.count("*").alias("held")))


def balance_members(households: DataFrame, persons: DataFrame, dists: Distributions) -> DataFrame:
    """Fitted next to generated shares of employment, education and tenure.

    One row per vintage, measure, cell and outcome of the fitted tables.
    ``members`` counts the generated adults (for tenure: households) in the
    cell; without any, ``generated_share`` is null.
    """
    fitted, made = _fitted_cells(dists), _generated_cells(households, persons)
    members = made.groupBy(*CELL).agg(F.sum("held").alias("members"))
    whole = F.sum("weight").over(Window.partitionBy(*CELL))
    return (fitted.withColumn("fitted_share", F.try_divide(F.col("weight").cast("double"), whole))
            .join(members, CELL, "left").join(made, [*CELL, "outcome"], "left")
            .select(*CELL, "outcome", "fitted_share", F.coalesce("members", F.lit(0)).alias("members"),
                    (F.coalesce("held", F.lit(0)) / F.col("members")).alias("generated_share")))


def income_fidelity(housing: DataFrame, persons: DataFrame, generated: DataFrame) -> DataFrame:
    """Household incomes of the survey and of generated households, by pattern.

    ``generated`` has state, year, pattern and total_household_income.  A
    survey unit counts as often as it weighs.  ``distance`` is the largest gap,
    over all incomes, between the two shares of households at or below it.
    """
    keys = [*VINTAGE, "pattern"]
    known = housing.where("HINCP IS NOT NULL AND WGTP > 0")
    survey = (classify_households(known, persons, keep=("HINCP",))
              .groupBy(*keys, F.col("HINCP").alias("income"))
              .agg(F.sum("WGTP").alias("surveyed"), F.lit(0).cast("bigint").alias("made")))
    drawn = (generated.groupBy(F.col("state").alias("state_code"), "year", "pattern",
                               F.col("total_household_income").alias("income"))
             .agg(F.lit(0).cast("bigint").alias("surveyed"), F.count("*").alias("made")))
    group = Window.partitionBy(*keys)
    up_to = group.orderBy("income").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sides = ("surveyed", "made")
    running = (survey.unionByName(drawn).groupBy(*keys, "income").agg(*(F.sum(s).alias(s) for s in sides))
               .select(*keys, "income", *(F.sum(s).over(up_to).alias(s) for s in sides),
                       *(F.sum(s).over(group).alias(f"all_{s}") for s in sides)))

    def median(side: str) -> Column:
        reached = (F.col(f"all_{side}") > 0) & (2 * F.col(side) >= F.col(f"all_{side}"))
        return F.min(F.when(reached, F.col("income")))

    gap = F.abs(F.try_divide("surveyed", "all_surveyed") - F.try_divide("made", "all_made"))
    return running.where("all_surveyed > 0").groupBy(*keys).agg(
        median("surveyed").alias("survey_median"), median("made").alias("generated_median"),
        F.max("all_made").alias("generated_households"), F.max(gap).alias("distance"))
