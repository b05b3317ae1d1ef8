"""Workers and wages of the survey next to the wage sheet, by occupation group.

Survey codes and the sheet's codes number occupations differently.  Survey
codes fall into ranges that each belong to one major group of the sheet, so an
ordered list of range starts joins the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from popsynth.functions.bins import bucketize
from popsynth.operators.survey import weighted_median
from popsynth.sources.wages import coerce_suppressed, select_state_wages

#: First survey code of each range and its major group; a range ends where the next begins.
GROUP_STARTS = {
    10: "11", 500: "13", 1000: "15", 1300: "17", 1600: "19", 2000: "21", 2100: "23", 2200: "25", 2600: "27", 3000: "29",
    3600: "31", 3700: "33", 4000: "35", 4200: "37", 4300: "39", 4700: "41", 5000: "43", 6000: "45", 6200: "47", 7000: "49",
    7700: "51", 9000: "53", 9800: "55"}
#: Codes from here on have no group.
LAST_END = 9900

KEY = ["state_code", "year", "soc_major_group"]


def occupation_group(code: str) -> Column:
    """The wage sheet's major group of a survey occupation code; null if it has none."""
    return bucketize(code, [start - 1 for start in (*GROUP_STARTS, LAST_END)], list(GROUP_STARTS.values()))


def _share(column: str) -> Column:
    """Percentage of the state-year's sum; null if that is zero."""
    total = F.sum(column).over(Window.partitionBy("state_code", "year"))
    return F.try_divide(F.col(column) * 100.0, F.nullif(total.cast("double"), F.lit(0.0)))


def occupation_crosscheck(persons: DataFrame, wage_sheet: DataFrame) -> DataFrame:
    """One row per state, year and group on either side; a missing side is null."""
    workers = persons.where("ESR IN (1, 2)").select("state_code", "year", occupation_group("OCCP").alias("soc_major_group"),
                                                    "PWGTP", "WAGP").where("soc_major_group IS NOT NULL")
    median = weighted_median(workers.where("WAGP > 0"), KEY, "WAGP", "PWGTP", out="survey_median_wage", out_weight="earners")
    survey = (workers.groupBy(*KEY).agg(F.sum("PWGTP").alias("workers")).join(median, KEY, "left")
              .withColumn("worker_share", _share("workers")))
    sheet = select_state_wages(coerce_suppressed(wage_sheet.where("O_GROUP = 'major'")), check_nonempty=False).select(
        "state_code", "year", F.substring("OCC_CODE", 1, 2).alias("soc_major_group"), F.col("TOT_EMP").alias("employment"),
        F.col("A_MEDIAN").alias("sheet_median_wage")).withColumn("employment_share", _share("employment"))
    return survey.join(sheet, KEY, "full").select(
        *KEY, "workers", "worker_share", "survey_median_wage", "employment", "employment_share", "sheet_median_wage")
