"""Federal tax returns of generated households.

A household's adults file in units: the householder and a spouse together,
with all members under 18 as dependents, and every other adult alone.  The
amounts of tax year 2023 serve all years.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from popsynth.functions.draws import dollars

#: Standard deductions by filing status.
STANDARD_DEDUCTION = {"married_filing_jointly": 27_700, "head_of_household": 20_800, "single": 13_850}
#: Marginal rates in percent, and the taxable income at which each of the later ones begins.
RATES = (10, 12, 22, 24, 32, 35, 37)
BOUNDS = {
    "married_filing_jointly": (22_000, 89_450, 190_750, 364_200, 462_500, 693_750),
    "head_of_household": (15_700, 59_850, 95_350, 182_100, 231_250, 578_100),
    "single": (11_000, 44_725, 95_375, 182_100, 231_250, 578_125),
}
ABOVE_THE_LINE = ("student_loan_interest", "educator_expenses", "ira_contributions")


def _by_status(values: dict[str, Column]) -> Column:
    first, *others = values
    out = F.when(F.col("filing_status") == first, values[first])
    for status in others:
        out = out.when(F.col("filing_status") == status, values[status])
    return out


def marginal_tax(income: Column, bounds: tuple[int, ...]) -> Column:
    """Each rate times the income between its bounds, cents dropped."""
    cents = income * RATES[0]
    for bound, rate, before in zip(bounds, RATES[1:], RATES):
        cents += F.greatest(income - bound, F.lit(0)) * (rate - before)
    return dollars(cents / 100)


def tax_returns(households: DataFrame, persons: DataFrame) -> DataFrame:
    """One row per filing unit; every member of a household is in exactly one."""
    head, spouse, child = F.col("relationship") == "householder", F.col("relationship") == "spouse", F.col("age") < 18
    own = F.when(head | spouse | child, F.lit(-1)).otherwise(F.col("member_idx"))
    filer = ~child
    above = sum((F.coalesce(c, F.lit(0)) for c in ABOVE_THE_LINE), F.lit(0))
    units = persons.groupBy("household_id", own.alias("unit")).agg(
        F.coalesce(F.min(F.when(head, F.col("member_idx"))), F.min("member_idx")).cast("int").alias("primary_filer"),
        F.when(F.bool_or(spouse), "married_filing_jointly").when(F.bool_or(child), "head_of_household")
        .otherwise("single").alias("filing_status"),
        F.array_sort(F.collect_list(F.struct(F.col("member_idx").cast("int").alias("member_idx"), "relationship",
                                             F.col("age").cast("int").alias("age"), "total_income"))).alias("members"),
        F.sum(F.when(filer, above).otherwise(0)).cast("bigint").alias("above_line_deductions"),
        F.sum(F.when(filer, F.col("total_income")).otherwise(0)).alias("income"))
    homes = households.select("household_id", F.col("state").alias("state_code"), "year",
                              F.col("total_itemized_deductions").cast("bigint").alias("itemized"))
    standard = _by_status({s: F.lit(v) for s, v in STANDARD_DEDUCTION.items()})
    returns = units.join(homes, "household_id").withColumns({
        "adjusted_gross_income": F.greatest(F.col("income") - F.col("above_line_deductions"), F.lit(0)).cast("bigint"),
        "total_itemized_deductions": F.when(F.col("unit") == -1, F.col("itemized"))})
    returns = returns.withColumn("deduction", F.greatest(standard, "total_itemized_deductions").cast("bigint"))
    returns = returns.withColumn("taxable_income", F.greatest(
        F.col("adjusted_gross_income") - F.col("deduction"), F.lit(0)).cast("bigint"))
    tax = _by_status({s: marginal_tax(F.col("taxable_income"), bounds) for s, bounds in BOUNDS.items()})
    return returns.select(
        "household_id", "state_code", "year", "primary_filer", "filing_status", "members", "above_line_deductions",
        "adjusted_gross_income", "total_itemized_deductions", "deduction", "taxable_income", tax.alias("total_tax"))
