"""The 22 fitted distribution tables.

Each function takes landed (valid, de-duplicated) inputs and returns one
table for every vintage at once: every grouping carries ``state_code`` and
``year``.  The row filters are also exported (``*_ROWS``) so a caller can
apply them before de-duplication, where they shrink the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from popsynth.codebook import BINS
from popsynth.functions.bins import bucketize
from popsynth.functions.recode import (education_level, employment_label,
                                       sex_label, soc_major)
from popsynth.functions.stats import round_n, share_pct
from popsynth.operators.survey import (amount_summary, classify_households,
                                       exact_median, weighted_median,
                                       weighted_rate, weighted_share)
from popsynth.schemas import UNIT_KEY
from popsynth.sources.wages import coerce_suppressed, select_state_wages

V = ["state_code", "year"]


def _bin(col: str, name: str) -> Column:
    edges, labels = BINS[name]
    return bucketize(F.col(col), edges, labels)


# Row filters (SQL predicates), usable before de-duplication.
EMPLOYMENT_ROWS = "AGEP >= 18"
SOCIAL_SECURITY_ROWS = "SSP > 0 OR SSIP > 0"
RETIREMENT_ROWS = "RETP > 0"
INTEREST_ROWS = "INTP > 0"
PROPERTY_TAX_ROWS = "TEN IN (1, 2) AND TAXAMT > 0"
MORTGAGE_ROWS = "TEN = 1 AND MRGP > 0"
TENURE_ROWS = "TEN IN (1, 2, 3, 4)"
EDUCATION_ROWS = "SCHL IS NOT NULL"
DISABILITY_ROWS = "DIS IS NOT NULL"
OTHER_INCOME_ROWS = "OIP > 0 AND ESR IS NOT NULL"
ASSISTANCE_ROWS = "PAP > 0"
ADULT_CHILD_ROWS = "RELSHIPP IN (22, 23, 24, 36) AND AGEP >= 18"
OCCUPATION_EDUCATION_ROWS = "ESR IN (1, 2, 4, 5) AND OCCP IS NOT NULL AND SCHL IS NOT NULL"
EARNER_ROWS = "ESR IN (1, 2) AND WAGP > 0 AND AGEP >= 18"
SELF_EMPLOYMENT_ROWS = "ESR IN (1, 2) AND OCCP IS NOT NULL"
HOUSEHOLDER_ROWS = "RELSHIPP = 20"
CHILD_OR_HOUSEHOLDER_ROWS = "RELSHIPP IN (20, 22, 23, 24)"
STEPCHILD_ROWS = "RELSHIPP IN (22, 23, 24)"
MULTIGENERATION_ROWS = "RELSHIPP IN (26, 27)"


def household_patterns(housing: DataFrame, persons: DataFrame) -> DataFrame:
    """Weighted share of each vintage's housing units in each pattern."""
    units = classify_households(housing, persons)
    out = weighted_share(units, V, ["pattern"], "WGTP", out="weight")
    return out.select("state_code", "pattern", "percentage", "weight", "year")


def employment_by_age(persons: DataFrame) -> DataFrame:
    """Employment status shares of adults within (age bracket, sex)."""
    p = persons.where(EMPLOYMENT_ROWS).select(
        *V, "PWGTP", _bin("AGEP", "employment_age").alias("age_bracket"),
        sex_label().alias("sex"), employment_label().alias("employment_status"))
    out = weighted_share(p, V + ["age_bracket", "sex"], ["employment_status"], "PWGTP")
    return out.select("state_code", "age_bracket", "sex", "employment_status",
                      "percentage", "weight", "year")


def children_by_parent_age(housing: DataFrame, persons: DataFrame) -> DataFrame:
    """Share of own-children counts by householder age bracket (unit weights)."""
    heads = persons.where(HOUSEHOLDER_ROWS).select(*UNIT_KEY, "AGEP")
    j = housing.select(*UNIT_KEY, "WGTP", "NOC").join(heads, UNIT_KEY, "inner")
    j = j.select(*V, "WGTP", _bin("AGEP", "children_parent_age").alias("parent_age_bracket"),
                 F.col("NOC").alias("num_children"))
    out = weighted_share(j, V + ["parent_age_bracket"], ["num_children"], "WGTP")
    return out.select("state_code", "parent_age_bracket", "num_children", "percentage",
                      "weight", "year")


def child_age_distributions(persons: DataFrame) -> DataFrame:
    """Share of children's age groups by householder age bracket (child weights)."""
    heads = persons.where(HOUSEHOLDER_ROWS).select(*UNIT_KEY, F.col("AGEP").alias("head_age"))
    kids = persons.where(F.col("RELSHIPP").isin(22, 23, 24)).select(*UNIT_KEY, "AGEP", "PWGTP")
    j = kids.join(heads, UNIT_KEY, "inner").select(
        *V, "PWGTP", _bin("head_age", "child_parent_age").alias("parent_age_bracket"),
        _bin("AGEP", "child_age").alias("child_age_group"))
    out = weighted_share(j, V + ["parent_age_bracket"], ["child_age_group"], "PWGTP")
    return out.select("state_code", "parent_age_bracket", "child_age_group", "percentage",
                      "weight", "year")


def _amount_table(df: DataFrame, bracket: Column, amount: Column, weight: str,
                  bracket_name: str) -> DataFrame:
    d = df.select(*V, F.col(weight).alias("_wt"), bracket.alias(bracket_name),
                  amount.alias("_amount"))
    out = amount_summary(d, V + [bracket_name], "_amount", "_wt")
    return out.select("state_code", bracket_name, "mean_amount", "median_amount",
                      "weight", "year")


def social_security_amount() -> Column:
    return F.coalesce(F.col("SSP"), F.lit(0)) + F.coalesce(F.col("SSIP"), F.lit(0))


def mortgage_amount() -> Column:
    return F.col("MRGP").cast("double") * F.lit(12.0) * F.lit(0.7)


def social_security(persons: DataFrame) -> DataFrame:
    """Weighted mean, median and weight of SSP + SSIP by age bracket."""
    p = persons.where(SOCIAL_SECURITY_ROWS)
    return _amount_table(p, _bin("AGEP", "social_security_age"), social_security_amount(),
                         "PWGTP", "age_bracket")


def retirement_income(persons: DataFrame) -> DataFrame:
    """Weighted mean, median and weight of retirement income by age bracket."""
    p = persons.where(RETIREMENT_ROWS)
    return _amount_table(p, _bin("AGEP", "retirement_age"), F.col("RETP"), "PWGTP",
                         "age_bracket")


def interest_and_dividend_income(persons: DataFrame) -> DataFrame:
    """Weighted share of positive interest/dividend income per amount bracket."""
    p = persons.where(INTEREST_ROWS).select(
        *V, "PWGTP", _bin("INTP", "interest_amount").alias("income_bracket"))
    out = weighted_share(p, V, ["income_bracket"], "PWGTP")
    return out.select("state_code", "income_bracket", "percentage", "weight", "year")


def property_taxes(housing: DataFrame) -> DataFrame:
    """Owners' property tax: weighted mean, median, weight by income bracket."""
    h = housing.where(PROPERTY_TAX_ROWS)
    return _amount_table(h, _bin("HINCP", "housing_income"), F.col("TAXAMT"), "WGTP",
                         "income_bracket")


def mortgage_interest(housing: DataFrame) -> DataFrame:
    """Estimated yearly mortgage interest (MRGP * 12 * 0.7) by income bracket."""
    h = housing.where(MORTGAGE_ROWS)
    return _amount_table(h, _bin("HINCP", "housing_income"), mortgage_amount(), "WGTP",
                         "income_bracket")


def tenure_label() -> Column:
    t = F.col("TEN")
    return (F.when(t == 1, F.lit("owner_with_mortgage"))
            .when(t == 2, F.lit("owner_free_clear"))
            .when(t.isin(3, 4), F.lit("renter")))


def homeownership_rates(housing: DataFrame) -> DataFrame:
    """Tenure shares within each (householder age, income) cell."""
    if "HHLDRAGEP" in housing.columns:
        age = _bin("HHLDRAGEP", "tenure_age")
    else:
        age = F.lit("all_ages")
    edges, labels = BINS["tenure_income"]
    income = bucketize(F.coalesce(F.col("HINCP"), F.lit(0)), edges, labels)
    h = housing.where(TENURE_ROWS).select(
        *V, "WGTP", age.alias("age_bracket"), income.alias("income_bracket"),
        tenure_label().alias("tenure"))
    out = weighted_share(h, V + ["age_bracket", "income_bracket"], ["tenure"], "WGTP",
                         out="weighted_count")
    return out.select("state_code", "age_bracket", "income_bracket", "tenure", "percentage",
                      "weighted_count", "year")


def education_by_age(persons: DataFrame) -> DataFrame:
    """Education level shares within each adult age bracket."""
    p = persons.where(EDUCATION_ROWS).select(
        *V, "PWGTP", _bin("AGEP", "education_age").alias("age_bracket"),
        education_level().alias("education_level"))
    out = weighted_share(p, V + ["age_bracket"], ["education_level"], "PWGTP",
                         out="weighted_count")
    return out.select("state_code", "age_bracket", "education_level", "percentage",
                      "weighted_count", "year")


def disability_by_age(persons: DataFrame) -> DataFrame:
    """Weighted disability rate by age bracket."""
    p = persons.where(DISABILITY_ROWS).select(
        *V, "PWGTP", "DIS", _bin("AGEP", "disability_age").alias("age_bracket"))
    out = weighted_rate(p, V + ["age_bracket"], F.col("DIS") == 1, "PWGTP",
                        rate="disability_percentage", total="total_weighted")
    return out.select("state_code", "age_bracket", "disability_percentage",
                      "total_weighted", "year")


def _bracket_shares_with_centre(df: DataFrame, by: list[str], bracket: str,
                                amount: str, weight: str) -> DataFrame:
    """Weighted shares of brackets within ``by`` plus unweighted mean/median."""
    s = amount_summary(df, by + [bracket], amount, weight, weighted_mean=False,
                       out_weight="weighted_count")
    total = F.sum("weighted_count").over(Window.partitionBy(*by))
    return s.withColumn("percentage", share_pct(F.col("weighted_count"), total))


def other_income_by_employment_status(persons: DataFrame) -> DataFrame:
    """Other-income brackets by numeric ESR: shares, unweighted mean and median."""
    p = persons.where(OTHER_INCOME_ROWS).select(
        *V, "PWGTP", F.col("ESR").alias("employment_status"),
        _bin("OIP", "other_income_amount").alias("income_bracket"), F.col("OIP"))
    out = _bracket_shares_with_centre(p, V + ["employment_status"], "income_bracket",
                                      "OIP", "PWGTP")
    return out.select("state_code", "employment_status", "income_bracket", "percentage",
                      "mean_amount", "median_amount", "weighted_count", "year")


def public_assistance_income(persons: DataFrame) -> DataFrame:
    """Public-assistance brackets: shares, unweighted mean and median."""
    p = persons.where(ASSISTANCE_ROWS).select(
        *V, "PWGTP", _bin("PAP", "assistance_amount").alias("income_bracket"), F.col("PAP"))
    out = _bracket_shares_with_centre(p, V, "income_bracket", "PAP", "PWGTP")
    return out.select("state_code", "income_bracket", "percentage", "mean_amount",
                      "median_amount", "weighted_count", "year")


def adult_child_ages(persons: DataFrame) -> DataFrame:
    """Age shares of adult children (own, step, foster) living at home."""
    p = persons.where(ADULT_CHILD_ROWS).select(
        *V, "PWGTP", _bin("AGEP", "adult_child_age").alias("age_bracket"))
    out = weighted_share(p, V, ["age_bracket"], "PWGTP", out="weighted_count")
    return out.select("state_code", "age_bracket", "percentage", "weighted_count", "year")


def _unit_pattern_share(units: DataFrame, avgs: dict) -> DataFrame:
    """Weighted pattern shares per vintage over classified units, plus means."""
    agg = units.where(F.col("pattern").isNotNull()).groupBy(*V, "pattern").agg(
        F.sum("WGTP").alias("weighted_count"),
        *[F.avg(c).alias(name) for name, c in avgs.items()])
    total = F.sum("weighted_count").over(Window.partitionBy(*V))
    return agg.withColumn("percentage", share_pct(F.col("weighted_count"), total))


def stepchild_patterns(housing: DataFrame, persons: DataFrame) -> DataFrame:
    """Mix of own and step children among units with stepchildren."""
    c = persons.groupBy(*UNIT_KEY).agg(
        F.count_if(F.col("RELSHIPP").isin(22, 23)).alias("bio"),
        F.count_if(F.col("RELSHIPP") == 24).alias("step")).where(F.col("step") > 0)
    u = c.join(housing.select(*UNIT_KEY, "WGTP"), UNIT_KEY, "inner")
    bio, step = F.col("bio"), F.col("step")
    pattern = (F.when((bio == 0) & (step == 1), F.lit("only_step_1"))
               .when(bio == 0, F.lit("only_step_2plus"))
               .when((bio == 1) & (step == 1), F.lit("bio_1_step_1"))
               .when((bio >= 2) & (step == 1), F.lit("bio_2plus_step_1"))
               .when(bio == 1, F.lit("bio_1_step_2plus"))
               .otherwise(F.lit("bio_2plus_step_2plus")))
    u = u.select(*V, "WGTP", pattern.alias("pattern"), (bio + step).alias("_kids"))
    out = _unit_pattern_share(u, {"avg_total_children": F.col("_kids")})
    return out.select("state_code", "pattern", "percentage", "weighted_count",
                      "avg_total_children", "year")


def multigenerational_patterns(housing: DataFrame, persons: DataFrame) -> DataFrame:
    """Mix of multigenerational household types with their mean size."""
    c = persons.groupBy(*UNIT_KEY).agg(
        F.bool_or(F.coalesce(F.col("RELSHIPP") == 26, F.lit(False))).alias("has_parent"),
        F.bool_or(F.coalesce(F.col("RELSHIPP") == 27, F.lit(False))).alias("has_grandchild"))
    c = c.where(F.col("has_parent") | F.col("has_grandchild"))
    u = c.join(housing.select(*UNIT_KEY, "WGTP", "NP"), UNIT_KEY, "inner")
    pattern = (F.when(F.col("has_parent") & F.col("has_grandchild"), F.lit("four_generations"))
               .when(F.col("has_grandchild"), F.lit("grandparent_with_grandchildren"))
               .otherwise(F.lit("adult_with_parent")))
    u = u.select(*V, "WGTP", "NP", pattern.alias("pattern"))
    out = _unit_pattern_share(u, {"avg_household_size": F.col("NP")})
    return out.select("state_code", "pattern", "percentage", "weighted_count",
                      "avg_household_size", "year")


def unmarried_partner_patterns(housing: DataFrame, persons: DataFrame) -> DataFrame:
    """Mix of unmarried-partner household types with mean adults and children."""
    r = F.col("RELSHIPP")
    c = persons.groupBy(*UNIT_KEY).agg(
        F.count_if(r == 33).alias("_partner"),
        F.count_if(F.col("AGEP") >= 18).alias("adults"),
        F.count_if(F.col("AGEP") < 18).alias("children"),
        F.count_if(r.isin(22, 23)).alias("_own"),
        F.count_if(r == 24).alias("_step"),
        F.count_if(r.isin(25, 30, 34)).alias("_other")).where(F.col("_partner") > 0)
    u = c.join(housing.select(*UNIT_KEY, "WGTP"), UNIT_KEY, "inner")
    pattern = (F.when(F.col("children") == 0, F.lit("couple_no_children"))
               .when((F.col("_own") > 0) & (F.col("_step") == 0), F.lit("couple_bio_children_only"))
               .when(F.col("_step") > 0, F.lit("couple_blended_family"))
               .when(F.col("_other") > 0, F.lit("couple_with_other_adults"))
               .otherwise(F.lit("couple_with_children")))
    u = u.select(*V, "WGTP", "adults", "children", pattern.alias("pattern"))
    out = _unit_pattern_share(u, {"avg_adults": F.col("adults"),
                                  "avg_children": F.col("children")})
    return out.select("state_code", "pattern", "percentage", "weighted_count",
                      "avg_adults", "avg_children", "year")


def bls_occupation_wages(sheet: DataFrame, codes=None) -> DataFrame:
    """Detailed occupations per state and year with whole-number wages."""
    w = select_state_wages(coerce_suppressed(sheet), codes, check_nonempty=False)
    w = w.where(~F.col("OCC_CODE").endswith("0000") & (F.col("TOT_EMP") > 0)
                & F.col("A_MEDIAN").isNotNull())

    def whole(c: Column) -> Column:
        return F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c)).cast("long")

    def pct(name: str) -> Column:
        return whole(F.coalesce(F.col(name), F.lit(0.0)))

    return w.select(
        F.col("OCC_CODE").alias("soc_code"), F.col("OCC_TITLE").alias("occupation_title"),
        "state_code", whole(F.col("TOT_EMP")).alias("employment_count"),
        whole(F.col("A_MEDIAN")).alias("median_annual_wage"),
        pct("A_PCT10").alias("p10_annual_wage"), pct("A_PCT25").alias("p25_annual_wage"),
        pct("A_PCT75").alias("p75_annual_wage"), pct("A_PCT90").alias("p90_annual_wage"),
        "year")


def _derived_years(df: DataFrame) -> DataFrame:
    return df.withColumn("pums_year", F.col("year")).withColumn("bls_year", F.col("year"))


def education_occupation_probabilities(persons: DataFrame) -> DataFrame:
    """Occupation major group shares within each education level of workers."""
    p = persons.where(OCCUPATION_EDUCATION_ROWS).select(
        *V, "PWGTP", education_level().alias("education_level"),
        soc_major().alias("soc_major_group"))
    out = _derived_years(weighted_share(p, V + ["education_level"], ["soc_major_group"],
                                        "PWGTP", out="weighted_count"))
    return out.select("education_level", "soc_major_group", "percentage", "weighted_count",
                      "state_code", "pums_year", "bls_year")


def age_income_adjustments(persons: DataFrame) -> DataFrame:
    """Weighted median wage per age bracket and its ratio to the overall median.

    All 11 brackets appear for each vintage with earners; the dense grid is
    made by exploding the literal label list per vintage, not by a join.
    """
    edges, labels = BINS["education_age"]
    earners = persons.where(EARNER_ROWS).select(
        *V, "PWGTP", "WAGP", bucketize(F.col("AGEP"), edges, labels).alias("age_bracket"))
    earners_b = earners.where(F.col("age_bracket").isNotNull())
    med = weighted_median(earners_b, V + ["age_bracket"], "WAGP", "PWGTP",
                          out="median_wage", out_weight="weighted_count")
    overall = exact_median(earners, V, "WAGP", out="_overall")
    grid = overall.select(*V, "_overall", F.posexplode(F.array(*[F.lit(x) for x in labels]))
                          .alias("_ord", "age_bracket"))
    j = grid.join(med, V + ["age_bracket"], "left")
    median_wage = F.coalesce(F.col("median_wage"), F.lit(0)).cast("long")
    out = j.select(
        "age_bracket", median_wage.alias("median_wage"),
        round_n(F.try_divide(median_wage.cast("double"), F.col("_overall")), 3)
        .alias("income_multiplier"),
        F.coalesce(F.col("weighted_count"), F.lit(0)).cast("long").alias("weighted_count"),
        *V)
    out = _derived_years(out)
    return out.select("age_bracket", "median_wage", "income_multiplier", "weighted_count",
                      "state_code", "pums_year", "bls_year")


def occupation_self_employment_probability(persons: DataFrame) -> DataFrame:
    """Weighted share of employed workers with self-employment income by group."""
    p = persons.where(SELF_EMPLOYMENT_ROWS).select(
        *V, "PWGTP", soc_major().alias("soc_major"),
        (F.coalesce(F.col("SEMP"), F.lit(0)) > 0).alias("_se"))
    out = _derived_years(weighted_rate(p, V + ["soc_major"], F.col("_se"), "PWGTP",
                                       rate="se_probability", total="total_weighted"))
    return out.select("soc_major", "se_probability", "total_weighted", "state_code",
                      "pums_year", "bls_year")
