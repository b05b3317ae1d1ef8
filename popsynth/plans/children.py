"""Children: how many, their relationships, ages, demographics and activity.

Everything a child needs from the adults (youngest and oldest age, races in
member order, any Hispanic adult) is one per-household aggregate of the adult
table, joined to the households.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from popsynth.codebook import TEEN_OCCUPATIONS
from popsynth.functions.draws import bernoulli, keyed_uniform, uniform_int
from popsynth.operators.lookup import age_label_bounds
from popsynth.operators.sampling import age_inside, join_small, weighted_draw
from popsynth.operators.steps import compiled_apart
from popsynth.plans.distributions import Distributions
from popsynth.plans.households import (ADULT_COLUMNS, pattern_meta, u,
                                       with_table_bracket)

V = {"state_code": "state_code", "year": "year"}
PATTERNS_WITH_CHILDREN = ("married_couple_with_children", "single_parent", "blended_family",
                          "multigenerational", "unmarried_partners")
PATTERNS_REQUIRING_CHILDREN = ("married_couple_with_children", "single_parent",
                               "blended_family")


def adult_profile(adults: DataFrame) -> DataFrame:
    """Per household: youngest and oldest adult age, races by member order,
    whether any adult is Hispanic or employed, and the adult count."""
    return adults.groupBy("household_id").agg(
        F.min("age").alias("youngest_age"), F.max("age").alias("oldest_age"),
        F.transform(F.array_sort(F.collect_list(F.struct("member_idx", "race"))),
                    lambda s: s["race"]).alias("adult_races"),
        F.bool_or(F.coalesce(F.col("hispanic_origin"), F.lit(False))).alias("any_hispanic"),
        F.count(F.lit(1)).cast("int").alias("n_adults"))


def _builtin_parent_bracket(age: Column) -> Column:
    return (F.when(age < 25, F.lit("18-24")).when(age < 35, F.lit("25-34"))
            .when(age < 45, F.lit("35-44")).when(age < 55, F.lit("45-54"))
            .otherwise(F.lit("55+")))


def _parent_bracket(df: DataFrame, dists: Distributions, age: Column, out: str) -> DataFrame:
    """The children-by-parent-age table's first label holding ``age``, else a
    built-in label (which the child-age table may not share)."""
    kids_table = dists.get("children_by_parent_age")
    df = with_table_bracket(df, kids_table, V, "parent_age_bracket", age, "_kids_bracket", "_kids_brackets")
    return df.withColumn(out, F.coalesce(F.col("_kids_bracket"), _builtin_parent_bracket(age))).drop("_kids_bracket")


def assign_child_count(hh: DataFrame, profile: DataFrame, dists: Distributions) -> DataFrame:
    """``child_count`` drawn at the youngest adult's bracket, clamped to the range."""
    h = hh.join(profile.hint("shuffle_hash"), "household_id", "left")
    h = _parent_bracket(h, dists, F.col("youngest_age"), "_pb")
    lo = pattern_meta("children_lo", F.col("pattern"))
    hi = pattern_meta("children_hi", F.col("pattern"))
    kids_table = dists.get("children_by_parent_age")
    if kids_table is not None:
        h = weighted_draw(h, kids_table, {**V, "_pb": "parent_age_bracket"}, ["num_children"], "weight",
                          u("child_count", None), {"num_children": "_drawn"}, "_cccdf")
    else:
        h = h.withColumn("_drawn", F.lit(None).cast("int"))
    raw = F.coalesce(F.col("_drawn").cast("long"), uniform_int(u("child_count", None), lo, hi))
    low = F.when(F.col("pattern").isin(*PATTERNS_REQUIRING_CHILDREN), F.greatest(F.lit(1), lo)) \
        .when((F.col("pattern") == "multigenerational") &
              F.col("multigenerational_subpattern").isin("grandparent_with_grandchildren",
                                                         "four_generations"),
              F.greatest(F.lit(1), lo)).otherwise(lo)
    count = F.when(F.col("pattern").isin(*PATTERNS_WITH_CHILDREN) & F.col("n_adults").isNotNull(),
                   F.greatest(low, F.least(hi, raw))).otherwise(F.lit(0))
    return h.withColumn("child_count", count.cast("int")).drop("_pb", "_drawn")


def _shuffled(arr: Column, tag: str) -> Column:
    """``arr`` in an order fixed by keyed hashes of (tag, household, position)."""
    keyed = F.transform(arr, lambda x, i: F.struct(
        F.xxhash64(F.lit(tag), F.col("draw_key"), i).alias("k"), x.alias("v")))
    return F.transform(F.array_sort(keyed), lambda s: s["v"])


def child_roles() -> Column:
    """The ordered relationship list of a household's children."""
    n, p, sub = F.col("child_count"), F.col("pattern"), F.col("multigenerational_subpattern")
    n_half = F.greatest(F.lit(1), F.floor(n / 2).cast("int"))

    def rep(role: str, k: Column) -> Column:
        return F.array_repeat(F.lit(role), F.greatest(k, F.lit(0)).cast("int"))

    mixed = _shuffled(F.concat(rep("biological_child", n - n_half), rep("stepchild", n_half)),
                      "blend")
    four = F.when(n >= 2, _shuffled(F.concat(rep("biological_child", n - n_half),
                                             rep("grandchild", n_half)), "fourgen")) \
        .otherwise(F.array(F.when(keyed_uniform("fourgen_one", "draw_key") < 0.5,
                                  F.lit("biological_child")).otherwise(F.lit("grandchild"))))
    return (F.when(n <= 0, F.array().cast("array<string>"))
            .when(p == "blended_family", mixed)
            .when((p == "multigenerational") & (sub == "grandparent_with_grandchildren"),
                  rep("grandchild", n))
            .when((p == "multigenerational") & (sub == "four_generations"), four)
            .otherwise(rep("biological_child", n)))


def expand_children(hh: DataFrame) -> DataFrame:
    """One row per child, numbered after the adults."""
    c = hh.select("household_id", "draw_key", "state_code", "year", "bls_year", "pattern",
                  "multigenerational_subpattern", "n_adults", "youngest_age", "oldest_age",
                  "adult_races", "any_hispanic",
                  F.posexplode(child_roles()).alias("_pos", "relationship"))
    return c.withColumn("member_idx", (F.col("n_adults") + F.col("_pos")).cast("int")).drop("_pos")


def assign_child_age(children: DataFrame, dists: Distributions) -> DataFrame:
    """``age``: from the child-age table at the reference adult's bracket (the
    oldest adult for a grandchild, else the youngest), capped by that adult's
    age minus 28 or 14; uniform up to the cap without a match."""
    grand = F.col("relationship") == "grandchild"
    ref_age = F.when(grand, F.col("oldest_age")).otherwise(F.col("youngest_age"))
    cap = F.least(F.lit(17), ref_age - F.when(grand, F.lit(28)).otherwise(F.lit(14)))
    c = children.withColumn("_cap", cap)
    c = _parent_bracket(c, dists, ref_age, "_rb")
    child_age_table = dists.get("child_age_distributions")
    if child_age_table is not None:
        lo, hi = age_label_bounds(F.col("child_age_group"))
        c = weighted_draw(c, child_age_table.withColumns({"lo": lo, "hi": hi}), {**V, "_rb": "parent_age_bracket"},
                          ["child_age_group", "lo", "hi"], "weight", u("child_group"),
                          {"child_age_group": "_grp", "lo": "_lo", "hi": "_hi"}, "_cacdf", ["child_age_group"])
    else:
        c = c.withColumns({"_grp": F.lit(None).cast("string"), "_lo": F.lit(None).cast("long"),
                           "_hi": F.lit(None).cast("long")})
    drawn = F.coalesce(age_inside(F.col("_lo"), F.col("_hi"), u("child_age"), u("child_age_tail"), 2.0),
                       uniform_int(u("child_age"), 0, 17))
    age = (F.when(F.col("_cap") < 0, F.lit(0))
           .when(F.col("_grp").isNotNull(), F.greatest(F.lit(0), F.least(F.col("_cap"), drawn)))
           .otherwise(uniform_int(u("child_age"), 0, F.col("_cap"))))
    return c.withColumn("age", age.cast("int")).drop("_cap", "_rb", "_grp", "_lo", "_hi")


def inherit_demographics(children: DataFrame) -> DataFrame:
    """Sex evenly; race from the adults (shared race, else two_or_more at .7,
    else a random adult's); Hispanic at .9 when any adult is; never disabled."""
    races = F.filter(F.col("adult_races"), lambda r: r.isNotNull())
    n = F.size(races)
    pick_one = F.element_at(races, (F.floor(u("child_race_pick") * n) + 1).cast("int"))
    race = (F.when(n == 0, F.lit("two_or_more"))
            .when(F.size(F.array_distinct(races)) == 1, F.element_at(races, 1))
            .when(u("child_race") < 0.7, F.lit("two_or_more"))
            .otherwise(pick_one))
    return children.withColumns({
        "sex": F.when(u("child_sex") < 0.5, F.lit("M")).otherwise(F.lit("F")),
        "race": race,
        "hispanic_origin": F.when(F.coalesce(F.col("any_hispanic"), F.lit(False)),
                                  bernoulli(u("child_hispanic"), 0.9)).otherwise(F.lit(False)),
        "has_disability": F.lit(False),
    })


def assign_child_activity(children: DataFrame) -> DataFrame:
    """Schooling by age; a job for some teenagers among six fixed occupations."""
    age = F.col("age")
    education = (F.when(age < 5, F.lit("none")).when(age < 6, F.lit("preschool"))
                 .when(age < 14, F.lit("elementary_middle")).otherwise(F.lit("high_school")))
    works = (F.when(age < 14, F.lit(False))
             .when(age < 16, bernoulli(u("teen_job"), 0.10))
             .otherwise(bernoulli(u("teen_job"), 0.35)))
    jobs = F.array(*[F.struct(F.lit(c).alias("code"), F.lit(t).alias("title"))
                     for c, t in TEEN_OCCUPATIONS])
    job = F.element_at(jobs, (F.floor(u("teen_job_pick") * len(TEEN_OCCUPATIONS)) + 1).cast("int"))
    return children.withColumns({
        "education": education,
        "employment_status": F.when(works, F.lit("employed")).otherwise(F.lit("not_in_labor_force")),
        "occupation_code": F.when(works, job["code"]),
        "occupation_title": F.when(works, job["title"]),
    })


def build_children(hh: DataFrame, adults: DataFrame, dists: Distributions, stages: dict | None = None,
                   cut: Callable[[DataFrame], DataFrame] = lambda df: df) -> tuple[DataFrame, DataFrame]:
    """Households with child counts, and their children with every stage applied.
    ``cut`` stores the households, which would be counted again for the children."""
    rec = stages if stages is not None else {}
    profile = adult_profile(adults)
    hh = rec.setdefault("child_count", cut(assign_child_count(hh, profile, dists)))
    children = rec.setdefault("children_expanded", compiled_apart(expand_children(hh)))
    children = rec.setdefault("child_ages", compiled_apart(assign_child_age(children, dists)))
    children = rec.setdefault("child_demographics", compiled_apart(inherit_demographics(children)))
    children = rec.setdefault("children", compiled_apart(assign_child_activity(children)))
    hh = hh.drop("youngest_age", "oldest_age", "adult_races", "any_hispanic")
    return hh, children.select(*ADULT_COLUMNS)


__all__ = ["build_children", "adult_profile", "assign_child_count", "expand_children",
           "assign_child_age", "inherit_demographics", "assign_child_activity",
           "join_small"]
