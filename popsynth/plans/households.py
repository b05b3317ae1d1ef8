"""Households and their adults.

Stages are DataFrame -> DataFrame steps over a household table and an adult
table.  Adults come from a ``posexplode`` of each household's role list, and
every lookup is a broadcast join of a small fitted table, so neither table is
shuffled.  All randomness is keyed (``draw_key``, ``member_idx``, tag).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from popsynth.codebook import (EDUCATION_TO_OCCUPATION_LEVEL, PATTERNS)
from popsynth.functions.draws import bernoulli, dollars, exponential, keyed_uniform, uniform_int
from popsynth.operators.lookup import (HIGH, LOW, age_label_bounds, bracket_arrays,
                                       checked_broadcast, first_holding)
from popsynth.operators.sampling import age_inside, draw_table, join_small, weighted_draw, with_pick
from popsynth.operators.steps import compiled_apart
from popsynth.plans.distributions import Distributions

V = {"state_code": "state_code", "year": "year"}
HOUSEHOLD_KEY = "household_id"


def u(tag: str, member: Column | str | None = "member_idx") -> Column:
    """The keyed uniform for draw ``tag`` of a household (and member)."""
    if member is None:
        return keyed_uniform(tag, "draw_key")
    return keyed_uniform(tag, "draw_key", member)


def pattern_meta(col: str, pattern: Column) -> Column:
    """Look up one metadata field of a pattern; unknown patterns use ``other``."""
    idx = {"complexity": 0, "expected_adults": 1, "children_lo": 2, "children_hi": 3,
           "age_lo": 4, "age_hi": 5}[col]

    def field(meta):
        c, a, (lo, hi), (alo, ahi) = meta
        return (c, a, lo, hi, alo, ahi)[idx]

    m = F.create_map(*[x for p, meta in PATTERNS.items() for x in (F.lit(p), F.lit(field(meta)))])
    return F.coalesce(F.try_element_at(m, pattern), F.lit(field(PATTERNS["other"])))


# --- draw households ------------------------------------------------------

def pattern_cdfs(patterns: DataFrame) -> DataFrame:
    """Pattern CDFs per (vintage, filter): all patterns, one complexity, one pattern.

    Each fitted pattern row is exploded into the filters it belongs to, so a
    request's filter is a plain equi-join key.
    """
    comp = pattern_meta("complexity", F.col("pattern"))
    rows = patterns.select(
        "state_code", "year", "pattern", "weight",
        F.explode(F.array(
            F.struct(F.lit("any").alias("kind"), F.lit("").alias("value")),
            F.struct(F.lit("complexity").alias("kind"), comp.alias("value")),
            F.struct(F.lit("pattern").alias("kind"), F.col("pattern").alias("value")),
        )).alias("f")).select("state_code", "year", "pattern", "weight",
                              F.col("f.kind").alias("filter_kind"),
                              F.col("f.value").alias("filter_value"))
    return draw_table(rows, ["state_code", "year", "filter_kind", "filter_value"],
                     ["pattern"], "weight", name="_pcdf")


def request_filter(df: DataFrame) -> DataFrame:
    """The pattern filter of a request: explicit pattern, else complexity, else any."""
    kind = (F.when(F.col("pattern").isNotNull(), F.lit("pattern"))
            .when(F.col("complexity").isNotNull(), F.lit("complexity"))
            .otherwise(F.lit("any")))
    value = F.coalesce(F.col("pattern"), F.col("complexity"), F.lit(""))
    return df.withColumns({"filter_kind": kind, "filter_value": value})


def draw_households(requests: DataFrame, dists: Distributions) -> tuple[DataFrame, DataFrame]:
    """Households for each request row; requests that cannot be served are rejected.

    ``requests`` has request_id, state_code, year, bls_year, count, complexity,
    pattern and a non-null ``seed``.  Household ``i`` of a request draws from
    (seed, vintage, i), so equal seeds give equal households and a larger
    count keeps the first ones.  Returns (households, rejects).
    """
    hp = dists.get("household_patterns")
    r = request_filter(requests)
    if hp is None:
        return (r.limit(0), r.withColumn("reason", F.lit("no_household_patterns")))
    cdfs = pattern_cdfs(hp)
    j = join_small(r, cdfs, {k: k for k in ["state_code", "year", "filter_kind",
                                             "filter_value"]})
    ok = j.where(F.col("_pcdf").isNotNull())
    present = dists.present("household_patterns").withColumn("_has", F.lit(True))
    bad = (j.where(F.col("_pcdf").isNull()).drop("_pcdf")
           .join(checked_broadcast(present), ["state_code", "year"], "left")
           .withColumn("reason", F.when(F.col("_has").isNull(), F.lit("no_data_for_vintage"))
                       .when(F.col("filter_kind") == "pattern", F.lit("unknown_pattern"))
                       .otherwise(F.lit("no_pattern_for_complexity")))
           .drop("_has", "filter_kind", "filter_value"))
    if "_chunk" in bad.columns:
        bad = bad.where(F.col("_chunk") == 0).drop("_chunk", "_pos_lo", "_pos_hi")
    if "_pos_lo" in ok.columns:
        lo, hi = F.col("_pos_lo"), F.col("_pos_hi")
    else:
        lo, hi = F.lit(0), F.col("count") - 1
    hh = ok.select("*", F.explode(F.sequence(lo, hi)).alias("position"))
    hh = hh.withColumns({
        "household_id": F.concat(F.coalesce(F.col("request_id").cast("string"), F.lit("null")), F.lit("-"), F.col("position")),
        "draw_key": F.concat_ws("|", F.col("seed").cast("string"), "state_code",
                                F.col("year").cast("string"),
                                F.col("bls_year").cast("string"),
                                F.col("position").cast("string")),
    })
    hh = with_pick(hh.drop("pattern"), "_pcdf", u("pattern", None), {"pattern": "pattern"})
    hh = hh.select("household_id", "draw_key", "request_id", "position", "state_code",
                   "year", "bls_year", "pattern")
    return with_pattern_metadata(hh), bad


def with_pattern_metadata(hh: DataFrame) -> DataFrame:
    p = F.col("pattern")
    return hh.withColumns({
        "expected_complexity": pattern_meta("complexity", p),
        "expected_adults": pattern_meta("expected_adults", p).cast("int"),
        "expected_children_range": F.array(pattern_meta("children_lo", p).cast("int"),
                                           pattern_meta("children_hi", p).cast("int")),
    })


# --- adults ---------------------------------------------------------------

def _flag_present(df: DataFrame, dists: Distributions, name: str, flag: str) -> DataFrame:
    present = dists.present(name)
    if present is None:
        return df.withColumn(flag, F.lit(False))
    keys = list(dists.vintage_keys(name))
    present = present.withColumn(flag, F.lit(True))
    return df.join(checked_broadcast(present), keys, "left").withColumn(
        flag, F.coalesce(F.col(flag), F.lit(False)))


def assign_subpattern(hh: DataFrame, dists: Distributions) -> DataFrame:
    """Adult count draws and the multigenerational sub-pattern."""
    hh = hh.withColumn("_n_adults", F.when(F.col("pattern") == "multigenerational",
                                           uniform_int(u("n_adults", None), 2, 4))
                       .when(F.col("pattern").isin(*[p for p in PATTERNS if p != "other"]),
                             F.col("expected_adults").cast("long"))
                       .otherwise(uniform_int(u("n_adults", None), 1, 5)).cast("int"))
    hh = _flag_present(hh, dists, "multigenerational_patterns", "_has_multigen_table")
    mp = dists.get("multigenerational_patterns")
    if mp is not None:
        hh = weighted_draw(hh, mp, V, ["pattern"], "weighted_count", u("subpattern", None),
                           {"pattern": "_sub"}, "_subcdf")
    else:
        hh = hh.withColumn("_sub", F.lit(None).cast("string"))
    sub = F.when(F.col("pattern") != "multigenerational", F.lit(None).cast("string")) \
        .when(F.col("_has_multigen_table"), F.col("_sub")).otherwise(F.lit("adult_with_parent"))
    return hh.withColumn("multigenerational_subpattern", sub).drop("_sub")


def adult_roles() -> Column:
    """The ordered role list of a household's adults."""
    p, n, sub = F.col("pattern"), F.col("_n_adults"), F.col("multigenerational_subpattern")
    h = F.array(F.lit("householder"))

    def extra(role: str, k: Column) -> Column:
        return F.array_repeat(F.lit(role), F.greatest(k, F.lit(0)))

    return (F.when(p.isin("single_adult", "single_parent"), h)
            .when(p.isin("married_couple_no_children", "married_couple_with_children",
                         "blended_family"), F.array(F.lit("householder"), F.lit("spouse")))
            .when(p == "unmarried_partners", F.array(F.lit("householder"),
                                                     F.lit("unmarried_partner")))
            .when((p == "multigenerational") & F.col("_has_multigen_table") &
                  (sub == "grandparent_with_grandchildren"),
                  F.slice(F.array(F.lit("householder"), F.lit("spouse")), 1, n))
            .when((p == "multigenerational") & F.col("_has_multigen_table") &
                  sub.isin("adult_with_parent", "four_generations"),
                  F.slice(F.when(n >= 3, F.array(F.lit("householder"), F.lit("parent"),
                                                 F.lit("spouse")))
                          .otherwise(F.array(F.lit("householder"), F.lit("parent"))), 1, n))
            .when((p == "multigenerational") & F.col("_has_multigen_table"), h)
            .when(p == "multigenerational", F.concat(h, extra("parent", n - 1)))
            .otherwise(F.concat(h, extra("other_relative", n - 1))))


def expand_adults(hh: DataFrame) -> DataFrame:
    """One row per adult, householder first (member_idx 0)."""
    return hh.select(
        "household_id", "draw_key", "state_code", "year", "bls_year", "pattern",
        "multigenerational_subpattern", "hh_age", "hh_sex",
        F.posexplode(adult_roles()).alias("member_idx", "relationship"))


# --- householder age ------------------------------------------------------

def _overlaps(lo: Column, hi: Column, amin: Column, amax: Column) -> Column:
    return F.coalesce((lo <= amax) & (hi >= amin), F.lit(True))


def householder_age_cdfs(emp: DataFrame) -> DataFrame:
    """Per (vintage, pattern): CDF over the employment table's age brackets that
    overlap the pattern's householder age bounds, by summed weight."""
    b = emp.groupBy("state_code", "year", "age_bracket").agg(F.sum("weight").alias("w"))
    bounds = F.array(*[F.struct(F.lit(p).alias("pattern"), F.lit(a[0]).alias("amin"),
                                F.lit(a[1]).alias("amax"))
                       for p, (_, _, _, a) in PATTERNS.items()])
    b = b.select("*", F.explode(bounds).alias("pb")).select(
        "state_code", "year", "age_bracket", "w", F.col("pb.pattern").alias("pattern"),
        F.col("pb.amin").alias("amin"), F.col("pb.amax").alias("amax"))
    lo, hi = age_label_bounds(F.col("age_bracket"))
    b = b.where(_overlaps(lo, hi, F.col("amin"), F.col("amax"))).withColumns({"lo": lo, "hi": hi})
    return draw_table(b, ["state_code", "year", "pattern"], ["lo", "hi"], "w", ["age_bracket"], "_hacdf")


def assign_householder_age(hh: DataFrame, dists: Distributions) -> DataFrame:
    """``hh_age``: a bracket drawn by weight among those fitting the pattern's
    bounds, an age inside it, clamped to the bounds; else uniform in them."""
    amin = pattern_meta("age_lo", F.col("pattern"))
    amax = pattern_meta("age_hi", F.col("pattern"))
    emp = dists.get("employment_by_age")
    fallback = uniform_int(u("hh_age", None), amin, amax)
    if emp is None:
        return hh.withColumn("hh_age", fallback.cast("int"))
    j = join_small(hh, householder_age_cdfs(emp),
                   {"state_code": "state_code", "year": "year", "pattern": "pattern"})
    j = with_pick(j, "_hacdf", u("hh_bracket", None), {"lo": "_lo", "hi": "_hi"})
    drawn = age_inside(F.col("_lo"), F.col("_hi"), u("hh_age", None), u("hh_age_tail", None), 10.0)
    age = F.when(drawn.isNotNull(), F.greatest(amin, F.least(amax, drawn))).otherwise(fallback)
    return j.withColumn("hh_age", age.cast("int")).drop("_lo", "_hi")


# --- householder sex ----------------------------------

COUPLE_PATTERNS = ("married_couple_no_children", "married_couple_with_children",
                   "blended_family", "unmarried_partners")


def _couple_cdfs(csp: DataFrame, by_first_letter: bool) -> DataFrame:
    keys = ["state_code", "year", "couple_type"]
    d = csp.withColumn("first", F.substring("sex_pattern", 1, 1))
    if by_first_letter:
        keys = keys + ["first"]
    return draw_table(d, keys, ["sex_pattern"], "weight",
                     name="_pcs" if by_first_letter else "_hcs")


def assign_householder_sex(hh: DataFrame, dists: Distributions) -> DataFrame:
    """``hh_sex``: for couple patterns the first letter of a couple sex pattern
    drawn within the couple type (``married`` when the pattern name contains
    that text); everyone else, and missing tables, M or F evenly."""
    even = F.when(u("hh_sex", None) < 0.5, F.lit("M")).otherwise(F.lit("F"))
    csp = dists.get("couple_sex_patterns")
    if csp is None:
        return hh.withColumn("hh_sex", even)
    hh = hh.withColumn("_ctype", F.when(F.col("pattern").contains("married"), F.lit("married"))
                       .otherwise(F.lit("unmarried")))
    j = join_small(hh, _couple_cdfs(csp, False), {"state_code": "state_code", "year": "year",
                                                  "_ctype": "couple_type"})
    j = with_pick(j, "_hcs", u("hh_couple", None), {"sex_pattern": "_couple"})
    drawn = F.substring("_couple", 1, 1)
    sex = F.when(F.col("pattern").isin(*COUPLE_PATTERNS) & drawn.isNotNull(), drawn) \
        .otherwise(even)
    return j.withColumn("hh_sex", sex).drop("_couple", "_ctype")


# --- other adults' ages -------------------------------------------------

def gap_bounds(label: Column) -> tuple[Column, Column]:
    """The least and greatest age gap of a label; HIGH if it is open, 0 if it cannot be read."""
    s = F.trim(label)
    first = F.split(s, "_").getItem(0).try_cast("long")
    a, b = (F.get(F.split(s, "_to_"), i).try_cast("long") for i in (0, 1))
    plain = F.coalesce(s.try_cast("long"), F.lit(0))
    lo = F.when(s.endswith("_or_less"), first - 5).when(s.endswith("_or_more"), first).when(s.contains("_to_"), a)
    hi = F.when(s.endswith("_or_less"), first).when(s.endswith("_or_more"), F.lit(HIGH)).when(s.contains("_to_"), b)
    readable = lo.isNotNull() & hi.isNotNull()
    return F.when(readable, lo).otherwise(plain), F.when(readable, hi).otherwise(plain)


def general_age_cdfs(emp: DataFrame) -> DataFrame:
    b = emp.groupBy("state_code", "year", "age_bracket").agg(F.sum("weight").alias("w"))
    lo, hi = age_label_bounds(F.col("age_bracket"))
    return draw_table(b.withColumns({"lo": lo, "hi": hi}), ["state_code", "year"], ["lo", "hi"], "w",
                      ["age_bracket"], "_gacdf")


def assign_adult_ages(adults: DataFrame, dists: Distributions) -> DataFrame:
    """``age`` for every adult: householder as drawn, spouse/partner by gap,
    parent older than the householder, others from the employment brackets."""
    rel = F.col("relationship")
    gaps = dists.get("spousal_age_gaps")
    a = adults
    if gaps is not None:
        least, most = gap_bounds(F.col("age_gap_bracket"))
        a = weighted_draw(a, gaps.withColumns({"least": least, "most": most}), V, ["least", "most"], "weight",
                          u("gap_label"), {"least": "_least_gap", "most": "_most_gap"}, "_gapcdf", ["age_gap_bracket"])
    else:
        a = a.withColumns(dict.fromkeys(("_least_gap", "_most_gap"), F.lit(None).cast("long")))
    no_table_gap = F.when(rel == "spouse", uniform_int(u("gap"), -5, 5)) \
        .otherwise(uniform_int(u("gap"), -8, 8))
    least, most = F.col("_least_gap"), F.col("_most_gap")
    gap = (F.when(least.isNull(), no_table_gap)
           .when(most == HIGH, least + dollars(exponential(u("gap_tail"), 3.0)))
           .otherwise(uniform_int(u("gap"), least, most)))
    partner_age = F.greatest(F.lit(18), F.least(F.lit(85), F.col("hh_age") - gap))
    parent_age = F.least(F.lit(95), F.col("hh_age") + uniform_int(u("parent_gap"), 18, 39))
    emp = dists.get("employment_by_age")
    if emp is not None:
        a = join_small(a, general_age_cdfs(emp), V)
        a = with_pick(a, "_gacdf", u("rel_bracket"), {"lo": "_lo", "hi": "_hi"})
        other_age = F.coalesce(age_inside(F.col("_lo"), F.col("_hi"), u("rel_age"), u("rel_age_tail"), 10.0),
                               uniform_int(u("rel_age"), 18, 69))
    else:
        other_age = uniform_int(u("rel_age"), 18, 69)
    age = (F.when(rel == "householder", F.col("hh_age"))
           .when(rel.isin("spouse", "unmarried_partner"), partner_age)
           .when(rel == "parent", parent_age)
           .otherwise(other_age))
    return a.withColumn("age", age.cast("int")).drop(
        "_least_gap", "_most_gap", "_lo", "_hi")


# --- sex -------------------------------------------------------------------

def assign_adult_sex(adults: DataFrame, dists: Distributions) -> DataFrame:
    """``sex``: the householder's drawn sex; a spouse (married) or partner
    (unmarried) takes the second letter of a pattern starting with the
    householder's letter, else the opposite sex; everyone else evenly."""
    rel = F.col("relationship")
    even = F.when(u("sex") < 0.5, F.lit("M")).otherwise(F.lit("F"))
    opposite = F.when(F.col("hh_sex") == "M", F.lit("F")).otherwise(F.lit("M"))
    csp = dists.get("couple_sex_patterns")
    a = adults.withColumn("_ctype", F.when(rel == "spouse", F.lit("married"))
                          .otherwise(F.lit("unmarried")))
    if csp is not None:
        a = join_small(a, _couple_cdfs(csp, True),
                       {"state_code": "state_code", "year": "year", "_ctype": "couple_type",
                        "hh_sex": "first"})
        a = with_pick(a, "_pcs", u("partner_sex"), {"sex_pattern": "_couple"})
        drawn = F.substring("_couple", 3, 1)
        partner = F.when((drawn != "") & drawn.isNotNull(), drawn).otherwise(opposite)
    else:
        partner = opposite
    sex = (F.when(rel == "householder", F.col("hh_sex"))
           .when(rel.isin("spouse", "unmarried_partner"), partner)
           .otherwise(even))
    return a.withColumn("sex", sex).drop("_ctype", "_couple")


# --- bracket matching against a table's own labels ------------------------------

#: Brackets are looked up by single years of age up to this one.
OLDEST = 120


def with_table_bracket(df: DataFrame, dist: DataFrame | None, on: dict[str, str],
                       label: str, age: Column, out: str, name: str) -> DataFrame:
    """``out`` = the first of the table's labels (per vintage) holding ``age``."""
    if dist is None:
        return df.withColumn(out, F.lit(None).cast("string"))
    brackets = bracket_arrays(dist, list(on.values()), label, F.lit(0), bounds="age")
    by_age = F.transform(F.sequence(F.lit(0), F.lit(OLDEST)), lambda a: first_holding(F.col("brackets"), a.cast("double")))
    j = join_small(df, brackets.select(*on.values(), by_age.alias(name)), on)
    return j.withColumn(out, F.get(name, F.least(age, F.lit(OLDEST)).cast("int"))).drop(name)


# --- race and Hispanic origin ---------------------------------------------

def assign_race(people: DataFrame, dists: Distributions) -> DataFrame:
    """``race`` by age bracket from race_by_age, else race_distribution, else white."""
    rba, rd = dists.get("race_by_age"), dists.get("race_distribution")
    p = with_table_bracket(people, rba, V, "age_bracket", F.col("age"), "_rb", "_rbarr")
    if rba is not None:
        p = weighted_draw(p, rba, {**V, "_rb": "age_bracket"}, ["race"], "weight",
                          u("race_age"), {"race": "_race_age"}, "_racdf")
    else:
        p = p.withColumn("_race_age", F.lit(None).cast("string"))
    if rd is not None:
        p = weighted_draw(p, rd, V, ["race"], "weight", u("race_all"),
                          {"race": "_race_all"}, "_rdcdf")
    else:
        p = p.withColumn("_race_all", F.lit(None).cast("string"))
    return p.withColumn("race", F.coalesce("_race_age", "_race_all", F.lit("white"))).drop(
        "_rb", "_race_age", "_race_all")


def assign_hispanic_origin(people: DataFrame, dists: Distributions) -> DataFrame:
    """``hispanic_origin`` from an age-bracket draw, else chance 0.18."""
    hob = dists.get("hispanic_origin_by_age")
    p = with_table_bracket(people, hob, V, "age_bracket", F.col("age"), "_hb", "_hbarr")
    if hob is not None:
        p = weighted_draw(p, hob, {**V, "_hb": "age_bracket"}, ["hispanic_origin"], "weight",
                          u("hispanic"), {"hispanic_origin": "_ho"}, "_hocdf")
    else:
        p = p.withColumn("_ho", F.lit(None).cast("string"))
    flag = F.when(F.col("_ho").isNotNull(), F.col("_ho") == "hispanic") \
        .otherwise(bernoulli(u("hispanic"), 0.18))
    return p.withColumn("hispanic_origin", flag).drop("_hb", "_ho")


# --- employment, education, disability ---------------------------------

def _choice(uc: Column, options: list[tuple[str, float]]) -> Column:
    expr, acc = None, 0.0
    for value, prob in options[:-1]:
        acc += prob
        cond = uc < acc
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(options[-1][0]))


def assign_employment(people: DataFrame, dists: Distributions) -> DataFrame:
    """``employment_status`` drawn by (age bracket, sex), with age fallbacks."""
    emp = dists.get("employment_by_age")
    p = with_table_bracket(people, emp, V, "age_bracket", F.col("age"), "_eb", "_ebarr")
    p = p.withColumn("_sexl", F.when(F.col("sex") == "M", F.lit("male")).otherwise(F.lit("female")))
    if emp is not None:
        p = weighted_draw(p, emp, {**V, "_eb": "age_bracket", "_sexl": "sex"},
                          ["employment_status"], "weight", u("employment"),
                          {"employment_status": "_es"}, "_escdf")
    else:
        p = p.withColumn("_es", F.lit(None).cast("string"))
    uc, age = u("employment"), F.col("age")
    fallback = (F.when(age >= 65, _choice(uc, [("employed", .25), ("not_in_labor_force", .75)]))
                .when(age < 22, _choice(uc, [("employed", .50), ("not_in_labor_force", .40),
                                             ("unemployed", .10)]))
                .otherwise(_choice(uc, [("employed", .75), ("not_in_labor_force", .20),
                                        ("unemployed", .05)])))
    return p.withColumn("employment_status", F.coalesce("_es", fallback)).drop(
        "_eb", "_sexl", "_es")


def assign_education(people: DataFrame, dists: Distributions) -> DataFrame:
    """``education`` drawn by age bracket from education_by_age, with fallbacks."""
    edu = dists.get("education_by_age")
    p = with_table_bracket(people, edu, V, "age_bracket", F.col("age"), "_db", "_dbarr")
    if edu is not None:
        p = weighted_draw(p, edu, {**V, "_db": "age_bracket"}, ["education_level"],
                          "weighted_count", u("education"), {"education_level": "_ed"}, "_edcdf")
    else:
        p = p.withColumn("_ed", F.lit(None).cast("string"))
    uc = u("education")
    fallback = F.when(F.col("age") < 22, _choice(uc, [("high_school", .6), ("some_college", .4)])) \
        .otherwise(_choice(uc, [("high_school", .30), ("some_college", .25), ("bachelors", .25),
                                ("associates", .10), ("masters", .10)]))
    return p.withColumn("education", F.coalesce("_ed", fallback)).drop("_db", "_ed")


def assign_disability(people: DataFrame, dists: Distributions) -> DataFrame:
    """``has_disability`` with the bracket's rate, or fixed age-based rates."""
    dis = dists.get("disability_by_age")
    p = with_table_bracket(people, dis, V, "age_bracket", F.col("age"), "_sb", "_sbarr")
    if dis is not None:
        rates = dis.groupBy("state_code", "year", "age_bracket").agg(
            F.first("disability_percentage").alias("_rate"))
        p = join_small(p, rates, {**V, "_sb": "age_bracket"})
    else:
        p = p.withColumn("_rate", F.lit(None).cast("double"))
    age = F.col("age")
    fallback = (F.when(age < 35, F.lit(.05)).when(age < 55, F.lit(.10))
                .when(age < 65, F.lit(.20)).otherwise(F.lit(.35)))
    prob = F.when(F.col("_sb").isNotNull() & F.col("_rate").isNotNull(), F.col("_rate") / 100.0) \
        .otherwise(fallback)
    return p.withColumn("has_disability", bernoulli(u("disability"), prob)).drop("_sb", "_rate")


# --- occupation ---------------------------------------------------------------

def assign_occupation(people: DataFrame, dists: Distributions) -> DataFrame:
    """``occupation_code``/``occupation_title`` for employed adults: a major group
    drawn by education, then an occupation of that group by employment; with
    no match, any occupation of the state-year; no wage rows gives null."""
    edu_occ = dists.get("education_occupation_probabilities")
    wages = dists.get("bls_occupation_wages")
    employed = F.col("employment_status") == "employed"
    if wages is None:
        return people.withColumns({"occupation_code": F.lit(None).cast("string"),
                                   "occupation_title": F.lit(None).cast("string")})
    m = F.create_map(*[F.lit(x) for kv in EDUCATION_TO_OCCUPATION_LEVEL.items() for x in kv])
    p = people.withColumn("_occ_edu", F.coalesce(F.try_element_at(m, F.col("education")),
                                                 F.lit("hs_graduate")))
    wkey = {"state_code": "state_code", "bls_year": "year"}
    if edu_occ is not None:
        p = weighted_draw(p, edu_occ, {"state_code": "state_code", "year": "pums_year",
                                       "bls_year": "bls_year", "_occ_edu": "education_level"},
                          ["soc_major_group"], "weighted_count", u("occ_group"),
                          {"soc_major_group": "_major"}, "_mgcdf")
    else:
        p = p.withColumn("_major", F.lit(None).cast("string"))
    w = wages.withColumn("_grp", F.substring(F.regexp_replace("soc_code", "-", ""), 1, 2))
    p = weighted_draw(p, w, {**wkey, "_major": "_grp"}, ["soc_code", "occupation_title"],
                      "employment_count", u("occupation"),
                      {"soc_code": "_g_code", "occupation_title": "_g_title"}, "_occcdf",
                      order=["soc_code"])
    p = weighted_draw(p, wages, wkey, ["soc_code", "occupation_title"], "employment_count",
                      u("occupation"), {"soc_code": "_a_code", "occupation_title": "_a_title"},
                      "_anycdf", order=["soc_code"])
    code = F.when(employed, F.coalesce("_g_code", "_a_code"))
    title = F.when(employed, F.when(F.col("_g_code").isNotNull(), F.col("_g_title"))
                   .otherwise(F.col("_a_title")))
    return p.withColumns({"occupation_code": code, "occupation_title": title}).drop(
        "_occ_edu", "_major", "_g_code", "_g_title", "_a_code", "_a_title")


ADULT_COLUMNS = ["household_id", "draw_key", "state_code", "year", "bls_year", "pattern",
                 "multigenerational_subpattern", "member_idx", "relationship", "age", "sex",
                 "race", "hispanic_origin", "employment_status", "education", "has_disability",
                 "occupation_code", "occupation_title"]


def build_adults(hh: DataFrame, dists: Distributions, stages: dict | None = None,
                 cut: Callable[[DataFrame], DataFrame] = lambda df: df) -> tuple[DataFrame, DataFrame]:
    """Households with householder age, sex and sub-pattern, and their adults
    with every demographic stage applied.  ``stages`` collects each step.
    ``cut`` stores the households, which would be drawn again for the adults."""
    rec = stages if stages is not None else {}
    hh = compiled_apart(assign_subpattern(hh, dists))
    hh = compiled_apart(assign_householder_age(hh, dists))
    hh = rec.setdefault("householder_age", cut(assign_householder_sex(hh, dists)))
    adults = rec.setdefault("adults_expanded", compiled_apart(expand_adults(hh)))
    adults = rec.setdefault("adult_ages", compiled_apart(assign_adult_ages(adults, dists)))
    adults = rec.setdefault("adult_sex", compiled_apart(assign_adult_sex(adults, dists)))
    adults = rec.setdefault("adult_race", compiled_apart(assign_race(adults, dists)))
    adults = rec.setdefault("adult_hispanic", compiled_apart(assign_hispanic_origin(adults, dists)))
    adults = rec.setdefault("adult_employment", compiled_apart(assign_employment(adults, dists)))
    adults = rec.setdefault("adult_education", compiled_apart(assign_education(adults, dists)))
    adults = rec.setdefault("adult_disability", compiled_apart(assign_disability(adults, dists)))
    adults = rec.setdefault("adults", assign_occupation(adults, dists).select(*ADULT_COLUMNS))
    return hh.drop("_has_multigen_table"), adults


__all__ = ["draw_households", "build_adults", "u", "LOW"]
