"""Survey code-book recodes as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from popsynth.codebook import ESR_LABELS, SCHL_LEVELS, SEX_LABELS


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def _map_lookup(c: Column, mapping: dict) -> Column:
    m = F.create_map(*[F.lit(v) for kv in mapping.items() for v in kv])
    return F.try_element_at(m, c)


def employment_label(esr="ESR") -> Column:
    """ESR 1,2 employed; 3 unemployed; 4,5 armed_forces; 6 not_in_labor_force."""
    return _map_lookup(_col(esr), ESR_LABELS)


def sex_label(sex="SEX") -> Column:
    """SEX 1 male, 2 female, anything else null."""
    return _map_lookup(_col(sex), SEX_LABELS)


def education_level(schl="SCHL") -> Column:
    """SCHL to the project's education labels; other values 'unknown', null stays null."""
    s = _col(schl)
    expr = F.when(s.isNull(), F.lit(None).cast("string"))
    lo = None
    for hi, label in SCHL_LEVELS:
        cond = s <= hi if lo is None else (s > lo) & (s <= hi)
        expr = expr.when(cond, F.lit(label))
        lo = hi
    return expr.otherwise(F.lit("unknown"))


def soc_major(occp="OCCP") -> Column:
    """First two characters of OCCP in decimal (10 and 1021 give '10')."""
    return F.substring(_col(occp).cast("string"), 1, 2)
