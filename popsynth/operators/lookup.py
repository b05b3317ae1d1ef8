"""Bracket lookups: read bracket labels into bounds, then find each row's bracket.

Label sets come from fitted tables, one per vintage.  They are folded into a
short ordered array per vintage, joined to the big side on the vintage key
(broadcast after a size check), and searched with array functions - a range
join with no shuffle of the big side and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bounds used for open-ended brackets.
LOW = -(10 ** 12)
HIGH = 10 ** 12
# Largest size of a lookup side to be broadcast, as bytes of JSON text.
BROADCAST_MAX_BYTES = 256_000_000


def checked_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Broadcast ``df`` only if its rows, arrays included, hold at most ``max_bytes``.

    The side is persisted first, so the size check does not compute it a
    second time; above the bound the plain (shuffled) join is used instead.
    """
    df = df.persist()
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def age_label_bounds(label: Column) -> tuple[Column, Column]:
    """Inclusive (lo, hi) ages of a label: ``a-b``, ``n+``, ``<n`` or ``n``.

    A label in any other form gets null bounds and so holds no age.
    """
    s = F.trim(label)
    rng = r"^(\d+)-(\d+)$"
    plus = r"^(\d+)\+$"
    less = r"^<(\d+)$"
    one = r"^(\d+)$"

    def grp(p, i):
        return F.regexp_extract(s, p, i).cast("long")

    lo = (F.when(s.rlike(rng), grp(rng, 1)).when(s.rlike(plus), grp(plus, 1))
          .when(s.rlike(less), F.lit(LOW)).when(s.rlike(one), grp(one, 1)))
    hi = (F.when(s.rlike(rng), grp(rng, 2)).when(s.rlike(plus), F.lit(HIGH))
          .when(s.rlike(less), grp(less, 1) - 1).when(s.rlike(one), grp(one, 1)))
    return lo, hi


def _dollar_number(text: Column) -> Column:
    """A bound such as ``25``, ``2.5K`` or ``1M`` (after $ and commas are gone)."""
    num = F.regexp_extract(text, r"^([0-9]+(\.[0-9]+)?)([KkMm]?)$", 1)
    unit = F.upper(F.regexp_extract(text, r"^([0-9]+(\.[0-9]+)?)([KkMm]?)$", 3))
    scale = F.when(unit == "K", F.lit(1000.0)).when(unit == "M", F.lit(1e6)).otherwise(F.lit(1.0))
    return F.when(num != "", num.cast("double") * scale)


def dollar_label_bounds(label: Column) -> tuple[Column, Column, Column]:
    """Read a dollar bracket label: (kind, lo, hi) with kind 'lt', 'plus' or 'range'.

    ``$`` and commas are dropped and ``K``/``M`` apply to each bound on its
    own, so ``$25-50K`` reads as 25 to 50,000.  ``<x`` holds values below x;
    ``x+`` holds x and above; ``a-b`` holds a <= value < b.
    """
    s = F.regexp_replace(F.trim(label), r"[$,]", "")
    is_lt = s.startswith("<")
    is_plus = s.endswith("+")
    lt_num = _dollar_number(F.regexp_replace(s, "^<", ""))
    plus_num = _dollar_number(F.regexp_replace(s, r"\+$", ""))
    parts = F.split(s, "-", 2)
    a = _dollar_number(F.get(parts, 0))
    b = _dollar_number(F.get(parts, 1))
    is_range = (~is_lt) & (~is_plus) & (F.size(parts) == 2) & a.isNotNull() & b.isNotNull()
    kind = (F.when(is_lt & lt_num.isNotNull(), F.lit("lt"))
            .when(is_plus & plus_num.isNotNull(), F.lit("plus"))
            .when(is_range, F.lit("range")))
    lo = (F.when(kind == "lt", F.lit(None).cast("double")).when(kind == "plus", plus_num)
          .when(kind == "range", a))
    hi = (F.when(kind == "lt", lt_num).when(kind == "plus", F.lit(None).cast("double"))
          .when(kind == "range", b))
    return kind, lo, hi


def bracket_arrays(dim: DataFrame, keys: list[str], label: str, order: Column,
                   bounds: str = "age") -> DataFrame:
    """One row per key: ``brackets`` = array<struct<ord, lo, hi, label>> by ``ord``.

    ``bounds='age'`` reads inclusive age labels; ``'dollar'`` reads dollar
    labels as half-open [lo, hi).
    """
    if bounds == "age":
        lo, hi = age_label_bounds(F.col(label))
        lo_x, hi_x = lo.cast("double"), (hi + 1).cast("double")
    else:
        kind, lo, hi = dollar_label_bounds(F.col(label))
        lo_x = F.when(kind == "lt", F.lit(float(LOW))).otherwise(lo)
        hi_x = F.when(kind == "plus", F.lit(float(HIGH))).otherwise(hi)
    d = dim.select(*keys, order.alias("ord"), lo_x.alias("lo"), hi_x.alias("hi"),
                   F.col(label).alias("label")).distinct()
    return d.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("ord", "lo", "hi", "label"))).alias("brackets"))


def first_holding(brackets: Column, x: Column, fallback_last: bool = False) -> Column:
    """Label of the first bracket with lo <= x < hi; optionally the last label."""
    hit = F.get(F.filter(brackets, lambda b: (x >= b["lo"]) & (x < b["hi"])), 0)["label"]
    if fallback_last:
        return F.coalesce(hit, F.element_at(brackets, -1)["label"])
    return hit


def literal_brackets(labels, bounds: str = "age") -> Column:
    """A literal bracket array for a fixed label list (same layout as above)."""
    out = []
    for i, lab in enumerate(labels):
        c = F.lit(lab)
        if bounds == "age":
            lo, hi = age_label_bounds(c)
            lo_x, hi_x = lo.cast("double"), (hi + 1).cast("double")
        else:
            kind, lo, hi = dollar_label_bounds(c)
            lo_x = F.when(kind == "lt", F.lit(float(LOW))).otherwise(lo)
            hi_x = F.when(kind == "plus", F.lit(float(HIGH))).otherwise(hi)
        out.append(F.struct(F.lit(i).alias("ord"), lo_x.alias("lo"), hi_x.alias("hi"),
                            c.alias("label")))
    return F.array(*out)
