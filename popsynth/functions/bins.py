"""Right-closed binning, as the survey tables are defined.

``bucketize(x, edges, labels)`` gives ``labels[i]`` when
``edges[i] < x <= edges[i+1]``; anything outside, and null, gives null.
Spark's ``Bucketizer`` is left-closed, so it does not fit.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _bound(x: Column, edge: float, op: str) -> Column | None:
    if math.isinf(edge):
        return None
    lit = F.lit(edge)
    return x > lit if op == ">" else x <= lit


def bucketize(x: Column | str, edges, labels) -> Column:
    """Label ``x`` with right-closed bins ``(e0, e1], (e1, e2], ...``."""
    if isinstance(x, str):
        x = F.col(x)
    if len(edges) != len(labels) + 1:
        raise ValueError("need one more edge than labels")
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        conds = [c for c in (_bound(x, lo, ">"), _bound(x, hi, "<=")) if c is not None]
        cond = conds[0] if len(conds) == 1 else conds[0] & conds[1]
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def bracket_ordinal(label: Column | str, labels) -> Column:
    """Position (0-based) of a label in its fixed label order, null if absent."""
    if isinstance(label, str):
        label = F.col(label)
    m = F.create_map(*[v for i, lab in enumerate(labels) for v in (F.lit(lab), F.lit(i))])
    return F.try_element_at(m, label)
