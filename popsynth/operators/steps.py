"""Chains of many steps, cut into pieces that the JVM compiles."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: The struct that holds columns which a chain of steps does not use.
CARRIED = "_carried"


def carrying(df: DataFrame, used: list[str]) -> DataFrame:
    """``df`` with all columns but the ``used`` ones in a single struct.

    Every step of a chain copies each column of each row.  A struct is copied as
    one piece, so a long chain over wide rows gets cheaper by what it leaves alone.
    """
    rest = [c for c in df.columns if c not in used]
    return df.select(*[c for c in df.columns if c in used], F.struct(*rest).alias(CARRIED)) if rest else df


def unloaded(df: DataFrame, first: list[str]) -> DataFrame:
    """``df`` with the columns of ``carrying`` back in their place: ``first``, then the others."""
    carried = df.schema[CARRIED].dataType.names if CARRIED in df.columns else []
    return df.select(*[F.col(CARRIED)[c].alias(c) if c in carried else F.col(c) for c in first],
                     *[c for c in df.columns if c != CARRIED and c not in first])


def compiled_apart(df: DataFrame) -> DataFrame:
    """The rows of ``df`` as they are, computed by code apart from that of later steps.

    Spark fuses projections and broadcast joins that follow each other into one
    method.  The JVM does not compile a method of over 8,000 bytes but
    interprets it, which takes many times as long.  Counting the rows that pass
    ends the fused code, and Spark still knows by which key they are partitioned.
    """
    return df.observe(f"rows-{uuid.uuid4().hex}", F.count(F.lit(1)).alias("rows"))
