"""Keeping the published tables current as late survey rows land.

A refresh refits the vintages that got new rows since the one before, from all
their rows landed so far, and publishes each vintage's tables together.  Other
vintages stay as they are.

Refreshes that were missed are caught up in one fit: every row is counted once
for each refresh that it belongs to, under a vintage name that carries the
refresh.  The results are then committed one after the other, so readers see
the same history as with a refresh each year.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from popsynth.operators.lookup import checked_broadcast
from popsynth.plans.distributions import fitted_tables
from popsynth.plans.revisions import landing_month
from popsynth.session import materialize
from popsynth.sources import catalog

VINTAGE = ["state_code", "year"]
#: Relative difference up to which two floats count as equal.
TOLERANCE = 1e-9


def landing_year(received_at: Column) -> Column:
    """The stored calendar year, whatever the session's time zone is."""
    return F.year(landing_month(received_at))


def due_refreshes(housing: DataFrame, persons: DataFrame, after: int | None = None) -> DataFrame:
    """(state_code, year, refreshes): the calendar years in which rows of the vintage landed.

    ``after`` is the last year that was already refreshed.
    """
    landed = [df.select(*VINTAGE, landing_year(F.col("received_at")).alias("refresh")) for df in (housing, persons)]
    due = landed[0].unionByName(landed[1]).where("refresh IS NOT NULL" if after is None else F.col("refresh") > after)
    return due.groupBy(*VINTAGE).agg(F.array_sort(F.collect_set("refresh")).alias("refreshes"))


def _as_known(rows: DataFrame, due: DataFrame) -> DataFrame:
    """Each row once for every refresh at which it had landed, named in ``state_code``."""
    landed = F.coalesce(landing_year(F.col("received_at")), F.lit(0))
    refresh = F.explode(F.filter("refreshes", lambda r: r >= landed)).alias("refresh")
    copies = rows.join(due, VINTAGE).select(rows["*"], refresh)
    return copies.withColumn("state_code", F.concat_ws("@", "state_code", "refresh")).drop("refresh")


def _close(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b) | F.coalesce(F.abs(a - b) <= TOLERANCE * F.greatest(F.abs(a), F.abs(b)), F.lit(False))


def _contents(name: str, table: DataFrame) -> DataFrame:
    """A staged table's rows per vintage and refresh, labels as text beside the floats."""
    year = catalog.year_column(name)
    own = [f for f in table.schema if f.name not in ("version", "state_code", year)]
    floats = [f.name for f in own if f.dataType.typeName() == "double"]
    labels = F.to_json(F.struct(*(f.name for f in own if f.name not in floats)), {"ignoreNullFields": "false"})
    row = F.struct(labels.alias("labels"), F.array(*floats).cast("array<double>").alias("floats"))
    return table.groupBy("state_code", F.col(year).alias("year"),
                         F.substring_index("version", "-", -1).cast("int").alias("refresh_year")).agg(
        F.array_sort(F.collect_list(row)).alias("rows")).withColumn("table_name", F.lit(name))


def _changes(contents: DataFrame, due: DataFrame) -> DataFrame:
    """Row counts, and whether the rows differ from those of the vintage's previous refresh."""
    order = Window.partitionBy("state_code", "year").orderBy("refresh_year")
    refreshes = due.select(*VINTAGE, F.explode("refreshes").alias("refresh_year")).withColumn(
        "previous", F.lag("refresh_year").over(order))
    before = contents.select(*VINTAGE, "table_name", F.col("refresh_year").alias("previous"), F.col("rows").alias("old"))
    both = contents.join(refreshes, [*VINTAGE, "refresh_year"]).join(before, [*VINTAGE, "table_name", "previous"], "left")
    same = (F.size("rows") == F.size("old")) & F.forall(F.arrays_zip("rows", "old"), lambda r: (
        (r["rows"]["labels"] == r["old"]["labels"])
        & F.forall(F.arrays_zip(r["rows"]["floats"].alias("a"), r["old"]["floats"].alias("b")), lambda x: _close(x["a"], x["b"]))))
    return both.select("state_code", "year", "refresh_year", "table_name", F.size("rows").cast("bigint").alias("row_count"),
                       (~F.coalesce(same, F.lit(False))).alias("changed"))


def refresh_catalog(publisher: catalog.Publisher, housing: DataFrame, persons: DataFrame,
                    after: int | None = None) -> DataFrame:
    """Refresh the catalog once for each calendar year in which landed rows arrived.

    ``housing`` and ``persons`` are landed tables; ``after`` is the last year
    already refreshed.  Returns one row per vintage, refresh and fitted table
    with rows: ``row_count``, and ``changed``, false if the vintage's previous
    refresh in this run gave the same rows.  Replaced versions are cleared away
    as far as no reader holds them.
    """
    due = materialize(due_refreshes(housing, persons, after), "refreshes")
    known = checked_broadcast(due)
    run = f"v{uuid.uuid4().hex}"
    place = F.split("state_code", "@")
    staged = {name: build().withColumns({"state_code": place[0], "version": F.concat_ws("-", F.lit(run), place[1])})
              for name, build in fitted_tables(_as_known(housing, known), _as_known(persons, known), None).items()}
    refreshes = sorted(r[0] for r in due.select(F.explode("refreshes")).distinct().collect())
    versions = [f"{run}-{refresh}" for refresh in refreshes]
    publisher.stage(staged, versions)
    contents = [_contents(name, table) for name in staged if (table := publisher.staged(name, versions)) is not None]
    if not contents:
        return housing.sparkSession.createDataFrame([], "state_code string, year int, refresh_year int, "
                                                        "table_name string, row_count bigint, changed boolean")
    report = materialize(_changes(materialize(reduce(DataFrame.unionByName, contents), "refreshed"), due), "refresh-report")
    for refresh, version in zip(refreshes, versions):
        publisher.commit(version, due.where(F.array_contains("refreshes", refresh)))
        publisher.clear_replaced()
    return report
