"""The published catalog of fitted tables, versioned by vintage.

Layout under a catalog root::

    data/<table>/version=<id>/state_code=XX/<year column>=YYYY/part-*.parquet
    commits/<time>-<id>/part-*.json    one row per (state_code, year) published
    readers/<time>-<id>                one empty file per open snapshot

A publish writes every table of its vintages under a fresh version, counts
the rows, and only then writes one commit file that names the version of each
vintage.  An interrupted publish has no commit and is invisible.

Readers take a ``Snapshot``.  It reads the commits once and keeps the version
of every vintage, so all tables read through it belong together, whatever is
published meanwhile.  Row counts come with the commits: what the catalog
holds is known without reading any table.

A ``Publisher`` clears away the versions that it has itself replaced, once no
snapshot from before the replacement is open.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from popsynth.codebook import FITTED_TABLES, OPTIONAL_INPUTS, REQUIRED_TABLES

COMMIT_SCHEMA = ("state_code string, year int, version string, committed_at long, "
                 "rows map<string, long>")

WAGE_TABLE = "bls_occupation_wages"
DERIVED_TABLES = ("education_occupation_probabilities", "age_income_adjustments",
                  "occupation_self_employment_probability")

# Driver threads that submit the table writes of one publish.
WRITE_THREADS = 6

#: Hours after which a snapshot that was never closed no longer holds versions.
READER_HOURS = 24


def year_column(name: str) -> str:
    """The year column a table is partitioned on: ``pums_year`` for the
    derived tables, ``year`` for the rest (the wage table's is its wage year)."""
    return "pums_year" if name in DERIVED_TABLES else "year"


def _version_path(root: str, name: str, version: str) -> str:
    return f"{root.rstrip('/')}/data/{name}/version={version}"


def _files(spark: SparkSession, path: str):
    """Spark's file system of a path, and the path as it takes it."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def write_tables(tables: dict[str, DataFrame], root: str) -> list[str]:
    """Write each table, partitioned by its ``version`` column and vintage; returns the names.

    Each table is written by its own job into folders no reader can see yet,
    so a failed or repeated write never touches a published version.  The jobs
    are submitted from a few driver threads: the tables are small and
    independent, so one job's planning overlaps another's tasks instead of the
    cluster idling between them.
    """
    def write(item: tuple[str, DataFrame]) -> str:
        name, df = item
        keys = ["version", "state_code", year_column(name)]
        df.repartition(*keys).write.mode("append").partitionBy(*keys).parquet(f"{root.rstrip('/')}/data/{name}")
        return name

    with ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:
        return list(pool.map(write, tables.items()))


def _written(spark: SparkSession, root: str, name: str, versions: list[str]) -> DataFrame | None:
    """A table's rows in the versions that have any; None if none has."""
    files, _ = _files(spark, root)
    made = [v for v in versions if files.exists(_files(spark, _version_path(root, name, v))[1])]
    return _read_versions(spark, root, name, made) if made else None


def _read_versions(spark: SparkSession, root: str, name: str, versions: Iterable[str]) -> DataFrame:
    paths = [_version_path(root, name, v) for v in sorted(versions)]
    return spark.read.option("basePath", f"{root.rstrip('/')}/data/{name}").parquet(*paths)


def written_rows(spark: SparkSession, root: str, versions: list[str], names: Iterable[str]) -> DataFrame:
    """(version, state_code, year, rows) as written; ``rows`` maps each table to its row count."""
    counts = spark.createDataFrame([], "version string, state_code string, year int, table struct<name: string, rows: long>")
    for name in names:
        table = _written(spark, root, name, versions)
        if table is not None:
            counts = counts.unionByName(
                table.groupBy("version", "state_code", F.col(year_column(name)).alias("year")).agg(
                    F.struct(F.lit(name).alias("name"), F.count(F.lit(1)).alias("rows")).alias("table")))
    return counts.groupBy("version", "state_code", "year").agg(F.map_from_entries(F.collect_list("table")).alias("rows"))


class Snapshot:
    """The catalog as it stood at one moment.

    Use it in a ``with`` block, or call ``close``: an open snapshot keeps the
    versions that it reads from being cleared away.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        now = int(time.time() * 1000)
        # The mark comes first, so nothing seen below can be cleared before it stands.
        self._mark = f"{self.root}/readers/{now}-{uuid.uuid4().hex}"
        files, path = _files(spark, self._mark)
        files.create(path, False).close()
        latest = Window.partitionBy("state_code", "year").orderBy(F.desc("committed_at"), F.desc("version"))
        # One row per vintage, and vintages are states times years.
        self.vintages = (commits(spark, root).withColumn("place", F.row_number().over(latest))
                         .where("place = 1").drop("place").collect())

    def __enter__(self) -> Snapshot:
        return self

    def __exit__(self, *_) -> None:
        self.close()

    def close(self) -> None:
        """Let go of the versions; tables read through the snapshot may fail from now on."""
        files, path = _files(self.spark, self._mark)
        files.delete(path, False)

    def versions(self) -> DataFrame:
        """(state_code, year, version) of every vintage."""
        rows = [(r.state_code, r.year, r.version) for r in self.vintages]
        return self.spark.createDataFrame(rows, "state_code string, year int, version string")

    def row_counts(self) -> DataFrame:
        """(table_name, state_code, year, rows) of every table with rows, from the commits alone."""
        rows = [(name, r.state_code, r.year, n) for r in self.vintages for name, n in r.rows.items()]
        return self.spark.createDataFrame(rows, "table_name string, state_code string, year int, rows long")

    def table(self, name: str, state: str | None = None, year: int | None = None) -> DataFrame | None:
        """One table, of one vintage if given; None if it has no rows there."""
        wanted = [r for r in self.vintages if name in r.rows and state in (None, r.state_code) and year in (None, r.year)]
        if not wanted:
            return None
        df, key = _read_versions(self.spark, self.root, name, {r.version for r in wanted}), year_column(name)
        if state is not None and year is not None:
            return df.where((F.col("state_code") == state) & (F.col(key) == year)).drop("version")
        held = self.spark.createDataFrame([(r.version, r.state_code, r.year) for r in wanted],
                                          f"version string, state_code string, {key} int")
        return df.join(F.broadcast(held), ["version", "state_code", key], "left_semi").drop("version")

    def tables(self) -> dict[str, DataFrame | None]:
        """Every fitted table and optional prior by name."""
        return {name: self.table(name) for name in FITTED_TABLES + OPTIONAL_INPUTS}

    def vintage(self, state: str, year: int, wage_year: int | None = None) -> dict[str, DataFrame]:
        """Every table of one vintage; tables without rows are left out.

        The state is matched in any case, and the wage year defaults to the survey year.
        """
        wage_year = year if wage_year is None else wage_year
        found = {}
        for name in FITTED_TABLES + OPTIONAL_INPUTS:
            df = self.table(name, state.upper(), wage_year if name == WAGE_TABLE else year)
            if df is not None:
                found[name] = df.where(F.col("bls_year") == wage_year) if name in DERIVED_TABLES else df
        return found


def commits(spark: SparkSession, root: str) -> DataFrame:
    """Every commit row; empty when nothing was published."""
    try:
        return spark.read.schema(COMMIT_SCHEMA).json(f"{root.rstrip('/')}/commits/*")
    except AnalysisException:
        return spark.createDataFrame([], COMMIT_SCHEMA)


class Publisher:
    """Publishes to one catalog, and clears away what it has itself replaced there."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._made: dict[str, list[tuple]] = {}  # (state_code, year, rows) of each version written here

    def publish(self, tables: dict[str, DataFrame | None], vintages: DataFrame | None = None) -> str:
        """Publish ``tables`` as the new version of every vintage they cover; returns its id.

        ``vintages`` (state_code, year) defaults to every vintage that any table
        has rows for (the wage table's year being its wage year).  A vintage
        that is named but has no rows becomes empty.
        """
        version = "v" + uuid.uuid4().hex
        self.stage({n: df.withColumn("version", F.lit(version)) for n, df in tables.items() if df is not None}, [version])
        self.commit(version, vintages)
        return version

    def stage(self, tables: dict[str, DataFrame], versions: list[str]) -> None:
        """Write tables whose rows name one of several new ``versions``, to be committed in turn."""
        names = write_tables(tables, self.root)
        self._made.update((version, []) for version in versions)
        for r in written_rows(self.spark, self.root, versions, names).collect():  # one row per vintage
            self._made[r.version].append((r.state_code, r.year, r.rows))

    def staged(self, name: str, versions: list[str]) -> DataFrame | None:
        """A table's rows in versions that were written here; None if it has none."""
        return _written(self.spark, self.root, name, versions)

    def commit(self, version: str, vintages: DataFrame | None = None) -> None:
        """Make a version that was written here current for its vintages."""
        rows = self._made[version]
        if vintages is not None:
            found = {(state, year): counts for state, year, counts in rows}
            rows = [(r.state_code, int(r.year), found.get((r.state_code, r.year), {}))
                    for r in vintages.select("state_code", "year").distinct().collect()]
        now = int(time.time() * 1000)
        (self.spark.createDataFrame([(state, year, version, now, counts) for state, year, counts in rows], COMMIT_SCHEMA)
         .coalesce(1).write.json(f"{self.root.rstrip('/')}/commits/{now}-{version}"))

    def clear_replaced(self) -> list[str]:
        """Delete the vintages written here that a later publish replaced; returns their folders.

        Whatever an open snapshot may still read stays until a later call, and
        so do versions that others wrote.
        """
        files, folder = _files(self.spark, f"{self.root.rstrip('/')}/readers")
        now = time.time() * 1000
        opened = [int(f.getPath().getName().partition("-")[0]) for f in files.listStatus(folder)] if files.exists(folder) else []
        oldest = min((t for t in opened if t > now - READER_HOURS * 3_600_000), default=now)
        after = Window.partitionBy("state_code", "year").orderBy("committed_at", "version")
        replaced = (commits(self.spark, self.root).withColumn("replaced_at", F.lead("committed_at").over(after))
                    .where((F.col("replaced_at") < oldest) & F.col("version").isin(*self._made)).collect())
        folders = [f"{_version_path(self.root, name, r.version)}/state_code={r.state_code}/{year_column(name)}={r.year}"
                   for r in replaced for name in r.rows]

        def delete(path: str) -> bool:
            files, where = _files(self.spark, path)
            return files.delete(where, True)

        with ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:
            return [path for path, done in zip(folders, pool.map(delete, folders)) if done]


def publish(tables: dict[str, DataFrame | None], root: str, vintages: DataFrame | None = None) -> str:
    """Publish once; see ``Publisher.publish``."""
    spark = next(df for df in tables.values() if df is not None).sparkSession
    return Publisher(spark, root).publish(tables, vintages)


def coverage(row_counts: DataFrame, vintages: DataFrame) -> DataFrame:
    """Per vintage: how many fitted tables have rows, and which required and
    optional ones are missing.  ``row_counts`` is a snapshot's.
    """
    have = row_counts.groupBy("state_code", "year").agg(F.collect_set("table_name").alias("have"))
    known = vintages.select("state_code", "year").distinct().join(have, ["state_code", "year"], "left")
    fitted, required, optional = (F.array(*map(F.lit, names)) for names in (FITTED_TABLES, REQUIRED_TABLES, OPTIONAL_INPUTS))
    have = F.coalesce("have", F.array().cast("array<string>"))
    return known.select(
        "state_code", "year",
        F.size(F.array_intersect(have, fitted)).alias("fitted_tables_present"),
        F.lit(len(FITTED_TABLES)).alias("fitted_tables_expected"),
        F.array_sort(F.array_except(required, have)).alias("missing_required"),
        F.array_sort(F.array_except(optional, have)).alias("missing_optional"),
        (F.size(F.array_except(required, have)) == 0).alias("can_generate"))
