"""Runnable catalog jobs: fit and write every vintage, publish, load, export.

Each job takes a session and the input folder, fits the distribution set
from it and writes below a fresh run folder inside the session's shared
folder (``spark.checkpoint.dir``).  The DataFrame returned is read back from
what was written, so it shows what a reader of the catalog sees.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popsynth import jobs
from popsynth.codebook import FITTED_TABLES, OPTIONAL_INPUTS
from popsynth.plans import distributions as dist_mod
from popsynth.plans import refresh
from popsynth.session import materialize, shared_dir
from popsynth.sources import catalog
from popsynth.sources.copy_text import write_copy_text

#: The inputs that fitted tables come from, besides the optional priors.
SURVEY_INPUTS = ["housing_units", "person_records", "wage_sheet"]


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of ``name`` inside the shared folder."""
    return f"{shared_dir(spark)}/popsynth-runs/{name}-{uuid.uuid4().hex}"


def all_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame | None]:
    """Every fitted table and optional prior of the folder, fitted lazily."""
    dists = dist_mod.from_folder(spark, data_dir)
    return {n: dists.get(n) for n in FITTED_TABLES + OPTIONAL_INPUTS}


#: Catalogs published by this process, by the state of the input files.
_PUBLISHED: dict[tuple, str] = {}


def input_state(spark: SparkSession, data_dir: str) -> tuple:
    """Names, sizes and times of the folder's survey files: changed inputs are fitted anew."""
    found = []
    for name in SURVEY_INPUTS + OPTIONAL_INPUTS:
        path = spark._jvm.org.apache.hadoop.fs.Path(jobs.table_path(data_dir, name))
        files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        if not files.exists(path):
            continue
        listed = files.listFiles(path, True)
        while listed.hasNext():
            f = listed.next()
            found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return spark.sparkContext.applicationId, data_dir, tuple(sorted(found))


def published_catalog(spark: SparkSession, data_dir: str) -> str:
    """The folder of the catalog fitted from these inputs, published at first use.

    A service names the catalog that its own publish job keeps; this one lets
    jobs on a bare input folder share a single fit.
    """
    key = input_state(spark, data_dir)
    if key not in _PUBLISHED:
        root = run_folder(spark, "catalog")
        catalog.publish(all_tables(spark, data_dir), root)
        _PUBLISHED[key] = root
    return _PUBLISHED[key]


def available_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state with the ascending survey years that have landed housing rows."""
    h = jobs.housing(spark, data_dir).select("state_code", "year").distinct()
    return h.groupBy("state_code").agg(F.array_sort(F.collect_set("year")).alias("years"))


def table_coverage(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per vintage: fitted tables present, missing required and optional tables.

    Everything comes from the row counts of the catalog ``root``; no table is
    read or fitted.
    """
    with catalog.Snapshot(spark, root or published_catalog(spark, data_dir)) as snapshot:
        return catalog.coverage(snapshot.row_counts(), jobs.housing(spark, data_dir).select("state_code", "year"))


def fit_all_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the 22 tables for every vintage in one run, write them by vintage,
    and report the rows written per table and vintage."""
    tables = {n: t for n, t in all_tables(spark, data_dir).items() if n in FITTED_TABLES}
    root = run_folder(spark, "fit")
    catalog.publish(tables, root)
    with catalog.Snapshot(spark, root) as snapshot:
        return snapshot.row_counts()


def publish_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every vintage, then re-publish each state's latest vintage on its
    own; readers see one whole version per vintage.  Reports (table_name,
    state_code, year, version, rows) of the current catalog."""
    tables = all_tables(spark, data_dir)
    publisher = catalog.Publisher(spark, run_folder(spark, "publish"))
    publisher.publish(tables)
    latest = jobs.housing(spark, data_dir).groupBy("state_code").agg(F.max("year").alias("year"))
    republished = {}
    for name, df in tables.items():
        if df is None:
            continue
        yc = catalog.year_column(name)
        republished[name] = df.join(F.broadcast(latest.withColumnRenamed("year", yc)),
                                    ["state_code", yc], "left_semi")
    publisher.publish(republished, latest)
    publisher.clear_replaced()
    with catalog.Snapshot(spark, publisher.root) as snapshot:
        return snapshot.row_counts().join(F.broadcast(snapshot.versions()), ["state_code", "year"]).select(
            "table_name", "state_code", "year", "version", "rows")


def load_distributions(spark: SparkSession, data_dir: str, state: str | None = None,
                       year: int | None = None, wage_year: int | None = None,
                       root: str | None = None) -> DataFrame:
    """Load one vintage of the catalog ``root`` and count the rows of each table.

    The state may be in any case, and the wage year defaults to the survey
    year.  Without a state, the vintage with most rows in the catalog is
    loaded.  Tables that the vintage lacks are left out, and none is fitted.
    """
    with catalog.Snapshot(spark, root or published_catalog(spark, data_dir)) as snapshot:
        held = [r for r in snapshot.vintages if catalog.REQUIRED_TABLES[0] in r.rows
                and (state is None or r.state_code == state.upper()) and year in (None, r.year)]
        if not held:
            raise ValueError(f"no published vintage for {state} {year}")
        chosen = min(held, key=lambda r: (-sum(r.rows.values()), r.state_code, r.year))
        counts = [df.groupBy("state_code", F.col(catalog.year_column(name)).alias("year")).agg(
                      F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "*")
                  for name, df in snapshot.vintage(chosen.state_code, chosen.year, wage_year).items()]
        return materialize(reduce(DataFrame.unionByName, counts), "loaded")


def refresh_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit and publish, year by year, the vintages of which rows landed in that year."""
    housing, persons = (materialize(landed(spark, data_dir), "landed") for landed in (jobs.housing, jobs.persons))
    publisher = catalog.Publisher(spark, run_folder(spark, "refresh"))
    return refresh.refresh_catalog(publisher, housing, persons)


def export_copy_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every fitted table as copy text with its table definition; returns
    (table_name, path, lines) read back from the written text.  The tables
    are independent, so their writes are submitted from a few driver threads."""
    root = run_folder(spark, "copy-text")
    present = [(n, df) for n, df in all_tables(spark, data_dir).items()
               if df is not None and n in FITTED_TABLES]

    def export(item):
        name, df = item
        path = f"{root}/{name}"
        write_copy_text(df, name, path)
        return (spark.read.text(f"{path}/data").agg(F.count(F.lit(1)).alias("lines"))
                .select(F.lit(name).alias("table_name"), F.lit(path).alias("path"), "lines"))

    with ThreadPoolExecutor(max_workers=catalog.WRITE_THREADS) as pool:
        parts = list(pool.map(export, present))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
