"""Readers of the catalog see whole versions, and replaced versions go once nobody reads them."""

import os

import pytest
from pyspark.sql import functions as F

from popsynth import jobs
from popsynth.codebook import FITTED_TABLES
from popsynth.plans import distributions, refresh
from popsynth.schemas import PERSON_SCHEMA
from popsynth.sources import catalog

SCHEMA = "state_code string, year int, label string, weight long"


@pytest.fixture()
def root(scratch_dir):
    return os.path.join(scratch_dir, "catalog")


def tables(spark, label, *vintages):
    """Two tables whose rows all carry ``label``."""
    rows = [(state, year, label, n) for state, year in vintages for n in (1, 2)]
    one = spark.createDataFrame(rows, SCHEMA)
    return {"household_patterns": one, "employment_by_age": one.where("weight = 1")}


def labels(table):
    return {(r.state_code, r.year, r.label) for r in table.collect()}


def test_a_publish_between_two_reads_is_not_seen(spark, root):
    catalog.publish(tables(spark, "old", ("AA", 2021), ("BB", 2021)), root)
    with catalog.Snapshot(spark, root) as before:
        first = before.table("household_patterns")
        catalog.publish(tables(spark, "new", ("AA", 2021)), root)
        second = before.table("employment_by_age")
        assert labels(first) == labels(second) == {("AA", 2021, "old"), ("BB", 2021, "old")}
    with catalog.Snapshot(spark, root) as after:
        for table in ("household_patterns", "employment_by_age"):
            assert labels(after.table(table)) == {("AA", 2021, "new"), ("BB", 2021, "old")}
        assert after.table("education_by_age") is None


def test_an_interrupted_publish_is_invisible(spark, root):
    catalog.publish(tables(spark, "old", ("AA", 2021)), root)
    stopped = {n: t.withColumn("version", F.lit("vstopped")) for n, t in tables(spark, "never", ("AA", 2021)).items()}
    catalog.write_tables(stopped, root)
    with catalog.Snapshot(spark, root) as snapshot:
        assert labels(snapshot.table("household_patterns")) == {("AA", 2021, "old")}


def test_row_counts_come_with_the_commits(spark, root):
    catalog.publish(tables(spark, "old", ("AA", 2021), ("BB", 2020)), root)
    catalog.publish({"household_patterns": tables(spark, "x", ("AA", 2021))["household_patterns"]}, root)
    with catalog.Snapshot(spark, root) as snapshot:
        assert {tuple(r) for r in snapshot.row_counts().collect()} == {
            ("household_patterns", "AA", 2021, 2), ("household_patterns", "BB", 2020, 2), ("employment_by_age", "BB", 2020, 1)}
        assert snapshot.table("employment_by_age", "AA", 2021) is None
        known = spark.createDataFrame([("AA", 2021), ("CC", 2021)], "state_code string, year int")
        found = {r.state_code: r for r in catalog.coverage(snapshot.row_counts(), known).collect()}
    assert (found["AA"].fitted_tables_present, found["CC"].fitted_tables_present) == (1, 0)
    assert "employment_by_age" in found["AA"].missing_required and "household_patterns" in found["CC"].missing_required


def test_one_vintage_in_any_case_with_its_wage_year(spark, root):
    wages = {"bls_occupation_wages": tables(spark, "wages", ("AA", 2020))["household_patterns"]}
    catalog.publish(tables(spark, "survey", ("AA", 2021)) | wages, root)
    with catalog.Snapshot(spark, root) as snapshot:
        assert set(snapshot.vintage("aa", 2021)) == {"household_patterns", "employment_by_age"}
        assert labels(snapshot.vintage("Aa", 2021, 2020)["bls_occupation_wages"]) == {("AA", 2020, "wages")}


def test_replaced_versions_go_when_no_reader_is_left(spark, root):
    publisher = catalog.Publisher(spark, root)
    publisher.publish(tables(spark, "old", ("AA", 2021), ("BB", 2021)))
    other = catalog.publish(tables(spark, "other", ("CC", 2021)), root)
    reader = catalog.Snapshot(spark, root)
    old = reader.table("household_patterns")
    publisher.publish(tables(spark, "new", ("AA", 2021), ("CC", 2021)))
    assert publisher.clear_replaced() == []
    assert labels(old) == {("AA", 2021, "old"), ("BB", 2021, "old"), ("CC", 2021, "other")}
    reader.close()
    gone = publisher.clear_replaced()
    assert len(gone) == 2 and all("state_code=AA" in folder for folder in gone)
    assert os.path.exists(f"{root}/data/household_patterns/version={other}/state_code=CC")
    with catalog.Snapshot(spark, root) as snapshot:
        assert labels(snapshot.table("household_patterns")) == {("AA", 2021, "new"), ("BB", 2021, "old"), ("CC", 2021, "new")}


def test_an_empty_catalog(spark, root):
    with catalog.Snapshot(spark, root) as snapshot:
        assert snapshot.row_counts().count() == 0
        assert snapshot.vintage("AA", 2021) == {}


def without_order(table, columns):
    """Rows as sorted text, floats to nine places."""
    return sorted(str([round(x, 9) if isinstance(x, float) else x for x in r]) for r in table.select(*columns).collect())


def test_refreshed_vintages_equal_a_fit_from_all_rows(spark, root, small_dir):
    two = "state_code in ('CA', 'TX') and year = 2021"
    housing, persons = jobs.housing(spark, small_dir).where(two).cache(), jobs.persons(spark, small_dir).where(two).cache()
    publisher = catalog.Publisher(spark, root)
    report = refresh.refresh_catalog(publisher, housing, persons)
    landed = housing.select("state_code", "received_at").union(persons.select("state_code", "received_at"))
    due = {(r.state_code, r.y) for r in landed.select("state_code", F.year("received_at").alias("y")).distinct().collect()}
    assert {(r.state_code, r.refresh_year) for r in report.select("state_code", "refresh_year").distinct().collect()} == due
    first = {state: min(y for s, y in due if s == state) for state, _ in due}
    assert all(r.changed for r in report.collect() if r.refresh_year == first[r.state_code])
    counts = {(r.state_code, r.table_name): r.row_count for r in report.orderBy("refresh_year").collect()}
    fitted = distributions.fitted_tables(housing, persons, None)
    with catalog.Snapshot(spark, root) as snapshot:
        for name in ("household_patterns", "education_by_age", "age_income_adjustments", "property_taxes"):
            whole = fitted[name]()
            assert without_order(snapshot.table(name), whole.columns) == without_order(whole, whole.columns)
            for state in ("CA", "TX"):
                assert counts.get((state, name), 0) == whole.where(whole.state_code == state).count()


def test_a_late_row_refits_only_its_vintage(spark, root):
    # Made-up units: one state gets a late row that changes its patterns, the other a late copy of no weight.
    unit = "SERIALNO string, state_code string, year int, WGTP long, HHT int, NOC int, NP int, TEN int, HINCP long, " \
           "TAXAMT long, MRGP long, HHLDRAGEP int, received_at timestamp"
    rows = [("a", "CA", 2021, 5, 1, 0, 2, 3, 1, None, None, 40, "2022-10-01"), ("b", "CA", 2021, 5, 4, 0, 1, 3, 1, None, None, 40, "2023-02-01"),
            ("c", "TX", 2021, 5, 1, 0, 2, 3, 1, None, None, 40, "2022-10-01"), ("d", "TX", 2021, 0, None, None, 0, None, None, None, None, None, "2023-02-01"),
            ("e", "NY", 2021, 5, 1, 0, 2, 3, 1, None, None, 40, "2022-10-01")]
    text = unit.replace("received_at timestamp", "received_at string")
    housing = spark.createDataFrame(rows, text).withColumn("received_at", F.to_timestamp("received_at"))
    nobody = spark.createDataFrame([], PERSON_SCHEMA)
    publisher = catalog.Publisher(spark, root)
    report = refresh.refresh_catalog(publisher, housing, nobody)
    tenure = {(r.state_code, r.refresh_year): (r.row_count, r.changed) for r in report.where("table_name = 'homeownership_rates'").collect()}
    assert tenure == {("CA", 2022): (1, True), ("CA", 2023): (1, True), ("TX", 2022): (1, True), ("TX", 2023): (1, False), ("NY", 2022): (1, True)}
    assert refresh.refresh_catalog(publisher, housing, nobody, after=2023).count() == 0
    with catalog.Snapshot(spark, root) as snapshot:
        assert {r.state_code: r.version[-4:] for r in snapshot.vintages} == {"CA": "2023", "TX": "2023", "NY": "2022"}
        assert set(snapshot.tables()) >= set(FITTED_TABLES)
