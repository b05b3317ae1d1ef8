"""Laws of household generation over requests built here and tables fitted
from the smallest input folder: members are whole, keys unique, values in
range, and the same request always gives the same households."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from popsynth.operators.steps import carrying, unloaded
from popsynth.plans import distributions as dist_mod
from popsynth.plans import population
from popsynth.schemas import REQUEST_SCHEMA
from popsynth.session import materialize, materialize_grouped


@pytest.fixture(scope="module")
def dists(spark, small_dir):
    return dist_mod.from_folder(spark, small_dir)


@pytest.fixture(scope="module")
def vintage(dists):
    """The vintage with the most patterns, among those with married couples with children."""
    hp = dists.get("household_patterns")
    with_kids = hp.where(F.col("pattern") == "married_couple_with_children").select(
        "state_code", "year")
    row = (hp.join(with_kids, ["state_code", "year"], "left_semi")
           .groupBy("state_code", "year").agg(F.count("pattern").alias("n"))
           .orderBy(F.desc("n"), "state_code", "year").first())
    return row["state_code"], row["year"]


def _requests(spark, rows):
    return spark.createDataFrame(rows, REQUEST_SCHEMA)


def test_grouped_rows_are_whole_and_leave_no_table_behind(spark):
    rows = spark.range(100).select("id", F.when(F.col("id") % 7 > 0, F.col("id") % 7).alias("key"))
    before = spark.catalog.listTables()
    stored = materialize_grouped(materialize_grouped(rows, "test-rows", "key", 3), "test-rows", "key", 3)
    assert sorted(stored.collect(), key=str) == sorted(rows.collect(), key=str)
    assert len(stored.inputFiles()) <= 3
    assert spark.catalog.listTables() == before


def test_adults_read_households_drawn_once_and_small_tables(spark, dists, monkeypatch):
    stored = []

    def noted(df, name):
        stored.append(df.columns)
        return materialize(df, name)

    monkeypatch.setattr(population, "materialize", noted)
    made = population.Generation(population.vintage_requests(dists, count=2), dists)
    plan = made.stage("adults")._jdf.queryExecution().analyzed().toString()
    assert len(stored) == 1 and {"household_id", "hh_age", "hh_sex"} <= set(stored[0])
    assert "_pcdf" not in plan  # the cells that patterns are drawn from
    assert dists.get("household_patterns").rdd.getNumPartitions() == dist_mod.PARTITIONS


def test_persons_of_the_survey_meet_their_unit_without_a_shuffle(dists):
    plan = dists._src["household_patterns"]()._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(state_code" in plan and "hashpartitioning(SERIALNO" not in plan


def test_columns_carried_past_a_chain_of_steps_come_back(spark):
    rows = spark.createDataFrame([(1, "a", None, 2.0)], "id int, name string, note string, x double")
    packed = carrying(rows, ["id", "x"])
    assert packed.columns[:2] == ["id", "x"] and len(packed.columns) == 3
    out = unloaded(packed.withColumn("y", F.col("x") * 2), rows.columns)
    assert out.columns == ["id", "name", "note", "x", "y"]
    assert out.collect() == [(1, "a", None, 2.0, 4.0)]
