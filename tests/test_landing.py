"""Landing survives late rows, re-deliveries, bad rows and stopped streams.

All rows are made up here."""

from __future__ import annotations

import datetime
import glob

import pytest

from popsynth.schemas import HOUSING_SCHEMA, PERSON_SCHEMA
from popsynth.sources import landing

DAY = datetime.datetime(2021, 3, 1)


def units(spark, *rows):
    """Housing rows from (SERIALNO, state, year, weight)."""
    return spark.createDataFrame(
        [(s, state, year, weight, 1, 0, 2, 1, 50_000, None, None, 40, DAY) for s, state, year, weight in rows],
        HOUSING_SCHEMA)


def members(spark, *rows):
    """Person rows from (SERIALNO, SPORDER, state, year)."""
    return spark.createDataFrame(
        [(s, n, state, year, 5, 20, 40, 1, 1, 16, 2, *[None] * 9, DAY) for s, n, state, year in rows], PERSON_SCHEMA)


def keys(df):
    return sorted((r["SERIALNO"], r["state_code"], r["year"]) for r in df.collect())


def test_late_and_repeated_units_land_once(spark, scratch_dir):
    table, refused = f"{scratch_dir}/units", f"{scratch_dir}/refused"
    first = units(spark, ("a", "CA", 2020, 3), ("a", "CA", 2020, 3), ("b", "NY", 2021, 4), ("c", "XX", 2020, 1),
                  ("d", "CA", 2020, -1), (None, "CA", 2020, 1))
    late = units(spark, ("e", "CA", 2020, 7), ("b", "NY", 2021, 4), ("a", "NY", 2020, 2))
    for batch in (first, late, first, late):
        landing.land_housing_batch(batch, table, refused)
    landed = landing.read_landed_housing(spark, table)
    assert keys(landed) == [("a", "CA", 2020), ("a", "NY", 2020), ("b", "NY", 2021), ("e", "CA", 2020)]
    assert spark.read.parquet(refused).count() == 3


def test_a_batch_writes_one_file_per_small_vintage(spark, scratch_dir):
    rows = [(f"u{i}", state, year, 1) for i in range(40) for state in ("CA", "NY") for year in (2020, 2021)]
    landing.land_housing_batch(units(spark, *rows).repartition(8), f"{scratch_dir}/units", f"{scratch_dir}/refused")
    assert len(glob.glob(f"{scratch_dir}/units/*/*/*.parquet")) == 4


def test_orphans_are_listed_until_their_unit_lands(spark, scratch_dir):
    paths = dict(housing_path=f"{scratch_dir}/units", orphans_path=f"{scratch_dir}/orphans")

    def land():
        landing.land_person_batch(members(spark, ("a", 1, "CA", 2020), ("a", 2, "CA", 2020), ("b", 1, "CA", 2020)),
                                  f"{scratch_dir}/people", f"{scratch_dir}/refused", **paths)
        return keys(spark.read.parquet(paths["orphans_path"]))

    assert land() == [("a", "CA", 2020), ("b", "CA", 2020)]
    landing.land_housing_batch(units(spark, ("b", "CA", 2020, 1)), paths["housing_path"], f"{scratch_dir}/refused-units")
    assert land() == [("a", "CA", 2020)]
    assert landing.read_landed_persons(spark, f"{scratch_dir}/people").count() == 3


@pytest.mark.parametrize("same_checkpoint", [True, False])
def test_a_stopped_stream_goes_on_without_loss_or_repeats(spark, scratch_dir, same_checkpoint):
    source, table = f"{scratch_dir}/raw", f"{scratch_dir}/units"
    for run, name in enumerate(("a", "b")):
        units(spark, (name, "CA", 2020, 1), ("always", "CA", 2020, 1)).write.mode("append").parquet(source)
        place = f"{scratch_dir}/progress" if same_checkpoint else f"{scratch_dir}/progress-{run}"
        landing.start_landing_stream(spark, source, "housing", table, f"{scratch_dir}/refused", place).awaitTermination()
    assert keys(landing.read_landed_housing(spark, table)) == [
        ("a", "CA", 2020), ("always", "CA", 2020), ("b", "CA", 2020)]
