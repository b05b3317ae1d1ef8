"""Landing raw housing and person microdata as typed, de-duplicated tables.

Raw rows arrive in batches, may be re-delivered and may be late.  Landing:

1. reads with the declared schema (no inference);
2. sends rows that fail key, weight or state checks to a quarantine;
3. keeps one row per key (re-deliveries are exact copies, so any one will do);
4. appends only keys the landed table does not hold yet, partitioned by
   ``state_code`` and ``year``.

Step 4 makes every batch idempotent: running it again, or again after a stop
part way through, adds nothing twice and loses nothing.  A late row simply
lands in its vintage's partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from popsynth.codebook import STATE_CODES
from popsynth.schemas import (HOUSING_KEY, HOUSING_SCHEMA, PERSON_KEY,
                              PERSON_SCHEMA, UNIT_KEY)

VINTAGE_PARTITIONS = ["state_code", "year"]


def read_housing(spark: SparkSession, path: str) -> DataFrame:
    """Raw housing rows with the declared schema."""
    return spark.read.schema(HOUSING_SCHEMA).parquet(path)


def read_persons(spark: SparkSession, path: str) -> DataFrame:
    """Raw person rows with the declared schema."""
    return spark.read.schema(PERSON_SCHEMA).parquet(path)


def housing_is_valid() -> Column:
    """Key, weight and state checks for a housing row (never null)."""
    c = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in HOUSING_KEY])
    c = c & F.col("WGTP").isNotNull() & (F.col("WGTP") >= 0)
    c = c & F.col("state_code").isin(STATE_CODES)
    return F.coalesce(c, F.lit(False))


def person_is_valid() -> Column:
    """Key, weight and state checks for a person row (never null)."""
    c = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in PERSON_KEY])
    c = c & F.col("PWGTP").isNotNull() & (F.col("PWGTP") >= 1)
    c = c & F.col("state_code").isin(STATE_CODES)
    return F.coalesce(c, F.lit(False))


def landed_housing(raw: DataFrame, where: Column | str | None = None, groups: int | None = None) -> DataFrame:
    """Valid housing rows, one per unit key, in ``groups`` partitions if given.

    ``where`` is applied before de-duplication.  Rows sharing a key are exact
    copies, so filtering first gives the same rows and shuffles far less.
    The result is hash-partitioned on the unit key, which later joins and
    aggregates on that key reuse without another exchange.
    """
    df = raw.where(housing_is_valid())
    if where is not None:
        df = df.where(where)
    if groups is not None:
        df = df.repartition(groups, *UNIT_KEY)
    return df.dropDuplicates(HOUSING_KEY)


def landed_persons(raw: DataFrame, where: Column | str | None = None, groups: int | None = None) -> DataFrame:
    """Valid person rows, one per person key; ``where`` and ``groups`` as for housing.

    The exchange is on the unit key, a prefix of the person key, so the
    de-duplication and any later per-unit aggregate or join share it.
    """
    df = raw.where(person_is_valid())
    if where is not None:
        df = df.where(where)
    dealt = df.repartition(*UNIT_KEY) if groups is None else df.repartition(groups, *UNIT_KEY)
    return dealt.dropDuplicates(PERSON_KEY)


def _read_existing(spark: SparkSession, path: str, schema) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def _append_new(batch: DataFrame, table_path: str, key: list[str], schema) -> None:
    """Append rows with new keys; only the batch's own vintages are searched for old ones.

    Rows are gathered by vintage before the write, so a vintage gets few files,
    while adaptive execution still splits a very large one.
    """
    existing = _read_existing(batch.sparkSession, table_path, schema)
    fresh = batch.dropDuplicates(key)
    if existing is not None:
        seen = batch.agg(*(F.collect_set(c).alias(c) for c in VINTAGE_PARTITIONS)).first()
        for part in VINTAGE_PARTITIONS:
            existing = existing.where(F.col(part).isin(seen[part]))
        fresh = fresh.join(existing.select(*key), key, "left_anti")
    (fresh.select(*schema.fieldNames()).hint("rebalance", *VINTAGE_PARTITIONS)
     .write.mode("append").partitionBy(*VINTAGE_PARTITIONS).parquet(table_path))


def _append_quarantine(bad: DataFrame, path: str, schema) -> None:
    """Append rejected rows not already quarantined (null-safe row match)."""
    existing = _read_existing(bad.sparkSession, path, schema)
    bad = bad.dropDuplicates()
    if existing is not None:
        cond = reduce(lambda a, b: a & b,
                      [bad[c].eqNullSafe(existing[c]) for c in schema.fieldNames()])
        bad = bad.join(existing, cond, "left_anti")
    bad.write.mode("append").parquet(path)


def land_housing_batch(raw: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Land one batch of raw housing rows into ``table_path`` (idempotent)."""
    raw = raw.select(*[F.col(f.name).cast(f.dataType) for f in HOUSING_SCHEMA])
    valid = housing_is_valid()
    _append_quarantine(raw.where(~valid), quarantine_path, HOUSING_SCHEMA)
    _append_new(raw.where(valid), table_path, HOUSING_KEY, HOUSING_SCHEMA)


def land_person_batch(raw: DataFrame, table_path: str, quarantine_path: str,
                      housing_path: str | None = None,
                      orphans_path: str | None = None) -> None:
    """Land one batch of raw person rows (idempotent).

    With ``housing_path`` and ``orphans_path`` given, persons whose unit has
    no landed housing row are also listed (once per unit) in ``orphans_path``.
    """
    raw = raw.select(*[F.col(f.name).cast(f.dataType) for f in PERSON_SCHEMA])
    valid = person_is_valid()
    _append_quarantine(raw.where(~valid), quarantine_path, PERSON_SCHEMA)
    _append_new(raw.where(valid), table_path, PERSON_KEY, PERSON_SCHEMA)
    if housing_path and orphans_path:
        write_orphans(raw.sparkSession, table_path, housing_path, orphans_path)


def orphan_units(persons: DataFrame, housing: DataFrame) -> DataFrame:
    """Units (SERIALNO, state_code, year) that have persons but no housing row."""
    return (persons.select(*UNIT_KEY).distinct()
            .join(housing.select(*UNIT_KEY), UNIT_KEY, "left_anti"))


def write_orphans(spark: SparkSession, person_path: str, housing_path: str,
                  orphans_path: str) -> None:
    """Rewrite the orphan report from the landed tables as they are now."""
    persons = spark.read.schema(PERSON_SCHEMA).parquet(person_path)
    housing = _read_existing(spark, housing_path, HOUSING_SCHEMA)
    if housing is None:
        housing = spark.createDataFrame([], HOUSING_SCHEMA)
    orphan_units(persons, housing).write.mode("overwrite").parquet(orphans_path)


def read_landed_housing(spark: SparkSession, table_path: str) -> DataFrame:
    """The landed housing table, columns in declared order."""
    return spark.read.schema(HOUSING_SCHEMA).parquet(table_path).select(
        *HOUSING_SCHEMA.fieldNames())


def read_landed_persons(spark: SparkSession, table_path: str) -> DataFrame:
    """The landed person table, columns in declared order."""
    return spark.read.schema(PERSON_SCHEMA).parquet(table_path).select(
        *PERSON_SCHEMA.fieldNames())


def start_landing_stream(spark: SparkSession, source_dir: str, kind: str,
                         table_path: str, quarantine_path: str,
                         checkpoint_path: str, trigger_once: bool = True):
    """Land raw files as they appear in ``source_dir`` with Structured Streaming.

    Each micro-batch goes through the idempotent batch lander, so a batch
    replayed after a restart from ``checkpoint_path`` changes nothing.
    """
    schema = HOUSING_SCHEMA if kind == "housing" else PERSON_SCHEMA
    lander = land_housing_batch if kind == "housing" else land_person_batch
    stream = spark.readStream.schema(schema).parquet(source_dir)

    def _batch(df, _epoch):
        lander(df, table_path, quarantine_path)

    writer = stream.writeStream.foreachBatch(_batch).option(
        "checkpointLocation", checkpoint_path)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()
