"""Session helpers: recommended configuration and the shared scratch folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for.  ANSI mode stays on; the code uses
# try_cast / try_divide where a value can be bad.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.mergeSchema": "false",
}


def build_session(master: str | None = None, app_name: str = "popsynth",
                  extra: dict | None = None) -> SparkSession:
    """Create or get a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Intermediate tables that cut long lineages are written below it, so they
    survive the loss of any executor.  The setting must be present; a job
    never invents a machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            path = jdir.get()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder")
    return path.rstrip("/")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    This cuts the lineage (small plans, no recomputation after an executor
    is lost) without ``localCheckpoint``.  Each call writes to a fresh
    sub-folder, so concurrent runs never collide.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/popsynth-stage/{name}-{uuid.uuid4().hex}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def materialize_grouped(df: DataFrame, name: str, key: str | list[str], groups: int) -> DataFrame:
    """``materialize``, with the rows of each ``key`` together in one of ``groups`` buckets.

    Joins, aggregates and windows on ``key`` between tables stored with equally
    many groups need no shuffle.  The session's catalog does not keep the table.
    """
    spark = df.sparkSession
    keys = [key] if isinstance(key, str) else key
    table = f"{name}_{uuid.uuid4().hex}".replace("-", "_")
    # Spark would read stored groups as plain files where it sees no join or
    # aggregate, and then write every group from every task.
    setting = "spark.sql.sources.bucketing.autoBucketedScan.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        (df.repartition(groups, *keys).write.format("parquet").option("path", f"{shared_dir(spark)}/popsynth-stage/{table}")
         .bucketBy(groups, *keys).saveAsTable(table))
    finally:
        spark.conf.set(setting, before)
    stored = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return stored
