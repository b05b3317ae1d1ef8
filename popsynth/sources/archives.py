"""Microdata published as zipped CSV: one archive per state and file kind.

Each archive holds its rows in the first ``.csv`` member (other members,
such as documentation, are skipped, and an archive without one is an error).  The archives are scanned with the
``binaryFile`` source, and each task decodes its own archives with
``mapInPandas``, streaming the CSV in chunks so a task holds one chunk of
rows at a time besides the archive bytes.  Every field leaves Python as text;
typing happens on the JVM with ``try_cast``, so a value that does not parse
becomes null instead of failing the job.  Land the result once (for example
with ``landing.land_housing_batch``) rather than re-reading the archives.
"""

from __future__ import annotations

import io
import zipfile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from popsynth.schemas import HOUSING_SCHEMA, PERSON_SCHEMA

# Rows per pandas chunk (and Arrow batch) handed back to Spark.
CHUNK_ROWS = 50_000


def first_member(archive: zipfile.ZipFile, ending: str) -> str:
    """The first member with the given ending, in the archive's own order."""
    for name in archive.namelist():
        if name.endswith(ending):
            return name
    raise ValueError(f"an archive has no {ending} member")


def _decoder(columns: list[str], carried: list[str] | tuple = (), chunk_rows: int = CHUNK_ROWS):
    """Decodes archives in ``content`` to rows of text, each with the ``carried`` columns."""
    def decode(batches):
        for batch in batches:
            for known in batch.to_dict("records"):
                with zipfile.ZipFile(io.BytesIO(known["content"])) as archive:
                    with archive.open(first_member(archive, ".csv")) as fh:
                        for chunk in pd.read_csv(fh, dtype=str, keep_default_na=False,
                                                 na_values=[""], chunksize=chunk_rows):
                            chunk = chunk.reindex(columns=columns).astype(object)
                            chunk = chunk.where(chunk.notna(), None)
                            for place, name in enumerate(carried):
                                chunk.insert(place, name, known[name])
                            yield chunk
    return decode


def read_zipped_csv_text(spark: SparkSession, path: str, columns: list[str],
                         chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Rows of the first CSV member of every ``.zip`` archive under ``path``
    (a folder or glob), as text columns; a column absent from an archive is null."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.zip")
             .load(path).select("content"))
    out = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return files.mapInPandas(_decoder(columns, chunk_rows=chunk_rows), out)


def typed(text: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast text columns to ``schema``; values that do not parse become null."""
    return text.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name)
                         for f in schema.fields])


def read_housing_archives(spark: SparkSession, path: str) -> DataFrame:
    """Raw housing rows from zipped CSV, with the declared housing schema."""
    return typed(read_zipped_csv_text(spark, path, HOUSING_SCHEMA.fieldNames()), HOUSING_SCHEMA)


def read_person_archives(spark: SparkSession, path: str) -> DataFrame:
    """Raw person rows from zipped CSV, with the declared person schema."""
    return typed(read_zipped_csv_text(spark, path, PERSON_SCHEMA.fieldNames()), PERSON_SCHEMA)


#: What archive rows carry into their file's rows, and the columns taken from the files.
ARCHIVE_COLUMNS = ["archive_id", "kind", "state_code", "year"]
LANDING_COLUMNS = (*ARCHIVE_COLUMNS, "received_at")


def read_archive_table(archives: DataFrame) -> DataFrame:
    """Housing and person rows of archives given as rows with their ``content``.

    State, year and kind come from the archive's row; columns that a file lacks
    are null.  Values that are no whole number become null.
    """
    fields = {f.name: f for schema in (HOUSING_SCHEMA, PERSON_SCHEMA) for f in schema.fields
              if f.name not in LANDING_COLUMNS}
    text = ", ".join(f"{name} string" for name in fields)
    rows = archives.select(*ARCHIVE_COLUMNS, "content").repartition("archive_id").mapInPandas(
        _decoder(list(fields), ARCHIVE_COLUMNS),
        f"archive_id bigint, kind string, state_code string, year int, {text}")
    return rows.select(*ARCHIVE_COLUMNS, *(F.col(f.name).try_cast(f.dataType).alias(f.name)
                                           for f in fields.values()))
