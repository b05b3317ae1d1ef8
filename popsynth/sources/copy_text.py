"""Bulk-load text: fitted tables as tab-separated lines with null marks.

The format is the plain text form of a relational ``COPY ... FROM``: one
line per row, fields separated by a tab, ``\\N`` for null, and backslash,
tab, newline and carriage return inside a value escaped as ``\\\\``, ``\\t``,
``\\n`` and ``\\r``.  Lines are built with column expressions and written by
the executors; a table definition (``CREATE TABLE``) goes beside them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_MARK = "\\N"

# SQL column types for the Spark types the fitted tables use.
SQL_TYPES = {
    T.StringType: "TEXT",
    T.IntegerType: "INTEGER",
    T.LongType: "BIGINT",
    T.ShortType: "SMALLINT",
    T.DoubleType: "DOUBLE PRECISION",
    T.FloatType: "REAL",
    T.BooleanType: "BOOLEAN",
    T.DateType: "DATE",
    T.TimestampType: "TIMESTAMP",
}


def sql_type(dt: T.DataType) -> str:
    if isinstance(dt, T.DecimalType):
        return f"NUMERIC({dt.precision},{dt.scale})"
    return SQL_TYPES.get(type(dt), "TEXT")


def table_definition(name: str, schema: T.StructType, key: list[str] | None = None) -> str:
    """A ``CREATE TABLE`` statement for ``schema``."""
    cols = [f'    "{f.name}" {sql_type(f.dataType)}' for f in schema.fields]
    if key:
        cols.append("    PRIMARY KEY (" + ", ".join(f'"{k}"' for k in key) + ")")
    return f'CREATE TABLE "{name}" (\n' + ",\n".join(cols) + "\n);\n"


def _field_text(c: Column, dt: T.DataType) -> Column:
    if isinstance(dt, T.BooleanType):
        s = F.when(c, F.lit("t")).when(~c, F.lit("f"))
    elif isinstance(dt, (T.ArrayType, T.MapType, T.StructType)):
        s = F.to_json(c)
    else:
        s = c.cast("string")
    s = F.regexp_replace(s, r"\\", r"\\\\")
    s = F.regexp_replace(s, "\t", r"\\t")
    s = F.regexp_replace(s, "\n", r"\\n")
    s = F.regexp_replace(s, "\r", r"\\r")
    return F.coalesce(s, F.lit(NULL_MARK))


def copy_lines(df: DataFrame) -> DataFrame:
    """One ``value`` line per row in copy-text form."""
    fields = [_field_text(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields]
    return df.select(F.concat_ws("\t", *fields).alias("value"))


def write_copy_text(df: DataFrame, name: str, path: str) -> None:
    """Write ``df``'s lines under ``path/data`` and its definition as ``path/schema``."""
    copy_lines(df).write.mode("overwrite").text(f"{path}/data")
    ddl = df.sparkSession.createDataFrame([(table_definition(name, df.schema),)], "value string")
    ddl.coalesce(1).write.mode("overwrite").text(f"{path}/schema")
