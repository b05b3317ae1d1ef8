"""The occupational wage sheet: text measures to numbers, and state selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from popsynth.codebook import STATE_NAMES
from popsynth.schemas import WAGE_MEASURES, WAGE_SHEET_SCHEMA, WAGE_TEXT_COLUMNS

# A measure is a number only when the whole text is a plain decimal.
_DECIMAL = r"^[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def read_wage_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Every column as text (year as an int), no inference."""
    return spark.read.schema(WAGE_SHEET_SCHEMA).parquet(path)


def parse_measure(c: Column | str) -> Column:
    """Text to double; suppression marks (*, **, #), empty and other text to null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(_DECIMAL), c.try_cast("double"))


def coerce_suppressed(sheet: DataFrame) -> DataFrame:
    """Parse whichever of the 15 measure columns are present."""
    present = [m for m in WAGE_MEASURES if m in sheet.columns]
    return sheet.withColumns({m: parse_measure(m) for m in present})


def land_wage_sheet(sheet: DataFrame) -> DataFrame:
    """One row per input row, text columns unchanged, measures as doubles."""
    parsed = coerce_suppressed(sheet)
    return parsed.select(*WAGE_TEXT_COLUMNS, *WAGE_MEASURES, "year")


def write_landed_wages(landed: DataFrame, path: str) -> None:
    """Write the landed sheet partitioned by year (dynamic overwrite)."""
    (landed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year").parquet(path))


def state_dimension(spark: SparkSession, codes=None) -> DataFrame:
    """(state_code, state_name) for the chosen codes; unknown codes fail."""
    codes = sorted(STATE_NAMES) if codes is None else list(codes)
    unknown = [c for c in codes if c not in STATE_NAMES]
    if unknown:
        raise ValueError(f"unknown state codes: {unknown}")
    return spark.createDataFrame([(c, STATE_NAMES[c]) for c in codes],
                                 "state_code string, AREA_TITLE string")


def select_state_wages(sheet: DataFrame, codes=None, check_nonempty: bool = True) -> DataFrame:
    """Wage rows whose area is one of the chosen states, tagged with its code.

    The state dimension has at most 51 rows, so it is broadcast.  With
    ``check_nonempty`` a chosen state with no rows at all fails the job; the
    check is one small aggregate over the area column.
    """
    dim = state_dimension(sheet.sparkSession, codes)
    picked = sheet.join(F.broadcast(dim), "AREA_TITLE", "inner")
    if check_nonempty:
        present = {r[0] for r in picked.select("state_code").distinct().collect()}
        wanted = {r[0] for r in dim.select("state_code").collect()}
        missing = sorted(wanted - present)
        if missing:
            raise ValueError(f"no wage rows for states: {missing}")
    return picked


def state_wages(sheet: DataFrame, codes=None, check_nonempty: bool = True) -> DataFrame:
    """The selected-state view with the columns the fitted wage table uses."""
    picked = select_state_wages(coerce_suppressed(sheet), codes, check_nonempty)
    return picked.select("state_code", "AREA_TITLE", "OCC_CODE", "OCC_TITLE", "O_GROUP",
                         "TOT_EMP", "A_MEDIAN", "A_PCT10", "A_PCT25", "A_PCT75",
                         "A_PCT90", "year")
