"""Declared schemas of the raw inputs and the landed tables.

Inputs are never read with schema inference: a column that is missing or of
the wrong type fails the read instead of defaulting silently.
"""

from __future__ import annotations

from pyspark.sql import types as T

HOUSING_SCHEMA = T.StructType([
    T.StructField("SERIALNO", T.StringType()),
    T.StructField("state_code", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("WGTP", T.LongType()),
    T.StructField("HHT", T.IntegerType()),
    T.StructField("NOC", T.IntegerType()),
    T.StructField("NP", T.IntegerType()),
    T.StructField("TEN", T.IntegerType()),
    T.StructField("HINCP", T.LongType()),
    T.StructField("TAXAMT", T.LongType()),
    T.StructField("MRGP", T.LongType()),
    T.StructField("HHLDRAGEP", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
])
HOUSING_KEY = ["SERIALNO", "state_code", "year"]

PERSON_SCHEMA = T.StructType([
    T.StructField("SERIALNO", T.StringType()),
    T.StructField("SPORDER", T.IntegerType()),
    T.StructField("state_code", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("PWGTP", T.LongType()),
    T.StructField("RELSHIPP", T.IntegerType()),
    T.StructField("AGEP", T.IntegerType()),
    T.StructField("SEX", T.IntegerType()),
    T.StructField("ESR", T.IntegerType()),
    T.StructField("SCHL", T.IntegerType()),
    T.StructField("DIS", T.IntegerType()),
    T.StructField("OCCP", T.IntegerType()),
    *[T.StructField(c, T.LongType()) for c in
      ["WAGP", "SEMP", "SSP", "SSIP", "RETP", "INTP", "OIP", "PAP"]],
    T.StructField("received_at", T.TimestampType()),
])
PERSON_KEY = ["SERIALNO", "SPORDER", "state_code", "year"]
UNIT_KEY = HOUSING_KEY

WAGE_TEXT_COLUMNS = ["AREA_TITLE", "OCC_CODE", "OCC_TITLE", "O_GROUP"]
WAGE_MEASURES = ["TOT_EMP", "EMP_PRSE", "H_MEAN", "A_MEAN", "MEAN_PRSE",
                 "H_PCT10", "H_PCT25", "H_MEDIAN", "H_PCT75", "H_PCT90",
                 "A_PCT10", "A_PCT25", "A_MEDIAN", "A_PCT75", "A_PCT90"]
# The wage sheet is read as text, every measure included.
WAGE_SHEET_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in WAGE_TEXT_COLUMNS + WAGE_MEASURES]
    + [T.StructField("year", T.IntegerType())])
WAGE_KEY = ["AREA_TITLE", "OCC_CODE", "year"]

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("state", T.StringType()),
    T.StructField("pums_year", T.IntegerType()),
    T.StructField("bls_year", T.IntegerType()),
    T.StructField("count", T.IntegerType()),
    T.StructField("complexity", T.StringType()),
    T.StructField("pattern", T.StringType()),
    T.StructField("seed", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
])

_VINTAGE = [T.StructField("state_code", T.StringType()),
            T.StructField("year", T.IntegerType()),
            T.StructField("weight", T.LongType())]
OPTIONAL_SCHEMAS = {
    "race_by_age": T.StructType([T.StructField("age_bracket", T.StringType()),
                                 T.StructField("race", T.StringType()), *_VINTAGE]),
    "race_distribution": T.StructType([T.StructField("race", T.StringType()), *_VINTAGE]),
    "hispanic_origin_by_age": T.StructType([
        T.StructField("age_bracket", T.StringType()),
        T.StructField("hispanic_origin", T.StringType()), *_VINTAGE]),
    "spousal_age_gaps": T.StructType([T.StructField("age_gap_bracket", T.StringType()),
                                      *_VINTAGE]),
    "couple_sex_patterns": T.StructType([T.StructField("couple_type", T.StringType()),
                                         T.StructField("sex_pattern", T.StringType()),
                                         *_VINTAGE]),
}
