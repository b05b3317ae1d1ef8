"""Published archives, written here: an exact round trip of the smallest housing
table as zipped CSV, and wage workbooks with cells, columns and parts missing."""

from __future__ import annotations

import io
import os
import zipfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from popsynth.schemas import HOUSING_SCHEMA
from popsynth.sources.archives import read_housing_archives
from popsynth.sources.workbooks import read_workbooks


def test_housing_archives_round_trip(spark, small_dir, scratch_dir):
    src = spark.read.schema(HOUSING_SCHEMA).parquet(os.path.join(small_dir, "housing_units.parquet"))
    pdf = src.toPandas()
    states = sorted(pdf["state_code"].unique())
    half = set(states[: len(states) // 2])
    folder = os.path.join(scratch_dir, "archives")
    os.makedirs(folder)
    parts = {"a": pdf[pdf["state_code"].isin(half)], "b": pdf[~pdf["state_code"].isin(half)]}
    for name, part in parts.items():
        part = part.copy()
        part["received_at"] = part["received_at"].dt.strftime("%Y-%m-%d %H:%M:%S.%f")
        for c in ["year", "WGTP", "HHT", "NOC", "NP", "TEN", "HINCP", "TAXAMT", "MRGP", "HHLDRAGEP"]:
            part[c] = part[c].astype("Int64")
        with zipfile.ZipFile(os.path.join(folder, f"{name}.zip"), "w", zipfile.ZIP_DEFLATED) as z:
            z.writestr("README.txt", "documentation member, skipped by the reader\n")
            body = part.to_csv(index=False)
            if name == "b":
                # made up for the test: one row whose weight is not a number
                body += "2099HU00000000001,ZZ,2099,abc,,,0,,,,,,\n"
            z.writestr(f"psam_{name}.csv", body)
    got = read_housing_archives(spark, folder)
    assert got.schema == HOUSING_SCHEMA
    bad = got.where(F.col("SERIALNO") == "2099HU00000000001").collect()
    assert len(bad) == 1 and bad[0]["WGTP"] is None and bad[0]["NP"] == 0
    good = got.where(F.col("SERIALNO") != "2099HU00000000001")
    assert good.count() == src.count()
    assert good.exceptAll(src).count() == 0
    assert src.exceptAll(good).count() == 0


def zipped(**members):
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return data.getvalue()


def workbook(*rows):
    """An XLSX file with one sheet; a cell is text, a number as written in ``n``, or missing."""
    def cell(column, row, value):
        if isinstance(value, tuple):
            return f'<c r="{column}{row}"><v>{value[0]}</v></c>'
        return f'<c r="{column}{row}" t="inlineStr"><is><t>{value}</t></is></c>'

    lines = "".join(f'<row r="{i}">' + "".join(cell(c, i, v) for c, v in zip("ABCDEFG", row) if v is not None) + "</row>"
                    for i, row in enumerate(rows, 1))
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    return zipped(**{
        "xl/workbook.xml": f'<workbook xmlns:r="{rel}"><sheets><sheet name="a" r:id="r1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships><Relationship Id="r1" Target="worksheets/s.xml"/></Relationships>',
        "xl/worksheets/s.xml": f"<worksheet><sheetData>{lines}</sheetData></worksheet>"})


def test_workbooks_keep_numbers_and_leave_gaps_null(spark):
    # Made-up wage rows; the first workbook has no TOT_EMP column.
    first = workbook(("A_MEAN", "AREA_TITLE", "extra"), (("1.23456789E-3",), "Ohio", "x"), ("#", None, None), ("2.5", "Iowa", None))
    second = workbook(("TOT_EMP", "OCC_CODE"), (("12",), "11-0000"), (("3E2",), None))
    rows = spark.createDataFrame([(1, 2021, bytearray(zipped(**{"note.txt": "", "a.xlsx": first, "b.xlsx": second}))),
                                  (2, 2022, bytearray(zipped(**{"c.xlsx": second})))], "archive_id long, year int, content binary")
    found = read_workbooks(rows).select("archive_id", "year", "AREA_TITLE", "OCC_CODE", "A_MEAN", "TOT_EMP").collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        (1, 2021, "Ohio", None, 0.00123456789, None), (1, 2021, None, None, None, None), (1, 2021, "Iowa", None, 2.5, None),
        (2, 2022, None, "11-0000", None, 12.0), (2, 2022, None, None, None, 300.0)], key=str)


def test_an_archive_without_a_workbook_fails(spark):
    rows = spark.createDataFrame([(1, 2021, bytearray(zipped(**{"note.txt": "nothing"})))], "archive_id long, year int, content binary")
    with pytest.raises(Exception, match="no .xlsx member"):
        read_workbooks(rows).collect()
