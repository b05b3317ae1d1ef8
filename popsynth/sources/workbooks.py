"""Wage estimates published as zipped XLSX workbooks, read on the executors.

A workbook is itself a ZIP of XML parts.  Only the first sheet in the
workbook's own list counts.  Its rows are streamed, and all cells leave Python
as text; typing happens on the JVM, as for the wage sheet.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from popsynth.schemas import WAGE_MEASURES, WAGE_TEXT_COLUMNS
from popsynth.sources.archives import first_member
from popsynth.sources.wages import parse_measure

_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
CHUNK_ROWS = 20_000


def _local(tag: str) -> str:
    return tag.rpartition("}")[2]


def _texts(element: ElementTree.Element) -> str:
    return "".join(t.text or "" for t in element.iter() if _local(t.tag) == "t")


def _first_sheet(book: zipfile.ZipFile) -> str:
    """The part that holds the first sheet of the workbook's list."""
    listed = ElementTree.fromstring(book.read("xl/workbook.xml"))
    wanted = next(s.get(_REL) for s in listed.iter() if _local(s.tag) == "sheet")
    targets = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in targets if r.get("Id") == wanted)
    return posixpath.normpath(posixpath.join("xl", target)).lstrip("/") if target[0] != "/" else target[1:]


def sheet_rows(content: bytes) -> Iterator[dict[str, str]]:
    """Rows of the first sheet as texts by column letters; missing cells are left out."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        shared = []
        if "xl/sharedStrings.xml" in book.namelist():
            shared = [_texts(s) for s in ElementTree.fromstring(book.read("xl/sharedStrings.xml"))]
        with book.open(_first_sheet(book)) as part:
            for _, element in ElementTree.iterparse(part):
                if _local(element.tag) != "row":
                    continue
                row = {}
                for place, cell in enumerate(element):
                    value = next((v.text or "" for v in cell if _local(v.tag) == "v"), None)
                    kind = cell.get("t", "n")
                    if kind == "inlineStr":
                        value = _texts(cell)
                    elif value is not None and kind == "s":
                        value = shared[int(value)]
                    elif value is not None and kind == "n":
                        value = format(Decimal(value), "f")  # never in exponents
                    if value is not None:
                        row[re.sub(r"\d", "", cell.get("r", "")) or str(place)] = value
                yield row
                element.clear()


def read_workbooks(archives: DataFrame) -> DataFrame:
    """The wage rows of every archive: archive_id, text columns, measures as numbers, year.

    ``archives`` has archive_id, year and content.  A column or cell that a
    workbook lacks is null.  An archive that cannot be read, or that holds no
    workbook, fails the job.
    """
    columns = ["archive_id", *WAGE_TEXT_COLUMNS, *WAGE_MEASURES, "year"]

    def decode(batches):
        for batch in batches:
            for number, year, content in zip(batch["archive_id"], batch["year"], batch["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    rows = sheet_rows(archive.read(first_member(archive, ".xlsx")))
                header, waiting = next(rows, {}), []
                for row in rows:
                    found = {header[c]: v for c, v in row.items() if c in header}
                    waiting.append([number, *(found.get(c) for c in columns[1:-1]), year])
                    if len(waiting) >= CHUNK_ROWS:
                        yield pd.DataFrame(waiting, columns=columns, dtype=object)
                        waiting = []
                yield pd.DataFrame(waiting, columns=columns, dtype=object)

    text = ", ".join(f"{c} string" for c in WAGE_TEXT_COLUMNS + WAGE_MEASURES)
    rows = archives.select("archive_id", "year", "content").repartition("archive_id").mapInPandas(
        decode, f"archive_id bigint, {text}, year int")
    return rows.withColumns({m: parse_measure(m) for m in WAGE_MEASURES})
