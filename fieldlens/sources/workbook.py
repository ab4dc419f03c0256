"""Uploaded ``.xlsx`` workbooks read into cell grids.

Spark has no Excel reader, so each workbook is read as a binary file and
parsed inside ``mapInPandas`` on the executors: an ``.xlsx`` file is a zip
of XML parts (workbook, relationships, shared strings, styles and one part
per sheet), read here with ``zipfile`` and ``xml.etree``.  One workbook is
one unit of work, so the job scales with the number of files.

Output rows are (file_name, sheet_name, sheet_no, row_no, cells) with
``cells`` an array of text (null for an empty cell), the same grid layout
the upload jobs take.  Numbers keep their shortest text, booleans read
TRUE/FALSE, and date-formatted cells become ``yyyy-MM-dd``.  Files with
another extension, unreadable files and empty sheets are reported instead.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "pr": "http://schemas.openxmlformats.org/package/2006/relationships"}
REL_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
GRID_SCHEMA = ("file_name string, sheet_name string, sheet_no int, row_no int, "
               "cells array<string>, reason string")
# Built-in number formats that display dates (ECMA-376 part 1, 18.8.30).
DATE_FORMAT_IDS = set(range(14, 23)) | set(range(45, 48))
SERIAL_EPOCH = dt.date(1899, 12, 30)
WORKBOOK_EXTENSION = ".xlsx"


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _number_text(raw: str) -> str:
    value = float(raw)
    if value.is_integer() and abs(value) < 1e15:
        return str(int(value))
    return repr(value)


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    try:
        root = ET.fromstring(zf.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = {}
    for fmt in root.findall("m:numFmts/m:numFmt", NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", fmt.get("formatCode", "")).lower()
        custom[int(fmt.get("numFmtId"))] = bool(re.search(r"[dy]", code))
    out = set()
    for i, xf in enumerate(root.findall("m:cellXfs/m:xf", NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in DATE_FORMAT_IDS or custom.get(fid, False):
            out.add(i)
    return out


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    try:
        root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
    except KeyError:
        return []
    return ["".join(t.text or "" for t in si.iter(f"{{{NS['m']}}}t"))
            for si in root.findall("m:si", NS)]


def _sheets(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    target = {r.get("Id"): r.get("Target") for r in rels.findall("pr:Relationship", NS)}
    out = []
    for s in wb.findall("m:sheets/m:sheet", NS):
        t = target[s.get(REL_ID)]
        path = t.lstrip("/") if t.startswith("/") else posixpath.normpath(posixpath.join("xl", t))
        out.append((s.get("name"), path))
    return out


def _cell_text(c: ET.Element, strings: list[str], date_styles: set[int]) -> str | None:
    kind = c.get("t", "n")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in c.iter(f"{{{NS['m']}}}t"))
    v = c.find("m:v", NS)
    if v is None or v.text is None:
        return None
    if kind == "s":
        return strings[int(v.text)]
    if kind == "b":
        return "TRUE" if v.text == "1" else "FALSE"
    if kind in ("str", "e"):
        return v.text
    if int(c.get("s", "0")) in date_styles:
        day = SERIAL_EPOCH + dt.timedelta(days=int(float(v.text)))
        return day.isoformat()
    return _number_text(v.text)


def _sheet_rows(xml: bytes, strings: list[str], date_styles: set[int]):
    """(row number, cells); rows and cells without a reference follow the one before them."""
    root = ET.fromstring(xml)
    row_no = 0
    for row in root.findall("m:sheetData/m:row", NS):
        row_no = int(row.get("r", row_no + 1))
        cells: dict[int, str | None] = {}
        column = 0
        for c in row.findall("m:c", NS):
            column = _col_index(c.get("r")) if c.get("r") else column + 1
            cells[column] = _cell_text(c, strings, date_styles)
        width = max(cells) if cells else 0
        yield row_no, [cells.get(i) for i in range(1, width + 1)]


def parse_workbook(name: str, content: bytes, sheet: str | None = None) -> list[tuple]:
    """Grid rows of one workbook's first (or named) sheet, or one rejection row."""
    def reject(reason: str) -> list[tuple]:
        return [(name, None, None, None, None, reason)]

    if not name.lower().endswith(WORKBOOK_EXTENSION):
        return reject("wrong_extension")
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            sheets = _sheets(zf)
            picked = [(i, s) for i, s in enumerate(sheets, 1) if sheet is None or s[0] == sheet]
            if not picked:
                return reject("sheet_not_found")
            no, (sheet_name, path) = picked[0]
            rows = list(_sheet_rows(zf.read(path), _shared_strings(zf), _date_styles(zf)))
    except (zipfile.BadZipFile, zlib.error, ET.ParseError, LookupError, ValueError, TypeError,
            OverflowError, RuntimeError):  # RuntimeError: encrypted
        return reject("unreadable")
    if not rows:
        return reject("empty_sheet")
    return [(name, sheet_name, no, r, cells, None) for r, cells in rows]


def _parse_partition(sheet: str | None):
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                out.extend(parse_workbook(posixpath.basename(path), bytes(content), sheet))
            yield pd.DataFrame(out, columns=["file_name", "sheet_name", "sheet_no", "row_no",
                                             "cells", "reason"])
    return parse


def read_workbooks(spark: SparkSession, folder: str, sheet: str | None = None) -> DataFrame:
    """Every file of ``folder`` parsed: grid rows, plus rejection rows with a reason."""
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInPandas(_parse_partition(sheet), GRID_SCHEMA)


def workbook_ingest(spark: SparkSession, folder: str, sheet: str | None = None) -> DataFrame:
    """Cell grids of the first (or named) sheet of every accepted workbook in ``folder``."""
    return (read_workbooks(spark, folder, sheet).filter(F.col("reason").isNull())
            .drop("reason"))


def rejected_workbooks(spark: SparkSession, folder: str, sheet: str | None = None) -> DataFrame:
    """(file_name, reason) of every file in ``folder`` that yields no grid."""
    return (read_workbooks(spark, folder, sheet).filter(F.col("reason").isNotNull())
            .select("file_name", "reason"))
