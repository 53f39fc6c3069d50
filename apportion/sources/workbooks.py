"""Bulk ingest of spreadsheet workbooks (``.xlsx``) and typed range extraction.

Planning sheets are exchanged as workbooks. ``ingest_workbooks`` reads a
whole folder of them as one long table of cells, one row per non-empty
cell: ``file, sheet, row, col, value`` (``value`` is the stored text; a
number keeps its stored digits). Workbooks come as a table of paths and
bytes, from a folder or from storage. The executors first test each archive and
list its sheets, then parse every sheet in a task of its own.

Only stored values are read: the shared string table, inline strings,
numbers and booleans. Styles, formulas (their cached value is read) and
dates-as-numbers are not interpreted.

``extract_range`` cuts a rectangle (``A14:Q3902``, or open-ended ``A14:Q``)
out of one sheet of every workbook, takes its first row as the header,
trims text, turns blanks into nulls and casts to a declared schema.
"""

from __future__ import annotations

import io
import itertools
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree as ET
from xml.parsers import expat

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

CELL_SCHEMA = StructType([
    StructField("file", StringType(), False),
    StructField("sheet", StringType(), False),
    StructField("row", IntegerType(), False),
    StructField("col", IntegerType(), False),
    StructField("value", StringType(), True),
])

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")
_STRINGS = "xl/sharedStrings.xml"
_DAMAGE = (zipfile.BadZipFile, zlib.error, EOFError, KeyError, IndexError, ET.ParseError, expat.ExpatError)
_CHUNK = 50_000

UNREADABLE = "#unreadable"
"""Sheet name of the row that reports a workbook which cannot be read."""


def column_number(letters: str) -> int:
    """``A`` -> 1, ``Z`` -> 26, ``AA`` -> 27."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def parse_range(a1_range: str) -> tuple[int, int, int, int | None]:
    """``A14:Q3902`` -> (first row, first col, last col, last row); ``A14:Q`` leaves the last row open."""
    m = re.fullmatch(r"([A-Z]+)(\d+):([A-Z]+)(\d*)", a1_range.strip().upper())
    if not m:
        raise ValueError(f"not a cell range: {a1_range!r}")
    last_row = int(m.group(4)) if m.group(4) else None
    return int(m.group(2)), column_number(m.group(1)), column_number(m.group(3)), last_row


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{_MAIN}t"))


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if _STRINGS not in z.namelist():
        return []
    root = ET.fromstring(z.read(_STRINGS))
    return [_text(si) for si in root.iter(f"{_MAIN}si")]


def _sheet_parts(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, archive member) in workbook order."""
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
    out = []
    for s in wb.iter(f"{_MAIN}sheet"):
        t = target[s.get(f"{_REL}id")]
        member = t.lstrip("/") if t.startswith("/") else posixpath.normpath(posixpath.join("xl", t))
        out.append((s.get("name"), member))
    return out


def _cells(z: zipfile.ZipFile, member: str, strings: list[str]) -> Iterator[tuple[int, int, str | None]]:
    """(row, col, value) of every cell holding a value, streaming through the sheet XML."""
    with z.open(member) as fh:
        rows = None
        for event, el in ET.iterparse(fh, events=("start", "end")):
            if event == "start":
                if el.tag == f"{_MAIN}sheetData":
                    rows = el
                continue
            if el.tag == f"{_MAIN}row" and rows is not None:
                rows.clear()  # drops the finished row, so memory does not grow with the sheet
            if el.tag != f"{_MAIN}c":
                continue
            m = _CELL_REF.fullmatch(el.get("r", ""))
            kind = el.get("t", "n")
            if kind == "inlineStr":
                is_el = el.find(f"{_MAIN}is")
                value = _text(is_el) if is_el is not None else None
            else:
                v = el.find(f"{_MAIN}v")
                value = v.text if v is not None else None
                if value is not None and kind == "s":
                    value = strings[int(value)] if int(value) < len(strings) else None  # a string that isn't there
                elif value is not None and kind == "b":
                    value = "TRUE" if value == "1" else "FALSE"
            if m and value is not None:
                yield int(m.group(2)), column_number(m.group(1)), value


def _tested(name: str, content: bytes | None, find) -> list[tuple]:
    """What ``find`` lists of a workbook's sheets, once these have been read to their end; else the one row that says why not.

    Reading a part without keeping it costs little, and afterwards its cells can be given out while they are parsed.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as z:
            sheets, problem = find(z)
            if problem:
                return [(name, UNREADABLE, problem, None, None)]
            for member in {m for _, m, _ in sheets} | {_STRINGS} & set(z.namelist()):
                with z.open(member) as fh:
                    expat.ParserCreate().ParseFile(fh)
            return [(name, sheet, member, columns, content) for sheet, member, columns in sheets]
    except _DAMAGE as problem:
        return [(name, UNREADABLE, f"{type(problem).__name__}: {problem}", None, None)]


def _tested_sheets(files: DataFrame, find) -> DataFrame:
    """One row per sheet with its workbook's bytes, dealt over the session's shuffle partitions, so that sheets are parsed apart."""
    def test(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                for row in _tested(path, content, find):
                    yield pd.DataFrame([row], columns=["file", "sheet", "member", "columns", "content"])

    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("path", "content").repartition(tasks, "path").mapInPandas(
        test, "file string, sheet string, member string, columns array<int>, content binary").repartition(tasks, "file", "sheet")


def _in_frames(rows: Iterator[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    while chunk := list(itertools.islice(rows, _CHUNK)):
        yield pd.DataFrame(chunk, columns=columns)


def _sheet_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for file, sheet, member, _, content in batch.itertuples(index=False):
            if sheet == UNREADABLE:
                yield pd.DataFrame([(file, sheet, 0, 0, member)], columns=CELL_SCHEMA.fieldNames())
                continue
            with zipfile.ZipFile(io.BytesIO(content)) as z:
                cells = ((file, sheet, *cell) for cell in _cells(z, member, _shared_strings(z)))
                yield from _in_frames(cells, CELL_SCHEMA.fieldNames())


def read_workbook_files(spark: SparkSession, folder: str, file_glob: str = "*.xlsx") -> DataFrame:
    """Path and bytes of every workbook under ``folder``."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", file_glob)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "content")
    )


def ingest_workbooks(files: DataFrame, sheets: list[str] | None = None) -> DataFrame:
    """Long table of the cells of all workbooks in ``files`` (path, content), or only of some ``sheets``.

    A workbook that cannot be read to its end gives one row that says so, in
    sheet ``UNREADABLE`` with the reason as value, and none of its cells.
    """
    def find(z: zipfile.ZipFile):
        return [(s, m, None) for s, m in _sheet_parts(z) if sheets is None or s in sheets], None

    return _tested_sheets(files, find).mapInPandas(_sheet_cells, CELL_SCHEMA)


def read_sheet_tables(files: DataFrame, tables: dict[str, list[str]], header_row: int) -> DataFrame:
    """Rows of the named sheets below their header row, from one pass over each sheet.

    ``tables`` gives the headers wanted of each sheet, found in any case and
    position (a repeated header names its leftmost column). Returns ``file,
    sheet, row, values``, with the values in the order of the sheet's wanted
    headers, free of surrounding white space, and null where empty. Rows
    without any are left out. A workbook that cannot be read, or lacks a sheet or
    a header, gives a single row in sheet ``UNREADABLE`` with the reason as value.
    """
    def find(z: zipfile.ZipFile):
        members, strings = dict(_sheet_parts(z)), _shared_strings(z)
        lacking = [f"no sheet {s!r}" for s in tables if s not in members]
        found = []
        for sheet in tables.keys() & members.keys():
            at: dict[str, int] = {}
            for row, col, value in _cells(z, members[sheet], strings):
                if row > header_row:
                    break
                if row == header_row:
                    name = value.strip().lower()
                    at[name] = min(col, at.get(name, col))
            lacking += [f"no column {h!r} in sheet {sheet!r}" for h in tables[sheet] if h.lower() not in at]
            found.append((sheet, members[sheet], [at.get(h.lower()) for h in tables[sheet]]))
        return found, "; ".join(sorted(lacking))

    def rows_of(file: str, sheet: str, cells: Iterator[tuple], columns: list[int]) -> Iterator[tuple]:
        place = {col: i for i, col in enumerate(columns)}
        for row, of_row in itertools.groupby(cells, key=lambda cell: cell[0]):
            values: list[str | None] = [None] * len(columns)
            for _, col, value in of_row:
                if col in place:
                    values[place[col]] = value.strip() or None
            if row > header_row and any(v is not None for v in values):
                yield file, sheet, row, values

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["file", "sheet", "row", "values"]
        for batch in batches:
            for file, sheet, member, columns, content in batch.itertuples(index=False):
                if sheet == UNREADABLE:
                    yield pd.DataFrame([(file, sheet, 0, [member])], columns=names)
                    continue
                with zipfile.ZipFile(io.BytesIO(content)) as z:
                    yield from _in_frames(rows_of(file, sheet, _cells(z, member, _shared_strings(z)), list(columns)), names)

    return _tested_sheets(files, find).mapInPandas(parse, "file string, sheet string, row int, values array<string>")


def extract_range(cells: DataFrame, sheet: str, a1_range: str, schema: StructType) -> DataFrame:
    """Typed table from a rectangle of ``sheet`` in every ingested workbook.

    The first row of the range is the header; header text is matched to
    ``schema`` field names without regard to case or surrounding blanks,
    so columns may stand in any order (a repeated header names its leftmost
    column). Values are trimmed, blanks become null, and text that does not
    parse as the field's type becomes null. Rows with no value left are
    absent. Output columns: ``file``, ``row`` and the schema's fields.
    """
    first_row, first_col, last_col, last_row = parse_range(a1_range)
    c = cells.filter(
        (F.col("sheet") == F.lit(sheet))
        & F.col("col").between(first_col, last_col)
        & (F.col("row") >= first_row)
    )
    if last_row is not None:
        c = c.filter(F.col("row") <= last_row)
    # A header text repeated within one sheet names its leftmost column only.
    header = (
        c.filter(F.col("row") == first_row)
        .select("file", "col", F.lower(F.trim(F.col("value"))).alias("name"))
        .groupBy("file", "name")
        .agg(F.min("col").alias("col"))
    )
    body = c.filter(F.col("row") > first_row).withColumn("value", F.trim(F.col("value")))
    body = body.withColumn("value", F.when(F.col("value") != "", F.col("value")))
    named = body.join(header, ["file", "col"]).filter(F.col("value").isNotNull())
    names = [f.name.lower() for f in schema.fields]
    wide = named.groupBy("file", "row").pivot("name", names).agg(F.first("value"))
    return wide.select(
        "file",
        "row",
        *[F.col(f"`{n}`").try_cast(f.dataType).alias(f.name) for n, f in zip(names, schema.fields)],
    )
