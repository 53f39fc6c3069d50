"""Workbook ingest and range extraction on small workbooks written by the test."""

from __future__ import annotations

import io
import os
import tempfile
import zipfile

from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from apportion.plans import workbooks
from apportion.sources.workbooks import UNREADABLE, column_number, extract_range, ingest_workbooks, parse_range, read_workbook_files
from tests.conftest import data_root

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
PNS = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'


def _workbook(path: str, sheets: dict[str, str], shared: list[str]) -> None:
    """Write a workbook whose sheets are given as ``<sheetData>`` bodies."""
    names = list(sheets)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr(
            "xl/workbook.xml",
            f"<workbook {NS} {RNS}><sheets>"
            + "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(names))
            + "</sheets></workbook>",
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships {PNS}>"
            + "".join(
                f'<Relationship Id="rId{i + 1}" Type="worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
                for i in range(len(names))
            )
            + "</Relationships>",
        )
        z.writestr(
            "xl/sharedStrings.xml",
            f"<sst {NS}>" + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>",
        )
        for i, n in enumerate(names):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", f"<worksheet {NS}><sheetData>{sheets[n]}</sheetData></worksheet>")


def _s(ref: str, idx: int) -> str:
    return f'<c r="{ref}" t="s"><v>{idx}</v></c>'


def _n(ref: str, v) -> str:
    return f'<c r="{ref}"><v>{v}</v></c>'


def _inline(ref: str, text: str) -> str:
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


SCHEMA = StructType([
    StructField("Province", StringType()),
    StructField("District", StringType()),
    StructField("Need", DoubleType()),
])


def _folder() -> str:
    folder = tempfile.mkdtemp(prefix="workbooks-", dir="/tmp")
    shared = ["Province", "District", "Need", "North", "Na", "South"]
    # Made-up planning sheet: a title row, a blank row, the header on row 3, data below.
    sheet_a = (
        f'<row r="1">{_inline("A1", "Need by district")}</row>'
        f'<row r="3">{_s("A3", 0)}{_s("B3", 1)}{_s("C3", 2)}</row>'
        f'<row r="4">{_s("A4", 3)}{_s("B4", 4)}{_n("C4", "100")}</row>'
        f'<row r="5">{_s("A5", 3)}{_inline("B5", " Nb  ")}{_n("C5", "2.5E2")}</row>'
        f'<row r="6">{_s("A6", 5)}{_inline("B6", "Sa")}{_inline("C6", "n/a")}</row>'
        f'<row r="7">{_s("A7", 5)}{_inline("B7", "   ")}{_n("C7", "-3")}{_n("D7", "99")}</row>'
        f'<row r="9">{_inline("A9", "footer")}</row>'
    )
    other = f'<row r="1">{_n("A1", "1")}<c r="B1" t="b"><v>1</v></c></row>'
    _workbook(os.path.join(folder, "one.xlsx"), {"Need": sheet_a, "Other": other}, shared)
    # A second workbook with the columns in another order.
    sheet_b = (
        f'<row r="3">{_inline("A3", "need")}{_inline("B3", "PROVINCE ")}{_inline("C3", "district")}</row>'
        f'<row r="4">{_n("A4", "7")}{_inline("B4", "East")}{_inline("C4", "Ea")}</row>'
    )
    _workbook(os.path.join(folder, "two.xlsx"), {"Need": sheet_b}, [])
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("not a workbook")
    return folder


def test_range_parsing():
    assert column_number("A") == 1 and column_number("Z") == 26 and column_number("AA") == 27
    assert parse_range("A14:Q3902") == (14, 1, 17, 3902)
    assert parse_range("b3:d") == (3, 2, 4, None)


def test_ingest_reads_every_sheet_and_value_kind(spark):
    folder = _folder()
    cells = ingest_workbooks(read_workbook_files(spark, folder))
    rows = {(os.path.basename(r["file"]), r["sheet"], r["row"], r["col"]): r["value"] for r in cells.collect()}
    assert rows[("one.xlsx", "Need", 4, 1)] == "North"
    assert rows[("one.xlsx", "Need", 5, 3)] == "2.5E2"
    assert rows[("one.xlsx", "Other", 1, 2)] == "TRUE"
    assert rows[("two.xlsx", "Need", 3, 2)] == "PROVINCE "
    assert not any(k[0] == "notes.txt" for k in rows)
    only = ingest_workbooks(read_workbook_files(spark, folder), sheets=["Other"]).collect()
    assert {r["sheet"] for r in only} == {"Other"} and len(only) == 2


def test_extract_range_types_trims_and_matches_headers(spark):
    cells = ingest_workbooks(read_workbook_files(spark, _folder()))
    t = extract_range(cells, "Need", "A3:C", SCHEMA)
    assert t.columns == ["file", "row", "Province", "District", "Need"]
    got = sorted(
        (os.path.basename(r["file"]), r["row"], r["Province"], r["District"], r["Need"]) for r in t.collect()
    )
    assert got == [
        ("one.xlsx", 4, "North", "Na", 100.0),
        ("one.xlsx", 5, "North", "Nb", 250.0),
        ("one.xlsx", 6, "South", "Sa", None),
        ("one.xlsx", 7, "South", None, -3.0),
        ("one.xlsx", 9, "footer", None, None),
        ("two.xlsx", 4, "East", "Ea", 7.0),
    ]
    bounded = extract_range(cells, "Need", "A3:C6", SCHEMA)
    assert sorted(r["row"] for r in bounded.collect()) == [4, 4, 5, 6]


def test_repeated_header_names_its_leftmost_column(spark):
    folder = tempfile.mkdtemp(prefix="workbooks-", dir="/tmp")
    sheet = (
        f'<row r="1">{_inline("A1", "Province")}{_inline("B1", "District")}{_inline("C1", "Need")}'
        f'{_inline("D1", "need")}</row>'
        f'<row r="2">{_inline("A2", "West")}{_inline("B2", "Wa")}{_n("C2", "60")}{_n("D2", "999")}</row>'
    )
    _workbook(os.path.join(folder, "dup.xlsx"), {"Need": sheet}, [])
    t = extract_range(ingest_workbooks(read_workbook_files(spark, folder)), "Need", "A1:D", SCHEMA)
    assert [(r["Province"], r["District"], r["Need"]) for r in t.collect()] == [("West", "Wa", 60.0)]


def test_planning_workbooks(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    files = spark.read.parquet(os.path.join(data_dir, "planning_workbooks.parquet"))
    cells = workbooks.workbook_ingest(spark, data_dir)
    assert cells.select("file").distinct().count() == files.count()
    broken = {r["file"] for r in cells.filter(cells["sheet"] == UNREADABLE).collect()}
    for path, content in files.collect():
        whole = zipfile.is_zipfile(io.BytesIO(content))
        assert (path in broken) == (not whole)
    need = workbooks.extract_sheet_range(spark, data_dir)
    assert need.select("file").distinct().count() == files.count() - len(broken)
    assert need.filter("SNU1 is null or SNU2 is null or Age is null or Sex not in ('Female', 'Male')").count() == 0
    assert need.agg({"row": "min"}).first()[0] == 15
    assert need.filter("need is not null").count() > 0.9 * need.count()


def _sheet(header: list[str], rows: list[list]) -> str:
    """A header in row 14 and data below, under a title row."""
    body = f'<row r="1">{_inline("A1", "Title")}</row>'
    for number, row in enumerate([header, *rows], start=14):
        cells = "".join(_inline(f"{chr(65 + i)}{number}", v) if isinstance(v, str) else _n(f"{chr(65 + i)}{number}", v)
                        for i, v in enumerate(row) if v is not None)
        body += f'<row r="{number}">{cells}</row>'
    return body


def test_import_of_both_sheets(spark):
    # Workbooks and names made up for the test.
    folder = tempfile.mkdtemp(prefix="workbooks-", dir="/tmp")
    need = ["SNU1", "SNU2", "Age", "Sex", "plhiv.na.age/sex/hivstatus.t "]
    tx = ["Extra", "PSNU", "SNU1", "Age", "Sex", "TX_CURR.N.Age_Sex_HIVStatus.R", "TX_CURR.N.Age_Sex_HIVStatus.T_1", "SNU1"]
    sheets = {
        "Epi Cascade I": _sheet(need, [["Nord", " Alta\t", "<01", "Male", 5], ["North", "Alta", "<01", "Male", 7.5], ["North", "Alta", "50+", "Male", "n/a"],
                                       [None, " ", None, None, None], ["North", "Baixa", "<01", "Male", 1], ["North", "Baixa", "<01", "Male", None]]),
        "TX": _sheet(tx, [["x", "Alta [#SNU] [ab]", "North", "&lt;01", "Male", 3, "1e2", "South"], ["x", "Cima \t", "North", "&lt;01", "Male", "1d", 4, "South"]]),
    }
    sheets["Epi Cascade I"] = sheets["Epi Cascade I"].replace("<01", "&lt;01")
    _workbook(f"{folder}/good.xlsx", sheets, [])
    _workbook(f"{folder}/one-sheet.xlsx", {"TX": sheets["TX"]}, [])
    _workbook(f"{folder}/no-column.xlsx", sheets | {"TX": sheets["TX"].replace("PSNU", "Unit")}, [])
    _workbook(f"{folder}/broken-sheet.xlsx", sheets | {"TX": sheets["TX"] + "<row>"}, [])
    files = [(name, open(f"{folder}/{name}.xlsx", "rb").read()) for name in ("good", "one-sheet", "no-column", "broken-sheet")]
    files += [("cut", files[0][1][:700]), ("empty", None)]
    spark.createDataFrame(files, "path string, content binary").write.parquet(f"{folder}/planning_workbooks.parquet")
    spark.createDataFrame([("province", "Nord", "North")], "field string, alias string, canonical string").write.parquet(f"{folder}/label_aliases.parquet")
    for _ in range(2):  # a second run replaces the first
        got = workbooks.planning_workbooks_job(spark, folder, f"{folder}/out")
    assert sorted(tuple(r) for r in got.collect()) == sorted([
        ("good", "North", "Alta", "<01", "Male", 12.5, 3.0, 100.0), ("good", "North", "Alta", "50+", "Male", None, None, None),
        ("good", "North", "Baixa", "<01", "Male", None, None, None), ("good", "North", "Cima", "<01", "Male", None, None, 4.0)])
    reasons = {r.path: r.reason for r in spark.read.parquet(f"{folder}/out/quarantine").collect()}
    assert reasons.keys() == {"one-sheet", "no-column", "broken-sheet", "cut", "empty"}
    assert reasons["one-sheet"] == "no sheet 'Epi Cascade I'" and reasons["no-column"] == "no column 'PSNU' in sheet 'TX'"


def test_import_equals_extracted_ranges(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    got = workbooks.planning_workbooks_job(spark, data_dir).toPandas()
    need = workbooks.extract_sheet_range(spark, data_dir).toPandas()
    kept = need[need["file"].isin(set(got["path"]))]
    assert got.loc[got["need"].notna(), "need"].sum() == kept.groupby(["file", "SNU1", "SNU2", "Age", "Sex"])["need"].sum(min_count=1).sum()
    fields = [StructField(h, DoubleType() if "." in h else StringType()) for h in workbooks.TREATMENT_HEADERS]
    cells = ingest_workbooks(workbooks._files(spark, data_dir), sheets=["TX"])
    tx = extract_range(cells, "TX", "A14:Z", StructType(fields)).toDF("file", "row", "p", "d", "a", "s", "result", "earlier").toPandas()
    tx = tx[tx["file"].isin(set(got["path"]))]
    assert got["result"].sum() == tx["result"].sum() > 0 and got["earlier_target"].sum() == tx["earlier"].sum() > 0
