"""Reading .xlsx parts: shared and inline strings, numbers, booleans, dates, sparse cells."""

from __future__ import annotations

import io
import zipfile

from fieldlens.sources.workbook import parse_workbook

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def workbook(sheets: dict[str, str], shared: list[str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        names = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>'
                        for i, n in enumerate(sheets, 1))
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}">'
                                       f'<sheets>{names}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{i}" Type="{REL}/worksheet" '
                       f'Target="worksheets/s{i}.xml"/>' for i in range(1, len(sheets) + 1))
        zf.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">{rels}</Relationships>')
        for i, body in enumerate(sheets.values(), 1):
            zf.writestr(f"xl/worksheets/s{i}.xml",
                        f'<worksheet xmlns="{MAIN}"><sheetData>{body}</sheetData></worksheet>')
        sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{sst}</sst>')
        zf.writestr("xl/styles.xml",
                    f'<styleSheet xmlns="{MAIN}"><numFmts><numFmt numFmtId="164" '
                    f'formatCode="dd/mm/yyyy"/></numFmts><cellXfs><xf numFmtId="0"/>'
                    f'<xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="4"/></cellXfs>'
                    f'</styleSheet>')
    return buf.getvalue()


def test_cell_kinds():
    sheet = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="inlineStr"><is><t>Sales</t>'
             '</is></c></row>'
             '<row r="2"><c r="A2"><v>1234.5</v></c><c r="B2" t="b"><v>1</v></c>'
             '<c r="C2" s="1"><v>45000</v></c><c r="D2" s="2"><v>45001</v></c>'
             '<c r="E2" s="3"><v>7</v></c></row>'
             '<row r="4"/>')
    rows = parse_workbook("u.XLSX", workbook({"Customers": sheet, "Other": ""}, ["Code"]))
    got = {r[3]: r[4] for r in rows}
    assert rows[0][1:3] == ("Customers", 1)
    assert got[1] == ["Code", None, "Sales"]
    assert got[2] == ["1234.5", "TRUE", "2023-03-15", "2023-03-16", "7"]
    assert got[4] == []


def test_named_sheet_and_rejections():
    data = workbook({"A": '<row r="1"><c r="A1" t="s"><v>0</v></c></row>', "B": ""}, ["x"])
    assert parse_workbook("u.xlsx", data, sheet="B")[0][-1] == "empty_sheet"
    assert parse_workbook("u.xlsx", data, sheet="Z")[0][-1] == "sheet_not_found"
    assert parse_workbook("u.csv", data)[0][-1] == "wrong_extension"
    assert parse_workbook("u.xlsx", b"not a zip")[0][-1] == "unreadable"
    named = parse_workbook("u.xlsx", data, sheet="A")
    assert named == [("u.xlsx", "A", 1, 1, ["x"], None)]


def test_cells_without_references_follow_each_other():
    sheet = ('<row><c t="s"><v>0</v></c><c><v>2</v></c></row>'
             '<row r="5"><c r="B5"><v>3</v></c><c><v>4</v></c></row><row><c><v>5</v></c></row>')
    rows = parse_workbook("u.xlsx", workbook({"A": sheet}, ["x"]))
    assert [r[3:5] for r in rows] == [(1, ["x", "2"]), (5, [None, "3", "4"]), (6, ["5"])]


def test_a_missing_shared_string_makes_a_workbook_unreadable():
    data = workbook({"A": '<row r="1"><c r="A1" t="s"><v>7</v></c></row>'}, ["x"])
    assert parse_workbook("u.xlsx", data)[0][-1] == "unreadable"
