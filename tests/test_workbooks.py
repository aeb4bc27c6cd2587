"""Workbook decoding on a hand-built file, and sheet inventory / choice on the tables."""

from __future__ import annotations

import io
import zipfile
from statwright.sources.workbooks import OLE2_SIGNATURE, cell_ref, decode_workbooks, workbook_cells, workbook_errors

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
R = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _book() -> bytes:
    """A small workbook written by hand: two sheets whose part names run opposite to
    their order, shared strings with a rich-text item, an inline string, a boolean,
    an error, an empty cell, a merged header and a text with a newline."""
    sheet_a = (f'<worksheet xmlns="{MAIN}"><sheetData>'
               '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c></row>'
               '<row r="2"><c r="A2" t="inlineStr"><is><t>Org Code</t></is></c><c r="B2" t="str"><v>x\ny</v></c>'
               '<c r="C2"><v>12.5</v></c><c r="D2" t="b"><v>1</v></c><c r="E2" t="e"><v>#DIV/0!</v></c>'
               '<c r="F2" t="s"/><c r="AA2"><v>7</v></c></row>'
               '</sheetData><mergeCells count="2"><mergeCell ref="A1:B1"/><mergeCell ref="G5:H6"/></mergeCells>'
               '</worksheet>')
    sheet_b = f'<worksheet xmlns="{MAIN}"><sheetData><row r="3"><c r="B3"><v>0</v></c></row></sheetData></worksheet>'
    strings = (f'<sst xmlns="{MAIN}"><si><t>Title</t></si>'
               '<si><r><t>Rate </t></r><r><t>(%)</t></r><rPh><t>ignored</t></rPh></si></sst>')
    wb = (f'<workbook xmlns="{MAIN}" xmlns:r="{R}"><sheets><sheet name="Data &amp; notes" sheetId="1" r:id="rId2"/>'
          '<sheet name="Other" sheetId="2" r:id="rId1"/></sheets></workbook>')
    rels = (f'<Relationships xmlns="{PKG}">'
            f'<Relationship Id="rId1" Type="{R}/worksheet" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="rId2" Type="{R}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
            f'<Relationship Id="rId3" Type="{R}/sharedStrings" Target="sharedStrings.xml"/></Relationships>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", wb)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/sheet1.xml", sheet_b)
        z.writestr("xl/worksheets/sheet2.xml", sheet_a)
        z.writestr("xl/sharedStrings.xml", strings)
    return buf.getvalue()


def test_cell_ref():
    assert cell_ref("A1") == (1, 1)
    assert cell_ref("AB12") == (12, 28)
    assert cell_ref("$XFD$3") == (3, 16384)


def test_decode_hand_built_workbook(spark):
    files = spark.createDataFrame(
        [(1, bytearray(_book())), (2, bytearray(OLE2_SIGNATURE + b"\0" * 64)), (3, bytearray(b"PK broken"))],
        "file_id long, content binary")
    decoded = decode_workbooks(files).cache()
    got = sorted(tuple(r) for r in workbook_cells(decoded).collect())
    assert got == sorted([
        (1, "Data & notes", 1, 1, 1, "Title", "s", 1, 2),
        (1, "Data & notes", 1, 1, 3, "Rate (%)", "s", None, None),
        (1, "Data & notes", 1, 2, 1, "Org Code", "s", None, None),
        (1, "Data & notes", 1, 2, 2, "x\ny", "s", None, None),
        (1, "Data & notes", 1, 2, 3, "12.5", "n", None, None),
        (1, "Data & notes", 1, 2, 4, "1", "b", None, None),
        (1, "Data & notes", 1, 2, 5, "#DIV/0!", "e", None, None),
        (1, "Data & notes", 1, 2, 27, "7", "n", None, None),
        (1, "Other", 2, 3, 2, "0", "n", None, None),
    ])
    errors = {r.file_id: r.error for r in workbook_errors(decoded).collect()}
    assert set(errors) == {2, 3}
    assert "legacy" in errors[2]
