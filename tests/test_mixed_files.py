"""Reading CSV files, workbooks and archives from bytes; all contents are made up for the tests."""

from __future__ import annotations

import io
import zipfile

from statwright.sources.mixed_files import read_files
from statwright.sources.workbooks import is_date_format, serial_date, wanted_sheets

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
R = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _zip(parts: dict[str, str | bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as book:
        for path, data in parts.items():
            book.writestr(path, data)
    return buf.getvalue()


def _book() -> bytes:
    """Two sheets; the first has a date by its style, a boolean and a cell without a reference."""
    rows = ('<row><c s="1"><v>45231</v></c><c s="2"><v>0.5</v></c></row>'
            '<row r="3"><c r="B3" t="b"><v>1</v></c><c t="str"><f>A1</f><v> kept </v></c></row>')
    return _zip({
        "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{R}"><sheets><sheet name="Data" r:id="a"/>'
                           '<sheet name="7" r:id="b"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{PKG}">'
                                      f'<Relationship Id="a" Type="{R}/worksheet" Target="worksheets/one.xml"/>'
                                      f'<Relationship Id="b" Type="{R}/worksheet" Target="worksheets/two.xml"/>'
                                      f'<Relationship Id="c" Type="{R}/styles" Target="styles.xml"/></Relationships>',
        "xl/styles.xml": f'<styleSheet xmlns="{MAIN}"><numFmts><numFmt numFmtId="170" formatCode="mmm\\-yy"/></numFmts>'
                         '<cellXfs><xf numFmtId="0"/><xf numFmtId="170"/><xf numFmtId="10"/></cellXfs></styleSheet>',
        "xl/worksheets/one.xml": f'<worksheet xmlns="{MAIN}"><sheetData>{rows}</sheetData></worksheet>',
        "xl/worksheets/two.xml": f'<worksheet xmlns="{MAIN}"><sheetData><row r="1"><c r="A1"><v>9</v></c></row>'
                                 '</sheetData></worksheet>',
    })


def test_files_of_all_kinds_give_their_cells(spark):
    long_text = 'He said "no", twice\n' * 5_000
    table = 'a,b\n\n"' + long_text.replace('"', '""') + '",\r\n'
    archive = _zip({"x/data.CSV": "﻿q\n1\n", "__MACOSX/x/data.csv": "no", "readme.txt": "no",
                    "book.xlsx": _book(), "old.xls": b"\xd0\xcf\x11\xe0"})
    files = [(1, "a.csv", None, table.encode()), (2, "b.CSV", None, "café,–".encode("cp1252")),
             (3, "c.xlsx", None, _book()), (4, "d.XLSX", ["7", "1", "gone", "9"], _book()),
             (5, "e.zip", None, archive), (6, "f.xlsx", None, b"<html>"), (7, "g.pdf", None, b"%PDF"),
             (8, "h.zip", None, archive[:60]), (9, "i.csv", None, b"")]
    frame = spark.createDataFrame([(i, n, s, bytearray(c)) for i, n, s, c in files],
                                  "file_id long, file_name string, sheets array<string>, content binary")
    got = {tuple(r) for r in read_files(frame).collect()}
    first = [("Data", 1, 1, "2023-11-01"), ("Data", 1, 2, "0.5"), ("Data", 3, 2, "TRUE"), ("Data", 3, 3, " kept ")]
    assert got == {
        (1, "", "", 1, 1, "a", False), (1, "", "", 1, 2, "b", False), (1, "", "", 3, 1, long_text, False),
        (2, "", "", 1, 1, "café", False), (2, "", "", 1, 2, "–", False),
        *[(3, "", *cell, False) for cell in first], (4, "", "7", 1, 1, "9", False),
        (5, "x/data.CSV", "", 1, 1, "q", False), (5, "x/data.CSV", "", 2, 1, "1", False),
        *[(5, "book.xlsx", *cell, False) for cell in first], (5, "book.xlsx", "7", 1, 1, "9", False),
        (5, "old.xls", "", 0, 0, None, True),
        *[(i, "", "", 0, 0, None, True) for i in (6, 7, 8)],
    }


def test_dates_and_sheet_choice():
    assert [serial_date(s) for s in ("1", "59", "61", "45231.75", "-1e9")] == [
        "1900-01-01", "1900-02-28", "1900-03-01", "2023-11-01", "-1e9"]
    assert serial_date("0", from_1904=True) == "1904-01-01"
    shown = ["dd/mm/yyyy", "mmm", "[$-409]d mmm", "yyyy"]
    assert all(map(is_date_format, shown))
    assert not any(map(is_date_format, ["General", "0.00", "h:mm:ss", '0 "days"', "[Red]0", "mm:ss"]))
    assert wanted_sheets(["A", "1"], ["1", "0", "A", "x", None]) == [1, 0]
    assert wanted_sheets([], None) == []
