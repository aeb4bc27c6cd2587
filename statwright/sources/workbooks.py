"""Decoding workbook files (Office Open XML ``.xlsx``) into long-form cells.

A workbook is a ZIP of XML parts and cannot be split, so parallelism is per file:
the files' bytes arrive as a DataFrame (``spark.read.format("binaryFile")`` or any
``file_id, content`` frame), and ``mapInPandas`` decodes each file inside the task
that holds it and hands its cells on in bounded batches.  Nothing passes through
the driver.

Output matches the landing zone's cell table: ``file_id, sheet, sheet_idx, row,
col, value, kind, merge_to_row, merge_to_col`` plus ``error``.  Only non-empty
cells are emitted; ``kind`` is ``n`` (number), ``d`` (number shown as a date, given as
``YYYY-MM-DD``), ``s`` (text), ``b`` (boolean) or ``e`` (error value such as ``#DIV/0!``); the anchor cell of a merged range carries
the range's last row and column.  A file that cannot be decoded (legacy binary
``.xls``, a damaged archive) yields one row with only ``file_id`` and ``error``.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from datetime import date, timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CELL_SCHEMA = ("file_id long, sheet string, sheet_idx int, row int, col int, value string, kind string, "
               "merge_to_row int, merge_to_col int, error string")

# Cells per output batch; bounds the memory a task holds besides the file itself.
BATCH_CELLS = 50_000

# Leading bytes of the legacy binary (OLE2) workbook format.
OLE2_SIGNATURE = b"\xd0\xcf\x11\xe0\xa1\xb1\x1a\xe1"

# What reading a damaged, encrypted or cut-off file can raise.
DAMAGE = (zipfile.BadZipFile, zlib.error, ET.ParseError, KeyError, IndexError, ValueError, EOFError,
          RuntimeError, OSError)

# Numbers of the built-in number formats that show a date.
BUILTIN_DATE_FORMATS = [14, 15, 16, 17, 22, *range(27, 32), 36, *range(50, 59)]

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG_REL = "http://schemas.openxmlformats.org/package/2006/relationships"
_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def cell_ref(ref: str) -> tuple[int, int]:
    """``(row, col)``, both 1-based, of an A1-style reference such as ``AB12``."""
    m = _REF.match(ref.upper().replace("$", ""))
    if not m:
        raise ValueError(f"bad cell reference {ref!r}")
    col = 0
    for ch in m.group(1):
        col = col * 26 + (ord(ch) - 64)
    return int(m.group(2)), col


def _text(node) -> str:
    """All text of a string item (plain ``<t>`` or rich-text runs), phonetic runs excluded."""
    parts = []
    for child in node:
        tag = child.tag.rsplit("}", 1)[-1]
        if tag == "t":
            parts.append(child.text or "")
        elif tag == "r":
            parts.extend(t.text or "" for t in child if t.tag.rsplit("}", 1)[-1] == "t")
    return "".join(parts)


def _shared_strings(book: zipfile.ZipFile, path: str | None) -> list[str]:
    if not path or path not in book.namelist():
        return []
    out = []
    with book.open(path) as fh:
        for _, elem in ET.iterparse(fh):
            if elem.tag == f"{{{_MAIN}}}si":
                out.append(_text(elem))
                elem.clear()
    return out


def _relations(book: zipfile.ZipFile) -> tuple[dict[str, str], dict[str, str]]:
    """``(path by relation id, path by kind)`` of the workbook's parts."""
    by_id, by_kind = {}, {}
    for rel in ET.fromstring(book.read("xl/_rels/workbook.xml.rels")).iter(f"{{{_PKG_REL}}}Relationship"):
        target = rel.get("Target", "")
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        by_id[rel.get("Id")] = path
        by_kind[rel.get("Type", "").rsplit("/", 1)[-1]] = path
    return by_id, by_kind


def is_date_format(code: str) -> bool:
    """True when a number format shows a day, month or year (``mmm-yy``), not only a time."""
    letters = set(re.sub(r'"[^"]*"|\[[^\]]*\]|[\\_*].', "", code).lower()) if code.lower() != "general" else set()
    return bool(letters & set("dy")) or ("m" in letters and not letters & set("hs"))


def _date_styles(book: zipfile.ZipFile, path: str | None) -> set[str]:
    """Indexes of the cell styles that show a number as a date."""
    if not path or path not in book.namelist():
        return set()
    styles = ET.fromstring(book.read(path))
    shows_date = {str(n): True for n in BUILTIN_DATE_FORMATS}
    for fmt in styles.iter(f"{{{_MAIN}}}numFmt"):
        shows_date[fmt.get("numFmtId")] = is_date_format(fmt.get("formatCode", ""))
    cell_styles = styles.find(f"{{{_MAIN}}}cellXfs")
    return {str(i) for i, xf in enumerate(cell_styles if cell_styles is not None else [])
            if shows_date.get(xf.get("numFmtId"))}


def serial_date(serial: str, from_1904: bool = False) -> str:
    """``YYYY-MM-DD`` of a stored day number; the number itself where no calendar day fits it."""
    try:
        days = int(float(serial))
        # Day 60 is a 29 February 1900 that never was, so earlier days count from one day later.
        start = date(1904, 1, 1) if from_1904 else date(1899, 12, 30 if days >= 60 else 31)
        return (start + timedelta(days=days)).isoformat()
    except (ValueError, OverflowError):
        return serial


def _sheet_cells(book: zipfile.ZipFile, part: str, strings: list[str], dates: set[str], from_1904: bool):
    """``(cells, merges)``: ``[(row, col, value, kind)]`` and ``{(row, col): (to_row, to_col)}``."""
    cells, merges, row, col = [], {}, 0, 0
    with book.open(part) as fh:
        for event, elem in ET.iterparse(fh, events=("start", "end")):
            tag = elem.tag.rsplit("}", 1)[-1]
            if event == "start":
                if tag == "row":  # rows and cells may leave out their numbers
                    row, col = int(elem.get("r") or row + 1), 0
                continue
            if tag == "c":
                row, col = cell_ref(elem.get("r")) if elem.get("r") else (row, col + 1)
                t = elem.get("t", "n")
                v = elem.find(f"{{{_MAIN}}}v")
                if t == "inlineStr":
                    node = elem.find(f"{{{_MAIN}}}is")
                    value = _text(node) if node is not None else None
                else:
                    value = v.text if v is not None else None
                    if value is not None and t == "s":
                        value = strings[int(value)]
                if value is not None and value != "":
                    kind = {"s": "s", "str": "s", "inlineStr": "s", "b": "b", "e": "e", "d": "d"}.get(t, "n")
                    if kind == "d":
                        value = value[:10]
                    elif kind == "n" and elem.get("s") in dates:
                        value, kind = serial_date(value, from_1904), "d"
                    cells.append((row, col, value, kind))
                elem.clear()
            elif tag == "mergeCell":
                first, _, last = elem.get("ref", "").partition(":")
                if last:
                    merges[cell_ref(first)] = cell_ref(last)
            elif tag == "row":
                elem.clear()
    return cells, merges


def wanted_sheets(names: list[str], wanted: list[str] | None) -> list[int]:
    """Positions of the wanted sheets: by exact name, else by 0-based position in digits.

    Sheets that do not exist are left out and repeats count once.  Without a choice it is the first sheet.
    """
    if wanted is None or len(wanted) == 0:
        return [0] if names else []
    found = {}
    for want in wanted:
        if want in names:
            found[names.index(want)] = True
        elif want is not None and re.fullmatch("[0-9]+", want) and int(want) < len(names):
            found[int(want)] = True
    return list(found)


def read_sheets(content: bytes, choose=None) -> Iterator[tuple]:
    """``(position from 1, name, cells, merges)`` of each sheet, one sheet at a time.

    ``choose`` takes the sheet names and gives the positions (from 0) to read; by default all.
    """
    book = zipfile.ZipFile(io.BytesIO(content))
    by_id, by_kind = _relations(book)
    workbook = ET.fromstring(book.read("xl/workbook.xml"))
    settings = workbook.find(f"{{{_MAIN}}}workbookPr")
    from_1904 = settings is not None and settings.get("date1904") in ("1", "true")
    sheets = [(s.get("name"), by_id[s.get(f"{{{_REL}}}id")]) for s in workbook.iter(f"{{{_MAIN}}}sheet")]
    strings = _shared_strings(book, by_kind.get("sharedStrings"))
    dates = _date_styles(book, by_kind.get("styles"))
    for pos in choose([name for name, _ in sheets]) if choose else range(len(sheets)):
        name, part = sheets[pos]
        yield (pos + 1, name, *_sheet_cells(book, part, strings, dates, from_1904))


def decode_workbook(file_id: int, content: bytes) -> Iterator[tuple]:
    """Rows of ``CELL_SCHEMA`` for one file, in workbook order.

    All sheets are read before the first row leaves, so a file with a damaged sheet gives its
    error and no cells.  A task thus holds the cells of one file.
    """
    if content[:8] == OLE2_SIGNATURE:
        yield (file_id, None, None, None, None, None, None, None, None, "legacy binary workbook (.xls)")
        return
    try:
        decoded = list(read_sheets(content))
    except DAMAGE as exc:
        yield (file_id, None, None, None, None, None, None, None, None, f"undecodable workbook: {exc}"[:200])
        return
    for idx, name, cells, merges in decoded:
        for row, col, value, kind in cells:
            to = merges.get((row, col))
            yield (file_id, name, idx, row, col, value, kind,
                   to[0] if to else None, to[1] if to else None, None)


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [c.split()[0] for c in CELL_SCHEMA.split(", ")]
    for batch in batches:
        for file_id, content in zip(batch["file_id"], batch["content"]):
            rows = []
            for r in decode_workbook(int(file_id), bytes(content)):
                rows.append(r)
                if len(rows) >= BATCH_CELLS:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
            if rows:
                yield pd.DataFrame(rows, columns=columns)


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Decode every file of ``files`` (``file_id long, content binary``) into cells.

    Files are spread one per task slice: the frame is repartitioned by ``file_id``
    so that large workbooks do not queue behind each other in one task.
    """
    n = files.sparkSession.sparkContext.defaultParallelism
    return (files.select("file_id", "content").repartition(n, "file_id")
            .mapInPandas(_decode_batches, CELL_SCHEMA))


def workbook_cells(decoded: DataFrame) -> DataFrame:
    """The decoded cells without per-file errors."""
    return decoded.filter(F.col("error").isNull()).drop("error")


def workbook_errors(decoded: DataFrame) -> DataFrame:
    """``file_id, error`` of files that could not be decoded."""
    return decoded.filter(F.col("error").isNotNull()).select("file_id", "error")


def read_workbook_files(spark: SparkSession, landing_root: str, manifest: DataFrame) -> DataFrame:
    """``file_id, content`` for the manifest's workbook files found under ``landing_root``.

    ``manifest`` needs ``file_id`` and ``landing_path`` (relative to the root); the
    bytes are read with the ``binaryFile`` source and matched on that path.
    """
    raw = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
           .option("pathGlobFilter", "*.xls*").load(landing_root))
    root = landing_root.rstrip("/") + "/"
    rel = F.expr("substring(path, instr(path, __root) + length(__root))")
    files = raw.select(F.regexp_replace("path", "^file:", "").alias("path"), "content")
    files = files.withColumn("__root", F.lit(root.replace("file:", ""))).withColumn("landing_path", rel).drop("__root")
    return manifest.select("file_id", "landing_path").join(files, "landing_path").select("file_id", "content")
