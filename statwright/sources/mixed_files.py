"""Reading landed files of several kinds from their bytes: CSV, workbooks and ZIP archives of both.

Files are decoded inside the tasks that read them, one at a time; cells leave in bounded
batches.  Nothing passes through the driver, and a lost task only decodes its own files again.
"""

from __future__ import annotations

import csv
import io
import sys
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from statwright.session import read_table
from statwright.sources.workbooks import BATCH_CELLS, DAMAGE, read_sheets, wanted_sheets

FILE_CELL_SCHEMA = "file_id long, member_path string, sheet string, row int, col int, value string, error boolean"

# Archive entries that hold data, by extension.
MEMBER_TYPES = ("csv", "xlsx", "xls")


def extension(path: str) -> str:
    return path.rsplit(".", 1)[-1].lower() if "." in path else ""


def csv_cells(content: bytes) -> Iterator[tuple]:
    """``(sheet, row, col, value)`` of the non-empty fields; rows count records, blank ones too."""
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError:
        text = content.decode("cp1252")
    csv.field_size_limit(sys.maxsize)
    for row, fields in enumerate(csv.reader(io.StringIO(text, newline="")), start=1):
        for col, value in enumerate(fields, start=1):
            if value != "":
                yield "", row, col, value


def workbook_values(content: bytes, choose=None) -> Iterator[tuple]:
    """``(sheet, row, col, value)`` of the non-empty cells, booleans as ``TRUE`` or ``FALSE``."""
    for _, name, cells, _ in read_sheets(content, choose):
        for row, col, value, kind in cells:
            yield name, row, col, ("TRUE" if value == "1" else "FALSE") if kind == "b" else value


def _decoded(path: str, content: bytes, choose=None) -> list[tuple] | None:
    """The cells of one CSV file or workbook, or None if it cannot be read."""
    readers = {"csv": csv_cells, "xlsx": lambda data: workbook_values(data, choose)}
    try:
        return list(readers[extension(path)](content))
    except (*DAMAGE, csv.Error):
        return None


def _archive_parts(content: bytes) -> Iterator[tuple[str, list[tuple] | None]]:
    """``(member path, cells or None)`` of the data files in an archive, one at a time."""
    book = zipfile.ZipFile(io.BytesIO(content))
    for entry in book.infolist():
        path = entry.filename
        hidden = any(part.startswith(("__", ".")) for part in path.split("/"))
        if entry.is_dir() or hidden or extension(path) not in MEMBER_TYPES:
            continue
        try:
            data = book.read(entry)
        except DAMAGE:
            yield path, None
            continue
        yield path, _decoded(path, data, lambda names: range(len(names)))


def file_parts(file_name: str, sheets: list[str] | None, content: bytes) -> Iterator[tuple[str, list[tuple] | None]]:
    """``(member path, cells or None)`` of a landed file; the path is empty outside archives."""
    if extension(file_name) != "zip":
        yield "", _decoded(file_name, content, lambda names: wanted_sheets(names, sheets))
        return
    try:
        yield from _archive_parts(content)
    except DAMAGE:
        yield "", None


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [c.split()[0] for c in FILE_CELL_SCHEMA.split(", ")]
    for batch in batches:
        for file_id, name, sheets, content in zip(batch["file_id"], batch["file_name"], batch["sheets"],
                                                  batch["content"]):
            wanted = None if sheets is None else list(sheets)
            for path, cells in file_parts(name or "", wanted, bytes(content or b"")):
                rows = [("", 0, 0, None)] if cells is None else cells
                for start in range(0, len(rows), BATCH_CELLS):
                    yield pd.DataFrame([(file_id, path, *cell, cells is None)
                                        for cell in rows[start:start + BATCH_CELLS]], columns=columns)


def read_files(files: DataFrame) -> DataFrame:
    """Every non-empty cell of ``files`` (``file_id, file_name, sheets, content``), with its origin.

    A workbook gives the sheets that ``sheets`` names (by name or 0-based position; the first
    one without a choice), an archive all sheets of its members.  Text stays exact.  A file or member
    that cannot be read gives one row with ``error`` true, row and column 0 and no value.
    """
    return files.select("file_id", "file_name", "sheets", "content").mapInPandas(_decode, FILE_CELL_SCHEMA)


def scan_files(spark: SparkSession, root: str) -> DataFrame:
    """The cells of every file that landed but is not decoded yet."""
    return read_files(read_table(spark, root, "inbox_files"))
