"""Input that real releases hold: long quoted fields, repeated headers, shared file names.

All rows are made up for the tests.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import functions as F

from statwright.functions.text import split_csv_line, unique_names
from statwright.plans.loads import load_csv_releases, table_path


def _fields(spark, *lines):
    rows = spark.createDataFrame([(line,) for line in lines], "line string")
    return [r[0] for r in rows.select(split_csv_line(F.col("line"))).collect()]


def test_quoted_fields_of_any_length(spark):
    long = "x, " * 333_333
    assert _fields(spark, f'a,"{long}",b', 'a,"say ""hi"", please",', '""', "a,,b\r") == [
        ["a", long, "b"], ["a", 'say "hi", please', ""], [""], ["a", "", "b"]]


def test_numbered_names_avoid_names_in_use(spark):
    rows = spark.createDataFrame([(1, 1, "rate"), (1, 2, "rate"), (1, 3, "rate_1"), (2, 1, "rate"), (1, 4, "y" * 63),
                                  (1, 5, "y" * 63)], "f int, col int, name string")
    names = {(r.f, r.col): r.name for r in unique_names(rows, ["f"], "name", "col").collect()}
    assert names[1, 1] == names[2, 1] == "rate" and names[1, 3] == "rate_1"
    assert len(set(names.values())) == 5 and all(len(n) <= 63 for n in names.values())
    assert names[1, 5] == "y" * 61 + "_1"


def _cells(spark, folder, rows):
    cells = [(1, "Data", 1, r, c, v, "n" if v.replace(".", "").isdigit() else "s", None, None) for r, c, v in rows]
    (spark.createDataFrame(cells, "file_id long, sheet string, sheet_idx int, row int, col int, value string, "
                                  "kind string, merge_to_row int, merge_to_col int")
     .write.parquet(os.path.join(folder, "sheet_cells.parquet")))


def test_publications_may_share_file_names(spark, tmp_path):
    at = datetime(2024, 6, 1)
    files = [(i, p, "summary-2024-05.csv", f"landing/{p}/20240601/summary-2024-05.csv", None, None, None, 10, at)
             for i, p in enumerate(["first", "second"], 1)]
    (spark.createDataFrame(files, "file_id long, publication string, file_name string, landing_path string, "
                                  "source_url string, page_url string, link_title string, size_bytes long, landed_at timestamp")
     .write.parquet(str(tmp_path / "release_files.parquet")))
    lines = [(i, p, n, text) for i, p in [(1, "first"), (2, "second")] for n, text in enumerate(["code,n", "R01,5", ",,"], 1)]
    (spark.createDataFrame(lines, "file_id long, publication string, line_no int, line string")
     .write.parquet(str(tmp_path / "csv_lines.parquet")))
    (spark.createDataFrame([], "archive_file_id long, member_path string, member_file_id long, size_bytes long")
     .write.parquet(str(tmp_path / "archive_members.parquet")))
    assert load_csv_releases(spark, str(tmp_path)).count() == 4
    stored = spark.read.parquet(table_path(spark, "load_csv_releases", str(tmp_path), "releases"))
    assert {r.publication for r in stored.collect()} == {"first", "second"} and stored.count() == 4
