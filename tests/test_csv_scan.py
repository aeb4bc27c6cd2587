"""CSV parsing against a brute-force parse with Python's csv module."""

from __future__ import annotations

import csv
import io
import os
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from statwright.operators import csv_columns
from statwright.plans import loads
from statwright.sources import csv_lines as source
from statwright.sources.csv_lines import  header_fields


def _brute_force(rows):
    """Expected long form from (file_id, line_no, line) tuples."""
    by_file = {}
    for fid, no, line in rows:
        by_file.setdefault(fid, {})[no] = line
    out = set()
    for fid, lines in by_file.items():
        head_line = lines.get(1)
        if head_line is None:
            continue
        header = next(csv.reader([head_line.lstrip("﻿").rstrip("\r")]))
        for no, line in lines.items():
            text = line[:-1] if line.endswith("\r") else line
            if no == 1 or text.strip() == "":
                continue
            fields = next(csv.reader(io.StringIO(text)), [""])
            if len(fields) > len(header):
                out.add((fid, no, None, None, None, True))
                continue
            for i, h in enumerate(header):
                out.add((fid, no, i + 1, h, fields[i] if i < len(fields) else None, False))
    return out


def test_scan_matches_python_csv_on_real_lines(spark, tiny):
    table = pq.read_table(os.path.join(tiny, "csv_lines.parquet")).to_pydict()
    rows = list(zip(table["file_id"], table["line_no"], table["line"]))
    want = _brute_force(rows)
    got = {tuple(r) for r in csv_columns.scan_csv(spark, tiny).collect()}
    assert got == want


def test_odd_lines(spark):
    # Made-up lines covering quoting, short, long, blank and comma-only rows.
    lines = [
        (1, "p", 1, '﻿Code,"Name, full",Value\r'),
        (1, "p", 2, 'A1,"Smith, ""Jo""",5'),
        (1, "p", 3, "A2,Short"),
        (1, "p", 4, "A3,x,y,extra"),
        (1, "p", 5, ""),
        (1, "p", 6, ",,"),
        (1, "p", 7, '"quoted"tail,b,c\r'),
    ]
    df = spark.createDataFrame(lines, "file_id long, publication string, line_no int, line string")
    got = {tuple(r) for r in source.scan_fields(df).select(
        "file_id", "line_no", "col_idx", "header", "value", "rejected").collect()}
    want = _brute_force([(f, n, line) for f, _, n, line in lines])
    assert got == want
    assert (1, 4, None, None, None, True) in got
    assert (1, 3, 3, "Value", None, False) in got


def test_lines_reach_their_header_unsplit(spark, monkeypatch):
    monkeypatch.setattr(source, "HEADER_BROADCAST_ROWS", 0)  # as with very many files: both sides are shuffled
    df = spark.createDataFrame([(1, "p", 1, "a,b"), (1, "p", 2, "1,2")], "file_id long, publication string, line_no int, line string")
    rows = source.parse_rows(df)
    assert rows.first().fields == ["1", "2"]
    above, below = rows._jdf.queryExecution().optimizedPlan().toString().split("Join", 1)
    data = next(part for part in below.split(":- ") if "line_no" in part).split("+- Project")[0]
    assert "split(" in above and "split(" not in data


def _conditions(df) -> str:
    """The filters of a plan that has not run."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "\n".join(line for line in plan.splitlines() if "Filter" in line or "Join" in line)


def test_lines_are_not_split_to_find_headers(spark):
    lines = spark.createDataFrame([(1, "p", 1, "a,b"), (1, "p", 2, "1,2")], "file_id long, publication string, line_no int, line string")
    found = csv_columns.header_names(lines).where("name <> 'b'")
    assert [r.name for r in found.collect()] == ["a"]
    assert "split(" not in _conditions(found) and "regexp_replace" not in _conditions(found)


def test_fields_are_split_once(spark):
    lines = spark.createDataFrame([(1, "p", 1, "a,b"), (1, "p", 2, "1"), (1, "p", 3, "1,2,3")],
                                  "file_id long, publication string, line_no int, line string")
    found = source.scan_fields(lines).select("line_no", "col_idx", "header", "value", "rejected")
    assert found._jdf.queryExecution().optimizedPlan().toString().count("split(") == 2  # of the header and of the line
    assert {tuple(r) for r in found.collect()} == {(2, 1, "a", "1", False), (2, 2, "b", None, False), (3, None, None, None, True)}


def _releases(spark, folder) -> str:
    """Two files of one release, the later one a revision, and one wider file."""
    lines = [(1, "p", 1, "Org,Value"), (1, "p", 2, "a,1"), (2, "p", 1, "Org,Value"), (2, "p", 2, "a,2"),
             (3, "p", 1, "Org,Rate,Rate"), (3, "p", 2, "b,3,4")]
    files = [(1, "p", "x-jan-2024-provisional.csv", 1, "/x"), (2, "p", "x-jan-2024-final.csv", 2, "/y"), (3, "p", "y-feb-2024.csv", 3, "/z")]
    spark.createDataFrame(lines, "file_id long, publication string, line_no int, line string").write.parquet(f"{folder}/csv_lines.parquet")
    spark.createDataFrame(files, "file_id long, publication string, file_name string, landed_at int, landing_path string").write.parquet(
        f"{folder}/release_files.parquet")
    spark.createDataFrame([], "archive_file_id long, member_path string, member_file_id long, size_bytes long").write.parquet(
        f"{folder}/archive_members.parquet")
    return str(folder)


def test_names_are_gathered_within_their_file(spark, tmp_path):
    found = csv_columns.evolve_schema(spark, _releases(spark, tmp_path))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"Aggregate \[file_id#\d+L?, publication#\d+, column_name", plan)
    assert {tuple(r) for r in found.collect()} == {("p", "org", 1, 0), ("p", "value", 1, 1), ("p", "rate", 3, 2)}


def test_fields_are_not_joined_one_by_one(spark, tmp_path):
    found, _ = loads.parsed_release_fields(spark, _releases(spark, tmp_path))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("posexplode(") < plan.index("Join")
    assert {(r.file_id, r.is_live) for r in found.collect()} == {(1, False), (2, True), (3, True)}


def test_filled_lines_are_split_after_joins(spark):
    lines = spark.createDataFrame([(1, "p", 1, "a,b"), (1, "p", 2, "1,2"), (1, "p", 3, ",")],
                                  "file_id long, publication string, line_no int, line string")
    filled = loads.filled_lines(lines)
    assert [r.line for r in filled.collect()] == ["1,2"]
    assert [r.fields for r in loads.split_lines(filled).collect()] == [["1", "2"]]


def test_headers_of_files_that_lie_together_are_spread(spark):
    df = spark.range(200).selectExpr("id AS file_id", "'p' AS publication", "1 AS line_no", "'Code,Name' AS line").coalesce(1)
    fields = header_fields(df).withColumn("task", F.spark_partition_id())
    assert fields.count() == 400
    assert fields.select("task").distinct().count() > 1
