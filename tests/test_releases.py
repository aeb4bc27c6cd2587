"""Typed tables, measures and organisations from a few small releases made up for the test."""

from __future__ import annotations

from datetime import datetime

import pytest
from statwright.plans.catalog import sql_query
from statwright.plans.loads import top_entities

# (file id, publication, name, day it landed, lines)
RELEASES = [
    (1, "beds", "beds-2023-05.csv", 1, ["Org Code,Name,Open,Unnamed: 3", "RA1,Alpha,10,x", "RB2,Beta,*,", ",,,", "1,2,3,4,5"]),
    (2, "beds", "beds-2024-04.csv", 2, ["Org Code,Name,Open", "RA1,Alpha,1"]),
    (3, "beds", "beds-2024-04-final.csv", 3, ["Org Code,Name,Open,Rate", 'ra1 ,"Alpha  Trust","1,200",12%', "RB2,-,7,0.5"]),
    (4, "beds", "beds-2024-05.csv", 4, ["Org Code,Name,Open,Open", "RA1,alpha trust,4,1", "RA1,alpha trust,4,1"]),
    (5, "beds", "list of sites.csv", 5, ["Org Code,Name,Open", "RA1,Never,99"]),
    (7, "waits", "waits-2024-05.csv", 6, ["PRIMARY_LEVEL,Primary_Level_Description,MEASURE_ID ,measure_value",
                                          "Q99,Gamma,m1,2.5", "Q99,Gamma,m1,1"]),
    (8, "months", "months-2024-06.csv", 6, ["Code,Name,Apr-24,May-24", "RA1,Alpha,5,6"]),
]


@pytest.fixture(scope="module")
def releases(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("releases"), RELEASES)


def write_tables(spark, folder, releases) -> str:
    tables = {
        "release_files": ([(i, p, n, datetime(2024, 7, day)) for i, p, n, day, _ in releases] +
                          [(6, "waits", "waits-2024-06.zip", datetime(2024, 7, 6))],
                          "file_id long, publication string, file_name string, landed_at timestamp"),
        "archive_members": ([(6, "in/waits-data.csv", 60), (6, "in/", None)],
                            "archive_file_id long, member_path string, member_file_id long"),
        "csv_lines": ([(i, p, k, line) for i, p, _, _, lines in releases for k, line in enumerate(lines, 1)] +
                      [(60, "waits", 1, "PRIMARY_LEVEL,PRIMARY_LEVEL_DESCRIPTION,MEASURE_ID,MEASURE_VALUE"),
                       (60, "waits", 2, "Q99,Delta,m1,4")],
                      "file_id long, publication string, line_no int, line string"),
        "pipeline_configs": ([("beds", datetime(2024, 1, 1), '{"file_patterns": [{"sheet_mappings": '
                               '[{"column_mappings": {"org_code": "provider"}}]}]}')],
                             "pipeline_id string, saved_at timestamp, config_json string"),
        "load_log": ([], "id long, pipeline_id string, period string, table_name string, source_file string, "
                         "sheet_name string, rows_loaded long, source_rows long, source_columns int, "
                         "source_path string, loaded_at timestamp"),
        "naming_calls": ([], "id long"), "run_log": ([], "event_id long"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_final_figures_replace_provisional_ones_in_rankings(spark, tmp_path):
    head = "PRIMARY_LEVEL,BREAKDOWN,MEASURE_ID,MEASURE_VALUE"
    tables = write_tables(spark, tmp_path, [
        (1, "stays", "stays-a-2024-05.csv", 1, [head, "RA1,Provider,m1,5", "RB2,Provider,m1,7", "E92,England,m1,12", "RC3,Provider,m1,*"]),
        (2, "stays", "stays-b-2024-05-provisional.csv", 1, [head, "RA1,Provider,m1,100"]),
        (3, "stays", "stays-b-2024-05-final.csv", 2, [head, "RA1,Provider,m2,100"]),
        (4, "stays", "stays-c-2024-05.csv", 2, [head, "RA1,Provider,m1,2", "RD4,Provider,m1,6"])])
    got = top_entities(spark, tables, "stays", "2024-05", "m1", 3).collect()
    assert sorted((r.rank, r.org_code, r.total) for r in got) == [(1, "RA1", 7), (2, "RB2", 7), (3, "RD4", 6)]
    assert [r.org_code for r in top_entities(spark, tables, "stays", "2024-05", "m2").collect()] == ["RA1"]
    assert top_entities(spark, tables, "none").count() == 0
