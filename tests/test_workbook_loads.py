"""Workbook loads, adding a sheet and bootstrapping, checked against the sheet inventory
and the stored tables they write."""

from __future__ import annotations

from pyspark.sql import functions as F

from statwright.plans.bootstrap import bootstrap_publication, first_periods
from statwright.plans.loads import table_path


def test_first_periods_rule(spark):
    files = spark.createDataFrame(
        [("a", "2024-01"), ("a", "2024-02"), ("a", "2024-02"), ("b", "2024-01"), ("b", "2024-02"),
         ("b", "2024-03"), ("b", "2024-04"), ("c", None)], "publication string, period string")
    got = sorted(tuple(r) for r in first_periods(files).collect())
    assert got == [("a", "2024-01"), ("a", "2024-02"), ("b", "2024-04")]


def test_bootstrap_rows_match_stored_table(spark, sf):
    out = bootstrap_publication(spark, sf).cache()
    assert out.filter(F.col("table_name").isNull()).count() == 0
    assert out.select("table_name").distinct().count() == out.count()
    stored = spark.read.parquet(table_path(spark, "bootstrap_publication", sf, "rows"))
    per_table = {r.table_name: r.n for r in stored.groupBy("table_name").agg(
        F.count_distinct("file_id", "sheet", "row").alias("n")).collect()}
    for r in out.collect():
        assert per_table.get(r.table_name, 0) == r.rows_loaded
        assert len(r.periods) <= 3
    configs = spark.read.parquet(table_path(spark, "bootstrap_publication", sf, "pipeline_configs"))
    assert configs.select("pipeline_id").distinct().count() == out.select("publication").distinct().count()
