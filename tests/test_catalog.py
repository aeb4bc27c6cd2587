"""Catalog views equal their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from compare import assert_same, duck
from statwright.plans import catalog

CASES = [
    ("load_reconciliation", catalog.load_reconciliation, catalog.LOAD_RECONCILIATION_SQL),
    ("table_stats", catalog.table_stats, catalog.TABLE_STATS_SQL),
    ("upsert_load_history", catalog.upsert_load_history, catalog.UPSERT_LOAD_HISTORY_SQL),
    ("dataset_periods", catalog.dataset_periods, catalog.DATASET_PERIODS_SQL),
    ("load_history", catalog.load_history, catalog.LOAD_HISTORY_SQL),
    ("enrichment_usage", catalog.enrichment_usage, catalog.ENRICHMENT_USAGE_SQL),
    ("run_summary", catalog.run_summary, catalog.RUN_SUMMARY_SQL),
    ("rows_per_period", catalog.rows_per_period, catalog.ROWS_PER_PERIOD_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, folder, name, job, sql):
    root = os.path.join(data_dir, folder)
    assert_same(job(spark, root), duck(root), sql)
