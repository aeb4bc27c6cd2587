"""The loader's append-only load history, read as a current-state table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOAD_KEY = ["pipeline_id", "period", "table_name", "sheet_name"]


def current_loads(load_log: DataFrame) -> DataFrame:
    """One row per pipeline, period, table and sheet: the newest load wins whole.

    A NULL sheet name counts as ``''`` so that CSV loads recorded either way share a
    key.  Newest is the latest ``loaded_at``, ties going to the larger ``id``.  The
    reduction is a partial (map-side) aggregate with ``max_by``.
    """
    keyed = load_log.withColumn("sheet_name", F.coalesce(F.col("sheet_name"), F.lit("")))
    others = [c for c in keyed.columns if c not in LOAD_KEY]
    return (keyed.groupBy(*LOAD_KEY)
            .agg(F.max_by(F.struct(*others), F.struct("loaded_at", "id")).alias("w"))
            .select(*LOAD_KEY, "w.*"))
