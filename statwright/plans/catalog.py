"""Catalog, lineage and log views over the control tables.

The control tables are small next to the data: ``pipeline_configs`` has a fixed size,
``load_log`` grows with loads (not rows) and the two call/run logs with commands.  The
views are aggregations with partial (map-side) combine; joins against config-derived
frames broadcast them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statwright.plans.typed_tables import register_tables
from statwright.sources.configs import (column_mapping_entries, current_configs, sheet_mappings)
from statwright.sources.load_log import current_loads
from statwright.session import read_table


def _configs(spark: SparkSession, root: str) -> DataFrame:
    return current_configs(read_table(spark, root, "pipeline_configs"))


def upsert_configs(spark: SparkSession, root: str) -> DataFrame:
    """The newest valid saved config per publication, with defaults filled."""
    cur = _configs(spark, root)
    n_patterns = F.aggregate(F.col("config.file_patterns"), F.lit(0),
                             lambda acc, p: acc + F.size(p["filename_patterns"]))
    return cur.select(
        "pipeline_id", "saved_at", F.col("config.name").alias("name"),
        F.col("config.discovery_mode").alias("discovery_mode"),
        F.col("config.frequency").alias("frequency"),
        F.col("config.auto_load").alias("auto_load"),
        F.size(F.array_distinct("config.loaded_periods")).alias("n_loaded_periods"),
        n_patterns.alias("n_filename_patterns"))


def upsert_load_history(spark: SparkSession, root: str) -> DataFrame:
    """One current row per publication, period, table and sheet."""
    cur = current_loads(read_table(spark, root, "load_log"))
    return cur.select("pipeline_id", "period", "table_name", "sheet_name", "id", "source_file",
                      "rows_loaded", "source_rows", "loaded_at")


def catalog_tables(configs: DataFrame) -> DataFrame:
    """One row per sheet mapping: the catalog's list of tables."""
    return sheet_mappings(configs).select(
        "pipeline_id", F.col("pattern_idx").cast("int"), F.col("mapping_idx").cast("int"),
        "table_name", "table_description", "grain", "grain_column",
        F.col("mappings_version").cast("int"))


def table_metadata(spark: SparkSession, root: str) -> DataFrame:
    """One catalog row per sheet mapping of every saved publication config."""
    return catalog_tables(_configs(spark, root)).select(
        "pipeline_id", "pattern_idx", "mapping_idx", "table_name", "grain", "mappings_version")


def column_metadata(spark: SparkSession, root: str) -> DataFrame:
    """One catalog row per column mapping, with enrichment flag and description."""
    return column_mapping_entries(_configs(spark, root)).select(
        "pipeline_id", "table_name", "original_name", "semantic_name", "is_enriched", "description")


def reconcile(load_log: DataFrame) -> DataFrame:
    status = (F.when(F.col("source_rows").isNull(), "no_source_info")
              .when(F.col("rows_loaded") == F.col("source_rows"), "match")
              .when(F.col("rows_loaded") < F.col("source_rows"), "rows_lost")
              .otherwise("rows_added"))
    return load_log.select("id", status.alias("status"),
                           (F.col("source_rows") - F.col("rows_loaded")).alias("difference"))


def load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Loaded rows against source rows for every load."""
    return reconcile(read_table(spark, root, "load_log"))


LOAD_RECONCILIATION_SQL = """
SELECT id,
       CASE WHEN source_rows IS NULL THEN 'no_source_info'
            WHEN rows_loaded = source_rows THEN 'match'
            WHEN rows_loaded < source_rows THEN 'rows_lost'
            ELSE 'rows_added' END AS status,
       source_rows - rows_loaded AS difference
FROM load_log
"""


def stats_by_table(loads: DataFrame) -> DataFrame:
    """Per table over current loads: periods, rows, first/last period, last load."""
    return loads.groupBy("table_name").agg(
        F.countDistinct("period").alias("n_periods"),
        F.sum("rows_loaded").alias("total_rows"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.min("pipeline_id").alias("pipeline_id"))


def table_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per loaded table: distinct periods, total rows, first and last period, last load."""
    loads = current_loads(read_table(spark, root, "load_log"))
    return stats_by_table(loads).drop("pipeline_id")


# Current loads: the newest row per (pipeline, period, table, sheet), NULL sheet as ''.
CURRENT_LOADS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY pipeline_id, period, table_name, coalesce(sheet_name, '')
                               ORDER BY loaded_at DESC, id DESC) AS rn
  FROM load_log) WHERE rn = 1
"""

TABLE_STATS_SQL = f"""
SELECT table_name, count(DISTINCT period) AS n_periods, sum(rows_loaded) AS total_rows,
       min(period) AS first_period, max(period) AS last_period, max(loaded_at) AS last_loaded_at
FROM ({CURRENT_LOADS_SQL}) GROUP BY table_name
"""

UPSERT_LOAD_HISTORY_SQL = f"""
SELECT pipeline_id, period, table_name, coalesce(sheet_name, '') AS sheet_name, id, source_file,
       rows_loaded, source_rows, loaded_at
FROM ({CURRENT_LOADS_SQL})
"""


def tables_overview(spark: SparkSession, root: str) -> DataFrame:
    """Catalog tables joined with load statistics, keeping tables found in either."""
    cat = catalog_tables(_configs(spark, root)).select(
        "table_name", F.col("pipeline_id").alias("cat_pipeline"), "grain")
    stats = stats_by_table(current_loads(read_table(spark, root, "load_log"))).select(
        "table_name", F.col("pipeline_id").alias("log_pipeline"), "n_periods", "total_rows")
    return (cat.join(stats, "table_name", "full_outer")
            .select("table_name", F.coalesce("cat_pipeline", "log_pipeline").alias("pipeline_id"),
                    "grain", "n_periods", "total_rows"))


def list_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Every stored table with rows, periods, grain and enrichment flag."""
    configs = _configs(spark, root)
    stats = stats_by_table(current_loads(read_table(spark, root, "load_log")))
    grains = (catalog_tables(configs).groupBy("table_name")
              .agg(F.min_by("grain", F.struct("pipeline_id", "pattern_idx", "mapping_idx")).alias("grain")))
    enriched = (column_mapping_entries(configs).groupBy("table_name")
                .agg(F.bool_or("is_enriched").alias("is_enriched")))
    return (stats.join(F.broadcast(grains), "table_name", "left")
            .join(F.broadcast(enriched), "table_name", "left")
            .select("table_name", "total_rows", "n_periods",
                    F.coalesce("grain", F.lit("unknown")).alias("grain"),
                    F.coalesce("is_enriched", F.lit(False)).alias("is_enriched")))


def dataset_schema(spark: SparkSession, root: str) -> DataFrame:
    """Each catalogued table's columns with original names, types and saved descriptions."""
    return column_mapping_entries(_configs(spark, root)).select(
        "table_name", "semantic_name", "original_name", "type_label", "description")


def dataset_periods(spark: SparkSession, root: str) -> DataFrame:
    """The distinct loaded periods of each table."""
    return read_table(spark, root, "load_log").select("table_name", "period").distinct()


DATASET_PERIODS_SQL = "SELECT DISTINCT table_name, period FROM load_log"


def lineage(spark: SparkSession, root: str) -> DataFrame:
    """Per table: loads, latest source file, and renamed / undescribed column counts."""
    log = read_table(spark, root, "load_log")
    loads = (current_loads(log).groupBy("table_name")
             .agg(F.count(F.lit(1)).alias("n_loads"),
                  F.max_by("source_file", F.struct("loaded_at", "id")).alias("latest_source")))
    cols = (column_mapping_entries(_configs(spark, root)).groupBy("table_name")
            .agg(F.count(F.lit(1)).alias("n_columns"),
                 F.count_if("is_enriched").alias("n_renamed"),
                 F.count_if(F.col("description") == "").alias("n_undescribed")))
    return (loads.join(F.broadcast(cols), "table_name", "left")
            .select("table_name", "n_loads", "latest_source",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ["n_columns", "n_renamed", "n_undescribed"]]))


def list_publications(spark: SparkSession, root: str) -> DataFrame:
    """Each saved publication with its name, loaded-period count and auto-load flag."""
    return _configs(spark, root).select(
        "pipeline_id", F.col("config.name").alias("name"),
        F.size(F.array_distinct("config.loaded_periods")).alias("n_loaded_periods"),
        F.col("config.auto_load").alias("auto_load"))


def load_history(spark: SparkSession, root: str, pipeline_id: str | None = None) -> DataFrame:
    """A publication's loads, newest period first, then table (all publications if None)."""
    log = read_table(spark, root, "load_log")
    if pipeline_id is not None:
        log = log.filter(F.col("pipeline_id") == pipeline_id)
    return (log.orderBy(F.col("pipeline_id"), F.col("period").desc(), F.col("table_name"), F.col("id"))
            .select("id", "period", "table_name", "rows_loaded", "loaded_at"))


LOAD_HISTORY_SQL = "SELECT id, period, table_name, rows_loaded, loaded_at FROM load_log"


def pattern_table_map(spark: SparkSession, root: str) -> DataFrame:
    """Which filename patterns feed which tables."""
    m = sheet_mappings(_configs(spark, root))
    return (m.select("pipeline_id", F.explode("filename_patterns").alias("pattern"), "table_name")
            .distinct())


def enrichment_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per publication: naming calls, failures, tokens, exact cost and mean duration."""
    calls = read_table(spark, root, "naming_calls")
    ok = F.col("success")
    return calls.groupBy("pipeline_id").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count_if(~ok).alias("n_failed"),
        F.sum(F.when(ok, F.col("input_tokens").cast("long") + F.col("output_tokens"))).alias("tokens"),
        F.sum(F.when(ok, F.col("cost_usd"))).cast("decimal(20,6)").alias("cost_usd"),
        F.avg(F.when(ok, F.col("duration_ms"))).alias("mean_duration_ms"))


ENRICHMENT_USAGE_SQL = """
SELECT pipeline_id, count(*) AS n_calls, count(*) FILTER (WHERE NOT success) AS n_failed,
       sum(CASE WHEN success THEN input_tokens::BIGINT + output_tokens END) AS tokens,
       CAST(sum(CASE WHEN success THEN cost_usd END) AS DECIMAL(20,6)) AS cost_usd,
       avg(CASE WHEN success THEN duration_ms END) AS mean_duration_ms
FROM naming_calls GROUP BY pipeline_id
"""


def summarize_runs(events: DataFrame) -> DataFrame:
    """Status and duration per run from start and end events in any arrival order.

    Repeated identical events do not change min/max aggregates, so no de-duplication
    shuffle is needed.
    """
    is_end = F.col("event").isin("complete", "fail")
    end = F.struct("event_at", "event_id", "event", "duration_ms")
    runs = events.groupBy("run_id").agg(
        F.max("pipeline_id").alias("pipeline_id"),
        F.max("command").alias("command"),
        F.min(F.when(F.col("event") == "start", F.col("event_at"))).alias("started_at"),
        F.max(F.when(is_end, end)).alias("end"))
    return runs.select(
        "run_id", "pipeline_id", "command", "started_at",
        F.col("end.event_at").alias("ended_at"),
        F.when(F.col("end.event") == "complete", "completed")
        .when(F.col("end.event") == "fail", "failed").otherwise("running").alias("status"),
        F.col("end.duration_ms").alias("duration_ms"))


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Status and duration of every loader run from its start and end events."""
    return summarize_runs(read_table(spark, root, "run_log"))


RUN_SUMMARY_SQL = """
WITH ev AS (SELECT DISTINCT * FROM run_log),
ends AS (SELECT * EXCLUDE (rn) FROM (
    SELECT run_id, event_at, event, duration_ms,
           row_number() OVER (PARTITION BY run_id ORDER BY event_at DESC, event_id DESC) AS rn
    FROM ev WHERE event IN ('complete', 'fail')) WHERE rn = 1),
runs AS (SELECT run_id, max(pipeline_id) AS pipeline_id, max(command) AS command,
                min(CASE WHEN event = 'start' THEN event_at END) AS started_at
         FROM ev GROUP BY run_id)
SELECT r.run_id, r.pipeline_id, r.command, r.started_at, e.event_at AS ended_at,
       CASE e.event WHEN 'complete' THEN 'completed' WHEN 'fail' THEN 'failed' ELSE 'running' END AS status,
       e.duration_ms
FROM runs r LEFT JOIN ends e USING (run_id)
"""


def health_checks(spark: SparkSession, root: str) -> DataFrame:
    """One violations table over the catalog and the load history.

    Checks: ``empty_table`` (no rows loaded), ``no_config`` (history without config),
    ``no_history`` (config without history), ``blank_description`` (subject
    ``table.column``), ``unknown_grain`` and ``lost_rows`` (subject: load id).
    """
    log = read_table(spark, root, "load_log")
    configs = _configs(spark, root)
    stats = stats_by_table(current_loads(log))
    log_pipes = log.select("pipeline_id").filter(F.col("pipeline_id").isNotNull()).distinct()
    cfg_pipes = configs.select("pipeline_id")
    parts = [
        stats.filter(F.col("total_rows") == 0).select(F.lit("empty_table").alias("check"),
                                                      F.col("table_name").alias("subject")),
        log_pipes.join(F.broadcast(cfg_pipes), "pipeline_id", "left_anti")
        .select(F.lit("no_config").alias("check"), F.col("pipeline_id").alias("subject")),
        cfg_pipes.join(log_pipes, "pipeline_id", "left_anti")
        .select(F.lit("no_history").alias("check"), F.col("pipeline_id").alias("subject")),
        column_mapping_entries(configs).filter(F.col("description") == "")
        .select(F.lit("blank_description").alias("check"),
                F.concat_ws(".", "table_name", "original_name").alias("subject")),
        catalog_tables(configs).filter(F.col("grain") == "unknown")
        .select(F.lit("unknown_grain").alias("check"), F.col("table_name").alias("subject")),
        reconcile(log).filter(F.col("status") == "rows_lost")
        .select(F.lit("lost_rows").alias("check"), F.col("id").cast("string").alias("subject")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def rows_per_period(spark: SparkSession, root: str) -> DataFrame:
    """Rows loaded per period of every loaded table."""
    loads = current_loads(read_table(spark, root, "load_log"))
    return loads.groupBy("table_name", "period").agg(F.sum("rows_loaded").alias("rows"))


ROWS_PER_PERIOD_SQL = f"""
SELECT table_name, period, sum(rows_loaded) AS rows FROM ({CURRENT_LOADS_SQL}) GROUP BY 1, 2
"""

# Control tables a user query may name, besides the loaded tables and views the caller registers.
QUERYABLE_TABLES = ["load_log", "pipeline_configs", "naming_calls", "run_log", "release_files"]

# Default row cap of a user query.
DEFAULT_QUERY_LIMIT = 1000

DEFAULT_QUERY = ("SELECT table_name, period, sum(rows_loaded) AS rows FROM load_log "
                 "GROUP BY table_name, period ORDER BY table_name, period")


def run_select(spark: SparkSession, sql: str, limit: int = DEFAULT_QUERY_LIMIT) -> DataFrame:
    """Run one read-only statement, capped at ``limit`` rows.

    The text is wrapped as a sub-query, so only a single SELECT (or WITH ... SELECT)
    parses; the cap applies even when the statement has its own LIMIT.
    """
    text = sql.strip().rstrip(";")
    if ";" in text:
        raise ValueError("only one statement is allowed")
    if not text.lower().lstrip("( ").startswith(("select", "with")):
        raise ValueError("only SELECT statements are allowed")
    return spark.sql(f"SELECT * FROM ({text}) AS q").limit(limit)


def sql_query(spark: SparkSession, root: str, sql: str = DEFAULT_QUERY,
              limit: int = DEFAULT_QUERY_LIMIT) -> DataFrame:
    """A user SELECT over the loaded tables (by publication name), control tables and catalog
    views, with a default cap."""
    register_tables(spark, root)
    for name in QUERYABLE_TABLES:
        read_table(spark, root, name).createOrReplaceTempView(name)
    table_stats(spark, root).createOrReplaceTempView("table_stats")
    column_metadata(spark, root).createOrReplaceTempView("column_metadata")
    table_metadata(spark, root).createOrReplaceTempView("table_metadata")
    return run_select(spark, sql, limit)
