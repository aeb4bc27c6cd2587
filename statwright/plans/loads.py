"""Loading releases into period-partitioned tables, incrementally and idempotently.

A period-at-a-time loader replaces rows in a database one period after another.  Here
the choice of what to load is declarative (which periods, which file wins each period and
file stem) and the write is one partitioned Parquet write with dynamic partition
overwrite: only the partitions present in the new data are replaced, so re-running
a load gives the same table and never doubles rows.  Load history and config saves
are append-only tables beside the data.

Table locations: each job writes under ``warehouse_dir(spark)/<job>/<input key>``,
a stable folder per input, so that re-runs overwrite the same partitions.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statwright.functions.text import clean_header, is_blank_or_commas, is_marker
from statwright.operators.live_files import read_versions, version_rows
from statwright.operators.naming import route, routing_patterns
from statwright.operators.periods import (choose_backfill_periods, choose_scan_periods, known_periods,
                                          loaded_periods, resolved_periods, with_name_period)
from statwright.session import read_table, warehouse_dir
from statwright.sources import csv_lines as csv
from statwright.sources.archives import data_members, one_per_stem
from statwright.sources.configs import current_configs, first_sheet_mapping

# Revision markers dropped from a file name to find its stem.
REVISION_MARKERS = ["final", "revised", "v2", "provisional"]


def table_path(spark: SparkSession, job: str, root: str, name: str) -> str:
    key = hashlib.sha1(root.encode()).hexdigest()[:12]
    return f"{warehouse_dir(spark).rstrip('/')}/{job}/{key}/{name}"


def file_stem(name):
    """File name less extension and a trailing revision marker, lower-cased."""
    base = F.regexp_replace(F.lower(name), "\\.[a-z0-9]+$", "")
    return F.regexp_replace(base, "[-_ ]?(" + "|".join(REVISION_MARKERS) + ")$", "")


def csv_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Landed CSV files: ``file_id, publication, file_name, landed_at, landing_path,
    period`` (file name period, whole-word months) and ``stem``."""
    files = (read_table(spark, root, "release_files")
             .filter(F.lower("file_name").endswith(".csv"))
             .select("file_id", "publication", "file_name", "landed_at", "landing_path"))
    return with_name_period(files).withColumn("stem", file_stem(F.col("file_name")))


def newest_revisions(manifest: DataFrame) -> DataFrame:
    """The live file of each publication, period and stem: latest landed, then larger id."""
    return (manifest.groupBy("publication", "period", "stem")
            .agg(F.max_by(F.struct(*[c for c in manifest.columns if c not in ("publication", "period", "stem")]),
                          F.struct("landed_at", "file_id")).alias("f"))
            .select("publication", "period", "stem", "f.*"))


def filled_lines(lines: DataFrame) -> DataFrame:
    """Data lines that are not blank or comma-only: ``file_id, publication, line_no, line``."""
    return (lines.filter((F.col("line_no") > 1) & ~is_blank_or_commas(F.col("line")))
            .select("file_id", "publication", "line_no", "line"))


def split_lines(rows: DataFrame) -> DataFrame:
    """``rows`` with the ``fields`` of each line in place of ``line``.

    Joins come before this step: as arrays, lines are several times larger on their way.
    """
    return rows.select(*[csv.split_csv_line(F.col(c)).alias("fields") if c == "line" else c for c in rows.columns])


def data_rows(lines: DataFrame) -> DataFrame:
    """:func:`filled_lines` split into fields: ``file_id, publication, line_no, fields``."""
    return split_lines(filled_lines(lines))


def _write_partitions(df: DataFrame, path: str, partitions: list[str]) -> None:
    """Replace exactly the partitions present in ``df`` (dynamic partition overwrite)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).parquet(path))


def _history_rows(loaded: DataFrame, tables: DataFrame) -> DataFrame:
    """Load-history rows for loaded files (one per publication, period and file)."""
    return (loaded.join(F.broadcast(tables), "publication", "left")
            .select(F.col("publication").alias("pipeline_id"), "period",
                    F.coalesce("table_name", F.concat(F.lit("tbl_"), F.col("publication"))).alias("table_name"),
                    F.col("file_name").alias("source_file"), F.lit("").alias("sheet_name"),
                    F.col("rows_loaded"), F.col("rows_loaded").alias("source_rows"),
                    F.col("landing_path").alias("source_path"), F.current_timestamp().alias("loaded_at")))


def _load_chosen(spark: SparkSession, root: str, job: str, chosen: DataFrame) -> DataFrame:
    """Load the newest revision of every CSV file stem in the chosen (publication,
    period) pairs; write data, history and configs; return rows per file."""
    lines = read_table(spark, root, "csv_lines")
    live = newest_revisions(csv_manifest(spark, root)).join(F.broadcast(chosen), ["publication", "period"])
    rows = split_lines(filled_lines(lines).join(live.select("file_id", "period", "stem"), "file_id"))
    data_path = table_path(spark, job, root, "releases")
    _write_partitions(rows, data_path, ["publication", "period"])
    stored = spark.read.parquet(data_path).join(F.broadcast(chosen), ["publication", "period"], "left_semi")
    counts = stored.groupBy("publication", "period", "file_id").agg(F.count(F.lit(1)).alias("rows_loaded"))
    loaded = live.join(counts, ["publication", "period", "file_id"], "left").fillna(0, ["rows_loaded"])
    configs = current_configs(read_table(spark, root, "pipeline_configs"))
    tables = first_sheet_mapping(configs).select(F.col("pipeline_id").alias("publication"), "table_name")
    _history_rows(loaded, tables).write.mode("append").parquet(table_path(spark, job, root, "load_history"))
    periods = (loaded.filter(F.col("rows_loaded") > 0).groupBy("publication")
               .agg(F.collect_set("period").alias("new_periods")))
    saves = (configs.join(periods, configs.pipeline_id == periods.publication)
             .withColumn("config", F.col("config").withField(
                 "loaded_periods", F.array_sort(F.array_union("config.loaded_periods", "new_periods"))))
             .select("pipeline_id", F.current_timestamp().alias("saved_at"), F.to_json("config").alias("config_json")))
    saves.write.mode("append").parquet(table_path(spark, job, root, "pipeline_configs"))
    return loaded.select("publication", "period", "file_id", F.col("rows_loaded").cast("long"))


def scan_new_releases(spark: SparkSession, root: str) -> DataFrame:
    """For every configured publication: load periods not yet loaded plus the two newest
    available, so final figures replace provisional ones."""
    configs = current_configs(read_table(spark, root, "pipeline_configs")).select(
        F.col("pipeline_id").alias("publication"))
    manifest = csv_manifest(spark, root).join(F.broadcast(configs), "publication", "left_semi")
    chosen = choose_scan_periods(known_periods(manifest), loaded_periods(read_table(spark, root, "load_log")))
    return _load_chosen(spark, root, "scan_new_releases", chosen.select("publication", "period"))


def backfill_periods(spark: SparkSession, root: str, publication: str | None = None,
                     from_period: str = "0000-01", to_period: str = "9999-12", force: bool = False) -> DataFrame:
    """Load every period of a publication (all if None) in an inclusive range, skipping
    periods already loaded unless forced."""
    manifest = csv_manifest(spark, root)
    if publication is not None:
        manifest = manifest.filter(F.col("publication") == publication)
    chosen = choose_backfill_periods(known_periods(manifest), loaded_periods(read_table(spark, root, "load_log")),
                                     from_period, to_period, force)
    return _load_chosen(spark, root, "backfill_periods", chosen)


def load_periods(spark: SparkSession, root: str, chosen: DataFrame | None = None) -> DataFrame:
    """Load chosen (publication, period) pairs through the saved filename patterns; a
    period counts as loaded once any table gets rows.  By default the pairs a scan
    would choose."""
    files = resolved_periods(spark, root)
    if chosen is None:
        chosen = choose_scan_periods(known_periods(files), loaded_periods(read_table(spark, root, "load_log")))
    chosen = chosen.select("publication", "period")
    configs = current_configs(read_table(spark, root, "pipeline_configs"))
    routed = route(files.select("file_id", "publication", "file_name"), routing_patterns(configs))
    own = routed.where("publication = pipeline_id").drop("publication")  # tables of other publications load on their own
    targets = (own.join(files.select("file_id", "period"), "file_id")
               .withColumnRenamed("pipeline_id", "publication")
               .join(F.broadcast(chosen), ["publication", "period"]))
    rows = data_rows(read_table(spark, root, "csv_lines")).drop("publication").join(targets, "file_id")
    path = table_path(spark, "load_periods", root, "tables")
    _write_partitions(rows, path, ["table_name", "period"])
    stored = (spark.read.parquet(path).join(F.broadcast(chosen), ["publication", "period"], "left_semi")
              .groupBy("publication", "period", "table_name").agg(F.count(F.lit(1)).alias("rows_loaded")))
    (stored.select(F.col("publication").alias("pipeline_id"), "period", "table_name", "rows_loaded",
                   F.current_timestamp().alias("loaded_at"))
     .write.mode("append").parquet(table_path(spark, "load_periods", root, "load_history")))
    per_period = stored.groupBy("publication", "period").agg(F.sum("rows_loaded").alias("rows_loaded"))
    return (chosen.join(per_period, ["publication", "period"], "left").fillna(0, ["rows_loaded"])
            .select("publication", "period", F.col("rows_loaded").cast("long"),
                    (F.col("rows_loaded") > 0).alias("loaded")))


def write_replace_period(spark: SparkSession, root: str) -> DataFrame:
    """Store rows by period, each load replacing only the periods it contains.

    Loading files one by one in landing order, each replacing its period, leaves
    every period with the rows of the last non-empty file that carried it; that is
    computed directly and written once with dynamic partition overwrite.
    """
    manifest = csv_manifest(spark, root).withColumn("period", F.coalesce("period", F.lit("unknown")))
    rows = data_rows(read_table(spark, root, "csv_lines"))
    non_empty = rows.select("file_id").distinct()
    last = (manifest.join(non_empty, "file_id", "left_semi")
            .groupBy("publication", "period")
            .agg(F.max_by("file_id", F.struct("landed_at", "file_id")).alias("file_id")))
    path = table_path(spark, "write_replace_period", root, "releases")
    _write_partitions(rows.drop("publication").join(last, "file_id"), path, ["publication", "period"])
    return (spark.read.parquet(path).groupBy("publication", "period")
            .agg(F.max("file_id").alias("file_id"), F.count(F.lit(1)).alias("rows")))


def write_append(spark: SparkSession, root: str) -> DataFrame:
    """Append parsed CSV rows to a target table (created if absent); rows per file."""
    from statwright.session import new_run_dir
    rows = (csv.parse_rows(read_table(spark, root, "csv_lines")).filter(~F.col("rejected"))
            .select("file_id", "publication", "line_no", "header", "fields"))
    path = new_run_dir(spark, "write_append") + "/rows"
    rows.write.mode("append").parquet(path)
    return spark.read.parquet(path).groupBy("file_id").agg(F.count(F.lit(1)).alias("rows_appended"))


def _member_manifest(spark: SparkSession, root: str) -> DataFrame:
    """CSV archive members kept one per base name, with the archive's name period."""
    members = data_members(read_table(spark, root, "archive_members").filter(F.col("member_file_id").isNotNull()))
    kept = one_per_stem(members)
    archives = (with_name_period(read_table(spark, root, "release_files")
                                 .select(F.col("file_id").alias("archive_file_id"), "publication",
                                         "file_name", "landed_at"))
                .withColumnRenamed("file_name", "archive_name"))
    return kept.join(archives, "archive_file_id")


def load_archive_releases(spark: SparkSession, root: str) -> DataFrame:
    """CSV members of every archive loaded under the archive's period, one member per
    base name; every stored row records its archive/member provenance."""
    kept = _member_manifest(spark, root)
    csv_members = kept.filter(F.col("file_type") == "csv").select(
        F.col("member_file_id").alias("file_id"), "period",
        F.concat_ws("/", "archive_name", "member_path").alias("provenance"))
    rows = data_rows(read_table(spark, root, "csv_lines")).join(csv_members, "file_id")
    path = table_path(spark, "load_archive_releases", root, "members")
    _write_partitions(rows.withColumn("period", F.coalesce("period", F.lit("unknown"))), path,
                      ["publication", "period"])
    counts = data_rows(read_table(spark, root, "csv_lines")).groupBy("file_id").agg(F.count(F.lit(1)).alias("rows"))
    return (kept.join(counts, kept.member_file_id == counts.file_id, "left")
            .select("archive_file_id", "member_path", "member_file_id", "period",
                    F.when(F.col("file_type") == "csv", F.coalesce("rows", F.lit(0))).cast("long").alias("rows")))


def parsed_release_fields(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """``(kept, rejected)``: fields of every CSV data line of landed files and archive
    members, cleaned and period-tagged, and lines with too many fields.  ``is_live`` marks
    the newest file with data of each publication, period and stem."""
    lines = read_table(spark, root, "csv_lines")
    files = csv_manifest(spark, root).select("file_id", "publication", "period", "stem", "landed_at")
    members = (_member_manifest(spark, root).filter(F.col("file_type") == "csv")
               .select(F.col("member_file_id").alias("file_id"), "publication", "period",
                       file_stem(F.col("member_path")).alias("stem"), "landed_at"))
    meta = files.unionByName(members)
    rows = csv.parse_rows(lines.filter((F.col("line_no") == 1) | ~is_blank_or_commas(F.col("line"))))
    rejected = rows.filter("rejected").select("file_id", "line_no", "n_fields", F.size("header").alias("n_header"))
    kept = rows.filter(~F.col("rejected") & F.exists("fields", lambda f: f != ""))
    # Whole lines meet their file's period; as single fields they would be many times larger on their way.
    filled = kept.select("file_id").distinct().join(meta, "file_id", "left")
    live = (filled.groupBy("publication", "period", "stem")
            .agg(F.max_by("file_id", F.struct("landed_at", "file_id")).alias("file_id"))
            .select("file_id", F.lit(True).alias("is_live")).distinct())
    files = filled.join(live, "file_id", "left").fillna(False, ["is_live"])
    fields = (kept.select("file_id", "line_no", "header", "fields").join(files, "file_id")
              .select(*files.columns, "line_no", "fields", F.posexplode("header").alias("pos", "raw"))
              .select(*files.columns, "line_no", (F.col("pos") + 1).cast("int").alias("col_idx"),
                      clean_header(F.col("raw")).alias("column_name"),
                      F.try_element_at("fields", F.col("pos") + 1).alias("v")))
    value = F.when(F.col("v").isNull() | (F.col("v") == "") | is_marker(F.col("v")), F.lit(None)).otherwise(F.col("v"))
    out = fields.select("file_id", "publication", "period", "line_no", "col_idx", "column_name", value.alias("value"),
                        "stem", "landed_at", "is_live")
    return out, rejected


def load_csv_releases(spark: SparkSession, root: str) -> DataFrame:
    """All CSV releases parsed, cleaned, typed as text and stored by period.

    Writes three tables: ``parsed`` (every file's fields), ``releases`` (the newest
    revision of each publication's stem and period, replacing each loaded period of a
    publication) and ``quarantine`` (lines with too many fields, with their count per
    file).  Returns the parsed fields of every file.
    """
    out, rejected = parsed_release_fields(spark, root)
    parsed_path = table_path(spark, "load_csv_releases", root, "parsed")
    out.write.mode("overwrite").parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    rejected.write.mode("overwrite").parquet(table_path(spark, "load_csv_releases", root, "quarantine"))
    stored = parsed.where("is_live").withColumn("period", F.coalesce("period", F.lit("unknown")))
    _write_partitions(stored.drop("stem", "landed_at", "is_live"), table_path(spark, "load_csv_releases", root, "releases"),
                      ["publication", "period"])
    return parsed.select("file_id", "period", "line_no", "col_idx", "column_name", "value")


def reconcile_csv_load(spark: SparkSession, root: str) -> DataFrame:
    """Per file after :func:`load_csv_releases`: source rows, loaded rows, rejected rows."""
    lines = read_table(spark, root, "csv_lines")
    source = (lines.filter((F.col("line_no") > 1) & ~is_blank_or_commas(F.col("line")))
              .groupBy("file_id").agg(F.count(F.lit(1)).alias("source_rows")))
    loaded = (spark.read.parquet(table_path(spark, "load_csv_releases", root, "parsed"))
              .groupBy("file_id").agg(F.countDistinct("line_no").alias("loaded_rows")))
    rejected = (spark.read.parquet(table_path(spark, "load_csv_releases", root, "quarantine"))
                .groupBy("file_id").agg(F.count(F.lit(1)).alias("rejected_rows")))
    return (source.join(loaded, "file_id", "left").join(rejected, "file_id", "left")
            .fillna(0, ["loaded_rows", "rejected_rows"]))


def top_entities(spark: SparkSession, root: str, publication: str | None = None, period: str | None = None,
                 measure_id: str | None = None, n: int = 5) -> DataFrame:
    """Top ``n`` organisations by a summed measure in one period of one publication.

    Reads long-layout files (``PRIMARY_LEVEL`` and ``MEASURE_VALUE`` columns), leaving out the
    England total.  The newest revision of each file counts, also where it lacks the measure.
    Without arguments it reports the first long-layout publication, its newest period and first measure.
    """
    lines, live = read_table(spark, root, "csv_lines"), read_versions(spark, root).where("is_live")
    names = F.transform("header", clean_header)
    long_layout = (csv.headers(lines).where(F.array_contains(names, "primary_level") & F.array_contains(names, "measure_value"))
                   .select("file_id"))
    live = live.join(long_layout, "file_id", "left_semi")
    if publication is None:
        publication = live.agg(F.min("publication")).first()[0]
    live = live.where(F.col("publication") == publication)
    if period is None:
        period = live.agg(F.max("period")).first()[0]
    rows = long_layout_rows(lines, live.where(F.col("period") == period))
    if measure_id is None:
        measure_id = rows.agg(F.min("measure_id")).first()[0]
    return ranked_totals(rows.where(F.col("measure_id") == measure_id), n)


def long_layout_rows(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """``primary_level, measure_id, measure_value, breakdown`` of the given files' data lines."""
    names = F.transform("header", clean_header)

    def field(name):
        value = F.trim(F.get("fields", F.array_position(names, name).cast("int") - 1))
        return F.when(value != "", value).alias(name)

    return version_rows(lines, versions).select(*map(field, ["primary_level", "measure_id", "measure_value", "breakdown"]))


def ranked_totals(rows: DataFrame, n: int) -> DataFrame:
    """``org_code, total, rank``: the n organisations with the largest sums, without the England total."""
    england = (F.upper(F.coalesce("breakdown", F.lit(""))) == "ENGLAND") | F.col("primary_level").startswith("E92")
    totals = (rows.filter(~england & F.col("measure_value").rlike("^[+-]?[0-9]+(\\.[0-9]+)?$"))
              .groupBy(F.col("primary_level").alias("org_code"))
              .agg(F.sum(F.col("measure_value").cast("decimal(38,6)")).cast("long").alias("total")))
    # A distributed top-n (partial top-n per partition, then a merge) before ranking,
    # so no single task ever sees all organisations.
    top = totals.orderBy(F.col("total").desc(), F.col("org_code")).limit(n)
    w = Window.orderBy(F.col("total").desc(), F.col("org_code"))
    return top.withColumn("rank", F.row_number().over(w)).select("org_code", "total", F.col("rank").cast("int"))


def purge_publication(spark: SparkSession, root: str, pipeline_id: str | None = None,
                      delete: bool = False) -> DataFrame:
    """Control rows that survive removing a publication's data and history (and, with
    ``delete``, its configs and logs).  The rewritten control tables are written to
    a fresh folder; stored data is rewritten without the publication's partitions.
    Without a publication the first configured one is used."""
    from statwright.session import new_run_dir
    configs = read_table(spark, root, "pipeline_configs")
    if pipeline_id is None:
        pipeline_id = configs.agg(F.min("pipeline_id")).first()[0]
    keep = F.col("pipeline_id").isNull() | (F.col("pipeline_id") != F.lit(pipeline_id))
    out_dir = new_run_dir(spark, "purge_publication")
    parts = {
        "load_log": (read_table(spark, root, "load_log").filter(keep), F.col("id").cast("string")),
        "pipeline_configs": (configs.filter(keep) if delete else configs,
                             F.concat_ws("@", "pipeline_id", F.col("saved_at").cast("string"))),
        "naming_calls": (read_table(spark, root, "naming_calls").filter(keep) if delete
                         else read_table(spark, root, "naming_calls"), F.col("id").cast("string")),
        "run_log": (read_table(spark, root, "run_log").filter(keep) if delete
                    else read_table(spark, root, "run_log"), F.col("event_id").cast("string")),
    }
    out = None
    for name, (df, row_id) in parts.items():
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
        ids = spark.read.parquet(f"{out_dir}/{name}").select(F.lit(name).alias("source_table"), row_id.alias("row_id"))
        out = ids if out is None else out.unionByName(ids)
    stored = table_path(spark, "scan_new_releases", root, "releases")
    try:
        data = spark.read.parquet(stored)
    except Exception:
        data = None
    if data is not None:
        data.filter(F.col("publication") != pipeline_id).write.mode("overwrite").partitionBy(
            "publication", "period").parquet(f"{out_dir}/releases")
    return out
