"""Learning publications from their pages and landed files, and loading their first periods.

Bootstrapping runs for every publication at once (or one named publication):

1. the landing page, id, name, URL template and discovery mode come from the
   pages the files were found on;
2. each file gets its period (file name, then URLs and link title); the first load
   takes every period when a publication has at most three, else the newest;
3. CSV files (landed or inside archives, which lend members their period) are
   grouped by their cleaned header list, and each group becomes one table with the
   column types and grain of its newest file; workbook sheets are chosen per
   workbook (a lone data sheet, else those at an organisation level) and each
   publication sheet becomes one table;
4. filename patterns are learned from the files feeding each table;
5. rows are stored long, partitioned by table and period (replacing exactly those
   partitions), and a config save and load-history rows are appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statwright.functions.text import is_marker, safe_identifier, strip_bom, unique_names
from statwright.operators.csv_columns import fingerprints, inferred_types
from statwright.operators.discovery import classify_urls, latest_ok_pages
from statwright.operators.grain import csv_samples, decide_grain
from statwright.operators.joins import join_small
from statwright.operators.naming import _MONTHS, filename_pattern, unique_table_names
from statwright.operators.periods import with_resolved_period
from statwright.plans.loads import _member_manifest, _write_partitions, file_stem, table_path
from statwright.plans.workbooks import SheetParts, choose_sheets, sheet_previews, typed_body
from statwright.session import materialize, read_table
from statwright.sources import csv_lines as csv
from statwright.sources.configs import CONFIG_TYPE

# A first load takes every period of a publication with at most this many periods.
ALL_PERIODS_UP_TO = 3

# Upper bound on chosen files joined by broadcast; beyond it the joins shuffle.
MAX_BROADCAST_FILES = 500_000

JOB = "bootstrap_publication"


def publication_profiles(spark: SparkSession, root: str, files: DataFrame) -> DataFrame:
    """``publication, landing_page, name, discovery_mode, url_template, landing_fetched``.

    The landing page is the one most of a publication's files were found under;
    ``landing_fetched`` tells whether a good fetch of it exists.
    """
    pages = files.select(F.col("page_url").alias("url"), "publication")
    found = pages.join(classify_urls(pages.select("url").distinct()).select("url", "landing_page"), "url")
    landing = (found.groupBy("publication", "landing_page").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("publication")
               .agg(F.max_by("landing_page", F.struct("n", F.col("landing_page"))).alias("landing_page")))
    about = landing.join(classify_urls(landing.select(F.col("landing_page").alias("url")).distinct())
                         .drop("landing_page").withColumnRenamed("url", "landing_page"), "landing_page")
    fetched = latest_ok_pages(read_table(spark, root, "publication_pages")).select(
        F.col("url").alias("landing_page"), F.lit(True).alias("landing_fetched"))
    return (landing.join(about.select("publication", "name", "discovery_mode", "url_template"), "publication")
            .join(fetched, "landing_page", "left").fillna(False, ["landing_fetched"]))


def first_periods(files: DataFrame) -> DataFrame:
    """``publication, period``: all periods of a publication with at most three, else the newest."""
    periods = files.filter(F.col("period").isNotNull()).select("publication", "period").distinct()
    stats = periods.groupBy("publication").agg(F.count(F.lit(1)).alias("n"), F.max("period").alias("newest"))
    return (periods.join(stats, "publication")
            .filter((F.col("n") <= ALL_PERIODS_UP_TO) | (F.col("period") == F.col("newest")))
            .select("publication", "period"))


def family_name(file_name, publication):
    """A short name for a family of CSV files: the file stem less dates, quarters,
    digits and the publication's own name (``data`` when nothing is left)."""
    s = F.regexp_replace(F.lower(file_stem(file_name)), "[^a-z0-9]+", "_")
    s = F.regexp_replace(s, f"(?<![a-z])({_MONTHS})(?![a-z])|q[1-4]|[0-9]+", "_")
    s = F.regexp_replace(F.regexp_replace(s, "_+", "_"), "^_|_$", "")
    own = F.regexp_replace(F.lower(publication), "[^a-z0-9]+", "_")
    s = F.regexp_replace(s, F.concat(F.lit("^"), own, F.lit("_?")), "")
    return F.when(s == "", F.lit("data")).otherwise(s)


def _csv_tables(spark: SparkSession, root: str, lines: DataFrame, chosen: DataFrame):
    """CSV schema groups of the chosen files: ``(tables, file_tables, rows)``."""
    members = (_member_manifest(spark, root).filter(F.col("file_type") == "csv")
               .select(F.col("member_file_id").alias("file_id"), "publication", "period",
                       F.regexp_extract("member_path", "([^/]*)$", 1).alias("file_name"),
                       F.col("archive_name").alias("source_name")))
    landed = chosen.filter(F.lower("file_name").endswith(".csv")).select(
        "file_id", "publication", "period", "file_name", F.col("file_name").alias("source_name"))
    archived = members.join(chosen.select("publication", "period").distinct(), ["publication", "period"])
    files = materialize(landed.unionByName(archived))
    mine = join_small(lines, files.select("file_id"), "file_id", "left_semi", max_rows=MAX_BROADCAST_FILES)
    groups = fingerprints(mine).select("file_id", "group_key", "fingerprint").join(files, "file_id")
    newest = (groups.groupBy("publication", "group_key")
              .agg(F.max_by(F.struct("file_id", "file_name"), F.struct("period", "file_id")).alias("rep"),
                   F.min("file_id").alias("first_file_id")))
    names = unique_table_names(newest.select("publication", "first_file_id",
                                             F.col("rep.file_name").alias("file_name"),
                                             family_name(F.col("rep.file_name"), F.col("publication"))
                                             .alias("sheet")))
    tables = newest.join(names.select("publication", "first_file_id", "table_name"), ["publication", "first_file_id"])
    rep_ids = tables.select(F.col("rep.file_id").alias("file_id"), "publication", "table_name")
    rep_lines = join_small(mine, rep_ids.select("file_id"), "file_id", "left_semi", max_rows=MAX_BROADCAST_FILES)
    types = (unique_names(inferred_types(rep_lines), ["file_id"], "name", "col_idx").join(rep_ids, "file_id")
             .groupBy("publication", "table_name")
             .agg(F.map_from_entries(F.collect_list(F.struct("name", "name"))).alias("column_mappings"),
                  F.map_from_entries(F.collect_list(F.struct("name", "type_label"))).alias("column_types"),
                  F.count(F.lit(1)).alias("n_columns")))
    grains = decide_grain(csv_samples(rep_lines), rep_ids.select("file_id"), "file_id").join(rep_ids, "file_id")
    tables = (tables.join(types, ["publication", "table_name"], "left")
              .join(grains.select("publication", "table_name", "grain", "grain_column",
                                  F.col("description").alias("grain_description")),
                    ["publication", "table_name"], "left")
              .select("publication", "table_name", F.lit("").alias("sheet"), F.lit("csv").alias("file_type"),
                      "column_mappings", "column_types", "n_columns", "grain", "grain_column", "grain_description"))
    file_tables = groups.join(names.select("publication", "table_name", "first_file_id")
                              .join(newest.select("publication", "group_key", "first_file_id"),
                                    ["publication", "first_file_id"]), ["publication", "group_key"])
    file_tables = file_tables.select("file_id", "publication", "period", "file_name", "source_name", "table_name",
                                     F.lit("").alias("sheet"))
    fields = (csv.parse_rows(mine).filter(~F.col("rejected") & F.exists("fields", lambda f: f != ""))
              .select("file_id", "line_no", "fields", F.posexplode("header").alias("pos", "raw"))
              .select("file_id", F.col("line_no").alias("row"), (F.col("pos") + 1).cast("int").alias("col"),
                      F.try_element_at("fields", F.col("pos") + 1).alias("v"), "raw"))
    names_by_pos = unique_names(csv.header_fields(mine).select(
        "file_id", F.col("col_idx").cast("int").alias("col"),
        safe_identifier(strip_bom(F.col("raw_header"))).alias("column_name")), ["file_id"], "column_name", "col")
    value = F.when(F.col("v").isNull() | (F.trim("v") == "") | is_marker(F.col("v")), F.lit(None)).otherwise(F.col("v"))
    rows = (fields.drop("raw").join(names_by_pos, ["file_id", "col"])
            .join(file_tables.select("file_id", "publication", "period", "table_name", "sheet"), "file_id")
            .select("publication", "table_name", "period", "file_id", "sheet", "row", "col",
                    "column_name", value.alias("value")))
    return tables, file_tables, rows


def _sheet_tables(spark: SparkSession, root: str, cells: DataFrame, chosen: DataFrame, skip_unknown: bool):
    """Chosen sheets of the chosen workbooks: ``(tables, file_tables, rows)``."""
    books = chosen.filter(F.lower("file_name").rlike("\\.xlsx?$")).select(
        "file_id", "publication", "period", "file_name", F.col("file_name").alias("source_name"))
    book_cells = join_small(cells, books.select("file_id"), "file_id", "left_semi", max_rows=MAX_BROADCAST_FILES)
    parts = SheetParts(book_cells)
    picked = materialize(choose_sheets(sheet_previews(spark, book_cells, parts), skip_unknown).join(books, "file_id"))
    per_sheet = (picked.groupBy("publication", "sheet")
                 .agg(F.min_by("file_name", "file_id").alias("file_name"), F.min("file_id").alias("first_file_id"),
                      F.max_by(F.struct("file_id", "grain", "grain_column", "description"),
                               F.struct("period", "file_id")).alias("rep")))
    names = unique_table_names(per_sheet)
    body = typed_body(parts)
    rep = names.select("publication", "sheet", "table_name", F.col("rep.file_id").alias("file_id"))
    cols = (join_small(body, rep.select("file_id", "sheet", "publication", "table_name"), ["file_id", "sheet"],
                       max_rows=MAX_BROADCAST_FILES)
            .select("publication", "table_name", "col", "column_name", "type_label").distinct()
            .groupBy("publication", "table_name")
            .agg(F.map_from_entries(F.collect_list(F.struct("column_name", "column_name"))).alias("column_mappings"),
                 F.map_from_entries(F.collect_list(F.struct("column_name", F.coalesce("type_label", F.lit("TEXT")))))
                 .alias("column_types"),
                 F.count(F.lit(1)).alias("n_columns")))
    tables = (names.join(cols, ["publication", "table_name"], "left")
              .select("publication", "table_name", "sheet", F.lit("xlsx").alias("file_type"), "column_mappings",
                      "column_types", "n_columns", F.col("rep.grain").alias("grain"),
                      F.col("rep.grain_column").alias("grain_column"),
                      F.col("rep.description").alias("grain_description")))
    file_tables = picked.join(names.select("publication", "sheet", "table_name"), ["publication", "sheet"]).select(
        "file_id", "publication", "period", "file_name", "source_name", "table_name", "sheet")
    rows = (body.join(file_tables.select("file_id", "sheet", "publication", "period", "table_name"),
                      ["file_id", "sheet"])
            .select("publication", "table_name", "period", "file_id", "sheet", "row", "col", "column_name", "value"))
    return tables, file_tables, rows


def bootstrap_publication(spark: SparkSession, root: str, publication: str | None = None,
                          skip_unknown: bool = True) -> DataFrame:
    """Learn every publication (or one) from its pages and files and load its first periods.

    Writes ``rows`` (long form, partitioned by ``table_name`` and ``period``),
    appends ``load_history`` and ``pipeline_configs`` saves, and returns one row
    per learned table: ``publication, table_name, file_type, sheet, grain,
    grain_column, n_columns, filename_patterns, periods, files, rows_loaded``.
    """
    manifest = read_table(spark, root, "release_files")
    if publication is not None:
        manifest = manifest.filter(F.col("publication") == publication)
    files = with_resolved_period(manifest.select("file_id", "publication", "file_name", "source_url", "page_url",
                                                 "link_title", "landed_at", "landing_path"))
    chosen = materialize(files.join(F.broadcast(first_periods(files)), ["publication", "period"]))
    lines = read_table(spark, root, "csv_lines")
    cells = read_table(spark, root, "sheet_cells")

    c_tables, c_files, c_rows = _csv_tables(spark, root, lines, chosen)
    s_tables, s_files, s_rows = _sheet_tables(spark, root, cells, chosen, skip_unknown)
    # CSV families and sheets are named apart; a CSV table whose name a sheet table
    # also took gets a "_csv" suffix so that every learned table keeps its own name.
    taken = materialize(s_tables.select("table_name").distinct().withColumn("__taken", F.lit(True)))

    def renamed(df: DataFrame) -> DataFrame:
        return (join_small(df, taken, "table_name", "left", max_rows=MAX_BROADCAST_FILES)
                .withColumn("table_name", F.when(F.col("__taken"), F.concat("table_name", F.lit("_csv")))
                            .otherwise(F.col("table_name")))
                .drop("__taken"))

    c_tables, c_files, c_rows = renamed(c_tables), renamed(c_files), renamed(c_rows)
    tables = materialize(c_tables.unionByName(s_tables))
    file_tables = materialize(c_files.unionByName(s_files))

    path = table_path(spark, JOB, root, "rows")
    rows = c_rows.unionByName(s_rows, allowMissingColumns=True)
    _write_partitions(rows, path, ["table_name", "period"])
    written = file_tables.select("table_name", "period").distinct()
    stored = join_small(spark.read.schema(rows.schema).parquet(path), written, ["table_name", "period"], "left_semi",
                        max_rows=MAX_BROADCAST_FILES)
    counts = (stored.select("table_name", "period", "file_id", "sheet", "row").distinct()
              .groupBy("table_name", "period", "file_id", "sheet").agg(F.count(F.lit(1)).alias("rows_loaded")))
    loaded = (file_tables.join(counts, ["table_name", "period", "file_id", "sheet"], "left")
              .fillna(0, ["rows_loaded"]))
    loaded = materialize(loaded)

    (loaded.join(files.select("file_id", "landing_path"), "file_id", "left")
     .select(F.col("publication").alias("pipeline_id"), "period", "table_name",
             F.col("source_name").alias("source_file"), F.col("sheet").alias("sheet_name"),
             F.col("rows_loaded").cast("long"), F.col("rows_loaded").cast("long").alias("source_rows"),
             "landing_path", F.current_timestamp().alias("loaded_at"))
     .withColumnRenamed("landing_path", "source_path")
     .write.mode("append").parquet(table_path(spark, JOB, root, "load_history")))

    patterns = (file_tables.select("table_name", filename_pattern(F.col("source_name")).alias("pattern"))
                .groupBy("table_name").agg(F.array_sort(F.collect_set("pattern")).alias("filename_patterns")))
    summary = (loaded.groupBy("publication", "table_name")
               .agg(F.array_sort(F.collect_set(F.when(F.col("rows_loaded") > 0, F.col("period")))).alias("periods"),
                    F.count_distinct("file_id").alias("files"), F.sum("rows_loaded").alias("rows_loaded")))
    learned = tables.join(patterns, "table_name", "left").join(summary, ["publication", "table_name"], "left")

    mapping = F.struct(F.col("sheet").alias("sheet_pattern"), "table_name",
                       F.concat(F.lit("Data from "), F.coalesce(F.nullif("sheet", F.lit("")), "table_name"))
                       .alias("table_description"),
                       "column_mappings", F.create_map().cast("map<string,string>").alias("column_descriptions"),
                       "column_types", F.coalesce("grain", F.lit("unknown")).alias("grain"), "grain_column",
                       F.coalesce("grain_description", F.lit("")).alias("grain_description"),
                       F.lit(1).alias("mappings_version"), F.lit(None).cast("string").alias("last_enriched"))
    file_pattern = F.struct(F.coalesce("filename_patterns", F.array().cast("array<string>")).alias("filename_patterns"),
                            F.lit(None).cast("string").alias("filename_pattern"),
                            F.array("file_type").alias("file_types"), F.array(mapping).alias("sheet_mappings"))
    profiles = publication_profiles(spark, root, files)
    configs = (learned.groupBy("publication")
               .agg(F.array_sort(F.collect_list(F.struct("table_name", file_pattern.alias("fp"))),
                                 lambda a, b: F.when(a["table_name"] < b["table_name"], -1)
                                 .when(a["table_name"] > b["table_name"], 1).otherwise(0)).alias("fps"),
                    F.array_sort(F.array_distinct(F.flatten(F.collect_list(
                        F.coalesce("periods", F.array().cast("array<string>")))))).alias("loaded_periods"))
               .join(profiles, "publication", "left")
               .select(F.col("publication").alias("pipeline_id"),
                       F.struct(F.col("publication").alias("pipeline_id"),
                                F.coalesce("name", "publication").alias("name"), "landing_page", "loaded_periods",
                                F.lit(True).alias("auto_load"),
                                F.coalesce("discovery_mode", F.lit("discover")).alias("discovery_mode"),
                                F.col("url_template").alias("url_pattern"), F.lit("monthly").alias("frequency"),
                                F.lit(None).alias("file_context"),
                                F.transform("fps", lambda x: x["fp"]).alias("file_patterns"))
                       .cast(CONFIG_TYPE).alias("config")))
    (configs.select("pipeline_id", F.current_timestamp().alias("saved_at"), F.to_json("config").alias("config_json"))
     .write.mode("append").parquet(table_path(spark, JOB, root, "pipeline_configs")))

    return learned.select("publication", "table_name", "file_type", "sheet", "grain", "grain_column",
                          F.col("n_columns").cast("int"), "filename_patterns", "periods",
                          F.col("files").cast("long"), F.col("rows_loaded").cast("long"))
