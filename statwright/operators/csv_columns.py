"""Column-level jobs over parsed CSV releases: names, emptiness, types, mappings, drift.

Most of these need only each file's header line (one row per file), so they read
``csv_lines`` with a ``line_no = 1`` filter pushed to the scan.  Jobs that look at
values work on the long form (one row per file, line and column) and aggregate with
map-side partial aggregation, so a file holding a large share of all lines is
combined within tasks before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statwright.functions.text import (clean_header, is_marker, is_plain_integer,
                                       is_plain_number, safe_identifier, strip_bom, unique_names)
from statwright.operators.joins import join_fixed
from statwright.operators.periods import resolved_periods
from statwright.session import read_table
from statwright.sources import csv_lines as csv
from statwright.sources.configs import current_configs, first_sheet_mapping

# Words that make a column free text whatever its values.
TEXT_NAME_HINTS = ["description", "definition", "notes", "comment"]

# Type labels, narrowest first, as the catalog stores them.
SMALLINT, INTEGER, BIGINT = "SMALLINT", "INTEGER", "BIGINT"
NUMERIC, BOOLEAN, TEXT = "NUMERIC", "BOOLEAN", "TEXT"
VARCHAR_SHORT, VARCHAR_LONG = "VARCHAR(50)", "VARCHAR(255)"
NUMERIC_LABELS = [SMALLINT, INTEGER, BIGINT, NUMERIC]


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "csv_lines")


def header_names(lines: DataFrame) -> DataFrame:
    """``file_id, publication, col_idx, raw_header, name``: each header position with
    its safe identifier."""
    return (csv.header_fields(lines)
            .withColumn("raw_header", strip_bom(F.col("raw_header")))
            .select("*", csv.computed_once(safe_identifier(F.col("raw_header"))).alias("name")))


def normalize_columns(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct CSV header field with its safe identifier."""
    return header_names(_lines(spark, root)).select(
        F.col("raw_header").alias("raw_name"), "name").distinct()


def long_fields(lines: DataFrame) -> DataFrame:
    """Non-rejected data fields in long form (``scan_csv`` without rejected rows)."""
    return csv.scan_fields(lines).filter(~F.col("rejected")).drop("rejected")


def scan_csv(spark: SparkSession, root: str) -> DataFrame:
    """Every CSV data line split into fields under its header; over-long lines rejected."""
    return csv.scan_fields(_lines(spark, root)).select(
        "file_id", "line_no", "col_idx", "header", "value", "rejected")


def drop_empty(spark: SparkSession, root: str) -> DataFrame:
    """Columns kept after dropping empty lines, empty columns and ``unnamed`` headers."""
    rows = csv.parse_rows(_lines(spark, root)).filter(~F.col("rejected"))
    kept = rows.filter(F.exists("fields", lambda f: f != ""))
    cells = kept.select("file_id", "fields", F.posexplode("header").alias("pos", "header")).select(
        "file_id", (F.col("pos") + 1).alias("col_idx"), "header",
        F.try_element_at("fields", F.col("pos") + 1).alias("value"))
    per_col = cells.groupBy("file_id", "col_idx", "header").agg(
        F.count(F.lit(1)).alias("rows_kept"),
        F.count_if(F.col("value").isNotNull() & (F.col("value") != "")).alias("filled"))
    return (per_col.filter(F.col("filled") > 0)
            .filter(~F.lower(F.trim(strip_bom(F.col("header")))).startswith("unnamed"))
            .select("file_id", F.col("col_idx").cast("int"), "header", "rows_kept"))


def column_profiles(fields: DataFrame) -> DataFrame:
    """Profile of the values of each file column."""
    return value_profile(fields, ["file_id", "col_idx"])


def value_profile(fields: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: counts and extremes of the meaningful (non-empty, non-marker) values,
    from which the narrowest type follows.  Profiles of parts add up to that of the whole."""
    v = F.trim(F.col("value"))
    meaningful = F.col("value").isNotNull() & (v != "") & ~is_marker(F.col("value"))
    return (fields.withColumn("v", F.when(meaningful, v))
            .groupBy(*keys)
            .agg(F.count("v").alias("n"),
                 F.count_if(is_plain_integer(F.col("v"))).alias("n_int"),
                 F.count_if(is_plain_number(F.col("v"))).alias("n_num"),
                 F.count_if(F.lower(F.col("v")).isin("true", "false")).alias("n_bool"),
                 F.max(F.when(is_plain_integer(F.col("v")),
                              F.abs(F.col("v").try_cast("decimal(38,0)")))).alias("max_abs"),
                 F.max(F.length("v")).alias("max_len")))


def array_profile(columns: DataFrame, values: str) -> DataFrame:
    """``columns`` with the profile (as of :func:`value_profile`) of an array of values in each row."""
    def size_of(v):
        # Up to 18 characters fit a long, which is far cheaper to read.
        return F.coalesce(F.when(F.length(v) <= 18, F.abs(v.try_cast("bigint"))).cast("decimal(38,0)"),
                          F.abs(v.try_cast("decimal(38,0)")))

    meaningful = F.filter(F.transform(values, lambda v: F.trim(v)), lambda v: (v != "") & ~is_marker(v))
    return (columns.withColumn("v", csv.computed_once(meaningful))
            .withColumn("numbers", csv.computed_once(F.filter("v", is_plain_number)))
            .withColumn("whole", csv.computed_once(F.filter("numbers", is_plain_integer)))
            .select(*columns.columns, F.size("v").alias("n"), F.size("whole").alias("n_int"), F.size("numbers").alias("n_num"),
                    F.size(F.filter("v", lambda v: F.lower(v).isin("true", "false"))).alias("n_bool"),
                    F.array_max(F.transform("whole", size_of)).alias("max_abs"),
                    F.array_max(F.transform("v", F.length)).alias("max_len")))


def type_label(name, n, n_int, n_num, n_bool, max_abs, max_len):
    """The narrowest catalog type for a column from its name and value profile."""
    text_name = F.lit(False)
    for hint in TEXT_NAME_HINTS:
        text_name = text_name | F.lower(name).contains(hint)
    return (F.when(text_name | (n == 0), TEXT)
            .when(n_int == n, F.when(max_abs < 32767, SMALLINT)
                  .when(max_abs < 2147483647, INTEGER).otherwise(BIGINT))
            .when(n_num == n, NUMERIC)
            .when(n_bool == n, BOOLEAN)
            .when(max_len <= 20, VARCHAR_SHORT)
            .when(max_len <= 100, VARCHAR_LONG)
            .otherwise(TEXT))


def inferred_types(lines: DataFrame) -> DataFrame:
    """``file_id, col_idx, name, type_label`` for every header position."""
    names = header_names(lines).select("file_id", "col_idx", "name")
    prof = column_profiles(long_fields(lines))
    joined = names.join(prof, ["file_id", "col_idx"], "left")
    return joined.select(
        "file_id", F.col("col_idx").cast("int"), "name",
        type_label(F.col("name"), F.coalesce("n", F.lit(0)), F.col("n_int"), F.col("n_num"),
                   F.col("n_bool"), F.col("max_abs"), F.col("max_len")).alias("type_label"))


def infer_column_types(spark: SparkSession, root: str) -> DataFrame:
    """The narrowest type for each column of each parsed CSV file."""
    return inferred_types(_lines(spark, root))


def conform_types(spark: SparkSession, root: str) -> DataFrame:
    """Cast every CSV column to its inferred type; count values kept and failed casts."""
    lines = _lines(spark, root)
    types = inferred_types(lines).select("file_id", "col_idx", "type_label")
    fields = long_fields(lines)
    typed = fields.join(types, ["file_id", "col_idx"])
    numeric = F.col("type_label").isin(NUMERIC_LABELS)
    v = F.trim(F.col("value"))
    blank = F.col("value").isNull() | (v == "") | is_marker(F.col("value"))
    failed = numeric & ~blank & ~is_plain_number(v)
    kept = F.when(numeric, F.when(~blank & is_plain_number(v), v)).otherwise(F.col("value"))
    return (typed.groupBy("file_id", "col_idx", "type_label")
            .agg(F.count(kept).alias("non_null"), F.count_if(failed).alias("failed"))
            .select("file_id", F.col("col_idx").cast("int"), "type_label", "non_null", "failed"))


def _current_first_mappings(spark: SparkSession, root: str) -> DataFrame:
    """Per publication: keys and map of the first sheet mapping of its current config."""
    first = first_sheet_mapping(current_configs(read_table(spark, root, "pipeline_configs")))
    return first.select(F.col("pipeline_id").alias("publication"), "column_mappings",
                        "mappings_version")


def mapped_columns(spark: SparkSession, root: str, lines: DataFrame) -> DataFrame:
    """``file_id, col_idx, name, semantic_name``: each header position under its publication's
    saved mapping, unique within the file."""
    names = header_names(lines)
    maps = _current_first_mappings(spark, root)
    mapped = (join_fixed(names, maps, "publication", "left")
              .withColumn("mapped", F.coalesce(F.try_element_at("column_mappings", F.col("name")), F.col("name")))
              .withColumn("semantic_name", F.when(F.col("mapped") == "period", "source_period")
                          .otherwise(F.col("mapped"))))
    return (unique_names(mapped, ["file_id"], "semantic_name", "col_idx")
            .select("file_id", F.col("col_idx").cast("int"), "name", "semantic_name"))


def apply_mappings(spark: SparkSession, root: str) -> DataFrame:
    """Rename each file's columns by its publication's saved mapping and stamp the period."""
    periods = resolved_periods(spark, root).select("file_id", "period")
    return (mapped_columns(spark, root, _lines(spark, root)).join(periods, "file_id", "left")
            .select("file_id", "col_idx", F.col("name").alias("original_name"), "semantic_name", "period"))


def _file_names(lines: DataFrame) -> DataFrame:
    """Distinct safe header names per file, ignoring names starting with ``_``."""
    return (header_names(lines).filter(~F.col("name").startswith("_"))
            .groupBy("file_id", "publication", "name").agg(F.min("col_idx").alias("col_idx")))


def detect_drift(spark: SparkSession, root: str) -> DataFrame:
    """New and missing columns of each CSV file against its publication's mapping."""
    lines = _lines(spark, root)
    maps = _current_first_mappings(spark, root)
    known = (maps.select("publication", F.explode(F.map_keys("column_mappings")).alias("name"))
             .filter(~F.col("name").startswith("_")))
    names = _file_names(lines).join(F.broadcast(maps.select("publication")), "publication", "left_semi")
    new = (names.join(F.broadcast(known), ["publication", "name"], "left_anti")
           .select("file_id", "name", F.lit("new").alias("status")))
    files = names.select("file_id", "publication").distinct()
    expected = files.join(F.broadcast(known), "publication")
    missing = (expected.join(names, ["file_id", "publication", "name"], "left_anti")
               .select("file_id", "name", F.lit("missing").alias("status")))
    return new.unionByName(missing)


def absorb_drift(spark: SparkSession, root: str) -> DataFrame:
    """New columns enter each mapping as identity entries; each file that brings any
    raises the mapping version by one."""
    lines = _lines(spark, root)
    maps = _current_first_mappings(spark, root)
    known = maps.select("publication", F.explode(F.map_keys("column_mappings")).alias("name"))
    periods = resolved_periods(spark, root).select("file_id", "period")
    names = (_file_names(lines).join(F.broadcast(maps.select("publication")), "publication", "left_semi")
             .join(periods, "file_id", "left"))
    order = F.struct(F.col("period").isNull(), F.col("period"), F.col("file_id"))
    first_seen = (names.join(F.broadcast(known), ["publication", "name"], "left_anti")
                  .groupBy("publication", "name")
                  .agg(F.min_by("file_id", order).alias("added_by_file"),
                       F.min(order).alias("file_order")))
    w = Window.partitionBy("publication").orderBy("file_order")
    adders = (first_seen.select("publication", "added_by_file", "file_order").distinct()
              .withColumn("bump", F.dense_rank().over(w)))
    return (first_seen.join(adders, ["publication", "added_by_file", "file_order"])
            .join(F.broadcast(maps.select("publication", "mappings_version")), "publication")
            .select("publication", "name", "added_by_file",
                    (F.col("mappings_version") + F.col("bump")).cast("int").alias("version_after")))


def evolve_schema(spark: SparkSession, root: str) -> DataFrame:
    """Union of each publication's headers: where each column first appears and how
    many of the publication's files lack it."""
    # A file's names are gathered within the file, so that no task has to remember the names of many files.
    first = _lines(spark, root).filter((F.col("line_no") == 1) & F.col("line").isNotNull())
    names = F.array_distinct(F.transform(F.flatten(F.transform(
        "found", lambda line: csv.split_csv_line(strip_bom(line)))), lambda h: clean_header(h)))
    files = first.groupBy("file_id", "publication").agg(F.collect_set("line").alias("found"))
    n_files = files.groupBy("publication").agg(F.count("file_id").alias("n_files"))
    cols = (files.select("file_id", "publication", F.explode(names).alias("column_name"))
            .groupBy("publication", "column_name")
            .agg(F.min("file_id").alias("first_file_id"), F.count(F.lit(1)).alias("n_with")))
    return (cols.join(n_files, "publication")
            .select("publication", "column_name", "first_file_id",
                    (F.col("n_files") - F.col("n_with")).alias("files_missing")))


def fingerprints(lines: DataFrame) -> DataFrame:
    """``file_id, publication, fingerprint, group_key`` from the ordered cleaned header."""
    heads = csv.headers(lines)
    fp = F.filter(F.transform("header", lambda h: clean_header(h)),
                  lambda h: ~h.startswith("unnamed"))
    return (heads.select("file_id", "publication", fp.alias("fingerprint"))
            .withColumn("group_key", F.substring(F.sha2(F.to_json("fingerprint"), 256), 1, 16)))


def group_by_schema(spark: SparkSession, root: str) -> DataFrame:
    """Group CSV files by their ordered, cleaned header list."""
    return fingerprints(_lines(spark, root))


# Words naming a file's role within a release, in the order they are looked for.
FILE_ROLES = ["data", "measures", "dq", "quality", "summary", "detail"]


def file_role(name):
    low = F.lower(name)
    role = F.lit("main")
    for word in reversed(FILE_ROLES):
        role = F.when(low.contains(word), word).otherwise(role)
    return role


def csv_file_names(spark: SparkSession, root: str) -> DataFrame:
    """``file_id, file_name`` of landed files and of archive members."""
    files = read_table(spark, root, "release_files").select("file_id", "file_name")
    members = (read_table(spark, root, "archive_members")
               .filter(F.col("member_file_id").isNotNull())
               .select(F.col("member_file_id").alias("file_id"),
                       F.regexp_extract("member_path", "([^/]*)$", 1).alias("file_name"))
               .distinct())
    return files.unionByName(members)


def pick_representative(spark: SparkSession, root: str) -> DataFrame:
    """The newest file of each schema group and the role its name suggests."""
    groups = fingerprints(_lines(spark, root)).select("file_id", "group_key")
    periods = resolved_periods(spark, root).select("file_id", "period")
    names = csv_file_names(spark, root)
    g = groups.join(periods, "file_id", "left").join(names, "file_id", "left")
    best = F.struct(F.col("period").isNotNull(), F.col("period"), -F.col("file_id"))
    return (g.groupBy("group_key")
            .agg(F.max_by(F.struct("file_id", "file_name"), best).alias("rep"),
                 F.count(F.lit(1)).alias("n_files"))
            .select("group_key", F.col("rep.file_id").alias("file_id"),
                    file_role(F.col("rep.file_name")).alias("role"), "n_files"))
