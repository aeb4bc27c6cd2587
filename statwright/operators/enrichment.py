"""Column naming and descriptions: turning logged naming responses into mappings,
listing what still lacks a description, merging suggestions into the catalog and
writing the data dictionary.

The naming model itself is outside the library; its requests and responses arrive
as the ``naming_calls`` table and are handled as rows here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statwright.operators.csv_columns import header_names
from statwright.session import new_run_dir, read_table
from statwright.sources.configs import current_configs, sheet_mappings

SUGGESTION_TYPE = ("struct<table_name:string,table_description:string,"
                   "columns:map<string,string>,descriptions:map<string,string>>")
REQUIRED_KEYS = ["table_name", "columns", "descriptions"]


def _configs(spark: SparkSession, root: str) -> DataFrame:
    return current_configs(read_table(spark, root, "pipeline_configs"))


def response_body(text):
    """Response text without a surrounding Markdown code fence."""
    t = F.regexp_replace(text, "(?s)^\\s*```[a-zA-Z]*\\s*", "")
    return F.regexp_replace(t, "(?s)\\s*```\\s*$", "")


def parsed_suggestions(calls: DataFrame) -> DataFrame:
    """Adds ``valid`` and ``s`` (the parsed suggestion) to every naming call."""
    body = response_body(F.col("response_text"))
    keys = F.json_object_keys(body)
    has_keys = F.lit(True)
    for k in REQUIRED_KEYS:
        has_keys = has_keys & F.coalesce(F.array_contains(keys, k), F.lit(False))
    parsed = F.from_json(body, SUGGESTION_TYPE)
    valid = (F.coalesce(F.col("success"), F.lit(False)) & keys.isNotNull() & has_keys
             & parsed["columns"].isNotNull() & parsed["descriptions"].isNotNull())
    return calls.withColumn("s", parsed).withColumn("valid", valid)


def apply_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Naming responses as column mappings; invalid or failed calls give no columns."""
    calls = parsed_suggestions(read_table(spark, root, "naming_calls"))
    good = (calls.filter("valid")
            .select("id", "valid", F.col("s.table_name").alias("table_name"),
                    F.explode("s.columns").alias("original_name", "semantic_name")))
    bad = calls.filter(~F.col("valid")).select(
        "id", "valid", F.lit(None).cast("string").alias("table_name"),
        F.lit(None).cast("string").alias("original_name"), F.lit(None).cast("string").alias("semantic_name"))
    return good.unionByName(bad)


def table_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """Each call's suggested table description, defaulting to 'Data from <sheet>'."""
    calls = parsed_suggestions(read_table(spark, root, "naming_calls"))
    return calls.select("id", F.coalesce(F.col("s.table_description"),
                                         F.concat(F.lit("Data from "), F.coalesce("sheet_name", F.lit(""))))
                        .alias("table_description"))


def worklist(configs: DataFrame, force: bool = False) -> DataFrame:
    m = sheet_mappings(configs)
    entries = m.select("pipeline_id", "table_name", "grain", "column_descriptions",
                       F.explode("column_mappings").alias("original_name", "semantic_name"))
    desc = F.try_element_at("column_descriptions", F.col("semantic_name"))
    if not force:
        entries = entries.filter(desc.isNull() | (F.trim(desc) == ""))
    return entries.select("pipeline_id", "table_name", "original_name", "semantic_name",
                          F.coalesce("grain", F.lit("unknown")).alias("grain"))


def enrichment_worklist(spark: SparkSession, root: str, force: bool = False) -> DataFrame:
    """Mapped columns still lacking a description (all of them with ``force``)."""
    return worklist(_configs(spark, root), force)


def attach_file_context(spark: SparkSession, root: str) -> DataFrame:
    """Each publication's file-context entries (sheets, KPIs, definitions, codes)."""
    cfg = _configs(spark, root).filter(F.col("config.file_context").isNotNull())
    parts = []
    for kind in ["sheets", "kpis", "definitions", "codes"]:
        parts.append(cfg.select("pipeline_id", F.lit(kind).alias("kind"),
                                F.explode(F.col(f"config.file_context.{kind}")).alias("entry_key", "entry_value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def latest_suggestions(calls: DataFrame) -> DataFrame:
    """The newest valid suggestion of each publication (by created_at, then id)."""
    return (parsed_suggestions(calls).filter("valid")
            .groupBy("pipeline_id")
            .agg(F.max_by(F.struct("id", "s"), F.struct("created_at", "id")).alias("l"))
            .select("pipeline_id", F.col("l.id").alias("call_id"), F.col("l.s").alias("s")))


def enriched_columns(configs: DataFrame, calls: DataFrame) -> DataFrame:
    """Final semantic name and description of every mapped column, and table versions.

    Columns with a description keep their mapping.  Others take the suggested name
    and a description looked up by suggested, current and original name; a table's
    version rises by one when any description was filled.  Stored data columns are
    never renamed: the mapping is what changes.
    """
    m = sheet_mappings(configs)
    entries = m.select("pipeline_id", "pattern_idx", "mapping_idx", "table_name", "mappings_version",
                       "column_descriptions",
                       F.explode("column_mappings").alias("original_name", "semantic_name"))
    current = F.coalesce(F.try_element_at("column_descriptions", F.col("semantic_name")),
                         F.try_element_at("column_descriptions", F.col("original_name")), F.lit(""))
    sugg = latest_suggestions(calls)
    j = entries.withColumn("current_desc", current).join(F.broadcast(sugg), "pipeline_id", "left")
    suggested = F.try_element_at("s.columns", F.col("original_name"))
    lacking = F.trim(F.col("current_desc")) == ""
    new_name = F.when(lacking & suggested.isNotNull(), suggested).otherwise(F.col("semantic_name"))
    looked_up = F.coalesce(F.try_element_at("s.descriptions", suggested),
                           F.try_element_at("s.descriptions", F.col("semantic_name")),
                           F.try_element_at("s.descriptions", F.col("original_name")), F.lit(""))
    new_desc = F.when(lacking, looked_up).otherwise(F.col("current_desc"))
    filled = lacking & (F.trim(looked_up) != "")
    out = (j.withColumn("new_name", new_name).withColumn("new_desc", new_desc).withColumn("filled", filled))
    bump = out.groupBy("pipeline_id", "pattern_idx", "mapping_idx").agg(F.bool_or("filled").alias("changed"))
    return (out.join(bump, ["pipeline_id", "pattern_idx", "mapping_idx"])
            .select("pipeline_id", "pattern_idx", "mapping_idx", "table_name", "original_name",
                    F.col("new_name").alias("semantic_name"), F.col("new_desc").alias("description"),
                    "filled",
                    (F.col("mappings_version") + F.when(F.col("changed"), 1).otherwise(0)).cast("int")
                    .alias("mappings_version")))


def _by_index(field: str):
    """Comparator ordering structs by an integer field (maps inside cannot be compared)."""
    return lambda x, y: (F.when(x[field] < y[field], -1).when(x[field] > y[field], 1).otherwise(0))


def updated_config_rows(configs: DataFrame, enriched: DataFrame, saved_at) -> DataFrame:
    """New config saves carrying the enriched mappings (one per publication)."""
    keys = ["pipeline_id", "pattern_idx", "mapping_idx"]
    names = (enriched.groupBy(*keys)
             .agg(F.map_from_entries(F.collect_list(F.struct("original_name", "semantic_name"))).alias("cm"),
                  F.max("mappings_version").alias("v")))
    descs = (enriched.groupBy(*keys, "semantic_name").agg(F.max("description").alias("d"))
             .groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("semantic_name", "d"))).alias("cd")))
    exploded = (configs.select("pipeline_id", F.posexplode("config.file_patterns").alias("pattern_idx", "fp"))
                .select("pipeline_id", "pattern_idx", "fp", F.posexplode("fp.sheet_mappings").alias("mapping_idx", "m"))
                .join(names, keys, "left").join(descs, keys, "left"))
    new_m = (F.col("m").withField("column_mappings", F.coalesce("cm", F.col("m.column_mappings")))
             .withField("column_descriptions", F.coalesce("cd", F.col("m.column_descriptions")))
             .withField("mappings_version", F.coalesce("v", F.col("m.mappings_version"))))
    fps = (exploded.groupBy("pipeline_id", "pattern_idx")
           .agg(F.first("fp.filename_patterns").alias("filename_patterns"), F.first("fp.file_types").alias("file_types"),
                F.collect_list(F.struct("mapping_idx", new_m.alias("m"))).alias("ms"))
           .select("pipeline_id", "pattern_idx", F.struct(
               "filename_patterns", "file_types",
               F.transform(F.array_sort("ms", _by_index("mapping_idx")), lambda x: x["m"]).alias("sheet_mappings"))
               .alias("fp")))
    per_cfg = (fps.groupBy("pipeline_id")
               .agg(F.collect_list(F.struct("pattern_idx", "fp")).alias("fps"))
               .select("pipeline_id", F.transform(F.array_sort("fps", _by_index("pattern_idx")),
                                                  lambda x: x["fp"]).alias("file_patterns")))
    cfg = configs.join(per_cfg, "pipeline_id").withColumn(
        "config", F.col("config").withField("file_patterns", F.col("file_patterns")))
    return cfg.select("pipeline_id", saved_at.alias("saved_at"), F.to_json("config").alias("config_json"))


def enrich_tables(spark: SparkSession, root: str) -> DataFrame:
    """Fill missing names and descriptions of every mapped table from the newest
    successful naming call; saves the updated configs as new config rows."""
    configs = _configs(spark, root)
    calls = read_table(spark, root, "naming_calls")
    enriched = enriched_columns(configs, calls)
    saved = updated_config_rows(configs, enriched, F.current_timestamp())
    saved.write.mode("append").parquet(new_run_dir(spark, "enrich_tables") + "/pipeline_configs")
    return enriched.select("pipeline_id", "table_name", "original_name", "semantic_name", "description",
                           "mappings_version")


def merge_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """Per mapped table: descriptions filled from suggestions and the version before
    and after."""
    configs = _configs(spark, root)
    enriched = enriched_columns(configs, read_table(spark, root, "naming_calls"))
    before = sheet_mappings(configs).select("pipeline_id", "pattern_idx", "mapping_idx",
                                            F.col("mappings_version").alias("version_before"))
    return (enriched.groupBy("pipeline_id", "pattern_idx", "mapping_idx", "table_name")
            .agg(F.count_if("filled").alias("n_filled"), F.max("mappings_version").alias("version_after"))
            .join(before, ["pipeline_id", "pattern_idx", "mapping_idx"])
            .select("pipeline_id", "table_name", "n_filled", F.col("version_before").cast("int"),
                    F.col("version_after").cast("int")))


# Descriptions of well-known column names.
KNOWN_COLUMNS = {
    "org_code": "Organisation code",
    "org_name": "Organisation name",
    "provider_code": "Provider organisation code",
    "provider_name": "Provider organisation name",
    "icb_code": "Integrated care board code",
    "icb_name": "Integrated care board name",
    "region_code": "Region code",
    "region_name": "Region name",
    "practice_code": "GP practice code",
    "practice_name": "GP practice name",
    "reporting_period_start": "First day of the reporting period",
    "reporting_period_end": "Last day of the reporting period",
    "measure_id": "Identifier of the measure",
    "measure_value": "Value of the measure",
}
# Entity types as words for descriptions.
ENTITY_WORDS = {"icb": "Integrated care board code", "trust": "NHS trust code",
                "gp_practice": "GP practice code", "ccg": "Clinical commissioning group code",
                "region": "Region code", "ods": "Organisation code"}
# Name patterns and the description they give, tried in order.
NAME_PATTERNS = [("_code$", "Code"), ("_name$", "Name"), ("(^|_)(rate|percent|pct)(_|$)", "Rate (%)"),
                 ("(^|_)(count|number|total)(_|$)", "Count"), ("date", "Date")]


def describe_columns(spark: SparkSession, root: str) -> DataFrame:
    """A data-dictionary line for every CSV column: known name, else entity type,
    else name pattern, else the name in title case."""
    from statwright.operators.grain import csv_entity_types
    lines = read_table(spark, root, "csv_lines")
    names = header_names(lines).select("file_id", "col_idx", "name")
    types = csv_entity_types(lines)
    known = F.create_map(*[F.lit(x) for kv in KNOWN_COLUMNS.items() for x in kv])
    ent = F.create_map(*[F.lit(x) for kv in ENTITY_WORDS.items() for x in kv])
    pattern = F.lit(None).cast("string")
    for pat, text in reversed(NAME_PATTERNS):
        pattern = F.when(F.col("name").rlike(pat),
                         F.concat(F.lit(text + ": "), F.initcap(F.regexp_replace("name", "_", " ")))).otherwise(pattern)
    desc = F.coalesce(F.try_element_at(known, F.col("name")), F.try_element_at(ent, F.col("entity_type")),
                      pattern, F.initcap(F.regexp_replace("name", "_", " ")))
    return (names.join(types, ["file_id", "col_idx"], "left")
            .select("file_id", F.col("col_idx").cast("int"), "name", "entity_type", desc.alias("description")))
