"""Saved publication configs: parsing, defaults and the newest valid save per publication.

``pipeline_configs`` is append-only (``pipeline_id, saved_at, config_json``).  The
current config of a publication is its newest save whose JSON parses as an object.
The table has a fixed size (a handful of saves per publication), so its derived
frames are broadcast wherever they meet the landing tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHEET_MAPPING_TYPE = (
    "struct<sheet_pattern:string,table_name:string,table_description:string,"
    "column_mappings:map<string,string>,column_descriptions:map<string,string>,"
    "column_types:map<string,string>,grain:string,grain_column:string,"
    "grain_description:string,mappings_version:int,last_enriched:string>"
)
FILE_PATTERN_TYPE = (
    "struct<filename_patterns:array<string>,filename_pattern:string,file_types:array<string>,"
    f"sheet_mappings:array<{SHEET_MAPPING_TYPE}>>"
)
FILE_CONTEXT_TYPE = (
    "struct<sheets:map<string,string>,kpis:map<string,string>,definitions:map<string,string>,"
    "methodology:string,data_sources:array<string>,codes:map<string,string>>"
)
CONFIG_TYPE = (
    "struct<pipeline_id:string,name:string,landing_page:string,loaded_periods:array<string>,"
    "auto_load:boolean,discovery_mode:string,url_pattern:string,frequency:string,"
    f"file_context:{FILE_CONTEXT_TYPE},file_patterns:array<{FILE_PATTERN_TYPE}>>"
)

# Values a config takes when an older save omits a field.
DEFAULT_DISCOVERY_MODE = "discover"
DEFAULT_FREQUENCY = "monthly"
DEFAULT_AUTO_LOAD = True
DEFAULT_FILE_TYPES = ["xlsx"]
DEFAULT_GRAIN = "unknown"
DEFAULT_MAPPINGS_VERSION = 1
DEFAULT_URL_PATTERN = "{landing_page}/{month_name}-{year}"


def _with_defaults(cfg):
    def fix_mapping(m):
        return F.struct(
            F.coalesce(m["sheet_pattern"], F.lit("")).alias("sheet_pattern"),
            F.coalesce(m["table_name"], F.lit("")).alias("table_name"),
            F.coalesce(m["table_description"], F.lit("")).alias("table_description"),
            F.coalesce(m["column_mappings"], F.create_map().cast("map<string,string>")).alias("column_mappings"),
            F.coalesce(m["column_descriptions"], F.create_map().cast("map<string,string>")).alias("column_descriptions"),
            F.coalesce(m["column_types"], F.create_map().cast("map<string,string>")).alias("column_types"),
            F.coalesce(m["grain"], F.lit(DEFAULT_GRAIN)).alias("grain"),
            m["grain_column"].alias("grain_column"),
            F.coalesce(m["grain_description"], F.lit("")).alias("grain_description"),
            F.coalesce(m["mappings_version"], F.lit(DEFAULT_MAPPINGS_VERSION)).alias("mappings_version"),
            m["last_enriched"].alias("last_enriched"),
        )

    def fix_pattern(p):
        listed = p["filename_patterns"]
        lifted = F.when((listed.isNull() | (F.size(listed) == 0)) & p["filename_pattern"].isNotNull(),
                        F.array(p["filename_pattern"])).otherwise(
            F.coalesce(listed, F.array().cast("array<string>")))
        return F.struct(
            lifted.alias("filename_patterns"),
            F.coalesce(p["file_types"], F.array(*[F.lit(t) for t in DEFAULT_FILE_TYPES])).alias("file_types"),
            F.transform(F.coalesce(p["sheet_mappings"], F.array().cast(f"array<{SHEET_MAPPING_TYPE}>")),
                        fix_mapping).alias("sheet_mappings"),
        )

    return F.struct(
        cfg["pipeline_id"].alias("pipeline_id"),
        cfg["name"].alias("name"),
        cfg["landing_page"].alias("landing_page"),
        F.coalesce(cfg["loaded_periods"], F.array().cast("array<string>")).alias("loaded_periods"),
        F.coalesce(cfg["auto_load"], F.lit(DEFAULT_AUTO_LOAD)).alias("auto_load"),
        F.coalesce(cfg["discovery_mode"], F.lit(DEFAULT_DISCOVERY_MODE)).alias("discovery_mode"),
        cfg["url_pattern"].alias("url_pattern"),
        F.coalesce(cfg["frequency"], F.lit(DEFAULT_FREQUENCY)).alias("frequency"),
        cfg["file_context"].alias("file_context"),
        F.transform(F.coalesce(cfg["file_patterns"], F.array().cast(f"array<{FILE_PATTERN_TYPE}>")),
                    fix_pattern).alias("file_patterns"),
    )


def parsed_configs(raw: DataFrame) -> DataFrame:
    """Every save that parses as a JSON object: ``pipeline_id, saved_at, config``."""
    return (raw.filter(F.json_object_keys("config_json").isNotNull())
            .select("pipeline_id", "saved_at",
                    _with_defaults(F.from_json("config_json", CONFIG_TYPE)).alias("config"),
                    "config_json"))


def current_configs(raw: DataFrame) -> DataFrame:
    """The newest valid save per publication (ties broken by the JSON text).

    Columns: ``pipeline_id, saved_at, config``.
    """
    return (parsed_configs(raw)
            .groupBy("pipeline_id")
            .agg(F.max_by(F.struct("saved_at", "config"),
                          F.struct("saved_at", "config_json")).alias("w"))
            .select("pipeline_id", "w.saved_at", "w.config"))


def sheet_mappings(current: DataFrame) -> DataFrame:
    """One row per file pattern and sheet mapping of each current config.

    Columns: ``pipeline_id, pattern_idx, mapping_idx, filename_patterns, file_types``
    and the fields of the sheet mapping.
    """
    patterns = current.select("pipeline_id", F.posexplode("config.file_patterns").alias("pattern_idx", "fp"))
    return (patterns
            .select("pipeline_id", "pattern_idx", "fp.filename_patterns", "fp.file_types",
                    F.posexplode("fp.sheet_mappings").alias("mapping_idx", "m"))
            .select("pipeline_id", "pattern_idx", "mapping_idx", "filename_patterns",
                    "file_types", "m.*"))


def first_sheet_mapping(current: DataFrame) -> DataFrame:
    """The first sheet mapping of the first file pattern that has one, per publication."""
    mappings = sheet_mappings(current)
    return (mappings.groupBy("pipeline_id")
            .agg(F.min_by(F.struct(*[c for c in mappings.columns if c != "pipeline_id"]),
                          F.struct("pattern_idx", "mapping_idx")).alias("m"))
            .select("pipeline_id", "m.*"))


def column_mapping_entries(current: DataFrame) -> DataFrame:
    """One row per sheet mapping and ``column_mappings`` entry.

    Columns: ``pipeline_id, pattern_idx, mapping_idx, table_name, original_name,
    semantic_name, is_enriched, description, type_label``.
    """
    m = sheet_mappings(current)
    return (m.select("pipeline_id", "pattern_idx", "mapping_idx", "table_name",
                     "column_descriptions", "column_types",
                     F.explode("column_mappings").alias("original_name", "semantic_name"))
            .select("pipeline_id", "pattern_idx", "mapping_idx", "table_name", "original_name",
                    "semantic_name",
                    (~F.col("original_name").eqNullSafe(F.col("semantic_name"))).alias("is_enriched"),
                    F.coalesce(F.try_element_at("column_descriptions", F.col("semantic_name")),
                               F.try_element_at("column_descriptions", F.col("original_name")),
                               F.lit("")).alias("description"),
                    F.try_element_at("column_types", F.col("original_name")).alias("type_label")))
