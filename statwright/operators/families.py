"""Numbered column families (``wait_wk_00`` ... ``wait_wk_52``): finding them, shortening
column lists that contain them, and spreading one member's naming to the rest.

A family lives inside one file's header, so all work is per file and bounded by the
number of columns a file has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statwright.operators.csv_columns import header_names
from statwright.session import read_table

# Members a run of numbered columns needs to count as a family.
MIN_FAMILY_MEMBERS = 10
# Share of near-consecutive steps a family needs.
MIN_STEP_SHARE = 0.7
# Files with fewer columns keep their column list as it is.
COLLAPSE_FROM_COLUMNS = 50

_FAMILY = "^([a-z_]+?)_*([0-9]+)"


def families(names: DataFrame) -> DataFrame:
    """``file_id, prefix, members, first_col, sorted`` for the first family of each file.

    ``names``: ``file_id, col_idx, name``.  Names are sorted as text; a step counts
    when the number rises by at most 2 (falls count too).
    """
    numbered = (names.withColumn("prefix", F.regexp_extract("name", _FAMILY, 1))
                .withColumn("num", F.regexp_extract("name", _FAMILY, 2).try_cast("decimal(38,0)"))
                .filter(F.col("prefix") != ""))
    grouped = (numbered.groupBy("file_id", "prefix")
               .agg(F.array_sort(F.collect_list(F.struct("name", "num", "col_idx"))).alias("sorted"),
                    F.min("col_idx").alias("first_col"))
               .withColumn("members", F.size("sorted"))
               .filter(F.col("members") >= MIN_FAMILY_MEMBERS))
    steps = F.size(F.filter(F.sequence(F.lit(2), F.col("members")),
                            lambda i: (F.element_at("sorted", i)["num"]
                                       - F.element_at("sorted", i - 1)["num"]) <= 2))
    fams = grouped.withColumn("steps", steps).filter(F.col("steps") / F.col("members") > MIN_STEP_SHARE)
    return (fams.groupBy("file_id")
            .agg(F.min_by(F.struct("prefix", "members", "first_col", "sorted"), "first_col").alias("f"))
            .select("file_id", "f.*"))


def _names(spark: SparkSession, root: str) -> DataFrame:
    return header_names(read_table(spark, root, "csv_lines")).select("file_id", "col_idx", "name")


def detect_column_families(spark: SparkSession, root: str) -> DataFrame:
    """Runs of ten or more numbered columns sharing a prefix, first one per file."""
    return families(_names(spark, root)).select("file_id", "prefix", F.col("members").cast("int"))


def collapse(names: DataFrame) -> DataFrame:
    """Kept ``file_id, name``: every non-family column, and of the family only its
    first two and last member (text order) in files with many columns."""
    fam = families(names)
    wide = names.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_cols")).filter(
        F.col("n_cols") >= COLLAPSE_FROM_COLUMNS)
    fam = fam.join(wide, "file_id", "left_semi")
    sample = fam.select("file_id", F.array_distinct(F.concat(
        F.slice(F.transform("sorted", lambda x: x["name"]), 1, 2),
        F.slice(F.transform("sorted", lambda x: x["name"]), -1, 1))).alias("keep"),
        F.transform("sorted", lambda x: x["name"]).alias("family"))
    joined = names.join(sample, "file_id", "left")
    kept = joined.filter(F.col("family").isNull() | ~F.array_contains("family", F.col("name"))
                         | F.array_contains("keep", F.col("name")))
    return kept.select("file_id", "name").distinct()


def collapse_column_families(spark: SparkSession, root: str) -> DataFrame:
    """Shortened column lists: other columns, then a family's first two and last member."""
    return collapse(_names(spark, root))


def _suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Successful naming calls that parse: ``pipeline_id, source_file, id, columns, descriptions``."""
    calls = read_table(spark, root, "naming_calls").filter(F.col("success"))
    body = F.regexp_replace(F.regexp_replace(F.trim("response_text"), "^```[a-zA-Z]*\\s*", ""), "\\s*```$", "")
    parsed = F.from_json(body, "struct<columns:map<string,string>,descriptions:map<string,string>>")
    return (calls.select("id", "pipeline_id", "source_file", "created_at", parsed.alias("j"))
            .filter(F.col("j.columns").isNotNull())
            .select("id", "pipeline_id", "source_file", "created_at",
                    F.col("j.columns").alias("columns"), F.col("j.descriptions").alias("descriptions")))


def propagate_family_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Copy a sampled family member's name template and description to all members."""
    names = _names(spark, root)
    fam = families(names).select("file_id", "prefix", F.explode("sorted").alias("m")).select(
        "file_id", "prefix", F.col("m.name").alias("name"), F.col("m.num").alias("num"),
        F.regexp_extract(F.col("m.name"), _FAMILY, 2).alias("digits"))
    files = read_table(spark, root, "release_files").select("file_id", "publication", "file_name")
    calls = _suggestions(spark, root)
    latest = (calls.groupBy("pipeline_id", "source_file")
              .agg(F.max_by(F.struct("columns", "descriptions"), F.struct("created_at", "id")).alias("s")))
    with_call = fam.join(files, "file_id").join(
        latest, (F.col("publication") == F.col("pipeline_id")) & (F.col("file_name") == F.col("source_file")))
    sampled = (with_call.withColumn("suggested", F.try_element_at("s.columns", F.col("name")))
               .filter(F.col("suggested").isNotNull())
               .withColumn("desc", F.coalesce(F.try_element_at("s.descriptions", F.col("suggested")),
                                              F.try_element_at("s.descriptions", F.col("name"))))
               .groupBy("file_id", "prefix")
               .agg(F.min_by(F.struct("suggested", "desc", "digits"), "name").alias("t")))
    template = F.regexp_replace(F.col("t.suggested"), F.col("t.digits"), F.lit("\u0000"))
    desc_template = F.regexp_replace(F.col("t.desc"), F.col("t.digits"), F.lit("\u0000"))
    out = fam.join(sampled, ["file_id", "prefix"], "left")
    return out.select(
        "file_id", "name",
        F.regexp_replace(template, "\u0000", F.col("digits")).alias("semantic_name"),
        F.regexp_replace(desc_template, "\u0000", F.col("digits")).alias("description"))
