"""Archive member listings and format de-duplication as queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statwright.session import read_table
from statwright.sources.archives import data_members, one_per_stem


def list_archive_members(spark: SparkSession, root: str) -> DataFrame:
    """The data members of every ZIP archive, skipping folders and hidden paths."""
    return data_members(read_table(spark, root, "archive_members")).select(
        "archive_file_id", "member_path", "name", "file_type", "size_bytes")


def dedupe_formats(spark: SparkSession, root: str) -> DataFrame:
    """One archive member per folder and stem, preferring xlsx, then xls, then csv."""
    kept = one_per_stem(data_members(read_table(spark, root, "archive_members")))
    return kept.select("archive_file_id", "member_path", "stem", "file_type")
