"""Period jobs over the file manifest (``release_files``) and the load history.

Each file gets a reporting month from its name, its URL, its link title or the page
it was found on.  The manifest is small next to the line and cell tables, so these
jobs are narrow projections plus one aggregation or window per publication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statwright.functions.periods import url_period, with_period, with_period_range
from statwright.session import read_table


def with_file_periods(files: DataFrame, whole_words: bool = True) -> DataFrame:
    """Add ``file_name_period`` and ``title_period`` (each rule applied once, staged)."""
    return with_period(with_period(files, "file_name", "file_name_period", whole_words),
                       "link_title", "title_period", whole_words)


def with_resolved_period(files: DataFrame, whole_words: bool = True) -> DataFrame:
    """Add ``period`` and ``period_source``.

    Precedence: file name, then file URL, then link title, then page URL.
    """
    staged = (with_file_periods(files, whole_words)
              .withColumn("url_period", url_period(F.col("source_url"), whole_words))
              .withColumn("page_period", url_period(F.col("page_url"), whole_words)))
    return (staged
            .withColumn("period", F.coalesce("file_name_period", "url_period", "title_period", "page_period"))
            .withColumn("period_source",
                        F.when(F.col("file_name_period").isNotNull(), "filename")
                        .when(F.col("url_period").isNotNull(), "url")
                        .when(F.col("title_period").isNotNull(), "title")
                        .when(F.col("page_period").isNotNull(), "page"))
            .drop("file_name_period", "title_period", "url_period", "page_period"))


def with_name_period(files: DataFrame) -> DataFrame:
    """Add ``period``: the file name's period with whole-word month names, or NULL."""
    return with_period(files, "file_name", "period", whole_words=True)


def resolved_periods(spark: SparkSession, root: str) -> DataFrame:
    files = read_table(spark, root, "release_files")
    return with_resolved_period(files.select("file_id", "publication", "file_name", "source_url",
                                             "page_url", "link_title"))


# ---------------------------------------------------------------- registered jobs

def tag_periods(spark: SparkSession, root: str, whole_words: bool = True) -> DataFrame:
    """Reporting month of every file name and link title in the manifest."""
    files = read_table(spark, root, "release_files").select("file_id", "file_name", "link_title")
    return with_file_periods(files, whole_words).select("file_id", "file_name_period", "title_period")


def tag_period_ranges(spark: SparkSession, root: str, whole_words: bool = True) -> DataFrame:
    """First and last month each file name covers (cumulative releases span ranges)."""
    files = read_table(spark, root, "release_files").select("file_id", "file_name")
    return with_period_range(files, "file_name", "period_start", "period_end", whole_words) \
        .select("file_id", "period_start", "period_end")


def tag_url_periods(spark: SparkSession, root: str) -> DataFrame:
    """Period of the first dated path segment of every file's download URL."""
    files = read_table(spark, root, "release_files").select("file_id", "source_url")
    return files.select("file_id", url_period(F.col("source_url")).alias("url_period"))


def resolve_file_periods(spark: SparkSession, root: str) -> DataFrame:
    """Each landed file's period and which evidence gave it."""
    return resolved_periods(spark, root).select("file_id", "period",
                                                F.col("period_source").alias("source"))


def files_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Files of each publication per period, with an ``unknown`` bucket."""
    files = resolved_periods(spark, root)
    return (files.withColumn("period", F.coalesce("period", F.lit("unknown")))
            .groupBy("publication", "period")
            .agg(F.count(F.lit(1)).alias("n_files"),
                 F.array_sort(F.collect_list("file_name")).alias("file_names")))


def known_periods(files: DataFrame) -> DataFrame:
    """Distinct non-NULL periods per publication from a frame with ``period``."""
    return files.filter(F.col("period").isNotNull()).select("publication", "period").distinct()


def rank_periods(periods: DataFrame) -> DataFrame:
    """Add ``rank`` (1 = newest by text order of ``YYYY-MM``) per publication."""
    w = Window.partitionBy("publication").orderBy(F.col("period").desc())
    return periods.withColumn("rank", F.row_number().over(w))


def latest_periods(spark: SparkSession, root: str) -> DataFrame:
    """Each publication's known periods newest first, flagging the newest."""
    ranked = rank_periods(known_periods(resolved_periods(spark, root)))
    return ranked.select("publication", "period", F.col("rank").cast("int"),
                         (F.col("rank") == 1).alias("is_latest"))


def loaded_periods(load_log: DataFrame) -> DataFrame:
    """Distinct periods in the load history per publication (``publication, period``)."""
    return load_log.select(F.col("pipeline_id").alias("publication"), "period").distinct()


def choose_scan_periods(available: DataFrame, loaded: DataFrame, refresh_count: int = 2) -> DataFrame:
    """Periods to load: available minus loaded (``new``) plus the newest ``refresh_count``
    available (``refresh``), ``new`` winning where both apply."""
    new = available.join(loaded, ["publication", "period"], "left_anti").withColumn("status", F.lit("new"))
    refresh = (rank_periods(available).filter(F.col("rank") <= refresh_count)
               .select("publication", "period").withColumn("status", F.lit("refresh")))
    return (new.unionByName(refresh)
            .groupBy("publication", "period")
            .agg(F.min("status").alias("status")))  # "new" sorts before "refresh"


def select_scan_periods(spark: SparkSession, root: str) -> DataFrame:
    """Per publication: periods not yet loaded, plus the two newest as a refresh."""
    available = known_periods(resolved_periods(spark, root))
    loaded = loaded_periods(read_table(spark, root, "load_log"))
    return choose_scan_periods(available, loaded)


def choose_backfill_periods(available: DataFrame, loaded: DataFrame, from_period: str,
                            to_period: str, force: bool = False) -> DataFrame:
    chosen = available.filter((F.col("period") >= from_period) & (F.col("period") <= to_period))
    if not force:
        chosen = chosen.join(loaded, ["publication", "period"], "left_anti")
    return chosen.select("publication", "period")


def select_backfill_periods(spark: SparkSession, root: str, from_period: str = "0000-01",
                            to_period: str = "9999-12", force: bool = False) -> DataFrame:
    """Periods in an inclusive range (all by default), less those already loaded unless forced."""
    available = known_periods(resolved_periods(spark, root))
    loaded = loaded_periods(read_table(spark, root, "load_log"))
    return choose_backfill_periods(available, loaded, from_period, to_period, force)
