"""Parse the raw lines of landed CSV files into fields under each file's header.

``csv_lines`` holds one row per physical line (``file_id, publication, line_no, line``).
Line 1 of each file is its header.  Headers are a small side (one row per file), joined
back to the data lines on ``file_id``: broadcast when the number of files is proven
small, otherwise a shuffle join whose skewed partitions (one file may hold a third of
all lines) adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statwright.functions.text import (is_blank_line, is_blank_or_commas, split_csv_line,
                                       strip_bom)
from statwright.operators.joins import join_small

# Largest number of files whose headers are broadcast to every task.
HEADER_BROADCAST_ROWS = 200_000

# Consecutive lines of a file that are turned into columns together.
BLOCK_LINES = 512


def computed_once(value: Column) -> Column:
    """``value`` as a column of its own, for a ``select``.

    A filter on a plain column is moved down to the scan together with the expression behind it, which is
    then computed for every line of the table, and again for each further use.  Filters stay above a generated one.
    """
    return F.explode(F.array(value))


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: ``file_id, publication, header array<string>`` (raw fields)."""
    return (lines.filter(F.col("line_no") == 1)
            .select("file_id", "publication", computed_once(split_csv_line(strip_bom(F.col("line")))).alias("header")))


def data_lines(lines: DataFrame, drop_comma_only: bool = False) -> DataFrame:
    """Lines 2 on, without blank lines (and, if asked, without comma-only lines)."""
    blank = is_blank_or_commas(F.col("line")) if drop_comma_only else is_blank_line(F.col("line"))
    return lines.filter((F.col("line_no") > 1) & ~blank)


def data_line_counts(lines: DataFrame) -> DataFrame:
    """``file_id, publication, rows``: data lines that are not blank or comma-only."""
    return (data_lines(lines, drop_comma_only=True)
            .groupBy("file_id", "publication").agg(F.count(F.lit(1)).alias("rows")))


def parse_rows(lines: DataFrame, header_rows_bound: int | None = None) -> DataFrame:
    """Wide form of every data line.

    Columns: ``file_id, publication, line_no, header array, fields array, n_fields,
    rejected`` where ``rejected`` marks lines with more fields than the header.
    Short lines keep their fields; callers pad with NULL by position.
    """
    # Many headers are hashed by file: sorting all lines to meet them would spill most of the table.
    head = headers(lines).select("header", "file_id").hint("shuffle_hash")
    # Lines are split after the join: as arrays they would be several times larger on their way.
    body = data_lines(lines).select("file_id", "publication", "line_no", "line")
    joined = join_small(body, head, "file_id", bound=header_rows_bound,
                        max_rows=HEADER_BROADCAST_ROWS)
    return (joined
            .select("file_id", "publication", "line_no", "header",
                    computed_once(split_csv_line(F.col("line"))).alias("fields"))
            .withColumn("n_fields", F.size("fields"))
            .withColumn("rejected", F.col("n_fields") > F.size("header")))


def scan_fields(lines: DataFrame, header_rows_bound: int | None = None) -> DataFrame:
    """Long form: one row per file, data line and header position.

    Columns ``file_id, publication, line_no, col_idx (1-based), header, value,
    rejected``.  A rejected line gives one row with NULL ``col_idx``, ``header`` and
    ``value``; a short line gives NULL values for its missing positions.
    """
    rejected = F.col("rejected")
    # A rejected line has one position without a header, so that lines are parsed once for both kinds of rows.
    positions = F.when(rejected, F.array(F.lit(None).cast("string"))).otherwise(F.col("header"))
    return (parse_rows(lines, header_rows_bound)
            .select("file_id", "publication", "line_no", "fields", "rejected", F.posexplode(positions).alias("pos", "header"))
            .select("file_id", "publication", "line_no", F.when(~rejected, F.col("pos") + 1).alias("col_idx"), "header",
                    F.when(~rejected, F.try_element_at("fields", F.col("pos") + 1)).alias("value"), "rejected"))


def column_blocks(lines: DataFrame, n_columns: int | None = None) -> DataFrame:
    """The accepted data lines as columns: one row per file, block of lines and header position.

    Columns ``file_id, block, col_idx (1-based), header, values``: the block's fields in line order, NULL where
    a line is short.  Jobs that ask for a fact about each column move and sort a few arrays instead of every field.
    ``n_columns`` keeps the leading positions only.
    """
    head = headers(lines).select("header", "file_id").hint("shuffle_hash")
    blocks = (data_lines(lines).groupBy("file_id", F.floor(F.col("line_no") / BLOCK_LINES).alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("found")))
    fields = F.filter(F.transform("found", lambda x: split_csv_line(x["line"])), lambda f: F.size(f) <= F.size("header"))
    leading = F.col("header") if n_columns is None else F.slice("header", 1, n_columns)
    columns = F.transform(leading, lambda name, at: F.struct(
        name.alias("header"), F.transform("rows", lambda f: F.try_element_at(f, at + 1)).alias("values")))
    return (join_small(blocks, head, "file_id", max_rows=HEADER_BROADCAST_ROWS)
            .select("file_id", "block", "header", computed_once(fields).alias("rows"))
            .select("file_id", "block", F.posexplode(columns).alias("pos", "c"))
            .select("file_id", "block", (F.col("pos") + 1).alias("col_idx"), "c.header", "c.values"))


def header_fields(lines: DataFrame) -> DataFrame:
    """``file_id, publication, col_idx, raw_header``: one row per header position."""
    # Short files lie together, so some tasks read most of the headers.  Cleaning names is spread over all tasks; with
    # their number given, adaptive execution does not merge these small but costly partitions.
    n_tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first = (lines.filter(F.col("line_no") == 1).select("file_id", "publication", "line_no", "line")
             .repartition(n_tasks, "file_id"))
    return (headers(first)
            .select("file_id", "publication", F.posexplode("header").alias("pos", "raw_header"))
            .select("file_id", "publication", (F.col("pos") + 1).alias("col_idx"), "raw_header"))
