"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of shuffled documents and every document gets a virtual finish
time: the words its source has sent once it is through, divided by the source's target.
At virtual time 1 each source has sent its target, and all of them together the budget, so
sorting by finish time interleaves the sources in their wanted proportions at every point,
and cutting at time 1 truncates the mix at its total budget.

Running sums over a source would put a large source into one task.  They are taken in two
levels instead: sums of hash buckets, then a running sum inside each bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Buckets of shuffled documents in each source; one task sums a few of them at a time.
BUCKETS = 4096
WEIGHTS = (5.0, 2.0, 1.0)


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, budget_share: float = 1.5, most_repeats: int = 2) -> DataFrame:
    """Add ``target`` to a table of one row per source with ``source`` and ``source_size``.

    Sources in code-point order, null last, take the weights in turn and share
    budget_share times all words.  No target exceeds most_repeats times its source; what
    is cut off goes to the other sources by weight.  The shared level is the largest of
    the levels that result when the sources that fill up first are set aside one by one.
    """
    ranked = sizes.withColumn("_rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    turn = F.pmod(F.col("_rank") - 1, F.lit(len(weights))) + 1
    most = F.col("source_size") * float(most_repeats)
    weighed = ranked.select("source", "source_size", F.element_at(F.array(*map(F.lit, weights)), turn).alias("_weight"),
                            most.alias("_most"), "_rank")
    all_rows = Window.orderBy("_full", "_rank").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy("_full", "_rank").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(all_rows) * budget_share - F.coalesce(F.sum("_most").over(before), F.lit(0.0))
    open_weight = F.sum("_weight").over(all_rows) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    levels = weighed.withColumn("_full", F.col("_most") / F.col("_weight")).withColumn("_level", left / open_weight)
    level = F.max("_level").over(all_rows)
    return levels.select("source", "source_size", F.least("_most", level * F.col("_weight")).alias("target"))


def mix_sources(documents: DataFrame, weights=WEIGHTS, budget_share: float = 1.5, most_repeats: int = 2,
                seed: int = 0, buckets: int = BUCKETS) -> DataFrame:
    """One row per document with how often the mix takes it.

    documents: columns doc_id, text and source; others are ignored.  Returns doc_id,
    ``doc_key`` (a hash of doc_id, source and text), source, size, source_size, target,
    copies and first_finish (virtual time at which the first copy is through).  A document
    is taken in a round if its middle lies before the cut, which keeps each source within half
    a document of its target.  The shuffle is a hash of the document and the seed, so
    reruns agree; repeated rows are documents of their own.  Null and empty texts have size 0.
    """
    sized = documents.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"),
        F.xxhash64("doc_id", "source", "text").alias("doc_key"))
    shuffled = sized.withColumn("_order", F.xxhash64("doc_key", F.lit(seed)))
    shuffled = shuffled.withColumn("_bucket", F.pmod(F.col("_order"), F.lit(buckets)).cast("int"))
    sums = shuffled.groupBy("source", "_bucket").agg(F.sum("size").alias("_sum"))
    targets = source_targets(sums.groupBy("source").agg(F.sum("_sum").alias("source_size")),
                             weights, budget_share, most_repeats)
    earlier = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("source", "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    starts = _null_safe_join(starts, targets, ["source"])
    placed = _null_safe_join(shuffled, starts, ["source", "_bucket"])
    inside = (Window.partitionBy("source", "_bucket").orderBy("_order", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = placed.withColumn("_end", F.col("_start") + F.sum("size").over(inside))
    copies = sum(((F.col("_end") + F.col("source_size") * n - F.col("size") / 2 <= F.col("target")).cast("int")
                  for n in range(most_repeats)), F.lit(0))
    finish = F.when(F.col("target") > 0, F.col("_end") / F.col("target")).otherwise(0.0)
    return placed.select("doc_id", "doc_key", "source", "size", "source_size", "target",
                         copies.alias("copies"), finish.alias("first_finish"))


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The documents of a mix with all their columns, sorted by virtual finish time.

    A document that is taken n times occurs n times, each copy at its own time.  Of rows that
    agree in doc_id, source and text, one stands for all of them.  options: those of mix_sources.
    """
    mix = mix_sources(documents, **options).where("copies > 0")
    share = F.col("source_size") / F.when(F.col("target") > 0, F.col("target")).otherwise(1.0)
    times = mix.select(F.col("doc_key").alias("_key"), F.explode(F.transform(
        F.sequence(F.lit(0), F.col("copies") - 1), lambda n: F.col("first_finish") + n * share)).alias("_finish"))
    unique = documents.withColumn("_key", F.xxhash64("doc_id", "source", "text")).dropDuplicates(["_key"])
    return unique.join(times, "_key").orderBy("_finish", "_key").drop("_finish", "_key")


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join in which null keys match; the right side's keys are dropped."""
    right = right.withColumnsRenamed({k: f"_r_{k}" for k in keys})
    on = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    return left.join(right, on).drop(*[f"_r_{k}" for k in keys])
