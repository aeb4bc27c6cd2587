"""Join helpers that broadcast a side only behind a proven size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_rows(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (stops counting just past it)."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner", *,
               bound: int | None = None, max_rows: int = 100_000) -> DataFrame:
    """Join ``big`` to a side expected to be small.

    ``bound`` is an upper bound on the rows of ``small`` known from cheap metadata
    (for instance the row count of a manifest).  The small side is broadcast only
    when that bound, or a capped count of ``small`` itself, is within ``max_rows``;
    otherwise the join shuffles, and adaptive execution splits skewed partitions.
    """
    if bound is None:
        small_enough = bounded_rows(small, max_rows)
    else:
        small_enough = bound <= max_rows
    if small_enough:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def join_fixed(big: DataFrame, fixed: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join to a control table of fixed size (saved configs, rule tables): broadcast."""
    return big.join(F.broadcast(fixed), on, how)
