"""Skew-safe ranks within large groups.

``rank()`` over a window partitioned by, say, (snapshot, market) sorts each market's customers in
a single task.  Here the values are first reduced to a histogram of distinct values per group
(combined map-side, so ties - however many - become one row).  The distinct values are split
into buckets that follow their order (a log-scale grid of about 1.6 % width), counted inside
each bucket with a window, and the counts of earlier buckets are added from a small
per-(group, bucket) table.  Each rank is then joined back to the rows by (group, value).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Buckets per unit of log(1 + |x|): 64 gives buckets about 1.6 % wide.
_BUCKETS_PER_LOG_UNIT = 64


def _log_bucket(x: Column) -> Column:
    """Non-decreasing in ``x``: a log-scale grid, symmetric around zero."""
    return (F.signum(x) * F.floor(F.log1p(F.abs(x)) * _BUCKETS_PER_LOG_UNIT)).cast("long")


def count_better_or_worse(
    df: DataFrame, group: Sequence[str], value: str, worse_is_greater: bool, out: str
) -> DataFrame:
    """Add ``out``: the number of rows of the same group with a strictly worse ``value``.

    Worse means greater when ``worse_is_greater``, else smaller.  Equals
    ``rank() - 1`` over the group ordered from worst to best.  ``group`` and ``value`` must not be
    null.
    """
    g = list(group)
    # sort key: rows with a smaller key are worse
    key = (-F.col(value) if worse_is_greater else F.col(value)).cast("double")
    hist = df.groupBy(*g, value).agg(F.count(F.lit(1)).alias("_c")).withColumn("_s", key)
    hist = hist.withColumn("_b", _log_bucket(F.col("_s")))
    in_bucket = Window.partitionBy(*g, "_b").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    local = hist.withColumn("_local", F.coalesce(F.sum("_c").over(in_bucket), F.lit(0)))
    totals = hist.groupBy(*g, "_b").agg(F.sum("_c").alias("_t"))
    across = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_t").over(across), F.lit(0))).drop("_t")
    ranks = local.join(offsets, [*g, "_b"]).select(*g, value, (F.col("_off") + F.col("_local")).alias(out))
    # One row per distinct value: adaptive execution broadcasts it when its measured size is
    # small (few distinct values) and shuffles both sides otherwise, splitting hot values.
    return df.join(ranks, [*g, value])
