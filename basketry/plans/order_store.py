"""Stored order tables that take each load of order lines in turn.

Rows are kept by hash bucket of their order; merging a load reads and replaces only the buckets
that hold its orders, all in one switch.  The first load decides how many buckets a table has, unless
its job does; every row keeps that number.  Merging takes each order's newest version, so a replayed
or late load changes nothing that is newer, and a load cut short is simply merged again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.current import current_orders
from basketry.operators.safe_write import dataset_exists, read_dataset, replace_partitions
from basketry.schemas import ORDER_LINE_COLUMNS

#: Rows of the first load that share a bucket, and the fewest buckets of a table.
BUCKET_ROWS = 1_000_000
LEAST_BUCKETS = 8

#: Cut-off on ``loaded_at`` between the first load and the following one in the sample jobs.
DEFAULT_CUTOFF = "2023-07-01 00:00:00"


def merge_load(
    load: DataFrame, location: str, merged: Callable[[DataFrame], DataFrame], buckets: int | None = None
) -> None:
    """Replace the buckets of the load's orders with ``merged(stored rows and load)``."""
    spark = load.sparkSession
    exists = dataset_exists(spark, location)
    known = read_dataset(spark, location).select("buckets").first() if exists else None
    n = known["buckets"] if known else buckets or max(LEAST_BUCKETS, load.count() // BUCKET_ROWS)
    bucket = F.pmod(F.xxhash64("market", "increment_id"), F.lit(n)).cast("int")
    touched = [r[0] for r in load.select(bucket).distinct().collect()]
    if not touched:
        return
    if exists:
        load = read_dataset(spark, location, touched).drop("bucket", "buckets").unionByName(load)
    rows = merged(load).withColumns({"bucket": bucket, "buckets": F.lit(n)})
    # a bucket's rows come together first, so that it is written to few files
    replace_partitions(rows.hint("rebalance", "bucket"), location, "bucket", touched)


def current_lines(lines: DataFrame) -> DataFrame:
    """Rows of each order's latest version, one per line (the state the upsert keeps)."""
    key = ("market", "increment_id", "updated_at", "item_id")
    # one shuffle by order serves both steps; an order has few rows
    latest = F.max("updated_at").over(Window.partitionBy("market", "increment_id"))
    keep = lines.withColumn("_latest", latest).where(F.col("updated_at") == F.col("_latest"))
    rows = keep.groupBy(*key).agg(F.max(F.struct(*[c for c in ORDER_LINE_COLUMNS if c not in key])).alias("r"))
    return rows.select(*[F.col(c) if c in key else F.col(f"r.{c}").alias(c) for c in ORDER_LINE_COLUMNS])


def upsert_current_orders(load: DataFrame, location: str, buckets: int | None = None) -> None:
    """Merge one load of order lines into the stored current versions."""
    merge_load(load.select(*ORDER_LINE_COLUMNS), location, current_lines, buckets)


def stored_current_orders(spark, location: str) -> DataFrame:
    return current_orders(read_dataset(spark, location))


def status_versions(lines: DataFrame) -> DataFrame:
    """One row per order version (market, increment_id, updated_at) with its state and status.

    They come from the version's row loaded last, which is kept along so that loads can be merged.
    """
    return (
        lines.groupBy("market", "increment_id", "updated_at")
        .agg(F.max(F.struct("loaded_at", "item_id", "state", "status")).alias("v"))
        .select("market", "increment_id", "updated_at", "v.state", "v.status", "v.loaded_at", "v.item_id")
    )


def merge_status_versions(load: DataFrame, location: str, buckets: int | None = None) -> None:
    """Merge one load of order lines into the stored order versions."""
    columns = ("market", "increment_id", "updated_at", "state", "status", "loaded_at", "item_id")
    merge_load(load.select(*columns), location, status_versions, buckets)


def in_two_loads(lines: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> tuple[DataFrame, DataFrame]:
    """Order lines loaded before the cut-off or at an unknown time, and those loaded since."""
    before = F.coalesce(F.col("loaded_at") < F.lit(cutoff).cast("timestamp_ntz"), F.lit(True))
    return lines.where(before), lines.where(~before)
