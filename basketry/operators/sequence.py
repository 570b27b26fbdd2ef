"""Skew-safe numbering of rows in time order within a key (for example, a customer).

A plain ``row_number().over(Window.partitionBy(customer).orderBy(time))`` sends every row of a
customer to one task.  One marketplace account or the shared "no e-mail" customer can hold a
large share of all rows, so that task would sort a large slice of the data alone.

Here each key is split into *buckets* that follow the sort order (for instance the calendar day
of the order time).  Rows are numbered inside (key, bucket); a small table with one row per
(key, bucket) gives the number of rows in the key's earlier buckets, which is added back with an
equi-join.  The result equals the plain window function exactly, but the largest task holds one
key's rows of one bucket instead of all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _surrogates(df: DataFrame, cols: Sequence[str], prefix: str):
    """Non-null stand-ins for possibly-null key columns, so plain equality joins them."""
    names, exprs = [], {}
    for i, c in enumerate(cols):
        dtype = df.schema[c].dataType.simpleString()
        if dtype == "string":
            filler = F.lit("")
        elif dtype == "boolean":
            filler = F.lit(False)
        elif dtype in ("date", "timestamp", "timestamp_ntz"):
            filler = F.lit("1970-01-01").cast(dtype)
        else:
            filler = F.lit(0).cast(dtype)
        exprs[f"{prefix}n{i}"] = F.col(c).isNull()
        exprs[f"{prefix}v{i}"] = F.coalesce(F.col(c), filler)
        names += [f"{prefix}n{i}", f"{prefix}v{i}"]
    return names, exprs


def number_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    position: str = "position",
    carry: Sequence[str] = (),
    materialize: bool = True,
) -> DataFrame:
    """Add ``position``: how many rows with the same ``keys`` come strictly before the row.

    ``order`` names the columns that order rows (ascending, nulls first); they must give a total
    order within each key.  ``bucket`` must never decrease along ``order`` (null buckets sort
    first).  For each column ``c`` in ``carry`` the value on the preceding row of the key is
    added as ``prev_<c>`` (null on the first row).

    The input feeds both the numbering and the per-bucket counts.  With ``materialize`` it is
    checkpointed once (to the shared checkpoint folder) so that an expensive lineage is not
    computed twice; pass False when the input is already a stored table.
    """
    key_cols, key_exprs = _surrogates(df, keys, "_k")
    x = df.withColumns(key_exprs).withColumn("_bkt", bucket)
    bkt_cols, bkt_exprs = _surrogates(x, ["_bkt"], "_b")
    x = x.withColumns(bkt_exprs).drop("_bkt")
    if materialize:
        x = x.checkpoint(eager=True)
    base = x
    part = key_cols + bkt_cols

    in_bucket = Window.partitionBy(*part).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    x = x.withColumn("_rn", F.row_number().over(in_bucket))
    for c in carry:
        x = x.withColumn(f"_lag_{c}", F.lag(c).over(in_bucket))

    aggs = [F.count(F.lit(1)).alias("_cnt")]
    if carry:
        # The bucket's last row (structs compare field by field, nulls lowest, like the order),
        # whose values pass to the first row of the next bucket.
        aggs.append(F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *carry)).alias("_last"))
    # Counted from the rows before numbering: a plain aggregation, combined map-side.
    per_bucket = base.groupBy(*part).agg(*aggs)
    across = Window.partitionBy(*key_cols).orderBy(F.col(bkt_cols[0]).desc(), F.col(bkt_cols[1]).asc())
    offsets = per_bucket.withColumn(
        "_off",
        F.coalesce(F.sum("_cnt").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    if carry:
        offsets = offsets.withColumn("_prev_last", F.lag("_last").over(across)).drop("_last")
    offsets = offsets.drop("_cnt")

    out = x.join(offsets, on=part, how="inner")
    out = out.withColumn(position, (F.col("_off") + F.col("_rn") - 1).cast("bigint"))
    for c in carry:
        out = out.withColumn(
            f"prev_{c}",
            F.when(F.col("_rn") == 1, F.col(f"_prev_last.{c}")).otherwise(F.col(f"_lag_{c}")),
        )
    drop = part + ["_rn", "_off"] + [f"_lag_{c}" for c in carry] + (["_prev_last"] if carry else [])
    return out.drop(*drop)
