"""Current state of orders and order lines.

The backend re-sends an order whenever it changes: every line of the new version arrives again
with a later ``updated_at``.  Loads may repeat rows exactly and may arrive late.  These
operators reduce the loaded rows to the latest version, using only aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.columns import exact_sum, exact_sum_sql
from basketry.schemas import ORDER_LINE_COLUMNS

#: Order-level fields repeated on every line; the current order takes them from one row.
ORDER_HEADER_FIELDS = (
    "order_id",
    "created_at",
    "global_currency_code",
    "customer_email",
    "customer_id",
    "customer_is_guest",
    "discount_description",
    "state",
    "status",
    "coupon_code",
    "payment_method",
    "shipping_method",
    "shipping_description",
    "order_type",
    "discount_amount",
    "shipping_amount",
    "total_paid",
    "total_invoiced",
    "total_canceled",
    "total_due",
)

#: Columns of the current-orders table.
CURRENT_ORDER_COLUMNS = (
    "market",
    "increment_id",
    "order_id",
    "created_at",
    "updated_at",
    "customer_email",
    "customer_id",
    "customer_is_guest",
    "state",
    "status",
    "coupon_code",
    "total_paid",
    "total_invoiced",
    "total_canceled",
    "total_due",
    "n_lines",
    "lines_total",
)


def current_orders(lines: DataFrame, fields=ORDER_HEADER_FIELDS) -> DataFrame:
    """One row per (market, increment_id): the order's latest version.

    The latest version is the one with the greatest ``updated_at``.  Header fields come from its
    row with the greatest ``loaded_at`` and then ``item_id``; ``n_lines`` counts its distinct
    lines and ``lines_total`` adds each line's ``row_total`` once.  Besides the table's columns
    the result keeps the header ``fields`` asked for (by default all: discount, payment method,
    ...); asking only for the fields a report uses lets the scan read fewer columns.
    """
    fields = [f for f in ORDER_HEADER_FIELDS if f in set(fields)]
    hdr = F.struct("loaded_at", "item_id", *fields)
    # One shuffle by order serves all three steps.  An order has few rows, so no task gets many.
    used = dict.fromkeys(["market", "increment_id", "updated_at", "item_id", "row_total", "loaded_at", *fields])
    lines = lines.select(*used).repartition("market", "increment_id")
    # 1. distinct lines of each version
    per_line = lines.groupBy("market", "increment_id", "updated_at", "item_id").agg(
        F.max("row_total").alias("row_total"), F.max(hdr).alias("hdr")
    )
    # 2. one row per version
    per_version = per_line.groupBy("market", "increment_id", "updated_at").agg(
        F.count(F.lit(1)).alias("n_lines"),
        exact_sum("row_total").alias("lines_total"),
        F.max("hdr").alias("hdr"),
    )
    # 3. the latest version of each order
    per_order = per_version.groupBy("market", "increment_id").agg(
        F.max(F.struct("updated_at", "n_lines", "lines_total", "hdr")).alias("v")
    )
    return per_order.select(
        "market",
        "increment_id",
        *[F.col(f"v.hdr.{c}").alias(c) for c in fields],
        F.col("v.updated_at").alias("updated_at"),
        F.col("v.n_lines").cast("bigint").alias("n_lines"),
        F.col("v.lines_total").alias("lines_total"),
    )


def current_orders_table(lines: DataFrame) -> DataFrame:
    """The current-orders table in its published column order."""
    return current_orders(lines, CURRENT_ORDER_COLUMNS).select(*CURRENT_ORDER_COLUMNS)


def latest_order_lines(lines: DataFrame, fields=ORDER_LINE_COLUMNS) -> DataFrame:
    """One row per ``item_id``: its newest version, with the ``fields`` asked for.

    Newest means greatest ``updated_at``, then ``loaded_at``, then the remaining columns compared
    left to right with nulls lowest, which makes the choice deterministic.
    """
    columns = [c for c in ORDER_LINE_COLUMNS if c in {"item_id", "updated_at", "loaded_at", *fields}]
    rest = [c for c in columns if c not in ("item_id", "updated_at", "loaded_at")]
    best = F.max(F.struct("updated_at", "loaded_at", *rest)).alias("b")
    return lines.groupBy("item_id").agg(best).select(
        *[F.col("item_id") if c == "item_id" else F.col(f"b.{c}").alias(c) for c in columns]
    )


def distinct_order_lines(lines: DataFrame) -> DataFrame:
    """Exact repeats removed: one row per distinct row (all columns, nulls equal)."""
    return lines.dropDuplicates(list(lines.columns))


#: Current orders as SQL over ``order_lines`` (test oracle); defines the view ``co`` with every
#: header field.
CURRENT_ORDERS_CTE = f"""
co_v AS (
  SELECT market, increment_id, max(updated_at) AS updated_at FROM order_lines GROUP BY 1, 2
), co_lines AS (
  SELECT l.* FROM order_lines l
  JOIN co_v v ON l.market = v.market AND l.increment_id = v.increment_id AND l.updated_at = v.updated_at
), co_hdr AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY market, increment_id
                                 ORDER BY loaded_at DESC, item_id DESC) AS rn_
    FROM co_lines) WHERE rn_ = 1
), co_agg AS (
  SELECT market, increment_id, CAST(count(*) AS BIGINT) AS n_lines, {exact_sum_sql("row_total")} AS lines_total
  FROM (SELECT DISTINCT market, increment_id, item_id, row_total FROM co_lines) GROUP BY 1, 2
), co AS (
  SELECT h.market, h.increment_id, {", ".join("h." + c for c in ORDER_HEADER_FIELDS)},
         h.updated_at, a.n_lines, a.lines_total
  FROM co_hdr h JOIN co_agg a ON h.market = a.market AND h.increment_id = a.increment_id
)"""

CURRENT_ORDERS_SQL = f"WITH {CURRENT_ORDERS_CTE} SELECT {', '.join(CURRENT_ORDER_COLUMNS)} FROM co"

LATEST_ORDER_LINES_SQL = f"""
SELECT {", ".join(ORDER_LINE_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY updated_at DESC, loaded_at DESC,
    {", ".join(c + " DESC NULLS LAST" for c in ORDER_LINE_COLUMNS if c not in ("item_id", "updated_at", "loaded_at"))}) AS rn_
  FROM order_lines) WHERE rn_ = 1
"""

ORDER_LINES_DEDUP_SQL = f"SELECT DISTINCT {', '.join(ORDER_LINE_COLUMNS)} FROM order_lines"
