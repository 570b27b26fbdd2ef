"""Orders over time: their status at past dates, and orders that were open together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.current import CURRENT_ORDERS_CTE, current_orders
from basketry.operators.running import as_of_join, overlap_counts
from basketry.plans.order_lines import ORDER_STATUS_HISTORY_SQL, status_history
from basketry.plans.order_store import status_versions
from basketry.plans.rfm import snapshot_list
from basketry.sources.tables import read_table

#: States after which nothing more is delivered.
FINAL_STATES = ("complete", "closed", "canceled")


def status_at(history: DataFrame, dates: list) -> DataFrame:
    """The version of each order in force at the start of each of ``dates``, a short list.

    A version is in force from ``valid_from`` until its successor, so it knows by itself at which dates
    it is the one: no join is needed.
    """
    if not dates:
        return history.select(F.lit(None).cast("date").alias("snapshot_date"), "market", "increment_id", "state", "status", "valid_from").limit(0)

    def in_force(date):
        moment = date.cast("timestamp_ntz")
        return (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))

    return history.select(
        F.explode(F.filter(F.array(*[F.lit(d) for d in dates]), in_force)).alias("snapshot_date"),
        "market", "increment_id", "state", "status", "valid_from",
    )


def order_status_at_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order's state and status at each snapshot date."""
    versions = status_versions(read_table(spark, data_dir, "order_lines"))
    return status_at(status_history(versions), snapshot_list(read_table(spark, data_dir, "snapshot_dates")))


def last_change_at_next_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """What had become of a customer's latest orders elsewhere when they ordered again.

    For every current order: the latest status change among all the customer's orders up to the time it
    was placed.  It shows whether people order again before or after their last delivery is settled.
    """
    lines = read_table(spark, data_dir, "order_lines")
    owner = ("market", "customer_email")
    orders = current_orders(lines, ("customer_email", "created_at")).where("customer_email IS NOT NULL AND created_at IS NOT NULL")
    changes = status_versions(lines).join(orders.select("market", "increment_id", "customer_email"), ["market", "increment_id"])
    changes = changes.select(*owner, "updated_at", F.col("increment_id").alias("last_order"), "state", "status")
    known = as_of_join(orders.select(*owner, "increment_id", "created_at"), changes, owner, "created_at", "updated_at")
    return known.select(
        "market", "increment_id", "customer_email", "created_at",
        F.col("matched.last_order").alias("last_order"), F.col("matched.updated_at").alias("last_change"),
        F.col("matched.state").alias("last_state"), F.col("matched.status").alias("last_status"),
    )


def concurrent_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many other orders of the same customer were open at some moment when an order was."""
    # both sides are aggregated by order, after one shuffle by it
    lines = read_table(spark, data_dir, "order_lines")
    ended = status_versions(lines).where(F.col("state").isin(*FINAL_STATES))
    closed = ended.groupBy("market", "increment_id").agg(F.min("updated_at").alias("closed_at"))
    orders = current_orders(lines, ("customer_email", "created_at")).where("customer_email IS NOT NULL AND created_at IS NOT NULL")
    spans = orders.join(closed, ["market", "increment_id"], "left").select(
        "market", "increment_id", "customer_email", F.col("created_at").alias("opened_at"), "closed_at"
    )
    return overlap_counts(spans, ["market", "customer_email"], "opened_at", "closed_at").withColumnRenamed("n_overlapping", "n_concurrent")


ORDER_STATUS_AT_SNAPSHOTS_SQL = f"""
SELECT snapshot_date, market, increment_id, arg_max(state, valid_from) AS state, arg_max(status, valid_from) AS status,
       max(valid_from) AS valid_from
FROM ({ORDER_STATUS_HISTORY_SQL}) JOIN (SELECT DISTINCT snapshot_date FROM snapshot_dates) ON valid_from <= snapshot_date
GROUP BY 1, 2, 3"""

CONCURRENT_OPEN_ORDERS_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
o AS (
  SELECT co.market, co.increment_id, any_value(customer_email) AS customer_email, any_value(created_at) AS opened_at, min(valid_from) AS closed_at
  FROM co LEFT JOIN ({ORDER_STATUS_HISTORY_SQL}) h
    ON h.market = co.market AND h.increment_id = co.increment_id AND h.state IN {FINAL_STATES}
  WHERE customer_email IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2)
SELECT a.market, a.increment_id, a.customer_email, a.opened_at, a.closed_at, CAST(count(b.market) AS BIGINT) AS n_concurrent
FROM o a LEFT JOIN o b ON a.market = b.market AND a.customer_email = b.customer_email AND a.increment_id != b.increment_id
  AND coalesce(b.closed_at > a.opened_at, true) AND coalesce(a.closed_at > b.opened_at, true)
  AND coalesce(a.closed_at > a.opened_at, true) AND coalesce(b.closed_at > b.opened_at, true)
GROUP BY 1, 2, 3, 4, 5"""

LAST_CHANGE_AT_NEXT_ORDER_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
o AS (SELECT * FROM co WHERE customer_email IS NOT NULL AND created_at IS NOT NULL),
c AS (SELECT o.market, o.customer_email, h.* EXCLUDE (market) FROM o JOIN ({ORDER_STATUS_HISTORY_SQL}) h
      ON h.market = o.market AND h.increment_id = o.increment_id)
SELECT o.market, o.increment_id, o.customer_email, o.created_at, c.increment_id AS last_order, c.valid_from AS last_change,
       c.state AS last_state, c.status AS last_status
FROM o LEFT JOIN c ON c.market = o.market AND c.customer_email = o.customer_email AND c.valid_from <= o.created_at
QUALIFY row_number() OVER (PARTITION BY o.market, o.increment_id ORDER BY c.valid_from DESC NULLS LAST, c.increment_id DESC) = 1"""
