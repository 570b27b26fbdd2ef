"""Customer-level views of the current orders: lifetime summary, order history and the
repeat-purchase, conversion and cohort reports built on it.

A customer is (market, customer_email) exactly as stored; orders without an e-mail belong to
no customer here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.functions.columns import MICRO, days_between, exact_sum, exact_sum_sql, is_unregistered, micro_units, month_start
from basketry.operators.current import CURRENT_ORDERS_CTE, current_orders
from basketry.operators.sequence import number_in_order
from basketry.sources.tables import read_table


def _orders(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return current_orders(read_table(spark, data_dir, "order_lines"), ("customer_email", "created_at", *fields))


def lifetime_summary(orders: DataFrame) -> DataFrame:
    return (
        orders.where(F.col("customer_email").isNotNull())
        .groupBy("market", "customer_email")
        .agg(
            F.min("created_at").alias("first_order_at"),
            F.max("created_at").alias("last_order_at"),
            F.count(F.lit(1)).alias("n_orders"),
            F.count_if(F.col("state") == "canceled").alias("n_canceled"),
            F.coalesce(exact_sum("total_paid"), F.lit(0.0)).alias("total_paid"),
        )
    )


def customer_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last order, number of orders, cancellations and amount paid per customer."""
    return lifetime_summary(_orders(spark, data_dir, "state", "total_paid"))


CUSTOMER_LIFETIME_SUMMARY_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT market, customer_email, min(created_at) AS first_order_at, max(created_at) AS last_order_at,
       CAST(count(*) AS BIGINT) AS n_orders,
       CAST(count(*) FILTER (WHERE state = 'canceled') AS BIGINT) AS n_canceled,
       coalesce({exact_sum_sql("total_paid")}, 0.0) AS total_paid
FROM co WHERE customer_email IS NOT NULL GROUP BY 1, 2
"""


def order_history(orders: DataFrame) -> DataFrame:
    """Each customer's orders numbered in time, with the gap to the previous order.

    Orders are ordered by ``created_at`` then ``increment_id``.  Numbering is split by order day
    so that a customer with a very large history is spread over many tasks.
    """
    base = orders.where(F.col("customer_email").isNotNull() & F.col("created_at").isNotNull()).select(
        "market", "increment_id", "customer_email", "created_at"
    )
    numbered = number_in_order(
        base,
        keys=["market", "customer_email"],
        order=["created_at", "increment_id"],
        bucket=F.to_date("created_at"),
        position="_pos",
        carry=["increment_id", "created_at"],
    )
    return numbered.select(
        "market",
        "increment_id",
        "customer_email",
        "created_at",
        (F.col("_pos") + 1).alias("order_seq"),
        F.col("prev_increment_id"),
        days_between("created_at", "prev_created_at").alias("days_since_prev"),
    )


def customer_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's orders numbered from 1 in time, with the previous order and the gap."""
    return order_history(_orders(spark, data_dir))


HISTORY_CTE = f"""{CURRENT_ORDERS_CTE}, hist AS (
  SELECT market, increment_id, customer_email, created_at,
         CAST(row_number() OVER w AS BIGINT) AS order_seq,
         lag(increment_id) OVER w AS prev_increment_id,
         (epoch_us(created_at) - epoch_us(lag(created_at) OVER w)) / 86400e6 AS days_since_prev
  FROM co WHERE customer_email IS NOT NULL AND created_at IS NOT NULL
  WINDOW w AS (PARTITION BY market, customer_email ORDER BY created_at, increment_id)
)"""

CUSTOMER_ORDER_HISTORY_SQL = f"WITH {HISTORY_CTE} SELECT * FROM hist"


def interorder_gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market: how many days customers wait between consecutive orders."""
    gaps = order_history(_orders(spark, data_dir)).where(F.col("days_since_prev").isNotNull())
    per_customer = gaps.groupBy("market", "customer_email").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(micro_units(F.col("days_since_prev") * 86400.0).cast("decimal(19,0)")).alias("s"),
        F.max("days_since_prev").alias("mx"),
        F.count_if(F.col("days_since_prev") <= 30).alias("w30"),
    )
    return per_customer.groupBy("market").agg(
        F.sum("n").cast("bigint").alias("n_gaps"),
        (F.sum("s").cast("double") / F.sum("n") / (86400.0 * MICRO)).alias("mean_gap_days"),
        F.max("mx").alias("max_gap_days"),
        (F.sum("w30") / F.sum("n")).alias("share_within_30d"),
        F.count(F.lit(1)).alias("n_repeat_customers"),
    )


INTERORDER_GAP_STATS_SQL = f"""
WITH {HISTORY_CTE}
SELECT market, CAST(count(*) AS BIGINT) AS n_gaps,
       sum(CAST(round(days_since_prev * 86400.0 * CAST(1000000 AS DOUBLE)) AS BIGINT)) / count(*) / CAST(86400000000 AS DOUBLE) AS mean_gap_days,
       max(days_since_prev) AS max_gap_days,
       count(*) FILTER (WHERE days_since_prev <= 30) / count(*) AS share_within_30d,
       CAST(count(DISTINCT customer_email) AS BIGINT) AS n_repeat_customers
FROM hist WHERE days_since_prev IS NOT NULL GROUP BY 1
"""


def guest_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market: customers whose first order was a guest order and who later ordered registered."""
    orders = _orders(spark, data_dir, "customer_is_guest").where(
        F.col("customer_email").isNotNull() & F.col("created_at").isNotNull()
    )
    per_customer = orders.groupBy("market", "customer_email").agg(
        F.min_by(is_unregistered("customer_is_guest"), F.struct("created_at", "increment_id")).alias("first_guest"),
        F.max(~is_unregistered("customer_is_guest")).alias("any_registered"),
    )
    first_guest = F.col("first_guest")
    agg = per_customer.groupBy("market").agg(
        F.count_if(first_guest).alias("n_first_guest"),
        F.count_if(first_guest & F.col("any_registered")).alias("n_converted"),
    )
    return agg.withColumn(
        "conversion_rate",
        F.when(F.col("n_first_guest") > 0, F.col("n_converted") / F.col("n_first_guest")),
    )


GUEST_CONVERSION_SQL = f"""
WITH {HISTORY_CTE}, h AS (
  SELECT hist.market, hist.customer_email, hist.order_seq,
         (co.customer_is_guest IS NULL OR co.customer_is_guest = 1) AS unreg
  FROM hist JOIN co ON hist.market = co.market AND hist.increment_id = co.increment_id
), c AS (
  SELECT market, customer_email,
         bool_or(unreg AND order_seq = 1) AS first_guest,
         bool_or(NOT unreg AND order_seq > 1) AS later_reg
  FROM h GROUP BY 1, 2
)
SELECT market, CAST(count(*) FILTER (WHERE first_guest) AS BIGINT) AS n_first_guest,
       CAST(count(*) FILTER (WHERE first_guest AND later_reg) AS BIGINT) AS n_converted,
       CASE WHEN count(*) FILTER (WHERE first_guest) > 0
            THEN count(*) FILTER (WHERE first_guest AND later_reg) / count(*) FILTER (WHERE first_guest)
       END AS conversion_rate
FROM c GROUP BY 1
"""


def new_vs_returning_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market and month: customers' first orders versus repeat orders."""
    hist = order_history(_orders(spark, data_dir))
    return (
        hist.groupBy("market", month_start("created_at").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_orders"), F.count_if(F.col("order_seq") == 1).alias("n_first_orders"))
        .withColumn("n_repeat_orders", F.col("n_orders") - F.col("n_first_orders"))
    )


NEW_VS_RETURNING_ORDERS_SQL = f"""
WITH {HISTORY_CTE}
SELECT market, CAST(date_trunc('month', created_at) AS DATE) AS month, CAST(count(*) AS BIGINT) AS n_orders,
       CAST(count(*) FILTER (WHERE order_seq = 1) AS BIGINT) AS n_first_orders,
       CAST(count(*) FILTER (WHERE order_seq > 1) AS BIGINT) AS n_repeat_orders
FROM hist GROUP BY 1, 2
"""


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cohorts by first order month and the share ordering again in each later month."""
    orders = _orders(spark, data_dir).where(
        F.col("customer_email").isNotNull() & F.col("created_at").isNotNull()
    )
    active = orders.select("market", "customer_email", month_start("created_at").alias("month")).distinct()
    cohort = active.groupBy("market", "customer_email").agg(F.min("month").alias("cohort_month"))
    joined = active.join(cohort, ["market", "customer_email"])
    counts = joined.groupBy(
        "market",
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("month_offset"),
    ).agg(F.count(F.lit(1)).alias("n_active"))
    sizes = cohort.groupBy("market", "cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, ["market", "cohort_month"]).select(
        "market",
        "cohort_month",
        "month_offset",
        "n_active",
        "cohort_size",
        (F.col("n_active") / F.col("cohort_size")).alias("retention"),
    )


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH {HISTORY_CTE}, c AS (
  SELECT market, customer_email, CAST(date_trunc('month', created_at) AS DATE) AS cohort_month
  FROM hist WHERE order_seq = 1
), a AS (
  SELECT DISTINCT market, customer_email, CAST(date_trunc('month', created_at) AS DATE) AS month FROM hist
), s AS (SELECT market, cohort_month, count(*) AS cohort_size FROM c GROUP BY 1, 2)
SELECT a.market, c.cohort_month, CAST(datediff('month', c.cohort_month, a.month) AS INTEGER) AS month_offset,
       CAST(count(*) AS BIGINT) AS n_active, CAST(any_value(s.cohort_size) AS BIGINT) AS cohort_size,
       count(*) / any_value(s.cohort_size) AS retention
FROM a JOIN c ON a.market = c.market AND a.customer_email = c.customer_email
JOIN s ON s.market = c.market AND s.cohort_month = c.cohort_month
GROUP BY 1, 2, 3
"""


def top_customers_per_market(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest amount paid in each market."""
    summary = lifetime_summary(_orders(spark, data_dir, "state", "total_paid"))
    w = Window.partitionBy("market").orderBy(F.col("total_paid").desc(), F.col("customer_email").asc())
    # row_number() <= k lets Spark keep only k rows per market in each task before shuffling.
    return (
        summary.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("market", "rank", "customer_email", "total_paid", "n_orders")
    )


TOP_CUSTOMERS_PER_MARKET_SQL = f"""
SELECT market, CAST(rank AS INTEGER) AS rank, customer_email, total_paid, n_orders FROM (
  SELECT *, row_number() OVER (PARTITION BY market ORDER BY total_paid DESC, customer_email) AS rank
  FROM ({CUSTOMER_LIFETIME_SUMMARY_SQL})) WHERE rank <= 10
"""
