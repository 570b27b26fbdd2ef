"""Market reports over the current orders (one row per order, latest version).

Every report is a grouped aggregation that Spark combines map-side before shuffling, so the
shuffled data is one partial row per group and task, whatever the input size.  Amounts are
summed in the currency they are stored in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.functions.columns import (
    MICRO,
    email_norm,
    exact_avg,
    exact_avg_sql,
    exact_sum,
    exact_sum_sql,
    is_junk_label,
    is_unregistered,
    micro_units,
    month_start,
)
from basketry.operators.current import CURRENT_ORDERS_CTE, current_orders, current_orders_table
from basketry.operators.dimensions import checked_broadcast
from basketry.operators.safe_write import read_dataset
from basketry.plans.order_store import in_two_loads, upsert_current_orders
from basketry.session import dataset_home
from basketry.sources.tables import read_table

#: Last day covered by the revenue calendars unless the caller passes another.
DEFAULT_CALENDAR_END = dt.date(2023, 12, 31)

#: Payment methods reported in their own column; all others are counted as ``n_other``.
PAYMENT_METHODS = (
    "cashondelivery",
    "banktransfer",
    "card_gateway",
    "paypal_express",
    "wallet_pay",
    "checkmo",
    "instalments",
)


def _orders(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Current orders with the header ``fields`` a report uses (fewer columns scanned)."""
    return current_orders(read_table(spark, data_dir, "order_lines"), fields)


def _dated(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    orders = _orders(spark, data_dir, "created_at", *fields).where(F.col("created_at").isNotNull())
    return orders.withColumn("month", month_start("created_at"))


def current_orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored current-orders table after merging the order lines in two loads."""
    location = dataset_home(spark, data_dir, "current_orders")
    for load in in_two_loads(read_table(spark, data_dir, "order_lines")):
        upsert_current_orders(load, location)
    return current_orders_table(read_dataset(spark, location))


def guest_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market and month: orders from unregistered (guest) customers and their share."""
    return (
        _dated(spark, data_dir, "customer_is_guest")
        .groupBy("market", "month")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.count_if(is_unregistered("customer_is_guest")).alias("n_unregistered"),
        )
        .withColumn("unregistered_share", F.col("n_unregistered") / F.col("n_orders"))
    )


def cancellation_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market and month: cancelled orders, their share and the cancelled amount."""
    canceled = F.col("state") == "canceled"
    return (
        _dated(spark, data_dir, "state", "total_canceled")
        .groupBy("market", "month")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.count_if(canceled).alias("n_canceled"),
            F.coalesce(exact_sum(F.when(canceled, F.col("total_canceled"))), F.lit(0.0)).alias("canceled_amount"),
        )
        .select(
            "market",
            "month",
            "n_orders",
            "n_canceled",
            (F.col("n_canceled") / F.col("n_orders")).alias("cancel_rate"),
            "canceled_amount",
        )
    )


def average_order_value_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market and month: average amount paid, lines per order and line total per order."""
    return (
        _dated(spark, data_dir, "total_paid")
        .groupBy("market", "month")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            exact_avg("total_paid").alias("avg_paid"),
            F.avg("n_lines").alias("avg_lines"),
            exact_avg("lines_total").alias("avg_lines_total"),
        )
    )


def discount_usage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market and month: orders with a real discount label and their mean discount."""
    real = F.col("discount_description").isNotNull() & ~is_junk_label("discount_description")
    return (
        _dated(spark, data_dir, "discount_description", "discount_amount")
        .groupBy("market", "month")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.count_if(real).alias("n_discounted"),
            exact_avg(F.when(real, F.col("discount_amount"))).alias("avg_discount"),
        )
    )


def hourly_order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders by weekday (1 = Monday) and hour of the day, per market, in stored local time."""
    orders = _orders(spark, data_dir, "created_at").where(F.col("created_at").isNotNull())
    weekday = ((F.dayofweek("created_at") + 5) % 7 + 1).alias("weekday")
    return orders.groupBy("market", weekday, F.hour("created_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_orders")
    )


def monthly_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly orders and revenue per market, with market subtotals and a grand total."""
    agg = (
        _dated(spark, data_dir, "total_paid")
        .rollup("market", "month")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.coalesce(exact_sum("total_paid"), F.lit(0.0)).alias("revenue"),
            F.grouping_id().alias("gid"),
        )
    )
    level = F.when(F.col("gid") == 0, "month").when(F.col("gid") == 1, "market").otherwise("all")
    return agg.select(level.alias("level"), "market", "month", "n_orders", "revenue")


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per payment method, one column per known method, per market."""
    pm = F.col("payment_method")
    known = pm.isin(*PAYMENT_METHODS)
    return _orders(spark, data_dir, "payment_method").groupBy("market").agg(
        *[F.count_if(pm == m).alias(m) for m in PAYMENT_METHODS],
        F.count_if(~F.coalesce(known, F.lit(False))).alias("n_other"),
        F.count(F.lit(1)).alias("n_orders"),
    )


def order_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders by status within each market, with each status's share."""
    counts = _orders(spark, data_dir, "status").groupBy("market", "status").agg(F.count(F.lit(1)).alias("n_orders"))
    total = F.sum("n_orders").over(Window.partitionBy("market"))
    return counts.withColumn("share", F.col("n_orders") / total)


def coupon_usage(orders: DataFrame) -> DataFrame:
    raw = F.col("coupon_code")
    coupon = F.upper(F.regexp_replace(raw, r"^\s+|\s+$", ""))
    usable = raw.isNotNull() & (coupon != "") & ~is_junk_label(raw)
    return (
        orders.where(usable)
        .groupBy("market", coupon.alias("coupon"))
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.count_distinct("customer_email").alias("n_customers"),
            F.coalesce(exact_sum("total_paid"), F.lit(0.0)).alias("revenue"),
        )
    )


def coupon_usage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market and coupon (trimmed, upper-cased; placeholder labels ignored): orders,
    distinct customers and amount paid."""
    return coupon_usage(_orders(spark, data_dir, "coupon_code", "customer_email", "total_paid"))


def top_coupons_per_market(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most used coupons of each market."""
    w = Window.partitionBy("market").orderBy(F.col("n_orders").desc(), F.col("coupon").asc())
    return (
        coupon_usage(_orders(spark, data_dir, "coupon_code", "customer_email", "total_paid"))
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("market", "rank", "coupon", "n_orders")
    )


def _calendar_days(markets: DataFrame, end: dt.date) -> DataFrame:
    """One row per market and day from the market's calendar start to ``end``."""
    days = F.sequence(F.col("calendar_start"), F.lit(end))
    return markets.where(F.col("calendar_start") <= F.lit(end)).select(
        "market", F.explode(days).alias("day")
    )


def daily_revenue(spark: SparkSession, data_dir: str, end: dt.date = DEFAULT_CALENDAR_END) -> DataFrame:
    markets = read_table(spark, data_dir, "markets").select("market", "calendar_start")
    spine = _calendar_days(markets, end)
    per_day = (
        _orders(spark, data_dir, "created_at", "total_paid")
        .where(F.col("created_at").isNotNull())
        .groupBy("market", F.to_date("created_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), exact_sum("total_paid").alias("rev"))
    )
    # The spine has one row per market and day, so it stays small next to the orders.
    return spine.join(per_day, ["market", "day"], "left").select(
        "market",
        "day",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_orders"),
        F.coalesce(F.col("rev"), F.lit(0.0)).alias("revenue"),
    )


def daily_market_revenue_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily orders and revenue per market on a complete calendar (zero rows included)."""
    return daily_revenue(spark, data_dir)


def rolling_30d_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each market's orders and revenue over the trailing 30 days, for every calendar day."""
    daily = daily_revenue(spark, data_dir)
    # The calendar has every day, so 30 days back is 29 rows back; one market's calendar is
    # a few thousand rows at most, whatever the order volume.
    w = Window.partitionBy("market").orderBy("day").rowsBetween(-29, 0)
    return daily.select(
        "market",
        "day",
        (F.sum(micro_units("revenue")).over(w) / float(MICRO)).alias("revenue_30d"),
        F.sum("n_orders").over(w).cast("bigint").alias("orders_30d"),
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customer e-mails per market and month, estimated with HyperLogLog++ (1 % rsd)."""
    lines = read_table(spark, data_dir, "order_lines").where(
        F.col("customer_email").isNotNull() & F.col("created_at").isNotNull()
    )
    return lines.groupBy("market", month_start("created_at").alias("month")).agg(
        F.approx_count_distinct("customer_email", rsd=0.01).cast("double").alias("approx_customers")
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of the amount paid per current order, per market.

    ``percentile_approx`` keeps a bounded summary per group; accuracy 10 000 means a rank error
    of at most 1/10 000 of the group size, and every returned value is an input value.
    """
    orders = _orders(spark, data_dir, "total_paid").where(F.col("total_paid").isNotNull())
    q = F.percentile_approx("total_paid", [0.5, 0.9, 0.99], 10000)
    return (
        orders.groupBy("market")
        .agg(F.count(F.lit(1)).alias("n_orders"), q.alias("q"))
        .select("market", "n_orders", *[F.col("q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
    )


def approx_sku_heavy_hitters(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of a market's order lines (repeats included).

    Counts are exact: the per-(market, sku) aggregation combines map-side, so each task keeps one
    counter per product it sees and spills when that does not fit; the market totals are a
    five-row aggregate joined back by broadcast.
    """
    lines = read_table(spark, data_dir, "order_lines").select("market", "sku")
    totals = lines.groupBy("market").agg(F.count(F.lit(1)).alias("n"))
    per_sku = lines.where(F.col("sku").isNotNull()).groupBy("market", "sku").agg(
        F.count(F.lit(1)).alias("est_lines")
    )
    return (
        per_sku.join(checked_broadcast(totals), "market")
        .where(F.col("est_lines") >= F.lit(share) * F.col("n"))
        .select("market", "sku", "est_lines")
    )


def email_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mails that differ only in case or surrounding spaces, with the spellings seen."""
    lines = read_table(spark, data_dir, "order_lines").where(F.col("customer_email").isNotNull())
    spellings = lines.groupBy("market", "customer_email").agg(F.count(F.lit(1)).alias("n"))
    grouped = spellings.groupBy("market", email_norm("customer_email").alias("email_norm")).agg(
        F.array_sort(F.collect_list("customer_email")).alias("variants"),
        F.sum("n").alias("n_rows"),
    )
    return grouped.where(F.size("variants") >= 2)


# ---- SQL statements of the reports (test oracles over the same tables) -------------------

_CO = f"WITH {CURRENT_ORDERS_CTE}"
_MONTH = "CAST(date_trunc('month', created_at) AS DATE)"
_UNREG = "(customer_is_guest IS NULL OR customer_is_guest = 1)"
_JUNK = "({c} LIKE '%Default Stock%' OR {c} LIKE '%shipping_assignments%')"
_REV = exact_sum_sql("total_paid")

GUEST_SHARE_BY_MONTH_SQL = f"""{_CO}
SELECT market, {_MONTH} AS month, CAST(count(*) AS BIGINT) AS n_orders,
       CAST(count(*) FILTER (WHERE {_UNREG}) AS BIGINT) AS n_unregistered,
       count(*) FILTER (WHERE {_UNREG}) / count(*) AS unregistered_share
FROM co WHERE created_at IS NOT NULL GROUP BY 1, 2"""

CANCELLATION_RATE_BY_MONTH_SQL = f"""{_CO}
SELECT market, {_MONTH} AS month, CAST(count(*) AS BIGINT) AS n_orders,
       CAST(count(*) FILTER (WHERE state = 'canceled') AS BIGINT) AS n_canceled,
       count(*) FILTER (WHERE state = 'canceled') / count(*) AS cancel_rate,
       coalesce({exact_sum_sql("CASE WHEN state = 'canceled' THEN total_canceled END")}, 0.0) AS canceled_amount
FROM co WHERE created_at IS NOT NULL GROUP BY 1, 2"""

AVERAGE_ORDER_VALUE_BY_MONTH_SQL = f"""{_CO}
SELECT market, {_MONTH} AS month, CAST(count(*) AS BIGINT) AS n_orders, {exact_avg_sql("total_paid")} AS avg_paid,
       avg(n_lines) AS avg_lines, {exact_avg_sql("lines_total")} AS avg_lines_total
FROM co WHERE created_at IS NOT NULL GROUP BY 1, 2"""

DISCOUNT_USAGE_BY_MONTH_SQL = f"""{_CO}
SELECT market, {_MONTH} AS month, CAST(count(*) AS BIGINT) AS n_orders,
       CAST(count(*) FILTER (WHERE discount_description IS NOT NULL
            AND NOT {_JUNK.format(c="discount_description")}) AS BIGINT) AS n_discounted,
       {exact_avg_sql("CASE WHEN discount_description IS NOT NULL AND NOT " + _JUNK.format(c="discount_description") + " THEN discount_amount END")} AS avg_discount
FROM co WHERE created_at IS NOT NULL GROUP BY 1, 2"""

HOURLY_ORDER_PROFILE_SQL = f"""{_CO}
SELECT market, CAST(isodow(created_at) AS INTEGER) AS weekday, CAST(hour(created_at) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS n_orders
FROM co WHERE created_at IS NOT NULL GROUP BY 1, 2, 3"""

MONTHLY_REVENUE_ROLLUP_SQL = f"""{_CO}, d AS (SELECT market, {_MONTH} AS month, total_paid FROM co WHERE created_at IS NOT NULL)
SELECT 'month' AS level, market, month, CAST(count(*) AS BIGINT) AS n_orders, coalesce({_REV}, 0.0) AS revenue FROM d GROUP BY 2, 3
UNION ALL SELECT 'market', market, NULL, CAST(count(*) AS BIGINT), coalesce({_REV}, 0.0) FROM d GROUP BY 2
UNION ALL SELECT 'all', NULL, NULL, CAST(count(*) AS BIGINT), coalesce({_REV}, 0.0) FROM d"""

PAYMENT_METHOD_MIX_SQL = f"""{_CO}
SELECT market, {", ".join(f"CAST(count(*) FILTER (WHERE payment_method = '{m}') AS BIGINT) AS {m}" for m in PAYMENT_METHODS)},
       CAST(count(*) FILTER (WHERE payment_method IS NULL OR payment_method NOT IN ({", ".join(f"'{m}'" for m in PAYMENT_METHODS)})) AS BIGINT) AS n_other,
       CAST(count(*) AS BIGINT) AS n_orders
FROM co GROUP BY 1"""

ORDER_STATUS_MIX_SQL = f"""{_CO}
SELECT market, status, CAST(count(*) AS BIGINT) AS n_orders,
       count(*) / sum(count(*)) OVER (PARTITION BY market) AS share
FROM co GROUP BY 1, 2"""

COUPON_USAGE_SUMMARY_SQL = f"""{_CO}
SELECT market, upper(trim(coupon_code)) AS coupon, CAST(count(*) AS BIGINT) AS n_orders,
       CAST(count(DISTINCT customer_email) AS BIGINT) AS n_customers, coalesce({_REV}, 0.0) AS revenue
FROM co WHERE coupon_code IS NOT NULL AND trim(coupon_code) <> '' AND NOT {_JUNK.format(c="coupon_code")}
GROUP BY 1, 2"""

TOP_COUPONS_PER_MARKET_SQL = f"""
SELECT market, CAST(rank AS INTEGER) AS rank, coupon, n_orders FROM (
  SELECT *, row_number() OVER (PARTITION BY market ORDER BY n_orders DESC, coupon) AS rank
  FROM ({COUPON_USAGE_SUMMARY_SQL})) WHERE rank <= 5"""

DAILY_MARKET_REVENUE_CALENDAR_SQL = f"""{_CO},
spine AS (SELECT market, CAST(unnest(generate_series(calendar_start, DATE '2023-12-31', INTERVAL 1 DAY)) AS DATE) AS day FROM markets),
d AS (SELECT market, CAST(created_at AS DATE) AS day, count(*) AS n, {_REV} AS rev FROM co WHERE created_at IS NOT NULL GROUP BY 1, 2)
SELECT s.market, s.day, CAST(coalesce(d.n, 0) AS BIGINT) AS n_orders, coalesce(d.rev, 0.0) AS revenue
FROM spine s LEFT JOIN d ON s.market = d.market AND s.day = d.day"""

ROLLING_30D_REVENUE_SQL = f"""
SELECT market, day, sum(CAST(round(revenue * CAST(1000000 AS DOUBLE)) AS BIGINT)) OVER w / CAST(1000000 AS DOUBLE) AS revenue_30d,
       CAST(sum(n_orders) OVER w AS BIGINT) AS orders_30d
FROM ({DAILY_MARKET_REVENUE_CALENDAR_SQL}) WINDOW w AS (PARTITION BY market ORDER BY day ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)"""

APPROX_SKU_HEAVY_HITTERS_SQL = """
WITH t AS (SELECT market, count(*) AS n FROM order_lines GROUP BY 1)
SELECT l.market, l.sku, CAST(count(*) AS BIGINT) AS est_lines
FROM order_lines l JOIN t ON l.market = t.market WHERE l.sku IS NOT NULL
GROUP BY l.market, l.sku, t.n HAVING count(*) >= 0.01 * t.n"""

EMAIL_VARIANT_GROUPS_SQL = """
SELECT market, lower(trim(customer_email)) AS email_norm, list_sort(list(DISTINCT customer_email)) AS variants,
       CAST(count(*) AS BIGINT) AS n_rows
FROM order_lines WHERE customer_email IS NOT NULL GROUP BY 1, 2
HAVING count(DISTINCT customer_email) >= 2"""
