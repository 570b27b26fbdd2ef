"""Small summaries of each market's days, from which any period is estimated.

A day's summary holds its number of orders and lines and three sketches: of its customers, of what its
orders were paid, and of its most sold products.  Sketches of several days merge into that of the whole
period, so a question about two years reads one small row per day and no order.

Sketches are sized for errors well below 1 % of customers, ranks and lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.current import current_orders, latest_order_lines
from basketry.operators.safe_write import read_dataset, replace_partitions
from basketry.plans.rfm import snapshot_list
from basketry.session import dataset_home
from basketry.sources.tables import read_table

#: Sizes of the sketches: buckets for customers (as a power of two), values, and products tracked.
CUSTOMER_BITS, PAID_VALUES, PRODUCTS = 14, 800, 10_000

#: Products count as top ones from this share of a period's lines.
TOP_SHARE = 0.009

#: Days of the sample tables up to which the first run summarises orders; the second adds the rest.
FIRST_RUN_UNTIL = dt.date(2023, 7, 1)


def summaries(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per market and day of order time, from current orders and newest order lines."""
    keys = ["market", F.to_date("created_at").alias("day")]
    of_orders = orders.where("created_at IS NOT NULL").groupBy(*keys).agg(
        F.count("*").alias("n_orders"),
        F.hll_sketch_agg("customer_email", CUSTOMER_BITS).alias("customers"),
        F.kll_sketch_agg_double("total_paid", PAID_VALUES).alias("paid"),
    )
    of_lines = lines.where("created_at IS NOT NULL").groupBy(*keys).agg(
        F.count("*").alias("n_lines"), F.expr(f"approx_top_k_accumulate(sku, {PRODUCTS})").alias("products")
    )
    return of_orders.join(of_lines, ["market", "day"], "full")


def add_days(orders: DataFrame, lines: DataFrame, location: str, first: dt.date | None, until: dt.date | None) -> None:
    """Summarise the days from ``first`` to before ``until`` and store them beside those already there.

    Running the same days again replaces their summaries.
    """
    day = F.to_date("created_at")
    wanted = F.lit(True)
    if first:
        wanted &= day >= F.lit(first)
    if until:
        wanted &= day < F.lit(until)
    days = summaries(orders.where(wanted), lines.where(wanted))
    run = f"{first or 'start'} to {until or 'now'}"
    replace_partitions(days.withColumn("run", F.lit(run)), location, "run", [run])


def _merged(days: DataFrame, *keys: str) -> DataFrame:
    return days.groupBy(*keys).agg(
        F.sum("n_orders").alias("n_orders"),
        F.sum("n_lines").alias("n_lines"),
        F.hll_union_agg("customers").alias("customers"),
        F.kll_merge_agg_double("paid").alias("paid"),
        F.expr(f"approx_top_k_combine(products, {PRODUCTS})").alias("products"),
    )


def estimates(days: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Sales figures for every period between two of ``dates``, per market with orders in it."""
    spans = [F.when((F.col("day") >= F.lit(a)) & (F.col("day") < F.lit(b)), i) for i, (a, b) in enumerate(zip(dates, dates[1:]))]
    # first the stretches between neighbouring dates, then the periods that they make up
    stretches = _merged(days.withColumn("stretch", F.coalesce(F.lit(None).cast("int"), *spans)).where("stretch IS NOT NULL"), "market", "stretch")
    pairs = [(a, b) for i, a in enumerate(dates) for b in dates[i + 1 :]] or [(dt.date.min, dt.date.min)]
    periods = F.array(*[F.struct(F.lit(a).alias("from_date"), F.lit(b).alias("to_date")) for a, b in pairs])
    starts = F.array(*[F.lit(d) for d in dates or [dt.date.min]])
    start = F.get(starts, "stretch")
    within = F.filter(periods, lambda p: (p["from_date"] <= start) & (start < p["to_date"]))
    merged = _merged(stretches.select("*", F.inline(within)), "market", "from_date", "to_date").where("n_orders > 0")
    products = F.expr(f"approx_top_k_estimate(products, {int(1 / TOP_SHARE) + 1})")
    top = F.filter(products, lambda p: p["count"] >= TOP_SHARE * F.col("n_lines"))

    def quantile(q: float):
        return F.when(F.kll_sketch_get_n_double("paid") > 0, F.kll_sketch_get_quantile_double("paid", F.lit(q)))

    return merged.select(
        "market", "from_date", "to_date", "n_orders",
        F.hll_sketch_estimate("customers").cast("double").alias("approx_customers"),
        quantile(0.5).alias("p50"), quantile(0.9).alias("p90"),
        F.coalesce(F.transform(top, lambda p: p["item"]), F.array().cast("array<string>")).alias("top_skus"),
    )


def period_sales_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimates for every period between snapshot dates, from summaries stored in two runs."""
    lines = read_table(spark, data_dir, "order_lines")
    orders = current_orders(lines, ("created_at", "customer_email", "total_paid"))
    newest = latest_order_lines(lines, ("market", "created_at", "sku"))
    location = dataset_home(spark, data_dir, "daily_summaries")
    add_days(orders, newest, location, None, FIRST_RUN_UNTIL)
    add_days(orders, newest, location, FIRST_RUN_UNTIL, None)
    return estimates(read_dataset(spark, location), snapshot_list(read_table(spark, data_dir, "snapshot_dates")))
