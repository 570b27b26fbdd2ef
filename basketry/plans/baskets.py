"""Products that customers buy together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.current import LATEST_ORDER_LINES_SQL, latest_order_lines
from basketry.operators.dimensions import checked_broadcast
from basketry.operators.safe_write import StagedTable
from basketry.session import fresh_dir
from basketry.sources.tables import read_table

ORDER = ("market", "increment_id")

#: Products of an order that are paired in one row; larger orders are dealt to several rows.
PART_PRODUCTS = 64


def _pairs_within(skus: Column) -> Column:
    """All pairs of a sorted list without repeats."""
    return F.flatten(F.transform(skus, lambda a, i: F.transform(F.slice(skus, i + 2, F.size(skus)), lambda b: F.struct(a.alias("sku_a"), b.alias("sku_b")))))


def _pairs_between(left: Column, right: Column) -> Column:
    return F.flatten(F.transform(left, lambda a: F.transform(right, lambda b: F.struct(F.least(a, b).alias("sku_a"), F.greatest(a, b).alias("sku_b")))))


def product_pairs(baskets: DataFrame, part_products: int = PART_PRODUCTS) -> DataFrame:
    """``baskets(market, increment_id, sku)`` without repeats -> a row per order and pair of its products.

    The products of an order lie in one row, or for very large orders in several: then every two parts
    meet in a row of their own, so the pairs of one order spread over tasks.
    """
    sizes = baskets.groupBy(*ORDER).agg(F.count("*").alias("n")).where(F.col("n") > part_products)
    parts = F.coalesce(F.ceil(F.col("n") / part_products), F.lit(1)).cast("int")
    dealt = baskets.join(sizes, list(ORDER), "left").withColumn("parts", parts)
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("sku"), "parts").cast("int"))
    dealt = dealt.groupBy(*ORDER, "parts", "part").agg(F.array_sort(F.collect_list("sku")).alias("skus"))
    within = dealt.select("market", F.inline(_pairs_within(F.col("skus"))))

    # each part once for every other part of its order; the pair of parts names the row where they meet
    large = dealt.where("parts > 1").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    place = {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
    first = large.where("part < other").select(*ORDER, "skus", *[c.alias(n) for n, c in place.items()])
    second = large.where("part > other").select(*ORDER, F.col("skus").alias("others"), *[c.alias(n) for n, c in place.items()])
    between = first.join(second, [*ORDER, "low", "high"]).select("market", F.inline(_pairs_between(F.col("skus"), F.col("others"))))
    return within.unionByName(between)


def bought_together(lines: DataFrame) -> DataFrame:
    """Shared orders and lift of every pair of products found together in an order of a market.

    Lift compares the shared orders with those expected if the two products were bought independently.
    """
    current = latest_order_lines(lines, ("market", "increment_id", "sku", "state")).where("state != 'canceled'")
    baskets = current.select(*ORDER, "sku").distinct()
    baskets = StagedTable(baskets, fresh_dir(lines.sparkSession, "baskets")).df
    both = product_pairs(baskets).groupBy("market", "sku_a", "sku_b").agg(F.count("*").alias("n_both"))
    products = baskets.groupBy("market", "sku").agg(F.count("*").alias("n"))
    orders = baskets.select(*ORDER).distinct().groupBy("market").agg(F.count("*").alias("n"))
    for side in ("a", "b"):
        both = both.join(products.select("market", F.col("sku").alias(f"sku_{side}"), F.col("n").alias(f"n_{side}")), ["market", f"sku_{side}"])
    lift = F.col("n_both").cast("double") * F.col("n") / (F.col("n_a").cast("double") * F.col("n_b"))
    # one row per market
    return both.join(checked_broadcast(orders), "market").select(
        "market", "sku_a", "sku_b", "n_both", "n_a", "n_b", lift.alias("lift")
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products in the orders of each market, with their lift."""
    return bought_together(read_table(spark, data_dir, "order_lines"))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT market, increment_id, sku FROM ({LATEST_ORDER_LINES_SQL}) WHERE state != 'canceled'),
p AS (SELECT market, sku, CAST(count(*) AS BIGINT) AS n FROM b GROUP BY 1, 2),
o AS (SELECT market, count(DISTINCT increment_id) AS n FROM b GROUP BY 1),
t AS (SELECT x.market, x.sku AS sku_a, y.sku AS sku_b, CAST(count(*) AS BIGINT) AS n_both
      FROM b x JOIN b y ON x.market = y.market AND x.increment_id = y.increment_id AND x.sku < y.sku GROUP BY 1, 2, 3)
SELECT t.market, sku_a, sku_b, n_both, a.n AS n_a, c.n AS n_b,
       CAST(n_both AS DOUBLE) * o.n / (CAST(a.n AS DOUBLE) * c.n) AS lift
FROM t JOIN p a ON a.market = t.market AND a.sku = sku_a JOIN p c ON c.market = t.market AND c.sku = sku_b
JOIN o ON o.market = t.market"""
