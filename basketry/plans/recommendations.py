"""Ten products for every customer that they have not bought yet, for use in campaigns.

A product's score estimates how likely it is to stand in an order together with one of the customer's
products.  For the products most often bought with one of theirs this is their share of its orders, drawn
towards their share of all orders where there are few; for any other pair it is that general share alone.

So a customer's best products are among two short lists: those often bought together with theirs, and the
ten most popular ones that they lack.  No customer is ever paired with the whole catalogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.operators.current import latest_order_lines
from basketry.operators.dimensions import checked_broadcast
from basketry.operators.safe_write import StagedTable
from basketry.operators.sequence import number_in_order
from basketry.plans.baskets import product_pairs
from basketry.session import fresh_dir
from basketry.sources.tables import read_table

CUSTOMER = ("market", "customer_email")

#: Products recommended to each customer.
LISTED = 10
#: Products that count as often bought together with a product, and their fewest shared orders: a single
#: one says little, and most pairs have no more.
COMPANIONS = 25
LEAST_SHARED = 2
#: Orders of a product that its companions' shares must outweigh.
PRIOR_ORDERS = 100
#: Scores are added up in whole billionths, so that they do not depend on the order of rows.
UNIT = 1e9


def _popular(orders: DataFrame) -> DataFrame:
    """Products of each market with their share of its orders, numbered from the most popular.

    ``own_weight`` says how much a customer's having bought the product speaks for popular products in general.
    """
    totals = orders.select("market", "increment_id").distinct().groupBy("market").agg(F.count("*").alias("n_all"))
    products = orders.groupBy("market", "sku").agg(F.count("*").alias("n"))
    # equally popular products are told apart by a hash, which also splits them over tasks
    products = products.withColumns({"less": -F.col("n"), "spread": F.xxhash64("sku")})
    bucket = F.col("less") * 256 + F.shiftright("spread", 56)
    numbered = number_in_order(products, ["market"], ["less", "spread", "sku"], bucket, "place")
    own_weight = F.round(UNIT * PRIOR_ORDERS / (F.col("n") + PRIOR_ORDERS)).cast("long")
    # one row per market
    return numbered.join(checked_broadcast(totals), "market").select(
        "market", "sku", "place", "n", (F.col("n") / F.col("n_all")).alias("share"), own_weight.alias("own_weight")
    )


def _companions(orders: DataFrame, products: DataFrame) -> DataFrame:
    """A row per product with the list ``said`` of the products that buying it speaks for.

    They are those most often bought with it, with the weight of their shared orders, and the product itself,
    which alone has its ``own_weight``.
    """
    pairs = product_pairs(orders).groupBy("market", "sku_a", "sku_b").agg(F.count("*").alias("n_both")).where(F.col("n_both") >= LEAST_SHARED)
    ways = [F.struct(F.col(a).alias("sku"), F.col(b).alias("other")) for a, b in (("sku_a", "sku_b"), ("sku_b", "sku_a"))]
    directed = pairs.select("market", "n_both", F.inline(F.array(*ways)))
    strongest = Window.partitionBy("market", "sku").orderBy(F.desc("n_both"), "other")
    kept = directed.withColumn("nth", F.row_number().over(strongest)).where(F.col("nth") <= COMPANIONS)
    weight = F.round(UNIT * F.col("n_both") / (F.col("n") + PRIOR_ORDERS)).cast("long")
    kept = kept.join(products.select("market", "sku", "n"), ["market", "sku"]).select("market", "sku", "other", weight.alias("weight"))
    none = F.lit(None).cast("long")
    others = products.select("market", F.col("sku").alias("other"), "place", "share", none.alias("own_weight"))
    both = kept.join(others, ["market", "other"]).drop("other").unionByName(products.drop("n").withColumn("weight", none))
    return both.groupBy("market", "sku").agg(F.collect_list(F.struct("place", "share", "weight", "own_weight")).alias("said"))


def _popular_not_bought(bought: DataFrame) -> DataFrame:
    """Places of each customer's ten most popular products that they lack, with the totals of what they bought.

    ``lacking`` counts the products before a bought one that the customer lacks.  The lacked product
    with ``i`` others before it comes after just those bought ones where that count is at most ``i``.
    """
    numbered = number_in_order(bought, CUSTOMER, ["place"], F.floor(F.col("place") / 1000), "earlier", materialize=False)
    lacking = F.col("place") - F.col("earlier")
    places = F.array(*[F.count_if(lacking <= i) + i for i in range(LISTED)])
    totals = (F.sum("own_weight").alias("own_total"), F.count("*").alias("n_bought"))
    per_customer = numbered.groupBy(*CUSTOMER).agg(places.alias("places"), *totals)
    return per_customer.select(*CUSTOMER, "own_total", "n_bought", F.explode("places").alias("place"))


def _often_bought_with(bought: DataFrame, companions: DataFrame) -> DataFrame:
    """Each customer's products with their companions put together: ten best that they lack.

    A customer's products meet in one task before their companions, which are many more, take their place.
    There are never more of either than the market has products.
    """
    said = bought.select(*CUSTOMER, "sku").repartition(*CUSTOMER).join(companions, ["market", "sku"]).select(*CUSTOMER, F.inline("said"))
    products = said.groupBy(*CUSTOMER, "place").agg(
        F.max("share").alias("share"), F.sum("weight").alias("weight"), F.max("own_weight").alias("own_weight")
    )
    customer = Window.partitionBy(*CUSTOMER)
    totals = {"own_total": F.sum("own_weight").over(customer), "n_bought": F.count("own_weight").over(customer)}
    return _best(products.withColumns(totals).where("own_weight IS NULL").select(*CUSTOMER, "place", _score(F.col("weight"))))


def _score(weight: Column) -> Column:
    return ((weight + F.col("own_total") * F.col("share")) / (F.col("n_bought") * UNIT)).alias("score")


def _best(scored: DataFrame) -> DataFrame:
    best = Window.partitionBy(*CUSTOMER).orderBy(F.desc("score"), "place")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= LISTED)


def recommended(purchases: DataFrame) -> DataFrame:
    """``purchases(market, customer_email, increment_id, sku)`` -> ten ranked products per customer.

    A customer who lacks fewer products of the market gets those.  Repeated purchases count once per
    order.  No column may be null.
    """
    spark = purchases.sparkSession

    def staged(df: DataFrame) -> DataFrame:
        return StagedTable(df, fresh_dir(spark, "recommendations")).df

    purchases = staged(purchases.select(*CUSTOMER, "increment_id", "sku").distinct())
    orders = staged(purchases.select("market", "increment_id", "sku").distinct())
    products = staged(_popular(orders))
    bought = purchases.select(*CUSTOMER, "sku").distinct().join(products, ["market", "sku"])
    bought = staged(bought.select(*CUSTOMER, "sku", "place", "own_weight"))

    together = _often_bought_with(bought, checked_broadcast(staged(_companions(orders, products))))
    popular = _popular_not_bought(bought).join(products.select("market", "place", "share"), ["market", "place"])
    popular = popular.select(*CUSTOMER, "place", _score(F.lit(0).cast("long")))
    # A product in both lists has its full score in the first.  One that is missing there as not good enough
    # gets a lower score here, so it isn't among the ten best of both either.
    both = together.drop("rank").unionByName(popular).groupBy(*CUSTOMER, "place").agg(F.max("score").alias("score"))
    return _best(both).join(products.select("market", "place", "sku"), ["market", "place"]).select(*CUSTOMER, "rank", "sku", "score")


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend products from everything bought before the latest evaluation date."""
    dates = read_table(spark, data_dir, "snapshot_dates").where("role = 'eval'")
    until = dates.agg(F.max("snapshot_date")).first()[0]
    fields = ("market", "increment_id", "customer_email", "created_at", "state", "sku")
    lines = latest_order_lines(read_table(spark, data_dir, "order_lines"), fields)
    before = F.col("created_at") < F.lit(until).cast("timestamp_ntz")
    return recommended(lines.where(before & (F.col("state") != "canceled") & F.col("customer_email").isNotNull()))
