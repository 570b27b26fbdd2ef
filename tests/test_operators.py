"""Operators checked against brute-force versions on small made-up data."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from basketry.operators.components import connected_components
from basketry.operators.sequence import number_in_order


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_number_in_order_equals_plain_window(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(600):
        # one hot key holds about a third of the rows; null keys and null times included
        key = "hot" if rnd.random() < 0.33 else rnd.choice([None, "a", "b", "c", "d"])
        day = None if rnd.random() < 0.05 else rnd.randint(1, 20)
        rows.append((key, day, i, f"v{i}"))
    df = spark.createDataFrame(rows, "k string, d int, seq int, v string")
    ours = number_in_order(df, ["k"], ["d", "seq"], bucket=F.col("d"), position="pos", carry=["v"])
    w = Window.partitionBy("k").orderBy(F.col("d").asc_nulls_first(), F.col("seq").asc())
    plain = df.withColumn("pos", (F.row_number().over(w) - 1).cast("bigint")).withColumn("prev_v", F.lag("v").over(w))
    cols = ["k", "d", "seq", "v", "pos", "prev_v"]
    assert sorted(map(tuple, ours.select(cols).collect()), key=repr) == sorted(map(tuple, plain.select(cols).collect()), key=repr)


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


@pytest.mark.parametrize("seed", [7, 8])
def test_connected_components_equal_union_find(spark, seed):
    rnd = random.Random(seed)
    nodes = list(range(200))
    edges = [(rnd.randrange(200), rnd.randrange(200)) for _ in range(150)]
    # a long chain, which label propagation alone would need many rounds for
    edges += [(i, i + 1) for i in range(300, 340)]
    nodes += list(range(300, 341))
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node int"),
        spark.createDataFrame(edges, "src int, dst int"),
    )
    assert {r["node"]: r["component"] for r in got.collect()} == _union_find(nodes, edges)


def test_connected_components_of_a_long_shuffled_chain(spark):
    nodes = list(range(1200))
    random.Random(5).shuffle(nodes)
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node int"),
        spark.createDataFrame(list(zip(nodes, nodes[1:])), "src int, dst int"),
    )
    assert {tuple(r) for r in got.collect()} == {(n, 0) for n in nodes}


def test_sums_above_64_bits_of_micro_units(spark):
    from basketry.functions.columns import exact_avg, exact_sum

    rows = spark.range(20).select(F.lit(9e12).alias("amount"))
    assert tuple(rows.select(exact_sum("amount"), exact_avg("amount")).first()) == (1.8e14, 9e12)


@pytest.mark.parametrize("worse_is_greater", [True, False])
def test_count_worse_equals_rank(spark, worse_is_greater):
    from basketry.operators.ranking import count_better_or_worse

    rnd = random.Random(11)
    rows = []
    for i in range(800):
        g = "hot" if rnd.random() < 0.4 else rnd.choice(["a", "b"])
        # ties, zeros, negatives and a wide range of magnitudes
        v = rnd.choice([0.0, 1.0, 1.0, -3.5, rnd.uniform(-1e6, 1e6), round(rnd.uniform(0, 50), 2)])
        rows.append((g, i, v))
    df = spark.createDataFrame(rows, "g string, id int, v double")
    ours = count_better_or_worse(df, ["g"], "v", worse_is_greater, "w")
    order = F.col("v").desc() if worse_is_greater else F.col("v").asc()
    plain = df.withColumn("w", F.rank().over(Window.partitionBy("g").orderBy(order)) - 1)
    assert sorted(map(tuple, ours.select("g", "id", "w").collect())) == sorted(map(tuple, plain.select("g", "id", "w").collect()))


def test_sums_with_values_that_are_no_numbers(spark):
    from basketry.functions.columns import exact_avg, exact_sum

    nan, inf = float("nan"), float("inf")
    rows = [("a", 1.5), ("a", None), ("a", 2.5), ("b", nan), ("b", 1.0), ("c", inf), ("c", 1.0), ("d", inf), ("d", -inf), ("e", None)]
    df = spark.createDataFrame(rows, "k string, x double").groupBy("k").agg(exact_sum("x").alias("total"), exact_avg("x").alias("mean"))
    found = {r["k"]: (str(r["total"]), str(r["mean"])) for r in df.collect()}
    assert found == {"a": ("4.0", "2.0"), "b": ("nan", "nan"), "c": ("inf", "inf"), "d": ("nan", "nan"), "e": ("None", "None")}


def test_a_calendar_ends_today_by_default(spark):
    import datetime as dt

    from basketry.sources.calendar import calendar

    markets = spark.createDataFrame([("IT", dt.date.today() - dt.timedelta(days=3))], "market string, calendar_start date")
    before = dt.date.today()
    days = [r["created_dt"].date() for r in calendar(markets, ["D"], as_of=None).orderBy("position").collect()]
    assert days[0] in (before, dt.date.today()) and len(days) in (4, 5)
