"""Recommended products, by the laws that the lists keep and by how many customers buy from them."""

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from basketry.operators.current import LATEST_ORDER_LINES_SQL
from basketry.plans import recommendations
from compare import duck

SCHEMA = "market string, customer_email string, increment_id string, sku string"


def lists(rows):
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["rank"]):
        assert r["rank"] == len(found[r["market"], r["customer_email"]]) + 1
        found[r["market"], r["customer_email"]].append((r["sku"], r["score"]))
    return found


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_customers_buy_what_is_recommended(spark, dataset):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    found = lists(recommendations.product_recommendations(spark, folder).collect())
    rows = duck(folder).execute(f"""
        SELECT market, customer_email, sku, created_at >= (SELECT max(snapshot_date) FROM snapshot_dates WHERE role = 'eval')
        FROM ({LATEST_ORDER_LINES_SQL}) WHERE customer_email IS NOT NULL AND created_at IS NOT NULL AND state != 'canceled'""").fetchall()
    before, after, sold = defaultdict(set), defaultdict(set), defaultdict(Counter)
    for market, email, sku, later in rows:
        (after if later else before)[market, email].add(sku)
        if not later:
            sold[market][sku] += 1
    assert set(found) == set(before)
    hits = popular_hits = 0
    for customer, listed in found.items():
        skus, scores = zip(*listed)
        lacked = [s for s, _ in sold[customer[0]].most_common() if s not in before[customer]]
        assert len(set(skus)) == len(skus) == min(10, len(lacked)) and set(skus) <= set(lacked)
        assert list(scores) == sorted(scores, reverse=True)
        hits += not after[customer].isdisjoint(skus)
        popular_hits += not after[customer].isdisjoint(lacked[:10])
    print(dataset, len(found), hits / len(found), popular_hits / len(found))
    assert hits / len(found) >= popular_hits / len(found) - 0.04


def test_lists_equal_scores_of_the_whole_catalogue(spark):
    # small made-up orders; "all" has bought everything but one product
    orders = {f"o{i}": (f"c{i % 7}", {f"s{i * k % 23}" for k in (1, 2, 5)}) for i in range(60)}
    orders["big"] = ("all", {f"s{i}" for i in range(22)})
    rows = [("IT", c, o, s) for o, (c, skus) in orders.items() for s in skus]
    found = lists(recommendations.recommended(spark.createDataFrame(rows + rows[:5], SCHEMA)).collect())
    n = Counter(s for _, skus in orders.values() for s in skus)
    both = Counter((a, b) for _, skus in orders.values() for a in skus for b in skus)
    both = Counter({pair: shared for pair, shared in both.items() if shared >= recommendations.LEAST_SHARED})
    prior = recommendations.PRIOR_ORDERS
    for customer in {c for c, _ in orders.values()}:
        own = {s for c, skus in orders.values() if c == customer for s in skus}
        scores = {
            b: sum((both[a, b] + prior * n[b] / len(orders)) / (n[a] + prior) for a in own) / len(own) for b in n if b not in own
        }
        listed = found["IT", customer]
        assert [x for _, x in listed] == pytest.approx(sorted(scores.values(), reverse=True)[:10], abs=1e-6)
        assert all(x == pytest.approx(scores[s], abs=1e-6) for s, x in listed)


def test_nothing_bought(spark):
    assert recommendations.recommended(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_companions_are_put_together_where_the_purchases_lie(spark):
    # made-up purchases: only they are shuffled, not the many products often bought with them
    bought = spark.createDataFrame([("IT", "a@x", "s1"), ("IT", "a@x", "s2")], "market string, customer_email string, sku string")
    said = "array<struct<place: long, share: double, weight: long, own_weight: long>>"
    rows = [("IT", f"s{i}", [(i, 0.1, None, 5), (3 - i, 0.1, 7, None), (9, 0.1, 7, None)]) for i in (1, 2)]
    companions = F.broadcast(spark.createDataFrame(rows, f"market string, sku string, said {said}"))
    found = recommendations._often_bought_with(bought, companions)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert [(r["place"], r["score"]) for r in found.collect()] == [(9, pytest.approx((14 + 10 * 0.1) / (2 * recommendations.UNIT)))]
