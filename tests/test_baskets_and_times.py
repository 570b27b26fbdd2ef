"""Baskets and orders over time, against SQL and for unusually large orders."""

import os
from itertools import combinations

import pytest

from basketry.plans import baskets, order_times
from compare import assert_same, duck

CASES = [
    (baskets.products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (order_times.order_status_at_snapshots, order_times.ORDER_STATUS_AT_SNAPSHOTS_SQL),
    (order_times.concurrent_open_orders, order_times.CONCURRENT_OPEN_ORDERS_SQL),
    (order_times.last_change_at_next_order, order_times.LAST_CHANGE_AT_NEXT_ORDER_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, dataset, query, sql):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    assert_same(query(spark, data_dir), duck(data_dir), sql)


def test_a_large_order_is_paired_in_parts(spark):
    orders = {"1": [f"s{i}" for i in range(23)], "2": ["s1"], "3": ["s1", "s2"]}
    rows = [("IT", order, sku) for order, skus in orders.items() for sku in skus]
    found = baskets.product_pairs(spark.createDataFrame(rows, "market string, increment_id string, sku string"), part_products=5)
    want = sorted(("IT", *pair) for skus in orders.values() for pair in combinations(sorted(skus), 2))
    assert sorted(map(tuple, found.collect())) == want
