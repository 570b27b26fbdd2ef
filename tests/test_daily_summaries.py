import os

import pytest

from basketry.operators.current import CURRENT_ORDERS_CTE, LATEST_ORDER_LINES_SQL
from basketry.plans.daily_summaries import period_sales_estimates
from compare import duck

EXACT_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
d AS (SELECT DISTINCT snapshot_date AS d FROM snapshot_dates),
p AS (SELECT a.d AS f, b.d AS t FROM d a JOIN d b ON a.d < b.d),
s AS (SELECT f, t, market, sku, count(*) AS n FROM p JOIN ({LATEST_ORDER_LINES_SQL}) l ON l.created_at >= f AND l.created_at < t GROUP BY ALL),
k AS (SELECT f, t, market, sum(n) AS n, map_from_entries(list((sku, n))) AS skus FROM s GROUP BY ALL)
SELECT co.market, p.f, p.t, count(*), count(DISTINCT customer_email), list_sort(list(total_paid) FILTER (total_paid IS NOT NULL)),
       any_value(k.n), any_value(k.skus)
FROM p JOIN co ON co.created_at >= f AND co.created_at < t JOIN k ON k.f = p.f AND k.t = p.t AND k.market = co.market
GROUP BY 1, 2, 3"""


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_estimates_stay_within_their_errors(spark, dataset):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    exact = {r[:3]: r[3:] for r in duck(data_dir).execute(EXACT_SQL).fetchall()}
    found = period_sales_estimates(spark, data_dir).collect()
    assert len(found) == len(exact)
    for r in found:
        n_orders, customers, paid, n_lines, skus = exact[r["market"], r["from_date"], r["to_date"]]
        assert r["n_orders"] == n_orders
        assert abs(r["approx_customers"] - customers) <= 0.05 * customers
        for q, value in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert value in paid
            assert paid[max(0, int((q - 0.02) * len(paid)) - 1)] <= value <= paid[min(len(paid) - 1, int((q + 0.02) * len(paid)))]
        top = set(r["top_skus"])
        assert len(top) == len(r["top_skus"])
        assert {s for s, n in skus.items() if n >= 0.01 * n_lines} <= top
        assert all(skus[s] >= 0.008 * n_lines for s in top)
