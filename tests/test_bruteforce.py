"""Queries without a SQL statement, checked against plain-Python computations on the tables."""

import ast
import collections
import math
import os
import re
from datetime import datetime

import duckdb
import pytest

from basketry.plans import order_lines, order_reports


def _data(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _field(names, values, name):
    return values[names.index(name)] if name in names else None


def _literal(text):
    try:
        return ast.literal_eval(text)
    except Exception:
        return None


def _num(v):
    if isinstance(v, bool):
        return float(v)
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        try:
            return float(v)
        except ValueError:
            return None
    return None


DATASETS = ["sf0.01", "odd"]


TIME_RE = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}")


def _valid_time(text):
    if not TIME_RE.fullmatch(text):
        return False
    try:
        datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        return True
    except ValueError:
        return False


@pytest.mark.parametrize("dataset", DATASETS)
def test_identity_resolution_equals_union_find(spark, dataset):
    rows = duckdb.sql(
        f"SELECT market, customer_email, customer_id FROM read_parquet('{_data(dataset)}/order_lines.parquet')"
    ).fetchall()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def key(node):
        market, kind, value = node
        return (market, kind, value if kind == 0 else int(value))

    for market, email, cid in rows:
        nodes = []
        if email is not None:
            nodes.append((market, 0, email.strip().lower()))
        if cid is not None:
            nodes.append((market, 1, str(cid)))
        for n in nodes:
            find(n)
        if len(nodes) == 2:
            a, b = find(nodes[0]), find(nodes[1])
            if a != b:
                lo, hi = sorted([a, b], key=key)
                parent[hi] = lo
    groups = collections.defaultdict(list)
    for n in parent:
        groups[find(n)].append(n)
    want = set()
    for members in groups.values():
        top = min(members, key=key)
        for m in members:
            want.add((m[0], "email" if m[1] == 0 else "customer_id", m[2], top[2], len(members)))
    got = {tuple(r) for r in order_lines.customer_identity_resolution(spark, _data(dataset)).collect()}
    assert got == want


def test_approx_distinct_within_five_percent(spark):
    exact = dict(
        ((m, str(d)), n)
        for m, d, n in duckdb.sql(
            f"SELECT market, CAST(date_trunc('month', created_at) AS DATE), count(DISTINCT customer_email) "
            f"FROM read_parquet('{_data('sf0.01')}/order_lines.parquet') "
            f"WHERE customer_email IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2"
        ).fetchall()
    )
    got = {(r["market"], str(r["month"])): r["approx_customers"] for r in order_reports.approx_distinct_customers(spark, _data("sf0.01")).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_error(spark):
    from basketry.operators.current import CURRENT_ORDERS_SQL

    con = duckdb.connect()
    con.execute(f"CREATE VIEW order_lines AS SELECT * FROM read_parquet('{_data('sf0.01')}/order_lines.parquet')")
    values = collections.defaultdict(list)
    for market, paid in con.execute(f"SELECT market, total_paid FROM ({CURRENT_ORDERS_SQL}) WHERE total_paid IS NOT NULL").fetchall():
        values[market].append(paid)
    for r in order_reports.approx_order_value_quantiles(spark, _data("sf0.01")).collect():
        vs = sorted(values[r["market"]])
        n = len(vs)
        assert r["n_orders"] == n

        def exact(q):
            q = min(max(q, 0.0), 1.0)
            return vs[0] if q == 0 else vs[max(math.ceil(q * n), 1) - 1]

        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert exact(q - 0.01) <= r[col] <= exact(q + 0.01)
            assert r[col] in vs
