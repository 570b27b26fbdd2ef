"""Hand-worked order master rows (made-up customers and orders)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from basketry.schemas import ORDER_LINES_SCHEMA


def _line(market, created, inc, email, guest, coupon, paid):
    row = {f.name: None for f in ORDER_LINES_SCHEMA.fields}
    row.update(
        item_id=1, order_id=1, market=market, created_at=created, updated_at=dt.datetime(2022, 1, 1),
        loaded_at=dt.datetime(2022, 1, 1), increment_id=inc, customer_email=email, customer_is_guest=guest,
        coupon_code=coupon, total_paid=paid, state="complete", status="complete", sku="S", qty_ordered=1.0, row_total=1.0,
    )
    return tuple(row[f.name] for f in ORDER_LINES_SCHEMA.fields)


def test_top_k_reports_limit_rows_before_the_shuffle(spark, sf0001):
    from basketry.plans.customers import top_customers_per_market
    from basketry.plans.order_reports import top_coupons_per_market

    for query in (top_customers_per_market, top_coupons_per_market):
        plan = query(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert "WindowGroupLimit" in plan
