"""Column lists and schemas of the order tables."""

from __future__ import annotations

from pyspark.sql import types as T

#: The five markets the shop sells in.
MARKETS = ("IT", "SK", "PL", "RO", "CZ")

#: Raw order-line columns that identify an order-master row, in the order they are grouped
#: by and (after created_at and increment_id) used to break ties between a customer's rows.
MASTER_KEYS = (
    "created_at",
    "global_currency_code",
    "increment_id",
    "customer_email",
    "customer_id",
    "customer_is_guest",
    "discount_description",
    "state",
    "status",
    "coupon_code",
    "payment_method",
    "shipping_method",
    "shipping_description",
    "order_type",
)

#: Order amounts that are repeated on every line of an order and averaged in the master.
MASTER_AMOUNTS = (
    "discount_amount",
    "shipping_amount",
    "total_paid",
    "total_invoiced",
    "total_canceled",
    "total_due",
)

ORDER_LINES_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("market", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("global_currency_code", T.StringType()),
        T.StructField("increment_id", T.StringType()),
        T.StructField("customer_email", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_is_guest", T.IntegerType()),
        T.StructField("discount_description", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("coupon_code", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("shipping_method", T.StringType()),
        T.StructField("shipping_description", T.StringType()),
        T.StructField("order_type", T.StringType()),
        T.StructField("discount_amount", T.DoubleType()),
        T.StructField("shipping_amount", T.DoubleType()),
        T.StructField("total_paid", T.DoubleType()),
        T.StructField("total_invoiced", T.DoubleType()),
        T.StructField("total_canceled", T.DoubleType()),
        T.StructField("total_due", T.DoubleType()),
        T.StructField("sku", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("qty_ordered", T.DoubleType()),
        T.StructField("row_total", T.DoubleType()),
    ]
)

ORDER_LINE_COLUMNS = tuple(f.name for f in ORDER_LINES_SCHEMA.fields)

ORDER_MASTER_SCHEMA = T.StructType(
    [
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("country", T.StringType()),
        T.StructField("global_currency_code", T.StringType()),
        T.StructField("increment_id", T.StringType()),
        T.StructField("customer_email", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_is_guest", T.IntegerType()),
        T.StructField("is_registered_order", T.StringType()),
        T.StructField("discount_description", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("coupon_code", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("shipping_method", T.StringType()),
        T.StructField("shipping_description", T.StringType()),
        T.StructField("order_type", T.StringType()),
        T.StructField("discount_amount", T.DoubleType()),
        T.StructField("shipping_amount", T.DoubleType()),
        T.StructField("total_paid", T.DoubleType()),
        T.StructField("total_invoiced", T.DoubleType()),
        T.StructField("total_canceled", T.DoubleType()),
        T.StructField("total_due", T.DoubleType()),
        T.StructField("n_distinct_previous_orders", T.LongType()),
    ]
)

MASTER_COLUMNS = tuple(f.name for f in ORDER_MASTER_SCHEMA.fields)


def check_schema(df, expected: T.StructType) -> None:
    """Fail unless ``df`` has exactly the expected column names, order and types."""
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in expected.fields]
    if got != want:
        raise ValueError(f"schema mismatch:\n got  {got}\n want {want}")
