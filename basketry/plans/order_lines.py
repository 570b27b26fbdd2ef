"""Jobs over loaded order lines: de-duplication, newest versions, validation, status history,
load latency, product sales and customer identities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.functions.columns import days_between, email_norm, exact_sum, exact_sum_sql, month_start
from basketry.operators.components import connected_components
from basketry.operators.dimensions import checked_broadcast
from basketry.operators.current import LATEST_ORDER_LINES_SQL, distinct_order_lines
from basketry.operators.current import latest_order_lines as latest_lines
from basketry.operators.safe_write import read_dataset, replace_dataset
from basketry.plans.order_store import in_two_loads, merge_status_versions
from basketry.schemas import ORDER_LINE_COLUMNS
from basketry.session import dataset_home
from basketry.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_lines")


def order_lines_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats removed; the result is stored as Parquet and read back."""
    location = dataset_home(spark, data_dir, "order_lines_dedup")
    replace_dataset(distinct_order_lines(_lines(spark, data_dir)), location)
    return read_dataset(spark, location)


def latest_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest version of every order line."""
    return latest_lines(_lines(spark, data_dir))


#: Validation rules in reporting order: (reason code, condition on a joined row).
def _rules():
    amounts = ["shipping_amount", "total_paid", "total_invoiced", "total_canceled", "total_due", "row_total"]
    negative = F.lit(False)
    for a in amounts:
        negative = negative | F.coalesce(F.col(a) < 0, F.lit(False))
    code = F.col("global_currency_code")
    return [
        ("unknown_market", F.col("_currency").isNull()),
        ("currency_mismatch", code.isNull() | F.col("_currency").isNull() | (code != F.col("_currency"))),
        ("missing_created_at", F.col("created_at").isNull()),
        ("created_after_update", F.coalesce(F.col("created_at") > F.col("updated_at"), F.lit(False))),
        ("bad_quantity", F.col("qty_ordered").isNull() | (F.col("qty_ordered") <= 0)),
        ("negative_amount", negative),
        ("positive_discount", F.coalesce(F.col("discount_amount") > 0, F.lit(False))),
    ]


def validate_order_lines(lines: DataFrame, markets: DataFrame) -> DataFrame:
    """Every line with ``reasons``: the codes of the rules it breaks, in rule order."""
    currencies = markets.select("market", F.col("currency").alias("_currency"))
    # One row per market: a broadcast of checked size.
    joined = lines.join(checked_broadcast(currencies), "market", "left")
    checks = F.array(*[F.when(cond, F.lit(code)) for code, cond in _rules()])
    return joined.withColumn("reasons", F.filter(checks, lambda c: c.isNotNull())).drop("_currency")


def order_lines_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split order lines into a clean table and a quarantine; return the failing rows."""
    checked = validate_order_lines(_lines(spark, data_dir), read_table(spark, data_dir, "markets"))
    failing = F.size("reasons") > 0
    replace_dataset(checked.where(~failing).select(*ORDER_LINE_COLUMNS), dataset_home(spark, data_dir, "order_lines_clean"))
    quarantine = dataset_home(spark, data_dir, "order_lines_quarantine")
    replace_dataset(checked.where(failing).select(*ORDER_LINE_COLUMNS, "reasons"), quarantine)
    return read_dataset(spark, quarantine).select("item_id", "updated_at", "loaded_at", "market", "increment_id", "reasons")


def status_history(versions: DataFrame) -> DataFrame:
    """Versions with validity intervals: each is valid until the order's next version."""
    w = Window.partitionBy("market", "increment_id").orderBy("updated_at")
    nxt = F.lead("updated_at").over(w)
    return versions.select(
        "market",
        "increment_id",
        F.col("updated_at").alias("valid_from"),
        nxt.alias("valid_to"),
        "state",
        "status",
        nxt.isNull().alias("is_current"),
    )


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's status versions with validity intervals, from a stored table of versions.

    The order lines are merged in two loads.  Versions are placed by ``updated_at``, so a late one
    closes at its successor.
    """
    location = dataset_home(spark, data_dir, "order_status_versions")
    for load in in_two_loads(_lines(spark, data_dir)):
        merge_status_versions(load, location)
    return status_history(read_dataset(spark, location))


def late_arrival_report(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Per market and load day: rows, rows loaded more than ``days`` after the order, max delay."""
    lines = _lines(spark, data_dir)
    delay = days_between("loaded_at", "created_at")
    late_micros = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("loaded_at")) > days * 86400 * 10**6
    return lines.groupBy("market", F.to_date("loaded_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.coalesce(late_micros, F.lit(False))).alias("n_late"),
        F.max(delay).alias("max_delay_days"),
    )


#: What product sales need of an order line.
SALES_FIELDS = ("market", "sku", "created_at", "state", "qty_ordered", "row_total", "increment_id")


def sku_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity, revenue and orders per product, market and month from current line states."""
    lines = latest_lines(_lines(spark, data_dir), SALES_FIELDS).where(
        F.col("created_at").isNotNull() & (F.col("state") != "canceled")
    )
    return lines.groupBy("market", "sku", month_start("created_at").alias("month")).agg(
        exact_sum("qty_ordered").alias("qty"),
        exact_sum("row_total").alias("revenue"),
        F.count_distinct("increment_id").alias("n_orders"),
    )


def identity_graph(lines: DataFrame):
    """Nodes and links of the customer identity graph, one graph per market."""
    email = email_norm("customer_email")
    node_e = F.struct(F.col("market"), F.lit(0).alias("kind"), email.alias("email"), F.lit(None).cast("bigint").alias("cid"))
    node_i = F.struct(F.col("market"), F.lit(1).alias("kind"), F.lit(None).cast("string").alias("email"), F.col("customer_id").alias("cid"))
    base = lines.select("market", "customer_email", "customer_id")
    nodes = base.where(F.col("customer_email").isNotNull()).select(node_e.alias("node")).unionByName(
        base.where(F.col("customer_id").isNotNull()).select(node_i.alias("node"))
    )
    edges = base.where(F.col("customer_email").isNotNull() & F.col("customer_id").isNotNull()).select(
        node_e.alias("src"), node_i.alias("dst")
    )
    return nodes, edges


def customer_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mails and customer ids that occur together on order lines, linked transitively."""
    nodes, edges = identity_graph(_lines(spark, data_dir))
    comps = connected_components(nodes, edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("identity_size"))
    key = F.when(F.col("component.kind") == 0, F.col("component.email")).otherwise(
        F.col("component.cid").cast("string")
    )
    value = F.when(F.col("node.kind") == 0, F.col("node.email")).otherwise(F.col("node.cid").cast("string"))
    return comps.join(sizes, "component").select(
        F.col("node.market").alias("market"),
        F.when(F.col("node.kind") == 0, "email").otherwise("customer_id").alias("node_type"),
        value.alias("node_value"),
        key.alias("identity_key"),
        "identity_size",
    )


# ---- SQL statements (test oracles) -------------------------------------------------------

ORDER_LINES_VALIDATION_SQL = """
WITH j AS (SELECT l.*, m.currency FROM order_lines l LEFT JOIN markets m ON l.market = m.market),
r AS (SELECT item_id, updated_at, loaded_at, market, increment_id, list_filter([
   CASE WHEN currency IS NULL THEN 'unknown_market' END,
   CASE WHEN global_currency_code IS NULL OR currency IS NULL OR global_currency_code <> currency THEN 'currency_mismatch' END,
   CASE WHEN created_at IS NULL THEN 'missing_created_at' END,
   CASE WHEN created_at > updated_at THEN 'created_after_update' END,
   CASE WHEN qty_ordered IS NULL OR qty_ordered <= 0 THEN 'bad_quantity' END,
   CASE WHEN shipping_amount < 0 OR total_paid < 0 OR total_invoiced < 0 OR total_canceled < 0
             OR total_due < 0 OR row_total < 0 THEN 'negative_amount' END,
   CASE WHEN discount_amount > 0 THEN 'positive_discount' END], lambda x: x IS NOT NULL) AS reasons FROM j)
SELECT * FROM r WHERE len(reasons) > 0"""

ORDER_STATUS_HISTORY_SQL = """
WITH v AS (SELECT market, increment_id, updated_at,
                  arg_max(state, (loaded_at, item_id)) AS state, arg_max(status, (loaded_at, item_id)) AS status
           FROM order_lines GROUP BY 1, 2, 3)
SELECT market, increment_id, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY market, increment_id ORDER BY updated_at) AS valid_to, state, status,
       lead(updated_at) OVER (PARTITION BY market, increment_id ORDER BY updated_at) IS NULL AS is_current
FROM v"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT market, CAST(loaded_at AS DATE) AS load_date, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE created_at IS NOT NULL AND epoch_us(loaded_at) - epoch_us(created_at) > 604800000000) AS BIGINT) AS n_late,
       max((epoch_us(loaded_at) - epoch_us(created_at)) / 86400e6) AS max_delay_days
FROM order_lines GROUP BY 1, 2"""

SKU_SALES_BY_MONTH_SQL = """
SELECT market, sku, CAST(date_trunc('month', created_at) AS DATE) AS month, {qty} AS qty,
       {revenue} AS revenue, CAST(count(DISTINCT increment_id) AS BIGINT) AS n_orders
FROM ({latest}) WHERE created_at IS NOT NULL AND state <> 'canceled' GROUP BY 1, 2, 3""".format(
    latest=LATEST_ORDER_LINES_SQL, qty=exact_sum_sql("qty_ordered"), revenue=exact_sum_sql("row_total")
)


def order_lines_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market and validation rule: order lines breaking it and their share of the market."""
    checked = validate_order_lines(_lines(spark, data_dir), read_table(spark, data_dir, "markets"))
    totals = checked.groupBy("market").agg(F.count(F.lit(1)).alias("_rows"))
    broken = checked.select("market", F.explode("reasons").alias("reason")).groupBy("market", "reason").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    return broken.join(totals, "market").select(
        "market", "reason", "n_rows", (F.col("n_rows") / F.col("_rows")).alias("share")
    )


ORDER_LINES_QUALITY_SUMMARY_SQL = f"""
WITH v AS ({ORDER_LINES_VALIDATION_SQL}), t AS (SELECT market, count(*) AS rows_ FROM order_lines GROUP BY 1)
SELECT v.market, r.reason, CAST(count(*) AS BIGINT) AS n_rows, count(*) / any_value(t.rows_) AS share
FROM v, unnest(v.reasons) AS r(reason) JOIN t ON t.market = v.market
GROUP BY 1, 2"""
