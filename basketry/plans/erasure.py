"""Erasing customers from the stored order lines and order master, keeping the sales figures.

A request names one e-mail, but a customer may have used others, and customer ids.  Everything linked to
the e-mail on any order line of the market is erased with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.columns import email_norm
from basketry.operators.components import connected_components
from basketry.operators.safe_write import read_dataset, replace_dataset
from basketry.operators.spread_join import spread_join
from basketry.plans.order_lines import identity_graph
from basketry.plans.order_master import store_order_master

ERASED = "is_erased"


def _node(email: Column, customer_id: Column) -> dict[str, Column]:
    """What tells whose row it is: its e-mail or, without one, its customer id.

    An e-mail and an id on one row belong to the same customer, so one of them is enough.
    """
    return {"_email": email, "_id": F.when(email.isNull(), customer_id)}


def _keys(df: DataFrame, email: Column, customer_id: Column) -> DataFrame:
    """``df`` with columns that are never null, but for rows without e-mail and id, and can be joined on."""
    node = _node(email, customer_id)
    value = F.coalesce(node["_email"], node["_id"].cast("string"))
    return df.withColumns({"_kind": node["_email"].isNotNull(), "_value": value})


def erased(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """``lines`` without the e-mails and customer ids of the customers in ``requests(market, customer_email)``.

    ``is_erased`` marks their rows, and those that it marked before.  Letter case and surrounding white
    space of e-mails don't matter.  Null, repeated and unknown requests change nothing.
    """
    if ERASED not in lines.columns:
        lines = lines.withColumn(ERASED, F.lit(False))
    customers = connected_components(*identity_graph(lines))
    asked = requests.select(F.col("market"), email_norm("customer_email").alias("email")).where("email is not null").distinct()
    named = customers.select("component", F.col("node.market").alias("market"), F.col("node.email").alias("email"))
    found = customers.join(named.join(asked, ["market", "email"]).select("component").distinct(), "component", "left_semi")
    found = _keys(found, F.col("node.email"), F.col("node.cid")).select(F.col("node.market").alias("market"), "_kind", "_value", F.lit(True).alias("_found"))

    marked = _keys(lines, email_norm("customer_email"), F.col("customer_id"))
    # the lines of an order stay together, as they repeat its fields and so take less room
    by = ["increment_id"] if "increment_id" in lines.columns else lines.columns
    marked = spread_join(marked, found, ["market", "_kind", "_value"], by, "left")
    marked = marked.withColumn(ERASED, F.col(ERASED) | F.coalesce("_found", F.lit(False)))
    kept = {c: F.when(~F.col(ERASED), F.col(c)) for c in ("customer_email", "customer_id")}
    return marked.withColumns(kept).select(*lines.columns)


def erase_customers(spark: SparkSession, requests: DataFrame, lines_location: str, master_location: str) -> DataFrame:
    """Erase the requested customers from both stored tables; returns the stored order lines.

    All their order lines are replaced in one step, from which the master is then built.  A run that was
    stopped before that step has erased nobody, one stopped after it has only the master left to
    build; both are finished by running it again.  The replaced folders stay beside the new ones (see
    ``basketry.operators.safe_write``).  They still hold the personal data: delete them afterwards.
    """
    replace_dataset(erased(read_dataset(spark, lines_location), requests), lines_location)
    lines = read_dataset(spark, lines_location)
    store_order_master(lines, master_location)
    return lines
