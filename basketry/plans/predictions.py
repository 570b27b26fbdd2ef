"""Predicting which customers order in the month after a reporting date.

The model is a logistic regression on how recently, how often and for how much a customer has ordered.
Spark counts the customers of each training date in cells of similar values, which are few however many
customers there are; the regression is fitted to these counts.

A date is scored by a model of the training dates whose following month was over by then, so no score
knows of orders placed after its date.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.current import current_orders
from basketry.operators.dimensions import bounded_rows, checked_broadcast
from basketry.operators.safe_write import StagedTable
from basketry.plans.rfm import rfm_features, snapshot_list
from basketry.session import fresh_dir
from basketry.sources.tables import read_table

CUSTOMER = ("market", "customer_email")

#: Steps of the Newton method, and the weight that keeps coefficients of rare values small.
STEPS, RIDGE = 30, 1.0

#: Used while no training month is over: who has ordered more often is likelier to order again.
UNTRAINED = [0.0, 0.0, 1.0, 0.0, 0.0]


def _measures() -> dict[str, Column]:
    """Recency, frequency and amount on a scale where equal steps are equal factors."""
    return {
        "r": F.log2(F.lit(1) + F.greatest("recency_days", F.lit(0))),
        "f": F.log2(F.lit(1) + F.col("frequency")),
        "m": F.log2(F.lit(1) + F.greatest("monetary", F.lit(0))) / 4,
    }


def fitted(cells: list[tuple[float, float, float, int, int]]) -> list[float]:
    """Coefficients for ``1, r, f, m, r * f`` from cells ``(r, f, m, customers, of which ordering)``."""
    table = np.array(sorted(cells), float).reshape(-1, 5)
    r, f, m, n, ordering = table.T
    if not 0 < ordering.sum() < n.sum():
        return UNTRAINED
    x = np.stack([np.ones_like(r), r, f, m, r * f], axis=1)
    weights = np.zeros(x.shape[1])
    for _ in range(STEPS):
        likely = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (ordering - n * likely) - RIDGE * weights
        curvature = (x * (n * likely * (1 - likely))[:, None]).T @ x + RIDGE * np.eye(len(weights))
        weights = weights + np.linalg.solve(curvature, slope)
    return weights.tolist()


def with_outcome(features: DataFrame, orders: DataFrame, dates: list) -> DataFrame:
    """Add ``ordered_next_month``: whether the customer orders within a month from the date."""
    day = F.to_date("created_at")
    months = F.filter(F.array(*[F.lit(d) for d in dates]), lambda d: (d <= day) & (day < F.add_months(d, 1)))
    ordering = orders.select(*CUSTOMER, F.explode(months).alias("snapshot_date")).distinct().withColumn("ordered_next_month", F.lit(True))
    joined = features.join(ordering, ["snapshot_date", *CUSTOMER], "left")
    return joined.withColumn("ordered_next_month", F.coalesce("ordered_next_month", F.lit(False)))


def predicted(rows: DataFrame, train: list, dates: list) -> DataFrame:
    """Score the rows of ``dates`` with models learned from those of the ``train`` dates."""
    similar = {n: (F.round(c * 2) / 2).alias(n) for n, c in _measures().items()}
    counted = rows.where(F.col("snapshot_date").isin(train)).groupBy(F.add_months("snapshot_date", 1).alias("over"), *similar.values())
    cells = bounded_rows(counted.agg(F.count("*").alias("n"), F.count_if("ordered_next_month").alias("ordering")))
    models = [(d, fitted([tuple(c)[1:] for c in cells if c["over"] <= d])) for d in dates]
    models = checked_broadcast(rows.sparkSession.createDataFrame(models, "snapshot_date date, weights array<double>"))
    r, f, m = _measures().values()
    terms = [F.lit(1.0), r, f, m, r * f]
    total = sum(F.col("weights")[i] * term for i, term in enumerate(terms))
    return rows.join(models, "snapshot_date").select(
        "snapshot_date", *CUSTOMER, "ordered_next_month", (1 / (1 + F.exp(-total))).alias("probability")
    )


def next_month_order_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each customer known at an evaluation date is to order in the month from it."""
    snapshots = read_table(spark, data_dir, "snapshot_dates")
    train, dates = (snapshot_list(snapshots.where(F.col("role") == role)) for role in ("train", "eval"))
    orders = current_orders(read_table(spark, data_dir, "order_lines"), ("customer_email", "created_at", "total_paid"))
    orders = StagedTable(orders.select(*CUSTOMER, "created_at", "total_paid"), fresh_dir(spark, "predictions", "orders")).df
    used = sorted({*train, *dates})
    features = rfm_features(orders, snapshots.where(F.col("role").isin("train", "eval")))
    if not dates:
        return features.select("snapshot_date", *CUSTOMER, F.lit(True).alias("ordered_next_month"), F.lit(0.0).alias("probability")).limit(0)
    rows = StagedTable(with_outcome(features, orders, used), fresh_dir(spark, "predictions", "rows")).df
    return predicted(rows, train, dates)
