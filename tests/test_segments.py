"""Segmentation laws, the silhouette against a brute-force computation, calendar anchoring."""

import datetime as dt
import itertools
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from basketry.sources.calendar import calendar


def _scaled(spark, points):
    """Points of one training snapshot, and the table of snapshots."""
    rows = [(dt.date(2023, 1, 1), "IT", str(i), *map(float, p)) for i, p in enumerate(points)]
    scaled = spark.createDataFrame(rows, "snapshot_date date, market string, customer_email string, r_scaled double, f_scaled double, m_scaled double")
    return scaled, spark.createDataFrame([(dt.date(2023, 1, 1), "train")], "snapshot_date date, role string")


@pytest.mark.parametrize("freq,alias", [("D", "D"), ("B", "B"), ("W", "W-SUN"), ("MS", "MS"), ("ME", "ME"), ("QS", "QS")])
def test_calendar_equals_pandas_date_range(spark, freq, alias):
    starts = spark.createDataFrame([("IT", dt.date(2022, 1, 1)), ("SK", dt.date(2022, 3, 14)), ("XX", dt.date(2024, 2, 1))],
                                   "market string, calendar_start date")
    end = dt.date(2023, 12, 31)
    got = calendar(starts, [freq], end).toPandas()
    for market, start in [("IT", "2022-01-01"), ("SK", "2022-03-14"), ("XX", "2024-02-01")]:
        want = list(pd.date_range(start, end.isoformat(), freq=alias))[::-1]
        mine = got[got["market"] == market].sort_values("position")
        assert [pd.Timestamp(x) for x in mine["created_dt"]] == want
        assert list(mine["position"]) == list(range(len(want)))
