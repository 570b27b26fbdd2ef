"""Per-market calendars: dates from a start date to a reference day at a given frequency.

A daily spine is generated with ``sequence`` and filtered by the frequency's anchor, so the
start date appears only if it falls on the anchor (as in calendar generators that anchor
weekly dates on Sundays and monthly dates on month starts or ends).  Hours are plain clock times:
every full day has 24.  Times are numbered from 0 for the newest (or the oldest), per market and
frequency.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.functions.columns import run_date
from basketry.sources.tables import read_table

DEFAULT_AS_OF = dt.date(2023, 12, 31)


def _anchor(freq: str, d: Column) -> Column:
    """Whether date ``d`` falls on the anchor of frequency ``freq``."""
    dow = F.dayofweek(d)  # 1 = Sunday ... 7 = Saturday
    rules = {
        "D": F.lit(True),
        "B": (dow >= 2) & (dow <= 6),
        "W": dow == 1,
        "MS": F.dayofmonth(d) == 1,
        "ME": d == F.last_day(d),
        "M": d == F.last_day(d),
        "QS": (F.dayofmonth(d) == 1) & (F.month(d) % 3 == 1),
        "QE": (d == F.last_day(d)) & (F.month(d) % 3 == 0),
        "YS": (F.dayofmonth(d) == 1) & (F.month(d) == 1),
        "YE": (F.dayofmonth(d) == 31) & (F.month(d) == 12),
    }
    if freq not in rules:
        raise ValueError(f"unsupported frequency {freq!r}; use one of {sorted(rules)}")
    return rules[freq]


def calendar(
    starts: DataFrame,
    freqs,
    as_of: dt.date | dt.datetime | None = DEFAULT_AS_OF,
    key: str = "market",
    newest_first: bool = True,
) -> DataFrame:
    """``starts(key, calendar_start)`` -> ``(key, freq, created_dt, position)``.

    ``as_of`` is the last day or, for hours (``h``), the last moment; None means today
    (``run_date``).  Position 0 is the newest time, or the oldest without ``newest_first``.
    """
    last = (run_date() if as_of is None else F.lit(as_of)).cast("timestamp_ntz")
    starts = starts.where(F.col("calendar_start") <= last)

    def spine(step: str, end: Column) -> DataFrame:
        first = F.col("calendar_start").cast("timestamp_ntz")
        return starts.select(key, F.explode(F.sequence(first, end, F.expr(step))).alias("d"))

    days = spine("interval 1 day", last)
    parts = [
        (spine("interval 1 hour", last) if f == "h" else days.where(_anchor(f, F.to_date("d")))).select(
            key, F.lit(f).alias("freq"), "d"
        )
        for f in freqs
    ]
    cal = parts[0]
    for p in parts[1:]:
        cal = cal.unionByName(p)
    # A market's calendar has one row per hour at most, so the window's partitions stay small.
    w = Window.partitionBy(key, "freq").orderBy(F.col("d").desc() if newest_first else F.col("d"))
    return cal.select(
        key,
        "freq",
        F.col("d").alias("created_dt"),
        (F.row_number().over(w) - 1).cast("int").alias("position"),
    )


def country_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendars of every market at daily, business-day, weekly, month and quarter frequencies."""
    markets = read_table(spark, data_dir, "markets").select("market", "calendar_start")
    return calendar(markets, ("D", "B", "W", "MS", "ME", "QS"))


#: Reference moment of the hourly calendars.
HOURLY_AS_OF = dt.datetime(2023, 12, 31, 12, 34, 56)


def country_calendar_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendars of every market by the hour and at quarter and year ends, oldest first."""
    markets = read_table(spark, data_dir, "markets").select("market", "calendar_start")
    return calendar(markets, ("h", "QE", "YS", "YE"), HOURLY_AS_OF, newest_first=False)


COUNTRY_CALENDAR_HOURLY_SQL = """
WITH h AS (SELECT market, unnest(generate_series(CAST(calendar_start AS TIMESTAMP), TIMESTAMP '2023-12-31 12:34:56', INTERVAL 1 HOUR)) AS t FROM markets),
f AS (
  SELECT market, 'h' AS freq, t FROM h
  UNION ALL SELECT market, 'QE', t FROM h WHERE hour(t) = 0 AND CAST(t AS DATE) = last_day(t) AND month(t) % 3 = 0
  UNION ALL SELECT market, 'YS', t FROM h WHERE hour(t) = 0 AND month(t) = 1 AND day(t) = 1
  UNION ALL SELECT market, 'YE', t FROM h WHERE hour(t) = 0 AND month(t) = 12 AND day(t) = 31)
SELECT market, freq, t AS created_dt,
       CAST(row_number() OVER (PARTITION BY market, freq ORDER BY t) - 1 AS INTEGER) AS position
FROM f"""

COUNTRY_CALENDAR_SQL = """
WITH d AS (SELECT market, CAST(unnest(generate_series(calendar_start, DATE '2023-12-31', INTERVAL 1 DAY)) AS DATE) AS d FROM markets),
f AS (
  SELECT market, 'D' AS freq, d FROM d
  UNION ALL SELECT market, 'B', d FROM d WHERE isodow(d) <= 5
  UNION ALL SELECT market, 'W', d FROM d WHERE isodow(d) = 7
  UNION ALL SELECT market, 'MS', d FROM d WHERE day(d) = 1
  UNION ALL SELECT market, 'ME', d FROM d WHERE d = last_day(d)
  UNION ALL SELECT market, 'QS', d FROM d WHERE day(d) = 1 AND month(d) IN (1, 4, 7, 10))
SELECT market, freq, CAST(d AS TIMESTAMP) AS created_dt,
       CAST(row_number() OVER (PARTITION BY market, freq ORDER BY d DESC) - 1 AS INTEGER) AS position
FROM f"""
