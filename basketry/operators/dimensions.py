"""Small dimension tables that jobs broadcast or expand into expressions.

A table is only broadcast (or collected to build an expression) after its row count has been
checked against a limit, so a dimension that unexpectedly grows with the data fails loudly
instead of flooding every executor's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Row limit for dimension tables handled on the driver or broadcast to all tasks.
MAX_DIMENSION_ROWS = 100_000


def bounded_rows(df: DataFrame, limit: int = MAX_DIMENSION_ROWS) -> list:
    """Collect a dimension table whose size has been checked against ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"dimension table has more than {limit} rows; it cannot be collected")
    return rows


def checked_broadcast(df: DataFrame, limit: int = MAX_DIMENSION_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``limit`` rows, else ``df`` left to the planner."""
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df
