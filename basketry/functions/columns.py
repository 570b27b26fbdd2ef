"""Column expressions shared by the jobs.  All are built-in Spark expressions (JVM, codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Label patterns the shop backend writes into discount and coupon fields when no real
#: discount exists.  They are SQL LIKE patterns, matched case-sensitively; the ``_`` in the
#: second one matches any single character (so ``shipping-assignments`` matches too).
JUNK_LABEL_PATTERNS = ("%Default Stock%", "%shipping_assignments%")

#: Prefix of ingest-log file URIs in front of the path inside the raw-exports container.
EXPORT_URI_PREFIX = "wasbs://raw-exports@shopstore01.blob.core.example/"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_junk_label(c) -> Column:
    """True when a discount or coupon label is one of the backend's placeholder labels."""
    c = _col(c)
    cond = None
    for pattern in JUNK_LABEL_PATTERNS:
        term = c.like(pattern)
        cond = term if cond is None else (cond | term)
    return F.coalesce(cond, F.lit(False))


def null_junk_label(c) -> Column:
    """The label, or null when it is a placeholder; every other value ('' included) is kept."""
    return F.when(is_junk_label(c), F.lit(None).cast("string")).otherwise(_col(c))


def registration_flag(guest_flag) -> Column:
    """'unregistered' when the guest flag is null or 1, otherwise 'registered'."""
    g = _col(guest_flag)
    return (
        F.when(g.isNull(), F.lit("unregistered"))
        .when(g.try_cast("double") == 1, F.lit("unregistered"))
        .otherwise(F.lit("registered"))
    )


def is_unregistered(guest_flag) -> Column:
    g = _col(guest_flag)
    return g.isNull() | F.coalesce(g.try_cast("double") == 1, F.lit(False))


def swap_quotes(c) -> Column:
    """Every ``'`` becomes ``"`` (billing address and extension attributes)."""
    return F.translate(_col(c), "'", '"')


def normalize_payment(c) -> Column:
    """Delete ``"`` then turn ``'`` into ``"`` - one translate does both in a single pass."""
    return F.translate(_col(c), "'\"", '"')


def normalize_items(c) -> Column:
    """Like :func:`normalize_payment`, then drop the colon from ``Gift from rule:``."""
    return F.replace(normalize_payment(c), F.lit("Gift from rule:"), F.lit("Gift from rule"))


def email_norm(c) -> Column:
    """E-mail normal form: surrounding white space removed, then lower-cased."""
    return F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))


def month_start(ts) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def export_path_of_uri(uri) -> Column:
    """Path inside the raw-exports container of an ingest-log URI, percent-escapes decoded."""
    c = _col(uri)
    stripped = F.when(
        F.startswith(c, F.lit(EXPORT_URI_PREFIX)), F.substring(c, len(EXPORT_URI_PREFIX) + 1, 1 << 30)
    ).otherwise(c)
    return F.coalesce(F.try_url_decode(F.regexp_replace(stripped, r"\+", "%2B")), stripped)


def days_between(later, earlier) -> Column:
    """``later - earlier`` in days with fractions (timestamps to the microsecond)."""
    return F.timestamp_diff("MICROSECOND", _col(earlier), _col(later)) / 86400e6


def run_date() -> Column:
    """Today's date (the session's current date), the default reference day of calendars."""
    return F.current_date()


#: Amounts and other decimal quantities are added in integer micro-units: exact, and
#: independent of the order rows are added in (floating-point sums are not, so they would
#: change with partitioning).
MICRO = 1_000_000


def _is_finite(c) -> Column:
    return F.abs(_col(c)) < float("inf")  # NaN is greater than infinity


def micro_units(c) -> Column:
    """A decimal quantity (an amount, a number of days) as a whole number of micro-units.

    NaN and infinity have none and give null.
    """
    return F.when(_is_finite(c), F.round(_col(c) * float(MICRO)).cast("bigint"))


def exact_total(units) -> Column:
    """Sum of whole numbers in a decimal, which has room for more than 64 bits."""
    return F.sum(_col(units).cast("decimal(19,0)")).cast("double")


def exact_sum(c) -> Column:
    """Exact sum of a column to the micro-unit (nulls skipped; null when there are no values).

    NaN and infinite values decide the sum as they do in floating point.
    """
    decisive = F.sum(F.when(~_is_finite(c), _col(c)))
    return F.coalesce(decisive, exact_total(micro_units(c)) / float(MICRO))


def exact_avg(c) -> Column:
    """Exact mean of a column to the micro-unit (nulls skipped; null when there are no values)."""
    return exact_sum(c) / F.count(_col(c))


def exact_sum_sql(c: str) -> str:
    """:func:`exact_sum` written in SQL, for statements of the queries."""
    return f"(CAST(sum(CAST(round(({c}) * CAST(1000000 AS DOUBLE)) AS BIGINT)) AS DOUBLE) / CAST(1000000 AS DOUBLE))"


def exact_avg_sql(c: str) -> str:
    """:func:`exact_avg` written in SQL."""
    return f"({exact_sum_sql(c)} / count({c}))"
