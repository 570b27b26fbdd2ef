"""Comparing what was exported with what the shop backend has."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.current import current_orders
from basketry.plans.ingest import ingest_records, typed_orders
from basketry.sources.exports import export_records, exports_as_files
from basketry.sources.tables import read_table

ORDER = ["market", "increment_id"]


def exported_orders(exports: DataFrame, specs: DataFrame) -> DataFrame:
    """Each exported order with its last record's status and amount, and its number of records.

    The last record is that of the newest file; of files equally new, the one with the greatest path.
    """
    kept = ("filenm", "market", "record_no")
    records = typed_orders(ingest_records(export_records(exports_as_files(exports)), specs, ["increment_id", "status", "total_paid"], kept), kept)
    files = exports.select(F.col("file_path").alias("filenm"), "modified_at")
    last = F.max(F.struct("modified_at", "filenm", "record_no", "status", "total_paid")).alias("last")
    return (
        records.where("increment_id != ''")
        .join(files, "filenm")
        .groupBy(*ORDER)
        .agg(F.count("*").alias("n_exported"), last)
        .select(*ORDER, "n_exported", F.col("last.status").alias("export_status"), F.col("last.total_paid").alias("export_paid"))
    )


def reconciled(exported: DataFrame, backend: DataFrame) -> DataFrame:
    """Match both sides by order; null equals only null."""
    backend = backend.select(*ORDER, F.lit(True).alias("known"), F.col("status").alias("backend_status"), F.col("total_paid").alias("backend_paid"))
    same = F.col("export_status").eqNullSafe(F.col("backend_status")) & F.col("export_paid").eqNullSafe(F.col("backend_paid"))
    outcome = (
        F.when(F.col("known").isNull(), "export_only").when(F.col("n_exported").isNull(), "backend_only").when(same, "match").otherwise("mismatch")
    )
    return exported.join(backend, ORDER, "full").select(
        *ORDER, F.coalesce("n_exported", F.lit(0)).cast("bigint").alias("n_exported"),
        "export_status", "backend_status", "export_paid", "backend_paid", outcome.alias("outcome"),
    )


def export_vs_backend_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders missing from the audit exports or the backend, or with another status or amount paid."""
    exported = exported_orders(read_table(spark, data_dir, "audit_exports"), read_table(spark, data_dir, "dataset_specs"))
    return reconciled(exported, current_orders(read_table(spark, data_dir, "order_lines"), ("status", "total_paid")))
