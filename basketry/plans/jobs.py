"""SQL jobs that replace a stored Parquet table (see ``basketry.operators.safe_write``).

``run_sql_job`` binds an optional source DataFrame under a view name unique to the job, runs the
caller's SQL (``{}`` stands for the source; literal braces are doubled) and replaces the
destination.  The SQL is parsed and analysed before anything is written, so invalid SQL fails
without touching the destination; the destination is replaced only after the new result is
completely written, so a job may read its own destination.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from basketry.operators.safe_write import finish_swap, replace_dataset
from basketry.session import dataset_home
from basketry.sources.tables import parquet_scan, table_path


def run_sql_job(spark: SparkSession, sql: str, destination: str, source: DataFrame | None = None) -> str:
    """Run ``sql`` (over ``source`` when given) and replace ``destination`` with the result."""
    view = None
    if source is not None:
        view = f"job_source_{uuid.uuid4().hex}"
        source.createOrReplaceTempView(view)
        sql = sql.format(view)
    try:
        result = spark.sql(sql)
        replace_dataset(result, destination)
    finally:
        if view is not None:
            spark.catalog.dropTempView(view)
    return destination


def etl_job(spark: SparkSession, source_uri: str, destination: str, sql: str) -> DataFrame:
    """Extract a Parquet dataset, transform it with SQL, load the result over ``destination``."""
    finish_swap(spark, source_uri)  # the source may be a destination whose last job was stopped
    run_sql_job(spark, sql, destination, parquet_scan(spark, source_uri))
    return parquet_scan(spark, destination)


def transform_load_job(spark: SparkSession, destination: str, sql: str) -> DataFrame:
    """Run self-contained SQL (reading datasets by path) and load the result over ``destination``."""
    run_sql_job(spark, sql, destination)
    return parquet_scan(spark, destination)


def etl_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy order lines through an ETL job with ``select * from {}``."""
    return etl_job(
        spark, table_path(data_dir, "order_lines"), dataset_home(spark, data_dir, "etl_job"), "select * from {}"
    )


def transform_load_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per market of the order lines, computed by SQL that names the dataset's path."""
    path = table_path(data_dir, "order_lines").replace("`", "``")
    sql = f"select market, count(*) as n_rows from parquet.`{path}` group by market"
    return transform_load_job(spark, dataset_home(spark, data_dir, "transform_load_job"), sql)


ETL_JOB_SQL = "SELECT * FROM order_lines"
TRANSFORM_LOAD_JOB_SQL = "SELECT market, CAST(count(*) AS BIGINT) AS n_rows FROM order_lines GROUP BY market"
