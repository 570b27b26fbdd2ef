"""Reading the shop's Parquet tables from a folder holding ``<name>.parquet`` datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load one table; projections and filters applied later are pushed into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def parquet_scan(spark: SparkSession, uri: str) -> DataFrame:
    """Load a Parquet dataset from any Hadoop-compatible URI (footer schema, no merge)."""
    return spark.read.parquet(uri)


def sql_path_scan(spark: SparkSession, uri: str, select: str = "*") -> DataFrame:
    """Query a Parquet dataset by its path from SQL, without registering a table."""
    quoted = uri.replace("`", "``")
    return spark.sql(f"SELECT {select} FROM parquet.`{quoted}`")
