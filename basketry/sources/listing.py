"""Storage listings as tables.

A listing table has one row per stored object: ``container``, ``name`` (path inside the
container), ``size_bytes`` and ``last_modified``.  Cloud inventories export such tables; for any
Hadoop-compatible location the same table comes from the ``binaryFile`` source's metadata
(the file content column is never selected, so it is not read).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.sources.paths import path_exists, qualified


def storage_listing(spark: SparkSession, root: str, container: str) -> DataFrame:
    """Every file below ``root`` (any depth) as a listing of ``container``.

    A missing folder gives an empty listing.  Like other Spark file sources, names starting with
    ``_`` or ``.`` are skipped.
    """
    schema = "container string, name string, size_bytes bigint, last_modified timestamp"
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    prefix = qualified(spark, root) + "/"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    rel = F.when(F.startswith("path", F.lit(prefix)), F.substring("path", len(prefix) + 1, 1 << 30)).otherwise(F.col("path"))
    return files.select(
        F.lit(container).alias("container"),
        rel.alias("name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("last_modified"),
    )
