"""Session helpers: where shared job output lives and the settings the jobs expect."""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import SparkSession

#: Settings the jobs are written for.  Adaptive execution re-plans joins and coalesces
#: small shuffle partitions at run time and splits skewed join partitions; checkpoint files of
#: intermediate results are removed once nothing refers to them.
RECOMMENDED_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir`` (or ``setCheckpointDir``).

    Jobs keep their stored tables, staging folders and streaming checkpoints below it, so it
    must be on storage every executor can reach.
    """
    directory = spark.conf.get("spark.checkpoint.dir", None)
    if not directory:
        directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, object store)"
        )
    spark.sparkContext.setCheckpointDir(directory)
    return directory.rstrip("/")


def dataset_home(spark: SparkSession, source: str, *parts: str) -> str:
    """A fixed folder below the shared directory for datasets derived from ``source``.

    The same source always maps to the same folder, so reruns replace their own output and
    jobs over different sources never share a folder.
    """
    slug = re.sub(r"[^A-Za-z0-9]+", "_", source.rstrip("/").rsplit("/", 1)[-1]).strip("_")
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:10]
    return "/".join([shared_dir(spark), "basketry", f"{slug}-{digest}", *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder below the shared directory (for staging and scratch output)."""
    return "/".join([shared_dir(spark), "basketry", "runs", *parts, uuid.uuid4().hex])
