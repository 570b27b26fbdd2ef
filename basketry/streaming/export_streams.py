"""Picking up raw export files as they land in storage and ingesting each exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketry.operators.dimensions import checked_broadcast
from basketry.operators.safe_write import read_dataset, replace_partitions
from basketry.plans.ingest import ingest_exports
from basketry.sources.paths import qualified


def read_export_file_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Whole export files landing below ``landing`` (any depth), oldest first.

    Each row is one file: ``filenm`` (its path below ``landing``, percent-escapes decoded),
    ``modified_at`` and ``content``.  The file source records every processed file in the
    checkpoint, so a restarted stream neither skips nor repeats a file.
    """
    root = qualified(spark, landing) + "/"
    reader = spark.readStream.format("text").option("wholetext", True).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = reader.load(landing)
    uri = F.col("_metadata.file_path")
    rel = F.when(F.startswith(uri, F.lit(root)), F.substring(uri, len(root) + 1, 1 << 30)).otherwise(uri)
    decoded = F.coalesce(F.try_url_decode(F.regexp_replace(rel, r"\+", "%2B")), rel)
    return files.select(
        decoded.alias("filenm"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("content"),
    )


def with_market(files: DataFrame, markets: DataFrame) -> DataFrame:
    """Tag each file with the market whose export folder holds it."""
    prefixes = checked_broadcast(markets.select("market", F.col("export_prefix").alias("_prefix")))
    joined = files.join(prefixes, F.startswith(files["filenm"], F.concat(F.col("_prefix"), F.lit("/"))), "left")
    return joined.drop("_prefix")


def ingest_batch(files: DataFrame, batch_id: int, markets: DataFrame, specs: DataFrame, sink: str) -> None:
    """Ingest one batch of files; a replayed batch replaces itself."""
    if files.isEmpty():
        return
    rows = ingest_exports(with_market(files, markets), specs)
    replace_partitions(rows.withColumn("batch", F.lit(batch_id)), sink, "batch", [batch_id])


def export_ingest_stream(
    files: DataFrame, markets: DataFrame, specs: DataFrame, sink: str, checkpoint: str, trigger_once: bool = True
) -> StreamingQuery:
    writer = files.writeStream.foreachBatch(
        lambda df, batch_id: ingest_batch(df, batch_id, markets, specs, sink)
    ).option("checkpointLocation", checkpoint)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_ingested(spark: SparkSession, sink: str) -> DataFrame:
    """The ingested table: every batch, every column seen."""
    return read_dataset(spark, sink).drop("batch")
