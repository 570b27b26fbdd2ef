"""Audits of storage: listings, dataset freshness, export header drift and the ingest log.

Storage is described by a listing table (container, name, size, modification time), which a
cloud inventory export or ``spark.read.format("binaryFile")`` metadata can supply.  All checks
are joins and aggregations over it; the small dimension tables (dataset specs, markets) are the
only broadcast sides and their size is bounded by the number of datasets and markets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.columns import export_path_of_uri
from basketry.operators.dimensions import checked_broadcast
from basketry.sources.exports import header_line
from basketry.sources.tables import read_table

EXPORT_CONTAINER = "raw-exports"
DEFAULT_AS_OF = dt.datetime(2024, 1, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


def _listing(spark: SparkSession, data_dir: str) -> DataFrame:
    # Entries listed twice are copies of each other; keep one.
    return read_table(spark, data_dir, "blob_listing").dropDuplicates(["container", "name"])


def objects_under(listing: DataFrame, container: str, folder: str) -> DataFrame:
    """Objects of ``container`` whose name starts with ``folder + '/'`` (any depth)."""
    return listing.where((F.col("container") == container) & F.startswith(F.col("name"), F.lit(folder + "/")))


def file_manifest(spark: SparkSession, data_dir: str, container: str = EXPORT_CONTAINER, folder: str = "raw/it/orders") -> DataFrame:
    """Every stored object under one folder, once each, with size and modification time."""
    objs = objects_under(_listing(spark, data_dir), container, folder)
    return objs.select(
        "container",
        "name",
        F.substring_index("name", "/", -1).alias("file_name"),
        "size_bytes",
        "last_modified",
    )


def multi_prefix_manifest(spark: SparkSession, data_dir: str, container: str = EXPORT_CONTAINER, extra_folders=("raw/it",)) -> DataFrame:
    """Listings of several folders stacked; an object under two folders appears twice."""
    markets = read_table(spark, data_dir, "markets").select(F.col("export_prefix").alias("prefix"))
    extra = spark.createDataFrame([(f,) for f in extra_folders], "prefix string")
    folders = markets.unionByName(extra).distinct()
    objs = _listing(spark, data_dir).where(F.col("container") == container)
    # One row per folder: a handful of markets; the broadcast's size is checked.
    cond = F.startswith(objs["name"], F.concat(F.col("prefix"), F.lit("/")))
    return objs.join(checked_broadcast(folders), cond).select("prefix", "name", "size_bytes", "last_modified")


def dataset_freshness(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Flag expected datasets whose folder is empty or whose newest object is too old."""
    specs = read_table(spark, data_dir, "dataset_specs").select("dataset", "container", "folder", "max_age_hours")
    objs = _listing(spark, data_dir).where(~F.endswith(F.col("name"), F.lit("/")))
    cond = (objs["container"] == specs["container"]) & F.startswith(objs["name"], F.concat(specs["folder"], F.lit("/")))
    # Specs are a handful of rows: broadcast them to the listing, then keep the newest object
    # per dataset; datasets without objects come back with the small join to the specs.
    newest = (
        objs.join(checked_broadcast(specs), cond)
        .groupBy("dataset")
        .agg(F.max("last_modified").alias("modified_at"))
    )
    newest = specs.select("dataset", "max_age_hours").join(newest, "dataset", "left")
    age = F.timestamp_diff("MICROSECOND", F.col("modified_at"), F.lit(as_of)) / 3600e6
    stale = F.col("modified_at").isNull() | (
        F.col("max_age_hours").isNotNull() & (F.col("age_hours") > F.col("max_age_hours"))
    )
    return newest.withColumn("age_hours", age).select(
        "dataset", "modified_at", "age_hours", stale.alias("is_stale")
    )


def _export_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    exports = read_table(spark, data_dir, "order_exports")
    return exports.select("file_path", "market", "modified_at", header_line(F.col("content")).alias("header"))


def export_column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: does its header hold exactly the required columns; what is missing or extra."""
    headers = _export_headers(spark, data_dir).withColumn("names", F.split("header", "~"))
    specs = read_table(spark, data_dir, "dataset_specs").select(
        F.col("dataset"), F.col("required_columns").alias("required")
    )
    spec_of = F.concat(F.lit("order_exports_"), F.lower(F.col("market")))
    joined = headers.join(checked_broadcast(specs), spec_of == F.col("dataset"), "left")
    req = F.coalesce(F.col("required"), F.array().cast("array<string>"))
    return joined.select(
        F.col("file_path").alias("filenm"),
        (F.array_sort("names") == F.array_sort(req)).alias("matches"),
        F.array_sort(F.array_except(req, F.col("names"))).alias("missing"),
        F.array_sort(F.array_except(F.col("names"), req)).alias("extra"),
    )


def export_header_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct export header layouts with how many files use each and when they were seen."""
    headers = _export_headers(spark, data_dir)
    return headers.groupBy("header").agg(
        F.size(F.split(F.first("header"), "~")).alias("n_columns"),
        F.count(F.lit(1)).alias("n_files"),
        F.min("modified_at").alias("first_seen"),
        F.max("modified_at").alias("last_seen"),
        F.array_sort(F.collect_set("market")).alias("markets"),
    )


def _log_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    log = read_table(spark, data_dir, "stored_exports")
    return log.withColumn("file_path", export_path_of_uri(F.col("filenm")))


def new_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export files in storage that the ingest log has not recorded."""
    objs = _listing(spark, data_dir).where(
        (F.col("container") == EXPORT_CONTAINER)
        & F.startswith(F.col("name"), F.lit("raw/"))
        & F.endswith(F.col("name"), F.lit(".csv"))
    )
    logged = _log_paths(spark, data_dir).select("file_path").distinct()
    return objs.join(logged, objs["name"] == logged["file_path"], "left_anti").select(
        F.col("name").alias("file_path"), "size_bytes", "last_modified"
    )


def ingest_log_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest-log entries whose file no longer exists in storage."""
    names = _listing(spark, data_dir).where(F.col("container") == EXPORT_CONTAINER).select("name")
    log = _log_paths(spark, data_dir)
    return (
        log.join(names, log["file_path"] == names["name"], "left_anti")
        .groupBy("file_path")
        .agg(F.count(F.lit(1)).alias("n_entries"), F.max("ingested_at").alias("last_ingested_at"))
    )


def duplicate_ingests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files the ingest log records more than once (encoded and plain spellings are one file)."""
    return (
        _log_paths(spark, data_dir)
        .groupBy("file_path")
        .agg(
            F.count(F.lit(1)).alias("n_ingests"),
            F.count_distinct("run_id").alias("n_runs"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .where(F.col("n_ingests") >= 2)
    )


def resent_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose content repeats an earlier file exactly, with the original's path.

    Files are grouped by the SHA-256 digest and length of their content, so only a 32-byte key
    per file is shuffled instead of the content itself.
    """
    exports = read_table(spark, data_dir, "order_exports")
    keyed = exports.select(
        "file_path",
        "modified_at",
        F.sha2(F.col("content"), 256).alias("digest"),
        F.length("content").alias("n_chars"),
    )
    groups = keyed.groupBy("digest", "n_chars").agg(
        F.min(F.struct("modified_at", "file_path")).alias("orig"), F.count(F.lit(1)).alias("n_same")
    ).where(F.col("n_same") >= 2)
    return (
        keyed.join(groups, ["digest", "n_chars"])
        .where(F.col("file_path") != F.col("orig.file_path"))
        .select("file_path", F.col("orig.file_path").alias("original_path"), "n_same")
    )


# ---- SQL statements (test oracles over the same tables) ------------------------------------

_PREFIX = "'wasbs://raw-exports@shopstore01.blob.core.example/'"
_LOG_PATH = f"url_decode(CASE WHEN starts_with(filenm, {_PREFIX}) THEN substr(filenm, {len('wasbs://raw-exports@shopstore01.blob.core.example/') + 1}) ELSE filenm END)"
_HEADER = "regexp_replace(regexp_replace(split_part(content, chr(10), 1), '^' || chr(65279), ''), chr(13) || '$', '')"

FILE_MANIFEST_SQL = """
SELECT DISTINCT container, name, regexp_extract(name, '[^/]*$') AS file_name, size_bytes, last_modified
FROM blob_listing WHERE container = 'raw-exports' AND starts_with(name, 'raw/it/orders/')"""

MULTI_PREFIX_MANIFEST_SQL = """
WITH f AS (SELECT export_prefix AS prefix FROM markets UNION SELECT 'raw/it'),
o AS (SELECT DISTINCT container, name, size_bytes, last_modified FROM blob_listing WHERE container = 'raw-exports')
SELECT f.prefix, o.name, o.size_bytes, o.last_modified FROM f JOIN o ON starts_with(o.name, f.prefix || '/')"""

DATASET_FRESHNESS_SQL = """
WITH m AS (
  SELECT s.dataset, s.max_age_hours, max(b.last_modified) AS modified_at
  FROM dataset_specs s LEFT JOIN blob_listing b
    ON b.container = s.container AND starts_with(b.name, s.folder || '/') AND NOT ends_with(b.name, '/')
  GROUP BY 1, 2)
SELECT dataset, modified_at,
       (epoch_us(TIMESTAMPTZ '2024-01-01 12:00:00+00') - epoch_us(modified_at)) / 3600e6 AS age_hours,
       modified_at IS NULL OR (max_age_hours IS NOT NULL AND
         (epoch_us(TIMESTAMPTZ '2024-01-01 12:00:00+00') - epoch_us(modified_at)) / 3600e6 > max_age_hours) AS is_stale
FROM m"""

EXPORT_COLUMN_DRIFT_SQL = f"""
WITH h AS (SELECT file_path, market, string_split({_HEADER}, '~') AS names FROM order_exports),
j AS (SELECT h.file_path, h.names, coalesce(s.required_columns, []) AS req
      FROM h LEFT JOIN dataset_specs s ON s.dataset = 'order_exports_' || lower(h.market))
SELECT file_path AS filenm, list_sort(names) = list_sort(req) AS matches,
       list_sort(list_distinct(list_filter(req, lambda x: NOT list_contains(names, x)))) AS missing,
       list_sort(list_distinct(list_filter(names, lambda x: NOT list_contains(req, x)))) AS extra
FROM j"""

EXPORT_HEADER_CATALOG_SQL = f"""
SELECT {_HEADER} AS header, CAST(len(string_split({_HEADER}, '~')) AS INTEGER) AS n_columns,
       CAST(count(*) AS BIGINT) AS n_files, min(modified_at) AS first_seen, max(modified_at) AS last_seen,
       list_sort(list(DISTINCT market)) AS markets
FROM order_exports GROUP BY 1"""

NEW_EXPORT_FILES_SQL = f"""
SELECT DISTINCT name AS file_path, size_bytes, last_modified FROM blob_listing
WHERE container = 'raw-exports' AND starts_with(name, 'raw/') AND ends_with(name, '.csv')
  AND name NOT IN (SELECT {_LOG_PATH} FROM stored_exports)"""

INGEST_LOG_ORPHANS_SQL = f"""
SELECT {_LOG_PATH} AS file_path, CAST(count(*) AS BIGINT) AS n_entries, max(ingested_at) AS last_ingested_at
FROM stored_exports
WHERE {_LOG_PATH} NOT IN (SELECT name FROM blob_listing WHERE container = 'raw-exports')
GROUP BY 1"""

DUPLICATE_INGESTS_SQL = f"""
SELECT {_LOG_PATH} AS file_path, CAST(count(*) AS BIGINT) AS n_ingests, CAST(count(DISTINCT run_id) AS BIGINT) AS n_runs,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM stored_exports GROUP BY 1 HAVING count(*) >= 2"""

RESENT_EXPORT_FILES_SQL = """
WITH g AS (SELECT file_path, content, count(*) OVER (PARTITION BY content) AS n_same,
                  row_number() OVER (PARTITION BY content ORDER BY modified_at, file_path) AS rn,
                  first_value(file_path) OVER (PARTITION BY content ORDER BY modified_at, file_path) AS original_path
           FROM order_exports)
SELECT file_path, original_path, CAST(n_same AS BIGINT) AS n_same FROM g WHERE n_same >= 2 AND rn > 1"""
