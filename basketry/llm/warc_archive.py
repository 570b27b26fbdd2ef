"""Content-addressed web archive: every payload is stored once, WARC headers beside it.

An archive is two Parquet datasets.  ``payloads`` holds each distinct payload under its SHA-256
digest; ``records`` holds the exact WARC header of every record and the digest of its payload.
Reading joins them, checks each payload against its digest and gives the original records back.

Of records with equal payloads of at least 1000 bytes, the one with the largest page id is the
``response`` and the others are ``revisit`` records that refer to it.  Smaller payloads are always
``response`` records, though also stored once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.safe_write import StagedTable
from basketry.session import fresh_dir
from basketry.sources.tables import read_table

#: Payloads from this size on are referred to instead of being repeated.
REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _line(name: str, *value) -> Column:
    return F.concat(F.lit(f"{name}: "), *value, F.lit("\r\n"))


def _record_id(page_id: str) -> tuple[Column, ...]:
    return F.lit("<urn:page:"), F.col(page_id).cast("string"), F.lit(">")


def _header() -> Column:
    revisit = F.col("response_id").isNotNull()
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "%20")  # a header is one line
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", *_record_id("page_id")),
        _line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _line("WARC-Target-URI", url),
        _line("WARC-Payload-Digest", F.lit("sha1:"), F.col("sha1")),
        F.when(
            revisit,
            F.concat(_line("WARC-Refers-To", *_record_id("response_id")), _line("WARC-Profile", F.lit(REVISIT_PROFILE))),
        ).otherwise(""),
        _line("Content-Type", F.lit("text/html; charset=utf-8")),
        _line("Content-Length", F.when(revisit, 0).otherwise(F.col("size")).cast("string")),
    )


def write_archive(pages: DataFrame, location: str) -> None:
    """Archive ``pages(page_id, url, html)`` in a new folder; null ``html`` is an empty payload.

    A row that repeats a page id adds a record of its own.  Other columns are not archived.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("address", F.sha2("payload", 256))

    found = StagedTable(pages.select("page_id", "address"), fresh_dir(pages.sparkSession, "archive")).df
    repeated = found.groupBy("address").agg(F.max("page_id").alias("owner"), F.count("*").alias("n")).where("n > 1")
    # Few payloads are repeated.  Spark knows the stored table's size and broadcasts it if it is small.
    repeated = StagedTable(repeated.select("address", "owner"), fresh_dir(pages.sparkSession, "archive")).df
    pages = pages.join(repeated, "address", "left")

    once = pages.where("owner is null").select("address", "payload")
    shared = pages.where("owner = page_id").select("address", "payload").dropDuplicates(["address"])
    once.unionByName(shared).write.option("compression", "zstd").parquet(f"{location}/payloads")

    size = F.octet_length("payload")
    refers = (F.col("owner") != F.col("page_id")) & (size >= REVISIT_BYTES)
    pages.select(
        "page_id", "url", "address", F.sha1("payload").alias("sha1"), size.alias("size"), F.when(refers, F.col("owner")).alias("response_id")
    ).select(_header().alias("header"), "address").write.parquet(f"{location}/records")


def read_archive(spark: SparkSession, location: str) -> DataFrame:
    """``(header, payload, record)`` of every record; a damaged payload fails the job.

    ``record`` is the WARC record as bytes.  A revisit record has no body, but ``payload`` is the
    full one it stands for.
    """
    records, payloads = (spark.read.parquet(f"{location}/{name}") for name in ("records", "payloads"))
    damaged = F.raise_error(F.concat(F.lit("payload does not match its digest "), F.col("address")))
    verified = F.when(F.sha2("payload", 256) == F.col("address"), F.col("payload")).otherwise(damaged.cast("binary"))
    body = F.when(header_field("WARC-Type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    end = F.lit(b"\r\n\r\n")
    return (
        records.join(payloads, "address", "left")
        .select("header", verified.alias("payload"))
        .withColumn("record", F.concat(F.col("header").cast("binary"), F.lit(b"\r\n"), body, end))
    )


def header_field(name: str, pattern: str = r"[^\r]*") -> Column:
    """The value of a field in column ``header``, null if it has none."""
    return F.nullif(F.regexp_extract("header", rf"\n{name}: ({pattern})\r", 1), F.lit(""))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the whole ``pages`` table and describe every record read back."""
    location = fresh_dir(spark, "archive")
    write_archive(read_table(spark, data_dir, "pages"), location)

    def page(field: str) -> Column:
        return F.regexp_extract(header_field(field), r"<urn:page:(-?\d+)>", 1).cast("long")

    return read_archive(spark, location).select(
        page("WARC-Record-ID").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"),
    )
