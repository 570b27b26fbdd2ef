"""basketry: order analytics for a multi-market online shop, built on Spark DataFrames.

The package is organised by role:

* ``functions``  - column expressions (label cleaning, quote rewriting, e-mail normal form, ...)
* ``sources``    - readers: Parquet tables, raw ``~``-separated export files, storage listings, calendars
* ``operators``  - reusable DataFrame -> DataFrame building blocks (current orders, skew-safe
                   sequence numbering, safe dataset replacement, connected components, ...)
* ``plans``      - the jobs and reports, each a function of ``(spark, data_dir)``
* ``streaming``  - Structured Streaming versions of the ingest and upsert jobs
"""

__version__ = "0.1.0"
