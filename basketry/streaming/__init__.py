"""Structured Streaming versions of the ingest and upsert jobs.

Every stream keeps its progress in a checkpoint folder.  Sinks are either Spark's Parquet file
sink (exactly once by itself) or ``foreachBatch`` merges written so that replaying a batch after
a restart leaves the same result: per-batch output goes to a folder named after the batch id
and is replaced, not appended, and merges take maxima, so an older version never wins.
"""
