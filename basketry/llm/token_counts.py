"""Token counts of whole texts by batch encoding in Arrow functions.

Only lengths leave the Python workers.  Texts are cut at spaces where no piece can cross, and the
parts are encoded in batches of about equal bytes, so a very long text costs neither more memory
nor more time per byte than many short ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.piece_encoding import MARKER, model_path, processor
from basketry.sources.tables import read_table

#: Characters per part of a long text, and per batch given to the tokenizer.
PART_CHARS = 2_000
BATCH_CHARS = 200_000
#: A document above this many tokens does not fit one training window.
TOKEN_LIMIT = 4096

#: The model marks the start of what it encodes as it marks a space, so a single space between
#: other characters can be replaced by a cut.
_SAFE_BOUNDARY = re.compile(f"(?<=[^ {MARKER}]) (?=[^ {MARKER}])")


def parts(text: str) -> Iterator[str]:
    """Cut a text at safe boundaries; the parts have together the tokens of the text."""
    start = 0
    while len(text) - start > PART_CHARS and (cut := _SAFE_BOUNDARY.search(text, start + PART_CHARS)):
        yield text[start : cut.start()]
        start = cut.end()
    yield text[start:]


def token_count(text: str, model_file: str):
    """A column with the number of tokens of column ``text`` (0 for null and empty texts)."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        model, totals = processor(model_file), np.zeros(len(texts), np.int64)
        batch, rows, size = [], [], 0

        def flush():
            np.add.at(totals, rows, [len(ids) for ids in model.encode(batch, num_threads=1)])
            batch.clear()
            rows.clear()

        for row, value in enumerate(texts):
            for part in parts(value.as_py() or ""):
                batch.append(part)
                rows.append(row)
                size += len(part)
                if size >= BATCH_CHARS:
                    flush()
                    size = 0
        if batch:
            flush()
        return pa.array(totals)

    return count(text)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every text of the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count("text", model_path()).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
