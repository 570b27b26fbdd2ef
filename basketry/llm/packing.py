"""Packing tokenised documents into training sequences by minimum bin slack.

A document's ids are cut every 2048 tokens; only the rest at its end has to share a sequence.
How full sequences get depends on the rests' lengths alone, and there are at most 2047 of those.
So Spark counts the rests per length, a subset-sum search over the counts plans which lengths
stand together, and Spark numbers the pieces of each length and looks up their places.  The plan's
size depends on the sequence length, not on the number of documents.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.chunk_table import ChunkTable
from basketry.operators.safe_write import StagedTable
from basketry.operators.sequence import number_in_order
from basketry.session import fresh_dir
from basketry.sources.tables import read_table

SEQUENCE_TOKENS = 2048
#: Closes every document.
END_ID = 1
#: Pieces of one length are numbered in groups of about this many.
GROUP_PIECES = 100_000

#: The vocabulary as ranks, its one special token, and the pattern that splits a text into words.
RANKS = "byte_bpe_50k.tiktoken"
SPECIAL, SPECIAL_ID = "<|endoftext|>", 50256
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_LONG_SPACE = re.compile(r" \s")
_SPACE_BEFORE_WORD = re.compile(r" (?=\S)")


@cache
def byte_encoder(ranks_file: str) -> Callable[[str], bytes]:
    """Encodes a text to little-endian 32-bit ids, the special token's string to its own id."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    starts = ChunkTable(encoding.encode_ordinary)
    words = ChunkTable(encoding.encode_ordinary, prefix=" ")

    def encode(text: str) -> bytes:
        # a space belongs to the word after it, but white space after a space to the same token
        first, *rest = _SPACE_BEFORE_WORD.split(text) if _LONG_SPACE.search(text) else text.split(" ")
        return starts[first] + b"".join(map(words.__getitem__, rest))

    special = np.array([SPECIAL_ID], "<u4").tobytes()
    return lambda text: special.join(map(encode, text.split(SPECIAL)))


def pieces(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``docs(doc_id, text)`` -> one row per piece of at most 2048 ids, with the ids' CRC-32."""

    def cut(batches):
        encode, end = byte_encoder(ranks_file), np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                tokens = len(ids) // 4
                for start in range(0, tokens, SEQUENCE_TOKENS):
                    length = min(SEQUENCE_TOKENS, tokens - start)
                    rows.append((doc_id, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)]), tokens))
            columns = [pa.array(column, pa.int64()) for column in zip(*rows)] or [pa.array([], pa.int64())] * 5
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The multiset of lengths with the largest sum up to ``capacity``: length -> times used.

    Bit ``s`` of ``reach`` is set if some lengths add up to ``s``.  Times are tried as powers of
    two and a rest, and the sets before each step lead back from the best sum to the lengths.
    """
    reach, steps, room = 1, [], (1 << (capacity + 1)) - 1
    for length in sorted(counts, reverse=True):
        left, times = min(counts[length], capacity // length), 1
        while left and not reach >> capacity:
            times = min(times, left)
            steps.append((length, times, reach))
            reach |= reach << (length * times) & room
            left, times = left - times, times * 2
    best, used = reach.bit_length() - 1, {}
    for length, times, before in reversed(steps):
        if not before >> best & 1:
            used[length] = used.get(length, 0) + times
            best -= length * times
    return used


def plan(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> Iterator[tuple[int, dict[int, int]]]:
    """Yield ``(repeats, length -> times)`` until every counted piece has a sequence.

    Each sequence holds the longest piece left and what fills the remaining slack best; the same
    filling is repeated while the counts last.
    """
    counts = {length: n for length, n in counts.items() if n}
    while counts:
        longest = max(counts)
        others = dict(counts)
        others[longest] -= 1
        used = fullest({k: n for k, n in others.items() if n}, capacity - longest)
        used[longest] = used.get(longest, 0) + 1
        repeats = min(counts[length] // times for length, times in used.items())
        yield repeats, used
        for length, times in used.items():
            counts[length] -= repeats * times
            if not counts[length]:
                del counts[length]


def pack(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``docs(doc_id, text)`` -> one row per piece with its ``sequence_id`` and ``offset`` there.

    A null or empty text is its end id alone.  Pieces fill their sequence from offset 0 without
    gaps.  Other columns are dropped; an empty input gives an empty result.
    """
    spark = docs.sparkSession
    cut = StagedTable(pieces(docs, ranks_file), fresh_dir(spark, "packing")).df
    counts = {row["length"]: row["n"] for row in cut.groupBy("length").agg(F.count("*").alias("n")).collect()}

    places, taken, sequence = [], dict.fromkeys(counts, 0), 0
    for repeats, used in plan(counts):
        offset = 0
        for length, times in used.items():
            places.append((length, taken[length], taken[length] + repeats * times, times, sequence, offset))
            taken[length] += repeats * times
            offset += length * times
        sequence += repeats
    table = spark.createDataFrame(places, "size long, first long, last long, times long, sequence long, begin long")

    groups = max(64, sum(counts.values()) // GROUP_PIECES)
    cut = cut.withColumn("group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    numbered = number_in_order(
        cut, ["length"], ["group", "doc_id", "start"], F.col("group"), position="rank", materialize=False
    )
    here = (F.col("length") == F.col("size")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last"))
    # one row per filling and length in it: bounded by the sequence length
    return numbered.join(F.broadcast(table), here).select(
        *cut.columns[:-1],
        (F.col("sequence") + F.floor((F.col("rank") - F.col("first")) / F.col("times"))).alias("sequence_id"),
        (F.col("begin") + F.col("length") * ((F.col("rank") - F.col("first")) % F.col("times"))).alias("offset"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the whole ``documents`` table."""
    return pack(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
