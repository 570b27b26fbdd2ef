"""SentencePiece ids of whole texts and back, through a table of distinct marked words.

SentencePiece puts a marker before the text and for every space, and cuts the result into pieces.
In the vocabularies meant here a piece holds a marker at its start only (or is nothing but
markers), so pieces never reach from a word into the next one: each distinct marked word is
segmented once and the ids are joined back by position.  ``processor`` refuses a model for which this does not hold.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from basketry.llm.chunk_table import ChunkTable
from basketry.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
MARKER = "▁"

#: Several markers before a word may form one piece with it.
_RUN = re.compile(f"^ |  |{MARKER}")
_MARKED_WORD = re.compile(f"[ {MARKER}]+[^ {MARKER}]*")


@cache
def processor(model_file: str) -> SentencePieceProcessor:
    """The loaded model, once per Python worker."""
    model = SentencePieceProcessor(model_file=model_file)
    crossing = any(MARKER in model.id_to_piece(i).lstrip(MARKER) for i in range(model.get_piece_size()))
    if crossing or model.encode("a b") != model.encode("a") + model.encode("b"):
        raise ValueError(f"{model_file} can't be applied word by word")
    return model


@cache
def piece_encoder(model_file: str) -> Callable[[str], bytes]:
    """Encodes a text to little-endian 32-bit ids."""
    model = processor(model_file)
    # the model marks the start of what it encodes, so a word goes in without its own marker
    words = ChunkTable(lambda word: model.encode(word) if word else [model.piece_to_id(MARKER)])

    def encode(text: str) -> bytes:
        if not text:
            return b""
        found = [word[1:] for word in _MARKED_WORD.findall(" " + text)] if _RUN.search(text) else text.split(" ")
        return b"".join(map(words.__getitem__, found))

    return encode


def model_path(name: str = MODEL) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs(doc_id, text)`` -> ``(doc_id, ids)``, ending with the model's end id.

    A null text counts as empty and has the end id only; other columns are dropped.
    """

    def encode(batches):
        encoder, end = piece_encoder(model_file), np.array([processor(model_file).eos_id()], "<u4").tobytes()
        for batch in batches:
            ids = [encoder(text or "") + end for text in batch.column(1).to_pylist()]
            offsets = np.cumsum([0, *map(len, ids)]) // 4
            values = pa.array(np.frombuffer(b"".join(ids), np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)], ["doc_id", "ids"]
            )

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decoded(ids: str, model_file: str):
    """A column with the text of the id arrays in column ``ids``."""

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        model, flat = processor(model_file), column.flatten().to_numpy()
        ends = np.cumsum([0, *pc.list_value_length(column).fill_null(0).to_pylist()])
        texts = [model.decode(flat[a:b].tolist()) for a, b in zip(ends, ends[1:])]
        return pa.array(texts, pa.string(), mask=column.is_null().to_numpy(zero_copy_only=False))

    return decode(ids)


def encode_and_decode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text for the ``documents`` table."""
    model_file = model_path()
    ids = encode_texts(read_table(spark, data_dir, "documents"), model_file)
    return ids.withColumn("decoded", decoded("ids", model_file)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
