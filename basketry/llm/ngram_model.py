"""Language-model scores: interpolated modified Kneser-Ney over pairs of words.

Spark counts the pairs in two shuffles.  The first brings equal pairs together and stores them as
sorted arrays of hashes with their counts; the second does the same for words, with what the model
needs to know of each: how often it occurs, how many different words it follows, and how many words
follow it once, twice and more often.  Both are dealt by hash to files of bounded size in the shared
folder.  Scoring tasks map these files into memory, so that all workers of a machine share one copy
and read only the pages that they need.

A text is its words, with the letters A-Z in lower case, and then an end.  The end of one text also
stands before the first word of the next, so one mark serves as both.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.word_hashes import mixed, word_hashes
from basketry.session import fresh_dir
from basketry.sources.tables import read_table

#: Bytes of text per file of the model, about; and tokens that a task counts or scores at a time.
SHARD_BYTES = 24_000_000
COUNT_TOKENS = 5_000_000
SCORE_TOKENS = 1_000_000

#: Stands for the end of a text and for what precedes its first word.
END = np.uint64(0)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)

#: What is stored of a word: occurrences, different words before it, and different words after it
#: that follow once, twice, or more often.
WORD_FIELDS = 5


def _pairs(texts: pa.Array, limit: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first text, tokens, tokens of each text)`` for stretches of about ``limit`` tokens."""
    first, tokens, sizes, held = 0, [], [], 0
    for start, hashes, firsts in word_hashes(texts):
        tokens.append(np.insert(hashes, firsts[1:], END))
        sizes.append(np.diff(firsts) + 1)
        held += len(tokens[-1])
        if held >= limit:
            yield first, np.concatenate(tokens), np.concatenate(sizes)
            first, tokens, sizes, held = start + len(firsts) - 1, [], [], 0
    if tokens:
        yield first, np.concatenate(tokens), np.concatenate(sizes)


def _before(tokens: np.ndarray) -> np.ndarray:
    return np.concatenate([[END], tokens[:-1]])


def _shard(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(hashes), np.int64)


def _pair_keys(before: np.ndarray, words: np.ndarray, bits: int) -> np.ndarray:
    """Hashes of pairs; the leading bits are those of the first word and name the pair's file."""
    keys = mixed(before * _SPREAD + words)
    return keys >> np.uint64(bits) | before >> np.uint64(64 - bits) << np.uint64(64 - bits) if bits else keys


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, where each was found first, and the sums of their values."""
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    return keys[order[starts]], order[starts], np.add.reduceat(values[order], starts, axis=0)


def _ranges(sorted_hashes: np.ndarray, bits: int) -> Iterator[tuple[int, int, int]]:
    """``(shard, start, end)`` for the shards that occur in sorted hashes."""
    shards = _shard(sorted_hashes, bits)
    starts = np.flatnonzero(np.diff(shards, prepend=-1))
    yield from zip(shards[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(shards)])


def _filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if urlparse(uri).scheme in ("", "file"):
        return fs.LocalFileSystem(), urlparse(uri).path
    return fs.FileSystem.from_uri(uri)


def _store(home: str, name: str, arrays: list[np.ndarray]) -> None:
    """Write arrays to one file.  A task that runs again replaces it by an equal one."""
    system, folder = _filesystem(home)
    system.create_dir(folder)
    draft = f"{folder}/{name}-{uuid.uuid4().hex}"
    with system.open_output_stream(draft) as out:
        for array in arrays:
            out.write(np.ascontiguousarray(array).tobytes())
    system.move(draft, f"{folder}/{name}")


@lru_cache(maxsize=None)
def _mapped(home: str, name: str, columns: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes and their counts, mapped from the file.  Remote files are copied once a worker."""
    system, folder = _filesystem(home)
    path = f"{folder}/{name}"
    if system.get_file_info(path).type == fs.FileType.NotFound:
        return np.zeros(0, np.uint64), np.zeros((0, columns), np.uint32)
    if isinstance(system, fs.LocalFileSystem):
        source, size = path, os.path.getsize(path)
    else:
        source = tempfile.TemporaryFile()  # goes when the worker ends
        with system.open_input_stream(path) as stream:
            while block := stream.read(1 << 24):
                source.write(block)
        source.flush()
        size = source.tell()
    n = size // (8 + 4 * columns)
    keys = np.memmap(source, np.uint64, "r", 0, (n,))
    return keys, np.memmap(source, np.uint32, "r", 8 * n, (n, columns))


def _found(home: str, kind: str, bits: int, keys: np.ndarray, columns: int) -> np.ndarray:
    """Stored counts of sorted keys; zeros for those that were never counted."""
    counts = np.zeros((len(keys), columns))
    for shard, start, end in _ranges(keys, bits):
        stored, values = _mapped(home, f"{kind}-{shard}", columns)
        if len(stored):
            at = np.minimum(np.searchsorted(stored, keys[start:end]), len(stored) - 1)
            known = stored[at] == keys[start:end]
            counts[start:end][known] = values[at[known]]
    return counts


def _capped(counts: np.ndarray) -> np.ndarray:
    return np.minimum(counts, 2**32 - 1).astype(np.uint32)


def _count_of_counts(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5]


def _pair_counter(bits: int):
    """Pairs of each stretch of text, counted once each and dealt to the file of their first word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def flush():
            words = np.concatenate(held)
            before = _before(words)
            keys, at, counts = _summed(_pair_keys(before, words, bits), np.ones(len(words), np.uint32))
            # the first words of a file lie together; each is written once, with its number of pairs
            order = np.argsort(before[at], kind="stable")
            before, words, counts = before[at][order], words[at][order], counts[order]
            for shard, start, end in _ranges(before, bits):
                first, sizes = np.unique(before[start:end], return_counts=True)
                parts = (first, sizes.astype(np.uint32), words[start:end], counts[start:end].astype(np.uint32))
                yield pa.RecordBatch.from_pydict({"shard": [shard]} | {k: [v.tobytes()] for k, v in zip(("first", "sizes", "words", "counts"), parts)})

        for batch in batches:
            for _, tokens, _ in _pairs(batch.column(0), SCORE_TOKENS):
                held.append(tokens)
                n += len(tokens)
                if n >= COUNT_TOKENS:
                    yield from flush()
                    held, n = [], 0
        if held:
            yield from flush()

    return count


def _joined(column: pd.Series, kind) -> np.ndarray:
    return np.concatenate([np.frombuffer(x, kind) for x in column])


def _pair_store(home: str, bits: int):
    """Store the pairs of one file; give back what they say about each of their words."""

    def store(group: pd.DataFrame) -> pd.DataFrame:
        before = np.repeat(_joined(group["first"], np.uint64), _joined(group["sizes"], np.uint32))
        words = _joined(group["words"], np.uint64)
        keys, at, counts = _summed(_pair_keys(before, words, bits), _joined(group["counts"], np.uint32).astype(np.int64))
        _store(home, f"pairs-{group['shard'].iloc[0]}", [keys, _capped(counts)])
        before, words = before[at], words[at]
        as_first = np.stack([counts, np.zeros_like(counts), counts == 1, counts == 2, counts > 2], axis=1)
        as_first, first = _summed(before, as_first)[::-2]
        second, _, n_before = _summed(words, np.ones(len(words), np.int64))
        as_second = np.zeros((len(second), WORD_FIELDS), np.int64)
        as_second[:, 1] = n_before
        words, _, fields = _summed(np.concatenate([first, second]), np.concatenate([as_first, as_second]))
        rows = [(shard, words[a:b].tobytes(), fields[a:b].tobytes(), []) for shard, a, b in _ranges(words, bits)]
        rows[0] = (*rows[0][:3], _count_of_counts(counts).tolist())
        return pd.DataFrame(rows, columns=["shard", "words", "fields", "pairs"])

    return store


def _word_store(home: str):
    """Store the words of one file; give back their totals."""

    def store(group: pd.DataFrame) -> pd.DataFrame:
        fields = _joined(group["fields"], np.int64).reshape(-1, WORD_FIELDS)
        words, _, fields = _summed(_joined(group["words"], np.uint64), fields)
        _store(home, f"words-{group['shard'].iloc[0]}", [words, _capped(fields)])
        pairs = np.sum([x for x in group["pairs"] if len(x)] or [[0] * 4], axis=0)
        totals = [len(words), *fields[:, :2].sum(axis=0), *_count_of_counts(fields[:, 1]), (fields[:, 1] > 2).sum(), *pairs]
        return pd.DataFrame([{f"t{i}": int(x) for i, x in enumerate(totals)}])

    return store


def discounts(seen: list[int]) -> np.ndarray:
    """What is taken from counts of 0, 1, 2 and more, given how many counts are 1, 2, 3 and 4.

    These are the estimates of modified Kneser-Ney smoothing, or 0.5, 1 and 1.5 where a table is too
    small for them.
    """
    if min(seen) > 0:
        y = seen[0] / (seen[0] + 2 * seen[1])
        taken = [k - (k + 1) * y * seen[k] / seen[k - 1] for k in (1, 2, 3)]
        if all(0 < t < k for k, t in enumerate(taken, 1)):
            return np.array([0, *taken])
    return np.array([0, 0.5, 1, 1.5])


@dataclass(frozen=True)
class NgramModel:
    """A counted model: where its files are, and the totals that all probabilities share."""

    home: str
    bits: int
    tokens: int
    words: int
    pairs: int
    word_discounts: np.ndarray
    pair_discounts: np.ndarray
    left_over: float  # probability that the words' discounts leave for all words alike

    def probabilities(self, before: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's probability after the one before it, and how often it was counted."""
        order = np.argsort(keys := _pair_keys(before, words, self.bits))
        new = np.diff(keys[order], prepend=~keys[order[:1]]) != 0
        at = order[new]
        before, words = before[at], words[at]
        pairs = _found(self.home, "pairs", self.bits, keys[at], 1)[:, 0]
        known = np.unique(np.concatenate([before, words]))
        fields = _found(self.home, "words", self.bits, known, WORD_FIELDS)
        own, first = fields[np.searchsorted(known, words)], fields[np.searchsorted(known, before)]

        even = self.left_over / (self.words + 1)
        alone = (own[:, 1] - self.word_discounts[np.minimum(own[:, 1], 3).astype(int)]) / max(self.pairs, 1) + even
        total = np.maximum(first[:, 0], 1)
        kept = (pairs - self.pair_discounts[np.minimum(pairs, 3).astype(int)]) / total
        spare = np.where(first[:, 0] > 0, first[:, 2:] @ self.pair_discounts[1:] / total, 1)
        run = np.cumsum(new) - 1
        result = np.zeros((2, len(order)))
        result[:, order] = np.stack([kept + spare * alone, own[:, 0]])[:, run]
        return result[0], result[1]


def learned(texts: DataFrame) -> NgramModel:
    """Count the words and pairs of ``texts(text)`` and store them in the shared folder."""
    home = fresh_dir(texts.sparkSession, "ngrams")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(0, (size // SHARD_BYTES).bit_length())
    pairs = texts.select("text").mapInArrow(_pair_counter(bits), "shard long, first binary, sizes binary, words binary, counts binary")
    words = pairs.groupBy("shard").applyInPandas(_pair_store(home, bits), "shard long, words binary, fields binary, pairs array<long>")
    names = [f"t{i}" for i in range(12)]
    totals = words.groupBy("shard").applyInPandas(_word_store(home), ", ".join(f"{n} long" for n in names))
    n, tokens, different, *rest = [x or 0 for x in totals.agg(*[F.sum(c) for c in names]).first()]
    word_discounts = discounts(rest[:4])
    taken = word_discounts[1:] @ [rest[0], rest[1], rest[4]]
    left_over = taken / different if different else 1.0
    return NgramModel(home, bits, tokens, n, different, word_discounts, discounts(rest[5:9]), left_over)


def scored(docs: DataFrame, model: NgramModel) -> DataFrame:
    """``docs(doc_id, text)`` -> tokens, known ones, and two log10 probabilities of each whole text.

    ``base_score`` takes words one by one, each as often as it was counted plus a half; ``score`` is
    the model's.  Null and empty texts consist of their end alone.  Without any counted text all
    words are equally likely.  Other columns are ignored.
    """
    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, tokens, sizes in _pairs(batch.column(1), SCORE_TOKENS):
                likely, counted = model.probabilities(_before(tokens), tokens)
                base = np.log10((counted + 0.5) / (model.tokens + 0.5 * (model.words + 1)))
                starts = np.cumsum(sizes) - sizes
                columns = [sizes, *(np.add.reduceat(x, starts) for x in ((counted > 0).astype(np.int64), base, np.log10(likely)))]
                ids = batch.column(0).slice(first, len(sizes))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, schema)


def held_out() -> Column:
    """Documents that the model does not learn from: a fifth, chosen by their ids."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 1


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all ``documents`` with a model learned from those that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = learned(docs.where(~held_out()))
    return scored(docs, model).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )
