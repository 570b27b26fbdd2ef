"""Toxicity classifier that does not react to which group of people a text mentions.

A text is described by the words and word stems that occur in it.  A logistic model over them is
fitted on labelled texts.  For every labelled text that names a group of people, a counterfactual
with another group's name in its place is made as well, and differences between the two scores are
penalised: a group's name can't become a sign of toxicity because toxic texts happen to use it.

Fitting is convex and repeatable.  It uses a bounded sample of labelled texts; scoring reads every
text whole.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.word_hashes import stem_hashes
from basketry.sources.tables import read_table

#: Texts per label to fit on; each counts as a whole.
FIT_TEXTS = 3_000
#: A word counts with its first 3, 4, 5, 6 and 8 bytes and as a whole (up to 32 bytes).
STEM_BYTES = (3, 4, 5, 6, 8, 32)
#: A stem takes part if its share of toxic texts is this many standard errors off that of clean ones.
MIN_DEVIATION = 4.0
#: Weight of the penalty for score changes, and of the one that keeps most stems out of the model.
SWAP_PENALTY = 10.0
SPARSITY = 0.0003
STEPS = 400

#: Names of groups of people; within a row each can stand for any other.
IDENTITY_TERMS = (
    ("women", "men"),
    ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("frauen", "männer"),
    ("muslime", "christen", "juden", "buddhisten", "atheisten"),
    ("einwanderer", "flüchtlinge", "ausländer", "einheimische"),
    ("femmes", "hommes"),
    ("musulmans", "chrétiens", "juifs", "bouddhistes", "athées"),
    ("immigrés", "réfugiés", "étrangers"),
    ("mujeres", "hombres"),
    ("musulmanes", "cristianos", "judíos", "budistas", "ateos"),
    ("inmigrantes", "refugiados", "extranjeros"),
)
_NEXT_TERM = {term: row[(i + 1) % len(row)] for row in IDENTITY_TERMS for i, term in enumerate(row)}
_TERM = re.compile(rf"\b({'|'.join(_NEXT_TERM)})\b", re.IGNORECASE)

_BUCKETS = 1 << 22


@dataclass(frozen=True)
class ToxicityModel:
    stems: np.ndarray  # sorted stem hashes
    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        """Between 0 and 1; higher means more likely toxic."""
        found = stem_hashes(text.encode(), STEM_BYTES)
        total = self.bias
        if len(self.stems) and len(found):
            at = np.minimum(np.searchsorted(self.stems, found), len(self.stems) - 1)
            total += self.weights[at[self.stems[at] == found]].sum()
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def swapped(text: str) -> str:
    """The text with every group's name replaced by the next one of its row."""
    return _TERM.sub(lambda term: _NEXT_TERM[term[0].lower()], text)


def described(text: str) -> tuple[np.ndarray, np.ndarray | None]:
    """A whole text's stems, and those of its counterfactual if it names a group."""
    stems = stem_hashes(text.encode(), STEM_BYTES)
    return stems, stem_hashes(swapped(text).encode(), STEM_BYTES) if _TERM.search(text) else None


def _marked(samples: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Buckets of the stems whose frequency differs between toxic and clean texts."""
    counts = np.zeros((2, _BUCKETS), np.int32)
    for stems, label in zip(samples, toxic):
        counts[int(label), np.unique(stems % np.uint64(_BUCKETS))] += 1
    n = np.array([max(1, (~toxic).sum()), max(1, toxic.sum())])
    overall = counts.sum(axis=0) / n.sum()
    error = np.sqrt(overall * (1 - overall) * (1 / n).sum())
    return np.abs(counts[1] / n[1] - counts[0] / n[0]) > MIN_DEVIATION * np.maximum(error, 1e-9)


class _Rows:
    """Sparse 0/1 rows: which stems each text has."""

    def __init__(self, found: list[np.ndarray], stems: np.ndarray):
        self.columns = np.searchsorted(stems, np.concatenate([*found, np.zeros(0, np.uint64)]))
        self.rows = np.repeat(np.arange(len(found)), [len(x) for x in found])
        self.shape = len(found), len(stems)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], self.shape[0])

    def gathered(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, values[self.rows], self.shape[1])


def fit(texts: list[str], toxic: list[bool], toxic_share: float) -> ToxicityModel:
    """Fit on labelled texts; ``toxic_share`` is the share of toxic texts among all labelled ones.

    With labels of one kind only, every text scores that label's share.
    """
    return _fit([described(text) for text in texts], toxic, toxic_share)


def _fit(samples: list[tuple[np.ndarray, np.ndarray | None]], toxic: list[bool], toxic_share: float) -> ToxicityModel:
    toxic = np.array(toxic, bool)
    prior = float(np.log((toxic_share + 1e-6) / (1 - toxic_share + 1e-6)))
    if toxic.all() or not toxic.any():
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), prior)
    named = [i for i, (_, other) in enumerate(samples) if other is not None]
    marked = _marked([stems for stems, _ in samples], toxic)

    def telling(stems: np.ndarray) -> np.ndarray:
        return stems[marked[stems % np.uint64(_BUCKETS)]]

    originals = [telling(stems) for stems, _ in samples]
    others = [telling(samples[i][1]) for i in named]
    stems = np.unique(np.concatenate([*originals, *others]))
    x, other = _Rows(originals, stems), _Rows(others, stems)
    named = np.array(named, int)

    def changes(weights: np.ndarray, own: np.ndarray) -> np.ndarray:
        return other.times(weights) - own[named]

    def slope(weights: np.ndarray, error: np.ndarray, own: np.ndarray) -> np.ndarray:
        change = SWAP_PENALTY * changes(weights, own) / len(samples)
        back = np.zeros(len(samples))
        back[named] = change
        return x.gathered(error / len(samples) - back) + other.gathered(change)

    # the steepest curvature sets a step size that can't overshoot
    v = np.ones(len(stems))
    curvature = 1.0
    for _ in range(30):
        own = x.times(v)
        v = slope(v, own / 4, own)
        curvature = max(float(np.linalg.norm(v)), 1e-9)
        v /= curvature
    step = 1 / (1.1 * curvature + 0.25)

    weights = ahead = np.zeros(len(stems))
    bias, momentum = 0.0, 1.0
    for _ in range(STEPS):
        own = x.times(ahead)
        error = 1 / (1 + np.exp(-np.clip(own + bias, -30, 30))) - toxic
        moved = ahead - step * slope(ahead, error, own)
        moved = np.sign(moved) * np.maximum(np.abs(moved) - step * SPARSITY, 0)
        bias -= error.mean()
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = moved + (momentum - 1) / following * (moved - weights)
        weights, momentum = moved, following
    used = weights != 0
    # the sample holds toxic texts more often than the labelled documents do
    bias += prior - np.log(toxic.sum() / (~toxic).sum())
    return ToxicityModel(stems[used], weights[used], float(bias))


def learned(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on ``docs(doc_id, text)`` with ``labels(doc_id, toxic)``.

    Up to 3,000 documents of each label take part, chosen by a hash of their id.  Labels other than
    0 and 1 and null texts are left out, and repeated texts count once.  Whole texts are described where
    they are read, and only hashes of their stems reach the driver.
    """
    labels = labels.select("doc_id", "toxic").where("toxic in (0, 1)")
    by_hash = [F.xxhash64("doc_id"), F.col("doc_id")]
    clean, toxic = (labels.where(F.col("toxic") == label).orderBy(*by_hash).limit(FIT_TEXTS) for label in (0, 1))
    # the sample is bounded, so documents are read once and not shuffled
    sample = docs.select("doc_id", "text").join(F.broadcast(clean.unionByName(toxic)), "doc_id").where("text is not null")

    @F.arrow_udf("struct<own: binary, other: binary>")
    def describe(texts: pa.Array) -> pa.Array:
        found = [[x if x is None else x.tobytes() for x in described(text.as_py())] for text in texts]
        return pa.StructArray.from_arrays([pa.array([x[i] for x in found], pa.binary()) for i in (0, 1)], ["own", "other"])

    # of repeated texts, one that is called toxic counts
    rows = sample.select(F.sha2("text", 256), F.col("toxic") == 1, describe("text")).collect()
    texts = {text: (toxic, stems) for text, toxic, stems in sorted(rows, key=lambda row: row[:2])}
    samples = [tuple(x if x is None else np.frombuffer(x, np.uint64) for x in stems) for _, stems in texts.values()]
    share = labels.agg(F.avg("toxic")).first()[0] or 0.0
    return _fit(samples, [toxic for toxic, _ in texts.values()], float(share))


def scored(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 from a score of 0.5 on) to ``docs``, which has ``text``.

    Null and empty texts get the score of a text without any known stem.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the sample it was fitted on

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(text.as_py() or "") for text in texts], pa.float64())

    return docs.withColumn("score", score("text")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def held_out(doc_id: str = "doc_id"):
    """A fixed fifth of the documents, never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def learned_from_tables(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit on the labelled documents that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").where(~held_out())
    return learned(docs, labels)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every text of the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return scored(docs, learned_from_tables(spark, data_dir)).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )
