"""Language identification: averaged hashed subword embeddings with a linear softmax.

A word's hashed character n-grams each have an embedding; a text is the average over all of its
n-grams, and a softmax over that average names the language.  Embeddings and softmax are trained
together by stochastic gradient descent in numpy on a bounded sample of labelled texts.  A fitted
model folds the two into one score per n-gram and language, so a text of any length is scored
whole by summing table rows.

Rejection is calibrated on labelled texts that training left out: a temperature makes the scores
probabilities, and texts scoring below all correctly labelled ones are rejected.  A softmax
can be sure of a text in a language it never saw, so texts whose n-grams are rarer in the predicted
language than those of all such labelled texts are rejected as well.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.word_hashes import mixed
from basketry.sources.tables import read_table

#: Texts per language to fit on; each counts as a whole.
FIT_TEXTS = 1_500
#: Character n-gram sizes (in bytes) and hash buckets for their embeddings.
GRAMS = (2, 3, 4)
BUCKETS = 1 << 15
DIMENSIONS = 16
EPOCHS = 5
LEARNING_RATE = 20.0
#: Share of correctly labelled calibration texts that rejection may cost; more would cost clean documents.
REJECTED_SHARE = 0.0
#: Predicted for texts without letters.
UNDETERMINED = "und"

#: Bytes of a text scored at a time.
BLOCK_BYTES = 1 << 18

#: Letters keep their (lower-case) bytes; everything else in ASCII counts as a space.
_LETTERS = np.arange(256, dtype=np.uint64)
_LETTERS[:128] = 32
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)


def grams(text: bytes) -> np.ndarray:
    """Buckets of all n-grams that have a letter in the middle of a word or at its edges."""
    codes = _LETTERS[np.frombuffer(b" " + text + b" ", np.uint8)]
    rolling, found = codes, []
    for size in range(2, max(GRAMS) + 1):
        rolling = rolling[:-1] << np.uint64(8) | codes[size - 1 :]
        if size in GRAMS and len(rolling):
            # n-grams within one word, its leading and trailing space included
            inner = np.ones(len(rolling), bool) if size == 2 else _no_space(codes, size)
            kept = rolling[inner & (rolling != 0x2020)]
            found.append((mixed(kept + np.uint64(size << 56)) % np.uint64(BUCKETS)).astype(np.int32))
    return np.concatenate(found) if found else np.zeros(0, np.int32)


def _no_space(codes: np.ndarray, size: int) -> np.ndarray:
    """Which n-grams have no space other than as first or last byte."""
    spaces = np.concatenate([[0], np.cumsum(codes == 32)])
    starts = np.arange(len(codes) - size + 1)
    return spaces[starts + size - 1] == spaces[starts + 1]


def counted(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a whole text's n-grams, and how often each occurs."""
    total = np.zeros(BUCKETS, np.int32)
    for start in range(0, len(text), BLOCK_BYTES):
        total += np.bincount(grams(text[start : start + BLOCK_BYTES]), minlength=BUCKETS).astype(np.int32)
    buckets = np.flatnonzero(total).astype(np.int32)
    return buckets, total[buckets]


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # a row per bucket; a column per language, then each language's log frequencies
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0
    least_familiar: float = -np.inf

    def averages(self, buckets: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score and mean log frequency of a text's n-grams per language."""
        scores, familiar = np.split(counts @ self.weights[buckets] / max(counts.sum(), 1), 2)
        return scores + self.bias, familiar

    def judged(self, text: bytes) -> tuple[str, float, bool]:
        """The most likely language, its probability, and whether the text is clearly in it."""
        if not self.languages:
            return UNDETERMINED, 0.0, False
        scores, familiar = self.averages(*counted(text))
        chances = _softmax(scores / self.temperature)
        best = int(chances.argmax())
        clear = chances[best] >= self.threshold and familiar[best] >= self.least_familiar
        return self.languages[best], float(chances[best]), bool(clear)


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return scores / scores.sum(axis=-1, keepdims=True)


def fit(texts: list[str], labels: list[str]) -> LanguageModel:
    """Train on four fifths of the texts and calibrate on the rest; the result is repeatable."""
    return _fit([counted(text.encode()) for text in texts], labels)


def _fit(samples: list[tuple[np.ndarray, np.ndarray]], labels: list[str]) -> LanguageModel:
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0))
    random = np.random.default_rng(7)
    answers = np.searchsorted(languages, labels)
    order = random.permutation([i for i, (buckets, _) in enumerate(samples) if len(buckets)])
    calibration, training = order[: len(order) // 5], order[len(order) // 5 :]

    embeddings = random.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    output, bias = random.normal(0, 0.1, (DIMENSIONS, len(languages))), np.zeros(len(languages))
    for epoch in range(EPOCHS):
        rate = LEARNING_RATE * (1 - epoch / EPOCHS)
        for i in random.permutation(training):
            buckets, n = samples[i]
            share = n / n.sum()
            average = share @ embeddings[buckets]
            error = _softmax(average @ output + bias)
            error[answers[i]] -= 1
            embeddings[buckets] -= rate * share[:, None] * (output @ error)
            output -= 0.005 * rate * np.outer(average, error)
            bias -= 0.0005 * rate * error

    frequencies = np.full((BUCKETS, len(languages)), 0.5)
    for i in training:
        frequencies[samples[i][0], answers[i]] += samples[i][1]
    weights = np.hstack([embeddings @ output, np.log(frequencies / frequencies.sum(axis=0))])
    model = LanguageModel(languages, weights, bias)
    if not len(calibration):
        return model
    scores, familiar = map(np.stack, zip(*(model.averages(*samples[i]) for i in calibration)))
    truth = answers[calibration]

    def loss(temperature: float) -> float:
        return -np.log(_softmax(scores / temperature)[np.arange(len(truth)), truth] + 1e-12).mean()

    temperature = float(min(np.geomspace(0.2, 5, 30), key=loss))
    chances = _softmax(scores / temperature)
    right = chances.argmax(axis=1) == truth
    if not right.any():
        return LanguageModel(languages, weights, bias, temperature)
    limits = (float(np.quantile(x[right, truth[right]], REJECTED_SHARE)) for x in (chances, familiar))
    return LanguageModel(languages, weights, bias, temperature, *limits)


def learned(labelled: DataFrame) -> LanguageModel:
    """Fit on ``labelled(doc_id, text, lang)``: about 1,500 texts a language, chosen by a hash.

    Whole texts count; only the frequencies of their n-grams reach the driver.  Without labelled texts
    the model knows no language.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {row["lang"]: row["n"] for row in usable.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    # a little more than needed passes the hash, and the limit below makes the bound exact
    share = F.lit(0.0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, F.lit(1.2 * FIT_TEXTS / n)).otherwise(share)
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * share)
    sample = chosen.select("lang", "text", F.xxhash64("doc_id").alias("order")).orderBy("order", "text")
    sample = sample.limit(FIT_TEXTS * max(len(counts), 1))

    @F.arrow_udf("struct<buckets: binary, counts: binary>")
    def count(texts: pa.Array) -> pa.Array:
        found = [counted(text.as_py().encode()) for text in texts]
        return pa.StructArray.from_arrays([pa.array([x[i].tobytes() for x in found], pa.binary()) for i in (0, 1)], ["buckets", "counts"])

    rows = sample.select("lang", "order", count("text").alias("grams")).collect()
    samples = [tuple(np.frombuffer(x, np.int32) for x in row["grams"]) for row in rows]
    return _fit(samples, [row["lang"] for row in rows])


def identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` to ``docs``, which has a ``text`` column.

    A text that is null or has no letter gets ``und``, score 0 and is not accepted; other texts
    always get a learned language, if there is one, and are not accepted if the model is unsure.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size is fixed by BUCKETS

    @F.arrow_udf("struct<lang_pred: string, score: double, accepted: boolean>")
    def identify(texts: pa.Array) -> pa.Array:
        model, found = shared.value, []
        for text in texts:
            found.append(model.judged((text.as_py() or "").encode()))
        return pa.StructArray.from_arrays(
            [pa.array([row[i] for row in found], kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))],
            ["lang_pred", "score", "accepted"],
        )

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.withColumn("_found", identify("text")).withColumns(
        {
            "lang_pred": F.when(has_letter, F.col("_found.lang_pred")).otherwise(UNDETERMINED),
            "score": F.when(has_letter, F.col("_found.score")).otherwise(0.0),
            "accepted": has_letter & F.col("_found.accepted"),
        }
    ).drop("_found")


def held_out(doc_id: str = "doc_id"):
    """A fixed quarter of the documents, never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every text of the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = learned(docs.where(~held_out()))
    return identified(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted"
    )
