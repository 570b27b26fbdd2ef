import math
import random
import re
from collections import Counter

import pytest

from basketry.llm import ngram_model

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokens(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")] + [None]


class PlainModel:
    """The same model with dictionaries."""

    def __init__(self, texts):
        self.pairs = Counter(p for t in texts for p in zip([None, *tokens(t)], tokens(t)))
        self.words = Counter(w for t in texts for w in tokens(t))
        self.before = Counter(w for _, w in self.pairs)
        self.after = {}
        for (first, _), c in self.pairs.items():
            self.after.setdefault(first, Counter())[min(c, 3)] += 1
        self.taken = [self._discounts(x.values()) for x in (self.before, self.pairs)]

    @staticmethod
    def _discounts(counts):
        return ngram_model.discounts([Counter(counts)[k] for k in (1, 2, 3, 4)])

    def likely(self, first, word):
        single, double = self.taken
        total, n = sum(self.before.values()), self.before[word]
        alone = 1 / (len(self.words) + 1)
        if total:
            alone *= sum(single[min(c, 3)] for c in self.before.values()) / total
            alone += (n - single[min(n, 3)]) / total
        if first not in self.after:
            return alone
        c, total = self.pairs[first, word], self.words[first]
        spare = sum(double[k] * n for k, n in self.after[first].items()) / total
        return (c - double[min(c, 3)]) / total + spare * alone

    def score(self, text):
        own, n = tokens(text), sum(self.words.values())
        base = sum(math.log10((self.words[w] + 0.5) / (n + 0.5 * (len(self.words) + 1))) for w in own)
        score = sum(math.log10(self.likely(f, w)) for f, w in zip([None, *own], own))
        return len(own), sum(self.words[w] > 0 for w in own), base, score


def made_up_texts():
    draw = random.Random(4)
    words = [f"w{int(draw.paretovariate(0.8))}" for _ in range(3000)] + ["Ünïcode", "ABC", "abc", " "]
    texts = [" ".join(draw.choices(words, k=draw.randrange(40))) for _ in range(300)]
    return [*texts, None, "", " \t\n", texts[0], "the end " * 30_000, "one\x0btwo\x85three"]


@pytest.mark.parametrize("shard_bytes", [24_000_000, 20_000])
def test_equals_a_model_of_dictionaries(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(ngram_model, "SHARD_BYTES", shard_bytes)
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    learnt = [t for i, t in enumerate(texts) if i % 3]
    model = ngram_model.learned(docs.where("doc_id % 3 != 0"))
    plain = PlainModel(learnt)
    assert (model.tokens, model.words) == (sum(plain.words.values()), len(plain.words))
    found = {r[0]: r[1:] for r in ngram_model.scored(docs, model).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert found[i] == pytest.approx(plain.score(text), rel=1e-9), text


def test_probabilities_of_all_words_add_up_to_one():
    plain = PlainModel([t for t in made_up_texts() if t and len(t) < 10_000])
    for first in (None, "w1", "never seen"):
        assert sum(plain.likely(first, w) for w in [*plain.words, "unknown"]) == pytest.approx(1)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    model = ngram_model.learned(docs.where("false"))
    assert [tuple(r) for r in ngram_model.scored(docs, model).orderBy("doc_id").collect()] == [(1, 3, 0, 0, 0), (2, 1, 0, 0, 0)]
    assert ngram_model.scored(docs.where("false"), model).count() == 0
