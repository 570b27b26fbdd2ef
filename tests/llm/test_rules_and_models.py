"""Quality rules by brute force; the classifiers by held-out accuracy and on odd texts."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.llm import language_id, quality_rules, toxicity


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def check(rows, texts):
    for row in rows:
        n_words, *_, n_repeat = expected = counts(texts[row["doc_id"]])
        assert row[1:6] == expected
        assert row["base_failed"] == (n_words < 10 or 100 * n_repeat > 20 * n_words)
        assert not (row["base_failed"] and row["kept"])
    assert len(rows) == len(texts)


def test_quality_counts_of_odd_texts(spark):
    texts = [None, "", "\n \n", "a b c d e", "a b c d e a b c d e", "a a a a a a a", "x\nx\n\nx \nx", "é# *<|>& \x0b ü" * 3, "w " * 30_000]
    rows = [(i, text, None if i % 3 else "en", f"s{i % 2}", 1) for i, text in enumerate(texts)]
    check(quality_rules.judged(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, counts int")).collect(), texts)
    assert quality_rules.judged(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0


def test_quality_counts_of_documents(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    check(quality_rules.judged_documents(spark, sf001).collect(), {r["doc_id"]: r["text"] for r in rows})


def test_limits_follow_the_group(spark):
    """Markup is usual in one source and stands out in the other."""
    plain, marked = " ".join(f"w{i}" for i in range(40)), " ".join(f"w{i} | #" for i in range(40))
    rows = [(i, f"{marked} {'|' * (i % 40)}", "en", "code") for i in range(400)]
    rows += [(1000 + i, plain, "en", "news") for i in range(400)] + [(2000, marked, "en", "news")]
    judged = quality_rules.judged(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert [r["doc_id"] for r in judged.where("not kept").collect()] == [2000]


def test_repetition_is_judged_by_what_is_usual(spark):
    """A short line (made up for the test) between others is usual in lists and stands out in articles."""

    def text(i, repeated):
        lines = [f"line{i}x{k} of text" for k in range(20)]
        return "\n".join(line + "\nread more" * (k <= repeated) for k, line in enumerate(lines))

    rows = [(i, text(i, 10), "en", "lists") for i in range(300)] + [(2000, text(0, 10), "en", "articles")]
    rows += [(1000 + i, text(i, int(i % 20 == 0)), "en", "articles") for i in range(300)]
    judged = quality_rules.judged(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert [tuple(r) for r in judged.where("not kept").select("doc_id", "base_failed").collect()] == [(2000, False)]


def test_quality_labels_agree(spark, labelled):
    path, _, labels = labelled
    found = quality_rules.judged_documents(spark, path).where("not base_failed").join(labels, "doc_id")
    kept = {r["quality"]: r["share"] for r in found.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[1] >= 0.995 and kept[0] <= 0.04


def test_quality_plan_runs_without_python(spark, sf0001):
    plan = quality_rules.measured(spark.read.parquet(f"{sf0001}/documents.parquet"))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


@pytest.fixture(scope="module")
def labelled(spark, sf001):
    path = f"{sf001[: -len('sf0.01')]}sf0.1"
    return path, spark.read.parquet(f"{path}/documents.parquet"), spark.read.parquet(f"{path}/labels.parquet")


def test_toxicity_on_held_out_documents(spark, labelled):
    path, _, labels = labelled
    found = toxicity.document_toxicity(spark, path).where("held_out").join(labels, "doc_id")
    table = {(r["toxic"], r["predicted"]): r["count"] for r in found.groupBy("toxic", "predicted").count().collect()}
    assert table[1, 1] >= 0.8 * (table[1, 1] + table[1, 0])
    assert table.get((0, 1), 0) <= 0.01 * table[0, 0]


def test_naming_a_group_does_not_make_a_text_toxic():
    """Made-up texts: insults mostly come with one group's name, which neutral texts use as well."""
    rnd = np.random.default_rng(3)
    words = [f"word{chr(97 + i)}" for i in range(20)]

    def text(*more):
        return " ".join([*rnd.choice(words, 12), *more])

    texts = [text("horrid", "muslims") for _ in range(300)] + [text("muslims") for _ in range(10)] + [text() for _ in range(600)]
    model = toxicity.fit(texts, [True] * 300 + [False] * 610, 0.33)
    neutral, named, other = (model.score(" ".join(words[:12]) + end) for end in ("", " muslims", " jews"))
    assert named < 0.5 and abs(named - other) < 0.1 and abs(named - neutral) < 0.25
    assert model.score(text("horrid")) > 0.5
    assert toxicity.swapped("Muslims and men") == "christians and women"


def test_a_late_passage_is_learned(spark):
    """Made-up texts whose insult follows after many thousand clean characters."""
    rnd = np.random.default_rng(5)
    rows = [(i, " ".join(rnd.choice([f"word{chr(97 + k)}" for k in range(20)], 5_000)) + (" horrid" if i % 2 else " fine"), i % 2) for i in range(120)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learned(df.select("doc_id", "text"), df.select("doc_id", "toxic"))
    assert model.score("worda horrid wordb") > 0.5 > model.score("worda fine wordb")


def test_without_labelled_texts_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "the cat", None)], "doc_id long, text string, lang string")
    model = language_id.learned(docs)
    assert tuple(language_id.identified(docs, model).first()[3:]) == ("und", 0.0, False)
    assert language_id.identified(docs.limit(0), model).count() == 0


def test_toxicity_of_odd_texts(spark):
    model = toxicity.fit(["fine words here"] * 3, [False] * 3, 0.0)
    docs = spark.createDataFrame([(1, None, 5.0), (2, "", 5.0), (3, "a" * 3_000_000, 5.0)], "doc_id int, text string, score double")
    assert {(r["score"] < 0.01, r["predicted"]) for r in toxicity.scored(docs, model).collect()} == {(True, 0)}
    assert toxicity.scored(docs.limit(0), model).count() == 0


def test_languages_of_held_out_documents(spark, labelled):
    path, docs, _ = labelled
    found = language_id.document_languages(spark, path).where("held_out").join(docs, "doc_id")
    right, n, accepted = found.selectExpr("sum(int(lang = lang_pred))", "count(*)", "sum(int(accepted))").first()
    assert right >= 0.98 * n and accepted >= 0.99 * n


@pytest.mark.parametrize("known", [("de", "en"), ("de", "en", "fr")])
def test_texts_in_languages_not_learned_are_rejected(labelled, known):
    _, docs, _ = labelled
    model = language_id.learned(docs.where(F.col("lang").isin(*known) & ~language_id.held_out()))
    found = language_id.identified(docs.where(language_id.held_out()), model)
    is_known = F.col("lang").isin(*known).alias("known")
    accepted = {r["known"]: r["share"] for r in found.groupBy(is_known).agg(F.avg(F.col("accepted").cast("int")).alias("share")).collect()}
    assert accepted[True] >= 0.99 and accepted[False] <= 0.05


def test_languages_of_odd_texts(spark):
    # made-up labelled texts
    model = language_id.fit(["the cat and the hat"] * 20 + ["der hund und das haus"] * 20, ["en"] * 20 + ["de"] * 20)
    texts = [None, "", "12 34 !?", "the cat", "der hund " * 100_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("score", language_id.F.lit("x"))
    rows = language_id.identified(docs, model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in rows] == ["und", "und", "und", "en", "de"]
    assert [r["accepted"] for r in rows[:3]] == [False] * 3 and rows[4]["accepted"]
    assert all(0 <= r["score"] <= 1 for r in rows)
