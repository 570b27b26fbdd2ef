import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.llm import hard_negatives


def brute_force(rows, is_anchor):
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows]
    out = []
    for a, u, label in rows:
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(u, v)), i, other) for i, v, other in rows if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:10]
            out += [(a, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [0.1, 3.0])
def test_equals_scoring_everything(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "BLOCK_VECTORS", 700)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 60)
    random = np.random.default_rng(3)
    centres = random.normal(size=(6, 12))
    labels = random.integers(0, 6, 2000)
    vectors = (centres[labels] + spread * random.normal(size=(2000, 12))) * random.uniform(0.1, 2, (2000, 1))
    vectors[100:120] = vectors[100]  # ties
    vectors[200] = 0
    rows = [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(vectors, labels))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = hard_negatives.mined(df, F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, lambda i: i % 20 == 0)


def test_odd_rows_take_no_part(spark):
    good = [(i, [1.0 - i / 50, i / 50], i % 2) for i in range(20)]
    odd = [(100, None, 1), (101, [1.0, None], 1), (102, [float("nan"), 1.0], 0), (103, [float("inf"), 1.0], 0), (104, [1.0, 0.0], None), (105, [], 1), (106, [1.0], 1)]
    schema = "vec_id long, embedding array<double>, label int"
    everyone = F.lit(True)
    with_odd = hard_negatives.mined(spark.createDataFrame(good + good[:3] + odd, schema).withColumn("size", F.lit(9)), everyone)
    assert sorted(map(tuple, with_odd.collect())) == brute_force(good, lambda i: True)
    assert hard_negatives.mined(spark.createDataFrame([], schema), everyone).count() == 0
