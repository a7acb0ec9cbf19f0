"""Hard negatives against a comparison of all vectors."""

import math
import random
from collections import Counter

import numpy as np
from pyspark import TaskContext
from pyspark.sql import functions as F

from civiclink.llm import negatives
from civiclink.llm.negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def brute_force(rows, anchors, positives=5, count=3):
    """Keys, labels and whole-number vectors are compared one by one; keys are unique."""
    rows = [(i, [math.floor(256 * x) for x in v], y) for i, v, y, _ in rows
            if None not in (i, v, y) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, v, y in rows:
        if i % anchors == 0:
            ranked = sorted((-sum(a * b for a, b in zip(v, w)), j, z) for j, w, z in rows if j != i)
            for s, p, _ in [r for r in ranked if r[2] == y][:positives]:
                fit = [r for r in ranked if r[2] != y and 50 * -s <= 100 * -r[0] <= 95 * -s][:count]
                out += [(i, p, k, j, -s, -t) for k, (t, j, _) in enumerate(fit, 1)]
    return sorted(out)


def made_up_rows(seed, count=400, size=6):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(size)] for _ in range(8)]
    rows = []
    for i in range(count):
        centre, far = rng.choice(centres), rng.choice([0.01, 1, 4])
        # Multiples of 1/64 are the same as a float and a double.
        rows.append((i, [round(far * (c + rng.gauss(0, 0.3)) * 64) / 64 for c in centre], rng.choice([0, 0, 0, 1, 2]), "x"))
    return rows


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BUCKET_ROWS", 16)
    for seed in (1, 2):
        rows = made_up_rows(seed)
        rows += [(1000 + i, rows[5][1], i % 3, None) for i in range(40)]
        rows += [(2000, None, 1, None), (2010, [0.0] * 6, 1, None), (2020, rows[1][1], None, None), (2030, [float("nan")] * 6, 1, None),
                 (2040, [None] * 6, 1, None), (2050, [float("inf")] + [0.0] * 5, 0, None), (None, rows[2][1], 1, None), (2060, [], 2, None)]
        table = spark.createDataFrame(rows + rows[:50], SCHEMA).repartition(3)
        assert sorted(map(tuple, hard_negatives(table, F.col("vec_id") % 10 == 0).collect())) == brute_force(rows, 10)


def test_without_rows_or_anchors(spark):
    table = spark.createDataFrame(made_up_rows(3, 20), SCHEMA)
    assert hard_negatives(table, F.lit(False)).collect() == []
    assert hard_negatives(table.where("false"), F.lit(True)).collect() == []


def test_every_task_searches_as_many_blocks(spark):
    rows = spark.range(0, 60, 1, 12).selectExpr("id", "'a' AS label", "array(1D, 2D) AS vector", "CAST(array() AS array<struct<id: bigint, score: bigint>>) AS known")
    anchors, blocks = negatives.pack(rows.coalesce(2), 2), negatives.pack(rows, 2)
    found = negatives.search(anchors, blocks, lambda mine, other: iter([(TaskContext.get().partitionId(), len(mine.ids), len(other.ids))]), ("task", "mine", "other")).collect()
    assert {(r.mine, r.other) for r in found} == {(30, 5)} and len(found) == 24
    assert list(Counter(r.task for r in found).values()) == [2] * 12


def test_scores_of_few_and_of_most_rows_of_a_bucket():
    vectors = np.arange(60.0).reshape(20, 3)
    (bucket,) = negatives.buckets(vectors, np.arange(20))
    for rows in ([], [3], [3, 1, 3], list(range(19, 0, -1))):
        rows = np.array(rows, np.int64)
        assert bucket.scores(vectors[2], rows).tolist() == [float(vectors[r] @ vectors[2]) for r in bucket.rows[rows]]
