"""Periodic runs against a search that compares every word with every other."""

import random

import numpy as np
import pyarrow as pa

from civiclink.llm import periods
from civiclink.llm.periods import collapse_runs, run_digests


def brute_force(words):
    """(start, length, period) of every run, and the words that no run repeats."""
    n, runs = len(words), []
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            unit = words[i:i + q]
            smallest = not any(q % d == 0 and unit == unit[:d] * (q // d) for d in range(1, q))
            if length >= max(6, 4 * q) and smallest:
                runs.append((i, length, q))
            i = j + 1
    gone = {k for s, length, q in runs for k in range(s + q, s + length)}
    return sorted(runs, key=lambda r: (r[0], r[2])), " ".join(w for k, w in enumerate(words) if k not in gone)


def made_up_texts(count=250):
    rng = random.Random(11)
    texts = []
    for _ in range(count):
        words, letters = [], rng.choice(["ab", "abc", "abcdefghijklmnop"])
        for _ in range(rng.randrange(6)):
            unit = rng.choices(letters, k=rng.choice([1, 2, 3, 5, 8, 17, 32, 33]))
            words += unit * rng.randint(1, 7) + unit[:rng.randrange(len(unit))] + rng.choices(letters, k=rng.randrange(4))
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    return texts


def test_equals_brute_force(spark):
    texts = [*made_up_texts(), None, "", " \n", "é", "a " * 3000, "a b " * 700 + "a", ("x y " * 9 + "z ") * 40, "A a a a a a a"]
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)] + [(None, "a a a a a a", "x")], "doc_id long, text string, runs string").repartition(2)
    got = sorted(repr((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.text)) for r in collapse_runs(docs).collect())
    rows = [(i // 2, (t or "").split()) for i, t in enumerate(texts)] + [(None, ["a"] * 6)]
    assert got == sorted(repr((key, len(words), *brute_force(words))) for key, words in rows)


def test_texts_on_both_sides_of_a_border_stay_apart(spark, monkeypatch):
    monkeypatch.setattr(periods, "SLICE_WORDS", 5)
    batch = pa.record_batch({"key": list(range(8)), "text": ["a a a"] * 8})
    assert [len(runs) for part in periods._search(iter([batch])) for runs in part.column(2)] == [0] * 8


def test_long_period_in_a_long_text():
    rng = np.random.default_rng(4)
    unit = rng.integers(0, 50, 30_011)
    ids = np.concatenate((rng.integers(0, 50, 777), np.tile(unit, 5), rng.integers(50, 99, 12_345)))
    runs = periods.find_runs(ids, len(ids))
    start = 777 - next(i for i in range(777) if ids[776 - i] != unit[-1 - i])
    assert [start, 777 + 5 * len(unit), len(unit)] in runs.tolist()


def test_digests(spark):
    docs = spark.createDataFrame([(1, "x a b a b a b a b c c c c c c c c"), (2, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in run_digests(collapse_runs(docs)).selectExpr("*", "sha2('1,8,2\n9,8,1\n', 256) want", "sha2('', 256) none").collect()}
    assert tuple(rows[1])[1:7] == (2, 1, 8, 2, 4000, rows[1].want)
    assert tuple(rows[2])[1:8] == (0, None, None, None, None, rows[2].none, rows[2].none)


def test_empty_table(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
