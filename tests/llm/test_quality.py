"""Measurements of the quality ledger against plain Python, policies and ablation."""

import random
import re

from pyspark.sql import functions as F

from civiclink.llm import quality
from civiclink.llm.quality import ablation, ledger, reject_low_quality


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_measurements_equal_plain_python(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices(["a ", "é\n", "b|", "\t", "C c ", " \x0b", "🙂 "], k=rng.randrange(0, 80))) for _ in range(150)]
    texts += [None, "", " \n ", "a a a", "a a a a", "x y"]
    got = ledger(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")).collect()
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute_force(texts[r.doc_id])


def test_policy_and_ablation(spark):
    good = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, good), (2, good.upper()), (3, "SHORT"), (4, None), (4, good)], "n_words long, text string")
    kept = reject_low_quality(docs)
    assert kept.columns == docs.columns
    assert sorted(r.n_words for r in kept.collect()) == [1, 4]
    rules = {r.rule: (r.failed, r.only_this, r.kept_without) for r in ablation(ledger(docs)).collect()}
    assert rules["few_words"] == (2, 1, 3)
    assert rules["capitals"] == (2, 1, 3)
    assert set(rules) == set(quality.RULES)
    assert ablation(ledger(docs.limit(0))).agg(F.sum("kept_without")).first()[0] == 0


def test_windows_with_one_hash_are_told_apart(spark, monkeypatch):
    """In very long texts different windows share a hash; here all do that begin with the same word."""
    real = F.xxhash64
    monkeypatch.setattr(quality.F, "xxhash64", lambda first, *others: real(first))
    text = " ".join(f"a b{i} c{i}" for i in range(30))
    docs = spark.createDataFrame([(1, text), (2, text + " x y z x y z")], "doc_id long, text string")
    assert {r.doc_id: r.n_repeat_words for r in quality.ledger(docs).collect()} == {1: 0, 2: 6}
