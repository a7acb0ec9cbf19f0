"""Benchmark search against looking for every window at every word of made-up texts."""

import random

from civiclink.llm import contamination
from civiclink.llm.contamination import find_contamination, remove_contaminated, split_words


def brute_force(docs, items, window):
    out = []
    for key, text in docs:
        words, hit, found = split_words(text), set(), set()
        for item, body in items:
            test = split_words(body)
            for s in range(max(1, len(test) - window + 1) if test else 0):
                part = test[s:s + window]
                for i in range(len(words) - len(part) + 1):
                    if words[i:i + len(part)] == part:
                        hit.update(range(i, i + len(part)))
                        found.add("" if item is None else str(item))
        out.append((key, len(words), len(hit), sorted(found)))
    return out


def made_up_tables(seed):
    rng = random.Random(seed)
    words = lambda n: rng.choices(["ab", "é", "Longer", "x1", "the"], k=n)
    items = [(i, " ".join(words(rng.randrange(0, 12)))) for i in range(12)] + [(50, None), (None, "only here"), (3, "x1, x1 x1!")]
    docs = [(i, "  ".join(words(rng.randrange(0, 30)) + (rng.choice(items)[1] or "").split() + words(3))) for i in range(50)]
    return docs + [(90, None), (91, ""), (None, "ONLY-here")], items


def test_equals_brute_force(spark, monkeypatch):
    """Also when the benchmark is searched for in several passes."""
    for seed, size in ((1, 1 << 19), (2, 60)):
        monkeypatch.setattr(contamination, "PASS_BYTES", size)
        docs, items = made_up_tables(seed)
        found = find_contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), window=4)
        got = [(r.doc_id, r.n_words, r.n_hit, list(r["items"])) for r in found.collect()]
        assert sorted(map(repr, got)) == sorted(map(repr, brute_force(docs, items, 4)))


def test_one_pass_is_in_memory_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(contamination, "PASS_BYTES", 60)
    docs, items = made_up_tables(2)
    found = find_contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), window=4)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") <= 1


def test_clean_rows_stay_as_they_are(spark):
    text = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(1, text, "a"), (None, text, "b"), (2, None, "c"), (2, "fine", None)], "doc_id long, text string, digest string")
    kept = remove_contaminated(docs, spark.createDataFrame([(7, text.upper())], "item_id long, text string"))
    assert kept.columns == docs.columns
    assert sorted(r.digest or "" for r in kept.collect()) == ["", "c"]
    assert remove_contaminated(docs, spark.createDataFrame([], "item_id long, text string")).count() == 4
