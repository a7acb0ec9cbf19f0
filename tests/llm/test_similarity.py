"""Similarity classes against comparing all pairs of made-up texts."""

import random

import pytest

from civiclink.llm import similarity
from civiclink.llm.similarity import keep_one_of_each, similar_documents


def brute_force(rows, width, percent):
    """(key, set size, class) with every pair of sets compared."""
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    label = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                old, new = label[a], label[b]
                label = [new if x == old else x for x in label]
    first = {}
    for x, (key, _) in zip(label, rows):
        first[x] = min((k for k in (first.get(x), key) if k is not None), default=None)
    return [(key, len(s), first[x]) for (key, _), s, x in zip(rows, sets, label)]


def made_up_rows(seed, families=6, copies=14):
    """Families of near copies whose similarity lies on both sides of the threshold, and odd rows."""
    rng, rows = random.Random(seed), []
    word = lambda: "".join(rng.choices("abcdeé", k=3))
    for _ in range(families):
        base = [word() for _ in range(rng.randrange(3, 90))]
        for _ in range(rng.randrange(1, copies)):
            text = list(base)
            for _ in range(rng.randrange(0, 4)):
                text[rng.randrange(len(text))] = word()
            rows.append((len(rows) * 7 % 997, rng.choice([" ", "\n "]).join(text)))
    return rows + [(2000, None), (2001, ""), (2002, " \t"), (None, rows[0][1]), (None, "x y"), (2003, "X y"), rows[3], (2004, rows[3][1].upper())]


@pytest.mark.parametrize("group_tokens", [1 << 20, 300])
def test_equals_all_pairs(spark, monkeypatch, group_tokens):
    """Also with groups so small that families spread over several."""
    monkeypatch.setattr(similarity, "GROUP_TOKENS", group_tokens)
    rows = [(k, t.replace("É", "é") if t else t) for k, t in made_up_rows(group_tokens)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = [tuple(r) for r in similar_documents(docs, width=4, percent=85).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, brute_force(rows, 4, 85)))


def test_one_of_each_class_stays(spark):
    rows = [(3, "a b c d e f", "x"), (1, "A b c d e f", "y"), (2, "other words", "z"), (None, "a b c d e f", "n"), (2, "other words", "z"), (9, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = keep_one_of_each(docs)
    assert got.columns == docs.columns
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, [rows[1], rows[2], rows[3], rows[5]]))


def test_repeated_key_keeps_its_unique_text(spark):
    rows = [(7, "one of a kind"), (7, "a b c d e f"), (3, "a b c d e f"), (5, "p q r s t u"), (5, "P q r s t u"), (8, None), (6, "")]
    got = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    kept = sorted(map(tuple, got.collect()), key=lambda r: r[0])
    assert [r[0] for r in kept] == [3, 5, 6, 7, 8]
    assert kept[3] == rows[0]


def test_small_tables_are_joined_like_large_ones(spark):
    got = keep_one_of_each(spark.createDataFrame([(1, "a b c d e f"), (2, "a b c d e f")], "doc_id long, text string"))
    assert [r.doc_id for r in got.collect()] == [1]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "BroadcastHashJoin" not in plan


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
