"""Repeated passages against a brute-force search over made-up texts."""

import random

from civiclink.llm.repeats import remove_repeats


def brute_force(rows, window):
    """Kept text and removed count by row: every window of every earlier document, compared word by word."""
    words = [(t or "").encode().split() for _, t in rows]
    out = []
    for i, (key, _) in enumerate(rows):
        gone = set()
        earlier = {tuple(w[s:s + window]) for j, w in enumerate(words)
                   for s in range(len(w) - window + 1)
                   if rows[j][0] is not None and (key is None or rows[j][0] < key)}
        for s in range(len(words[i]) - window + 1):
            if tuple(words[i][s:s + window]) in earlier:
                gone.update(range(s, s + window))
        kept = b" ".join(w for k, w in enumerate(words[i]) if k not in gone).decode()
        out.append((key, len(words[i]), len(gone), kept))
    return out


def made_up_rows(seed, docs=60):
    rng = random.Random(seed)
    word = lambda: rng.choice(["a", "b", "é", "dd", "e e", "Ff"])
    passages = [[word() for _ in range(rng.randrange(4, 25))] for _ in range(6)]
    rows = []
    for i in range(docs):
        parts = []
        for _ in range(rng.randrange(0, 5)):
            parts += rng.choice(passages) if rng.random() < 0.6 else [word() for _ in range(rng.randrange(9))]
        rows.append((i * 3 % 101, rng.choice([" ", "\n", "\t  "]).join(parts)))
    return rows + [(500, None), (501, ""), (502, " \n "), (None, rows[3][1]), (None, rows[3][1]), rows[5], (503, rows[5][1])]


def test_equals_brute_force(spark):
    for seed, window in ((1, 7), (2, 8), (3, 1), (4, 50)):
        rows = made_up_rows(seed)
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
        got = [(r.doc_id, r.n_words, r.n_removed, r.text) for r in remove_repeats(docs, window=window).collect()]
        assert sorted(map(repr, got)) == sorted(map(repr, brute_force(rows, window)))


def test_ranges_cover_the_removed_words(spark):
    docs = spark.createDataFrame([(1, "x a b c d y"), (2, "a b c d z a b c d")], "doc_id long, text string")
    got = {r.doc_id: [(s.start, s.end) for s in r.repeats] for r in remove_repeats(docs, window=4).collect()}
    assert got == {1: [], 2: [(0, 4), (5, 9)]}


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
