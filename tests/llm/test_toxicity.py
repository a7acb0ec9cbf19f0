"""Held-out accuracy on made-up texts where a few invented words mark the toxic ones."""

import random

from civiclink.llm.toxicity import score_toxicity


def made_up_rows():
    rng = random.Random(9)
    rows = []
    for i in range(700):
        toxic = i % 4 == 0
        words = rng.choices([f"w{j}" for j in range(200)], k=40)
        for _ in range(3 * toxic):
            words.insert(rng.randrange(40), rng.choice(["grumbol", "Snarfex!", "gr.um-bol", "you grumbol"]))
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_held_out_texts_are_told_apart(spark):
    rows = made_up_rows()
    table = spark.createDataFrame([*rows, (9000, None, None), (9001, "", None), (None, "w1", None)], "doc_id long, text string, toxic int")
    taught = table.where("doc_id % 5 != 0").select("doc_id", "toxic")
    scores = {r.doc_id: r.score for r in score_toxicity(table.drop("toxic"), taught).collect()}
    assert len(scores) == len(rows) + 3 and all(0 <= s <= 1 for s in scores.values())
    right = [(scores[i] >= 0.5) == bool(toxic) for i, _, toxic in rows if i % 5 == 0]
    assert sum(right) >= 0.95 * len(right)


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    assert {(r.doc_id, r.score) for r in score_toxicity(docs, none).collect()} == {(1, 0.0), (2, 0.0)}
