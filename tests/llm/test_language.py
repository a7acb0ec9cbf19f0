"""Held-out accuracy on made-up languages, and texts that give nothing to read."""

import random

import pytest
from pyspark.sql import functions as F

from civiclink.llm import language
from civiclink.llm.language import predict_language

SCHEMA = "doc_id long, text string, lang string, score string"
SYLLABLES = {"aa": "ka ti mo rú se".split(), "bb": "ver lin ßo ach ti".split(), "cc": "чо ла ми ти ве".split()}


def made_up_rows(count=600):
    rng = random.Random(3)
    word = lambda lang: "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
    langs = rng.choices(list(SYLLABLES), [6, 2, 1], k=count)
    return [(i, rng.choice([" ", ", 12 ", "\n"]).join(word(lang) for _ in range(rng.randint(3, 60))), lang, "x") for i, lang in enumerate(langs)]


def test_held_out_texts(spark):
    rows = made_up_rows()
    hidden = [(i, text, lang if i % 3 else None, x) for i, text, lang, x in rows]
    odd = [(9000, None, "aa", None), (9001, "", "bb", None), (9002, " 12 !? \n", None, None), (None, "KATIMO", None, None),
           (9003, "лами " * 100_000, None, None), (9003, "лами " * 100_000, None, None), (9004, "\U0001f600 ka", None, None)]
    docs = spark.createDataFrame(hidden + odd, SCHEMA).repartition(3)
    found = predict_language(docs, F.lit(True)).collect()
    got = {r.doc_id: (r.lang_pred, r.score) for r in found}
    assert len(found) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in found)
    assert sum(got[i][0] == lang for i, _, lang, _ in rows if i % 3 == 0) >= 0.98 * len(rows) / 3
    assert got[9000] == got[9001] == got[9002] == ("und", 0.0)
    assert [got[i][0] for i in (None, 9003, 9004)] == ["aa", "cc", "aa"]


def test_only_taught_rows_count(spark):
    docs = spark.createDataFrame([(1, "ka ka", "aa", None), (2, "ver ver", "bb", None)], SCHEMA)
    assert {r.lang_pred for r in predict_language(docs, F.col("doc_id") == 1).collect()} == {"aa"}


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "ka", None, None), (2, None, "aa", None)], SCHEMA)
    assert {tuple(r) for r in predict_language(docs, F.lit(True)).collect()} == {(1, "und", 0.0), (2, "und", 0.0)}
    assert predict_language(docs.where("false"), F.lit(True)).collect() == []


def test_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    docs = spark.createDataFrame([(1, "ka", "aa", None), (2, "ver", "bb", None)], SCHEMA)
    with pytest.raises(ValueError):
        predict_language(docs, F.lit(True))
