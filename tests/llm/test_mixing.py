"""Fitted weights meet their targets, and samples follow them."""

from pyspark.sql import functions as F

from civiclink.llm.mixing import mix, rake, sampling_rates


def test_weights_meet_all_targets(spark):
    cells = spark.createDataFrame([("a", "x", 60), ("a", "y", 10), ("b", "x", 10), ("b", "y", 20)], "source string, lang string, tokens long")
    targets = {"source": spark.createDataFrame([("a", 0.5), ("b", 0.5)], "source string, target double"),
               "lang": spark.createDataFrame([("x", 0.3), ("y", 0.7)], "lang string, target double")}
    fitted, gap = rake(cells, targets, tolerance=1e-6)
    assert gap <= 1e-6
    for name, target in targets.items():
        shares = {r[0]: r[1] for r in fitted.groupBy(name).agg(F.sum("weight")).collect()}
        assert all(abs(shares[r[0]] - r[1]) < 1e-5 for r in target.collect())
    rates = sampling_rates(fitted, budget=0.5).collect()
    assert abs(sum(r.tokens * r.probability for r in rates) - 50) < 0.1


def test_sample_keeps_rows_and_budget(spark):
    text = "w " * 10
    rows = [(i, text, "en" if i % 4 else None, f"s{i % 3}", i) for i in range(2000)] + [(None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, topic long")
    got = mix(docs, budget=0.5)
    assert got.select("row.*").columns == docs.columns
    assert abs(got.agg(F.sum("tokens")).first()[0] - 10_000) < 1500
    assert got.select("row.doc_id").exceptAll(mix(docs, budget=0.5).select("row.doc_id")).isEmpty()
    assert mix(docs.limit(0)).collect() == []


def test_sample_meets_targets_that_need_all_of_a_rare_source(spark):
    rows = [(i, "w " * 10, "en", "rare" if i % 20 == 0 else "common") for i in range(4000)]
    got = mix(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    tokens = {r[0]: r[1] for r in got.groupBy("row.source").agg(F.sum("tokens")).collect()}
    target = 0.05 ** 0.9 / (0.05 ** 0.9 + 0.95 ** 0.9)
    assert abs(tokens["rare"] / sum(tokens.values()) - target) < 0.003
    assert tokens["rare"] == 2000


def test_one_odd_document_leaves_the_size_of_the_sample_alone(spark):
    rows = [(i, "w " * 10, "en" if i % 3 else "de", f"s{i % 4}") for i in range(3000)]
    schema = "doc_id long, text string, lang string, source string"
    plain = mix(spark.createDataFrame(rows, schema)).count()
    odd = mix(spark.createDataFrame(rows + [(3000, "w", "xx", "odd")], schema)).count()
    assert plain > 2500 and abs(plain - odd) < 60


def test_sample_follows_given_shares(spark):
    rows = [(i, "w " * 10, "en" if i % 4 else "de", f"s{i % 5}") for i in range(8000)]
    got = mix(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), shares={"lang": {"de": 0.5, "none": 0.2}, "source": {"s0": 0.4}})
    langs, sources = ({r[0]: r[1] for r in got.groupBy(f"row.{c}").count().collect()} for c in ("lang", "source"))
    # 'none' has no documents, so 'de' and the rest divide its share: 0.5 to 0.3.
    assert abs(langs["de"] / sum(langs.values()) - 0.625) < 0.03
    assert abs(sources["s0"] / sum(sources.values()) - 0.4) < 0.03 and len(sources) == 5


def test_rows_without_a_key_are_drawn_one_by_one(spark):
    docs = spark.createDataFrame([(None, f"w{i} " * 5, "en", "s") for i in range(400)], "doc_id long, text string, lang string, source string")
    assert 140 < mix(docs, budget=0.5).count() < 260
