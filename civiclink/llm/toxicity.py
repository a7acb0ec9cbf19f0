"""Toxicity scores from boosted trees over a dozen dense features.

Labelled documents are dealt into three parts: the first gives the lexicon, words far more common
in toxic texts; the second trains gradient-boosted trees on the features; the third calibrates the
trees' scores by isotonic regression. No part sees the rows of another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclink.session import checkpoint_dir
from civiclink.sources.tables import table_path

# Labelled documents learned from at most; a classifier of this size gains nothing from more.
TRAIN_ROWS = 30_000
LEXICON_WORDS = 5_000
# A lexicon word is this many times as common in toxic texts, and occurs in this many of them.
LEXICON_RATIO, LEXICON_TEXTS = 4.0, 3
# Words before and after a pronoun that count as aimed at the reader.
NEAR = 4

#: Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself u du dich dir dein deine ihr euch euer tu toi te ton ta tes vous votre vos "
                          "tú ti usted ustedes vosotros vuestro vuestra".split())
#: Digits and signs written for letters.
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}
PUNCTUATION = b".,;:!?\"()[]{}'"
#: Deleted before words are read behind their disguise, as in i.d-i*o_t.
SEPARATORS = b".,;:?\"()[]{}'*_-~^#|"
PLAIN = bytes.maketrans(b"", b"")
DISGUISED = bytes.maketrans("".join(LOOKALIKES).encode(), "".join(LOOKALIKES.values()).encode())

FEATURES = ("lexicon_rate", "lexicon_sum", "lexicon_most", "near_rate", "hidden_rate", "capital_rate", "exclamation_rate",
            "question_rate", "symbol_rate", "digit_rate", "stretched_rate", "log_words")


def plain_words(text: bytes) -> list[bytes]:
    """Lower-cased words without punctuation."""
    return text.lower().translate(PLAIN, PUNCTUATION).split()


def read_words(text: bytes) -> list[bytes]:
    """Lower-cased words with look-alike characters read as letters and separators dropped."""
    # A closing exclamation mark is punctuation, not a letter.
    return text.lower().replace(b"!!", b"").replace(b"! ", b" ").replace(b"!\n", b"\n").rstrip(b"!").translate(DISGUISED, SEPARATORS).split()


def features(text: str | None, lexicon: dict[bytes, float]) -> list[float]:
    """FEATURES of one text; all zero for an empty one."""
    raw = (text or "").encode()
    words = read_words(raw)
    if not words:
        return [0.0] * len(FEATURES)
    n, size = len(words), len(raw)
    hits = [i for i, w in enumerate(words) if w in lexicon]
    weights = [lexicon[words[i]] for i in hits]
    aimed = sum(any(w.decode() in SECOND_PERSON for w in words[max(0, i - NEAR):i + NEAR + 1]) for i in hits)
    seen = sum(w in lexicon for w in plain_words(raw)) if hits else 0
    letters = np.frombuffer(raw, np.uint8)
    kinds = np.bincount(letters, minlength=256)
    stretched = int(((letters[2:] == letters[1:-1]) & (letters[1:-1] == letters[:-2]) & (letters[2:] > 64)).sum())
    return [len(hits) / n, float(np.log1p(sum(weights))), max(weights, default=0.0), aimed / n, max(0, len(hits) - seen) / n,
            kinds[65:91].sum() / size, kinds[33] / n, kinds[63] / n, kinds[[35, 36, 37, 38, 42, 64]].sum() / n,
            kinds[48:58].sum() / size, stretched / n, float(np.log1p(n))]


def _measure(lexicon: dict[bytes, float]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([features(t.as_py(), lexicon) for t in batch.column(1)], float).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, rows.T)], ["key", *FEATURES])
    return run


def measure(docs: DataFrame, key: str, text: str, lexicon: dict[bytes, float]) -> DataFrame:
    """(key, features vector) of every document."""
    schema = "key long, " + ", ".join(f"{name} double" for name in FEATURES)
    return (VectorAssembler(inputCols=list(FEATURES), outputCol="features")
            .transform(docs.select(F.col(key).cast("long"), text).mapInArrow(_measure(lexicon), schema)).select("key", "features"))


def learn_lexicon(rows: DataFrame) -> dict[bytes, float]:
    """Words with the log ratio of their frequency in toxic and other texts, from (text, label)."""
    def distinct(batches):
        for batch in batches:
            texts = [sorted(set(read_words((t or "").encode()))) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([w for words in texts for w in words], pa.binary()),
                 pa.array(np.repeat(batch.column(1).to_numpy(zero_copy_only=False), [len(w) for w in texts]), pa.int32())], ["word", "label"])

    toxic, clean = rows.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
    if not toxic or not clean:
        return {}
    seen = (rows.select("text", "label").mapInArrow(distinct, "word binary, label int").groupBy("word")
            .agg(F.sum("label").alias("bad"), F.count("*").alias("n")))
    ratio = ((F.col("bad") + 0.5) / (toxic + 1)) / ((F.col("n") - F.col("bad") + 0.5) / (clean + 1))
    top = (seen.where((F.col("bad") >= LEXICON_TEXTS) & (ratio >= LEXICON_RATIO))
           .select("word", F.log(ratio).alias("weight"), "bad").orderBy(F.desc("bad"), "word").limit(LEXICON_WORDS))
    return {bytes(r.word): r.weight for r in top.collect()}


def score_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> DataFrame:
    """(key, score): the calibrated probability that each document is toxic.

    ``labels`` (key, label 0 or 1) names the documents to learn from; at most TRAIN_ROWS of them,
    chosen by a hash of the key, are used. Null and empty texts get the score of a text without
    features. Without labels of both kinds every score is their common rate, or 0 without labels.
    """
    checkpoint_dir(docs.sparkSession)
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).groupBy(key).agg(F.max(label).cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64(key), key).limit(TRAIN_ROWS)
    part = F.pmod(F.xxhash64(key, F.lit(1)), F.lit(20))
    rows = docs.select(key, text).join(F.broadcast(chosen), key).select(
        F.col(key), F.col(text).alias("text"), "label", F.when(part < 8, 0).when(part < 15, 1).otherwise(2).alias("part")).checkpoint()
    kinds = {(r["part"], r["label"]) for r in rows.select("part", "label").distinct().collect()}
    if not {(1, 0), (1, 1), (2, 0), (2, 1)} <= kinds:
        rate = rows.agg(F.avg("label")).first()[0] or 0.0
        return docs.select(F.col(key), F.lit(float(rate)).alias("score"))
    lexicon = learn_lexicon(rows.where("part = 0"))
    taught = measure(rows.where("part > 0"), key, "text", lexicon).join(
        rows.select(F.col(key).alias("key"), "label", "part").distinct(), "key").checkpoint()
    trees = GBTClassifier(labelCol="label", maxIter=20, maxDepth=3, stepSize=0.2, seed=5).fit(taught.where("part = 1"))
    margin = vector_to_array("rawPrediction")[1]
    scored = lambda rows: trees.transform(rows).withColumn("margin", margin)
    steps = IsotonicRegression(featuresCol="margin", labelCol="label", predictionCol="score").fit(scored(taught.where("part = 2")).select("margin", "label"))
    plain = scored(measure(docs, key, text, lexicon)).drop("prediction")
    return steps.transform(plain).select(F.col("key").alias(key), F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs, labels = (spark.read.parquet(table_path(base_dir, t)) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return score_toxicity(docs, labels.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))
