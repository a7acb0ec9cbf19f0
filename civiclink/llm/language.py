"""Language of texts by multinomial naive Bayes over hashed character n-grams.

Texts are read as lower-cased words of letters; everything else only separates them. Every task
counts the n-grams of its texts into a table of fixed size per language, so that what is shuffled
and held does not depend on the length of the texts. The log probabilities of all languages are
broadcast as one matrix, whose rows are looked up and added for whole batches of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclink.sources.tables import table_path

BUCKETS = 1 << 16
# Added to every count, so that an n-gram never seen in a language only makes it less likely.
SMOOTHING = 0.1
# The matrix holds BUCKETS numbers of eight bytes for each language: 128 MB at most.
MAX_LANGUAGES = 256
# Characters read at a time, so that the working arrays stay small; a longer text is read alone.
SLICE_CHARS = 1 << 18
#: Given to texts without letters.
UNKNOWN = "und"
# Letters are only assigned below this code point.
LAST_LETTER = 0x3FFFF
FIRST, SECOND = np.uint32(0x9E3779B1), np.uint32(0x85EBCA77)


@lru_cache(maxsize=1)
def letter_codes() -> np.ndarray:
    """An odd number for each letter, by code point; 0 for other characters."""
    codes = np.arange(LAST_LETTER + 1, dtype=np.uint32) * np.uint32(0xC2B2AE3D) | np.uint32(1)
    return np.where(np.fromiter((chr(i).isalpha() for i in range(LAST_LETTER + 1)), bool), codes, np.uint32(0))


def gram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every three neighbouring characters around a letter, and the text that it is in.

    Characters that are no letters count as one and the same, so every word gives as many n-grams as
    it has letters, the first and last of which hold its start and end.
    """
    lowered = [f" {t.lower()} " for t in texts]
    codes = letter_codes()[np.minimum(np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32), LAST_LETTER)]
    middle = np.flatnonzero(codes[1:-1])
    ends = np.cumsum([len(t) for t in lowered])
    mixed = (codes[middle] * FIRST + codes[middle + 1]) * SECOND + codes[middle + 2]
    return (mixed * FIRST) >> np.uint32(16), np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(middle + 1, ends), prepend=0))


def slices(column: pa.Array) -> Iterator[tuple[slice, list[str]]]:
    """Rows of bounded size with their texts; null becomes empty."""
    first, texts, size = 0, [], 0
    for value in column:
        texts.append(value.as_py() or "")
        size += len(texts[-1])
        if size >= SLICE_CHARS:
            yield slice(first, first + len(texts)), texts
            first, texts, size = first + len(texts), [], 0
    if texts:
        yield slice(first, first + len(texts)), texts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        column = batch.column(1).dictionary_encode()
        language, names = column.indices.to_numpy(), column.dictionary.to_pylist()
        for rows, texts in slices(batch.column(0)):
            buckets, owner = gram_buckets(texts)
            of = language[rows][owner]
            readable = np.bincount(language[rows][owner[np.flatnonzero(np.diff(owner, prepend=-1))]], minlength=len(names))
            for i in np.flatnonzero(readable):
                # The last place counts the texts.
                total = counts.setdefault(names[i], np.zeros(BUCKETS + 1, np.int64))
                total[:-1] += np.bincount(buckets[of == i], minlength=BUCKETS)
                total[-1] += readable[i]
    for name, total in counts.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(used)), pa.array(used, pa.int32()), pa.array(total[used])], ["language", "bucket", "n"])


def learn_languages(rows: DataFrame, text: str = "text", language: str = "lang") -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, their log share of texts, and log probabilities (bucket x language), from all rows
    that have a language and a letter."""
    known = rows.where(F.col(language).isNotNull() & F.col(text).isNotNull()).select(
        F.col(text).alias("text"), F.col(language).cast("string").alias("language"))
    names = sorted(r[0] for r in rows.where(F.col(language).isNotNull()).select(language).distinct().limit(MAX_LANGUAGES + 1).collect())
    if len(names) > MAX_LANGUAGES:
        raise ValueError(f"column {language} holds more than {MAX_LANGUAGES} languages")
    counts = (known.mapInArrow(_count, "language string, bucket int, n long")
              .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(set(counts["language"]))
    number = {name: i for i, name in enumerate(names)}
    column = counts["language"].map(number).to_numpy(np.int64)
    texts = counts["bucket"].to_numpy() == BUCKETS
    share, table = np.zeros(len(names)), np.full((BUCKETS, len(names)), SMOOTHING)
    share[column[texts]] = counts["n"][texts]
    table[counts["bucket"][~texts], column[~texts]] += counts["n"][~texts]
    return names, np.log(share / max(share.sum(), 1)), np.log(table / table.sum(axis=0))


def _predict(model, names: list[str], share: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.value
        for batch in batches:
            total = np.tile(share, (batch.num_rows, 1))
            readable = np.zeros(batch.num_rows, bool)
            for rows, texts in slices(batch.column(0)) if names else ():
                buckets, owner = gram_buckets(texts)
                starts = np.flatnonzero(np.diff(owner, prepend=-1))
                if len(starts):
                    total[rows][owner[starts]] += np.add.reduceat(table[buckets], starts, axis=0)
                    readable[rows][owner[starts]] = True
            if names:
                best = np.array([*names, UNKNOWN])[np.where(readable, total.argmax(axis=1), len(names))]
                score = np.where(readable, 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1), 0.0)
            else:
                best, score = np.full(batch.num_rows, UNKNOWN), np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(best.tolist(), pa.string()), pa.array(score)], ["key", "lang_pred", "score"])
    return run


def predict_language(docs: DataFrame, taught: Column, key: str = "doc_id", text: str = "text", language: str = "lang") -> DataFrame:
    """(key, lang_pred, score) of every row: its most likely language and how likely it is.

    Learns from the rows for which ``taught`` is true and that have a language; rows without one,
    and repeated rows, count as they are. A text that is null or without any letter is UNKNOWN with
    score 0, as is every text when there is nothing to learn from. Of equally likely languages the
    first by name is taken.
    """
    names, share, table = learn_languages(docs.where(taught), text, language)
    model = docs.sparkSession.sparkContext.broadcast(table)
    kind = docs.schema[key].dataType.simpleString()
    return docs.select(text, F.col(key).alias("key")).mapInArrow(
        _predict(model, names, share), f"key {kind}, lang_pred string, score double").withColumnRenamed("key", key)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return predict_language(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
