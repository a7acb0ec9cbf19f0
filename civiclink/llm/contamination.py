"""Benchmark passages in documents, found by Wu-Manber search.

Every window of ``window`` consecutive words of a benchmark item is a test string. A block of the
last few bytes under the search position is looked up in a table of shifts: if no test string has
the block near its start, the search jumps ahead by almost the length of the shortest one. Only
where the shift is zero are the test strings in the block's bucket compared with the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclink.session import stored
from civiclink.sources.tables import table_path

WINDOW = 13
# Benchmark text searched for in one pass over the documents; its tables take some 100 bytes a byte.
PASS_BYTES = 1 << 19
# Longest block of bytes looked up. Test strings are searched by length class, so that a few short
# ones do not shorten the jumps of all.
BLOCK = 8
LENGTH_CLASSES = (12, 27)
HITS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
#: Lower-cases A-Z and turns every other ASCII character that is no letter or digit into a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def split_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of letters, digits and characters beyond ASCII."""
    return (text or "").encode().translate(WORD_BYTES).split()


class Search:
    """Shift table and suffix buckets for test strings, each with the items that hold it."""

    def __init__(self, strings: dict[bytes, list]):
        self.least = least = min(map(len, strings))
        self.block = block = max(1, min(BLOCK, least // 2))
        self.far = least - block + 1
        self.shifts: dict[bytes, int] = {}
        self.buckets: dict[bytes, list[tuple[bytes, int, list]]] = {}
        for string, items in strings.items():
            for end in range(block, least + 1):
                part = string[end - block:end]
                self.shifts[part] = min(self.shifts.get(part, self.far), least - end)
            self.buckets.setdefault(string[least - block:least], []).append((string, string.count(b" ") - 1, items))

    def find(self, text: bytes) -> Iterator[tuple[int, int, list]]:
        """(first word, words, items) of every occurrence in words that spaces surround."""
        least, block, far, shifts = self.least, self.block, self.far, self.shifts
        at, size, counted, words = least, len(text), 0, 0
        while at <= size:
            part = text[at - block:at]
            if shift := shifts.get(part, far):
                at += shift
                continue
            start = at - least
            for string, length, items in self.buckets[part]:
                if text.startswith(string, start):
                    words += text.count(b" ", counted, start)
                    counted = start
                    yield words, length, items
            at += 1


def test_strings(items: list[tuple[str, str | None]], window: int = WINDOW) -> list[dict[bytes, list]]:
    """Test strings with their item ids, by length class. Items shorter than a window are whole."""
    classes: list[dict[bytes, list]] = [{} for _ in range(len(LENGTH_CLASSES) + 1)]
    for item, text in items:
        words = split_words(text)
        for start in range(max(1, len(words) - window + 1) if words else 0):
            string = b" " + b" ".join(words[start:start + window]) + b" "
            owners = classes[sum(len(string) >= x for x in LENGTH_CLASSES)].setdefault(string, [])
            if item not in owners:
                owners.append(item)
    return [c for c in classes if c]


def _passes(benchmark: DataFrame, item: str, text: str) -> Iterator[list[tuple[str, str | None]]]:
    part, size = [], 0
    rows = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")), text)
    for key, body in rows.toLocalIterator():
        part.append((key, body))
        size += len(body or "")
        if size >= PASS_BYTES:
            yield part
            part, size = [], 0
    if part:
        yield part


def find_contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                       item: str = "item_id", item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """(key, n_words, n_hit, items, hits): benchmark words in each document.

    ``hits`` are the word ranges [start, end) under occurrences of test strings, ``n_hit`` the words
    in them and ``items`` the sorted ids, as strings, of the items they come from. Null texts have no
    words. A benchmark of any size is searched for in passes of bounded size over the documents; each
    pass is written before the next starts, so only one pass's search tables are in memory.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    passes = _passes(benchmark, item, item_text)
    part, following = next(passes, []), next(passes, None)
    if following is None:
        found = _search(rows, part, window)
    else:
        # Keys may be missing or repeated, so the passes' results meet by row.
        rows = stored(rows.select(F.struct(F.monotonically_increasing_id().alias("row"), "key").alias("key"), "text"), "texts")
        found = stored(_search(rows, part, window), "pass")
        for part in chain([following], passes):
            found = found.unionByName(stored(_search(rows, part, window).where(F.size("hits") > 0), "pass"))
        found = found.groupBy("key").agg(F.max("n_words").alias("n_words"), F.flatten(F.collect_list("hits")).alias("hits"),
                                         F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
        found = found.mapInArrow(_merge_hits, found.schema).withColumn("key", F.col("key.key"))
    return found.select(F.col("key").alias(key), "n_words",
                        F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["start"]).alias("n_hit"), "items", "hits")


def _search(rows: DataFrame, part: list[tuple[str, str | None]], window: int) -> DataFrame:
    """(key, n_words, hits, items) of one pass over the rows (key, text)."""
    def run(batches):
        searches = [Search(strings) for strings in test_strings(part, window)]
        for batch in batches:
            counts, hits, items = [], [], []
            for text in batch.column("text"):
                words = split_words(text.as_py())
                spans, owners = [], set()
                body = b" " + b" ".join(words) + b" "
                for search in searches:
                    for first, length, found in search.find(body):
                        spans.append((first, first + length))
                        owners.update(found)
                counts.append(len(words))
                hits.append(merged(spans))
                items.append(sorted(owners))
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(counts, pa.int64()), pa.array(hits, HITS), pa.array(items, pa.list_(pa.string()))],
                                             ["key", "n_words", "hits", "items"])

    empty = rows.select("key", F.lit(0).cast("long").alias("n_words"), F.array().cast("array<struct<start:int,end:int>>").alias("hits"),
                        F.array().cast("array<string>").alias("items"))
    return rows.mapInArrow(run, empty.schema)


def merged(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Ascending word ranges that cover the same words and do not touch."""
    out: list[dict[str, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(end, out[-1]["end"])
        else:
            out.append({"start": start, "end": end})
    return out


def _merge_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hits = [merged([(h["start"], h["end"]) for h in row]) for row in batch.column("hits").to_pylist()]
        yield batch.set_column(batch.schema.get_field_index("hits"), "hits", pa.array(hits, HITS))


def is_contaminated(share: int = 20):
    """Whether benchmark words make up at least one word in ``share``."""
    return (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with their columns as they came.

    Rows are told apart by their texts, so missing and repeated keys do no harm.
    """
    digest = F.xxhash64(F.col(f"`{text}`"))
    found = find_contamination(docs.select(digest.alias("digest"), F.col(f"`{text}`").alias("text")), benchmark, "digest")
    bad = found.where(is_contaminated()).select("digest").distinct()
    return docs.join(bad, digest == bad["digest"], "left_anti")


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the benchmark words and items found in it."""
    docs, benchmark = (spark.read.parquet(table_path(base_dir, t)) for t in ("documents", "benchmark"))
    return find_contamination(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"), "hits")
