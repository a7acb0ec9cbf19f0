"""Documents packed into blocks of words, and questions put to the whole corpus about them.

Some operators must know, for every word or window of a document, whether or how often it occurs
in all other documents. One row per word would shuffle many times the size of the text, so the
documents are packed: a *block* is one row that holds some megabytes of text, read by NumPy inside
tasks. A question goes out as one sorted list of distinct hashes per block and hash range
(``ask``), each range is answered by a task of its own, and the answers return to the block in the
order in which its hashes were sent (``tell``). An item that fills a third of the corpus is still
sent once per block, so frequent items never gather in one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclink.session import checkpoint_dir

BLOCK_BYTES = 8 << 20
# Texts are packed once, but written and shuffled several times: this level takes a sixth less than the default.
TEXT_CODEC = pa.Codec("zstd", compression_level=6)
# Distinct items that one task answers for at a time.
RANGE_ITEMS = 1 << 20
# Bytes hashed at a time, so that the working arrays stay in the processor's cache.
SLICE_BYTES = 1 << 18

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
LETTERS = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Stands for a missing id: no id is greater, so it never counts as the earlier document.
NO_ID = (1 << 63) - 1

BLOCK_SCHEMA = "block long, ids array<bigint>, counts array<int>, size long, words binary"
REPLY_SCHEMA = "block long, question string, span int, dtype string, items long, reply binary"


def squeeze(values: np.ndarray) -> bytes:
    """Compressed bytes of an array; equal bytes of neighbouring numbers are stored together."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return pa.compress(np.ascontiguousarray(planes).tobytes(), codec="zstd", asbytes=True)


def expand(data: bytes, items: int, dtype) -> np.ndarray:
    """The array that ``squeeze`` stored."""
    width = np.dtype(dtype).itemsize
    raw = pa.decompress(data, decompressed_size=items * width, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(width, items).T).view(dtype).ravel()


def _pack(batches: Iterator[pa.RecordBatch], lower: bool, block_bytes: int) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 19
    ids, counts, texts, size = [], [], [], 0

    def block():
        data = b"".join(texts)
        return pa.RecordBatch.from_pydict({
            "block": pa.array([number], pa.int64()), "ids": pa.array([ids], pa.list_(pa.int64())),
            "counts": pa.array([counts], pa.list_(pa.int32())), "size": pa.array([len(data)], pa.int64()),
            "words": pa.array([TEXT_CODEC.compress(data, asbytes=True)], pa.binary())})

    for batch in batches:
        column = batch.column(1)
        for row, key in enumerate(batch.column(0).to_pylist()):
            text = column[row].as_buffer()
            words = (text.to_pybytes() if text is not None else b"").split()
            joined = b" ".join(words) + b" " if words else b""
            ids.append(key)
            counts.append(len(words))
            texts.append(joined.lower() if lower else joined)
            size += len(joined) + 8  # so that a block holds at most 2 ** 20 documents, even empty ones
            if size >= block_bytes:
                yield block()
                number += 1
                ids, counts, texts, size = [], [], [], 0
    if ids:
        yield block()


def pack(docs: DataFrame, key: str = "doc_id", text: str = "text", lower: bool = False,
         block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Blocks of whole documents: their ids, word counts and words, each followed by one space.

    Words are what white space (0x09-0x0D and 0x20) separates; a null text has none. ``lower``
    turns A-Z into a-z. The blocks are checkpointed, as every question reads them again.
    """
    checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(key).cast("long"), F.col(text).cast("binary"))
    return rows.mapInArrow(lambda batches: _pack(batches, lower, block_bytes), BLOCK_SCHEMA).checkpoint()


def count_words(blocks: DataFrame) -> int:
    """All words in the blocks."""
    return blocks.agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n))).first()[0] or 0


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE ** i and BASE ** -i modulo 2 ** 64."""
    up, down = np.full(size, BASE, np.uint64), np.full(size, INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = _powers(max(SLICE_BYTES, 1 << (max(size, 1) - 1).bit_length()))
    return up[:size], down[:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits, one to one."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def word_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word in bytes where one space follows each word."""
    ends = np.flatnonzero(data == 32)
    out = np.empty(len(ends), np.uint64)
    done = base = 0
    while done < len(ends):
        upto = max(done + 1, int(np.searchsorted(ends, base + SLICE_BYTES)))
        part = data[base:ends[upto - 1] + 1]
        up, down = powers(len(part))
        total = np.cumsum(LETTERS[part] * up)
        stop = ends[done:upto] - base
        start = np.concatenate(([0], stop[:-1] + 1))
        before = np.concatenate((np.zeros(1, np.uint64), total[stop[:-1]]))
        out[done:upto] = (total[stop] - before) * down[start]
        base, done = ends[upto - 1] + 1, upto
    return mix(out)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive word hashes, by first word."""
    if len(words) < width:
        return np.empty(0, np.uint64)
    up, down = powers(len(words))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * up)))
    return mix((total[width:] - total[:-width]) * down[:len(words) - width + 1])


class Block:
    """One packed row: ``ids`` (NO_ID for null), ``counts`` of words, ``first`` word by document."""

    def __init__(self, row: dict):
        self.number = row["block"]
        self.raw_ids = row["ids"]
        self.ids = np.array([NO_ID if x is None else x for x in row["ids"]], np.int64)
        self.counts = np.array(row["counts"], np.int64)
        self.first = np.cumsum(self.counts) - self.counts
        self.data = np.frombuffer(pa.decompress(row["words"], decompressed_size=row["size"],
                                                codec="zstd", asbytes=True), np.uint8)

    def hashes(self) -> np.ndarray:
        return word_hashes(self.data)

    def whole(self, width: int) -> np.ndarray:
        """For every first word of a window in the block: whether it ends in the same document."""
        words = int(self.counts.sum())
        if words < width:
            return np.empty(0, bool)
        end = np.repeat(self.first + self.counts, self.counts)[:words - width + 1]
        return np.arange(len(end)) + width <= end


def groups(sorted_values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    if not len(sorted_values):
        return np.empty(0, np.int64)
    return np.flatnonzero(np.concatenate(([True], sorted_values[1:] != sorted_values[:-1])))


def ask(table: DataFrame, name: str, question: Callable, answer: Callable, items: int,
        width: int = 4) -> DataFrame:
    """Put a question about hashed items to all blocks; returns the replies by block.

    ``question(row)`` gives a row's sorted distinct 64-bit hashes and an array of values for them
    (or None). ``answer(keys, values)`` gets what all rows sent for one range of hashes and returns
    an array with one answer for each. ``width`` is the number of bytes by which items of a range
    are told apart: 4 where taking two items for one does no harm, 6 or more for exact results. ``items`` estimates
    the number of hashes sent and sets the number of ranges.
    """
    parts = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = max(1, math.ceil(math.log2(max(items / RANGE_ITEMS, parts, 2))))
    kind = np.dtype("u4" if width <= 4 else "u8")

    def send(batches):
        for batch in batches:
            for row in batch.to_pylist():
                hashes, values = question(row)
                cuts = np.searchsorted(hashes >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
                keys = ((hashes << np.uint64(bits)) >> np.uint64(64 - 8 * width)).astype(kind)
                out = []
                for span, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                    if a < b:
                        steps = np.diff(keys[a:b], prepend=kind.type(0))
                        out.append((span, row["block"], int(b - a), squeeze(steps),
                                    "" if values is None else values.dtype.str,
                                    None if values is None else squeeze(values[a:b])))
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, t) for x, t in zip(zip(*out), (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.string(), pa.binary()))],
                        ["span", "block", "items", "keys", "dtype", "sent"])

    def reply(messages: pa.Table) -> pa.Table:
        rows = messages.to_pylist()
        keys = np.concatenate([np.cumsum(expand(r["keys"], r["items"], kind), dtype=kind) for r in rows])
        values = (np.concatenate([expand(r["sent"], r["items"], r["dtype"]) for r in rows])
                  if rows[0]["dtype"] else None)
        found = answer(keys, values)
        ends = np.cumsum([r["items"] for r in rows])
        return pa.table({
            "block": pa.array([r["block"] for r in rows], pa.int64()),
            "question": pa.array([name] * len(rows), pa.string()),
            "span": pa.array([r["span"] for r in rows], pa.int32()),
            "dtype": pa.array([found.dtype.str] * len(rows), pa.string()),
            "items": pa.array([r["items"] for r in rows], pa.int64()),
            "reply": pa.array([squeeze(found[e - r["items"]:e]) for r, e in zip(rows, ends)], pa.binary())})

    sent = table.mapInArrow(send, "span int, block long, items long, keys binary, dtype string, sent binary")
    return sent.groupBy("span").applyInArrow(reply, REPLY_SCHEMA)


def tell(table: DataFrame, replies: DataFrame, use: Callable, schema: str) -> DataFrame:
    """Give every row of ``table`` the answers to its questions.

    ``use(row, answers)`` returns an Arrow table of ``schema``; ``answers`` maps a question's name
    to its answers, in the order of the hashes that the row had sent.
    """
    def receive(own: pa.Table, got: pa.Table) -> pa.Table:
        by_name: dict[str, list] = {}
        for r in sorted(got.to_pylist(), key=lambda r: r["span"]):
            by_name.setdefault(r["question"], []).append(expand(r["reply"], r["items"], r["dtype"]))
        answers = {name: np.concatenate(parts) for name, parts in by_name.items()}
        return pa.concat_tables([use(row, answers) for row in own.to_pylist()])

    return table.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(receive, schema)
