"""Stretches of text that repeat one unit over and over, found by block convolution.

A run with a period between B and 2B repeats whole blocks of B words at the distance of its period.
So, for B = 1, 2, 4 and so on, the words are cut into blocks of B, and each block is compared with
every place of the window that begins B words further on: an exact number-theoretic transform gives
the sum of squared differences for all places at once, which is zero where the block occurs again.
Neighbouring blocks that recur at the same distance seed a run, which is then extended word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sums are taken modulo this prime, 15 * 2 ** 27 + 1; 31 generates its multiplicative group.
PRIME, ROOT = np.uint64(2013265921), 31
# Numbers in one working array, and words read at a time; a longer text is read alone.
SLICE_ITEMS, SLICE_WORDS = 1 << 20, 1 << 18


@lru_cache(maxsize=64)
def roots(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of order ``size``."""
    step = pow(ROOT, (int(PRIME) - 1) // size, int(PRIME))
    step = pow(step, -1, int(PRIME)) if inverse else step
    out = np.ones(1, np.uint64)
    while len(out) < size // 2:
        out = np.concatenate((out, out * np.uint64(pow(step, len(out), int(PRIME))) % PRIME))
    return out


def transform(rows: np.ndarray) -> np.ndarray:
    """The transform of each row, whose length is a power of two, in bit-reversed order."""
    count, size = rows.shape
    width = size
    while width > 1:
        pairs = rows.reshape(-1, 2, width // 2)
        low, high = pairs[:, 0], pairs[:, 1]
        rows = np.stack(((low + high) % PRIME, (low + PRIME - high) * roots(width, False) % PRIME), axis=1)
        width //= 2
    return rows.reshape(count, size)


def back(rows: np.ndarray) -> np.ndarray:
    """What ``transform`` was given."""
    count, size = rows.shape
    width = 2
    while width <= size:
        pairs = rows.reshape(-1, 2, width // 2)
        low, high = pairs[:, 0], pairs[:, 1] * roots(width, True) % PRIME
        rows = np.stack(((low + high) % PRIME, (low + PRIME - high) % PRIME), axis=1)
        width *= 2
    return rows.reshape(count, size) * np.uint64(pow(size, -1, int(PRIME))) % PRIME


def recurrences(codes: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(row of ``starts``, distance) where the block of ``size`` codes that begins there occurs again
    ``size`` to 2 * ``size`` - 1 further on. Sums that are zero only modulo PRIME are among them."""
    block = codes[starts[:, None] + np.arange(size)]
    window = codes[starts[:, None] + np.arange(size, 3 * size)]
    turned = np.zeros_like(window)
    turned[:, 0] = block[:, 0]
    turned[:, size + 1:] = block[:, :0:-1]
    products = back(transform(turned) * transform(window) % PRIME)[:, :size]
    squares = np.cumsum(window * window % PRIME, axis=1)
    squares = squares[:, size - 1:-1] - np.concatenate((np.zeros((len(starts), 1), np.uint64), squares[:, :size - 1]), axis=1)
    own = (block * block % PRIME).sum(axis=1, keepdims=True)
    row, place = np.nonzero((own + squares + np.uint64(2) * (PRIME - products)) % PRIME == 0)
    return row, place + size


def chains(block: np.ndarray, distance: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and length, in hits sorted by distance and block, of the series of neighbouring blocks that
    are long enough for a run of four periods."""
    new = np.flatnonzero((np.diff(block, prepend=-2) != 1) | (np.diff(distance, prepend=-1) != 0))
    length = np.diff(new, append=len(block))
    # A run has three periods of words that recur; blocks at its ends may lie partly outside.
    enough = length >= np.maximum(2, (3 * distance[new] - size + 1) // size)
    return new[enough], length[enough]


def matching(ids: np.ndarray, start: np.ndarray, distance: np.ndarray, size: int, step: int) -> np.ndarray:
    """How many of up to ``size`` words from ``start`` on, going by ``step``, recur at each distance."""
    out = np.empty(len(start), np.int64)
    rows = max(1, SLICE_ITEMS // size)
    for a in range(0, len(start), rows):
        place = start[a:a + rows, None] + step * np.arange(size + 1)
        # The last place stands for the end of the search.
        same = (place >= 0) & (ids[place] == ids[np.minimum(place + distance[a:a + rows, None], len(ids) - 1)])
        same[:, -1] = False
        out[a:a + rows] = same.argmin(axis=1)
    return out


def find_runs(ids: np.ndarray, longest: int, exponent: int = 4, shortest: int = 6) -> np.ndarray:
    """Rows (start, end, period) of every run in ``ids``, sorted.

    A run is a longest stretch with its smallest period q whose length is at least ``shortest`` and
    ``exponent`` * q; ``exponent`` is 4 or more. ``longest`` bounds the length of a run.
    """
    levels = max(0, (longest // exponent).bit_length())
    top = 1 << levels
    # Numbers of their own stand behind the end, so that no window reaches beyond it.
    size = -(-len(ids) // top) * top + 3 * top
    ids = np.concatenate((ids, np.arange(size - len(ids)) + ids.max(initial=0) + 1))
    codes = (ids.astype(np.uint64) + np.uint64(1)) * np.uint64(1640531527) % PRIME
    order = np.argsort(ids, kind="stable")
    again = np.full(size, size, np.int64)
    next_same = ids[order[1:]] == ids[order[:-1]]
    again[order[:-1][next_same]] = np.diff(order)[next_same]
    runs = np.empty((0, 3), np.int64)
    for level in range(levels):
        width = 1 << level
        if level:
            again = np.maximum(again[:len(again) // 2 * 2:2], again[1::2])
        # All words of a block must recur in time, and those of a neighbouring block as well.
        near = again < 2 * width
        near[1:-1] &= near[:-2] | near[2:]
        blocks = np.flatnonzero(near[:(size - 3 * width) // width])
        ends = np.maximum.accumulate(runs[:, 1]) if len(runs) else None

        def covered(start, end):
            """Whether one known run holds the whole stretch; its period divides any other one there."""
            if ends is None:
                return np.zeros(len(start), bool)
            at = np.searchsorted(runs[:, 0], start, "right") - 1
            return (at >= 0) & (ends[at] >= end)

        blocks = blocks[~covered(blocks * width, blocks * width + 3 * width)]
        found = []
        rows = max(1, SLICE_ITEMS // (2 * width))
        for a in range(0, len(blocks), rows):
            row, distance = recurrences(codes, blocks[a:a + rows] * width, width)
            start = blocks[a + row] * width
            open_ = ~covered(start, start + distance + width)
            found.append((start[open_] // width, distance[open_]))
        if not found:
            continue
        block, distance = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((block, distance))
        block, distance = block[order], distance[order]
        first, length = chains(block, distance, width)
        # Compare the words themselves, as a sum may be zero only modulo PRIME.
        hit = np.repeat(first - np.cumsum(length) + length, length) + np.arange(length.sum())
        hit = hit[matching(ids, block[hit] * width, distance[hit], width, 1) == width]
        block, distance = block[hit], distance[hit]
        first, length = chains(block, distance, width)
        start, period = block[first] * width, distance[first]
        end = start + length * width
        start = start - matching(ids, start - 1, period, width, -1)
        end = end + matching(ids, end, period, width, 1) + period
        long = end - start >= np.maximum(shortest, exponent * period)
        runs = np.concatenate((runs, np.stack((start, end, period), axis=1)[long]))
        runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    return runs


def _part(keys: list, texts: list[list[bytes]], schema: pa.Schema) -> pa.RecordBatch:
    """Runs and shortened texts of some documents, searched as one row of words with a number of its
    own behind each document."""
    counts = np.array([len(words) for words in texts], np.int64)
    found = pa.array([w for words in texts for w in words], pa.binary()).dictionary_encode()
    first = np.cumsum(counts + 1) - counts - 1
    ids = len(found.dictionary) + np.repeat(np.arange(len(texts)), counts + 1)
    inside = np.ones(len(ids), bool)
    inside[first + counts] = False
    ids[inside] = found.indices.to_numpy()
    runs = find_runs(ids, int(counts.max(initial=0)))
    # Each word's number of runs that hold it after their first unit.
    held = np.zeros(len(ids) + 1, np.int64)
    np.add.at(held, runs[:, 0] + runs[:, 2], 1)
    np.add.at(held, runs[:, 1], -1)
    kept = np.cumsum(held)[:-1] == 0
    owner = np.searchsorted(first, runs[:, 0], "right") - 1
    changed = set(owner.tolist())
    short = [b" ".join(words if i not in changed else [w for w, k in zip(words, kept[first[i]:]) if k]) for i, words in enumerate(texts)]
    rows = pa.StructArray.from_arrays([pa.array(runs[:, 0] - first[owner]), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])],
                                      ["start", "length", "period"])
    offsets = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.RecordBatch.from_arrays([pa.array(keys, schema.field(0).type), pa.array(counts), pa.ListArray.from_arrays(offsets, rows),
                                       pa.array(short, pa.binary()).cast(pa.string())], ["key", "n_words", "runs", "text"])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, texts, size = [], [], 0
        for key, value in zip(batch.column(0), batch.column(1)):
            text = value.as_buffer()
            keys.append(key.as_py())
            texts.append(text.to_pybytes().split() if text is not None else [])
            size += len(texts[-1])
            if size >= SLICE_WORDS:
                yield _part(keys, texts, batch.schema)
                keys, texts, size = [], [], 0
        if keys:
            yield _part(keys, texts, batch.schema)


def collapse_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_words, runs, text) of every row: its periodic runs, and its words without their repeats.

    Words are what white space (0x09-0x0D and 0x20) separates, numbered from 0; a null text has none.
    A run is a longest stretch of words with smallest period q that has at least 6 and 4 * q words;
    ``runs`` lists (start, length, period) by start, then period. The text keeps all words but those
    that some run holds after its first q words, joined by single spaces. Every row is judged by itself,
    so repeated rows and missing keys make no difference.
    """
    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), text).mapInArrow(
        _search, f"key {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"
    ).withColumnRenamed("key", key)


def run_digests(collapsed: DataFrame, key: str = "doc_id") -> DataFrame:
    """Number of runs, the longest one (ties: smallest start, then period), and digests of the list of
    runs and of the shortened text."""
    best = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), -r.start, -r.period)))
    start, length, period = -best["col2"], best["length"], -best["col3"]
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return collapsed.select(
        key, F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(length * 1000 / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
