"""Removal of passages that repeat an earlier document, found through fixed-block anchors.

A passage of ``window`` words contains at least one whole block of half that length wherever it
starts, so every document's non-overlapping half-length blocks are indexed and probed by every
rolling window of the same length. Around each anchor that another place shares, the full windows
are compared by a 64-bit hash within hash ranges, and overlapping matches join to maximal repeats.
No document is compared with another one directly, so a passage in thousands of documents costs one
entry for each block of documents that holds it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclink.llm.blocks import Block, ask, count_words, expand, groups, pack, squeeze, tell, window_hashes
from civiclink.sources.tables import table_path

REPEATED, ANCHOR = 1, 2


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 50) -> DataFrame:
    """(key, n_words, n_removed, repeats, text): documents without the words they repeat.

    A word goes when some ``window`` consecutive words around it also occur in a document with a
    smaller key. ``repeats`` lists the removed ranges as word positions [start, end); ``text`` holds
    the kept words joined by one space. Repeats are judged on the input, not on what is left.
    A null text counts as empty. A null key counts as greater than all others, and rows with equal
    keys leave each other alone. Other columns are not read.
    """
    half = (window + 1) // 2
    blocks = pack(docs, key, text)
    words = count_words(blocks)

    def anchors(block: Block, hashes: np.ndarray):
        """Distinct rolling windows with their flags, and the order that sorts them."""
        at = np.flatnonzero(block.whole(half))
        rolling = window_hashes(hashes, half)[at]
        order = np.argsort(rolling)
        start = groups(rolling[order])
        aligned = (at - np.repeat(block.first, block.counts)[at]) % half == 0
        many = np.diff(start, append=len(order)) > 1
        flags = many * REPEATED | (np.logical_or.reduceat(aligned[order], start) if len(start) else many) * ANCHOR
        return rolling[order][start], flags.astype(np.uint8), at[order], start

    def probe(row):
        block = Block(row)
        return anchors(block, block.hashes())[:2]

    def shared(keys, flags):
        order = np.argsort(keys)
        start = groups(keys[order])
        size = np.diff(start, append=len(order))
        found = (((size > 1) | (np.bitwise_or.reduceat(flags[order], start) & REPEATED > 0))
                 & (np.bitwise_or.reduceat(flags[order], start) & ANCHOR > 0))
        out = np.empty(len(keys), bool)
        out[order] = np.repeat(found, size)
        return out

    def candidates(row, answers):
        block = Block(row)
        hashes = block.hashes()
        _, _, at, start = anchors(block, hashes)
        hit = np.zeros(len(hashes) + 1, np.int64)
        hit[at] = np.repeat(answers.get("anchor", np.empty(0, bool)), np.diff(start, append=len(at)))
        total = np.concatenate(([0], np.cumsum(hit)))
        whole = np.flatnonzero(block.whole(window))
        whole = whole[total[whole + window - half + 1] > total[whole]]
        passage = window_hashes(hashes, window)
        return pa.table({"block": [block.number], "items": [len(whole)], "at": [squeeze(np.diff(whole, prepend=0))],
                         "hashes": [squeeze(passage[whole])], "ids": [squeeze(np.repeat(block.ids, block.counts)[whole])]})

    def passages(row):
        hashes, ids = expand(row["hashes"], row["items"], np.uint64), expand(row["ids"], row["items"], np.int64)
        order = np.argsort(hashes)
        start = groups(hashes[order])
        return hashes[order][start], np.minimum.reduceat(ids[order], start) if len(start) else ids, order, start

    def earliest(keys, ids):
        order = np.argsort(keys)
        start = groups(keys[order])
        out = np.empty(len(keys), np.int64)
        out[order] = np.repeat(np.minimum.reduceat(ids[order], start), np.diff(start, append=len(order)))
        return out

    def matched(row, answers):
        _, _, order, start = passages(row)
        first = np.empty(len(order), np.int64)
        first[order] = np.repeat(answers.get("passage", np.empty(0, np.int64)), np.diff(start, append=len(order)))
        at = np.cumsum(expand(row["at"], row["items"], np.int64))[first < expand(row["ids"], row["items"], np.int64)]
        return pa.table({"block": [row["block"]], "items": [len(at)], "at": [squeeze(np.diff(at, prepend=0))]})

    near = tell(blocks, ask(blocks, "anchor", probe, shared, words), candidates,
                "block long, items long, at binary, hashes binary, ids binary").checkpoint()
    found = near.agg(F.sum("items")).first()[0] or 0
    same = tell(near, ask(near, "passage", lambda row: passages(row)[:2], earliest, found, width=8), matched,
                "block long, items long, at binary")

    def strip(own: pa.Table, got: pa.Table) -> pa.Table:
        found = {r["block"]: r for r in got.to_pylist()}
        return pa.concat_tables([_strip(Block(row), found.get(row["block"]), window, key) for row in own.to_pylist()])

    schema = f"`{key}` long, n_words long, n_removed long, repeats array<struct<start:int,end:int>>, text string"
    return blocks.groupBy("block").cogroup(same.groupBy("block")).applyInArrow(strip, schema)


def _strip(block: Block, found: dict | None, window: int, key: str) -> pa.Table:
    """The documents of a block without the words under the matched windows."""
    size = int(block.counts.sum())
    step = np.zeros(size + 1, np.int64)
    if found:
        at = np.cumsum(expand(found["at"], found["items"], np.int64))
        step[at] += 1
        step[at + window] -= 1
    gone = np.cumsum(step)[:size] > 0
    owner = np.repeat(np.arange(len(block.counts)), block.counts)

    edge = np.ones(size, bool)  # a range starts where its document does or the state changes
    edge[1:] = (gone[1:] != gone[:-1]) | (owner[1:] != owner[:-1])
    starts = np.flatnonzero(edge)
    ends = np.append(starts[1:], size)[gone[starts]] if size else starts
    starts = starts[gone[starts]] if size else starts
    base = block.first[owner[starts]] if size else starts
    ranges = pa.StructArray.from_arrays([pa.array(starts - base, pa.int32()), pa.array(ends - base, pa.int32())], ["start", "end"])
    offsets = np.searchsorted(starts, np.append(block.first, size))

    stops = np.flatnonzero(block.data == 32)
    keep = np.repeat(~gone, np.diff(stops, prepend=-1))
    left = np.flatnonzero(~gone)
    last = left[np.append(owner[left][1:] != owner[left][:-1], True)] if len(left) else left
    keep[stops[last]] = False  # no space after the last kept word of a document
    bounds = np.concatenate(([0], np.cumsum(keep)))[np.concatenate(([-1], stops))[np.append(block.first, size)] + 1]
    texts = pa.Array.from_buffers(pa.string(), len(block.counts),
                                  [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(block.data[keep])])
    removed = np.bincount(owner[gone], minlength=len(block.counts))
    return pa.table({key: pa.array(block.raw_ids, pa.int64()), "n_words": block.counts, "n_removed": removed,
                     "repeats": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ranges), "text": texts})


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the words it repeats from earlier documents counted, and the digest of the rest."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "repeats")
