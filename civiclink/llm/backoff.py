"""Katz backoff: text probability from Good-Turing discounted counts of words and word pairs.

Counts live in hash ranges over the whole training text. Blocks of documents send their distinct
words and pairs and get the counts back, so each count is worked out once and no table is joined to
every token. A pair that was seen has its discounted share of its first word's count. Any other
falls back on the single word, scaled by the first word's backoff weight: the mass that discounting
left it, over the mass of all words never seen after it, so probabilities sum to one exactly.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclink.llm.blocks import Block, ask, count_words, expand, groups, mix, pack, squeeze, tell
from civiclink.sources.tables import table_path

# Counts above this are reliable and not discounted.
RELIABLE = 5
# Added to every first word's count, so that some mass is left where all its pairs are frequent.
SPARE = 0.5
START, END = np.uint64(0x243F6A8885A308D3), np.uint64(0x13198A2E03707344)
PAIR = np.uint64(0xD1342543DE82EF95)

STATE_SCHEMA = ("block long, ids array<bigint>, counts binary, known binary, base binary, score binary, items long, firsts binary, "
                "used binary, waits long, docs binary, waiting binary")
SCORE_SCHEMA = "`{key}` long, n_tokens long, n_known long, base_score double, score double"


def discounts(sizes: list[int]) -> np.ndarray:
    """Good-Turing factors for counts 0 to RELIABLE, from the number of items seen 1, 2, ... times.

    Where too few items were seen for the estimate to lie between 0 and 1, half a count is taken
    off instead.
    """
    r = np.arange(1, RELIABLE + 1)
    n = np.array(sizes, float)
    with np.errstate(divide="ignore", invalid="ignore"):
        common = (RELIABLE + 1) * n[RELIABLE] / n[0]
        found = ((r + 1) * n[1:RELIABLE + 1] / (r * n[:RELIABLE]) - common) / (1 - common)
    if not np.all((found > 0) & (found < 1)):
        found = 1 - 0.5 / r
    return np.concatenate(([0.0], found))


def discounted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return np.where(counts <= RELIABLE, factors[np.minimum(counts, RELIABLE)], 1.0) * counts


class Tokens:
    """The words and ends of a block's documents, each with the token before it."""

    def __init__(self, row: dict, trains: Callable):
        self.block = block = Block(row)
        docs = len(block.counts)
        self.doc = np.repeat(np.arange(docs), block.counts + 1)
        end = np.cumsum(block.counts + 1) - 1
        self.token = np.full(len(self.doc), END)
        word = np.ones(len(self.doc), bool)
        word[end] = False
        self.token[word] = block.hashes()
        self.before = np.concatenate(([START], self.token[:-1])) if docs else self.token
        self.before[end[:-1] + 1] = START
        self.taught = np.array([trains(x) for x in block.raw_ids], bool)[self.doc]

    def pairs(self) -> np.ndarray:
        return mix(self.before * PAIR + self.token)


def _distinct(items: np.ndarray, taught: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, place = np.unique(items, return_inverse=True)
    return found, np.bincount(place[taught], minlength=len(found)).astype(np.int64)


def _total(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Total count of each key, times 4; plus 1 at its first sender, plus 2 if it is the only one."""
    order = np.argsort(keys, kind="stable")
    start = groups(keys[order])
    size = np.diff(start, append=len(order))
    value = np.repeat(np.add.reduceat(counts[order], start) * 4 + 2 * (size == 1), size)
    value[start] += 1
    out = np.empty(len(keys), np.int64)
    out[order] = value
    return out


def _sizes(replies: DataFrame) -> tuple[int, int, list[int]]:
    """Total count, number of seen items, and number of items by count up to RELIABLE + 1."""
    def sizes(batches):
        for batch in batches:
            for row in batch.to_pylist():
                value = expand(row["reply"], row["items"], row["dtype"])
                counts = value[value & 1 == 1] >> 2
                few = np.bincount(np.minimum(counts, RELIABLE + 2), minlength=RELIABLE + 3)
                yield pa.RecordBatch.from_pydict({"total": [int(counts.sum())], "seen": [int((counts > 0).sum())],
                                                  **{f"n{r}": [int(few[r])] for r in range(1, RELIABLE + 2)}})
    names = ["total", "seen", *(f"n{r}" for r in range(1, RELIABLE + 2))]
    found = replies.mapInArrow(sizes, ", ".join(f"{n} long" for n in names)).agg(*(F.coalesce(F.sum(n), F.lit(0)) for n in names)).first()
    return found[0], found[1], list(found[2:])


def score_texts(docs: DataFrame, trains: Callable[[int | None], bool], key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_tokens, n_known, base_score, score, train_tokens): log10 probability of every text.

    The model learns from the documents for whose key ``trains`` is true. Tokens are lower-cased
    (A-Z) words and one end; words never seen in training count as one further word. ``base_score``
    is that of single words with 0.1 added to each count. Null texts are empty. Without training
    text all words are unseen, and every score is 0.
    """
    blocks = pack(docs, key, text, lower=True)
    words = count_words(blocks)

    def word_question(row):
        tokens = Tokens(row, trains)
        return _distinct(tokens.token, tokens.taught)

    def pair_question(row):
        tokens = Tokens(row, trains)
        return _distinct(tokens.pairs(), tokens.taught)

    word_counts = ask(blocks, "word", word_question, _total, words // 4, width=6).checkpoint()
    pair_counts = ask(blocks, "pair", pair_question, _total, words, width=6).checkpoint()
    total, distinct, word_sizes = _sizes(word_counts)
    word_factors, pair_factors = discounts(word_sizes), discounts(_sizes(pair_counts)[2])
    few = np.arange(1, RELIABLE + 1)
    unseen = float((np.array(word_sizes[:RELIABLE]) * few * (1 - word_factors[1:])).sum() / total) if total else 1.0
    if total and unseen == 0:  # every word is frequent: leave half a count for a new one
        unseen = 0.5 / (total + 0.5)
    scale = (1 - unseen) / (discounted(few, word_factors) @ np.array(word_sizes[:RELIABLE]) + total - few @ np.array(word_sizes[:RELIABLE])) if total else 0.0

    def first_pass(row, answers):
        tokens = Tokens(row, trains)
        docs, doc = len(tokens.block.counts), tokens.doc
        found, place = np.unique(tokens.token, return_inverse=True)
        count, alone = answers["word"] >> 2, answers["word"] & 2 > 0
        chance = np.where(count > 0, discounted(count, word_factors) * scale, unseen)
        # The start of a text comes before its first word as often as there are ends.
        ends = count[np.searchsorted(found, END)]
        before = np.where(tokens.before == START, len(found), np.concatenate(([0], place[:-1])))
        count, alone = np.append(count, ends), np.append(alone, False)

        _, first, pair = np.unique(tokens.pairs(), return_index=True, return_inverse=True)
        seen = answers["pair"] >> 2
        share = np.where(seen > 0, discounted(seen, pair_factors) / (count[before[first]] + SPARE), 0.0)
        own = (answers["pair"] & 1 == 1) & (seen > 0)
        used = (np.bincount(before[first][own], share[own], len(count))
                + 1j * np.bincount(before[first][own], chance[place[first]][own], len(count)))

        falls = seen[pair] == 0
        log = np.log10(np.where(falls, chance[place], share[pair]))
        local = falls & alone[before]
        log[local] += np.log10(_weight(used[before[local]]))
        waits = np.flatnonzero(falls & ~alone[before])
        hashes = np.append(found, START)
        send = np.flatnonzero(~alone & ((used != 0) | (np.bincount(before[waits], minlength=len(count)) > 0)))
        send = send[np.argsort(hashes[send])]
        rank = np.zeros(len(count), np.int64)
        rank[send] = np.arange(len(send))
        base = np.log10((count[place] + 0.1) / (total + 0.1 * (distinct + 1)))
        by_doc = lambda values: squeeze(np.bincount(doc, values, docs).astype(float))
        return pa.table({
            "block": [tokens.block.number], "ids": pa.array([tokens.block.raw_ids], pa.list_(pa.int64())),
            "counts": [squeeze(tokens.block.counts + 1)], "known": [by_doc(count[place] > 0)], "base": [by_doc(base)], "score": [by_doc(log)],
            "items": [len(send)], "firsts": [squeeze(np.diff(hashes[send], prepend=np.uint64(0)))], "used": [squeeze(used[send])],
            "waits": [len(waits)], "docs": [squeeze(doc[waits])], "waiting": [squeeze(rank[before[waits]])]})

    def first_words(row):
        return np.cumsum(expand(row["firsts"], row["items"], np.uint64), dtype=np.uint64), expand(row["used"], row["items"], np.complex128)

    def weights(keys, used):
        order = np.argsort(keys)
        start = groups(keys[order])
        out = np.empty(len(keys))
        out[order] = np.repeat(_weight(np.add.reduceat(used[order], start)), np.diff(start, append=len(order)))
        return out

    def second_pass(row, answers):
        docs = len(row["ids"])
        known, base, score = (expand(row[c], docs, float) for c in ("known", "base", "score"))
        if row["waits"]:
            weight = np.log10(answers["weight"])[expand(row["waiting"], row["waits"], np.int64)]
            score = score + np.bincount(expand(row["docs"], row["waits"], np.int64), weight, docs)
        return pa.table({key: pa.array(row["ids"], pa.int64()), "n_tokens": expand(row["counts"], docs, np.int64),
                         "n_known": known.astype(np.int64), "base_score": base, "score": score})

    state = tell(blocks, word_counts.unionByName(pair_counts), first_pass, STATE_SCHEMA).checkpoint()
    shared = state.agg(F.sum("items")).first()[0] or 0
    scores = tell(state, ask(state, "weight", first_words, weights, shared, width=6), second_pass, SCORE_SCHEMA.format(key=key))
    return scores.withColumn("train_tokens", F.lit(total).cast("long"))


def _weight(used: np.ndarray) -> np.ndarray:
    """Backoff weight of a first word: used.real is the mass of seen pairs, used.imag that of their second words alone."""
    return (1 - used.real) / (1 - used.imag)


def trains_on(doc_id: int | None) -> bool:
    """True for the nine tenths of documents, by checksum of the id, that the model learns from."""
    return doc_id is None or zlib.crc32(str(doc_id).encode()) % 10 != 0


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log10 probability of every document under a model of nine tenths of them."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    return score_texts(docs, trains_on).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
