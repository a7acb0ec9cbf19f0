"""Documents linked by the Jaccard similarity of their shingles, through a token-group matrix.

Two documents whose similarity reaches the threshold share at least that share of either one's
shingles. So a document that holds too few shingles known from elsewhere has no links, which settles
most of a corpus in one exchange. The rest is dealt into groups, likely copies together, and all
links inside a group are found. Each group's shingles then form one row of the token-group matrix:
only a document with enough shingles in rows of other components is a query, and only groups that
its rarest possible overlap reaches are opened for it. Every link between components is found this
way; documents already known to be connected are not compared again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclink.llm.blocks import Block, ask, count_words, expand, groups, mix, pack, squeeze, tell, window_hashes
from civiclink.operators.graph import component_labels
from civiclink.session import checkpoint_dir, stored
from civiclink.sources.tables import table_path

# Shingles of one group, which one task holds.
GROUP_TOKENS = 1 << 19
# Two min-hashes make a band; documents that agree in a band are likely copies.
BANDS = 4
SEEDS = mix(np.arange(1, 2 * BANDS + 1, dtype=np.uint64))

SET_SCHEMA = "row long, id long, n_shingles long, digest string, bands array<bigint>"
# A document's row is its place in its block, plus the block's number shifted by this many bits.
ROW_BITS = 21
GROUP_SCHEMA = "block long, nodes binary, labels binary, sizes binary, docs long, size long, tokens binary"


def shingles(block: Block, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All shingle hashes in ascending order, the document of each, and where each distinct hash starts."""
    words = block.hashes()
    at = np.flatnonzero(block.whole(width))
    doc = np.repeat(np.arange(len(block.counts)), block.counts)
    hashes, owner = [window_hashes(words, width)[at]], [doc[at]]
    for size in range(1, width):  # a shorter document is one shingle as a whole
        short = np.flatnonzero(block.counts == size)
        if len(short):
            hashes.append(mix(window_hashes(words, size)[block.first[short]] + np.uint64(size)))
            owner.append(short)
    hashes, owner = np.concatenate(hashes), np.concatenate(owner)
    order = np.argsort(hashes)
    hashes = hashes[order]
    return hashes, owner[order], groups(hashes)


def by_document(hashes: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
    """Places of every document's distinct hashes, document by document, where ``hashes`` ascend."""
    # A stable sort of small numbers takes one pass, and leaves each document's hashes in order.
    order = np.argsort(owner.astype(np.uint16 if count < 1 << 16 else np.int64), kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(hashes[order]) != 0) | (np.diff(owner[order]) != 0)
    return order[new]


def spread(keys: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """What each group learns of its keys: four times the number of groups that hold the key, plus 2 if
    several components do, plus 1 if a smaller label than the group's own does.

    ``labels`` holds twice the smallest label that a group has for the key, plus 1 if it has others.
    """
    order = np.argsort(keys)
    start = groups(keys[order])
    held, own = np.diff(start, append=len(order)), labels[order] >> 1
    least, most = np.minimum.reduceat(own, start), np.maximum.reduceat(own, start)
    several = np.bitwise_or.reduceat(labels[order] & 1, start) | (least != most)
    out = np.empty(len(keys), np.uint32)
    out[order] = np.repeat(held << 2 | several << 1, held) | (own > np.repeat(least, held))
    return out


class Postings:
    """Which members of a group hold a token; counts overlaps of a token set with every member."""

    def __init__(self, tokens: np.ndarray, owner: np.ndarray):
        order = np.argsort(tokens, kind="stable")
        self.owner = owner[order]
        start = groups(tokens[order])
        self.tokens, self.start = tokens[order][start], start
        self.size = np.diff(start, append=len(order))

    def overlaps(self, tokens: np.ndarray, members: int) -> np.ndarray:
        if not len(self.tokens):
            return np.zeros(members, np.int64)
        place = np.searchsorted(self.tokens, tokens)
        place = place[self.tokens[np.minimum(place, len(self.tokens) - 1)] == tokens]
        size = self.size[place]
        entries = np.repeat(self.start[place] - np.cumsum(size) + size, size) + np.arange(size.sum())
        return np.bincount(self.owner[entries], minlength=members)


def components_within(sizes: np.ndarray, tokens: np.ndarray, percent: int) -> np.ndarray:
    """For each token set the first set it is connected to by links. Connected sets leave the search."""
    count, end = len(sizes), np.cumsum(sizes)
    owner = np.repeat(np.arange(count), sizes)
    label, live, indexed = np.full(count, -1), count, count
    postings = Postings(tokens, owner)
    for seed in range(count):
        if label[seed] >= 0:
            continue
        label[seed], stack = seed, [seed]
        live -= 1
        while stack and live:
            if 2 * live < indexed:
                rest = label[owner] < 0
                postings, indexed = Postings(tokens[rest], owner[rest]), live
            one = stack.pop()
            both = postings.overlaps(tokens[end[one] - sizes[one]:end[one]], count)
            near = np.flatnonzero((label < 0) & (both > 0) & (100 * both >= percent * (sizes + sizes[one] - both)))
            label[near] = seed
            live -= len(near)
            stack.extend(near.tolist())
    return label


def _unpack(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    nodes, labels, sizes = (expand(row[c], row["docs"], np.int64) for c in ("nodes", "labels", "sizes"))
    return nodes, labels, sizes, expand(row["tokens"], row["size"], np.uint64)


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """(key, n_shingles, component_id): the class of each document under links of ``percent`` similarity.

    A document's set holds its distinct ``width``-word shingles, lower-cased (A-Z); one with fewer words
    is one shingle, one without words is empty and has no links. ``component_id`` is the smallest key
    that links reach, the document's own included. Rows that repeat a key are documents of their
    own. Null keys never name a component unless all keys in it are null.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    blocks = pack(docs, key, text, lower=True)
    words = count_words(blocks)

    def known(row):
        hashes, owner, start = shingles(Block(row), width)
        if not len(start):
            return hashes, np.empty(0, bool)
        return hashes[start], np.minimum.reduceat(owner, start) != np.maximum.reduceat(owner, start)

    def elsewhere(keys, many):
        order = np.argsort(keys)
        start = groups(keys[order])
        size = np.diff(start, append=len(order))
        out = np.empty(len(keys), bool)
        out[order] = np.repeat((size > 1) | np.logical_or.reduceat(many[order], start), size)
        return out

    def candidates(row, answers):
        block = Block(row)
        hashes, owner, start = shingles(block, width)
        shared = np.repeat(answers.get("known", np.empty(0, bool)), np.diff(start, append=len(hashes)))
        count = len(block.counts)
        places = by_document(hashes, owner, count)
        hashes, owner, shared = hashes[places], owner[places], shared[places]
        size, both = np.bincount(owner, minlength=count), np.bincount(owner[shared], minlength=count)
        chosen = (size > 0) & (100 * both >= percent * size)
        docs, tokens = np.flatnonzero(chosen), hashes[chosen[owner]]
        first = np.cumsum(size[docs]) - size[docs]
        rows = {name: [None] * count for name in ("digest", "bands")}
        if len(docs):
            total, mixed = np.add.reduceat(tokens, first), np.add.reduceat(mix(tokens), first)
            least = [np.minimum.reduceat(mix(tokens ^ seed), first) for seed in SEEDS]
            bands = np.stack([mix(a * SEEDS[0] + b + np.uint64(i)) for i, (a, b) in enumerate(zip(least[::2], least[1::2]))], 1).view(np.int64)
            for i, doc in enumerate(docs):
                rows["digest"][doc] = f"{size[doc]}-{total[i]:x}-{mixed[i]:x}"
                rows["bands"][doc] = bands[i]
        return pa.table({"row": pa.array((block.number << ROW_BITS) + np.arange(count), pa.int64()), "id": pa.array(block.raw_ids, pa.int64()),
                         "n_shingles": pa.array(size, pa.int64()), "digest": pa.array(rows["digest"], pa.string()),
                         "bands": pa.array(rows["bands"], pa.list_(pa.int64()))})

    sets = tell(blocks, ask(blocks, "known", known, elsewhere, words), candidates, SET_SCHEMA).checkpoint()
    # Documents with equal sets are one node, so thousands of copies never meet in a join before the last.
    alike = sets.where("digest is not null")
    classes = alike.groupBy("digest").agg(
        F.min("row").alias("node"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands"), F.min("id").alias("id")).checkpoint()
    total = classes.agg(F.sum("size")).first()[0] or 0
    labels = _connect(_token_sets(blocks, _deal(classes, total), width), total, percent)
    named = stored(classes.select("digest", "node", "id").join(labels, "node"), "named")
    least = named.groupBy("label").agg(F.min("id").alias("component_id"))
    found = named.select("digest", "label").join(least, "label").select("digest", "component_id")
    columns = [F.col("id").alias(key), "n_shingles"]
    return (alike.join(found, "digest").select(*columns, "component_id")
            .unionByName(sets.where("digest is null").select(*columns, F.col("id").alias("component_id"))))


def _deal(classes: DataFrame, total: int) -> DataFrame:
    """(node, groups): the groups that compare each node, likely copies together."""
    parts = total // GROUP_TOKENS + 1
    banded = classes.select("node", "size", F.explode("bands").alias("band"))
    pivots = banded.groupBy("band").agg(F.min("node").alias("pivot"))
    placed = banded.join(pivots, "band").groupBy("node").agg(F.min("pivot").alias("pivot"), F.first("size").alias("size")).checkpoint()
    # A family too large for one group is dealt over several, and its pivot goes to each of them.
    families = placed.groupBy("pivot").agg((F.floor(F.sum("size") / GROUP_TOKENS) + 1).alias("slices"))
    placed = placed.join(families, "pivot").select("node", "pivot", F.pmod(F.xxhash64("node"), F.col("slices")).alias("slice"))
    copies = families.where("slices > 1").select(F.col("pivot").alias("node"), "pivot", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"))
    group = F.pmod(F.xxhash64("pivot", "slice"), F.lit(parts))
    return placed.unionByName(copies).groupBy("node").agg(F.collect_set(group).alias("groups"))


def _token_sets(blocks: DataFrame, dealt: DataFrame, width: int) -> DataFrame:
    """(block, node, size, tokens): the shingles of every dealt node, once for each of its groups.

    They are taken from the packed text again, which is several times smaller than stored shingles.
    """
    def draw(own: pa.Table, wanted: pa.Table) -> pa.Table:
        wanted = wanted.sort_by("node")
        tokens = []
        if len(wanted):
            block = Block(own.to_pylist()[0])
            count = len(block.counts)
            hashes, owner, _ = shingles(block, width)
            places = by_document(hashes, owner, count)
            hashes, end = hashes[places], np.cumsum(np.bincount(owner[places], minlength=count))
            for doc in wanted["node"].to_numpy() - (block.number << ROW_BITS):
                tokens.append(hashes[end[doc - 1] if doc else 0:end[doc]])
        return pa.table({"groups": wanted["groups"].cast(pa.list_(pa.int64())), "node": wanted["node"], "size": pa.array([len(x) for x in tokens], pa.int64()),
                         "tokens": pa.array([x.tobytes() for x in tokens], pa.binary())})

    wanted = dealt.withColumn("block", F.shiftright("node", ROW_BITS))
    return (blocks.groupBy("block").cogroup(wanted.groupBy("block"))
            .applyInArrow(draw, "groups array<bigint>, node long, size long, tokens binary")
            .select(F.explode("groups").alias("block"), "node", "size", "tokens"))


def _connect(tokens: DataFrame, total: int, percent: int) -> DataFrame:
    """(node, label): connected components of the links between token sets, dealt into groups by ``block``."""
    def link(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("node")  # so that a component is named by its smallest node
        nodes, sizes = table["node"].to_numpy(), table["size"].to_numpy()
        tokens = np.frombuffer(b"".join(table["tokens"].to_pylist()), np.uint64)
        labels = nodes[components_within(sizes, tokens, percent)]
        return pa.table({"block": [key[0].as_py()], "nodes": [squeeze(nodes)], "labels": [squeeze(labels)], "sizes": [squeeze(sizes)],
                         "docs": [len(nodes)], "size": [len(tokens)], "tokens": [squeeze(tokens)]})

    matrix = tokens.groupBy("block").applyInArrow(link, GROUP_SCHEMA).checkpoint()

    def union(row):
        _, labels, sizes, tokens = _unpack(row)
        order = np.argsort(tokens)
        start = groups(tokens[order])
        owner = np.repeat(labels, sizes)[order]
        least = np.minimum.reduceat(owner, start)
        return tokens[order][start], 2 * least + (least != np.maximum.reduceat(owner, start))

    def assigned(batches):
        for batch in batches:
            for row in batch.to_pylist():
                nodes, labels, *_ = _unpack(row)
                yield pa.RecordBatch.from_pydict({"a": nodes, "b": labels})

    def queries(row, answers):
        nodes, labels, sizes, tokens = _unpack(row)
        distinct, own = union(row)
        told, place = answers["union"], np.searchsorted(distinct, tokens)
        before = (told[place] & 1 == 1) | (own[place] >> 1 < np.repeat(labels, sizes))
        known, held = distinct[told & 2 == 2].view(np.int64), told[place] >> 2
        end = np.cumsum(sizes)
        count = np.concatenate(([0], np.cumsum(before)))
        asks = np.flatnonzero(100 * (count[end] - count[end - sizes]) >= percent * sizes)
        # Any group with a link holds one of the rarest: the others are too few for the overlap needed.
        least = sizes - (percent * sizes + 99) // 100 + 1
        probes = []
        for i in asks:
            groups_of = held[end[i] - sizes[i]:end[i]]
            rarest = np.argsort(groups_of, kind="stable")[:least[i]]
            # Links inside the own group are known, so what no other group holds need not be looked up.
            probes.append(tokens[end[i] - sizes[i]:end[i]][rarest[groups_of[rarest] > 1]].view(np.int64))
        return pa.table({"block": pa.array([row["block"]] * (len(asks) + 1), pa.int64()), "node": pa.array([*nodes[asks], None], pa.int64()),
                         "label": pa.array([*labels[asks], None], pa.int64()), "size": pa.array([*sizes[asks], None], pa.int64()),
                         "tokens": pa.array([*(tokens[end[i] - sizes[i]:end[i]].tobytes() for i in asks), None], pa.binary()),
                         "probes": pa.array([*probes, known], pa.list_(pa.int64()))})

    links = matrix.mapInArrow(assigned, "a long, b long")
    # One row per query, and one without a node per group: the shingles it shares with other groups.
    asked = tell(matrix, ask(matrix, "union", union, spread, total, width=8), queries,
                 "block long, node long, label long, size long, tokens binary, probes array<bigint>").checkpoint()
    if not asked.where("node is not null").isEmpty():
        links = links.unionByName(_open_groups(matrix, asked, percent))
    return component_labels(stored(links, "links"))


def _open_groups(matrix: DataFrame, asked: DataFrame, percent: int) -> DataFrame:
    """(a, b): links between a query's component and others, from the groups that its probes reach."""
    queries = asked.where("node is not null").withColumnRenamed("block", "own")
    known = asked.where("node is null").select("block", F.explode("probes").alias("token"))
    reached = (queries.select("node", "own", F.explode("probes").alias("token")).join(known, "token").where("own != block")
               .select("node", "own", "block").distinct().join(queries.drop("probes"), ["node", "own"]))

    def verify(group: pa.Table, asking: pa.Table) -> pa.Table:
        found: set[tuple[int, int]] = set()
        for row in group.to_pylist():
            _, labels, sizes, tokens = _unpack(row)
            postings = Postings(tokens, np.repeat(np.arange(len(sizes)), sizes))
            for query in asking.to_pylist():
                both = postings.overlaps(np.frombuffer(query["tokens"], np.uint64), len(sizes))
                near = (both > 0) & (100 * both >= percent * (sizes + query["size"] - both)) & (labels != query["label"])
                found.update((query["label"], int(x)) for x in np.unique(labels[near]))
        return pa.table({"a": pa.array([x[0] for x in found], pa.int64()), "b": pa.array([x[1] for x in found], pa.int64())})

    return matrix.groupBy("block").cogroup(reached.groupBy("block")).applyInArrow(verify, "a long, b long")


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` whose key is the smallest in their component, with their columns as they came.

    Rows are told apart by key and text, so a repeated key costs no row whose text is unique. Rows without
    a key are kept. Of rows equal in key and text one stays.
    """
    digest = F.xxhash64(F.col(f"`{text}`"))
    classes = (similar_documents(docs.select(digest.alias("_digest"), F.col(f"`{text}`").alias("_text")), "_digest", "_text", width, percent)
               .where("n_shingles > 0").groupBy("_digest").agg(F.min("component_id").alias("component")))
    keys = docs.select(F.col(f"`{key}`").alias("_key"), digest.alias("_digest")).where("_key is not null")
    texts = keys.groupBy("_digest").agg(F.min("_key").alias("least"), F.max("_key").alias("most"))
    texts = stored(texts.join(classes, "_digest"), "texts")
    first = texts.groupBy("component").agg(F.min(F.struct("least", "_digest")).alias("first"))
    # Texts that lose rows, each with the key that stays; none stays where another text comes first.
    stays = F.when(F.col("first._digest") == F.col("_digest"), F.col("least"))
    cut = texts.join(first, "component").select("_digest", "most", stays.alias("_stays")).where("_stays is null or _stays != most")
    # Dealt by text at every size, so that the cost of small tables foretells that of large ones.
    cut = stored(cut.select("_digest", "_stays"), "cut").hint("shuffle_hash")
    kept = (docs.join(cut, digest == cut["_digest"], "left")
            .where(cut["_digest"].isNull() | docs[key].isNull() | F.coalesce(docs[key] == cut["_stays"], F.lit(False))).select(*[docs[c] for c in docs.columns]))
    again = stored(keys.groupBy("_key", "_digest").count().where("count > 1").select("_key").distinct(), "again")
    if again.isEmpty():
        return kept
    same = kept[key] == again["_key"]
    return kept.join(again, same, "left_anti").unionByName(kept.join(again, same, "left_semi").dropDuplicates([key, text]))


def document_similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its number of 4-word shingles and its class at 85 % similarity."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    return similar_documents(docs, width=4, percent=85)
