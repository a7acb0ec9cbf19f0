"""Graph operators over bipartite member-donor links: connected components and pairs of
members that share donors.

Components hang every node on the smallest neighbour in sight until only stars are left. Each round
is written to the shared folder, so a lost executor costs one round, not all of them.

Shared donors are a sparse Gram matrix, cut into tiles: members are dealt into blocks, and each pair
of blocks is counted by one task, which gets the links of all donors to both blocks. Its counts are
final, so only links are shuffled, never member pairs, of which there are far more.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclink.session import checkpoint_dir, stored

# Pair codes that a task buffers before it counts them.
PAIR_BUFFER = 4_000_000
# Nodes of one block; the counts of a pair of blocks, at most this squared, lie in one task's memory.
BLOCK_NODES = 2048
# Links of one block that a task takes; those of a block with more are shared out by value.
TILE_LINKS = 4_000_000
# Tasks that tiles are dealt over at most, and rows that one hands back at a time.
MOST_TASKS = 4096
OUT_ROWS = 100_000


def component_labels(links: DataFrame) -> DataFrame:
    """(node, label) from ``links`` (a, b): the smallest node id in each node's component.

    Every round hangs each node's larger neighbours on its smallest one, then does the same among
    smaller neighbours, until only stars are left. Paths shorten by half or more each time, so the
    rounds grow with the logarithm of the longest path; the search ends only when nothing changes.
    """
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges, before = stored(edges, "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a and b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = stored(small.select("e.a", "e.b").where("a != b").distinct(), "links")
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
    return nodes.join(stars, "node", "left").select("node", F.coalesce("label", "node").alias("label"))


def connected_components(links: DataFrame, node: str = "line_no", other: str = "donor") -> DataFrame:
    """(node, component): the smallest ``node`` id reachable through shared ``other`` values."""
    hubs = links.groupBy(other).agg(F.min(node).alias("b"))
    pairs = links.join(hubs, other).select(F.col(node).alias("a"), "b").distinct()
    return component_labels(pairs).select(F.col("node").alias(node), F.col("label").alias("component"))


def _tile_codes(left: pa.ListArray, right: pa.ListArray, same: np.ndarray, size: int):
    """Codes a * size + b of all pairs with a from ``left`` and b from ``right`` of the same row, some
    PAIR_BUFFER at a time. Where ``same`` holds, both are the same nodes, and only a < b counts."""
    wide = right.value_lengths().to_numpy()
    rows = np.repeat(np.arange(len(wide)), left.value_lengths().to_numpy())
    a, b = left.flatten().to_numpy(), right.flatten().to_numpy()
    starts = (np.cumsum(wide) - wide)[rows]
    made = np.cumsum(wide[rows])
    begin = 0
    while begin < len(a):
        done = made[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(made, done + PAIR_BUFFER, "right")))
        n = wide[rows[begin:end]]
        ones = np.repeat(a[begin:end], n)
        others = b[np.arange(n.sum()) + np.repeat(starts[begin:end] - (np.cumsum(n) - n), n)]
        keep = ~np.repeat(same[rows[begin:end]], n) | (ones < others)
        yield ones[keep] * size + others[keep]
        begin = end


def _tile_counts(batches, size: int, least: int):
    """Shared values of the node pairs of each tile, from rows sorted by tile; pairs with fewer than ``least`` are left out."""
    def added(keys: np.ndarray, counts: np.ndarray, buffer: list[np.ndarray]):
        new, n = np.unique(np.concatenate(buffer), return_counts=True)
        at = np.searchsorted(keys, new)
        known = at < len(keys)
        known[known] = keys[at[known]] == new[known]
        counts[at[known]] += n[known]
        return np.insert(keys, at[~known], new[~known]), np.insert(counts, at[~known], n[~known])

    def rows(keys: np.ndarray, counts: np.ndarray):
        enough = np.flatnonzero(counts >= least)
        for piece in np.array_split(enough, len(enough) // OUT_ROWS + 1):
            a, b = keys[piece] // size, keys[piece] % size
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.array(counts[piece])], ["a", "b", "shared"])

    nothing = np.empty(0, dtype=np.int64)
    tile, keys, counts, buffer = None, nothing, nothing, []
    for batch in batches:
        bi, bj = batch["bi"].to_numpy(), batch["bj"].to_numpy()
        starts = np.flatnonzero(np.r_[True, (bi[1:] != bi[:-1]) | (bj[1:] != bj[:-1])]) if len(bi) else []
        for start, end in zip(starts, [*starts[1:], len(bi)]):
            if tile != (bi[start], bj[start]):
                if buffer:
                    keys, counts = added(keys, counts, buffer)
                yield from rows(keys, counts)
                tile, keys, counts, buffer = (bi[start], bj[start]), nothing, nothing, []
            part = batch.slice(start, end - start)
            for codes in _tile_codes(part["left"], part["right"], (part["bi"].to_numpy() == part["bj"].to_numpy()), size):
                buffer.append(codes)
                if sum(map(len, buffer)) >= PAIR_BUFFER:
                    keys, counts = added(keys, counts, buffer)
                    buffer = []
    if buffer:
        keys, counts = added(keys, counts, buffer)
    yield from rows(keys, counts)


def shared_neighbour_pairs(links: DataFrame, node: str = "line_no", other: str = "donor",
                           min_shared: int = 1, block: int = BLOCK_NODES, tile_links: int = TILE_LINKS) -> DataFrame:
    """(node_a, node_b, shared) for node pairs (node_a < node_b) with at least ``min_shared``
    common ``other`` values. ``node`` must be a non-negative integer id.

    Nodes are hashed into blocks of about ``block``. A value's nodes meet block by block, so one linked to
    a large share of all nodes is spread over all tiles. Where a block has more than ``tile_links`` links,
    its tiles are counted in slices of the values, whose counts are added up afterwards.
    """
    checkpoint_dir(links.sparkSession)
    # The links feed both the id range and the pair counting; they are materialised once.
    edges = links.select(F.col(node).alias("m"), F.col(other).alias("donor")).distinct().checkpoint()
    last, nodes, total = edges.agg(F.max("m"), F.count_distinct("m"), F.count("*")).first()
    size = int(last or 0) + 1
    blocks = max(1, math.ceil(nodes / block))
    slices = max(1, math.ceil(total / blocks / tile_links))
    placed = (edges.groupBy("donor", F.pmod(F.xxhash64("m"), F.lit(blocks)).cast("int").alias("b"))
              .agg(F.collect_list("m").alias("nodes")))
    left = placed.select("donor", F.col("b").alias("bi"), F.col("nodes").alias("left"))
    right = placed.select("donor", F.col("b").alias("bj"), F.col("nodes").alias("right"))
    tiles = (left.join(right, "donor").where((F.col("bi") < F.col("bj")) | ((F.col("bi") == F.col("bj")) & (F.size("left") > 1)))
             .select("bi", "bj", F.pmod(F.xxhash64("donor"), F.lit(slices)).alias("slice"), "left", "right"))
    tasks = min(MOST_TASKS, slices * blocks * (blocks + 1) // 2)
    least = min_shared if slices == 1 else 1
    pairs = (tiles.repartition(tasks, "bi", "bj", "slice").sortWithinPartitions("bi", "bj").drop("slice")
             .mapInArrow(lambda it: _tile_counts(it, size, least), "a long, b long, shared long"))
    if slices > 1:
        pairs = pairs.groupBy("a", "b").agg(F.sum("shared").alias("shared")).where(F.col("shared") >= min_shared)
    return pairs.select(F.col("a").alias(f"{node}_a"), F.col("b").alias(f"{node}_b"), "shared")
