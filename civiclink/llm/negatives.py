"""Hard negatives for contrastive training, by pruned search for large inner products.

Vectors are dealt over tasks by length. There they lie in length buckets, each with the sorted list
of every coordinate. For an anchor and the least score that still matters, its largest coordinates
each leave a range of feasible values; the candidate sets that these ranges cut out of the lists
are intersected, and only what remains is multiplied out. The least score rises from bucket to bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclink.session import checkpoint_dir

# Vectors in one length bucket, and about as many in one task's share of the search.
BUCKET_ROWS, BLOCK_ROWS = 2048, 1 << 14
# Coordinates of an anchor whose feasible ranges are intersected.
FOCUS = 3
# Room for rounding in bounds; candidates are always verified exactly.
SLACK = 1e-9

BLOCK = ("block long, ids binary, labels array<string>, size int, vectors binary, "
         "known array<array<struct<id: bigint, score: bigint>>>")


class Bucket:
    """Vectors of similar length: unit coordinates, each in a sorted list with its rows."""

    def __init__(self, vectors: np.ndarray, rows: np.ndarray):
        self.rows, self.vectors = rows, vectors[rows]
        lengths = np.sqrt((self.vectors ** 2).sum(axis=1))
        self.longest, self.shortest = lengths.max(), lengths.min()
        self.units = self.vectors / np.where(lengths, lengths, 1)[:, None]
        self.order = self.units.argsort(axis=0)
        self.sorted = np.take_along_axis(self.units, self.order, axis=0)

    def reaching(self, anchor: np.ndarray, least: float) -> np.ndarray:
        """Rows of the bucket whose product with ``anchor`` may be ``least`` or more."""
        length = np.sqrt(anchor @ anchor)
        # The cosine that a score of at least ``least`` takes with a vector of the bucket.
        scale = length * (self.longest if least > 0 else self.shortest)
        if least == -np.inf or scale == 0:
            return np.arange(len(self.rows)) if least <= 0 else np.empty(0, np.int64)
        cosine = least / scale - SLACK
        if cosine > 1:
            return np.empty(0, np.int64)
        angle = np.arccos(max(cosine, -1.0))
        focus = np.argsort(-np.abs(anchor))[:FOCUS]
        own = np.arccos(np.clip(anchor[focus] / length, -1, 1))
        low, high = np.cos(np.minimum(np.pi, own + angle)) - SLACK, np.cos(np.maximum(0, own - angle)) + SLACK
        spans = [np.searchsorted(self.sorted[:, f], (a, b)) for f, a, b in zip(focus, low, high)]
        best = int(np.argmin([b - a for a, b in spans]))
        found = self.order[spans[best][0]:spans[best][1], focus[best]]
        for i, f in enumerate(focus):
            if i != best and spans[i][1] - spans[i][0] < len(self.rows):
                values = self.units[found, f]
                found = found[(values >= low[i]) & (values <= high[i])]
        return found

    def scores(self, anchor: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Products of ``anchor`` with the given rows of the bucket. Where most of them are asked for, all are
        multiplied as they lie, which takes less than a copy of those asked for."""
        return self.vectors[rows] @ anchor if 4 * len(rows) < len(self.rows) else (self.vectors @ anchor)[rows]


def buckets(vectors: np.ndarray, rows: np.ndarray) -> list[Bucket]:
    """Length buckets of the given rows, longest first."""
    rows = rows[np.argsort(-(vectors[rows] ** 2).sum(axis=1), kind="stable")]
    return [Bucket(vectors, rows[i:i + BUCKET_ROWS]) for i in range(0, len(rows), BUCKET_ROWS)]


class Block:
    """Unpacked ids, labels, vectors and known neighbours of one row of ``pack``."""

    def __init__(self, table: pa.Table):
        row = table.to_pylist()[0]
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.labels = np.array(row["labels"], object)
        self.vectors = np.frombuffer(row["vectors"], np.float64).reshape(len(self.ids), row["size"])
        self.known = row["known"]


def pack(rows: DataFrame, size: int) -> DataFrame:
    """Rows (id, label, vector, known) in blocks, written once. Shorter vectors are filled up with zeros."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            if batch.num_rows:
                vectors = np.zeros((batch.num_rows, size))
                for row, vector in zip(vectors, batch.column(2)):
                    row[:len(vector)] = vector.values.to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), pa.array([batch.column(0).to_numpy().tobytes()]), pa.array([batch.column(1).to_pylist()], pa.list_(pa.string())),
                     pa.array([size], pa.int32()), pa.array([vectors.tobytes()]), pa.array([batch.column(3).to_pylist()], pa.list_(batch.column(3).type))],
                    ["block", "ids", "labels", "size", "vectors", "known"])
                number += 1
    return rows.select("id", "label", "vector", "known").mapInArrow(run, BLOCK).checkpoint()


def search(anchors: DataFrame, blocks: DataFrame, find: Callable[[Block, Block], Iterator[tuple]], columns: tuple[str, ...]) -> DataFrame:
    """The rows that ``find`` yields for every block of anchors and block of vectors.

    Every two blocks meet in a group of their own, so a task holds two of them, however many there are. Groups are
    dealt in ranges, as many to each task: by hash, some tasks would get several and others none.
    """
    def run(pair: pa.Table) -> pa.Table:
        place = pair["asks"].to_pylist().index(True)
        found = list(find(Block(pair.slice(place, 1)), Block(pair.slice(1 - place, 1))))
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * len(columns))], names=list(columns))

    def each(numbers: list[int]) -> Column:
        return F.explode(F.array(*map(F.lit, numbers)).cast("array<bigint>"))

    asking, searched = ([r[0] for r in table.select("block").collect()] for table in (anchors, blocks))
    left = anchors.withColumn("other", each(searched)).withColumn("asks", F.lit(True))
    right = blocks.withColumnRenamed("block", "other").withColumn("block", each(asking)).withColumn("asks", F.lit(False))
    pairs = left.unionByName(right).repartitionByRange(max(1, len(searched)), "block", "other")
    return pairs.groupBy("block", "other").applyInArrow(run, ", ".join(f"{c} long" for c in columns))


def best_rows(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, ties by smaller id."""
    if len(scores) > count:
        high = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
        return high[np.lexsort((ids[high], -scores[high]))[:count]]
    return np.lexsort((ids, -scores))


def nearest_of_label(count: int):
    """Finds (anchor, other, score) for the best vectors of each anchor's own label."""
    def find(anchors: Block, block: Block) -> Iterator[tuple]:
        for label in set(anchors.labels):
            own = buckets(block.vectors, np.flatnonzero(block.labels == label))
            for a in np.flatnonzero(anchors.labels == label):
                anchor, scores, ids = anchors.vectors[a], np.empty(0), np.empty(0, np.int64)
                for bucket in own:
                    rows = bucket.reaching(anchor, scores[-1] if len(scores) == count else -np.inf)
                    rows = rows[block.ids[bucket.rows[rows]] != anchors.ids[a]]
                    scores, ids = np.append(scores, bucket.scores(anchor, rows)), np.append(ids, block.ids[bucket.rows[rows]])
                    best = best_rows(scores, ids, count)
                    scores, ids = scores[best], ids[best]
                yield from ((int(anchors.ids[a]), int(i), int(s)) for i, s in zip(ids, scores))
    return find


def below_positives(count: int, low: int, high: int):
    """Finds (anchor, positive, its score, negative, its score) for the best vectors of other labels whose
    score lies between ``low`` and ``high`` percent of a known positive's."""
    def find(anchors: Block, block: Block) -> Iterator[tuple]:
        every = buckets(block.vectors, np.arange(len(block.ids)))
        for a, known in enumerate(anchors.known):
            anchor = anchors.vectors[a]
            bands = [[p["id"], p["score"], -(-low * p["score"] // 100), high * p["score"] // 100, np.empty(0), np.empty(0, np.int64)] for p in known]
            bands = [band for band in bands if band[2] <= band[3]]
            for bucket in every if bands else ():
                least = min(band[2] for band in bands)
                rows = bucket.reaching(anchor, least)
                found = bucket.scores(anchor, rows)
                # Only the few that score enough for some positive are looked at by label and by positive.
                rows, found = bucket.rows[rows[found >= least]], found[found >= least]
                others = block.labels[rows] != anchors.labels[a]
                found, names = found[others], block.ids[rows[others]]
                for band in bands:
                    fits = (found >= band[2]) & (found <= band[3])
                    scores, ids = np.append(band[4], found[fits]), np.append(band[5], names[fits])
                    best = best_rows(scores, ids, count)
                    band[4], band[5] = scores[best], ids[best]
                    if len(best) == count:
                        band[2] = int(band[4][-1])
            for positive, score, _, _, scores, ids in bands:
                yield from ((int(anchors.ids[a]), positive, score, int(i), int(s)) for i, s in zip(ids, scores))
    return find


def hard_negatives(rows: DataFrame, anchors: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256) -> DataFrame:
    """Vectors of other labels that are nearly as close to an anchor as its positives.

    Each component x counts as floor(scale * x), and a score is an inner product. The positives of a row
    for which ``anchors`` is true are the ``positives`` best other rows of its label. For each of them
    the result has the best ``negatives`` rows of other labels that score between ``low`` and ``high``
    percent of it: anchor_id, positive_id, rank from 1, negative_id, positive_score, negative_score.
    Ties go to the smaller key. Where fewer rows fit, all of them are returned.

    Rows without a key, label or vector, or with a component that is null or not finite, take no part. Of
    rows with the same key only the smallest by label and vector does. Missing components of shorter
    vectors count as 0. Scores are exact below 2 ** 53.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))
    valid = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & ~bad).select(
        F.col(key).cast("long").alias("id"), F.struct(
            F.col(label).cast("string").alias("label"), F.coalesce(anchors, F.lit(False)).alias("anchor"),
            F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector")).alias("row"))
    table = valid.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*", F.array().cast("array<struct<id: bigint, score: bigint>>").alias("known")).checkpoint()
    count, chosen, size = table.agg(F.count("*"), F.count(F.when(F.col("anchor"), 1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    shares = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-count // BLOCK_ROWS))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    blocks = pack(table.repartitionByRange(shares, length.desc(), "id"), size)
    gathered = lambda rows: pack(rows.repartition(max(1, -(-chosen // BLOCK_ROWS))), size)
    asked = table.where("anchor")

    def first(found: DataFrame, group: list[str], score: str, other: str, limit: int) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc(score), other))
        return found.withColumn("rank", place).where(F.col("rank") <= limit)

    close = first(search(gathered(asked), blocks, nearest_of_label(positives), ("id", "other", "score")), ["id"], "score", "other", positives)
    known = close.groupBy("id").agg(F.collect_list(F.struct(F.col("other").alias("id"), "score")).alias("known"))
    found = search(gathered(asked.drop("known").join(known, "id")), blocks, below_positives(negatives, low, high),
                   ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"))
    return first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
