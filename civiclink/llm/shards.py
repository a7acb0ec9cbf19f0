"""Shards of bounded size by extendible hashing.

Rows are placed by the leading bits of a hash of their key. The directory starts with one shard
for everything; only shards over the byte limit split, each on its next bit, so shards end at
different depths and no other shard moves. Everything runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclink.llm.joins import broadcast_if_small
from civiclink.session import checkpoint_dir
from civiclink.sources.tables import table_path

SHARD_BYTES = 64 << 20
# Bits examined in one pass over the sizes.
STEP_BITS = 12


def _bits(hashed: Column, depth: Column | int) -> Column:
    """The first ``depth`` bits of a hash written as 64 binary digits."""
    return F.substring(hashed, F.lit(1), F.lit(depth) if isinstance(depth, int) else depth)


def directory(sizes: DataFrame, max_bytes: int) -> DataFrame:
    """(cell, shard, bytes, rows, whole) from ``sizes`` (hash, bytes): where each hash prefix goes.

    ``cell`` is a prefix that lies within one shard, ``shard`` the shard's own prefix. ``whole`` is
    false where a shard exceeds the limit although all its rows have the same hash.
    """
    checkpoint_dir(sizes.sparkSession)
    found, todo, depth = [], sizes, 0
    while True:
        upto = min(depth + STEP_BITS, 64)
        cells = (todo.groupBy(_bits(F.col("hash"), upto).alias("cell"))
                 .agg(F.sum("bytes").alias("bytes"), F.count("*").alias("rows"),
                      (F.min("hash") == F.max("hash")).alias("single")).checkpoint())
        levels = cells.select("*", F.explode(F.sequence(F.lit(depth), F.lit(upto))).alias("depth"))
        levels = levels.withColumn("shard", _bits(F.col("cell"), F.col("depth")))
        full = levels.groupBy("depth", "shard").agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"))
        # The shard of a cell is its shortest prefix that fits.
        fits = (levels.drop("bytes", "rows").join(full, ["depth", "shard"]).where(F.col("bytes") <= max_bytes)
                .groupBy("cell").agg(F.min(F.struct("depth", "shard", "bytes", "rows")).alias("s"))
                .select("cell", "s.shard", "s.bytes", "s.rows", F.lit(True).alias("whole")))
        over = cells.where(F.col("bytes") > max_bytes)
        stuck = over.where(F.col("single") | F.lit(upto == 64))
        found += [fits, stuck.select("cell", F.col("cell").alias("shard"), "bytes", "rows", F.lit(False).alias("whole"))]
        more = over.where(~F.col("single")).select("cell")
        if upto == 64 or more.isEmpty():
            break
        todo = todo.join(more, _bits(F.col("hash"), upto) == F.col("cell"), "left_semi")
        depth = upto
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out.checkpoint()


def shard(docs: DataFrame, key: str = "doc_id", text: str = "text", max_bytes: int = SHARD_BYTES) -> DataFrame:
    """``docs`` with ``shard``, the hash prefix of its shard, ``shard_bytes`` and ``shard_rows``.

    Size is the text's UTF-8 length; a null text has none. No shard exceeds ``max_bytes`` unless one
    text alone does. Rows of one key that exceed the limit together are told apart by their texts;
    identical rows are dealt to numbered parts (``prefix.part``), whose size is at most the limit.
    Columns named like the new ones are replaced.
    """
    digest = F.xxhash64(F.col(f"`{key}`"), F.col(f"`{text}`"))
    # The key alone decides the first 32 bits, so that small copies of a key stay together.
    hashed = F.concat(F.substring(F.lpad(F.bin(F.xxhash64(F.col(f"`{key}`"))), 64, "0"), 1, 32),
                      F.substring(F.lpad(F.bin(digest), 64, "0"), 1, 32))
    size = F.coalesce(F.octet_length(F.col(f"`{text}`")), F.lit(0)).cast("long")
    rows = docs.drop("shard", "shard_bytes", "shard_rows")
    placed = rows.select(F.struct("*").alias("row"), hashed.alias("_hash"), size.alias("_size"))
    entries = directory(placed.select(F.col("_hash").alias("hash"), F.col("_size").alias("bytes")), max_bytes)
    depths = [r[0] for r in entries.select(F.length("cell")).distinct().collect()]  # 64 / STEP_BITS values at most
    known = entries.select("cell", "shard", F.col("bytes").alias("shard_bytes"), F.col("rows").alias("shard_rows"), "whole")
    if not depths:
        return rows.withColumns({"shard": F.lit(""), "shard_bytes": F.lit(0).cast("long"), "shard_rows": F.lit(0).cast("long")})
    # Every row has its cell at one depth only, so one scan looks all depths up.
    out = placed
    for depth in depths:
        cells = known.where(F.length("cell") == depth).select(F.col("cell").alias(f"_cell{depth}"), F.struct("shard", "shard_bytes", "shard_rows", "whole").alias(f"_entry{depth}"))
        out = out.join(broadcast_if_small(cells), _bits(F.col("_hash"), depth) == F.col(f"_cell{depth}"), "left")
    out = out.select("row", "_hash", "_size", F.coalesce(*[F.col(f"_entry{depth}") for depth in depths]).alias("_entry")).select("row", "_hash", "_size", "_entry.*")
    if not entries.where(~F.col("whole") & (F.col("rows") > 1)).isEmpty():
        crowded = ~F.col("whole") & (F.col("shard_rows") > 1)
        deal = Window.partitionBy("_hash", "_task").orderBy("_size").rowsBetween(Window.unboundedPreceding, 0)
        split = out.where(crowded).withColumn("_task", F.spark_partition_id())
        # Equal rows have equal sizes, so every part holds as many as fit.
        split = split.withColumn("_part", F.floor((F.count("*").over(deal) - 1) / F.greatest(F.lit(1), F.floor(F.lit(max_bytes) / F.col("_size")))))
        split = split.withColumn("shard", F.concat_ws(".", "shard", "_task", "_part"))
        # Tasks may deal rows differently when they run again, so the parts are settled before they are counted.
        split = split.checkpoint()
        total = split.groupBy("shard").agg(F.sum("_size").alias("shard_bytes"), F.count("*").alias("shard_rows"))
        out = out.where(~crowded).unionByName(split.drop("_part", "_task", "shard_bytes", "shard_rows").join(total, "shard"))
    return out.select("row.*", "shard", "shard_bytes", "shard_rows")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard of every document."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    return shard(docs).select("doc_id", F.octet_length("text").alias("bytes"), "shard", "shard_bytes", "shard_rows")
