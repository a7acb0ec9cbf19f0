"""Fetched pages whose markup is laid out in a new way, so that extractors are checked in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclink.operators.extract import layout_pairs
from civiclink.session import stored
from civiclink.sources.tables import read_table


def layout_changes(pages: DataFrame) -> DataFrame:
    """(page_id, gained, lost) for every page with a layout that no earlier page of its series has.

    A series is what remains of a url without the digits of its last part; its first page is not listed.
    ``gained`` and ``lost`` are the tag pairs that only this page, or only the one before it, has. The order
    in a series is found on hashes of the layouts; their pairs are joined to the few pages listed.
    """
    series = F.regexp_replace("url", r"[0-9](?=[^/]*\z)", "")
    read = pages.where("status = 200").select("page_id", "url", "fetched_at", series.alias("series"), layout_pairs(F.col("body")).alias("pairs"))
    read = stored(read.where("pairs is not null").withColumn("layout", F.sha2(F.array_join("pairs", "\n"), 256)), "layouts")
    order = ["fetched_at", "url", "page_id"]
    placed = (read.drop("pairs").withColumn("before", F.lag("layout").over(Window.partitionBy("series").orderBy(*order)))
              .withColumn("time", F.row_number().over(Window.partitionBy("series", "layout").orderBy(*order))))
    layouts = read.groupBy("layout").agg(F.first("pairs").alias("pairs"))
    old = layouts.select(F.col("layout").alias("before"), F.col("pairs").alias("old"))
    return placed.where("time = 1 and before is not null").join(layouts, "layout").join(old, "before").select(
        "page_id", F.array_sort(F.array_except("pairs", "old")).alias("gained"), F.array_sort(F.array_except("old", "pairs")).alias("lost"))


def page_layout_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Layout changes of the fetched pages and of the roster archive, each looked at apart."""
    changes = [layout_changes(read_table(spark, base_dir, name)).select(F.lit(name).alias("source"), "page_id", "gained", "lost")
               for name in ("fetched_pages", "roster_archive")]
    return changes[0].unionByName(changes[1])
