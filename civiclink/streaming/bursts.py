"""Bursts of posts about members, kept right however late a post arrives.

Each micro-batch stores only the bursts among its own new posts. Bursts can be merged like the posts
themselves: those of one member that lie less than the pause apart, or overlap, are one burst. So a late
post needs no earlier state; it extends a burst, joins two, or stands alone when the log is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclink.session import work_dir
from civiclink.sources.tables import read_table
from civiclink.streaming import runner
from civiclink.streaming.posts import first_copy_updates, new_first_copies, of_members, phrase_mentions

PAUSE_HOURS = 24


def merge_bursts(bursts: DataFrame, of: str = "line_no") -> DataFrame:
    """(``of``, burst_start, burst_end, posts) with all bursts of a member, or of a phrase, joined that lie
    less than PAUSE_HOURS apart."""
    by_start = Window.partitionBy(of).orderBy("burst_start", "burst_end")
    last = F.max("burst_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    new = last.isNull() | (F.col("burst_start") >= last + F.expr(f"INTERVAL {PAUSE_HOURS} HOURS"))
    numbered = bursts.withColumn("new", new.cast("int")).withColumn("burst", F.sum("new").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(of, "burst").agg(
        F.min("burst_start").alias("burst_start"), F.max("burst_end").alias("burst_end"), F.sum("posts").alias("posts")).drop("burst")


def batch_bursts(roster: DataFrame):
    """The bursts among the posts that are new in one micro-batch of first_copy_updates. They are the same
    for all members with the same phrase, so posts are never repeated for namesakes."""
    def bursts(updates: DataFrame) -> DataFrame:
        new = new_first_copies(updates).select("post_id", "created_at", "text")
        hits = phrase_mentions(new, roster).select("phrase", "post_id", "created_at").distinct()
        single = hits.select("phrase", F.col("created_at").alias("burst_start"), F.col("created_at").alias("burst_end"), F.lit(1).cast("long").alias("posts"))
        return of_members(merge_bursts(single, "phrase"), roster).drop("phrase")
    return bursts


def start_mention_bursts(posts: DataFrame, roster: DataFrame, log: str, checkpoint: str, trigger: dict | None = None):
    """Write the bursts of each micro-batch of the stream ``posts`` to ``log``; a restart goes on from ``checkpoint``."""
    return runner.start_upsert_log(first_copy_updates(posts), log, checkpoint, trigger, transform=batch_bursts(roster))


def read_bursts(spark: SparkSession, log: str) -> DataFrame:
    return merge_bursts(spark.read.parquet(log).drop("batch_id"))


def mention_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = work_dir(spark, "mention-bursts")
    posts, roster = runner.table_stream(spark, base_dir, "posts"), read_table(spark, base_dir, "house_members")
    start_mention_bursts(posts, roster, f"{folder}/log", f"{folder}/checkpoint", runner.AVAILABLE_NOW).awaitTermination()
    return read_bursts(spark, f"{folder}/log")
