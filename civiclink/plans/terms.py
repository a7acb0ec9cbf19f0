"""Who was in office when, from roster pages archived over time, and votes by those in office."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civiclink.functions.text import roster_key, vote_day
from civiclink.operators import extract
from civiclink.operators.linkage import short_name_terms
from civiclink.session import stored, work_dir
from civiclink.sources import delimited
from civiclink.sources.tables import read_table

MEMBER = ["url", "full_name", "state", "district"]
VOTE_SCHEMA = T.StructType([T.StructField("roll_call_id", T.StringType()), T.StructField("vote_day", T.DateType())] + [
    T.StructField(c, T.StringType()) for c in ("short_name", "vote", *MEMBER)])


def terms(archive: DataFrame) -> DataFrame:
    """Unbroken terms of office: url, full_name, state, district, first_seen, last_seen, gone_at.

    Each url's whole pages with at least one member are numbered by time. A member is on a page or not,
    so a term is a run of numbers without a gap; the next page after it tells when the member was gone.
    Failed, cut-off and empty pages have no number and end nothing. Of pages fetched at the same moment the
    one with the highest page_id counts.
    """
    fetched = archive.where("status = 200")
    listed = extract.roster_groups(fetched, whole=True).where("full_name != ''").select("page_id", *MEMBER[1:]).distinct()
    listed = stored(listed, "archived-members")
    times = fetched.select("page_id", "url", "fetched_at").join(listed.select("page_id").distinct(), "page_id")
    by_time = Window.partitionBy("url").orderBy("fetched_at")
    pages = (times.groupBy("url", "fetched_at").agg(F.max("page_id").alias("page_id"))
             .withColumn("page", F.row_number().over(by_time)).withColumn("next_at", F.lead("fetched_at").over(by_time)))
    seen = listed.join(pages, "page_id").withColumn(
        "run", F.col("page") - F.row_number().over(Window.partitionBy(*MEMBER).orderBy("page")))
    return seen.groupBy(*MEMBER, "run").agg(
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"), F.max_by("next_at", "page").alias("gone_at")).drop("run")


def votes_in_office(votes: DataFrame, motions: DataFrame, served: DataFrame) -> DataFrame:
    """Votes whose short name means exactly one of the terms that cover the day of the vote.

    Each short name is matched once a day, not once a vote. Terms are first reduced to counts by surname,
    state and the days on which they begin and end.
    """
    days = motions.groupBy("roll_call_id").agg(F.min(vote_day("vote_date")).alias("vote_day")).where("vote_day is not null")
    cast = votes.join(days, "roll_call_id")
    asked = short_name_terms(cast.select("short_name", "vote_day").distinct(), within=("vote_day",))
    spans = served.select(F.struct(*MEMBER).alias("member"), "state", roster_key("full_name").alias("term"),
                          F.to_date("first_seen").alias("since"), F.to_date("gone_at").alias("until"))
    spans = spans.groupBy("term", "state", "since", "until").agg(F.count("*").alias("n"), F.first("member").alias("member"))
    covered = (F.col("since") <= F.col("vote_day")) & (F.col("until").isNull() | (F.col("until") > F.col("vote_day")))
    fits = F.col("qualifier").isNull() | (F.col("state") == F.col("qualifier"))
    one = (asked.join(spans, "term").where(covered & fits).groupBy("short_name", "vote_day")
           .agg(F.sum("n").alias("n"), F.first("member").alias("member")).where("n = 1"))
    return cast.join(one, ["short_name", "vote_day"]).select("roll_call_id", "vote_day", "short_name", "vote", "member.*")


def member_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    return terms(read_table(spark, base_dir, "roster_archive"))


def house_votes_in_office(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resolved votes, written as CSV without a header and read back."""
    archive, votes, motions = (read_table(spark, base_dir, n) for n in ("roster_archive", "house_votes", "house_motions"))
    path = f"{work_dir(spark, 'votes-in-office')}/votes"
    delimited.write_csv(votes_in_office(votes, motions, stored(terms(archive), "terms")), path)
    return delimited.read_csv(spark, path, VOTE_SCHEMA, header=False)
