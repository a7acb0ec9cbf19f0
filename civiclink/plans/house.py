"""House jobs: resolve short names on votes to roster members, then count and profile votes.

Short names are matched once per distinct name (operators.linkage) and joined back to the vote
rows; the vote counts use conditional aggregates in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclink.functions.text import roster_key
from civiclink.operators import linkage, profile
from civiclink.sources.tables import read_table

# Vote values that count as yes, no, present and absent in the House; anything else, including
# names cast in speaker elections and nulls, counts as other.
YES_VOTES = ("Yea", "Aye")
NO_VOTES = ("Nay", "No")
PRESENT_VOTE = "Present"
NOT_VOTING = "Not Voting"


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, 1))


def vote_kind_counts(vote: Column) -> list[Column]:
    """yes, no, present, not_voting and other counts of a vote column."""
    known = vote.isin(*YES_VOTES, *NO_VOTES, PRESENT_VOTE, NOT_VOTING)
    return [
        _count_if(vote.isin(*YES_VOTES)).alias("yes"),
        _count_if(vote.isin(*NO_VOTES)).alias("no"),
        _count_if(vote == PRESENT_VOTE).alias("present"),
        _count_if(vote == NOT_VOTING).alias("not_voting"),
        _count_if(vote.isNull() | ~known).alias("other"),
    ]


def resolve_votes(votes: DataFrame, roster: DataFrame) -> DataFrame:
    """Votes whose short name names exactly one roster member: line_no, full_name,
    roll_call_id, vote. Repeated vote rows stay repeated."""
    matches = linkage.unique_name_match(votes, roster)
    return votes.join(matches, "short_name").select("line_no", "full_name", "roll_call_id", "vote")


def _tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, n) for n in names]


# ---------------------------------------------------------------------------------------------
# name matching


def short_name_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    votes, roster = _tables(spark, base_dir, "house_votes", "house_members")
    names = linkage.short_name_terms(votes.select("short_name").distinct()).select(
        F.lit("short").alias("kind"), F.col("short_name").alias("value"),
        F.lit(None).cast("long").alias("line_no"), "term", "qualifier")
    keys = roster.select(F.lit("roster").alias("kind"), F.col("full_name").alias("value"),
                         "line_no", roster_key("full_name").alias("term"),
                         F.col("state").alias("qualifier"))
    return names.unionByName(keys)


def house_short_name_match(spark: SparkSession, base_dir: str) -> DataFrame:
    votes, roster = _tables(spark, base_dir, "house_votes", "house_members")
    return linkage.unique_name_match(votes, roster)


def distinct_short_name_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (short_name, full_name) pairs of matched votes. A short name matches at most one
    row, so matching distinct names gives the same pairs as matching every vote row."""
    votes, roster = _tables(spark, base_dir, "house_votes", "house_members")
    return linkage.unique_name_match(votes, roster).select("short_name", "full_name").distinct()


def house_match_diagnostics(spark: SparkSession, base_dir: str) -> DataFrame:
    votes, roster = _tables(spark, base_dir, "house_votes", "house_members")
    per_name = votes.groupBy("short_name").agg(F.count("*").alias("votes"))
    cands = linkage.short_name_candidates(votes, roster)
    outcome = (F.when(F.col("bad_format"), "bad_format")
               .when(F.col("candidates") == 1, "matched")
               .when(F.col("candidates") == 0, "no_candidate")
               .otherwise("ambiguous"))
    return per_name.join(cands, "short_name").select(
        "short_name", "votes", "candidates", "line_no", outcome.alias("outcome"))


def resolve_house_votes(spark: SparkSession, base_dir: str) -> DataFrame:
    votes, roster = _tables(spark, base_dir, "house_votes", "house_members")
    return resolve_votes(votes, roster)


# ---------------------------------------------------------------------------------------------
# vote counts


def member_vote_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    votes, roster = _tables(spark, base_dir, "house_votes", "house_members")
    resolved = resolve_votes(votes, roster)
    return resolved.groupBy("line_no", "full_name").agg(
        *vote_kind_counts(F.col("vote")), F.count("*").alias("total"))


def member_attendance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct roll calls and distinct missed roll calls per member. Deduplicating
    (member, roll call, missed) first keeps both distinct counts to plain counts."""
    votes, roster = _tables(spark, base_dir, "house_votes", "house_members")
    resolved = resolve_votes(votes, roster)
    per_call = (resolved.groupBy("line_no", "full_name", "roll_call_id")
                .agg(F.max((F.col("vote") == NOT_VOTING).cast("int")).alias("missed")))
    out = per_call.groupBy("line_no", "full_name").agg(
        F.count("*").alias("roll_calls"),
        F.count(F.when(F.col("missed") == 1, 1)).alias("missed"))
    return out.withColumn("miss_rate", F.col("missed") / F.col("roll_calls"))


def roll_call_tallies(spark: SparkSession, base_dir: str) -> DataFrame:
    votes, motions = _tables(spark, base_dir, "house_votes", "house_motions")
    tallies = votes.distinct().groupBy("roll_call_id").agg(*vote_kind_counts(F.col("vote")))
    one_motion = motions.groupBy("roll_call_id").agg(
        F.first("vote_date").alias("vote_date"), F.first("question").alias("question"))
    return tallies.join(one_motion, "roll_call_id", "left").select(
        "roll_call_id", "vote_date", "question", "yes", "no", "present", "not_voting", "other")


def house_vote_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    (votes,) = _tables(spark, base_dir, "house_votes")
    return profile.value_counts(votes, "vote")


def approx_distinct_short_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct short names per roll call (1% relative standard
    deviation), so no per-roll-call set of names is ever held."""
    (votes,) = _tables(spark, base_dir, "house_votes")
    return votes.groupBy("roll_call_id").agg(
        F.approx_count_distinct("short_name", rsd=0.01).cast("double").alias("names_estimate"))


def motions_missing_description(spark: SparkSession, base_dir: str) -> DataFrame:
    (motions,) = _tables(spark, base_dir, "house_motions")
    return missing_description(motions)


def missing_description(motions: DataFrame) -> DataFrame:
    """Roll calls whose motion description is null or exactly empty."""
    desc = F.col("vote_description")
    return motions.where(desc.isNull() | (desc == "")).select("roll_call_id")
