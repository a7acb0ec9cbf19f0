"""Analysis jobs over resolved votes: ideal points for both chambers, House voting blocs and
per-vote yes likelihood."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclink.functions.text import vote_day
from civiclink.operators import models
from civiclink.plans import house, senate
from civiclink.sources.tables import read_table


def _house_sides(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    roster = read_table(spark, base_dir, "house_members")
    resolved = house.resolve_votes(read_table(spark, base_dir, "house_votes"), roster)
    side = F.when(F.col("vote").isin(*house.YES_VOTES), 1).when(F.col("vote").isin(*house.NO_VOTES), -1)
    return resolved.withColumn("side", side), roster


def ideal_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """One position per member and chamber: chamber, line_no (House), full_name, party
    (Senate), votes, ideal_point, converged. Senate positions are oriented so Republicans sit on the
    positive side; House positions (no party on the roster) so that voting yes more often is
    positive."""
    house_votes, roster = _house_sides(spark, base_dir)
    h = models.ideal_points(house_votes, "line_no")
    h = models.orient(h, F.col("yes_rate")).join(roster.select("line_no", "full_name"), "line_no")
    house_rows = h.select(F.lit("house").alias("chamber"), "line_no", "full_name",
                          F.lit(None).cast("string").alias("party"), "votes", "ideal_point", "converged")

    resolved = senate.resolve_votes(read_table(spark, base_dir, "senate_votes"),
                                    read_table(spark, base_dir, "senate_members"))
    parties = resolved.select("full_name", "party").distinct()
    party_side = parties.select("full_name", F.when(F.col("party") == "R", 1.0)
                                .when(F.col("party") == "D", -1.0).otherwise(0.0).alias("theta"))
    s = models.ideal_points(resolved.withColumn("side", senate.vote_side(F.col("vote"))), "full_name",
                            start=party_side)
    s = s.join(parties, "full_name")
    s = models.orient(s, (F.col("party") == "R").cast("double") - (F.col("party") == "D").cast("double"))
    senate_rows = s.select(F.lit("senate").alias("chamber"), F.lit(None).cast("long").alias("line_no"),
                           "full_name", "party", "votes", "ideal_point", "converged")
    return house_rows.unionByName(senate_rows)


def member_vote_clusters(spark: SparkSession, base_dir: str, clusters: int = 4) -> DataFrame:
    """House members grouped into voting blocs: line_no, full_name, votes, bloc, x, y."""
    sides, roster = _house_sides(spark, base_dir)
    blocs = models.voting_blocs(sides, "line_no", clusters=clusters)
    return blocs.join(roster.select("line_no", "full_name"), "line_no").select(
        "line_no", "full_name", "votes", "bloc", "x", "y")


def vote_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every resolved House yes/no vote: the probability of yes as earlier days' votes give it,
    with the roll call's question."""
    sides, roster = _house_sides(spark, base_dir)
    motions = read_table(spark, base_dir, "house_motions").groupBy("roll_call_id").agg(
        F.min(vote_day("vote_date")).alias("day"), F.min("question").alias("question"))
    out = models.vote_likelihood(sides.join(motions, "roll_call_id", "left"), "line_no")
    return (out.join(roster.select("line_no", "full_name"), "line_no")
            .join(motions.drop("day"), "roll_call_id", "left")
            .select("line_no", "full_name", "roll_call_id", "question", "past_votes", "p_yes", "vote"))
