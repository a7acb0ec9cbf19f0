"""Members who turn against their party: the day on which each member's loyalty changed most."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclink.functions.text import vote_day
from civiclink.plans.house import NO_VOTES, YES_VOTES, resolve_votes
from civiclink.sources.tables import read_table

# Gains closer than this are equal, and smaller ones are none.
TOLERANCE = 1e-9


def log_likelihood(k: Column, n: Column) -> Column:
    """Log likelihood of k loyal votes among n at their own rate k / n; 0 where all votes are alike."""
    part = lambda x: F.when(x > 0, x * F.log(x / n)).otherwise(F.lit(0.0))
    return part(k) + part(n - k)


def loyal_votes(votes: DataFrame, roster: DataFrame, parties: DataFrame, motions: DataFrame) -> DataFrame:
    """(line_no, vote_day, loyal): each member's yes and no votes beside the side that more of their party took.
    Roll calls without a day or with a tie in the party, and those a member voted both ways on, are left out."""
    days = motions.groupBy("roll_call_id").agg(F.min(vote_day("vote_date")).alias("vote_day")).where("vote_day is not null")
    side = F.when(F.col("vote").isin(*YES_VOTES), 1).when(F.col("vote").isin(*NO_VOTES), -1)
    cast = (resolve_votes(votes, roster).withColumn("side", side).where("side is not null").groupBy("line_no", "roll_call_id")
            .agg(F.min("side").alias("side"), F.max("side").alias("other")).where("side = other")
            .join(parties.where("party is not null").select("line_no", "party"), "line_no").join(days, "roll_call_id"))
    majority = cast.groupBy("roll_call_id", "party").agg(F.signum(F.sum("side")).alias("majority")).where("majority != 0")
    return cast.join(majority, ["roll_call_id", "party"]).select("line_no", "vote_day", (F.col("side") == F.col("majority")).alias("loyal"))


def change_days(votes: DataFrame) -> DataFrame:
    """For each line_no of (line_no, vote_day, loyal) the day that best splits its votes into two stretches of
    different loyalty: the largest gain in likelihood over one common rate, the earliest day among equals."""
    daily = votes.groupBy("line_no", "vote_day").agg(F.count("*").alias("n"), F.count_if("loyal").alias("k"))
    member = Window.partitionBy("line_no")
    before = member.orderBy("vote_day").rowsBetween(Window.unboundedPreceding, -1)
    sums = daily.select("line_no", "vote_day", *[F.sum(c).over(w).alias(c + name) for c in "nk" for name, w in (("0", before), ("1", member))])
    split = sums.where("n0 > 0").withColumn("gain", log_likelihood(F.col("k0"), F.col("n0")) + log_likelihood(
        F.col("k1") - F.col("k0"), F.col("n1") - F.col("n0")) - log_likelihood(F.col("k1"), F.col("n1")))
    best = split.withColumn("best", F.max("gain").over(member)).where((F.col("best") > TOLERANCE) & (F.col("gain") >= F.col("best") - TOLERANCE))
    first = best.groupBy("line_no").agg(F.min_by(F.struct("vote_day", "n0", "k0", "n1", "k1", "gain"), "vote_day").alias("s")).select("line_no", "s.*")
    after, loyal_after = F.col("n1") - F.col("n0"), F.col("k1") - F.col("k0")
    return first.select("line_no", F.col("vote_day").alias("change_day"), F.col("n0").alias("votes_before"), after.alias("votes_after"),
                        (F.col("k0") / F.col("n0")).alias("loyalty_before"), (loyal_after / after).alias("loyalty_after"), "gain")


def loyalty_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return change_days(loyal_votes(*[read_table(spark, base_dir, n) for n in ("house_votes", "house_members", "house_parties", "house_motions")]))
