"""Votes beside the money their members were given shortly before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclink.functions.text import donation_day, parse_int32, vote_day
from civiclink.plans.donations import linked_rows
from civiclink.plans.house import resolve_votes
from civiclink.sources.tables import read_table


def money_before(gifts: DataFrame, days: DataFrame, window: int = 30) -> DataFrame:
    """Each row of ``days`` (line_no, day and any others) with the donations, distinct donors and total amount of
    the member's ``gifts`` (line_no, donor, day, amount) dated 1 to ``window`` days before.

    No gift is paired with the days it precedes: what came up to the day before, less what is too old by then, is
    left. A donor whose gifts follow each other within the window comes with the first and goes with the last.
    Gifts are summed by day first, so a member has one row a day besides those of ``days``.
    """
    daily = gifts.groupBy("line_no", "donor", "day").agg(F.count("*").alias("n"), F.sum(F.col("amount").cast("long")).alias("amount"))
    by_donor = Window.partitionBy("line_no", "donor").orderBy("day")
    since, until = F.datediff("day", F.lag("day").over(by_donor)), F.datediff(F.lead("day").over(by_donor), "day")
    changes = daily.select("line_no", "day", "n", "amount", *[
        (F.col("donor").isNotNull() & (gap.isNull() | (gap > window))).cast("long").alias(name) for name, gap in (("come", since), ("gone", until))])
    totals = changes.groupBy("line_no", "day").agg(*[F.sum(c).alias(c) for c in ("n", "amount", "come", "gone")])

    def before(name: str, least: int) -> Column:
        """The sum over all days that are at least ``least`` days earlier."""
        return F.expr(f"coalesce(sum({name}) OVER (PARTITION BY line_no ORDER BY day RANGE BETWEEN UNBOUNDED PRECEDING AND {least} PRECEDING), 0)")

    return days.unionByName(totals, allowMissingColumns=True).select(*days.columns, "n", *[
        (before(new, 1) - before(old, window + 1)).alias(name)
        for name, new, old in (("donations", "n", "n"), ("donors", "come", "gone"), ("total_amount", "amount", "amount"))]).where("n is null").drop("n")


def donations_before_votes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each House member's distinct votes with the donations of the 30 days before. Votes and donations
    without a real date are left out."""
    donations, roster, votes, motions = (read_table(spark, base_dir, n) for n in ("donations", "house_members", "house_votes", "house_motions"))
    days = motions.groupBy("roll_call_id").agg(F.min(vote_day("vote_date")).alias("vote_day")).where("vote_day is not null")
    cast = resolve_votes(votes, roster).select("line_no", "roll_call_id", "vote").distinct().join(days, "roll_call_id")
    gifts = linked_rows(donations, roster, one_per_transaction=True).select(
        "line_no", "donor", donation_day("date").alias("day"), parse_int32("amount").alias("amount")).where("day is not null")
    return money_before(gifts, cast.withColumnRenamed("vote_day", "day")).withColumnRenamed("day", "vote_day").select(
        "line_no", "roll_call_id", "vote", "vote_day", "donations", "donors", "total_amount")
