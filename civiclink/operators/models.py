"""Models over resolved votes: one-dimensional ideal points, voting blocs and vote likelihood.

All three are fitted with distributed DataFrame operations; only a handful of scalars (a mean,
a standard deviation, a count) ever reach the driver.

* Ideal points fit x_ij ~ a_j + b_j * theta_i to the yes (+1) / no (-1) votes of member i on
  roll call j by alternating least squares: with theta fixed, each roll call's (a_j, b_j) is a
  one-variable regression from five sums; with (a, b) fixed, each theta_i is a weighted mean.
  Both steps are grouped aggregations, and theta is rescaled to mean 0 and deviation 1 after
  every round, which is power iteration on the centred vote matrix; a sign flip between rounds
  does not matter, and the result is oriented afterwards.
* Voting blocs embed members with Spark ML's alternating-least-squares factorisation of the
  same matrix and cluster the embeddings with k-means.
* Vote likelihood predicts each yes/no vote from votes of earlier days: the chamber's on the same
  question, corrected by the member's own.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclink.operators.ordinal import global_ordinal
from civiclink.session import checkpoint_dir, stored

# Rounds after which positions that still move are returned, marked as not converged.
IDEAL_POINT_ROUNDS = 200


def vote_matrix(votes: DataFrame, member: str) -> DataFrame:
    """(member, roll_call_id, x): the mean side (+1 yes, -1 no) of a member's yes/no rows on a
    roll call, keeping only roll calls where the member's rows agree."""
    return (votes.where(F.col("side").isNotNull())
            .groupBy(member, "roll_call_id").agg(F.avg("side").alias("x"))
            .where(F.abs("x") == 1))


def ideal_points(votes: DataFrame, member: str, rounds: int = IDEAL_POINT_ROUNDS,
                 tolerance: float = 1e-6, start: DataFrame | None = None) -> DataFrame:
    """(member, votes, yes_rate, ideal_point, converged) from rows (member, roll_call_id, side).

    Each round is two jobs: the new raw positions are checkpointed, then one aggregation gives
    their mean and deviation (to rescale them) and their correlation with the previous
    positions; rounds stop once that correlation is within ``tolerance`` of 1.
    ``converged`` is false when ``rounds`` ran out first. Lineage never grows. ``start`` (member,
    theta) may give starting positions, such as party sides, which shortens the rounds; members
    without one start from a hash of their id.
    """
    spark = votes.sparkSession
    checkpoint_dir(spark)
    x = vote_matrix(votes, member).checkpoint()
    hashed = (F.pmod(F.xxhash64(member), F.lit(2001)) / 1000.0 - 1.0)
    members = x.select(member).distinct()
    if start is not None:
        members = members.join(start.withColumnRenamed("theta", "_start"), member, "left")
        initial = members.select(member, F.coalesce(F.col("_start").cast("double"), hashed).alias("theta"))
    else:
        initial = members.select(member, hashed.alias("theta"))
    theta = initial.checkpoint()
    stats = theta.agg(F.avg("theta").alias("m"), F.stddev_pop("theta").alias("s")).first()
    theta = _rescaled(theta, member, stats["m"], stats["s"])
    converged = False
    for _ in range(rounds):
        sums = x.join(theta, member).groupBy("roll_call_id").agg(
            F.count("*").alias("n"), F.sum("x").alias("sx"), F.sum("theta").alias("st"),
            F.sum(F.col("theta") * F.col("theta")).alias("stt"),
            F.sum(F.col("x") * F.col("theta")).alias("sxt"))
        var = F.col("stt") - F.col("st") * F.col("st") / F.col("n")
        slope = F.when(var > 1e-12, (F.col("sxt") - F.col("sx") * F.col("st") / F.col("n")) / var).otherwise(0.0)
        items = sums.select("roll_call_id", slope.alias("b"), "sx", "st", "n").select(
            "roll_call_id", "b", ((F.col("sx") - F.col("b") * F.col("st")) / F.col("n")).alias("a"))
        fit = x.join(items, "roll_call_id").groupBy(member).agg(
            F.sum(F.col("b") * (F.col("x") - F.col("a"))).alias("num"),
            F.sum(F.col("b") * F.col("b")).alias("den"))
        raw = (fit.join(theta.withColumnRenamed("theta", "old"), member)
               .select(member, "old", F.when(F.col("den") > 1e-12, F.col("num") / F.col("den"))
                       .otherwise(0.0).alias("theta"))
               .checkpoint())
        stats = raw.agg(F.avg("theta").alias("m"), F.stddev_pop("theta").alias("s"),
                        F.corr("theta", "old").alias("r")).first()
        theta = _rescaled(raw.drop("old"), member, stats["m"], stats["s"])
        # Without a correlation all positions are equal, and stay so.
        converged = stats["r"] is None or math.isnan(stats["r"]) or 1.0 - abs(stats["r"]) < tolerance
        if converged:
            break
    counts = x.groupBy(member).agg(F.count("*").alias("votes"),
                                   F.avg((F.col("x") > 0).cast("double")).alias("yes_rate"))
    return theta.join(counts, member).select(member, "votes", "yes_rate", F.col("theta").alias("ideal_point"),
                                             F.lit(converged).alias("converged"))


def _rescaled(raw: DataFrame, member: str, mean, sd) -> DataFrame:
    """Positions moved to mean 0 and population deviation 1."""
    mean, sd = mean or 0.0, sd or 1.0
    return raw.select(member, ((F.col("theta") - mean) / (sd if sd > 0 else 1.0)).alias("theta"))


def orient(points: DataFrame, by: Column) -> DataFrame:
    """Flip the sign of ideal points so that their covariance with ``by`` is not negative."""
    cov = points.agg(F.covar_pop("ideal_point", by).alias("c")).first()["c"] or 0.0
    return points.withColumn("ideal_point", F.col("ideal_point") * (-1.0 if cov < 0 else 1.0))


def voting_blocs(votes: DataFrame, member: str, clusters: int = 4, rank: int = 3,
                 seed: int = 7) -> DataFrame:
    """(member, votes, bloc, x, y): members embedded by matrix factorisation of their yes/no
    votes, then grouped by k-means; x and y are the first two embedding coordinates."""
    matrix = stored(vote_matrix(votes, member), "vote-matrix")
    counts = matrix.groupBy(member).agg(F.count("*").alias("votes"))
    if matrix.isEmpty():
        return counts.select(member, "votes", *[F.lit(None).cast(t).alias(c) for c, t in (("bloc", "int"), ("x", "double"), ("y", "double"))])
    calls = global_ordinal(matrix.select("roll_call_id").distinct(), "roll_call_id", "item")
    # The factorisation takes 32-bit ids only; members with longer ones are numbered.
    short = matrix.where(~F.col(member).between(-2**31, 2**31 - 1)).isEmpty()
    ids = counts.select(member, F.col(member).alias("user")) if short else global_ordinal(counts.select(member), member, "user")
    ratings = matrix.join(calls, "roll_call_id").join(ids, member).select(
        F.col("user").cast("int"), F.col("item").cast("int"), F.col("x").cast("float"))
    als = ALS(rank=rank, maxIter=10, regParam=0.1, userCol="user", itemCol="item", ratingCol="x",
              seed=seed, coldStartStrategy="drop")
    factors = als.fit(ratings).userFactors.select(
        F.col("id").cast("long").alias("user"), array_to_vector("features").alias("features"))
    k = max(1, min(clusters, factors.count()))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="bloc").fit(factors)
    assigned = model.transform(factors).join(ids, "user")
    coords = vector_to_array("features")
    return assigned.join(counts, member).select(
        member, "votes", F.col("bloc").cast("int"),
        coords[0].cast("double").alias("x"),
        F.when(F.size(coords) > 1, coords[1]).cast("double").alias("y"))


def vote_likelihood(votes: DataFrame, member: str, weight: float = 10.0) -> DataFrame:
    """(member, roll_call_id, past_votes, p_yes, vote) for every yes/no vote, predicted from earlier days only.

    ``votes`` holds (member, roll_call_id, side, day, question). The chamber's share of yes votes on
    earlier roll calls with the same question is where a member starts; the member's own earlier votes
    on that question move the estimate away from it. ``weight`` says how many votes the start counts
    for, and how many even roll calls the chamber's share starts from. How well such estimates did on earlier
    days decides how far they are trusted; without any merit the share of all earlier yes votes is left. Votes of
    the same day, of later days and without a day inform no prediction, and a vote without a day gets one half.
    """
    calls = votes.groupBy("roll_call_id").agg(F.min("day").alias("day"), F.min("question").alias("question"))
    cells = (vote_matrix(votes, member).join(calls, "roll_call_id")
             .select(member, "roll_call_id", F.unix_date("day").alias("day"), "question", (F.col("x") > 0).cast("int").alias("yes")))
    dated = cells.where(F.col("day").isNotNull())

    # Members vote together, so a roll call is one observation of the chamber, however many took part.
    shares = dated.groupBy("question", "day", "roll_call_id").agg(F.avg("yes").alias("share"))
    days = shares.groupBy("question", "day").agg(F.sum("share").alias("share"), F.count("*").alias("n"))
    before = Window.partitionBy("question").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    start = ((F.coalesce(F.sum("share").over(before), F.lit(0.0)) + weight / 2)
             / (F.coalesce(F.sum("n").over(before), F.lit(0)) + weight))
    days = days.select(F.col("question").alias("_question"), F.col("day").alias("_day"), start.alias("start"))

    own = Window.partitionBy(member, "question").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    past = dated.select("*", F.count("yes").over(own).alias("past_votes"), F.coalesce(F.sum("yes").over(own), F.lit(0)).alias("past_yes"))
    known = past.join(days, past["question"].eqNullSafe(days["_question"]) & (F.col("day") == F.col("_day")))
    guess = (F.col("past_yes") + weight * F.col("start")) / (F.col("past_votes") + weight)
    known = _trusted(known.withColumn("guess", guess), weight)
    vote = F.when(F.col("yes") == 1, "yes").otherwise("no").alias("vote")
    undated = cells.where(F.col("day").isNull()).select(member, "roll_call_id", F.lit(0).cast("long").alias("past_votes"), F.lit(0.5).alias("p_yes"), vote)
    return known.select(member, "roll_call_id", "past_votes", "p_yes", vote).unionByName(undated)


def _trusted(known: DataFrame, weight: float) -> DataFrame:
    """``known`` (day, yes, guess) with p_yes: the guess drawn towards the base rate of earlier days, by the least
    squares factor that would have served best on earlier days."""
    # These windows run over one row a day.
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    so_far = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0.0))
    rates = known.groupBy("day").agg(F.sum("yes").alias("yes"), F.count("*").alias("n")).select(
        F.col("day").alias("_rated"), ((so_far("yes") + weight / 2) / (so_far("n") + weight)).alias("base"))
    rated = known.join(rates, F.col("day") == F.col("_rated")).drop("_rated")
    lean = F.col("guess") - F.col("base")
    merits = rated.groupBy("day").agg(F.sum(lean * (F.col("yes") - F.col("base"))).alias("right"), F.sum(lean * lean).alias("all")).select(
        F.col("day").alias("_judged"), F.greatest(F.lit(0.0), F.least(F.lit(1.0), so_far("right") / (so_far("all") + 1))).alias("trust"))
    return rated.join(merits, F.col("day") == F.col("_judged")).withColumn("p_yes", F.col("base") + F.col("trust") * lean)
