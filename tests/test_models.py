"""Models recover structure planted in small made-up vote tables and never look
ahead of the vote they predict."""

from datetime import date

from pyspark.sql import functions as F

from civiclink.operators import models
from civiclink.plans import analysis


def planted_votes(spark, members=12, calls=30):
    """Two made-up blocs: members 0-5 vote yes exactly when members 6-11 vote no, except that
    member 0 breaks ranks on every fifth roll call."""
    rows = []
    for j in range(calls):
        left_yes = j % 2 == 0
        for i in range(members):
            yes = left_yes if i < members // 2 else not left_yes
            if i == 0 and j % 5 == 0:
                yes = not yes
            rows.append((i, f"{j + 1:03d}", 1 if yes else -1))
    return spark.createDataFrame(rows, "m long, roll_call_id string, side int")


def test_ideal_points_separate_blocs(spark):
    points = {r["m"]: r["ideal_point"] for r in models.ideal_points(planted_votes(spark), "m").collect()}
    left = [points[i] for i in range(6)]
    right = [points[i] for i in range(6, 12)]
    assert max(left) < min(right) or min(left) > max(right)
    assert abs(points[0]) < max(abs(p) for p in left[1:])


def test_voting_blocs_find_the_two_blocs(spark):
    blocs = {r["m"]: r["bloc"] for r in models.voting_blocs(planted_votes(spark), "m", clusters=2).collect()}
    assert len({blocs[i] for i in range(1, 6)}) == 1
    assert len({blocs[i] for i in range(6, 12)}) == 1
    assert blocs[1] != blocs[6]


def dated_votes(spark, changed=()):
    """Made-up votes of six members on twelve daily roll calls: even members vote yes, odd ones no.
    ``changed`` lists (member, roll call) cells with the other side."""
    rows = [(m, f"{j:03d}", (1 if m % 2 == 0 else -1) * (-1 if (m, j) in changed else 1), date(2025, 1, 1 + j), "On Passage")
            for m in range(6) for j in range(12)]
    rows.append((0, "900", 1, None, None))
    return spark.createDataFrame(rows, "m long, roll_call_id string, side int, day date, question string")


def likelihoods(votes):
    return {(r["m"], r["roll_call_id"]): r["p_yes"] for r in models.vote_likelihood(votes, "m").collect()}


def test_vote_likelihood_follows_a_members_past_votes(spark):
    p = likelihoods(dated_votes(spark))
    assert len(p) == 73 and p[0, "000"] == p[1, "000"] == p[0, "900"] == 0.5
    assert all(p[m, "011"] > 0.7 if m % 2 == 0 else p[m, "011"] < 0.3 for m in range(6))


def test_vote_likelihood_ignores_the_same_and_later_roll_calls(spark):
    before, after = likelihoods(dated_votes(spark)), likelihoods(dated_votes(spark, changed={(0, 6), (3, 9)}))
    assert all(before[m, f"{j:03d}"] == after[m, f"{j:03d}"] for m in range(6) for j in range(7))
    assert before[0, "007"] > after[0, "007"]


def test_every_yes_or_no_vote_gets_a_likelihood(spark, sf001):
    rows = analysis.vote_likelihood(spark, sf001)
    assert {r["vote"] for r in rows.select("vote").distinct().collect()} == {"yes", "no"}
    assert rows.where("p_yes is null or p_yes <= 0 or p_yes >= 1").isEmpty()
    assert rows.count() == rows.select("line_no", "roll_call_id").distinct().count()


def test_positions_that_still_move_are_marked(spark):
    votes = planted_votes(spark)
    assert models.ideal_points(votes, "m").where("not converged").isEmpty()
    assert models.ideal_points(votes, "m", rounds=1, tolerance=0.0).where("converged").isEmpty()


def test_senate_points_put_republicans_right(spark, sf001):
    pts = analysis.ideal_points(spark, sf001).where("chamber = 'senate'")
    means = {r["party"]: r["m"] for r in pts.groupBy("party").agg(F.avg("ideal_point").alias("m")).collect()}
    assert means["R"] > 0 > means["D"]


def test_blocs_with_long_ids_and_without_votes(spark):
    """Made-up votes: two camps of members whose ids exceed 32 bits; and no vote at all."""
    votes = spark.range(20).selectExpr("id + 5000000000 as line_no", "explode(sequence(1, 30)) as roll_call_id", "if(id < 10, 1, -1) as side")
    blocs = {r["line_no"] - 5_000_000_000: r["bloc"] for r in models.voting_blocs(votes, "line_no", clusters=2).collect()}
    assert set(blocs) == set(range(20))
    assert len({blocs[i] for i in range(10)}) == len({blocs[i] for i in range(10, 20)}) == 1 and blocs[0] != blocs[19]
    assert models.voting_blocs(votes.where("false"), "line_no").collect() == []
