"""Money given before votes, on made-up gifts and votes, against counting gift by gift."""

import datetime as dt
import random

from civiclink.plans.influence import money_before

DAY0 = dt.date(2025, 1, 1)
GIFTS, DAYS = "line_no long, donor string, day date, amount int", "line_no long, vote string, day date"


def brute_force(gifts, days, window):
    out = []
    for line_no, vote, day in days:
        given = [g for g in gifts if g[0] == line_no and 1 <= (day - g[2]).days <= window]
        out.append((line_no, vote, day, len(given), len({g[1] for g in given} - {None}), sum(g[3] or 0 for g in given)))
    return sorted(out, key=repr)


def test_money_before_equals_counting_gift_by_gift(spark):
    rng = random.Random(5)
    after = lambda days: DAY0 + dt.timedelta(days=days)
    for window in (1, 5, 30):
        gifts = [(rng.randrange(3), rng.choice(["Amy", "Zed", "", None]), after(rng.randrange(90)), rng.choice([5, -3, None])) for _ in range(120)]
        # Gifts that follow each other by exactly the window, a day less and a day more.
        gifts += [(7, "Amy", after(d), 1) for d in (0, window, 2 * window - 1, 3 * window)]
        # Votes of the same day, the same vote twice, one without a value, and a member without gifts.
        days = [(n, vote, after(d)) for n in (0, 1, 2, 7, 9) for d in range(0, 130, 3) for vote in ("Yea", None)] + [(1, "Yea", after(3))]
        got = money_before(spark.createDataFrame(gifts, GIFTS), spark.createDataFrame(days, DAYS), window)
        assert sorted(map(tuple, got.collect()), key=repr) == brute_force(gifts, days, window)


def test_no_gifts_or_no_votes(spark):
    gifts, days = spark.createDataFrame([(1, "Amy", DAY0, 5)], GIFTS), spark.createDataFrame([(1, "Yea", DAY0)], DAYS)
    assert money_before(gifts, days.where("false")).collect() == []
    assert [tuple(r) for r in money_before(gifts.where("false"), days).collect()] == [(1, "Yea", DAY0, 0, 0, 0)]


def test_votes_are_shuffled_once_and_joined_to_nothing(spark):
    plan = money_before(spark.createDataFrame([], GIFTS), spark.createDataFrame([], DAYS))._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in plan and "Generate" not in plan
