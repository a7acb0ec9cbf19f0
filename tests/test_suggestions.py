"""Suggested members for short names against a comparison with every surname."""

import random

from civiclink.plans.suggestions import similar_names, suggest_members


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(old[j] + 1, row[j - 1] + 1, old[j - 1] + (x != y)))
    return row[-1]


def test_no_similar_name_is_missed(spark):
    rng = random.Random(6)
    # Made-up names of few letters, so that many are near each other; some are empty, short or accented.
    names = {"".join(rng.choices("abcé ", k=rng.choice([0, 1, 2, 3, 4, 5, 6, 7, 12, 30]))) for _ in range(250)}
    names |= {n[:k] + c + n[k + 1:] for n in list(names)[:80] for k in (1, len(n) // 2) for c in ("", "d")}
    terms, surnames = sorted(names)[::2], sorted(names)[1::3]
    got = similar_names(spark.createDataFrame([(t,) for t in terms], "term string"), spark.createDataFrame([(t,) for t in surnames], "surname string"))
    want = {(a, b, distance(a, b)) for a in terms for b in surnames if distance(a, b) <= 2}
    assert {tuple(r) for r in got.collect()} == want and len(want) > 300


def test_nearest_members_of_the_state(spark):
    roster = spark.createDataFrame([
        (1, "Van Oaken, Ann", "AA"), (2, "Oakley, Bo", "AA"), (3, "Oakley, Cy", " bb "), (4, "Oatley, Di", "BB"), (5, "Ash", None), (6, "Élan, Eve", "CC")],
        "line_no long, full_name string, state string")
    names = ["Van Oaken", "Oakly", "Oakly (BB)", "Oatly (BB)", "Oakly (ZZ)", "Oakley (AA)", "Ashe", "Ashe (AA)", "Elan", "Nobody", "Oakly ("]
    votes = spark.createDataFrame([(n,) for n in names * 2], "short_name string")
    got = {(r.short_name, r.line_no, r.distance) for r in suggest_members(votes, roster).collect()}
    assert got == {("Van Oaken", 1, 0), ("Oakly", 2, 1), ("Oakly", 3, 1), ("Oakly (BB)", 3, 1), ("Oatly (BB)", 4, 1), ("Ashe", 5, 1), ("Elan", 6, 1)}
