"""Name-matching rules on a small roster written for these tests (all names are made up)."""

import pytest

from civiclink.operators import linkage

ROSTER = [
    (10, "Birch, Lea", "QA", "1st"),
    (11, "Birch, Leah M.", "QB", "2d"),
    (12, "Cedar, Tom", "QA", "2d"),
    (13, "Cedar, Una", "QA", "3d"),
    (14, "Del Maple, Ivy", "QC", "At Large"),
    (15, "Yew, Bo", "QD", "Delegate"),
    (16, "Rowan, Kit J., Jr.", "QB", "1st"),
    (17, 'Núñez, Pia R. "Pip"', "QB", "3d"),
]


@pytest.fixture()
def roster(spark):
    return spark.createDataFrame(ROSTER, "line_no long, full_name string, state string, district string")


@pytest.mark.parametrize("name, expected", [
    ("YEW", 15),            # surnames ignore case
    ("Birch", None),        # two candidates
    ("Birch (QB)", 11),     # the state narrows it to one
    ("Birch (qb)", None),   # states are case-sensitive
    ("Cedar (QA)", None),   # still two candidates
    ("Del Maple", None),    # only the roster name's first token is a key
    ("Del", 14),
    ("Nunez", None),        # accents are not folded
    ("Núñez", 17),
    ("Yew (QD", None),      # '(' without ')' never matches
    ("  Yew  ", 15),        # trimmed
])
def test_unique_surname(spark, roster, name, expected):
    names = spark.createDataFrame([(name,)], "short_name string")
    got = [r["line_no"] for r in linkage.unique_name_match(names, roster).collect()]
    assert got == ([expected] if expected is not None else [])


def test_bad_format_is_reported(spark, roster):
    names = spark.createDataFrame([("Yew (QD",), ("Yew) (QD",)], "short_name string")
    got = {r["short_name"]: (r["bad_format"], r["candidates"])
           for r in linkage.short_name_candidates(names, roster).collect()}
    assert got == {"Yew (QD": (True, 0), "Yew) (QD": (True, 0)}


@pytest.mark.parametrize("text, expected", [
    ("Friends of Tom Cedar", 12),          # 2 of 2 tokens
    ("Cedar for Congress", None),          # 1 of 2
    ("Leah Birch 2026", 10),               # 'lea' occurs inside 'leah'; the earlier row wins
    ("Bleach Birchwood Fund", 10),         # substrings, not words
    ("I.V.Y. DEL-MAPLE", 14),              # punctuation and spaces are removed first
    ("Bo Yew", None),                      # two-letter tokens never score
    ("Kit J. Rowan Jr.", None),            # needs 3 of 4; only 2 tokens can score
    ("Pia Núñez", None),                   # needs 3 of 4, so the nickname is required
    ("Pia Pip Núñez", 17),
])
def test_token_overlap(spark, roster, text, expected):
    texts = spark.createDataFrame([(text,)], "recipient string")
    got = [r["line_no"] for r in linkage.token_overlap_match(texts, roster).collect()]
    assert got == ([expected] if expected is not None else [])


def test_summary_counts_every_qualifying_row(spark, roster):
    texts = spark.createDataFrame([("Lea Leah Birch",), ("nobody",)], "recipient string")
    got = {r["recipient"]: (r["line_no"], r["qualifying"], r["best_score"])
           for r in linkage.recipient_summary(texts, roster).collect()}
    assert got == {"Lea Leah Birch": (10, 2, 2), "nobody": (None, 0, 0)}


def test_best_scores_without_pairing_namesakes(spark):
    """Texts and rows that share a given name are never paired, and repeated and many-worded names score as listed."""
    names = [*(f"Ann Sur{i:03d}" for i in range(300)), "Bob Bob Lee Kit", " ".join(f"word{c}" for c in "abcdefghij")]
    roster = spark.createDataFrame([(i, n, "CO") for i, n in enumerate(names)], "line_no long, full_name string, state string")
    tokens = linkage.roster_match_tokens(roster)
    texts = spark.createDataFrame([(t,) for t in ("annother", "annsur007", "bobby", "kitleebob", "wordbwordcworda", "none")], "squashed string")
    assert {r[0]: r[1] for r in linkage.best_scores(texts, tokens).collect()} == {
        "annother": 1, "annsur007": 2, "bobby": 2, "kitleebob": 4, "wordbwordcworda": 3}
    # 'Ann' is one set for all 300 rows; each surname gives two more.
    assert linkage.token_sets(tokens.where("line_no < 300")).count() == 601
