"""Properties: the blocked token-overlap join equals a brute-force scan on random names, results
do not depend on partitioning, and the diagnostics add up to the results they explain."""

import random
import string

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from civiclink.operators import linkage
from civiclink.plans import donations as D
from civiclink.plans import house as H

PUNCT = set(string.punctuation)


def brute_force_match(roster, texts):
    """Python statement of the token-overlap rule."""
    out = {}
    for text in texts:
        squashed = "".join(c for c in text.lower() if c not in PUNCT and c not in " \t\n\r\x0b\x0c")
        for line_no, name in sorted(roster):
            tokens = "".join(c for c in name.lower() if c not in PUNCT).rstrip(" ").split(" ")
            need = max(2, len(tokens) - 1)
            score = sum(1 for t in tokens if len(t) >= 3 and t in squashed)
            if score >= need:
                out[text] = line_no
                break
    return out


SYLLABLES = ["an", "ber", "cor", "dal", "el", "fin", "gar", "hol", "ing", "jo", "ka", "lin"]
word = st.lists(st.sampled_from(SYLLABLES), min_size=1, max_size=3).map("".join)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(word, word, st.sampled_from(["", " Q.", ", Jr.", ' "Ace"'])), min_size=3, max_size=12),
       st.lists(st.lists(word, min_size=1, max_size=4), min_size=3, max_size=25),
       st.randoms(use_true_random=False))
def test_blocked_match_equals_brute_force(spark, people, phrases, rng: random.Random):
    # Made-up names built from syllables, so tokens share trigrams and prefixes.
    roster = [(i, f"{s.title()}, {g.title()}{suffix}") for i, (s, g, suffix) in enumerate(people)]
    texts = sorted({rng.choice(["", "Friends of ", "THE "]) + " ".join(p) for p in phrases})
    roster_df = spark.createDataFrame([(i, n, "QA") for i, n in roster], "line_no long, full_name string, state string")
    texts_df = spark.createDataFrame([(t,) for t in texts], "recipient string")
    got = {r["recipient"]: r["line_no"] for r in linkage.token_overlap_match(texts_df, roster_df).collect()}
    assert got == brute_force_match(roster, texts)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            rows = D.donors_by_member(spark, sf001).collect()
            results.append(sorted((r["line_no"], tuple(r["donors"])) for r in rows))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_house_diagnostics_add_up(spark, sf001):
    diag = H.house_match_diagnostics(spark, sf001)
    matched_votes = diag.where("outcome = 'matched'").agg(F.sum("votes")).first()[0]
    assert matched_votes == H.resolve_house_votes(spark, sf001).count()
    total = diag.agg(F.sum("votes")).first()[0]
    assert total == spark.read.parquet(f"{sf001}/house_votes.parquet").count()


def test_recipient_diagnostics_add_up(spark, sf001):
    diag = D.recipient_match_diagnostics(spark, sf001)
    matched_rows = diag.where("outcome = 'matched'").agg(F.sum("rows")).first()[0]
    donors = D.donors_by_member(spark, sf001).agg(F.sum(F.size("donors"))).first()[0]
    assert matched_rows == donors


def test_keyword_filter_partitions_the_input(spark, sf001):
    table = spark.read.parquet(f"{sf001}/donations.parquet")
    kept = D.donation_keyword_filter(spark, sf001)
    dropped = table.subtract(kept)
    assert kept.count() + table.exceptAll(kept).count() == table.count()
    assert dropped.count() <= table.count()
