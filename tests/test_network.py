"""Estimates stay within their stated error, and the member-donor network matches brute force."""

import bisect
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from civiclink.operators.graph import connected_components
from civiclink.plans import donations as D
from civiclink.sources.tables import read_table
from tests.compare import duck


def kept_rows(base):
    con = duck(base)
    return con.sql(
        "SELECT * FROM donations WHERE lower(concat_ws(chr(1), transaction_id, cycle, date, donor, "
        "donor_type, recipient, recipient_type, purpose, donor_city, donor_state, donor_zip, employer, "
        "occupation, amount, memo)) SIMILAR TO '.*(donation|contribution).*'").df()


def test_distinct_donor_estimates_within_five_percent(spark, sf001):
    kept = kept_rows(sf001)
    exact = kept.dropna(subset=["recipient"]).groupby("recipient")["donor"].nunique()
    got = {r["recipient"]: r["donors_estimate"] for r in D.approx_distinct_donors_by_recipient(spark, sf001).collect()}
    assert set(got) == set(exact.index)
    for recipient, n in exact.items():
        assert abs(got[recipient] - n) <= 0.05 * n


def test_amount_quantiles_within_rank_error(spark, sf001):
    import re
    kept = kept_rows(sf001)
    values = sorted(int(a) for a in kept["amount"] if a is not None and re.fullmatch(r"[+-]?[0-9]+", a)
                    and -2**31 <= int(a) < 2**31)
    n = len(values)
    rows = D.approx_amount_quantiles(spark, sf001).collect()
    assert [r["q"] for r in rows] == list(D.AMOUNT_QUANTILES)
    for r in rows:
        lo, hi = bisect.bisect_left(values, r["amount"]), bisect.bisect_right(values, r["amount"])
        assert r["amount"] in values
        assert lo - 0.01 * n <= r["q"] * n <= hi + 0.01 * n


def test_heavy_recipients_cover_every_one_percent_recipient(spark, sf001):
    kept = kept_rows(sf001)
    n = len(kept)
    counts = Counter(r for r in kept["recipient"] if r is not None)
    got = {r["recipient"]: r["rows_estimate"] for r in D.approx_heavy_recipients(spark, sf001).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(got)
    for k, est in got.items():
        assert counts[k] >= 0.005 * n and abs(est - counts[k]) <= 0.005 * n


def test_components_match_union_find(spark, sf001):
    donations, roster = read_table(spark, sf001, "donations"), read_table(spark, sf001, "house_members")
    links = [tuple(r) for r in D.member_donor_links(donations, roster).collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for m, d in links:
        a, b = find(("m", m)), find(("d", d))
        if a != b:
            parent[a] = b
    groups = defaultdict(lambda: {"members": set(), "donors": set()})
    for m, d in links:
        g = groups[find(("m", m))]
        g["members"].add(m)
        g["donors"].add(d)
    want = {}
    for g in groups.values():
        for m in g["members"]:
            want[m] = (min(g["members"]), len(g["members"]), len(g["donors"]))
    got = {r["line_no"]: (r["component"], r["members"], r["donors"])
           for r in D.donor_member_components(spark, sf001).collect()}
    assert got == want


def test_degree_distribution_bounds_the_pair_work(spark, sf001):
    dist = D.donor_degree_distribution(spark, sf001).collect()
    donations, roster = read_table(spark, sf001, "donations"), read_table(spark, sf001, "house_members")
    links = D.member_donor_links(donations, roster)
    assert sum(r["donors"] for r in dist) == links.select("donor").distinct().count()
    assert sum(r["members_per_donor"] * r["donors"] for r in dist) == links.count()


def test_pair_counts_split_a_hot_value_exactly(spark):
    import itertools
    import random
    from collections import Counter, defaultdict

    from civiclink.operators.graph import shared_neighbour_pairs

    rng = random.Random(3)
    # Made-up links: donor d0 gives to most members, the rest to a few each.
    links = {(m, f"d{d}") for d in range(200)
             for m in rng.sample(range(150), 120 if d == 0 else rng.randint(1, 6))}
    members = defaultdict(set)
    for m, d in links:
        members[d].add(m)
    want = Counter(p for ms in members.values() for p in itertools.combinations(sorted(ms), 2))
    df = spark.createDataFrame(sorted(links), "line_no long, donor string")
    for block in (512, 8):
        got = {(r[0], r[1]): r[2] for r in shared_neighbour_pairs(df, block=block).collect()}
        assert got == dict(want)


def test_long_chain_is_one_component(spark):
    """5,000 members in a row, each sharing one donor with the next."""
    links = spark.range(5000).selectExpr("id as line_no", "explode(array(id, id + 1)) as donor")
    got = connected_components(links).agg(F.countDistinct("component"), F.max("component"), F.count("*")).first()
    assert tuple(got) == (1, 0, 5000)


def test_pairs_are_final_where_they_are_counted(spark):
    """Member pairs outnumber links by far, so they are neither shuffled nor added up; the links of a block
    with too many are shared out, with the same result."""
    from civiclink.operators.graph import shared_neighbour_pairs

    links = spark.range(60).selectExpr("id as line_no", "explode(sequence(id % 3, 9, 1)) as donor")
    pairs = shared_neighbour_pairs(links, min_shared=8, block=16)
    above = pairs._jdf.queryExecution().executedPlan().toString().split("MapIn")[0]
    assert "Exchange" not in above and "Aggregate" not in above
    want = {(a, b, 10 - max(a % 3, b % 3)) for a in range(60) for b in range(a + 1, 60)}
    assert {tuple(r) for r in pairs.collect()} == want
    assert {tuple(r) for r in shared_neighbour_pairs(links, min_shared=8, block=16, tile_links=40).collect()} == want
