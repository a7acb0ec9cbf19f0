"""Member pages on made-up members, bills, votes, donations and posts, and their lookup by member."""

import datetime as dt
import glob

from civiclink.plans.members import SHELF, member_pages, read_member_pages, votes_of_funded, votes_on_bills, write_member_pages
from civiclink.sources.tables import SCHEMAS

T0 = dt.datetime(2025, 1, 1)


def table(spark, name, rows):
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) if isinstance(r, dict) else r for r in rows], schema)


def made_up_tables(spark):
    gift = lambda i, donor, to: dict(transaction_id=f"t{i}", donor=donor, recipient=to, memo="a donation", amount="5")
    post = lambda i, text, day=0: (i, T0, T0 + dt.timedelta(days=day), "@a", "en", text)
    return {
        "house_members": table(spark, "house_members", [(3, "Oaken, Ann", "AA", "1st"), (7, "Elmer, Bob", "BB", "2d"), (9, "Ashby, Cyd", None, None)]),
        "house_parties": table(spark, "house_parties", [(3, "D"), (7, None)]),
        "donations": table(spark, "donations", [gift(1, "Zed", "Friends of Ann Oaken"), gift(2, "Amy", "ANN OAKEN"), gift(2, "Amy", "ANN OAKEN"), gift(3, "Zed", "nobody")]),
        "house_bills": table(spark, "house_bills", [
            (1, "Gun TAX Act", "x", "R", ["001", "002"]), (2, "Another Tax", "x", "R", ["001", None]), (3, None, "x", "D", ["003"]), (4, "Taxi Act", "x", "D", []),
            (5, "Immigration", "x", None, ["003"]), (6, "Roads", "x", "R", ["003"])]),
        "house_votes": table(spark, "house_votes", [
            ("Oaken", "001", "Yea"), ("Oaken", "001", "Yea"), ("Oaken", "002", "No"), ("Oaken", "003", "Present"), ("Elmer", "003", "Aye"), ("Nobody", "001", "Yea")]),
        "posts": table(spark, "posts", [
            post(1, "Thanks Ann Oaken for the tax win"), post(1, "Thanks Ann Oaken for the tax win", 2), post(2, "Ann Oaken: shameful TAXES, guns"), post(3, "ann oaken again"),
            post(4, None), post(5, "great tax")]),
    }


def test_pages(spark, scratch):
    tables = made_up_tables(spark)
    names = ("house_members", "house_parties", "donations", "house_votes", "house_bills", "posts")
    write_member_pages(member_pages(*[tables[n] for n in names]), f"{scratch}/pages")
    ann, bob, cyd = read_member_pages(spark, f"{scratch}/pages").orderBy("member_id").collect()
    assert (ann.member_id, ann.full_name, ann.party, ann.donors) == (0, "Oaken, Ann", "D", ["Amy", "Amy", "Zed"])
    # Roll call 001 decides two tax bills, but each of its vote rows counts once.
    assert (ann.republican_tax, ann.republican_gun, ann.republican_other, ann.democrat_other) == (2 / 3, 2 / 3, None, None)
    assert (ann.tax_sentiment, ann.gun_sentiment, ann.other_sentiment, ann.immigration_sentiment) == (0.5, -1.0, 0.0, None)
    assert (bob.party, bob.donors, bob.republican_other, bob.democrat_other, bob.democrat_immigration) == (None, [], 1.0, 1.0, None)
    assert cyd.member_id == 2 and cyd.donors == [] and all(v is None for v in cyd[4:])


def test_votes_on_bills_of_any_sponsor(spark):
    t = made_up_tables(spark)
    got = {tuple(r) for r in votes_on_bills(t["house_votes"], t["house_members"], t["house_bills"]).collect()}
    assert got == {(3, "tax", 2, 1), (3, "gun", 2, 1), (7, "immigration", 1, 0), (7, "other", 1, 0)}


def test_votes_of_members_that_a_donor_funds(spark):
    totals = spark.createDataFrame([(1, "tax", 3, 1), (1, "other", 0, 2), (2, "tax", 0, 5), (3, "gun", 1, 0)], "line_no long, topic string, yes long, no long")
    links = spark.createDataFrame([(1, "Amy"), (2, "Amy"), (9, "Amy"), (3, ""), (1, ""), (9, "Zed")], "line_no long, donor string")
    got = votes_of_funded(links, totals)
    # Member 9 never voted on a bill, and a topic without votes has no row.
    assert sorted(map(tuple, got.collect())) == [
        ("", "gun", 1, 1, 0), ("", "other", 1, 0, 2), ("", "tax", 1, 3, 1), ("Amy", "other", 1, 0, 2), ("Amy", "tax", 2, 3, 6)]
    assert votes_of_funded(links.where("false"), totals).collect() == votes_of_funded(links, totals.where("false")).collect() == []
    # Donors are shuffled by name alone, in one row for all topics.
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(donor" in plan and "topic" not in plan.split("hashpartitioning(donor")[1].split(")")[0]


def test_lookup_reads_only_the_members_own_folder(spark, scratch):
    pages = spark.range(3 * SHELF).selectExpr("id AS member_id", "concat('m', id) AS full_name")
    write_member_pages(pages, f"{scratch}/pages")
    for file in glob.glob(f"{scratch}/pages/shelf=*/*.parquet"):
        if "shelf=1/" not in file:
            with open(file, "r+b") as f:
                f.truncate(10)  # any attempt to read it fails
    (page,) = read_member_pages(spark, f"{scratch}/pages", SHELF + 5).collect()
    assert (page.member_id, page.full_name, page.donors) == (SHELF + 5, f"m{SHELF + 5}", None)
