"""Chains from fetched pages to finished tables, on pages made up for the test."""

import glob
import os
from datetime import datetime

from civiclink.plans import pages as P
from tests.compare import spark_rows

SITE = "https://clerk.example.org"


def fetched(spark, bodies):
    rows = [(i, url, datetime(2025, 1, 1), 200, body) for i, (url, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp, status int, body string")


def roster_page(*members):
    cells = "".join(f"<tr><td>{n}</td><td>{s}</td><td>1st</td></tr>" for n, s in members)
    return f"<table><tbody>{cells}</tbody></table>"


def vote(name, attributes=""):
    return f"<recorded-vote><legislator{attributes}>{name}</legislator><vote>Yea</vote></recorded-vote>"


def test_votes_name_members_of_their_own_session(spark, scratch):
    index = "<table><tr><td>1</td></tr></table>"
    votes = "".join([vote("SMITH", ' name-id="S1" party="R&amp;D"'), vote("Jones (TX)", " party='D'"), vote("Jones"), vote("Nobody")])
    pages = fetched(spark, [
        (f"{SITE}/member_info/roster-a.aspx", roster_page(("Smith, Ann", "OH"), ("Jones, Bo", "TX"), ("Jones, Cy", "UT"))),
        (f"{SITE}/member_info/roster-b.aspx", roster_page(("Smith, Dee", "OH"), ("Smith, Eve", "OH"), ("Jones, Flo", "UT"))),
        (f"{SITE}/evs/a/index.asp", index), (f"{SITE}/evs/a/roll001.xml", f"<r>{votes}</r>"),
        (f"{SITE}/evs/b/index.asp", index), (f"{SITE}/evs/b/roll001.xml", f"<r>{votes}"),
        (f"{SITE}/evs/c/index.asp", "<"), (f"{SITE}/evs/c/roll001.xml", "<r><recorded-vote>")])
    rows = P.write_house_chain(pages, scratch)
    a, b = f"{SITE}/evs/a/roll001.xml", f"{SITE}/evs/b/roll001.xml"
    assert sorted(spark_rows(rows)) == [
        (a, 0, "001", "Smith, Ann", "OH", "1st", "R&D", "Yea"),
        (a, 1, "001", "Jones, Bo", "TX", "1st", "D", "Yea"),
        (b, 2, "001", "Jones, Flo", "UT", "1st", None, "Yea")]
    written = [line for f in glob.glob(os.path.join(scratch, "resolved", "part-*")) for line in open(f, encoding="utf-8")]
    assert len(written) == 3 and not any("full_name" in line for line in written)
    assert all(glob.glob(os.path.join(scratch, part, "part-*")) for part in ("roster", "motions", "votes"))


def menu_row(number, text):
    return f"<tr><td>{number}</td><td>x</td><td>{text}</td><td>x</td><td>Jan 3</td></tr>"


def test_summary_lines_show_what_a_repair_loses(spark, scratch):
    texts = ["On Passage: H.R. 1", "No question", "Motion: a, b", "Motion: a, b, c, d, e, f"]
    body = "<table><tr><th>Vote</th></tr>" + "".join(menu_row(i, t) for i, t in enumerate(texts)) + "</table>"
    pages = fetched(spark, [("https://senate.example.org/vote_menu_1.htm", body)])
    rows = P.summary_round_trip(pages, os.path.join(scratch, "lines"))
    assert sorted(spark_rows(rows)) == [
        ("0", "Jan 3", "On Passage", "H.R. 1", True), ("1", "Jan 3", "No question", "", True),
        ("2", "Jan 3", "Motion", "a b", False), ("3", "Jan 3", "Motion", "a b c d", False)]
