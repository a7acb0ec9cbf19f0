"""Extraction from fetched pages, on small pages written for these tests (all names, urls and
votes below are made up)."""

import datetime as dt

import pytest

from civiclink.operators import extract
from civiclink.plans import pages as P

SCHEMA = "page_id long, url string, fetched_at timestamp, status int, body string"
T0 = dt.datetime(2025, 1, 1)


def frame(spark, rows):
    return spark.createDataFrame(
        [(pid, url, T0 + dt.timedelta(hours=h), status, body) for pid, url, h, status, body in rows], SCHEMA)


ROSTER = ("<html><body><table><tbody>"
          "<tr><td>Oak, Ann</td><td>AA</td><td>1st</td></tr>"
          "<tr><td></td><td>BB</td><td>2d</td></tr>"
          "<tr><td><a href='/m/1'>Elm &amp; Co, Bo</a></td><td>CC</td><td>3d</td></tr>"
          "<tr><td><a>Ash</a> <em>new</em></td><td>DD</td><td>4th</td></tr>"
          "<tr><td>Fir, Gus</td></tr>"
          "</tbody></table></body></html>")


def test_roster_cells_group_in_threes(spark):
    pages = frame(spark, [(1, "https://h.example/member_info/roster-1.aspx", 0, 200, ROSTER),
                          (2, "https://h.example/member_info/roster-2.aspx", 0, 200, "<p>no table</p>")])
    got = sorted(tuple(r) for r in extract.roster_groups(pages).collect())
    assert got == [(1, 0, "Oak, Ann", "AA", "1st"), (1, 2, "Elm & Co, Bo", "CC", "3d")]


def test_index_first_cell(spark):
    pages = frame(spark, [
        (1, "https://h.example/evs/a/index.asp", 0, 200, "<table><tr><td> 12 </td><td>99</td></tr></table>"),
        (2, "https://h.example/evs/b/index.asp", 0, 200, "<p>none</p>"),
        (3, "https://h.example/evs/c/index.asp", 0, 200, "<table><tr><td>n/a</td></tr></table>")])
    got = {r["page_id"]: r["latest_id"] for r in extract.index_latest(pages).collect()}
    assert got == {1: 12, 2: None, 3: None}


def test_manifest_pads_and_skips_empty(spark):
    index = spark.createDataFrame([(1, "https://h.example/evs/a/index.asp", 0),
                                   (2, "https://h.example/evs/b/index.asp", 1234)],
                                  "page_id long, url string, latest_id int")
    rows = extract.manifest(index).collect()
    assert len(rows) == 1234
    ids = [r["roll_call_id"] for r in rows]
    assert ids[0] == "001" and "099" in ids and ids[-1] == "1234"
    assert rows[0]["url"] == "https://h.example/evs/b/roll001.xml"


XML_OK = ('<?xml version="1.0"?><rollcall-vote><vote-metadata><action-date>3-Jan</action-date>'
          '<vote-question>On &quot;Passage&quot;</vote-question><vote-desc/></vote-metadata><vote-data>'
          '<recorded-vote><legislator name-id="X1">Oak</legislator><vote>Yea</vote></recorded-vote>'
          '<recorded-vote><legislator>Elm (AA)</legislator></recorded-vote>'
          '</vote-data></rollcall-vote>')
XML_CUT = ('<?xml version="1.0"?><rollcall-vote><vote-data>'
           '<recorded-vote><legislator>Oak</legislator><vote>Nay</vote></recorded-vote>'
           '<recorded-vote><legislator>Elm</legis')


def test_xml_headers_and_votes(spark):
    pages = frame(spark, [(1, "https://h.example/evs/a/roll007.xml", 0, 200, XML_OK),
                          (2, "https://h.example/evs/a/roll008.xml", 0, 200, XML_CUT),
                          (3, "https://h.example/evs/a/roll009.xml", 0, 200, "not xml at all"),
                          (4, "https://h.example/evs/a/roll010.xml", 0, 404, XML_OK)])
    heads = {r["page_id"]: tuple(r)[1:] for r in extract.xml_headers(pages).collect()}
    assert heads == {1: ("007", "3-Jan", "", 'On "Passage"'), 2: ("008", None, None, None),
                     3: ("009", None, None, None)}
    votes = sorted(tuple(r) for r in extract.xml_recorded_votes(pages)
                   .select("page_id", "position", "short_name", "vote").collect())
    assert votes == [(1, 0, "Oak", "Yea"), (1, 1, "Elm (AA)", None), (2, 0, "Oak", "Nay")]


MENU = ("<table><tr><th>Vote</th></tr>"
        "<tr><td><a href='v/vote_00001.htm'>1&nbsp;(50-49)</a></td><td>Passed</td>"
        "<td>On X: Motion Re: Y</td><td>S. 1</td><td>Nov&nbsp;27</td></tr>"
        "<tr><td>2</td><td>Passed</td><td>On Z</td><td>S. 2</td><td>Nov 28</td></tr>"
        "<tr><td>3</td><td>short row</td></tr></table>")
VOTE_PAGE = ('<div class="contenttext">Head</div><span class="contenttext">Oak (D-AA), <b>Yea</b><br>\n'
             'Elm (R-BB), <b>Nay</b><br>\nAsh (I-CC), <b>Not Voting</b><br>\n</span>')


def test_menu_rows_and_links_and_pairs(spark):
    pages = frame(spark, [(1, "https://s.example/lists/vote_menu_1.htm", 0, 200, MENU),
                          (2, extract.SENATE_ROOT + "v/vote_00001.htm", 0, 200, VOTE_PAGE),
                          (3, extract.SENATE_ROOT + "v/vote_00001.htm", 1, 200, VOTE_PAGE)])
    menu = extract.menu_rows(pages).drop("href").collect()
    assert [tuple(r) for r in menu] == [(1, 0, "1", "Nov 27", "On X", "Motion Re"),
                                       (1, 1, "2", "Nov 28", "On Z", None)]
    links = [tuple(r) for r in extract.vote_links(extract.menu_rows(pages), pages).collect()]
    assert links == [(1, "1", extract.SENATE_ROOT + "v/vote_00001.htm", 3)]
    pairs = sorted(tuple(r) for r in P.linked_vote_pairs(
        extract.vote_links(extract.menu_rows(pages), pages), pages).collect())
    assert pairs == [(3, "1", 0, "Oak (D-AA)", "Yea"), (3, "1", 1, "Elm (R-BB)", "Nay"),
                     (3, "1", 2, "Ash (I-CC)", "Not Voting")]
    limited = extract.vote_page_pairs(pages.where("page_id = 2"), limit=2).count()
    assert limited == 2


def test_quarantine_reasons(spark):
    pages = frame(spark, [
        (1, "https://h.example/evs/a/roll001.xml", 0, 404, "<h1>Not Found</h1>"),
        (2, "https://h.example/other/page.html", 0, 200, "<p>x</p>"),
        (3, "https://h.example/evs/a/roll002.xml", 0, 200, XML_OK),
        (4, "https://h.example/evs/a/roll002.xml", 5, 200, XML_OK),
        (5, "https://h.example/evs/a/roll003.xml", 0, 200, XML_CUT),
        (6, "https://h.example/evs/a/roll004.xml", 0, 200, "<rollcall-vote></rollcall-vote>"),
        (7, "https://h.example/member_info/roster.aspx", 0, 200, ROSTER)])
    got = {r["page_id"]: r["reason"] for r in P.quarantine(pages).collect()}
    assert got == {1: "status", 2: "unknown_kind", 3: "duplicate", 5: "truncated", 6: "no_content"}


def test_pending_manifest_resumes(spark):
    index = "<table><tr><td>3</td></tr></table>"
    pages = frame(spark, [(1, "https://h.example/evs/a/index.asp", 0, 200, index),
                          (2, "https://h.example/evs/a/roll001.xml", 0, 200, XML_OK),
                          (3, "https://h.example/evs/a/roll002.xml", 0, 200, XML_CUT)])
    got = sorted(r["roll_call_id"] for r in P.pending_manifest(pages).collect())
    assert got == ["002", "003"]


@pytest.mark.parametrize("job", ["house_roll_call_scrape", "senate_roll_call_scrape", "house_roster_scrape"])
def test_scrapes_run_on_table(spark, sf001, job):
    assert getattr(P, job)(spark, sf001).count() > 0


def test_xml_text_decodes_character_references(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([("Pe&#241;a &amp; Co",), ("&#x1F4E3; x&#233;",), ("&amp;#65; &amp;lt;",),
                                ("a&#9999999;b",), ("&#65;&#66;",)], "t string")
    got = [r["u"] for r in df.select(extract.xml_unescape(F.col("t")).alias("u")).collect()]
    assert got == ["Peña & Co", "📣 xé", "&#65; &lt;", "a&#9999999;b", "AB"]


def test_xml_text_keeps_cdata_and_drops_child_tags(spark):
    from pyspark.sql import functions as F
    # Made-up vote description markup.
    df = spark.createDataFrame([("<vote-desc>A <b>bold</b> &amp; <![CDATA[raw <x> &amp;]]> end</vote-desc>",)],
                               "t string")
    got = df.select(extract.xml_element_text(F.col("t"), "vote-desc").alias("d")).first()["d"]
    assert got == "A bold & raw <x> &amp; end"


def test_references_decode_once_and_need_both_tags(spark):
    """Made-up pages: a doubly written reference, zero-padded references and a self-closing vote."""
    body = ("<r><recorded-vote/><recorded-vote><legislator>&#38;lt; &#0000000233;&#x00000e9;&amp;gt;&bad;</legislator>"
            "<vote>Yea</vote></recorded-vote></r>")
    pages = spark.createDataFrame([(1, "http://x/evs/2025/roll001.xml", 200, body)], "page_id long, url string, status int, body string")
    votes = extract.xml_recorded_votes(pages).select("position", "short_name", "vote").collect()
    assert [tuple(r) for r in votes] == [(0, "&lt; éé&gt;&bad;", "Yea")]


def test_absurd_index_number_does_not_stop_the_scrape(spark):
    """Made-up pages: an index that names the largest 32-bit number."""
    vote = "<r><recorded-vote><legislator>A</legislator><vote>No</vote></recorded-vote></r>"
    rows = [(1, "http://x/evs/2025/index.asp", 200, "<table><tr><td>2147483647</td></tr></table>"),
            (2, "http://x/evs/2025/roll012.xml", 200, vote), (3, "http://x/evs/2025/roll12.xml", 200, vote),
            (4, "http://x/evs/2024/roll001.xml", 200, vote)]
    pages = spark.createDataFrame(rows, "page_id long, url string, status int, body string").selectExpr("*", "timestamp'2025-01-01' as fetched_at")
    assert [(r.roll_call_id, r.vote) for r in P.house_roll_call_votes(pages).collect()] == [("012", "No")]
    assert extract.manifest(extract.index_latest(pages)).limit(5).count() == 5


def test_unclosed_tags_never_stop_a_page_job(spark):
    """Thousands of tags left open give rows or nothing, whatever the page is read as."""
    deep = "<span>" * 5000
    pages = frame(spark, [
        (1, "https://h.example/member_info/roster-1.aspx", 0, 200, f"<tbody><td>Oak, Ann</td><td>AA</td><td>1st</td><td>{deep}x"),
        (2, "https://h.example/evs/a/index.asp", 0, 200, f"<td>{deep}7"),
        (3, "https://h.example/evs/vote_menu_1.htm", 0, 200, "<tr></tr><tr>" + f"<td>{deep}5</td>" * 5),
        (4, "https://h.example/evs/vote_1.htm", 0, 200, f'<span class="contenttext">Oak (D-AA), <b>{deep}Yea')])
    assert [tuple(r)[2:] for r in extract.roster_groups(P.roster_pages(pages)).collect()] == [("Oak, Ann", "AA", "1st")]
    assert [r.latest_id for r in extract.index_latest(pages).collect()] == [7]
    assert [r.roll_call_id for r in extract.menu_rows(pages).collect()] == ["5"]
    assert [(r.label, r.vote) for r in extract.vote_page_pairs(pages.where("page_id = 4")).collect()] == [("Oak (D-AA)", "Yea")]
    assert {r.page_id for r in P.quarantine(pages).collect()} == set()


def test_comment_of_several_lines_before_the_root(spark):
    body = XML_OK.replace("<rollcall-vote>", "<!-- saved\n  by a\n  crawler -->\n<rollcall-vote>", 1)
    pages = frame(spark, [(1, "https://h.example/evs/a/roll001.xml", 0, 200, body)])
    assert P.quarantine(pages).collect() == []
