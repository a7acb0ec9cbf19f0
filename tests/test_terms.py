"""Terms of office and votes by those in office, on made-up roster pages, names and votes."""

import datetime as dt

from civiclink.plans.terms import terms, votes_in_office

START = dt.datetime(2025, 1, 1, 12)
URL = "https://h.example/member_info/roster-1.aspx"


def page(*names, end="</tbody></table>", wrap="{}"):
    return "<table><tbody>" + "".join(f"<tr><td>{wrap.format(n)}</td><td>{s}</td><td>1st</td></tr>" for n, s in names) + end


def archive(spark, rows):
    return spark.createDataFrame([(i, url, START + dt.timedelta(days=day), status, body) for i, (url, day, status, body) in enumerate(rows)],
                                 "page_id long, url string, fetched_at timestamp, status int, body string")


def day(n):
    return START + dt.timedelta(days=n)


def test_terms(spark):
    oak, elm, ash = ("Oak, Ann", "AA"), ("Elm, Bo &amp; Co", "BB"), ("Ash, Cy", "")
    pages = archive(spark, [
        (URL, 0, 200, page(oak, elm)),
        (URL, 10, 503, page(elm)),                      # failed
        (URL, 11, 200, page(elm, end="")),              # cut off
        (URL, 12, 200, page(elm, end="</table>")),      # cut off within its body
        (URL, 13, 200, "<p>maintenance</p>"),
        (URL, 20, 200, page(oak, oak, elm, wrap="<a href='x'>{}</a>")),
        (URL, 30, 200, page(elm, ash)),
        (URL, 40, 200, page(oak)),                      # replaced by the next page, fetched at the same moment
        (URL, 40, 200, page(oak, elm)),
        ("other", 5, 200, page(oak)), ("other", 6, 200, "<table><tbody></tbody></table>")])
    assert {tuple(r) for r in terms(pages).collect()} == {
        (URL, "Oak, Ann", "AA", "1st", day(0), day(20), day(30)), (URL, "Oak, Ann", "AA", "1st", day(40), day(40), None),
        (URL, "Elm, Bo & Co", "BB", "1st", day(0), day(40), None), (URL, "Ash, Cy", None, "1st", day(30), day(30), day(40)),
        ("other", "Oak, Ann", "AA", "1st", day(5), day(5), None)}


def test_no_pages(spark):
    assert terms(archive(spark, [])).collect() == []


def test_only_those_in_office_on_the_day_can_have_voted(spark):
    served = spark.createDataFrame([
        ("u1", "Oak, Ann", "AA", "1st", day(0), day(9), day(10)), ("u1", "Oak, Ben", "BB", "2d", day(10), day(30), None),
        ("u2", "Elm, Cy", "AA", "1st", day(0), day(30), None), ("u2", "Elm, Di", "BB", "1st", day(20), day(30), None)],
        "url string, full_name string, state string, district string, first_seen timestamp, last_seen timestamp, gone_at timestamp")
    motions = spark.createDataFrame([("001", "5-Jan-2025"), ("002", "11-Jan-2025"), ("003", "25-Jan-2025"), ("004", "soon")], "roll_call_id string, vote_date string")
    votes = spark.createDataFrame([(name, call, "Yea") for name in ("Oak", "oak (AA)", "ELM", "Elm (BB)", "Elm (bb)", "Elm (") for call in ("001", "002", "003", "004")]
                                  + [("Oak", "001", "Yea"), ("Oak", "001", None)], "short_name string, roll_call_id string, vote string")
    got = sorted((r.short_name, r.roll_call_id, r.vote or "", r.full_name) for r in votes_in_office(votes, motions, served).collect())
    assert got == sorted([("Oak", "001", "Yea", "Oak, Ann")] * 2 + [
        ("Oak", "001", "", "Oak, Ann"), ("Oak", "002", "Yea", "Oak, Ben"), ("Oak", "003", "Yea", "Oak, Ben"), ("oak (AA)", "001", "Yea", "Oak, Ann"),
        ("ELM", "001", "Yea", "Elm, Cy"), ("ELM", "002", "Yea", "Elm, Cy"), ("Elm (BB)", "003", "Yea", "Elm, Di")])
